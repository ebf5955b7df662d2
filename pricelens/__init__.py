"""Regional consumer-price analytics on Spark.

The package turns raw monthly price quotes into item means, category prices,
month-on-month changes, quality reports and map-ready tables. Every job is a
function from DataFrames (or a session and paths) to a lazy DataFrame, so
Catalyst plans the whole flow; jobs that must persist results write to the
shared folder named by ``spark.checkpoint.dir``.

Subpackages:

* ``functions`` - column expressions: month, price and region parsing.
* ``sources`` - table readers, stored-upload CSV parsing, boundary files, CSV sinks.
* ``operators`` - reusable DataFrame transformations (means, joins, windows, sketches).
* ``plans`` - whole flows composed from operators (category flow, item flow, loads).
* ``streaming`` - Structured Streaming versions of the incremental flows.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
