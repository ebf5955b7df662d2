"""Join helpers for lookup tables.

Mappers, code lists and the boundary layer are small dimension tables. They
are broadcast only after their size has been checked, both in rows and in
bytes (a few rows of detailed boundary shapes can be large); beyond the limits
the join is left to Spark's sort-merge join with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows and bytes a lookup may have and still be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def size_of(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """Rows (counted up to ``max_rows + 1``) and their bytes as JSON text, in one small job."""
    row_bytes = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    stats = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("bytes")).first()
    return stats["rows"], stats["bytes"] or 0


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes."""
    rows, size = size_of(df, max_rows)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
