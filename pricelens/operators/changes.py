"""Previous-observation windows over monthly series.

A series is short (one row per month), so partitioning by its keys keeps each
window partition small however many quotes stand behind the means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous_price(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "quote_date",
    price: str = "price",
) -> DataFrame:
    """Add ``prev_price`` (previous row of the series, across gaps and nulls) and ``price_diff``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
    return df.withColumn("prev_price", F.lag(price).over(w)).withColumn(
        "price_diff", F.col(price) - F.col("prev_price")
    )
