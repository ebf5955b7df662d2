"""Approximate and heavy-hitter summaries of shop prices and items.

Quantiles use Spark's mergeable percentile sketch, so each group's summary is
built partially on every map task and merged after the shuffle; no group is
ever sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.means import ITEM_KEYS, parse_lenient

# Sketch accuracy: rank error at most 1/accuracy of a group's size.
QUANTILE_ACCURACY = 10_000


def approx_price_quantiles(quotes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Lower quartile, median and upper quartile of shop prices per lenient item group."""
    sketch = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    groups = (
        parse_lenient(quotes)
        .groupBy(*ITEM_KEYS)
        .agg(F.count("price").alias("prices"), sketch.alias("_q"))
        .where(F.col("prices") > 0)
    )
    return groups.select(
        *ITEM_KEYS,
        "prices",
        F.col("_q")[0].cast("decimal(18,4)").alias("p25"),
        F.col("_q")[1].cast("decimal(18,4)").alias("p50"),
        F.col("_q")[2].cast("decimal(18,4)").alias("p75"),
    )


def heavy_hitter_items(quotes: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all quote rows, with exact counts.

    Item counts are one partial-aggregated shuffle; the total is a scalar read
    back to the driver, so no row travels through one task.
    """
    counts = quotes.groupBy("item_id").agg(F.count(F.lit(1)).alias("quotes"))
    total = counts.agg(F.sum("quotes")).first()[0] or 0
    if total == 0:
        return counts.limit(0).withColumn("share", F.lit(0.0))
    return (
        counts.where(F.col("item_id").isNotNull() & (F.col("quotes") >= F.lit(share * total)))
        .withColumn("share", F.col("quotes") / F.lit(float(total)))
    )
