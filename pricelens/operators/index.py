"""Chained monthly price index per region and category.

Each month is linked to the calendar month before through the items priced
above zero in both: the link is the geometric mean of their price relatives.
The index starts at 100 and multiplies the links, computed as a running sum of
log links over a (region, category) window. Relatives come from a lag window
over each item series, so no self-join of the item means is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.classification import item_categories
from pricelens.operators.joins import broadcast_if_small
from pricelens.operators.series import month_index

BASE_VALUE = 100.0


def _first_of(month: str) -> dt.date:
    return dt.date(int(month[:4]), int(month[4:6]), 1)


def chained_index(
    spark: SparkSession,
    item_means: DataFrame,
    pairs: DataFrame,
    item_classes: DataFrame,
    category_codes: DataFrame,
    first_month: str,
    last_month: str,
) -> DataFrame:
    """Index per (region, desc) in ``pairs`` for every month from ``first_month`` to ``last_month``.

    ``item_means`` are lenient item means; ``pairs`` holds the (region, desc)
    series to report. Months are ``yyyyMM`` texts.
    """
    start, end = _first_of(first_month), _first_of(last_month)
    positive = item_means.where(F.col("price") > 0)
    w = Window.partitionBy("item_id", "region").orderBy("quote_date")
    linked = positive.select(
        "item_id",
        "region",
        "quote_date",
        F.log(F.col("price") / F.lag("price").over(w)).alias("_log_rel"),
        (month_index("quote_date") - month_index(F.lag("quote_date").over(w))).alias("_step"),
    ).where(
        (F.col("_step") == 1)
        & (F.col("quote_date") > F.lit(start))
        & (F.col("quote_date") <= F.lit(end))
    )
    categories = broadcast_if_small(item_categories(item_classes, category_codes).select("item_id", "desc"))
    links = (
        linked.join(categories, "item_id")
        .groupBy("region", "desc", "quote_date")
        .agg(F.avg("_log_rel").alias("_log_link"), F.count(F.lit(1)).alias("matched_items"))
    )
    months = F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))
    grid = (
        pairs.select("region", "desc")
        .distinct()
        .select(
            "region",
            "desc",
            F.explode(months).alias("quote_date"),
            F.lit(0.0).alias("_log_link"),
            F.lit(0).cast("long").alias("matched_items"),
        )
    )
    # Every month of every series, with its link where one exists: a union summed per month,
    # clustered by series so the running window below needs no further shuffle.
    combined = grid.unionByName(links.select("region", "desc", "quote_date", "_log_link", "matched_items"))
    filled = (
        combined.repartition("region", "desc")
        .groupBy("region", "desc", "quote_date")
        .agg(F.sum("_log_link").alias("_log_link"), F.sum("matched_items").alias("matched_items"))
    )
    running = Window.partitionBy("region", "desc").orderBy("quote_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log_link = F.when(F.col("quote_date") == F.lit(start), F.lit(0.0)).otherwise(F.col("_log_link"))
    matched = F.when(F.col("quote_date") == F.lit(start), F.lit(0)).otherwise(F.col("matched_items"))
    return filled.select(
        "quote_date",
        "region",
        "desc",
        (F.lit(BASE_VALUE) * F.exp(F.sum(log_link).over(running))).alias("index_value"),
        matched.cast("long").alias("matched_items"),
    )
