"""Every version of the category prices, with the load times between which it held.

A quote counts from the time it is loaded until a later batch replaces it. Each of these two moments
changes the sums of its item, and with them those of its categories; running sums over the moments give
the prices at every load time in one pass, however many releases there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.classification import label_categories
from pricelens.operators.corrections import LOGICAL_KEY, counted_quotes
from pricelens.operators.means import ITEM_KEYS
from pricelens.plans.category_flow import CATEGORY_KEYS
from pricelens.sources.tables import read_quotes, read_table

SUMS = ("total", "prices", "quotes")


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS])


def quote_spans(quotes: DataFrame) -> DataFrame:
    """Sums of prices by item, region and the load times (valid_from, valid_to) between which they counted.

    A batch holds for its shop, item and month until one with a later (loaded_at, batch_id) comes; rows
    without a shop hold for good.
    """
    rows = counted_quotes(quotes).withColumnRenamed("loaded_at", "valid_from")
    version = [*LOGICAL_KEY, "valid_from", "batch_id"]
    shops = _summed(rows.where("shop_code is not null"), *version, "region")
    # A batch has few regions for a shop, so a version fits into one row.
    versions = shops.groupBy(*version).agg(F.collect_list(F.struct("region", *SUMS)).alias("regions"))
    after = F.lead("valid_from").over(Window.partitionBy(*LOGICAL_KEY).orderBy("valid_from", "batch_id"))
    held = versions.withColumn("valid_to", after).where("valid_to is null or valid_to > valid_from")
    spans = held.select("quote_date", "item_id", "valid_from", "valid_to", F.inline("regions"))
    loose = _summed(rows.where("shop_code is null"), *ITEM_KEYS, "valid_from").withColumn("valid_to", F.lit(None).cast("timestamp"))
    return spans.unionByName(loose).where("region is not null")


def category_price_vintages(quotes: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """(quote_date, region, desc, valid_from, valid_to, price): one row per span of load times with the same quotes.

    ``valid_to`` is null for the present version. The rows that hold at a time are the category prices
    as of that time.
    """
    ends = F.array(
        F.struct(F.col("valid_from").alias("at"), *SUMS),
        F.struct(F.col("valid_to").alias("at"), *[(-F.col(c)).alias(c) for c in SUMS]),
    )
    # Dealt once by item and once by category: their sums and running sums need no further shuffle.
    spans = quote_spans(quotes).repartition(*ITEM_KEYS)
    moments = _summed(spans.select(*ITEM_KEYS, F.inline(ends)).where("at is not null"), *ITEM_KEYS, "at")
    by_item = Window.partitionBy(*ITEM_KEYS).orderBy("at")
    running = moments.select(*ITEM_KEYS, "at", "quotes", *[F.sum(c).over(by_item).alias(f"{c}_now") for c in ("total", "prices")])
    # The same steps as in a plain run; 30 digits leave room for differences without rounding.
    mean = F.try_divide(F.col("total_now").cast("decimal(28,4)"), "prices_now").cast("double").cast("decimal(30,10)")
    items = running.withColumn("mean", mean).select(
        *ITEM_KEYS, "at", "quotes",
        (F.coalesce("mean", F.lit(0)) - F.coalesce(F.lag("mean").over(by_item), F.lit(0))).alias("total"),
        (F.count("mean").over(by_item.rowsBetween(0, 0)) - F.count("mean").over(by_item.rowsBetween(-1, -1))).alias("prices"),
    )
    labelled = label_categories(items, item_classes, category_codes).repartition(*CATEGORY_KEYS)
    changes = _summed(labelled, *CATEGORY_KEYS, "at")
    by_category = Window.partitionBy(*CATEGORY_KEYS).orderBy("at")
    now = changes.select(*CATEGORY_KEYS, F.col("at").alias("valid_from"), F.lead("at").over(by_category).alias("valid_to"), *[F.sum(c).over(by_category).alias(c) for c in SUMS])
    return now.where("quotes > 0").select(
        *CATEGORY_KEYS, "valid_from", "valid_to", F.try_divide(F.col("total").cast("decimal(38,10)"), "prices").cast("double").alias("price")
    )


def run_category_price_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that the category prices of the landed quotes had."""
    return category_price_vintages(read_quotes(spark, data_dir), read_table(spark, data_dir, "item_classes"), read_table(spark, data_dir, "category_codes"))
