"""Splits changes of category prices into moves of the same items and items that joined or left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.classification import label_categories
from pricelens.operators.means import item_means_lenient, steady_mean
from pricelens.plans.category_flow import CATEGORY_KEYS
from pricelens.sources.tables import read_quotes, read_table


def category_change_breakdown(quotes: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """One row per category price that has an earlier one, split into what changed since.

    ``moved``: the same items' average now less their average then; ``joined_effect`` and
    ``left_effect``: what new items and those no longer quoted do to the price. The three add up to
    ``price_diff``; they are null when no item is the same.
    """
    labelled = label_categories(item_means_lenient(quotes), item_classes, category_codes).select(*CATEGORY_KEYS, "item_id", "coicop4_id", "price")
    in_order = Window.partitionBy("region", "desc").orderBy("quote_date")
    prices = labelled.groupBy(*CATEGORY_KEYS).agg(steady_mean("price").alias("now")).select(
        *CATEGORY_KEYS, "now",
        F.lag("quote_date").over(in_order).alias("prev_date"),
        F.lag("now").over(in_order).alias("then"),
        F.lead("quote_date").over(in_order).alias("next_date"),
    )
    own = Window.partitionBy("region", "desc", "item_id", "coicop4_id").orderBy("quote_date")
    items = labelled.where("price is not null").join(prices.select(*CATEGORY_KEYS, "prev_date", "next_date"), list(CATEGORY_KEYS)).select(
        "*",
        F.coalesce(F.lag("quote_date").over(own) == F.col("prev_date"), F.lit(False)).alias("stayed"),
        F.lag("price").over(own).alias("before"),
        F.coalesce(F.lead("quote_date").over(own) == F.col("next_date"), F.lit(False)).alias("stays"),
    )
    # An item counts in its own month, as same or joined; one that isn't there in the next month counts there, as left.
    here = F.struct(F.col("quote_date"), F.when(F.col("stayed"), "same").otherwise("joined").alias("kind"))
    gone = F.struct(F.when(~F.col("stays"), F.col("next_date")).alias("quote_date"), F.lit("left").alias("kind"))
    parts = items.select("region", "desc", "item_id", "price", "before", F.inline(F.array(here, gone))).where("quote_date is not null")
    same = F.col("kind") == "same"
    counts = [F.count_distinct(F.when(F.col("kind") == kind, F.col("item_id"))).alias(f"{kind}_items") for kind in ("same", "joined", "left")]
    split = parts.groupBy(*CATEGORY_KEYS).agg(
        steady_mean(F.when(same, F.col("price"))).alias("same_now"), steady_mean(F.when(same, F.col("before"))).alias("same_then"), *counts
    )
    rows = prices.where("prev_date is not null").join(split, list(CATEGORY_KEYS), "left").fillna(0, ["same_items", "joined_items", "left_items"])
    any_same = F.col("same_items") > 0
    return rows.select(
        *CATEGORY_KEYS,
        "prev_date",
        (F.col("now") - F.col("then")).alias("price_diff"),
        (F.col("same_now") - F.col("same_then")).alias("moved"),
        F.when(any_same, F.when(F.col("joined_items") == 0, 0.0).otherwise(F.col("now") - F.col("same_now"))).alias("joined_effect"),
        F.when(any_same, F.when(F.col("left_items") == 0, 0.0).otherwise(F.col("same_then") - F.col("then"))).alias("left_effect"),
        "same_items",
        "joined_items",
        "left_items",
    )


def run_category_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the category prices over the landed quotes, split."""
    return category_change_breakdown(read_quotes(spark, data_dir), read_table(spark, data_dir, "item_classes"), read_table(spark, data_dir, "category_codes"))
