"""Prices seen from other sides: by classification level, by quote weight, between regions and between releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import month_of, price_of
from pricelens.functions.regions import REGION_NAMES, region_lenient
from pricelens.operators.classification import item_codes, label_categories
from pricelens.operators.corrections import current_quotes
from pricelens.operators.joins import broadcast_if_small
from pricelens.operators.means import ITEM_KEYS, item_means_lenient, steady_mean
from pricelens.plans.category_flow import CATEGORY_KEYS, category_prices
from pricelens.sources.tables import read_quotes, read_table

WEIGHT_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"

# Characters that a code and the category covering it may differ in, counted from the end.
OPEN_DIGITS = {"D": 4, "G": 2, "S": 0}

# The catalogue code names no place.
PLACES = [name for code, name in REGION_NAMES.items() if code != 1]


def covered_items(item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """(item_id, coicop4_id, cat, desc): every category, of any level, that covers a listed code of an item."""
    listed = category_codes.select("coicop4_id").distinct()
    codes = item_codes(item_classes).join(listed, "coicop4_id", "left_semi").select("item_id", F.col("coicop4_id").alias("code"))

    def stem(code: str, level: str) -> F.Column:
        return F.substring(F.col(code), F.lit(1), F.length(code) - F.lit(OPEN_DIGITS[level]))

    levels = [F.struct(F.lit("A").alias("cat"), F.lit("").alias("stem"))]
    levels += [F.struct(F.lit(level).alias("cat"), stem("code", level).alias("stem")) for level in OPEN_DIGITS]
    own = F.when(F.col("cat") == "A", F.lit(""))
    for level in OPEN_DIGITS:
        own = own.when(F.col("cat") == level, stem("coicop4_id", level))
    categories = category_codes.distinct().withColumn("stem", own)
    return codes.select("item_id", F.inline(F.array(*levels))).join(categories, ["cat", "stem"]).drop("stem").distinct()


def category_rollup_prices(quotes: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Plain mean of item means for all items, divisions, groups and classes, with the number of means behind it.

    An item mean counts once in a category, however many of the item's codes it covers.
    """
    lookup = broadcast_if_small(covered_items(item_classes, category_codes))
    return (
        item_means_lenient(quotes)
        .join(lookup, "item_id")
        .groupBy("quote_date", "region", "coicop4_id", "cat", "desc")
        .agg(steady_mean("price").alias("price"), F.count("price").alias("items"))
    )


def weighted_category_prices(quotes: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Category prices in which every quote counts by its stratum weight; ``weight`` is their sum.

    Quotes without a usable price or a weight above zero keep their category's row but add nothing to it.
    """
    weight = F.trim("stratum_weight")
    parsed = quotes.select(
        month_of("quote_date").alias("quote_date"),
        "item_id",
        region_lenient("region").alias("region"),
        price_of("price").cast("double").alias("price"),
        F.when(weight.rlike(WEIGHT_PATTERN), weight.try_cast("double")).alias("weight"),
    ).dropna(subset=list(ITEM_KEYS))
    usable = F.col("price").isNotNull() & (F.col("weight") > 0)
    items = parsed.groupBy(*ITEM_KEYS).agg(
        F.sum(F.when(usable, F.col("price") * F.col("weight"))).alias("value"),
        F.sum(F.when(usable, F.col("weight"))).alias("weight"),
    )
    return label_categories(items, item_classes, category_codes).groupBy(*CATEGORY_KEYS).agg(
        F.try_divide(F.sum("value"), F.sum("weight")).alias("price"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"),
    )


def regional_price_levels(quotes: DataFrame) -> DataFrame:
    """Each region's price level among the regions of a month, 100 on average.

    Two regions are compared over the items that both have, by the geometric mean of the
    price ratios; a level is the geometric mean over all regions compared with, itself included.
    """
    means = item_means_lenient(quotes).where((F.col("price") > 0) & F.col("region").isin(PLACES))
    # At most one entry per region, so an item's list stays short.
    shelves = means.groupBy("quote_date", "item_id").agg(F.collect_list(F.struct("region", F.ln("price").alias("log"))).alias("shelf"))
    pairs = shelves.select("quote_date", "shelf", F.inline("shelf")).select(
        "quote_date", "region", "log", F.explode("shelf").alias("other")
    )
    ratios = pairs.groupBy("quote_date", "region", "other.region").agg(F.avg(F.col("log") - F.col("other.log")).alias("ratio"))
    return ratios.toDF("quote_date", "region", "other", "ratio").groupBy("quote_date", "region").agg(
        (100 * F.exp(F.avg("ratio"))).alias("price_level"), F.count("*").alias("compared")
    )


def category_price_revisions(quotes: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Category prices as first released and as they are now, with the latest divided by the first.

    A month is first released at the end of the month after it (UTC), from what had landed by then.
    """
    release = F.timestamp_seconds(F.unix_date(F.add_months(month_of("quote_date"), 2)) * F.lit(86400))

    def prices(rows: DataFrame, name: str) -> DataFrame:
        return category_prices(current_quotes(rows), item_classes, category_codes).withColumnRenamed("price", name)

    first = prices(quotes.where(F.col("loaded_at") < release), "first_price")
    both = first.join(prices(quotes, "latest_price"), list(CATEGORY_KEYS), "full")
    return both.withColumn("revision", F.try_divide("latest_price", "first_price"))


# Jobs runnable from a session and a data folder.


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_quotes(spark, data_dir), read_table(spark, data_dir, "item_classes"), read_table(spark, data_dir, "category_codes")


def run_category_rollup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rollup_prices(*_inputs(spark, data_dir))


def run_weighted_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_category_prices(*_inputs(spark, data_dir))


def run_regional_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_price_levels(read_quotes(spark, data_dir))


def run_category_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_revisions(*_inputs(spark, data_dir))
