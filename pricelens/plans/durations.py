"""How long shop prices last, estimated from spells that can be cut off at the end of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions import month_of, price_of
from pricelens.operators.classification import item_categories
from pricelens.operators.corrections import current_quotes
from pricelens.operators.joins import broadcast_if_small
from pricelens.sources.tables import read_quotes, read_table

SERIES = ("item_id", "shop_code")


def price_spells(quotes: DataFrame) -> DataFrame:
    """(item_id, shop_code, months, ended): runs of calendar months in which a shop's price of an item is known and the same.

    Only runs whose preceding month is known count, as the start of others is unknown. ``ended`` is
    false where the month after the run isn't known. A month with differing prices isn't known.
    """
    # a shop's prices of an item stay together from here on, so one shuffle does for all steps
    whole = quotes.where(month_of("quote_date").isNotNull()).dropna(subset=SERIES)
    rows = current_quotes(whole, SERIES).select(month_of("quote_date").alias("date"), *SERIES, price_of("price").alias("price"))
    month = F.year("date") * 12 + F.month("date")
    amounts = rows.dropna().groupBy(*SERIES, month.alias("month")).agg(F.min("price").alias("price"), F.max("price").alias("highest"))
    in_order = Window.partitionBy(*SERIES).orderBy("month")
    known = amounts.where("price = highest").select(
        *SERIES, "month", "price",
        (F.lag("month").over(in_order) == F.col("month") - 1).alias("follows"),
        (F.lead("month").over(in_order) == F.col("month") + 1).alias("goes_on"),
        F.lag("price").over(in_order).alias("before"),
    ).fillna(False, ["follows", "goes_on"])
    starts = ~F.col("follows") | (F.col("price") != F.col("before"))
    spells = known.withColumn("spell", F.sum(F.when(starts, 1).otherwise(0)).over(in_order))
    return (
        spells.groupBy(*SERIES, "spell")
        .agg(F.count("*").cast("int").alias("months"), F.min_by("follows", "month").alias("start_known"), F.max_by("goes_on", "month").alias("ended"))
        .where("start_known")
        .drop("spell", "start_known")
    )


def price_durations(quotes: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """(desc, months, at_risk, changed, survival) for every length up to a category's longest spell.

    ``at_risk`` counts spells of that length or more, ``changed`` those that end in a change right then;
    ``survival`` is the estimated share of prices that last longer.
    """
    lengths = price_spells(quotes).groupBy("item_id", "months").agg(F.count("*").alias("spells"), F.count_if("ended").alias("changed"))
    lookup = broadcast_if_small(item_categories(item_classes, category_codes))
    counted = lengths.join(lookup, "item_id").groupBy("desc", "months").agg(F.sum("spells").alias("spells"), F.sum("changed").alias("changed"))
    every = counted.groupBy("desc").agg(F.explode(F.sequence(F.lit(1), F.max("months"))).alias("months"))
    by_length = Window.partitionBy("desc").orderBy("months")
    rows = every.join(counted, ["desc", "months"], "left").fillna(0, ["spells", "changed"])
    at_risk = rows.withColumn("at_risk", F.sum("spells").over(by_length.rowsBetween(0, Window.unboundedFollowing)))
    return at_risk.select("desc", "months", "at_risk", "changed", F.product(1 - F.col("changed") / F.col("at_risk")).over(by_length).alias("survival"))


def run_price_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the current shop prices last, by category."""
    return price_durations(read_quotes(spark, data_dir), read_table(spark, data_dir, "item_classes"), read_table(spark, data_dir, "category_codes"))
