"""Item means: the first aggregation of both price flows.

A group is one item in one region in one month. Means are exact decimal means
of the parsed prices (sum over count), so results do not depend on partitioning
or summation order. Spark aggregates partially before the shuffle, so a hot
item costs one partial row per map task, not one row per quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import harmonise_price_region, month_of, price_of, region_lenient, region_strict

ITEM_KEYS = ("quote_date", "item_id", "region")


def exact_mean(price: Column | str) -> Column:
    """Exact mean of the non-null decimal prices as a double; null when there are none."""
    p = F.col(price) if isinstance(price, str) else price
    return F.try_divide(F.sum(p), F.count(p)).cast("double")


def steady_mean(value: Column | str) -> Column:
    """Mean of doubles summed as decimals with 10 places, so it does not depend on summation order."""
    v = F.col(value) if isinstance(value, str) else value
    return exact_mean(v.cast("decimal(38,10)"))


def penny_mean(price: Column | str) -> Column:
    """Exact mean rounded to 2 places, halves away from zero, as ``decimal(38,2)``."""
    p = F.col(price) if isinstance(price, str) else price
    return F.round(F.try_divide(F.sum(p), F.count(p)), 2)


def parse_strict(quotes: DataFrame) -> DataFrame:
    """Typed quotes of the item flow: only codes written exactly 1..13 keep their row."""
    return quotes.select(
        month_of("quote_date").alias("quote_date"),
        F.col("item_id"),
        region_strict("region").alias("region"),
        price_of("price").alias("price"),
    ).where(F.col("region").isNotNull())


def parse_lenient(quotes: DataFrame, harmonise: bool = False) -> DataFrame:
    """Typed quotes of the category flow: codes read as integers, unknown codes kept, null keys dropped."""
    region = region_lenient("region")
    if harmonise:
        region = harmonise_price_region(region)
    return quotes.select(
        month_of("quote_date").alias("quote_date"),
        F.col("item_id"),
        region.alias("region"),
        price_of("price").alias("price"),
    ).where(
        F.col("quote_date").isNotNull() & F.col("item_id").isNotNull() & F.col("region").isNotNull()
    )


def item_means_strict(quotes: DataFrame, keep_decimal: bool = False) -> DataFrame:
    """Item means rounded to pennies in known regions; a null month is its own group."""
    price = penny_mean("price")
    if not keep_decimal:
        price = price.cast("double")
    return parse_strict(quotes).groupBy(*ITEM_KEYS).agg(price.alias("price"))


def item_means_lenient(quotes: DataFrame, harmonise: bool = False) -> DataFrame:
    """Unrounded item means, keeping unknown region codes as text."""
    return (
        parse_lenient(quotes, harmonise=harmonise)
        .groupBy(*ITEM_KEYS)
        .agg(exact_mean("price").alias("price"))
    )


def item_price_spread(quotes: DataFrame) -> DataFrame:
    """Count, lowest and highest shop price behind each lenient item mean."""
    return (
        parse_lenient(quotes)
        .groupBy(*ITEM_KEYS)
        .agg(
            F.count("price").alias("prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("prices") > 0)
    )
