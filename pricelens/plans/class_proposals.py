"""Codes that quoted items without a class should get, found by respelled ids or shared descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.classification import item_codes
from pricelens.operators.joins import broadcast_if_small
from pricelens.sources.tables import read_quotes, read_table


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def id_spelling(item_id: str) -> Column:
    """An id without outer white space and without one closing ``.0``; leading zeros stay."""
    return F.regexp_replace(_stripped(F.col(item_id)), r"\.0$", "")


def plain_description(item_desc: str) -> Column:
    """A description in lower case, with single blanks inside and none around."""
    return F.lower(F.regexp_replace(_stripped(F.col(item_desc)), r"\s+", " "))


def class_proposals(quotes: DataFrame, item_classes: DataFrame) -> DataFrame:
    """(item_id, expected_codes, basis) of every quoted item that has no code of its own.

    The codes of respelled ids come first (basis ``item_id``), then those of items with one of
    its descriptions (``item_desc``); an item with neither has an empty list (``none``).
    """
    codes = item_codes(item_classes)
    quoted = quotes.where(F.col("item_id").isNotNull()).select("item_id", plain_description("item_desc").alias("plain")).distinct()
    unclassed = quoted.join(codes, "item_id", "left_anti").withColumn("spelling", id_spelling("item_id"))
    by_id = codes.groupBy(id_spelling("item_id").alias("spelling")).agg(F.collect_set("coicop4_id").alias("id_codes"))
    described = item_classes.where("coicop4_id is not null and item_desc is not null")
    by_desc = described.select(plain_description("item_desc").alias("plain"), F.col("coicop4_id").alias("desc_code")).distinct()
    found = (
        unclassed.join(broadcast_if_small(by_id), "spelling", "left")
        .join(broadcast_if_small(by_desc), "plain", "left")
        .groupBy("item_id")
        .agg(F.first("id_codes", ignorenulls=True).alias("id_codes"), F.collect_set("desc_code").alias("desc_codes"))
    )
    return found.select(
        "item_id",
        F.sort_array(F.coalesce("id_codes", "desc_codes")).alias("expected_codes"),
        F.when(F.col("id_codes").isNotNull(), "item_id").when(F.size("desc_codes") > 0, "item_desc").otherwise("none").alias("basis"),
    )


def run_class_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_proposals(read_quotes(spark, data_dir), read_table(spark, data_dir, "item_classes"))
