"""Labelling items with classification codes, categories and product labels.

The mappers are small lookups. Each is reduced to distinct, non-null key/value
pairs before joining, so a repeated mapper row cannot weigh an item twice, and
the reduced lookup is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import broadcast_if_small


def item_codes(item_classes: DataFrame) -> DataFrame:
    """Distinct (item_id, coicop4_id) pairs with both present."""
    return (
        item_classes.select("item_id", "coicop4_id")
        .where(F.col("item_id").isNotNull() & F.col("coicop4_id").isNotNull())
        .distinct()
    )


def code_descs(category_codes: DataFrame) -> DataFrame:
    """Distinct (coicop4_id, desc) pairs; a code listed at several levels counts once."""
    return (
        category_codes.select("coicop4_id", "desc")
        .where(F.col("coicop4_id").isNotNull() & F.col("desc").isNotNull())
        .distinct()
    )


def item_categories(item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """(item_id, coicop4_id, desc): one row per distinct code of an item that has a category."""
    return item_codes(item_classes).join(F.broadcast(code_descs(category_codes)), "coicop4_id")


def label_categories(item_means: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Attach each distinct category of an item to its means; unmatched items drop out."""
    lookup = broadcast_if_small(item_categories(item_classes, category_codes))
    return item_means.join(lookup, "item_id")


def classify_all_matches(item_means: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Left-join item means to every mapper row: repeated or conflicting rows repeat the mean."""
    classes = broadcast_if_small(item_classes.select("item_id", "coicop4_id"))
    codes = broadcast_if_small(category_codes.select("coicop4_id", "desc", "cat"))
    return (
        item_means.join(classes, "item_id", "left")
        .join(codes, "coicop4_id", "left")
        .select("quote_date", "item_id", "region", "price", "coicop4_id", "desc", "cat")
    )


def item_products(product_labels: DataFrame) -> DataFrame:
    """One product label per item: the least non-null label in code-point order."""
    return (
        product_labels.where(F.col("desc").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.min("desc").alias("product"))
    )
