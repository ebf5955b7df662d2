"""Statistical summaries of the quotes: quantiles, distinct shops, heavy hitters,
robust means and the chained category index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.index import chained_index
from pricelens.operators.means import item_means_lenient
from pricelens.operators.robust import trimmed_item_means
from pricelens.operators.sketches import approx_price_quantiles, heavy_hitter_items
from pricelens.plans.category_flow import category_prices_from_means
from pricelens.sources.tables import read_quotes, read_table

# Index base month and the last month reported.
INDEX_FIRST_MONTH = "202001"
INDEX_LAST_MONTH = "202312"


def run_approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_quantiles(read_quotes(spark, data_dir))


def run_heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_items(read_quotes(spark, data_dir))


def run_trimmed_item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed_item_means(spark, read_quotes(spark, data_dir))


def run_chained_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    classes = read_table(spark, data_dir, "item_classes")
    codes = read_table(spark, data_dir, "category_codes")
    means = item_means_lenient(read_quotes(spark, data_dir))
    pairs = category_prices_from_means(means, classes, codes).select("region", "desc")
    return chained_index(spark, means, pairs, classes, codes, INDEX_FIRST_MONTH, INDEX_LAST_MONTH)
