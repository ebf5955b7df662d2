"""The item flow: monthly mean price per item and region, and its change.

Quotes are cleaned with the strict region decoder (unknown codes dropped),
averaged per month, item and region and rounded to pennies, labelled with a
product, and compared with the previous observed month of the same series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.changes import with_previous_price
from pricelens.operators.classification import item_products
from pricelens.operators.joins import broadcast_if_small
from pricelens.operators.means import item_means_lenient, item_means_strict, item_price_spread
from pricelens.operators.series import carry_forward, series_gaps
from pricelens.session import run_folder
from pricelens.sources.tables import read_quotes, read_table

ITEM_CHANGE_COLUMNS = ("quote_date", "item_id", "product", "region", "price", "prev_price", "price_diff")


def item_price_changes(quotes: DataFrame, product_labels: DataFrame) -> DataFrame:
    """Penny-rounded item means with product label, previous observed price and change.

    Means stay decimal through the window, so the change of two penny values is
    exact before it becomes a double.
    """
    means = item_means_strict(quotes, keep_decimal=True)
    products = broadcast_if_small(item_products(product_labels))
    labelled = means.join(products, "item_id", "left")
    changes = with_previous_price(labelled, ["region", "item_id"])
    return changes.select(
        "quote_date",
        "item_id",
        "product",
        "region",
        F.col("price").cast("double").alias("price"),
        F.col("prev_price").cast("double").alias("prev_price"),
        F.col("price_diff").cast("double").alias("price_diff"),
    )


# Catalog name of the written item changes.
ITEM_CHANGES_TABLE = "item_changes"


def write_item_changes(changes: DataFrame, path: str, table: str = ITEM_CHANGES_TABLE) -> DataFrame:
    """Write the item changes at ``path`` as the catalog table ``table`` and read them back."""
    changes.write.mode("overwrite").option("path", path).saveAsTable(table)
    return changes.sparkSession.read.parquet(path)


# Jobs runnable from a session and a data folder.


def run_clean_quotes_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_means_strict(read_quotes(spark, data_dir))


def run_clean_quotes_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_means_lenient(read_quotes(spark, data_dir))


def run_item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item changes, write them as table ``item_changes`` and return the written rows."""
    changes = item_price_changes(read_quotes(spark, data_dir), read_table(spark, data_dir, "product_labels"))
    path = run_folder(spark, "item_changes")
    write_item_changes(changes, path)
    return spark.table(ITEM_CHANGES_TABLE)


def run_item_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_price_spread(read_quotes(spark, data_dir))


def run_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_gaps(item_means_strict(read_quotes(spark, data_dir)))


def run_carry_forward_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return carry_forward(item_means_strict(read_quotes(spark, data_dir)))
