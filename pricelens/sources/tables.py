"""Fixed schemas and readers for the landed tables.

Each table is read with its declared schema, never by inference, so a quote
field that is text stays text and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

# Landed price quotes: every quote field is raw text; the load columns are typed.
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("quote_date", _S),
        T.StructField("item_id", _S),
        T.StructField("item_desc", _S),
        T.StructField("validity", _S),
        T.StructField("shop_code", _S),
        T.StructField("shop_type", _S),
        T.StructField("price", _S),
        T.StructField("indicator_box", _S),
        T.StructField("stratum_weight", _S),
        T.StructField("region", _S),
        T.StructField("source_file", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

QUOTE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", _S),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("content", _S),
    ]
)

LABELLED_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("quote_date", _S),
        T.StructField("item_id", _S),
        T.StructField("item_desc", _S),
        T.StructField("price", T.DoubleType()),
        T.StructField("region", _S),
        T.StructField("shop_code", _S),
    ]
)

PRODUCT_LABELS_SCHEMA = T.StructType([T.StructField("item_id", _S), T.StructField("desc", _S)])

ITEM_CLASSES_SCHEMA = T.StructType(
    [
        T.StructField("item_id", _S),
        T.StructField("item_desc", _S),
        T.StructField("coicop4_id", _S),
        T.StructField("framework_year", T.IntegerType()),
    ]
)

CATEGORY_CODES_SCHEMA = T.StructType(
    [T.StructField("coicop4_id", _S), T.StructField("desc", _S), T.StructField("cat", _S)]
)

REGION_BOUNDARIES_SCHEMA = T.StructType(
    [
        T.StructField("nuts_id", _S),
        T.StructField("levl_code", T.IntegerType()),
        T.StructField("cntr_code", _S),
        T.StructField("nuts_name", _S),
        T.StructField("geometry", T.BinaryType()),
        T.StructField("crs", _S),
    ]
)

BOUNDARY_FILES_SCHEMA = T.StructType([T.StructField("file_path", _S), T.StructField("content", T.BinaryType())])

SCHEMAS = {
    "price_quotes": QUOTE_SCHEMA,
    "quote_files": QUOTE_FILES_SCHEMA,
    "labelled_prices": LABELLED_PRICES_SCHEMA,
    "product_labels": PRODUCT_LABELS_SCHEMA,
    "item_classes": ITEM_CLASSES_SCHEMA,
    "category_codes": CATEGORY_CODES_SCHEMA,
    "region_boundaries": REGION_BOUNDARIES_SCHEMA,
    "boundary_files": BOUNDARY_FILES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the price quotes with the fixed all-text quote schema."""
    return read_table(spark, folder, "price_quotes")
