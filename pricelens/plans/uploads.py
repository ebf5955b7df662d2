"""Jobs over the stored upload files: layouts, raw scans, typed ingest, and both price flows from the files on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans.category_flow import category_prices, read_category_prices, write_category_prices
from pricelens.plans.item_flow import item_price_changes
from pricelens.session import run_folder
from pricelens.sources.tables import read_table
from pricelens.sources.upload_files import (
    file_layouts,
    ingest_quote_files,
    quote_lines,
    scan_directory,
    scan_month_range,
    upload_folders,
)

# Months covered by the registered range scan.
SCAN_FIRST_MONTH = "202001"
SCAN_LAST_MONTH = "202312"


def run_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_layouts(read_table(spark, data_dir, "quote_files"))


def run_scan_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_month_range(read_table(spark, data_dir, "quote_files"), SCAN_FIRST_MONTH, SCAN_LAST_MONTH)


def run_scan_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every upload folder on its own (files directly inside it), together in one job."""
    files = read_table(spark, data_dir, "quote_files")
    return scan_directory(files, upload_folders(files))


def run_ingest_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_quote_files(spark, read_table(spark, data_dir, "quote_files"), run_folder(spark, "ingest"))


def run_category_prices_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category prices of the stored upload files, handed off as ordered CSV and read back."""
    quotes = quote_lines(read_table(spark, data_dir, "quote_files"))
    path = run_folder(spark, "category_prices_from_files")
    prices = category_prices(quotes, read_table(spark, data_dir, "item_classes"), read_table(spark, data_dir, "category_codes"))
    write_category_prices(prices, path)
    return read_category_prices(spark, path)


def run_item_price_changes_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = quote_lines(read_table(spark, data_dir, "quote_files"))
    return item_price_changes(quotes, read_table(spark, data_dir, "product_labels"))
