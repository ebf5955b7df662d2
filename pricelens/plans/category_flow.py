"""The category flow: mean price per month, region and spending category.

Quotes become unrounded item means (lenient regions), each item mean is
labelled with every distinct category of the item, and the category price is
the plain mean of its item means, so every item weighs the same whatever its
number of quotes. Views over the result (series, rankings, exports) live here
too, since they all start from the category prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.changes import with_previous_price
from pricelens.operators.classification import classify_all_matches, label_categories
from pricelens.operators.means import item_means_lenient, steady_mean
from pricelens.session import run_folder
from pricelens.sources.csv_sink import read_csv, write_csv
from pricelens.sources.tables import read_quotes, read_table

CATEGORY_KEYS = ("quote_date", "region", "desc")

CATEGORY_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("quote_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("desc", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# Headers of a per-category export, as shown to a viewer.
EXPORT_HEADERS = ("Quote Date", "Region", "Category", "Price")


def category_prices_from_means(item_means: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Plain mean of item means per (quote_date, region, desc), independent of summation order."""
    labelled = label_categories(item_means, item_classes, category_codes)
    return labelled.groupBy(*CATEGORY_KEYS).agg(steady_mean("price").alias("price"))


def category_prices(
    quotes: DataFrame,
    item_classes: DataFrame,
    category_codes: DataFrame,
    harmonise: bool = False,
) -> DataFrame:
    """Category prices from raw quotes; ``harmonise`` pools the northern regions into North first."""
    means = item_means_lenient(quotes, harmonise=harmonise)
    return category_prices_from_means(means, item_classes, category_codes)


def classify_items(quotes: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Lenient item means labelled with every mapper match (code, description, level)."""
    return classify_all_matches(item_means_lenient(quotes), item_classes, category_codes)


def category_price_changes(prices: DataFrame) -> DataFrame:
    """Previous observed category price per region and category, and the unrounded change."""
    return with_previous_price(prices, ["region", "desc"]).select(
        *CATEGORY_KEYS, "price", "prev_price", "price_diff"
    )


def distinct_categories(prices: DataFrame) -> DataFrame:
    """Categories having at least one row, text kept exactly."""
    return prices.select(F.col("desc").alias("category")).distinct()


def regional_series(prices: DataFrame) -> DataFrame:
    """Per category and region, the ordered list of (quote_date, price); gaps stay gaps."""
    return prices.groupBy(F.col("desc").alias("category"), "region").agg(
        F.sort_array(F.collect_list(F.struct("quote_date", "price"))).alias("series")
    )


def default_category(prices: DataFrame) -> DataFrame:
    """The first row of the prices ordered by quote_date, region, desc; none when empty."""
    first = prices.agg(F.min(F.struct("quote_date", "region", "desc")).alias("first"))
    return first.where(F.col("first").isNotNull()).select(
        F.col("first.desc").alias("category"),
        F.col("first.quote_date").alias("first_month"),
        F.col("first.region").alias("first_region"),
    )


def dearest_regions(prices: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` regions by category price per category and month, ties by region text."""
    w = Window.partitionBy("quote_date", "desc").orderBy(F.col("price").desc(), F.col("region").asc())
    return (
        prices.where(F.col("price").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("quote_date", "desc", F.col("rank").cast("int"), "region", "price")
    )


def display_headers(df: DataFrame) -> DataFrame:
    """Column names as shown to a viewer: title case, underscores as spaces (``quote_date`` -> ``Quote Date``)."""
    return df.toDF(*[c.title().replace("_", " ") for c in df.columns])


def category_view(prices: DataFrame, category: str | None = None) -> DataFrame:
    """One category's monthly regional prices with display headers.

    ``category`` is matched exactly (case and blanks count); when None, the default
    category (first in quote_date, region, desc order) is shown, as a viewer opens.
    """
    if category is None:
        first = default_category(prices).select("category")
        chosen = prices.join(F.broadcast(first), prices["desc"] == first["category"], "left_semi")
    else:
        chosen = prices.where(F.col("desc") == F.lit(category))
    view = chosen.select("quote_date", "region", F.col("desc").alias("category"), "price")
    return display_headers(view)


def write_category_prices(prices: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the prices as one headed CSV file ordered by quote_date, region, desc.

    Category prices hold one row per month, region and category, bounded by the
    calendar and the classification rather than by the number of quotes, so a single
    file stays small at any scale.
    """
    write_csv(prices.select(*CATEGORY_KEYS, "price"), path, order_by=CATEGORY_KEYS, single_file=True)


def read_category_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read written category prices back with their fixed schema."""
    return read_csv(spark, path, CATEGORY_PRICES_SCHEMA)


def export_by_category(spark: SparkSession, prices: DataFrame, path: str) -> DataFrame:
    """Write one headed UTF-8 CSV file per category in one job, then summarise the exports.

    The exports are folders keyed by a copy of the category (one file each), so the
    file keeps all four display columns. The summary is read back from the written files.
    """
    display = prices.select(
        F.col("quote_date").alias(EXPORT_HEADERS[0]),
        F.col("region").alias(EXPORT_HEADERS[1]),
        F.col("desc").alias(EXPORT_HEADERS[2]),
        F.col("price").alias(EXPORT_HEADERS[3]),
        F.col("desc").alias("category_key"),
    )
    # A category holds one row per month and region, so one task can write each export whole.
    clustered = display.repartition("category_key").sortWithinPartitions(
        "category_key", EXPORT_HEADERS[0], EXPORT_HEADERS[1]
    )
    write_csv(clustered, path, partition_by=["category_key"])
    schema = T.StructType(
        [
            T.StructField(EXPORT_HEADERS[0], T.DateType()),
            T.StructField(EXPORT_HEADERS[1], T.StringType()),
            T.StructField(EXPORT_HEADERS[2], T.StringType()),
            T.StructField(EXPORT_HEADERS[3], T.DoubleType()),
        ]
    )
    written = read_csv(spark, path, schema)
    return written.groupBy(F.col(EXPORT_HEADERS[2]).alias("category")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(EXPORT_HEADERS[0]).alias("first_month"),
        F.max(EXPORT_HEADERS[0]).alias("last_month"),
    )


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_quotes(spark, data_dir),
        read_table(spark, data_dir, "item_classes"),
        read_table(spark, data_dir, "category_codes"),
    )


def category_prices_at(spark: SparkSession, data_dir: str, harmonise: bool = False) -> DataFrame:
    """Category prices of the tables in ``data_dir`` (lazy, nothing written)."""
    return category_prices(*_inputs(spark, data_dir), harmonise=harmonise)


# Jobs runnable from a session and a data folder.


def run_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category prices, hand them off as ordered CSV, and return the written rows."""
    path = run_folder(spark, "category_prices")
    write_category_prices(category_prices_at(spark, data_dir), path)
    return read_category_prices(spark, path)


def run_write_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category prices as CSV twice (the second replaces the first) and read them back."""
    path = run_folder(spark, "category_prices_csv")
    prices = category_prices_at(spark, data_dir)
    write_category_prices(prices, path)
    write_category_prices(prices, path)
    return read_category_prices(spark, path)


def run_classify_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_items(*_inputs(spark, data_dir))


def run_harmonised_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_prices_at(spark, data_dir, harmonise=True)


def run_category_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_changes(category_prices_at(spark, data_dir))


def run_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_categories(category_prices_at(spark, data_dir))


def run_regional_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_series(category_prices_at(spark, data_dir))


def run_default_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return default_category(category_prices_at(spark, data_dir))


def run_dearest_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dearest_regions(category_prices_at(spark, data_dir))


def run_category_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default category's table, read back from the written category prices as a viewer reads it."""
    path = run_folder(spark, "category_view")
    write_category_prices(category_prices_at(spark, data_dir), path)
    return category_view(read_category_prices(spark, path))


def run_export_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_by_category(spark, category_prices_at(spark, data_dir), run_folder(spark, "category_exports"))
