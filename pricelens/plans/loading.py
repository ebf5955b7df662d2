"""Landing and incremental maintenance of the quote tables.

* ``load_batches`` lands quote batches into a typed, deduplicated table,
  many batches at a time in a numbered folder, and records their ids in a ledger
  under the same number. A folder counts once its ledger entry is written, so a
  run stopped between the two simply writes that folder anew when resumed:
  nothing is lost or repeated.
* ``merge_corrections`` keeps the current quotes table (latest batch per shop,
  item and month) by merging only the months new batches touch.
* ``refresh_category_months`` recomputes category prices for the touched months only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import month_of, price_of, region_lenient, region_strict
from pricelens.operators.corrections import FILE_LINE, current_quotes, dedupe_quotes, loaded_as_of
from pricelens.operators.means import ITEM_KEYS, exact_mean
from pricelens.plans import month_table as mt
from pricelens.plans import running_means
from pricelens.plans.category_flow import CATEGORY_PRICES_SCHEMA, category_prices
from pricelens.plans.item_flow import item_price_changes
from pricelens.plans.running_sums import finished_numbers, read_numbers
from pricelens.session import run_folder
from pricelens.sources.tables import QUOTE_SCHEMA, read_quotes, read_table

CURRENT_COLUMNS = (
    "source_file",
    "line_no",
    "quote_date",
    "item_id",
    "item_desc",
    "shop_code",
    "price",
    "region",
    "batch_id",
    "loaded_at",
)

LEDGER = "_loaded_batches"

# Rows of a batch are spread over this many writers.
BATCH_WRITERS = 4

# Batches that have piled up are landed in at most this many commits, as each one reads the quotes again.
MOST_COMMITS = 4


# Typed landing of batches.


def typed_quotes(quotes: DataFrame) -> DataFrame:
    """Quote rows with parsed month and price, raw and decoded region, load columns kept."""
    return quotes.select(
        "source_file",
        "line_no",
        month_of("quote_date").alias("month"),
        "item_id",
        "item_desc",
        "shop_code",
        price_of("price").alias("price"),
        F.col("region").alias("region_code"),
        region_strict("region").alias("region"),
        "batch_id",
        "loaded_at",
    )


LANDED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_desc", T.StringType()),
        T.StructField("shop_code", T.StringType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("region_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def loaded_batch_ids(spark: SparkSession, table: str) -> DataFrame:
    """Batch ids recorded as loaded in the table's ledger (empty when none)."""
    return read_numbers(spark, f"{table}/{LEDGER}", LEDGER_SCHEMA)


def next_commit(spark: SparkSession, table: str) -> int:
    """Number of the first commit that the ledger doesn't hold."""
    return max(finished_numbers(spark, f"{table}/{LEDGER}"), default=-1) + 1


def pending_batches(spark: SparkSession, quotes: DataFrame, table: str) -> list[tuple]:
    """(batch_id, loaded_at) of the batches not yet recorded, oldest first."""
    batches = quotes.groupBy("batch_id").agg(F.max("loaded_at").alias("loaded_at"))
    todo = batches.join(loaded_batch_ids(spark, table).select("batch_id"), "batch_id", "left_anti")
    return [tuple(r) for r in todo.orderBy("loaded_at", "batch_id").collect()]


def batch_rows(quotes: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
    """Rows of the given batches, selected by a broadcast join on a small id table."""
    spark = quotes.sparkSession
    ids = spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id long")
    return quotes.join(F.broadcast(ids), "batch_id", "left_semi")


def write_batches(quotes: DataFrame, table: str, batch_ids: Sequence[int]) -> None:
    """Write the typed, deduplicated rows of ``batch_ids`` as the next commit, replacing what a stopped run left of it."""
    rows = batch_rows(quotes, batch_ids)
    bucket = F.pmod(F.xxhash64(*FILE_LINE), F.lit(BATCH_WRITERS))
    spread = rows.withColumn("_bucket", bucket).repartition("batch_id", "_bucket")
    copy_no = F.row_number().over(Window.partitionBy("batch_id", "_bucket", *FILE_LINE).orderBy(F.lit(1)))
    distinct = spread.withColumn("_copy", copy_no).where(F.col("_copy") == 1)
    landed = typed_quotes(distinct).select(*LANDED_SCHEMA.names)
    landed.write.mode("overwrite").parquet(f"{table}/number={next_commit(quotes.sparkSession, table)}")


def record_batches(spark: SparkSession, table: str, batches: Sequence[tuple]) -> None:
    """Record (batch_id, loaded_at) of the batches written last in the table's ledger."""
    entries = spark.createDataFrame(batches, "batch_id long, loaded_at timestamp").withColumn("recorded_at", F.current_timestamp())
    entries.coalesce(1).write.mode("overwrite").parquet(f"{table}/{LEDGER}/number={next_commit(spark, table)}")


def load_batches(
    spark: SparkSession,
    quotes: DataFrame,
    table: str,
    batches_per_commit: int | None = None,
    max_commits: int | None = None,
) -> int:
    """Land every batch not yet in the ledger, oldest first; returns the number of commits made.

    Pending batches are listed once. A commit takes 1024 of them by default, or more if this would
    make over MOST_COMMITS commits. ``max_commits`` stops early (as an interrupted run would); a later
    call resumes.
    """
    pending = pending_batches(spark, quotes, table)
    batches_per_commit = batches_per_commit or max(1024, -(-len(pending) // MOST_COMMITS))
    chunks = [pending[k : k + batches_per_commit] for k in range(0, len(pending), batches_per_commit)][:max_commits]
    for chunk in chunks:
        write_batches(quotes, table, [batch for batch, _ in chunk])
        record_batches(spark, table, chunk)
    return len(chunks)


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """The landed quotes table, as far as the ledger records it."""
    return read_numbers(spark, table, LANDED_SCHEMA, before=next_commit(spark, table)).select(*LANDED_SCHEMA.names)


# Current quotes (corrections merged).

CURRENT_SCHEMA = T.StructType([QUOTE_SCHEMA[c] for c in CURRENT_COLUMNS])


def _with_month_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn(mt.MONTH_KEY, F.date_format(month_of("quote_date"), "yyyyMM"))


# Rows of one month per item bucket of the current quotes table, and the most buckets.
ROWS_PER_BUCKET = 20_000_000
MAX_BUCKETS = 256
# Each folder is written by this many tasks at most, which share its items and shops.
WRITERS = 4
ITEM_BUCKET = "item_bucket"
BUCKETED_SCHEMA = T.StructType(list(CURRENT_SCHEMA.fields) + [T.StructField(ITEM_BUCKET, T.IntegerType())])


def _bucket_count(update: DataFrame) -> int:
    """Item buckets for a new table: about ROWS_PER_BUCKET rows per month and bucket.

    Months are taken as the calendar span of the update (one pass, no distinct count).
    """
    month = F.to_date(F.col(mt.MONTH_KEY), "yyyyMM")
    stats = update.agg(
        F.count(F.lit(1)).alias("rows"), F.min(month).alias("lo"), F.max(month).alias("hi")
    ).first()
    months = 1
    if stats["lo"] is not None:
        lo, hi = stats["lo"], stats["hi"]
        months = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
    per_month = (stats["rows"] or 0) / months
    return int(min(MAX_BUCKETS, max(1, -(-per_month // ROWS_PER_BUCKET))))


def merge_corrections(spark: SparkSession, quotes: DataFrame, table: str) -> list[str | None] | None:
    """Merge quote rows into the current quotes table; returns the touched month keys (None: all).

    The table is partitioned by month and by a bucket of item_id (a logical key never
    spans buckets), so a small late or resend batch rewrites only the folders of the
    items it touches. The bucket count is chosen from the first load and recorded
    with the table.
    """
    update = _with_month_key(quotes.select(*CURRENT_COLUMNS))
    layout = mt.read_layout(spark, table)
    if layout is None:
        layout = {ITEM_BUCKET: _bucket_count(update)}
        mt.write_layout(spark, table, layout)
        exists = False
    else:
        exists = True
    bucket = F.pmod(F.xxhash64("item_id"), F.lit(layout[ITEM_BUCKET])).cast("int")
    keyed = update.withColumn(ITEM_BUCKET, bucket)

    def resolve(rows: DataFrame) -> DataFrame:
        writer = F.pmod(F.xxhash64("item_id", "shop_code"), F.lit(WRITERS))
        return current_quotes(rows.withColumn("_writer", writer), (mt.MONTH_KEY, ITEM_BUCKET, "_writer")).drop("_writer")

    return mt.merge_months(spark, table, keyed, resolve, BUCKETED_SCHEMA, sub_partition=ITEM_BUCKET, exists=exists)


def read_current(spark: SparkSession, table: str, months: list[str | None] | None = None) -> DataFrame:
    """Current quotes of the given months (all months for None), raw columns in order."""
    stored = mt.read_month_table(spark, table, BUCKETED_SCHEMA).where(mt.month_filter(months))
    return stored.select(*CURRENT_COLUMNS)


def means_from_current(current: DataFrame) -> DataFrame:
    """Lenient item means with the number of prices and the latest load time per key."""
    parsed = current.select(
        month_of("quote_date").alias("quote_date"),
        "item_id",
        region_lenient("region").alias("region"),
        price_of("price").alias("price"),
        "loaded_at",
    ).where(F.col("quote_date").isNotNull() & F.col("item_id").isNotNull() & F.col("region").isNotNull())
    return parsed.groupBy(*ITEM_KEYS).agg(
        exact_mean("price").alias("price"),
        F.count("price").alias("quotes"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


# Category prices refreshed for touched months.


def refresh_category_months(
    spark: SparkSession,
    quotes: DataFrame,
    item_classes: DataFrame,
    category_codes: DataFrame,
    output: str,
    watermark,
    state: str,
) -> list[str | None]:
    """Rewrite category prices for the months of rows loaded after ``watermark``.

    Each touched month is recomputed from all of its quote rows, so the output
    equals a full recomputation whenever the earlier output was complete up to the
    watermark. The new watermark (latest loaded_at seen) is stored in ``state``
    after the write succeeds.
    """
    wm = F.lit(watermark).cast("timestamp")
    fresh = quotes.where(F.col("loaded_at") > wm)
    months = [
        r[0]
        for r in fresh.select(F.date_format(month_of("quote_date"), "yyyyMM").alias("m"))
        .where(F.col("m").isNotNull())
        .distinct()
        .collect()
    ]
    if months:
        month_rows = quotes.where(F.date_format(month_of("quote_date"), "yyyyMM").isin(*months))
        prices = category_prices(month_rows, item_classes, category_codes)
        mt.replace_months(spark, output, prices.withColumn(mt.MONTH_KEY, mt.month_key("quote_date")), months)
    new_mark = quotes.agg(F.max("loaded_at").alias("watermark"))
    new_mark.coalesce(1).write.mode("overwrite").parquet(state)
    return months


def read_category_output(spark: SparkSession, output: str) -> DataFrame:
    return mt.read_month_table(spark, output, CATEGORY_PRICES_SCHEMA).drop(mt.MONTH_KEY)


# Views over current quotes.


def category_prices_current(quotes: DataFrame, item_classes: DataFrame, category_codes: DataFrame) -> DataFrame:
    return category_prices(current_quotes(quotes), item_classes, category_codes)


def item_price_changes_current(quotes: DataFrame, product_labels: DataFrame) -> DataFrame:
    return item_price_changes(current_quotes(quotes), product_labels)


def category_prices_as_of(quotes: DataFrame, item_classes: DataFrame, category_codes: DataFrame, as_of=None) -> DataFrame:
    """Category prices from the quotes landed by ``as_of`` (now when None), corrections applied."""
    bound = F.current_timestamp() if as_of is None else as_of
    return category_prices(current_quotes(loaded_as_of(quotes, bound)), item_classes, category_codes)


# Jobs runnable from a session and a data folder.


def run_dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_quotes(read_quotes(spark, data_dir))


def run_apply_quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all quote rows into a new current quotes table and return its rows."""
    table = run_folder(spark, "current_quotes")
    merge_corrections(spark, read_quotes(spark, data_dir), table)
    return read_current(spark, table)


def run_load_quote_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    table = run_folder(spark, "landed_quotes")
    load_batches(spark, read_quotes(spark, data_dir), table)
    return read_landed(spark, table)


def run_upsert_item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item means over current quotes, every landed batch applied to their running sums."""
    folder = run_folder(spark, "item_means")
    running_means.apply_pending(read_quotes(spark, data_dir), folder)
    return running_means.current_means(spark, folder)


# Watermark used by the registered refresh: rows landed after it are treated as new.
REFRESH_WATERMARK = "2022-01-01 00:00:00"


def run_incremental_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the output complete up to a watermark, then refresh the months touched after it."""
    folder = run_folder(spark, "category_refresh")
    quotes = read_quotes(spark, data_dir)
    classes = read_table(spark, data_dir, "item_classes")
    codes = read_table(spark, data_dir, "category_codes")
    wm = F.lit(REFRESH_WATERMARK).cast("timestamp")
    earlier = category_prices(quotes.where(F.col("loaded_at") <= wm), classes, codes)
    (
        earlier.withColumn(mt.MONTH_KEY, mt.month_key("quote_date"))
        .write.mode("overwrite")
        .partitionBy(mt.MONTH_KEY)
        .parquet(f"{folder}/output")
    )
    refresh_category_months(spark, quotes, classes, codes, f"{folder}/output", REFRESH_WATERMARK, f"{folder}/watermark")
    return read_category_output(spark, f"{folder}/output")


def run_category_prices_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_prices_current(
        read_quotes(spark, data_dir), read_table(spark, data_dir, "item_classes"), read_table(spark, data_dir, "category_codes")
    )


def run_item_price_changes_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_price_changes_current(read_quotes(spark, data_dir), read_table(spark, data_dir, "product_labels"))


def run_category_prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category prices as they stand now (every landed batch counts)."""
    return category_prices_as_of(
        read_quotes(spark, data_dir), read_table(spark, data_dir, "item_classes"), read_table(spark, data_dir, "category_codes")
    )
