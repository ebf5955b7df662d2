"""Streaming maintenance of the quote tables as batches land.

Quote rows (or stored upload files) arrive as files in a landing folder and
are read with Structured Streaming. Each micro-batch is applied with
``foreachBatch``:

* a *lines* table keeps one copy of every landed file line, in folders of
  neighbouring batches, so a batch delivered twice, or replayed after a restart,
  adds nothing, and only the folders of its own batches are read to find that out;
* item means and category prices are running sums: the new lines' sums are
  appended, and no earlier line is read or rewritten;
* item price changes keep the months of every series as Spark's keyed state, so
  a late month changes its own row and the next one.

The stream's checkpoint records which files each micro-batch held, and a
replayed micro-batch re-applies the same idempotent merges, so the written
tables are exactly-once across stops and restarts. No result depends on the
order in which batches arrive.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricelens.operators.classification import item_codes, item_products, label_categories
from pricelens.operators.corrections import FILE_LINE
from pricelens.operators.joins import broadcast_if_small
from pricelens.operators.means import ITEM_KEYS, parse_lenient, parse_strict
from pricelens.plans import loading
from pricelens.plans import month_table as mt
from pricelens.plans.category_flow import CATEGORY_KEYS
from pricelens.plans.quality import RULES, is_late, late_rows, rule_counts, rule_flags, rule_sums
from pricelens.plans.running_means import ITEM_SUMS
from pricelens.plans.running_sums import RunningSums, read_numbers
from pricelens.session import ship_package
from pricelens.sources.tables import QUOTE_FILES_SCHEMA, QUOTE_SCHEMA
from pricelens.sources.upload_files import parsed_lines

Handler = Callable[[DataFrame, int], None]


def quote_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Quote rows landing as Parquet files in ``landing``."""
    return spark.readStream.schema(QUOTE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def quote_files_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Stored upload files (file_path, batch_id, loaded_at, content) landing as Parquet files."""
    return (
        spark.readStream.schema(QUOTE_FILES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    )


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler: Handler) -> None:
    """Process everything available now in micro-batches, then stop; resumes from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def new_lines(batch: DataFrame, folder: str, number: int) -> DataFrame:
    """The file lines of micro-batch ``number`` that no earlier one held, kept below ``folder`` with the columns of ``batch``."""
    spark = batch.sparkSession
    schema = T.StructType([*batch.schema, T.StructField("batches", T.LongType()), T.StructField("number", T.LongType())])
    batch = batch.withColumn("batches", F.floor(F.col("batch_id") / BATCHES_PER_FOLDER))
    own = [r[0] for r in batch.select("batches").distinct().collect()]

    def stored(last: int | None = None) -> DataFrame:
        paths = [path for b in own if mt.table_exists(spark, path := f"{folder}/batches={b}")]
        if not paths:
            return spark.createDataFrame([], schema)
        lines = spark.read.schema(schema).option("basePath", folder).parquet(*paths)
        return lines.where(F.col("number") < number if last is None else F.col("number") == last)

    # dealt by line first, so that dropping copies and the join share a shuffle and a sort
    fresh = batch.repartition(*FILE_LINE).dropDuplicates(list(FILE_LINE)).join(stored().select(*FILE_LINE), list(FILE_LINE), "left_anti")
    parts = ("batches", "number")
    (
        fresh.withColumn("number", F.lit(number)).hint("rebalance", *parts)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(folder)
    )
    return stored(number).drop(*parts)


# Neighbouring batches whose lines share a folder: most batches are small files.
BATCHES_PER_FOLDER = 1000
# What means are made of, and where it was landed.
PRICE_COLUMNS = (*FILE_LINE, "batch_id", "quote_date", "item_id", "region", "price")


# Corrections.


def stream_apply_corrections(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Keep the current quotes table (latest batch per month, item and shop) as batches land."""
    table = f"{folder}/current"

    def apply(batch: DataFrame, epoch: int) -> None:
        loading.merge_corrections(spark, batch, table)

    run_until_caught_up(stream, f"{folder}/_checkpoint", apply)
    return loading.read_current(spark, table)


# Item means and category prices.


def item_sums(folder: str) -> RunningSums:
    return RunningSums(folder, "quote_date date, item_id string, region string", ITEM_SUMS)


def price_sums(parsed: DataFrame) -> DataFrame:
    """Parsed quotes as rows of running sums: their price, whether there is one, and one quote."""
    has_price = F.when(F.col("price").isNotNull(), 1).otherwise(0)
    return parsed.select(*ITEM_KEYS, F.coalesce("price", F.lit(0)).alias("total"), has_price.alias("prices"), F.lit(1).alias("quotes"))


def item_mean() -> F.Column:
    return F.try_divide("total", "prices").cast("double")


def stream_item_means(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Lenient item means over distinct file lines; each micro-batch adds to the sums of its own keys."""
    items = item_sums(f"{folder}/items")

    def apply(batch: DataFrame, number: int) -> None:
        items.add(price_sums(parse_lenient(new_lines(batch.select(*PRICE_COLUMNS), f"{folder}/lines", number))), number)

    run_until_caught_up(stream, f"{folder}/_checkpoint", apply)
    return items.totals(spark).select(*ITEM_KEYS, item_mean().alias("price"))


def stream_category_prices(
    spark: SparkSession, stream: DataFrame, item_classes: DataFrame, category_codes: DataFrame, folder: str
) -> DataFrame:
    """Category prices over distinct file lines.

    A micro-batch looks up the items it touches, takes their earlier means back from the sums of
    their categories and adds the new ones.
    """
    items = item_sums(f"{folder}/items")
    categories = RunningSums(f"{folder}/categories", "quote_date date, region string, desc string", "total decimal(38,10), prices long, items long")

    def apply(batch: DataFrame, number: int) -> None:
        items.add(price_sums(parse_lenient(new_lines(batch.select(*PRICE_COLUMNS), f"{folder}/lines", number))), number)
        touched = read_numbers(spark, f"{items.folder}/changes", items.schema, number - 1, number + 1).select(*ITEM_KEYS)
        means = [
            items.totals(spark, before, touched).select(*ITEM_KEYS, item_mean().alias("price"), F.lit(sign).alias("sign"))
            for before, sign in ((number, -1), (number + 1, 1))
        ]
        labelled = label_categories(means[0].unionByName(means[1]), item_classes, category_codes)
        value = F.coalesce(F.col("price").cast("decimal(38,10)"), F.lit(0))
        changes = labelled.select(
            *CATEGORY_KEYS,
            F.when(F.col("sign") > 0, value).otherwise(-value).alias("total"),
            F.when(F.col("price").isNotNull(), F.col("sign")).otherwise(0).alias("prices"),
            F.col("sign").alias("items"),
        )
        categories.add(changes, number)

    run_until_caught_up(stream, f"{folder}/_checkpoint", apply)
    return categories.totals(spark).select(*CATEGORY_KEYS, item_mean().alias("price"))


# Item price changes.

SERIES_MEANS = "region string, item_id string, day int, price decimal(38,2), number long"
SERIES_CHANGES = "region string, item_id string, day int, price decimal(38,2), prev_price decimal(38,2)"
# Stands for a missing month, which comes before all others.
NO_DAY = -(1 << 31)


def changed_rows(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of a group of series that new means change: their own months and the ones that follow these.

    The state holds the price of every month of the series.
    """
    row = ["region", "item_id", "day"]
    new = pd.concat(frames).sort_values("number").drop_duplicates(row, keep="last")[[*row, "price"]].assign(new=True)
    if state.exists:
        known = pa.ipc.open_stream(state.get[0]).read_pandas().assign(new=False)
        new = pd.concat([known, new]).drop_duplicates(row, keep="last")
    months = new.sort_values(row, ignore_index=True)
    sink = io.BytesIO()
    kept = pa.Table.from_pandas(months[[*row, "price"]], pa.schema([*zip(row, (pa.string(), pa.string(), pa.int32())), ("price", pa.decimal128(38, 2))]), preserve_index=False)
    with pa.ipc.new_stream(sink, kept.schema) as out:
        out.write_table(kept)
    state.update((sink.getvalue(),))
    earlier = months.groupby(["region", "item_id"], dropna=False)
    changed = months["new"] | (earlier["new"].shift(fill_value=False))
    yield months.assign(prev_price=earlier["price"].shift())[changed].drop(columns="new")


def stream_item_price_changes(
    spark: SparkSession, stream: DataFrame, product_labels: DataFrame, folder: str, buckets: int = 64
) -> DataFrame:
    """Item price changes over distinct file lines, in two streams.

    The first one adds new lines to the sums of their item means and writes the means that changed.
    The second one takes these up and keeps the months of every series as state, in ``buckets`` groups.
    A row written later replaces the earlier one.
    """
    items = item_sums(f"{folder}/items")
    means, changes = f"{folder}/means", f"{folder}/changes"
    ship_package(spark)

    def add_lines(batch: DataFrame, number: int) -> None:
        items.add(price_sums(parse_strict(new_lines(batch.select(*PRICE_COLUMNS), f"{folder}/lines", number))), number)
        touched = read_numbers(spark, f"{items.folder}/changes", items.schema, number - 1, number + 1).select(*ITEM_KEYS)
        sums = items.totals(spark, number + 1, touched)
        price = F.round(F.try_divide("total", "prices"), 2).cast("decimal(38,2)")
        day = F.coalesce(F.unix_date("quote_date"), F.lit(NO_DAY))
        sums.select("region", "item_id", day.alias("day"), price.alias("price"), F.lit(number).cast("long").alias("number")).write.mode("overwrite").parquet(f"{means}/batch={number}")

    def keep_changes(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/number={number}")

    run_until_caught_up(stream, f"{folder}/_checkpoint", add_lines)
    arrived = spark.readStream.schema(SERIES_MEANS).parquet(f"{means}/batch=*")
    grouped = arrived.withColumn("bucket", F.pmod(F.xxhash64("region", "item_id"), F.lit(buckets))).groupBy("bucket")
    rows = grouped.applyInPandasWithState(changed_rows, SERIES_CHANGES, "months binary", "update", GroupStateTimeout.NoTimeout)
    run_until_caught_up(rows, f"{folder}/_series_checkpoint", keep_changes)

    written = spark.read.schema(f"{SERIES_CHANGES}, number long").option("basePath", changes).parquet(changes)
    latest = written.groupBy("region", "item_id", "day").agg(F.max_by(F.struct("price", "prev_price"), "number").alias("row"))
    labelled = latest.join(broadcast_if_small(item_products(product_labels)), "item_id", "left")
    return labelled.select(
        F.when(F.col("day") != NO_DAY, F.date_from_unix_date("day")).alias("quote_date"),
        "item_id",
        "product",
        "region",
        F.col("row.price").cast("double").alias("price"),
        F.col("row.prev_price").cast("double").alias("prev_price"),
        (F.col("row.price") - F.col("row.prev_price")).cast("double").alias("price_diff"),
    )


# Validation counts.


def stream_quote_validation(spark: SparkSession, stream: DataFrame, item_classes: DataFrame, folder: str) -> DataFrame:
    """Running rule counts: each micro-batch writes its own sums and the marks of its lines under its number.

    A repeated micro-batch replaces its sums, so none counts twice. Lines that several
    micro-batches hold are found by their marks.
    """
    mapped = item_codes(item_classes)
    sums = T.StructType.fromDDL("source_file string, mark long, rows long, lines long, " + ", ".join(f"{r} long" for r in RULES[:-1]))

    def apply(batch: DataFrame, number: int) -> None:
        rule_sums(rule_flags(batch, mapped)).write.mode("overwrite").parquet(f"{folder}/counts/number={number}")

    run_until_caught_up(stream, f"{folder}/_checkpoint", apply)
    return rule_counts(read_numbers(spark, f"{folder}/counts", sums))


# Late arrivals.

LATE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("quote_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("delay_days", T.IntegerType()),
    ]
)


def stream_late_arrivals(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Each distinct file line landing on or after the second month after its quote month, once.

    Copies of a late line are late too, so only late lines are kept to tell repeats.
    """

    def apply(batch: DataFrame, number: int) -> None:
        late = batch.where(is_late()).select(*FILE_LINE, "batch_id", "quote_date", "loaded_at")
        late_rows(new_lines(late, f"{folder}/lines", number)).write.mode("overwrite").parquet(f"{folder}/late/number={number}")

    run_until_caught_up(stream, f"{folder}/_checkpoint", apply)
    return read_numbers(spark, f"{folder}/late", LATE_SCHEMA)


# Ingest of stored upload files.

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("quote_date", T.DateType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_desc", T.StringType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("region", T.StringType()),
        T.StructField("shop_code", T.StringType()),
        T.StructField("validity", T.StringType()),
    ]
)

FILE_PATHS = T.StructType([T.StructField("file_path", T.StringType())])


def stream_ingest_quote_files(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Typed quotes from stored upload files as they land; a file seen before adds no rows.

    Each micro-batch writes the lines of its new files, with the reason where one can't be parsed.
    """
    files, lines = f"{folder}/files", f"{folder}/lines"

    def apply(batch: DataFrame, number: int) -> None:
        fresh = batch.join(read_numbers(spark, files, FILE_PATHS, before=number), "file_path", "left_anti")
        parsed_lines(fresh).write.mode("overwrite").parquet(f"{lines}/number={number}")
        fresh.select("file_path").distinct().write.mode("overwrite").parquet(f"{files}/number={number}")

    run_until_caught_up(stream, f"{folder}/_checkpoint", apply)
    return read_numbers(spark, lines, TYPED_SCHEMA)
