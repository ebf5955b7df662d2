"""Month-partitioned Parquet tables updated by merging touched months.

A merge reads the stored rows of the months an update touches, resolves them
together with the new rows, and overwrites only those month folders (dynamic
partition overwrite). Merges are idempotent: applying the same rows again
resolves to the same stored rows. Such an overwrite writes the new folders
aside and swaps them in once all rows are written, so a merge may read the
folders that it replaces.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH_KEY = "month_key"


def month_key(date_col: str) -> F.Column:
    """Partition value of a month date: ``yyyyMM``, null for no month."""
    return F.date_format(F.col(date_col), "yyyyMM")


def _write_months(rows: DataFrame, path: str, parts: tuple[str, ...] = (MONTH_KEY,), dealt: bool = False) -> None:
    """Overwrite the partition folders present in ``rows``.

    Rows are rebalanced by partition first, so each folder is written by as few
    tasks as its size needs (adaptive execution splits large ones into
    advisory-size pieces) instead of every task writing a small file into every
    folder. Rows that are ``dealt`` by partition already are written as they are.
    """
    (
        (rows if dealt else rows.hint("rebalance", *parts))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


LAYOUT_FILE = "_layout.json"


def read_layout(spark: SparkSession, path: str) -> dict | None:
    """The layout recorded when the table was created, or None for a new table."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{path}/{LAYOUT_FILE}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_layout(spark: SparkSession, path: str, layout: dict) -> None:
    """Record a table's layout before its first rows are written."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{path}/{LAYOUT_FILE}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(target, True)
    stream.write(bytearray(json.dumps(layout).encode("utf-8")))
    stream.close()


def read_month_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a month table with its data schema plus the string ``month_key``.

    Rows without any value mark months that were replaced by nothing; they are left out.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(MONTH_KEY, T.StringType())])
    return spark.read.schema(full).parquet(path).where(reduce(or_, (F.col(c).isNotNull() for c in schema.names)))


def month_filter(months: list[str | None] | None) -> F.Column:
    """Rows of the given month keys; ``None`` stands for every month."""
    if months is None:
        return F.lit(True)
    keys = [m for m in months if m is not None]
    cond = F.col(MONTH_KEY).isin(*keys) if keys else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col(MONTH_KEY).isNull()
    return cond


def merge_months(
    spark: SparkSession,
    path: str,
    update: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    schema: T.StructType,
    sub_partition: str | None = None,
    exists: bool | None = None,
) -> list[str | None] | None:
    """Merge ``update`` (rows carrying ``month_key``) into the table at ``path``.

    ``resolve`` maps the stored rows of the touched folders plus the update to
    their new content, dealt by folder. With ``sub_partition`` (a column of ``schema``), folders are
    (month, sub-partition) pairs and only the pairs an update touches are read
    and rewritten. Returns the touched month keys, or ``None`` when the table was
    new (every month was written). ``exists`` overrides the check for stored rows.
    """
    parts = (MONTH_KEY,) if sub_partition is None else (MONTH_KEY, sub_partition)
    if not (table_exists(spark, path) if exists is None else exists):
        _write_months(resolve(update), path, parts, dealt=True)
        return None
    touched = update.select(*parts).distinct().collect()
    months = sorted({r[0] for r in touched}, key=lambda m: (m is None, m or ""))
    if not months:
        return months
    scope = month_filter(months)
    if sub_partition is not None:
        scope = scope & F.col(sub_partition).isin(*{r[1] for r in touched})
    stored = read_month_table(spark, path, schema).where(scope)
    _write_months(resolve(stored.unionByName(update)), path, parts, dealt=True)
    return months


def replace_months(spark: SparkSession, path: str, rows: DataFrame, months: list[str | None] | None) -> None:
    """Overwrite the given month folders of ``path`` with ``rows`` (which carry ``month_key``).

    Callers pass months whose rows they recomputed from the full inputs, and
    ``rows`` must not read ``path`` itself. A row without values goes to every given
    month, so that the folder of a month that has no rows any more is overwritten too.
    """
    rows = rows.where(month_filter(months))
    if months:
        marks = spark.createDataFrame([(m,) for m in months], f"{MONTH_KEY} string")
        rows = rows.unionByName(marks, allowMissingColumns=True)
    _write_months(rows, path)
