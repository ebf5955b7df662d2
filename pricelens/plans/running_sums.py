"""Sums by key that are kept current by differences.

Every batch appends what it changes: a positive sum for what it adds, a negative one for what it
takes back. The sum of a key is the sum of its changes, so a batch neither reads nor rewrites keys
that it doesn't touch. Changes are written under the batch's number; a batch that is applied again
replaces its own changes, and sees only those of earlier batches. After FOLD_AFTER batches the sums
so far are written once, and readers start from there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOLD_AFTER = 32


def finished_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Numbers N of the completely written folders ``number=N``, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/number=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName().removeprefix("number=")) for f in found or [])


def read_numbers(spark: SparkSession, folder: str, schema: T.StructType, above: int = -1, before: int | None = None) -> DataFrame:
    """Rows written under numbers above ``above`` and below ``before``."""
    chosen = [n for n in finished_numbers(spark, folder) if n > above and (before is None or n < before)]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/number={n}" for n in chosen])


@dataclass(frozen=True)
class RunningSums:
    """Sums below ``folder``; ``keys`` and ``sums`` declare columns, the last sum counting the rows behind a key.

    ``few_share_keys`` tells that most added rows have a key of their own.
    """

    folder: str
    keys: str
    sums: str
    few_share_keys: bool = False

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(f"{self.keys}, {self.sums}")

    @property
    def key_names(self) -> list[str]:
        return T.StructType.fromDDL(self.keys).names

    def summed(self, rows: DataFrame) -> DataFrame:
        """One row per key; sums keep their declared types."""
        if self.few_share_keys:
            return self.merged(rows)
        sums = [f for f in self.schema if f.name not in self.key_names]
        return rows.groupBy(*self.key_names).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums])

    def merged(self, rows: DataFrame) -> DataFrame:
        """One row per key, for rows that seldom share one.

        Rows are sorted by key and summed in passing, so a task holds its rows once. Grouping would
        hold nearly every row in a table before the shuffle, and again after it.
        """
        *first, last = self.key_names
        order = Window.partitionBy(*first).orderBy(last)
        same_key = order.rangeBetween(Window.currentRow, Window.currentRow)
        sums = {f.name: F.sum(f.name).over(same_key).cast(f.dataType) for f in self.schema if f.name not in self.key_names}
        starts_key = F.rank().over(order) == F.row_number().over(order)
        return rows.withColumns({**sums, "_starts_key": starts_key}).where("_starts_key").select(*self.schema.names)

    def add(self, changes: DataFrame, number: int) -> None:
        """Append the changes of batch ``number``, or replace those that it has written before.

        Files are ordered by key, so that a later look at a few keys skips most of them.
        """
        kept = self.summed(changes).sortWithinPartitions(*self.key_names)
        kept.write.mode("overwrite").parquet(f"{self.folder}/changes/number={number}")
        spark = changes.sparkSession
        folded = max(finished_numbers(spark, f"{self.folder}/folded"), default=-1)
        if number - folded >= FOLD_AFTER:
            self.totals(spark, number).write.mode("overwrite").parquet(f"{self.folder}/folded/number={number - 1}")

    def totals(self, spark: SparkSession, before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """The sums of every key that has rows behind it.

        ``before`` leaves out the changes of that batch and later ones. ``among`` holds the keys, or the
        first few columns of them, to look up; only their months are read.
        """
        start = max((n for n in finished_numbers(spark, f"{self.folder}/folded") if before is None or n < before), default=-1)
        rows = read_numbers(spark, f"{self.folder}/changes", self.schema, start, before)
        if start >= 0:
            rows = rows.unionByName(spark.read.schema(self.schema).parquet(f"{self.folder}/folded/number={start}"))
        if among is not None:
            months = [r[0] for r in among.select("quote_date").distinct().collect()]
            chosen = F.col("quote_date").isin([m for m in months if m is not None])
            rows = rows.where(chosen | F.col("quote_date").isNull() if None in months else chosen)
            wanted = among.distinct().toDF(*[f"_{c}" for c in among.columns])
            rows = rows.join(wanted, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in among.columns)), "left_semi")
        # a batch writes a key once, so only changes of different batches share one
        return self.merged(rows).where(F.col(self.schema.names[-1]) != 0)
