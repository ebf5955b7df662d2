"""Reads the corpus tables and the public vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelens.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes, read once by the caller and sent along with the tasks.

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to the shared folder and read back: computed once, safe from lost executors.

    Shuffle files of the write are freed at its end, as only the folder is read from then on.
    """
    spark = frame.sparkSession
    folder = run_folder(spark, job)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(folder)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(folder)
