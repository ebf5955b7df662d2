"""Shows how filters of a corpus overlap, for every order in which they can be applied.

Documents arrive as files of a stream. Four filters look at a text alone. The fifth fails a text
that a smaller document has too, wherever it stands, so its verdict can change as files arrive: the
stream keeps the smallest document of every text as keyed state. When a smaller one comes, the
earlier verdict is taken back from the counters and the new one added.

Counters hold how many documents of a part (one source) fail which filters. Each micro-batch writes
its changes under its own number, so a repeated micro-batch replaces them and none counts twice.
All orders are then read from the counters, without another look at the documents.

A missing text is empty; a missing source is the part ``""``; a missing doc_id counts as the largest.
Of rows that share both text and doc_id one counts as the first. Labels are optional.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricelens.llm.corpus import table
from pricelens.session import run_folder, ship_package

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
TEXTS_TOGETHER = 1000
GAPS = r"[\x20\x09-\x0D]+"

# ``repeats`` counts rows known to repeat a smaller document; 0 marks one that may be the first.
ARRIVED = "bucket long, digest binary, doc_id long, part string, fails int, good int, toxic int, repeats long"
CHANGES = "part string, fails int, good int, toxic int, change long"
CELL = ["part", "fails", "good", "toxic"]


def text_failures(docs: DataFrame) -> DataFrame:
    """``docs`` with the bits of the filters that a text fails by itself."""
    split = docs.withColumn("words", F.array_remove(F.split("text", GAPS), ""))
    counted = split.withColumn("n_words", F.size("words")).withColumn("n_distinct", F.size(F.array_distinct("words")))
    rules = [
        F.col("n_words") < 200,
        100 * F.col("n_distinct") < 50 * F.col("n_words"),
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.char_length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    return counted.withColumn("fails", sum((F.when(rule, 1 << k).otherwise(0) for k, rule in enumerate(rules)), F.lit(0)))


def fewer_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows with the same text, the smallest document; the others are known to repeat it and are counted.

    So a text that very many documents have costs few rows in the exchange that follows.
    """
    schema = None
    for batch in batches:
        rows = batch.to_pandas().sort_values(["digest", "doc_id", *CELL])
        schema = schema or pa.schema([*batch.schema, pa.field("repeats", pa.int64())])
        again = rows.duplicated("digest")
        known = rows[again].groupby(["bucket", "digest", *CELL], as_index=False).agg(doc_id=("doc_id", "min"), repeats=("doc_id", "size"))
        yield pa.RecordBatch.from_pandas(pd.concat([rows[~again].assign(repeats=0), known]), schema, preserve_index=False)


def smallest_documents(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters after more documents of a bucket of texts; the state holds the smallest of each text."""
    columns = ["digest", "doc_id", *CELL]
    before = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else pd.DataFrame(columns=columns)
    first, changes = before, []

    def count(documents: pd.DataFrame, repeated: bool, change: int | pd.Series) -> None:
        fails = documents["fails"] | REPEATED if repeated else documents["fails"]
        changes.append(documents[CELL].assign(fails=fails, change=change))

    for rows in frames:
        count(rows, True, rows["repeats"].clip(lower=1))
        new = rows.loc[rows["repeats"] == 0, columns]
        first = pd.concat([first, new] if len(first) else [new]).sort_values(columns).drop_duplicates("digest")
    # Each text's earlier verdict is taken back and the present one added; where nothing changed, they cancel out.
    for documents, sign in ((before, -1), (first, 1)):
        if len(documents):
            count(documents, False, sign)
            count(documents, True, -sign)
    sink = io.BytesIO()
    rows = pa.Table.from_pandas(first, preserve_index=False)
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_table(rows)
    state.update((sink.getvalue(),))
    total = pd.concat(changes).groupby(CELL, as_index=False)["change"].sum()
    yield total[total["change"] != 0]


def count_failures(stream: DataFrame, labels: DataFrame | None, folder: str, buckets: int) -> DataFrame:
    """(part, fails, good, toxic, documents) after all files of ``stream``; goes on from what ``folder`` holds.

    The state is kept for ``buckets`` groups of texts, as a call for each text would cost more than the work in it.
    """
    spark = stream.sparkSession
    ship_package(spark)
    docs = text_failures(stream.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("part")))
    docs = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), "part", "fails")
    if labels is None:
        marked = docs.withColumns({"good": F.lit(0), "toxic": F.lit(0)})
    else:
        one = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
        marked = docs.join(one, "doc_id", "left").fillna(0, ["good", "toxic"])
    arrived = marked.select(F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"), "digest", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), *CELL).mapInArrow(fewer_rows, ARRIVED)
    changes = arrived.groupBy("bucket").applyInPandasWithState(smallest_documents, CHANGES, "texts binary", "update", GroupStateTimeout.NoTimeout)

    def keep(batch: DataFrame, number: int) -> None:
        batch.groupBy(CELL).agg(F.sum("change").alias("change")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    changes.writeStream.foreachBatch(keep).outputMode("update").option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination()
    counted = spark.read.schema(f"{CHANGES}, batch long").parquet(f"{folder}/changes")
    return counted.groupBy(CELL).agg(F.sum("change").alias("documents")).where("documents > 0")


def audit_orders(counters: DataFrame) -> DataFrame:
    """One row for every part, order of the filters and step; see :func:`audit_filters`."""
    spark = counters.sparkSession
    steps, looks = [], set()
    for order in permutations(FILTERS):
        before = 0
        for number, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            steps.append(("".join(order), number, bit, before))
            looks.add((bit, before))
            before |= bit

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    # What a step does depends on its filter and on the set of those before it, not on their order.
    look = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(before).alias("before")) for bit, before in sorted(looks)])
    fails, earlier = F.col("fails").bitwiseAND(F.col("bit")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0
    removed = fails & ~earlier
    seen = counters.select("*", F.inline(look)).groupBy("part", "bit", "before").agg(
        total(~fails & ~earlier).alias("kept"),
        total(removed).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"),
        total(removed & (F.col("good") == 1)).alias("good_lost"),
        total(removed & (F.col("toxic") == 1)).alias("toxic_lost"),
    )
    orders = spark.createDataFrame(steps, "filter_order string, step int, bit int, before int")
    own = Window.partitionBy("part", "bit")
    return seen.join(F.broadcast(orders), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", F.sum("removed").over(own).alias("shapley")
    )


def audit_filters(stream: DataFrame, labels: DataFrame | None, folder: str, buckets: int) -> DataFrame:
    """What each filter does at each step of each order, for every part.

    ``kept``: documents left after the step; ``removed``: lost here; ``redundant``: failing here, lost
    before; ``unique_fails``: failing no other filter; ``good_lost`` and ``toxic_lost``: lost here and
    labelled so; ``shapley``: all that the filter removes, summed over all orders.
    """
    return audit_orders(count_failures(stream, labels, folder, buckets))


def document_stream(spark: SparkSession, path: str, batches: int = 4) -> DataFrame:
    """A table's files as a stream of about ``batches`` micro-batches."""
    known = spark.read.parquet(path)
    files = max(1, -(-len(known.inputFiles()) // batches))
    # A stream takes a single file by a pattern only, so the last character is written as one.
    return spark.readStream.schema(known.schema).option("maxFilesPerTrigger", files).parquet(f"{path[:-1]}[{path[-1]}]")


def run_audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, with their labels."""
    stream = document_stream(spark, f"{folder}/documents.parquet")
    buckets = -(-table(spark, folder, "documents").count() // TEXTS_TOGETHER) or 1
    return audit_filters(stream, table(spark, folder, "labels"), run_folder(spark, "filter_audit"), buckets)
