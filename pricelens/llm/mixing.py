"""Mixes sources to target weights.

Every source gets a share of all words by its weight, up to a number of whole passes
over it; what it can't take is shared again among the others. The documents of a source
are dealt into blocks by a hash. Whole passes take every block; the last pass takes
blocks in a permuted order until the source's target is reached, to the document.

The taken blocks are then dealt to the output shards. A tree splits the shards in halves
and draws, by the multivariate hypergeometric distribution, how many blocks of each
source go to either half; its leaves are each shard's quotas. A shard gets the next blocks
of each source's permuted list, so no block goes to two shards, and is shuffled by itself.

Everything hangs on hashes of the document ids and ``seed``: reruns agree. A null source
is a source of its own, last in order. Documents without words carry no weight; a source
without words has target 0. Only per-source counts pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.corpus import saved, table
from pricelens.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"


BLOCKS_PER_SHARD = 16


@dataclass(frozen=True)
class Mixture:
    """Weights go to the sources in order of their names, over and over.

    There are ``shards`` output shards at least, and one for every ``shard_words`` words in a large corpus;
    each source has BLOCKS_PER_SHARD times as many blocks at least.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    most_passes: int = 3
    shards: int = 64
    shard_words: int = 250_000_000
    blocks: int = 1024
    seed: int = 17


def source_targets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """(source, source_size, target) of (source, size) rows; one row per source.

    Sources are ranked by how soon they reach their limit. The level is the target per
    weight of those below it: the words that the limited sources leave, over the weights left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_at", F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, mixture.weights))
    limit = mixture.most_passes * F.col("source_size")
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(weights, ((F.row_number().over(by_name) - 1) % len(mixture.weights) + 1).cast("int")))
        .withColumn("limit_at", limit / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(Window.partitionBy()) - F.sum(limit).over(by_limit) + limit)
        .withColumn("level", F.col("left") / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("limit_at"), F.struct("limit_at", "level"))).over(Window.partitionBy()).level)
        .select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def shard_quotas(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) in each shard (rows); the columns add up to ``blocks``."""
    quotas = np.zeros((shards, len(blocks)), np.int64)
    nodes = [(0, shards, np.array(blocks, np.int64))]
    while nodes:
        low, high, held = nodes.pop()
        if high - low == 1 or not held.sum():
            quotas[low] = held
            continue
        middle = (low + high) // 2
        part = round(int(held.sum()) * (middle - low) / (high - low))
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(held, part, method="marginals")
        nodes += [(low, middle, left), (middle, high, held - left)]
    return quotas


def drawn(seed: int, *what: str | Column) -> Column:
    return F.xxhash64(*what, F.lit(seed))


def dealt_blocks(docs: DataFrame, mixture: Mixture) -> tuple[DataFrame, DataFrame, int]:
    """The documents of (doc_id, source, size) with what their blocks are taken for, the blocks, and how many a source has.

    A document's ``again`` tells whether the last pass over its source, which ends within a block, takes it too.
    """
    spark, seed = docs.sparkSession, mixture.seed
    sized = saved(docs.select("doc_id", "source", "size"), "mixing")
    shards = max(mixture.shards, -(-(sized.agg(F.sum("size")).head()[0] or 0) // mixture.shard_words))
    most = mixture.blocks if shards == mixture.shards else max(mixture.blocks, BLOCKS_PER_SHARD * shards)
    sized = sized.withColumn("block", F.pmod(drawn(seed, "doc_id"), F.lit(most)))
    targets = source_targets(sized, mixture)
    order = Window.partitionBy("source").orderBy(drawn(seed, "block"), "block")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    blocks = (
        sized.groupBy("source", "block").agg(F.sum("size").alias("block_size")).alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select("b.*", "source_size", "target", whole.alias("whole"))
        .withColumn("before", F.sum("block_size").over(order) - F.col("block_size"))
        .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    passes = F.when(F.col("before") < F.col("part"), F.col("whole") + 1).otherwise(F.col("whole"))
    taken = blocks.select("source", "block", F.explode(F.sequence(F.lit(0), passes.cast("int"))).alias("pass"))
    taken = taken.where(F.col("pass").between(1, mixture.most_passes))
    counts = taken.groupBy("source").count().orderBy(F.col("source").asc_nulls_last()).collect()
    ends = shard_quotas([c["count"] for c in counts], shards, seed).cumsum(0)
    quotas = spark.createDataFrame([(c.source, ends[:, k].tolist()) for k, c in enumerate(counts)], "source string, ends array<long>")
    dealt = Window.partitionBy("source").orderBy(drawn(seed, "block", "pass"), "block", "pass")
    shards = (
        taken.withColumn("place", F.row_number().over(dealt) - 1).alias("k")
        .join(quotas.alias("q"), F.col("k.source").eqNullSafe(F.col("q.source")))
        .select("k.source", "block", F.struct("pass", F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard")).alias("at"))
        .groupBy("source", "block").agg(F.collect_list("at").alias("at"))
    )
    inside = Window.partitionBy("source", "block").orderBy(drawn(seed, "doc_id"), "doc_id")
    same = F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.block") == F.col("b.block"))
    also = F.col("b.source").eqNullSafe(F.col("s.source")) & (F.col("b.block") == F.col("s.block"))
    blocks = blocks.alias("b").join(shards.alias("s"), also, "left").select("b.*", "at")
    placed = (
        sized.withColumn("ahead", F.sum("size").over(inside) - F.col("size")).alias("d").join(blocks.alias("b"), same)
        .withColumn("again", F.col("before") + F.col("ahead") + F.col("size") / 2 <= F.col("part"))
        .select("d.*", "source_size", "target", "whole", "at", "again")
    )
    return placed, blocks, most


def shards_of(again: Column) -> Column:
    """The shards that a document goes to, one for each time it is taken."""
    times = F.when(again, F.col("whole") + 1).otherwise(F.col("whole"))
    return F.coalesce(F.filter("at", lambda a: a["pass"] <= times).shard, F.array().cast("array<int>"))


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """For each document of (doc_id, source, size): its source's size and target, and ``shards``, one for each time it is taken."""
    placed, _, _ = dealt_blocks(docs, mixture)
    return placed.select("doc_id", "size", "source_size", "target", shards_of(F.col("again")).alias("shards"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) with the number of words as size; a null text has none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mixed_documents(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """The mix itself: each document as often as it is taken, shard by shard, shuffled within each.

    Documents find their shards by source and block, so whole texts are shuffled once, to the shards. In each block,
    the last pass takes the documents up to a certain draw. Rows of one ``doc_id`` are each taken for all of them.
    """
    placed, blocks, most = dealt_blocks(sized_documents(docs), mixture)
    draw = F.struct(drawn(mixture.seed, "doc_id").alias("draw"), "doc_id")
    ends = placed.where("again").groupBy("source", "block").agg(F.max(draw).alias("end"))
    same = F.col("b.source").eqNullSafe(F.col("e.source")) & (F.col("b.block") == F.col("e.block"))
    blocks = saved(blocks.alias("b").join(ends.alias("e"), same, "left").select(F.col("b.source").alias("_source"), F.col("b.block").alias("_block"), "whole", "at", "end"), "mixing")
    shards = (blocks.agg(F.max(F.array_max("at.shard"))).head()[0] or 0) + 1
    repeated = placed.groupBy(F.col("doc_id").alias("_doc")).agg(F.count("*").cast("int").alias("_rows")).where("_rows > 1")
    mine = F.col("source").eqNullSafe(F.col("_source")) & (F.pmod(drawn(mixture.seed, "doc_id"), F.lit(most)) == F.col("_block"))
    taken = F.flatten(F.array_repeat(shards_of(draw <= F.col("end")), F.coalesce("_rows", F.lit(1))))
    return (
        docs.where("doc_id is not null").join(broadcast_if_small(blocks), mine)
        .join(broadcast_if_small(saved(repeated, "mixing")), F.col("doc_id") == F.col("_doc"), "left")
        .select(*docs.columns, F.posexplode(taken).alias("_time", "_shard"))
        .repartitionById(shards, "_shard")
        .sortWithinPartitions("_shard", drawn(mixture.seed, "doc_id", "_time"))
        .drop("_time", "_shard")
    )


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    plan = mix_sources(sized_documents(table(spark, folder, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
