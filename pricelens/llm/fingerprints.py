"""Links documents whose SimHash fingerprints differ in two bits at most.

A fingerprint has 64 bits; each is the majority vote of the hashes of a text's three-word
shingles, repeats included. Words are split at white space, A-Z in lower case; a text with
fewer words is one shingle. A text without words, null included, has the fingerprint zero,
which is linked like any other.

Fingerprints are split into four parts. Two that differ in two bits agree in two parts at
least, so only those that share such a block with another one are looked at. In a block, the
Hamming distance is verified without listing pairs: two fingerprints differ in two bits at most
if and only if some value is one flipped bit, or none, away from both. A value has 65 such
neighbours at most, so no group grows with the number of near copies. Equal fingerprints
count once, whatever the number of documents that have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.corpus import saved, table
from pricelens.llm.text_arrays import text_slices
from pricelens.session import ship_package

SHINGLE_WORDS, SEED = 3, 42
PARTS, PART_BITS = 4, 16
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# The lowest bit of each byte: eight counters side by side in one number.
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes) -> list[int]:
    words = text.translate(LOWER).split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[SHINGLE_WORDS - 1 :].tolist() or [len(joined)]
    return [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits that are set in over half of them."""
    prints = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return prints
    begins = np.cumsum(counts) - counts
    # A counter holds up to 255, so longer runs are counted piece by piece.
    pieces = -(-counts[filled] // 255)
    first = np.cumsum(pieces) - pieces
    cuts = np.repeat(begins[filled] - 255 * first, pieces) + 255 * np.arange(pieces.sum())
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & LANES, cuts)
        votes = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first)
        for lane in range(8):
            prints[filled] |= (2 * votes[:, lane] > counts[filled]).astype(np.uint64) << np.uint64(8 * lane + bit)
    return prints


def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, bits) of (doc_id, text) batches."""
    for batch in batches:
        for rows, data, offsets in text_slices(batch.column(1)):
            data = data.tobytes()
            found = [shingle_hashes(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            counts = np.array([len(h) for h in found], np.int64)
            hashes = np.fromiter((x for h in found for x in h), np.uint64, int(counts.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(majority_bits(hashes, counts).view(np.int64))], names=["doc_id", "bits"])


def signed(bits: int) -> int:
    """64 bits as Spark's long."""
    return bits - (1 << 64) if bits >> 63 else bits


def block_masks() -> list[int]:
    """The bits of each two parts; fingerprints that agree in them share the block."""
    part = [((1 << PART_BITS) - 1) << (PART_BITS * k) for k in range(PARTS)]
    return [signed(a | b) for a, b in combinations(part, 2)]


def linked_prints(prints: DataFrame) -> DataFrame:
    """(a, b) edges between the ``first`` documents of distinct fingerprints ``bits``; they connect all that differ in two bits at most."""
    blocks = F.array(*[F.struct(F.lit(m).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("block")) for m in block_masks()])
    members = prints.select("bits", "first", F.inline(blocks))
    shared = members.groupBy("mask", "block").agg(F.count("*").alias("members")).where("members > 1").select("mask", "block")
    near = members.join(shared, ["mask", "block"]).groupBy("bits", "first").agg(F.bit_or(F.bitwise_not("mask")).alias("free"))
    flips = F.filter(F.array(*[F.lit(signed(1 << k)) for k in range(64)]), lambda bit: F.col("free").bitwiseAND(bit) != 0)
    reached = near.select("first", F.explode(F.concat(F.array("bits"), F.transform(flips, lambda bit: F.col("bits").bitwiseXOR(bit)))).alias("value"))
    around = reached.groupBy("value").agg(F.array_sort(F.collect_list("first")).alias("firsts")).where(F.size("firsts") > 1)
    return around.select(F.col("firsts")[0].alias("a"), F.explode(F.slice("firsts", 2, 65)).alias("b")).distinct()


def link_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is the smallest document
    that can be reached by links, the document itself included. Rows that repeat a document stay.
    """
    ship_package(docs.sparkSession)
    known = saved(docs.select("doc_id", "text").mapInArrow(fingerprint_batches, "doc_id long, bits long"), "fingerprints")
    prints = saved(known.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprints")
    names = connected_components(linked_prints(prints))
    named = prints.join(names.withColumnRenamed("node", "first"), "first", "left").select("bits", F.coalesce("component", "first").alias("component_id"))
    return known.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def run_link_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with close fingerprints that every document belongs to."""
    return link_fingerprints(table(spark, folder, "documents"))
