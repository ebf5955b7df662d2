"""Language identification by rank-order profiles of n-grams.

A language's profile is the list of its most frequent byte n-grams, most frequent
first. A document's own list is compared with each profile: every n-gram counts as
many places as it is out of place, and one that the profile lacks counts the most.
The language with the smallest sum wins, ties going to the name first in order.

Profiles come from all labelled documents outside the held-out fifth, counted where
they lie; only the top of each list reaches the driver. A prediction uses the text
alone. Documents without a letter, null and empty texts included, get ``und`` and a
score of 0, as do all documents where nothing can be learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.corpus import table
from pricelens.llm.text_arrays import text_slices
from pricelens.session import ship_package

UNKNOWN = "und"
PROFILE_LENGTH = 400
#: Bytes as 6-bit signs: 0 is what lies between words, 1 to 26 are letters, the rest stands for non-ASCII bytes.
SIGNS = np.zeros(256, np.uint32)
SIGNS[97:123] = np.arange(1, 27)
SIGNS[65:91] = np.arange(1, 27)
SIGNS[128:] = 27 + np.arange(128) % 37
TWO, THREE, GRAMS = 64, 64 + 64**2, 64 + 64**2 + 64**3
OPEN_LANGUAGES = 32


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams of one to three signs, and each one's text, counted from 1. None spans two words."""
    signs = np.insert(SIGNS[data], np.append(offsets, offsets[-1]), 0)
    texts = np.repeat(np.arange(1, len(offsets) + 1, dtype=np.uint32), np.append(np.diff(offsets) + 1, 2))
    texts[-2:] = len(offsets) - 1
    a, b, c = signs[:-2], signs[1:-1], signs[2:]
    inner = b > 0
    pair = (a | b) > 0
    codes = np.concatenate([b[inner], (TWO + a * 64 + b)[pair], (THREE + (a * 64 + b) * 64 + c)[inner]])
    return codes, np.concatenate([texts[1:-1][inner], np.where(b > 0, texts[1:-1], texts[:-2])[pair], texts[1:-1][inner]])


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, times) sums of (lang, text) batches."""
    totals: dict[str, np.ndarray] = {}

    def flush():
        for lang, times in totals.items():
            found = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(times[found])], names=["lang", "gram", "times"]
            )
        totals.clear()

    for batch in batches:
        names = batch.column(0).dictionary_encode()
        for rows, data, offsets in text_slices(batch.column(1)):
            own = np.append(0, names.indices[rows].to_numpy())
            codes, texts = grams(data, offsets)
            keys, times = np.unique(own[texts].astype(np.uint64) << np.uint64(20) | codes, return_counts=True)
            for k in np.unique(keys >> np.uint64(20)):
                lang, mine = names.dictionary[int(k)].as_py(), (keys >> np.uint64(20)) == k
                if lang not in totals and len(totals) == OPEN_LANGUAGES:
                    yield from flush()
                total = totals.setdefault(lang, np.zeros(GRAMS, np.int64))
                total[(keys[mine] & np.uint64(0xFFFFF)).astype(np.int64)] += times[mine]
    yield from flush()


def language_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, in order, from (lang, text) rows."""
    ship_package(labelled.sparkSession)
    counts = labelled.select("lang", "text").mapInArrow(count_grams, "lang string, gram long, times long")
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    top = (
        counts.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).gram.alias("grams"))
    )
    return {row.lang: row.grams for row in top.orderBy("lang").toLocalIterator()}


def nearest_profile(batches: Iterator[pa.RecordBatch], profiles: dict[str, list[int]], length: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, held_out, lang_pred, score) of (doc_id, held_out, has_letter, text) batches."""
    langs = sorted(profiles)
    places = np.full((len(langs), GRAMS), length, np.int32)
    for k, lang in enumerate(langs):
        places[k, profiles[lang]] = np.arange(len(profiles[lang]))
    for batch in batches:
        for rows, data, offsets in text_slices(batch.column(3)):
            n = len(offsets) - 1
            codes, texts = grams(data, offsets)
            keys = np.sort((texts - np.uint32(1)) << np.uint32(19) | codes)
            begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
            times = np.diff(begins, append=len(keys)).astype(np.uint64)
            keys = keys[begins].astype(np.uint64)
            rarity = np.uint64((1 << 32) - 1) - np.minimum(times, np.uint64((1 << 32) - 1))
            ordered = np.sort(keys >> np.uint64(19) << np.uint64(51) | rarity << np.uint64(19) | keys & np.uint64((1 << 19) - 1))
            owner = (ordered >> np.uint64(51)).astype(np.int64)
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
            top = rank < length
            owner, rank, gram = owner[top], rank[top], (ordered[top] & np.uint64((1 << 19) - 1)).astype(np.int64)
            most = np.maximum(np.bincount(owner, minlength=n), 1) * length
            apart = np.array([np.bincount(owner, np.abs(rank - place[gram]), n) / most for place in places]).reshape(len(langs), n)
            known = batch.column(2)[rows].to_numpy(zero_copy_only=False) & bool(langs)
            best = apart.argmin(0) if langs else np.zeros(n, np.int64)
            score = 1 - apart.min(0) if langs else np.zeros(n)
            names = np.array([*langs, UNKNOWN], dtype=object)[np.where(known, best, len(langs))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows], batch.column(1)[rows], pa.array(names, pa.string()), pa.array(np.where(known, score.clip(0, 1), 0.0))],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that nothing is learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def identify_languages(docs: DataFrame, length: int = PROFILE_LENGTH) -> DataFrame:
    """One row per document: whether it was held out, its predicted language and a score from 0 to 1."""
    out = held_out(F.col("doc_id"))
    profiles = language_profiles(docs.where(~out & F.col("lang").isNotNull() & F.col("text").isNotNull()), length)
    rows = docs.select("doc_id", out.alias("held_out"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"), "text")
    return rows.mapInArrow(lambda batches: nearest_profile(batches, profiles, length), "doc_id long, held_out boolean, lang_pred string, score double")


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(table(spark, folder, "documents"))
