"""Quality rules: how well a public vocabulary fits a text, besides plain word statistics.

A vocabulary learned from ordinary prose cuts ordinary prose into few, varied tokens.
Shouted, garbled or machine-made text falls apart into short pieces and raw bytes, or
repeats few tokens. Each text is measured by

* characters per token of its words,
* the share of tokens that are raw bytes (characters outside the vocabulary), and
* the entropy of its tokens, in bits,

and rejected when a measure leaves the band of the text's script.

Empty texts, null texts and texts of separators have no words and fail the base rules.
Repeated rows are measured alike, each on its own. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.llm.corpus import table, vocabulary_file
from pricelens.llm.text_arrays import Splitter, among, count_by_text, repeated, text_slices, windows
from pricelens.session import ship_package

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean", "chars_per_token": "double", "byte_share": "double", "token_entropy": "double", "script": "string",
}
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SCRIPTS = ("latin", "greek_cyrillic", "other")


@dataclass(frozen=True)
class Band:
    """Limits between which a text's measures must lie. Entropy counts from ``entropy_from`` tokens on."""

    chars_per_token: tuple[float, float]
    byte_share: float
    entropy: float
    entropy_from: int = 200


#: By script: prose in languages the vocabulary knows less still stays inside.
BANDS = {
    "latin": Band((1.25, 12.0), 0.15, 5.6),
    "greek_cyrillic": Band((0.8, 12.0), 0.4, 5.0),
    "other": Band((0.25, 12.0), 0.95, 4.5),
}


class WordTokens:
    """Token ids of words, kept so that a task encodes each distinct word once.

    No piece of these vocabularies spans a word gap, so a text's words can be encoded
    one by one. The store starts anew beyond ``most`` words, which bounds its memory.
    """

    def __init__(self, encode, most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin, self.count, self.tokens = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def of(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """For each word, where its tokens begin in ``tokens`` and how many there are."""
        if len(self.known) > self.most:
            self.clear()
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        fresh = ~among(distinct, self.known)
        if fresh.any():
            at, raw = first[fresh], data.tobytes()
            lists = self.encode([raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at].tolist(), ends[at].tolist())])
            count = np.fromiter(map(len, lists), np.int64, len(lists))
            begin = np.cumsum(count) - count + len(self.tokens)
            tokens = np.fromiter(itertools.chain.from_iterable(lists), np.int32, int(count.sum()))
            order = np.argsort(known := np.concatenate([self.known, distinct[fresh]]))
            self.known = known[order]
            self.begin, self.count = np.concatenate([self.begin, begin])[order], np.concatenate([self.count, count])[order]
            self.tokens = np.concatenate([self.tokens, tokens])
        place = np.searchsorted(self.known, distinct)[place]
        return self.begin[place], self.count[place]


def spread(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The indexes begin, begin + 1, ... of each run, one run after another."""
    return np.arange(int(count.sum())) + np.repeat(begin - (np.cumsum(count) - count), count)


def entropy_by_text(tokens: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
    """Entropy in bits of each text's tokens."""
    keys = np.sort(texts.astype(np.uint64) << np.uint64(32) | tokens.astype(np.uint64))
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(begins, append=len(keys)).astype(float)
    owner = (keys[begins] >> np.uint64(32)).astype(np.int64)
    total = np.bincount(owner, times, n_texts)
    spent = np.bincount(owner, times * np.log2(times, where=times > 0, out=np.zeros_like(times)), n_texts)
    return np.where(total > 0, np.log2(np.maximum(total, 1)) - spent / np.maximum(total, 1), 0.0)


def repeat_words(words: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the words inside a window of five words that the text holds more than once."""
    value, at = windows(words, texts, WINDOW)
    value = value ^ texts[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    at = at[among(value, repeated(value))]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[at] += 1
    np.subtract.at(edges, at + WINDOW, 1)
    return np.bincount(texts[np.cumsum(edges[:-1]) > 0], minlength=n_texts)


def measure(batches: Iterator[pa.RecordBatch], model: bytes, bands: dict[str, Band]) -> Iterator[pa.RecordBatch]:
    """Measures and verdicts of batches of texts, the first column, followed by the batches' other columns."""
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    is_byte = np.array([encoder.is_byte(i) for i in range(encoder.get_piece_size())])
    store = WordTokens(lambda words: encoder.encode(words, num_threads=1))
    word_split, line_split = Splitter(), Splitter(b"\n")
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    lead = np.full(256, -1)
    lead[[*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)]] = 0
    lead[0xCD:0xD5] = 1
    lead[[0xCA, 0xCB, 0xCC, *range(0xD5, 0xF5)]] = 2
    limits = [bands[s] for s in SCRIPTS]
    limit = {k: np.array([getattr(b, k) for b in limits]) for k in ("byte_share", "entropy", "entropy_from")}
    low, high = np.array([b.chars_per_token for b in limits]).T
    for batch in batches:
        for rows, data, offsets in text_slices(batch.column(0)):
            n = len(offsets) - 1
            starts, ends, texts = word_split.spans(data, offsets)
            words = word_split.hashes(data, starts)
            n_words = np.bincount(texts, minlength=n)
            char = (data & 0xC0) != 0x80
            word_chars = count_by_text(char & ~word_split.gap[data], offsets)
            begin, end, owner = line_split.spans(data, offsets)
            lines = line_split.hashes(data, begin)
            filled = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
            lines, owner = lines[filled] ^ owner[filled].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), owner[filled]
            _, once = np.unique(lines, return_index=True)
            dup_lines = np.bincount(owner, minlength=n) - np.bincount(owner[once], minlength=n)
            repeats = repeat_words(words, texts, n)
            failed = (n_words < 10) | (100 * repeats > 20 * n_words)

            begin, count = store.of(words, data, starts, ends)
            tokens = store.tokens[spread(begin, count)]
            of = np.repeat(texts, count)
            n_tokens = np.maximum(np.bincount(of, minlength=n), 1)
            fit = word_chars / n_tokens
            byte_share = np.bincount(of[is_byte[tokens]], minlength=n) / n_tokens
            entropy = entropy_by_text(tokens, of, n)
            kinds = np.stack([count_by_text(lead[data] == k, offsets) for k in range(len(SCRIPTS))])
            script = kinds.argmax(0)
            inside = (fit >= low[script]) & (fit <= high[script]) & (byte_share <= limit["byte_share"][script])
            inside &= (entropy >= limit["entropy"][script]) | (n_tokens < limit["entropy_from"][script])
            found = (
                n_words, word_chars, count_by_text(symbol[data], offsets), dup_lines, repeats,
                failed, ~failed & inside, fit, byte_share, entropy, np.array(SCRIPTS)[script].tolist(),
            )
            yield pa.RecordBatch.from_arrays([*map(pa.array, found), *batch[rows].columns[1:]], names=[*MEASURES, *batch.schema.names[1:]])


def fertility_measures(docs: DataFrame, model: bytes, bands: dict[str, Band] = BANDS) -> DataFrame:
    """One row per document: its id, word statistics, vocabulary fit and whether the rules keep it."""
    return measured(docs.select("text", "doc_id"), model, bands)


def kept_documents(docs: DataFrame, model: bytes, bands: dict[str, Band] = BANDS) -> DataFrame:
    """The documents that the rules keep, as they were."""
    own = [F.col(f"`{name}`").alias(f"own_{k}") for k, name in enumerate(docs.columns)]
    kept = measured(docs.select(F.col("text"), *own), model, bands).where("kept")
    return kept.select(*(F.col(f"own_{k}").alias(name) for k, name in enumerate(docs.columns)))


def measured(texts: DataFrame, model: bytes, bands: dict[str, Band]) -> DataFrame:
    ship_package(texts.sparkSession)
    schema = StructType([*StructType.fromDDL(", ".join(map(" ".join, MEASURES.items()))), *texts.schema[1:]])
    return texts.mapInArrow(lambda batches: measure(batches, model, bands), schema)


def run_fertility_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return fertility_measures(table(spark, folder, "documents"), vocabulary_file("piece_bpe_32k.model"))
