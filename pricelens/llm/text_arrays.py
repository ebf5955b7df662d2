"""Words, lines and shingles of whole Arrow batches as numpy arrays.

A batch's texts lie back to back in one buffer of UTF-8 bytes, so words and their
hashes are found for thousands of documents with a few array operations. Batches are
cut into slices of bounded size; a longer text is a slice of its own, never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
STEP = np.uint64(0x9E3779B97F4A7C15)
WORD_GAPS = b"\t\n\v\f\r "


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly over all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * MIX[0]
    values ^= values >> np.uint64(27)
    values *= MIX[1]
    return values ^ (values >> np.uint64(31))


class Splitter:
    """Finds and hashes the runs of bytes between separators."""

    def __init__(self, gaps: bytes = WORD_GAPS, fold_case: bool = False):
        self.gap = np.zeros(256, bool)
        self.gap[list(gaps)] = True
        self.weight = mixed(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            self.weight[65:91] = self.weight[97:123]
        self.weight[self.gap] = 0
        self.powers = np.ones(1, np.uint64)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of each run; runs never cross texts."""
        if not len(data):
            none = np.zeros(0, np.int64)
            return none, none, none
        inside = ~self.gap[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(offsets))
        edge = offsets[filled]
        first[edge] = inside[edge]
        edge = offsets[filled + 1] - 1
        last[edge] = inside[edge]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, side="right") - 1

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each run; ``starts`` come from :meth:`spans`."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        lengths = np.diff(starts, append=len(data))
        place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
        if (longest := int(lengths.max())) > len(self.powers):
            self.powers = np.cumprod(np.full(2 * longest, STEP), dtype=np.uint64)
        terms = self.weight[data[starts[0] :]] * self.powers[place]
        return mixed(np.add.reduceat(terms, starts - starts[0]))


def text_slices(
    column: pa.Array | pa.ChunkedArray, most_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, their bytes and their offsets in these bytes, slice by slice; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + SLICE_ROWS, len(column))
        yield slice(row, end), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def count_by_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def repeated(keys: np.ndarray) -> np.ndarray:
    """The distinct keys that occur more than once, in order."""
    keys = np.sort(keys)
    return np.unique(keys[1:][keys[1:] == keys[:-1]])


def among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each key is one of ``ordered``, a sorted array."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def windows(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within a text, and the index of its first word."""
    at = np.flatnonzero(texts[: max(0, len(texts) - size + 1)] == texts[size - 1 :]) if len(texts) >= size else np.zeros(0, np.int64)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        value = value * STEP + words[at + k]
    return mixed(value), at


def ordered(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Indices that sort by group, then by value; equal rows come in any order.

    One sort by the group and the upper 40 bits of the value is enough unless two values differ below them only.
    """
    if len(groups) and groups.max() < 1 << 24:
        key = groups.astype(np.uint64) << np.uint64(40) | values >> np.uint64(24)
        order = np.argsort(key)
        key, kept = key[order], values[order]
        if not ((key[1:] == key[:-1]) & (kept[1:] != kept[:-1])).any():
            return order
    return np.lexsort((values, groups))


def shingles(words: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (text index, hash), ordered by text and hash.

    A text with fewer words than ``size`` has one shingle, its whole word sequence.
    """
    value, at = windows(words, texts, size)
    owner = texts[at]
    if len(texts):
        begins = np.flatnonzero(np.diff(texts, prepend=-1))
        counts = np.diff(begins, append=len(texts))
        few = counts < size
        begins, counts = begins[few], counts[few]
        short = counts.astype(np.uint64)
        for k in range(size - 1):
            has = counts > k
            short[has] = short[has] * STEP + words[begins[has] + k]
        value, owner = np.concatenate([value, mixed(short)]), np.concatenate([owner, texts[begins]])
    order = ordered(owner, value)
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], value[new]
