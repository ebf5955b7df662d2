"""Removes every passage of 100 bytes or more that stands earlier in the corpus too.

A suffix array of the corpus, ordered to a depth of 100 bytes, would show the repeated
windows as groups of equal suffixes. The groups are found here by radix passes, most
significant digits first, and a suffix drops out as soon as it is alone in its group.

To start with fewer suffixes than bytes, each window is filed under its anchor: the
32 bytes in it with the smallest hash. Equal windows have equal anchors, at equal places.

1. The first digit is the anchor. Anchors that occur once end here, and so do nearly all.
2. The second digit is all that lies around an anchor within reach of its windows. Where
   that repeats an earlier occurrence, all the windows do.
3. What is left are anchors with differing surroundings, at the edges of passages. The last
   digits of their windows are compared one by one. Windows are dealt to tasks by all their
   bytes, unless an anchor has so few surroundings that these take less room. A window that
   repeats within a piece of the input is settled there, so one that stands in very many
   documents sends a row for each piece, not for each document.

A window is removed if an equal one starts earlier: in a document with a smaller ``doc_id``,
or before it in the same one. Windows lie inside one text, of whole UTF-8 bytes; a null text
reads as empty, and texts under 100 bytes stay as they are. Of repeated texts the first stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.corpus import saved, table
from pricelens.llm.text_arrays import MIX, mixed, text_slices
from pricelens.session import ship_package

DEPTH, ANCHOR = 100, 32
REACH = DEPTH - ANCHOR
#: Random values for bytes; 0 stands for what lies outside the text.
SIGNS = mixed(np.arange(7, 7 + 257, dtype=np.uint64))


def doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of runs twice as long, from those of ``size`` signs, along the last axis."""
    left = hashes[..., :-size] * MIX[0]
    left ^= left >> np.uint64(29)
    left += hashes[..., size:]
    left *= MIX[1]
    return left ^ (left >> np.uint64(32))


def run_hashes(signs: np.ndarray, most: int) -> dict[int, np.ndarray]:
    """Hashes of all runs of 1, 2, 4, ... ``most`` signs."""
    found, size = {1: SIGNS[signs]}, 1
    while size < most:
        found[2 * size] = doubled(found[size], size)
        size *= 2
    return found


def joined(*parts: np.ndarray) -> np.ndarray:
    total = np.zeros_like(parts[0])
    for part in parts:
        total = mixed(total + part)
    return total


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as signs from 1 on, with a gap of DEPTH zeros around each text; where the texts begin."""
    signs = np.zeros(len(data) + DEPTH * (len(offsets) + 1), np.uint16)
    begins = offsets[:-1] + DEPTH * np.arange(1, len(offsets))
    signs[np.arange(len(data)) + np.repeat(begins - offsets[:-1], np.diff(offsets))] = data + np.uint16(1)
    return signs, begins


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(mark, around, doc_id, at) of each anchor in (doc_id, text) batches."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for rows, data, offsets in text_slices(batch.column(1), 1 << 20):
            signs, begins = padded(data, offsets)
            hashes = run_hashes(signs, 128)
            marks = hashes[ANCHOR]
            least = sliding(marks, REACH + 1, np.minimum)
            whole = np.zeros(len(least) + 1, np.int8)
            windows = np.maximum(np.diff(offsets) - DEPTH + 1, 0)
            np.add.at(whole, begins, windows > 0)
            np.subtract.at(whole, begins + windows, windows > 0)
            least = np.where(np.cumsum(whole[:-1]) > 0, least, np.uint64(0))
            edge = np.zeros(REACH, np.uint64)
            best = sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum)
            at = np.flatnonzero((best == marks[: len(best)]) & (best > 0))
            around = joined(hashes[128][at - REACH], hashes[64][at + DEPTH - 64])
            text = np.searchsorted(begins, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks[at].view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids[rows][text]), pa.array((at - begins[text]).astype(np.int32))],
                names=["mark", "around", "doc_id", "at"],
            )


def repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors whose surroundings repeat earlier ones (``whole``), and the first of each surroundings where these differ.

    The rows are sorted by mark, surroundings and place. They are read as a stream: from one
    batch to the next, only the last new surroundings are held.
    """
    held, told = None, False
    for batch in batches:
        if not len(batch):
            continue
        fresh = held is None
        rows = pa.Table.from_batches([batch] if fresh else [held, batch]).combine_chunks()
        mark, around = rows["mark"].to_numpy(), rows["around"].to_numpy()
        new_mark = np.append(True, np.diff(mark) != 0)
        new = new_mark | np.append(True, np.diff(around) != 0)
        first = np.flatnonzero(new)
        differs = np.append(~new_mark[first[1:]], False) | ~new_mark[first]
        if not fresh:
            differs[0] &= not told
        out = ~new
        out[first[differs]] = True
        yield rows.append_column("whole", pa.array(~new)).filter(pa.array(out)).select(["mark", "doc_id", "at", "whole"]).combine_chunks().to_batches()[0] if out.any() else empty(rows)
        last = first[-1]
        told = bool(differs[-1]) or (told and len(first) == 1 and not fresh)
        if not told and not new_mark[last]:
            told = True
        held = rows[int(last) : int(last) + 1].to_batches()[0]


def empty(rows: pa.Table) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.bool_())], names=["mark", "doc_id", "at", "whole"])


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Marks, documents, places, signs around and ``crowded`` of the anchors that (doc_id, text, anchors) batches ask for, some at a time."""
    width = REACH + DEPTH
    for batch in batches:
        ids, asked = batch.column(0).to_numpy(), batch.column(2)
        for rows, data, offsets in text_slices(batch.column(1), 1 << 20):
            signs, begins = padded(data, offsets)
            lists = asked[rows]
            anchors, text = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            mark, at, crowded = (anchors.field(c).to_numpy(zero_copy_only=False) for c in ("mark", "at", "crowded"))
            for part in range(0, len(at), 20_000):
                some = slice(part, part + 20_000)
                places = (begins[text[some]] + at[some] - REACH)[:, None] + np.arange(width)
                yield mark[some], ids[rows][text[some]], at[some], signs[places], crowded[some]


def window_keys(mark: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Hashes of the windows in the signs around each anchor, by where they begin; 0 where none is filed under the anchor."""
    hashes = run_hashes(near, 64)
    last = REACH + 1
    windows = joined(hashes[64][:, :last], hashes[32][:, 64 : 64 + last], hashes[4][:, 96 : 96 + last])
    windows ^= mixed(mark.view(np.uint64))[:, None]
    filed = sliding(near.T, DEPTH, np.minimum).T > 0
    filed &= sliding(hashes[ANCHOR].T, last, np.minimum).T == hashes[ANCHOR][:, REACH : REACH + 1]
    # a window that holds its anchor several times is filed under the first one
    same = hashes[ANCHOR][:, :REACH] == hashes[ANCHOR][:, REACH : REACH + 1]
    filed &= np.arange(last) >= np.where(same.any(1), REACH - same[:, ::-1].argmax(1), 0)[:, None]
    return np.where(filed, windows, np.uint64(0))


def later_spans(mark: np.ndarray, ids: np.ndarray, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """What the windows that repeat earlier ones of these rows cover around each anchor, where all of them overlap; and the other windows."""
    row, place = np.nonzero(keys)
    key, begin = keys[row, place], at[row] - REACH + place
    order = np.lexsort((begin, ids[row], key))
    new = np.append(True, np.diff(key[order]) != 0)[: len(order)]
    repeats = np.zeros(keys.shape, bool)
    repeats[row[order[~new]], place[order[~new]]] = True
    some, first = repeats.any(1), order[new]
    spans = ids[some], (at - REACH + repeats.argmax(1))[some], (at - repeats[:, ::-1].argmax(1) + DEPTH)[some]
    return *spans, key[first], ids[row[first]], begin[first]


def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """DIGITS rows of the anchors that (doc_id, text, anchors) batches ask for.

    An anchor with few surroundings is one row with its ``signs``. Of a crowded one, each window is a row under its own hash.
    Windows that repeat an earlier one of the same piece are known to go: they give their span (with an ``end``) and no rows.
    """
    for mark, ids, at, near, crowded in surroundings(batches):
        few = ~crowded
        signs = np.ascontiguousarray(near[few].astype("<u2"))
        signs = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * near.shape[1]), len(signs), [None, pa.py_buffer(signs)]).cast(pa.binary())
        yield digit_rows(mark[few], ids[few], at[few], signs=signs)
        if crowded.any():
            mark, ids, at = mark[crowded], ids[crowded], at[crowded]
            doc, begin, end, key, key_doc, key_begin = later_spans(mark, ids, at, window_keys(mark, near[crowded]))
            yield digit_rows(mixed(doc.view(np.uint64)).view(np.int64), doc, begin, end=end)
            yield digit_rows(key.view(np.int64), key_doc, key_begin)


DIGITS = "digit long, doc_id long, at int, end int, signs binary"


def digit_rows(digit: np.ndarray, ids: np.ndarray, at: np.ndarray, end: np.ndarray | None = None, signs: pa.Array | None = None) -> pa.RecordBatch:
    n = len(digit)
    last = pa.nulls(n, pa.int32()) if end is None else pa.array(end.astype(np.int32))
    columns = [pa.array(digit), pa.array(ids), pa.array(at.astype(np.int32)), last, pa.nulls(n, pa.binary()) if signs is None else signs]
    return pa.RecordBatch.from_arrays(columns, names=["digit", "doc_id", "at", "end", "signs"])


SPANS = "doc_id long, begin int, end int"


def span_rows(ids: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], names=["doc_id", "begin", "end"])


def compare_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SPANS of what repeats, from DIGITS rows sorted by digit and place.

    Single windows are read as a stream that remembers the last one; only an anchor with few surroundings is held as a whole.
    """

    def compared(rows: pa.Table) -> pa.RecordBatch:
        mark, ids, at = (rows[c].to_numpy() for c in ("digit", "doc_id", "at"))
        near = np.frombuffer(b"".join(rows["signs"].to_pylist()), "<u2").reshape(-1, REACH + DEPTH)
        return span_rows(*later_spans(mark, ids, at, window_keys(mark, near))[:3])

    held, last = None, None
    for batch in batches:
        known, whole = pc.is_valid(batch["end"]), pc.is_valid(batch["signs"])
        spans = batch.filter(known)
        yield span_rows(*(spans[c].to_numpy() for c in ("doc_id", "at", "end")))
        windows = batch.filter(pc.invert(pc.or_(known, whole)))
        if len(windows):
            digit, at = windows["digit"].to_numpy(), windows["at"].to_numpy()
            later = np.append(digit[0] == last, digit[1:] == digit[:-1])
            last = digit[-1]
            yield span_rows(windows["doc_id"].to_numpy()[later], at[later], at[later] + DEPTH)
        rows = pa.Table.from_batches([batch.filter(whole)])
        rows = rows if held is None else pa.concat_tables([held, rows])
        if len(rows):
            digit = rows["digit"].to_numpy()
            done = int(np.searchsorted(digit, digit[-1]))
            held = rows[done:]
            yield compared(rows[:done])
    if held is not None:
        yield compared(held)


def repeated_spans(docs: DataFrame, together: int = 64) -> DataFrame:
    """(doc_id, begin, end) of repeated bytes, the end exclusive; spans of a document can overlap and reach over its end.

    ``together``: up to how many differing surroundings an anchor is sent as a whole, which takes less room than its windows.
    """
    ship_package(docs.sparkSession)
    anchors = docs.mapInArrow(find_anchors, "mark long, around long, doc_id long, at int")
    sorted_ = anchors.repartition("mark").sortWithinPartitions("mark", "around", "doc_id", "at")
    found = saved(sorted_.mapInArrow(repeated_anchors, "mark long, doc_id long, at int, whole boolean"), "passages")
    edges = found.where("not whole").select("mark", "doc_id", "at")
    crowded = edges.groupBy("mark").agg(F.count("*").alias("times")).where(F.col("times") > together).select("mark", F.lit(True).alias("crowded"))
    asked = edges.join(crowded, "mark", "left").select("doc_id", F.struct("at", "mark", F.coalesce("crowded", F.lit(False)).alias("crowded")).alias("anchor"))
    lists = asked.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    rows = docs.join(lists, "doc_id").select("doc_id", "text", "anchors").mapInArrow(digits, DIGITS)
    last = rows.repartition("digit").sortWithinPartitions("digit", "doc_id", "at")
    whole = found.where("whole").select("doc_id", (F.col("at") - REACH).alias("begin"), (F.col("at") + DEPTH).alias("end"))
    return whole.union(last.mapInArrow(compare_digits, SPANS))


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, digest and bytes of what (doc_id, text, spans) batches leave."""
    for batch in batches:
        ids, spans = batch.column(0), batch.column(2)
        for rows, data, offsets in text_slices(batch.column(1)):
            lists = spans[rows].fill_null([])
            flat, text = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            edges = np.zeros(len(data) + 1, np.int64)
            begin = offsets[text] + np.maximum(flat.field("begin").to_numpy(), 0)
            np.add.at(edges, begin, 1)
            np.subtract.at(edges, np.minimum(offsets[text] + flat.field("end").to_numpy(), offsets[text + 1]), 1)
            gone = np.cumsum(edges[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            filled = offsets[:-1][np.diff(offsets) > 0]
            opens[filled] = gone[filled]
            count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [ids[rows], pa.array(np.diff(offsets)), pa.array(count(gone)), pa.array(count(opens)), pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )


def remove_repeated_passages(docs: DataFrame, together: int = 64) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept): what is left of every document."""
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, together).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    rows = docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(cut_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def run_remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    return remove_repeated_passages(table(spark, folder, "documents")).drop("kept")
