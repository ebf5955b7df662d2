"""Removes lines that repeat an earlier line of the corpus, exactly or nearly.

A line's tokens are its words, without regard to the case of A-Z; a word's second occurrence in the line is a token of
its own, and so on. A line goes if an earlier one (of a smaller ``doc_id``, or higher up in the document) shares
tokens with it to a Jaccard similarity of 0.75 or more. So a line of 12 words goes if one word of it was changed,
and the order of words doesn't count. The join is exact.

Tokens are put in order of rarity, the corpus's frequent ones last. Two lines that are similar enough share a token
among the first seventh of the shorter one and the first quarter of the longer one, so only these are compared.
They meet at the rarest token they share, so all tokens before it differ. A pair is passed over if the lengths, or these
places and the parities of the tokens that follow, leave too few tokens to share. The rest is held against 256 parities
of each line, and what these leave is verified on the lines themselves: each line against its likeliest candidate first,
and against all others if that one doesn't match. So a group of near copies gives few pairs a line, and few texts are read again.

Lines without words stay. A null text has no lines and stays null. A repeated document loses all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.corpus import saved, table
from pricelens.llm.near_copies import whole_groups
from pricelens.llm.text_arrays import STEP, Splitter, among, mixed, ordered, text_slices
from pricelens.session import ship_package


@dataclass(frozen=True)
class LineRule:
    """``frequent``: how many of the corpus's most frequent tokens are known by count; the others count as rare.

    ``tries``: candidates of a line for each token, of which the likeliest is verified before all others.
    ``cell``: lines with a token that occurs more often than this are dealt to several cells, and each two cells are compared.
    """

    percent: int = 75
    frequent: int = 100_000
    tries: int = 4
    cell: int = 250_000


def numbered_words(words: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line, token) of every word, ordered by line and word; equal words of a line are told apart by their number."""
    order = ordered(lines, words)
    words, lines = words[order], lines[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (lines[1:] != lines[:-1])
    place = np.arange(len(words))
    number = place - np.maximum.accumulate(np.where(new, place, 0))
    return lines, mixed(words + number.astype(np.uint64) * STEP)


def line_tokens(column: pa.Array, least: int = 1) -> Iterator[tuple]:
    """For slices of texts: rows, text index and number of each line of at least ``least`` tokens; line index and hash of each token."""
    words, lines = Splitter(fold_case=True), Splitter(b"\n")
    for rows, data, offsets in text_slices(column):
        newline = np.flatnonzero(data == 10) + 1
        begins = np.unique(np.concatenate([offsets[:-1], newline]))
        begins = begins[begins < len(data)]
        text = np.searchsorted(offsets, begins, side="right") - 1
        number = np.arange(len(begins)) - np.searchsorted(text, text)
        starts, _, _ = words.spans(data, np.append(begins, len(data)))
        of = np.searchsorted(begins, starts, side="right") - 1
        owner, token = numbered_words(words.hashes(data, starts), of)
        enough = np.bincount(owner, minlength=len(begins)) >= least
        keep = enough[owner]
        place = np.cumsum(enough) - 1
        yield rows, text[enough], number[enough], place[owner[keep]], token[keep]


def prints_of(owner: np.ndarray, tokens: np.ndarray, n: int) -> np.ndarray:
    """A fingerprint of each line's token set."""
    return np.add.reduceat(mixed(tokens ^ np.uint64(0xA5A5A5A5)), np.searchsorted(owner, np.arange(n))) if n else np.zeros(0, np.uint64)


def marks_of(owner: np.ndarray, tokens: np.ndarray, n: int) -> list[np.ndarray]:
    """256 parities of each line's tokens, as four numbers."""
    starts, part, bits = np.searchsorted(owner, np.arange(n)), tokens >> np.uint64(6) & np.uint64(3), np.uint64(1) << (tokens & np.uint64(63))
    return [np.bitwise_xor.reduceat(np.where(part == k, bits, np.uint64(0)), starts) if n else np.zeros(0, np.uint64) for k in range(4)]


MARKS = [f"marks_{k}" for k in range(4)]
LINES = "doc_id long, line int, print long, times int, " + ", ".join(f"{name} long" for name in MARKS)
HALF = np.uint64((1 << 32) - 1)
# ``spot`` is half of the line's fingerprint and its number, ``extent`` its size and the token's place.
PREFIXES = "cell long, even long, odd long, doc_id long, spot long, extent long"
NEAR = "doc_id long, line int, by_doc long, by_line int, cell long, size int, more boolean"
SETS = "doc_id long, line int, tokens array<long>, fine array<long>"
# Numbers of 64 parities in ``fine``.
FINE = 64
# Lines of up to this many tokens get by with 64 parities.
NARROW = 80


def named(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """The columns as a batch with the names of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[field.split()[0] for field in schema.split(", ")])


def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """LINES rows of every line with words.

    Rows without a line give a token that occurs in several lines of a slice (``print``) and how often (``times``).
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for rows, text, number, owner, tokens in line_tokens(batch.column(1)):
            n = len(text)
            marks = [bits.view(np.int64) for bits in marks_of(owner, tokens, n)]
            yield named(LINES, ids[rows][text], number.astype(np.int32), prints_of(owner, tokens, n).view(np.int64), pa.nulls(n, pa.int32()), *marks)
            value, times = np.unique(tokens[np.bincount(owner, minlength=n)[owner] > 1], return_counts=True)
            value, times = value[times > 3].view(np.int64), times[times > 3].astype(np.int32)
            none = pa.nulls(len(value), pa.int64())
            yield named(LINES, none, pa.nulls(len(value), pa.int32()), value, times, *[none] * len(MARKS))


class Earliest:
    """The first document in which a task has seen each line."""

    def __init__(self):
        self.prints, self.docs = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Adds lines and marks those that come before every equal one so far."""
        first = np.lexsort((docs, prints))
        first = first[np.append(True, np.diff(prints[first]) != 0)[: len(first)]]
        if len(self.prints):
            at = np.minimum(np.searchsorted(self.prints, prints[first]), len(self.prints) - 1)
            first = first[(self.prints[at] != prints[first]) | (docs[first] < self.docs[at])]
        self.prints, at = np.unique(np.concatenate([prints[first], self.prints]), return_index=True)
        self.docs = np.concatenate([docs[first], self.docs])[at]
        marks = np.zeros(len(prints), bool)
        marks[first] = True
        return marks


def prefixes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, times: np.ndarray, rule: LineRule) -> Iterator[pa.RecordBatch]:
    """PREFIXES rows of the rarest tokens of each line; a task lists equal lines once, or again if it meets an earlier one.

    ``even`` and ``odd`` are 64 parities each of the tokens that come after the row's own; lines of up to NARROW tokens
    have both combined in ``even``, and 0 in ``odd``. Lines of one token are left out: only equal
    lines are similar enough to them, and these are found by their fingerprints.
    """
    seen = Earliest()
    order = np.argsort(frequent)
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for rows, text, number, owner, tokens in line_tokens(batch.column(1), 2):
            n, docs = len(text), ids[rows][text]
            prints = prints_of(owner, tokens, n)
            mine = seen.add(prints, docs)[owner]
            owner, tokens = owner[mine], tokens[mine]
            common = np.zeros(len(tokens), np.int64)
            if len(frequent):
                hit = among(tokens, frequent[order])
                common[hit] = len(frequent) - order[np.searchsorted(frequent[order], tokens[hit])]
            # a line's tokens come in order of their words' hashes, which decides between equally rare ones
            sort = np.argsort(owner * (len(frequent) + 1) + common, kind="stable")
            tokens, common = tokens[sort], common[sort]
            size = np.bincount(owner, minlength=n)
            ends = np.cumsum(size)
            place = np.arange(len(owner)) - (ends - size)[owner]
            marks = np.uint64(1) << (tokens >> np.uint64(1) & np.uint64(63))
            even, odd = (np.bitwise_xor.accumulate(np.where(tokens & np.uint64(1) == k, marks, np.uint64(0))) for k in (0, 1))
            even, odd = (bits ^ bits[ends[owner] - 1] for bits in (even, odd))
            size = size[owner]
            even, odd = np.where(size > NARROW, even, even ^ odd), np.where(size > NARROW, odd, np.uint64(0))
            near = np.flatnonzero(place <= size - -(-rule.percent * size // 100))
            cells = np.ones(len(near), np.int64)
            known = common[near] > 0
            cells[known] += times[len(frequent) - common[near][known]] // rule.cell
            copy = np.repeat(np.arange(len(near)), cells)
            other = np.arange(len(copy)) - np.repeat(np.cumsum(cells) - cells, cells)
            near, cells = near[copy], cells[copy]
            of = owner[near]
            home = (prints[of] % cells.astype(np.uint64)).astype(np.int64)
            pair = np.minimum(home, other) * cells + np.maximum(home, other)
            spot = prints[of] & ~HALF | number[of].astype(np.uint64)
            extent = size[near].astype(np.int64) << 32 | place[near].astype(np.int64)
            cell = mixed(tokens[near] + pair.astype(np.uint64) * STEP)
            yield named(PREFIXES, cell.view(np.int64), even[near].view(np.int64), odd[near].view(np.int64), docs[of], spot.view(np.int64), extent)


def gathered(batches: Iterator[pa.RecordBatch], rows: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer, larger batches."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, n = [], 0
    yield from held


def candidates(batches: Iterator[pa.RecordBatch], rule: LineRule) -> Iterator[pa.RecordBatch]:
    """NEAR rows: each line with some earlier ones that share a token and pass the filters.

    ``size`` is that of both lines together. A line with ``rule.tries`` of them looks no further. It is marked ``more``, and all lines of
    that cell are listed, each once, for a later look.
    """
    for rows, _ in whole_groups(gathered(batches), ["cell"]):
        cell = rows["cell"].to_numpy()
        same = cell[1:] == cell[:-1]
        rows = rows.filter(pa.array(np.append(same, False) | np.append(False, same)))
        cell, even, odd, docs, spot, extent = (rows[c].to_numpy() for c in rows.column_names)
        prints, line, size, place = spot >> 32, (spot & int(HALF)).astype(np.int32), extent >> 32, extent & int(HALF)
        order = np.lexsort((line, docs, prints, cell))
        order = order[np.append(True, sum(c[order][1:] != c[order][:-1] for c in (cell, prints, even, odd, size)) > 0)[: len(order)]]
        order = order[np.lexsort((line[order], docs[order], size[order], cell[order]))]
        cell, even, odd, docs, line, size, place = (c[order] for c in (cell, even, odd, docs, line, size, place))
        n = len(cell)
        group = np.cumsum(np.append(True, np.diff(cell) != 0)[:n]) - 1
        age = np.empty(n, np.int64)
        age[np.lexsort((line, docs))] = np.arange(n)
        # the shorter line of a pair shares a token among its first ones, a seventh of them at 75 percent
        first = np.flatnonzero(place <= size + -2 * rule.percent * size // (100 + rule.percent))
        tried, more, found = np.zeros(n, np.int64), np.zeros(n, bool), []

        def look(own: np.ndarray, at: np.ndarray, others: np.ndarray, step: int) -> None:
            """Compares each line with ``others[at]`` and on in steps, as long as these are of its cell and near its length."""
            while len(own):
                inside = (at >= 0) & (at < len(others))
                own, at = own[inside], at[inside]
                other = others[at]
                a, b = size[own], size[other]
                inside = (group[own] == group[other]) & (100 * np.minimum(a, b) >= rule.percent * np.maximum(a, b))
                own, at, other, a, b = own[inside], at[inside], other[inside], a[inside], b[inside]
                left, right = even[own] ^ even[other], odd[own] ^ odd[other]
                wide = np.minimum(a, b) > NARROW
                left, right = np.where(wide, left, left ^ right), np.where(wide, right, 0)
                apart = sum(np.bitwise_count(bits.view(np.uint64)).astype(np.int64) for bits in (left, right))
                most = (a + b - place[own] - place[other] - apart) // 2
                fits = (age[other] < age[own]) & (100 * most >= rule.percent * (a + b - most))
                if fits.any():
                    found.append((own[fits], other[fits]))
                    tried[own[fits]] += 1
                    enough = tried[own] >= rule.tries
                    more[own[enough]] = True
                    own, at = own[~enough], at[~enough]
                at = at + step

        every = np.arange(n)
        look(every, np.searchsorted(first, every) - 1, first, -1)
        longer = first[~more[first]]
        look(longer, longer + 1, every, 1)
        if found:
            x, y = (np.concatenate(side) for side in zip(*found))
            yield named(NEAR, docs[x], line[x], docs[y], line[y], pa.nulls(len(x), pa.int64()), (size[x] + size[y]).astype(np.int32), pa.nulls(len(x), pa.bool_()))
        if more.any():
            listed = np.isin(group, group[more])
            none = [pa.nulls(int(listed.sum()), kind) for kind in (pa.int64(), pa.int32())]
            yield named(NEAR, docs[listed], line[listed], *none, cell[listed], size[listed].astype(np.int32), more[listed])


def tokens_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SETS rows of the lines that (doc_id, text, lines) batches ask for; ``fine`` are 4096 parities of the tokens."""
    for batch in batches:
        ids, asked = batch.column(0).to_numpy(), batch.column(2)
        for rows, text, number, owner, tokens in line_tokens(batch.column(1), 2):
            lists = asked[rows]
            key = lambda t, n: t.astype(np.uint64) << np.uint64(32) | n.astype(np.uint64)
            wanted = np.sort(key(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()))
            pick = among(key(text, number), wanted)
            cut = np.searchsorted(owner, np.arange(len(text) + 1))
            values = [tokens[cut[k] : cut[k + 1]].view(np.int64) for k in np.flatnonzero(pick)]
            mine = pick[owner]
            own, of = tokens[mine], (np.cumsum(pick) - 1)[owner[mine]]
            fine = np.zeros(len(values) * FINE, np.uint64)
            np.bitwise_xor.at(fine, of * FINE + (own >> np.uint64(6) & np.uint64(FINE - 1)).astype(np.int64), np.uint64(1) << (own & np.uint64(63)))
            fine = pa.ListArray.from_arrays(np.arange(0, len(fine) + 1, FINE, dtype=np.int32), fine.view(np.int64))
            yield named(SETS, ids[rows][text[pick]], number[pick].astype(np.int32), pa.array(values, pa.list_(pa.int64())), fine)


def repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """(doc_id, line) of every line that repeats an earlier one; lines are numbered from 0."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    listed = saved(docs.mapInArrow(list_lines, LINES), "lines")
    counted = listed.where("line is null").groupBy(F.col("print").alias("token")).agg(F.sum("times").alias("times"))
    top = counted.orderBy(F.desc("times"), "token").limit(rule.frequent).toArrow()
    frequent = top["token"].to_numpy().view(np.uint64) if top.num_rows else np.zeros(0, np.uint64)
    times = top["times"].to_numpy()
    rare = docs.mapInArrow(lambda b: prefixes(b, frequent, times, rule), PREFIXES)
    near = saved(rare.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda b: candidates(b, rule), NEAR), "lines")

    marks = listed.where("line is not null").select("doc_id", "line", *MARKS)
    by_marks = marks.toDF("by_doc", "by_line", *(f"by_{name}" for name in MARKS))
    apart = sum(F.bit_count(F.col(name).bitwiseXOR(F.col(f"by_{name}"))) for name in MARKS)
    place = ["doc_id", "line", "by_doc", "by_line"]

    def alike(sizes: Column, apart: Column = apart) -> Column:
        """Whether two lines of together ``sizes`` tokens can be similar enough if ``apart`` parities differ."""
        return 100 * (sizes - apart) >= rule.percent * (sizes + apart)

    def matched(some: DataFrame) -> DataFrame:
        """(doc_id, line) of the pairs that are similar enough, by the lines themselves."""
        some = saved(some.select(place), "lines")
        asked = some.select("doc_id", "line").union(some.select("by_doc", "by_line")).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
        sets = saved(docs.join(asked, "doc_id").select("doc_id", "text", "lines").mapInArrow(tokens_of_lines, SETS), "lines")
        own, by = sets.drop("fine"), sets.select(F.col("doc_id").alias("by_doc"), F.col("line").alias("by_line"), F.col("tokens").alias("by_tokens"))
        fine = sets.select("doc_id", "line", F.size("tokens").alias("size"), "fine")
        close = some.join(fine, ["doc_id", "line"]).join(fine.toDF("by_doc", "by_line", "by_size", "by_fine"), ["by_doc", "by_line"])
        differ = F.aggregate(F.zip_with("fine", "by_fine", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
        close = close.where(alike(F.col("size") + F.col("by_size"), differ)).select(place)
        shared, both = F.size(F.array_intersect("tokens", "by_tokens")), F.size("tokens") + F.size("by_tokens")
        hits = close.join(own, ["doc_id", "line"]).join(by, ["by_doc", "by_line"]).where(100 * shared >= rule.percent * (both - shared))
        return saved(hits.select("doc_id", "line").distinct(), "lines")

    pairs = near.where("by_doc is not null").groupBy(place).agg(F.first("size").alias("size"))
    pairs = pairs.join(marks, ["doc_id", "line"]).join(by_marks, ["by_doc", "by_line"]).where(alike(F.col("size"))).select(*place, apart.alias("apart"))
    pairs = saved(pairs, "lines")
    found = matched(pairs.groupBy("doc_id", "line").agg(F.min(F.struct("apart", "by_doc", "by_line")).alias("by")).select("doc_id", "line", "by.by_doc", "by.by_line"))
    left = near.where("more").join(found, ["doc_id", "line"], "left_anti").select("cell", "doc_id", "line", "size").join(marks, ["doc_id", "line"])
    left = saved(left, "lines")
    others = near.where("cell is not null").join(left.select("cell").distinct(), "cell", "left_semi")
    others = others.select("cell", F.col("doc_id").alias("by_doc"), F.col("line").alias("by_line"), F.col("size").alias("by_size")).join(by_marks, ["by_doc", "by_line"])
    sooner = F.expr("by_doc < doc_id or by_doc = doc_id and by_line < line")
    rest = left.join(others, "cell").where(sooner & alike(F.col("size") + F.col("by_size")))
    found = found.union(matched(rest.select(place).union(pairs.join(found, ["doc_id", "line"], "left_anti").select(place)).distinct()))

    lines = listed.where("line is not null").select("doc_id", "line", "print")
    firsts = lines.groupBy("print").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("times")).where("times > 1")
    copies = lines.join(firsts, "print").where(F.struct("doc_id", "line") != F.col("first")).select("doc_id", "line")
    return copies.union(found).distinct()


def without_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; ``n_lines`` and ``n_removed`` are added."""
    removed = repeated_lines(docs, rule).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_lines"))
    lines = F.split("text", "\n")
    numbers = F.map_from_arrays("_lines", "_lines")
    kept = F.array_join(F.filter(lines, lambda line, k: numbers[k].isNull()), "\n")
    return (
        docs.join(removed, F.col("doc_id") == F.col("_doc"), "left")
        .withColumns({
            "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
            "n_removed": F.coalesce(F.size("_lines"), F.lit(0)).cast("long"),
            "text": F.when(F.col("_doc").isNull(), F.col("text")).otherwise(kept),
        })
        .drop("_doc", "_lines")
    )


def run_remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    docs = table(spark, folder, "documents")
    return without_repeated_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")
