"""Groups documents whose five-word shingles overlap by a Jaccard similarity of 0.75 or more.

Documents with equal shingle sets count as one. Each of the others is described by its
smallest shingle hashes, its landmarks, and by a count vector: shingles are hashed into
groups and counted. Linked documents share a landmark (of 24, all are missed with a
probability below 0.25^24), so only documents around a common landmark are compared.

There the count vectors are packed into a tree: leaves of documents of like size, each
with the largest count in every group. Two sets can't share more shingles than the sum
over the groups of the smaller counts, so leaves, and then documents, whose bound is too
low for a link are passed over. Of the pairs left, a spanning forest is verified on the
whole texts. Where one of its pairs fails, a second round tries every pair around it that
could still join two groups. So a group of many near copies costs few comparisons, and no
link between groups is lost.

A landmark in very many documents is compared in cells of bounded size. Words are split
at white space, A-Z in lower case; a text with fewer words is one shingle; a text without
words, null included, is linked with nothing. Repeated documents end in one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.corpus import saved, table
from pricelens.llm.text_arrays import Splitter, among, mixed, shingles, text_slices
from pricelens.session import ship_package

SKETCH = "doc_id long, n_shingles long, print array<long>, landmarks array<long>, counts binary"
GROUPS, COARSE = 512, 32


@dataclass(frozen=True)
class Likeness:
    """A link needs ``percent`` of the union in common. ``cell``: members compared in one piece."""

    percent: int = 75
    size: int = 5
    landmarks: int = 24
    cell: int = 2048
    leaf: int = 32


def sketches(batches: Iterator[pa.RecordBatch], rule: Likeness) -> Iterator[pa.RecordBatch]:
    """SKETCH rows of (doc_id, text) batches. ``print`` is a fingerprint of the whole set."""
    split = Splitter(fold_case=True)
    for batch in batches:
        for rows, data, offsets in text_slices(batch.column(1)):
            n = len(offsets) - 1
            starts, _, texts = split.spans(data, offsets)
            owner, value = shingles(split.hashes(data, starts), texts, rule.size)
            total = np.bincount(owner, minlength=n)
            begins = np.cumsum(total) - total
            prints = np.zeros((n, 2), np.uint64)
            filled = total > 0
            for k, bits in enumerate((value, mixed(value ^ np.uint64(0xA5A5A5A5)))):
                prints[filled, k] = np.add.reduceat(bits, begins[filled]) if len(value) else 0
            counts = np.bincount(owner * GROUPS + (value % np.uint64(GROUPS)).astype(np.int64), minlength=n * GROUPS)
            counts = np.minimum(counts, 255).astype(np.uint8).reshape(n, GROUPS)
            marks = np.split(value.view(np.int64), begins[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[rows], pa.array(total), pa.array(prints.view(np.int64).tolist(), pa.list_(pa.int64())),
                    pa.array([m[: rule.landmarks] for m in marks], pa.list_(pa.int64())), pa.array([c.tobytes() for c in counts], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "print", "landmarks", "counts"],
            )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of sorted rows with the bounds of their groups; no group is cut between two tables."""
    held: list[pa.RecordBatch] = []

    def edges(rows: pa.Table) -> np.ndarray:
        new = np.zeros(rows.num_rows - 1, bool)
        for key in keys:
            new |= np.diff(rows[key].to_numpy()) != 0
        return np.flatnonzero(new) + 1

    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([*held, batch])
        cuts = edges(rows)
        if len(cuts):
            yield rows[: cuts[-1]], np.concatenate([[0], cuts])
            rows = rows[cuts[-1] :]
        held = rows.to_batches()
    if held:
        rows = pa.Table.from_batches(held)
        yield rows, np.array([0, rows.num_rows])


def possible(sizes: np.ndarray, others: np.ndarray, shared: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes can be linked if they share at most ``shared``."""
    return 100 * shared >= percent * (sizes + others - shared)


def near_pairs(sizes: np.ndarray, counts: np.ndarray, rule: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, in order of size, whose count vectors allow a link."""
    rough = counts.reshape(len(counts), COARSE, -1).sum(2, dtype=np.int32)
    over = sizes - counts.sum(1, dtype=np.int64)
    leaves = range(0, len(sizes), rule.leaf)
    boxes = np.array([rough[at : at + rule.leaf].max(0) for at in leaves])
    box_over = np.array([over[at : at + rule.leaf].max() for at in leaves])
    found = []
    for k, at in enumerate(leaves):
        own = slice(at, min(at + rule.leaf, len(sizes)))
        bound = np.minimum(boxes[k], boxes[k:]).sum(1) + np.minimum(box_over[k], box_over[k:])
        near = np.flatnonzero(possible(sizes[at], sizes[at :: rule.leaf], bound, rule.percent) & (100 * sizes[own][-1] >= rule.percent * sizes[at :: rule.leaf]))
        if not len(near):
            continue
        others = (at + near[:, None] * rule.leaf + np.arange(rule.leaf)).ravel()
        others = others[others < len(sizes)]
        bound = np.minimum(rough[own, None], rough[others]).sum(2) + np.minimum(over[own, None], over[others])
        a, b = np.nonzero(possible(sizes[own, None], sizes[others], bound, rule.percent))
        a, b = a + at, others[b]
        a, b = a[a < b], b[a < b]
        for part in range(0, len(a), 8192):
            x, y = a[part : part + 8192], b[part : part + 8192]
            shared = np.minimum(counts[x], counts[y]).sum(1, dtype=np.int64) + np.minimum(over[x], over[y])
            fits = possible(sizes[x], sizes[y], shared, rule.percent)
            found.append((x[fits], y[fits]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def spanning(a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Indexes of pairs that connect all that the pairs (a, b) connect, beyond equal labels."""
    _, labels = np.unique(labels, return_inverse=True)
    left, chosen = np.arange(len(a)), []
    while len(left := left[labels[a[left]] != labels[b[left]]]):
        x, y = labels[a[left]], labels[b[left]]
        first = np.full(len(labels), len(left))
        np.minimum.at(first, np.concatenate([x, y]), np.tile(np.arange(len(left)), 2))
        pick = np.unique(first[first < len(left)])
        chosen.append(left[pick])
        hook = np.arange(len(labels))
        np.minimum.at(hook, np.maximum(x[pick], y[pick]), np.minimum(x[pick], y[pick]))
        while (hook[hook] != hook).any():
            hook = hook[hook]
        labels = hook[labels]
    return np.concatenate(chosen) if chosen else left


def pairs_to_verify(batches: Iterator[pa.RecordBatch], rule: Likeness, every: bool) -> Iterator[pa.RecordBatch]:
    """(a, b) pairs of the members of cells: a spanning forest, or ``every`` pair between two components."""
    for rows, bounds in whole_groups(batches, ["mark", "low", "high"]):
        ids, sizes, groups = (rows[c].to_numpy() for c in ("doc_id", "n_shingles", "component"))
        side, low, high = (rows[c].to_numpy() for c in ("slice", "low", "high"))
        counts = rows["counts"].combine_chunks()
        for begin, end in zip(bounds, [*bounds[1:], len(ids)]):
            if end - begin < 2 or (groups[begin:end] == groups[begin]).all():
                continue
            order = begin + np.lexsort((ids[begin:end], sizes[begin:end]))
            vectors = np.frombuffer(b"".join(counts.take(pa.array(order)).to_pylist()), np.uint8).reshape(-1, GROUPS)
            a, b = near_pairs(sizes[order], vectors, rule)
            a, b = order[a], order[b]
            own = ((side[a] != side[b]) | (low[a] == high[a])) & (groups[a] != groups[b])
            a, b = a[own], b[own]
            a, b = np.where(ids[a] < ids[b], a, b), np.where(ids[a] < ids[b], b, a)
            first = np.lexsort((ids[b], ids[a]))
            a, b = a[first], b[first]
            pick = np.arange(len(a)) if every else spanning(a - begin, b - begin, groups[begin:end])
            if len(pick):
                yield pa.RecordBatch.from_arrays([pa.array(ids[a[pick]]), pa.array(ids[b[pick]])], names=["a", "b"])


def verify(batches: Iterator[pa.RecordBatch], rule: Likeness) -> Iterator[pa.RecordBatch]:
    """(a, b, linked) of (a, b, text_a, text_b) batches, by the exact similarity of the whole texts."""
    split = Splitter(fold_case=True)

    def sets(data, offsets):
        starts, _, texts = split.spans(data, offsets)
        owner, value = shingles(split.hashes(data, starts), texts, rule.size)
        return owner, value ^ mixed(owner.astype(np.uint64) + np.uint64(1))

    for batch in batches:
        for rows, data, offsets in text_slices(batch["text_a"]):
            owner, value = sets(data, offsets)
            total, shared = np.bincount(owner, minlength=len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64)
            for part, data, offsets in text_slices(batch["text_b"][rows]):
                other, across = sets(data, offsets)
                across ^= mixed(other.astype(np.uint64) + np.uint64(1)) ^ mixed((other + part.start).astype(np.uint64) + np.uint64(1))
                total[part] += np.bincount(other, minlength=len(offsets) - 1)
                shared += np.bincount(owner[among(value, np.sort(across))], minlength=len(shared))
            yield pa.RecordBatch.from_arrays(
                [batch["a"][rows], batch["b"][rows], pa.array(100 * shared >= rule.percent * (total - shared))], names=["a", "b", "linked"]
            )


def link_copies(docs: DataFrame, rule: Likeness = Likeness()) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest document that each one is linked with, directly or through others."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    known = saved(docs.mapInArrow(lambda batches: sketches(batches, rule), SKETCH), "near_copies")
    classes = known.where("n_shingles > 0").groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"))
    distinct = known.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    marks = distinct.select("doc_id", F.explode("landmarks").alias("mark"))
    common = marks.groupBy("mark").agg(F.count("*").alias("members")).where("members > 1")
    slices = F.ceil(F.col("members") / rule.cell).cast("int")
    members = marks.join(common, "mark").select("mark", "doc_id", slices.alias("slices"), F.pmod(F.xxhash64("doc_id"), slices).cast("int").alias("slice"))
    members = saved(members, "near_copies")

    def verified(around: DataFrame, names: DataFrame | None) -> DataFrame:
        """(a, b, linked) of the pairs to verify; ``names`` are the components known so far."""
        cells = (
            around.select("mark", "doc_id", "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"))
            .select("mark", "doc_id", "slice", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"))
            .join(distinct.select("doc_id", "n_shingles", "counts"), "doc_id")
        )
        if names is not None:
            cells = cells.join(names.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        every = names is not None
        component = F.col("doc_id") if names is None else F.coalesce("component", "doc_id")
        cells = cells.withColumn("component", component).repartition("mark", "low", "high").sortWithinPartitions("mark", "low", "high")
        pairs = cells.mapInArrow(lambda batches: pairs_to_verify(batches, rule, every), "a long, b long").distinct()
        one, two = (docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
        texts = pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
        return saved(texts.mapInArrow(lambda batches: verify(batches, rule), "a long, b long, linked boolean"), "near_copies")

    tried = verified(members, None)
    links, failed = tried.where("linked"), tried.where("not linked")
    names = connected_components(links)
    if not failed.isEmpty():
        # only what hangs together with a failed pair can still hold an untried link
        together = connected_components(tried)
        doubtful = together.join(failed.select(F.col("a").alias("node")), "node").select("component").distinct()
        around = members.join(together.join(doubtful, "component").select(F.col("node").alias("doc_id")), "doc_id")
        more = verified(around, names).where("linked")
        if not more.isEmpty():
            names = connected_components(links.union(more))
    first = classes.join(names.withColumnRenamed("node", "first"), "first", "left").select("print", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return known.join(first, ["print", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_link_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return link_copies(table(spark, folder, "documents"))
