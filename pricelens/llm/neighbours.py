"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a bounded sample is cut into equal parts with few edges between
them. A small classifier learns in which parts the neighbours of a vector lie. Every
vector is stored in its likeliest part; a query searches the few parts that the classifier
finds most probable and ranks their vectors by exact inner products in double precision.
Where these parts hold too few vectors, it searches the next likeliest ones as well.

Parts are searched in cells of bounded size, so a part that holds a third of all vectors
becomes many tasks. Vectors that are null, zero, of another length than most, or hold null
or non-finite components take no part. Ties go to the smaller id; repeated vectors are
candidates each on their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.corpus import saved, table
from pricelens.session import ship_package

FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Search:
    """``sample`` bounds the vectors that parts are learned from; ``cell`` the vectors compared in one piece."""

    neighbours: int = 20
    parts: int = 16
    probes: int = 13
    sample: int = 12_000
    edges: int = 50
    hidden: int = 128
    steps: int = 600
    cell: int = 8192


def neighbour_graph(vectors: np.ndarray, edges: int) -> np.ndarray:
    """For each vector, the ``edges`` others with the largest inner products."""
    near = np.empty((len(vectors), min(edges, len(vectors) - 1)), np.int64)
    for at in range(0, len(vectors), 1024):
        score = vectors[at : at + 1024] @ vectors.T
        score[np.arange(len(score)), np.arange(at, at + len(score))] = -np.inf
        near[at : at + 1024] = np.argpartition(-score, near.shape[1] - 1, axis=1)[:, : near.shape[1]]
    return near


def balanced_parts(near: np.ndarray, parts: int, seed: int = 5) -> np.ndarray:
    """Cuts the graph in halves, again and again, at the median of its slowest smooth wave."""
    part, random = np.zeros(len(near), np.int64), np.random.default_rng(seed)
    tails, heads = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    size = 1
    while size < parts:
        wave = random.standard_normal(len(near))
        inside = part[tails] == part[heads]
        a, b = np.concatenate([tails[inside], heads[inside]]), np.concatenate([heads[inside], tails[inside]])
        degree = np.bincount(a, minlength=len(near)) + 1.0
        weight = np.bincount(part, degree, size)
        for _ in range(60):
            wave = (wave + np.bincount(a, wave[b], len(near))) / degree
            wave -= (np.bincount(part, wave * degree, size) / weight)[part]
            wave /= np.sqrt(np.bincount(part, wave**2, size) + 1e-30)[part]
        order = np.lexsort((wave, part))
        counts = np.bincount(part, minlength=size)
        place = np.empty(len(near), np.int64)
        place[order] = np.arange(len(near)) - np.repeat(np.cumsum(counts) - counts, counts)
        part = 2 * part + (place >= (counts / 2)[part])
        size *= 2
    return part


class Router:
    """A network with one hidden layer that tells how probable each part is for a vector's neighbours."""

    def __init__(self, vectors: np.ndarray, aims: np.ndarray, hidden: int, steps: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self.scale = 1 / max(float(np.sqrt((vectors**2).mean())), 1e-300)
        shapes = [(vectors.shape[1] + 1, hidden), (hidden + 1, aims.shape[1])]
        self.layers = [random.standard_normal(s) * np.sqrt(2 / s[0]) for s in shapes]
        mean, square = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
        for step in range(1, steps + 1):
            rows = random.integers(0, len(vectors), 1024)
            first, second, guess = self.forward(vectors[rows])
            error = (guess - aims[rows]) / len(rows)
            back = (error @ self.layers[1][:-1].T) * (second[:, :-1] > 0)
            for k, slope in enumerate((first.T @ back, second.T @ error)):
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                self.layers[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)

    def forward(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ones = np.ones((len(vectors), 1))
        first = np.hstack([vectors * self.scale, ones])
        second = np.hstack([np.maximum(first @ self.layers[0], 0), ones])
        logits = second @ self.layers[1]
        power = np.exp(logits - logits.max(1, keepdims=True))
        return first, second, power / power.sum(1, keepdims=True)

    def likeliest(self, vectors: np.ndarray, most: int) -> np.ndarray:
        return np.argsort(-self.forward(vectors)[2], axis=1, kind="stable")[:, :most]


def learned_router(vectors: np.ndarray, search: Search) -> Router:
    near = neighbour_graph(vectors, search.edges)
    part = balanced_parts(near, search.parts)
    aims = np.zeros((len(vectors), search.parts))
    np.add.at(aims, (np.arange(len(vectors))[:, None], part[near]), 1 / (near.shape[1] + 1))
    aims[np.arange(len(vectors)), part] += 1 / (near.shape[1] + 1)
    return Router(vectors, aims, search.hidden, search.steps)


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) rows that can be compared, all of the most common length."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fine = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(~bad & F.exists("embedding", lambda x: x != 0))
    length = fine.agg(F.mode(F.size("embedding"), True)).head()[0]
    return fine.where(F.size("embedding") == (length or 0))


def products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The inner product of each pair of rows, always summed in the same order, so that equal vectors tie."""
    total = np.zeros(len(one))
    for k in range(one.shape[1]):
        total += one[:, k] * two[:, k]
    return total


def search_cell(key: tuple, queries: pa.Table, stored: pa.Table, most: int) -> pa.Table:
    """The ``most`` nearest stored vectors of each query within one cell.

    Equal vectors are compared once; of each, the smallest ids count.
    """
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and stored.num_rows:
        stored = stored.sort_by("vec_id")
        ids = stored["vec_id"].to_numpy()
        vectors, same = np.unique(matrix(stored["embedding"].combine_chunks()), axis=0, return_inverse=True)
        by_vector = np.argsort(same, kind="stable")
        copies = np.bincount(same)
        first = np.cumsum(copies) - copies
        # the query itself can be among the copies
        used = np.minimum(copies, most + 1)
        asked, sought = queries["vec_id"].to_numpy(), matrix(queries["embedding"].combine_chunks())
        for at in range(0, len(asked), 256):
            some = sought[at : at + 256]
            # a few more than needed, as the last bits of these scores depend on the place in the matrix
            best = np.argsort(-(some @ vectors.T), axis=1, kind="stable")[:, : most + 8]
            times = used[best].ravel()
            vector, row = np.repeat(best.ravel(), times), np.repeat(np.repeat(np.arange(len(some)), best.shape[1]), times)
            copy = np.arange(len(vector)) - np.repeat(np.cumsum(times) - times, times)
            found = ids[by_vector[first[vector] + copy]]
            other = found != asked[at + row]
            found, vector, row = found[other], vector[other], row[other]
            score = products(some[row], vectors[vector])
            order = np.lexsort((found, -score, row))
            place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
            order = order[place < most]
            out["query_id"].append(asked[at + row[order]])
            out["vec_id"].append(found[order])
            out["score"].append(score[order])
    types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table({k: pa.array(np.concatenate(v) if v else [], types[k]) for k, v in out.items()})


def nearest_neighbours(vectors: DataFrame, is_query: Column, search: Search = Search()) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest found of the rows for which ``is_query`` holds."""
    spark = vectors.sparkSession
    ship_package(spark)
    fine = usable(vectors)
    sample = fine.orderBy(F.xxhash64("vec_id"), "vec_id").limit(search.sample).select("embedding").toArrow()
    if sample.num_rows < 2:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = learned_router(matrix(sample["embedding"].combine_chunks()), search)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = router.likeliest(matrix(batch["embedding"]), search.parts) if len(batch) else np.zeros((0, 0))
            yield batch.append_column("parts", pa.array(parts.tolist(), pa.list_(pa.int32())))

    routed = fine.select("vec_id", "embedding", is_query.alias("asks")).mapInArrow(
        route, "vec_id long, embedding array<double>, asks boolean, parts array<int>"
    )
    routed = saved(routed, "neighbours")
    stored = routed.withColumn("part", F.col("parts")[0])
    held = {r.part: r["count"] for r in stored.groupBy("part").count().collect()}
    sizes = F.array(*(F.lit(held.get(p, 0)) for p in range(search.parts)))
    # a query is stored in its likeliest part itself
    others_before = lambda k: F.aggregate(F.slice("parts", F.lit(1), k), F.lit(-1).cast("long"), lambda n, part: n + F.get(sizes, part))
    searched = F.filter("parts", lambda part, k: (k < search.probes) | (others_before(k) < search.neighbours))
    queries = routed.where("asks").withColumn("part", F.explode(searched))
    asked = {r.part: r["count"] for r in queries.groupBy("part").count().collect()}
    pieces = lambda counts: F.element_at(F.array(*(F.lit(-(-counts.get(p, 1) // search.cell)) for p in range(search.parts))), F.col("part") + 1)
    own = F.pmod(F.xxhash64("vec_id"), F.col("own")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("others") - 1))
    stored = stored.withColumns({"own": pieces(held), "others": pieces(asked)}).select("part", own.alias("slice"), each.alias("turn"), "vec_id", "embedding")
    queries = queries.withColumns({"own": pieces(asked), "others": pieces(held)}).select("part", own.alias("turn"), each.alias("slice"), "vec_id", "embedding")
    cell = ("part", "slice", "turn")
    found = queries.groupBy(*cell).cogroup(stored.groupBy(*cell)).applyInArrow(
        lambda key, asking, held: search_cell(key, asking, held, search.neighbours + 1), FOUND
    )
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, search.neighbours)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")
    )


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector, among all others."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
