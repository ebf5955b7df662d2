"""Clusters vectors around centroids with integer arithmetic, so that results are exact.

The inner product of every vector with every centroid is kept beside the vector. When the
centroids move, a vector's products change by its components times the components' changes;
only changes other than zero are worked through. The nearest centroid then follows from the
products and the centroids' lengths, without comparing the vectors anew.

The products are written to the shared folder once a round, so a lost executor repeats one
round at most. Only centroids, counts and sums, a few numbers for each cluster, pass through
the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.corpus import saved, table
from pricelens.session import ship_package

STATE = "vec_id long, parts array<int>, products array<long>, cluster int, distance long"
# With components below this, no distance in 64 dimensions exceeds 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, parts) of vectors with ``size`` finite components, each scaled and rounded down.

    Others, null included, are left out. A component beyond LARGEST ends the job with an error.
    """
    one = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.size("embedding") == size) & F.forall("doubles", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("doubles", lambda x: F.floor(x * scale))
    fits = F.forall("doubles", lambda x: F.abs(x) * scale < LARGEST)
    known = vectors.select("vec_id", "embedding", one.alias("doubles")).where(usable)
    checked = F.when(fits, scaled).otherwise(F.raise_error(F.lit("A vector is too large to be clustered exactly")))
    return known.select("vec_id", checked.cast("array<int>").alias("parts"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, moves: np.ndarray) -> Iterator[pa.RecordBatch]:
    """STATE rows after the centroids moved by ``moves`` to where they are now; ties go to the smaller number."""
    lengths = (centroids**2).sum(1)
    for batch in batches:
        parts = matrix(batch["parts"], centroids.shape[1])
        products = matrix(batch["products"], len(centroids)).copy() if "products" in batch.schema.names else np.zeros((len(batch), len(centroids)), np.int64)
        for k, move in enumerate(moves):
            changed = np.flatnonzero(move)
            products[:, k] += parts[:, changed] @ move[changed]
        away = lengths - 2 * products
        cluster = away.argmin(1)
        distance = away[np.arange(len(batch)), cluster] + (parts**2).sum(1)
        rows = np.arange(0, products.size + 1, len(centroids), dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["parts"], pa.ListArray.from_arrays(rows, products.ravel()), pa.array(cluster.astype(np.int32)), pa.array(distance)],
            names=["vec_id", "parts", "products", "cluster", "distance"],
        )


def moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    sums = [F.sum(F.col("parts")[k].cast("long")) for k in range(centroids.shape[1])]
    after = centroids.copy()
    for cluster, count, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        after[cluster] = [x // count for x in total]
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector of ``size`` finite components.

    Clusters start at the vectors of smallest hash, as many as there are if these are fewer.
    Equal vectors fall into the same cluster. ``distance`` is squared; its sums over the cluster
    and over all vectors are the inertias. A table without such vectors gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    state = saved(whole_vectors(vectors, size, scale), "centroids")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = state.orderBy(order, "parts").limit(clusters).select("parts").collect()
    centroids = np.array([r.parts for r in first], np.int64).reshape(len(first), size)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    moves = centroids
    for _ in range(rounds):
        state = saved(state.mapInArrow(partial(assigned, centroids=centroids, moves=moves), STATE), "centroids")
        after = moved(state, centroids)
        centroids, moves = after, after - centroids
    state = saved(state.mapInArrow(partial(assigned, centroids=centroids, moves=moves), STATE).select("vec_id", "cluster", "distance"), "centroids")
    spread = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(k, total, sum(spread.values()), digests[k]) for k, total in spread.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, after three rounds from sixteen starting points."""
    return cluster_vectors(table(spark, folder, "embeddings"))
