"""Cluster vectors around centroids with exact integer arithmetic.

Components become integers, so every sum, product and distance is exact and a rerun gives the same
clusters however the rows are dealt out.  Each vector keeps its dot products with all centroids.
When centroids move, only their changed components are multiplied into the products; as the
clusters settle, a round costs little more than reading the products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.working import stored

#: Greatest size of an integer component: distances between up to 200 such components fit into a long.
GREATEST = 1 << 26


def whole_components(embedding: str, dimensions: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector that can't be clustered.

    Those are null vectors, vectors of another length and vectors with null or non-finite
    components.  A component beyond ``GREATEST`` is an error, since distances would not be exact.
    """
    values = F.transform(F.col(embedding), lambda x: x.cast("double"))
    fit = (F.size(F.col(embedding)) == dimensions) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    too_large = F.raise_error(F.lit(f"a component times {scale} exceeds {GREATEST}")).cast("int")
    whole = F.transform(values, lambda x: F.when(F.abs(x * scale) <= GREATEST, F.floor(x * scale).cast("int")).otherwise(too_large))
    return F.when(fit, whole)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as a matrix with one column for each row of the table."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1).T


def _moved(change: np.ndarray, squares: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Brings products and clusters up to date after the centroids moved by ``change``."""
    touched = [(centroid, np.flatnonzero(row)) for centroid, row in enumerate(change) if row.any()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, products = _matrix(batch.column(1)), _matrix(batch.column(2))
            for centroid, components in touched:
                products[centroid] += change[centroid, components] @ vectors[components]
            beyond = squares[:, None] - 2 * products
            nearest = beyond.argmin(axis=0)  # the smaller number among equals
            distance = (vectors * vectors).sum(axis=0) + beyond[nearest, np.arange(len(nearest))]
            flat = pa.array(products.T.reshape(-1))
            ends = pa.array(np.arange(len(batch) + 1) * len(change), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, flat), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "vector", "products", "cluster", "distance"])

    return run


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task and cluster: its number of vectors, followed by their component sums."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        counted = np.vstack([np.ones(len(batch), np.int64), _matrix(batch.column(1))])
        cluster = batch.column(0).to_numpy()
        for number in np.unique(cluster).tolist():
            sums[number] = sums.get(number, 0) + counted[:, cluster == number].sum(axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))],
                                     names=["cluster", "sums"])


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster; an empty cluster keeps its centroid."""
    partial = assigned.select("cluster", "vector").mapInArrow(_sums, "cluster int, sums array<long>")
    totals = partial.select("cluster", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()  # clusters x components
    found = {(row["cluster"], row["place"]): int(row["total"]) for row in totals}
    means = centroids.copy()
    for cluster, place in found:
        if place:
            means[cluster, place - 1] = found[cluster, place] // found[cluster, 0]
    return means


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, dimensions: int, scale: int = 256, seed: int = 2,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Assign every vector to its nearest centroid after ``rounds`` of moving the centroids.

    The first centroids are the vectors whose ids have the smallest hashes; with fewer vectors there
    are fewer centroids.  Vectors that ``whole_components`` refuses are left out.  Rows that repeat
    an id count each, and rows without an id are clustered but never chosen as first centroids.

    Returns one row per vector (``vec_id``, ``cluster``, ``distance``: squared) and one per centroid
    (``cluster``, ``centroid``).  An empty table gives two empty ones.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), whole_components(embedding, dimensions, scale).alias("vector")).where(
        "vector is not null")
    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.where("vec_id is not null").orderBy(turn, "vector").limit(clusters).select("vector").collect()
    now = np.array([row["vector"] for row in first], np.int64).reshape(len(first), dimensions)
    spark, id_type = vectors.sparkSession, rows.schema["vec_id"].dataType.simpleString()
    if not first:
        return (spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long"),
                spark.createDataFrame([], "cluster int, centroid array<long>"))
    state = rows.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(first)))
    before, kept = np.zeros_like(now), []
    for done in range(rounds + 1):
        # The kept rows of a lost executor are worked out again from the input.
        state = state.select("vec_id", "vector", "products").mapInArrow(
            _moved(now - before, (now * now).sum(axis=1)),
            f"vec_id {id_type}, vector array<int>, products array<long>, cluster int, distance long").persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(state)
        before, now = now, _means(state, now) if done < rounds else now
        if len(kept) > 1:
            kept.pop(0).unpersist()
        if (now == before).all():
            break
    assigned = stored(state.select("vec_id", "cluster", "distance"), "clusters")
    state.unpersist()
    centroids = [(number, centroid) for number, centroid in enumerate(now.tolist())]
    return assigned, spark.createDataFrame(centroids, "cluster int, centroid array<long>")
