"""Near-duplicate vectors found with a forest of random-projection trees.

Each tree halves the space again and again along random directions.  Vectors close to a split go
to both sides, so near vectors seldom part, and those that part in one tree meet in another.
Vectors are compared only within leaves; every link found there is verified by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.graph import components
from tallyline.llm.groups import meeting_parts
from tallyline.llm.working import stored

#: Vectors the splits are fitted on, at most about so many; all vectors go through the trees.
SAMPLE_ROWS = 20_000
TREES, LEAF_ROWS, DEEPEST = 6, 500, 16
#: A leaf with more vectors is compared in parts.
PART_ROWS = 2_000
#: A node isn't split where more than this share of its vectors would go to both sides.
MOST_SPILLED = 0.3
#: Earlier leaves that are looked at together when a link might have been counted in one of them.
LEAVES_AT_ONCE = 2_048


@dataclass(frozen=True)
class Forest:
    """Directions of each tree's levels, and where each node is split; ``spill`` is the overlap's half width."""

    directions: np.ndarray  # tree, level, dimension
    splits: np.ndarray  # tree, node in breadth-first order
    spill: float


def grow_forest(sample: np.ndarray, depth: int, cosine: float, seed: int = 42) -> Forest:
    """Split at the median of the sampled vectors in each node.

    A node that too few sampled vectors reach keeps its parent's, so that splitting can go on
    below the resolution of the sample.  Where a node is hardly wider than the overlap, a split
    would only copy its vectors.  They then all stay on one side, and a later direction may part them.
    """
    # Along a random direction, linked vectors are apart by about their distance over the root of the dimensions.
    spill = math.sqrt(2 - 2 * cosine) / math.sqrt(sample.shape[1]) / 2
    dimensions = sample.shape[1]
    directions = np.random.default_rng(seed).standard_normal((TREES, depth, dimensions))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    splits = np.zeros((TREES, 2 ** depth))
    for tree in range(TREES):
        points = {1: sample}
        for node in range(1, 2 ** depth):
            mine = points.pop(node, None)
            if mine is None:  # beside a node that isn't split
                continue
            along = mine @ directions[tree, node.bit_length() - 1]
            split = np.median(along)
            if np.mean(np.abs(along - split) <= spill) > MOST_SPILLED:
                splits[tree, node], points[2 * node] = np.inf, mine
                continue
            splits[tree, node] = split
            for child, side in ((2 * node, along <= splits[tree, node]), (2 * node + 1, along > splits[tree, node])):
                points[child] = mine[side] if side.sum() >= 8 else mine
    return Forest(directions, splits, spill)


def leaves_of(vectors: np.ndarray, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """The leaves each unit vector falls into: row numbers and leaf numbers, distinct over all trees."""
    trees, depth, _ = forest.directions.shape
    rows, leaves = [], []
    for tree in range(trees):
        along = vectors @ forest.directions[tree].T
        row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
        for level in range(depth):
            off = along[row, level] - forest.splits[tree, node]
            left, right = off <= forest.spill, off > -forest.spill
            row, node = np.r_[row[left], row[right]], np.r_[2 * node[left], 2 * node[right] + 1]
        rows.append(row)
        leaves.append(node + (tree << (depth + 1)))
    return np.concatenate(rows), np.concatenate(leaves)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _met_earlier(leaves: list[np.ndarray], leaf: int) -> np.ndarray:
    """Which of the rows with these leaves share one with a lower number than ``leaf``."""
    earlier = np.concatenate([np.empty(0, np.int64), *leaves])
    owner = np.repeat(np.arange(len(leaves)), [len(own) for own in leaves])[earlier < leaf]
    _, code, sizes = np.unique(earlier[earlier < leaf], return_inverse=True, return_counts=True)
    shared = sizes > 1
    owner, code = owner[shared[code]], (np.cumsum(shared) - 1)[code[shared[code]]]
    met = np.zeros((len(leaves), len(leaves)), bool)
    for start in range(0, int(shared.sum()), LEAVES_AT_ONCE):
        mine = (code >= start) & (code < start + LEAVES_AT_ONCE)
        member = np.zeros((len(leaves), LEAVES_AT_ONCE), np.float32)
        member[owner[mine], code[mine] - start] = 1
        met |= member @ member.T > 0
    return met


def links_within(vectors: np.ndarray, copies: np.ndarray, leaves: list[np.ndarray], leaf: int, across: np.ndarray | None,
                 cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector of a leaf: how many others it links with here, and a lower row it connects to.

    Two vectors may share several leaves; their link is counted in the first one only.
    ``across`` marks the two sides if only pairs between them are to be compared.
    """
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if across is not None:
        linked &= across[:, None] != across
    some = np.flatnonzero(linked.any(axis=1))
    new = linked.copy()
    new[np.ix_(some, some)] &= ~_met_earlier([leaves[row] for row in some], leaf)
    counted = new @ copies
    root = np.arange(len(vectors))
    while True:
        lowest = np.minimum(root, np.where(linked, root, len(root)).min(axis=1, initial=len(root)))
        if (lowest := lowest[lowest]).tobytes() == root.tobytes():
            return counted, root
        root = lowest


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding",
                    label: str = "label") -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``.

    Returns per row ``vec_id``, ``n_links`` (other vectors it links with directly) and
    ``component_id`` (the smallest id that links lead to).  Equal vectors are compared once and
    counted as often as they occur.  A vector that is null, empty or all zeros, has null or
    non-finite components or no label links with nothing, and vectors of different length never
    link.  A null id keeps its row but names no component.
    """
    values = F.transform(F.col(embedding), lambda x: x.cast("double"))
    fit = F.col(label).isNotNull() & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) \
        & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), values.alias("vector"),
                          F.coalesce(fit, F.lit(False)).alias("fit"))
    key = F.when(F.col("fit"), F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(1), "vector", "label").alias("b")))
    rows = stored(rows.withColumn("key", key), "vectors")
    distinct = rows.where("fit").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    distinct = stored(distinct.withColumn("node", F.col("key.a")).withColumn("dimensions", F.size("vector")), "distinct-vectors")
    found = stored(_links(distinct, cosine), "vector-links") if distinct.take(1) else None
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = components(found.select("node", "toward"))
    linked = distinct.select("key", "node", "first_id", "copies").join(counts, "node", "left").join(reached, "node", "left")
    linked = linked.withColumn("component", F.coalesce("component", "node"))
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    classes = linked.join(lowest, "component").select("key", n_links, "component_id")
    return rows.select("vec_id", "key").join(classes, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))


def _links(distinct: DataFrame, cosine: float) -> DataFrame:
    """Per vector and leaf: the number of links counted there, and a vector it connects to."""
    rows, width = distinct.agg(F.count("*"), F.max("dimensions")).first()
    share = min(1.0, SAMPLE_ROWS / rows)
    sample = distinct.where(F.pmod("node", F.lit(1 << 30)) < math.ceil(share * (1 << 30))).select("vector").toLocalIterator()
    points = np.array([np.pad(row["vector"], (0, width - len(row["vector"]))) for row in sample]).reshape(-1, width)
    if not len(points):
        points = np.eye(1, width)
    depth = min(DEEPEST, max(0, math.ceil(math.log2(rows / LEAF_ROWS))))
    forest = distinct.sparkSession.sparkContext.broadcast(
        grow_forest(points / np.linalg.norm(points, axis=1, keepdims=True), depth, cosine))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((len(batch), width))
            for row, vector in zip(vectors, batch.column(1).to_pylist()):
                row[:len(vector)] = vector
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            row, leaf = leaves_of(vectors, forest.value)
            order = np.lexsort((leaf, row))
            ends = np.r_[0, np.cumsum(np.bincount(row, minlength=len(batch)))]
            leaves = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf[order]))
            yield pa.RecordBatch.from_arrays([batch.column(0), leaves], names=["node", "leaves"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = lambda name: table[name].combine_chunks()
        vectors = _matrix(column("vector"))
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        one, other, leaf = (table[name][0].as_py() for name in ("one", "other", "leaf"))
        lists = column("leaves")
        leaves = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
        links, root = links_within(vectors, column("copies").to_numpy(), leaves, leaf,
                                   column("block").to_numpy() if one != other else None, cosine)
        node = column("node").to_numpy()
        some = (links > 0) | (root != np.arange(len(root)))
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "toward": node[root[some]]})

    routed = stored(distinct.select("node", "vector").mapInArrow(route, "node long, leaves array<long>"), "leaves")
    whole = distinct.select("node", "label", "dimensions", "copies", "vector").join(routed, "node")
    key = ["label", "dimensions", "leaf"]
    parts = meeting_parts(whole.withColumn("leaf", F.explode("leaves")), key, "node", PART_ROWS)
    return parts.groupBy(*key, "one", "other").applyInArrow(compare, "node long, links long, toward long")
