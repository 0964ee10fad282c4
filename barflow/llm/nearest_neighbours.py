"""Approximate nearest neighbours by inner product, over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one of its leaves. A query
walks the tree best bin first: a priority queue holds nodes by their centroid's distance, and leaves
are visited in the order they come out. How many leaves a query visits is calibrated: it is widened
until queries of the sample find TARGET_RECALL of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barflow.llm.corpus import stored
from barflow.sources.tables import read_table

SAMPLE = 16_384
BRANCHES = 8
LEVELS = 2
PROBES = 400
TARGET_RECALL = 0.97
CELL_ROWS = 8192
QUERIES_AT_ONCE = 256
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Node:
    """A centroid with its children, or a leaf with its number."""

    centre: np.ndarray
    leaf: int = -1
    children: list[Node] = field(default_factory=list)


@dataclass
class Tree:
    root: Node
    leaves: int
    visits: int = 1


def _kmeans(rows: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(15):
        owner = _nearest(rows, centres)
        centres = np.stack([rows[owner == c].mean(axis=0) if (owner == c).any() else centres[c] for c in range(len(centres))])
    return centres, _nearest(rows, centres)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def fit_tree(sample: np.ndarray, neighbours: int, seed: int = 0) -> Tree:
    """A tree over the sample's vectors, with the number of leaves that a query should visit."""
    rng, leaves = np.random.default_rng(seed), 0

    def grown(rows: np.ndarray, level: int) -> Node:
        nonlocal leaves
        node = Node(rows.mean(axis=0))
        if level == LEVELS or len(rows) <= BRANCHES * neighbours:
            node.leaf, leaves = leaves, leaves + 1
            return node
        centres, owner = _kmeans(rows, BRANCHES, rng)
        for c in range(len(centres)):
            if (owner == c).any():
                child = grown(rows[owner == c], level + 1)
                child.centre = centres[c]
                node.children.append(child)
        return node

    tree = Tree(grown(sample, 0), leaves)
    filed = file_vectors(tree, sample)
    probes = rng.choice(len(sample), min(PROBES, len(sample)), replace=False)
    scores = sample[probes] @ sample.T
    scores[np.arange(len(probes)), probes] = -np.inf
    k = min(neighbours, len(sample) - 1)
    if k > 0:
        true = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        places = np.empty((len(probes), leaves), dtype=np.int64)
        for row, probe in enumerate(probes):
            places[row, best_bins(tree, sample[probe])] = np.arange(leaves)
        needed = np.sort(places[np.arange(len(probes))[:, None], filed[true]], axis=None)
        tree.visits = int(needed[int(np.ceil(TARGET_RECALL * len(needed))) - 1]) + 1
    return tree


def file_vectors(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf of each vector: always down to the nearest child."""
    out = np.empty(len(rows), dtype=np.int32)

    def down(node: Node, at: np.ndarray) -> None:
        if node.leaf >= 0:
            out[at] = node.leaf
        elif len(at):
            owner = _nearest(rows[at], np.stack([c.centre for c in node.children]))
            for c, child in enumerate(node.children):
                down(child, at[owner == c])

    down(tree.root, np.arange(len(rows)))
    return out


def best_bins(tree: Tree, query: np.ndarray) -> list[int]:
    """All leaves, the most promising first."""
    queue, order, out = [(0.0, 0, tree.root)], 0, []
    while queue:
        _, _, node = heapq.heappop(queue)
        if node.leaf >= 0:
            out.append(node.leaf)
        for child in node.children:
            order += 1
            heapq.heappush(queue, (float(child.centre @ child.centre - 2 * query @ child.centre), order, child))
    return out


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def searchable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that can take part.

    Null and zero vectors, those with null or non-finite components or of another length than most,
    and rows without a vec_id are left out. Of rows with the same vec_id the smallest vector stays.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = rows.where("vec_id is not null and embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length.n if length else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the nearest vectors found for each query, itself left out.

    Both tables have vec_id and embedding; see searchable for rows that take no part. The score is
    the inner product in double precision; ties go to the smaller vec_id. A query gets all vectors
    if there are no more than neighbours.
    """
    spark = vectors.sparkSession
    vectors = stored(searchable(vectors), "vectors")
    queries = queries.select(F.col("vec_id").cast("long").alias("vec_id")).distinct().join(vectors, "vec_id")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast(fit_tree(_matrix(sample["embedding"]), neighbours))
    leaves = shared.value.leaves

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(file_vectors(shared.value, _matrix(batch["embedding"])), pa.int32()))

    index = stored(vectors.mapInArrow(filed, "vec_id long, embedding array<double>, leaf int"), "vector-index")
    sizes = np.zeros(leaves, dtype=np.int64)
    for r in index.groupBy("leaf").count().collect():
        sizes[r["leaf"]] = r["count"]
    cells = np.maximum(1, -(-sizes // CELL_ROWS))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to = []
            for query in _matrix(batch["embedding"]) if batch.num_rows else []:
                order = best_bins(shared.value, query)
                enough = int(np.searchsorted(np.cumsum(sizes[order]), neighbours + 1)) + 1
                to.append([(leaf, cell) for leaf in order[:max(shared.value.visits, enough)] for cell in range(cells[leaf])])
            pairs = [[{"leaf": a, "cell": b} for a, b in x] for x in to]
            yield batch.append_column("visits", pa.array(pairs, pa.list_(pa.struct([("leaf", pa.int32()), ("cell", pa.int32())]))))

    planned = queries.mapInArrow(visits, "vec_id long, embedding array<double>, visits array<struct<leaf: int, cell: int>>")
    wanted = planned.select("vec_id", "embedding", F.inline("visits"))
    per_leaf = F.element_at(F.array(*[F.lit(int(c)) for c in cells]), F.col("leaf") + 1)
    rows = index.withColumn("cell", F.pmod(F.xxhash64("vec_id"), per_leaf).cast("int"))

    def compared(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, scores = [np.empty((2, 0), np.int64)], [np.empty(0)]
        if len(asked) and len(held):
            held = held.sort_by("vec_id")
            own, other = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            matrix, points = _matrix(held["embedding"]), _matrix(asked["embedding"])
            for k in range(0, len(points), QUERIES_AT_ONCE):
                near = np.round(points[k:k + QUERIES_AT_ONCE] @ matrix.T, 12)  # equal vectors tie, whatever their place
                near[other[k:k + QUERIES_AT_ONCE, None] == own] = -np.inf
                for row, line in enumerate(near):
                    low = np.partition(line, -neighbours)[-neighbours] if len(line) > neighbours else -np.inf
                    some = np.flatnonzero(line >= low)
                    some = some[np.argsort(-line[some], kind="stable")[:neighbours]]
                    some = some[line[some] > -np.inf]
                    ids.append(np.stack([np.full(len(some), other[k + row]), own[some]]))
                    scores.append((matrix[some] * points[k + row]).sum(axis=1))
        ids = np.concatenate(ids, axis=1)
        return pa.table({"query_id": ids[0], "vec_id": ids[1], "score": np.concatenate(scores)})

    found = wanted.groupBy("leaf", "cell").cogroup(rows.groupBy("leaf", "cell")).applyInArrow(compared, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
