"""Hard negatives of anchors among labelled vectors, searched in packed R-trees.

All vectors are packed by sort-tile-recursive order: Spark's range partitioning cuts them into
slabs by their first component, each task tiles its slab by the components that vary most. A tile's
bounding box gives, component by component, the interval in which the inner product with a query
lies. Every query takes the box with the highest bound first; boxes outside its window of scores,
or below its k-th best score so far, are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbias.session import materialize

# Vectors per tree and per tile, and queries that search a tree together.
TREE, TILE, TOGETHER = 4096, 128, 2000
# Components by which a task tiles its slab.
AXES = 3
# Whole numbers up to this size keep inner products of 10,000 components within the bounds.
LARGEST, NO_BOUND = 1 << 24, 1 << 62


def whole_numbers(column: pa.ListArray, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(scale * x); shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, np.int64)
    out = np.zeros((len(column), int(size.max(initial=0))))
    values = np.floor(scale * column.flatten().to_numpy().astype(float))
    out[np.arange(out.shape[1]) < size[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return out


def tiles(vectors: np.ndarray, tile: int = TILE) -> list[np.ndarray]:
    """Row numbers of each tile, in sort-tile-recursive order."""
    def cut(rows: np.ndarray, axes: list[int]) -> Iterator[np.ndarray]:
        if len(rows) <= tile or not axes:
            yield from (rows[i:i + tile] for i in range(0, len(rows), tile))
            return
        slabs = int(np.ceil((len(rows) / tile) ** (1 / len(axes))))
        width = -(-len(rows) // (slabs * tile)) * tile
        rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
        for i in range(0, len(rows), width):
            yield from cut(rows[i:i + width], axes[1:])

    return list(cut(np.arange(len(vectors)), np.argsort(-vectors.std(axis=0), kind="stable")[:AXES].tolist()))


class Queries(NamedTuple):
    """Queries over (id, label): the ``best`` rows with a score from low to high, of the same label or of others."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    best: int


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x for x in (a, b))
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 2 ** 53:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


def search(tree: list[tuple[np.ndarray, np.ndarray, np.ndarray]], queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and score of each query's best rows in the tiles (vectors, ids, labels) of ``tree``."""
    n, above, below = len(queries.ids), np.maximum(queries.vectors, 0), np.minimum(queries.vectors, 0)
    low, high = (np.stack([f(v, axis=0) for v, _, _ in tree]) for f in (np.min, np.max))
    upper = products(above, high) + products(below, low)
    outside = (upper < queries.low[:, None]) | (products(above, low) + products(below, high) > queries.high[:, None])
    order = np.argsort(np.where(outside, np.inf, -upper.astype(float)), axis=1, kind="stable")
    scores = np.full((n, queries.best), -NO_BOUND)
    ids = np.full((n, queries.best), np.iinfo(np.int64).max)
    every = np.arange(n)
    for turn in range(len(tree)):
        box = order[:, turn]
        open_ = np.flatnonzero(~outside[every, box] & (upper[every, box] >= scores[:, -1]))
        if not len(open_):
            break
        for b in np.unique(box[open_]):
            q = open_[box[open_] == b]
            vectors, own, labels = tree[b]
            got = products(queries.vectors[q], vectors).astype(np.int64)
            fits = (labels == queries.labels[q, None]) == queries.same
            fits &= (got >= np.maximum(queries.low[q], scores[q, -1])[:, None]) & (got <= queries.high[q, None]) & (own != queries.ids[q, None])
            row, at = np.nonzero(fits)
            if not len(row):
                continue
            # The best so far and the new ones, in order; each query's first ones stay.
            some, row = np.unique(row, return_inverse=True)
            q, new = q[some], got[some[row], at]
            place = np.concatenate([np.repeat(np.arange(len(q)), queries.best), row])
            s, i = np.concatenate([scores[q].ravel(), new]), np.concatenate([ids[q].ravel(), own[at]])
            sorted_ = np.lexsort((i, -s, place))
            first = np.searchsorted(place[sorted_], np.arange(len(q)))
            kept = sorted_[first[:, None] + np.arange(queries.best)]
            scores[q], ids[q] = s[kept], i[kept]
    row, at = np.nonzero(ids < np.iinfo(np.int64).max)
    return row, ids[row, at], scores[row, at]


def pack(rows: DataFrame, scale: float) -> tuple[DataFrame, int]:
    """``rows`` (id, label, vector) as tiles (tree, ids, labels, vectors), and the highest number of a tree plus 1."""
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab = TaskContext.get().partitionId()
        for turn, table in enumerate(in_parts(batches, 2 * TREE)):
            vectors = whole_numbers(table["vector"], scale).astype(np.int32)
            parts, own = tiles(vectors), (table["id"].to_numpy(), table["label"].to_numpy(), vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x] * len(parts), pa.int32()) for x in (slab, turn)] + [pa.array([x[p].tobytes() for p in parts], pa.binary()) for x in own],
                ["slab", "turn", "ids", "labels", "vectors"])

    slabs = max(1, -(-rows.count() // TREE))
    dealt = rows.repartitionByRange(slabs, F.get("vector", F.lit(0)), "id")  # equal vectors, too, are cut into slabs
    packed = materialize(dealt.mapInArrow(tile, "slab int, turn int, ids binary, labels binary, vectors binary"))
    slabs, turns = packed.agg(F.coalesce(F.max("slab"), F.lit(-1)) + 1, F.coalesce(F.max("turn"), F.lit(-1)) + 1).first()
    return packed.withColumn("tree", F.col("turn") * slabs + F.col("slab")).drop("turn", "slab"), slabs * turns


def in_parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of ``batches``, ``size`` at a time."""
    held, n = [], 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, size - n)
            batch, n = batch.slice(len(part)), n + len(part)
            held.append(part)
            if n == size:
                yield pa.Table.from_batches(held)
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def best_rows(packed: tuple[DataFrame, int], asked: DataFrame, scale: float, same: bool, best: int) -> DataFrame:
    """(query, found, score, rank): the ``best`` rows for each of ``asked`` (query, id, label, vector, low, high).

    Queries are dealt out in groups; every group meets every tree in some task. A task sends on
    at most ``best`` rows per query.
    """
    trees, number = packed
    groups = max(1, -(-asked.count() // TOGETHER))
    asked = asked.withColumn("group", F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int")).withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(number - 1))) if number else F.lit(0))
    trees = trees.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def meet(tiles: pa.Table, asked: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64),) * 3
        if len(tiles) and len(asked):
            tree = []
            for ids, labels, vectors in zip(*(tiles[c].to_pylist() for c in ("ids", "labels", "vectors"))):
                ids = np.frombuffer(ids, np.int64)
                tree.append((np.frombuffer(vectors, np.int32).reshape(len(ids), -1).astype(float), ids, np.frombuffer(labels, np.int64)))
            found = search(tree, Queries(whole_numbers(asked["vector"], scale), *(asked[c].to_numpy() for c in ("id", "label", "low", "high")), same, best))
        return pa.table({"query": asked["query"].take(pa.array(found[0])), "found": found[1], "score": found[2]})

    found = trees.groupBy("tree", "group").cogroup(asked.groupBy("tree", "group")).applyInArrow(meet, "query long, found long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   scale: float = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    Vectors become whole numbers, floor(``scale`` * x); a score is an inner product with the
    anchor. An anchor's positives are the ``positives`` best other rows of its label. For each, the
    ``negatives`` best rows of other labels are returned whose score is within ``window`` percent of
    the positive's. Of equal scores the smaller id comes first.

    Rows without id, label or vector, or with a null or non-finite component, take no part. Shorter
    vectors count as continued by zeros, components beyond ``LARGEST`` as that number. Of rows with
    equal ids, the one with the smallest label (then vector) counts. Other columns are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).groupBy(
        F.col(key).cast("long").alias("id")).agg(F.min(F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
                                                                anchor.alias("anchor"))).alias("row")).select("id", "row.*")
    rows = materialize(rows)
    packed, anchors = pack(rows, scale), rows.where("anchor").select("id", "label", "vector")
    unbounded = [F.lit(x).cast("long").alias(n) for x, n in ((-NO_BOUND, "low"), (NO_BOUND, "high"))]
    near = best_rows(packed, anchors.select(F.col("id").alias("query"), "*", *unbounded), scale, True, positives)
    near = materialize(near.select(F.monotonically_increasing_id().alias("query"), F.col("query").alias("id"),
                                   F.col("found").alias("positive_id"), F.col("score").alias("positive_score")))
    # No whole number is between the bounds of a negative score.
    score = F.col("positive_score").cast("decimal(20,0)")
    asked = near.where("positive_score >= 0").join(anchors, "id").select(
        "query", "id", "label", "vector", F.ceil(score * window[0] / 100).cast("long").alias("low"), F.floor(score * window[1] / 100).cast("long").alias("high"))
    found = best_rows(packed, asked, scale, False, negatives)
    return near.join(found, "query").select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
                                            "positive_score", F.col("score").alias("negative_score"))
