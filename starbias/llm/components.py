"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbias.session import work_dir

# About so many edges are flattened at once.
HELD_EDGES = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    Unlike a checkpoint it doesn't keep the estimated sizes of its plan. In a loop with joins these
    would multiply from turn to turn, up to numbers that fill the driver's memory.
    """
    path = f"{work_dir(df.sparkSession)}/links-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labels_of(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """The smallest number that each of 0..n-1 is connected to by the pairs a, b and earlier labels."""
    label = np.arange(n) if label is None else label
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _flattened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) to no more edges that connect the same: from each node to the smallest one."""
    held: list[pa.RecordBatch] = []

    def flat() -> pa.RecordBatch:
        a, b = (np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in range(2))
        nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        label = labels_of(len(nodes), at[:len(a)], at[len(a):])
        on = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[on]), pa.array(nodes[label[on]])], ["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= HELD_EDGES:
            yield flat()
            held.clear()
    if held:
        yield flat()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) with another one; a component is its smallest node.

    Edges that are read together are flattened first. Then two steps alternate that hang nodes
    onto the smallest one near them, until every node hangs directly on its component's smallest:
    first each node's smaller neighbours and itself, then its larger ones. Neither adds edges, so
    a node with very many neighbours is no problem.
    """
    links = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b").mapInArrow(
        _flattened, "a long, b long").distinct())
    for step in cycle((_hang_smaller, _hang_larger)):
        if _all_flat(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        links = stored(step(links).where("a != b").distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    # Stored, here and below, so that adaptive execution can split the join on a much linked node.
    lowest = stored(links.groupBy("a").agg(F.min("b").alias("low")))
    return links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        lowest.select("a", F.col("low").alias("b")))


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _all_flat(links: DataFrame) -> bool:
    """Whether every node hangs on one other at most, and then has none hanging on itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("hangs")))
    return ends.groupBy("node").agg(F.sum("hangs").alias("on"), F.min("hangs").alias("low")).where(
        "on > 1 or on = 1 and low = 0").isEmpty()
