"""Similarity join of documents on their sets of word shingles (Jaccard similarity).

Candidates come from a chosen-path join. A document is represented by one sampled shingle of
each of 128 ranges of the hash space. In every run, documents are split recursively: each
picks, by a hash that all share, about 1 / threshold of its samples and goes on to the
bucket of each. Similar documents keep picking the same. First, every document is compared
with the first one of its buckets, which connects most of what is similar. Of the buckets that
still hold unconnected documents, small ones are compared outright and larger ones are split
again. There are so many runs that a pair at the threshold is missed with a probability under
1 - recall.

What the candidates connect is then compared on the whole sets, so the result is exact for
every pair found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbias.llm.components import connected_components, labels_of, stored
from starbias.llm.textbatch import mix, pieces, shingle_sets, text_bytes
from starbias.session import materialize

SAMPLES = 128
# A bucket of at most this many documents is compared outright; a larger one is split, up to
# MAX_DEPTH times, and what stays together (copies of one text) is compared in blocks.
SMALL_BUCKET = 200
MAX_DEPTH = 3
BLOCK = 1000
# Samples estimate similarity with a deviation of up to 0.045; candidates may be so far below.
MARGIN = 0.16
# Cells of a table of documents by shingles that is held at once.
CELLS = 4_000_000


def runs_for(recall: float, threshold: float, levels: int = MAX_DEPTH) -> int:
    """Runs until a pair at the threshold shares a bucket ``levels`` deep with this probability."""
    # How many samples such a pair has in common varies.
    common = np.arange(SAMPLES + 1)
    chance = np.array([math.comb(SAMPLES, k) * threshold ** k * (1 - threshold) ** (SAMPLES - k) for k in range(SAMPLES + 1)])
    shared = np.ones(SAMPLES + 1)
    for _ in range(levels):  # one common pick is expected per level
        shared = 1 - np.exp(-shared * common / (threshold * SAMPLES))
    runs = 1
    while chance @ (1 - shared) ** runs > 1 - recall:
        runs += 1
    return runs


def picks(tokens: np.ndarray, held: np.ndarray, paths: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows' picks on their paths: row numbers, in order, and the paths that lead on."""
    key = mix(tokens ^ paths[:, None])
    chance = np.minimum(1.0, 1 / (threshold * np.maximum(held.sum(axis=1), 1)))
    row, place = np.nonzero(held & (key < (chance * (2.0 ** 64 - 2048)).astype(np.uint64)[:, None]))
    return row, mix(key[row, place] + np.uint64(1))


def sample_sets(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The smallest shingle per text and range of the hash space; 0 if it has none."""
    out = np.zeros((len(at) - 1, SAMPLES), np.uint64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = (grams >> np.uint64(57)).astype(np.int64)
    # Shingles are sorted within a text, so the first of each range is its smallest.
    first = np.ones(len(grams), dtype=bool)
    first[1:] = (text[1:] != text[:-1]) | (place[1:] != place[:-1])
    out[text[first], place[first]] = np.maximum(grams[first], np.uint64(1))
    return out


def shortened(samples: np.ndarray) -> np.ndarray:
    """Samples as 16 bits above 0; enough to compare documents that share a bucket."""
    return np.where(samples > 0, np.maximum(samples & np.uint64(0xFFFF), np.uint64(1)), 0).astype(np.uint16)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of an array as one binary value."""
    width = rows.shape[1] * rows.itemsize
    ends = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _rows(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def whole_groups(batches: Iterator[pa.RecordBatch], group: int = 0) -> Iterator[pa.Table]:
    """Batches of a partition sorted by column ``group``, cut so that no group is divided."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(group).to_numpy()
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if last or (rest and rest[-1].column(group)[-1].as_py() != keys[0]):
            if rest or last:
                yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def in_blocks(members: DataFrame, group: str, size: str, member: str) -> DataFrame:
    """Deal out large groups so that every two members meet in some task, in blocks.

    Adds ``task`` (the group's block pair) and ``side``: 0 if the task compares all rows it gets,
    else which of its two blocks a row is from; the task compares rows of different sides.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col(size) / BLOCK)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return members.withColumn("blocks", blocks).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *members.columns, F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"))


def look_similar(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the documents with these samples, row by row, may be similar."""
    return ((x == y) & (x > 0)).sum(axis=1) >= (threshold - MARGIN) * ((x | y) > 0).sum(axis=1)


def _first_links(texts: DataFrame, shared: DataFrame, threshold: float) -> DataFrame:
    """Edges from documents to the first one of a bucket (doc, first) where both look similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (_rows(batch.column(c), np.uint16, SAMPLES) for c in ("x", "y"))
            on = pa.array(np.flatnonzero(look_similar(x, y, threshold)))
            yield pa.RecordBatch.from_arrays([batch.column(c).take(on) for c in ("doc", "first")], ["a", "b"])

    pairs = shared.where("doc != first").select("doc", "first").distinct()
    return pairs.join(texts.select("doc", F.col("samples").alias("x")), "doc").join(
        texts.select(F.col("doc").alias("first"), F.col("samples").alias("y")), "first").mapInArrow(compare, "a long, b long")


def _compare_samples(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (task, side, doc, group, samples) to edges (a, b) that connect what looks similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            task, side, doc, group = (table[c].to_numpy() for c in ("task", "side", "doc", "group"))
            samples = _rows(table["samples"], np.uint16, SAMPLES)
            label, step = np.arange(len(doc)), 1
            while True:
                at = np.flatnonzero(task[step:] == task[:-step])
                if not len(at):
                    break
                # What is connected already needn't be compared.
                at = at[((side[at] == 0) | (side[at] != side[at + step])) & (group[at] != group[at + step]) & (label[at] != label[at + step])]
                found = []
                for k in range(0, len(at), 20_000):
                    i = at[k:k + 20_000]
                    found.append(i[look_similar(samples[i], samples[i + step], threshold)])
                if sum(map(len, found)):
                    found = np.concatenate(found)
                    label = labels_of(len(doc), found, found + step, label)
                step += 1
            on = np.flatnonzero(label != np.arange(len(doc)))
            yield pa.RecordBatch.from_arrays([pa.array(doc[on]), pa.array(doc[label[on]])], ["a", "b"])
    return compare


def similar_pairs(sets: list[np.ndarray], sides: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sorted sets, of different sides or side 0, whose Jaccard similarity suffices."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1  # others are in no intersection
    columns, column = np.unique(column[shared], return_inverse=True)
    owner, common = owner[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column, width = owner[order], column[order], max(1, CELLS // len(sets))
    for lo in range(0, len(columns), width):
        a, b = np.searchsorted(column, (lo, lo + width))
        held = np.zeros((len(sets), min(width, len(columns) - lo)), np.float32)
        held[owner[a:b], column[a:b] - lo] = 1
        common += held @ held.T
    union = size[:, None] + size - common
    near = (common >= threshold * union - 1e-6) & ((sides[:, None] != sides) | (sides == 0))
    return np.nonzero(np.triu(near, 1))


def _compare_sets(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (task, side, doc, copies, grams) to (doc, links, near): links counts documents."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            task, side, doc, copies = (table[c].to_numpy() for c in ("task", "side", "doc", "copies"))
            grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
            links, near = np.zeros(len(doc), np.int64), doc.copy()
            bounds = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1], [True]]))
            for lo, hi in zip(bounds, bounds[1:]):
                if hi - lo < 2:
                    continue
                a, b = similar_pairs(grams[lo:hi], side[lo:hi], threshold)
                np.add.at(links, a + lo, copies[b + lo])
                np.add.at(links, b + lo, copies[a + lo])
                near[lo:hi] = doc[lo:hi][labels_of(hi - lo, a, b)]
            on = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[on]) for x in (doc, links, near)], ["doc", "links", "near"])
    return compare


def _candidates(texts: DataFrame, paths: DataFrame, threshold: float) -> DataFrame:
    """Edges between documents of ``texts`` (doc, samples) that share a bucket and look similar.

    ``paths`` has columns path, doc and group: a document's first picks, and what it has in common
    with those that are known to be connected to it.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = _rows(batch.column("samples"), np.uint16, SAMPLES)
            tokens = mix(samples.astype(np.uint64) + (np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(16)))
            row, on = picks(tokens, samples > 0, batch.column("path").to_numpy().view(np.uint64), threshold)
            yield pa.RecordBatch.from_arrays([pa.array(on.view(np.int64)), *(batch.column(c).take(pa.array(row)) for c in ("doc", "group", "size"))],
                                             ["path", "doc", "group", "above"])

    paths, leaves = paths.withColumn("above", F.lit(None).cast("long")), None
    for depth in range(1, MAX_DEPTH + 1):
        # Stored, as they are counted, compared and split, and so that adaptive execution can split
        # the join on a full bucket.
        paths = stored(paths)
        # A bucket that kept most of the one above holds copies, which no split takes apart.
        crowded = (F.col("size") > SMALL_BUCKET) & F.coalesce(F.col("size") < 0.5 * F.col("above"), F.lit(True)) & (depth < MAX_DEPTH)
        counts = stored(paths.groupBy("path").agg(
            F.count("*").alias("size"), F.max("above").alias("above"), F.min("group").alias("low"), F.max("group").alias("high")).where(
            "low < high").select("path", "size", crowded.alias("crowded")))
        done = paths.drop("above").join(counts.where("not crowded"), "path")
        leaves = done if leaves is None else leaves.unionByName(done)
        if counts.where("crowded").isEmpty():
            break
        paths = paths.join(counts.where("crowded"), "path").select("path", "doc", "group", "size").join(texts, "doc").mapInArrow(
            split, "path long, doc long, group long, above long").distinct()
    tasks = in_blocks(leaves, "path", "size", "doc").select("task", "side", "doc", "group").join(texts, "doc")
    return tasks.select("task", "side", "doc", "group", "samples").repartition("task").sortWithinPartitions("task").mapInArrow(
        _compare_samples(threshold), "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8,
                      words: int = 5, recall: float = 0.999) -> DataFrame:
    """(``key``, class_id, n_links) for every row: documents linked by similarity share a class.

    A link is a pair of documents whose sets of ``words``-word shingles have a Jaccard similarity
    of at least ``threshold``; ``n_links`` counts a document's links, copies included. The class
    is named after its smallest ``key``. A text with fewer words is one shingle. Null, empty and
    blank texts are copies of each other and similar to nothing else. Keys must be whole numbers
    and should be unique; rows with equal keys get equal results. Other columns are left out.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    roots = mix(np.arange(1, runs_for(recall, threshold) + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in pieces(offsets):
                grams, at = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words)
                sums = np.zeros((2, len(grams) + 1), np.uint64)
                np.cumsum(mix(grams), out=sums[0, 1:])
                np.cumsum(mix(grams + np.uint64(7)), out=sums[1, 1:])
                same = np.ascontiguousarray((sums[:, at[1:]] - sums[:, at[:-1]]).T)
                samples = sample_sets(grams, at)
                first = [picks(samples, samples > 0, np.full(b - a, root), threshold) for root in roots]
                row, path = (np.concatenate(x) for x in zip(*first))
                ends = np.searchsorted(np.sort(row), np.arange(b - a + 1)).astype(np.int32)
                paths = pa.ListArray.from_arrays(ends, path[np.argsort(row, kind="stable")].view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), _binary(same), _binary(shortened(samples)), paths],
                                                 ["doc", "same", "samples", "paths"])

    rows = materialize(docs.mapInArrow(sketch, "doc long, same binary, samples binary, paths array<long>"))
    # Documents with equal sets are compared once, as the first of them.
    groups = materialize(rows.groupBy("same").agg(
        F.min("doc").alias("first"), F.count("*").alias("copies"), F.first("samples").alias("samples"), F.first("paths").alias("paths")))
    texts = groups.select(F.col("first").alias("doc"), "samples")
    paths = groups.select(F.explode("paths").alias("path"), F.col("first").alias("doc"))
    buckets = stored(paths.groupBy("path").agg(F.min("doc").alias("first"), F.count("*").alias("size")).where("size > 1"))
    shared = stored(paths.join(buckets, "path"))
    edges = stored(_first_links(texts, shared, threshold))
    known = connected_components(edges).select(F.col("node").alias("doc"), F.col("component").alias("group"))
    # Two documents that share a bucket alone have been compared.
    paths = shared.where("size > 2").select("path", "doc").join(known, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    near = stored(connected_components(edges.unionByName(stored(_candidates(texts, paths, threshold)))))

    sizes = near.groupBy("component").agg(F.count("*").alias("size"))
    members = near.join(materialize(sizes), "component").join(
        groups.select(F.col("first").alias("node"), "copies"), "node").withColumnRenamed("node", "doc")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in pieces(offsets):
                grams, at = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words)
                sets = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((at * 8).astype(np.int32)), pa.py_buffer(grams)])
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(a, b - a) for c in ("component", "size", "doc", "copies")), sets],
                                                 ["component", "size", "doc", "copies", "grams"])

    sets = docs.join(members, "doc").select("component", "size", "doc", "copies", "text").mapInArrow(
        shingle, "component long, size long, doc long, copies long, grams binary")
    links = stored(in_blocks(sets, "component", "size", "doc").select("task", "side", "doc", "copies", "grams").repartition(
        "task").sortWithinPartitions("task").mapInArrow(_compare_sets(threshold), "doc long, links long, near long"))
    classes = connected_components(links.select(F.col("doc").alias("a"), F.col("near").alias("b")))
    found = links.groupBy("doc").agg(F.sum("links").alias("links")).join(
        classes.withColumnRenamed("node", "doc"), "doc")
    groups = materialize(groups.select("same", F.col("first").alias("doc"), "copies").join(found, "doc", "left").select(
        "same", F.coalesce("component", "doc").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return rows.select("doc", "same").join(groups, "same").select(F.col("doc").alias(key), "class_id", "n_links")
