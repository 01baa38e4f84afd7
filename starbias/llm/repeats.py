"""Removal of long passages that occur more than once, within or across documents.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else. To find
such strings without comparing all texts, every start is assigned to the anchor of its string:
the substring of ``gram`` bytes with the smallest hash. Equal strings have equal anchors, and
neighbouring starts mostly share one, so a text becomes a few stretches per anchor.

Anchors seen once are done. Stretches that are equal as a whole repeat as a whole. Different
stretches around one anchor may still have strings in common: they are suffix-sorted
together, and starts that repeat lie next to each other in the suffix array.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbias.llm.suffixsort import suffix_array
from starbias.llm.textbatch import ByteHasher, pieces, text_bytes
from starbias.session import materialize

GRAM = 64
# Bytes that are suffix-sorted at once; stretches around one anchor stay together. Small enough
# for the processor's cache, in which sorting takes half the time.
SORTED_BYTES = 30_000
# An anchor with more different stretches than this is split up into its single strings.
CROWDED = 1000
_PLACE = np.uint64((1 << 28) - 1)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from each place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """All starts of ``length``-byte strings, by stretch.

    Gives hashes of the anchor and of the stretch, the text, the first start, the number of
    starts and the anchor's place in the stretch.
    """
    if len(data) < length:
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 4)
    hasher = ByteHasher(data)
    at = np.arange(len(data) - gram + 1)
    anchor = (sliding_min((hasher.ranges(at, at + gram) & ~_PLACE) | at.astype(np.uint64), length - gram + 1) & _PLACE).astype(np.int64)
    valid = np.zeros(len(anchor) + 1, dtype=np.int64)
    long = np.diff(offsets) >= length
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, offsets[1:][long] - length + 1, -1)
    inside = np.concatenate([[False], np.cumsum(valid)[:-1] > 0, [False]])
    change = np.concatenate([[True], anchor[1:] != anchor[:-1], [True]])
    first = np.flatnonzero(inside[1:] & (change | ~inside[:-1]))
    last = np.flatnonzero(inside[:-1] & (change | ~inside[1:])) - 1
    text = np.searchsorted(offsets, first, side="right") - 1
    return (hasher.ranges(anchor[first], anchor[first] + gram), hasher.ranges(first, last + length),
            text, first - offsets[text], last - first + 1, anchor[first] - first)


def shared_ahead(anchors: list[int], texts: list[bytes]) -> np.ndarray:
    """How many first bytes each text has in common with another of its anchor; -1 if it is the only one."""
    order = sorted(range(len(texts)), key=lambda i: (anchors[i], texts[i]))
    size = np.array([len(texts[i]) for i in order], np.int64)
    width = int(size.max(initial=0)) + 1
    rows = np.frombuffer(b"".join([texts[i].ljust(width, b"\0") for i in order]), np.uint8).reshape(-1, width)
    differ = rows[1:] != rows[:-1]
    differ[:, -1] = True
    # In sorted order, none has more in common with a text than one of its neighbours.
    common = np.minimum(differ.argmax(axis=1), np.minimum(size[1:], size[:-1]))
    key = np.array([anchors[i] for i in order], np.int64)
    common = np.concatenate([[-1], np.where(key[1:] == key[:-1], common, -1), [-1]])
    out = np.empty(len(texts), np.int64)
    out[order] = np.maximum(common[1:], common[:-1])
    return out


def with_partners(rows: list[tuple], length: int, gram: int) -> list[tuple]:
    """Rows (anchor, ..., start, anchor's place, bytes), cut to what others can have in common with them.

    Equal strings lie equally around their anchor. So none reaches further to the left or to the
    right of it than the bytes that agree with another row there, and a row where these are
    too few for ``length`` is left out.
    """
    if not rows:
        return []
    anchors = [r[0] for r in rows]
    left = shared_ahead(anchors, [r[-1][:r[-2]][::-1] for r in rows]).tolist()
    right = shared_ahead(anchors, [r[-1][r[-2]:] for r in rows]).tolist()
    return [(*r[:-3], r[-3] + r[-2] - a, a, r[-1][r[-2] - a:r[-2] + b])
            for r, a, b in zip(rows, left, right) if b >= gram and a + b >= length]


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string the places whose next ``length`` bytes start elsewhere in the strings too."""
    if not strings:
        return []
    joined = b"".join(strings)
    bounds = np.cumsum([0, *map(len, strings)])
    order = np.array(suffix_array(joined), np.int64)
    room = bounds[1:][np.searchsorted(bounds, order, side="right") - 1] - order
    order = order[room >= length]  # equal strings stay neighbours without the others
    data = np.frombuffer(joined, np.uint8)
    digest = ByteHasher(data).ranges(order, order + length)
    same = digest[1:] == digest[:-1]
    repeated = np.zeros(len(joined), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return [np.flatnonzero(repeated[a:b]) for a, b in zip(bounds, bounds[1:])]


def runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    gap = np.flatnonzero(np.diff(places) != 1)
    return places[np.concatenate([[0], gap + 1])], places[np.concatenate([gap, [len(places) - 1]])]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """(``key``, n_bytes, n_removed, n_spans, kept) for every row; ``kept`` is the rest as bytes.

    Texts are judged as they came, as UTF-8 bytes, so all copies of a passage go. ``n_spans``
    counts the removed runs. Null texts are empty; texts under ``length`` bytes lose nothing. Rows
    with equal keys or none are texts of their own. Other columns are left out.
    """
    if not docs.groupBy(F.col(key).alias("doc")).agg(F.count("*").alias("n")).where("n > 1 or doc is null").isEmpty():
        # Numbers tell the rows apart; the checkpoint keeps them the same whenever they are read.
        numbered = materialize(docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(key).alias("doc"), F.col(text).alias("text")))
        rest = remove_repeats(numbered, "row", "text", length)
        return numbered.select("row", "doc").join(rest, "row").select(
            F.col("doc").alias(key), "n_bytes", "n_removed", "n_spans", "kept")
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    gram = min(GRAM, length)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in pieces(offsets):
                found = stretches(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length, gram)
                anchor, n = np.unique(found[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(n)], ["anchor", "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in pieces(offsets):
                anchor, whole, doc, start, n, place = stretches(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), batch.column(0).take(pa.array(doc + a)),
                     pa.array(start), pa.array(n), pa.array(place)], ["anchor", "whole", "doc", "start", "n", "place"])

    # Checkpointed tables below let adaptive execution split joins on a frequent anchor.
    shared = materialize(docs.select("text").mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(
        F.sum("n").alias("n")).where("n > 1").select("anchor"))
    found = materialize(docs.mapInArrow(cut, f"anchor long, whole long, doc {kind}, start long, n long, place long").join(shared, "anchor"))
    kinds = materialize(found.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start", "n", "place")).alias("one")))
    equal = found.join(kinds.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"]).select(
        "doc", "start", (F.col("start") + F.col("n") - 1 + length).alias("end"))

    # Different stretches around one anchor, with their bytes.
    variants = materialize(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    wanted = kinds.join(variants, "anchor").select("anchor", "kinds", "copies", "one.*").groupBy("doc").agg(
        F.collect_list(F.struct("anchor", "kinds", "copies", "start", "n", "place")).alias("wanted"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            lists = batch.column(2)
            rows, owner = lists.flatten(), np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            start = rows.field("start").to_numpy() + offsets[owner]
            end = start + rows.field("n").to_numpy() + length - 1
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [rows.field("anchor"), rows.field("kinds"), rows.field("copies"), batch.column(0).take(pa.array(owner)), rows.field("start"), rows.field("place"),
                 pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())],
                ["anchor", "kinds", "copies", "doc", "start", "place", "bytes"])

    strings = materialize(docs.join(materialize(wanted), "doc").mapInArrow(
        take, f"anchor long, kinds long, copies long, doc {kind}, start long, place long, bytes binary"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def spans() -> pa.RecordBatch:
            doc, first, end = [], [], []
            some = with_partners(held, length, gram)
            for (_, copies, name, start, _, _), places in zip(some, repeated_starts([h[5] for h in some], length)):
                if copies == 1 and len(places):
                    for a, b in zip(*runs(places)):
                        doc.append(name)
                        first.append(start + int(a))
                        end.append(start + int(b) + length)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(doc, docs_type), pa.array(first, pa.int64()), pa.array(end, pa.int64())], ["doc", "start", "end"])

        for batch in batches:
            docs_type = batch.column(2).type
            for row in zip(*(batch.column(c).to_pylist() for c in range(6))):
                if size > SORTED_BYTES and row[0] != held[-1][0]:
                    yield spans()
                    size = 0
                held.append(row)
                size += len(row[5])
        if held:
            yield spans()

    partly = strings.where(F.col("kinds") <= CROWDED).select("anchor", "copies", "doc", "start", "place", "bytes").repartition(
        "anchor").sortWithinPartitions("anchor").mapInArrow(sort, f"doc {kind}, start long, end long")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2).cast(pa.large_binary()).view(pa.large_string()))
            at = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(offsets, offsets[1:])])
            owner = np.searchsorted(offsets, at, side="right") - 1
            digest = ByteHasher(data).ranges(at, at + length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest.view(np.int64)), batch.column(0).take(pa.array(owner)),
                 pa.array(batch.column(1).to_numpy()[owner] + at - offsets[owner])], ["digest", "doc", "start"])

    alone = strings.where(F.col("kinds") > CROWDED)
    crowded = None
    if not alone.isEmpty():
        each = materialize(alone.select("doc", "start", "bytes").mapInArrow(single, f"digest long, doc {kind}, start long"))
        again = materialize(each.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"))
        crowded = each.join(again, "digest").select("doc", "start", (F.col("start") + length).alias("end"))

    spans = equal.unionByName(partly)
    spans = spans if crowded is None else spans.unionByName(crowded)
    spans = spans.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            removed, n_spans, kept = [], [], []
            for i, spans in enumerate(batch.column(2)):
                own = data[offsets[i]:offsets[i + 1]]
                cover = np.zeros(len(own) + 1, np.int64)
                if spans.is_valid:
                    np.add.at(cover, spans.values.field("start").to_numpy(), 1)
                    np.add.at(cover, spans.values.field("end").to_numpy(), -1)
                gone = np.cumsum(cover)[:-1] > 0
                removed.append(int(gone.sum()))
                n_spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(own[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                [key, "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(materialize(spans), "doc", "left").select("doc", "text", "spans").mapInArrow(
        remove, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
