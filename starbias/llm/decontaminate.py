"""Search for benchmark items in training documents, edited copies included.

An alignment that scores s has at least s - 1 of the item's word pairs unbroken, since every
edit costs a point and parts the matching words once. So an item's most common pairs needn't be
looked up: whatever is edited, some of the others remain. Pairs are counted in the corpus, the
rarer ones become seeds, and where a document has enough of an item's seeds, the item is aligned
with the words around them (Smith-Waterman). No document that reaches the score is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbias.llm.textbatch import IS_LETTER, LOWER, ngram_hashes, pieces, text_bytes, word_hashes

SEED_WORDS = 2
# Shorter items match nothing.
ITEM_WORDS = 3
# So many seeds must meet before an item is aligned, or as many as its score guarantees.
SHARED_SEEDS = 4
MIN_SCORE = 0.5
# Items are sent to the executors in blocks of about this many characters, one after the other.
BLOCK_CHARS = 20_000_000
# Places of seeds in items that are looked at together.
HITS = 1_000_000
# Cells of an alignment table that are filled at once.
CELLS = 4_000_000


def normal_words(texts: pa.Array, a: int = 0, b: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words in lower case without punctuation, and the offsets between texts."""
    data, offsets = text_bytes(texts[a:b])
    return word_hashes(LOWER[data], offsets, IS_LETTER)


class Seeds:
    """Places of word pairs in the items, found by hash."""

    def __init__(self, words: np.ndarray, starts: np.ndarray):
        self.words, self.starts = words, starts
        item = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        place = np.arange(len(words)) - starts[item]
        whole = (starts[1:][item] - np.arange(len(words)) >= SEED_WORDS) & (np.diff(starts)[item] >= ITEM_WORDS)
        self.needed = np.ones(len(starts) - 1, np.int64)
        self._hold(ngram_hashes(words, SEED_WORDS)[whole], item[whole], place[whole])

    def _hold(self, grams: np.ndarray, item: np.ndarray, place: np.ndarray) -> None:
        order = np.argsort(grams, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, first = np.unique(grams[order], return_index=True)
        self.bounds = np.append(first, len(grams))
        # Places go by seed, then by item.
        self.order = np.repeat(np.arange(len(first)), np.diff(self.bounds)) * len(self.starts) + self.item
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.grams >> np.uint64(42)] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` that hold a seed, and the seeds' numbers."""
        at = np.flatnonzero(self.maybe[grams >> np.uint64(42)])
        if not len(at) or not len(self.grams):
            return at[:0], at[:0]
        number = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[number] == grams[at]
        return at[same], number[same]

    def portions(self, found: np.ndarray) -> list[tuple[int, int]]:
        """Ranges of items in which the seeds ``found`` have about ``HITS`` places at most."""
        times = np.bincount(found, minlength=len(self.grams))
        hits = np.bincount(self.item, np.repeat(times, np.diff(self.bounds)), len(self.starts) - 1)
        portion = (np.cumsum(hits) // HITS).astype(np.int64)
        edges = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(hits)]
        return list(zip(edges, edges[1:])) if len(found) else []

    def postings(self, number: np.ndarray, item: int) -> np.ndarray:
        """For each seed of ``number``, its first place in ``item`` or a later one."""
        return np.searchsorted(self.order, number * len(self.starts) + item)

    def keep_rarest(self, frequency: np.ndarray, min_score: float) -> None:
        """Drop each item's most common seeds, as many as ``min_score`` allows, and those in no text."""
        of = np.repeat(np.arange(len(self.grams)), np.diff(self.bounds))
        unbroken = np.maximum(np.ceil(np.diff(self.starts) * min_score - 1e-9).astype(np.int64) - 1, 1)
        self.needed = np.minimum(unbroken, SHARED_SEEDS)
        seen = np.flatnonzero(frequency[of] > 0)
        order = seen[np.lexsort((self.place[seen], frequency[of[seen]], self.item[seen]))]
        item = self.item[order]
        many = np.bincount(item, minlength=len(unbroken))
        rank = np.arange(len(order)) - (np.cumsum(many) - many)[item]
        # At most many - unbroken seeds of a match are broken, so ``needed`` of these are not.
        kept = order[rank < (many - unbroken + self.needed)[item] * (many >= unbroken)[item]]
        self._hold(self.grams[of[kept]], self.item[kept], self.place[kept])


def spots_of(doc: np.ndarray, item: np.ndarray, stretch: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Distinct rows (doc, item, stretch) that have the ``needed`` hits together with a neighbour."""
    order = np.lexsort((stretch, item, doc))
    spots = np.stack([doc, item, stretch], axis=1)[order]
    first = np.flatnonzero(np.append(True, (spots[1:] != spots[:-1]).any(axis=1))[:len(spots)])
    hits, spots = np.diff(np.append(first, len(spots))), spots[first]
    # Edits shift the hits of one match by less than a stretch.
    on = np.flatnonzero((spots[1:] - spots[:-1] == (0, 0, 1)).all(axis=1))
    beside = np.zeros(len(spots), np.int64)
    beside[on] = hits[on + 1]
    beside[on + 1] = np.maximum(beside[on + 1], hits[on])
    return spots[hits + beside >= needed[spots[:, 1]]]


def align(windows: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of ``items`` with the same row of ``windows``.

    A matching word adds 1; a different, missing or added one costs 1. Padding never matches.
    """
    places = np.arange(windows.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(windows), windows.shape[1] + 1), np.int32)
    best = np.zeros(len(windows), np.int32)
    for i in range(items.shape[1]):
        new = np.zeros_like(row)
        new[:, 1:] = row[:, :-1] + np.where(windows == items[:, i:i + 1], 1, -1)
        np.maximum(new, row - 1, out=new)
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + places, axis=1) - places  # words added in the window
        np.maximum(best, row.max(axis=1), out=best)
    return best


def _search(words: np.ndarray, starts: np.ndarray, seeds: Seeds) -> Iterator[pd.DataFrame]:
    """(doc, item, score) for the texts of a batch that share enough seeds with an item.

    Each table holds other items than the ones before it, so a seed that many items share
    never has all its hits in memory.
    """
    at, number = seeds.find(ngram_hashes(words, SEED_WORDS))
    doc = np.searchsorted(starts, at, side="right") - 1
    inside = starts[1:][doc] - at >= SEED_WORDS
    at, number, doc = at[inside], number[inside], doc[inside]
    for first, last in seeds.portions(number):
        # Every place of the seed in these items is a hit.
        begin, end = seeds.postings(number, first), seeds.postings(number, last)
        many = end - begin
        hit = np.repeat(np.arange(len(at)), many)
        posting = begin[hit] + np.arange(len(hit)) - np.repeat(np.cumsum(many) - many, many)
        item, shift = seeds.item[posting], at[hit] - starts[doc[hit]] - seeds.place[posting]
        yield _aligned(words, starts, seeds, doc[hit], item, shift)


def _aligned(words: np.ndarray, starts: np.ndarray, seeds: Seeds, doc: np.ndarray, item: np.ndarray,
             shift: np.ndarray) -> pd.DataFrame:
    """Best score of each document and item with enough hits; ``shift`` is where a hit puts the item's begin."""
    length = np.diff(seeds.starts)[item]
    # Hits that begin the item within the same stretch of the document share a window.
    spots = spots_of(doc, item, shift // length, seeds.needed)
    length = np.diff(seeds.starts)[spots[:, 1]]
    order = np.argsort(length, kind="stable")
    spots, length = spots[order], length[order]
    scores, lo = np.zeros(len(spots)), 0
    while lo < len(spots):
        hi = lo + 1
        while hi < len(spots) and (hi + 1 - lo) * 3 * length[hi] <= CELLS and length[hi] <= length[lo] + 16:
            hi += 1
        d, i, stretch = spots[lo:hi].T
        wide, n = int(length[hi - 1]), length[lo:hi, None]
        # The stretch, the item's length after it, and half of that on both sides.
        begin = starts[d][:, None] + stretch[:, None] * n - n // 2
        place = begin + np.arange(3 * wide + 2)
        real = (place >= starts[d][:, None]) & (place < np.minimum(starts[d + 1][:, None], begin + 3 * n + 2))
        windows = np.where(real, words[np.clip(place, 0, len(words) - 1)], np.uint64(0))
        place = seeds.starts[i][:, None] + np.arange(wide)
        items = np.where(np.arange(wide) < n, seeds.words[np.minimum(place, len(seeds.words) - 1)], np.uint64(1))
        scores[lo:hi] = align(windows, items) / n[:, 0]
        lo = hi
    return pd.DataFrame({"doc": spots[:, 0], "item": spots[:, 1], "score": scores}).groupby(["doc", "item"], as_index=False).max()


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """One row (``key``, ``item_key``, score) per document and benchmark item that it holds.

    ``score`` is the alignment score divided by the item's words: 1 for a copy, less by 2 / n for
    each of n words that was replaced. Rows below ``min_score`` are left out. Null and empty
    texts, and items of under three words, match nothing. Repeated rows give repeated results;
    other columns are left out, so their names can't clash.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_key).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    id_type, item_type = docs.schema["id"].dataType, items.schema["item"].dataType
    found = None
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        words, starts = normal_words(held["text"].combine_chunks())
        seeds = Seeds(words, starts)
        sent = spark.sparkContext.broadcast(seeds)

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(sent.value.grams), np.int64)
            for batch in batches:
                _, offsets = text_bytes(batch.column(0))
                for a, b in pieces(offsets):
                    words, starts = normal_words(batch.column(0), a, b)
                    at, number = sent.value.find(ngram_hashes(words, SEED_WORDS))
                    doc = np.searchsorted(starts, at, side="right")
                    once = np.unique(np.stack([doc, number], axis=1), axis=0)[:, 1]
                    total += np.bincount(once, minlength=len(total))
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["seed", "docs"])

        counts = docs.select("text").mapInArrow(count, "seed long, docs long").groupBy("seed").agg(
            F.sum("docs").alias("docs")).toArrow()
        frequency = np.zeros(len(seeds.grams), np.int64)
        frequency[counts["seed"].to_numpy()] = counts["docs"].to_numpy()
        if len(frequency):
            seeds.keep_rarest(frequency, min_score)
        rare, ids = spark.sparkContext.broadcast(seeds), held["item"].combine_chunks()

        def search(batches: Iterator[pa.RecordBatch], rare=rare, ids=ids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, offsets = text_bytes(batch.column(1))
                for a, b in pieces(offsets):
                    for hits in _search(*normal_words(batch.column(1), a, b), rare.value):
                        hits = hits[hits["score"] >= min_score]
                        if len(hits):
                            yield pa.RecordBatch.from_arrays(
                                [batch.column(0).take(pa.array(hits["doc"] + a)), ids.take(pa.array(hits["item"])),
                                 pa.array(hits["score"])], [key, item_key, "score"])

        part = docs.mapInArrow(search, f"`{key}` {id_type.simpleString()}, `{item_key}` {item_type.simpleString()}, score double")
        found = part if found is None else found.unionByName(part)
    return found
