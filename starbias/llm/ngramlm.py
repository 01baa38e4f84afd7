"""A language model of word n-grams in compact tries, and document likelihoods from it.

A trie's first level holds words, the next one the words seen after each, and so on. A node's key is
its parent's place and its word's hash, so a context's followers are one range of the next level,
found without stored pointers. Each level keeps its sorted keys in Elias-Fano form: the low 32 bits
as they are, the high ones as a bit field of about two bits a key. Probabilities are smoothed by
absolute discounting and quantised to 16 bits.

Neither model nor texts pass through the driver. Texts are cut into chunks. Each chunk sends every
distinct n-gram once to the trie of its first word, in some task, which learns from all chunks and
answers each. A word that is more frequent than a trie can hold has its followers in several.
"""

from __future__ import annotations

import math
import mmap
import tempfile
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbias.llm.textbatch import LOWER, mix, pieces, text_bytes, word_hashes
from starbias.session import materialize

# The token that ends every text, and before which the next text begins.
END = np.uint64(mix(np.array([1], np.uint64))[0])
DISCOUNT = 0.75
# Tokens of a chunk, and about as many n-grams of each length in a trie.
TOGETHER = 2_000_000
# Steps per power of two of a quantised probability, and the code for none.
STEPS, NONE = 1024, 0xFFFF


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words in lower case and its end, and the offsets between texts."""
    words, at = word_hashes(LOWER[data], offsets)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def quantised(p: np.ndarray) -> np.ndarray:
    """Probabilities as 16 bits, the nearest of steps 0.07% apart; 0 as ``NONE``."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.rint(-np.log2(p) * STEPS), NONE).astype(np.uint16)


DECODED = np.append(2.0 ** (-np.arange(NONE) / STEPS), 0.0)


class EliasFano:
    """Sorted distinct keys; ``find`` gives a key's place or -1."""

    def __init__(self, low: np.ndarray, high_bits: np.ndarray, buckets: int):
        self.low, self.high_bits = low, high_bits
        # The high bits spell, bucket by bucket, a 1 for each key and then a 0.
        zeros = np.flatnonzero(np.unpackbits(high_bits, count=len(low) + buckets) == 0)
        self.starts = np.concatenate([[0], zeros - np.arange(buckets)]).astype(np.uint32)

    @staticmethod
    def pack(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        bits = np.zeros(len(keys) + buckets, np.uint8)
        bits[(keys >> np.uint64(32)).astype(np.int64) + np.arange(len(keys))] = 1
        return keys.astype(np.uint32), np.packbits(bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        bucket, low = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
        a, end = self.starts[bucket].astype(np.int64), self.starts[bucket + 1].astype(np.int64)
        b, open_ = end.copy(), np.flatnonzero(a < end)
        while len(open_):  # bisection within the bucket
            middle = (a[open_] + b[open_]) >> 1
            less = self.low[middle] < low[open_]
            a[open_[less]] = middle[less] + 1
            b[open_[~less]] = middle[~less]
            open_ = open_[a[open_] < b[open_]]
        found = a < end
        found[found] = self.low[a[found]] == low[found]
        return np.where(found, a, -1)


def mapped(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """The same arrays, memory-mapped from an unnamed file that goes with the process."""
    with tempfile.TemporaryFile() as f:
        for x in arrays:
            f.write(x.tobytes().ljust(-(-x.nbytes // 8) * 8, b"\0"))
        f.write(b"\0")
        f.flush()
        held = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
    ends = np.cumsum([0, *(-(-x.nbytes // 8) * 8 for x in arrays)])
    return [np.frombuffer(held, x.dtype, len(x), at) for x, at in zip(arrays, ends.tolist())]


# High part of a word's key in the first level.
WORD_BITS = 20


def word_keys(words: np.ndarray) -> np.ndarray:
    return mix(words) >> np.uint64(32 - WORD_BITS)


class Trie:
    """Words and their followers with learnt counts: ``word`` and ``follower`` give what is known of them.

    ``totals`` has the full counts of words whose followers are spread over several tries.
    """

    def __init__(self, words: np.ndarray, owner: np.ndarray, next_: np.ndarray, counts: np.ndarray, totals: dict[int, int]):
        words, next_, counts = words[owner[counts > 0]], next_[counts > 0], counts[counts > 0]
        keys, first, place = np.unique(word_keys(words), return_index=True, return_inverse=True)
        pairs, at = np.unique((place.astype(np.uint64) << np.uint64(32)) | next_, return_inverse=True)
        of_pair = np.bincount(at, weights=counts, minlength=len(pairs))
        parent = (pairs >> np.uint64(32)).astype(np.int64)
        of_word = np.bincount(parent, weights=of_pair, minlength=len(keys)).astype(np.int64)
        self.followers = np.bincount(parent, minlength=len(keys))
        full = np.array([totals.get(w, n) for w, n in zip(words[first].tolist(), of_word.tolist())], np.int64) if totals else of_word
        share = quantised((of_pair - DISCOUNT) / full[parent]) if len(pairs) else np.zeros(0, np.uint16)
        low, high, next_low, next_high, self.counts, self.share = mapped(
            [*EliasFano.pack(keys, 1 << WORD_BITS), *EliasFano.pack(pairs, len(keys)), full.astype(np.uint64), share])
        self.words, self.pairs = EliasFano(low, high, 1 << WORD_BITS), EliasFano(next_low, next_high, len(keys))

    def answer(self, words: np.ndarray, owner: np.ndarray, next_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts and numbers of followers of words, and for each follower its quantised share."""
        place = self.words.find(word_keys(words))
        known = place >= 0
        counts, followers = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        counts[known], followers[known] = self.counts[place[known]], self.followers[place[known]]
        share = np.full(len(next_), NONE, np.uint16)
        asked = np.flatnonzero(known[owner])
        found = self.pairs.find((place[owner[asked]].astype(np.uint64) << np.uint64(32)) | next_[asked])
        share[asked[found >= 0]] = self.share[found[found >= 0]]
        return counts, followers, share


class Chunk:
    """Texts as numbers of distinct words, and their distinct pairs of a word and its follower."""

    def __init__(self, texts: list[bytes], width: int):
        sizes = [len(t) // width for t in texts]
        self.at = np.cumsum([0, *sizes])
        self.tokens = wide(b"".join(texts), width)
        self.kinds = int(self.tokens.max()) + 1
        before = np.roll(self.tokens, 1)
        before[self.at[:-1]] = self.tokens[-1]  # a text's end
        pairs, self.pair = np.unique(before * self.kinds + self.tokens, return_inverse=True)
        self.first, self.second = np.divmod(pairs, self.kinds)


def narrow(numbers: np.ndarray, width: int) -> bytes:
    """Numbers as their ``width`` lower bytes."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()


def wide(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 4), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u4").ravel().astype(np.int64)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Chunk, np.ndarray, np.ndarray]]:
    """Number, texts, sorted words and learnt flags of each chunk of a partition, whose rows are together."""
    rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("chunk", "learnt", "tokens", "width", "words"))))
    for number, own in groupby(rows, key=lambda r: r[0]):
        _, learnt, texts, width, words = zip(*own)
        yield number, Chunk(texts, width[0]), np.frombuffer(next(w for w in words if w is not None), np.uint64), np.array(learnt, bool)


def score_texts(docs: DataFrame, learnt: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_tokens, n_known, train_tokens, word_score, score) for every row of ``docs``.

    The model learns from the rows where ``learnt`` holds. Tokens are words in lower case (A to Z)
    and each text's end. ``word_score`` is the sum of log10((c + 1) / (N + V + 1)) over a text's
    tokens, each counted c times among the N = train_tokens learnt ones of V kinds; ``n_known``
    counts tokens with c > 0. ``score`` is the text's log10 probability if each word depends on the
    one before it.

    Null and empty texts consist of their end; where ``learnt`` is null, nothing is learnt. Repeated
    rows stay, and count in the model as often as they occur. Other columns are left out.
    """
    spark, kind, together = docs.sparkSession, docs.schema[key].dataType.simpleString(), TOGETHER
    docs = docs.select(F.col(key).alias("key"), F.coalesce(learnt, F.lit(False)).alias("learnt"), F.col(text).cast("string").alias("text"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with their tokens as places in their chunk's words, which the chunk's first row holds."""
        held, size, chunk = [], 0, TaskContext.get().partitionId() << 32

        def numbered() -> pa.RecordBatch:
            rows = pa.concat_batches([r for r, _, _ in held])
            words, place = np.unique(np.concatenate([w for _, w, _ in held]), return_inverse=True)
            width = 3 if len(words) < 1 << 24 else 4
            ends = np.cumsum([0, *np.concatenate([np.diff(at) for _, _, at in held])]) * width
            texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(narrow(place, width))])
            return pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array([chunk] * len(rows), pa.int64()), texts, pa.array([width] * len(rows), pa.int32()),
                                               pa.array([words.tobytes()] + [None] * (len(rows) - 1), pa.binary())], ["key", "learnt", "chunk", "tokens", "width", "words"])

        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for a, b in pieces(offsets):
                words, at = tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                if held and size + len(words) > together:
                    yield numbered()
                    held, size, chunk = [], 0, chunk + 1
                held.append((batch.select([0, 1]).slice(a, b - a), words, at))
                size += len(words)
        if held:
            yield numbered()

    texts = materialize(docs.mapInArrow(number, f"key {kind}, learnt boolean, chunk long, tokens binary, width int, words binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk, words, flags in chunks(batches):
            n = np.bincount(chunk.tokens, weights=np.repeat(flags, np.diff(chunk.at)), minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words[n > 0].view(np.int64)), pa.array(n[n > 0])], ["word", "n"])

    numbers = texts.drop("key")
    tries = max(1, math.ceil((texts.agg(F.sum(F.octet_length("tokens") / F.col("width"))).first()[0] or 0) / together))
    # At most twice as many words as there are tries are so frequent that one trie can't hold their followers.
    frequent = F.when(F.col("n") > together // 2, F.struct("word", "n"))
    total, distinct, frequent = numbers.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.collect_list(frequent)).first()
    totals = {r.word % (1 << 64): r.n for r in frequent}
    totals_sent = spark.sparkContext.broadcast(totals)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A chunk's pairs as words with their followers, in a row for each trie."""
        common = np.array(sorted(totals_sent.value), np.uint64)
        for number, chunk, words, flags in chunks(batches):
            counts = np.bincount(chunk.pair, weights=np.repeat(flags, np.diff(chunk.at)), minlength=len(chunk.first)).astype(np.uint32)
            next_ = (words >> np.uint64(32)).astype(np.uint32)[chunk.second]
            trie = (words >> np.uint64(32)) * np.uint64(tries) >> np.uint64(32)
            # Words are in the order of their hashes, and so are followers; a frequent word stands alone.
            alone = np.isin(words, common)
            bounds = np.flatnonzero(np.concatenate([[True], (trie[1:] != trie[:-1]) | alone[1:] | alone[:-1], [True]]))
            at, rows = np.searchsorted(chunk.first, np.arange(len(words) + 1)), []
            for w, end in zip(bounds.tolist(), bounds[1:].tolist()):
                parts = 1 + totals_sent.value[int(words[w])] * 2 // together if alone[w] else 1
                cuts = at[w] + np.searchsorted(next_[at[w]:at[end]], np.arange(1, parts) * (1 << 32) // parts) if parts > 1 else []
                for part, (a, b) in enumerate(zip([at[w], *cuts], [*cuts, at[end]])):
                    sizes = np.diff(at[w:end + 1]) if parts == 1 else np.array([b - a])
                    rows.append((int(trie[w] + part) % tries, number, int(a), w, *(x.tobytes() for x in (
                        words[w:end], sizes.astype(np.int32), next_[a:b], counts[a:b]))))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], SENT)

    SENT = ["trie", "chunk", "place", "word", "words", "sizes", "next", "counts"]
    sent = numbers.mapInArrow(send, "trie long, chunk long, place long, word long, words binary, sizes binary, next binary, counts binary")

    def ask(rows: pa.Table) -> pa.Table:
        words, sizes, next_, counts = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in zip(SENT[4:], (np.uint64, np.int32, np.uint32, np.uint32)))
        owner = np.repeat(np.arange(len(words)), sizes)
        trie = Trie(words, owner, next_, counts, totals_sent.value)
        word_at, pair_at, out = 0, 0, []
        for chunk, place, word, own, followers in zip(*(rows[c].to_pylist() for c in ("chunk", "place", "word", "words", "next"))):
            w, p = word_at + len(own) // 8, pair_at + len(followers) // 4
            out.append((chunk, place, word, *(x.tobytes() for x in trie.answer(words[word_at:w], owner[pair_at:p] - word_at, next_[pair_at:p]))))
            word_at, pair_at = w, p
        return pa.table([pa.array(x) for x in zip(*out)], ANSWER)

    ANSWER = ["chunk", "place", "word", "counts", "followers", "share"]
    answers = sent.groupBy("trie").applyInArrow(ask, "chunk long, place long, word long, counts binary, followers binary, share binary")
    unseen = total + distinct + 1

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, answers = Chunk(rows["tokens"].to_pylist(), rows["width"][0].as_py()), answers.sort_by("place")
        counts, followers = (answers[c].to_pylist() for c in ("counts", "followers"))
        place = np.concatenate([w + np.arange(len(c) // 8) for w, c in zip(answers["word"].to_pylist(), counts)])
        share = DECODED[np.frombuffer(b"".join(answers["share"].to_pylist()), np.uint16)]
        n, kinds = np.zeros(chunk.kinds), np.zeros(chunk.kinds)
        np.maximum.at(n, place, np.frombuffer(b"".join(counts), np.int64))
        np.add.at(kinds, place, np.frombuffer(b"".join(followers), np.int64))  # of a frequent word from several tries
        alone = (n + 1) / unseen
        rest = np.where(n > 0, np.minimum(DISCOUNT * kinds / np.maximum(n, 1), 1), 1)
        pair = np.log10(np.minimum(share + rest[chunk.first] * alone[chunk.second], 1))
        text = np.repeat(np.arange(len(rows)), np.diff(chunk.at))
        sums = [np.bincount(text, weights=x, minlength=len(rows)) for x in ((n > 0)[chunk.tokens], np.log10(alone)[chunk.tokens], pair[chunk.pair])]
        return pa.table({"key": rows["key"], "n_tokens": np.diff(chunk.at), "n_known": sums[0].astype(np.int64), "word_score": sums[1], "score": sums[2]})

    scored = texts.select("key", "chunk", "tokens", "width").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"key {kind}, n_tokens long, n_known long, word_score double, score double")
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "word_score", "score")
