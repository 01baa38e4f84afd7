"""Byte-pair encoding and decoding with a given tokenizer file.

Encoding guesses and checks. A word is first cut greedily into the longest tokens. Such a guess
equals the exact result if every pair of neighbouring tokens is one that merging would leave
apart, which is tested for all pairs of many words at once. Only words with a pair that fails
are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbias.llm.textbatch import pieces, text_bytes

# The published split pattern of byte-level tokenizers; white space as Unicode defines it.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
SPACE_RUN = re.compile(r" \s|[^\S ] ")
# Pieces of text that a task remembers, and their token ids.
CACHE_PIECES, CACHE_IDS = 200_000, 4_000_000
# Bytes of text, or token ids, that are worked on together.
TOGETHER = 500_000
NEVER = np.int64(1 << 40)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself if visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(data: dict) -> list[bytes]:
    """The bytes of every token id of a parsed tokenizer file."""
    alphabet, vocab = byte_alphabet(), data["model"]["vocab"]
    special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
    out = [b""] * (max([*vocab.values(), *special.values()]) + 1)
    for token, i in vocab.items():
        out[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
    for token, i in special.items():
        out[i] = token.encode()
    return out


def decode(ids: list[int], bytes_of: list[bytes]) -> str:
    """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
    return b"".join(map(bytes_of.__getitem__, ids)).decode("utf-8", errors="replace")


class Rows(NamedTuple):
    """Lists of token ids in one array, each given by its start and size."""

    flat: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``rows`` one after another, and the offsets between rows."""
        sizes = self.sizes[rows]
        at = np.concatenate([[0], np.cumsum(sizes)])
        return self.flat[np.repeat(self.starts[rows] - at[:-1], sizes) + np.arange(at[-1])], at


class BytePairTokenizer:
    """Encodes as the tokenizer file says, special tokens in a text included."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        split = (data.get("pre_tokenizer") or {})
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or data.get("normalizer"):
            raise ValueError("only byte-level BPE files without normalizer and prefix space are supported")
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.bytes_of = token_bytes(data)
        size = len(self.bytes_of)
        plain = {i for token, i in vocab.items() if token not in self.special}
        self.id_of = {self.bytes_of[i]: i for i in plain}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

        # A merge's rank, and for each merged token its two halves; single bytes have rank -1.
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.size = size
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            a, b, both = vocab[a], vocab[b], vocab[a + b]
            self.merges[a, b] = (rank, both)
            if self.rank[both] < 0:
                self.rank[both], self.left[both], self.right[both] = rank, a, b
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merges.values()], np.int64)[order], NEVER)
        self.pair_tokens = np.append(np.array([t for _, t in self.merges.values()], np.int64)[order], -1)

        # Tokens that merging makes of their own bytes; only these may be proposed.
        merged = np.flatnonzero(self.rank >= 0)
        sound = self.rank < 0
        apart = self.compatible(self.left[merged], self.right[merged], self.rank[merged])
        for i, ok in sorted(zip(merged.tolist(), apart.tolist()), key=lambda x: self.rank[x[0]]):
            sound[i] = ok and sound[self.left[i]] and sound[self.right[i]]
        # The automaton finds the longest token from each place on; bytes stand as characters.
        self.longest = ahocorasick.Automaton()
        for token, i in self.id_of.items():
            if sound[i]:
                self.longest.add_word(token.decode("latin-1"), i)
        self.longest.make_automaton()
        self.byte_ids = np.array([self.id_of[bytes([b])] for b in range(256)])
        self.known: dict[str, int] = {}  # pieces of text, by their number in ``rows``
        self.rows = Rows(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of each pair (``NEVER`` if there is none) and the merged token."""
        keys = a * self.size + b
        found = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], NEVER), self.pair_tokens[found]

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging would leave each pair a, b of neighbours apart (until rank ``before``).

        The merges that built both tokens are undone from the last to the first. The pair breaks
        if two parts that meet at the seam would have merged before one of them was used up.
        """
        good = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        limit = np.full(len(a), NEVER - 1) if before is None else before.copy()
        while len(at):
            broken = self._pairs(a, b)[0] < limit
            good[at[broken]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            on = ~broken & ((rank_a >= 0) | (rank_b >= 0))
            at, a, b, rank_a, rank_b = at[on], a[on], b[on], rank_a[on], rank_b[on]
            # Equal merges happen from left to right, so of two the right one was the last.
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, rank_a, rank_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: always the pair of lowest rank, the leftmost of equal ones."""
        ids = [self.id_of[word[i:i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(m[0], i, m[1], ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := self.merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, both, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = both, -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(ids) and (m := self.merges.get((ids[left], ids[after[left]]))):
                    heapq.heappush(heap, (m[0], left, m[1], ids[left], ids[after[left]]))
        return [i for i in ids if i >= 0]

    def merge_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many short words side by side, one merge per word and step; flat ids, and how many."""
        width = max(map(len, words))
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.byte_ids[raw]
        ids[np.arange(width) >= lengths[:, None]] = -1
        ranks = np.full(ids.shape, NEVER)
        ranks[:, :-1] = np.where(ids[:, 1:] >= 0, self._pairs(ids[:, :-1], ids[:, 1:])[0], NEVER)
        out, rows, places = np.full(ids.shape, -1), np.arange(len(words)), np.arange(width)
        while len(rows):
            at = ranks.argmin(axis=1)
            on = ranks[np.arange(len(rows)), at] < NEVER
            out[rows[~on]] = ids[~on]
            rows, ids, ranks, at = rows[on], ids[on], ranks[on], at[on]
            n = np.arange(len(rows))
            merged = self._pairs(ids[n, at], ids[n, at + 1])[1]
            later = np.minimum(places + (places > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, later, 1), np.take_along_axis(ranks, later, 1)
            ids[:, -1], ranks[:, -1] = -1, NEVER
            ids[n, at] = merged
            for left in (at - 1, at):  # the pairs that the merged token is part of
                right = np.minimum(left + 1, width - 1)
                real = (left >= 0) & (right > left) & (ids[n, right] >= 0)
                ranks[n[real], left[real]] = self._pairs(ids[n[real], left[real]], ids[n[real], right[real]])[0]
                ended = (left >= 0) & ~real
                ranks[n[ended], left[ended]] = NEVER
        return out[out >= 0], (out >= 0).sum(axis=1)

    def encode_words(self, words: list[str]) -> "Rows":
        """Token ids of each word."""
        raw = [w.encode() for w in words]
        # A character that is no byte keeps the words apart.
        found = np.fromiter(chain.from_iterable(self.longest.iter_long("\u0100".join([w.decode("latin-1") for w in raw]))), np.int64).reshape(-1, 2)
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        word, ids = np.searchsorted(np.cumsum(lengths + 1), found[:, 0], side="right"), found[:, 1]
        inside = np.flatnonzero(word[1:] == word[:-1])
        failed = np.unique(word[inside[~self.compatible(ids[inside], ids[inside + 1])]])
        sizes = np.bincount(word, minlength=len(raw))
        starts, flat, end = np.cumsum(sizes) - sizes, [ids], len(ids)
        # Exact ids are put behind the others, and their words point there.
        for low, high in ((0, 8), (8, 12), (12, 20), (20, 40)):
            some = failed[(lengths[failed] > low) & (lengths[failed] <= high)]
            if len(some):
                exact, sizes[some] = self.merge_short([raw[i] for i in some.tolist()])
                starts[some] = end + np.cumsum(sizes[some]) - sizes[some]
                flat.append(exact)
                end += len(exact)
        for i in failed[lengths[failed] > 40].tolist():
            flat.append(np.array(self.merge(raw[i])))
            starts[i], sizes[i] = end, len(flat[-1])
            end += len(flat[-1])
        return Rows(np.concatenate(flat).astype(np.int32), starts, sizes)

    def _learn(self, new: set[str]) -> None:
        """Remember the token ids of pieces of text that each begin a word and end one."""
        # Letters after at most one space are one word of the split pattern.
        single = [p for p in new if p.isalpha() or p[1:].isalpha() and p[0] == " "]
        others = list(new.difference(single))
        words = [WORDS.findall(p) for p in others]
        numbers = {w: i for i, w in enumerate(dict.fromkeys(chain(single, chain.from_iterable(words))))}
        found = self.encode_words(list(numbers))
        ids, at = found.take(np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64))
        ends = at[np.cumsum([0, *map(len, words)])]
        self.known.update(zip(chain(single, others), range(len(self.known), len(self.known) + len(new))))
        old = len(self.rows.flat)
        self.rows = Rows(np.concatenate([self.rows.flat, found.flat, ids]),
                         np.concatenate([self.rows.starts, found.starts[:len(single)] + old, ends[:-1] + old + len(found.flat)]),
                         np.concatenate([self.rows.sizes, found.sizes[:len(single)], np.diff(ends)]))

    def _pieces(self, text: str) -> list[str]:
        """A text cut before single spaces, where no word of the split pattern goes across.

        Where white space meets a space, the pattern looks at the whole run; such a text stays whole.
        """
        if SPACE_RUN.search(text):
            return [text]
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and the offsets between texts. Pieces not met before are encoded together."""
        cut: list[list[str]] = []
        for text in texts:
            if self.special_pattern and any(s in text for s in self.special):
                parts = self.special_pattern.split(text)
                cut.append([x for p in parts for x in ([p] if p in self.special else self._pieces(p))])
            else:
                cut.append(self._pieces(text))
        if not self.known or len(self.known) > CACHE_PIECES or len(self.rows.flat) > CACHE_IDS:
            special = np.array(list(self.special.values()), np.int32)
            self.known = {s: i for i, s in enumerate(self.special)}
            self.rows = Rows(special, np.arange(len(special)), np.ones(len(special), np.int64))
        new = set(chain.from_iterable(cut)).difference(self.known)
        if new:
            self._learn(new)
        ids, at = self.rows.take(np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64))
        return ids, at[np.cumsum([0, *map(len, cut)])]


def encoded_parts(tokenizer: BytePairTokenizer, texts: pa.Array) -> Iterator[pa.Array]:
    """Token ids of each text, in parts, so that the ids of a large batch are never held at once."""
    _, offsets = text_bytes(texts)
    for a, b in pieces(offsets, TOGETHER):
        ids, at = tokenizer.encode([t or "" for t in texts[a:b].to_pylist()])
        yield pa.ListArray.from_arrays(at.astype(np.int32), ids)


def decoded_parts(bytes_of: list[bytes], arrays: pa.Array) -> Iterator[pa.Array]:
    """The text of each list of token ids, in parts like those of ``encoded_parts``."""
    sizes = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy()
    for a, b in pieces(np.concatenate([[0], np.cumsum(sizes)]), TOGETHER):
        yield pa.array([decode(x.values.to_numpy().tolist() if x.values is not None else [], bytes_of) for x in arrays[a:b]], pa.string())


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text as an array of ints in column ``into``.

    Null texts are encoded as empty ones: no ids. Repeated rows stay; an earlier column named
    ``into`` is replaced. The tokenizer file (a few MB) is read here and broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = BytePairTokenizer(spec.value)  # goes with the task, so idle workers stay small
        for texts in batches:
            yield from encoded_parts(tokenizer, texts)

    return docs.withColumn(into, encode(F.col(text)))


def decode_tokens(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of the token ids in column ``into``; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def decode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = token_bytes(json.loads(spec.value))
        for arrays in batches:
            yield from decoded_parts(bytes_of, arrays)

    return docs.withColumn(into, decode_all(F.col(ids)))
