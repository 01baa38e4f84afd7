"""Alignment of two tokenizers' tokens on the same texts, and counts of aligned token ids.

Places where tokens of both tokenizers end cut a text into groups. No token reaches across a single
space between words, so words are aligned once and looked up afterwards.

Very long texts are cut into byte ranges wherever these end. Each range yields a ``Fragment``: the
tokens up to its first common end, the closed groups after it, and the tokens left open. Fragments
compose associatively, so Spark reduces a text's fragments in a tree of tasks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbias.llm.bpe import token_bytes
from starbias.llm.textbatch import pieces, text_bytes
from starbias.session import materialize

# Spaces before which both tokenizers always end a token. The text follows a space itself.
CUT = re.compile(r"(?<=\S) |(?<=[^\S ]) (?=\S)")
ODD = re.compile(r"[^\S ] (?:\s|$)")
# Bytes of a text beyond which it is cut into ranges, of so many characters each.
LONG, RANGE = 1 << 17, 1 << 15
# Fragments that one task composes, and levels of the tree: enough for any text of 2 GB.
FAN, LEVELS = 64, 3
# Words that a task remembers, and words that are encoded together.
KNOWN_WORDS, TOGETHER = 150_000, 64


def words_of(text: str) -> list[str]:
    """The words of " " + ``text``, each without its first space."""
    return CUT.split(text) if "  " in text or text[:1] == " " or ODD.search(text) else text.split(" ")


class Tokens(NamedTuple):
    """Token ids of some words by both tokenizers, flat, with the offsets of each word."""

    a: np.ndarray
    a_at: np.ndarray
    b: np.ndarray
    b_at: np.ndarray
    sound: np.ndarray  # words that both tokenizers keep as they are


class TwoTokenizers:
    """A byte-level BPE file (A) and a sentencepiece model (B) that puts a space before texts."""

    def __init__(self, byte_level: str, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = token_bytes(json.loads(byte_level))
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_size, self.b_size = (np.array([len(t) for t in x], np.int64) for x in (self.a_bytes, self.b_bytes))
        # Each id with the sign that follows it: within a group, after A's part, after B's part.
        self.a_text = [f"{i}{sign}" for sign in ",|" for i in range(len(self.a_bytes))]
        self.b_text = [f"{i}{sign}" for sign in ",;" for i in range(len(self.b_bytes))]
        self.text = self.a_text + self.b_text

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Token ids of texts by A and B, and whether both spell a space and the text."""
        a = [e.ids for e in self.first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        b = self.second.encode(texts, num_threads=1) if texts else []
        b = [ids if t else [self.second.piece_to_id("▁")] for ids, t in zip(b, texts)]  # B has no token for an empty text
        return a, b, [b"".join(map(self.a_bytes.__getitem__, x)) == b" " + t.encode() == b"".join(map(self.b_bytes.__getitem__, y))
                      for x, y, t in zip(a, b, texts)]

    def tokens(self, words: list[str]) -> Tokens:
        """Token ids of each word with the space before it; none for words that a tokenizer changes."""
        inner = [i for i, w in enumerate(words) if w and not (w[0].isspace() or w[-1].isspace())]
        edge = set(range(len(words))).difference(inner)
        # Words keep apart when joined by spaces, unless white space meets there.
        jobs = [inner[i:i + TOGETHER] for i in range(0, len(inner), TOGETHER)] + [[i] for i in edge]
        order, a, b = [], [], []
        while jobs:
            again = []
            for job, x, y, sound in zip(jobs, *self._encode([" ".join([words[i] for i in job]) for job in jobs])):
                if sound:
                    order += job
                    a.append(x)
                    b.append(y)
                elif len(job) > 1:
                    again += [[i] for i in job]
            jobs = again
        order, ends = np.array(order, np.int64), np.cumsum([len(words[i].encode()) + 1 for i in order], dtype=np.int64)
        sound, out = np.zeros(len(words), bool), []
        sound[order] = True
        for ids, size in ((a, self.a_size), (b, self.b_size)):
            flat = np.fromiter(chain.from_iterable(ids), np.int64)
            at = np.concatenate([[0], np.searchsorted(np.cumsum(size[flat]), ends, side="right")])
            starts, own = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
            starts[order], own[order] = at[:-1], np.diff(at)
            to = np.concatenate([[0], np.cumsum(own)])
            out += [flat[np.repeat(starts - to[:-1], own) + np.arange(to[-1])], to]
        return Tokens(*out, sound)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """What tokens a and b, which spell the same bytes, have in common.

        The text of their groups in parts, one per token, each group like "a1,a2|b1;"; the end of
        each group in bytes; the links, as (a << 32) + b; and the end of each link.
        """
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends = np.union1d(a_end, b_end)  # between two neighbours, one token of each side
        a_on, b_on = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        common = np.intersect1d(a_end, b_end, assume_unique=True)
        a_last, b_last = np.isin(a_end, common, assume_unique=True), np.isin(b_end, common, assume_unique=True)
        a_group, b_group = (np.cumsum(x) - x for x in (a_last, b_last))
        a_in, b_in = (np.cumsum(np.bincount(x, minlength=len(common))) for x in (a_group, b_group))
        # A's tokens of a group come after B's of earlier groups, B's after A's of the same.
        out = np.zeros(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.concatenate([[0], b_in])[a_group]] = a + a_last * len(self.a_bytes)
        out[np.arange(len(b)) + (a_in[b_group] if len(b) else 0)] = len(self.a_text) + b + b_last * len(self.b_bytes)
        return list(map(self.text.__getitem__, out.tolist())), common, (a[a_on] << 32) + b[b_on], ends


@lru_cache(maxsize=1)
def two_tokenizers(byte_level: str, piece_model: bytes) -> TwoTokenizers:
    return TwoTokenizers(byte_level, piece_model)


class Fragment(NamedTuple):
    """A byte range of a text. Without a common end inside, all its tokens are in ``head``."""

    head_a: list[int]
    head_b: list[int]
    closed: bool = False  # whether it has a common end
    groups: str = ""  # groups after the first common end, each with a final semicolon
    counts: tuple[int, int, int] = (0, 0, 0)  # their tokens of A and of B, and their number
    links: bytes = b""
    tail_a: list[int] = []
    tail_b: list[int] = []
    sound: bool = True


def fragment(two: TwoTokenizers, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> Fragment:
    """The fragment of the tokens that end within a byte range, given where."""
    common = np.intersect1d(a_end, b_end, assume_unique=True)
    if not len(common):
        return Fragment(a.tolist(), b.tolist())
    (a1, a2), (b1, b2) = (np.searchsorted(x, common[[0, -1]], side="right") for x in (a_end, b_end))
    text, groups, links, _ = two.groups(a[a1:a2], b[b1:b2])
    return Fragment(a[:a1].tolist(), b[:b1].tolist(), True, "".join(text), (int(a2 - a1), int(b2 - b1), len(groups)), links.tobytes(),
                    a[a2:].tolist(), b[b2:].tolist())


def compose(two: TwoTokenizers, x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    sound = x.sound and y.sound
    if not x.closed:
        return y._replace(head_a=x.head_a + y.head_a, head_b=x.head_b + y.head_b, sound=sound)
    if not y.closed:
        return x._replace(tail_a=x.tail_a + y.head_a, tail_b=x.tail_b + y.head_b, sound=sound)
    # What x left open and y began is one group. Unsound tokens may not close; their text is given up.
    a, b = np.array(x.tail_a + y.head_a, np.int64), np.array(x.tail_b + y.head_b, np.int64)
    text, groups, links, _ = two.groups(a, b) if sound else ([], [], np.zeros(0, np.int64), [])
    counts = tuple(map(sum, zip(x.counts, (len(a), len(b), len(groups)), y.counts)))
    return Fragment(x.head_a, x.head_b, True, x.groups + "".join(text) + y.groups, counts, x.links + links.tobytes() + y.links, y.tail_a, y.tail_b, sound)


class KnownWords:
    """Words met before, with their tokens, groups and links, numbered in order."""

    def __init__(self, two: TwoTokenizers):
        self.two, self.numbers, self.groups = two, {}, []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of A and of B, groups and links; -1 tokens if unsound
        self.links = Links(np.zeros(0, np.int64), np.zeros(1, np.int64))

    def _learn(self, words: list[str]) -> None:
        found = self.two.tokens(words)
        text, groups, links, ends = self.two.groups(found.a, found.b)
        a_ends = np.concatenate([[0], np.cumsum(self.two.a_size[found.a])])[found.a_at]
        link_at, group_at = (np.searchsorted(x, a_ends, side="right") for x in (ends, groups))
        sizes = np.stack([np.diff(x) for x in (found.a_at, found.b_at, group_at, link_at)], axis=1)
        sizes[~found.sound, 0] = -1
        text_at = (found.a_at + found.b_at).tolist()
        self.numbers.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += ["".join(text[lo:hi]) for lo, hi in zip(text_at, text_at[1:])]
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links.add(links, link_at)

    def align(self, texts: list[list[str]]) -> tuple[list[pa.Array], pa.Array]:
        """Tokens of A and B, number of groups and groups of texts given as words; and the words' numbers."""
        new = set(chain.from_iterable(texts)).difference(self.numbers)
        if new:
            self._learn(list(new))
        at = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int32, at[-1])
        text = np.repeat(np.arange(len(texts)), np.diff(at))
        bad = np.bincount(text, weights=self.sizes[words, 0] < 0, minlength=len(texts)) > 0
        words, text = words[~bad[text]], text[~bad[text]]
        at = np.searchsorted(text, np.arange(len(texts) + 1))
        counts = [np.bincount(text, weights=self.sizes[words, k], minlength=len(texts)).astype(np.int64) for k in range(3)]
        groups, bounds = list(map(self.groups.__getitem__, words.tolist())), at.tolist()
        for a, b in zip(bounds, bounds[1:]):
            self.links.count(words[a:b])
        return [*map(pa.array, counts), pa.array(["".join(groups[a:b])[:-1] for a, b in zip(bounds, bounds[1:])], pa.string())], pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(words)])


class Links:
    """The links of numbered words, as places in a list of distinct pairs, and in how many texts each pair is."""

    def __init__(self, links: np.ndarray, at: np.ndarray):
        self.pairs, self.texts, self.own, self.at = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.order, self.seen = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.add(links, at)

    def add(self, links: np.ndarray, at: np.ndarray) -> None:
        """Further words' links, as pairs, with their offsets."""
        values, place = np.unique(links, return_inverse=True)
        known = np.searchsorted(self.pairs, values, sorter=self.order)
        found = np.zeros(len(values), bool)
        if len(self.pairs):
            known = self.order[np.minimum(known, len(self.pairs) - 1)]
            found = self.pairs[known] == values
        known[~found] = len(self.pairs) + np.arange((~found).sum())
        self.pairs = np.concatenate([self.pairs, values[~found]])
        self.order = np.argsort(self.pairs, kind="stable")
        self.texts, self.seen = (np.concatenate([x, np.zeros((~found).sum(), np.int64)]) for x in (self.texts, self.seen))
        self.own = np.concatenate([self.own, known[place].astype(np.int32)])
        self.at = np.concatenate([self.at, self.at[-1] + at[1:]])

    def count(self, words: np.ndarray) -> None:
        """Count each pair of one text's words once."""
        size = self.at[words + 1] - self.at[words]
        ends = np.cumsum(size)
        links = self.own[np.repeat(self.at[words] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        places = np.arange(len(links))
        self.seen[links] = places
        self.texts[links[self.seen[links] == places]] += 1

    def columns(self, rows: int) -> list[pa.Array]:
        """The four arrays as binary values of the first of ``rows`` rows."""
        values = (self.pairs, self.texts, self.own, np.diff(self.at).astype(np.int32))
        return [pa.array([v.tobytes()] + [None] * (rows - 1), pa.binary()) for v in values]


LINK_COLUMNS = ("pairs", "texts", "links", "sizes")


def ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """``text`` in ranges of about ``size`` characters: whole words, and the bytes between which tokens end.

    A range may end within a word, unless the word is long: then each range would encode it again.
    """
    starts = np.array([0] + [m.start() for m in CUT.finditer(text)] + [len(text)])
    borders = [0]
    for place in range(size, len(text), size):
        k = int(np.searchsorted(starts, place, side="right"))
        place = place if starts[k] - starts[k - 1] <= max(8, size // 32) else int(starts[k])
        if borders[-1] < place < len(text):
            borders.append(place)
    borders.append(len(text))
    for lo, hi in zip(borders, borders[1:]):
        first, last = int(starts[np.searchsorted(starts, lo, side="right") - 1]), int(starts[np.searchsorted(starts, hi)])
        space = "" if first else " "
        yield text[first + (first > 0):last], len((space + text[first:lo]).encode()) if lo else 0, len((space + text[first:hi]).encode())


FRAGMENT = ("head_a array<long>, head_b array<long>, closed boolean, groups string, counts array<long>, links binary, "
            "tail_a array<long>, tail_b array<long>, sound boolean")
ARROW_FRAGMENT = [("row", pa.int64()), ("place", pa.int64()), *zip(Fragment._fields, (
    pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_(), pa.string(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_()))]
RESULT = "n_a long, n_b long, n_groups long, groups string, chunk long, words binary, pairs binary, texts binary, links binary, sizes binary"


def align_texts(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_a, n_b, n_groups, groups, ...) for every row of ``docs``.

    ``groups`` lists the groups in order, like "a1,a2|b1;a3|b2,b3", by token ids of A (a byte-level
    BPE file) and B (a sentencepiece model). The other columns hold the links, pairs of tokens whose
    bytes overlap, for ``count_links``: texts as numbers of words, and once for each ``chunk`` of
    rows that were encoded together the links of its words.

    Texts that are null or empty, or that a tokenizer changes, have no tokens: zeros and empty
    values. Special tokens in a text are plain text. Repeated rows stay; other columns are left
    out. The tokenizer files (a few MB) are read here and broadcast.
    """
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    kind, size, fan = docs.schema[key].dataType.simpleString(), RANGE, FAN
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    long = F.coalesce(F.octet_length("text") > LONG, F.lit(False))
    result = f"key {kind}, {RESULT}"
    names = ["key", *(c.split()[0] for c in RESULT.split(", "))]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chunk, held = KnownWords(two_tokenizers(*files.value)), TaskContext.get().partitionId() << 32, None

        def row_batch(links: list[pa.Array]) -> pa.RecordBatch:
            keys, columns, words = held
            return pa.RecordBatch.from_arrays([keys, *columns, pa.array([chunk] * len(keys), pa.int64()), words, *links], names)

        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for lo, hi in pieces(offsets):
                if held is not None:
                    # The last rows of a chunk carry its links.
                    full = len(known.numbers) > KNOWN_WORDS
                    yield row_batch(known.links.columns(len(held[0])) if full else [pa.nulls(len(held[0]), pa.binary())] * 4)
                    if full:
                        known, chunk = KnownWords(known.two), chunk + 1
                held = batch.column(0).slice(lo, hi - lo), *known.align([words_of(t) if t else [] for t in batch.column(1)[lo:hi].to_pylist()])
        if held is not None:
            yield row_batch(known.links.columns(len(held[0])))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, t in enumerate(batch.column(1).to_pylist()):
                for n, (words, low, high) in enumerate(ranges(t, size)):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), batch.column(2).slice(i, 1), pa.array([n]), pa.array([words]), pa.array([low]), pa.array([high])],
                                                     ["key", "row", "place", "text", "low", "high"])

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        two = two_tokenizers(*files.value)
        for batch in batches:
            for i, (t, low, high) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("text", "low", "high")))):
                found = two.tokens(words_of(t))
                ends = np.cumsum(two.a_size[found.a]), np.cumsum(two.b_size[found.b])
                (a1, a2), (b1, b2) = (np.searchsorted(e, [low, high], side="right") for e in ends)
                # A token belongs to the range in which it ends.
                part = fragment(two, found.a[a1:a2], ends[0][a1:a2], found.b[b1:b2], ends[1][b1:b2])._replace(sound=bool(found.sound.all()))
                yield pa.RecordBatch.from_pylist([part._asdict() | {"key": batch.column("key")[i].as_py(), "row": batch.column("row")[i].as_py(), "place": batch.column("place")[i].as_py()}],
                                                 pa.schema([batch.schema.field("key"), *ARROW_FRAGMENT]))

    def join(rows: pa.Table) -> pa.Table:
        two, rows = two_tokenizers(*files.value), rows.sort_by("place")
        parts = [Fragment(**r) for r in rows.select(Fragment._fields).to_pylist()]
        whole = reduce(lambda x, y: compose(two, x, y), parts)
        return pa.Table.from_pylist([whole._asdict() | {"key": rows["key"][0].as_py(), "row": rows["row"][0].as_py(), "place": rows["place"][0].as_py() // fan}],
                                    pa.schema([rows.schema.field("key"), *ARROW_FRAGMENT]))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        two = two_tokenizers(*files.value)
        for batch in batches:
            for i, row in enumerate(batch.select(list(Fragment._fields)).to_pylist()):
                # An empty range on either side closes the first group.
                edge = Fragment([], [], True)
                f = compose(two, edge, Fragment(**row))
                good = f.sound and f.closed
                links = np.frombuffer(f.links if good else b"", np.int64)
                known = Links(links, np.array([0, len(links)]))  # as of a text of one word
                known.count(np.zeros(1, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(i, 1), *(pa.array([n if good else 0]) for n in f.counts), pa.array([f.groups[:-1] if good else ""]),
                     pa.array([-1 - batch.column("row")[i].as_py()]), pa.array([np.zeros(1, np.int32).tobytes()]), *known.columns(1)], names)

    short = docs.where(~long).mapInArrow(align, result)
    parts = materialize(docs.where(long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        cut, f"key {kind}, row long, place long, text string, low long, high long"))
    parts = parts.repartition("row", "place").mapInArrow(fragments, f"key {kind}, row long, place long, {FRAGMENT}")
    for _ in range(LEVELS):
        parts = parts.groupBy("row", F.floor(F.col("place") / fan)).applyInArrow(join, f"key {kind}, row long, place long, {FRAGMENT}")
    return short.unionByName(parts.mapInArrow(finish, result)).withColumnRenamed("key", key)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of the columns after groups.

    A pair of ids counts once for every text in which it is linked. ``count_sum`` adds up the
    counts of a text's links; ``n_best`` tells how many have the highest count of their A id.
    """
    aligned = materialize(aligned)
    kept = [f for f in aligned.schema if f.name not in ("chunk", "words", *LINK_COLUMNS)]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, pairs, texts in zip(*(c.to_pylist() for c in batch.columns)):
                pairs, texts = np.frombuffer(pairs, np.int64), np.frombuffer(texts, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(pairs), pa.int64()), pa.array(np.arange(len(pairs))), pa.array(pairs), pa.array(texts)],
                                                 ["chunk", "place", "pair", "texts"])

    pairs = materialize(aligned.where("pairs is not null").select("chunk", "pairs", "texts").mapInArrow(unpack, "chunk long, place long, pair long, texts long"))
    counts = materialize(pairs.groupBy("pair").agg(F.sum("texts").alias("texts")))
    a = F.shiftright("pair", 32).alias("a")
    # One row per id of tokenizer A, so it is small.
    highest = counts.groupBy(a).agg(F.max("texts").alias("highest"))
    counts = counts.select("pair", "texts", a).join(F.broadcast(highest), "a").select("pair", "texts", (F.col("texts") == F.col("highest")).alias("best"))
    answers = pairs.select("chunk", "place", "pair").join(counts, "pair").drop("pair")

    def look_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("place")
        links, sizes = (np.frombuffer(b"".join(x for x in rows[c].to_pylist() if x), np.int32) for c in ("links", "sizes"))
        word, words = np.repeat(np.arange(len(sizes)), sizes), rows["words"].to_pylist()
        text, words = np.repeat(np.arange(len(rows)), [len(x) // 4 for x in words]), np.frombuffer(b"".join(words), np.int32)
        for name, values in (("n_links", np.ones(len(answers))), ("n_best", answers["best"].to_numpy()), ("count_sum", answers["texts"].to_numpy())):
            of_word = np.bincount(word, weights=values[links], minlength=len(sizes))
            rows = rows.append_column(name, pa.array(np.bincount(text, weights=of_word[words], minlength=len(rows)).astype(np.int64)))
        return rows.drop_columns(["chunk", "words", *LINK_COLUMNS])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_links long, n_best long, count_sum long"])
    return aligned.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(look_up, schema)
