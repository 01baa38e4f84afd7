"""Exact deduplication against an index of digests seen before.

The index is a table with one row per shard of the digest space. A row holds a minimal perfect
hash over the shard's distinct digests and, in slot order, the full digests, the ids of the
rows that won them and the sizes of their groups. An arriving digest is looked up, compared byte
by byte and either joins the group in its slot or, as a nonmember, forms a group with its own copies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbias.llm.textbatch import mix
from starbias.session import materialize

DIGESTS_PER_SHARD = 512
INDEX_SCHEMA = "shard long, level_sizes binary, bits binary, digests binary, winners binary, sizes binary"
# Stands for the winner of a group whose rows have no id.
NO_ID = np.iinfo(np.int64).min


class MinimalPerfectHash:
    """Maps n distinct digests to 0..n-1 in a few bits each.

    Each level hashes what the levels before left over into a bit field of 1.5 positions per
    digest; digests alone in their position stay there, the others go one level down. A digest's
    number is the count of taken positions before its own.
    """

    def __init__(self, level_sizes: np.ndarray, bits: np.ndarray):
        self.level_sizes, self.bits = level_sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(level_sizes)]).astype(np.int64)
        self.before = np.cumsum(bits) - bits

    @staticmethod
    def _positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        words = digests.view(np.uint64)
        h = np.full(len(words), level, np.uint64)
        for k in range(words.shape[1]):
            h = mix(words[:, k] ^ h)
        return (h % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> MinimalPerfectHash:
        sizes, fields = [], []
        while len(digests):
            size = max(2, len(digests) * 3 // 2)
            at = cls._positions(digests, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            fields.append(alone)
            digests = digests[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(fields).astype(np.int64) if fields else np.zeros(0, np.int64))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each member; any slot, or -1, for other digests."""
        out = np.full(len(digests), -1, np.int64)
        open_ = np.arange(len(digests))
        for level, size in enumerate(self.level_sizes):
            at = self._positions(digests[open_], level, int(size)) + self.starts[level]
            taken = self.bits[at] == 1
            out[open_[taken]] = self.before[at[taken]]
            open_ = open_[~taken]
        return out


def _digest_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """n binary values of 32 bytes as an n x 32 array."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return pc.fill_null(column, NO_ID).to_numpy()


def shard_of(digest: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(shards))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """Index of ``groups`` (distinct digest, winner, size), one row per shard that has digests.

    It can be stored; later runs grow its groups with ``add_to_groups`` and index the result.
    """
    def build(table: pa.Table) -> pa.Table:
        digests = _digest_rows(table["digest"])
        found = MinimalPerfectHash.build(digests)
        order = np.argsort(found.slots(digests))
        return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int64()),
                         "level_sizes": [found.level_sizes.tobytes()],
                         "bits": [np.packbits(found.bits.astype(np.uint8)).tobytes()],
                         "digests": [digests[order].tobytes()],
                         "winners": [_ids(table["winner"])[order].tobytes()],
                         "sizes": [table["size"].to_numpy()[order].tobytes()]})

    return groups.select(shard_of(F.col("digest"), shards).alias("shard"), "digest", "winner", "size") \
        .groupBy("shard").applyInArrow(build, INDEX_SCHEMA)


def add_to_groups(arrivals: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """All groups (digest, winner, size) once ``arrivals`` (distinct digest, winner, size) joined them.

    An arrival whose digest stands in its slot of ``index`` adds its size there, and the larger
    winner stays. The others are groups of their own. ``shards`` is the number the index was built with.
    """
    def add(new: pa.Table, held: pa.Table) -> pa.Table:
        digests, winners, sizes = _digest_rows(new["digest"]), _ids(new["winner"]), new["size"].to_numpy()
        if len(held):
            row = held.slice(0, 1).to_pylist()[0]
            level_sizes = np.frombuffer(row["level_sizes"], np.int64)
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(level_sizes.sum()))
            known = np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
            known_winners, known_sizes = np.frombuffer(row["winners"], np.int64).copy(), np.frombuffer(row["sizes"], np.int64).copy()
            slots = MinimalPerfectHash(level_sizes, bits.astype(np.int64)).slots(digests)
            member = (slots >= 0) & (known[slots] == digests).all(axis=1)
            np.maximum.at(known_winners, slots[member], winners[member])
            np.add.at(known_sizes, slots[member], sizes[member])
            digests, winners, sizes = (np.concatenate(both) for both in (
                (known, digests[~member]), (known_winners, winners[~member]), (known_sizes, sizes[~member])))
        return pa.table({"digest": pa.array([d.tobytes() for d in digests], pa.binary()),
                         "winner": pa.array(winners, mask=winners == NO_ID), "size": pa.array(sizes, pa.int64())})

    keyed = arrivals.select(shard_of(F.col("digest"), shards).alias("shard"), "digest", "winner", "size")
    return keyed.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(
        add, "digest binary, winner long, size long")


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of identical texts: ``key``, keep_id, group_size, kept, text_sha256 for every row.

    The row with the largest ``key`` of a group stays. So the newer half of the keys is taken as
    the history and indexed first; the older half arrives and is looked up, which never changes
    a winner. A row without a key stays only if no row of its group has one. Null texts equal empty ones. Copies are counted before any shuffle, so a text
    that makes up a third of all rows costs no task more than others. Rows repeated with the
    same key are all kept or all dropped. Other columns are left out.
    """
    rows = materialize(docs.select(
        F.col(key).cast("long").alias("id"), F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest")))
    count, low, high = rows.agg(F.count("*"), F.min("id"), F.max("id")).first()
    middle = (low + high + 1) // 2 if low is not None else 0
    shards = max(1, math.ceil(count / DIGESTS_PER_SHARD))

    def groups(part: DataFrame) -> DataFrame:
        return part.groupBy("digest").agg(F.max("id").alias("winner"), F.count("*").alias("size"))

    history = groups(rows.where(F.col("id") >= middle))
    arrivals = groups(rows.where((F.col("id") < middle) | F.col("id").isNull()))
    # Checkpointed, so that adaptive execution can split the join below on a hot digest.
    winners = materialize(add_to_groups(arrivals, build_index(history, shards), shards).select(
        "digest", F.col("winner").alias("keep_id"), F.col("size").alias("group_size")))
    return rows.join(winners, "digest").select(
        F.col("id").alias(key), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
