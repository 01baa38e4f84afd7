"""Balanced sharding of documents by vector bin packing.

Documents with the same text travel together. Each group of them has a size in bytes, tokens
and rows, and goes to the shard where the dot product of its size with what the shard still
has room for is highest, largest groups first.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starbias.session import materialize

# A group with at least 1 / (shards * GRAIN) of all bytes, tokens or rows is placed on its own;
# there are at most 3 * shards * GRAIN of those. Smaller groups are placed in as many bundles as
# shards * GRAIN, by hash, so what the packing handles doesn't grow with the documents.
GRAIN = 256
SIZES = ("size", "tokens", "rows")
ROWS_PER_SLOT_RANGE = 20_000


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``items`` has one row per item and one column per resource."""
    need = items / np.maximum(items.sum(axis=0) / shards, 1e-12)  # 1 is a shard's fair share
    room = np.ones((shards, items.shape[1]))
    out = np.zeros(len(items), np.int64)
    for i in np.argsort(-need.max(axis=1), kind="stable"):
        after = room - need[i]
        fits = (after >= -1e-9).all(axis=1)
        # Where it fits nowhere, it goes where the tightest resource is exceeded least.
        best = np.where(fits, room @ need[i], -np.inf) if fits.any() else after.min(axis=1)
        out[i] = best.argmax()
        room[out[i]] -= need[i]
    return out


def shard_documents(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, size, tokens, text_crc32, shard and slot for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one, ``tokens`` its whitespace-separated words, and
    ``slot`` numbers a shard's rows from 0 without gaps. Identical texts share a shard unless
    together they exceed a shard's fair share; then they are split by key. Null texts count as
    empty ones. Other columns are left out.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(
        F.col(key).alias("id"), (F.octet_length(value) + 1).cast("long").alias("size"),
        F.regexp_count(value, F.lit(r"\S+")).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
        F.crc32(value).alias("text_crc32"), F.unhex(F.sha2(value, 256)).alias("digest")))
    totals = rows.agg(*[F.sum(c).alias(c) for c in SIZES]).first()
    share = F.greatest(*[F.col(c) / F.lit(max(1, totals[c] or 0)) for c in SIZES])
    large = rows.groupBy("digest").agg(*[F.sum(c).alias(c) for c in SIZES]).select(
        "digest", share.alias("share")).where(F.col("share") >= 1 / (shards * GRAIN)).select(
        "digest", F.when(F.col("share") > 1 / shards, F.ceil(F.col("share") * shards * 16)).otherwise(1).alias("parts"))
    bundles = shards * GRAIN
    # Bundles have item numbers from 0; a large group's parts have negative ones.
    item = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("digest"), F.lit(bundles))).otherwise(
        -1 - F.pmod(F.xxhash64("digest", F.pmod(F.xxhash64("id"), F.col("parts"))), F.lit(1 << 62)))
    rows = materialize(rows.join(F.broadcast(large), "digest", "left").withColumn("item", item).drop("digest", "parts"))
    items = rows.groupBy("item").agg(*[F.sum(c).alias(c) for c in SIZES]).orderBy("item").toPandas()
    spark = docs.sparkSession
    placed = spark.createDataFrame(
        list(zip(items["item"].tolist(), pack(items[list(SIZES)].to_numpy(float), shards).tolist())), "item long, shard int")
    rows = rows.join(F.broadcast(placed), "item")

    # Slots: rows are numbered within ranges of a shard, and each range starts where the ones before end.
    ranges = max(1, math.ceil((totals["rows"] or 0) / shards / ROWS_PER_SLOT_RANGE))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(ranges)))
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "size")) - 1
    return rows.withColumn("number", number).join(starts, ["shard", "part"]).select(
        F.col("id").alias(key), "size", "tokens", "text_crc32", "shard", (F.col("start") + F.col("number")).alias("slot"))
