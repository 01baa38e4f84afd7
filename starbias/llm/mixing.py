"""Mixing of sources to target weights, by thresholds on a hash of each document.

Every document has a hash. A source's share of a budget is what lies below a threshold, so a
larger budget only adds documents. Thresholds come from histograms: words are summed by source
and hash bucket, and only the bucket in which a budget ends is looked into further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starbias.session import materialize

# Hashes have HASH_BITS bits; each histogram tells BUCKET_BITS more of them apart.
HASH_BITS, BUCKET_BITS = 60, 10
# Tables with one row per source are broadcast up to this many sources, else joined by shuffle.
FEW_SOURCES = 10_000


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``sources`` (source, source_size) with the column ``target``.

    Sources in order of code point, null last, get ``weights`` in turn and share the sum of all
    sizes accordingly. No target exceeds ``most`` times its source's size: what is over goes to
    the others by weight, until none is above.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap, weight = F.col("source_size") * float(most), F.col("weight")
    sources = materialize(sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))))
    level = 0.0  # words per unit of weight
    while True:
        full = cap <= F.lit(level) * weight
        total, held, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(weight))).first()
        if not open_weight or (total - held) / open_weight <= level:
            return sources.withColumn("target", F.least(cap, F.lit(level) * weight)).drop("weight")
        level = (total - held) / open_weight


def budget_thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): the documents of a source with smaller hashes come nearest its budget.

    ``docs`` has columns source, size and hash; ``budgets`` has source and budget, in words.
    """
    found, rest = None, docs.where("size > 0").join(_small(budgets.where("budget > 0")), F.expr("source <=> of")).drop("of")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        buckets = rest.groupBy("source", "budget", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        edges = materialize(buckets.withColumn("before", before).where("before < budget and budget <= before + words").select(
            F.col("source").alias("of"), F.col("bucket").alias("edge"), (F.col("budget") - F.col("before")).alias("left"), "words", "low", "high"))
        # The last document comes in if the budget reaches its middle.
        ends = edges.where("low = high").select("of", F.when(F.col("left") * 2 >= F.col("words"), F.col("low") + 1).otherwise(F.col("low")).alias("threshold"))
        found = ends if found is None else found.unionByName(ends)
        edges = edges.where("low < high").select("of", "edge", "left")
        if edges.isEmpty():
            break
        rest = materialize(rest.join(_small(edges), (F.expr("source <=> of")) & (F.shiftright("hash", shift) == F.col("edge"))).select(
            "source", "size", "hash", F.col("left").alias("budget")))
    return found


def _small(sources: DataFrame) -> DataFrame:
    """``sources``, to be broadcast if its rows are few; they are one per source, so this is known."""
    sources = sources.withColumnRenamed("source", "of") if "source" in sources.columns else sources
    return F.broadcast(sources) if sources.limit(FEW_SOURCES + 1).count() <= FEW_SOURCES else sources


def mix_sources(docs: DataFrame, weights: Sequence[float], most: float = 3, key: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """(``key``, size, source_size, target, repeats, taken) for every row of ``docs``.

    Sizes are numbers of words, ended by ASCII white space. The mix has as many words as ``docs``.
    A source gives its target (see ``source_targets``) by taking all its documents as often as
    they fit in whole, and once more those with the smallest hashes: ``repeats`` says how often a
    document is taken, ``taken`` how many words that makes.

    Null and empty texts have size 0. A null source is one like the others. The hash is made of key
    and text, so rows repeated in both are taken alike, and reruns agree. Other columns are left out.
    """
    docs = materialize(docs.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text)), 64 - HASH_BITS).alias("hash")))
    sources = materialize(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)))
    thresholds = budget_thresholds(docs, sources.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget")))
    sources = sources.join(thresholds, F.expr("source <=> of"), "left").drop("of")
    repeats = (F.col("whole") + F.coalesce(F.col("hash") < F.col("threshold"), F.lit(False)).cast("long")).cast("int")
    return docs.join(_small(materialize(sources)), F.expr("source <=> of")).withColumn("repeats", repeats).select(
        F.col("key").alias(key), "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken"))
