"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starbias.session import materialize


def with_rank(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """``df`` with each row's place, from 1, in the order of the columns ``order``.

    Rows are dealt out by ranges of ``order`` and numbered within each range; a range's first
    number comes from the sizes of the ranges before it (one number per partition).
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = sorted((r["_range"], r["count"]) for r in ranges.groupBy("_range").count().collect())
    starts, before = [], 0
    for part, size in sizes:
        starts.append((part, before))
        before += size
    starts = df.sparkSession.createDataFrame(starts, "_range int, _before long")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(F.broadcast(starts), "_range").select(
        *df.columns, (F.col("_before") + F.col("_place")).cast("int").alias(name))


def with_group_rank(df: DataFrame, group: str, value: str, key: str, name: str, digits: int = 9) -> DataFrame:
    """``df`` with 1 + the number of rows of the same ``group`` whose ``value`` is higher.

    Values are compared after rounding to ``digits`` decimals, so equal ones share a rank. ``key``
    spreads ties over several tasks. Groups should be few: one row for each is broadcast.
    """
    placed = materialize(with_rank(df.withColumn("_low", -F.round(value, digits)), [group, "_low", key], "_at"))
    ties = placed.groupBy(F.col(group).alias("_group"), F.col("_low").alias("_tied")).agg(F.min("_at").alias("_first"))
    starts = placed.groupBy(F.col(group).alias("_of")).agg(F.min("_at").alias("_start"))
    ranks = materialize(ties.join(F.broadcast(starts), F.col("_group").eqNullSafe(F.col("_of"))).select(
        "_group", "_tied", (F.col("_first") - F.col("_start") + 1).cast("long").alias(name)))
    return placed.join(ranks, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_low") == F.col("_tied"))).select(*df.columns, name)
