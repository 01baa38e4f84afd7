"""Exact order statistics (k-th smallest values) computed without one task holding a group.

``percentile`` / ``percentile_disc`` keep every distinct value of a group in one
aggregation buffer, so one large group (a whole market, every reviewer) lands in one
task. Here a value's position is found by counting instead:

1. Per group, values are counted in ``BINS`` equal-width bins between the group's
   minimum and maximum. Cumulative counts run over at most ``BINS`` rows per group.
2. The bin that holds the wanted rank is split into ``BINS`` sub-bins the same way.
3. Only the distinct values inside the one sub-bin that holds the rank are ordered.

Every step is a built-in aggregate, or a window over at most ``BINS`` rows (or the
distinct values of one sub-bin), and all groups and wanted ranks share the same jobs.
The operator is meant for a few large groups (the whole table, each market, each market
pair): the per-group tables (ranges, located bins) have one row per group and wanted
rank and are broadcast, so the values are never shuffled on the group key, which would
put a whole group into one task.

The values are read at every level, so they are checkpointed once (a narrow table:
the keys and one number per row) and the located bins too; the upstream plan runs once
and the plans of the levels stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbias.session import materialize

BINS = 4096
_ALL = "_group"


def _bin(value: Column, lo: Column, hi: Column) -> Column:
    width = (hi - lo) / F.lit(float(BINS))
    raw = F.floor((value - lo) / width).cast("int")
    # The smallest ranges have no width left once they are divided.
    return F.when(width == 0, F.lit(0)).otherwise(F.least(F.lit(BINS - 1), F.greatest(F.lit(0), raw)))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df)


def _locate(counts: DataFrame, part: Sequence[str], slot: str, target: str) -> DataFrame:
    """Rows of ``counts`` (``part``, ``slot``, ``cnt``, ``target``) whose slot holds rank
    ``target``; adds the rank inside the slot as ``<slot>_rank``."""
    w = Window.partitionBy(*part).orderBy(slot).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("cnt").over(w))
    before = F.col("_cum") - F.col("cnt")
    hit = cum.where((before < F.col(target)) & (F.col(target) <= F.col("_cum")))
    return hit.select(*part, F.col(slot).alias(f"{slot}_hit"),
                      (F.col(target) - before).alias(f"{slot}_rank"))


def order_statistics(values: DataFrame, value: str, by: Sequence[str], wanted: DataFrame,
                     checkpointed: bool = False) -> DataFrame:
    """The ``want``-th smallest non-NULL ``value`` (1-based) for every row of ``wanted``.

    ``wanted`` holds the ``by`` columns and an integer ``want``; ranks outside 1..m give
    no row. Returns (``by``..., ``want``, ``order_value``). Pass ``checkpointed=True``
    when ``values`` and ``wanted`` are already materialized.
    """
    keys = list(by) or [_ALL]
    v = values.where(F.col(value).isNotNull())
    w_in = wanted
    if not by:
        v = v.withColumn(_ALL, F.lit(0))
        w_in = wanted.withColumn(_ALL, F.lit(0))
    v = v.select(*keys, F.col(value).cast("double").alias("_v"))
    want = w_in.select(*keys, F.col("want").cast("bigint").alias("want")).distinct()
    if not checkpointed:
        v, want = materialize(v), materialize(want)
    rng = v.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))

    # Level 1: BINS bins over the group's range.
    v1 = v.join(_small(rng), keys, "inner").withColumn(
        "b1", _bin(F.col("_v"), F.col("_lo"), F.col("_hi")))
    c1 = v1.groupBy(*keys, "b1").agg(F.count(F.lit(1)).alias("cnt")).join(_small(want), keys, "inner")
    h1 = materialize(_locate(c1, [*keys, "want"], "b1", "want"))

    # Level 2: BINS sub-bins of the bin that holds the rank.
    width1 = (F.col("_hi") - F.col("_lo")) / F.lit(float(BINS))
    sub_lo = F.col("_lo") + F.col("b1_hit").cast("double") * width1
    v2 = (v1.join(_small(h1), keys, "inner")
          .where(F.col("b1") == F.col("b1_hit"))
          .withColumn("b2", _bin(F.col("_v"), sub_lo, sub_lo + width1)))
    c2 = v2.groupBy(*keys, "want", "b1_rank", "b2").agg(F.count(F.lit(1)).alias("cnt"))
    h2 = materialize(_locate(c2, [*keys, "want"], "b2", "b1_rank"))

    # Level 3: the distinct values of the one sub-bin, in order.
    v3 = (v2.join(_small(h2), [*keys, "want"], "inner")
          .where(F.col("b2") == F.col("b2_hit"))
          .groupBy(*keys, "want", "b2_rank", "_v").agg(F.count(F.lit(1)).alias("cnt")))
    found = _locate(v3, [*keys, "want"], "_v", "b2_rank")
    out_keys = list(by)
    return found.select(*out_keys, "want", F.col("_v_hit").alias("order_value"))


def lower_quantile(values: DataFrame, value: str, num: int, den: int,
                   by: Sequence[str] = ()) -> DataFrame:
    """The smallest observed ``u`` with at least ``num/den`` of the non-NULL values ``<= u``.

    Returns (``by``..., ``n_values``, ``quantile``). Without ``by`` there is exactly one
    row, with a NULL quantile when there are no values.
    """
    keys = list(by)
    values = materialize(values.where(F.col(value).isNotNull()).select(*keys, value))
    counted = values.groupBy(*keys).agg(F.count(value).alias("n_values"))
    # ceil(n * num / den) in integer arithmetic.
    wanted = counted.select(*keys, ((F.col("n_values") * num + (den - 1)) / den).cast("bigint")
                            .alias("want")).where(F.col("want") >= 1)
    # ``wanted`` is a small aggregate of the checkpointed values: cheap to derive again.
    stats = order_statistics(values, value, keys, wanted, checkpointed=True)
    if keys:
        return counted.join(stats, keys, "left").select(
            *keys, "n_values", F.col("order_value").alias("quantile"))
    q = stats.select(F.max("order_value")).scalar()
    return counted.select("n_values", q.alias("quantile"))


def interpolated_quantiles(values: DataFrame, value: str, probs: Sequence[float],
                           by: Sequence[str] = ()) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (position p * (m - 1)).

    Returns (``by``..., ``n_values``, ``q_0``, ``q_1``, ...) for ``probs`` in order,
    one row per group with at least one non-NULL value.
    """
    keys = list(by)
    values = materialize(values.where(F.col(value).isNotNull()).select(*keys, value))
    counted = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_values"))
    specs = [F.struct(F.lit(i).alias("qi"),
                      (F.lit(float(p)) * (F.col("n_values") - 1).cast("double")).alias("pos"))
             for i, p in enumerate(probs)]
    spec = (counted.select(*keys, "n_values", F.explode(F.array(*specs)).alias("_q"))
            .select(*keys, "n_values", "_q.qi", "_q.pos")
            .withColumn("lo_rank", F.floor("pos").cast("bigint") + 1)
            .withColumn("hi_rank", F.least(F.col("lo_rank") + 1, F.col("n_values"))))
    spec = materialize(spec)
    wanted = spec.select(*keys, F.col("lo_rank").alias("want")).unionByName(
        spec.select(*keys, F.col("hi_rank").alias("want")))
    stats = materialize(order_statistics(values, value, keys, wanted, checkpointed=True))
    lo_v = stats.select(*keys, F.col("want").alias("lo_rank"), F.col("order_value").alias("lo_v"))
    hi_v = stats.select(*keys, F.col("want").alias("hi_rank"), F.col("order_value").alias("hi_v"))
    frac = F.col("pos") - (F.col("lo_rank") - 1).cast("double")
    joined = (spec.join(lo_v, [*keys, "lo_rank"], "left").join(hi_v, [*keys, "hi_rank"], "left")
              .withColumn("qv", F.when(frac == 0, F.col("lo_v"))
                          .otherwise(F.col("lo_v") + frac * (F.col("hi_v") - F.col("lo_v")))))
    return joined.groupBy(*keys, "n_values").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("qv"))).alias(f"q_{i}") for i in range(len(probs))])
