"""A reproducible capped sample that does not depend on partitioning.

A seeded ``DataFrame.sample`` keeps different rows when the input is split
differently. Here a row is kept when a hash of the seed and its ``review_id``, read as
an unsigned 32-bit number ``h``, satisfies ``h / 2^32 < cap / count``; all rows are
kept when ``count <= cap``. The kept set depends only on the input, and its size is
near ``cap``. The count is a broadcast one-row aggregate, so the sample stays one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbias.operators.scalars import scalar_field, with_scalars

SAMPLE_CAP = 100_000
SAMPLE_SEED = 123456


def row_hash_fraction(key: Column | str, seed: int = SAMPLE_SEED) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as a number in [0, 1)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return h.cast("double") / F.lit(float(2 ** 32))


def capped_sample(df: DataFrame, cap: int = SAMPLE_CAP, seed: int = SAMPLE_SEED,
                  key: str = "review_id") -> DataFrame:
    """Rows of ``df``: all of them up to ``cap`` rows, else a hash sample near ``cap``."""
    count = scalar_field("rows")
    keep = (count <= cap) | (row_hash_fraction(key, seed) < F.lit(float(cap)) / count)
    return with_scalars(df, df.agg(F.count(F.lit(1)).alias("rows"))).where(keep).drop("_scalars")
