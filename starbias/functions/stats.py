"""The rating statistics every profile reports, and their 95% interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z_95 = 1.96


def rating_aggs(rating: Column | str = "star_rating", counted: Column | str | None = None,
                prefix: str = "") -> list[Column]:
    """``avg_rating``, ``n`` and ``std_rating`` aggregates.

    Mean and sample deviation skip NULL ratings; ``n`` counts ``counted`` (every row when
    it is None). A group with one rating has a NULL deviation.
    """
    r = F.col(rating) if isinstance(rating, str) else rating
    n = F.count(F.lit(1)) if counted is None else F.count(counted)
    return [
        F.avg(r).alias(f"{prefix}avg_rating"),
        n.alias(f"{prefix}n"),
        F.stddev_samp(r).alias(f"{prefix}std_rating"),
    ]


def mean_ci(mean: Column, std: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """``mean -/+ z * std / sqrt(n)``; NULL when any input is NULL."""
    half = F.lit(z) * std / F.sqrt(n.cast("double"))
    return mean - half, mean + half


def with_interval(df: DataFrame, avg: str = "avg_rating", std: str = "std_rating",
                  n: str = "n") -> DataFrame:
    low, high = mean_ci(F.col(avg), F.col(std), F.col(n))
    return df.withColumn("ci_low", low).withColumn("ci_high", high)
