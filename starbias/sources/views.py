"""Named temporary views for analysts who query the study's tables in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbias.functions.calendar import CALENDAR_PARTS
from starbias.operators import correction


def register_views(spark: SparkSession, reviews: DataFrame, prefix: str = "") -> dict[str, DataFrame]:
    """Register the curated reviews and the correction tables as temporary views.

    Views: ``<prefix>reviews`` (curated reviews), ``<prefix>time_offsets``,
    ``<prefix>time_corrected_reviews`` and ``<prefix>reviewer_profile``. They are lazy:
    each SQL query over them runs the plan it needs, e.g.
    ``spark.sql("SELECT year, avg(star_rating) FROM reviews GROUP BY year")``.
    Returns the registered DataFrames by view name.
    """
    offsets = correction.time_offsets(reviews)
    corrected = correction.time_corrected_reviews(reviews, offsets)
    tables = {
        f"{prefix}reviews": reviews,
        f"{prefix}time_offsets": offsets,
        f"{prefix}time_corrected_reviews": corrected,
        f"{prefix}reviewer_profile": correction.reviewer_profile(corrected),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def register_study_views(reviews: DataFrame, offsets: DataFrame, corrected: DataFrame, profile: DataFrame) -> DataFrame:
    """Register the study's seven tables under its own names; returns each view's row count."""
    parts = {f"data_{p}": offsets.where(F.col("part") == p) for p in CALENDAR_PARTS}
    views = {"data": reviews, **parts, "data_corrected": corrected, "by_user": profile}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return reviews.sparkSession.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS n_rows FROM {name}" for name in views))
