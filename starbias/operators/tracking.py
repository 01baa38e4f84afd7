"""Products that analysts asked to follow, and the reviews and reviewers behind them.

Requested ids are matched to ``product_id`` exactly: case-sensitive, untrimmed, as
strings (``12`` does not match ``0000000012``). Null and unknown ids match nothing, and
a product requested twice is returned once. The request list is small next to the
reviews; the semi-joins let adaptive execution broadcast it at its real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbias.session import materialize

HABIT_CHECK = "habit_check"
HERDING_WATCH = "herding_watch"
TITLE_LOOKUP = "title_lookup"


def tracked_ids(tracked: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct non-null requested product ids, optionally of one list."""
    rows = tracked if list_name is None else tracked.where(F.col("list_name") == list_name)
    return rows.where(F.col("product_id").isNotNull()).select("product_id").distinct()


def reviews_of_products(reviews: DataFrame, ids: DataFrame) -> DataFrame:
    """Reviews whose ``product_id`` is one of ``ids`` (a one-column table of ids)."""
    return reviews.join(ids.select("product_id"), "product_id", "left_semi")


def reviews_of_tracked_products(reviews: DataFrame, tracked: DataFrame) -> DataFrame:
    """All reviews, in every market, of the products on any request list."""
    return reviews_of_products(reviews, tracked_ids(tracked)).select(
        "review_id", "product_id", "marketplace", "customer_id", "star_rating", "review_date")


def product_titles(reviews: DataFrame, ids: DataFrame) -> DataFrame:
    """One display title per requested product that has reviews: the title of its review
    with the smallest ``review_id`` among reviews with a title (NULL if none has one)."""
    of_ids = reviews_of_products(reviews, ids)
    title = F.col("product_title")
    return of_ids.groupBy("product_id").agg(
        F.min_by(title, F.when(title.isNotNull(), F.col("review_id"))).alias("title"))


def reviewer_histories(corrected: DataFrame, ids: DataFrame) -> DataFrame:
    """Every time-corrected review by anyone who reviewed one of the listed products."""
    reviewers = (reviews_of_products(corrected, ids)
                 .where(F.col("customer_id").isNotNull())
                 .select("customer_id").distinct())
    # Checkpointed, so that adaptive execution can split a heavy reviewer's rows.
    return corrected.join(materialize(reviewers), "customer_id", "left_semi")


def tracked_product_corrections(products: DataFrame, reviews: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole-table corrected ratings of the listed products, with their titles."""
    picked = products.join(ids, "product_id", "left_semi")
    titles = product_titles(reviews, ids)
    return picked.join(titles, "product_id", "left").select(
        "product_id", "title", "n_reviews", "raw_rating", "time_rating", "corrected_rating")
