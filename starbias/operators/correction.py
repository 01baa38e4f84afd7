"""Bias correction: calendar offsets, then reviewer habits weighted by helpfulness.

The chain, on the whole review table:

1. ``time_offsets``: for each calendar part (year, month, weekday, day of month) and
   value, its mean rating minus the global mean. The four parts are independent
   marginal means, not a joint fit, so correlated parts are over-corrected on purpose.
2. ``time_corrected_reviews``: each dated rating minus its four offsets.
3. ``reviewer_profile``: habits of reviewers with at least three ratings.
4. ``median_reviewer_rating``: the lower median of their mean time-corrected rating.
5. ``habit_corrected_reviews``: ``time_rating + alpha * (median - reviewer_raw_mean)``,
   where the reviewer's raw mean covers all their reviews and ``alpha`` shrinks the
   move for reviews that many voters found helpful.
6. ``corrected_product_ratings``: per product, the mean raw, time and corrected rating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbias.functions.binning import bin_edge, equal_width_bin, left_closed_bin
from starbias.functions.calendar import CALENDAR_PARTS, calendar_part
from starbias.functions.weights import correction_alpha
from starbias.operators.profiles import _bin_spine, _binned_profile, multi_calendar_profile
from starbias.operators.quantiles import lower_quantile
from starbias.operators.ranking import with_group_rank
from starbias.operators.scalars import scalar_field, with_scalars
from starbias.session import materialize

# The review columns the correction chain reads; the text columns never enter it.
CHAIN_COLUMNS = ["review_id", "customer_id", "product_id", "marketplace", "category", "star_rating",
                 "helpful_votes", "total_votes", "verified_purchase", "review_date"]
# Columns of the published review tables.
TIME_CORRECTED_COLUMNS = ["review_id", "customer_id", "product_id", "marketplace", "review_date",
                          "raw_rating", "time_rating", "helpful_votes", "total_votes",
                          "verified_purchase"]
HABIT_COLUMNS = ["review_id", "customer_id", "product_id", "raw_rating", "time_rating",
                 "reviewer_raw_mean", "alpha", "corrected_rating"]

MIN_HABIT_RATINGS = 3
HISTOGRAM_BINS = 20
ACTIVITY_BELOW, ACTIVITY_BINS = 500, 10
RESCALE_QUANTILE = (95, 100)
STAR_CAP = 5.0


def time_offsets(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(``by``..., ``part``, ``value``, ``avg_rating``, ``n``, ``rating_offset``).

    The global mean includes undated reviews; undated reviews form no row. Calendar
    values are few (years, 12 months, 7 weekdays, 31 days), so the result is small and
    bounded by the calendar whatever the data size.
    """
    keys = list(by)
    prof = (multi_calendar_profile(reviews, by=keys)
            .where(F.col("value").isNotNull())
            .select(*keys, "part", "value", "avg_rating", "n"))
    if not keys:
        g = reviews.agg(F.avg("star_rating")).scalar()
        return prof.withColumn("rating_offset", F.col("avg_rating") - g)
    g = reviews.groupBy(*keys).agg(F.avg("star_rating").alias("_g"))
    return (prof.join(g, keys, "inner")
            .withColumn("rating_offset", F.col("avg_rating") - F.col("_g")).drop("_g"))


def time_corrected_reviews(reviews: DataFrame, offsets: DataFrame) -> DataFrame:
    """Each dated review with ``raw_rating`` and ``time_rating`` (four offsets removed).

    The offsets table is bounded by the calendar (a few dozen rows per part), so each
    part's offsets are broadcast and the four lookups run inside the scan's pipeline.
    Extra columns of ``reviews`` (category, market, votes) are carried along.
    """
    dated = reviews.where(F.col("review_date").isNotNull())
    out = dated.select("*", *[calendar_part(p).alias(f"_{p}") for p in CALENDAR_PARTS])
    for p in CALENDAR_PARTS:
        part_offsets = F.broadcast(offsets.where(F.col("part") == p).select(
            F.col("value").alias(f"_{p}"), F.col("rating_offset").alias(f"_off_{p}")))
        out = out.join(part_offsets, f"_{p}", "left")
    total = sum((F.col(f"_off_{p}") for p in CALENDAR_PARTS[1:]), F.col(f"_off_{CALENDAR_PARTS[0]}"))
    return (out.withColumn("raw_rating", F.col("star_rating"))
            .withColumn("time_rating", F.col("star_rating").cast("double") - total)
            .drop(*[f"_{p}" for p in CALENDAR_PARTS], *[f"_off_{p}" for p in CALENDAR_PARTS]))


def residual_time_profile(corrected: DataFrame) -> DataFrame:
    """The four calendar profiles of ``time_rating``: what calendar bias remains."""
    return (multi_calendar_profile(corrected, rating="time_rating")
            .where(F.col("value").isNotNull())
            .select("part", "value", "avg_rating", "n", "std_rating", "ci_low", "ci_high"))


def reviewer_profile(corrected: DataFrame, min_ratings: int = MIN_HABIT_RATINGS) -> DataFrame:
    """Habits of reviewers with at least ``min_ratings`` time-corrected ratings.

    A heavy reviewer's rows are combined map-side by the partial aggregate, so the
    busiest reviewer never ships all their reviews to one task.
    """
    total_sum = F.sum("total_votes")
    total_cnt = F.count("total_votes")
    prof = corrected.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("time_rating").alias("n_ratings"),
        F.avg("time_rating").alias("avg_time_rating"),
        F.when(total_sum != 0, F.sum("helpful_votes").cast("double") / total_sum).alias("helpful_ratio"),
        F.when(total_cnt != 0, F.count("helpful_votes").cast("double") / total_cnt).alias("vote_count_ratio"),
        (F.count_if(F.col("verified_purchase") == "Y") / F.count(F.lit(1))).alias("verified_share"),
    )
    return prof.where(F.col("n_ratings") >= min_ratings)


def reviewer_rating_histogram(profile: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Reviewers per left-closed equal-width bin of their mean time-corrected rating."""
    vals = profile.where(F.col("avg_time_rating").isNotNull()).select("avg_time_rating")
    rng = vals.agg(F.min("avg_time_rating").alias("lo"), F.max("avg_time_rating").alias("hi"))
    lo, hi = scalar_field("lo"), scalar_field("hi")
    counts = (with_scalars(vals, rng).select(left_closed_bin("avg_time_rating", lo, hi, bins).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    spine = with_scalars(_bin_spine(vals, bins, ()), rng)
    out = spine.join(counts, "bin", "left")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        bin_edge(F.col("bin"), lo, hi, bins).alias("bin_low"),
        bin_edge(F.col("bin") + 1, lo, hi, bins).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def rating_by_reviewer_activity(profile: DataFrame, below: int = ACTIVITY_BELOW,
                                bins: int = ACTIVITY_BINS) -> DataFrame:
    """Mean reviewer rating in equal-width bins of activity, for reviewers under ``below``."""
    active = profile.where(F.col("n_ratings") < below).select("n_ratings", "avg_time_rating")
    rng = active.agg(F.min("n_ratings").alias("lo"), F.max("n_ratings").alias("hi"))
    binned = (with_scalars(active, rng)
              .withColumn("bin", equal_width_bin("n_ratings", scalar_field("lo"), scalar_field("hi"), bins))
              .drop("_scalars"))
    return _binned_profile(binned, bins, (), "n_ratings", "mean_ratings", "avg_time_rating")


def median_reviewer_rating(profile: DataFrame) -> DataFrame:
    """Exact lower median of reviewers' mean time-corrected rating (an observed value)."""
    q = lower_quantile(profile, "avg_time_rating", 1, 2)
    return q.select(F.col("n_values").alias("n_reviewers"), F.col("quantile").alias("median"))


def approx_median_reviewer_rating(profile: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median (rank error about ``1/accuracy`` of the reviewers), one pass."""
    return profile.agg(
        F.count("avg_time_rating").alias("n_reviewers"),
        F.percentile_approx("avg_time_rating", 0.5, accuracy).alias("median"),
    )


def reviewer_raw_means(reviews: DataFrame) -> DataFrame:
    """Mean raw rating of every reviewer over all their reviews, dated or not."""
    return (reviews.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.avg("star_rating").alias("reviewer_raw_mean")))


def habit_corrected_reviews(reviews: DataFrame, corrected: DataFrame, median: Column) -> DataFrame:
    """Each time-corrected review moved toward the median habit by ``alpha``.

    ``median`` is a column (a scalar subquery or literal). The reviewer means are
    checkpointed before they are joined on ``customer_id``: adaptive execution splits the
    rows of a heavy reviewer only if neither side is computed on the way to the join.
    """
    means = materialize(reviewer_raw_means(reviews))
    out = corrected.join(means, "customer_id", "left")
    alpha = correction_alpha("helpful_votes", "total_votes", "verified_purchase")
    return (out.withColumn("alpha", alpha)
            .withColumn("corrected_rating",
                        F.col("time_rating") + F.col("alpha") * (median - F.col("reviewer_raw_mean"))))


def corrected_product_ratings(habit: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per product: review count and mean raw, time-corrected and habit-corrected rating."""
    return habit.groupBy(*by, "product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("raw_rating").alias("raw_rating"),
        F.avg("time_rating").alias("time_rating"),
        F.avg("corrected_rating").alias("corrected_rating"),
    )


def clip_product_ratings(products: DataFrame, hi: float = STAR_CAP, lo: float | None = None) -> DataFrame:
    """Product ratings capped at ``hi``; NULL stays NULL. Values below ``lo`` are raised to
    it only when ``lo`` is given (by default low values stay as they are)."""
    c = F.col("corrected_rating")
    clipped = F.when(c > hi, F.lit(hi)).otherwise(c)
    if lo is not None:
        clipped = F.when(clipped < lo, F.lit(lo)).otherwise(clipped)
    return products.select("product_id", "corrected_rating", clipped.alias("clipped_rating"))


def rescale_product_ratings(products: DataFrame, num: int = RESCALE_QUANTILE[0],
                            den: int = RESCALE_QUANTILE[1], target: float = STAR_CAP,
                            exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Ratings scaled so that the ``num/den`` lower quantile maps to ``target`` when it is above.

    ``exact=False`` takes the quantile from one ``percentile_approx`` pass (an observed
    value with rank error about 1/accuracy) instead of the exact distributed one.
    """
    if exact:
        upper_row = lower_quantile(products, "corrected_rating", num, den).select(
            F.col("quantile").alias("upper"))
    else:
        upper_row = products.agg(F.percentile_approx("corrected_rating", num / den, accuracy).alias("upper"))
    upper = scalar_field("upper")
    c = F.col("corrected_rating")
    return with_scalars(products, upper_row).select(
        "product_id", "corrected_rating", upper.alias("upper"),
        F.when(upper > target, c * F.lit(target) / upper).otherwise(c).alias("rescaled_rating"))


def corrected_rating_by_category(habit: DataFrame) -> DataFrame:
    """Per category: review-weighted means of raw, time-corrected and corrected ratings."""
    return habit.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("raw_rating").alias("raw_rating"),
        F.avg("time_rating").alias("time_rating"),
        F.avg("corrected_rating").alias("corrected_rating"),
    )


def corrected_market_comparison(habit: DataFrame, markets: DataFrame) -> DataFrame:
    """Per listed market: unweighted means over products of raw and corrected ratings."""
    listed = markets.where(F.col("list_pos").isNotNull()).select(F.col("market_code").alias("marketplace"))
    # The market list is a small lookup table; broadcast so no market lands in one task.
    per_product = (habit.join(F.broadcast(listed), "marketplace", "left_semi")
                   .groupBy("marketplace", "product_id")
                   .agg(F.avg("raw_rating").alias("_raw"), F.avg("corrected_rating").alias("_corr")))
    return per_product.groupBy("marketplace").agg(
        F.count("_corr").alias("n_products"),
        F.avg("_raw").alias("mean_raw"),
        F.avg("_corr").alias("mean_corrected"),
    )


def corrected_ranking(habit: DataFrame, more_than: int = 2) -> DataFrame:
    """Products of each category ranked by raw and by corrected rating.

    ``rank_change`` is positive for products that the correction lifts. Products with up to
    ``more_than`` reviews, or without a rating, are left out.
    """
    products = (corrected_product_ratings(habit, ["category"]).drop("time_rating")
                .where((F.col("n_reviews") > more_than) & F.col("raw_rating").isNotNull() & F.col("corrected_rating").isNotNull()))
    ranked = with_group_rank(products, "category", "raw_rating", "product_id", "raw_rank")
    ranked = with_group_rank(ranked, "category", "corrected_rating", "product_id", "corrected_rank")
    return ranked.withColumn("rank_change", F.col("raw_rank") - F.col("corrected_rank")).select(
        "category", "product_id", "n_reviews", "raw_rating", "corrected_rating", "raw_rank", "corrected_rank", "rank_change")


def correction_agreement(habit: DataFrame) -> DataFrame:
    """Per category, how far reviews of one product lie apart before and after each correction.

    The spread is the pooled standard deviation around the products' own means; lower means
    more agreement.
    """
    ratings = {"spread_raw": "raw_rating", "spread_time": "time_rating", "spread_corrected": "corrected_rating"}
    products = habit.dropna(subset=list(ratings.values())).groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("n"), *[(F.var_pop(c) * F.count(F.lit(1))).alias(name) for name, c in ratings.items()])
    sums = products.groupBy("category").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_products"), *[F.sum(name).alias(name) for name in ratings])
    free = F.col("n") - F.col("n_products")
    return sums.select("category", "n", "n_products", *[F.when(free > 0, F.sqrt(F.try_divide(name, free))).alias(name) for name in ratings])


__all__ = [
    "time_offsets", "time_corrected_reviews", "residual_time_profile", "reviewer_profile",
    "reviewer_rating_histogram", "rating_by_reviewer_activity", "median_reviewer_rating",
    "approx_median_reviewer_rating", "reviewer_raw_means", "habit_corrected_reviews",
    "corrected_product_ratings", "clip_product_ratings", "rescale_product_ratings",
    "corrected_rating_by_category", "corrected_market_comparison", "corrected_ranking",
    "correction_agreement",
]
