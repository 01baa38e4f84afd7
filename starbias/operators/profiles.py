"""Rating profiles: how the mean star rating moves with one factor at a time.

Every profile reports ``avg_rating``, ``n``, ``std_rating`` and a 95% interval
(``ci_low``, ``ci_high``). Profiles take extra grouping keys through ``by`` so that
per-category or per-market reports reuse the same code and share one scan.
Aggregations are built-in aggregates, so Spark combines them map-side before the
shuffle; a best-selling product or a popular day never ships its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbias.functions.binning import LOG_BIN_COUNT, equal_width_bin, log_bin
from starbias.functions.calendar import CALENDAR_PARTS, calendar_part
from starbias.functions.lengths import length_bucket, text_length
from starbias.functions.stats import rating_aggs, with_interval
from starbias.functions.weights import correction_alpha, vote_importance
from starbias.operators.scalars import scalar_field, with_scalars
from starbias.session import materialize

STATS_COLUMNS = ["avg_rating", "n", "std_rating", "ci_low", "ci_high"]

MIN_VOTES = 10
HELPFUL_BINS = 50
TITLE_WIDTH, TITLE_MAX_BUCKET = 3, 128
BODY_WIDTH, BODY_MAX_BUCKET = 100, 10_000


def _keys(by: Sequence[str]) -> list[str]:
    return list(by)


def grouped_profile(df: DataFrame, keys: Sequence[str | Column], rating: str = "star_rating",
                    counted: Column | str | None = None) -> DataFrame:
    """``STATS`` grouped by ``keys``: mean and deviation of non-NULL ``rating``, ``n``
    counting every row (or ``counted``), and the interval."""
    return with_interval(df.groupBy(*keys).agg(*rating_aggs(rating, counted)))


# ---------------------------------------------------------------------------- whole table

def global_rating_stats(reviews: DataFrame) -> DataFrame:
    """Overall review count, rated count, mean rating and its sample deviation."""
    return reviews.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("star_rating").alias("n_rated"),
        F.avg("star_rating").alias("avg_rating"),
        F.stddev_samp("star_rating").alias("std_rating"),
    )


def calendar_parts(reviews: DataFrame) -> DataFrame:
    """Year, month, weekday (1 = Sunday) and day of month of every review."""
    return reviews.select("review_id", "review_date",
                          *[calendar_part(p).alias(p) for p in CALENDAR_PARTS])


def length_buckets(reviews: DataFrame) -> DataFrame:
    """Headline and body lengths in code points and their 3- and 100-character buckets."""
    return reviews.select(
        "review_id",
        text_length("review_headline").alias("headline_length"),
        text_length("review_body").alias("body_length"),
        length_bucket("review_headline", TITLE_WIDTH).alias("title_bucket"),
        length_bucket("review_body", BODY_WIDTH).alias("body_bucket"),
    )


def review_alpha(reviews: DataFrame) -> DataFrame:
    """Per review, the helpfulness weight of the habit correction."""
    return reviews.select(
        "review_id", "helpful_votes", "total_votes", "verified_purchase",
        vote_importance("total_votes").alias("importance"),
        correction_alpha("helpful_votes", "total_votes", "verified_purchase").alias("alpha"),
    )


# ------------------------------------------------------------------------------ calendar

def calendar_profile(reviews: DataFrame, part: str, rating: str = "star_rating",
                     by: Sequence[str] = ()) -> DataFrame:
    """``STATS`` per value of one calendar part; undated reviews form a NULL group."""
    keyed = reviews.select(*_keys(by), calendar_part(part).alias(part), rating)
    return grouped_profile(keyed, [*_keys(by), part], rating)


def multi_calendar_profile(reviews: DataFrame, rating: str = "star_rating",
                           by: Sequence[str] = (), parts: Sequence[str] = CALENDAR_PARTS) -> DataFrame:
    """All calendar profiles in one pass as (``by``..., ``part``, ``value``, ``STATS``).

    Each review is expanded into one (part, value) row per part and aggregated once,
    instead of scanning the table once per part.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(p).alias("part"), calendar_part(p).alias("value")) for p in parts
    ])).alias("_pv")
    expanded = reviews.select(*_keys(by), rating, pairs).select(
        *_keys(by), F.col("_pv.part").alias("part"), F.col("_pv.value").alias("value"), rating)
    return grouped_profile(expanded, [*_keys(by), "part", "value"], rating)


def rating_by_year(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return calendar_profile(reviews, "year", by=by)


def rating_by_month(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return calendar_profile(reviews, "month", by=by)


def rating_by_dayofweek(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return calendar_profile(reviews, "dayofweek", by=by)


def rating_by_dayofmonth(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return calendar_profile(reviews, "dayofmonth", by=by)


def rating_by_verified_year(reviews: DataFrame) -> DataFrame:
    """``STATS`` by verification flag (``Y``/``N``) and year; incomplete groups dropped."""
    flagged = reviews.where(F.col("verified_purchase").isin("Y", "N"))
    prof = calendar_profile(flagged, "year", by=["verified_purchase"])
    return prof.dropna(subset=["year", *STATS_COLUMNS])


def verified_gap_by_category(reviews: DataFrame) -> DataFrame:
    """Per category and year: mean rating of verified minus unverified purchases."""
    flagged = reviews.where(F.col("review_date").isNotNull()
                            & F.col("verified_purchase").isin("Y", "N"))
    is_y = F.col("verified_purchase") == "Y"
    rating = F.col("star_rating")
    out = flagged.groupBy("category", calendar_part("year").alias("year")).agg(
        F.count_if(is_y).alias("n_y"),
        F.avg(F.when(is_y, rating)).alias("avg_y"),
        F.count_if(~is_y).alias("n_n"),
        F.avg(F.when(~is_y, rating)).alias("avg_n"),
    )
    return (out.where(F.col("avg_y").isNotNull() & F.col("avg_n").isNotNull())
            .select("category", "year", "n_y", "avg_y", "n_n", "avg_n",
                    (F.col("avg_y") - F.col("avg_n")).alias("gap")))


# ----------------------------------------------------------------------------- lengths

def rating_by_title_length(reviews: DataFrame, by: Sequence[str] = (),
                           width: int = TITLE_WIDTH, max_bucket: int = TITLE_MAX_BUCKET) -> DataFrame:
    """``STATS`` per headline-length bucket; buckets above ``max_bucket`` are left out."""
    keyed = (reviews.select(*_keys(by), length_bucket("review_headline", width).alias("title_bucket"),
                            "star_rating")
             .where(F.col("title_bucket") <= max_bucket))
    return grouped_profile(keyed, [*_keys(by), "title_bucket"])


def rating_by_body_length(reviews: DataFrame, by: Sequence[str] = (),
                          width: int = BODY_WIDTH, max_bucket: int = BODY_MAX_BUCKET) -> DataFrame:
    """``STATS`` per body-length bucket; buckets above ``max_bucket`` are left out."""
    keyed = (reviews.select(*_keys(by), length_bucket("review_body", width).alias("body_bucket"),
                            "star_rating")
             .where(F.col("body_bucket") <= max_bucket))
    return grouped_profile(keyed, [*_keys(by), "body_bucket"])


def top_headlines(reviews: DataFrame, length: int = 10, min_count: int = 6, k: int = 6) -> DataFrame:
    """The ``k`` most frequent headlines of exactly ``length`` code points seen at least
    ``min_count`` times; ties by headline. Exact comparison: case and spaces matter."""
    counts = (reviews.where(F.char_length("review_headline") == length)
              .groupBy(F.col("review_headline").alias("headline"))
              .agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_count))
    top = counts.orderBy(F.col("n").desc(), F.col("headline").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("headline").asc()))
    return top.withColumn("rank", rank.cast("int"))


# ------------------------------------------------------------------------- helpfulness

def voted_reviews(reviews: DataFrame, min_votes: int = MIN_VOTES, by: Sequence[str] = ()) -> DataFrame:
    """Reviews with at least ``min_votes`` votes and their helpful share (may exceed 1)."""
    return reviews.where(F.col("total_votes") >= min_votes).select(
        *by, "review_id", "product_id", "star_rating", "helpful_votes", "total_votes",
        (F.col("helpful_votes").cast("double") / F.col("total_votes")).alias("helpful_ratio"),
    )


def _equal_width_bins(df: DataFrame, value: str, k: int, by: Sequence[str]) -> DataFrame:
    """Adds ``bin``: right-closed equal-width bin of ``value`` over its own range.

    Without ``by`` the range is a broadcast one-row aggregate; with ``by`` it is each group's own
    range, joined back on the group key (one row per group).
    """
    if not by:
        rng = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
        return (with_scalars(df, rng)
                .withColumn("bin", equal_width_bin(value, scalar_field("lo"), scalar_field("hi"), k))
                .drop("_scalars"))
    # One row per report group (a category, a market): broadcast, so a large group is
    # never gathered into one task by a join on its key.
    ranges = df.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    return (df.join(F.broadcast(ranges), list(by), "inner")
            .withColumn("bin", equal_width_bin(value, "_lo", "_hi", k))
            .drop("_lo", "_hi"))


def helpful_ratio_bins(voted: DataFrame, bins: int = HELPFUL_BINS) -> DataFrame:
    """The 50-bin helpful-ratio bin of every voted review with a ratio."""
    rated = voted.where(F.col("helpful_ratio").isNotNull()).select("review_id", "helpful_ratio")
    return _equal_width_bins(rated, "helpful_ratio", bins, ())


def _bin_spine(df: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """Every bin 0..k-1 (per group of ``by`` found in ``df``), so empty bins report n = 0."""
    seq = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("bin")
    if not by:
        return df.sparkSession.range(1).select(seq)
    return df.select(*by).distinct().select(*by, seq)


def _binned_profile(binned: DataFrame, k: int, by: Sequence[str], measure: str,
                    measure_alias: str, rating: str, groups: DataFrame | None = None) -> DataFrame:
    stats = binned.groupBy(*by, "bin").agg(
        F.avg(measure).alias(measure_alias),
        *rating_aggs(rating, counted=rating),
    )
    spine = _bin_spine(binned if groups is None else groups, k, by)
    out = spine.join(stats, [*by, "bin"], "left")
    out = out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    return with_interval(out).select(*by, F.col("bin").cast("int").alias("bin"), measure_alias,
                                     "avg_rating", "n", "std_rating", "ci_low", "ci_high")


def rating_by_helpful_ratio(voted: DataFrame, bins: int = HELPFUL_BINS,
                            by: Sequence[str] = (), groups: DataFrame | None = None,
                            cap: int | None = None) -> DataFrame:
    """``STATS`` of ratings in equal-width bins of the helpful ratio (all voted reviews).

    ``n`` counts non-NULL ratings in the bin; empty bins stay with ``n = 0``. With ``by``,
    each group uses its own ratio range, and ``groups`` (a table holding the ``by``
    columns) lists the groups that get bins even without voted reviews. ``cap`` first
    takes the reproducible capped sample of the voted reviews (whole table only).
    """
    if cap is not None:
        from starbias.operators.sampling import capped_sample

        voted = capped_sample(voted, cap)
    rated = voted.where(F.col("helpful_ratio").isNotNull()).select(*by, "helpful_ratio", "star_rating")
    binned = _equal_width_bins(rated, "helpful_ratio", bins, by)
    return _binned_profile(binned, bins, by, "helpful_ratio", "mean_ratio", "star_rating", groups)


# -------------------------------------------------------------------------- popularity

def product_ratings(reviews: DataFrame, min_reviews: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Mean rating and review count of every product with at least ``min_reviews`` reviews."""
    return (reviews.groupBy(*by, "product_id")
            .agg(F.avg("star_rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_reviews"))
            .where(F.col("n_reviews") >= min_reviews))


def product_rating_intervals(reviews: DataFrame) -> DataFrame:
    """Every product's mean rating with its 95% interval (all markets together)."""
    prof = grouped_profile(reviews, ["product_id"])
    return prof.select("product_id", "n", "avg_rating", "std_rating", "ci_low", "ci_high")


def popularity_log_bins(products: DataFrame) -> DataFrame:
    """Logarithmic bin (0..48) of a product's review count between 10 and 1,000."""
    return products.select("product_id", "n_reviews", log_bin("n_reviews").alias("bin"))


def rating_by_popularity(products: DataFrame, by: Sequence[str] = (),
                         groups: DataFrame | None = None) -> DataFrame:
    """Unweighted ``STATS`` of product means per logarithmic review-count bin."""
    binned = (products.select(*by, "n_reviews", "avg_rating", log_bin("n_reviews").alias("bin"))
              .where(F.col("bin").isNotNull()))
    return _binned_profile(binned, LOG_BIN_COUNT, by, "n_reviews", "mean_reviews", "avg_rating", groups)


def products_with_n_reviews(products: DataFrame, n: int = 20, k: int = 6) -> DataFrame:
    """The first ``k`` products by id with exactly ``n`` reviews, ranked 1..k."""
    top = products.where(F.col("n_reviews") == n).orderBy("product_id").limit(k)
    rank = F.row_number().over(Window.orderBy("product_id")).cast("int")
    return top.select("product_id", "avg_rating", "n_reviews", rank.alias("rank"))


# ------------------------------------------------------------------------------ reports

REPORT_COLUMNS = ["analysis", "bucket", "x", "avg_rating", "n", "std_rating", "ci_low", "ci_high"]


def category_report(reviews: DataFrame, by: Sequence[str] = ("category",),
                    rating: str = "star_rating") -> DataFrame:
    """The eight rating profiles for every group of ``by`` (a category by default).

    Rows are (``by``..., ``analysis``, ``bucket``, ``x``, ``STATS``): ``bucket`` is the
    profile's group value and ``x`` its mean measure (mean ratio, mean review count) or
    the bucket itself. Every profile groups by the category key in the same jobs, so
    categories never need a loop or a scan each; bin ranges are per category.
    ``rating`` names the rating column to profile (a corrected rating, for instance).
    """
    keys = list(by)
    if rating != "star_rating":
        reviews = reviews.drop("star_rating").withColumnRenamed(rating, "star_rating")

    def shaped(df: DataFrame, analysis: str, bucket: str, x: str | None = None) -> DataFrame:
        b = F.col(bucket).cast("double")
        return df.select(*keys, F.lit(analysis).alias("analysis"), b.alias("bucket"),
                         (F.col(x).cast("double") if x else b).alias("x"),
                         "avg_rating", "n", "std_rating", "ci_low", "ci_high")

    # Calendar parts and length buckets are all group-bys of the same rows: expand each
    # review into one (analysis, bucket) row per analysis and aggregate once.
    specs = [(p, calendar_part(p), F.lit(True)) for p in CALENDAR_PARTS]
    title = length_bucket("review_headline", TITLE_WIDTH)
    body = length_bucket("review_body", BODY_WIDTH)
    specs += [("title_length", title, title <= TITLE_MAX_BUCKET),
              ("body_length", body, body <= BODY_MAX_BUCKET)]
    expanded = reviews.select(*keys, "star_rating", F.explode(F.array(*[
        F.struct(F.lit(name).alias("analysis"), bucket.cast("double").alias("bucket"), keep.alias("keep"))
        for name, bucket, keep in specs])).alias("_a"))
    simple = (expanded.where(F.col("_a.keep"))
              .select(*keys, "star_rating", "_a.analysis", "_a.bucket"))
    # A few hundred rows per group, and every group has some: its reviews have a year, or none.
    parts = [materialize(grouped_profile(simple, [*keys, "analysis", "bucket"]).select(
        *keys, "analysis", "bucket", F.col("bucket").alias("x"), "avg_rating", "n", "std_rating",
        "ci_low", "ci_high"))]
    groups = parts[0].select(*keys).distinct()
    # The bins need the range of the ratios first, so the few voted reviews are read twice.
    voted = materialize(voted_reviews(reviews, by=keys).select(*keys, "helpful_ratio", "star_rating"))
    parts.append(shaped(rating_by_helpful_ratio(voted, by=keys, groups=groups),
                        "helpful_ratio", "bin", "mean_ratio"))
    parts.append(shaped(rating_by_popularity(product_ratings(reviews, by=keys), by=keys, groups=groups),
                        "popularity", "bin", "mean_reviews"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
