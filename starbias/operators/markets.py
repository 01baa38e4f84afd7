"""Marketplace comparison on shared products over their shared period.

A product sold in two markets is compared only from the day both markets have reviews
of it (the later of the two first-review days); there is no end bound. Profiles are by
``product_id`` alone unless ``by_title`` asks for the (id, title) profiles the study
first used, under which a product with several titles repeats its reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbias.operators.quantiles import interpolated_quantiles
from starbias.session import materialize

BOX_PROBS = (0.25, 0.5, 0.75)
WHISKER_IQR = 1.5


def _profile_aggs(prefix: str = "", cond=None) -> list:
    def pick(c):
        return F.col(c) if cond is None else F.when(cond, F.col(c))

    n = F.count(F.lit(1)) if cond is None else F.count_if(cond)
    return [
        F.avg(pick("star_rating")).alias(f"{prefix}rating"),
        n.alias(f"{prefix}n_reviews"),
        F.min(pick("review_date")).alias(f"{prefix}first_date"),
        F.stddev_samp(pick("star_rating")).alias(f"{prefix}std_rating"),
    ]


def product_profile(reviews: DataFrame, by_title: bool = True) -> DataFrame:
    """Per market, product (and title): mean, count, first date and deviation."""
    keys = ["marketplace", "product_id"] + (["product_title"] if by_title else [])
    return reviews.groupBy(*keys).agg(*_profile_aggs())


def common_products(reviews: DataFrame, a: str = "US", b: str = "UK", by_title: bool = False) -> DataFrame:
    """Profiles of markets ``a`` and ``b`` side by side for products reviewed in both.

    One aggregation by ``product_id`` with per-market conditional aggregates builds
    both profiles at once, so no join is needed. ``by_title`` profiles each market by
    (id, title) and pairs every title profile of ``a`` with every one of ``b`` on the id,
    as the study first did (``a_title``, ``b_title`` added).
    """
    two = reviews.where(F.col("marketplace").isin(a, b))
    if by_title:
        prof = product_profile(two, by_title=True)

        def side(m: str, p: str) -> DataFrame:
            return prof.where(F.col("marketplace") == m).select(
                "product_id", F.col("product_title").alias(f"{p}title"),
                *[F.col(c).alias(f"{p}{c}") for c in ("rating", "n_reviews", "first_date", "std_rating")])

        return side(a, "a_").join(side(b, "b_"), "product_id", "inner")
    in_a, in_b = F.col("marketplace") == a, F.col("marketplace") == b
    prof = two.groupBy("product_id").agg(*_profile_aggs("a_", in_a), *_profile_aggs("b_", in_b))
    return prof.where((F.col("a_n_reviews") > 0) & (F.col("b_n_reviews") > 0))


def common_start_date(reviews: DataFrame, a: str = "US", b: str = "UK") -> DataFrame:
    """For each shared product, the later of its two first-review days (NULLs ignored)."""
    return common_products(reviews, a, b).select(
        "product_id", F.greatest("a_first_date", "b_first_date").alias("start_date"))


def overlap_reviews(reviews: DataFrame, a: str = "US", b: str = "UK") -> DataFrame:
    """Both markets' reviews of shared products dated on or after the shared start."""
    two = reviews.where(F.col("marketplace").isin(a, b) & F.col("review_date").isNotNull())
    # Checkpointed: adaptive execution splits a best-seller's reviews only if neither side of
    # the join is computed on the way to it.
    starts = materialize(common_start_date(reviews, a, b).where(F.col("start_date").isNotNull()))
    return (two.join(starts, "product_id", "inner")
            .where(F.col("review_date") >= F.col("start_date")))


def overlap_reviews_by_title(reviews: DataFrame, a: str = "US", b: str = "UK") -> DataFrame:
    """Shared-period reviews with products profiled by (id, title), as first built.

    Every title profile of ``a`` pairs with every title profile of ``b`` of the same
    product; each pair has its own start date and each qualifying review repeats once per
    pair. Pairs per product are bounded by the product's title count in each market.
    """
    two = reviews.where(F.col("marketplace").isin(a, b))
    prof = product_profile(two, by_title=True)
    pa = prof.where(F.col("marketplace") == a).select(
        "product_id", F.col("product_title").alias("title_a"), F.col("first_date").alias("_fa"))
    pb = prof.where(F.col("marketplace") == b).select(
        "product_id", F.col("product_title").alias("title_b"), F.col("first_date").alias("_fb"))
    pairs = (pa.join(pb, "product_id", "inner")
             .select("product_id", "title_a", "title_b",
                     F.greatest("_fa", "_fb").alias("start_date"))
             .where(F.col("start_date").isNotNull()))
    pairs = materialize(pairs)  # so that a best-seller's reviews are split, as above
    dated = two.where(F.col("review_date").isNotNull()).select(
        "marketplace", "review_id", "product_id", "star_rating", "review_date")
    return (dated.join(pairs, "product_id", "inner")
            .where(F.col("review_date") >= F.col("start_date"))
            .select("marketplace", "review_id", "product_id", "title_a", "title_b",
                    "start_date", "star_rating", "review_date"))


def overlap_product_profile(reviews: DataFrame, a: str = "US", b: str = "UK") -> DataFrame:
    """Per market and product, the profile over the shared period only.

    Works on day-level sums, so a best-seller contributes a row per day and market to the join
    with the shared start dates.
    """
    rating, in_a = F.col("star_rating"), F.col("marketplace") == a
    days = materialize(reviews.where(F.col("marketplace").isin(a, b)).groupBy("marketplace", "product_id", "review_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(rating).alias("_sum"), F.sum(rating * rating).alias("_squares"), F.count(rating).alias("_cnt")))
    starts = (days.groupBy("product_id").agg(F.count_if(in_a).alias("_a"), F.count_if(~in_a).alias("_b"),
                                             F.min(F.when(in_a, F.col("review_date"))).alias("_fa"),
                                             F.min(F.when(~in_a, F.col("review_date"))).alias("_fb"))
              .where("_a > 0 and _b > 0").select("product_id", F.greatest("_fa", "_fb").alias("start_date")))
    sums = (days.join(starts, "product_id").where(F.col("review_date") >= F.col("start_date")).groupBy("marketplace", "product_id").agg(
        F.sum("_rows").alias("n_reviews"), F.min("review_date").alias("first_date"),
        *[F.sum(c).cast("double").alias(c) for c in ("_sum", "_squares", "_cnt")]))
    total, n = F.col("_sum"), F.col("_cnt")
    spread = F.greatest(n * F.col("_squares") - total * total, F.lit(0.0)) / (n * (n - 1))
    return sums.select("marketplace", "product_id", F.try_divide(total, n).alias("rating"), "n_reviews", "first_date",
                       F.when(n > 1, F.sqrt(spread)).alias("std_rating"))


def market_mean_rating(overlap_profile: DataFrame, by: Sequence[str] = ("marketplace",)) -> DataFrame:
    """Unweighted mean of product means per market (each product weighs the same)."""
    return overlap_profile.groupBy(*by).agg(
        F.count("rating").alias("n_products"), F.avg("rating").alias("mean_of_means"))


def market_box_stats(overlap_profile: DataFrame, by: Sequence[str] = ("marketplace",),
                     exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Quartiles (linear interpolation) and whiskers of product means per market.

    Whiskers are the extreme values within 1.5 IQR of the box, never inside the box;
    with IQR 0 they are the minimum and maximum. Quartiles come from the distributed
    order statistics, then one pass finds the whiskers. ``exact=False`` takes observed
    values from one ``percentile_approx`` pass instead (rank error about 1/accuracy).
    """
    keys = list(by)
    rated = materialize(overlap_profile.where(F.col("rating").isNotNull()).select(*keys, "rating"))
    if exact:
        q = interpolated_quantiles(rated, "rating", BOX_PROBS, keys).select(
            *keys, "n_values", F.col("q_0").alias("q1"), F.col("q_1").alias("median"),
            F.col("q_2").alias("q3"))
    else:
        approx = F.percentile_approx("rating", list(BOX_PROBS), accuracy)
        q = rated.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_values"), approx.alias("_q")).select(
            *keys, "n_values", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - F.lit(WHISKER_IQR) * iqr
    high_fence = F.col("q3") + F.lit(WHISKER_IQR) * iqr
    # q has one row per market: broadcast it rather than shuffle the products on the market.
    w = (rated.join(F.broadcast(q), keys, "inner").groupBy(*keys).agg(
        F.min("rating").alias("_min"), F.max("rating").alias("_max"),
        F.min(F.when(F.col("rating") >= low_fence, F.col("rating"))).alias("_wl"),
        F.max(F.when(F.col("rating") <= high_fence, F.col("rating"))).alias("_wh")))
    out = q.join(w, keys, "inner")
    zero = iqr == 0
    return out.select(
        *keys, F.col("n_values").alias("n_products"), "q1", "median", "q3",
        F.when(zero, F.col("_min")).otherwise(F.least("_wl", "q1")).alias("whisker_low"),
        F.when(zero, F.col("_max")).otherwise(F.greatest("_wh", "q3")).alias("whisker_high"),
    )


def listed_market_pairs(markets: DataFrame) -> DataFrame:
    """Unordered pairs of listed markets (``list_pos`` set), ``a`` listed before ``b``."""
    listed = markets.where(F.col("list_pos").isNotNull()).select("market_code", "list_pos")
    la = listed.select(F.col("market_code").alias("market_a"), F.col("list_pos").alias("_pa"))
    lb = listed.select(F.col("market_code").alias("market_b"), F.col("list_pos").alias("_pb"))
    # A theta join of the small market list with itself: at most a few dozen rows.
    return la.join(lb, F.col("_pa") < F.col("_pb"), "inner").select("market_a", "market_b", "_pa", "_pb")


def market_pair_report(reviews: DataFrame, markets: DataFrame) -> DataFrame:
    """For each listed market pair and each of its markets, product-mean distribution.

    Per (market, product) the first review day and day-level rating sums are computed
    once; each pair then joins its two markets on the product and keeps that market's
    days from the shared start. All pairs run in the same jobs.
    """
    pairs = listed_market_pairs(markets)
    dated = reviews.where(F.col("review_date").isNotNull() & F.col("marketplace").isNotNull())
    # Day-level rating sums: a best-seller contributes one row per day, not per review.
    days = dated.groupBy("marketplace", "product_id", "review_date").agg(
        F.sum("star_rating").alias("_sum"), F.count("star_rating").alias("_cnt"))
    # First day per (market, product) over all its reviews (undated ones have none).
    firsts = (reviews.where(F.col("marketplace").isNotNull())
              .groupBy("marketplace", "product_id").agg(F.min("review_date").alias("_first")))
    fa = firsts.select(F.col("marketplace").alias("market_a"), "product_id", F.col("_first").alias("_fa"))
    fb = firsts.select(F.col("marketplace").alias("market_b"), "product_id", F.col("_first").alias("_fb"))
    # The pair list is bounded by the market list; broadcasting it keeps the join on a
    # handful of market codes from sending each market's products to one task.
    shared = (fa.join(F.broadcast(pairs), "market_a", "inner").join(fb, ["market_b", "product_id"], "inner")
              .select("market_a", "market_b", "product_id",
                      F.greatest("_fa", "_fb").alias("start_date"))
              .where(F.col("start_date").isNotNull()))
    sides = (shared.select("market_a", "market_b", "product_id", "start_date",
                           F.col("market_a").alias("marketplace"))
             .unionByName(shared.select("market_a", "market_b", "product_id", "start_date",
                                        F.col("market_b").alias("marketplace"))))
    per_product = (sides.join(days, ["marketplace", "product_id"], "inner")
                   .where(F.col("review_date") >= F.col("start_date"))
                   .groupBy("market_a", "market_b", "marketplace", "product_id")
                   .agg(F.try_divide(F.sum("_sum"), F.sum("_cnt")).alias("rating")))
    keys = ["market_a", "market_b", "marketplace"]
    # Read by the means and by every level of the quantiles: one row per pair, market
    # and product, checkpointed once.
    per_product = materialize(per_product)
    means = market_mean_rating(per_product, keys)
    box = market_box_stats(per_product, keys)
    out = means.join(box.drop("n_products"), keys, "inner")
    return out.select("market_a", "market_b", F.col("marketplace").alias("market"), "n_products",
                      "mean_of_means", "q1", "median", "q3", "whisker_low", "whisker_high")


def _distribution(profiles: DataFrame, keys: list[str], totals: dict[str, str]) -> DataFrame:
    """Per ``keys``: sums named in ``totals``, and mean and box statistics of ``rating``.

    ``profiles`` has one row per product (and title) of a group and must be checkpointed.
    """
    sums = profiles.groupBy(*keys).agg(*[F.sum(c).alias(name) for name, c in totals.items()],
                                       F.count("rating").alias("_rated"), F.avg("rating").alias("mean_of_means"))
    return sums.join(market_box_stats(profiles, keys).drop("n_products"), keys, "left")


def all_market_comparison(reviews: DataFrame, markets: DataFrame) -> DataFrame:
    """All listed markets side by side on the products that each of them reviewed.

    A product counts from the day on which the last of the markets has a review of it. Works on
    day-level sums, so a best-seller contributes a row per day, not per review.
    """
    listed = markets.where(F.col("list_pos").isNotNull()).select(F.col("market_code").alias("marketplace"), "language")
    dated = reviews.where(F.col("review_date").isNotNull()).join(F.broadcast(listed), "marketplace", "left_semi")
    days = materialize(dated.groupBy("marketplace", "product_id", "review_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("star_rating").alias("_sum"), F.count("star_rating").alias("_cnt")))
    firsts = days.groupBy("marketplace", "product_id").agg(F.min("review_date").alias("_first"))
    starts = (firsts.groupBy("product_id").agg(F.count(F.lit(1)).alias("_markets"), F.max("_first").alias("start_date"))
              .where(F.col("_markets") == listed.agg(F.count(F.lit(1))).scalar()))
    products = materialize(
        days.join(starts, "product_id").where(F.col("review_date") >= F.col("start_date"))
        .groupBy("marketplace", "product_id")
        .agg(F.sum("_rows").alias("_rows"), F.try_divide(F.sum("_sum"), F.sum("_cnt")).alias("rating")))
    out = _distribution(products, ["marketplace"], {"n_reviews": "_rows"}).join(F.broadcast(listed), "marketplace")
    return out.select("marketplace", "language", "n_reviews", F.col("_rated").alias("n_products"), "mean_of_means",
                      "q1", "median", "q3", "whisker_low", "whisker_high")


def title_market_report(reviews: DataFrame, markets: DataFrame) -> DataFrame:
    """``market_pair_report`` with products told apart by id and title.

    As in ``overlap_reviews_by_title``, a review counts once per pair of titles whose shared
    period covers it. The repeats are counted, never produced: titles with equal first days are
    one row, and each day's sums are multiplied by the number of title pairs that reach it.
    """
    pairs = listed_market_pairs(markets).select("market_a", "market_b")
    days = materialize(reviews.where(F.col("marketplace").isNotNull())
                       .groupBy("marketplace", "product_id", "product_title", "review_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("star_rating").alias("_sum"), F.count("star_rating").alias("_cnt")))
    firsts = (days.groupBy("marketplace", "product_id", "product_title").agg(F.min("review_date").alias("_first"))
              .groupBy("marketplace", "product_id", "_first").agg(F.count(F.lit(1)).alias("_titles")))

    def side(s: str) -> DataFrame:
        return firsts.select(F.col("marketplace").alias(f"market_{s}"), "product_id",
                             F.col("_first").alias(f"_f{s}"), F.col("_titles").alias(f"_t{s}"))

    starts = materialize(
        side("a").join(F.broadcast(pairs), "market_a").join(side("b"), ["market_b", "product_id"])
        .groupBy("market_a", "market_b", "product_id", F.greatest("_fa", "_fb").alias("start_date"))
        .agg(F.sum(F.col("_ta") * F.col("_tb")).alias("_pairs")).where(F.col("start_date").isNotNull()))
    both = starts.withColumn("marketplace", F.explode(F.array("market_a", "market_b")))
    keys = ["market_a", "market_b", "marketplace"]
    reached = (both.join(days, ["marketplace", "product_id"]).where(F.col("review_date") >= F.col("start_date"))
               .groupBy(*keys, "product_id", "product_title", "review_date")
               .agg(F.sum("_pairs").alias("_times"), *[F.max(c).alias(c) for c in ("_rows", "_sum", "_cnt")]))
    times = F.col("_times")
    profiles = materialize(reached.groupBy(*keys, "product_id", "product_title").agg(
        F.sum(F.col("_rows") * times).alias("_repeated"), F.sum("_rows").alias("_rows"),
        F.try_divide(F.sum(F.col("_sum") * times), F.sum(F.col("_cnt") * times)).alias("rating")))
    out = _distribution(profiles, keys, {"n_rows": "_repeated", "n_reviews": "_rows"})
    return out.select("market_a", "market_b", F.col("marketplace").alias("market"), "n_rows", "n_reviews",
                      F.col("_rated").alias("n_profiles"), "mean_of_means", "q1", "median", "q3",
                      "whisker_low", "whisker_high")
