"""Herding: does a product's first-day rating pull its later ratings along?

For products reviewed enough in two markets, compare the gap between the markets'
first-day mean ratings with the gap between their later mean ratings. A product's
first day is its earliest review day in a market; every review of that day counts
(same-day ties are averaged, not broken).

The per-(market, product) work is done on day-level partial sums: reviews are first
aggregated by (market, product, day), so a best-seller contributes one row per day and
no task ever holds all of one product's reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbias.operators.markets import listed_market_pairs
from starbias.operators.ranking import with_rank
from starbias.session import materialize

LO_REVIEWS, HI_REVIEWS = 5, 10_000
WHOLE_TOLERANCE = 1e-9


def day_sums(reviews: DataFrame) -> DataFrame:
    """(market, product, day) -> rating sum, rated count and review count.

    Undated reviews form a NULL-day row so that review counts stay complete.
    """
    return reviews.groupBy("marketplace", "product_id", "review_date").agg(
        F.sum("star_rating").alias("_sum"),
        F.count("star_rating").alias("_rated"),
        F.count(F.lit(1)).alias("_rows"))


def market_product_herding(reviews: DataFrame) -> DataFrame:
    """Per (market, product): all-review count, first day and first/later statistics."""
    days = day_sums(reviews)
    # Separate min_by aggregates of numbers keep the hash aggregate (a struct buffer
    # would force a sort-based aggregate).
    agg = days.groupBy("marketplace", "product_id").agg(
        F.sum("_rows").alias("n_all"),
        F.min("review_date").alias("first_date"),
        F.min_by("_sum", "review_date").alias("_fsum"),
        F.min_by("_rated", "review_date").alias("_frated"),
        F.min_by("_rows", "review_date").alias("_frows"),
        F.sum(F.when(F.col("review_date").isNotNull(), F.col("_sum"))).alias("_dsum"),
        F.sum(F.when(F.col("review_date").isNotNull(), F.col("_rated"))).alias("_drated"),
        F.sum(F.when(F.col("review_date").isNotNull(), F.col("_rows"))).alias("_drows"),
    )
    return agg.select(
        "marketplace", "product_id", "n_all", "first_date",
        F.try_divide(F.col("_fsum"), F.col("_frated")).alias("first_rating"),
        F.col("_frows").alias("n_first"),
        F.try_divide(F.col("_dsum") - F.col("_fsum"), F.col("_drated") - F.col("_frated")).alias("later_rating"),
        (F.col("_drows") - F.col("_frows")).alias("n_later"),
    )


def first_vs_later(reviews: DataFrame) -> DataFrame:
    """Mean rating on the first review day and on all later days, per market and product."""
    dated = reviews.where(F.col("review_date").isNotNull() & F.col("marketplace").isNotNull())
    m = market_product_herding(dated)
    return (m.where(F.col("first_rating").isNotNull() & F.col("later_rating").isNotNull())
            .select("marketplace", "product_id", "first_date", "first_rating", "n_first",
                    "later_rating", "n_later"))


def herding_candidates(reviews: DataFrame, a: str = "US", b: str = "UK",
                       lo: int = LO_REVIEWS, hi: int = HI_REVIEWS) -> DataFrame:
    """Products with ``lo < reviews < hi`` in both markets (all reviews counted)."""
    two = reviews.where(F.col("marketplace").isin(a, b))
    counts = two.groupBy("product_id").agg(
        F.count_if(F.col("marketplace") == a).alias("n_a"),
        F.count_if(F.col("marketplace") == b).alias("n_b"))
    return counts.where((F.col("n_a") > lo) & (F.col("n_a") < hi)
                        & (F.col("n_b") > lo) & (F.col("n_b") < hi))


def first_day_reviews(reviews: DataFrame, a: str = "US", b: str = "UK",
                      lo: int = LO_REVIEWS, hi: int = HI_REVIEWS) -> DataFrame:
    """Every review of a candidate product written on its first review day in its market."""
    two = reviews.where(F.col("marketplace").isin(a, b))
    products = materialize(day_sums(two).groupBy("marketplace", "product_id").agg(
        F.sum("_rows").alias("_n"), F.min("review_date").alias("review_date")))
    cands = products.groupBy("product_id").agg(F.count_if((F.col("_n") > lo) & (F.col("_n") < hi)).alias("_fit")).where("_fit = 2")
    # Checkpointed, so that adaptive execution can split the reviews of a busy first day.
    firsts = materialize(products.join(cands, "product_id", "left_semi").drop("_n"))
    return (two.join(firsts, ["marketplace", "product_id", "review_date"], "left_semi")
            .select("marketplace", "product_id", "review_id", "star_rating", "review_date"))


def _pair_diffs(stats: DataFrame, pairs: DataFrame, lo: int, hi: int) -> DataFrame:
    """Join per-(market, product) herding stats of each pair's two markets."""
    ok = stats.where((F.col("n_all") > lo) & (F.col("n_all") < hi))
    sa = ok.select(F.col("marketplace").alias("market_a"), "product_id", F.col("n_all").alias("n_a"),
                   F.col("first_rating").alias("_fa"), F.col("later_rating").alias("_la"))
    sb = ok.select(F.col("marketplace").alias("market_b"), "product_id", F.col("n_all").alias("n_b"),
                   F.col("first_rating").alias("_fb"), F.col("later_rating").alias("_lb"))
    joined = (sa.join(F.broadcast(pairs), "market_a", "inner")
              .join(sb, ["market_b", "product_id"], "inner"))
    good = (F.col("_fa").isNotNull() & F.col("_la").isNotNull()
            & F.col("_fb").isNotNull() & F.col("_lb").isNotNull())
    return joined.where(good).select(
        "market_a", "market_b", "product_id",
        (F.col("_fa") - F.col("_fb")).alias("first_diff"),
        (F.col("_la") - F.col("_lb")).alias("avg_diff"),
        "n_a", "n_b")


def _herding_stats(reviews: DataFrame, markets: Sequence[str]) -> DataFrame:
    """Candidate counts over all reviews, first/later statistics over dated reviews."""
    chosen = reviews.where(F.col("marketplace").isin(*markets))
    return market_product_herding(chosen)


def herding_diffs(reviews: DataFrame, a: str = "US", b: str = "UK",
                  lo: int = LO_REVIEWS, hi: int = HI_REVIEWS) -> DataFrame:
    """First-day and later rating gaps (``a`` minus ``b``) of products reviewed enough in both."""
    spark = reviews.sparkSession
    pair = spark.range(1).select(F.lit(a).alias("market_a"), F.lit(b).alias("market_b"))
    stats = _herding_stats(reviews, [a, b])
    return _pair_diffs(stats, pair, lo, hi).select("product_id", "first_diff", "avg_diff")


def herding_all_market_pairs(reviews: DataFrame, markets: DataFrame,
                             lo: int = LO_REVIEWS, hi: int = HI_REVIEWS) -> DataFrame:
    """Herding gaps for every listed market pair at once."""
    pairs = listed_market_pairs(markets).select("market_a", "market_b")
    listed = markets.where(F.col("list_pos").isNotNull()).select(F.col("market_code").alias("marketplace"))
    stats = market_product_herding(reviews.join(F.broadcast(listed), "marketplace", "left_semi"))
    return _pair_diffs(stats, pairs, lo, hi).select("market_a", "market_b", "product_id", "first_diff", "avg_diff")


def cohort_counts(reviews: DataFrame, a: str = "US", b: str = "UK") -> DataFrame:
    """Sizes of the studied sets: voted reviews, products, products with three or more
    reviews, and products with herding gaps between ``a`` and ``b``. Four one-row
    aggregates, one row each."""
    from starbias.operators.profiles import product_ratings, voted_reviews

    def count_of(df: DataFrame, name: str, n=None) -> DataFrame:
        return df.agg((n if n is not None else F.count(F.lit(1))).alias("n")).select(
            F.lit(name).alias("cohort"), "n")

    parts = [count_of(voted_reviews(reviews), "voted_reviews"),
             count_of(reviews, "products", F.count_distinct("product_id")),
             count_of(product_ratings(reviews), "products_3plus"),
             count_of(herding_diffs(reviews, a, b), "herding_us_uk" if (a, b) == ("US", "UK")
                      else f"herding_{a.lower()}_{b.lower()}")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def whole_first_diffs(diffs: DataFrame, tol: float = WHOLE_TOLERANCE) -> DataFrame:
    """Rows whose first-day gap is a whole number (one first-day review per market)."""
    x = F.col("first_diff")
    return diffs.where(F.abs(x - F.round(x)) < tol)


def herding_correlation(diffs: DataFrame) -> DataFrame:
    """Pearson r of first-day and later gaps; NULL (never an error) when undefined."""
    sxx, syy, sxy = (F.regr_sxx("avg_diff", "first_diff"), F.regr_syy("avg_diff", "first_diff"),
                     F.regr_sxy("avg_diff", "first_diff"))
    stats = diffs.agg(F.count(F.lit(1)).alias("n"), sxx.alias("sxx"), syy.alias("syy"), sxy.alias("sxy"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return stats.select("n", F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"))


def regression_columns(n, mean_x, mean_y, sxx, syy, sxy) -> dict:
    """Least-squares line, r and the slope's standard error from centred sums."""
    slope_ok = (n >= 2) & (sxx > 0)
    slope = F.when(slope_ok, sxy / sxx)
    s2 = F.when((n >= 3) & (sxx > 0), (syy - sxy * sxy / sxx) / (n - 2).cast("double"))
    return {
        "slope": slope,
        "intercept": F.when(slope_ok, mean_y - slope * mean_x),
        "r": F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)),
        "s2": s2,
        "slope_se": F.when((n >= 3) & (sxx > 0), F.sqrt(F.greatest(s2, F.lit(0.0)) / sxx)),
    }


def _regression_aggs(x: str = "first_diff", y: str = "avg_diff") -> list:
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
    ]


def herding_regression(diffs: DataFrame, whole_only: bool = False) -> DataFrame:
    """Line of later gap on first-day gap with what its 95% band needs.

    ``whole_only`` fits only the rows whose first-day gap is a whole number.
    """
    if whole_only:
        diffs = whole_first_diffs(diffs)
    s = diffs.agg(*_regression_aggs())
    cols = regression_columns(F.col("n"), F.col("mean_x"), F.col("mean_y"),
                              F.col("sxx"), F.col("syy"), F.col("sxy"))
    return s.select("n", "mean_x", "sxx", "syy", "sxy", *[c.alias(k) for k, c in cols.items()])


def band_half_width(x, n, mean_x, sxx, s2, z: float = 1.96):
    """Half-width of the 95% band of the fitted line at ``x``."""
    return F.lit(z) * F.sqrt(s2 * (F.lit(1.0) / n + (x - mean_x) * (x - mean_x) / sxx))


def herding_examples(diffs: DataFrame, first_diff: float = 3.0, above: float = -0.35,
                     tol: float = WHOLE_TOLERANCE) -> DataFrame:
    """Whole-gap products whose first day was ``first_diff`` higher yet later gaps stayed
    above ``above``; ranked by first gap, later gap and id."""
    picked = whole_first_diffs(diffs, tol).where(
        (F.abs(F.col("first_diff") - first_diff) < tol) & (F.col("avg_diff") > above))
    return with_rank(picked, ["first_diff", "avg_diff", "product_id"])


def _band_fit(diffs: DataFrame, bands: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and band: regression of the rows inside the band and whole-gap r.

    ``diffs`` carries each product's review counts ``n_a``, ``n_b``. The band table is a
    short lookup list, broadcast into a range join (bands may overlap).
    """
    band_rows = F.broadcast(bands.select("band_id", "label", "min_reviews", "max_reviews"))
    inside = ((F.col("n_a") > F.col("min_reviews")) & (F.col("n_a") < F.col("max_reviews"))
              & (F.col("n_b") > F.col("min_reviews")) & (F.col("n_b") < F.col("max_reviews")))
    in_band = diffs.join(band_rows, inside, "inner")
    x, y = F.col("first_diff"), F.col("avg_diff")
    whole = F.abs(x - F.round(x)) < WHOLE_TOLERANCE
    return in_band.groupBy(*keys, "band_id").agg(
        *_regression_aggs(),
        F.count_if(whole).alias("n_whole"),
        F.regr_sxx(F.when(whole, y), F.when(whole, x)).alias("wsxx"),
        F.regr_syy(F.when(whole, y), F.when(whole, x)).alias("wsyy"),
        F.regr_sxy(F.when(whole, y), F.when(whole, x)).alias("wsxy"),
    )


def _band_columns(keys: list[str]) -> list:
    n = F.coalesce(F.col("n"), F.lit(0))
    cols = regression_columns(n, F.col("mean_x"), F.col("mean_y"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    nw = F.coalesce(F.col("n_whole"), F.lit(0))
    r_ok = (nw >= 2) & (F.col("wsxx") > 0) & (F.col("wsyy") > 0)
    return [*keys, F.col("band_id").cast("int").alias("band_id"), "label", n.cast("bigint").alias("n"),
            cols["slope"].alias("slope"), cols["intercept"].alias("intercept"),
            cols["slope_se"].alias("slope_se"), nw.cast("bigint").alias("n_whole"),
            F.when(r_ok, F.col("wsxy") / F.sqrt(F.col("wsxx") * F.col("wsyy"))).alias("r_whole")]


def herding_by_band(reviews: DataFrame, bands: DataFrame, a: str = "US", b: str = "UK") -> DataFrame:
    """Regression and whole-gap correlation of herding gaps for every review-count band.

    The gaps are computed once with each product's counts in both markets; each band
    keeps the products inside its bounds (bands may overlap) and all bands aggregate in
    one pass. Every band gives a row.
    """
    spark = reviews.sparkSession
    stats = _herding_stats(reviews, [a, b])
    pair = spark.range(1).select(F.lit(a).alias("market_a"), F.lit(b).alias("market_b"))
    # Bounds are applied per band, so the pair join keeps every count here.
    diffs = _pair_diffs(stats, pair, -1, 2 ** 62)
    fitted = _band_fit(diffs, bands, [])
    every = bands.select("band_id", "label").join(fitted, "band_id", "left")
    return every.select(*_band_columns([]))


def band_herding_pairs(reviews: DataFrame, markets: DataFrame, bands: DataFrame) -> DataFrame:
    """``herding_by_band`` for every pair of listed markets in one job.

    One row per (pair, band) with at least one product inside the band in both markets.
    """
    pairs = listed_market_pairs(markets).select("market_a", "market_b")
    listed = markets.where(F.col("list_pos").isNotNull()).select(F.col("market_code").alias("marketplace"))
    stats = market_product_herding(reviews.join(F.broadcast(listed), "marketplace", "left_semi"))
    diffs = _pair_diffs(stats, pairs, -1, 2 ** 62)
    keys = ["market_a", "market_b"]
    fitted = _band_fit(diffs, bands, keys).join(F.broadcast(bands.select("band_id", "label")), "band_id")
    return fitted.select(*_band_columns(keys))


def herding_fit_band(reviews: DataFrame, bands: DataFrame, a: str = "US", b: str = "UK") -> DataFrame:
    """Each product's gaps with the fitted line and its 95% band, per review-count band.

    ``subset`` ``all`` fits every product of the band, ``whole`` those whose first-day gap is a
    whole number. The line is null if the gaps don't determine it, the band also under 3 products.
    """
    pair = reviews.sparkSession.range(1).select(F.lit(a).alias("market_a"), F.lit(b).alias("market_b"))
    diffs = _pair_diffs(_herding_stats(reviews, [a, b]), pair, -1, 2 ** 62)
    x, low, high = F.col("first_diff"), F.col("min_reviews"), F.col("max_reviews")
    inside = (F.least("n_a", "n_b") > low) & (F.greatest("n_a", "n_b") < high)
    subsets = F.when(F.abs(x - F.round(x)) < WHOLE_TOLERANCE, F.array(F.lit("all"), F.lit("whole"))).otherwise(F.array(F.lit("all")))
    rows = materialize(diffs.join(F.broadcast(bands.select("band_id", "min_reviews", "max_reviews")), inside).select(
        F.col("band_id").cast("int").alias("band_id"), F.explode(subsets).alias("subset"), "product_id", "first_diff", "avg_diff"))
    # One row per band and subset.
    sums = rows.groupBy("band_id", "subset").agg(*_regression_aggs(), (F.max(x) - F.min(x)).alias("_spread"))
    n, mean_x, sxx = F.col("n"), F.col("mean_x"), F.col("sxx")
    line = regression_columns(n, mean_x, F.col("mean_y"), sxx, F.col("syy"), F.col("sxy"))
    fits = sums.where((n >= 2) & (F.col("_spread") > WHOLE_TOLERANCE)).select(
        "band_id", "subset", "n", "mean_x", "sxx", *[line[c].alias(c) for c in ("slope", "intercept", "s2")])
    fitted = F.col("intercept") + F.col("slope") * x
    half = band_half_width(x, n, mean_x, sxx, F.when(F.col("s2").isNotNull(), F.greatest("s2", F.lit(0.0))))
    return rows.join(F.broadcast(fits), ["band_id", "subset"], "left").select(
        "band_id", "subset", "product_id", "first_diff", "avg_diff", fitted.alias("fitted"),
        (fitted - half).alias("band_low"), (fitted + half).alias("band_high"))


# ------------------------------------------------------------------------- trajectories

# Reviews of one (market, product, day) are numbered in slots keyed by the first
# characters of ``review_id``; prefixes sort like the ids, so slot offsets plus the
# position inside the slot give the exact order.
ID_PREFIX = 3


def _sequenced(dated: DataFrame) -> DataFrame:
    """Dated reviews with ``seq`` (position in (day, id) order per market and product),
    running sums ``_cum_sum``, ``_cum_rated`` of the ratings up to that position,
    ``_first``, the rating of number 1, and ``_day_rated``, the ratings of the first day.

    Offsets come from small tables: per-slot counts, cumulated over the product's days
    (a window over at most one row per day) and over a day's id prefixes (at most one
    row per prefix). Only the rows of one slot are sorted together, so neither a
    best-seller nor its busiest day gathers in one task.
    """
    key = ["marketplace", "product_id"]
    rows = dated.select(*key, "review_date", "review_id", "star_rating",
                        F.substring("review_id", 1, ID_PREFIX).alias("_pfx"))
    slots = rows.groupBy(*key, "review_date", "_pfx").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("star_rating").alias("_s"), F.count("star_rating").alias("_r"),
        F.min_by("star_rating", "review_id").alias("_f"))
    days = slots.groupBy(*key, "review_date").agg(
        F.sum("_n").alias("_dn"), F.sum("_s").alias("_ds"), F.sum("_r").alias("_dr"), F.min_by("_f", "_pfx").alias("_df"))
    before_day = Window.partitionBy(*key).orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    upto_day = before_day.rowsBetween(Window.unboundedPreceding, 0)
    days = days.select(*key, "review_date", F.first("_df").over(upto_day).alias("_first"), F.first("_dr").over(upto_day).alias("_day_rated"), *[
        F.coalesce(F.sum(c).over(before_day), F.lit(0)).alias(f"{c}_before") for c in ("_dn", "_ds", "_dr")])
    before_slot = (Window.partitionBy(*key, "review_date").orderBy("_pfx")
                   .rowsBetween(Window.unboundedPreceding, -1))
    slots = (slots.select(*key, "review_date", "_pfx", *[
        F.coalesce(F.sum(c).over(before_slot), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_s", "_r")])
             .join(days, [*key, "review_date"], "inner"))
    in_slot = Window.partitionBy(*key, "review_date", "_pfx").orderBy("review_id")
    upto = in_slot.rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("_pos", F.row_number().over(in_slot))
            .withColumn("_s_in", F.coalesce(F.sum("star_rating").over(upto), F.lit(0)))
            .withColumn("_r_in", F.count("star_rating").over(upto)))
    joined = rows.join(slots, [*key, "review_date", "_pfx"], "inner")
    return joined.select(
        *key, "review_id", "review_date", "star_rating", "_first", "_day_rated",
        (F.col("_dn_before") + F.col("_n_before") + F.col("_pos")).cast("int").alias("seq"),
        (F.col("_ds_before") + F.col("_s_before") + F.col("_s_in")).alias("_cum_sum"),
        (F.col("_dr_before") + F.col("_r_before") + F.col("_r_in")).alias("_cum_rated"))


def reviews_after_first(reviews: DataFrame) -> DataFrame:
    """Each product's dated reviews per market numbered in (day, id) order, minus number 1."""
    dated = reviews.where(F.col("review_date").isNotNull() & F.col("marketplace").isNotNull())
    return _sequenced(dated).where(F.col("seq") > 1).select(
        "marketplace", "product_id", "review_id", "review_date", "star_rating", "seq")


def running_mean_rating(reviews: DataFrame) -> DataFrame:
    """Cumulative mean rating per market and product as reviews arrive, after the first.

    The mean at ``seq`` covers the rated reviews with ``seq`` from 2 up to it: the running
    sums minus the first review's own contribution.
    """
    key = ["marketplace", "product_id"]
    dated = reviews.where(F.col("review_date").isNotNull() & F.col("marketplace").isNotNull())
    # The first review's rating comes with the day sums, so no review is joined on its product.
    rated = F.col("_cum_rated") - F.col("_first").isNotNull().cast("int")
    total = F.col("_cum_sum") - F.coalesce("_first", F.lit(0))
    return _sequenced(dated).where(F.col("seq") > 1).select(
        *key, "review_id", "review_date", "seq", F.when(rated > 0, total.cast("double") / rated).alias("running_mean"))


# Products up to this number are broadcast to the reviews, more are joined by shuffle.
FEW_PRODUCTS = 100_000


def _broadcast_if_few(products: DataFrame) -> DataFrame:
    return F.broadcast(products) if products.limit(FEW_PRODUCTS + 1).count() <= FEW_PRODUCTS else products


def herding_fade(reviews: DataFrame, markets: DataFrame, lo: int = LO_REVIEWS, hi: int = HI_REVIEWS) -> DataFrame:
    """Whether the pull of the first day's gap fades: its slope at each stage of later ratings.

    A market's ratings of a product after its first day are numbered in (day, id) order; stages
    hold the numbers 1, 2-3, 4-7 and so on, named by their first. Per market pair and stage,
    the products' rating gaps are fitted on their first-day gaps; ``slope_start`` fits the same
    products' gaps at stage 1. Slopes are null if all first-day gaps agree.
    """
    key = ["marketplace", "product_id"]
    gaps = materialize(herding_all_market_pairs(reviews, markets, lo, hi))
    # Only products with a gap are numbered, in each of their markets. Their reviews are read
    # several times, so these are kept.
    products = _broadcast_if_few(gaps.select(F.explode(F.array("market_a", "market_b")).alias("marketplace"), "product_id"))
    dated = materialize(reviews.where(F.col("review_date").isNotNull()).join(products, key, "left_semi")
                        .select(*key, "review_id", "review_date", "star_rating"))
    number = F.col("_cum_rated") - F.col("_day_rated")
    stage = F.pow(F.lit(2), F.length(F.bin(number)) - 1).cast("long")
    # A product has one row per stage from here on, about 40 at most.
    stages = _sequenced(dated).where(F.col("star_rating").isNotNull() & (number > 0)).groupBy(
        *key, stage.alias("from_review")).agg(F.avg("star_rating").alias("_mean"))
    stages = materialize(stages.withColumn("_start", F.first("_mean").over(Window.partitionBy(*key).orderBy("from_review"))))
    a, b = (stages.select(F.col("marketplace").alias(f"market_{m}"), "product_id", "from_review", F.col("_mean").alias(f"_mean_{m}"),
                          F.col("_start").alias(f"_start_{m}")) for m in "ab")
    gaps = gaps.join(a, ["market_a", "product_id"]).join(
        b, ["market_b", "product_id", "from_review"]).select(
        "market_a", "market_b", "from_review", "first_diff",
        (F.col("_mean_a") - F.col("_mean_b")).alias("_gap"), (F.col("_start_a") - F.col("_start_b")).alias("_gap_start"))

    def varied(c: str) -> Column:
        return F.max(c) - F.min(c) > WHOLE_TOLERANCE

    sxx = F.regr_sxx("_gap", "first_diff")
    return gaps.groupBy("market_a", "market_b", "from_review").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.when(varied("first_diff"), F.regr_sxy("_gap", "first_diff") / sxx).alias("slope"),
        F.when(varied("first_diff"), F.regr_sxy("_gap_start", "first_diff") / sxx).alias("slope_start"),
        F.when(varied("first_diff") & varied("_gap"),
               F.regr_sxy("_gap", "first_diff") / F.sqrt(sxx * F.regr_syy("_gap", "first_diff"))).alias("r"))


def herding_trajectory(reviews: DataFrame, diffs: DataFrame, watched_ids: DataFrame,
                       a: str = "US", b: str = "UK") -> DataFrame:
    """Running mean ratings in both markets of watched herding products, with their gaps."""
    # Checkpointed, so that adaptive execution can split a watched best-seller's reviews.
    products = _broadcast_if_few(materialize(diffs.join(watched_ids.select("product_id").distinct(), "product_id", "left_semi")))
    two = reviews.where(F.col("marketplace").isin(a, b)).join(products, "product_id", "left_semi")
    return running_mean_rating(two).join(products, "product_id").select(
        "product_id", "marketplace", "review_id", "review_date", "seq", "running_mean",
        "first_diff", "avg_diff")
