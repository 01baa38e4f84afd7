"""Named queries: each reads the delivered tables and returns one result DataFrame.

Every query starts from ``typed`` (the curated reviews: newest version of every review,
parsed) unless it audits the deliveries themselves. On a cluster the curated table is
written once by ``jobs.ingest_review_files`` and reports read it; these functions derive
it on the fly so that each query can run on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbias.operators import correction, curation, factors, herding, markets, profiles, tracking
from starbias.session import materialize
from starbias.sources.tables import load_table, read_review_rows
from starbias.sources import views

US, UK = "US", "UK"


# ------------------------------------------------------------------------------ inputs

def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_review_rows(spark, data_dir)


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.typed_reviews(raw(spark, data_dir))


def _tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tracked_products")


def _markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "marketplaces")


# ---------------------------------------------------------------------------- curation

def typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated reviews: one typed row per review, its newest delivered version."""
    return typed(spark, data_dir).select(*curation.TYPED_COLUMNS)


def quarantine_bad_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records whose rating, vote or date text cannot be read, with the fields at fault."""
    return curation.quarantine_bad_reviews(raw(spark, data_dir))


def duplicate_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: records, exact repeats, distinct reviews and re-exported reviews."""
    return curation.duplicate_review_audit(raw(spark, data_dir))


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: market, category and shard from its name, size, delivery period, market mismatches."""
    return curation.source_file_inventory(raw(spark, data_dir))


def review_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each review with its period of validity and changes."""
    return curation.review_revisions(raw(spark, data_dir))


# ------------------------------------------------------------------------ row-level views

def voted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with at least ten votes and the share of votes calling them helpful."""
    return profiles.voted_reviews(typed(spark, data_dir))


def capped_vote_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible hash sample of voted reviews capped near 100,000 rows."""
    from starbias.operators.sampling import capped_sample

    return capped_sample(profiles.voted_reviews(typed(spark, data_dir))).select(
        "review_id", "star_rating", "helpful_ratio")


def reviews_of_tracked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews, in every market, of products on an analyst list."""
    return tracking.reviews_of_tracked_products(typed(spark, data_dir), _tracked(spark, data_dir))


def product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display title per listed product that has reviews."""
    ids = tracking.tracked_ids(_tracked(spark, data_dir))
    return tracking.product_titles(typed(spark, data_dir), ids)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, weekday (1 = Sunday) and day of month of every review."""
    return profiles.calendar_parts(typed(spark, data_dir))


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline and body lengths in code points and their 3- and 100-character buckets."""
    return profiles.length_buckets(typed(spark, data_dir))


def review_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review, the helpfulness weight of the reviewer-habit correction."""
    return profiles.review_alpha(typed(spark, data_dir))


def helpful_ratio_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50-bin helpful-ratio bin of every voted review."""
    return profiles.helpful_ratio_bins(profiles.voted_reviews(typed(spark, data_dir)))


def popularity_log_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logarithmic review-count bin of every product with more than two reviews."""
    return profiles.popularity_log_bins(profiles.product_ratings(typed(spark, data_dir)))


# ------------------------------------------------------------------------------ profiles

def global_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall review count, rated count, mean rating and sample deviation."""
    return profiles.global_rating_stats(typed(spark, data_dir))


def rating_by_verified_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating by year for verified and unverified purchases, with 95% intervals."""
    return profiles.rating_by_verified_year(typed(spark, data_dir))


def _calendar(part: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return profiles.calendar_profile(typed(spark, data_dir), part).select(
            part, "avg_rating", "n", "std_rating", "ci_low", "ci_high")

    run.__name__ = f"rating_by_{part}"
    run.__doc__ = f"Mean rating by {part} with count, deviation and 95% interval."
    return run


rating_by_year = _calendar("year")
rating_by_month = _calendar("month")
rating_by_dayofweek = _calendar("dayofweek")
rating_by_dayofmonth = _calendar("dayofmonth")


def rating_by_helpful_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating in 50 equal-width bins of the helpful-vote ratio of voted reviews."""
    return profiles.rating_by_helpful_ratio(profiles.voted_reviews(typed(spark, data_dir)))


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and review count of every product with more than two reviews."""
    return profiles.product_ratings(typed(spark, data_dir))


def rating_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of product mean ratings in 49 logarithmic review-count bins from 10 to 1,000."""
    return profiles.rating_by_popularity(profiles.product_ratings(typed(spark, data_dir)))


def rating_by_title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating by headline length in 3-character buckets up to 128 characters."""
    return profiles.rating_by_title_length(typed(spark, data_dir))


def rating_by_body_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating by body length in 100-character buckets up to 10,099 characters."""
    return profiles.rating_by_body_length(typed(spark, data_dir))


def top_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six most frequent ten-character headlines seen more than five times."""
    return profiles.top_headlines(typed(spark, data_dir))


def products_with_n_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six products by id with exactly twenty reviews."""
    return profiles.products_with_n_reviews(profiles.product_ratings(typed(spark, data_dir)))


def product_rating_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's mean rating with its 95% interval."""
    return profiles.product_rating_intervals(typed(spark, data_dir))


def verified_gap_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and year, verified minus unverified mean rating."""
    return profiles.verified_gap_by_category(typed(spark, data_dir))


def market_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, weekday and day-of-month profiles of every marketplace."""
    return profiles.multi_calendar_profile(typed(spark, data_dir), by=["marketplace"]).select(
        "marketplace", "part", "value", "avg_rating", "n", "std_rating", "ci_low", "ci_high")


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the studied sets: voted reviews, products, products with 3+ reviews, US/UK herding products."""
    return herding.cohort_counts(typed(spark, data_dir), US, UK)


# ------------------------------------------------------------------------------- markets

def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, product and title: mean rating, count, first review day, deviation."""
    return markets.product_profile(typed(spark, data_dir), by_title=True)


def common_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """US and UK product profiles side by side for products reviewed in both."""
    return markets.common_products(typed(spark, data_dir), US, UK)


def common_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product shared by US and UK, the day from which both have reviews."""
    return markets.common_start_date(typed(spark, data_dir), US, UK)


def overlap_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """US and UK reviews of shared products from their shared start day on."""
    return markets.overlap_reviews(typed(spark, data_dir), US, UK).select(
        "marketplace", "review_id", "product_id", "star_rating", "review_date")


def overlap_reviews_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-period reviews with products paired by (id, title) profiles; multi-title products repeat."""
    return markets.overlap_reviews_by_title(typed(spark, data_dir), US, UK)


def overlap_product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """US and UK product profiles over the shared period only."""
    return markets.overlap_product_profile(typed(spark, data_dir), US, UK)


def market_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of product means per market over the shared period."""
    return markets.market_mean_rating(markets.overlap_product_profile(typed(spark, data_dir), US, UK))


def market_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of product means per market over the shared period."""
    return markets.market_box_stats(markets.overlap_product_profile(typed(spark, data_dir), US, UK))


def all_market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listed markets compared on the products that each of them reviewed."""
    return markets.all_market_comparison(typed(spark, data_dir), _markets(spark, data_dir))


# ------------------------------------------------------------------------------- herding

def herding_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than 5 and fewer than 10,000 reviews in both US and UK."""
    return herding.herding_candidates(typed(spark, data_dir), US, UK)


def first_day_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review written on a candidate product's first review day in US and UK."""
    return herding.first_day_reviews(typed(spark, data_dir), US, UK)


def first_vs_later(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and product, mean rating on the first review day and on later days."""
    return herding.first_vs_later(typed(spark, data_dir))


def herding_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """US minus UK gaps in first-day and later mean rating of products reviewed enough in both."""
    return herding.herding_diffs(typed(spark, data_dir), US, UK)


def whole_first_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herding rows whose first-day gap is a whole number."""
    return herding.whole_first_diffs(herding.herding_diffs(typed(spark, data_dir), US, UK))


def herding_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of first-day and later gaps over whole first-day gaps."""
    diffs = herding.herding_diffs(typed(spark, data_dir), US, UK)
    return herding.herding_correlation(herding.whole_first_diffs(diffs))


def herding_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of later gap on first-day gap with what its 95% band needs."""
    return herding.herding_regression(herding.herding_diffs(typed(spark, data_dir), US, UK))


def herding_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose US first day was three stars higher yet later gaps stayed above -0.35."""
    return herding.herding_examples(herding.herding_diffs(typed(spark, data_dir), US, UK))


def herding_all_market_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herding gaps for every pair of listed markets at once."""
    return herding.herding_all_market_pairs(typed(spark, data_dir), _markets(spark, data_dir))


def herding_fade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the pull of a product's first rating fades as more reviews arrive, per market pair."""
    return herding.herding_fade(typed(spark, data_dir), _markets(spark, data_dir))


def herding_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression and whole-gap correlation of US/UK herding gaps per review-count band."""
    return herding.herding_by_band(typed(spark, data_dir), load_table(spark, data_dir, "herding_bands"), US, UK)


def herding_fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's herding gaps with the fitted line and its 95% band."""
    return herding.herding_fit_band(typed(spark, data_dir), load_table(spark, data_dir, "herding_bands"), US, UK)


def band_herding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herding regression and whole-gap correlation per review-count band for every listed market pair."""
    return herding.band_herding_pairs(typed(spark, data_dir), _markets(spark, data_dir),
                                      load_table(spark, data_dir, "herding_bands"))


def reviews_after_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's dated reviews per market numbered in date order, minus the first."""
    return herding.reviews_after_first(typed(spark, data_dir))


def running_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative mean rating of each product per market after its first review."""
    return herding.running_mean_rating(typed(spark, data_dir))


def herding_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean ratings in US and UK of watched herding products, with their gaps."""
    t = typed(spark, data_dir)
    watched = tracking.tracked_ids(_tracked(spark, data_dir), tracking.HERDING_WATCH)
    return herding.herding_trajectory(t, herding.herding_diffs(t, US, UK), watched, US, UK)


# ---------------------------------------------------------------------------- correction

class CorrectionChain:
    """The correction steps over one curated review table.

    Steps are built lazily on first use. The tables that later steps read more than once
    (the narrow reviews, calendar offsets, the median, product ratings) are checkpointed
    into the shared checkpoint folder, so each runs once and the plans of later steps
    stay short.
    """

    def __init__(self, reviews: DataFrame):
        # Offsets, corrections and reviewer means all read the reviews: checkpoint the
        # narrow columns they need once, so curation runs once for the whole chain.
        self.reviews = materialize(reviews.select(*correction.CHAIN_COLUMNS))
        self._titled = reviews
        self._cache: dict[str, DataFrame] = {}

    def _step(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def offsets(self) -> DataFrame:
        return self._step("offsets", lambda: materialize(correction.time_offsets(self.reviews)))

    @property
    def corrected(self) -> DataFrame:
        return self._step("corrected", lambda: correction.time_corrected_reviews(self.reviews, self.offsets))

    @property
    def profile(self) -> DataFrame:
        # A shallow aggregate over the checkpointed reviews: the median checkpoints the
        # one column it reads, so the profile itself is not checkpointed.
        return self._step("profile", lambda: correction.reviewer_profile(self.corrected))

    @property
    def median(self) -> DataFrame:
        return self._step("median", lambda: materialize(correction.median_reviewer_rating(self.profile)))

    @property
    def habit(self) -> DataFrame:
        return self._step("habit", lambda: correction.habit_corrected_reviews(
            self.reviews, self.corrected, self.median.select("median").scalar()))

    @property
    def products(self) -> DataFrame:
        return self._step("products", lambda: materialize(correction.corrected_product_ratings(self.habit)))


PRODUCT_COLUMNS = ["product_id", "n_reviews", "raw_rating", "time_rating", "corrected_rating"]


def _chain(spark: SparkSession, data_dir: str) -> CorrectionChain:
    return CorrectionChain(typed(spark, data_dir))


def time_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar part and value, its mean rating minus the global mean."""
    return _chain(spark, data_dir).offsets


def market_time_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar offsets computed inside each marketplace."""
    t = typed(spark, data_dir).where(F.col("marketplace").isNotNull())
    return correction.time_offsets(t, by=["marketplace"])


def time_corrected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated review's rating with its four calendar offsets removed."""
    return _chain(spark, data_dir).corrected.select(*correction.TIME_CORRECTED_COLUMNS)


def residual_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar profiles of time-corrected ratings: the calendar bias that remains."""
    return correction.residual_time_profile(_chain(spark, data_dir).corrected)


def reviewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating habits of reviewers with at least three time-corrected ratings."""
    return _chain(spark, data_dir).profile.select(
        "customer_id", "n_rows", "n_ratings", "avg_time_rating", "helpful_ratio",
        "vote_count_ratio", "verified_share")


def reviewer_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers per 20 equal-width bins of their mean time-corrected rating."""
    return correction.reviewer_rating_histogram(_chain(spark, data_dir).profile)


def rating_by_reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reviewer rating in ten activity bins, reviewers under 500 ratings."""
    return correction.rating_by_reviewer_activity(_chain(spark, data_dir).profile)


def median_reviewer_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of reviewers' mean time-corrected rating."""
    return _chain(spark, data_dir).median


def approx_median_reviewer_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of reviewers' mean time-corrected rating, one pass."""
    return correction.approx_median_reviewer_rating(_chain(spark, data_dir).profile)


def reviewer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time-corrected review by anyone who reviewed a product on the habit-check list."""
    ids = tracking.tracked_ids(_tracked(spark, data_dir), tracking.HABIT_CHECK)
    return tracking.reviewer_histories(_chain(spark, data_dir).corrected, ids).select(
        "review_id", "customer_id", "product_id", "review_date", "raw_rating", "time_rating")


def habit_corrected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated review corrected for calendar effects and its reviewer's habits."""
    return _chain(spark, data_dir).habit.select(*correction.HABIT_COLUMNS)


def corrected_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, mean raw, time-corrected and habit-corrected rating."""
    return _chain(spark, data_dir).products.select(*PRODUCT_COLUMNS)


def clip_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected product ratings capped at five stars."""
    return correction.clip_product_ratings(_chain(spark, data_dir).products)


def rescale_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected product ratings scaled so the 95th percentile maps to five stars."""
    return correction.rescale_product_ratings(_chain(spark, data_dir).products)


def tracked_product_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected ratings and titles of the products on the habit-check list."""
    chain = _chain(spark, data_dir)
    ids = tracking.tracked_ids(_tracked(spark, data_dir), tracking.HABIT_CHECK)
    return tracking.tracked_product_corrections(chain.products, chain._titled, ids)


def corrected_rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, review-weighted raw, time-corrected and corrected means."""
    return correction.corrected_rating_by_category(_chain(spark, data_dir).habit)


def category_corrected_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight category profiles recomputed on habit-corrected ratings of dated reviews."""
    reviews = typed(spark, data_dir)
    corrected = CorrectionChain(reviews).habit.select("review_id", "corrected_rating")
    # One join on the unique review key brings the texts the length profiles need.
    return profiles.category_report(reviews.join(corrected, "review_id", "inner"), rating="corrected_rating")


def corrected_market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed market, unweighted means over products of raw and corrected ratings."""
    return correction.corrected_market_comparison(_chain(spark, data_dir).habit, _markets(spark, data_dir))


def corrected_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category's products ranked by raw and by bias-corrected rating."""
    return correction.corrected_ranking(_chain(spark, data_dir).habit)


def correction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, whether reviewers of one product agree more after each correction."""
    return correction.correction_agreement(_chain(spark, data_dir).habit)


def rating_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of six factors besides product quality on the star rating."""
    return factors.rating_factor_model(typed(spark, data_dir))


def study_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's tables opened to SQL under its names, with their row counts."""
    chain = _chain(spark, data_dir)
    return views.register_study_views(typed_reviews(spark, data_dir), chain.offsets,
                                      chain.corrected.select(*correction.TIME_CORRECTED_COLUMNS), chain.profile)
