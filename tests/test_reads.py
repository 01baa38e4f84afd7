"""How often the rows of an input are worked out for one result."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import normalise
from starbias.operators import correction, profiles
from starbias.plans import jobs

REVIEW = ("category string, customer_id string, review_id string, product_id string, marketplace string, star_rating int, "
          "helpful_votes int, total_votes int, verified_purchase string, review_headline string, review_body string, review_date date")


@pytest.fixture()
def counted(spark):
    """Returns a function that gives a DataFrame whose rows are counted each time they are worked out, and that count."""
    def of(df):
        count = spark.sparkContext.accumulator(0)

        def seen(_):
            count.add(1)
            return True

        return df.where(F.udf(seen, "boolean").asNondeterministic()(F.lit(1))), count

    return of


def _reviews(spark, n=60):
    """Made-up reviews: one without a category, some without a date, a rating or votes; no votes in category C."""
    rows = [(None if i == 0 else "ABC"[i % 3], f"c{i % 4}" if i % 9 else None, f"R{i:03d}", f"p{i % 5}", "US", 1 + i % 5 if i % 7 else None,
             i, 2 * i if i % 3 < 2 else None, "Y", "h" * i, None if i % 8 else "b" * i, dt.date(2013, 1, 1) + dt.timedelta(days=9 * i) if i % 6 else None)
            for i in range(n)]
    return spark.createDataFrame(rows, REVIEW)


def test_category_report_works_out_the_reviews_three_times(spark, counted):
    reviews, count = counted(_reviews(spark))
    got = profiles.category_report(reviews).collect()
    assert count.value == 3 * 60
    # Categories without votes, and reviews without a category, have their empty bins too.
    bins = {(r.category, r.analysis): 0 for r in got}
    for r in got:
        bins[r.category, r.analysis] += 1
    assert {bins[c, "helpful_ratio"] for c in ("A", "B", "C", None)} == {50}
    assert {bins[c, "popularity"] for c in ("A", "B", "C", None)} == {49}


def test_correction_run_corrects_each_review_for_time_once(spark, counted, scratch, monkeypatch):
    counts, correct = [], correction.time_corrected_reviews

    def corrected(*args):
        df, count = counted(correct(*args))
        counts.append(count)
        return df

    monkeypatch.setattr(correction, "time_corrected_reviews", corrected)
    reviews = _reviews(spark)
    products = jobs.correction_run(spark, reviews, scratch)
    assert [c.value for c in counts] == [50]  # the dated ones
    # The written steps are those of the same operators without files between them.
    time = correct(reviews, correction.time_offsets(reviews))
    profile = correction.reviewer_profile(time)
    median = correction.median_reviewer_rating(profile).select("median").scalar()
    habit = correction.habit_corrected_reviews(reviews, time, median).select(*correction.HABIT_COLUMNS)
    for name, wanted in {"reviewer_profile": profile, "habit_corrected": habit}.items():
        assert normalise(spark.read.parquet(f"{scratch}/{name}").collect(), wanted.columns) == normalise(wanted.collect(), wanted.columns)
    assert products.count() == 5
