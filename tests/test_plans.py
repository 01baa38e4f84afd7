"""Physical plans: no Python evaluation and no unpartitioned window over review rows."""

import re

import pytest

from starbias.plans import jobs, queries

ROW_LEVEL = ["typed_reviews", "upsert_latest_reviews", "duplicate_review_audit", "reviews_after_first",
             "running_mean_rating", "first_vs_later", "herding_diffs", "herding_by_band", "category_report",
             "market_calendar_profile", "product_profile", "overlap_reviews", "rating_by_helpful_ratio",
             "first_day_reviews", "herding_all_market_pairs", "verified_gap_by_category", "capped_vote_sample"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, data_root, name):
    query = getattr(queries, name, None) or getattr(jobs, name)
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    # Window operators print "Window [exprs], [partition keys], [order]"; none may be global.
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_curation_reads_only_the_columns_it_needs(spark, data_root):
    plan = queries.product_ratings(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "review_body" not in read and "product_title" not in read


@pytest.mark.parametrize("name", ["running_mean_rating", "first_day_reviews"])
def test_reviews_are_joined_on_their_day_too(spark, data_root, name):
    """So a best-seller's reviews don't meet in one task."""
    joins = [line for line in _plan(getattr(queries, name)(spark, f"{data_root}/sf0.001")).splitlines()
             if re.search(r"(SortMerge|ShuffledHash)Join ", line)]
    assert all("review_date" in line for line in joins)


def test_overlap_profiles_join_day_sums_only(spark, data_root):
    assert "star_rating" not in _plan(queries.overlap_product_profile(spark, f"{data_root}/sf0.001"))
