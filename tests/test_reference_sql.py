"""Every named query equals its reference SQL (run in DuckDB) on the delivered tables."""

import pytest

from compare import diff, duck
from starbias.plans import jobs, queries, reference_sql

QUERY_FUNCS = {
    name[: -len("_SQL")].lower(): sql
    for name, sql in vars(reference_sql).items()
    if name.endswith("_SQL") and not name.startswith("_")
}


def _query(name):
    return getattr(queries, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("name", ["typed_reviews", "corrected_product_ratings", "market_pair_report",
                                  "herding_by_band", "category_report", "running_mean_rating", "herding_trajectory",
                                  "first_day_reviews", "overlap_product_profile", "market_box_stats"])
def test_headline_queries_match_reference_at_sf001(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    assert diff(_query(name)(spark, data_dir), duck(data_dir), QUERY_FUNCS[name]) == ""


def test_approx_median_is_within_its_rank_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = queries.approx_median_reviewer_rating(spark, data_dir).first()
    profile = queries.reviewer_profile(spark, data_dir)
    values = sorted(r.avg_time_rating for r in profile.collect() if r.avg_time_rating is not None)
    m = len(values)
    assert approx.n_reviewers == m
    target = (m + 1) // 2
    ranks = [i + 1 for i, v in enumerate(values) if v == approx.median]
    assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m + 1
