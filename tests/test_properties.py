"""Properties checked against brute-force Python on generated inputs."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starbias.functions import binning, weights
from starbias.operators import correction, quantiles

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
finite = st.floats(min_value=-50, max_value=50, allow_nan=False, allow_infinity=False)


def _edges_below(x, lo, hi, k, inclusive):
    if hi == lo:
        return 0
    w = (hi - lo) / k
    return sum(1 for i in range(1, k) if (lo + i * w <= x if inclusive else lo + i * w < x))


@SETTINGS
@given(st.lists(st.one_of(finite, st.sampled_from([0.0, 0.14, 0.28, 0.56, 1.0])), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=60))
def test_bins_equal_edge_counting(spark, values, k):
    lo, hi = min(values), max(values)
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", binning.equal_width_bin("x", lo, hi, k).alias("r"),
                     binning.left_closed_bin("x", lo, hi, k).alias("l")).collect()
    for r in rows:
        assert r.r == _edges_below(r.x, lo, hi, k, inclusive=False)
        assert r.l == _edges_below(r.x, lo, hi, k, inclusive=True)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 200), st.integers(0, 200), st.sampled_from(["Y", "N", "y", "", None])),
                min_size=1, max_size=30))
def test_alpha_stays_in_unit_interval_when_helpful_within_total(spark, triples):
    rows = [(min(h, t), t, f) for h, t, f in triples]
    df = spark.createDataFrame(rows, "h int, t int, f string")
    for r in df.select(weights.correction_alpha("h", "t", "f").alias("a")).collect():
        assert 0.0 <= r.a <= 1.0


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), st.integers(0, 3000)), min_size=2, max_size=40))
def test_time_correction_keeps_the_global_mean_when_all_dated(spark, pairs):
    base = dt.date(2005, 1, 1)
    rows = [(f"R{i}", r, base + dt.timedelta(days=d)) for i, (r, d) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "review_id string, star_rating int, review_date date")
    corrected = correction.time_corrected_reviews(df, correction.time_offsets(df))
    got = corrected.agg(F.avg("time_rating")).first()[0]
    assert math.isclose(got, sum(r for r, _ in pairs) / len(pairs), abs_tol=1e-9)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(finite, st.integers(-3, 3).map(float))),
                min_size=1, max_size=60),
       st.integers(1, 99))
def test_lower_quantile_equals_sorting(spark, rows, pct):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r["quantile"] for r in quantiles.lower_quantile(df, "v", pct, 100, ["g"]).collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(v for k, v in rows if k == g)
        want = vals[max(1, -(-len(vals) * pct // 100)) - 1]
        assert got[g] == want


@SETTINGS
@given(st.lists(st.one_of(finite, st.integers(0, 5).map(float)), min_size=1, max_size=50))
def test_interpolated_quantiles_equal_linear_interpolation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = quantiles.interpolated_quantiles(df, "v", [0.25, 0.5, 0.75]).first()
    s = sorted(values)
    for i, p in enumerate([0.25, 0.5, 0.75]):
        pos = p * (len(s) - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, len(s) - 1)
        want = s[lo] + (pos - lo) * (s[hi] - s[lo])
        assert math.isclose(r[f"q_{i}"], want, rel_tol=1e-12, abs_tol=1e-12)


def test_quantile_of_values_that_hardly_differ(spark):
    df = spark.createDataFrame([(x,) for x in (1e-323, 0.0, 5e-324)], "v double")
    assert tuple(quantiles.lower_quantile(df, "v", 1, 2).first()) == (3, 5e-324)
