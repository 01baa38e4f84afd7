"""Hand-worked cases: small inputs built here, including dirty and edge values."""

import datetime as dt
import gzip
import math
import os

import pytest
from pyspark.sql import functions as F

from starbias.functions import binning, lengths, parsing, weights
from starbias.operators import correction, curation, herding, markets, profiles, quantiles, tracking
from starbias.plans import jobs
from starbias.sources import read_reviews_tsv
from starbias.sources.tables import RAW_REVIEW_SCHEMA

D = dt.date


def _raw(spark, rows):
    """Raw delivered records from partial dicts; unspecified fields are NULL.

    The records are made up for the tests.
    """
    names = [f.name for f in RAW_REVIEW_SCHEMA.fields]
    full = []
    for i, r in enumerate(rows):
        base = {n: None for n in names}
        base.update(review_id=f"R{i:04d}", product_id="P1", source_file="reviews_us_Books_v1_00.tsv.gz",
                    ingested_at=dt.datetime(2015, 1, 1) + dt.timedelta(seconds=i), marketplace="US")
        base.update(r)
        full.append(tuple(base[n] for n in names))
    return spark.createDataFrame(full, RAW_REVIEW_SCHEMA)


def test_parsers_null_out_garbage(spark):
    # Made-up field texts, including the garbage that shifted columns leave behind.
    vals = ["5", " 5", "x", "0", "6", "4.0", "five", "-1", "3.5", "1,204", "", None, "2015-02-11", "05"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parsing.parse_star_rating("t")).collect()]
    assert got == [5, 5, None, None, None, None, None, None, None, None, None, None, None, 5]
    votes = [r[0] for r in df.select(parsing.parse_vote_count("t")).collect()]
    assert votes[:2] == [5, 5] and votes[9] is None and votes[7] is None and votes[3] == 0
    dates = ["2015-02-30", "2015-02-28", " 2012-05-06", "2013/07/14", "0000-00-00", "14-03-2012", None]
    ddf = spark.createDataFrame([(v,) for v in dates], "t string")
    got = [r[0] for r in ddf.select(parsing.parse_review_date("t")).collect()]
    assert got == [None, D(2015, 2, 28), D(2012, 5, 6), None, None, None, None]


def test_file_name_parts(spark):
    df = spark.createDataFrame([("reviews_uk_Video_Games_v1_00.tsv.gz",), ("reviews_de_Books_v1_02.tsv.gz",)], "f string")
    rows = df.select(parsing.market_from_file("f"), parsing.category_from_file("f"),
                     parsing.shard_from_file("f")).collect()
    assert [tuple(r) for r in rows] == [("UK", "Video Games", 0), ("DE", "Books", 2)]


def test_typed_reviews_take_the_newest_version(spark):
    raw = _raw(spark, [
        dict(review_id="R1", star_rating="2", ingested_at=dt.datetime(2015, 1, 1)),
        dict(review_id="R1", star_rating="4", ingested_at=dt.datetime(2015, 3, 1)),
        dict(review_id="R1", star_rating="4", ingested_at=dt.datetime(2015, 3, 1)),
        dict(review_id="R2", star_rating="x", marketplace=None, source_file="reviews_jp_Toys_v1_00.tsv.gz"),
    ])
    rows = {r.review_id: r for r in curation.typed_reviews(raw).collect()}
    assert rows["R1"].star_rating == 4 and rows["R2"].star_rating is None
    assert rows["R2"].marketplace == "JP" and rows["R2"].category == "Toys"
    q = curation.quarantine_bad_reviews(raw).collect()
    assert [(r.review_id, r.bad_fields) for r in q] == [("R2", ["star_rating"])]
    up = {r.review_id: r for r in curation.upsert_latest_reviews(raw).collect()}
    assert up["R1"].n_versions == 2 and up["R1"].first_ingested_at == dt.datetime(2015, 1, 1)


def test_merged_deliveries_do_not_depend_on_order_or_repetition(spark, scratch):
    day = [dt.datetime(2015, 1, d) for d in range(1, 5)]
    old = _raw(spark, [dict(review_id="R1", star_rating="2", ingested_at=day[0]),
                       dict(review_id=None, star_rating="3", ingested_at=day[0])])
    new = _raw(spark, [dict(review_id="R1", star_rating="4", ingested_at=day[2]),
                       dict(review_id="R2", star_rating="5", ingested_at=day[3])])
    for part in (new, old, new, old):
        merged = jobs.merge_deliveries(part, f"{scratch}/versions")
    rows = {r.review_id: (r.star_rating, r.ingested_at, r.first_ingested_at, r.n_versions) for r in merged.collect()}
    assert rows == {"R1": (4, day[2], day[0], 2), "R2": (5, day[3], day[3], 1), None: (3, day[0], day[0], 1)}
    assert spark.read.parquet(f"{scratch}/versions").count() == 4


def test_tsv_reader_keeps_fields_after_a_stray_quote(spark, scratch):
    header = "\t".join([f.name for f in RAW_REVIEW_SCHEMA.fields][:15])
    # Made-up review lines for the test; the second opens a field with an unmatched quote.
    lines = [header,
             "US\t1\tRA\t0000000012\t9\tA title\tBooks\tx\t0\t0\tN\tY\tFive Stars\tok\t2015-02-30",
             'US\t2\tRB\t0000000013\t9\t"Quoted start\tBooks\t4\t1\t2\tN\tN\tGreat read\tbody\t2015-02-01',
             "US\t3\tRC\t0000000014"]
    path = os.path.join(scratch, "reviews_us_Books_v1_00.tsv.gz")
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_reviews_tsv(spark, path)
    typed = {r.review_id: r for r in curation.typed_reviews(raw).collect()}
    assert typed["RA"].star_rating is None and typed["RA"].review_date is None
    assert typed["RB"].product_title == '"Quoted start' and typed["RB"].star_rating == 4
    assert typed["RB"].review_date == D(2015, 2, 1)
    assert typed["RC"].star_rating is None and typed["RC"].source_file == "reviews_us_Books_v1_00.tsv.gz"


def test_lengths_count_code_points(spark):
    df = spark.createDataFrame([(None,), ("ab",), ("abc",), ("a" * 128,), ("a" * 129,), ("日本😀",),
                                ("é",)], "t string")
    got = [tuple(r) for r in df.select(lengths.text_length("t"), lengths.length_bucket("t", 3)).collect()]
    assert got == [(0, 0), (2, 0), (3, 3), (128, 126), (129, 129), (3, 3), (2, 0)]


def test_equal_width_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (0.14,), (0.5,), (1.0,)], "x double")
    got = [r[0] for r in df.select(binning.equal_width_bin("x", 0.0, 1.0, 50)).collect()]
    assert got == [0, 6, 24, 49]
    got = [r[0] for r in df.select(binning.equal_width_bin("x", 1.0, 1.0, 50)).collect()]
    assert got == [0, 0, 0, 0]


def test_log_bins(spark):
    df = spark.createDataFrame([(9,), (10,), (11,), (1000,), (1001,)], "n long")
    assert [r[0] for r in df.select(binning.log_bin("n")).collect()] == [None, 0, 1, 48, None]


def test_left_closed_histogram(spark):
    prof = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "avg_time_rating double")
    rows = correction.reviewer_rating_histogram(prof, bins=2).orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 2]


def test_alpha_examples(spark):
    df = spark.createDataFrame([(0, 0, "Y"), (0, 10, "Y"), (4, 4, "Y"), (4, 4, "N"), (9, 10, "Y"),
                                (None, None, None)], "h int, t int, v string")
    got = [r[0] for r in df.select(weights.correction_alpha("h", "t", "v")).collect()]
    assert got[:5] == pytest.approx([1, 1, 0.367879, 0.683940, 0.173876], abs=1e-6)
    assert got[5] == 1.0


def test_statistics_and_interval(spark):
    df = spark.createDataFrame([("P", 4), ("P", 5), ("P", 5)], "product_id string, star_rating int")
    r = profiles.product_rating_intervals(df).first()
    assert r.avg_rating == pytest.approx(4.666667, abs=1e-6)
    assert r.std_rating == pytest.approx(0.577350, abs=1e-6)
    assert r.ci_high - r.avg_rating == pytest.approx(0.653333, abs=1e-6)


def test_lower_median_and_quantiles(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "v double")
    assert quantiles.lower_quantile(df, "v", 1, 2).first()["quantile"] == 2.0
    empty = spark.createDataFrame([], "v double")
    assert quantiles.lower_quantile(empty, "v", 1, 2).first()["quantile"] is None


def test_box_stats(spark):
    def box(vals):
        df = spark.createDataFrame([("US", float(v)) for v in vals], "marketplace string, rating double")
        return markets.market_box_stats(df).first()

    a = box([1, 4, 4, 4, 5, 5, 5])
    assert (a.q1, a.median, a.q3, a.whisker_low, a.whisker_high) == (4, 4, 5, 4, 5)
    b = box([1, 5, 5, 5, 5])
    assert (b.q1, b.q3, b.whisker_low, b.whisker_high) == (5, 5, 1, 5)


def test_exact_order_statistics_with_many_ties_and_groups(spark):
    import random

    rnd = random.Random(7)
    rows = [("g%d" % (i % 3), round(rnd.gauss(3, 1), 2)) for i in range(3000)] + [("g0", 3.0)] * 500
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n_values, r["quantile"]) for r in quantiles.lower_quantile(df, "v", 95, 100, ["g"]).collect()}
    for g in ("g0", "g1", "g2"):
        vals = sorted(v for k, v in rows if k == g)
        k = math.ceil(len(vals) * 95 / 100)
        assert got[g] == (len(vals), vals[k - 1])


def test_overlap_example(spark):
    rows = [("US", "P", 5, D(2003, 8, 19)), ("US", "P", 5, D(2005, 1, 1)),
            ("UK", "P", 5, D(2001, 3, 18)), ("UK", "P", 5, D(2002, 1, 1)), ("UK", "P", 5, D(2004, 10, 7))]
    df = spark.createDataFrame(rows, "marketplace string, product_id string, star_rating int, review_date date")
    assert markets.common_start_date(df).first().start_date == D(2003, 8, 19)
    prof = {r.marketplace: r for r in markets.overlap_product_profile(df).collect()}
    assert prof["US"].n_reviews == 2 and prof["US"].std_rating == 0
    assert prof["UK"].n_reviews == 1 and prof["UK"].std_rating is None


def _herding_input(spark, drop_one=False):
    us = [(5, D(2010, 1, 1)), (4, D(2010, 1, 1)), (3, D(2010, 1, 2)), (4, D(2010, 1, 3)),
          (5, D(2010, 1, 4)), (4, D(2010, 1, 5))]
    uk = [(2, D(2011, 1, 1)), (3, D(2011, 1, 2)), (3, D(2011, 1, 3)), (2, D(2011, 1, 4)),
          (4, D(2011, 1, 5)), (3, D(2011, 1, 6))]
    if drop_one:
        uk = uk[:-1]
    rows = [("US", "P", f"A{i}", r, d) for i, (r, d) in enumerate(us)] + \
           [("UK", "P", f"B{i}", r, d) for i, (r, d) in enumerate(uk)]
    return spark.createDataFrame(rows, "marketplace string, product_id string, review_id string, "
                                       "star_rating int, review_date date")


def test_first_day_tie_is_averaged(spark):
    d = herding.herding_diffs(_herding_input(spark)).collect()
    assert [(r.first_diff, r.avg_diff) for r in d] == [(2.5, 1.0)]
    assert herding.whole_first_diffs(herding.herding_diffs(_herding_input(spark))).count() == 0
    assert herding.herding_diffs(_herding_input(spark, drop_one=True)).count() == 0
    swapped = herding.herding_diffs(_herding_input(spark), "UK", "US").first()
    assert (swapped.first_diff, swapped.avg_diff) == (-2.5, -1.0)


def test_running_mean_skips_the_first_review(spark):
    rows = herding.running_mean_rating(_herding_input(spark)).where("marketplace = 'US'").orderBy("seq").collect()
    assert [r.seq for r in rows] == [2, 3, 4, 5, 6]
    assert [r.running_mean for r in rows] == pytest.approx([4, 3.5, 3.666667, 4, 4], abs=1e-6)


def test_trajectory_of_watched_products(spark, monkeypatch):
    reviews = _herding_input(spark)
    reviews = reviews.union(reviews.replace("P", "Q", "product_id").selectExpr("marketplace", "product_id", "review_id || 'Q'", "star_rating", "review_date"))
    watched = spark.createDataFrame([("P",), ("P",), ("unknown",)], "product_id string")
    want = {("US", s): (r, 2.5, 1.0) for s, r in zip(range(2, 7), [4, 3.5, 11 / 3, 4, 4])} | {
        ("UK", s): (r, 2.5, 1.0) for s, r in zip(range(2, 7), [3, 3, 8 / 3, 3, 3])}
    for few in (herding.FEW_PRODUCTS, 0):
        monkeypatch.setattr(herding, "FEW_PRODUCTS", few)
        rows = herding.herding_trajectory(reviews, herding.herding_diffs(reviews), watched).collect()
        assert {r.product_id for r in rows} == {"P"} and len(rows) == 10
        assert {(r.marketplace, r.seq): (pytest.approx(r.running_mean), r.first_diff, r.avg_diff) for r in rows} == want


def test_fade_numbers_only_products_with_a_gap(spark, monkeypatch):
    both = _herding_input(spark)

    def copy(product, market, day="review_date"):
        return both.where("marketplace = 'US'").selectExpr(f"{market} marketplace", f"{product} product_id", "review_id || hash(marketplace) id", "star_rating", f"{day} review_date")

    # One product is sold in one market only, one has no id; the first one has undated reviews and some in an unlisted market too.
    reviews = (both.union(copy("'Q'", "'US'")).union(copy("null", "'US'")).union(copy("null", "'UK'"))
               .union(copy("'P'", "'US'", "cast(null as date)")).union(copy("'P'", "'FR'")).union(copy("'P'", "null")))
    listed = spark.createDataFrame([("US", 1), ("UK", 2), ("FR", None)], "market_code string, list_pos int")
    numbered, number = [], herding._sequenced
    monkeypatch.setattr(herding, "_sequenced", lambda dated: numbered.append({tuple(r) for r in dated.select("marketplace", "product_id").collect()}) or number(dated))
    for few in (herding.FEW_PRODUCTS, 0):
        monkeypatch.setattr(herding, "FEW_PRODUCTS", few)
        rows = herding.herding_fade(reviews, listed).orderBy("from_review").collect()
        assert [tuple(r) for r in rows] == [("US", "UK", n, 1, None, None, None) for n in (1, 2, 4)]
        assert numbered.pop() == {("US", "P"), ("UK", "P")}


def test_regression_and_correlation_edge_cases(spark):
    planted = spark.createDataFrame([(-2.0, -1.0), (0.0, 0.0), (2.0, 1.0)], "first_diff double, avg_diff double")
    r = herding.herding_regression(planted).first()
    assert (r.slope, r.intercept, r.r) == (0.5, 0.0, 1.0)
    assert herding.herding_correlation(planted).first().r == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 0.0), (1.0, 2.0), (1.0, 3.0)], "first_diff double, avg_diff double")
    c = herding.herding_regression(const).first()
    assert c.slope is None and c.intercept is None and c.r is None and c.slope_se is None
    assert herding.herding_correlation(const).first().r is None


def test_over_correction_and_nulls(spark):
    rows = [("R1", "C", 5, D(2014, 1, 6)), ("R2", "C", 1, D(2015, 2, 10))]
    df = spark.createDataFrame(rows, "review_id string, customer_id string, star_rating int, review_date date")
    offs = correction.time_offsets(df)
    got = {(r.part, r.value): r.rating_offset for r in offs.collect()}
    assert sorted(set(got.values())) == [-2.0, 2.0]
    tc = {r.review_id: r.time_rating for r in correction.time_corrected_reviews(df, offs).collect()}
    assert tc == {"R1": -3.0, "R2": 9.0}
    nulls = spark.createDataFrame(
        [("R1", 5, D(2014, 1, 6)), ("R2", None, D(2014, 1, 6)), ("R3", 1, None)],
        "review_id string, star_rating int, review_date date")
    years = {r.year: r for r in profiles.rating_by_year(nulls).collect()}
    assert years[2014].n == 2 and years[2014].avg_rating == 5 and years[2014].std_rating is None
    assert None in years
    tc2 = {r.review_id: r.time_rating for r in correction.time_corrected_reviews(nulls, correction.time_offsets(nulls)).collect()}
    assert set(tc2) == {"R1", "R2"} and tc2["R2"] is None


def test_habit_correction_example(spark):
    corrected = spark.createDataFrame([("R1", "C", "P", 2, 1.9, 4, 4, "Y")],
                                      "review_id string, customer_id string, product_id string, raw_rating int, "
                                      "time_rating double, helpful_votes int, total_votes int, verified_purchase string")
    reviews = spark.createDataFrame([("C", 2), ("C", None)], "customer_id string, star_rating int")
    r = correction.habit_corrected_reviews(reviews, corrected, F.lit(4.0)).first()
    assert r.corrected_rating == pytest.approx(2.635759, abs=1e-6)


def test_clip_and_rescale(spark):
    p = spark.createDataFrame([("A", 5.0), ("B", 6.0), ("C", None)], "product_id string, corrected_rating double")
    clipped = {r.product_id: r.clipped_rating for r in correction.clip_product_ratings(p).collect()}
    assert clipped == {"A": 5.0, "B": 5.0, "C": None}
    low = {r.product_id: r.clipped_rating for r in correction.clip_product_ratings(p, hi=5.5, lo=5.2).collect()}
    assert low == {"A": 5.2, "B": 5.5, "C": None}
    rescaled = {r.product_id: (r.upper, r.rescaled_rating) for r in correction.rescale_product_ratings(p).collect()}
    assert rescaled["A"][0] == 6.0 and rescaled["A"][1] == pytest.approx(4.166667, abs=1e-6)
    assert rescaled["B"][1] == 5.0 and rescaled["C"][1] is None


def test_tracked_ids_match_exactly(spark):
    reviews = spark.createDataFrame([("0000000012", "R1", "t"), ("12", "R2", "u"), ("B00X", "R3", None)],
                                    "product_id string, review_id string, product_title string")
    tracked = spark.createDataFrame([("12",), (None,), ("12",), (" 12",)], "product_id string")
    titles = tracking.product_titles(reviews, tracking.tracked_ids(tracked)).collect()
    assert [(r.product_id, r.title) for r in titles] == [("12", "u")]


def test_corrected_products_filter_equals_filtered_run(spark, data_root):
    from starbias.plans import queries

    d = f"{data_root}/sf0.001"
    whole = {r.product_id: r for r in queries.corrected_product_ratings(spark, d).collect()}
    tracked = {r.product_id: r for r in queries.tracked_product_corrections(spark, d).collect()}
    for pid, row in tracked.items():
        assert row.corrected_rating == whole[pid].corrected_rating


def test_sql_views_and_title_profiles(spark):
    from starbias.sources import register_views

    rows = [("US", "P", "t1", 5, D(2003, 8, 19)), ("US", "P", "t2", 4, D(2005, 1, 1)),
            ("UK", "P", "u1", 3, D(2001, 3, 18)), ("UK", "Q", "u2", 2, D(2002, 1, 1))]
    df = spark.createDataFrame(rows, "marketplace string, product_id string, product_title string, "
                                     "star_rating int, review_date date")
    df = df.withColumn("review_id", F.monotonically_increasing_id().cast("string")) \
           .withColumn("customer_id", F.lit("C")).withColumn("helpful_votes", F.lit(0)) \
           .withColumn("total_votes", F.lit(0)).withColumn("verified_purchase", F.lit("Y"))
    register_views(spark, df, prefix="t_")
    assert spark.sql("SELECT count(*) AS n FROM t_time_corrected_reviews").first().n == 4
    assert spark.sql("SELECT count(*) AS n FROM t_time_offsets WHERE part = 'year'").first().n == 4
    pairs = markets.common_products(df, by_title=True).collect()
    assert sorted((r.a_title, r.b_title) for r in pairs) == [("t1", "u1"), ("t2", "u1")]
    assert markets.common_products(df).count() == 1


def test_capped_sample_keeps_rows_by_seeded_hash(spark):
    import hashlib

    from starbias.operators.sampling import capped_sample

    ids = [f"R{i:05d}" for i in range(400)]
    df = spark.createDataFrame([(i,) for i in ids], "review_id string").repartition(7)
    got = {r.review_id for r in capped_sample(df, cap=100, seed=123456).collect()}
    want = {i for i in ids
            if int(hashlib.md5(f"123456:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 100 / 400}
    assert got == want and 60 < len(got) < 140
    assert capped_sample(df, cap=1000).count() == 400


def test_sequence_and_running_mean_on_a_hot_day(spark):
    import random

    rnd = random.Random(3)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    ids = sorted({"R" + "".join(rnd.choice(alphabet) for _ in range(6)) for _ in range(400)})
    rows = [("US", "P", i, rnd.choice([1, 2, 3, 4, 5, None]), D(2015, 1, 1 + (k % 3 == 0)))
            for k, i in enumerate(ids)]
    df = spark.createDataFrame(rows, "marketplace string, product_id string, review_id string, "
                                     "star_rating int, review_date date")
    ordered = sorted(rows, key=lambda r: (r[4], r[2]))
    got = {r.review_id: (r.seq, r.running_mean) for r in herding.running_mean_rating(df).collect()}
    total, rated = 0, 0
    for seq, r in enumerate(ordered, start=1):
        if seq == 1:
            continue
        if r[3] is not None:
            total, rated = total + r[3], rated + 1
        want = total / rated if rated else None
        assert got[r[2]][0] == seq
        assert (got[r[2]][1] is None and want is None) or got[r[2]][1] == pytest.approx(want)


def test_approximate_box_and_rescale_stay_near_exact_ranks(spark):
    import random

    rnd = random.Random(11)
    vals = [round(rnd.uniform(1, 6), 3) for _ in range(2000)]
    prof = spark.createDataFrame([("US", v) for v in vals], "marketplace string, rating double")
    s = sorted(vals)
    approx = markets.market_box_stats(prof, exact=False).first()
    for p, got in ((0.25, approx.q1), (0.5, approx.median), (0.75, approx.q3)):
        rank = s.index(got) + 1
        assert abs(rank - p * len(s)) <= 0.01 * len(s) + 1
    products = spark.createDataFrame([(f"P{i}", v) for i, v in enumerate(vals)],
                                     "product_id string, corrected_rating double")
    upper = correction.rescale_product_ratings(products, exact=False).first().upper
    assert abs(s.index(upper) + 1 - 0.95 * len(s)) <= 0.01 * len(s) + 1


def test_ranks_over_ranges_are_gapless(spark):
    from starbias.operators.ranking import with_rank

    rows = [(i * 7919 % 101, i) for i in range(101)]
    ranked = with_rank(spark.createDataFrame(rows, "x int, y int").repartition(5), ["x"])
    assert sorted((r["x"], r["rank"]) for r in ranked.collect()) == [(i, i + 1) for i in range(101)]


def test_digits_before_a_line_break_are_no_rating(spark):
    from starbias.functions.parsing import parse_star_rating

    texts = spark.createDataFrame([("5",), (" 5 ",), ("5\n",), ("4.0",)], "t string")
    assert [r[0] for r in texts.select(parse_star_rating("t")).collect()] == [5, 5, None, None]


def test_loaders_keep_equal_file_names_apart(spark, scratch):
    from starbias.sources.tables import REVIEW_FILE_FIELDS
    from starbias.sources.tsv import load_categories, load_marketplaces

    # Two made-up files of one record each, with the same name in different folders.
    for market in ("US", "UK"):
        folder = os.path.join(scratch, market)
        os.makedirs(folder)
        with open(os.path.join(folder, "reviews.tsv"), "w") as f:
            f.write("\t".join(REVIEW_FILE_FIELDS) + "\n" + "\t".join([market] + ["1"] * 14) + "\n")
    files = {m: f"{scratch}/{m}/reviews.tsv" for m in ("US", "UK")}
    assert {(r["market"], r["marketplace"]) for r in load_marketplaces(spark, files).collect()} == {("US", "US"), ("UK", "UK")}
    folders = {m: [f"{scratch}/{m}"] for m in ("US", "UK")}
    assert {(r["category_key"], r["marketplace"]) for r in load_categories(spark, folders).collect()} == {("US", "US"), ("UK", "UK")}


def test_heavy_reviewers_are_split_in_the_habit_join(spark):
    """With low limits and no broadcasts, adaptive execution reports the join as skewed."""
    low = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        # One made-up reviewer wrote half of all reviews.
        reviews = spark.range(0, 40_000, 1, 8).select(
            F.when(F.col("id") % 2 == 0, "busy").otherwise(F.col("id").cast("string")).alias("customer_id"),
            F.lit(4).alias("star_rating"), F.rand(1).alias("time_rating"), F.lit(1).alias("helpful_votes"),
            F.lit(2).alias("total_votes"), F.lit("Y").alias("verified_purchase"))
        df = correction.habit_corrected_reviews(reviews, reviews, F.lit(4.0))
        assert len(df.collect()) == 40_000
        assert "skew=true" in df._jdf.queryExecution().executedPlan().treeString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
