"""Source mixing: targets by hand, and documents taken up to them."""

from pyspark.sql import functions as F

from starbias.llm import mixing


def sizes(df):
    out = {}
    for r in df.collect():
        own = out.setdefault(r.source, [0, r.source_size, r.target, 0])
        own[0] += r.size
        own[3] += r.taken
    return out


def test_targets_share_what_small_sources_cannot_give(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 190), (None, 100), ("e", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources, (5, 2, 1), 3).collect()}
    # 1300 words by weights 5, 2, 1, 5 (e) and 2 (null): a stops at 30, e at 0; 1270 go to 2, 1 and 2,
    # null stops at 300, and 970 go to 2 and 1: c stops at 570 only above that.
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 30, "b": round(970 * 2 / 3, 6), "c": round(970 / 3, 6), None: 300, "e": 0}


def test_documents_are_taken_up_to_the_targets(spark):
    # Half of all rows are from one source; some texts and sources are null or repeat.
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 9 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.when(F.col("id") % 50 == 1, None).otherwise(F.repeat(F.lit("a b\tc "), (F.col("id") % 20).cast("int"))).alias("text"), F.lit("x").alias("size"))
    got = mixing.mix_sources(docs, (5, 2, 1))
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == 6000 and all(r["size"] == (0 if i % 50 == 1 else i % 20 * 2) for i, r in rows.items())
    assert all(r.taken == r["size"] * r.repeats and r.repeats <= 3 for r in rows.values())
    by_source = sizes(got.join(docs.select("doc_id", "source"), "doc_id"))
    assert len(by_source) == 7 and None in by_source
    for size, stated, target, taken in by_source.values():
        assert size == stated and abs(taken - target) <= 20
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(7), (5, 2, 1)).collect()}
    assert again == {i: r.taken for i, r in rows.items()}


def test_a_larger_budget_only_adds_documents(spark):
    docs = spark.range(3000).select(F.lit("a").alias("source"), F.lit(7).cast("long").alias("size"), (F.abs(F.xxhash64("id")) % 2 ** 40).alias("hash"))
    last = -1
    for budget in (1.0, 700.0, 10_500.0, 21_000.0):
        budgets = spark.createDataFrame([("a", budget)], "source string, budget double")
        threshold = mixing.budget_thresholds(docs, budgets).first().threshold
        assert abs(docs.where(F.col("hash") < threshold).count() * 7 - budget) <= 3.5 and threshold > last
        last = threshold


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert mixing.mix_sources(empty, (5, 2, 1)).count() == 0
    assert [(r.taken, r.target) for r in mixing.mix_sources(blank, (5, 2, 1)).collect()] == [(0, 0), (0, 0)]
