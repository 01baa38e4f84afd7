"""Languages and text ratings on made-up reviews whose words follow known rules."""

import datetime as dt
import random
import unicodedata

import pytest

from starbias.operators import herding, texts

SCHEMA = "review_id string, marketplace string, product_id string, star_rating int, review_headline string, review_body string"
SYLLABLES = {"en": "ous ly er the ing wh", "de": "ü sch ö keit ach zu", "ja": "ら と ト が 良 し"}
MARKETS = [("US", "en"), ("UK", "en"), ("DE", "de"), ("JP", "ja"), ("XX", None)]


def _words(rng, language, n=12):
    return " ".join("".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n))


def test_languages_are_told_by_the_text(spark):
    rng = random.Random(1)
    rows, want = [], {}
    for i in range(400):
        market, own = rng.choice(MARKETS[:4])
        want[str(i)] = language = own if rng.random() < 0.85 else rng.choice(list(SYLLABLES))
        rows.append((str(i), market, f"p{i % 3}", rng.randrange(1, 6), "", _words(rng, language)))
    accents = _words(rng, "de")
    rows += [(name, None, "p0", 3, "", unicodedata.normalize(name, accents)) for name in ("NFC", "NFD")]
    rows += [("digits", "US", "p0", 3, "", "10 / 10"), ("blank", "US", "p0", 3, "", " \n"), ("none", "US", "p0", 3, "", None)]
    markets = spark.createDataFrame(MARKETS, "market_code string, language string")
    found = texts.review_languages(spark.createDataFrame(rows, SCHEMA), markets)
    got = {r.review_id: r.language for r in found.collect()}
    assert got.pop("digits") in SYLLABLES and got == want | {"NFC": "de", "NFD": "de"}
    single = texts.review_languages(spark.createDataFrame(rows[:5], SCHEMA), markets.where("language = 'ja'"))
    assert {r.language for r in single.collect()} == {"ja"}
    assert texts.review_languages(spark.createDataFrame([], SCHEMA), markets).count() == 0


def test_letter_features_are_stored_once(spark, monkeypatch):
    stored, materialize = [], texts.materialize
    monkeypatch.setattr(texts, "materialize", lambda df: stored.append("_features" in df.columns) or materialize(df))
    rng = random.Random(3)
    rows = [(str(i), m, "p", 3, "", _words(rng, own)) for i, (m, own) in enumerate(MARKETS[:4] * 5)]
    markets = spark.createDataFrame(MARKETS, "market_code string, language string")
    assert texts.review_languages(spark.createDataFrame(rows, SCHEMA), markets).count() == 20 and sum(stored) == 1


def test_rating_gap_compares_languages_of_one_product_and_market(spark):
    rows = [("a", "US", "p", 5, "en"), ("b", "US", "p", 4, "en"), ("c", "US", "p", 1, "de"), ("d", "US", "p", 2, "ja"),
            ("e", "US", "p", None, "de"), ("f", "DE", "p", 3, "de"), ("g", None, "p", 3, "de"), ("h", None, "p", 1, "en")]
    languages = spark.createDataFrame(rows, "review_id string, marketplace string, product_id string, star_rating int, language string")
    effect = texts.language_effect(languages)
    got = {r.review_id: r.rating_gap for r in effect.collect()}
    assert got == {"a": 3.5, "b": 2.5, "c": 1 - 11 / 3, "d": 2 - 10 / 3, "e": None, "f": None, "g": None, "h": None}
    summary = {(r.marketplace, r.language): (r.n_reviews, r.rating_gap) for r in texts.language_summary(effect).collect()}
    assert summary["US", "en"] == (2, 3.0) and summary["US", "de"] == (2, 1 - 11 / 3) and summary["DE", "de"] == (1, None)


def test_words_of_other_products_rate_a_text(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        good = rng.random() < 0.5
        rows.append((str(i), "US", f"p{i % 20}", 5 if good else 1, "fine" if good else "broken", _words(rng, "en", 3)))
    rows += [("same1", "US", "p1", 1, "fine", "works"), ("same2", "UK", "p1", None, "fine", "works"), ("blank", "US", "p1", 1, " ", None)]

    def rate(some):
        return {r.review_id: r.text_rating for r in texts.text_ratings(spark.createDataFrame(some, SCHEMA)).collect()}

    got = rate(rows)
    assert "blank" not in got and got["same1"] == got["same2"] > 3.5
    assert all((got[r[0]] > 3) == (r[4] == "fine") for r in rows[:1500])
    # Reversing one product's own ratings leaves its text ratings as they are.
    other = rate([(*r[:3], 6 - r[3] if r[3] and r[2] == "p1" else r[3], *r[4:]) for r in rows])
    assert all(other[r[0]] == pytest.approx(got[r[0]], abs=1e-9) for r in rows[:-1] if r[2] == "p1")


def test_text_ratings_of_few_products(spark):
    def rate(*rows):
        made = [(str(i), "US", p, s, "fine", None) for i, (p, s) in enumerate(rows)]
        return [r.text_rating for r in texts.text_ratings(spark.createDataFrame(made, SCHEMA)).orderBy("review_id").collect()]

    assert rate() == [] and rate(("p", 4), ("p", None)) == [None, None]
    for other in "qrstuv":  # Some of these share the first product's part, some don't.
        assert rate(("p", 4), (other, 2), (other, None)) == pytest.approx([2, 4, 4])


def test_the_first_gap_fades(spark):
    day, rows = dt.date(2014, 1, 1), []

    def add(market, product, *ratings):
        rows.extend((f"{market}{product}{i}", market, product, s, day + dt.timedelta(days=i)) for i, s in enumerate(ratings))

    # First-day gaps 2 and 0; gaps at stage 1: 2 and 0, at stage 2: 1 and 0, at stage 4: 0 and 0.
    add("US", "p", 5, 5, None, 4, 4, 3, 3)
    add("UK", "p", 3, 3, 3, 3, 3, None, 3)
    add("US", "q", 4, 4, 4, 4, 4, 4)
    add("UK", "q", 4, 4, 4, 4, 4, 4)
    reviews = spark.createDataFrame(rows, "review_id string, marketplace string, product_id string, star_rating int, review_date date")
    markets = spark.createDataFrame([("US", 1), ("UK", 2), ("CA", None)], "market_code string, list_pos int")
    got = {r.from_review: tuple(r)[:2] + tuple(r)[3:] for r in herding.herding_fade(reviews, markets, lo=5).collect()}
    assert got == {1: ("US", "UK", 2, 1.0, 1.0, 1.0), 2: ("US", "UK", 2, 0.5, 1.0, 1.0), 4: ("US", "UK", 2, 0.0, 1.0, None)}
