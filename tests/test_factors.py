"""The factor model against an ordinary least-squares fit of the same rows."""

import datetime as dt

import numpy as np

from starbias.operators.factors import rating_factor_model

SCHEMA = ("product_id string, star_rating int, review_date date, verified_purchase string, review_headline string, "
          "review_body string, helpful_votes int, total_votes int")


def _rows(n: int) -> list[tuple]:
    rng = np.random.default_rng(5)
    return [(f"p{rng.integers(6)}", int(rng.integers(1, 6)), dt.date(2000 + int(rng.integers(9)), 1, 2), "YN"[rng.integers(2)],
             "x" * int(rng.integers(20)), "y" * int(rng.integers(90)), int(rng.integers(9)), int(rng.integers(30))) for _ in range(n)]


def test_weights_equal_a_fit_with_product_effects(spark):
    rows = _rows(200)
    found = {r.factor: r for r in rating_factor_model(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = np.array([[r[2].year, r[3] == "Y", len(r[4]), len(r[5]), r[6], r[7]] for r in rows], float)
    y, product = np.array([float(r[1]) for r in rows]), np.array([r[0] for r in rows])
    for p in set(product):
        x[product == p] -= x[product == p].mean(axis=0)
        y[product == p] -= y[product == p].mean()
    weights, left, *_ = np.linalg.lstsq(x, y, rcond=None)
    free = len(rows) - len(set(product))
    errors = np.sqrt(left[0] / (free - 6) * np.diag(np.linalg.inv(x.T @ x)))
    effects = weights * np.sqrt((x ** 2).sum(axis=0) / free)
    names = ["year", "verified", "title_length", "body_length", "helpful_votes", "total_votes"]
    for name, *expected in zip(names, weights, errors, effects):
        assert np.allclose([found[name].coefficient, found[name].std_error, found[name].effect], expected)
        assert found[name].n == 200


def test_without_a_unique_fit_weights_are_null(spark):
    for rows in ([], _rows(1), [(*r[:6], 3, r[7]) for r in _rows(50)]):
        found = rating_factor_model(spark.createDataFrame(rows, SCHEMA)).collect()
        assert len(found) == 6
        assert all((r.coefficient, r.std_error, r.effect, r.n) == (None, None, None, len(rows)) for r in found)
