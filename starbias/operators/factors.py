"""What else moves a rating: all factors weighed together, within products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = {
    "year": F.year,
    "verified": lambda _: F.coalesce((F.col("verified_purchase") == "Y").cast("int"), F.lit(0)),
    "title_length": lambda _: F.coalesce(F.char_length("review_headline"), F.lit(0)),
    "body_length": lambda _: F.coalesce(F.char_length("review_body"), F.lit(0)),
    "helpful_votes": lambda _: F.coalesce("helpful_votes", F.lit(0)),
    "total_votes": lambda _: F.coalesce("total_votes", F.lit(0)),
}


def rating_factor_model(reviews: DataFrame) -> DataFrame:
    """Least-squares weights of six factors on the rating, each taken as it differs within a product.

    One aggregation gathers the products' centred sums of squares and products; what reaches
    the caller's process is one row of 30 sums, from which the six weights are solved.
    ``effect`` is the change in stars for a typical deviation of the factor. Without a unique fit
    the weights are null.
    """
    rows = reviews.where(F.col("star_rating").isNotNull() & F.col("review_date").isNotNull()).select(
        "product_id", F.col("star_rating").cast("double").alias("rating"),
        *[factor("review_date").cast("double").alias(name) for name, factor in FACTORS.items()])
    names = ["rating", *FACTORS]
    cells = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    products = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), *[
        (F.covar_pop(names[i], names[j]) * F.count(F.lit(1))).alias(f"s{i}{j}") for i, j in cells])
    n, p, *sums = products.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), *[
        F.coalesce(F.sum(f"s{i}{j}"), F.lit(0.0)) for i, j in cells]).first()
    s = np.zeros((len(names), len(names)))
    for (i, j), value in zip(cells, sums):
        s[i, j] = s[j, i] = value
    scale = np.sqrt(np.diag(s)[1:])
    result = [(name, None, None, None, n) for name in FACTORS]
    if (scale > 1e-6).all():
        alike = s[1:, 1:] / np.outer(scale, scale)
        if np.linalg.eigvalsh(alike)[0] > 1e-10:
            weights = np.linalg.solve(alike, s[1:, 0] / scale) / scale
            free = n - p - len(FACTORS)
            left = max(s[0, 0] - weights @ s[1:, 0], 0.0)
            errors = np.sqrt(left / free * np.diag(np.linalg.inv(alike))) / scale if free >= 1 else [None] * len(FACTORS)
            result = [(name, float(w), None if e is None else float(e), float(w * d / np.sqrt(n - p)), n)
                      for name, w, e, d in zip(FACTORS, weights, errors, scale)]
    return reviews.sparkSession.createDataFrame(result, "factor string, coefficient double, std_error double, effect double, n long")
