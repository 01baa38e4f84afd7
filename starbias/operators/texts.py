"""What a review's own words tell: the language it is written in and the stars it suggests.

Both models are learnt from the reviews at hand. Words may be of any language or invented, so no
dictionary is involved. Texts become hashed features of a fixed width, which bounds the models
however many reviews and words there are.
"""

from __future__ import annotations

import html
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starbias.session import materialize

# Any character but white space, in every script.
VISIBLE = r"(?U)\S"
LETTER_GROUPS = 1 << 16
WORDS = 1 << 18
# Products are dealt into so many parts; each part's reviews are rated by what the others teach.
PARTS = 4
# A word's weight is drawn to zero as if so many reviews with it had an average rating.
PRIOR_REVIEWS = 80


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Lower-case text without markup, each accented letter one character."""
    return texts.map(lambda t: f" {unicodedata.normalize('NFC', html.unescape(t)).lower()} ")


def _three_letters(text: Column) -> Column:
    """All runs of three characters. Digits, punctuation and markup tags count as spaces."""
    letters = F.split(F.regexp_replace(text, r"<[^<>]*>|[^\p{L}\p{M}]+", " "), "")
    after = [F.slice(letters, k, F.size(letters)) for k in (2, 3)]
    return F.transform(F.arrays_zip(letters.alias("a"), after[0].alias("b"), after[1].alias("c")), lambda x: F.concat_ws("", x["a"], x["b"], x["c"]))


def review_languages(reviews: DataFrame, markets: DataFrame) -> DataFrame:
    """(review_id, marketplace, product_id, star_rating, language) of reviews with a body.

    Runs of three letters tell the languages apart. At first every review counts as written in its
    market's language; the model learnt from that corrects those labels and is learnt again.
    All languages weigh the same, however many reviews they have. A body without letters, or of a
    single market language, gets the likeliest one; ``language`` is never null.
    """
    spoken = markets.where(F.col("language").isNotNull()).groupBy(F.col("market_code").alias("marketplace")).agg(
        F.min("language").alias("language"))
    body = reviews.where(F.col("review_body").rlike(VISIBLE)).select(
        "review_id", "marketplace", "product_id", "star_rating", _three_letters(plain_text("review_body")).alias("_letters"))
    counted = HashingTF(numFeatures=LETTER_GROUPS, inputCol="_letters", outputCol="_features").transform(body)
    rows = materialize(counted.drop("_letters").join(F.broadcast(spoken), "marketplace", "left"))
    columns = ["review_id", "marketplace", "product_id", "star_rating", "language"]
    for _ in range(2):
        # One row per language of the market list.
        counts = {r["language"]: r["count"] for r in rows.where("language is not null").groupBy("language").count().collect()}
        names = sorted(counts)
        if len(names) < 2:
            only = names or [r["language"] for r in spoken.agg(F.min("language").alias("language")).collect()]
            return rows.withColumn("language", F.lit(only[0]).cast("string")).select(*columns)
        number = F.array_position(F.array(*map(F.lit, names)), F.col("language")) - 1
        weight = F.element_at(F.array(*[F.lit(sum(counts.values()) / counts[n]) for n in names]), (number + 1).cast("int"))
        learnt = rows.where("language is not null").select("_features", number.cast("double").alias("label"), weight.alias("weight"))
        model = NaiveBayes(featuresCol="_features", weightCol="weight").fit(learnt)
        found = F.element_at(F.array(*map(F.lit, names)), (F.col("prediction") + 1).cast("int"))
        # The features are many times as large as the reviews, so they aren't stored again.
        rows = model.transform(rows).withColumn("language", found).select(*columns, "_features")
    return materialize(rows.select(*columns))


def language_effect(languages: DataFrame) -> DataFrame:
    """``languages`` with ``rating_gap``: the rating minus the mean of the ratings that the same
    product got in the same market in other languages. Null without such ratings."""
    key = ["marketplace", "product_id"]
    sums = languages.where(F.col("marketplace").isNotNull()).groupBy(*key, "language").agg(
        F.coalesce(F.sum("star_rating"), F.lit(0)).alias("_sum"), F.count("star_rating").alias("_n"))
    product = Window.partitionBy(*key)
    # Checkpointed, so that adaptive execution can split a best-seller's reviews in the join.
    others = materialize(sums.select(*key, "language", F.try_divide(
        F.sum("_sum").over(product) - F.col("_sum"), F.sum("_n").over(product) - F.col("_n")).alias("_others")))
    return languages.join(others, [*key, "language"], "left").select(
        "review_id", *key, "language", "star_rating", (F.col("star_rating") - F.col("_others")).alias("rating_gap"))


def language_summary(effect: DataFrame) -> DataFrame:
    """Reviews and mean rating gap per market and language."""
    return effect.groupBy("marketplace", "language").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating_gap").alias("rating_gap"))


def text_ratings(reviews: DataFrame) -> DataFrame:
    """(review_id, product_id, star_rating, text_rating) of reviews with a headline or body.

    ``text_rating`` is what a linear model of the words expects, learnt from rated reviews of
    other products only: a product's own ratings never reach its text ratings. If all rated
    products share a part, each gets the mean rating of the others, or null without others.
    """
    headline, body = (F.lower(F.coalesce(c, F.lit(""))) for c in ("review_headline", "review_body"))
    # Length tells as well: unhappy reviewers write more. One feature for each half power of two.
    length = F.floor(2 * F.log2(F.length(body) + 1)).cast("string")
    words = F.concat(F.array(F.concat(F.lit("whole "), headline), F.concat(F.lit("length "), length)),
                     F.transform(F.split(headline, r"\s+"), lambda w: F.concat(F.lit("headline "), w)), F.split(body, r"\s+"))
    texts = reviews.where(F.concat(headline, body).rlike(VISIBLE)).select(
        "review_id", "product_id", "star_rating", F.pmod(F.xxhash64("product_id"), F.lit(PARTS)).alias("_part"), words.alias("_words"))
    rows = materialize(HashingTF(binary=True, numFeatures=WORDS, inputCol="_words", outputCol="_features").transform(texts).drop("_words"))
    rated = rows.where(F.col("star_rating").isNotNull())
    counts = {r["_part"]: r["count"] for r in rated.groupBy("_part").count().collect()}
    results = []
    for part in range(PARTS):
        own, n = rows.where(F.col("_part") == part), sum(counts.values()) - counts.get(part, 0)
        if n:
            model = LinearRegression(featuresCol="_features", labelCol="star_rating", predictionCol="text_rating", solver="l-bfgs",
                                     standardization=False, regParam=PRIOR_REVIEWS / n, maxIter=15).fit(rated.where(F.col("_part") != part))
            own = model.transform(own)
        else:
            own = _mean_of_others(own)
        results.append(own.select("review_id", "product_id", "star_rating",
                                  F.when(F.col("text_rating").isNotNull(), F.greatest(F.lit(1.0), F.least(F.lit(5.0), "text_rating"))).alias("text_rating")))
    return reduce(DataFrame.unionByName, results)


def _mean_of_others(rows: DataFrame) -> DataFrame:
    """``rows`` with ``text_rating``, the mean rating of all other products."""
    products = materialize(rows.groupBy("product_id").agg(
        F.coalesce(F.sum("star_rating"), F.lit(0)).alias("_sum"), F.count("star_rating").alias("_n")))
    total, n = products.agg(F.coalesce(F.sum("_sum"), F.lit(0)), F.coalesce(F.sum("_n"), F.lit(0))).first()
    return rows.join(products, "product_id").withColumn("text_rating", F.try_divide(F.lit(total) - F.col("_sum"), F.lit(n) - F.col("_n")))


def text_summary(ratings: DataFrame) -> DataFrame:
    """Each product's mean rating beside the mean its texts suggest."""
    return ratings.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("star_rating").alias("star_rating"), F.avg("text_rating").alias("text_rating"))
