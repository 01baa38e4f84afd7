"""Curation of delivered review records: typing, latest versions, quarantine and audits.

The export re-delivers reviews: exact copies, and re-exports of a ``review_id`` with a
later ``ingested_at`` carrying newer votes, text or rating. The curated review table
holds one typed row per ``review_id``: its newest delivered version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starbias.functions.parsing import (
    category_from_file,
    market_from_file,
    parse_review_date,
    parse_star_rating,
    parse_vote_count,
)
from starbias.sources.tables import REVIEW_FILE_FIELDS

TYPED_COLUMNS = [
    "marketplace", "category", "customer_id", "review_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes", "total_votes",
    "vine", "verified_purchase", "review_headline", "review_body", "review_date",
    "source_file", "ingested_at",
]

# Raw fields that are parsed, in the order a quarantine lists them.
PARSED_FIELDS = ("star_rating", "helpful_votes", "total_votes", "review_date")

_PARSERS = {
    "star_rating": parse_star_rating,
    "helpful_votes": parse_vote_count,
    "total_votes": parse_vote_count,
    "review_date": parse_review_date,
}


def latest_versions(raw: DataFrame) -> DataFrame:
    """One delivered record per ``review_id``: the one with the greatest ``ingested_at``.

    One shuffle on ``review_id``; exact copies collapse because equal
    (``review_id``, ``ingested_at``) records are identical. Columns that later steps do
    not read are pruned below the window by Catalyst.
    """
    w = Window.partitionBy("review_id").orderBy(F.col("ingested_at").desc())
    return (raw.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def type_records(records: DataFrame) -> DataFrame:
    """Parse ratings, votes and dates; take market and category from the file name."""
    return records.select(
        F.coalesce(F.col("marketplace"), market_from_file("source_file")).alias("marketplace"),
        category_from_file("source_file").alias("category"),
        "customer_id", "review_id", "product_id", "product_parent", "product_title",
        "product_category",
        parse_star_rating("star_rating").alias("star_rating"),
        parse_vote_count("helpful_votes").alias("helpful_votes"),
        parse_vote_count("total_votes").alias("total_votes"),
        "vine", "verified_purchase", "review_headline", "review_body",
        parse_review_date("review_date").alias("review_date"),
        "source_file", "ingested_at",
    )


def typed_reviews(raw: DataFrame) -> DataFrame:
    """The curated review table: one typed row per review, newest version."""
    return type_records(latest_versions(raw))


def bad_field_flags(records: DataFrame) -> dict[str, F.Column]:
    """Per parsed field, whether its text is present but unreadable."""
    return {name: F.col(name).isNotNull() & parser(name).isNull()
            for name, parser in _PARSERS.items()}


def quarantine_bad_reviews(raw: DataFrame) -> DataFrame:
    """Records whose rating, vote or date text cannot be read, with the fields at fault.

    Bad records are rare, so they are filtered before exact repeats are collapsed: the
    shuffle of the de-duplication only sees the quarantine, not the whole table.
    """
    flags = bad_field_flags(raw)
    any_bad = flags["star_rating"] | flags["helpful_votes"] | flags["total_votes"] | flags["review_date"]
    bad = raw.where(any_bad).select(
        "review_id", "ingested_at", "source_file",
        F.array_compact(F.array(*[F.when(flags[name], F.lit(name)) for name in PARSED_FIELDS]))
        .alias("bad_fields"),
        *PARSED_FIELDS,
    )
    return bad.dropDuplicates(["review_id", "ingested_at"])


UPSERTED_FIELDS = ["star_rating", "helpful_votes", "total_votes", "review_body"]


def upsert_latest_reviews(raw: DataFrame) -> DataFrame:
    """Deliveries merged by ``review_id``: the newest version wins.

    The result is the same whatever order the records are merged in: it is the latest
    version per key, its first delivery time and how many distinct versions were seen.
    Built from aggregates only: exact copies collapse map-side in the first aggregate
    (by ``review_id`` and ``ingested_at``) and each review's versions combine map-side in
    the second, so a review delivered millions of times never fills one task.
    """
    per_review = delivered_versions(raw).groupBy("review_id").agg(
        F.max_by(F.struct("ingested_at", *UPSERTED_FIELDS), "ingested_at").alias("_latest"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).alias("n_versions"))
    return per_review.select(
        "review_id",
        parse_star_rating("_latest.star_rating").alias("star_rating"),
        parse_vote_count("_latest.helpful_votes").alias("helpful_votes"),
        parse_vote_count("_latest.total_votes").alias("total_votes"),
        F.col("_latest.review_body").alias("review_body"),
        F.col("_latest.ingested_at").alias("ingested_at"),
        "first_ingested_at", "n_versions",
    )


def delivered_versions(raw: DataFrame) -> DataFrame:
    """Each delivered version once, with the fields that an upsert replaces."""
    # Equal (review_id, ingested_at) records are identical: any one stands for them.
    return raw.groupBy("review_id", "ingested_at").agg(*[F.max(c).alias(c) for c in UPSERTED_FIELDS])


def duplicate_review_audit(raw: DataFrame) -> DataFrame:
    """Per delivered file: records, exact repeats, distinct reviews and re-exported reviews.

    Exact repeats are counted by (``review_id``, ``ingested_at``), which identifies a
    record. Copies collapse map-side in the first aggregate; whether a review was
    re-exported is one more aggregate over its distinct versions, joined back on the
    review key, so neither hot files nor hot reviews gather in one task.
    """
    per_version = raw.groupBy("source_file", "review_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("_records"))
    reexported = per_version.groupBy("review_id").agg(
        (F.min("ingested_at") < F.max("ingested_at")).alias("_reexported"))
    per_review = (per_version.join(reexported, "review_id", "inner")
                  .groupBy("source_file", "review_id").agg(
                      F.sum("_records").alias("_records"),
                      F.count(F.lit(1)).alias("_distinct"),
                      F.max("_reexported").alias("_reexported")))
    out = per_review.groupBy("source_file").agg(
        F.sum("_records").cast("bigint").alias("n_records"),
        F.sum("_distinct").cast("bigint").alias("n_distinct_records"),
        F.count(F.lit(1)).alias("n_review_ids"),
        F.count_if(F.col("_reexported")).alias("n_reexported"),
    )
    return out.select(
        "source_file", "n_records", "n_distinct_records",
        (F.col("n_records") - F.col("n_distinct_records")).alias("n_exact_repeats"),
        "n_review_ids", "n_reexported",
    )


def source_file_inventory(raw: DataFrame) -> DataFrame:
    """Per delivered file: market, category and shard from its name, size and period."""
    from starbias.functions.parsing import category_label, shard_from_file

    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_if(F.col("marketplace").isNotNull()
                   & (F.col("marketplace") != market_from_file("source_file"))).alias("n_market_mismatch"),
        F.count_if(F.col("marketplace").isNull()).alias("n_null_market"),
    )
    category_part = F.regexp_extract("source_file", r"^reviews_[^_]+_(.*)\.tsv\.gz$", 1)
    return per_file.select(
        "source_file",
        market_from_file("source_file").alias("market"),
        category_label(category_part).alias("category_label"),
        shard_from_file("source_file").alias("shard"),
        "n_records", "first_ingested_at", "last_ingested_at", "n_market_mismatch",
        "n_null_market",
    )


def review_revisions(raw: DataFrame) -> DataFrame:
    """Every delivered version of each review, until when it was valid and what it changed.

    ``changed_fields`` lists the fields whose delivered text differs from the version before.
    Exact repeats are dropped before versions are put in order.
    """
    versions = raw.select(*REVIEW_FILE_FIELDS, "ingested_at").dropDuplicates(["review_id", "ingested_at"])
    order = Window.partitionBy("review_id").orderBy("ingested_at")
    rows = versions.select("*", F.row_number().over(order).alias("version"), F.lead("ingested_at").over(order).alias("valid_to"),
                           F.lag(F.struct(*REVIEW_FILE_FIELDS)).over(order).alias("_before"))
    changed = F.array_compact(F.array(*[
        F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in REVIEW_FILE_FIELDS]))
    return rows.select("review_id", "ingested_at", "version", "valid_to", parse_star_rating("star_rating").alias("star_rating"),
                       *[parse_vote_count(c).alias(c) for c in ("helpful_votes", "total_votes")], changed.alias("changed_fields"))
