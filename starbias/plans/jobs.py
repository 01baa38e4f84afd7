"""End-to-end batch jobs: ingest, reports and the full correction run.

Jobs write their outputs as Parquet folders below an output root and replace them on
a rerun (never append). Each returns a DataFrame read back from what it wrote, so the
caller sees exactly the published table. Later steps read earlier steps' written
tables, which cuts the lineage between steps: a lost executor recomputes one step,
never the whole chain.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starbias.operators import correction, curation, herding, markets, profiles, texts
from starbias.session import output_dir
from starbias.sources.sinks import write_report
from starbias.sources.tables import load_table, read_review_rows

CURATED_SCHEMA = T.StructType([
    T.StructField("marketplace", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("customer_id", T.StringType()), T.StructField("review_id", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("product_parent", T.StringType()),
    T.StructField("product_title", T.StringType()), T.StructField("product_category", T.StringType()),
    T.StructField("star_rating", T.IntegerType()), T.StructField("helpful_votes", T.IntegerType()),
    T.StructField("total_votes", T.IntegerType()), T.StructField("vine", T.StringType()),
    T.StructField("verified_purchase", T.StringType()), T.StructField("review_headline", T.StringType()),
    T.StructField("review_body", T.StringType()), T.StructField("review_date", T.DateType()),
    T.StructField("source_file", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType()),
])

CURATED_PARTITIONS = ("marketplace", "category")


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated review table at ``path`` in its published column order."""
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*curation.TYPED_COLUMNS)


def ingest_records(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Validate, type and de-duplicate delivered records; write curated table and quarantine.

    ``<out_root>/quarantine`` holds records with unreadable fields; ``<out_root>/curated``
    the newest version of every review, partitioned by market and category.
    """
    write_report(curation.quarantine_bad_reviews(raw), f"{out_root}/quarantine")
    write_report(curation.typed_reviews(raw), f"{out_root}/curated", CURATED_PARTITIONS)
    return read_curated(spark, f"{out_root}/curated")


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered review records of ``data_dir`` into the curated table."""
    out_root = output_dir(spark, "ingest", data_dir)
    return ingest_records(spark, read_review_rows(spark, data_dir), out_root)


def merge_deliveries(raw: DataFrame, store: str) -> DataFrame:
    """Merge delivered records into the table of review versions at ``store``; returns its reviews.

    Only versions that the table lacks are appended, so merging records again, in another order
    or after a failure changes nothing. The result holds the newest version of every review.
    """
    spark, versions = raw.sparkSession, curation.delivered_versions(raw)
    spark.createDataFrame([], versions.schema).write.mode("ignore").parquet(store)
    known = spark.read.schema(versions.schema).parquet(store).select(F.col("review_id").alias("_id"), F.col("ingested_at").alias("_at"))
    same = F.col("review_id").eqNullSafe(F.col("_id")) & F.col("ingested_at").eqNullSafe(F.col("_at"))
    versions.join(known, same, "left_anti").write.mode("append").parquet(store)
    return curation.upsert_latest_reviews(spark.read.schema(versions.schema).parquet(store))


def upsert_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries merged into a new table: newest votes, rating and text, first delivery and version count."""
    store = output_dir(spark, f"versions-{uuid.uuid4().hex[:8]}", data_dir)
    return merge_deliveries(read_review_rows(spark, data_dir), store)


def _published(report: DataFrame, path: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Write ``report`` with one folder per value of ``partition_by``; returns it as written."""
    write_report(report, path, partition_by)
    return report.sparkSession.read.schema(report.schema).parquet(path).select(*report.columns)


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating profiles of every category (see ``profiles.category_report``)."""
    from starbias.plans.queries import typed

    report = profiles.category_report(typed(spark, data_dir))
    return _published(report, f"{output_dir(spark, 'reports', data_dir)}/category_report", ("category", "analysis"))


def market_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-mean distributions of every listed market pair over its shared period."""
    from starbias.plans.queries import typed

    report = markets.market_pair_report(typed(spark, data_dir), load_table(spark, data_dir, "marketplaces"))
    return _published(report, f"{output_dir(spark, 'reports', data_dir)}/market_pair_report", ("market_a", "market_b"))


def title_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market pair comparison with products told apart by id and title."""
    from starbias.plans.queries import typed

    report = markets.title_market_report(typed(spark, data_dir), load_table(spark, data_dir, "marketplaces"))
    return _published(report, f"{output_dir(spark, 'reports', data_dir)}/title_market_report", ("market_a", "market_b"))


def language_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review's language and how its rating differs from those in other languages.

    Writes ``reviews``, which it returns, and ``summary`` (per market and language) to a new folder.
    """
    from starbias.plans.queries import typed

    out_root = output_dir(spark, f"language_effect-{uuid.uuid4().hex[:8]}", data_dir)
    found = texts.review_languages(typed(spark, data_dir), load_table(spark, data_dir, "marketplaces"))
    write_report(texts.language_effect(found), f"{out_root}/reviews")
    effect = spark.read.parquet(f"{out_root}/reviews")
    write_report(texts.language_summary(effect), f"{out_root}/summary")
    return effect


def text_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stars that every review's text suggests beside the stars given.

    Writes ``reviews``, which it returns, and ``products`` (the means of both) to a new folder.
    """
    from starbias.plans.queries import typed

    out_root = output_dir(spark, f"text_rating-{uuid.uuid4().hex[:8]}", data_dir)
    write_report(texts.text_ratings(typed(spark, data_dir)), f"{out_root}/reviews")
    ratings = spark.read.parquet(f"{out_root}/reviews")
    write_report(texts.text_summary(ratings), f"{out_root}/products")
    return ratings


def correction_run(spark: SparkSession, reviews: DataFrame, out_root: str) -> DataFrame:
    """The full correction chain on ``reviews``, each step written before the next reads it.

    Writes ``reviews`` (the columns the chain reads), ``offsets``, ``time_corrected``, ``reviewer_profile``, ``median`` (one row),
    ``habit_corrected`` and ``product_ratings`` below ``out_root``; returns the product
    ratings as written.
    """
    def put(df: DataFrame, name: str) -> DataFrame:
        write_report(df, f"{out_root}/{name}")
        return spark.read.parquet(f"{out_root}/{name}")

    # The chain reads the reviews three times; write the columns it needs once.
    reviews = put(reviews.select(*correction.CHAIN_COLUMNS), "reviews")
    offsets = put(correction.time_offsets(reviews), "offsets")
    corrected = correction.time_corrected_reviews(reviews, offsets)
    corrected = put(corrected.select(*correction.TIME_CORRECTED_COLUMNS), "time_corrected")
    profile = put(correction.reviewer_profile(corrected), "reviewer_profile")
    median = put(correction.median_reviewer_rating(profile), "median")
    habit = correction.habit_corrected_reviews(reviews, corrected, median.select("median").scalar())
    habit = put(habit.select(*correction.HABIT_COLUMNS), "habit_corrected")
    return put(correction.corrected_product_ratings(habit), "product_ratings").select(
        "product_id", "n_reviews", "raw_rating", "time_rating", "corrected_rating")


def bias_correction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct every review and product of ``data_dir`` and publish each step."""
    from starbias.plans.queries import typed

    out_root = output_dir(spark, "correction", data_dir)
    return correction_run(spark, typed(spark, data_dir), out_root)


REPORTS = ("curated_reviews", "category_report", "market_pair_report", "herding_by_band",
           "corrected_product_ratings")


def refresh_reports(spark: SparkSession, raw: DataFrame, markets_df: DataFrame, bands: DataFrame,
                    out_root: str) -> DataFrame:
    """Ingest, then rebuild every published report from the fresh curated table.

    Returns one row per report with its row count, counted from the written folders.
    """
    curated = ingest_records(spark, raw, f"{out_root}/ingest")
    write_report(profiles.category_report(curated), f"{out_root}/category_report",
                 ("category", "analysis"))
    write_report(markets.market_pair_report(curated, markets_df), f"{out_root}/market_pair_report",
                 ("market_a", "market_b"))
    write_report(herding.herding_by_band(curated, bands), f"{out_root}/herding_by_band")
    correction_run(spark, curated, f"{out_root}/correction")
    folders = {
        "curated_reviews": f"{out_root}/ingest/curated",
        "category_report": f"{out_root}/category_report",
        "market_pair_report": f"{out_root}/market_pair_report",
        "herding_by_band": f"{out_root}/herding_by_band",
        "corrected_product_ratings": f"{out_root}/correction/product_ratings",
    }
    counts = [spark.read.parquet(folders[name]).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("report"), "n_rows") for name in REPORTS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``data_dir`` and rebuild every report in one run."""
    out_root = output_dir(spark, "refresh", data_dir)
    return refresh_reports(spark, read_review_rows(spark, data_dir),
                           load_table(spark, data_dir, "marketplaces"),
                           load_table(spark, data_dir, "herding_bands"), out_root)
