"""Parquet tables of delivered review records and their lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 15 text fields of a delivered review file, in file order.
REVIEW_FILE_FIELDS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes", "total_votes",
    "vine", "verified_purchase", "review_headline", "review_body", "review_date",
]

# Delivered records: every review field stays text exactly as delivered, plus the file
# the record came from and the time it was delivered.
RAW_REVIEW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in REVIEW_FILE_FIELDS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered review records with the fixed all-text schema (no inference)."""
    return spark.read.schema(RAW_REVIEW_SCHEMA).parquet(table_path(data_dir, "review_rows"))
