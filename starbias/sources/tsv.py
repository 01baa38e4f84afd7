"""Gzip tab-separated review files, as delivered by the marketplace export.

Files are named ``reviews_<market>_<Category>_v1_<NN>.tsv.gz`` and carry a header row.
Every field is read as text with a fixed schema; nothing is inferred. Quoting is off by
default: a field that opens with an unmatched ``"`` would otherwise swallow the fields
after it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starbias.sources.tables import REVIEW_FILE_FIELDS

TSV_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in REVIEW_FILE_FIELDS])


def read_reviews_tsv(spark: SparkSession, paths: str | Iterable[str], quote: bool = False) -> DataFrame:
    """Read review files into the raw record layout.

    ``source_file`` is the file name and ``ingested_at`` the file's modification time,
    both taken from the scan's hidden ``_metadata`` column, so one multi-path scan covers
    every shard and category.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    reader = (spark.read.schema(TSV_SCHEMA)
              .option("sep", "\t")
              .option("header", "true")
              .option("mode", "PERMISSIVE")
              .option("quote", '"' if quote else ""))
    df = reader.csv(path_list)
    return df.select(
        *REVIEW_FILE_FIELDS,
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast(T.TimestampNTZType()).alias("ingested_at"),
    )


def load_categories(spark: SparkSession, shards: Mapping[str, Iterable[str]], quote: bool = False) -> DataFrame:
    """Load every category's shards, files or folders, as one table with repeats kept.

    ``category_key`` is the mapping's key. Each category is scanned under its own key, so equal
    file names in different folders stay apart.
    """
    return reduce(DataFrame.unionByName, [
        read_reviews_tsv(spark, paths, quote=quote).withColumn("category_key", F.lit(category))
        for category, paths in shards.items()])


def load_marketplaces(spark: SparkSession, files: Mapping[str, str | Iterable[str]], quote: bool = False) -> DataFrame:
    """Load every market's file, files or folder; ``market`` is the mapping's key."""
    return reduce(DataFrame.unionByName, [
        read_reviews_tsv(spark, paths, quote=quote).withColumn("market", F.lit(market))
        for market, paths in files.items()])


def load_review_folders(spark: SparkSession, root: str) -> DataFrame:
    """Load all files of the folders ``<root>/<market>/<Category>/`` with repeats kept.

    One scan covers the whole tree. ``market`` and ``category`` come from the folder names; the 15
    fields hold the files' text as it is, and empty fields are null.
    """
    reader = spark.read.schema(TSV_SCHEMA).options(sep="\t", header=True, quote="", encoding="UTF-8")
    # File paths are URL-encoded, but with a plain "+".
    parts = F.split(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), "/")
    return reader.csv(f"{root}/*/*").select(
        F.upper(F.element_at(parts, -3)).alias("market"), F.translate(F.element_at(parts, -2), "_", " ").alias("category"),
        *REVIEW_FILE_FIELDS)
