"""Cleaning of a document corpus for language-model training, stage by stage.

Each stage takes all documents that its predecessor kept and decides on whole texts. Stages up
to the last return the columns of ``documents``; the last one returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbias.llm import bpe, decontaminate, exactdedup, neardup, toxicity
from starbias.llm.queries import tokenizer_file
from starbias.session import work_dir
from starbias.sources.tables import load_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the documents whose id is in ``dropped``; a null id stays."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't find toxic."""
    learnt = load_table(spark, sf_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    model = toxicity.fit(docs, learnt)
    return docs.where(toxicity.toxicity(docs, model, F.col("text")) < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts the document with the largest id."""
    return _without(docs, exactdedup.exact_groups(docs).where("not kept"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of similar documents the one with the smallest id."""
    return _without(docs, neardup.similar_documents(docs).where("class_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, neither copied nor edited."""
    return _without(docs, decontaminate.find_leaks(docs, load_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back the text."""
    coded = bpe.decode_tokens(bpe.encode_texts(docs, tokenizer_file()), tokenizer_file())
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read by the next.

    The results stay in a folder of their own within the shared work folder, so a broken run can
    be looked into or continued from its last stage.
    """
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = load_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
