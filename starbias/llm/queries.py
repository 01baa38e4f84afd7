"""Each operator applied to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbias.llm import (bpe, decontaminate, exactdedup, hardneg, mixing, neardup, ngramlm, repeats, secretscan, sharding, tokenalign,
                          toxicity, urlfilter)
from starbias.sources.tables import load_table

# Hosts and paths of the crawl that are wanted or not.
PAGE_RULES = (
    urlfilter.Rule("allow", "com", "/"),
    urlfilter.Rule("block", "example.com", "/en/"),
    urlfilter.Rule("allow", "www.example.com", "/en/"),
    urlfilter.Rule("block", "net", "/es/"),
    urlfilter.Rule("block", "net", "/fr/"),
)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_texts(docs, tokenizer_file()).select("doc_id", "token_ids")
    coded = bpe.decode_tokens(coded, tokenizer_file())
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, tokens and rows."""
    placed = sharding.shard_documents(load_table(spark, sf_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they are."""
    found = secretscan.scan_secrets(load_table(spark, sf_dir, "documents"))
    base = ("assign", "access", "hex")

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the copy of its text that stays, and how many copies there are."""
    return exactdedup.exact_groups(load_table(spark, sf_dir, "documents"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's URL judged by ``PAGE_RULES``."""
    return urlfilter.judge_urls(load_table(spark, sf_dir, "pages"), PAGE_RULES)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of links of every document; linked ones share 0.8 of their five-word shingles."""
    return neardup.similar_documents(load_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one third of the documents are kept for tests."""
    docs, labels = load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when passages of 200 bytes that occur again are removed."""
    rest = repeats.remove_repeats(load_table(spark, sf_dir, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; one document in seven is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = ngramlm.score_texts(load_table(spark, sf_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", F.col("word_score").alias("base_score"), "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, copied or edited."""
    return decontaminate.find_leaks(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    aligned = tokenalign.align_texts(load_table(spark, sf_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return tokenalign.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often every document is taken into a mix whose sources weigh 5, 2, 1 in turn."""
    return mixing.mix_sources(load_table(spark, sf_dir, "documents"), (5, 2, 1), most=3)


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; one label in seven is moved on, as noisy labels would be."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = load_table(spark, sf_dir, "embeddings").withColumn("label", moved)
    return hardneg.hard_negatives(rows, F.col("vec_id") % 50 == 0)
