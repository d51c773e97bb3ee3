"""One entry point per training-data operator: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirebook.llm import byte_bpe, html_text, katz, language, neighbours, packing, quality, secrets, toxicity
from hirebook.llm.jaccard_join import similar_documents
from hirebook.session import new_workspace, scratch_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(n: int):
    """A document's fold: the CRC-32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def quality_ledger(spark: SparkSession, data_dir: str, policy: str = "v1") -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality.rule_ledger(_table(spark, data_dir, "documents"))
    base = quality.passes("base")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"), (base & quality.passes(policy)).alias("kept"), "n_capitals", "failed_rules",
    )


def train_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The classifier fitted on the labelled documents outside the held-out fold."""
    known = labels.where("toxic IS NOT NULL").where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "label").limit(20_000)
    return toxicity.train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score(docs, train_toxicity(docs, _table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the folds that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(_fold(3) != 1))
    return language.identify(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of similar documents for every document."""
    return similar_documents(_table(spark, data_dir, "documents"))


def find_secrets(docs: DataFrame, path: str | None = "source") -> DataFrame:
    """Judged candidates of the documents, with the hash of the text that holds them as ``text_key``.

    The candidates are stored once; the forest learns from those that plain conventions decide.
    """
    spark = docs.sparkSession
    ws = new_workspace(spark, "secrets")
    scratch_root(spark)
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    found = secrets.candidates(keyed, ("doc_id", "text_key"), path=path)
    secrets.features(found, secrets.dictionary(docs)).write.parquet(f"{ws}/candidates")
    found = spark.read.parquet(f"{ws}/candidates")
    return secrets.judge(found, secrets.train(secrets.conventional_labels(found)))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret of the documents with its verdict; the value itself is shown as a fingerprint."""
    return find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", "finding", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("fingerprint"), "score", "is_secret"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of the documents for a byte-level model: one token a byte, and one that ends the text."""
    return packing.pack(_table(spark, data_dir, "documents"), F.octet_length("text") + 1)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page; the model learns from pages that mark up their article."""
    pages = _table(spark, data_dir, "pages")
    return html_text.extract(pages, html_text.train(pages))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for each one whose id is divisible by 20."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def token_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them.

    ``tokenizers`` is the folder that holds the rank file; the environment variable TOKENIZER_DIR by default.
    """
    vocabulary = byte_bpe.read_vocabulary(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a language model of those that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = katz.train(docs.where(F.coalesce(_fold(7) != 2, F.lit(True))))
    return katz.score(docs, model).select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                                          "train_tokens", "base_score", "score")
