"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame; ``run`` writes it as Parquet to the shared scratch folder
and hands the written copy to the next step, so a lost executor never repeats
an earlier step.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirebook.llm import jobs, packing, quality, secrets, toxicity
from hirebook.llm.jaccard_join import similar_documents
from hirebook.session import new_workspace


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    ledger = quality.rule_ledger(docs.select(F.struct("*").alias("row")), ("row",), "row.text")
    return ledger.where(quality.passes("v1")).select("row.*")


def toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = jobs.train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = toxicity.score(docs.select(F.struct("*").alias("row")), model, ("row",), "row.text")
    return scored.where("score < 0.5").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar documents: the one with the smallest id."""
    groups = similar_documents(docs)
    repeated = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_repeated"))
    path = f"{new_workspace(spark, 'repeated')}/ids"
    repeated.write.parquet(path)
    return docs.join(spark.read.parquet(path), F.col("doc_id") == F.col("_repeated"), "left_anti")


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark."""
    path = f"{new_workspace(spark, 'redact')}/secrets"
    jobs.find_secrets(docs).where("is_secret").select("text_key", "value").write.parquet(path)
    clean = secrets.redact(docs, spark.read.parquet(path))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences in length buckets and batches."""
    return packing.pack(docs, F.octet_length("text") + 1)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_documents),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    workspace = new_workspace(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{workspace}/stage-{number}"
        stage(spark, docs, sf_dir.rstrip("/")).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
