"""Raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes the documents that the one before it kept.  All but the last return
the columns of ``documents``; further columns of any name pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm import decontaminate, jobs, pii, quality, simhash, tokens
from mirrorline.session import new_run_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = docs.select(F.struct("*").alias("row"), quality.quality_score(F.col("text"), jobs.quality_model(spark, docs, folder)).alias("score"))
    return scored.where(quality.accepted(F.col("score"))).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_DISTANCE)
    # Written first, so that the size is known when the join is planned.
    dropped = f"{new_run_folder(spark, 'near-duplicates')}/dropped"
    groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct().write.parquet(dropped)
    return docs.join(spark.read.parquet(dropped), docs["doc_id"] == F.col("dropped_id"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    found = decontaminate.with_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("overlaps") == 0).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = pii.with_spans(docs, pii.train_pii(spark)).withColumn("clean", pii.redacted(F.col("row.text"), F.concat("fixed", "more")))
    changed = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("bigint")}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and how many characters the tokens up to each one begin."""
    encoded = tokens.encode(F.col("text"), tokens.load_model(os.environ["TOKENIZER_DIR"]))
    return docs.select("doc_id", "source", "lang", encoded.alias("own")).select("doc_id", "source", "lang", "own.*")


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents`` in turn; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = new_run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
