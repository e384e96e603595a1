"""The corpus operators applied to a folder of tables.

Each job takes the session and a folder that holds ``documents``, ``labels``, ``pages``
and ``benchmark``, each under its name with ``.parquet``, and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm import chunks, decontaminate, licenses, minhash, pii, quality, repeats, simhash, tokens, toxicity, warc
from mirrorline.llm.samples import ACCEPT, remainder
from mirrorline.session import new_run_folder

#: Shingle length in words and largest distance in bits of SimHash near-duplicates.
SIMHASH_SHINGLE, SIMHASH_DISTANCE = 3, 2
#: Shingle length in words and least similarity in percent of near-duplicates by shared shingles.
SHARED_SHINGLE, SHARED_PERCENT = 4, 80


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    digests = tokens.round_trip(F.col("text"), tokens.load_model(os.environ["TOKENIZER_DIR"]))
    return _table(spark, folder, "documents").select("doc_id", digests.alias("own")).select("doc_id", "own.*")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, normalise the archives, and list the records read back from them."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    root = new_run_folder(spark, "warc")
    payload = F.coalesce(F.col("html"), F.lit(""))
    records = warc.with_revisits(pages, min_bytes=0).select(warc.record_text(
        F.col("page_id"), F.col("url"), payload, warc.base32_sha1(payload), F.octet_length(payload), F.col("refers_to"), "2025-01-01T00:00:00Z"))
    warc.write_monolithic(records, f"{root}/raw")
    warc.normalise(spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{root}/raw").select("path"), root)
    found = warc.read_records(spark.read.parquet(f"{root}/index"), root, payloads=False)
    return found.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("bigint").alias("refers_to"), "intact")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document states, by phrase and by template."""
    return _table(spark, folder, "documents").select("doc_id", licenses.license_notices(F.col("text")).alias("own")).select("doc_id", "own.*")


def _scored(docs: DataFrame, score, held_out) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a network trained on two of three folds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = remainder(F.col("doc_id"), 3) == 1
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return _scored(docs, toxicity.toxicity_score(F.col("text"), model), held_out)


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passage and where it stands."""
    found = decontaminate.with_overlaps(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("row.doc_id", F.inline("overlaps"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that lose passages which an earlier document has, with the text that stays."""
    return repeats.removed_repeats(_table(spark, folder, "documents"))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    """Fitted on three of four folds of the labels."""
    return quality.train_quality(docs, _table(spark, folder, "labels").where(remainder(F.col("doc_id"), 4) != 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by compression with dictionaries of good and bad texts."""
    docs = _table(spark, folder, "documents")
    return _scored(docs, quality.quality_score(F.col("text"), quality_model(spark, docs, folder)), remainder(F.col("doc_id"), 4) == 2)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the fixed-format spans, and all spans."""
    found = pii.with_spans(_table(spark, folder, "documents").select("doc_id", "text"), pii.train_pii(spark))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda kind: F.filter("fixed", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in pii.PATTERNS]
    return found.select("row.doc_id", *counts, F.sha2(listed("fixed"), 256).alias("base_sha256"), listed(F.concat("fixed", "more")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), SIMHASH_SHINGLE, SIMHASH_DISTANCE)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk fingerprints of every document and of an edited copy, with their likeness."""
    return chunks.fingerprints_and_edits(_table(spark, folder, "documents"))


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with nearly the same shingles that every document belongs to."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), SHARED_SHINGLE, SHARED_PERCENT)
