"""Runnable jobs over a folder of tables stored as <name>.parquet.

Each takes the session and the folder and returns one row per document (or
page) with figures and digests of the operator's result, to check a run by.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    decontamination, fingerprints, line_dedup, mixing, near_duplicates, quality, text_search, token_counts, token_files, warc,
)
from playmart.session import new_work_dir
from playmart.sources.tables import read_table

MIX_WEIGHTS = [5.0, 2.0, 1.0]
GOOD_SCORE = 0.7
TOKEN_LIMIT = 1024
END_OF_DOCUMENT = 2


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    found = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    ).select("doc_id", "contamination.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def held_out(key: Column) -> Column:
    """Whether a document's label is kept for measuring: a quarter of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """The quality model, with the good documents of `labels` that aren't held out as trusted."""
    labels = read_table(spark, data_dir, "labels")
    return quality.train_quality(docs, labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id"))).select("doc_id"))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good text."""
    docs = read_table(spark, data_dir, "documents")
    model = train_on_labels(spark, docs, data_dir)
    return (
        docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(docs, model).alias("score"))
        .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
    )


def unshared_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without passages that another document keeps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    clean = line_dedup.remove_shared_passages(docs)
    return clean.withColumn("chars_removed", F.col("chars_before") - F.length("text")).select("doc_id", "text", "chars_removed")


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match best each hundredth document by its id."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return text_search.search(docs, docs.where("doc_id % 100 = 0"))


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_duplicates.similar_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "is_first"
    )


def mixed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources to target weights takes from each document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )


def document_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens."""
    docs = read_table(spark, data_dir, "documents")
    count = token_counts.token_count(docs, tokenizer_path("byte_bpe_50k.json"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records as read back from them."""
    folder = new_work_dir(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    responses = warc.read_warc(spark, folder, "record_id string, record_type string, payload binary")
    revisits = warc.read_warc(
        spark, folder, "record_id string, record_type string, refers_to string, payload_digest string, payload_length bigint"
    )
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).cast("bigint")
    return (
        responses.where("record_type = 'response'")
        .select(
            page("record_id").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            F.lit(None).cast("long").alias("refers_to"),
        )
        .union(
            revisits.where("record_type = 'revisit'").select(
                page("record_id"), "payload_length", "payload_digest", "record_type", page("refers_to")
            )
        )
    )


def write_documents_as_tokens(docs: DataFrame, folder: str, **options) -> DataFrame:
    """Write documents as token ids to `folder` and list them as read back from there."""
    token_files.write_token_files(
        docs, tokenizer_path("word_bpe_49k.json"), folder, end_id=END_OF_DOCUMENT, by_word=True, **options
    )
    return token_files.read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and list each one's place, length and checksum."""
    return write_documents_as_tokens(read_table(spark, data_dir, "documents"), new_work_dir(spark, "tokens"))


def fingerprint_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its component of near duplicates."""
    return fingerprints.fingerprint_components(read_table(spark, data_dir, "documents"))
