"""From raw documents to token files for training, in five stages.

Each stage takes the session, the documents its predecessor kept, and the
folder of source tables (<name>.parquet). Its result is written as Parquet and
read again before the next stage. All but the last return the columns of
`documents`, and other columns pass through whatever their names.

A null or empty text is scored like any other, has no near duplicates and no
benchmark passages, and weighs nothing in the mix. Of repeated rows and of texts
that tie, one stays. An empty table gives an empty table in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import decontamination, mixing, near_duplicates, quality
from playmart.llm.jobs import GOOD_SCORE, MIX_WEIGHTS, train_on_labels, write_documents_as_tokens
from playmart.session import new_work_dir
from playmart.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_on_labels(spark, docs, data_dir)
    return docs.where(quality.quality_score(docs, model) >= GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    clean = decontamination.remove_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mix = "mix" + "_" * max(map(len, docs.columns))  # a name that no column has
    mixed = mixing.mix(docs, MIX_WEIGHTS, result=mix)
    return mixing.repeat(mixed, F.col(f"{mix}.copies")).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the files written here."""
    # The workers of the stages before are still there: remember little beside them.
    return write_documents_as_tokens(docs, new_work_dir(spark, "corpus-tokens"), remembered=40_000)


STAGES = [
    ("keep_good_text", keep_good_text),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_benchmark_passages", remove_benchmark_passages),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
