"""From raw documents to training shards: language filter, near-duplicates, benchmark leaks, source mix, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import decontaminate, language, mixture, ngram_join, shards
from panelcast.session import materialize, work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those whose language stays open.

    The languages are learned from the documents' labels. Without any label
    nothing can be judged, and all documents stay.
    """
    learned = language.learn_languages(docs)
    if not learned:
        return docs
    found = language.language_column(docs, learned)
    return docs.where(found["accepted"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group, and all documents in no group."""
    return ngram_join.one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item, verbatim or edited; a null text holds none."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return docs.where(F.size(decontaminate.leak_column(docs, items)) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that each source gets its share of all words.

    A null source is a source of its own; documents with a null or empty text have no words to share and drop out.
    """
    return mixture.mixed_documents(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every row of the mix, with its size and text checksum; a null text counts as empty."""
    return shards.shard_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is stored and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), work_path(spark, name.replace(" ", "-")))
    return docs
