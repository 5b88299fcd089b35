"""Corpus jobs: each reads its tables from a folder and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    clusters,
    decontaminate,
    filter_audit,
    language,
    licenses,
    mixture,
    ngram_join,
    shards,
    token_counts,
    topk,
    url_filter,
    warc,
    wrappers,
)
from panelcast.session import work_path

#: Rules for hosts and paths whose judgement is known; the classifier judges all others.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: Documents above this many tokens don't fit a training context.
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, verbatim or edited: doc_id, item_id, score, begin, end."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return docs.select("doc_id", F.explode(decontaminate.leak_column(docs, items)).alias("leak")).select("doc_id", "leak.*")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page: page_id, host, path, rule, verdict, score."""
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page: page_id, url, text, n_chars."""
    pages = wrappers.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document: doc_id, held_out, lang_pred, score, accepted.

    A quarter of the documents, chosen by a checksum of doc_id, is held out:
    their labels aren't learned from and can measure accuracy.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    dictionaries = language.learn_languages(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language.language_column(docs, dictionaries).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer_folder`` holds piece_bpe_32k.model; the default is the folder
    that the environment variable TOKENIZER_DIR names.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count_column(docs, model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _finite() -> Column:
    """Whether all components of an embedding are numbers; rounding would hide one that isn't finite."""
    return F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others: query_id, rank, vec_id, score.

    Components are turned into whole 1024ths, which makes scores exact.
    """
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")).cast("double"))
    vectors = _table(spark, folder, "embeddings").where(_finite()).select("vec_id", whole.alias("vector"))
    return topk.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    placed = shards.shard_documents(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, class_id, n_links, n_copies."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes: doc_id, size, source_size, target, taken, copies."""
    mixed = mixture.document_copies(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document states or quotes: doc_id, license, begin, end."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", F.explode(licenses.license_column()).alias("found")).select("doc_id", "found.*")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, at every step of all 120 orders.

    part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley. Filters A to D look at one text (see
    ``filter_audit.content_conditions``); E removes repeated texts.
    """
    conditions = filter_audit.content_conditions(F.coalesce("text", F.lit("")))
    counts = filter_audit.failure_counts(_table(spark, folder, "documents"), _table(spark, folder, "labels"), conditions)
    return filter_audit.filter_steps(counts, [*conditions, "E"])


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the 64-component embeddings: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Components are turned into whole 64ths, which makes distances exact.
    """
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = _table(spark, folder, "embeddings").where(_finite()).select("vec_id", whole.alias("vector"))
    return clusters.cluster_vectors(vectors)


def page_archives(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stores all web pages as WARC archives without repeated payloads and lists what these hold.

    page_id, payload_bytes, payload_digest, record_type, refers_to, read back
    from the archives. They lie under ``out``, which must be new, or else under
    the session's shared work folder.
    """
    path = out or work_path(spark, "archives")
    pages = _table(spark, folder, "pages")
    warc.write_archives(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), path)
    found = warc.payload_headers(warc.read_archives(spark, path))
    return found.select(
        F.col("id").cast("long").alias("page_id"),
        F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
