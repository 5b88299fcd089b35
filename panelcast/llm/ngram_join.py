"""Similarity self-join of documents on word n-grams: MinHash bands find candidates, full n-gram sets decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.words import WordHasher, mixed, ngram_hashes
from panelcast.session import materialize, work_path

#: Words per n-gram, least Jaccard similarity of linked texts, and the share of such pairs that the bands must find.
N, SIMILARITY, RECALL = 5, 0.8, 0.995
#: Hash functions that a document's signature may take.
MOST_HASHES = 256
#: n-grams of the documents that one comparison task holds on either side.
TASK_NGRAMS = 1_000_000
#: Distinct n-grams compared in one matrix product.
_COLUMNS = 4096


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows per band): the most selective banding that finds a pair at ``similarity`` with probability ``recall``."""
    best = None
    for rows in range(1, min(most_hashes, 64) + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no banding reaches this recall; allow more hashes")
    return best


def band_hashes(ngrams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature of a set of 64-bit n-gram hashes."""
    draws = np.random.default_rng(7).integers(0, 2**32, (2, bands * rows), np.uint32)
    flips, factors = draws[0], draws[1] | np.uint32(1)
    short = (ngrams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 512):
        np.minimum(least, ((short[start : start + 512, None] ^ flips) * factors).min(axis=0), out=least)
    grid = least.reshape(bands, rows).astype(np.uint64)
    total = np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        total = mixed(total + grid[:, k])
    return total.view(np.int64)


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per document the key of its n-gram set (two longs), its number of n-grams and its bands."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            out = []
            for text in batch["text"]:
                grams = np.unique(ngram_hashes(hasher.words(text), n))
                keys = [int(x) for x in (grams.sum(dtype=np.uint64), mixed(grams).sum(dtype=np.uint64))]
                out.append((*np.array(keys, np.uint64).view(np.int64), len(grams), band_hashes(grams, bands, rows) if len(grams) else None))
            yield pd.DataFrame(out, columns=["key_1", "key_2", "n_ngrams", "bands"]).assign(doc_id=batch["doc_id"].to_numpy())

    return (
        docs.select("doc_id", "text")
        .where("doc_id is not null")
        .mapInPandas(sign, "key_1 long, key_2 long, n_ngrams int, bands array<long>, doc_id long")
    )


def _compare(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """The matrix of which sets have at least the Jaccard similarity, from exact intersection counts."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[column] > 1  # an n-gram of one set only is in no intersection
    renumbered = np.cumsum(counts > 1) - 1
    owner, column = owner[common], renumbered[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    last = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, last, _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        part = np.zeros((len(sets), min(_COLUMNS, last - start)), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        shared += part @ part.T
    union = sizes[:, None] + sizes[None, :] - shared
    return shared >= similarity * union - 1e-6


def _links_in(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Of one task's representatives: how many documents each is linked to, and a link to the smallest partner's group.

    A task compares side 0 with itself, or side 0 with side 1. All links
    count; those that would only close a circle aren't returned one by one.
    """
    found = []
    for _, group in block.groupby("candidate_group", sort=False):
        if len(group) < 2:
            continue
        ids, side, copies = (group[c].to_numpy() for c in ("rep", "side", "copies"))
        linked = _compare([np.frombuffer(x, np.uint64) for x in group["ngrams"]], similarity)
        if side.any():
            linked &= side[:, None] != side[None, :]
        np.fill_diagonal(linked, False)
        if not linked.any():
            continue
        root = np.arange(len(ids))
        for start in range(len(ids)):  # flood from every row that none has reached yet
            if root[start] == start:
                front = np.array([start])
                while len(front):
                    near = np.flatnonzero(linked[front].any(axis=0) & (root > start))
                    root[near] = start
                    front = near
        found.append(pd.DataFrame({"a": ids, "b": ids[root], "links": linked @ copies})[linked.any(axis=1)])
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")


def similar_documents(docs: DataFrame, n: int = N, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, n_copies.

    Two documents are linked if the sets of their word n-grams have at least
    the given Jaccard similarity. ``n_links`` counts all other documents that
    a document is linked to, ``n_copies`` those among them with the same set,
    and ``class_id`` is the smallest doc_id that links lead to.

    1. Documents with equal n-gram sets are merged into one representative,
       so that copies cost one comparison however many they are.
    2. Signatures are shuffled on their band hashes; representatives that share
       a band become candidates, gathered into groups of connected candidates.
    3. Full n-gram sets are compared inside the groups. A large group is cut
       into parts of bounded size, and each pair of parts is a task of its own.

    A text of fewer than ``n`` words counts as one n-gram; one without words
    (or null) is linked to nothing. Rows with a null doc_id are left out, and
    repeated rows count as copies. An empty table gives no rows.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, work_path(spark, name))

    bands, rows = choose_bands(similarity, recall)
    signed = stored(_signatures(docs, n, bands, rows), "signatures")
    sets = stored(
        signed.where("n_ngrams > 0")
        .groupBy("key_1", "key_2")
        .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n_ngrams").alias("n_ngrams"), F.first("bands").alias("bands")),
        "sets",
    )
    banded = sets.select("rep", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("rep").alias("leader"), F.count("*").alias("members")).where("members > 1")
    candidates = connected_components(
        banded.join(leaders, "band").select(F.col("rep").alias("a"), F.col("leader").alias("b"))
    )
    found = stored(_verified(docs, sets, candidates, n, similarity), "links")
    classes = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    merged = (
        sets.join(links, F.col("rep") == F.col("a"), "left")
        .join(classes, F.col("rep") == F.col("node"), "left")
        .select("key_1", "key_2", "copies", F.coalesce("component", "rep").alias("class"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    # A text without words has no set, so nothing to join with.
    keys = [F.when(F.col("n_ngrams") > 0, F.col(k)).alias(k) for k in ("key_1", "key_2")]
    return (
        signed.select("doc_id", *keys)
        .join(merged, ["key_1", "key_2"], "left")
        .select(
            "doc_id",
            F.coalesce("class", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
            (F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_copies"),
        )
    )


def _verified(docs: DataFrame, sets: DataFrame, candidates: DataFrame, n: int, similarity: float) -> DataFrame:
    """Links between representatives of the same candidate group whose full n-gram sets are similar."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            grams = [np.unique(ngram_hashes(hasher.words(text), n)).tobytes() for text in batch["text"]]
            yield batch.drop(columns="text").assign(ngrams=grams)

    members = candidates.join(sets.select(F.col("rep").alias("node"), "copies", "n_ngrams"), "node")
    groups = members.groupBy("component").agg(F.sum("n_ngrams").alias("group_ngrams"))
    total = groups.agg(F.sum("group_ngrams")).first()[0] or 0
    small = F.col("group_ngrams") <= TASK_NGRAMS
    # Small groups are packed into common tasks; large ones are cut into parts.
    packs = max(1, math.ceil(total / TASK_NGRAMS))
    placed = members.join(groups, "component").select(
        F.col("node").alias("doc_id"),
        "copies",
        F.col("component").alias("candidate_group"),
        F.when(small, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component")).alias("pack"),
        small.alias("packed"),
        F.ceil(F.col("group_ngrams") / TASK_NGRAMS).cast("int").alias("parts"),
        F.pmod(F.xxhash64(F.lit(1), "node"), F.ceil(F.col("group_ngrams") / TASK_NGRAMS)).cast("int").alias("part"),
    )
    texts = docs.select("doc_id", "text").join(placed, "doc_id")
    grams = texts.mapInPandas(
        gather,
        "doc_id long, copies long, candidate_group long, pack long, packed boolean, parts int, part int, ngrams binary",
    )
    # A part meets itself and every other part of its group once.
    tasks = grams.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.col("doc_id").alias("rep"),
        "copies",
        "candidate_group",
        "pack",
        "packed",
        F.least("part", "other").alias("first"),
        F.greatest("part", "other").alias("second"),
        (F.col("part") > F.col("other")).cast("int").alias("side"),
        "ngrams",
    )
    return tasks.groupBy("pack", "packed", "first", "second").applyInPandas(
        lambda block: _links_in(block, similarity), "a long, b long, links long"
    )


def one_per_class(docs: DataFrame, n: int = N, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each class only the smallest doc_id stays.

    Rows that share a doc_id are copies, of which one stays. Rows with a null
    doc_id can't be told apart and stay as they are.
    """
    classes = materialize(similar_documents(docs, n, similarity, recall), work_path(docs.sparkSession, "classes"))
    kept = docs.join(classes.where("doc_id != class_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = classes.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    singles = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(singles)
