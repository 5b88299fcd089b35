"""Find benchmark items inside training documents, also edited or paraphrased ones.

Rare word n-grams of the items are the seeds: a document that holds one is a
candidate for that item, and a Smith-Waterman alignment of the words around
the seed decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import WordHasher, ngram_hashes

#: Words per seed: three words in a row, or two where no three are left unchanged.
SEED_WORDS = (2, 3)
#: An n-gram in at most this share of the documents, or this number of them, is rare, and each rare one is a seed.
RARE_SHARE, RARE_DOCUMENTS = 0.001, 20
#: Where an item has no rare triple of words, how many neighbouring ones a seed is the rarest of.
SEED_WINDOW = 3
#: Alignment scores of a word; gaps cost as much as a wrong word.
MATCH, MISMATCH = 2, -1
#: Least share of an item's full alignment score that makes a leak.
LEAST_SCORE = 0.5
#: Characters of benchmark text whose index is sent to the tasks at once; larger benchmarks take several passes.
BLOCK_CHARS = 16_000_000

LEAKS = "array<struct<item_id: bigint, score: double, begin: int, end: int>>"


def _best_end(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The score of the best local alignment, and after which of ``words`` the first one of that score ends."""
    gaps = MISMATCH * np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, int)
    score = end = 0
    for word in item:
        best = np.maximum(row + MISMATCH, 0)
        np.maximum(best[1:], row[:-1] + np.where(words == word, MATCH, MISMATCH), out=best[1:])
        # A gap in the item: the best cell to the left, less its distance.
        row = np.maximum.accumulate(best - gaps) + gaps
        at = int(row.argmax())
        if (row[at], -at) > (score, -end):
            score, end = int(row[at]), at
    return score, end


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment of two word sequences: (score, first word, word after the last) in ``words``.

    Only one row of scores is kept, so memory grows with the words alone. The
    first word is where the best alignment of the reversed sequences ends.
    """
    score, end = _best_end(item, words)
    # With more other words than this, their cost outweighs all matches.
    begin = max(0, end - len(item) * (MATCH - MISMATCH) // -MISMATCH)
    _, length = _best_end(item[::-1], words[begin:end][::-1])
    return float(score), end - length, end


def _seed_grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all n-grams of the seeds' lengths, and the place of each one's first word."""
    grams = [ngram_hashes(words, n) for n in SEED_WORDS]
    return np.concatenate(grams), np.concatenate([np.arange(len(g)) for g in grams])


class _Seeds:
    """An index from n-gram hashes to the places in benchmark items that have them."""

    def __init__(self, grams: np.ndarray, item: np.ndarray, offset: np.ndarray) -> None:
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.offset = grams[order], item[order], offset[order]
        self._seen = np.zeros(1 << 22, bool)
        self._seen[self._slot(grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams & np.uint64((1 << 22) - 1)).astype(np.int64)

    def positions(self, grams: np.ndarray) -> np.ndarray:
        """Which of the n-grams are in the index."""
        maybe = np.flatnonzero(self._seen[self._slot(grams)])
        at = np.searchsorted(self.grams, grams[maybe])
        return maybe[self.grams[np.minimum(at, len(self.grams) - 1)] == grams[maybe]]


def _leaks(text: str | None, hasher: WordHasher, seeds: _Seeds, items: list[np.ndarray], ids: list, least_score: float) -> list[dict]:
    words, starts, ends, _ = hasher.spans(text or "")
    grams, places = _seed_grams(words)
    known = seeds.positions(grams)
    known = known[np.argsort(places[known], kind="stable")]
    grams, places = grams[known], places[known]
    windows: dict[int, list[list[int]]] = {}
    low, high = (np.searchsorted(seeds.grams, grams, side) for side in ("left", "right"))
    for place, first, last in zip(places.tolist(), low.tolist(), high.tolist(), strict=True):
        for k in range(first, last):
            item = int(seeds.item[k])
            length = len(items[item])
            begin = max(0, place - int(seeds.offset[k]) - length // 2)
            end = place - int(seeds.offset[k]) + length + length // 2
            known = windows.setdefault(item, [])
            if known and begin <= known[-1][1]:
                known[-1][1] = max(end, known[-1][1])
                known[-1][0] = min(begin, known[-1][0])
            else:
                known.append([begin, end])
    found = []
    for item, spans in windows.items():
        best = (0.0, 0, 0)
        for begin, end in spans:
            # No alignment matches more words of the item than the window has.
            near = set(words[begin:end].tolist())
            if sum(word in near for word in items[item].tolist()) < least_score * len(items[item]):
                continue
            score, first, last = align(items[item], words[begin:end])
            best = max(best, (score, begin + first, begin + last), key=lambda x: x[0])
        score = best[0] / (MATCH * len(items[item]))
        if best[0] and score >= least_score:
            found.append({"item_id": ids[item], "score": score, "begin": int(starts[best[1]]), "end": int(ends[best[2] - 1])})
    return found


def _document_counts(docs: DataFrame, index: _Seeds) -> dict[int | None, int]:
    """In how many documents each indexed n-gram occurs; None has the number of all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, seeds = WordHasher(), shared.value
        known = np.unique(seeds.grams)
        counts = np.zeros(len(known), np.int64)
        documents = 0
        for batch in batches:
            documents += len(batch)
            for text in batch["text"]:
                grams, _ = _seed_grams(hasher.words(text))
                counts[np.searchsorted(known, np.unique(grams[seeds.positions(grams)]))] += 1
        some = np.flatnonzero(counts)
        yield pd.DataFrame({"gram": known[some].view(np.int64), "documents": counts[some]})
        yield pd.DataFrame({"gram": pd.array([None], "Int64"), "documents": [documents]})

    partial = docs.select("text").mapInPandas(count, "gram long, documents long")
    return {row["gram"]: row["documents"] for row in partial.groupBy("gram").agg(F.sum("documents").alias("documents")).collect()}


def _choose_seeds(documents: np.ndarray, owner: np.ndarray, offset: np.ndarray, triple: np.ndarray, few: float) -> np.ndarray:
    """Which n-grams become seeds, given in how many documents each is: all rare ones, and the rarest triples of each stretch without any.

    An item that very many documents quote has no rare n-gram. The triples that
    an edited copy keeps are then a little more frequent than their neighbours,
    so those up to twice as frequent as the rarest are seeds too.
    """
    chosen = documents <= few
    # A sequence of n-grams ends where the item or the length of the n-grams changes.
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(offset) != 1)]))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(documents)], strict=True):
        if not triple[start] or chosen[start:end].all():
            continue
        for k in range(start, max(start + 1, end - SEED_WINDOW + 1)):
            near = slice(k, min(k + SEED_WINDOW, end))
            if documents[near].min() > few:
                chosen[near] |= documents[near] <= 2 * documents[near].min()
    return chosen


def _finder(docs: DataFrame, benchmark: pd.DataFrame, least_score: float) -> Column:
    """A column with the leaks of one block of benchmark items in ``text``."""
    hasher = WordHasher()
    items = [hasher.words(text) for text in benchmark["text"]]
    grams = [_seed_grams(words) for words in items]
    owner = np.repeat(np.arange(len(items)), np.array([len(g) for g, _ in grams], int))
    offset = np.concatenate([places for _, places in grams] or [np.empty(0, int)]).astype(int)
    every = np.concatenate([g for g, _ in grams] or [np.empty(0)]).astype(np.uint64)
    if not len(every):
        return F.array().cast(LEAKS)
    counts = _document_counts(docs, _Seeds(every, owner, offset))
    documents = np.array([counts.get(g, 0) for g in every.view(np.int64).tolist()])
    triple = np.concatenate([np.arange(len(g)) >= len(ngram_hashes(words, SEED_WORDS[0])) for (g, _), words in zip(grams, items, strict=True)])
    chosen = _choose_seeds(documents, owner, offset, triple, max(RARE_DOCUMENTS, RARE_SHARE * counts.get(None, 0)))
    ids = [None if pd.isna(x) else int(x) for x in benchmark["item_id"]]
    shared = docs.sparkSession.sparkContext.broadcast((_Seeds(every[chosen], owner[chosen], offset[chosen]), items, ids))

    @F.pandas_udf(LEAKS)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = WordHasher()
        for texts in batches:
            yield pd.Series([_leaks(text, own, *shared.value, least_score) for text in texts], dtype=object)

    return leaks("text")


def leak_column(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> Column:
    """The benchmark items found in each document's ``text``: an array of (item_id, score, begin, end).

    ``benchmark`` has item_id and text. An item is found where the best local
    alignment reaches ``least_score`` of the score of a verbatim copy; begin
    and end are characters of the text in normal form C. The seeds are all
    pairs and triples of neighbouring words of an item that few documents
    hold, so a copy is aligned if any of them is left unchanged; a stretch of
    an item without a rare triple keeps its rarest. Only the benchmark's index is sent to the tasks, in
    blocks of bounded size; documents are read twice per block and never
    shuffled. Null and empty texts have no leaks, an item without words is
    never found, and an item with a null id is reported with a null id.
    Repeated items are reported each.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    found = []
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found.append(_finder(docs, part.select("item_id", "text").toPandas(), least_score))
    return F.concat(*found)
