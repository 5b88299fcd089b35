"""Language identification by compression: the language whose sample text compresses a document best."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents per language that the dictionaries are made of (in expectation), the
#: characters taken of each at most, and the bytes of a dictionary.
SAMPLE_DOCUMENTS, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 20_000, 110 * 1024
#: A text is compressed in blocks of this many bytes, so that long texts lean on the dictionary throughout.
BLOCK_BYTES = 2048
#: Shorter texts are repeated up to this many bytes, or zstandard would store them as they are.
LEAST_BYTES = 256
#: The best language must save this share of bytes against the second best, or the prediction is rejected.
LEAST_MARGIN = 0.01
UNDETERMINED = "und"

#: Numbers that regular expressions take for word characters, such as fractions and circled digits.
_NUMBERS = frozenset(c for c in map(chr, range(0x80, 0x20000)) if c.isnumeric() and not c.isalpha())
_BLANKS = dict.fromkeys(map(ord, _NUMBERS), " ")
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_OPTIONS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 3,
    "target_length": 16,
    "search_log": 4,
    "window_log": 17,
    "hash_log": 17,
    "chain_log": 17,
    "write_content_size": False,
}


def _letters(text: str | None) -> bytes:
    """The lower-case words of a text; digits, marks and line breaks say nothing about the language."""
    lower = (text or "").lower()
    if not lower.isascii() and not _NUMBERS.isdisjoint(lower):
        lower = lower.translate(_BLANKS)
    words = _NOT_LETTERS.sub(" ", lower).strip()
    return f" {words} ".encode("utf-8", "replace") if words else b""


def learn_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """A raw-content dictionary for each value of ``lang``, from a bounded sample of (doc_id, text, lang).

    About ``sample_documents`` texts per language are drawn by a hash of
    doc_id; null languages take no part, and equal texts count once. Of a text
    over ``SAMPLE_CHARS`` characters, so many are taken from a place that also
    depends on doc_id, so languages of long documents are learned too. Mislabelled texts would spoil a dictionary, so each
    half of the sample is checked with dictionaries of the other.
    """
    spare = F.length("text") - SAMPLE_CHARS
    place = F.when(spare > 0, F.pmod(F.xxhash64("doc_id"), spare + 1).cast("int")).otherwise(0)
    usable = labelled.where("lang is not null and text != ''").withColumn("text", F.substring("text", place + 1, SAMPLE_CHARS))
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_documents / n))))
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = usable.where(draw < shares[F.col("lang")]).select("lang", "text").distinct().toPandas()
    letters = sorted({(lang, _letters(text)) for lang, text in zip(sample["lang"], sample["text"], strict=True)})
    draws = np.random.default_rng(3).permutation(len(letters))
    halves = [[letters[k] for k in draws[half::2]] for half in (0, 1)]
    kept = [_agreeing(halves[0], _dictionaries(halves[1])), _agreeing(halves[1], _dictionaries(halves[0]))]
    return _dictionaries(kept[0] + kept[1]) or _dictionaries(halves[0] + halves[1])


def _dictionaries(texts: list[tuple[str, bytes]]) -> dict[str, bytes]:
    joined: dict[str, bytes] = {}
    for lang, letters in texts:
        if len(joined.get(lang, b"")) < DICTIONARY_BYTES:
            joined[lang] = joined.get(lang, b"") + letters
    return {lang: text[:DICTIONARY_BYTES] for lang, text in joined.items() if len(text) >= 8}


def _agreeing(texts: list[tuple[str, bytes]], dictionaries: dict[str, bytes]) -> list[tuple[str, bytes]]:
    """The texts whose label the other texts' dictionaries confirm, or know nothing of."""
    classify = LanguageClassifier(dictionaries)
    return [(lang, x) for lang, x in texts if lang not in dictionaries or classify.of_letters(x)[0] == lang]


class LanguageClassifier:
    """Compresses a text with each language's dictionary; the smallest result names the language."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        options = zstandard.ZstdCompressionParameters(**_OPTIONS)
        self._compressors = {}
        for lang, content in sorted(dictionaries.items()):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=options)
            self._compressors[lang] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options)

    def __call__(self, text: str | None) -> tuple[str, float]:
        """(language, share of bytes that it saves against the second best)."""
        return self.of_letters(_letters(text))

    def of_letters(self, letters: bytes) -> tuple[str, float]:
        if not letters or not self._compressors:
            return UNDETERMINED, 0.0
        letters *= -(-LEAST_BYTES // len(letters))
        blocks = [letters[k : k + BLOCK_BYTES] for k in range(0, len(letters), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self._compressors.items())
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def language_column(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> Column:
    """A struct (lang, score, accepted) for each whole text.

    ``lang`` is the best language, or ``und`` for a text that is null or has
    no letter, and for all texts if no language was learned; ``score`` (0 to 1) is its margin over the second best, and
    ``accepted`` tells whether that is at least ``LEAST_MARGIN``. Ties go to
    the first language by name, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = LanguageClassifier(shared.value)
        for texts in batches:
            yield pd.DataFrame([classifier(t) for t in texts], columns=["lang", "score"])

    best = predict(text)
    return best.withField("accepted", (best["lang"] != UNDETERMINED) & (best["score"] >= LEAST_MARGIN))
