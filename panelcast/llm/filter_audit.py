"""How filters of a corpus interact: what each removes in every order, and its fair share of all removals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize, work_path

#: More filters would give more than 5,040 orders per part.
MOST_FILTERS = 7

_STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def content_conditions(text: Column) -> dict[str, Column]:
    """Failure conditions that look at one text alone, which must not be null.

    A: under 50 words; B: under 65% of the words are distinct; C: over 5% of
    the characters are capitals A to Z; D: holds a mark of code or markup.
    Words are runs of anything but ASCII white space.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)).cast("long") * 100 < F.size(words).cast("long") * 65,
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """(part, failed, docs, good, toxic): how many documents fail exactly one set of filters, per source.

    ``failed`` is a bit set: bit k stands for the k-th of ``conditions``, and
    the bit after them for copies, the documents whose whole text has already
    appeared under a smaller doc_id. Of equal texts one row is no copy: that
    of the smallest doc_id, null ids last. A null text is empty, a null source
    belongs to the part of the empty name. ``good`` and ``toxic`` count labels
    of 1; a document labelled several times takes the largest label.

    Texts are read once and only their checksums shuffled. Equal texts are
    counted before the shuffle, so a text that fills a third of the corpus
    costs no more than any other.
    """
    text = F.coalesce("text", F.lit(""))
    failed = reduce(add, (F.coalesce(c, F.lit(False)).cast("int") * 2**k for k, c in enumerate(conditions.values())), F.lit(0))
    light = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cell = ["part", "failed", "good", "toxic"]
    marked = light.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    counted = marked.groupBy("digest", *cell).agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"))
    texts = materialize(counted, work_path(docs.sparkSession, "text_counts"))
    originals = texts.groupBy("digest").agg(F.min(F.struct(F.isnull("first").alias("no_id"), "first", *cell)).alias("own")).select("own.*")
    copy = F.lit(2 ** len(conditions))
    # Every document counts as a copy; then each original moves over.
    moves = [
        texts.select("part", (F.col("failed") + copy).alias("failed"), "good", "toxic", "docs"),
        originals.select("part", (F.col("failed") + copy).alias("failed"), "good", "toxic", F.lit(-1).cast("long").alias("docs")),
        originals.select(*cell, F.lit(1).cast("long").alias("docs")),
    ]
    return (
        reduce(DataFrame.union, moves)
        .groupBy("part", "failed")
        .agg(F.sum("docs").alias("docs"), *(F.sum(F.col("docs") * F.col(c)).alias(c) for c in ("good", "toxic")))
    )


def removal_potentials(removed: np.ndarray) -> np.ndarray:
    """The potential of every coalition of filters, times the factorial of their number.

    ``removed[S]`` is what the filters in bit set S remove together. The
    potential P of no filter is 0, and that of S is (removed[S] + the sum of
    P(S without i) over its filters i) / |S|. The factorial makes it whole.
    """
    filters = len(removed).bit_length() - 1
    potential = np.zeros(len(removed), np.int64)
    for members in range(1, len(removed)):
        smaller = sum(potential[members ^ 1 << k] for k in range(filters) if members >> k & 1)
        potential[members] = (factorial(filters) * removed[members] + smaller) // members.bit_count()
    return potential


def filter_steps(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each filter removes at each step of every order, per part.

    ``counts`` comes from ``failure_counts``; bit k of its sets is the k-th of
    ``filters``. Per part, order and step: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` ones that fail its filter but were gone
    before, ``unique_fails`` that fail no other filter, and the good and toxic
    ones among the removed. ``shapley`` sums what the filter removes over all
    orders: the potential of all filters minus that without this one. All
    steps are differences between coalitions, so nothing is simulated. A part
    is one group of at most 2^filters rows. No documents give no rows.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be audited together")
    everyone = 2 ** len(filters) - 1

    def steps(cells: pd.DataFrame) -> pd.DataFrame:
        failed = cells["failed"].to_numpy()
        hit = (np.arange(everyone + 1)[:, None] & failed) > 0
        removed, good, toxic = (hit @ cells[c].to_numpy() for c in ("docs", "good", "toxic"))
        total, potential = cells["docs"].sum(), removal_potentials(removed)
        rows = []
        for order in permutations(range(len(filters))):
            name, before = "".join(filters[k] for k in order), 0
            for step, k in enumerate(order, 1):
                own, after = 1 << k, before | 1 << k
                here = removed[after] - removed[before]
                rows.append((
                    name, step, total - removed[after], here, removed[own] - here, removed[everyone] - removed[everyone ^ own],
                    good[after] - good[before], toxic[after] - toxic[before], potential[everyone] - potential[everyone ^ own],
                ))
                before = after
        found = pd.DataFrame(rows, columns=[c.split()[0] for c in _STEPS.split(", ")[1:]])
        found.insert(0, "part", cells["part"].iloc[0])
        return found

    return counts.groupBy("part").applyInPandas(steps, _STEPS)
