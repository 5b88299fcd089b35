"""The audit of interacting filters, against a simulation of every order."""

import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.filter_audit import content_conditions, failure_counts, filter_steps, removal_potentials

DOCS = "doc_id long, text string, source string, digest string, part string"
LABELS = "doc_id long, quality int, toxic int, failed int"


def _fails(text, smaller_texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": text in smaller_texts,
    }


def _simulated(docs, labels):
    """Applies the filters one after another to every part, in every order."""
    good = {d for d, quality, _, _ in labels if quality == 1}
    toxic = {d for d, _, bad, _ in labels if bad == 1}
    seen, parts = set(), {}
    for doc_id, text, source, *_ in sorted(docs, key=lambda row: row[0]):
        parts.setdefault(source or "", {})[doc_id] = _fails(text or "", seen)
        seen.add(text or "")
    found = {}
    for part, fails in parts.items():
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(fails)
            for step, name in enumerate(order, 1):
                failing = {d for d in fails if fails[d][name]}
                gone = failing & left
                redundant = len(failing - left)
                left -= gone
                share[name] += len(gone)
                unique = sum(fails[d][name] and sum(fails[d].values()) == 1 for d in fails)
                found[part, "".join(order), step] = [len(left), len(gone), redundant, unique, len(gone & good), len(gone & toxic)]
        for (where, order, step), values in found.items():
            if where == part:
                values.append(share[order[step - 1]])
    return found


def _audit(spark, docs, labels):
    conditions = content_conditions(F.coalesce("text", F.lit("")))
    counts = failure_counts(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS), conditions)
    return filter_steps(counts, [*conditions, "E"])


def test_steps_match_a_simulation_of_all_orders(spark):
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(90)] + ["Ä", "NASA", "ﬁ", " x"]
    texts = [None, "", " \n\t ", "a|b", "CAPITALS ONLY"]
    texts += [draw.choice([" ", "\n\x0b"]).join(draw.choices(vocabulary[: draw.randint(20, 94)], k=draw.randint(30, 120))) for _ in range(40)]
    texts += [text + draw.choice(["", " #1", " 50%", " XYZ" * 40]) for text in texts[5:25]]
    docs = [(k, draw.choice(texts), draw.choice(["web", "books", "", None]), "x", None) for k in range(300)]
    labels = [(k, draw.choice([0, 1, None]), draw.choice([0, 1, None]), 3) for k in range(0, 320, 2)] + [(None, 1, 1, 1)]
    rows = _audit(spark, docs, labels).collect()
    want = _simulated(docs, labels)
    assert len(rows) == 600 * 3 == len(want)
    for row in rows:
        assert list(row)[3:] == want[row["part"], row["filter_order"], row["step"]]


def test_a_document_that_is_long_repeated_or_without_id(spark):
    long_text = "word " * 300_000
    docs = [(5, long_text, "a", None, None), (5, long_text, "a", None, None), (None, long_text, "b", None, None), (None, None, None, None, None)]
    rows = {(r["part"], r["step"]): r for r in _audit(spark, docs, []).where("filter_order = 'EABCD'").collect()}
    assert rows["a", 1]["removed"] == 1 and rows["b", 1]["removed"] == 1 and rows["", 1]["removed"] == 0
    assert rows["a", 3]["removed"] == 1 and rows["", 2]["removed"] == 1
    assert _audit(spark, [], []).count() == 0


def test_potentials_share_out_every_removal():
    removed = np.array([0, 4, 6, 7])
    potential = removal_potentials(removed)
    # Two orders: the first filter removes 4 or 1 rows, the second 3 or 6.
    assert [potential[3] - potential[2], potential[3] - potential[1]] == [4 + 1, 3 + 6]


def test_too_many_filters_are_an_error(spark):
    with pytest.raises(ValueError):
        filter_steps(spark.createDataFrame([], "part string, failed int, docs long, good long, toxic long"), list("ABCDEFGH"))
