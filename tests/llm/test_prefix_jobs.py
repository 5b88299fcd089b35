"""Running totals, shards and the source mix, against plain Python."""

import random

from panelcast.llm.mixture import mixed_documents, rotating_weights, source_targets
from panelcast.llm.mixture import document_copies
from panelcast.llm.prefix_sums import running_totals
from panelcast.llm.shards import balanced_shards, shard_documents

DOCS = "doc_id long, text string, source string, size string"


def test_running_totals_match_a_loop(spark):
    draw = random.Random(4)
    rows = [(k, draw.choice(["a", "b", None]), draw.randint(0, 9)) for k in range(300)]
    table = spark.createDataFrame(rows, "k int, g string, v int").repartition(7)
    found = {r["k"]: (r["t"], r["t_total"]) for r in running_totals(table, ["k"], {"t": "v"}, by="g").collect()}
    sums = {}
    for k, g, v in rows:
        sums[g] = sums.get(g, 0) + v
        assert found[k][0] == sums[g]
    assert all(found[k][1] == sums[g] for k, g, _ in rows)


def test_shards_are_contiguous_balanced_and_gapless(spark):
    draw = random.Random(5)
    rows = [(k, draw.randint(1, 50)) for k in range(1000)]
    placed = sorted(tuple(r) for r in balanced_shards(spark.createDataFrame(rows, "doc_id int, size int"), 8).collect())
    shards = [s for _, _, s, _ in placed]
    assert shards == sorted(shards) and set(shards) == set(range(8))
    sizes = [sum(size for _, size, s, _ in placed if s == k) for k in range(8)]
    assert max(sizes) - min(sizes) <= 100
    for k in range(8):
        assert [slot for _, _, s, slot in placed if s == k] == list(range(shards.count(k)))


def test_small_groups_of_equal_texts_share_a_shard(spark):
    draw = random.Random(6)
    texts = [(f"text {k} " * 40, draw.randint(1, 9)) for k in range(3000)] + [("hot " * 60, 9000)]
    rows = [(k, text, "a", "x") for k, text in enumerate(t for t, copies in texts for _ in range(copies))]
    placed = shard_documents(spark.createDataFrame(rows, DOCS).repartition(6), 12).collect()
    shards, sizes = {}, [0] * 12
    for r in placed:
        shards.setdefault(r["text_crc32"], set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert sum(len(found) > 1 for found in shards.values()) == 1  # the text that fills a third of all shards
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 12
    for k in range(12):
        assert sorted(r["slot"] for r in placed if r["shard"] == k) == list(range(sum(r["shard"] == k for r in placed)))


def test_columns_may_have_any_name(spark):
    rows = spark.createDataFrame([(k, 5, "r", 1) for k in range(8)], "doc_id int, size int, rank string, line_end int")
    placed = balanced_shards(rows, 4)
    assert placed.columns == ["doc_id", "size", "rank", "line_end", "shard", "slot"] and placed.count() == 8


def test_shards_of_odd_documents(spark):
    rows = [(1, None, "a", "x"), (2, "", "a", None), (3, "é" * 50, None, ""), (3, "é" * 50, None, ""), (None, "b", "b", "b")]
    placed = shard_documents(spark.createDataFrame(rows, DOCS), 2).collect()
    assert sorted((r["doc_id"] or 0, r["size"]) for r in placed) == [(0, 2), (1, 1), (2, 1), (3, 101), (3, 101)]
    assert len({(r["shard"], r["slot"]) for r in placed}) == 5
    assert shard_documents(spark.createDataFrame([], DOCS)).count() == 0


def _targets(sizes, repeats=3):
    """Shares by weight; whatever exceeds a source's cap is shared out again among the others."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(ordered)}
    left, open_, out = sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > repeats * sizes[s]}
        if not over:
            return out | {s: level * weights[s] for s in open_}
        out |= {s: repeats * sizes[s] for s in over}
        left -= sum(repeats * sizes[s] for s in over)
        open_ -= over
    return out


def test_targets_share_out_what_small_sources_cannot_use(spark):
    for sizes in ({"a": 100, "b": 10, "c": 1, None: 500}, {"a": 5}, {"a": 0, "b": 7}, {"a": 1, "b": 2, "c": 3, "d": 1000}):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r["source"]: r["target"] for r in source_targets(rotating_weights(table)).collect()}
        want = _targets(sizes)
        assert found.keys() == want.keys() and all(abs(found[s] - want[s]) < 1e-6 for s in want)


def test_mix_reaches_targets_with_whole_documents(spark):
    draw = random.Random(6)
    rows = [(k, "w " * draw.randint(0, 20), draw.choice(["a", "a", "a", "b", "c", None]), "") for k in range(800)]
    docs = spark.createDataFrame(rows, DOCS)
    found = document_copies(docs).collect()
    assert len(found) == 800 and all(0 <= r["copies"] <= 3 for r in found)
    taken = {}
    for r in found:
        source = next(s for k, _, s, _ in rows if k == r["doc_id"])
        taken.setdefault(source, [0, r["target"]])[0] += r["size"] * r["copies"]
    assert all(abs(words - target) <= 40 for words, target in taken.values())
    again = {r["doc_id"]: r["copies"] for r in document_copies(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in found}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in found)


def test_mix_of_odd_documents(spark):
    rows = [(1, None, "a", ""), (2, "x y", None, ""), (2, "x y", None, ""), (None, "z", "b", "")]
    found = document_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r["size"] for r in found) == [0, 1, 2, 2]
    assert document_copies(spark.createDataFrame([], DOCS)).count() == 0
    assert mixed_documents(spark.createDataFrame([], DOCS)).count() == 0
