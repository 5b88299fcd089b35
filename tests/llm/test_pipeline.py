"""The corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the a of river stone under walks never green house tree wind cold morning light paper school letter winter boat".split()
GERMAN = "der die und fluss stein unter geht niemals haus nicht baum wind kalt morgen licht papier schule brief winter boot".split()


def _text(draw, words, n=80):
    return " ".join(f"{draw.choice(words)}{draw.choice(['', 's', 'er'])}" for _ in range(n))


def test_stages_take_out_copies_leaks_and_texts_without_letters(spark, scratch):
    draw = random.Random(4)
    rows = [(k, _text(draw, words), lang, f"s{k % 2}", 0) for k, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 30)]
    item = _text(draw, ENGLISH, 30)
    odd = [(100, rows[0][1], "en", "s0", 0), (101, rows[1][1] + " ende", None, None, None), (102, f"{_text(draw, ENGLISH)} {item}", "en", "s1", 0)]
    odd += [(103, "12 34 !!", None, "s0", 0), (104, None, None, None, None), (105, "", "en", "s1", 0)]
    spark.createDataFrame(rows + odd, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch).cache()
        kept.append({r["doc_id"] for r in docs.collect()})
    clean = {r[0] for r in rows}
    assert kept[0] == clean | {100, 101, 102} and kept[1] == clean | {102} and kept[2] == clean
    # The mix takes a third of its words from s0 and two thirds from s1, so some documents of s0 go.
    assert {k for k in clean if k % 2} <= kept[3] <= clean and 45 <= len(kept[3]) < 60 and kept[4] == kept[3]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} == kept[4]


def test_documents_without_labels_stay(spark, scratch):
    docs = spark.createDataFrame([(k, f"some text {k}", None, None, None) for k in range(9)], DOCS)
    assert corpus_pipeline.keep_known_languages(spark, docs, scratch).count() == 9
