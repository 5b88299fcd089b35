"""Similarity join, benchmark leaks, languages, tokens and licences on small made-up texts."""

import itertools
import os
import random
import re

import pytest
import sentencepiece

from panelcast.llm import jobs
from panelcast.llm.components import connected_components
from panelcast.llm.decontaminate import align, leak_column
from panelcast.llm.language import LanguageClassifier, language_column, learn_languages
from panelcast.llm.licenses import MARKS, RULES, SENTENCES, LicenseScanner, license_column
from panelcast.llm.ngram_join import choose_bands, one_per_class, similar_documents
from panelcast.llm.token_counts import TokenCounter, token_count_column
from panelcast.llm.words import WordHasher, ngram_hashes

DOCS = "doc_id long, text string, lang string, class_id string"


def _prose(draw, words):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


def _edited(draw, text, share):
    return " ".join("changed" if draw.random() < share else word for word in text.split())


def test_word_hashes_agree_with_word_equality():
    texts = ["The CAT, the cat; the İcat", "été e\u0301te\u0301 été", "漢字 x1 x1 😀 a_b", "", "!!"]
    hasher, seen = WordHasher(), {}
    for text in texts:
        hashes, starts, ends, normal = hasher.spans(text)
        for value, start, end in zip(hashes.tolist(), starts, ends, strict=True):
            word = normal[start:end].lower()
            assert re.fullmatch(r"[^\W_]+", normal[start:end]) and seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)
    assert len(ngram_hashes(hasher.words("a b c"), 5)) == 1 and not len(ngram_hashes(hasher.words(None), 5))


def test_components_of_chains_stars_and_circles(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys((200, 201, 202), 200)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_bands_reach_the_recall():
    for similarity, recall in itertools.product((0.5, 0.8, 0.95), (0.9, 0.99)):
        bands, rows = choose_bands(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall and bands * rows <= 256


def _brute_force(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links, root = dict.fromkeys(sets, 0), {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {k: (root[k], links[k]) for k in sets}


def test_similar_documents_match_all_pairs(spark, monkeypatch):
    draw = random.Random(1)
    base = [_prose(draw, n) for n in (3, 40, 150, 400)]
    texts = [*base, *base, None, "", "?!", "one", "One!"]
    texts += [_edited(draw, base[2], share) for share in (0.0, 0.01, 0.01, 0.02, 0.02, 0.3)] + [_edited(draw, base[3], 0.01) for _ in range(30)]
    texts += [_prose(draw, 60) for _ in range(40)]
    rows = [(k, text, "x", "y") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    want = _brute_force(rows)
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_documents(docs).collect()} == want
    # Large groups are compared in parts.
    monkeypatch.setattr("panelcast.llm.ngram_join.TASK_NGRAMS", 1500)
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_documents(docs).collect()} == want
    assert {r["doc_id"] for r in one_per_class(docs).collect()} == {root for root, _ in want.values()}


def test_one_per_class_of_repeated_and_nameless_rows(spark):
    rows = [(1, "a b c d e f", "x", "y"), (1, "a b c d e f", "x", "y"), (2, "A b c d e f.", None, None), (None, "q", "x", "y"), (None, "q", "x", "y")]
    kept = one_per_class(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "lang", "class_id"]
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 0, 1]
    assert one_per_class(spark.createDataFrame([], DOCS)).count() == 0


def test_leaks_are_found_verbatim_and_edited_but_not_elsewhere(spark):
    draw = random.Random(2)
    items = [(k, _prose(draw, 40)) for k in range(5)] + [(5, None), (6, ""), (None, _prose(draw, 30))]
    clean = [_prose(draw, 300) for _ in range(30)]
    texts = clean + [None, "", clean[0] + " " + items[0][1] + " " + clean[1], _edited(draw, items[1][1], 0.15), clean[2] + "\n" + items[7][1].upper()]
    # Many copies make an item's own words frequent.
    texts += [f"{_prose(draw, 20)} {items[2][1]}" for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", "text", leak_column(docs, benchmark).alias("leaks")).where("size(leaks) > 0").collect()
    leaks = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in found}
    assert leaks == {32: [0], 33: [1], 34: [None], **{k: [2] for k in range(35, 95)}}
    verbatim = next(r for r in found if r["doc_id"] == 32)
    assert verbatim["text"][verbatim["leaks"][0]["begin"] : verbatim["leaks"][0]["end"]] == items[0][1]
    nothing = leak_column(docs, spark.createDataFrame([], "item_id long, text string"))
    assert docs.where("doc_id < 3").select(nothing.alias("x")).collect() == [([],)] * 3


@pytest.mark.parametrize(("steps", "copies"), [((3, 4, 5), 0), ((4, 5), 300)])
def test_leaks_with_every_few_words_changed_are_found(spark, steps, copies):
    # Made-up items and copies; verbatim copies elsewhere make all words of an item frequent.
    draw = random.Random(4)
    items = [(step, _prose(draw, 20)) for step in steps]
    texts = [f"{_prose(draw, 50)} {' '.join('changed' if k % step == step - 1 else w for k, w in enumerate(item.split()))}" for step, item in items]
    texts += [item for _, item in items for _ in range(copies)] + [_prose(draw, 50) for _ in range(20)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", leak_column(docs, benchmark).alias("leaks")).where("size(leaks) > 0").collect()
    leaks = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in found}
    assert {k: leaks.get(k) for k in range(len(steps))} == {k: [step] for k, step in enumerate(steps)}
    assert len(leaks) == len(steps) * (1 + copies)


def test_alignment_matches_the_textbook_recurrence():
    import numpy as np

    draw = random.Random(3)
    for _ in range(50):
        a, b = ([draw.randint(0, 3) for _ in range(draw.randint(1, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = max(0, table[i][j] + (2 if x == y else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
        score, begin, end = align(np.array(a), np.array(b))
        assert score == max(map(max, table))
        assert align(np.array(a), np.array(b[begin:end])) == (score, 0, end - begin)


def test_alignment_with_a_long_repetitive_text_takes_little_memory():
    import tracemalloc

    import numpy as np

    item = np.arange(300)
    words = np.concatenate([np.full(9, -1), np.tile(item, 400)])
    tracemalloc.start()
    assert align(item, words) == (600, 9, 309)
    assert tracemalloc.get_traced_memory()[1] < 100 * len(words)
    tracemalloc.stop()


def test_languages_of_held_out_documents(spark, small_folder):
    predicted = jobs.document_languages(spark, small_folder)
    labels = spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "lang")
    rows = predicted.join(labels, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert len(rows) > 20 and sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "a", ""), (2, "12 !", "a", ""), (3, "", None, ""), (4, "good morning, dear friends", None, "")], DOCS)
    assert learn_languages(docs.where("doc_id > 2")) == {}
    found = docs.select(language_column(docs, {"b": b" guten abend liebe leute wie geht es euch ", "a": b" dear friends we wish you a good morning "}).alias("x")).collect()
    assert [r["x"]["lang"] for r in found] == ["und", "und", "und", "a"] and not found[0]["x"]["accepted"]
    assert LanguageClassifier({})("text") == ("und", 0.0)


def test_languages_of_long_documents_are_learned(spark):
    draw = random.Random(2)
    english, german = "the a of river stone under walks never green house".split(), "der die und fluss stein unter geht niemals haus nicht".split()
    texts = [(k, " ".join(draw.choices(words, k=n)), lang, "") for k, (words, n, lang) in enumerate([(english, 5000, "en"), (german, 50, "de")] * 20)]
    learned = learn_languages(spark.createDataFrame(texts, DOCS))
    assert set(learned) == {"en", "de"}
    classify = LanguageClassifier(learned)
    assert (classify("never under the green stone")[0], classify("niemals unter die und der stein")[0]) == ("en", "de")
    assert classify("½ ² ① Ⅳ 12")[0] == "und"


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_a_text_without_splices_is_encoded_a_few_times_only(model_path, monkeypatch):
    with open(model_path, "rb") as file:
        counter = TokenCounter(file.read(), 512, 16)
    encoded, starts = [], TokenCounter._starts
    monkeypatch.setattr(TokenCounter, "_starts", lambda self, text, begin: encoded.append(len(text)) or starts(self, text, begin))
    text = "a" * 100_000
    assert counter.count(text) == len(counter._model.encode(text)) and sum(encoded) < 6 * len(text)


def test_token_counts_of_spliced_chunks_equal_whole_encodings(model_path):
    with open(model_path, "rb") as file:
        model = file.read()
    whole, draw = sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(8)
    texts = ["a" * 3000, "漢字かな" * 200, "\n\n \t x" * 150, "<s> </s>" * 50, "▁▁ a ▁b" * 60, "  " * 500, "\x00a\x01" * 90]
    texts += ["".join(draw.choices(" ab漢é😀\n0<", k=600)) for _ in range(100)] + [_prose(draw, 200) for _ in range(20)]
    for chunk, overlap in ((60, 8), (100, 1), (400, 50)):
        counter = TokenCounter(model, chunk, overlap)
        assert [counter.count(t) for t in texts] == [len(whole.encode(t)) for t in texts]


def test_token_counts_of_odd_texts(spark, model_path):
    docs = spark.createDataFrame([(1, None, "", ""), (2, "", "", ""), (3, "a b", "", "")], DOCS)
    assert [r[0] for r in docs.select(token_count_column(docs, model_path)).collect()] == [0, 0, 2]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including the rights to use.

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (None, []),
        ("", []),
        ("You need a licence to drive. No permission, no warranty.", []),
        ("She works under the MIT guidance. It was published under the Apache helicopter. The license expired.", []),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Content is available under CC BY-SA 3.0 unless otherwise noted.", ["CC-BY-SA-3.0"]),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("Licensed under GPL v3. Licensed under the LGPL version 2.1.", ["GPL-3.0", "LGPL-2.1"]),
        ("Author: me\nLicense: MIT\n\nLicense: see below", ["MIT"]),
        ("   Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/\n\n TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n\n 1. Definitions.", ["Apache-2.0"]),
        ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc. <http://fsf.org/>\n Everyone is permitted to copy and distribute verbatim copies\n of this license document, but changing it is not allowed.", ["GPL-3.0"]),
        ("Some text\nLicensed under the Apache License, Version 2.0.\nMore", ["Apache-2.0"]),
        ("Released under the MIT License. Licensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"]),
        ("This work is licensed under the GNU General Public\nLicense, version 3.", ["GPL-3.0"]),
        ("# SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]),
        (f"Intro.\n\n{MIT}\n\nOther text.", ["MIT"]),
        ("Copyright 2020 Somebody. All rights reserved.", ["proprietary"]),
        ("Released under CC BY 4.0.", ["CC-BY-4.0"]),
        ("Distributed\nunder the GPLv3.", ["GPL-3.0"]),
        ("Available under CC0.", ["CC0-1.0"]),
        ("All rights\nreserved.", ["proprietary"]),
    ],
)
def test_license_rules(text, licenses):
    assert [x["license"] for x in LicenseScanner().scan(text)] == licenses


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY ARE DISCLAIMED."""
GNU = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
NOTICES = [
    ("MIT", MIT),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE."""),
    ("BSD-2-Clause", BSD.format("")),
    ("BSD-3-Clause", BSD.format("""3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
""")),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("GPL-3.0-or-later", GNU.format("program", ":", "", ",", 3)),
    ("GPL-3.0-or-later", GNU.format("program", ";", "", ";", 3)),
    ("GPL-2.0-or-later", GNU.format("program", ";", "", ";", 2)),
    ("LGPL", GNU.format("library", ";", "Lesser ", ";", 2.1)),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007"),
    ("public domain", "This work has been released into the public domain by its author."),
    ("proprietary", "Copyright 2020 Somebody. All rights reserved."),
]


@pytest.mark.parametrize(("name", "notice"), NOTICES)
@pytest.mark.parametrize("comment", ["", "# ", " * "])
def test_every_license_rule_finds_its_notice(name, notice, comment):
    text = "\n".join(comment + line for line in notice.split("\n"))
    assert [x["license"] for x in LicenseScanner().scan(text)] == [name]
    assert {name for name, _ in NOTICES} == {name for _, name in RULES}


def test_spdx_tags():
    text = "// SPDX-License-Identifier: (mit OR GPL-2.0-only WITH Linux-syscall-note)\nint x;\n/* SPDX-License-Identifier: 0BSD */"
    found = LicenseScanner().scan(text)
    assert [x["license"] for x in found] == ["MIT", "GPL-2.0-only WITH Linux-syscall-note", "0BSD"]
    assert text[found[2]["begin"] : found[2]["end"]] == "SPDX-License-Identifier: 0BSD"


def test_license_spans_and_marks(spark):
    assert all(any(mark in sentence for mark in MARKS) for sentence in SENTENCES)
    text = "Title\nReleased under the MIT License. End"
    docs = spark.createDataFrame([(1, text, "", ""), (2, None, "", "")], DOCS)
    found = [r[0] for r in docs.select(license_column()).collect()]
    assert text[found[0][0]["begin"] : found[0][0]["end"]] == "Released under the MIT License." and found[1] == []
