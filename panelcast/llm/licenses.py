"""Recognise licence texts by their sentences: known sentences become identifiers, identifier sequences match rules."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Names that stand for a licence in a sentence such as "Licensed under the ... License".
LICENSE_NAMES = {
    "mit": "MIT",
    "mit x11": "MIT",
    "expat": "MIT",
    "isc": "ISC",
    "apache 2.0": "Apache-2.0",
    "apache version 2.0": "Apache-2.0",
    "apache software 2.0": "Apache-2.0",
    "bsd": "BSD",
    "bsd 2 clause": "BSD-2-Clause",
    "simplified bsd": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause",
    "new bsd": "BSD-3-Clause",
    "modified bsd": "BSD-3-Clause",
    "gpl": "GPL",
    "gnu general public": "GPL",
    "gplv2": "GPL-2.0",
    "gpl 2.0": "GPL-2.0",
    "gnu general public version 2": "GPL-2.0",
    "gplv3": "GPL-3.0",
    "gpl 3.0": "GPL-3.0",
    "gnu general public version 3": "GPL-3.0",
    "gnu lesser general public": "LGPL",
    "gnu lesser general public version 2.1": "LGPL-2.1",
    "gnu lesser general public version 3": "LGPL-3.0",
    "gnu affero general public": "AGPL",
    "gnu affero general public version 3": "AGPL-3.0",
    "mozilla public version 2.0": "MPL-2.0",
    "mpl 2.0": "MPL-2.0",
    "eclipse public version 2.0": "EPL-2.0",
    "boost software version 1.0": "BSL-1.0",
    "artistic 2.0": "Artistic-2.0",
    "unlicense": "Unlicense",
    "cc0": "CC0-1.0",
    "cc0 1.0": "CC0-1.0",
    "gnu free documentation": "GFDL",
    "2 clause bsd": "BSD-2-Clause",
    "3 clause bsd": "BSD-3-Clause",
    "lgpl 2.1": "LGPL-2.1",
    "lgpl 3.0": "LGPL-3.0",
    "agpl 3.0": "AGPL-3.0",
}

#: Sentences of licence texts as they read after normalisation; "*" stands for any words.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction *": "mit grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit notice",
    "the software is provided as is without warranty of any kind *": "mit warranty",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted *": "isc grant",
    "the software is provided as is and the author disclaims all warranties *": "isc warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd grant",
    "redistributions of source code must retain the above copyright notice *": "bsd source",
    "redistributions in binary form must reproduce the above copyright notice *": "bsd binary",
    "neither the name of * may be used to endorse or promote products *": "bsd endorse",
    "this software is provided by * as is and any express or implied warranties *": "bsd warranty",
    "you may not use this file except in compliance with the license": "apache compliance",
    "licensed under the apache license version 2.0 the license": "apache 2.0",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis *": "apache warranty",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 *": "gpl 2 or later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 *": "gpl 3 or later",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license *": "lgpl grant",
    "this program is distributed in the hope that it will be useful but without any warranty *": "gpl warranty",
    "you should have received a copy of the gnu general public license *": "gpl copy",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "mpl 2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this work has been released into the public domain *": "public domain",
    "all rights reserved": "all rights reserved",
    "apache license version 2.0 january 2004 *": "apache text",
    "gnu general public license version 2 june 1991 *": "gpl 2 text",
    "gnu general public license version 3 29 june 2007 *": "gpl 3 text",
    "gnu lesser general public license version 2.1 february 1999 *": "lgpl 2.1 text",
    "gnu lesser general public license version 3 29 june 2007 *": "lgpl 3 text",
    "gnu affero general public license version 3 19 november 2007 *": "agpl 3 text",
    "everyone is permitted to copy and distribute verbatim copies of this license document *": "verbatim copies",
    "terms and conditions for use reproduction and distribution": "apache terms",
    "end of terms and conditions": "end of terms",
}

#: Ordered rules: the sentences that must follow one another, "?" marking those that may be missing, and the licence.
RULES = [
    (["mit grant", "mit notice?", "mit warranty?"], "MIT"),
    (["isc grant", "isc warranty?"], "ISC"),
    (["bsd grant", "bsd source", "bsd binary", "bsd endorse", "bsd warranty?"], "BSD-3-Clause"),
    (["bsd grant", "bsd source", "bsd binary", "bsd warranty?"], "BSD-2-Clause"),
    (["apache 2.0", "apache compliance?", "apache warranty?"], "Apache-2.0"),
    (["gpl 3 or later", "gpl warranty?", "gpl copy?"], "GPL-3.0-or-later"),
    (["gpl 2 or later", "gpl warranty?", "gpl copy?"], "GPL-2.0-or-later"),
    (["lgpl grant", "gpl warranty?", "gpl copy?"], "LGPL"),
    (["mpl 2.0"], "MPL-2.0"),
    (["unlicense"], "Unlicense"),
    (["public domain"], "public domain"),
    (["all rights reserved"], "proprietary"),
    (["apache text", "apache terms?", "end of terms?"], "Apache-2.0"),
    (["gpl 2 text", "verbatim copies?", "end of terms?"], "GPL-2.0"),
    (["gpl 3 text", "verbatim copies?", "end of terms?"], "GPL-3.0"),
    (["lgpl 2.1 text", "verbatim copies?", "end of terms?"], "LGPL-2.1"),
    (["lgpl 3 text", "verbatim copies?"], "LGPL-3.0"),
    (["agpl 3 text", "verbatim copies?", "end of terms?"], "AGPL-3.0"),
]

#: Every known sentence has one of these, so texts without any of them and of the openings of _NAMED are done at once.
#: Each is within a word, as words may be parted by line ends and comment signs.
MARKS = ("licen", "permission", "warrant", "redistribut", "copyright", "domain", "reserved", "endorse", "provided", "condition")

FOUND = "array<struct<license: string, begin: int, end: int>>"

#: A sentence's end, or an SPDX tag with its expression. The first line has the marks that known sentences run across.
_SENTENCE_END = re.compile(
    r"free\W+software[;:]|\blicen[cs]e:(?=[ \t])|software\W+foundation[;:]|\bv(?:er)?\.(?=\s+\d)"
    r"|spdx-license-identifier:[ \t]*(?P<tag>\(*\w[\w.+:-]*\)*(?:[ \t]+(?-i:AND|OR|WITH)[ \t]+\(*\w[\w.+:-]*\)*)*)"
    r"|(?P<end>[.!?;:](?=\s|$)|\n\s*\n)",
    re.I,
)
_IDENTIFIERS = {name.lower(): name for name in [*LICENSE_NAMES.values(), *(name for _, name in RULES)]}
_NOISE = re.compile(r"[^\w.]+|\.(?!\d)|(?<!\d)\.|_")
_NAMED = re.compile(
    r"(?:.* )?(?:(?:is|are) )?(?:licensed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
    r"(?P<name>.+)$"
)
_LABEL = re.compile(r"licen[cs]e (?P<name>.+)$")
#: Words that may follow a licence's name in a sentence about it.
_AFTER_NAME = frozenset("license licence unless see and or as in by for with except where which international unported".split())
_FILLERS = frozenset("license licence the version international unported".split())
_OPENING = re.compile(r"(?:released|distributed|available|published|provided)[\W_]+under\b")
_IDENTIFIER = re.compile(r"spdx license identifier (?P<name>.+)$")
_COMMONS = re.compile(r"(?:a )?(?:creative commons|cc) (?P<kind>by|attribution)(?P<parts>(?: (?:nc|sa|nd|noncommercial|sharealike|noderivatives|noderivs))*)(?: (?P<version>\d\.\d))?$")
_PARTS = {"nc": "NC", "noncommercial": "NC", "sa": "SA", "sharealike": "SA", "nd": "ND", "noderivatives": "ND", "noderivs": "ND"}


def normalised(sentence: str) -> str:
    """Lower case, words only; dots stay inside version numbers."""
    return " ".join(_NOISE.sub(" ", sentence.lower()).split())


def may_state_license(text: str) -> bool:
    """Whether a text can hold a known sentence or name a licence at all."""
    lower = text.lower()
    return any(mark in lower for mark in MARKS) or "under" in lower and bool(_OPENING.search(lower))


def _plain(words: list[str]) -> str:
    """A licence name in one spelling: "gplv3", "gpl v3" and "gpl version 3.0" are all "gpl 3"."""
    name = re.sub(r"\b([al]?gpl)v?(?=\d)", r"\1 ", " ".join(w for w in words if w not in _FILLERS))
    return re.sub(r"\bv(?=\d)|(?<=\d)\.0\b", "", name)


_KNOWN_NAMES = {_plain(name.split()): known for name, known in LICENSE_NAMES.items()}


def named_license(sentence: str) -> str | None:
    """The licence that a normalised sentence names, such as "licensed under the mit license see below".

    The longest known name counts, if the sentence ends there or goes on with a
    word that can follow a name. So "under the mit guidance" names none.
    """
    match = _IDENTIFIER.search(sentence) or _NAMED.match(sentence) or _LABEL.match(sentence)
    if not match:
        return None
    words = match["name"].split()
    for end in range(min(len(words), 12), 0, -1):
        if end < len(words) and words[end] not in _AFTER_NAME:
            continue
        commons = _COMMONS.match(" ".join(w for w in words[:end] if w not in _FILLERS))
        if commons:
            parts = [_PARTS[x] for x in commons["parts"].split()]
            return "-".join(["CC", "BY", *parts] + ([commons["version"]] if commons["version"] else []))
        known = _KNOWN_NAMES.get(_plain(words[:end]))
        if known:
            return known
    return None


def tagged_licenses(expression: str) -> list[str]:
    """The licences of an SPDX expression such as "(MIT OR Apache-2.0)"; an exception stays with its licence."""
    names = [name.strip("() \t").rstrip(".:-") for name in re.split(r"[ \t]+(?:AND|OR)[ \t]+", expression)]
    return [_IDENTIFIERS.get(name.lower(), name) for name in names]


def _parts(text: str) -> Iterator[tuple[int, int, str | None]]:
    """(begin, end, SPDX expression) of every sentence and every SPDX tag, in order; sentences have no expression."""
    begin = 0
    for mark in _SENTENCE_END.finditer(text):
        if mark["tag"]:
            yield begin, mark.start(), None
            yield mark.start(), mark.end(), mark["tag"]
        elif mark["end"]:
            yield begin, mark.end(), None
        else:
            continue
        begin = mark.end()
    yield begin, len(text), None


class LicenseScanner:
    """Finds licence statements and licence texts in a document."""

    def __init__(self) -> None:
        self._exact = {text: name for text, name in SENTENCES.items() if "*" not in text}
        self._open = [(re.compile(re.escape(text).replace(r"\ \*", "(?: .*)?").replace(r"\*", ".*") + "$"), name) for text, name in SENTENCES.items() if "*" in text]

    def identify(self, sentence: str) -> str | None:
        """The identifier of a normalised sentence; a licence named outright comes as "=" and its name."""
        known = self._exact.get(sentence) or next((name for pattern, name in self._open if pattern.match(sentence)), None)
        if known:
            return known
        named = named_license(sentence)
        return f"={named}" if named else None

    def _sentences(self, text: str) -> Iterator[tuple[str, int, int]]:
        """(identifier, begin, end) of the known sentences in order.

        A sentence may run over several lines, and may follow lines that don't
        end like one; so each line start is tried as its beginning, the last first.
        """
        for begin, end, tag in _parts(text):
            if tag:
                yield from ((f"={name}", begin, end) for name in tagged_licenses(tag))
                continue
            part = text[begin:end]
            if may_state_license(part):
                starts = [0, *(m.end() for m in re.finditer(r"\n", part))]
                for start in reversed(starts):
                    found = self.identify(normalised(part[start:]))
                    if found:
                        yield found, begin + start + len(part[start:]) - len(part[start:].lstrip()), end
                        break

    def scan(self, text: str | None) -> list[dict]:
        """The licences of a text with their character spans, in order; none for a null or empty text."""
        if not text or not may_state_license(text):
            return []
        known, found = list(self._sentences(text)), []
        at = 0
        while at < len(known):
            name, begin, end = known[at]
            at += 1
            if name.startswith("="):
                found.append({"license": name[1:], "begin": begin, "end": end})
                continue
            for sentences, license_name in RULES:
                if sentences[0] != name:
                    continue
                ahead = at
                for sentence in sentences[1:]:
                    if ahead < len(known) and known[ahead][0] == sentence.rstrip("?"):
                        ahead += 1
                    elif not sentence.endswith("?"):
                        break
                else:
                    found.append({"license": license_name, "begin": begin, "end": known[ahead - 1][2]})
                    at = ahead
                    break
        return found


def license_column(text: str = "text") -> Column:
    """An array of the licences found in each whole text: (license, begin, end), empty for a null text."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = LicenseScanner()
        for texts in batches:
            yield pd.Series([scanner.scan(t) for t in texts], dtype=object)

    return scan(text)
