"""Extract the main text of web pages with wrappers inferred per host.

A wrapper is a regular expression without alternatives over the blocks of a
page: a sequence of block paths, some optional, some repeated, each with a
constant text or a text slot. It is found by aligning pages of the same host
one after another; where they differ, the wrapper gains an optional or repeated
group or a slot. The wrapper shows where the host keeps its articles, and which
texts inside them belong to the template.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.url_filter import host_of
from panelcast.session import materialize, work_path

#: Elements that never hold article text, and those whose content is no markup.
SKIPPED = frozenset(
    "head nav footer aside form button select option input textarea label dialog menu noscript iframe object "
    "svg canvas audio video template script style title math".split()
)
_RAW = "script|style|textarea|title|noscript|template|svg|iframe|xmp"
#: Elements that are part of the text around them; all others begin a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark meter output q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr nobr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark what surrounds an article, or an article itself.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs "
    "header footer masthead sidebar aside widget related recommended comment comments disqus reply replies respond cookie "
    "cookies consent notice alert popup modal overlay newsletter subscribe subscription signup login share sharing social "
    "toolbar pagination pager skip copyright disclaimer complementary contentinfo search".split()
)
ARTICLE_WORDS = frozenset("article main post entry content story".split())
#: Class names that start with one of these words tell how a page is laid out, not what an element is ("no-sidebar").
LAYOUT_WORDS = frozenset("no not non has have with without is hide show".split())
#: Whole class names of readers' comments, which may be articles of their own.
COMMENT_NAMES = frozenset("comment comments reply replies response responses".split())
#: Elements that hold an article's own text, even if many articles of a host have it in common.
TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption blockquote pre address summary".split())
#: Elements are wrongly taken for asides if hardly more than this share of a page's text lies outside them.
LEAST_SHARE = 0.2
#: Distinct pages that a constant text must be on, among other texts that vary, to count as template.
TEMPLATE_PAGES = 5
#: Groups in which the wrappers of one host are merged at first.
_SALTS = 64

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+>|<(?P<raw>{_RAW})\b(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*+)(?P<attrs2>[^>]*+)>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


def aside_kind(tag: str, attrs: str, parents: list[str]) -> int:
    """What an element's names say about it: 0 for text, 1 for a likely aside, 2 for a certain one.

    Names are judged as wholes: "sidebar" is an aside, "right-sidebar" probably
    one, and "has-sidebar" says nothing. Inside an article, a header belongs to
    it; an article inside another one is probably a comment.
    """
    names = {name for value in _NAMES.findall(attrs) for name in value.strip("\"'").lower().split()} if attrs else set()
    if tag in ("html", "body"):
        return 0
    if tag in ("article", "main"):
        return 2 if names & COMMENT_NAMES else int(tag == "article" and "article" in parents)
    known = ASIDE_WORDS - {"header"} if "article" in parents or "main" in parents else ASIDE_WORDS
    if names & known:
        return 2
    parts = [re.findall("[a-z]+", name) for name in names]
    return int(any(words and words[0] not in LAYOUT_WORDS and known.intersection(words) for words in parts))


def _without_asides(blocks: list[tuple[str, str, tuple[int, ...]]]) -> list[tuple[str, str]]:
    """Blocks outside all likely asides; one that holds nearly the whole page is none."""
    held: Counter[int] = Counter()
    for _, text, inside in blocks:
        held.update(dict.fromkeys(inside, len(text)))
    largest = sorted(held, key=lambda aside: (-held[aside], aside))
    total = sum(len(text) for _, text, _ in blocks)

    def outside(spared: int) -> list[tuple[str, str]]:
        asides = set(largest[spared:])
        return [(path, text) for path, text, inside in blocks if asides.isdisjoint(inside)]

    enough = range(len(largest) + 1)
    spared = bisect_left(enough, LEAST_SHARE * total, key=lambda k: sum(len(text) for _, text in outside(k)))
    return outside(spared)


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """(path, text) of every block with text, outside menus, adverts and the like.

    A path names the enclosing elements, as in "body/article/p". Character
    references are decoded and white space is turned into single spaces.
    Unclosed and misplaced tags are taken as browsers do: a block ends an open
    paragraph, and an end tag without a beginning is ignored.
    """
    blocks: list[tuple[str, str, tuple[int, ...]]] = []
    # Element, its part of the path, whether its text counts, and the likely asides around it.
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []
    text: list[str] = []

    def close_block() -> None:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if joined and (not stack or stack[-1][2]):
                blocks.append(("/".join(part for _, part, *_ in stack), joined, stack[-1][3] if stack else ()))

    at, page = 0, page or ""
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        close_block()
        if token["end"] or token["end2"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if stack and stack[-1][0] == "p" or stack and stack[-1][0] == tag and tag in ("li", "dt", "dd", "option"):
            stack.pop()
        if tag in _VOID:
            continue
        attrs = token["attrs"] or token["attrs2"] or ""
        words = {w for names in _NAMES.findall(attrs) for w in re.findall(r"[a-z]+", names.lower())} if attrs else set()
        parents = [part for _, part, *_ in stack]
        kind = aside_kind(tag, attrs, parents)
        counts = (not stack or stack[-1][2]) and not (
            tag in SKIPPED
            or tag == "header" and not {"article", "main"}.intersection(parents)
            or kind == 2
            or attrs and _HIDDEN.search(attrs)
        )
        part = "main" if words & ARTICLE_WORDS and tag in ("div", "section", "td") else tag
        inside = stack[-1][3] if stack else ()
        stack.append((tag, part, counts, (*inside, token.start()) if kind == 1 else inside))
    if at < len(page) and not page.startswith("<", at):
        text.append(page[at:])
    close_block()
    return _without_asides(blocks)


@dataclass
class Item:
    """One place of a wrapper: a block path with its text (None for a slot), or a repeated group of places.

    ``pages`` names distinct pages that have it, as many as matter for a template.
    """

    path: str
    text: str | None = None
    repeated: bool = False
    optional: bool = False
    chars: int = 0
    pages: list[str] = field(default_factory=list)
    group: list[Item] = field(default_factory=list)

    def to_list(self) -> list:
        return [self.path, self.text, self.repeated, self.optional, self.chars, self.pages, [x.to_list() for x in self.group]]

    @classmethod
    def from_list(cls, row: list) -> Item:
        return cls(*row[:6], [cls.from_list(x) for x in row[6]])


def _joined(a: Item, b: Item, same_page: bool) -> Item:
    """What two matching places have in common; differing texts become a slot."""
    return Item(
        a.path,
        a.text if a.text == b.text and not same_page else None,
        a.repeated or b.repeated or same_page,
        a.optional or b.optional,
        a.chars + b.chars,
        sorted({*a.pages, *b.pages})[:TEMPLATE_PAGES],
        [_joined(x, y, False) for x, y in zip(a.group, b.group, strict=True)],
    )


def fold_repeats(items: list[Item]) -> list[Item]:
    """Turns neighbouring repeats of one to three places into a single repeated place or group."""
    for length in (1, 2, 3):
        out: list[Item] = []
        k = 0
        while k < len(items):
            run = items[k : k + length]
            paths = [x.path for x in run]
            after = k + length
            if length > 1 and (len(run) < length or [x.path for x in items[after : after + length]] != paths):
                out.append(items[k])
                k += 1
                continue
            whole = run[0] if length == 1 else Item("+".join(paths), chars=sum(x.chars for x in run), group=run)
            while after < len(items) and [x.path for x in items[after : after + length]] == paths:
                more = items[after : after + length]
                other = more[0] if length == 1 else Item(whole.path, chars=sum(x.chars for x in more), group=more)
                whole = _joined(whole, other, True)
                after += length
            out.append(whole)
            k = after
        items = out
    return items


def _spare_places(wrapper: list[Item], page: list[Item]) -> list[int]:
    """For each place of the page, the wrapper's places that can be left out from there on without losing a match.

    They are the set bits of a number, the wrapper's last place being the
    lowest. This is the table of the longest common subsequence with one bit a
    cell, a row being computed at once, so long wrappers stay cheap.
    """
    places: dict[str, int] = {}
    for k, item in enumerate(reversed(wrapper)):
        places[item.path] = places.get(item.path, 0) | 1 << k
    every = spare = (1 << len(wrapper)) - 1
    rows = []
    for item in reversed(page):
        same = spare & places.get(item.path, 0)
        spare = (spare + same | spare - same) & every
        rows.append(spare)
    return rows[::-1]


def align(wrapper: list[Item], page: list[Item]) -> list[Item]:
    """The wrapper that fits both: matching places joined, places that one side lacks made optional."""
    rows, columns = len(wrapper), len(page)
    if [x.path for x in wrapper] == [x.path for x in page]:
        return [_joined(a, b, False) for a, b in zip(wrapper, page, strict=True)]
    spare = _spare_places(wrapper, page)
    out: list[Item] = []
    i = j = 0
    while i < rows or j < columns:
        if i < rows and j < columns and wrapper[i].path == page[j].path:
            out.append(_joined(wrapper[i], page[j], False))
            i, j = i + 1, j + 1
            continue
        from_wrapper = j == columns or i < rows and bool(spare[j] >> (rows - 1 - i) & 1)
        item = wrapper[i] if from_wrapper else page[j]
        item.optional = True
        out.append(item)
        i, j = i + from_wrapper, j + (not from_wrapper)
    return fold_repeats(out)


def _places(wrapper: list[Item]) -> Iterator[Item]:
    for item in wrapper:
        yield from _places(item.group) if item.group else (item,)


def article_root(wrapper: list[Item]) -> str:
    """The path under which the host keeps its articles: an article element, else where most text is."""
    weights: dict[str, int] = {}
    for item in _places(wrapper):
        parts = item.path.split("/")
        for depth in range(len(parts)):
            root = "/".join(parts[: depth + 1])
            weights[root] = weights.get(root, 0) + item.chars
    total = sum(item.chars for item in _places(wrapper))
    for name in ("article", "main"):
        named = [p for p in weights if p.split("/")[-1] == name and name not in p.split("/")[:-1]]
        if named:
            return max(named, key=lambda p: (weights[p], p))
    # The deepest element that is no text block itself and still holds nearly all text.
    inner = [p for p, w in weights.items() if w >= 0.9 * total and any(q.startswith(p + "/") for q in weights)]
    return max(inner, key=lambda p: (p.count("/"), p), default="")


def template_texts(wrapper: list[Item]) -> list[str]:
    """Path and text, as the wrapper has it, of what stands at the same place of many pages whose other texts differ.

    Paragraphs, headings, list items and the like stay, as articles may well
    share them ("Ingredients"). Copies of one page count once.
    """
    places = [x for x in _places(wrapper) if len(x.pages) >= TEMPLATE_PAGES]
    if all(x.text is not None for x in places):
        return []
    return [f"{x.path}\n{x.text}" for x in places if x.text is not None and x.path.rpartition("/")[2] not in TEXT_ELEMENTS]


def text_hash(text: str) -> str:
    """Stands for a block's text in wrappers, which stay small however long the text is."""
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, root, template): a wrapper for each host of (host, html), reduced to what extraction needs.

    Each task aligns the pages it reads into one wrapper per host, so a host
    with very many pages arrives as a few wrappers; these are aligned in salted
    groups and then per host.
    """

    def wrap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[str, list[Item]] = {}
            for host, page in zip(batch["host"], batch["html"], strict=True):
                blocks = page_blocks(page)
                own = [text_hash("\n".join(text for _, text in blocks))]
                items = fold_repeats([Item(path, text_hash(text), chars=len(text), pages=own) for path, text in blocks])
                if items:
                    known[host] = align(known[host], items) if host in known else items
            yield pd.DataFrame({"host": list(known), "wrapper": [json.dumps([x.to_list() for x in w]) for w in known.values()]})

    def merged(texts: pd.Series) -> list[Item]:
        wrapper: list[Item] = []
        for text in sorted(texts):
            items = [Item.from_list(x) for x in json.loads(text)]
            wrapper = align(wrapper, items) if wrapper else items
        return wrapper

    def merge_some(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [json.dumps([x.to_list() for x in merged(group["wrapper"])])]})

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        wrapper = merged(group["wrapper"])
        return pd.DataFrame({"host": group["host"].iloc[:1], "root": [article_root(wrapper)], "template": [template_texts(wrapper)]})

    partial = pages.select("host", "html").mapInPandas(wrap, "host string, wrapper string")
    salted = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(_SALTS))).applyInPandas(merge_some, "host string, wrapper string")
    return salted.groupBy("host").applyInPandas(finish, "host string, root string, template array<string>")


def main_text(page: str | None, root: str | None, template: list[str] | None) -> str:
    """The text blocks under the host's article root, without its template texts, joined by one space.

    Each entry of ``template`` is a path and the hash of a text.

    A page without that root (another layout, or one cut off) gives all its blocks.
    """
    blocks = page_blocks(page)
    inside = [b for b in blocks if root and (b[0] == root or b[0].startswith(root + "/"))] or blocks
    known = set(template) if template is not None else ()
    return " ".join(text for path, text in inside if not known or f"{path}\n{text_hash(text)}" not in known)


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Adds ``main_text`` to each row of ``pages``; a column of that name is replaced.

    Wrappers are inferred from all pages of a host and stored, so that Spark
    knows their size and, while they are small, sends them to the pages rather
    than shuffling the pages by host. A null URL counts as a host of its own. A null or empty page, or one without text, gives an empty text.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, roots, templates in batches:
            yield pd.Series([main_text(*row) for row in zip(texts, roots, templates, strict=True)], dtype=object)

    host = host_of(url)
    wrappers = materialize(
        infer_wrappers(pages.select(host.alias("host"), F.col(page).alias("html"))), work_path(pages.sparkSession, "wrappers")
    ).withColumnsRenamed(
        {"host": "_host", "root": "_root", "template": "_template"}
    )
    joined = pages.join(wrappers, host == F.col("_host"), "left")
    return joined.withColumn("main_text", extract(page, "_root", "_template")).drop("_host", "_root", "_template")
