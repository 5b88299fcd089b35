"""URL verdicts, page texts and top-k search on small made-up tables."""

import random

import pytest

from panelcast.llm import jobs, topk
from panelcast.llm.topk import top_inner_products
from panelcast.llm.url_filter import judge_urls, segment_names
from panelcast.llm.wrappers import Item, align, extract_main_text, fold_repeats, page_blocks

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def test_rules_hosts_and_paths(spark):
    urls = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://notexample.com/de/1#t": ("notexample.com", "/de/1", None, "allow"),
        "https://x.example.com/de/1": ("x.example.com", "/de/1", "example.com/de/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://é.org/fr/a://b": ("é.org", "/fr/a://b", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in [*urls, None]], "url string, host string")
    found = judge_urls(pages, RULES)
    assert found.count() == len(urls) + 1
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()} == urls
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_joined_host_names_are_split_and_blocked(spark):
    hosts = ["cheappills.shop", "freecasino.biz", "www.sciencenews.info", "history.school.info", "casino-win.biz", "plain.info"]
    pages = spark.createDataFrame([(f"http://{h}/{k}",) for h in hosts for k in range(5)], "url string")
    verdicts = {(r["host"], r["verdict"]) for r in judge_urls(pages).collect()}
    assert verdicts == {(h, "block" if h.endswith(("shop", "biz")) else "allow") for h in hosts}


def test_path_words_of_labelled_hosts_are_learned(spark):
    urls = [f"http://h{k}.{word}.info/{path}/{n}" for k in range(20) for word, path in (("casino", "freispiele"), ("school", "vorlesung")) for n in range(2)]
    neutral = {"http://plain.info/freispiele/7": "block", "http://plain.info/vorlesung/7": "allow", "http://plain.info/other": "allow"}
    pages = spark.createDataFrame([(u,) for u in [*urls, *neutral]], "url string")
    assert {r["url"]: r["verdict"] for r in judge_urls(pages).collect() if r["url"] in neutral} == neutral


def test_segmentation_takes_the_most_probable_split(spark):
    words = spark.createDataFrame([("new", -3.0), ("news", -4.0), ("spaper", -30.0), ("paper", -3.0), ("ne", -9.0)], "word string, log_share double")
    names = spark.createDataFrame([("newspaper",), ("newpaper",), ("newspaper",), ("",), (None,)], "name string")
    found = {r["name"]: r["words"] for r in segment_names(names, words).collect()}
    assert found == {"newspaper": ["news", "paper"], "newpaper": ["new", "paper"]}


def test_long_unknown_names_stay_whole(spark):
    names = ["versicherungsvergleich", "x" * 3000]
    words = spark.createDataFrame([("new", -3.0)], "word string, log_share double")
    found = {r["name"]: r["words"] for r in segment_names(spark.createDataFrame([(n,) for n in names], "name string"), words).collect()}
    assert found == {n: [n] for n in names}


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (None, []),
        ("", []),
        ("plain &amp; simple\n text", ["plain & simple text"]),
        ("<p>a<b>b</b> c<br>d<p>e", ["ab c d", "e"]),
        ("<script>var a='<p>no</p>';</script><div>yes</div><!-- <p>no</p>", ["yes"]),
        ('<div class="cookie-notice">no</div><div title="a>b">yes</div></span></div>', ["yes"]),
        ("<nav><ul><li>no</ul></nav><header>no</header><article><header>yes</header>2 < 3</article>", ["yes", "2 < 3"]),
        ("<form><p>no</p></form><p>&eacute;&#233;&nbsp;x", ["éé x"]),
        ('<div class="content no-sidebar"><article><p>yes</p></article></div>', ["yes"]),
        ('<div class="site-content has-sidebar"><p>yes</p><div class="sidebar">no</div></div>', ["yes"]),
        ('<div class="right-sidebar"><p>a long yes</p><div class="ad">no</div></div>no', ["a long yes", "no"]),
        ('<p>a long yes</p><div class="right-sidebar">no</div>', ["a long yes"]),
        ('<article><div class="entry-header"><h1>yes</h1></div><p>yes</p><article>no</article></article><article class="comment">no</article>', ["yes", "yes"]),
        ('<div class="ad">a long text of an advert</div><article>x</article>', ["x"]),
    ],
)
def test_blocks_of_a_page(page, texts):
    assert [text for _, text in page_blocks(page)] == texts


def test_wrappers_gain_slots_repeats_and_optional_places():
    first = fold_repeats([Item("h1", "A"), Item("p", "x"), Item("p", "y"), Item("end", "same")])
    second = fold_repeats([Item("h1", "B"), Item("note", "n"), Item("p", "z"), Item("end", "same")])
    wrapper = align(first, second)
    assert [(x.path, x.text, x.repeated, x.optional) for x in wrapper] == [
        ("h1", None, False, False),
        ("note", "n", False, True),
        ("p", None, True, False),
        ("end", "same", False, False),
    ]
    groups = fold_repeats([Item("dt", "1"), Item("dd", "2"), Item("dt", "3"), Item("dd", "4")])
    assert [(x.path, x.repeated, [y.path for y in x.group]) for x in groups] == [("dt+dd", True, ["dt", "dd"])]


def test_main_text_leaves_out_the_template(spark):
    # Made-up pages: menus and adverts differ from page to page, one line of the article is part of the template.
    def page(k):
        return (
            f"<html><head><title>t{k}</title></head><body><nav><a>menu {k}</a></nav><div class='top'>site {k}</div>"
            f"<article><h1>Title {k}</h1><p>First {k}.</p>{'<p>More.</p>' * (k % 3)}<div>Read more here</div></article>"
            f"<div class='comments'><p>reader {k}</p></div><footer>foot {k}</footer></body></html>"
        )

    rows = [(k, f"http://site.example/{k}", page(k), "x") for k in range(12)]
    rows += [(20, None, None, "x"), (21, "http://one.example/", "<p>Only</p> <p>page</p>", "x"), (22, "", "", "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, host string")
    found = {r["page_id"]: r["main_text"] for r in extract_main_text(pages).collect()}
    for k in range(12):
        assert found[k] == " ".join([f"Title {k}", f"First {k}.", *["More."] * (k % 3)])
    assert (found[20], found[21], found[22]) == ("", "Only page", "")
    assert extract_main_text(pages.limit(0)).count() == 0


def test_texts_that_articles_share_stay(spark):
    # Made-up recipes with a common heading and note, and one article with a quotation that is stored six times.
    rows = [(k, "http://cook.example/", f"<article><h1>Dish {k}</h1><h2>Ingredients</h2><p>Salt {k}</p><p>Serve hot.</p></article>") for k in range(10)]
    quoted = "<body><div>On birds</div><div>They sing.</div><div>And <i>how</i>!</div></body>"
    rows += [(20 + k, "http://bird.example/", quoted) for k in range(6)] + [(30, "http://bird.example/", "<body><div>On fish</div></body>")]
    found = {r["page_id"]: r["main_text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(found[k] == f"Dish {k} Ingredients Salt {k} Serve hot." for k in range(10))
    assert all(found[20 + k] == "On birds They sing. And how!" for k in range(6)) and found[30] == "On fish"


def test_long_template_texts_are_left_out(spark):
    # Made-up pages with the same long disclaimer.
    notice = "Nothing on this site is advice of any kind. " * 20
    rows = [(k, "http://site.example/", f"<article><h1>Title {k}</h1><p>Text {k}</p><div>{notice}</div></article>") for k in range(8)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r["page_id"]: r["main_text"] for r in extract_main_text(pages).collect()} == {k: f"Title {k} Text {k}" for k in range(8)}


def test_template_behind_long_varied_articles(spark):
    # Made-up pages of 250 blocks, each in another order, that end with the same notice.
    draw = random.Random(5)

    def page(k):
        blocks = [(draw.choice(["h2", "h3", "p", "pre", "blockquote"]), f"text {k} {n}") for n in range(250)]
        body = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
        return f"<body><section>{body}<div>Read more here</div></section></body>", " ".join(text for _, text in blocks)

    made = [page(k) for k in range(12)]
    pages = spark.createDataFrame([(k, "http://site.example/", html) for k, (html, _) in enumerate(made)], "page_id int, url string, html string")
    found = {r["page_id"]: r["main_text"] for r in extract_main_text(pages).collect()}
    assert found == {k: text for k, (_, text) in enumerate(made)}


def _brute_force(rows, queries, k):
    usable = [(i, v) for i, v in rows if v is not None and all(x is not None and abs(x) < float("inf") for x in v)]
    out = []
    for query, vector in [r for r in usable if r[0] in queries]:
        scores = sorted((-sum(int(a * b) for a, b in zip(vector, v, strict=False)), i) for i, v in usable if i != query)
        out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_top_products_equal_all_pairs(spark, monkeypatch):
    draw = random.Random(9)
    rows = [(k, [float(round(draw.gauss(0, 1 + k % 7) * 9)) for _ in range(20)]) for k in range(400)]
    rows += [(500, None), (501, [None] * 20), (502, [float("nan")] * 20), (503, [float("inf")] * 20), (504, [0.0] * 20), (505, [1.0]), (506, [])]
    rows += [(k, rows[3][1]) for k in range(600, 640)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    for block in (4096, 64):
        monkeypatch.setattr("panelcast.llm.topk.BLOCK", block)
        found = top_inner_products(vectors, vectors.where("vec_id % 10 = 0"), 5)
        assert sorted(map(tuple, found.collect())) == _brute_force(rows, {i for i, _ in rows if i % 10 == 0}, 5)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0])], "vec_id long, vector array<double>")
    assert sorted(map(tuple, top_inner_products(vectors, vectors).collect())) == [(0, 1, 1, 5), (1, 1, 0, 5)]
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0
    assert top_inner_products(vectors, vectors.limit(0)).count() == 0


def test_embedding_job_on_odd_rows(spark, odd_folder):
    rows = jobs.nearest_embeddings(spark, odd_folder).collect()
    assert rows and all(r["query_id"] % 100 == 0 and r["query_id"] != r["vec_id"] for r in rows)


def test_thresholds_group_ids_apart_from_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 16)
    monkeypatch.setattr(topk, "SENT_BLOCKS", 2)
    rows = [(i, [float((i * j) % 23 - 11) for j in range(1, 9)]) for i in range(120)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_inner_products(vectors, vectors, 5)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, {i for i, _ in rows}, 5)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Pairs of blocks are neither shuffled nor stored: the only repartitioning is that of the finished answers.
    assert "Repartition" not in plan
