"""Judge URLs: explicit host and path rules first, then a naive Bayes classifier over segmented words."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize, work_path

#: Example words of host names that a training corpus should leave out (gambling, adult, spam
#: shops, malware, advertising) and of ordinary ones. They label the hosts that the classifier learns from.
BLOCK_WORDS = """
ad ads adult advert affiliate bet betting bingo bonus buy casino cheap cialis clickbait coupon crack deals
diet discount escort fake free gambling hack hentai jackpot keygen loan loans lottery malware nude pharma
pharmacy phishing pills pirate poker popup porn pron replica roulette sex sexy slot slots spam torrent track
tracker tracking viagra warez win winner xxx
""".split()
ALLOW_WORDS = """
academy archive art article blog book books city code college community data dev docs education encyclopedia
forum garden gov guide health help history home journal kitchen learn library magazine map math museum music
nature news open paper press project recipe research review school science society sport story student
support teach travel university weather wiki world
""".split()

#: Longest word that segmentation looks for, the share of hosts expected to be blocked, and the
#: number of hosts that an example word weighs as much as.
LONGEST_WORD, BLOCKED_SHARE, EXAMPLE_WEIGHT = 20, 0.2, 5


def host_of(url: str = "url") -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str, str]], host: str = "host", path: str = "path") -> Column:
    """The longest fitting rule of (action, host, path), as a struct (action, rule); null if none fits.

    A rule fits its host and all subdomains, where the path starts with its own.
    """
    found = F.lit(None).cast("struct<action: string, rule: string>")
    for action, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col(host) == rule_host) | F.col(host).endswith("." + rule_host)) & F.col(path).startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(action).alias("action"), F.lit(rule_host + rule_path).alias("rule"))).otherwise(found)
    return found


def _names(text: str) -> Column:
    """The runs of letters in a host or path, in lower case: whole words, or several joined into one."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda x: x != "")


def _best_splits(names: pd.Series, known: pd.Series) -> pd.Series:
    """Unigram Viterbi: the most probable split of each name into words, given its known substrings."""

    def split(name: str, words: list | None) -> list[str]:
        ends: dict[int, list[tuple[int, float]]] = {}
        for word in words if words is not None else ():
            ends.setdefault(word["begin"] + word["length"], []).append((word["begin"], word["log_share"]))
        best: list[tuple[float, int]] = [(0.0, 0)]
        unknown = (0.0, 0)  # the best begin of an unknown word, whatever its end
        for end in range(1, len(name) + 1):
            # An unknown word is the less probable the longer it is.
            unknown = max(unknown, (best[end - 1][0] + 2.5 * (end - 1), end - 1))
            options = [(best[b][0] + share, b) for b, share in ends.get(end, ())]
            best.append(max([(unknown[0] - 12.0 - 2.5 * end, unknown[1]), *options]))
        out, end = [], len(name)
        while end:
            out.append(name[best[end][1] : end])
            end = best[end][1]
        return out[::-1]

    return pd.Series([split(n, k) for n, k in zip(names, known, strict=True)], dtype=object)


def segment_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """(name, words) for each distinct ``name``: "cheappills" becomes cheap, pills.

    ``words`` holds word and ``log_share``, the logarithm of its share of all
    words. Each name is joined with the words among its substrings, so the
    vocabulary may be of any size. Unknown stretches stay together.
    """
    names = names.select("name").where("name != ''").distinct()
    spots = names.select("name", F.posexplode(F.split("name", ""))).select("name", F.col("pos").alias("begin"))
    parts = spots.select(
        "name", "begin", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("begin")))).alias("length")
    ).withColumn("word", F.expr("substring(name, begin + 1, length)"))
    known = parts.join(words, "word").groupBy("name").agg(F.collect_list(F.struct("begin", "length", "log_share")).alias("known"))
    best_splits = F.pandas_udf(_best_splits, "array<string>")
    return names.join(known, "name", "left").select("name", best_splits("name", "known").alias("words"))


def _vocabulary(host_names: DataFrame) -> DataFrame:
    """(word, log_share): how common a word is as a name of its own, over hosts with their paths and the example words.

    ``host_names`` has the distinct names of each host: (host, name).

    Half of all weight goes to the example words. A name seen on one host
    only is no evidence for itself being a word, so it doesn't count.
    """
    spark = host_names.sparkSession
    examples = spark.createDataFrame([(w,) for w in BLOCK_WORDS + ALLOW_WORDS], "word string")
    seen = host_names.groupBy(F.col("name").alias("word")).agg((F.count("*") - 1).alias("hosts"))
    seen = seen.where("hosts > 0")
    total = seen.agg(F.sum("hosts")).first()[0] or 1
    share = F.col("hosts") / total / 2
    example = F.when(F.col("example"), 0.5 / len(BLOCK_WORDS + ALLOW_WORDS)).otherwise(0.0)
    known = seen.select("word", share.alias("share")).join(examples.withColumn("example", F.lit(True)), "word", "full")
    return known.select("word", F.log(F.coalesce("share", F.lit(0.0)) + F.coalesce(example, F.lit(0.0))).alias("log_share"))


def score_urls(urls: DataFrame, blocked_share: float = BLOCKED_SHARE) -> DataFrame:
    """(host, path, score) for distinct pairs of host and path; a score above 0 says block.

    Host names are split into words, and a multinomial naive Bayes classifier
    scores the words of host and path. It learns from the hosts whose names
    hold example words of one kind only: each word of the host or its paths
    counts once for the host, however many URLs have it. Words that it never saw say nothing, so a URL without any known
    word, or an empty one, keeps the prior and is allowed.
    """
    urls = urls.select("host", "path").distinct()
    hosts = urls.select("host").distinct()
    names = urls.select("host", "path", F.explode(F.concat(_names("host"), _names("path"))).alias("name"))
    host_names = names.select("host", "name").distinct()
    spark = urls.sparkSession
    split = materialize(segment_names(names, _vocabulary(host_names)), work_path(spark, "split_names"))

    examples = {**dict.fromkeys(ALLOW_WORDS, 0), **dict.fromkeys(BLOCK_WORDS, 1)}
    label = F.when(F.col("word").isin(BLOCK_WORDS), 1).when(F.col("word").isin(ALLOW_WORDS), 0)
    of_hosts = (
        hosts.select("host", F.explode(_names("host")).alias("name")).join(split, "name").select("host", F.explode("words").alias("word"))
    )
    labelled = of_hosts.groupBy("host").agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low = high")
    words = host_names.join(split, "name").select("host", F.explode("words").alias("word")).distinct()
    counts = words.join(labelled, "host").groupBy("word").agg(F.sum("high").alias("blocked"), F.count("*").alias("hosts"))
    given = spark.createDataFrame([(w, kind * EXAMPLE_WEIGHT, EXAMPLE_WEIGHT) for w, kind in examples.items()], "word string, blocked long, hosts long")
    counts = counts.union(given).groupBy("word").agg(F.sum("blocked").alias("blocked"), F.sum("hosts").alias("hosts"))
    counts = materialize(counts, work_path(spark, "word_counts"))
    blocked, every, distinct = counts.agg(F.sum("blocked"), F.sum("hosts"), F.count("*")).first()
    allowed = F.col("hosts") - F.col("blocked")
    odds = F.log((F.col("blocked") + 1) / (blocked + distinct)) - F.log((allowed + 1) / (every - blocked + distinct))
    weights = split.select("name", F.explode("words").alias("word")).join(counts.select("word", odds.alias("odds")), "word")
    weights = weights.groupBy("name").agg(F.sum("odds").alias("odds"))
    prior = math.log(blocked_share / (1 - blocked_share))
    scored = names.join(weights, "name", "left").groupBy("host", "path").agg((F.coalesce(F.sum("odds"), F.lit(0.0)) + prior).alias("score"))
    return urls.join(scored, ["host", "path"], "left").select("host", "path", F.coalesce("score", F.lit(prior)).alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (), url: str = "url") -> DataFrame:
    """Adds host, path, rule, verdict (allow or block) and score to each row; columns of those names are replaced.

    The longest fitting rule decides, else the classifier's score. A null URL
    or one without ``://`` has an empty host and path and is allowed.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    parsed = pages.select(*kept, host_of(url).alias("host"), path_of(url).alias("path"))
    judged = parsed.join(score_urls(parsed), ["host", "path"])
    rule = matching_rule(rules)
    verdict = F.coalesce(rule["action"], F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select(*kept, "host", "path", rule["rule"].alias("rule"), verdict.alias("verdict"), "score")
