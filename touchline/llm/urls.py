"""Filtering pages by their address: rules first, then the words in it.

Names in addresses run words together. Each part of a host and each word of a path is split into the words
that are most likely under the word counts of the pages' own text (a Viterbi
search over a unigram model). Hosts with one of a few telling words then serve
as examples of what to block, all others of what to allow, and multinomial
naive Bayes carries that over to the other words of hosts and paths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import stored, table

#: Words that mark a host as one to block.
TELLING = ("ads", "adult", "bets", "casino", "pills", "porn", "poker", "spam", "xxx")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters by which words are looked up in names.
_HEAD = 24
#: Added to every count, so that a word seen on one side only decides little.
_SMOOTHING = 0.1


class Rule(NamedTuple):
    """Holds for ``domain`` and all below it, where the path starts with ``path``."""

    verdict: str
    domain: str
    path: str = "/"


RULES = (
    Rule("block", "net"), Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"),
)


def split_words(part: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words that ``part`` runs together. An unknown word of
    ``n`` letters counts as ``10 ** -n`` occurrences."""
    sizes = sorted({len(word) for word in counts})
    best = [(0.0, 0)]
    unknown = (-math.inf, 0)  # the best split that ends in an unknown word, before its share of the total
    for end in range(1, len(part) + 1):
        unknown = max((unknown[0], unknown[1]), (best[end - 1][0], end - 1))
        unknown = (unknown[0] - math.log(10), unknown[1])
        known = [(best[end - size][0] + math.log(counts[part[end - size:end]]), end - size)
                 for size in sizes if size <= end and part[end - size:end] in counts]
        score, start = max([unknown, *known])
        best.append((score - math.log(total + 1), start))
    words, end = [], len(part)
    while end:
        start = best[end][1]
        words.append(part[start:end])
        end = start
    return words[::-1]


def _parts(host: Column) -> Column:
    return F.filter(F.split(host, "[.-]"), lambda part: part != "")


def word_counts(pages: DataFrame, text_col: str) -> DataFrame:
    """How often each word occurs in the visible text of all pages."""
    plain = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"(?s)<(script|style).*?</\1>|<[^>]*>", " ")
    return pages.select(F.explode(F.regexp_extract_all(F.translate(plain, _UPPER, _LOWER), F.lit(r"\p{L}+"), F.lit(0))).alias(
        "word")).groupBy("word").agg(F.count("*").alias("n"))


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name`` and the ``words`` that its ``parts`` run together, for each row of
    ``names``. Only counts of words that a name may hold are brought to it: those
    whose first letters (all, for most words) occur in it."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    places = names.select("name", F.explode(F.array_distinct("parts")).alias("part")).select(
        "name", "part", F.explode(F.sequence(F.lit(1), F.length("part"))).alias("start"))
    inside = places.select("name", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(_HEAD), F.length("part") - F.col("start") + 1)),
        lambda size: F.substring("part", F.col("start"), size))).alias("head")).distinct()
    known = inside.join(counts.withColumn("head", F.substring("word", 1, _HEAD)), "head").groupBy("name").agg(
        F.collect_list(F.struct("word", "n")).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for parts, known in zip(batch.column("parts").to_pylist(), batch.column("known").to_pylist(), strict=True):
                held = {k["word"]: k["n"] for k in known or ()}
                words.append([word for part in parts for word in split_words(part, held, total)])
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(words, pa.list_(pa.string()))], names=["name", "words"])

    return names.join(known, "name", "left").select("name", "parts", "known").mapInArrow(split, "name string, words array<string>")


def word_weights(hosts: DataFrame, tokens: DataFrame, telling: Sequence[str] = TELLING) -> tuple[DataFrame, float]:
    """Log-odds for blocking of each word, and those of any host, learned from
    ``hosts`` (with ``words``) and the ``tokens`` (host, word) seen with each.
    Every word counts once per host, however many pages a host has."""
    marked = hosts.select("host", F.arrays_overlap("words", F.array(*map(F.lit, telling))).alias("bad"))
    bad, good = marked.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    counts = stored(tokens.join(marked, "host").groupBy("word").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")), "url-words")
    all_bad, all_good, size = counts.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()

    def share(count: str, total: int | None) -> Column:
        return (F.col(count) + _SMOOTHING) / ((total or 0) + _SMOOTHING * (size + 1))

    weight = F.log(share("bad", all_bad)) - F.log(share("good", all_good))
    return counts.select("word", weight.alias("weight")), math.log((bad + 0.5) / (good + 0.5))


def _scores(lists: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """Sum of the weights of each list of words."""
    return lists.select(key, F.explode("words").alias("word")).join(weights, "word").groupBy(key).agg(
        F.sum("weight").alias("score"))


def _fitting_rules(hosts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each host, the rules for it or a domain above, longest first."""
    listed = hosts.sparkSession.createDataFrame(
        [(r.domain, r.domain + r.path, r.path, r.verdict) for r in rules],
        "domain string, rule string, prefix string, verdict string")
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain"))
    return above.join(listed, "domain").groupBy("host").agg(F.sort_array(F.collect_set(F.struct(
        (-F.length("rule")).alias("order"), "rule", "prefix", "verdict"))).alias("rules"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, telling: Sequence[str] = TELLING,
               id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of
    every row.

    The longest rule that fits decides; where none does (``rule`` is null),
    the words of host and path do, ``block`` if they are more likely on a host
    to block (``score`` above 0). A null url, or one without ``://``, has an
    empty host and path and is judged like any host without words. Repeated
    rows get equal verdicts; no rows give none.
    """
    url = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url_col), F.lit(""))
    read = pages.select(
        F.col(id_col).alias("id"), F.translate(F.regexp_extract(text, url, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(text, url, 2).alias("path")).withColumn("said", F.array_join(F.array_sort(
            F.regexp_extract_all(F.translate("path", _UPPER, _LOWER), F.lit(r"\p{L}+"), F.lit(0))), " "))
    seen = stored(read.groupBy("host", "said").agg(F.count("*").alias("pages")), "url-hosts")
    named = seen.select("host").distinct()
    known = pages.sparkSession.createDataFrame([(word, 1) for word in telling], "word string, n long")
    counts = stored(word_counts(pages, text_col).unionAll(known).groupBy("word").agg(F.sum("n").alias("n")), "url-counts")
    hosts = stored(split_names(named.select(F.col("host").alias("name"), _parts(F.col("host")).alias("parts")), counts).withColumnRenamed(
        "name", "host"), "url-host-words")
    paths = seen.select("host", F.explode(F.split("said", " ")).alias("name")).where("name <> ''")
    path_words = stored(split_names(paths.select("name").distinct().withColumn("parts", F.array("name")), counts), "url-path-words")
    on_paths = paths.distinct().join(path_words, "name").select("host", F.explode("words").alias("word"))
    weights, prior = word_weights(
        hosts, hosts.select("host", F.explode("words").alias("word")).unionAll(on_paths).distinct(), telling)
    of_host = named.join(_scores(hosts, "host", weights), "host", "left").join(_fitting_rules(named, rules), "host", "left").select(
        "host", F.coalesce("score", F.lit(0.0)).alias("host_score"), "rules")
    of_path = seen.select("said").distinct().select("said", F.explode(F.split("said", " ")).alias("name")).join(
        _scores(path_words, "name", weights), "name").groupBy("said").agg(F.sum("score").alias("path_score"))
    rule = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["prefix"])), F.lit(0))
    score = F.lit(prior) + F.col("host_score") + F.coalesce("path_score", F.lit(0.0))
    return read.join(of_host, "host", "left").join(of_path, "said", "left").select(
        F.col("id").alias(id_col), "host", "path", rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(score > 0, "block").otherwise("allow")).alias("verdict"), score.alias("score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by their address."""
    return judge_urls(table(spark, folder, "pages"))
