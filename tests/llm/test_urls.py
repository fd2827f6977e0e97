"""Rules, split names and learned words on invented addresses."""

from __future__ import annotations

import itertools
import math

import pytest
from touchline.llm import urls

SCHEMA = "page_id long, url string, html string, host string, words string"
TEXT = "<p>cheap pills online casino win garden music news and more</p><script>var secret = 1</script>"


def _judged(spark, addresses):
    rows = [(i, address, TEXT, "x", "y") for i, address in enumerate(addresses)]
    return {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_rules(spark):
    cases = {
        "http://a.net/x": ("net/", "block"), "http://EXAMPLE.net/en/1": ("example.net/en/", "allow"),
        "https://www.example.net/en": ("net/", "block"), "http://b.org/fr/?q": ("org/fr/", "allow"),
        "http://m.example.com/de/1#x": ("example.com/de/", "block"), "http://a.net": (None, "allow"),
        "http://planet/": (None, "allow"), "a.net/x": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
    }
    judged = _judged(spark, cases)
    assert [(judged[i].rule, judged[i].verdict) for i in range(len(cases))] == list(cases.values())


def test_parts_of_addresses(spark):
    cases = {
        "http://A.b/C/d?e#f": ("a.b", "/C/d"), "x://h?/p": ("h", ""), "x://h#/p": ("h", ""), "x://É.ORG/://y": ("É.org", "/://y"),
        "no address": ("", ""), "://h/p\nq": ("h", "/p\nq"),
    }
    judged = _judged(spark, cases)
    assert [(judged[i].host, judged[i].path) for i in range(len(cases))] == list(cases.values())


def test_words_decide(spark):
    good = [f"http://{name}{n}.com/{path}/{n}" for n in range(9) for name in ("garden", "musicnews") for path in ("a", "b")]
    bad = [f"http://{name}{n}.com/win/{n}" for n in range(3) for name in ("cheappills", "onlinecasino")]
    judged = _judged(spark, [*good, *bad, "http://cheaponline.com/win/1", "http://gardenmusic.com/a/1"])
    verdicts = [judged[i].verdict for i in range(len(judged))]
    assert verdicts == ["allow"] * len(good) + ["block"] * len(bad) + ["block", "allow"]


def test_split_words():
    counts = {"cheap": 5, "pills": 3, "online": 9, "on": 50, "line": 20}
    assert urls.split_words("cheappillsonline", counts, 1000) == ["cheap", "pills", "online"]
    assert urls.split_words("zzq", counts, 1000) == ["zzq"]
    assert urls.split_words("", counts, 1000) == []


def test_split_equals_trying_every_split():
    """The split has the best score of all, with unknown words and words of over 24 letters among them."""
    long = "abcdefghijklmnopqrstuvwxyzabc"
    counts, total = {"a": 90, "ab": 30, "ba": 25, "bab": 4, "abba": 3, "b": 7, long: 2}, 2000

    def score(words):
        return sum(math.log(counts.get(w, 10.0 ** -len(w))) - math.log(total + 1) for w in words)

    def splits(text):
        return [[text]] + [[text[:i], *rest] for i in range(1, len(text)) for rest in splits(text[i:])]

    for size in range(1, 9):
        for letters in itertools.islice(itertools.product("abz", repeat=size), 0, None, 7):
            text = "".join(letters)
            assert score(urls.split_words(text, counts, total)) == pytest.approx(max(map(score, splits(text))))
    assert urls.split_words(f"zz{long}ab", counts, total) == ["zz", long, "ab"]


def test_long_words_and_paths_are_split(spark):
    """Made-up words: the long one has over 24 letters."""
    long = "donaudampfschifffahrtsgesellschaft"
    counts = spark.createDataFrame([("free", 50), ("casino", 20), (long, 9), ("game", 70)], "word string, n long")
    names = spark.createDataFrame([("a", [f"free{long}game"]), ("b", ["freecasino", "game"]), ("c", [])], "name string, parts array<string>")
    assert {r.name: r.words for r in urls.split_names(names, counts).collect()} == {
        "a": ["free", long, "game"], "b": ["free", "casino", "game"], "c": []}


def test_words_run_together_in_paths_decide(spark):
    good = [f"http://garden{n}.com/music/{n}" for n in range(12)]
    bad = [f"http://cheapcasino{n}.com/win/online/{n}" for n in range(8)]
    judged = _judged(spark, [*good, *bad, "http://unseen.com/cheapwinonline", "http://other.com/musicgarden"])
    assert [judged[i].verdict for i in (len(judged) - 2, len(judged) - 1)] == ["block", "allow"]


def test_scores_equal_a_plain_loop(spark):
    """Naive Bayes over the words of each host, on a few hundred made-up hosts without any word twice."""
    names = ["cheap", "win", "garden", "music", "news", "online"]
    pages = [(f"{names[i % 6]}-{'casino' if i % 5 == 0 else names[i * 7 % 6]}-{i}.com", names[i * 5 % 6]) for i in range(300)]
    judged = _judged(spark, [f"http://{host}/{path}" for host, path in pages])
    held = [{*host.replace("-", ".").split("."), path} for host, path in pages]
    bad = [1 if "casino" in host else 0 for host, _ in pages]
    vocabulary = set().union(*held)
    counts = [{word: sum(word in words for words, b in zip(held, bad, strict=True) if b == side) for word in vocabulary} for side in (0, 1)]
    share = [{word: (n + 0.1) / (sum(c.values()) + 0.1 * (len(vocabulary) + 1)) for word, n in c.items()} for c in counts]
    prior = math.log((sum(bad) + 0.5) / (len(bad) - sum(bad) + 0.5))
    for i, (host, path) in enumerate(pages):
        words = [*host.replace("-", ".").split("."), path]
        assert judged[i].score == pytest.approx(prior + sum(math.log(share[1][w] / share[0][w]) for w in words))


def test_word_counts(spark):
    page = spark.createDataFrame([(TEXT,), (None,)], "html string")
    counts = {r.word: r.n for r in urls.word_counts(page, "html").collect()}
    assert counts["pills"] == 1 and "secret" not in counts and "script" not in counts


def test_no_rows(spark):
    assert _judged(spark, []) == {}
