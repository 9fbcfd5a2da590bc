"""URL verdicts: rules against plain string code, word splitting, learnt verdicts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from loadlens.llm import url_filter
from loadlens.llm.url_filter import judge_urls, rule_for, segment_names, url_parts

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
URLS = ["https://WWW.Example.com/en/1?x", "http://m.example.com/en/", "http://example.com/en", "http://example.com",
        "http://a.net/es/1#t", "http://net/es/", "ftp://anet/es/", "http://a.net/de/1", "x://y://z/a", "no url",
        "", None, "http://?q", "http://É.com/\n/en", "http://" + "a" * 3000 + ".org/" + "b/" * 500]


def plain_rule(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_parts_equal_plain_version(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    places = url_parts(spark.createDataFrame([(u,) for u in URLS], "url string")).select("host", "path").distinct()
    assert {tuple(r) for r in rule_for(places, rules).collect()} == {plain_rule(u) for u in URLS}


def test_names_split_into_known_words(spark):
    counts = spark.createDataFrame([("book", 50), ("shop", 40), ("books", 5), ("hop", 9), ("s", 1)], "word string, n long")
    names = spark.createDataFrame([("bookshop",), ("bookxqshop",), ("",), ("zz9",), ("bookshop",)], "name string")
    got = {r.name: r.words for r in segment_names(names, counts).collect()}
    assert got == {"bookshop": ["book", "shop"], "bookxqshop": ["book", "xq", "shop"], "zz9": ["zz9"]}


def plain_split(name, counts):
    """Every way to cut the name, scored one by one."""
    total = sum(counts.values())
    ways = {"": (0.0, [])}
    for end in range(1, len(name) + 1):
        found = []
        for start in range(end):
            word = name[start:end]
            if word in counts or end - start == 1:
                score, words = ways[name[:start]]
                found.append((score + math.log(counts.get(word, 0.01) / total), [*words, word]))
        ways[name[:end]] = max(found)
    return ways[name]


def test_words_of_any_length_count(spark):
    """Invented words, two of which share their first 24 letters and more."""
    long = "donaudampfschifffahrtsgesellschaft"
    counts = {long: 9, long + "en": 2, "kapitaen": 4, "donau": 30, "dampf": 30, "schiff": 20, "en": 50, "x": 3}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    names = [long + "kapitaen", long + "en", long + "enx", "donaudampfx", "kapitaen" * 4, long[:-1]]
    got = {r.name: r.words for r in segment_names(spark.createDataFrame([(n,) for n in names], "name string"),
                                                  table).collect()}
    assert got[names[0]] == [long, "kapitaen"]
    total = sum(counts.values())
    for name in names:
        score = sum(math.log(counts[w] / total) if w in counts else len(w) * math.log(0.01 / total) for w in got[name])
        assert "".join(got[name]) == name and math.isclose(score, plain_split(name, counts)[0])


def test_very_long_hosts(spark):
    hosts = [".".join("ab" * 25_000), "shop" * 25_000, "a.example.com"]
    pages = spark.createDataFrame([(i, f"http://{h}/en/", "shop a b") for i, h in enumerate(hosts)],
                                  "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: r.rule for r in judge_urls(pages, rules).collect()}
    assert got == {0: None, 1: None, 2: "example.com/en/"}


def test_learns_words_from_ruled_urls(spark):
    """Invented hosts: those that run 'casino' and another word together are blocked by rule where ruled."""
    html = "<b>casino</b> play win garden tools green " * 20
    pages = [(i, f"http://casino{w}{i}.bad.example/", html) for i, w in enumerate(["play", "win"] * 20)]
    pages += [(100 + i, f"http://garden{w}{i}.good.example/", html) for i, w in enumerate(["tools", "green"] * 20)]
    pages += [(200, "http://wincasino.example.org/", html), (201, "http://greengarden.example.org/", html),
              (202, None, None), (203, "x", None)]
    rules = spark.createDataFrame([("bad.example", "/", "block"), ("good.example", "/", "allow")],
                                  "host string, path string, verdict string")
    df = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, rule string")
    got = {r.page_id: r.verdict for r in judge_urls(df, rules).collect()}
    assert len(got) == len(pages) and got[200] == "block" and got[201] == "allow" and got[202] == got[203]
    assert {r.verdict for r in judge_urls(df, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(df.limit(0), rules).collect() == []


@pytest.mark.parametrize("hot", [1000, 8])  # all tokens are joined by broadcast, or some
def test_learnt_verdicts_equal_plain_naive_bayes(spark, monkeypatch, hot):
    """Invented paths; without page text every host name is one token."""
    monkeypatch.setattr(url_filter, "HOT", hot)
    rnd = random.Random(2)
    words = ["red", "blue", "green", "win", "play"]
    urls = sorted({f"http://{rnd.choice(['one.good', 'two.good', 'one.bad', 'other', 'new'])}/"
                   + "/".join(rnd.choices(words, k=rnd.randint(0, 4))) for _ in range(120)})
    tokens = {u: [*re.split(r"\W+", u.split("/")[2]), *["/" + w for w in u.split("/")[3:] if w]] for u in urls}
    side = {u: "good" in u if "good" in u or "bad" in u else None for u in urls}
    count = {k: Counter(t for u in urls if side[u] is k for t in tokens[u]) for k in (True, False)}
    known = set(count[True]) | set(count[False])
    size = {k: sum(c.values()) + len(known) + 1 for k, c in count.items()}
    prior = math.log((sum(v is False for v in side.values()) + 1) / (sum(v is True for v in side.values()) + 1))
    want = {}
    for i, u in enumerate(urls):
        score = prior + sum(math.log((count[False][t] + 1) / size[False]) - math.log((count[True][t] + 1) / size[True])
                            for t in tokens[u] if t in known)
        want[i] = ("allow" if side[u] else "block") if side[u] is not None else "block" if score > 0 else "allow"
    rules = spark.createDataFrame([("good", "/", "allow"), ("bad", "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert got == want and len({want[i] for i, u in enumerate(urls) if side[u] is None}) == 2
