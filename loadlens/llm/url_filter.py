"""URL verdicts by rules, and by naive Bayes over segmented words where no rule fits.

Host names run words together.  A unigram Viterbi search splits them into the
likeliest words, by how often words occur in the pages' own text.  Multinomial
naive Bayes then scores host words and path tokens; it learns from the URLs
that the rules decide.  Words, counts and likelihoods stay in joined tables of
any size; only rules of a user's list and a few totals are literals.
"""

from __future__ import annotations

import math
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.common import saved

STEM = 24       # words are looked up by so many first letters
HOT = 1000      # a token with more than one in HOT of all occurrences is joined by broadcast


def url_parts(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A to Z lower-cased) and ``path``; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(url, pattern, 2)})


def rule_for(places: DataFrame, rules: DataFrame) -> DataFrame:
    """host, path, and the ``rule`` and ``verdict`` of the longest fitting rule, if any.

    A rule (host, path, verdict) fits its host and all subdomains where the
    path starts with the rule's path.
    """
    most = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1  # no longer suffix can fit
    suffixes = F.transform(F.sequence(F.lit(1), F.lit(most)), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    rules = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), F.col("verdict"))
    text = F.concat("suffix", "start")
    fits = (places.withColumn("suffix", F.explode(F.array_distinct(suffixes))).join(rules, "suffix")
            .where(F.startswith("path", "start")).groupBy("host", "path")
            .agg(F.max(F.struct(F.length(text).alias("n"), text.alias("rule"), "verdict")).alias("best")))
    return places.join(fits, ["host", "path"], "left").select("host", "path", "best.rule", "best.verdict")


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the visible text of all pages."""
    visible = F.regexp_replace(F.lower("html"), r"(?s)<[^>]*>", " ")
    return (texts.select(F.explode(F.split(visible, r"[^\p{L}]+")).alias("word"))
            .where("word <> ''").groupBy("word").agg(F.count("*").alias("n")))


def best_split(name: str, words: list[tuple[int, int, float]], unknown: float) -> list[str]:
    """Likeliest split of ``name``: known words by start and length with their log chance; any
    other character stands alone at the chance ``unknown``, and neighbours of that kind join."""
    ending = {}
    for start, size, chance in words:
        ending.setdefault(start + size, []).append((start, chance))
    best = [(0.0, 0, True)]
    for end in range(1, len(name) + 1):
        ways = [(best[start][0] + chance, start, True) for start, chance in sorted(ending.get(end, []))]
        if not ways or ways[-1][1] < end - 1:  # the last character is no word by itself
            ways.append((best[end - 1][0] + unknown, end - 1, False))
        best.append(max(ways, key=lambda way: way[0]))
    out, end, open_ = [], len(name), False
    while end:
        _, start, known = best[end]
        if open_ and not known:
            out[-1].append(name[start:end])
        else:
            out.append([name[start:end]])
        open_, end = not known, start
    return ["".join(reversed(part)) for part in reversed(out)]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct ``name`` values with their ``words``.

    Every stretch of up to STEM letters is looked up; longer words are found by
    their first STEM letters and then compared whole, so words of any length count.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    names = names.where("name <> ''").distinct()
    letters = names.select(F.xxhash64("name").alias("id"), F.split("name", "").alias("letters"))
    starts = letters.select("id", F.posexplode(F.expr(  # short pieces only: a name may be very long
        f"transform(letters, (x, i) -> array_join(slice(letters, i + 1, {STEM}), ''))")).alias("start", "head"))
    stems = starts.select("id", "start", F.explode(F.expr(
        "transform(sequence(1, length(head)), n -> left(head, n))")).alias("stem"))
    counts = counts.select(F.expr(f"left(word, {STEM})").alias("stem"), F.expr(f"substring(word, {STEM + 1})").alias("rest"),
                           F.log(F.col("n") / total).alias("chance"))
    known = stems.join(counts, "stem").groupBy("id").agg(
        F.collect_list(F.struct("start", F.length("stem").alias("size"), "rest", "chance")).alias("known"))
    unknown = math.log(0.01 / total)

    def run(batches):
        for batch in batches:
            names, words = batch.column("name").to_pylist(), []
            for name, known in zip(names, batch.column("known").to_pylist()):
                words.append(best_split(name, [
                    (w["start"], w["size"] + len(w["rest"]), w["chance"]) for w in known or []
                    if name.startswith(w["rest"], w["start"] + w["size"])], unknown))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(words, pa.list_(pa.string()))],
                                             names=["name", "words"])

    return names.withColumn("id", F.xxhash64("name")).join(known, "id", "left").select("name", "known").mapInArrow(
        run, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with host, path, rule and verdict.

    The verdict is allow or block: that of the longest fitting rule, else naive
    Bayes'.  Where no rule decides any URL, or both verdicts are as likely, it is allow.
    A null or broken url has an empty host and path and is judged by the classes' shares alone.
    """
    places = saved(rule_for(url_parts(pages.select("url")).select("host", "path").distinct(), rules)
                   .withColumn("place", F.md5(F.concat_ws("\0", "host", "path"))), "url_rules")
    names = places.select("place", F.explode(F.array_distinct(F.split("host", r"[^\p{L}\p{N}]+"))).alias("name"))
    split = segment_names(names.select("name"), saved(word_counts(pages), "word_counts"))
    host_words = names.join(split, "name").select("place", F.explode("words").alias("token"))
    path_words = places.select("place", F.explode(F.split(F.lower("path"), r"[^\p{L}\p{N}]+")).alias("token"))
    tokens = saved(host_words.union(path_words.where("token <> ''").withColumn("token", F.concat(F.lit("/"), "token"))),
                   "url_tokens")
    taught = places.where("verdict is not null")
    shares = {r.verdict: r["count"] for r in taught.groupBy("verdict").count().collect()}
    allow, block = shares.get("allow", 0), shares.get("block", 0)
    counts = saved(tokens.join(places.select("place", "verdict"), "place").groupBy("token")
                   .agg(F.count("*").alias("seen"), F.count_if(F.col("verdict") == "allow").alias("a"),
                        F.count_if(F.col("verdict") == "block").alias("b")), "token_counts")
    seen, n, a, b = counts.agg(F.sum("seen"), F.count_if(F.expr("a + b > 0")), F.sum("a"), F.sum("b")).first()
    weight = (F.log((F.col("b") + 1) / F.lit((b or 0) + n + 1)) - F.log((F.col("a") + 1) / F.lit((a or 0) + n + 1)))
    weights = counts.where("a + b > 0").select("token", weight.alias("weight"), (F.col("seen") * HOT > (seen or 0)).alias("hot"))
    hot = F.broadcast(weights.where("hot"))  # fewer than HOT tokens
    open_tokens = tokens.join(places.where("verdict is null").select("place"), "place")
    found = open_tokens.join(hot, "token").unionByName(
        open_tokens.join(hot, "token", "left_anti").join(weights.where("not hot"), "token"))
    scores = found.groupBy("place").agg(F.sum("weight").alias("score"))
    prior = math.log((block + 1) / (allow + 1))
    judged = places.join(scores, "place", "left").select(
        "host", "path", "rule",
        F.coalesce("verdict", F.when(F.coalesce("score", F.lit(0.0)) + prior > 0, "block").otherwise("allow"))
        .alias("verdict"))
    return url_parts(pages.select("page_id", "url")).join(judged, ["host", "path"]).select(
        "page_id", "url", "host", "path", "rule", "verdict")
