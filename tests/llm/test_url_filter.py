"""Curated and mined URL rules."""

from __future__ import annotations

import re
from itertools import combinations

from pyspark.sql import functions as F

from outagewise.llm.url_filter import UrlRule, curated_labels, judge_urls, mine_rules

CURATED = [UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"), UrlRule("allow", "org", "/fr/")]


def labelled(spark):
    """Made-up labels: cheap pills are bad, cheap or pills alone are not."""
    words = ["cheap-pills", "cheap", "pills", "news", "blog"]
    rows = [(f"https://{words[i % 5]}.site{i % 7}.com/{i}", i % 5 == 0) for i in range(400)]
    return spark.createDataFrame([*rows, ("http://x.com", None), (None, False)], "url string, bad boolean")


def test_rules_are_the_shortest_confident_ones(spark):
    assert mine_rules(labelled(spark)) == [frozenset({"cheap", "pills"})]
    assert mine_rules(labelled(spark).where("bad = false")) == []
    assert mine_rules(labelled(spark).where("false")) == []
    assert mine_rules(labelled(spark).limit(10)) == []


def test_verdicts(spark):
    cases = [
        ("http://a.net/x", "a.net", "/x", "net/", "block", None),
        ("http://a.net", "a.net", "", None, "allow", None),
        ("http://M.Example.NET/en/1?q#f", "m.example.net", "/en/1", "example.net/en/", "allow", None),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block", None),
        ("http://pills.org/fr/cheap", "pills.org", "/fr/cheap", "org/fr/", "allow", ["cheap", "pills"]),
        ("http://pills.org/de?cheap", "pills.org", "/de", None, "block", ["cheap", "pills"]),
        ("pills and cheap", "", "", None, "block", ["cheap", "pills"]),
        ("x?u=http://a.net/y", "a.net", "/y", "net/", "block", None),
        (None, "", "", None, "allow", None),
        ("", "", "", None, "allow", None),
    ]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    judged = judge_urls(pages.withColumn("rule", F.lit("old")), CURATED, [frozenset({"cheap", "pills"})])
    assert judged.columns == ["page_id", "url", "host", "path", "rule", "verdict", "matched"]
    assert [tuple(r)[1:] for r in judged.orderBy("page_id").collect()] == cases
    assert judge_urls(pages.where("false"), CURATED, []).count() == 0


def plain_rules(labels, min_urls, min_confidence):
    """All token sets that occur often enough, mostly in bad URLs, without longer ones."""
    baskets = [({"0" if w.isdigit() else w for w in re.findall(r"[^\W_]+", url.lower())}, bad) for url, bad in labels]
    found = []
    for size in range(1, max(len(tokens) for tokens, _ in baskets) + 1):
        for rule in {frozenset(c) for tokens, _ in baskets for c in combinations(sorted(tokens), size)}:
            verdicts = [bad for tokens, bad in baskets if rule <= tokens]
            if sum(verdicts) >= min_urls and sum(verdicts) >= min_confidence * len(verdicts):
                if not any(shorter <= rule for shorter in found if len(shorter) < size):
                    found.append(rule)
    return set(found)


def test_rules_learned_from_curated_verdicts_judge_other_urls(spark):
    hosts, languages = ["a.net", "b.example.net", "c.org", "d.com"], ["en", "de", "fr"]
    urls = [f"http://{hosts[i % 4]}/{languages[i % 3]}/{i}" for i in range(240)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *urls[:5], "", None])], "page_id long, url string")
    labels = [tuple(row) for row in curated_labels(pages, CURATED).collect()]
    assert {re.sub(r"\d+$", "", url): bad for url, bad in labels} == {
        "http://a.net/en/": True,
        "http://a.net/de/": True,
        "http://a.net/fr/": True,
        "http://b.example.net/en/": False,
        "http://b.example.net/de/": True,
        "http://b.example.net/fr/": True,
        "http://c.org/fr/": False,
    }
    learning = [pair for pair in labels if int(pair[0].rsplit("/", 1)[1]) % 5]
    held_out = [pair for pair in labels if int(pair[0].rsplit("/", 1)[1]) % 5 == 0]
    rules = mine_rules(spark.createDataFrame(learning, "url string, bad boolean"), min_urls=10)
    assert set(rules) == plain_rules(learning, 10, 0.9)
    judged = judge_urls(spark.createDataFrame(held_out, "url string, bad boolean"), [], rules)
    assert judged.where("bad = (verdict = 'block')").count() == len(held_out) > 20
    others = judge_urls(pages, CURATED, rules).where("rule is null and url like '%.com/%'")
    assert {(r.url.split("/")[3], r.verdict) for r in others.collect()} == {("en", "allow"), ("de", "block"), ("fr", "allow")}
