"""Judge URLs by curated rules and by rules mined from labelled URLs.

Curated rules name a host and a path and always decide.  For all other URLs,
Spark's FP-growth finds combinations of URL tokens that mostly occur in URLs
labelled bad.  Where no one labelled URLs, those that a curated rule decides serve
as labels (``curated_labels``), which carries its judgement over to like URLs.  Rules below a confidence or a number of labelled URLs are
dropped, and so are those that a shorter rule already covers.  An inverted
index from each rule's rarest token finds the rules that a URL can match.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagewise.llm.text import map_texts

MIN_CONFIDENCE = 0.9
MIN_URLS = 20
MIN_SUPPORT = 0.001
# Stands for the label among the tokens; no token has white space.
BAD = "labelled bad"


class UrlRule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(url: bytes | None) -> list[str]:
    """Distinct words of a URL; all numbers count as one token."""
    words = re.findall(r"[^\W_]+", (url or b"").decode().lower())
    return sorted({"0" if word.isdigit() else word for word in words})


def mine_rules(
    labelled: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    min_urls: int = MIN_URLS,
    min_support: float = MIN_SUPPORT,
) -> list[frozenset[str]]:
    """Token sets of which a share of ``min_confidence`` of the URLs is bad.

    ``labelled`` has ``url`` and ``bad`` (boolean).  Each rule rests on at
    least ``min_urls`` bad URLs and a share of ``min_support`` of all, which
    bounds the number of rules whatever the number of URLs.  Null labels are
    ignored; without bad URLs there are no rules.
    """
    known = labelled.where("bad is not null").select("bad", F.col("url").alias("text"))
    items = F.when(F.col("bad"), F.array_append("tokens", BAD)).otherwise(F.col("tokens"))
    baskets = map_texts(known, "tokens array<string>", lambda: lambda url: (url_tokens(url),), ["bad"])
    baskets = baskets.select(items.alias("items")).cache()
    try:
        total = baskets.count()
        if not total or baskets.where(F.array_contains("items", BAD)).isEmpty():
            return []
        support = min(1.0, max(min_support, min_urls / total))
        rules = FPGrowth(minSupport=support, minConfidence=min_confidence).fit(baskets).associationRules
        found = rules.where(F.col("consequent")[0] == BAD).select("antecedent").collect()
    finally:
        baskets.unpersist()
    if total < min_urls:
        return []
    shortest: list[frozenset[str]] = []
    for rule in sorted((frozenset(row[0]) for row in found), key=lambda rule: (len(rule), sorted(rule))):
        if not any(shorter <= rule for shorter in shortest):
            shortest.append(rule)
    return shortest


def curated_labels(pages: DataFrame, curated: Sequence[UrlRule]) -> DataFrame:
    """``url`` and ``bad`` for the URLs that a curated rule decides; ``bad`` if it blocks them."""
    urls = pages.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    verdict = F.coalesce(*_fitting(curated))["verdict"]
    return urls.select("url", (verdict == "block").alias("bad")).where("bad is not null")


def _fitting(curated: Sequence[UrlRule]) -> list[Column]:
    """``rule`` and ``verdict`` of each curated rule that fits ``host`` and ``path``, longest first."""
    return [
        F.when(
            ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
            & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(curated, key=lambda rule: -len(rule.name))
    ]


def _matcher(rules: Sequence[frozenset[str]]) -> Callable[[], Callable]:
    def prepare() -> Callable[[bytes | None], tuple]:
        uses = Counter(token for rule in rules for token in rule)
        index: dict[str, list[frozenset[str]]] = {}
        for rule in rules:
            index.setdefault(min(rule, key=lambda token: (uses[token], token)), []).append(rule)

        def match(url: bytes | None) -> tuple[list[str] | None]:
            tokens = url_tokens(url)
            found = (rule for token in tokens for rule in index.get(token, ()) if rule <= set(tokens))
            return (sorted(next(found, ())) or None,)

        return match

    return prepare


def judge_urls(pages: DataFrame, curated: Sequence[UrlRule], mined: Sequence[frozenset[str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``matched`` to ``pages``.

    The longest curated rule that fits decides, the first one of equal length,
    and is named in ``rule``.  Any other URL is blocked if it matches a mined
    rule, whose tokens are in ``matched``, and allowed otherwise.  A null URL or
    one without ``://`` has no host and no path.  Columns with the new names
    are replaced.
    """
    new = ("host", "path", "rule", "verdict", "matched")
    kept = F.struct(*[c for c in pages.columns if c.lower() not in new]).alias("row")
    matched = map_texts(
        pages.select(kept, F.col("url").alias("text")), "matched array<string>", _matcher(mined), ["row", "text"]
    ).select("row", "matched", url_host(F.col("text")).alias("host"), url_path(F.col("text")).alias("path"))
    learned = F.struct(
        F.lit(None).cast("string").alias("rule"),
        F.when(F.col("matched").isNull(), "allow").otherwise("block").alias("verdict"),
    )
    return matched.withColumn("decision", F.coalesce(*_fitting(curated), learned)).select(
        "row.*", "host", "path", "decision.rule", "decision.verdict", "matched"
    )
