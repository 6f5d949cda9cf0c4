"""Rule ledger: measurements, policies and ablations."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from outagewise.llm import quality_rules as rules
from tests.llm.texts import ODD_TEXTS, documents, prose

SPACE = " \t\n\x0b\x0c\r"


def plain(text):
    text = text or ""
    words = "".join(" " if c in SPACE else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for w in words for c in w),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measurements_match_plain_version(spark):
    texts = {**ODD_TEXTS, **{i: prose(i, 90, vocabulary=3 + i) for i in range(20)}}
    texts[30] = "a| b# $c\na| b# $c\n\n\nA| b# $c\n a| b# $c"
    ledger = rules.build_ledger(documents(spark, texts).withColumn("failures", F.lit("old")))
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}
    assert got == {i: plain(text) for i, text in texts.items()}


def test_policies_and_ablation_agree_with_single_rules(spark):
    texts = {**ODD_TEXTS, **{i: prose(i, 20 + 10 * i) for i in range(9)}}
    texts[50] = prose(1, 200).upper()
    texts[51] = prose(1, 200).replace(" ", " $$ ")
    ledger = rules.build_ledger(documents(spark, texts)).cache()
    rows = ledger.select("*", *[F.expr(c).alias(f"rule {n}") for n, c in rules.RULES.items()]).collect()
    report = {(r.policy, r.rule): (r.n_failed, r.n_only, r.n_kept) for r in rules.rule_ablation(ledger).collect()}
    for policy, names in rules.POLICIES.items():
        failed = [{n for n in names if r[f"rule {n}"]} for r in rows]
        for name in names:
            assert report[policy, name] == (
                sum(name in f for f in failed),
                sum(f == {name} for f in failed),
                sum(not f for f in failed),
            )
        assert ledger.where(rules.passes(names)).count() == sum(not f for f in failed)
    only = {r.doc_id: r.only for r in ledger.select("doc_id", rules.sole_failure(rules.POLICIES["v2"]).alias("only")).collect()}
    assert (only[50], only[51], only[8]) == ("upper_case", "symbols", None)


def test_empty_table(spark):
    ledger = rules.build_ledger(documents(spark, {}).where("false"))
    assert ledger.count() == 0 and rules.rule_ablation(ledger).count() == 0
