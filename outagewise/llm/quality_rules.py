"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy is just a bit mask: applying another
version, or finding out what each rule removes on its own, needs only bitwise
operations on the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagewise.llm.text import MEASURES, map_texts, measure_text

# Rule name to the condition that fails a document.  A rule's bit is its place
# here, so new rules go at the end.
RULES: Mapping[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "upper_case": "10 * n_upper > 3 * word_chars",
    "digits": "10 * n_digits > 3 * word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
}

BASE = ("too_few_words", "repeated_windows")

# Policy versions and the rules that each one applies.
POLICIES: Mapping[str, Sequence[str]] = {
    "base": BASE,
    "v1": (*BASE, "symbols", "upper_case"),
    "v2": tuple(RULES),
}


def mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def build_ledger(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Measurements and ``failures``, the bits of all failed rules, per row.

    Keeps the columns of ``docs`` (or those in ``keep``); columns with the name
    of a measurement or ``failures`` are replaced.  A null text is empty, and
    an empty text fails for having too few words.
    """
    measured = map_texts(docs, MEASURES, lambda: measure_text, keep)
    bits = [
        F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
        for bit, condition in enumerate(RULES.values())
    ]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(rules: Sequence[str], failures: str = "failures") -> Column:
    """Whether a ledger row fails none of ``rules``."""
    return F.col(failures).bitwiseAND(F.lit(mask(rules))) == 0


def sole_failure(rules: Sequence[str]) -> Column:
    """The one rule of a policy that removes a row, null if none or several do."""
    failed = F.col("failures").bitwiseAND(F.lit(mask(rules)))
    return F.coalesce(*[F.when(failed == mask([rule]), rule) for rule in rules])


def rule_ablation(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """What each rule does within each policy, from the ledger alone.

    One row per ``policy`` and ``rule``: ``n_failed``, rows failing the rule;
    ``n_only``, rows that the policy would keep without it; ``n_kept``, rows
    that the policy keeps.  Distinct failure patterns are counted first, at
    most two to the number of rules, and the rest works on those.  An empty
    ledger gives no rows.
    """
    patterns = ledger.groupBy("failures").count()
    pairs = [
        F.struct(
            F.lit(policy).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(mask([rule])).cast("long").alias("bit"),
            F.lit(mask(rules)).cast("long").alias("all_bits"),
        )
        for policy, rules in policies.items()
        for rule in rules
    ]
    count = F.col("count")
    failed = F.col("failures").bitwiseAND(F.col("all_bits"))
    return (
        patterns.select("failures", "count", F.inline(F.array(*pairs)))
        .groupBy("policy", "rule")
        .agg(
            F.sum(F.when(failed.bitwiseAND(F.col("bit")) != 0, count).otherwise(0)).alias("n_failed"),
            F.sum(F.when(failed == F.col("bit"), count).otherwise(0)).alias("n_only"),
            F.sum(F.when(failed == 0, count).otherwise(0)).alias("n_kept"),
        )
    )
