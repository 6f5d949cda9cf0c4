"""How text filters overlap, and what each removes in every order of running them.

Each filter stores one relation: the ids of the documents that fail it.  The
documents a filter removes after some others are those in its relation
(left-semi join) and in none of the others' (left-anti joins).  That depends on
which filters ran before, not on their order, so each set of earlier filters is
joined once and all orders are read off the counts.

Only ids are joined, and each relation is shuffled once and read again for all
sets of earlier filters.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagewise.llm.text import map_texts
from outagewise.session import stage_table

CAPITALS = bytes(range(65, 91))
MEASURES = "n_words long, n_distinct long, n_capitals long, n_chars long, has_symbols boolean, digest binary"


def _measure(text: bytes | None) -> tuple:
    text = text or b""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    symbols = len(text) - len(text.translate(None, b"#$%&*|"))
    chars = len(text.decode("utf-8", "replace"))
    return len(words), len(set(words)), capitals, chars, symbols > 0, xxhash.xxh3_128_digest(text)


def text_filters(docs: DataFrame) -> dict[str, DataFrame]:
    """The ids of the documents that fail each of five filters on whole texts.

    A: fewer than 200 words; B: less than half of the words are distinct; C: more
    than 2 % of the characters are capitals A-Z; D: a symbol of ``#$%&*|``; E: the
    same text as a document with a smaller id.  Null counts as empty.  Words are
    separated by white space and compared as written.  Of rows with one id, one
    that fails is enough.  Rows without ``doc_id`` are left out.
    """
    measured = stage_table(
        map_texts(docs.where("doc_id is not null"), MEASURES, lambda: _measure, ["doc_id"]), "text-measures"
    )
    conditions = {
        "A": "n_words < 200",
        "B": "100 * n_distinct < 50 * n_words",
        "C": "100 * n_capitals > 2 * n_chars",
        "D": "has_symbols",
    }
    failing = {
        name: stage_table(measured.where(fails).select("doc_id").distinct(), f"failing-{name}")
        for name, fails in conditions.items()
    }
    # Whoever isn't the first document with some text repeats one.
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    repeats = measured.select("doc_id").distinct().join(first, "doc_id", "left_anti")
    return {**failing, "E": stage_table(repeats, "failing-E")}


def removals(population: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """What each filter removes after every set of others.

    One row per ``part``, ``filter`` and ``earlier`` (a bit for each filter that ran
    before, in the order of ``failing``) with removals: ``removed``, ``good`` and ``toxic``.
    """
    names = list(failing)
    found = None
    for name in names:
        rows = population.join(failing[name], "doc_id", "left_semi").withColumn("earlier", F.lit(0))
        for bit, other in enumerate(names):
            if other == name:
                continue
            # Each document goes on without and with the other filter before this one.
            ran = F.explode(F.array(F.lit(0), F.lit(1 << bit))).alias("ran")
            caught = failing[other].select(F.col("doc_id").alias("caught"))
            rows = (
                rows.select("doc_id", "part", "good", "toxic", "earlier", ran)
                .join(caught, (F.col("doc_id") == F.col("caught")) & (F.col("ran") > 0), "left_anti")
                .select("doc_id", "part", "good", "toxic", (F.col("earlier") + F.col("ran")).alias("earlier"))
            )
        counts = rows.groupBy("part", F.lit(name).alias("filter"), "earlier").agg(
            F.count("*").alias("removed"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
        )
        found = counts if found is None else found.unionByName(counts)
    return found


def _orders(names: list[str]) -> list[tuple]:
    """(order, step, filter, earlier) for every order of the filters."""
    return [
        ("".join(order), step + 1, name, sum(1 << names.index(other) for other in order[:step]))
        for order in permutations(names)
        for step, name in enumerate(order)
    ]


def audit_filters(population: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """Counts for every part, order of the filters and step.

    ``population`` has a row for each document: ``doc_id``, ``part``, and ``good``
    and ``toxic`` (1 or 0).  ``failing`` maps the one-letter names of up to seven
    filters to relations of ``doc_id``.

    Per part, order and step: ``kept`` after the step; ``removed`` by it;
    ``redundant``, removed earlier though they fail this filter too;
    ``unique_fails``, which fail no other; ``good_lost`` and ``toxic_lost``; and
    ``shapley``, what this filter removes summed over all orders.  All zeros are
    there.  An empty population gives no rows.
    """
    names = list(failing)
    everyone = (1 << len(names)) - 1
    spark = population.sparkSession
    orders = spark.createDataFrame(_orders(names), "filter_order string, step int, filter string, earlier int")
    removed = stage_table(removals(population, failing), "removals")
    steps = F.explode(F.sequence(F.lit(0), F.lit(everyone))).alias("earlier")
    grid = (
        population.groupBy("part")
        .agg(F.count("*").alias("n_docs"))
        .select("part", "n_docs", F.posexplode(F.array(*map(F.lit, names))).alias("bit", "filter"))
        .select("part", "n_docs", "bit", "filter", steps)
        .where(F.expr("shiftright(earlier, bit) & 1") == 0)
    )
    n_before = F.bit_count("earlier")
    weight = F.element_at(
        F.array(*[F.lit(factorial(k) * factorial(len(names) - 1 - k)) for k in range(len(names))]), n_before + 1
    )
    each = Window.partitionBy("part", "filter")
    others = F.expr(f"{everyone} - shiftleft(1, bit)")
    zero = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("removed", "good", "toxic")}
    dense = (
        grid.join(removed, ["part", "filter", "earlier"], "left")
        .withColumns(zero)
        .withColumn("fails", F.max(F.when(F.col("earlier") == 0, F.col("removed"))).over(each))
        .withColumn("unique_fails", F.max(F.when(F.col("earlier") == others, F.col("removed"))).over(each))
        .withColumn("shapley", F.sum(F.col("removed") * weight).over(each))
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    # The orders are as many as the filters allow, whatever the data.
    return dense.join(F.broadcast(orders), ["filter", "earlier"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("n_docs") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails",
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        "shapley",
    )


def labelled_population(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """The documents with their part and labels, as ``audit_filters`` takes them.

    ``part`` names a column of ``docs``; null becomes an empty string.  Rows with
    one id are one document, in the smallest of their parts.  Missing and null
    labels count for nothing.  Rows without ``doc_id`` are left out.
    """
    flags = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    parts = (
        docs.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce(F.col(part).cast("string"), F.lit(""))).alias("part"))
    )
    joined = parts.join(flags, "doc_id", "left").select(
        "doc_id", "part", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    )
    return stage_table(joined, "population")
