"""Small document tables for the tests.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int, str | None] | list[tuple[int, str | None]]) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(i, text, None, "web", len(text or "")) for i, text in rows], SCHEMA
    )


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Repeatable nonsense with a capital here and there, ten words a line."""
    rng = random.Random(seed)
    letters = str.maketrans("0123456789", "aeioustrné")
    words = [f"w{str(rng.randrange(vocabulary)).translate(letters)}" for _ in range(n_words)]
    lines = [" ".join(words[i : i + 10]).capitalize() for i in range(0, n_words, 10)]
    return "\n".join(lines)


ODD_TEXTS: dict[int, str | None] = {
    900: None,
    901: "",
    902: " \n\t \n",
    903: "\n\n\n",
    904: "one",
    905: "É è É è É è É è",
    906: "a b   c\x0bd\x1ce",
    907: "x" * 30_000,
    908: "again " * 5_000,
}
