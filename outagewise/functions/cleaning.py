"""Scalar column functions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from outagewise.config import AGE_BUCKETS, NULL_TOKENS, WHITESPACE, AgeBucket

# A plain decimal number, as a spreadsheet preview reads one: optional sign,
# digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip the 29 Unicode white-space characters from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_zone(c: Column | str) -> Column:
    """Strip, upper-case, then delete every ``VI_``; null stays null.

    Inner spaces stay and nothing is stripped again, so ``'VI_ X'`` becomes
    ``' X'`` and matches no zone.
    """
    return F.replace(F.upper(strip_ws(c)), F.lit("VI_"), F.lit(""))


def normalize_type(c: Column | str) -> Column:
    """Null becomes ``''``; then strip and upper-case."""
    return F.upper(strip_ws(F.coalesce(_col(c), F.lit(""))))


def null_token_to_null(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Turn the missing-value texts of a spreadsheet cell into null."""
    col = _col(c)
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def bucket_label(hours: Column | str, buckets: Sequence[AgeBucket] = AGE_BUCKETS) -> Column:
    """The label of the first half-open range holding ``hours``, else null.

    Null, NaN, negative and infinite ages get no bucket: the last range keeps
    its ``< inf`` bound, which rejects NaN and infinity.
    """
    h = _col(hours)
    expr = None
    for b in buckets:
        cond = (h >= F.lit(b.lower)) & (h < F.lit(b.upper))
        expr = F.when(cond, F.lit(b.label)) if expr is None else expr.when(cond, F.lit(b.label))
    return expr


def bucket_rank(label: Column | str, buckets: Sequence[AgeBucket] = AGE_BUCKETS) -> Column:
    """0 for the freshest bucket up to 4 for the oldest; null for null."""
    col = _col(label)
    expr = None
    for rank, b in enumerate(buckets):
        cond = col == F.lit(b.label)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.cast("int")


def is_blank(c: Column | str) -> Column:
    """True for null or empty text."""
    col = _col(c)
    return col.isNull() | (col == F.lit(""))


def parse_decimal(c: Column | str) -> Column:
    """Read text as a decimal number after stripping; anything else is null."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
