"""Column expressions shared by the operators."""

from outagewise.functions.cleaning import (
    bucket_label,
    bucket_rank,
    clean_zone,
    is_blank,
    normalize_type,
    null_token_to_null,
    parse_decimal,
    strip_ws,
)

__all__ = [
    "bucket_label",
    "bucket_rank",
    "clean_zone",
    "is_blank",
    "normalize_type",
    "null_token_to_null",
    "parse_decimal",
    "strip_ws",
]
