"""Column expressions for cleaning raw exports; all run inside Spark's code generation."""

from retentio.functions.cleaning import (
    DECIMAL_PATTERN,
    WHITESPACE_CLASS,
    cast_id,
    is_decimal_text,
    normalize_lower,
    normalize_upper,
    parse_decimal,
    trim_unicode,
)

__all__ = [
    "DECIMAL_PATTERN",
    "WHITESPACE_CLASS",
    "cast_id",
    "is_decimal_text",
    "normalize_lower",
    "normalize_upper",
    "parse_decimal",
    "trim_unicode",
]
