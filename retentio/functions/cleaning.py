"""Text cleaning expressions.

Exports write ids as decimal text (``94.0``), decorate grades (``$4.6``, ``5.0d``,
``nota 5.2``) and pad statuses with tabs or no-break spaces. These helpers turn
such text into typed values with built-in Spark functions only, so they stay in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII space and controls, NEL, no-break space, Ogham space,
# the en/em space block, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space. Written for both Java and RE2.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# How nearly all numbers are written. Such text needs no trimming and no further checks, which take several times as long.
PLAIN_PATTERN = r"^[0-9]{1,18}([.][0-9]*)?$"

# The same white space as a plain character set, for Spark's set-based trim.
WHITESPACE_CHARS = (
    "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def normalize_upper(c: Column | str) -> Column:
    """Trim Unicode white space and upper-case; null stays null."""
    return F.upper(trim_unicode(c))


def normalize_lower(c: Column | str) -> Column:
    """Trim Unicode white space and lower-case; null stays null."""
    return F.lower(trim_unicode(c))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; null for null."""
    return trim_unicode(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Text to double; anything but a finite plain decimal number becomes null.

    Decorated values (``$4.6``, ``~1.9``, ``4,5``, ``5.0d``, ``5f``), words,
    ``NaN`` and infinities are null. Outliers such as ``190.0`` are kept.
    """
    c = _col(c)
    t = trim_unicode(c)
    v = t.try_cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return F.when(c.rlike(PLAIN_PATTERN), c.try_cast("double")).when(t.rlike(DECIMAL_PATTERN) & finite, v)


def cast_id(c: Column | str) -> Column:
    """Decimal id text (``94.0``) to its integer part as a 64-bit integer.

    Truncates toward zero; null or any other text gives null, never an error.
    """
    c = _col(c)
    t = trim_unicode(c)
    plain = F.substring_index(c, ".", 1).try_cast("long")
    # The fraction is cut off as text: a decimal type would round a long one up.
    whole = F.concat(F.regexp_extract(t, r"^([+-]?\d*)", 1), F.lit(".0"))
    scaled = t.try_cast("decimal(38,18)").try_cast("long")
    other = F.when(t.rlike("[eE]"), scaled).otherwise(whole.try_cast("decimal(38,1)").try_cast("long"))
    return F.when(c.rlike(PLAIN_PATTERN), plain).when(t.rlike(DECIMAL_PATTERN), other)


def parse_day(c: Column | str) -> Column:
    """Text to date; null unless it is a real calendar day written ``dd/MM/yyyy`` or ``yyyy-MM-dd``."""
    iso = F.regexp_replace(trim_unicode(c), r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")
    return F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), iso.try_cast("date"))
