"""Number parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cauce.functions.text import col_of

# A plain decimal number: optional sign, digits with at most one dot, an
# optional exponent. Used as a guard so that a cast never accepts Java-only
# spellings such as "1.5d" or "Infinity".
_PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def to_double_strict(c: str | Column) -> Column:
    """Space-trimmed text as DOUBLE; anything that is not a plain decimal
    number (including NaN and infinities) gives NULL."""
    s = F.trim(col_of(c))
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast("double"))


def extract_number(c: str | Column) -> Column:
    """Keep only digits, dots and minus signs, then cast; NULL when nothing
    valid is left. ``<0.5`` gives 0.5 and ``7,5`` gives 75 (the comma is
    dropped, not read as a decimal mark)."""
    kept = F.regexp_replace(col_of(c), r"[^0-9.\-]", "")
    return F.when(kept.rlike(r"^-?(\d+\.?\d*|\.\d+)$"), kept.try_cast("double"))


def parse_number_like(c: str | Column) -> Column:
    """Locale-aware reading of number-like text.

    Steps: trim spaces (NULL or empty gives NULL); a trailing ``%`` is
    removed and marks a percentage; every character other than digits, ``,``,
    ``.`` and ``-`` is removed; with both separators present the one that
    occurs last is the decimal mark and the other is removed; a lone comma
    kind becomes dots; the rest must be an optional ``-`` followed by digits
    with at most one dot. Percentages are divided by 100.

    ``1.234,5`` -> 1234.5, ``1,234.5`` -> 1234.5, ``1,234`` -> 1.234,
    ``12%`` -> 0.12, ``1,234,567`` -> NULL.
    """
    s = F.trim(col_of(c))
    is_pct = s.endswith("%")
    body = F.when(is_pct, s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)
    kept = F.regexp_replace(body, r"[^0-9,.\-]", "")
    # Distance of the last comma and of the last dot from the end (0: absent).
    last_comma = F.locate(",", F.reverse(kept))
    last_dot = F.locate(".", F.reverse(kept))
    comma_is_decimal = (last_dot == 0) | ((last_comma > 0) & (last_comma < last_dot))
    unified = (
        F.when((last_comma > 0) & comma_is_decimal, F.translate(F.translate(kept, ".", ""), ",", "."))
        .when(last_comma > 0, F.translate(kept, ",", ""))
        .otherwise(kept)
    )
    value = F.when(unified.rlike(r"^-?(\d+\.?\d*|\.\d+)$"), unified.try_cast("double"))
    return F.when(is_pct, value / 100.0).otherwise(value)


def is_finite(c: str | Column) -> Column:
    x = col_of(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
