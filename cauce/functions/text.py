"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The letters folded to plain ASCII, position by position: acute and diaeresis
# vowels in upper and lower case, then N with tilde. Other accented letters
# (for example grave accents) are deliberately left alone.
ACCENTED_LETTERS = "ÁÉÍÓÚÄËÏÖÜáéíóúäëïöüÑñ"
PLAIN_LETTERS = "AEIOUAEIOUaeiouaeiouNn"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: str | Column) -> Column:
    """Replace the 22 folded letters by their plain form."""
    return F.translate(col_of(c), ACCENTED_LETTERS, PLAIN_LETTERS)


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; everything else is kept."""
    return F.nullif(col_of(c), F.lit(""))


def trimmed(c: str | Column) -> Column:
    """Trim spaces (only the space character), blank as NULL."""
    return blank_to_null(F.trim(col_of(c)))


def upper_trimmed(c: str | Column) -> Column:
    """Trimmed and upper-cased, blank as NULL."""
    return blank_to_null(F.upper(F.trim(col_of(c))))


def normalize_name(c: str | Column, fold: bool = True, blank_as_null: bool = True) -> Column:
    """Fold accents, trim spaces, upper-case; optionally keep blank as ''.

    This is the normalisation applied to place names, parameters and provider
    names before they are compared or used as keys.
    """
    x = F.upper(F.trim(fold_accents(c) if fold else col_of(c)))
    return blank_to_null(x) if blank_as_null else x


def normalize_text(df, cols, fold_accents_: bool = True, upper: bool = True, blank_as_null: bool = True):
    """Operator form: normalise several columns of a DataFrame in place."""
    out = df
    for c in cols:
        x = fold_accents(c) if fold_accents_ else F.col(c)
        x = F.trim(x)
        if upper:
            x = F.upper(x)
        if blank_as_null:
            x = blank_to_null(x)
        out = out.withColumn(c, x)
    return out


def fill_fallback(sources: list[str | Column], default: str | None = None, transform=upper_trimmed) -> Column:
    """First non-blank of several columns (after ``transform``), else a constant."""
    parts = [transform(s) for s in sources]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)
