"""Parsing of sample dates delivered as free text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cauce.functions.text import col_of


def parse_sample_date(c: str | Column) -> Column:
    """Turn a delivered date text into a DATE, or NULL when no form applies.

    Accepted forms, tried in this order on the space-trimmed text:
      * ``yyyy Mon dd hh:mm:ss AM|PM`` with an English month name; runs of
        spaces are allowed between the parts;
      * ``yyyy-MM-dd``, optionally followed by a time which is ignored;
      * ``yyyy/MM/dd``;
      * ``yyyyMMdd``;
      * ``M/d/yyyy`` (month first).
    Impossible calendar dates (``31/02/2020``) give NULL. A shape guard runs
    before each parser so that a permissive parser never accepts a partial
    match such as a bare year. The shapes exclude each other, so the order
    of the attempts (most frequent first) does not change the result.
    """
    s = F.trim(col_of(c))
    spaced = F.regexp_replace(s, " +", " ")
    long_form = F.when(
        s.rlike(r"^\d{4} +[A-Za-z]{3} +\d{1,2} +\d{1,2}:\d{2}:\d{2} +[AaPp][Mm]$"),
        F.to_date(F.try_to_timestamp(spaced, F.lit("yyyy MMM dd hh:mm:ss a"))),
    )
    iso = F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2}([ T].*)?$"),
        F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"),
    )
    slashed = F.when(s.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_date(s, "yyyy/MM/dd"))
    compact = F.when(s.rlike(r"^\d{8}$"), F.try_to_date(s, "yyyyMMdd"))
    month_first = F.when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(s, "M/d/yyyy"))
    return F.coalesce(iso, long_form, month_first, slashed, compact)


def in_date_range(c: str | Column, start: dt.date, as_of: dt.date) -> Column:
    """True when the date lies in [start, as_of], both inclusive."""
    return col_of(c).between(F.lit(start), F.lit(as_of))


def months_between_calendar(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (June to June is 12)."""
    a, b = col_of(later), col_of(earlier)
    return ((F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))).cast("int")


def standardize_dates(df, col: str, out: str | None = None, on_error: str = "null"):
    """Operator form: parse a text date column into a DATE column.

    ``on_error="raise"`` fails the job when a non-blank value does not parse.
    """
    out = out or col
    parsed = parse_sample_date(col)
    if on_error == "raise":
        bad = F.col(col).isNotNull() & (F.trim(F.col(col)) != "") & parsed.isNull()
        parsed = F.when(bad, F.raise_error(F.concat(F.lit("unparseable date: "), F.col(col)))).otherwise(parsed)
    return df.withColumn(out, parsed)
