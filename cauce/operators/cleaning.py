"""Generic cleaning operators: schema, keys, categories, filters and unions.

The water-services pipelines use the same rules through these building
blocks or inline expressions; these forms take every rule as an argument.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cauce.sources.csv_lines import normalize_header


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns by the header rule (trim, lower-case, NFKD, ASCII,
    non-word runs to '_'); a name that repeats gets a numeric suffix."""
    plain = [normalize_header(c) for c in df.columns]
    names: list[str] = []
    for n in plain:
        free = (x for x in itertools.chain([n], (f"{n}_{k}" for k in itertools.count(1))) if x not in names and (x == n or x not in plain))
        names.append(next(free))
    return df.toDF(*names)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Give a table its declared shape: cast present columns (``try_cast``,
    so a bad value is NULL), add absent ones as typed NULLs, in the declared
    order."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def derive_key(df: DataFrame, out: str, natural: str | Column | None, parts: Sequence[str | Column],
               missing: str = "") -> DataFrame:
    """Natural key when present and not blank, else the lower-case hex MD5 of
    the parts joined by '|' (a NULL part counts as ``missing``)."""
    part_cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit(missing)) for p in parts]
    hashed = F.md5(F.concat_ws("|", *part_cols))
    if natural is None:
        return df.withColumn(out, hashed)
    nat = F.col(natural) if isinstance(natural, str) else natural
    return df.withColumn(out, F.when(nat.isNotNull() & (F.trim(nat) != ""), nat).otherwise(hashed))


def map_categories(df: DataFrame, col: str, rules: Sequence[tuple[str, str, object]],
                   default: str | Column | None = None, out: str | None = None) -> DataFrame:
    """Ordered category rules on the upper-cased, trimmed value; the first
    match wins. A rule is ``(kind, pattern, value)`` with kind ``contains``,
    ``prefix`` or ``in`` (pattern then a list). ``default`` is a constant, a
    column, or None for the normalised input."""
    up = F.upper(F.trim(F.col(col)))
    expr = None
    for kind, pattern, value in rules:
        if kind == "contains":
            cond = up.contains(pattern)
        elif kind == "prefix":
            cond = up.startswith(pattern)
        elif kind == "in":
            cond = up.isin(*pattern)
        else:
            raise ValueError(f"unknown rule kind {kind}")
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    fallback = up if default is None else (F.lit(default) if isinstance(default, str) else default)
    return df.withColumn(out or col, fallback if expr is None else expr.otherwise(fallback))


def require_keys(df: DataFrame, cols: Sequence[str], reject_blank: bool = False) -> DataFrame:
    """Drop rows whose required columns are NULL or, optionally, blank."""
    cond = F.lit(True)
    for c in cols:
        ok = F.col(c).isNotNull()
        if reject_blank:
            ok = ok & (F.trim(F.col(c).cast("string")) != "")
        cond = cond & ok
    return df.where(cond)


def filter_date_range(df: DataFrame, col: str, start: dt.date, as_of: dt.date) -> DataFrame:
    """Keep rows dated from ``start`` to ``as_of``, both inclusive."""
    return df.where(F.col(col).between(F.lit(start), F.lit(as_of)))


def filter_domain(df: DataFrame, col: str, allowed: Sequence[str] | DataFrame) -> DataFrame:
    """Keep rows whose value is in a catalogue: a literal list (an IN set
    that Catalyst folds) or a catalogue table joined as a left semi join,
    which adaptive execution broadcasts when its measured size is small."""
    if isinstance(allowed, DataFrame):
        cat = allowed.select(F.col(allowed.columns[0]).alias(col)).distinct()
        return df.join(cat, col, "left_semi")
    return df.where(F.col(col).isin(*allowed))


def join_rollups(base: DataFrame, others: Sequence[DataFrame], keys: Sequence[str],
                 zero_fill: Sequence[str] = ()) -> DataFrame:
    """Left-join summaries that share a key; absent counts become 0."""
    out = base
    for o in others:
        out = out.join(o, list(keys), "left")
    for c in zero_fill:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return out


def union_sources(named: Sequence[tuple[str, DataFrame]], rank_col: str = "_fuente") -> DataFrame:
    """Bag union in priority order, aligned by name; absent columns are NULL
    and ``rank_col`` holds each source's position in ``named``."""
    out = None
    for rank, (_, df) in enumerate(named):
        ranked = df.withColumn(rank_col, F.lit(rank))
        out = ranked if out is None else out.unionByName(ranked, allowMissingColumns=True)
    return out
