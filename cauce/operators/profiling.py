"""Table profiling as distributed reports in long format.

Every report covers all requested columns in a fixed number of scans: wide
tables are unpivoted to (columna, valor) rows and aggregated per column,
instead of looping over columns on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cauce.functions.numbers import parse_number_like
from cauce.functions.quantiles import exact_quantiles

NULL_LABEL = "NULO"
OTHER_LABEL = "OTROS"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def to_long(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """(columna, valor) rows for the given columns, values cast to one type."""
    cols = list(cols)
    if not cols:
        return df.sparkSession.createDataFrame([], f"columna string, valor {value_type}")
    casted = df.select(*[F.col(c).cast(value_type).alias(c) for c in cols])
    return casted.unpivot([], cols, "columna", "valor")


def _long_rows(stats: DataFrame, cols: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn one wide row of per-column statistics (``{col}__{field}``) into
    one row per column."""
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("columna"), *[F.col(f"`{c}__{f}`").alias(f) for f in fields])
        for c in cols]))).select("columna", *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


# --- numeric inference ---------------------------------------------------------

def infer_numeric_columns(df: DataFrame, cols: Sequence[str] | None = None, min_ratio: float = 0.7,
                          exclude: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Measure, per text column, the share of its non-NULL values that the
    locale-aware number rule converts, and convert the columns at or above
    ``min_ratio``. All-NULL columns get no report row and stay text.

    Returns ``(converted_table, report)``; the report has ``columna,
    no_nulos, convertibles, proporcion, convertida``. One aggregate measures
    every column; only the report (one row per column) reaches the driver to
    choose the conversions.
    """
    cols = [c for c in (cols or text_columns(df)) if c not in set(exclude)]
    stats = df.agg(*[x for c in cols for x in (
        F.count(c).alias(f"{c}__no_nulos"), F.count(parse_number_like(c)).alias(f"{c}__convertibles"))])
    report = _long_rows(stats, cols, {"no_nulos": "long", "convertibles": "long"}) \
        .where(F.col("no_nulos") > 0) \
        .withColumn("proporcion", F.col("convertibles") / F.col("no_nulos")) \
        .withColumn("convertida", F.col("proporcion") >= min_ratio)
    chosen = {r["columna"] for r in report.where("convertida").select("columna").collect()}
    converted = df.select(*[parse_number_like(c).alias(c) if c in chosen else F.col(c) for c in df.columns])
    return converted, report


# --- descriptive statistics ---------------------------------------------------

def describe_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Long-format descriptive statistics: ``columna, estadistico, valor_num,
    valor_txt``.

    Numeric columns: count, mean, std (sample), min, 25%, 50%, 75%
    (interpolated), max. Other columns: count, unique, top (most frequent,
    ties to the smallest) and freq.
    """
    cols = list(cols or df.columns)
    nums = [c for c in cols if c in numeric_columns(df)]
    texts = [c for c in cols if c not in nums]
    parts = []
    if nums:
        long = to_long(df, nums, "double")
        basic = long.groupBy("columna").agg(
            F.count("valor").alias("count"), F.avg("valor").alias("mean"), F.stddev_samp("valor").alias("std"),
            F.min("valor").alias("min"), F.max("valor").alias("max"))
        quart = exact_quantiles(long, ["columna"], "valor", [0.25, 0.5, 0.75], names=["p25", "p50", "p75"])
        allcols = df.sparkSession.createDataFrame([(c,) for c in nums], "columna string")
        j = allcols.join(basic, "columna", "left").join(quart.drop("n"), "columna", "left")
        stats = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"), ("25%", "p25"),
                 ("50%", "p50"), ("75%", "p75"), ("max", "max")]
        parts.append(j.select("columna", F.inline(F.array(*[
            F.struct(F.lit(s).alias("estadistico"),
                     (F.coalesce(F.col(c), F.lit(0)) if s == "count" else F.col(c)).cast("double").alias("valor_num"),
                     F.lit(None).cast("string").alias("valor_txt")) for s, c in stats]))))
    if texts:
        long = to_long(df, texts, "string")
        counts = long.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("_n"))
        present = F.col("valor").isNotNull()
        per = counts.groupBy("columna").agg(
            F.sum(F.when(present, F.col("_n")).otherwise(0)).alias("count"),
            F.count_if(present).alias("unique"),
            F.min_by(F.when(present, F.col("valor")), F.struct(~present, -F.col("_n"), F.col("valor"))).alias("top"),
            F.max(F.when(present, F.col("_n"))).alias("freq"))
        allcols = df.sparkSession.createDataFrame([(c,) for c in texts], "columna string")
        j = allcols.join(per, "columna", "left")
        parts.append(j.select("columna", F.inline(F.array(
            F.struct(F.lit("count").alias("estadistico"), F.coalesce("count", F.lit(0)).cast("double").alias("valor_num"),
                     F.lit(None).cast("string").alias("valor_txt")),
            F.struct(F.lit("unique").alias("estadistico"), F.coalesce("unique", F.lit(0)).cast("double").alias("valor_num"),
                     F.lit(None).cast("string").alias("valor_txt")),
            F.struct(F.lit("top").alias("estadistico"), F.lit(None).cast("double").alias("valor_num"),
                     F.col("top").alias("valor_txt")),
            F.struct(F.lit("freq").alias("estadistico"), F.col("freq").cast("double").alias("valor_num"),
                     F.lit(None).cast("string").alias("valor_txt"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- missing values and duplicates ------------------------------------------------

def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and percentage per column (blank text is not NULL),
    descending by count. One aggregate."""
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulos") for c in cols])
    long = stats.select("__rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(f"`{c}__nulos`").alias("nulos")) for c in cols])))
    return long.select("columna", F.col("nulos").cast("long"),
                       F.when(F.col("__rows") > 0, 100.0 * F.col("nulos") / F.col("__rows")).alias("porcentaje"))


def null_patterns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows per pattern of NULL columns ('1' NULL, '0' present), in column
    order, over the whole table."""
    cols = list(cols or df.columns)
    pattern = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return df.groupBy(pattern.alias("patron")).agg(F.count(F.lit(1)).alias("filas"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Groups of identical rows (NULL equal to NULL) with more than one
    member, and the copies beyond the first."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1) \
        .select(*df.columns, (F.col("_n") - 1).alias("copias"))


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of at most ``n`` rows: the rows with the smallest
    seeded hash of their content. The choice depends only on the seed and
    the data, never on partitioning; each partition keeps its own top ``n``
    before the merge."""
    cols = [F.col(c) for c in df.columns]
    return df.orderBy(F.xxhash64(F.lit(seed), *cols), *cols).limit(n)


# --- outliers ---------------------------------------------------------------------

def outliers_iqr(df: DataFrame, cols: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """Interquartile fences and counts of values strictly outside them, from
    interpolated quartiles. Columns without values report n = 0."""
    cols = list(cols or numeric_columns(df))
    long = to_long(df, cols, "double")
    q = exact_quantiles(long, ["columna"], "valor", [0.25, 0.75], names=["q1", "q3"])
    fences = q.select("columna", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
    fences = fences.select("*", (F.col("q1") - k * F.col("iqr")).alias("limite_inferior"),
                           (F.col("q3") + k * F.col("iqr")).alias("limite_superior"))
    counted = long.where(F.col("valor").isNotNull()).join(F.broadcast(fences), "columna").groupBy("columna").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("valor") < F.col("limite_inferior")) | (F.col("valor") > F.col("limite_superior"))).alias(
            "atipicos"))
    allcols = df.sparkSession.createDataFrame([(c,) for c in cols], "columna string")
    out = allcols.join(fences, "columna", "left").join(counted, "columna", "left")
    return out.select("columna", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "q3", "iqr",
                      "limite_inferior", "limite_superior", F.coalesce("atipicos", F.lit(0)).cast("long").alias("atipicos"))


def outliers_zscore(df: DataFrame, cols: Sequence[str] | None = None, z: float = 3.0) -> DataFrame:
    """Mean, population deviation and count of values more than ``z``
    deviations from the mean (0 when the deviation is 0, NULL or not
    finite)."""
    cols = list(cols or numeric_columns(df))
    long = to_long(df, cols, "double")
    moments = long.groupBy("columna").agg(F.avg("valor").alias("media"), F.stddev_pop("valor").alias("desviacion"))
    usable = (F.col("desviacion") > 0) & (F.col("desviacion") < float("inf")) & ~F.isnan("desviacion")
    counted = long.where(F.col("valor").isNotNull()).join(F.broadcast(moments), "columna").groupBy("columna").agg(
        F.count_if(usable & (F.abs(F.col("valor") - F.col("media")) > z * F.col("desviacion"))).alias("atipicos"))
    allcols = df.sparkSession.createDataFrame([(c,) for c in cols], "columna string")
    out = allcols.join(moments, "columna", "left").join(counted, "columna", "left")
    return out.select("columna", "media", "desviacion", F.coalesce("atipicos", F.lit(0)).cast("long").alias("atipicos"))


def rank_outlier_columns(iqr: DataFrame, zscore: DataFrame, rows: int, k: int = 4,
                         min_ratio: float = 0.01) -> DataFrame:
    """Columns whose interquartile outliers reach ``min_ratio`` of all
    ``rows``, ranked by that count (ties by name); the top ``k`` are marked.
    Works on the small per-column reports."""
    j = iqr.select("columna", F.col("atipicos").alias("atipicos_iqr")).join(
        zscore.select("columna", F.col("atipicos").alias("atipicos_z")), "columna", "left")
    kept = j.where(F.col("atipicos_iqr") >= min_ratio * rows)
    w = Window.orderBy(F.col("atipicos_iqr").desc(), F.col("columna"))
    ranked = kept.withColumn("rango", F.row_number().over(w).cast("int"))
    return ranked.select("columna", F.col("atipicos_iqr").cast("long"), F.col("atipicos_z").cast("long"),
                         (F.col("atipicos_iqr") / F.lit(float(rows)) if rows else F.lit(None).cast("double")).alias(
                             "proporcion"),
                         "rango", (F.col("rango") <= k).alias("destacada"))


def histogram(df: DataFrame, cols: Sequence[str] | None = None, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column, the last bin closed;
    every bin is listed, empty ones with 0. A constant column puts every
    value in bin 1."""
    cols = list(cols or numeric_columns(df))
    long = to_long(df, cols, "double").where(F.col("valor").isNotNull())
    ranges = long.groupBy("columna").agg(F.min("valor").alias("lo"), F.max("valor").alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    bin_no = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("valor") - F.col("lo")) / F.col("w")) + 1, F.lit(bins))).cast("int")
    counts = long.join(F.broadcast(ranges), "columna").groupBy("columna", bin_no.alias("bin")).agg(
        F.count(F.lit(1)).alias("frecuencia"))
    grid = ranges.select("columna", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["columna", "bin"], "left")
    return out.select("columna", F.col("bin").cast("int"),
                      (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("desde"),
                      (F.col("lo") + F.col("bin") * F.col("w")).alias("hasta"),
                      F.coalesce("frecuencia", F.lit(0)).cast("long").alias("frecuencia"))


def box_stats(df: DataFrame, cols: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and the count
    of values outside the fences, per column with values."""
    cols = list(cols or numeric_columns(df))
    long = to_long(df, cols, "double").where(F.col("valor").isNotNull())
    q = exact_quantiles(long, ["columna"], "valor", [0.25, 0.5, 0.75], names=["q1", "mediana", "q3"])
    fences = q.select("columna", "q1", "mediana", "q3",
                      (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_hi"))
    v = F.col("valor")
    agg = long.join(F.broadcast(fences), "columna").groupBy("columna", "q1", "mediana", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("bigote_inferior"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("bigote_superior"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("atipicos"))
    return agg.select("columna", "q1", "mediana", "q3", "bigote_inferior", "bigote_superior",
                      F.col("atipicos").cast("long"))


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns over the
    rows where both are present; NULL with fewer than two such rows or zero
    variance. One aggregate for all pairs; the diagonal is 1 where defined."""
    cols = list(cols or numeric_columns(df))
    if len(cols) < 2:
        return df.sparkSession.createDataFrame([], "columna_a string, columna_b string, correlacion double")
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"{i}_{cols.index(b)}"
            aggs += [F.regr_count(F.col(b), F.col(a)).alias(f"n_{tag}"), F.regr_sxx(F.col(b), F.col(a)).alias(f"xx_{tag}"),
                     F.regr_syy(F.col(b), F.col(a)).alias(f"yy_{tag}"), F.regr_sxy(F.col(b), F.col(a)).alias(f"xy_{tag}")]
            pairs.append((a, b, tag))
    stats = d.agg(*aggs)
    rows = []
    for a, b, tag in pairs:
        n, xx, yy, xy = (F.col(f"{p}_{tag}") for p in ("n", "xx", "yy", "xy"))
        defined = (n >= 2) & (xx > 0) & (yy > 0)
        r = F.lit(1.0) if a == b else xy / F.sqrt(xx * yy)
        value = F.when(defined, r).cast("double")
        rows.append(F.struct(F.lit(a).alias("columna_a"), F.lit(b).alias("columna_b"), value.alias("correlacion")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("columna_a"), F.lit(a).alias("columna_b"), value.alias("correlacion")))
    return stats.select(F.inline(F.array(*rows)))


# --- categorical columns ------------------------------------------------------------

def categorical_candidates(df: DataFrame, excluded_names: Sequence[str] = (),
                           excluded_substrings: Sequence[str] = ()) -> list[str]:
    """Text columns whose upper-cased name is not excluded by exact name or
    by substring."""
    names = {n.upper() for n in excluded_names}
    subs = [s.upper() for s in excluded_substrings]
    return [c for c in text_columns(df) if c.upper() not in names and not any(s in c.upper() for s in subs)]


def _value_counts_long(df: DataFrame, cols: Sequence[str], null_label: str | None) -> DataFrame:
    long = to_long(df, cols, "string")
    if null_label is not None:
        long = long.withColumn("valor", F.coalesce(F.col("valor"), F.lit(null_label)))
    return long.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("filas"))


def rank_categoricals(df: DataFrame, cols: Sequence[str], k: int = 4, min_unique: int = 2,
                      max_unique: int = 15) -> DataFrame:
    """Most informative categorical columns: those with ``min_unique`` to
    ``max_unique`` values (NULL is a value) by base-2 entropy descending,
    then fewer values, then name; topped up to ``k`` with other columns of at
    least ``min_unique`` values, fewest first."""
    counts = _value_counts_long(df, cols, None)
    # Entropy from counts c with total N: log2(N) - sum(c * log2(c)) / N, so
    # one aggregate per column suffices (no window over its values).
    per = counts.groupBy("columna").agg(
        F.count(F.lit(1)).alias("n_unicos"), F.sum("filas").alias("_total"),
        F.sum(F.col("filas") * F.log2("filas")).alias("_s"))
    per = per.select("columna", "n_unicos",
                     (F.log2("_total") - F.col("_s") / F.col("_total") + F.lit(0.0)).alias("entropia"))
    in_band = F.col("n_unicos").between(min_unique, max_unique)
    band = per.where(in_band).withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("entropia").desc(), "n_unicos", "columna")))
    first = band.where(F.col("_r") <= k).select("columna", "n_unicos", "entropia", F.lit("entropia").alias("motivo"),
                                                F.col("_r").alias("orden"))
    chosen = first.count()
    if chosen < k:
        rest = per.join(first.select("columna"), "columna", "left_anti").where(F.col("n_unicos") >= min_unique)
        rest = rest.withColumn("_r", F.row_number().over(Window.orderBy("n_unicos", "columna")) + chosen)
        first = first.unionByName(rest.where(F.col("_r") <= k).select(
            "columna", "n_unicos", "entropia", F.lit("relleno").alias("motivo"), F.col("_r").alias("orden")))
    return first.select("columna", F.col("orden").cast("int"), F.col("n_unicos").cast("long"), "entropia", "motivo")


def top_k_with_other(df: DataFrame, cols: Sequence[str], max_groups: int = 10) -> DataFrame:
    """Per column, value counts (NULL as NULO); with more than
    ``max_groups`` values the top ``max_groups - 1`` (ties: smallest value)
    plus OTROS holding the rest. The per-column top-k is a window limit,
    computed partially before the shuffle."""
    counts = _value_counts_long(df, cols, NULL_LABEL)
    w = Window.partitionBy("columna").orderBy(F.col("filas").desc(), F.col("valor"))
    sizes = counts.groupBy("columna").agg(F.count(F.lit(1)).alias("_values"), F.sum("filas").alias("_all"))
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_groups)
    top = top.join(sizes, "columna")
    small = top.where(F.col("_values") <= max_groups).select("columna", "valor", "filas")
    big = top.where((F.col("_values") > max_groups) & (F.col("_r") <= max_groups - 1))
    others = big.groupBy("columna", "_all").agg(F.sum("filas").alias("_top")).select(
        "columna", F.lit(OTHER_LABEL).alias("valor"), (F.col("_all") - F.col("_top")).alias("filas"))
    # A value may itself read OTROS; it then counts with the rest.
    return small.unionByName(big.select("columna", "valor", "filas")).unionByName(others) \
        .groupBy("columna", "valor").agg(F.sum("filas").cast("long").alias("filas"))


def value_counts(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """Top ``k`` values per column (NULL as NULO; ties by value) with their
    share of all rows."""
    counts = _value_counts_long(df, cols, NULL_LABEL)
    w = Window.partitionBy("columna").orderBy(F.col("filas").desc(), F.col("valor"))
    rows = df.count()
    top = counts.withColumn("rango", F.row_number().over(w)).where(F.col("rango") <= k)
    return top.select("columna", F.col("rango").cast("int"), "valor", F.col("filas").cast("long"),
                      (F.col("filas") / F.lit(float(rows)) if rows else F.lit(None).cast("double")).alias("proporcion"))


def categorical_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL rows and distinct non-NULL values (compared exactly) per column."""
    counts = _value_counts_long(df, cols, None).groupBy("columna").agg(
        F.sum(F.when(F.col("valor").isNull(), F.col("filas")).otherwise(0)).alias("nulos"),
        F.count_if(F.col("valor").isNotNull()).alias("distintos"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "columna string")
    return names.join(counts, "columna", "left").select(
        "columna", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("nulos", "distintos")])


def column_scorecard(df: DataFrame) -> DataFrame:
    """Per column: Spark type, rows, NULLs, NULL % (2 places, half to even),
    distinct non-NULL values, numeric flag and a real infinity check."""
    fields = df.schema.fields
    # One narrow row per value, with a place for each type, so that counting
    # distinct values holds the value alone and not a whole row of NULLs.
    types = list(dict.fromkeys(f.dataType.simpleString() for f in fields))
    values = [f"v{k}" for k in range(len(types))]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), *[(F.col(f"`{f.name}`") if f.dataType.simpleString() == t else F.lit(None).cast(t)).alias(v)
                                        for t, v in zip(types, values, strict=True)])
        for i, f in enumerate(fields)])))
    present = F.greatest(F.lit(False), *[F.col(v).isNotNull() for v in values])
    numeric = {f.dataType.simpleString() for f in fields if isinstance(f.dataType, NumericType)}
    infinite = F.coalesce(*[F.abs(F.col(v).cast("double")) == math.inf for t, v in zip(types, values, strict=True) if t in numeric], F.lit(False))
    counts = long.groupBy("i", *values).agg(F.count(F.lit(1)).alias("n"))
    stats = counts.groupBy("i").agg(F.sum("n").alias("filas"), F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("nulos"),
                                    F.count_if(present).alias("distintos"), F.count_if(infinite).alias("infinitos"))
    names = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), isinstance(f.dataType, NumericType)) for i, f in enumerate(fields)],
        "i int, columna string, tipo string, es_numerico boolean")
    filas, nulos, distintos, infinitos = (F.coalesce(c, F.lit(0)).cast("long") for c in ("filas", "nulos", "distintos", "infinitos"))
    return names.join(F.broadcast(stats), "i", "left").select(
        "columna", "tipo", filas.alias("filas"), nulos.alias("nulos"),
        F.when(filas > 0, F.bround(100.0 * nulos / filas, 2)).alias("pct_nulos"),
        distintos.alias("distintos"), "es_numerico", (infinitos == 0).alias("sin_infinitos"))
