"""Recorded responses of a paged REST API (``$limit`` / ``$offset``).

A response table has one row per HTTP response: ``consulta`` (the paged
query), ``desplazamiento`` (offset), ``limite`` (page size), ``intento``,
``estado_http``, ``recibido`` and ``cuerpo`` (the JSON body). Only 200
responses count; error responses are followed by a retry of the same offset.
A body is a JSON array of flat objects or an object holding that array under
``data``. Reading a query stops after its first page holding fewer records
than its page size, so stale pages fetched after the end are ignored; a
missing page before the end fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.plans import rules


class MissingPageError(RuntimeError):
    pass


class DamagedPageError(RuntimeError):
    """A successful response whose body is neither a list of records nor holds one."""


def _records(body, fields: Sequence[str]):
    struct = "struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">"
    text = F.trim(body)
    as_array = F.from_json(text, f"array<{struct}>")
    in_envelope = F.from_json(text, f"struct<data: array<{struct}>>").getField("data")
    return F.when(text.startswith("{"), in_envelope).otherwise(as_array)


def read_api_pages(pages: DataFrame, fields: Sequence[str] = rules.PROVIDER_API_FIELDS,
                   check_complete: bool = True) -> DataFrame:
    """One row per record: ``consulta, desplazamiento, posicion`` and the
    text fields (absent key or JSON null gives NULL; escapes decoded; values
    not trimmed).

    The end of each query is found with one aggregate over the (small) page
    table; with ``check_complete`` a query whose pages before the end are not
    all present fails. So does a successful response that can't be read, unless it
    lies after the end.
    """
    ok = pages.where(F.col("estado_http") == 200).select(
        "consulta", F.col("desplazamiento").cast("long").alias("desplazamiento"), F.col("limite").cast("long").alias("limite"),
        _records(F.col("cuerpo"), fields).alias("_recs"))
    ok = ok.withColumn("_n", F.when(F.col("_recs").isNotNull(), F.size("_recs")))
    ends = ok.where(F.col("_n") < F.col("limite")).groupBy("consulta").agg(F.min("desplazamiento").alias("_end"))
    wanted = ok.join(ends, "consulta", "left").where(F.col("_end").isNull() | (F.col("desplazamiento") <= F.col("_end")))
    damaged = [tuple(r) for r in wanted.where(F.col("_recs").isNull()).select("consulta", "desplazamiento").limit(10).collect()]
    if damaged:
        raise DamagedPageError(f"responses that can't be read: {damaged}")
    in_range = wanted.where(F.col("_end").isNotNull())
    if check_complete:
        coverage = in_range.groupBy("consulta", "_end").agg(
            F.count_distinct("desplazamiento").alias("_pages"), F.min("limite").alias("_lim"),
            F.count_if(F.col("desplazamiento") % F.col("limite") != 0).alias("_misaligned"))
        expected = F.col("_end") / F.col("_lim") + 1
        queries = pages.select("consulta").distinct().join(ends, "consulta", "left")
        bad = coverage.where((F.col("_pages") != expected) | (F.col("_misaligned") > 0)).select("consulta") \
            .unionByName(queries.where(F.col("_end").isNull()).select("consulta"))
        missing = [r["consulta"] for r in bad.limit(10).collect()]
        if missing:
            raise MissingPageError(f"pages missing before the end of queries {missing}")
    exploded = in_range.select("consulta", "desplazamiento", F.posexplode("_recs").alias("posicion", "_r"))
    return exploded.select("consulta", "desplazamiento", F.col("posicion").cast("int"),
                           *[F.col("_r").getField(f).alias(f) for f in fields])
