"""Delivered CSV files given as raw lines (``archivo, numero, contenido``).

Each file is decoded as UTF-8 when every one of its lines is valid UTF-8,
else as Latin-1; a leading byte-order mark is dropped. Line 1 is the header,
whose names are normalised. Fields are comma separated, double quotes enclose
a field and a doubled quote inside is one quote. A line with more fields
than its header is dropped; a line with fewer is padded with NULL; NA tokens
become NULL and other text is kept as is.

Everything runs as DataFrame operations partitioned by line; the only Python
is a vectorised UDF that normalises header names (one row per file).
"""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from cauce.plans import rules
from cauce.session import stored

# A token no delivered field can contain, so that the parser itself never
# turns a field into NULL; NA tokens are applied afterwards.
_NO_NULL = "\u0000\u0001no-null\u0001\u0000"
_BOM = b"\xef\xbb\xbf"


def normalize_header(name: str | None) -> str | None:
    """Trim spaces, lower-case, NFKD, drop non-ASCII, and turn each run of
    characters other than ASCII letters, digits and '_' into one '_'."""
    if name is None:
        return None
    s = unicodedata.normalize("NFKD", name.strip(" ").lower())
    s = s.encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^A-Za-z0-9_]+", "_", s)


@pandas_udf(ArrayType(StringType()))
def _normalize_headers(names: pd.Series) -> pd.Series:
    return names.apply(lambda arr: None if arr is None else [normalize_header(x) for x in arr])


def lines_from_files(spark, path: str) -> DataFrame:
    """Raw lines of delivered CSV files on storage: ``archivo, numero,
    contenido`` (line bytes without the line break).

    Files are read in splits, so their size is not limited. A line's number is
    its place in its split after the lines of the splits before it. The bytes of
    every line are the file's; a trailing carriage return is dropped, and so may
    be a byte-order mark. An empty file has no lines. Encoding detection happens
    later, per file, in :func:`decode_files`.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("archivo"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("linea"))
    splits = lines.groupBy("path", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    through = F.sum("n").over(Window.partitionBy("path").orderBy("block"))
    splits = splits.select("path", "block", "first", (through - F.col("n")).alias("before"))
    return lines.join(splits, ["path", "block"]).select(
        "archivo", (F.col("before") + F.col("id") - F.col("first") + 1).alias("numero"),
        F.encode(F.regexp_replace("linea", "\r$", ""), "ISO-8859-1").alias("contenido"))


def _whole_records(inside: set[tuple[str, int]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins the lines of each record of a file split. ``inside``: splits that
    begin within quotes. A record that goes on in another split is given in
    parts: ``began`` and ``ended`` say which of its ends lie here."""
    names = ["path", "archivo", "block", "place", "began", "ended", "contenido"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, count, part, began, first = None, 0, None, True, 0

        def made(places: list, contents: pa.Array, start: bool = True, end: bool = True) -> pa.RecordBatch:
            constant = [pa.repeat(pa.scalar(x, t), len(contents)) for x, t in zip((*split, start, end), (pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.bool_()), strict=True)]
            return pa.RecordBatch.from_arrays([*constant[:3], pa.array(places, pa.int64()), *constant[3:], contents.cast(pa.binary())], names)

        for batch in batches:
            here = [x.to_numpy(zero_copy_only=False) for x in (batch["path"], batch["block"])]
            changes = np.flatnonzero((here[0][1:] != here[0][:-1]) | (here[1][1:] != here[1][:-1])) + 1
            for start, end in itertools.pairwise([0, *changes.tolist(), len(batch)] if len(batch) else []):
                now = (here[0][start], batch["archivo"][start].as_py(), int(here[1][start]))
                if now != split:
                    if part is not None:
                        yield made([first], pa.array([b"\n".join(part)]), began, False)
                    split, count, began, first = now, 0, False, 0
                    part = [] if (now[0], now[2]) in inside else None
                lines = batch["linea"].slice(start, end - start)
                after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + (part is not None)) % 2 == 1
                before = np.append(part is not None, after[:-1])
                alone = np.flatnonzero(~(before | after))
                yield made(alone + count, lines.take(pa.array(alone)))
                for k in np.flatnonzero(before | after).tolist():
                    if not before[k]:
                        part, began, first = [], True, count + k
                    part.append(lines[k].as_py())
                    if not after[k]:
                        yield made([first], pa.array([b"\n".join(part)]), began, True)
                        part = None
                count += end - start
        if part is not None:
            yield made([first], pa.array([b"\n".join(part)]), began, False)

    return run


def records_from_files(spark, path: str) -> DataFrame:
    """Records of delivered CSV files whose quoted fields may hold line breaks:
    ``archivo, numero`` (the record's first line) and ``contenido`` (its bytes,
    inner line breaks included).

    Like :func:`lines_from_files`, this reads files in splits, so a split may
    begin within quotes. A first pass counts every split's lines with an odd
    number of quotes; running sums over the splits of a file tell in which
    state each begins. The second pass joins lines to records, and parts of a
    record from neighbouring splits are joined last. Quotes must pair up, as
    they do where fields with quotes are quoted; a file where they don't fails
    the job. For files with stray quotes use :func:`lines_from_files`.
    """
    value = F.col("value").cast("binary")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("archivo"),
        F.col("_metadata.file_block_start").alias("block"), value.alias("linea"))
    quotes = F.regexp_count(F.decode("linea", "ISO-8859-1"), F.lit('"'))
    counts = lines.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.count_if(quotes % 2 == 1).alias("odd"))
    order = Window.partitionBy("path").orderBy("block")
    states = counts.select("path", "block", "odd", (F.sum("n").over(order) - F.col("n")).alias("before"),
                           ((F.sum("odd").over(order) - F.col("odd")) % 2 == 1).alias("inside"), (F.sum("odd").over(order) % 2 == 1).alias("open"))
    # The record open at a split's end began there, unless the split lies within it from end to end.
    begins = F.when(F.col("open") & (~F.col("inside") | (F.col("odd") > 0)), F.col("block"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    states = stored(states.select("*", F.last(begins, ignorenulls=True).over(earlier).alias("since")), "splits")
    unpaired = states.groupBy("path").agg(F.max_by("open", "block").alias("open")).where("open").limit(10).collect()
    if unpaired:
        raise ValueError(f"files with an unpaired quote: {[r['path'] for r in unpaired]}")
    inside = {(r["path"], r["block"]) for r in states.where("inside").select("path", "block").collect()}
    parts = stored(lines.mapInArrow(_whole_records(inside), "path string, archivo string, block long, place long, began boolean, ended boolean, contenido binary"), "records")
    placed = parts.join(states.select("path", "block", "before", "since"), ["path", "block"]).withColumn("numero", F.col("before") + F.col("place") + 1)
    text = F.decode("contenido", "ISO-8859-1")
    torn = placed.where(~(F.col("began") & F.col("ended"))).withColumn("since", F.when(F.col("began"), F.col("block")).otherwise(F.col("since")))
    pieces = F.transform(F.sort_array(F.collect_list(F.struct("block", text.alias("t")))), lambda x: x["t"])
    mended = torn.groupBy("path", "archivo", "since").agg(F.min(F.when(F.col("began"), F.col("numero"))).alias("numero"), F.array_join(pieces, "\n").alias("t"))
    records = placed.where(F.col("began") & F.col("ended")).select("archivo", "numero", text.alias("t")).unionByName(mended.select("archivo", "numero", "t"))
    return records.select("archivo", "numero", F.encode(F.regexp_replace("t", r"\r\z", ""), "ISO-8859-1").alias("contenido"))


def decode_files(lines: DataFrame) -> DataFrame:
    """Decode every line with its file's encoding: ``archivo, numero, texto``."""
    utf8 = lines.groupBy("archivo").agg(F.bool_and(F.is_valid_utf8("contenido")).alias("_utf8"))
    content = F.col("contenido")
    no_bom = F.when((F.col("numero") == 1) & (F.substring(content, 1, 3) == F.lit(_BOM)),
                    F.expr("substring(contenido, 4)")).otherwise(content)
    j = lines.join(utf8, "archivo")
    text = F.when(F.col("_utf8"), F.decode(no_bom, "UTF-8")).otherwise(F.decode(no_bom, "ISO-8859-1"))
    return j.select("archivo", "numero", text.alias("texto"))


def _split(text, width: int):
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(text, schema, {"sep": ",", "quote": '"', "escape": '"', "nullValue": _NO_NULL,
                                       "emptyValue": "", "mode": "PERMISSIVE", "multiLine": "true"})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def read_csv_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the files in ``lines`` into ``archivo, numero`` and ``columns``.

    Columns are matched to header names after normalisation; a column the
    header lacks is NULL. Lines are parsed to the width of the widest header,
    which one aggregate over the headers finds.
    """
    decoded = decode_files(lines)
    # Fields are counted from the separators outside quoted runs, so an empty
    # surplus field still makes a line too long.
    unquoted = F.regexp_replace(F.col("texto"), r'"[^"]*+"', "")
    n_fields = F.size(F.split(unquoted, ",", -1))
    width = decoded.where(F.col("numero") == 1).agg(F.max(n_fields)).first()[0] or 1
    fields = decoded.select("archivo", "numero", _split(F.col("texto"), width).alias("f"),
                            n_fields.alias("_n"))
    headers = fields.where(F.col("numero") == 1).select(
        "archivo", _normalize_headers(F.transform(F.slice("f", F.lit(1), F.col("_n")), lambda x: F.coalesce(x, F.lit("")))).alias("h"))
    positions = headers.select("archivo", F.size("h").alias("_width"),
                               *[F.array_position("h", c).alias(f"_p_{c}") for c in columns])
    data = fields.where(F.col("numero") > 1).join(positions, "archivo")
    kept = data.where(F.col("_n") <= F.col("_width"))
    na = F.lit(list(rules.NA_TOKENS))

    def field(c):
        v = F.when(F.col(f"_p_{c}") > 0, F.element_at("f", F.col(f"_p_{c}").cast("int")))
        return F.when(~F.array_contains(na, v), v).alias(c)

    return kept.select("archivo", "numero", *[field(c) for c in columns])


def ingest_measurement_csv(lines: DataFrame) -> DataFrame:
    """Water-quality deliveries (files whose name starts with 'calidad')."""
    files = lines.where(F.col("archivo").startswith("calidad"))
    return read_csv_lines(files, rules.MEASUREMENT_CSV_COLUMNS)


def ingest_provider_csv(lines: DataFrame) -> DataFrame:
    """Provider-registry deliveries (files whose name starts with
    'prestadores'). Tax ids and phones stay text."""
    files = lines.where(F.col("archivo").startswith("prestadores"))
    return read_csv_lines(files, rules.PROVIDER_CSV_COLUMNS)


def ingest_registry_files(spark, path: str) -> DataFrame:
    """Provider registry from CSV files on storage, by input position; addresses
    and other quoted fields may span several lines."""
    columns = [*rules.PROVIDER_CSV_COLUMNS, "tipo_inscripcion", "representante_legal"]
    table = read_csv_lines(records_from_files(spark, path), ["fila", *columns])
    return table.select(F.col("fila").cast("long").alias("fila"), *columns)
