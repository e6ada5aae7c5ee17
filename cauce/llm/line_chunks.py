"""Removal of multi-line passages that repeat over a corpus.

Texts are cut into chunks of lines where their content says so, so that a
passage falls into the same chunks wherever it stands. Inside stretches whose
neighbouring lines also meet elsewhere in the corpus, a cut lies

- where a passage begins or ends somewhere: the pair of lines around the cut
  occurs less often than the pair beside it;
- where a rolling hash over the two lines' hashes says so, once in
  ``mean_lines`` lines, which keeps chunks of long passages short;
- where the text runs in a circle: the same pair comes again soon.

Chunks that an earlier place has too are taken out once their bytes were
compared. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.session import run_folder

_SOON = 8  # how many repeated pairs further a circle is noticed
_ALONE, _WITH_NEXT, _WITH_PREVIOUS = 0, 1, 2  # what a chunk is compared with: itself, or one more line


def _settled(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later lambdas read again and again. A generator keeps
    the optimiser from putting their expressions into those lambdas."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def line_pairs(docs: DataFrame) -> DataFrame:
    """Every two lines that follow each other, blank ones between them included:
    ``id, version, start, end, hash``. ``docs``: ``id, version, text``."""
    lines = _settled(docs, raw=F.split("text", "\n"))
    filled = F.filter(F.transform("raw", lambda x, i: F.when(x.rlike(r"\S"), i)), lambda i: i.isNotNull())
    hashed = _settled(lines.select("id", "version", "raw"), hashes=F.transform("raw", lambda x: F.xxhash64(x)), filled=filled)

    def pair(start: Column, k: Column) -> Column:
        end = F.get("filled", k + 1)
        return F.struct(start.alias("start"), end.alias("end"), F.xxhash64(F.slice("hashes", start + 1, end - start + 1)).alias("hash"))

    starts = F.slice("filled", F.lit(1), F.greatest(F.size("filled") - 1, F.lit(0)))
    return hashed.select("id", "version", F.inline(F.transform(starts, pair)))


def _chunks(repeated: DataFrame, mean_lines: int) -> DataFrame:
    """Cut the stretches of each document. ``pairs`` holds its repeated pairs in
    order, ``chunks`` gets the first and last line of each chunk, and the lines
    to compare: a line that is alone between two cuts is compared together with
    the neighbour that it meets more often."""
    def at(k: Column) -> Column:
        return F.get("pairs", k)

    def flagged(p: Column, k: Column) -> Column:
        follows = F.coalesce((k > 0) & (at(k - 1)["end"] == p["start"]), F.lit(False))
        goes_on = F.coalesce(at(k + 1)["start"] == p["end"], F.lit(False))
        edge = (follows & (p["n"] < at(k - 1)["n"])) | (goes_on & (p["n"] < at(k + 1)["n"]))
        near = F.slice("pairs", F.greatest(k - _SOON, F.lit(0)) + 1, F.least(k, F.lit(_SOON)) + _SOON + 1)
        circle = F.size(F.filter(near, lambda other: other["hash"] == p["hash"])) > 1
        cut = circle | F.coalesce(edge, F.lit(False)) | (F.pmod(p["hash"], F.lit(mean_lines)) == 0)
        return F.struct(p["start"].alias("start"), p["end"].alias("end"), p["n"].alias("n"), cut.alias("cut"), follows.alias("follows"), goes_on.alias("goes_on"))

    def border(line: Column, other: Column, n: Column) -> Column:
        return F.struct(line.alias("line"), other.alias("other"), n.cast("long").alias("n"))

    def begins(p: Column, k: Column) -> Column:
        before = F.get("flags", k - 1)
        opening = F.when(~p["follows"], border(p["start"], p["start"], F.lit(0))).when(before["cut"], border(p["start"], before["start"], before["n"]))
        return F.array(opening, F.when(p["cut"] & ~p["goes_on"], border(p["end"], p["start"], p["n"])))

    def ends(p: Column) -> Column:
        return F.array(F.when(p["cut"], border(p["start"], p["end"], p["n"])), F.when(~p["goes_on"], border(p["end"], p["end"], F.lit(0))))

    def chunk(first: Column, last: Column) -> Column:
        lone, following = first["line"] == last["line"], last["n"] >= first["n"]
        how = F.when(~lone, _ALONE).when(following, _WITH_NEXT).otherwise(_WITH_PREVIOUS)
        return F.struct(first["line"].alias("start"), last["line"].alias("end"), how.alias("how"),
                        F.when(lone & ~following, first["other"]).otherwise(first["line"]).alias("compare_from"),
                        F.when(lone & following, last["other"]).otherwise(last["line"]).alias("compare_to"))

    def present(borders: Column) -> Column:
        return F.filter(F.flatten(borders), lambda b: b.isNotNull())

    flags = _settled(repeated, flags=F.transform("pairs", flagged))
    borders = _settled(flags, first=present(F.transform("flags", begins)), last=present(F.transform("flags", ends)))
    return borders.select("id", "version", F.zip_with("first", "last", chunk).alias("chunks"))


def drop_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text", mean_lines: int = 8) -> DataFrame:
    """The documents, without the passages that an earlier document or place has too.

    A passage has at least two lines that are not blank. Earlier is by key, then
    by place; NULL is the smallest key. Of equal chunks the first stays whole.
    Blank lines between two chunks that go, go too.

    All columns are returned; only ``text`` changes, and only where a passage
    goes. A text whose lines all go becomes empty, its row stays. NULL texts
    stay NULL. Rows with equal key and text are treated as one document and
    come out alike. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "line-chunks")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    pairs = line_pairs(rows.where("text is not null").select("id", "version", "text"))
    often = pairs.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = pairs.join(often, "hash").groupBy("id", "version").agg(F.sort_array(F.collect_set(F.struct("start", "end", "n", "hash"))).alias("pairs"))

    # Chunks are equal if their bytes are, which SHA-256 digests decide.
    same_document = F.col("d.id").eqNullSafe(F.col("found.id")) & (F.col("d.version") == F.col("found.version"))
    cut = rows.alias("d").join(_chunks(repeated, mean_lines).alias("found"), same_document).select("d.id", "d.version", F.split("text", "\n").alias("raw"), "chunks")

    def digested(c: Column) -> Column:
        compared = F.array_join(F.slice("all_lines", c["compare_from"] + 1, c["compare_to"] - c["compare_from"] + 1), "\n")
        return F.struct(c["start"].alias("start"), c["end"].alias("end"), c["how"].alias("how"), F.unhex(F.sha2(compared, 256)).alias("digest"))

    _settled(cut, all_lines=F.col("raw")).select("id", "version", F.inline(F.transform("chunks", digested))).write.parquet(folder)
    chunks, place = spark.read.parquet(folder), F.struct("id", "version", "start")
    kept = chunks.groupBy("digest", "how").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    dropped = chunks.join(kept, ["digest", "how"]).where(~place.eqNullSafe(F.col("kept"))).groupBy("id", "version").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("dropped"))

    # What stays lies between one dropped chunk and the next, or the end.
    joined = rows.alias("d").join(dropped.alias("found"), same_document, "left").select("row", "text", "dropped")
    joined = _settled(joined, all_lines=F.when(F.col("dropped").isNotNull(), F.split("text", "\n")))

    def before(start: Column, k: Column) -> Column:
        begin = F.coalesce(F.get("dropped", k - 1)["end"] + 1, F.lit(0))
        lines = F.slice("all_lines", begin + 1, F.greatest(start - begin, F.lit(0)))
        between = (k > 0) & (k < F.size("dropped"))
        return F.when(between & ~F.exists(lines, lambda x: x.rlike(r"\S")), F.array().cast("array<string>")).otherwise(lines)

    rest = F.flatten(F.transform(F.concat(F.col("dropped.start"), F.array(F.size("all_lines"))), before))
    changed = F.when(F.col("dropped").isNotNull(), F.array_join(rest, "\n")).otherwise(F.col("text"))
    return joined.select(*[changed.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
