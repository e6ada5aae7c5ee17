"""Web archives (WARC 1.1) with Zstandard compression by dictionary.

Each file starts with a skippable frame that holds its dictionary, trained
from the file's first records; every record follows as a frame of its own, so
a reader can start at any record once it has the dictionary. Pages with the
same payload are stored once: one record is the response, the others are
revisits that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import io
import struct
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.llm.files import create, each_in_own_task, read
from cauce.session import run_folder

#: Skippable frame that carries the dictionary of a .warc.zst file.
_DICTIONARY_FRAME = 0x184D2A5D
_SAMPLE_BYTES, _DICTIONARY_BYTES = 1 << 20, 1 << 15
_FILE_BYTES = 1 << 30
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page: int | None) -> str:
    return f"<urn:x-page:{'' if page is None else page}>"


def _page(name: str | None) -> int | None:
    number = (name or "").rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def _record(row: dict, written: str) -> bytes:
    """One record; a revisit repeats the response's HTTP header and leaves out the payload."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(row['page_id'])}", f"WARC-Date: {written}"]
    if row["url"] is not None:
        fields.append(f"WARC-Target-URI: {quote(row['url'], safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        fields += [f"WARC-Refers-To: {_name(row['refers_to'])}", f"WARC-Profile: {_PROFILE}"]
    fields += [f"WARC-Payload-Digest: sha1:{base64.b32encode(row['digest']).decode()}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(fields).encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary from a file's first records; empty where they are too few or too short to train one."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


class _Archive:
    """A file that is being written."""

    def __init__(self, folder: str, first: list[bytes]):
        self.path, self.out = create(folder, ".warc.zst")
        self.records = self.size = 0
        dictionary = _dictionary(first)
        self.out.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for record in first:
            self.add(record)

    def add(self, record: bytes) -> None:
        frame = self.compressor.compress(record)
        self.out.write(frame)
        self.records, self.size = self.records + 1, self.size + len(frame)

    def close(self) -> pa.RecordBatch:
        self.out.close()
        return pa.RecordBatch.from_pylist([{"path": self.path, "records": self.records}])


def write_archives(pages: DataFrame, folder: str, smallest: int = 1000) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Of pages whose payloads are equal and have at least ``smallest`` bytes, the
    one with the largest id is the response and the others revisit it. NULL
    html is an empty payload, a NULL url is left out. Repeated rows get a
    record each; rows that share the response's id are responses too. Returns
    the manifest (``path``, ``records``), also stored as Parquet in ``folder``;
    it is empty for an empty table. Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    large = F.octet_length("payload") >= smallest
    repeated = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marked = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(large & (F.col("page_id") != F.col("first")), F.col("first")).alias("refers_to"))
    written = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, first, held = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                record = _record(row, written)
                if archive:
                    archive.add(record)
                    if archive.size >= _FILE_BYTES:
                        yield archive.close()
                        archive = None
                    continue
                first.append(record)
                held += len(record)
                if held >= _SAMPLE_BYTES:
                    archive, first, held = _Archive(f"{folder}/archives", first), [], 0
        if first:
            archive = _Archive(f"{folder}/archives", first)
        if archive:
            yield archive.close()

    marked.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the blank one; the first line has the key ''."""
    out = {}
    while line := stream.readline().decode().rstrip("\r\n"):
        name, _, value = line.partition(": ") if out else ("", "", line)
        out[name] = value
    return out


def _records(source: pa.NativeFile) -> Iterator[dict]:
    """The records of one archive, each payload checked against its digest."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    dictionary = source.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if size else None)
    stream = io.BufferedReader(reader.stream_reader(source, read_across_frames=True), 1 << 16)
    while fields := _fields(stream):
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        http, payload = _fields(block), block.read()
        revisit, digest = fields["WARC-Type"] == "revisit", base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
        yield {"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
               "refers_to": _page(fields.get("WARC-Refers-To")), "payload_bytes": int(http["Content-Length"]),
               "payload_digest": digest.hex(), "payload": None if revisit else payload}
        stream.read(4)


def read_archives(manifest: DataFrame) -> DataFrame:
    """The records of archives: ``page_id``, ``url`` (percent-encoded),
    ``record_type``, ``refers_to`` (page id), ``payload_bytes`` and
    ``payload_digest`` (hexadecimal SHA-1) of the full payload, and ``payload``
    (NULL for revisits)."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with read(path) as source:
                    rows, held = [], 0
                    for row in _records(source):
                        rows.append(row)
                        held += row["payload_bytes"]
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return each_in_own_task(manifest.select("path")).mapInArrow(
        load, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to new archives in the shared folder and read them back."""
    return read_archives(write_archives(pages, run_folder(pages.sparkSession, "archives")))
