"""A Spark data source for a REST API paged by ``$limit`` / ``$offset``.

``spark.read.format("paged_json")`` with options:

* ``url``: the endpoint (``http``/``https``), or ``file:`` followed by a
  folder holding one ``<offset>.json`` body per page (recorded pages);
* ``page_size`` (default 5000), ``select``, ``where``, ``order`` (passed as
  ``$select``, ``$where``, ``$order``), ``token`` (sent as ``X-App-Token``);
* ``fields``: comma-separated record fields, read as strings.

The driver finds the end of the data with a doubling probe of page offsets
(a few requests), then plans one input partition per page, so executors
fetch the pages in parallel. A body is a JSON array of flat objects or an
object holding it under ``data``. Each request is retried three times,
after 3, 6 and 9 seconds. A short or empty page ends the data.
"""

from __future__ import annotations

import json
import os
import time
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RETRY_WAITS = (3, 6, 9)
TIMEOUT_SECONDS = 60


def fetch_page(options: dict, offset: int, limit: int, waits=RETRY_WAITS) -> list[dict]:
    """Records of one page; retried on any error."""
    url = options["url"]
    for attempt in range(len(waits) + 1):
        try:
            if url.startswith("file:"):
                path = os.path.join(url[len("file:"):], f"{offset}.json")
                if not os.path.exists(path):
                    return []
                with open(path, encoding="utf-8") as f:
                    body = json.load(f)
            else:
                params = {"$limit": limit, "$offset": offset}
                for opt, name in (("select", "$select"), ("where", "$where"), ("order", "$order")):
                    if options.get(opt):
                        params[name] = options[opt]
                req = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}")
                if options.get("token"):
                    req.add_header("X-App-Token", options["token"])
                with urllib.request.urlopen(req, timeout=TIMEOUT_SECONDS) as resp:
                    body = json.loads(resp.read().decode("utf-8"))
            records = body.get("data") if isinstance(body, dict) else body
            if not isinstance(records, list):
                raise ValueError(f"the response at offset {offset} holds no list of records")
            return records
        except Exception:
            if attempt == len(waits):
                raise
            time.sleep(waits[attempt])
    return []


class _Page(InputPartition):
    def __init__(self, offset: int):
        self.offset = offset


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict, fields: list[str]):
        self.options = dict(options)
        self.fields = fields
        self.limit = int(self.options.get("page_size", 5000))

    def _full(self, k: int) -> bool:
        return len(fetch_page(self.options, k * self.limit, self.limit)) >= self.limit

    def partitions(self):
        if not self._full(0):
            return [_Page(0)]
        # Doubling probe for a page that is not full, then bisection for the
        # first such page.
        lo, hi = 0, 1
        while self._full(hi):
            lo, hi = hi, hi * 2
        while hi - lo > 1:
            mid = (lo + hi) // 2
            lo, hi = (mid, hi) if self._full(mid) else (lo, mid)
        return [_Page(k * self.limit) for k in range(hi + 1)]

    def read(self, partition):
        for rec in fetch_page(self.options, partition.offset, self.limit):
            yield tuple(None if rec.get(f) is None else str(rec.get(f)) for f in self.fields)


class PagedJsonDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def _fields(self) -> list[str]:
        return [f.strip() for f in self.options.get("fields", "").split(",") if f.strip()]

    def schema(self) -> str:
        return ", ".join(f"`{f}` string" for f in self._fields())

    def reader(self, schema):
        return PagedJsonReader(self.options, self._fields())


def register(spark) -> None:
    """Make ``format("paged_json")`` available in the session."""
    spark.dataSource.register(PagedJsonDataSource)


def read_paged_json(spark, url: str | None, fields, page_size: int = 5000, **options):
    """Read every record of a paged API as a DataFrame of string fields.
    Without a ``url`` (None or blank) there is no such source, and no row."""
    if not (url or "").strip():
        return spark.createDataFrame([], ", ".join(f"`{f}` string" for f in fields))
    register(spark)
    reader = spark.read.format("paged_json").option("url", url).option("page_size", page_size) \
        .option("fields", ",".join(fields))
    for k, v in options.items():
        if v is not None:
            reader = reader.option(k, v)
    return reader.load()
