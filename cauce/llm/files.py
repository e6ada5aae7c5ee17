"""Binary files that tasks write to and read from the shared folder.

Spark has no writer for formats of one's own, so tasks open files by their
URI with ``pyarrow.fs``. A task that is run again writes a new file; the
manifest, a Parquet table that Spark commits once, names the files that count.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file of its own name in ``folder``: its URI and the open stream."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path)


def read(uri: str) -> pa.NativeFile:
    """The stream of a file's bytes."""
    system, path = _located(uri)
    return system.open_input_stream(path)


def each_in_own_task(manifest: DataFrame) -> DataFrame:
    """Deal the few rows of a manifest out so that files are read side by side."""
    return manifest.repartition(max(1, manifest.count()))
