"""File I/O from Spark tasks on a shared filesystem, for formats that Spark has no writer for."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from pricetide.sources import files


def resolve_new_output_dir(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of an output directory, which must not already exist."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} already exists.")
    return files.qualify_path(spark, path)


def open_file(path: str) -> pa.NativeFile:
    """Open a fully qualified path for random-access reads."""
    fs, fs_path = _locate(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `path` on success, so that task retries are idempotent."""
    fs, fs_path = _locate(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))
