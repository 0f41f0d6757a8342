"""Run numpy and Arrow code over texts inside Spark tasks, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.session import materialized

CHUNK_BYTES = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-row overhead added to the text size, so that a chunk of empty strings is also bounded.
_ROW_BYTES = 64


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `chunk_bytes` of `text`. Longer texts are never split."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        starts = np.flatnonzero(np.diff(ends // chunk_bytes, prepend=-1))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    schema: str | StructType,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Run `mapInArrow` with a function that yields batches as sequences of columns: lists, numpy or Arrow arrays."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch([*columns], schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame,
    added_schema: str,
    func: Callable[[pa.RecordBatch], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the non-null `text` column with the columns in `added_schema`, computed by `func` for each chunk."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunk_batches(batches, chunk_bytes):
            yield *chunk.drop_columns("text").columns, *func(chunk)

    return map_batches(
        df,
        StructType([*df.drop("text").schema, *StructType.fromDDL(added_schema)]),
        map_partition,
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to 4 MB for jobs that run while this context is active.

    Tasks process smaller chunks anyway, and an executor retains the off-heap buffers of its largest batch.
    """
    conf = spark.conf
    previous_limit = conf.get(_BATCH_BYTES_CONF)
    conf.set(_BATCH_BYTES_CONF, "4000k")
    try:
        yield
    finally:
        conf.set(_BATCH_BYTES_CONF, previous_limit)


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that processes text, under the `small_batches` size limit."""
    with small_batches(df.sparkSession):
        return materialized(df)


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a non-null string array."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to offsets, starting at zero."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the sizes of consecutive runs into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
