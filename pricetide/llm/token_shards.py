"""Write a tokenized corpus as self-indexing shards.

Each shard is a single file of complete documents. It contains the magic bytes, the size of the document table
(8 bytes), the table itself (`doc_id`, `n_tokens`) as a compressed Arrow stream, and the token ids as a wavelet matrix.
A Parquet manifest lists the shards and their `start` offsets in the corpus. The manifest is written last, so a
directory without one is incomplete.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import wavelet
from pricetide.llm.batches import (
    to_list_array,
    materialize_in_small_batches,
    map_batches,
    sizes_to_offsets,
    chunk_batches,
)
from pricetide.llm.documents import doc_id, sanitize_text
from pricetide.llm.storage import create_file, resolve_new_output_dir, open_file
from pricetide.llm.tokenizing import (
    ENCODE_BYTES,
    Encoder,
    SentencePieceEncoder,
    load_encoder,
)
from pricetide.operators.skew import repartition_for_explode, with_running_aggregate
from pricetide.sources import files

SHARD_TOKENS = 1 << 24
MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, start bigint"
_MAGIC_BYTES = b"TOKENWM1"
_TOKENS_PER_BATCH = 1 << 20


def write_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each document, append `eos_id`, and write the ids to a new directory in ascending `doc_id` order.

    A shard is closed after the document that brings it to `shard_tokens`, so documents are never truncated or split.
    Null or empty text produces only the EOS token. Rows are not deduplicated: null ids sort first, and ties on
    `doc_id` are broken by a hash of the text. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    output_dir = resolve_new_output_dir(spark, path)
    encoder = load_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        documents = _encode_documents(batches, encoder, eos_id)
        for shard_index, (doc_ids, token_ids) in enumerate(
            _group_into_shards(documents, shard_tokens)
        ):
            file_name = (
                f"shard-{TaskContext.get().partitionId():07d}-{shard_index:05d}.wm"
            )
            _write_shard(f"{output_dir}/{file_name}", doc_ids, token_ids)
            yield [file_name], [len(doc_ids)], [sum(map(len, token_ids))]

    # Salt with the text hash and input partition id so range partitioning can split skewed ids or duplicate rows.
    salted_df = docs.select(doc_id(), sanitize_text()).withColumns(
        {"tie": F.xxhash64("text"), "salt": F.spark_partition_id()}
    )
    sorted_df = salted_df.repartitionByRange(
        "doc_id", "tie", "salt"
    ).sortWithinPartitions("doc_id", "tie")
    shards_df = materialize_in_small_batches(
        map_batches(
            sorted_df,
            "file string, n_documents bigint, n_tokens bigint",
            write_partition,
        )
    )
    manifest = with_running_aggregate(shards_df, "start", F.sum, "n_tokens", ["file"])
    manifest.withColumn("start", F.col("start") - F.col("n_tokens")).write.parquet(
        f"{output_dir}/manifest"
    )
    return TokenShards(spark, output_dir)


class TokenShards:
    """Reader for a directory of token shards. Each query runs as a Spark job directly on the compressed files."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = files.qualify_path(spark, path)
        self.manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the corpus and token `ids`, including the EOS token."""

        def read_documents(shard: _Shard) -> Iterator[Sequence]:
            token_ids = shard.tokens.decode()
            offsets = shard.offsets
            batch_starts = np.flatnonzero(
                np.diff(offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
            )
            for start, stop in pairwise([*batch_starts, len(shard.doc_ids)]):
                batch_offsets = offsets[start : stop + 1]
                id_lists = to_list_array(
                    token_ids[batch_offsets[0] : batch_offsets[-1]].astype(np.int32),
                    batch_offsets - batch_offsets[0],
                )
                yield shard.doc_ids[start:stop], shard.start + batch_offsets[
                    :-1
                ], id_lists

        return self._map(
            self.manifest, "doc_id bigint, start bigint, ids array<int>", read_documents
        )

    def checksums(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids_crc32` (over little-endian uint32 ids)."""

        def compute_checksums(shard: _Shard) -> Iterator[Sequence]:
            token_ids = shard.tokens.decode()
            crcs = [
                zlib.crc32(token_ids[start:stop].astype("<u4"))
                for start, stop in pairwise(shard.offsets)
            ]
            yield shard.doc_ids, shard.start + shard.offsets[:-1], np.diff(
                shard.offsets
            ), crcs

        return self._map(
            self.manifest,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
            compute_checksums,
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the `token_id` at each corpus `position` in [`start`, `stop`), using rank queries."""

        def read_tokens(shard: _Shard) -> Iterator[Sequence]:
            local_stop = min(stop - shard.start, shard.tokens.length)
            for batch_start in range(
                max(start - shard.start, 0), local_stop, _TOKENS_PER_BATCH
            ):
                positions = np.arange(
                    batch_start, min(batch_start + _TOKENS_PER_BATCH, local_stop)
                )
                yield shard.start + positions, shard.tokens.access(positions)

        pruned_manifest = self.manifest.filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        return self._map(pruned_manifest, "position bigint, token_id int", read_tokens)

    def count(self, token_ids: Iterable[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id` using rank queries (two blocks per bit-plane per shard)."""
        unique_ids = sorted({*token_ids})
        counts = self._map(
            self.manifest,
            "token_id int, n bigint",
            lambda shard: [(unique_ids, [*map(shard.tokens.count, unique_ids)])],
        )
        return counts.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def locate(self, token_id: int) -> DataFrame:
        """Return each corpus `position` of a token with its `doc_id` and in-document `offset`, using select queries."""

        def find_occurrences(shard: _Shard) -> Iterator[Sequence]:
            positions = shard.tokens.locate(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            yield shard.start + positions, shard.doc_ids.take(
                doc_indices
            ), positions - shard.offsets[doc_indices]

        return self._map(
            self.manifest,
            "position bigint, doc_id bigint, offset bigint",
            find_occurrences,
        )

    def _map(
        self,
        manifest: DataFrame,
        schema: str,
        shard_fn: Callable[["_Shard"], Iterable[Sequence]],
    ) -> DataFrame:
        shard_dir = self.folder

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_file(f"{shard_dir}/{entry['file']}") as file:
                    yield from shard_fn(_Shard(file, entry["start"]))

        return map_batches(
            repartition_for_explode(manifest, "file"), schema, process_partition
        )


class _Shard:
    def __init__(self, file: pa.NativeFile, start: int):
        if file.read(len(_MAGIC_BYTES)) != _MAGIC_BYTES:
            raise ValueError("The file is not a token shard.")
        documents = pa.ipc.open_stream(
            file.read(int.from_bytes(file.read(8), "little"))
        ).read_next_batch()
        self.start = start
        self.doc_ids = documents["doc_id"]
        self.offsets = sizes_to_offsets(documents["n_tokens"].to_numpy())
        self.tokens = wavelet.WaveletMatrix(file, file.tell())


def _write_shard(
    path: str, doc_ids: list[int | None], token_ids: list[np.ndarray]
) -> None:
    documents = pa.record_batch(
        {"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": [*map(len, token_ids)]}
    )
    table_buffer = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(table_buffer, documents.schema, options=options) as stream:
        stream.write(documents)
    with create_file(path) as file:
        file.writelines(
            [
                _MAGIC_BYTES,
                table_buffer.tell().to_bytes(8, "little"),
                table_buffer.getvalue(),
            ]
        )
        file.writelines(wavelet.serialize(np.concatenate(token_ids)))


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder | SentencePieceEncoder,
    eos_id: int,
) -> Iterator[tuple[int, np.ndarray]]:
    for chunk in chunk_batches(batches, ENCODE_BYTES):
        token_ids, offsets = encoder.encode(chunk["text"])
        downcast_ids = token_ids.astype(
            np.min_scalar_type(max(int(token_ids.max(initial=0)), eos_id))
        )
        ids_with_eos = np.insert(downcast_ids, offsets[1:], eos_id)
        bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
        yield from zip(
            chunk["doc_id"].to_pylist(),
            (ids_with_eos[start:stop] for start, stop in bounds),
        )


def _group_into_shards(
    documents: Iterable[tuple[int, np.ndarray]], shard_tokens: int
) -> Iterator[tuple[list, list]]:
    """Group consecutive documents into shards. Each counts as at least 32 tokens to cover its memory overhead."""
    doc_ids, token_ids, shard_size = [], [], 0
    for document_id, tokens in documents:
        doc_ids.append(document_id)
        token_ids.append(tokens)
        shard_size += max(len(tokens), 32)
        if shard_size >= shard_tokens:
            yield doc_ids, token_ids
            doc_ids, token_ids, shard_size = [], [], 0
    if token_ids:
        yield doc_ids, token_ids
