"""Write web pages to WARC archives with deduplicated payloads, and read archives in splits of any size."""

import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.batches import map_batches, chunk_batches
from pricetide.llm.documents import sanitize_text
from pricetide.llm.storage import create_file, resolve_new_output_dir, open_file
from pricetide.llm.warc_members import Archive, Member, pack_record, split_message
from pricetide.operators.skew import Lookup
from pricetide.session import materialized

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20
RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, record_id string, refers_to_id string, "
    "page_id bigint, url string, status int, headers map<string,string>, payload binary"
)
DAMAGED = "damaged"
# Standard WARC profile URI for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory; return a `file`, `n_records` manifest.

    Payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits of it. Only digests, not payloads, are shuffled to find that page. The id is stored in
    the `Page-ID` extension field.

    A null `html` becomes an empty payload, a null `url` becomes "about:blank", and whitespace and control characters
    in URLs are percent-encoded. A page with a null id is never a revisit target. Duplicate rows each get a record,
    and all rows that share the smallest id are responses. Pages are never truncated, other columns are ignored, and
    empty input produces no archives.
    """
    output_dir = resolve_new_output_dir(pages.sparkSession, path)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    prepared_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html"),
    )
    prepared_df = prepared_df.withColumn("digest", F.sha2("text", 256))
    page_ref = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    originals = Lookup.of(
        prepared_df.filter(F.octet_length("text") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.min(page_ref).alias("first"))
        .filter(F.col("n") > 1)
        .select(
            "digest",
            F.col("first.page_id").alias("original_id"),
            F.col("first.url").alias("original_url"),
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        members = (
            _build_gzip_member(page, warc_date)
            for chunk in chunk_batches(batches)
            for page in chunk.to_pylist()
        )
        for file_index, first_member in zip(count(), members):
            file_path = f"{output_dir}/pages-{TaskContext.get().partitionId():07d}-{file_index:04d}.warc.gz"
            with create_file(file_path) as file:
                for n_records, member in enumerate(chain([first_member], members), 1):
                    file.write(member)
                    if file.tell() >= archive_bytes:
                        break
            yield [file_path], [n_records]

    # Sort deterministically so that a retried task writes the same records to each file.
    sorted_df = originals.join(prepared_df, ["digest"]).sortWithinPartitions(
        "page_id", "digest", "url"
    )
    manifest = map_batches(sorted_df, "file string, n_records bigint", write_partition)
    manifest.write.parquet(f"{output_dir}/manifest")
    return pages.sparkSession.read.parquet(f"{output_dir}/manifest")


def read_records(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from the `.warc.gz` files under `path` as `RECORD_SCHEMA` rows, with one task per split.

    `payload` is the raw body for HTTP records and the entire content block for all others. A byte range that cannot
    be decoded is reported as a single row of type `DAMAGED`. The result does not depend on `split_bytes`.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = Lookup.of(files_df.select("path", F.explode(split_starts).alias("start")))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for file_path, start in (
            entry.values() for batch in batches for entry in batch.to_pylist()
        ):
            rows, buffered_bytes = [], 0
            with open_file(file_path) as file:
                for member in Archive(file).members(start, start + split_bytes):
                    rows.append(_member_to_row(file_path, member))
                    buffered_bytes += len(member.block) + 1000
                    if buffered_bytes >= _BATCH_BYTES:
                        yield [*zip(*rows)]
                        rows, buffered_bytes = [], 0
            if rows:
                yield [*zip(*rows)]

    return map_batches(
        splits.rows.repartitionByRange(max(splits.size, 1), "path", "start"),
        RECORD_SCHEMA,
        read_partition,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's `page_id`, `record_type`, and the `payload_bytes` and `payload_digest` of its full payload.

    Size and digest are computed from the stored payload. A revisit takes them from the response for the page it
    `refers_to`; they are null if that response is missing from `records`.
    """
    payload_stats = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    stats_df = materialized(
        records.withColumns(payload_stats).select(
            "page_id", "record_type", "record_id", "refers_to_id", *payload_stats
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits = stats_df.filter(is_revisit).select(
        "page_id", "record_type", F.col("refers_to_id").alias("record_id")
    )
    responses = Lookup.of(
        stats_df.filter(F.col("record_type") == "response")
        .select("record_id", F.col("page_id").alias("refers_to"), *payload_stats)
        .dropDuplicates(["record_id"])
        .join(revisits.select("record_id").distinct(), "record_id", "left_semi")
    )
    return (
        stats_df.filter(~is_revisit)
        .unionByName(responses.join(revisits, ["record_id"]), allowMissingColumns=True)
        .select("page_id", *payload_stats, "record_type", "refers_to")
    )


def _build_gzip_member(page: dict, warc_date: str) -> bytes:
    def to_target_uri(url: str | None) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        )

    def make_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{to_target_uri(url)} {page_id} {warc_date} {page['digest']}').urn}>"

    payload = page["text"].encode()
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"], page["url"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": to_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"] in (None, page["page_id"]):
        return pack_record(headers, http_head.encode() + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(page["original_id"], page["original_url"]),
        "WARC-Refers-To-Target-URI": to_target_uri(page["original_url"]),
        "WARC-Refers-To-Date": warc_date,
    }
    return pack_record(headers | revisit_headers, http_head.encode())


def _member_to_row(file_path: str, member: Member) -> tuple:
    location = (file_path, member.start, member.stop - member.start)
    headers = member.headers
    if headers is None:
        return *location, DAMAGED, *[None] * 7
    status_match, payload = None, member.block
    if headers.get("content-type", "").startswith("application/http"):
        first_line, _, payload = split_message(member.block)
        status_match = re.match(r"HTTP/\S+ ([0-9]{3})", first_line)
    page_id_match = re.fullmatch("-?[0-9]{1,19}", headers.get("page-id", ""))
    return (
        *location,
        *map(headers.get, ("warc-type", "warc-record-id", "warc-refers-to")),
        page_id_match and int(page_id_match[0]),
        headers.get("warc-target-uri"),
        status_match and int(status_match[1]),
        headers,
        payload,
    )
