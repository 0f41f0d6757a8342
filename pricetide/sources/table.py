"""A lightweight table format that makes plain Spark writes atomic and idempotent.

Each write goes to a new subdirectory and becomes visible once a versioned commit file in `_commits` references it.
Nothing is overwritten or deleted, so an interrupted job leaves the table unchanged and readers are unaffected. Labels
are idempotency keys: a write with a committed label is skipped. If two writers race for a version, the second fails.

Writes list no directories and read only the latest commit file, regardless of the commit log's length.
`retired_folders` returns the directories that a retention job can delete.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.schemas import Columns, to_ddl
from pricetide.session import cached
from pricetide.sources import files

# Each row of a sliced table stores a part ID: `_part = commit version * _SLICES + slice ID`.
_SLICES = 1 << 32
# Spark's placeholder for null values in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Commit(NamedTuple):
    """A commit log entry: the `folders` it added, the `first` version still live, and a sliced table's live `parts`."""

    number: int = 0
    label: str | None = None
    folders: Sequence[str] = ()
    first: int = 1
    parts: Mapping[str, Sequence[int]] = {}


class Partitioning(NamedTuple):
    """Hive-style `<name>=<value>` partitioning for external tools. The value is derived and is not a table column.

    Set `sparse` when each task holds only a few rows, to rebalance before writing and avoid small files.
    Each file is sorted by `order`, if given.
    """

    name: str
    value: Column
    sparse: bool = False
    order: Sequence[str] = ()


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, stored under one path on any file system that Spark can write to.

    `slicing` is an integer expression, such as a day or bucket, defining up to a few thousand slices (logical partitions).
    Merges rewrite only affected slices. With `order`, files are sorted and hold disjoint ranges of its first column.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partitioning: Partitioning | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    slicing: Column | None = None
    order: Sequence[str] = ()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the commit labelled `before`. An unwritten table is empty."""
        snapshot = self._last()
        if before and (commit := self._labelled(before, snapshot)):
            snapshot = self._commit(commit.number - 1)
        return (
            self._scan(self._folders(snapshot))
            if self.slicing is None
            else self._scan_parts(snapshot.parts)
        )

    def read_writes(self, labels: Collection[str]) -> DataFrame:
        """Read the rows written by the commits with the given labels."""
        last_commit = self._last()
        return self._scan(
            [
                data_dir
                for label in labels
                for data_dir in self._labelled(label, last_commit).folders
            ]
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only the slices present in `df`."""
        if not (live_parts := self._last().parts):
            return self.read()
        affected_slices = {
            slice_id for (slice_id,) in df.select(self._part(0)).distinct().collect()
        }
        return self._scan_parts(_filter_parts(live_parts, affected_slices.__contains__))

    def read_partitions(self, df: DataFrame) -> DataFrame:
        """Read the current rows of the partitions that `df` would be written to, plus any unpartitioned files.

        All other files are pruned without being opened.
        """
        if not (data_dirs := self._folders(self._last())):
            return self._scan([])
        name, value, *_ = self.partitioning
        partition_value = F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))
        affected_partitions = [
            partition
            for (partition,) in df.select(partition_value).distinct().collect()
        ]
        file_partition = F.regexp_extract(
            "_metadata.file_path", f"/{name}=([^/]+)/[^/]+$", 1
        )
        return self._scan(data_dirs).filter(
            file_partition.isin("", *affected_partitions)
        )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` and return the written rows. The first write creates the table, even if `df` is empty."""
        return self._write(df, "append", label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(df, "replace", label)

    def replace_slices(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the slices present in `df` and return the written rows."""
        return self._write(df, "replace" if self.slicing is None else "merge", label)

    def merge(
        self,
        df: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> DataFrame:
        """Upsert rows with unique keys. `reduce` combines them with the affected slices into one row per key."""
        if self.last_label() is None:
            return self.replace_slices(df, label)
        with cached(df.select(*self.columns)) as updates_df:
            return self.replace_slices(
                reduce(updates_df.unionByName(self.read_near(updates_df))), label
            )

    def adopt(self, path: str) -> None:
        """Idempotently register existing files with an unsliced table. They are read in place and never modified."""
        if not (matched_paths := files.matching(self.spark, path)):
            raise FileNotFoundError(path)
        last_commit = self._last()
        registered_paths = {*self._folders(last_commit._replace(first=1))}
        if new_paths := [
            file_path
            for file_path in matched_paths
            if file_path not in registered_paths
        ]:
            self._record(
                last_commit,
                _Commit(
                    last_commit.number + 1,
                    uuid.uuid4().hex,
                    new_paths,
                    last_commit.first,
                ),
            )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(label, self._last()) is not None

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        return self._last().label

    def labels(self) -> list[str]:
        """Return the commit labels from the last `replace` onward, oldest first."""
        return [commit.label for commit in self._since_replace(self._last())]

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        last_commit = self._last()
        return [*map(self._locate, last_commit.parts or self._folders(last_commit))]

    def retired_folders(self) -> list[str]:
        """Return the superseded or orphaned directories owned by this table, excluding in-progress writes."""
        latest_version = self._last().number
        live_dirs = {*self.folders()}
        names = (
            path.rpartition("/")[2]
            for path in files.matching(self.spark, f"{self.path}/{'[0-9]' * 8}-*")
        )
        return sorted(
            {self._locate(name) for name in names if int(name[:8]) <= latest_version}
            - live_dirs
        )

    def _write(self, df: DataFrame, mode: str, label: str | None) -> DataFrame:
        if label is not None and not re.fullmatch(r"\w[\w.-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, dots, dashes and underscores: {label!r}"
            )
        last_commit = self._last()
        attempt_id = uuid.uuid4().hex
        if label is not None and (
            existing_commit := self._labelled(label, last_commit)
        ):
            return self._scan(existing_commit.folders)
        version, live_parts = last_commit.number + 1, {}
        data_dir = f"{version:08d}-{mode}-{attempt_id}"
        self._save(df, version, data_dir)
        if self.slicing is not None:
            new_parts = [
                part
                for (part,) in self._scan([data_dir], {"_part": "bigint"})
                .distinct()
                .collect()
            ]
            rewritten = {part % _SLICES for part in new_parts if mode == "merge"}
            live_parts = _filter_parts(
                last_commit.parts,
                lambda slice_id: mode != "replace" and slice_id not in rewritten,
            )
            live_parts |= {data_dir: new_parts} if new_parts else {}
        first_version = version if mode == "replace" else last_commit.first
        self._record(
            last_commit,
            _Commit(
                version, label or attempt_id, [data_dir], first_version, live_parts
            ),
        )
        return self._scan([data_dir])

    def _save(self, df: DataFrame, version: int, data_dir: str) -> None:
        df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )
        if self.order:
            df = df.repartitionByRange(self.order[0]).sortWithinPartitions(*self.order)
        if self.slicing is not None:
            # Slices share files to avoid the small files problem. Sorting enables Parquet data skipping on `_part`.
            df = df.withColumn("_part", self._part(version)).sortWithinPartitions(
                "_part"
            )
        writer = df.write
        if self.partitioning:
            name, value, sparse, sort_columns = self.partitioning
            df = df.withColumn(name, value)
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            df = df.hint("rebalance", name) if sparse else df
            writer = (
                df.sortWithinPartitions(name, *sort_columns) if sort_columns else df
            ).write.partitionBy(name)
        writer.format(self.file_format).options(**self.options).save(
            self._locate(data_dir)
        )

    def _part(self, version: int) -> Column:
        return F.pmod(self.slicing.cast("bigint"), _SLICES) + version * _SLICES

    def _scan(
        self, data_dirs: Sequence[str], schema: Columns | None = None
    ) -> DataFrame:
        schema = schema or self.columns
        if not data_dirs:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
            )
            return self.spark.sql(f"SELECT {null_columns} LIMIT 0")
        reader = (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(to_ddl(schema))
        )
        return reader.option("recursiveFileLookup", "true").load(
            [*map(self._locate, data_dirs)]
        )

    def _scan_parts(self, parts: Mapping[str, Sequence[int]]) -> DataFrame:
        in_list = (
            ", ".join(str(part) for part_ids in parts.values() for part in part_ids)
            or "NULL"
        )
        return (
            self._scan([*parts], {**self.columns, "_part": "bigint"})
            .filter(f"_part IN ({in_list})")
            .drop("_part")
        )

    def _locate(self, data_dir: str) -> str:
        """Resolve a data directory. Commits store table-owned directories as relative paths so the table can be moved."""
        return data_dir if "/" in data_dir else f"{self.path}/{data_dir}"

    def _folders(self, last_commit: _Commit) -> list[str]:
        return [
            data_dir
            for commit in self._since_replace(last_commit)
            for data_dir in commit.folders
        ]

    def _since_replace(self, last_commit: _Commit) -> list[_Commit]:
        return [*map(self._commit, range(last_commit.first, last_commit.number + 1))]

    def _last(self) -> _Commit:
        """Find the latest commit by exponential search, which relies on versions being contiguous."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, f"{self.path}/_commits/{version}")

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return self._commit(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def _commit(self, version: int) -> _Commit:
        if not version:
            return _Commit()
        return _Commit(
            **json.loads(files.read_note(self.spark, f"{self.path}/_commits/{version}"))
        )

    def _labelled(self, label: str, last_commit: _Commit) -> _Commit | None:
        if label == last_commit.label:
            return last_commit
        label_path = f"{self.path}/_commits/labels/{label}"
        return (
            self._commit(int(files.read_note(self.spark, label_path)))
            if files.exists(self.spark, label_path)
            else None
        )

    def _record(self, last_commit: _Commit, new_commit: _Commit) -> None:
        """Append to the commit log. Each label is indexed by the next commit, so a single file completes a commit."""
        if last_commit.number and not files.exists(
            self.spark, label_path := f"{self.path}/_commits/labels/{last_commit.label}"
        ):
            files.write_note(self.spark, label_path, str(last_commit.number))
        files.write_note(
            self.spark,
            f"{self.path}/_commits/{new_commit.number}",
            json.dumps(new_commit._asdict()),
        )


def _filter_parts(
    parts: Mapping[str, Sequence[int]], slice_filter: Callable[[int], bool]
) -> dict[str, list[int]]:
    filtered = {
        data_dir: [part for part in part_ids if slice_filter(part % _SLICES)]
        for data_dir, part_ids in parts.items()
    }
    return {data_dir: part_ids for data_dir, part_ids in filtered.items() if part_ids}
