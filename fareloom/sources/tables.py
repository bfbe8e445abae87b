"""Parquet tables with atomic, idempotent writes."""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.sources import files

# Recent commits are compacted once a table has this many active directories. Compaction starts at the oldest
# commit whose successors total at least this fraction of its size, keeping the cost proportional to the new data.
COMPACT_AFTER_FOLDERS = 16
COMPACTION_GROWTH_THRESHOLD = 0.25

_SCHEMA_FILE = "_SCHEMA"


class Commit(NamedTuple):
    """A completed write. If ``batch`` is empty, it supersedes all earlier commits numbered ``since`` or higher."""

    number: int
    batch: str
    path: str
    since: int = 0


class StoredTable:
    """A single-writer table stored as one Parquet subdirectory per commit.

    A write is committed once Spark creates its ``_SUCCESS`` marker. The table consists of the latest snapshot
    plus subsequent batches, so readers never see partial output and nothing is overwritten.

    With ``combine``, batches are merged on read. The function must return one row per key, preserve the
    schema, and be associative and commutative, like sum or max. The cost of adding a batch then
    scales with the batch size rather than the table size.

    Each write is partitioned by the ``layout`` columns to allow partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        layout: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._combine = combine
        self._layout = layout

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        names = files.list_folders_with_marker(self.spark, self.path, "_SUCCESS")
        matches = filter(
            None,
            (
                re.fullmatch(r"(\d+)-[0-9a-f]+(?:-(.+)|_since(\d+))?", name)
                for name in names
            ),
        )
        return [
            Commit(
                int(match[1]),
                match[2] or "",
                f"{self.path}/{match[0]}",
                int(match[3] or 0),
            )
            for match in matches
        ]

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result.

        ``key_filter`` restricts the stored rows to a subset of keys before they are merged.
        """
        active = _active_commits(self.commits())
        if not active:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        rows = key_filter(self._scan(active))
        return self._combine(rows) if self._combine and len(active) > 1 else rows

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by the given batch."""
        return self._scan(
            [commit for commit in self.commits() if commit.batch == batch]
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and read back the new snapshot."""
        return self._scan([self._write(rows, "")])

    def add(self, rows: DataFrame, batch: str) -> bool:
        """Append a named batch. Return False without evaluating ``rows`` if it is already committed."""
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(
                f"a batch name consists of letters, digits, '_', '.' and '-', not {batch!r}"
            )
        commits = self.commits()
        if any(commit.batch == batch for commit in commits):
            return False
        if len(active := _active_commits(commits)) >= COMPACT_AFTER_FOLDERS:
            self._fold_latest(active)
        self._write(rows, batch)
        return True

    def compact(self) -> None:
        """Compact all batches into a single snapshot that can be read without merging."""
        self.replace(self.read())

    def location(self) -> str:
        """Return a single directory with the full table for plain Parquet readers, compacting if needed."""
        if len(_active_commits(self.commits())) != 1:
            self.compact()
        return self.commits()[-1].path

    def superseded(self) -> list[str]:
        """Return the directories that a retention job may delete once no reader uses them.

        The latest batch is excluded because it may be replayed, and its directory marks it as committed.
        """
        commits = self.commits()
        retained = (
            _active_commits(commits)
            + [commit for commit in commits if commit.batch][-1:]
        )
        return [commit.path for commit in commits if commit not in retained]

    def next_commit_number(self) -> int:
        """Return the sequence number of the next commit."""
        return max((commit.number for commit in self.commits()), default=0) + 1

    def _fold_latest(self, active: list[Commit]) -> None:
        sizes = [files.folder_size_bytes(self.spark, commit.path) for commit in active]
        start_indices = (
            i
            for i, size in enumerate(sizes[:-1])
            if sum(sizes[i + 1 :]) >= COMPACTION_GROWTH_THRESHOLD * size
        )
        to_compact = active[next(start_indices, max(len(active) - 2, 1)) :]
        if len(to_compact) > 1:
            rows = self._scan(to_compact)
            since = to_compact[0].number if to_compact[0].batch else to_compact[0].since
            self._write(self._combine(rows) if self._combine else rows, "", since)

    def _write(self, rows: DataFrame, batch: str, since: int = 0) -> Commit:
        number = self.next_commit_number()
        suffix = f"-{batch}" if batch else f"_since{since}" if since else ""
        path = f"{self.path}/{number:010d}-{uuid.uuid4().hex[:8]}{suffix}"
        # Save the schema: an empty write leaves no file to infer it from, and partition paths are untyped.
        files.write_text(self.spark, f"{path}/{_SCHEMA_FILE}", rows.schema.json())
        writer = (
            rows.hint("rebalance", *self._layout) if self._layout else rows
        ).write.partitionBy(*self._layout)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path, "append")
        return Commit(number, batch, path, since)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", "true")
        schema_path = f"{commits[-1].path}/{_SCHEMA_FILE}"
        if files.exists(self.spark, schema_path):
            schema = StructType.fromJson(
                json.loads(files.read_text(self.spark, schema_path))
            )
            return (
                reader.schema(schema)
                .parquet(*(commit.path for commit in commits))
                .select(*schema.names)
            )
        return reader.parquet(*(commit.path for commit in commits))


class KeyedTable:
    """A stored table that supports upserts by key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.stored = StoredTable(spark, path, self._latest)
        self._keys = keys

    def upsert(self, rows: DataFrame, batch: str) -> bool:
        """Insert or update one row per key. Return False if the batch is already committed."""
        return self.stored.add(
            rows.withColumn("_revision", F.lit(self.stored.next_commit_number())), batch
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.stored.exists()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.stored.read().drop("_revision")

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "_revision").alias(name)
            for name in rows.columns
            if name not in self._keys
        ]
        return rows.groupBy(*self._keys).agg(*latest_values).select(*rows.columns)


def _active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded."""
    active: list[Commit] = []
    for commit in commits:
        active = [
            earlier
            for earlier in active
            if commit.batch or earlier.number < commit.since
        ] + [commit]
    return active
