"""Streaming ingestion of many small documents without holding the full file listing in one process."""

import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.sources import files, listing
from fareloom.sources.feeds import Feed
from fareloom.sources.landing import LandingZone
from fareloom.sources.scratch import working_tables

# File and directory names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = r"\A(\.|_[^=]*\z)|\._COPYING_\z"

_CODECS = {"gz": "gzip", "deflate": "gzip", "bz2": "bz2", "zst": "zstd"}

_BATCH_BYTES = 8 << 20


def _matches_glob(name: str, pattern: str) -> bool:
    """Return whether a name matches a glob pattern, with support for ``{a,b}`` brace expansion."""
    if not (brace_match := re.search(r"\{([^{}]*)\}", pattern)):
        return fnmatchcase(name, pattern.replace("[^", "[!"))
    prefix = pattern[: brace_match.start()]
    suffix = pattern[brace_match.end() :]
    return any(
        _matches_glob(name, prefix + option + suffix)
        for option in brace_match[1].split(",")
    )


def _read_decompressed(filesystem: FileSystem, path: str) -> bytes:
    """Read a file, decompressing it based on its extension. Corrupt archives are returned as is for quarantine."""
    with filesystem.open_input_stream(path, compression=None) as stream:
        content = stream.read()
    if codec := _CODECS.get(path.rpartition(".")[2]):
        with suppress(OSError):
            return pa.input_stream(pa.py_buffer(content), compression=codec).read()
    return content


def _read_document_batches(
    batches: Iterable[pa.RecordBatch], root_uri: str, pattern: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = FileSystem.from_uri(root_uri)
    documents, buffered_bytes = [], 0
    for entry in (
        entry
        for batch in batches
        for entry in batch.to_pylist()
        if _matches_glob(entry["name"], pattern)
    ):
        content = _read_decompressed(filesystem, f"{base_path}/{entry['path']}")
        documents.append(
            {
                "path": entry["path"],
                "modified_ms": entry["modified_ms"],
                "value": content,
            }
        )
        if (buffered_bytes := buffered_bytes + len(content)) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(documents)
            documents, buffered_bytes = [], 0
    if documents:
        yield pa.RecordBatch.from_pylist(documents)


@dataclass(frozen=True)
class DocumentInbox:
    """A single-writer Parquet table at ``path`` holding the documents ingested from a feed.

    Executors list the feed's directories, and an anti join against the table identifies new files.
    Downstream queries then only need to track the table's few large files.
    """

    zone: LandingZone
    feed: Feed
    path: str

    def pick_up(self) -> None:
        """Ingest documents whose paths are not yet in the table. Safe to rerun after an interruption."""
        spark = self.zone.spark
        is_visible = ~F.col("name").rlike(_HIDDEN_FILE_PATTERN)
        files.make_folder(spark, self.path)
        ingested_paths = (
            spark.read.schema(self.feed.schema)
            .parquet(self.path)
            .select(F.col("file_path").alias("path"))
        )
        read_documents = partial(
            _read_document_batches,
            root_uri=files.uri(spark, self.zone.root),
            pattern=self.zone.file_pattern or "*",
        )
        with working_tables(spark) as materializer:
            entries = listing.list_files_recursive(
                spark, self.zone.folder(self.feed), materializer, is_visible
            )
            landed_files = entries.filter(
                is_visible & ~F.col("is_folder") & (F.col("size") > 0)
            )
            landed_files = landed_files.withColumn(
                "path", F.concat(F.lit(self.feed.folder), "path")
            )
            new_files = materializer(
                landed_files.join(ingested_paths.hint("merge"), "path", "left_anti")
            )
            if file_count := new_files.count():
                raw = listing.repartition_by_path(new_files, file_count).mapInArrow(
                    read_documents, "path string, modified_ms long, value binary"
                )
                decoded = raw.withColumn("value", F.col("value").cast("string"))
                records = decoded.selectExpr(
                    *self.zone.record_columns(self.feed, "path", "modified_ms")
                )
                records.write.parquet(self.path, "append")

    def stream(self, **options: str) -> DataFrame:
        """Read the ingested records as a stream."""
        files.make_folder(self.zone.spark, self.path)
        return (
            self.zone.spark.readStream.schema(self.feed.schema)
            .options(**options)
            .parquet(self.path)
        )
