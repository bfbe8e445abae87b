"""Landing zone: directories of CSV and JSON files, read in place with explicit schemas."""

import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.functions.parsing import parse_date
from fareloom.functions.text import percent_encode
from fareloom.operators.grouping import last_per_key, with_duplicate_index
from fareloom.session import default_settings, run_concurrently
from fareloom.sources import files
from fareloom.sources.feeds import ALL_FEEDS, Feed, FeedSource, Layout
from fareloom.sources.listing import can_list_on_executors, list_files_recursive
from fareloom.sources.scratch import materialize, materialize_lookup, working_tables

# Use a delimiter that never occurs in the data so each record stays in one column, quoted or not.
_CSV_OPTIONS = {"header": "true", "sep": "\x01", "escape": '"'}

_READER_OPTIONS = {
    Layout.CSV_LINES: {"format": "csv", **_CSV_OPTIONS},
    Layout.JSON_LINES: {"format": "text"},
    Layout.DOCUMENTS: {"format": "text", "wholetext": "true"},
}

# Multiline records are percent-encoded and prefixed with this character. Each then fits on one line,
# so files stay splittable and records round-trip unchanged.
_ESCAPE = "\x1b"

_FILE_MILLIS = "unix_millis(_metadata.file_modification_time)"

_DATE_FOLDER_PATTERN = "effective_date=([^/]*)"

# Document feeds consist of many small files. By default, Spark would launch one listing task per directory
# and one read task per few dozen files, each of which would write a tiny output file.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_DOCUMENT_BYTES_PER_TASK = 64 * 1024 * 1024


@dataclass(frozen=True)
class LandingZone:
    """A root directory with one subdirectory per feed. ``file_pattern`` is a glob filter on file names."""

    spark: SparkSession
    root: str
    file_pattern: str | None = None

    def folder(self, feed: Feed) -> str:
        """Return the feed's landing directory. Files may be nested at any depth."""
        return f"{self.root}/{feed.folder}"

    def scan(self, feed: Feed, *folders: str) -> DataFrame:
        """Read a feed, or only the given directories, without applying ``disambiguate_row_ids``."""
        raw = self._load(
            folders or [self.folder(feed)],
            schema="value string",
            **self.reader_options(feed),
        )
        records = raw.selectExpr(*self.record_columns(feed))
        return (
            records.coalesce(self._document_tasks(raw))
            if feed.layout is Layout.DOCUMENTS
            else records
        )

    def read(self, feed: Feed) -> DataFrame:
        """Read all records of a feed in its declared schema, each with a unique ``row_id``."""
        return (
            self.scan(feed)
            if feed.layout is Layout.DOCUMENTS
            else disambiguate_row_ids(self.scan(feed))
        )

    def stream(self, feed: Feed, **options: str) -> DataFrame:
        """Read a feed as a file stream. Jobs apply ``disambiguate_row_ids`` to each micro-batch."""
        raw = self.spark.readStream.load(
            self.folder(feed),
            schema="value string",
            **self.reader_options(feed),
            **options,
        )
        return raw.selectExpr(*self.record_columns(feed))

    def read_effective(self, feed: Feed, start_date: date, end_date: date) -> DataFrame:
        """The documents filed under an ``effective_date=`` folder in a range, ends included, with that ``folder_date``.

        The folders of other dates are neither listed nor opened.
        """
        feed_dir = self.folder(feed)
        folders = (
            self._folders_between(feed_dir, start_date, end_date)
            if files.exists(self.spark, feed_dir)
            else []
        )
        records = (
            self.scan(feed, *folders)
            if folders
            else self.spark.createDataFrame([], feed.schema)
        )
        return records.withColumn(
            "folder_date",
            F.regexp_extract("file_path", _DATE_FOLDER_PATTERN, 1).cast("date"),
        )

    def reader_options(self, feed: Feed) -> dict[str, str]:
        """Return the reader options that load a feed's files into a single ``value`` column."""
        glob_options = (
            {"pathGlobFilter": self.file_pattern} if self.file_pattern else {}
        )
        return {
            **_READER_OPTIONS[feed.layout],
            "recursiveFileLookup": "true",
            **glob_options,
        }

    def record_columns(
        self,
        feed: Feed,
        path_sql: str | None = None,
        modified_ms_sql: str = _FILE_MILLIS,
    ) -> list[str]:
        """Return SQL expressions that derive a record's columns from ``value`` and the file metadata.

        A line's ``row_id`` is ``xxhash64(file_path, text)``, so it is independent of other files and of input
        splits. A document's is the numeric prefix that ``land`` added to its file name, falling back to a hash
        of its path. The origin comes from the path's first ``<origin_column>=value`` directory and defaults to
        the empty string.

        For files not loaded by a Spark reader, pass ``path_sql`` and ``modified_ms_sql`` as expressions for the
        root-relative path and the modification time.
        """
        path_sql, text_sql = path_sql or self._relative_path(), "value"
        if feed.layout is Layout.DOCUMENTS:
            row_id = rf"coalesce(try_cast(regexp_extract({path_sql}, r'/(-?\d+)~[^/]*\z') AS BIGINT), xxhash64({path_sql}))"
        else:
            unescaped = "coalesce(try_url_decode(substr(value, 2)), value)"
            text_sql = f"if(startswith(value, chr({ord(_ESCAPE)})), {unescaped}, value)"
            row_id = f"xxhash64({path_sql}, {text_sql})"
        columns = {
            "row_id": row_id,
            "file_path": path_sql,
            "landed_at": _file_timestamp_sql(modified_ms_sql),
        }
        if feed.origin_column:
            columns[feed.origin_column] = _percent_decode_sql(
                f"regexp_extract({path_sql}, '/{feed.origin_column}=([^/]*)/')"
            )
        return [
            f"{sql} AS {name}"
            for name, sql in (columns | {feed.text_column: text_sql}).items()
        ]

    def land(self, feed: Feed, records: DataFrame) -> None:
        """Append records to the feed's directory as new files, in the source system's layout."""
        text = F.coalesce(F.col(feed.text_column), F.lit(""))
        if feed.layout is Layout.DOCUMENTS:
            # Spark skips zero-byte files, so write a newline to ensure that empty payloads get quarantined.
            payload = F.when(text == "", "\n").otherwise(text)
            documents = records.withColumns(
                {"file_path": _path_with_row_id(feed), "payload": payload}
            )
            files.make_folder(self.spark, self.folder(feed))
            files.write_documents(documents, self.root)
            return
        needs_escaping = text.rlike(f"[\r\n{_ESCAPE}\ufeff]")
        line = F.when(
            needs_escaping, F.concat(F.lit(_ESCAPE), F.url_encode(text))
        ).otherwise(text)
        writer = records.select(line.alias("value")).write.mode("append")
        if feed.layout is Layout.CSV_LINES:
            writer.options(**_CSV_OPTIONS).csv(
                self.folder(feed),
                quoteAll=True,
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
        else:
            writer.text(self.folder(feed))

    def land_from(
        self,
        source: FeedSource,
        feeds: Iterable[Feed],
        condition: Column | str = "true",
    ) -> None:
        """Copy feeds from another source, such as the landing store, optionally filtered by ``condition``."""
        run_concurrently(
            self.spark,
            [
                partial(self.land, feed, source.read(feed).filter(condition))
                for feed in feeds
            ],
        )

    def restore(self, documents: DataFrame, *tie_breakers: str) -> DataFrame:
        """Write non-empty documents to their original ``file_path`` and return the rows written.

        If several documents share a path, only the latest is written.
        """
        non_empty = documents.filter(F.col("payload") != "")
        latest = materialize(
            last_per_key(
                non_empty, ["file_path"], F.struct("landed_at", "row_id", *tie_breakers)
            )
        )
        files.make_folder(self.spark, self.root)
        files.write_documents(latest, self.root)
        return latest

    def inventory(self) -> DataFrame:
        """List the non-empty, non-hidden files in the landing zone without reading their contents.

        ``feed`` is derived from the file's directory and is null for files outside any feed directory.
        """
        listing = self.contents(self.root)
        path = F.col("file_path")
        feed_name = F.coalesce(
            *(
                F.when(path.startswith(f"{feed.folder}/"), feed.name)
                for feed in ALL_FEEDS
            )
        )
        return listing.select(
            feed_name.alias("feed"), "file_path", "size_bytes", "modified_at"
        )

    def contents(self, folder: str) -> DataFrame:
        """Return ``file_path``, ``size_bytes``, ``modified_at`` and raw ``content`` for each file in a directory."""
        listing = self._load([folder], format="binaryFile", recursiveFileLookup="true")
        columns = [
            f"{self._relative_path()} AS file_path",
            "length AS size_bytes",
            f"{_file_timestamp_sql()} AS modified_at",
            "content",
        ]
        return listing.selectExpr(*columns).coalesce(self._document_tasks(listing))

    def _load(self, folders: Iterable[str], **options: str) -> DataFrame:
        listing_tasks = (
            _LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        with default_settings(self.spark, {_LISTING_TASKS_SETTING: listing_tasks}):
            return self.spark.read.load(
                [files.escape_glob(folder) for folder in folders], **options
            )

    def _document_tasks(self, df: DataFrame) -> int:
        return max(
            self.spark.sparkContext.defaultParallelism,
            files.bytes_to_scan(df) // _DOCUMENT_BYTES_PER_TASK,
        )

    def _relative_path(self) -> str:
        """Return SQL for a file's path relative to the root. A URI with a host has two extra slashes."""
        depth = files.absolute_path(self.spark, self.root).rstrip("/").count("/") + 1
        uri = "_metadata.file_path"
        prefix = (
            f"substring_index({uri}, '/', {depth} + if(contains({uri}, '://'), 2, 0))"
        )
        return _percent_decode_sql(f"substr({uri}, length({prefix}) + 2)")

    def _folders_between(
        self, feed_dir: str, start_date: date, end_date: date
    ) -> list[str]:
        """Return the date partition directories in an inclusive range, listing on executors where possible."""
        if not can_list_on_executors(self.spark, feed_dir):
            return [
                folder
                for folder, day in self._dated_folders(feed_dir)
                if start_date <= day <= end_date
            ]
        day = parse_date(F.regexp_extract("name", _DATE_FOLDER_PATTERN, 1))
        with working_tables(self.spark) as materializer:
            entries = list_files_recursive(
                self.spark,
                feed_dir,
                materializer,
                ~F.col("name").rlike(_DATE_FOLDER_PATTERN),
            )
            partitions = entries.filter(
                F.col("is_folder") & day.between(start_date, end_date)
            )
            return [feed_dir + path for (path,) in partitions.select("path").collect()]

    def _dated_folders(self, parent: str) -> Iterator[tuple[str, date]]:
        """Yield ``(path, date)`` for each outermost ``effective_date=`` directory, skipping invalid dates."""
        for name in files.subfolders(self.spark, parent):
            if not (match := re.search(_DATE_FOLDER_PATTERN, name)):
                yield from self._dated_folders(f"{parent}/{name}")
            elif re.fullmatch(r"\d{4}-\d\d-\d\d", match[1]):
                with suppress(ValueError):
                    yield f"{parent}/{name}", date.fromisoformat(match[1])


def disambiguate_row_ids(records: DataFrame) -> DataFrame:
    """Give duplicate lines in a file unique IDs by XORing their shared ``row_id`` with a zero-based index."""
    duplicate_index = (
        F.row_number().over(Window.partitionBy("row_id").orderBy("row_id")) - 1
    )
    return records.withColumn("row_id", F.col("row_id").bitwiseXOR(duplicate_index))


def disambiguate_stored_row_ids(records: DataFrame) -> DataFrame:
    """Assign unique IDs like ``disambiguate_row_ids``, for input that is cheap to rescan.

    Only duplicates are indexed, and a heavily skewed ``row_id`` is spread across many tasks.
    """
    duplicate_ids = materialize_lookup(
        records.groupBy("row_id").count().filter("count > 1").select("row_id")
    )
    if duplicate_ids.isEmpty():
        return records
    unique, duplicates = (
        records.join(duplicate_ids, "row_id", how) for how in ("left_anti", "left_semi")
    )
    indexed = with_duplicate_index(duplicates, ["row_id"], "_copy")
    return unique.union(
        indexed.withColumn("row_id", F.col("row_id").bitwiseXOR(F.col("_copy"))).drop(
            "_copy"
        )
    )


def _file_timestamp_sql(modified_ms_sql: str = _FILE_MILLIS) -> str:
    return f"TIMESTAMP_NTZ '1970-01-01' + {modified_ms_sql} * INTERVAL 1 MILLISECOND"


def _percent_decode_sql(expr: str) -> str:
    """Return SQL that decodes ``%XX`` escapes in a path, preserving plus signs and malformed escapes."""
    return f"if(contains({expr}, '%'), coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr}), {expr})"


def _path_with_row_id(feed: Feed) -> Column:
    """Build a document's output path, prefixing the file name with ``row_id`` to prevent overwrites.

    Directory names that Spark treats as hidden, or that allow path traversal, are prefixed with a tilde.
    """
    folders = [F.lit(feed.folder)]
    prefix_pattern = f"(?:{feed.folder}/)?"
    if feed.origin_column:
        folders.append(
            F.concat(
                F.lit(f"{feed.origin_column}="),
                percent_encode(F.col(feed.origin_column)),
            )
        )
        prefix_pattern += f"(?:{feed.origin_column}=[^/]*/)?"
    subfolders = F.regexp_replace(
        F.regexp_extract("file_path", rf"\A{prefix_pattern}(.*/)?", 1),
        "(?<![^/])[._]",
        "~$0",
    )
    name = percent_encode(F.substring_index("file_path", "/", -1))
    return F.concat_ws(
        "/",
        *folders,
        F.concat(subfolders, F.col("row_id").cast("string"), F.lit("~"), name),
    )
