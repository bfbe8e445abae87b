"""Distributed file listing. Spark's built-in listing collects every file status on the driver."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession

from fareloom.operators.frames import union_all
from fareloom.sources import files
from fareloom.sources.scratch import Materializer

_PATHS_PER_TASK = 5_000


def can_list_on_executors(spark: SparkSession, root: str) -> bool:
    """Return whether executors can list ``root`` with PyArrow. Some file systems require a Hadoop client."""
    try:
        FileSystem.from_uri(files.uri(spark, root))
    except (pa.ArrowException, OSError):
        return False
    return True


def repartition_by_path(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition by ``path`` based on row count, since each row costs far more than its size suggests to Spark."""
    num_partitions = max(
        min(row_count, df.sparkSession.sparkContext.defaultParallelism),
        row_count // _PATHS_PER_TASK,
    )
    return df.repartition(num_partitions, "path")


def list_files_recursive(
    spark: SparkSession,
    root: str,
    materializer: Materializer,
    dir_filter: Column | str = "true",
) -> DataFrame:
    """Return ``path``, ``name``, ``is_folder``, ``size`` and ``modified_ms`` for every entry under ``root``.

    Executors list one level at a time, descending only into directories that match ``dir_filter``.
    Paths are relative to ``root`` and start with a slash.
    """
    root_uri = files.uri(spark, root)
    schema = "path string, name string, is_folder boolean, size long, modified_ms long"

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            entries = [
                {
                    "path": f"{folder}/{entry.base_name}",
                    "name": entry.base_name,
                    "is_folder": entry.type == FileType.Directory,
                    "size": entry.size or 0,
                    "modified_ms": (entry.mtime_ns or 0) // 1_000_000,
                }
                for folder in batch["path"].to_pylist()
                for entry in filesystem.get_file_info(
                    FileSelector(base_path + folder, allow_not_found=True)
                )
            ]
            if entries:
                yield from pa.Table.from_pylist(entries).to_batches(_PATHS_PER_TASK)

    levels = []
    folders = spark.sql("SELECT '' AS path")
    folder_count = 1
    while folder_count:
        levels.append(
            materializer(
                repartition_by_path(folders, folder_count).mapInArrow(
                    list_folders, schema
                )
            )
        )
        folders = levels[-1].filter("is_folder").filter(dir_filter).select("path")
        folder_count = folders.count()
    return union_all(levels)
