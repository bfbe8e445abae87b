"""Filesystem operations not provided by the DataFrame reader and writer APIs."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop filesystem that Spark uses for ``path``, along with the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    return _resolve_filesystem(spark, path)[1].toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the path qualified with its scheme and host, so it resolves identically in any session."""
    return _resolve_filesystem(spark, path)[1].toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return the path as an ASCII URI that tasks can open with PyArrow."""
    return _resolve_filesystem(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def bytes_to_scan(scan_df: DataFrame) -> int:
    """Return the total input size in bytes of a plain file scan, reusing Spark's existing file listing."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in ``folder``, including subfolders."""
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subfolders of ``folder``."""
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    return [
        status.getPath().getName()
        for status in filesystem.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 text file."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    filesystem.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/fareloom-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named folder in ``parent`` and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent)
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    filesystem.createNewFile(hadoop_path)


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that contain a file named ``marker``."""
    filesystem, pattern = _resolve_filesystem(
        spark, f"{escape_glob(parent)}/*/{marker}"
    )
    return sorted(
        status.getPath().getParent().getName()
        for status in filesystem.globStatus(pattern) or ()
    )


def write_documents(documents: DataFrame, root: str) -> None:
    """Write each row's ``payload`` as UTF-8 to its ``file_path`` under ``root``.

    Spark's writers generate their own file names, so tasks write these files directly. Each file is
    written to a temporary path and then renamed, so a retried or failed task never leaves a partial document.
    """
    root_uri = uri(documents.sparkSession, root)

    def write_partition(batches):
        filesystem, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, payload in zip(batch["file_path"].to_pylist(), batch["payload"]):
                if ".." in path.split("/"):
                    raise ValueError(f"file path leaves the root folder: {path}")
                target_path = f"{base_path}/{path}"
                folder = posixpath.dirname(target_path)
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                filesystem.create_dir(folder)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(payload.as_buffer())
                filesystem.move(temp_path, target_path)
            yield batch.select(["file_path"])

    written_paths = documents.select("file_path", "payload").mapInArrow(
        write_partition, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()
