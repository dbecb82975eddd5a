"""Small-file I/O and directory operations on any Hadoop file system that Spark is configured for."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# SQL expressions for a row's source file path, and for a fingerprint that changes whenever that file is rewritten.
FILE_PATH = "_metadata.file_path"
FILE_STAMP = f"concat_ws(' ', _metadata.file_size, unix_millis(_metadata.file_modification_time), {FILE_PATH})"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_case_insensitive(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of the directory entry whose lowercased name equals ``name``, or None."""
    return next(
        (
            f"{folder}/{entry}"
            for entry in list_names(spark, folder)
            if entry.lower() == name
        ),
        None,
    )


def rename_to_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"{target} was written by another run")


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch directory. Use only on directories created by the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def _sibling_path(path: str, state: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{name}.{state}"


def recover_interrupted_replace(spark: SparkSession, path: str) -> None:
    """Move a committed version into place if :func:`replacing` was interrupted before completing the swap."""
    if exists(spark, ready_path := _sibling_path(path, "ready")):
        if exists(spark, path):
            rename_to_new(spark, path, _sibling_path(path, f"replaced-{uuid4().hex}"))
        rename_to_new(spark, ready_path, path)


def latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of a directory's latest committed version, even if its writer was interrupted mid-swap."""
    return (
        ready_path
        if exists(spark, ready_path := _sibling_path(path, "ready"))
        else path
    )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write a directory to, and move that directory to ``path`` if the block succeeds.

    A single rename commits the new version. A failure before it leaves the old version current; after it,
    :func:`latest_version_path` resolves to the new version and the next writer completes the swap. The old version
    is kept alongside as ``_<name>.replaced-<id>``; its retention is up to the operator.
    """
    recover_interrupted_replace(spark, path)
    staging_path = _sibling_path(path, f"draft-{uuid4().hex}")
    yield staging_path
    rename_to_new(
        spark,
        staging_path,
        _sibling_path(path, "ready") if exists(spark, path) else path,
    )
    recover_interrupted_replace(spark, path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, by writing to a staging path and renaming it. Fails if the file exists."""
    staging_path = f"{path}.draft-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_to_new(spark, staging_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file atomically. Fails if the file exists."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_bytes(spark, path))
