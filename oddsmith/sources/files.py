"""Helpers for small files and success markers on any Hadoop-compatible file system.

A folder is complete only once it contains the ``_SUCCESS`` marker, which is written last. Partial output
from an interrupted job has no marker and is ignored.
"""

import itertools
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_VERSION_DIGITS = 8
_VERSION_PATTERN = "[0-9]" * _VERSION_DIGITS + "-*"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _matches(spark: SparkSession, pattern: str) -> Sequence[Any]:
    """Return the file statuses matching a glob pattern, sorted by name. Entries are fetched lazily from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def _write_file(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme that Spark resolves it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value, such as fitted parameters, as JSON. Floats keep their full precision."""
    _write_file(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by :func:`write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker to ``folder``."""
    _write_file(spark, f"{folder}/{SUCCESS_MARKER}", b"")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return fs.exists(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of each path that matches a glob pattern."""
    return [status.getPath().getName() for status in _matches(spark, pattern)]


def find_unused_path(spark: SparkSession, path: str) -> str:
    """Return the first unused path among ``path``, ``path-2``, ``path-3``, etc., to avoid overwriting earlier runs."""
    fs, _ = _get_fs_and_path(spark, path)
    candidates = itertools.chain(
        [path], (f"{path}-{suffix}" for suffix in itertools.count(2))
    )
    return next(
        candidate
        for candidate in candidates
        if not fs.exists(_get_fs_and_path(spark, candidate)[1])
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it doesn't already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def staging(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path. On success, move its part files into ``folder``, each with an atomic rename."""
    staging_path = f"{folder}/_incoming-{uuid.uuid4().hex}"
    yield staging_path
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    for name in glob_names(spark, f"{staging_path}/part-*"):
        if not fs.rename(
            *(
                _get_fs_and_path(spark, f"{parent}/{name}")[1]
                for parent in (staging_path, folder)
            )
        ):
            raise OSError(f"could not move {name} into {folder}")
    fs.delete(hadoop_path, True)


@contextmanager
def temporary(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a temporary subfolder path under ``folder``. Only that subfolder is deleted on exit."""
    temp_path = f"{folder}/scratch-{uuid.uuid4().hex}"
    try:
        yield temp_path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, temp_path)
        fs.delete(hadoop_path, True)


def latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version in ``folder``, or None if there is none."""
    versions = (f"{folder}/{name}" for name in _list_version_names(spark, folder))
    return next((version for version in versions if is_complete(spark, version)), None)


def next_version_path(spark: SparkSession, folder: str, label: str) -> str:
    """Return the path for the next version, numbered after all existing versions, including incomplete ones."""
    latest_version = int(
        next(_list_version_names(spark, folder), "0")[:_VERSION_DIGITS]
    )
    return f"{folder}/{latest_version + 1:0{_VERSION_DIGITS}d}-{label}"


def _list_version_names(spark: SparkSession, folder: str) -> Iterator[str]:
    return (
        status.getPath().getName()
        for status in reversed(_matches(spark, f"{folder}/{_VERSION_PATTERN}"))
    )
