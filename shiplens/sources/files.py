"""Utilities for small files on any cluster file system, using the Hadoop FileSystem API."""

import hashlib
import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """Metadata of a data file at listing time. ``modified`` is in epoch milliseconds."""

    path: str
    length: int
    modified: int

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers match it literally."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Recursively list the files at or under ``path``, skipping hidden entries as Spark does."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    file_infos, pending_paths = [], [hadoop_path]
    while pending_paths:
        for entry in fs.listStatus(pending_paths.pop()):
            entry_path = entry.getPath()
            path_str = entry_path.toString()
            if path_str.rpartition("/")[2].startswith(("_", ".")):
                continue
            if entry.isDirectory():
                pending_paths.append(entry_path)
            else:
                file_infos.append(
                    FileInfo(path_str, entry.getLen(), entry.getModificationTime())
                )
    return sorted(file_infos)


def signature(entries: Iterable[FileInfo]) -> str:
    """Return a short hash that changes when any file is added, removed or rewritten."""
    return hashlib.blake2b(
        repr(sorted(map(tuple, entries))).encode(), digest_size=12
    ).hexdigest()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
