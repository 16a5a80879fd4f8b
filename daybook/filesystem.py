"""Directory listing and small-file I/O for any file system Spark is configured to access.

PySpark has no API for these operations, so this is the only module that calls Hadoop's JVM classes.
"""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from datetime import date
from functools import cache, cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UnreadableFileError(OSError):
    """Raised when an input file exists but cannot be read."""


def escape_glob(path: str) -> str:
    """Escape characters that Spark readers would interpret as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def list_date_partitions(
    spark: SparkSession, path: str, date_column: str
) -> dict[date | None, str]:
    """Map dates to the glob-escaped `<date_column>=YYYY-MM-DD` partition paths under `path`."""
    partitions = {}
    for name in FileSystem(spark, path).names(path):
        column, _, value = name.partition("=")
        if column == date_column:
            partition_date = (
                None if value == _NULL_PARTITION else date.fromisoformat(value)
            )
            partitions[partition_date] = escape_glob(f"{path}/{name}")
    return partitions


class FileSystem:
    """Wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._jvm_class = cache(partial(getattr, spark._jvm))
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm_class("org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return sorted entry names, excluding those Spark hides; empty for a missing directory."""
        path = self._path(directory)
        if not self._hadoop.exists(path):
            return []
        names = (entry.getPath().getName() for entry in self._hadoop.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> bytes:
        """Return a text file's first non-empty line, without the line ending or byte-order mark."""
        reader_cls = self._jvm_class("org.apache.hadoop.mapred.LineRecordReader")
        split_cls = self._jvm_class("org.apache.hadoop.mapred.FileSplit")
        try:
            reader = reader_cls(
                self._conf, split_cls(self._path(path), 0, 2**62, self._no_hosts), b"\n"
            )
            with closing(reader):
                offset = reader.createKey()
                text = reader.createValue()
                while reader.next(offset, text):
                    if line := bytes(text.copyBytes()).removesuffix(b"\r"):
                        return line
        except Py4JJavaError as error:
            raise UnreadableFileError(
                f"{path}: {error.java_exception.getMessage()}"
            ) from error
        return b""

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, including scheme and host, for use outside Spark."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Write a new file; fail if it exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory; fail if the target exists."""
        target_path = self._path(target)
        if self._hadoop.exists(target_path):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Atomically rename a file, overwriting the target if it exists."""
        rename_enum = self._jvm_class("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_cls = self._jvm_class("org.apache.hadoop.fs.FileContext")
        context = context_cls.getFileContext(self._hadoop.getUri(), self._conf)
        context.rename(self._path(source), self._path(target), options)

    @cached_property
    def _no_hosts(self) -> object:
        return self._gateway.new_array(self._jvm_class("java.lang.String"), 0)


class UniqueFolder(FileSystem):
    """A new directory with a random name under `parent`.

    The library only ever deletes these directories or the contents it has written to them.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._made = self._path(self.path)
        self._hadoop.mkdirs(self._made)

    def discard(self, name: str | None = None) -> None:
        """Delete the directory, or only the entry `name` if given."""
        self._hadoop.delete(self._path(self._made, name) if name else self._made, True)
        if not name:
            self._hadoop.cancelDeleteOnExit(self._made)


class TemporaryFolder(UniqueFolder):
    """A temporary directory, deleted on context exit or, at the latest, on Spark shutdown."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._hadoop.deleteOnExit(self._made)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()
