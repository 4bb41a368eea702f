"""File metadata and small marker files, accessed through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from vigilake.errors import MissingInputError


class commit_staged_folders:
    """A file or directory path on HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> commit_staged_folders:
        child = copy.copy(self)
        child.location = f"{self.location}/{name}"
        child._path = self._path_type(child.location)
        return child

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path or glob pattern matches any file or directory."""
        return bool(self._files.globStatus(self._path))

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def require(self) -> None:
        """Raise `MissingInputError` if the path does not exist."""
        if not self.exists():
            raise MissingInputError(f"Nothing found at {self.location}")

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._files.getConf(), self._path).getBlocks().size()

    def first_suffix(self, suffixes: tuple[str, ...]) -> str | None:
        """List files recursively and return the first matching suffix found, or None."""
        for status in self._files.globStatus(self._path) or ():
            file_iterator = self._files.listFiles(status.getPath(), True)
            while file_iterator.hasNext():
                name = file_iterator.next().getPath().getName()
                if name.endswith(suffixes):
                    return next(suffix for suffix in suffixes if name.endswith(suffix))
        return None

    def last_match(self) -> commit_staged_folders | None:
        """Return the lexicographically last path matching this glob pattern, or None."""
        matches = self._files.globStatus(self._path)
        return (
            commit_staged_folders(
                self.spark, matches[len(matches) - 1].getPath().toString()
            )
            if matches
            else None
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def _new_child(self, prefix: str) -> commit_staged_folders:
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.make_folder()
        return child

    def child_until_exit(self, prefix: str) -> commit_staged_folders:
        """Create a unique temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_child(prefix)
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def child_for_a_while(
        self, prefix: str, keep_if: Callable[[], bool] = lambda: False
    ) -> Iterator[commit_staged_folders]:
        """Yield a unique temporary subdirectory, deleting it on context exit unless `keep_if` returns True."""
        temp_dir = self._new_child(prefix)
        try:
            yield temp_dir
        finally:
            if not keep_if():
                self._files.delete(temp_dir._path, True)

    def move_to(self, target: commit_staged_folders) -> None:
        """Rename to a path that must not exist yet."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"Could not move {self.location} to {target.location}"
            )

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        temp_file = commit_staged_folders(
            self.spark, f"{self.location}.{uuid.uuid4().hex}.draft"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self)
