"""Helpers for folders and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._fs.mkdirs(self._root)

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of the entries that match a glob pattern."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising `OSError` if the target exists or the rename fails."""
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(
            self._child(old_name), target
        ):
            raise OSError(f"Cannot rename {old_name} to {new_name} in {self.path}")

    def read_json(self, name: str) -> Any:
        """Read a JSON marker file, or return None if it doesn't exist."""
        if not self._fs.exists(self._child(name)):
            return None
        with closing(self._marker_fs().open(self._child(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create or overwrite a JSON marker file."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target = self._child(name)
        fs = self._marker_fs()
        with closing(fs.create(temp_path)) as stream:
            stream.write(json.dumps(content).encode())
        # A local rename overwrites its target. Other file systems need the OVERWRITE option.
        if not fs.rename(temp_path, target):
            hadoop = self._gateway.jvm.org.apache.hadoop.fs
            overwrite = self._gateway.new_array(hadoop.Options.Rename, 1)
            overwrite[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileUtil.rename(fs, temp_path, target, overwrite)

    def _marker_fs(self) -> Any:
        # Bypass local checksums: their sidecar files can't be updated atomically with the marker.
        if is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            return self._fs.getRawFileSystem()
        return self._fs

    def _child(self, name: str) -> Any:
        return self._hadoop_path(self._root, name)


class TemporaryFolder(Folder):
    """A folder created on construction and deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self._fs.exists(self._root):
            raise FileExistsError(path)
        self.create()
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Recursively delete the folder without waiting for application exit."""
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
