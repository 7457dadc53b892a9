"""Lightweight file operations on the file system that Spark resolves for a path."""

from __future__ import annotations

import json
import uuid
from collections.abc import Container

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem API for marker files and directory listings. Not used for table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names directly under ``folder``, excluding those Spark treats as hidden."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, path: str) -> dict | None:
        """Parse a JSON marker file. Return None if it is missing, empty or partially written."""
        try:
            return json.loads(self.read_text(path)) if self.exists(path) else None
        except json.JSONDecodeError:
            return None

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path_type(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def temporary_folder(self, parent: str, label: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder

    def _locate(self, path: str):
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class TempDirectory(Files):
    """A new temporary directory. Its contents belong to the current run, so they are safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark)
        self._path = self.temporary_folder(parent, label)

    @property
    def path(self) -> str:
        return self._path

    def remove_entries(self, entry_names: Container[str]) -> None:
        """Delete the direct children listed in ``entry_names``. Paths outside this directory cannot be deleted."""
        for name in self.names(self._path):
            if name in entry_names:
                fs, hadoop_path = self._locate(f"{self._path}/{name}")
                fs.delete(hadoop_path, True)
