"""File system operations used by tables, based on the session's Hadoop configuration."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# By default a file stream silently skips files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_stream_glob(path: str) -> str:
    """Return a glob that matches exactly ``path``.

    File streams reject literal paths to single files and to directories that do not exist yet.
    """
    parent, _, name = escape_glob(path.rstrip("/")).rpartition("/")
    return parent + "/{" + name.replace(",", "\\,") + "}"


class FileSystem:
    """A Hadoop file system wrapper that resolves paths relative to ``root``. It has no delete operation."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._class("fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._fs.makeQualified(self._path(root)).toString().rstrip("/")
        self._is_local = self.root.startswith("file:")
        if self._is_local:
            # Bypass checksum files, which cannot be renamed atomically with their data files.
            self._fs = self._fs.getRawFileSystem()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        # Fetch all names in a single Py4J call instead of two calls per entry.
        paths = self._class("fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._at(name))
        )
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of the file or directory tree at ``name``."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def row_groups(self, name: str) -> int | None:
        """Return the number of row groups in a Parquet file, or None for a directory."""
        if not self._fs.isFile(self._at(name)):
            return None
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._fs.getConf(), self._at(name)).getBlocks().size()

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Atomically write a small value as JSON, so that readers never see a partial write."""
        temp_path = self._at(f"{name.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self._is_local:
            self._fs.rename(temp_path, target_path)
        else:
            rename_options = self._gateway.new_array(
                self._class("fs.Options$Rename"), 1
            )
            rename_options[0] = self._class("fs.Options$Rename").OVERWRITE
            context = self._class("fs.FileContext").getFileContext(
                target_path.toUri(), self._fs.getConf()
            )
            context.rename(temp_path, target_path, rename_options)

    def rename(self, name: str, new_name: str) -> None:
        self._fs.rename(self._at(name), self._at(new_name))

    def _class(self, name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{name}")

    def _at(self, name: str):
        return self._path(f"{self.root}/{name}")
