"""Path utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


class Path:
    """A file or directory path. Only :class:`OwnPath` supports deletion."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "Path":
        return Path(self.spark, f"{self.location}/{name}")

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, with its scheme and absolute path."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def folder_names(self) -> list[str]:
        """List subdirectory names, excluding those that Spark treats as hidden."""
        fs, path = self._hadoop()
        names = (
            entry.getPath().getName()
            for entry in fs.listStatus(path)
            if entry.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files_below(self) -> list[str]:
        """Recursively list relative file paths, including those that Spark treats as hidden."""
        fs, path = self._hadoop()
        relative_paths = []
        for entry in fs.listStatus(path):
            name = entry.getPath().getName()
            if entry.isDirectory():
                relative_paths += [
                    f"{name}/{subpath}" for subpath in (self / name).files_below()
                ]
            else:
                relative_paths.append(name)
        return sorted(relative_paths)

    def without_wildcards(self) -> str:
        """Return the location with glob characters escaped, so Spark readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location)

    def copy_to(self, target: "Path") -> None:
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            *self._hadoop(),
            *target._hadoop(),
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    def last_match(self, pattern: str) -> "Path | None":
        """Return the last child in sort order that matches a glob pattern, or ``None``."""
        fs, path = (self / pattern)._hadoop()
        matches = fs.globStatus(path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_child(self, prefix: str) -> "OwnPath":
        """Generate a unique child path in this directory."""
        return OwnPath(self.spark, f"{self.location}/{prefix}{uuid.uuid4().hex}")

    def publish(self, name: str, content: bytes) -> "OwnPath":
        """Atomically create a file in this directory, failing if it already exists."""
        fs, staging_path = self.new_child(".staged-")._hadoop()
        stream = fs.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target = self / name
        if target.exists() or not fs.rename(staging_path, target._hadoop()[1]):
            raise FileExistsError(str(target))
        return OwnPath(self.spark, str(target))


class OwnPath(Path):
    """A file or directory that this process created and may therefore delete."""

    def own_folders(self) -> list["OwnPath"]:
        return [
            OwnPath(self.spark, f"{self.location}/{name}")
            for name in self.folder_names()
        ]

    def remove(self) -> None:
        fs, path = self._hadoop()
        fs.delete(path, True)
