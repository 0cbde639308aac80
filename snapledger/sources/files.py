"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so paths resolve the same way as they do in Spark.
"""

from __future__ import annotations

import json
from functools import cached_property, partial
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        raw_path = _java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
        self.fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.hadoop_path = self.fs.makeQualified(raw_path)
        self.uri: str = self.hadoop_path.toString()

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self.fs.exists(self.hadoop_path)

    def holds(self, other: Location) -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        java = partial(_java_class, self.spark)
        statuses = self.fs.listStatus(self.hadoop_path)
        paths = java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths into one string in the JVM to avoid thousands of Py4J round trips.
        entries = self.spark.sparkContext._gateway.new_array(
            java("java.lang.Object"), len(paths)
        )
        java("java.lang.System").arraycopy(paths, 0, entries, 0, len(paths))
        listing = java("org.apache.commons.lang3.StringUtils").join(entries, "\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return (
            self.fs.getContentSummary(self.hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        self.fs.mkdirs(self.hadoop_path)

    def read_text(self) -> str:
        stream = self._without_checksum_files.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, blank_chars: str = "") -> str | None:
        """Return the first line not made up solely of ``blank_chars``, decompressing if needed."""
        java = partial(_java_class, self.spark)
        codecs = java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self.fs.getConf()
        )
        stream = self.fs.open(self.hadoop_path)
        try:
            if codec := codecs.getCodec(self.hadoop_path):
                stream = codec.createInputStream(stream)
            reader = java("java.io.BufferedReader")(
                java("java.io.InputStreamReader")(stream, "UTF-8")
            )
            return next(
                (
                    line
                    for line in iter(reader.readLine, None)
                    if line.strip(blank_chars)
                ),
                None,
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._without_checksum_files.create(self.hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @cached_property
    def _without_checksum_files(self) -> Any:
        """The raw file system, as a crash could leave a local file and its checksum out of sync."""
        checksum_fs_class = _java_class(
            self.spark, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        if is_instance_of(self.spark.sparkContext._gateway, self.fs, checksum_fs_class):
            return self.fs.getRawFileSystem()
        return self.fs


class MetadataFile:
    """A small, crash-safe JSON metadata record stored alongside a table.

    Updates alternate between two files, and reads use the latest one that parses. This avoids
    relying on atomic renames, which object stores lack. Concurrent writers are not supported.
    """

    def __init__(self, directory: Location) -> None:
        self._files = (directory / "_note-0.json", directory / "_note-1.json")

    def read(self) -> dict[str, Any]:
        valid_records = [{"serial": 0}]
        for file in self._files:
            if file.exists():
                try:
                    valid_records.append(json.loads(file.read_text()))
                except json.JSONDecodeError:
                    continue
        return max(valid_records, key=lambda record: record["serial"])

    def update(self, **entries: Any) -> None:
        metadata = self.read() | entries
        metadata["serial"] += 1
        self._files[metadata["serial"] % 2].write_text(json.dumps(metadata))
