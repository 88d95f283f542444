"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path to a file or directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def _hadoop(self, class_name: str) -> Any:
        return getattr(
            self.spark.sparkContext._jvm, f"org.apache.hadoop.fs.{class_name}"
        )

    @cached_property
    def _path(self) -> Any:
        return self._hadoop("Path")(self.uri)

    @cached_property
    def _fs(self) -> Any:
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def canonical(self) -> str:
        """Return the canonical URI: absolute, with a scheme and with local symlinks resolved."""
        uri = self._fs.makeQualified(self._path).toUri()
        path = (
            os.path.realpath(uri.getPath())
            if uri.getScheme() == "file"
            else uri.getPath()
        )
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{path.rstrip('/')}/"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        return self._fs.getFileStatus(self._path).getLen() if self.exists() else None

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        return (
            sorted(
                entry.getPath().getName() for entry in self._fs.listStatus(self._path)
            )
            if self.exists()
            else []
        )

    def file_sizes(self) -> dict[str, int]:
        """Recursively list this directory and return file sizes in bytes, keyed by full path."""
        sizes = {}
        for entry in self._fs.listStatus(self._path):
            path = entry.getPath().toString()
            sizes |= (
                Location(self.spark, path).file_sizes()
                if entry.isDirectory()
                else {path: entry.getLen()}
            )
        return sizes

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if nothing matches."""
        sorted_matches = self._fs.globStatus((self / pattern)._path)
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def matches(self) -> list[Location]:
        """Expand this path as a glob pattern and return the existing locations that match."""
        return [
            Location(self.spark, entry.getPath().toString())
            for entry in self._fs.globStatus(self._path) or ()
        ]

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any, overwrite: bool) -> None:
        """Write JSON atomically via a temporary file. Without ``overwrite``, fail if the target exists."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self, overwrite)

    def move_to(self, target: Location, overwrite: bool) -> None:
        """Rename this path to ``target``, atomically if the file system supports it."""
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        uri = self._fs.getUri()
        hadoop_conf = self._fs.getConf()
        # FileContext also moves checksum files, but not every file system has a binding for it.
        if hadoop_conf.get(f"fs.AbstractFileSystem.{uri.getScheme()}.impl"):
            self._hadoop("FileContext").getFileContext(uri, hadoop_conf).rename(
                self._path, target._path, options
            )
        else:
            self._hadoop("FileUtil").rename(self._fs, self._path, target._path, options)

    def discard(self) -> None:
        """Recursively delete this path. Use only for uniquely named paths that the caller created in this run."""
        self._fs.delete(self._path, True)

    def make_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)


def require_no_path_overlap(
    spark: SparkSession, output_path: str, input_paths: Iterable[str]
) -> None:
    """Raise ``ValueError`` if the output path equals, contains or is nested under an input path."""
    output_uri = Location(spark, output_path).canonical()
    for path in input_paths:
        source = Location(spark, path)
        for input_uri in {
            location.canonical() for location in (source, *source.matches())
        }:
            if output_uri.startswith(input_uri) or input_uri.startswith(output_uri):
                raise ValueError(f"the output {output_path} overlaps the input {path}")
