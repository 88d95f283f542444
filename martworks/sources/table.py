"""Parquet tables with atomic commits.

Spark cannot overwrite a folder that the same job reads, and an interrupted overwrite loses the
table. Each write therefore goes to a new folder, and a small versioned commit file then lists the
table's data files. Nothing is modified in place.

A run deletes only files that it wrote itself, once they have been unreferenced for ``KEPT_VERSIONS``
commits. This bounds a stream's disk usage. Files left by earlier runs are listed by ``unused_paths``.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, year
from pyspark.sql.types import StructType

from martworks.session import is_small, small_scans
from martworks.sources.files import Location
from martworks.sources.scratch import COMPACT_PARQUET_OPTIONS

ROWS_PER_FILE_SETTING = "spark.martworks.rowsPerFile"
ROWS_PER_FILE = 1_000_000
KEPT_VERSIONS_SETTING = "spark.martworks.keptVersions"
KEPT_VERSIONS = 24
# A file is identified by its last three path segments: write ID, month partition and file name.
FILE_NAME_SQL = "substring_index(_metadata.file_path, '/', -3)"

_MONTH = "stored_month"
# Once a month partition has this many writes below this size, the next write compacts them.
_MAX_SMALL_WRITES = 16
_SMALL_WRITE_BYTES = 16 << 20
# A file smaller than this fraction of the table's largest file counts as a fragment.
_FRAGMENT_SHARE = 1 / 8
_log = logging.getLogger(__name__)
# Per table, maps each path created by this run to the last version that referenced it.
_made: dict[str, dict[str, int]] = defaultdict(dict)


class Table:
    """The table stored in ``folder``, opened at its latest commit.

    With ``by_month_of``, rows are partitioned by the month of that timestamp column (yyyymm, 0 for null),
    and individual months can be read or overwritten. With ``sorted_by``, each file holds one range of that
    column, so a small set of keys maps to few files. A write fails if another writer has committed in between.

    ``derived`` columns, such as hashes, are computed from the other columns. Each write adds them last, so
    they are never shuffled or sorted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        by_month_of: str | None = None,
        sorted_by: str | None = None,
        derived: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.derived = dict(derived or {})
        self._root = Location(spark, folder)
        commits_dir = self._root / "_commits"
        name = commits_dir.last_name("*.json")
        self._commit = (
            (commits_dir / name).read_json()
            if name
            else {"version": 0, "batch": None, "files": {}}
        )
        self.by_month_of = self._commit.get("by_month_of", by_month_of)
        self.sorted_by = self._commit.get("sorted_by", sorted_by)

    @property
    def exists(self) -> bool:
        return self._commit["version"] > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed in {self._root.uri}")
        return StructType.fromJson(self._commit["schema"])

    def has_batch(self, batch: str | None) -> bool:
        """Return whether the latest commit was for this batch, so a restarted job can skip the table."""
        return batch is not None and self._commit["batch"] == batch

    def files(self, months: Collection[int] | None = None) -> list[str]:
        return [
            name
            for name in self._commit["files"]
            if months is None or _get_file_month(name) in months
        ]

    def fragments(self) -> set[str]:
        """Return files far smaller than the largest, which are better compacted than copied individually."""
        min_size = max(self._commit["files"].values(), default=0) * _FRAGMENT_SHARE
        return {name for name, size in self._commit["files"].items() if size < min_size}

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given months. It stays valid while its version is retained."""
        return self.read_files(self.files(months))

    def read_files(self, files: Collection[str]) -> DataFrame:
        if not files:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_columns)
        return self.spark.read.schema(self.schema).parquet(
            *((self._root / name).uri for name in files)
        )

    def months_of(self, df: DataFrame) -> set[int]:
        """Return the distinct month partitions of the rows in ``df``."""
        return {month for (month,) in df.select(self._month()).distinct().collect()}

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's file layout."""
        if not self.sorted_by:
            with_month_df = df.withColumn(_MONTH, self._month())
            return (
                with_month_df.hint("rebalance", _MONTH).drop(_MONTH)
                if self.by_month_of
                else df
            )
        # The hash spreads a hot key across tasks. Small inputs skip range partitioning and its sampling job.
        range_columns = [self._month(), self.sorted_by, F.hash(*df.columns)]
        return (
            df.repartition(self._month())
            if is_small(df)
            else df.repartitionByRange(*range_columns)
        )

    def replace(
        self,
        df: DataFrame,
        batch: str | None = None,
        months: Collection[int] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the whole table, or only the partitions in ``months``, with ``df``."""
        self.replace_files(self.files(months), df, batch, arranged)

    def append(
        self, df: DataFrame, batch: str | None = None, arranged: bool = False
    ) -> None:
        self.replace_files((), df, batch, arranged)

    def compact(self) -> None:
        """Rewrite the table into fewer, larger files."""
        self.replace(self.read().hint("rebalance"), self._commit["batch"])

    def replace_files(
        self,
        files: Collection[str],
        df: DataFrame,
        batch: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Atomically replace the rows in ``files`` with ``df``.

        Set ``arranged`` when ``df`` is already range-partitioned by key to avoid another shuffle.
        """
        df = df.drop(*self.derived)
        replaced_files = set(files)
        retained_files = {
            name: size
            for name, size in self._commit["files"].items()
            if name not in replaced_files
        }
        if small_files := _find_files_to_compact(retained_files):
            df = df.unionByName(
                self.read_files(small_files).drop(*self.derived).hint("rebalance")
            )
        new_files = self._write(
            df if arranged and not small_files else self.arranged(df)
        )
        commit = {
            "version": self._commit["version"] + 1,
            "batch": batch,
            "by_month_of": self.by_month_of,
            "sorted_by": self.sorted_by,
            "files": {
                name: size
                for name, size in retained_files.items()
                if name not in small_files
            }
            | new_files,
            "schema": self._completed(df).schema.jsonValue(),
        }
        if self.exists and not (self._root / _commit_file_path(self._commit)).exists():
            raise FileExistsError(
                f"{self._root.uri} has had many commits since it was opened"
            )
        (self._root / _commit_file_path(commit)).write_json(commit, overwrite=False)
        self._commit = commit
        _log.info(
            "Committed version %d of %s for batch %s",
            commit["version"],
            self._root.uri,
            batch,
        )
        self._release_own(_with_folders([_commit_file_path(commit)], new_files))

    def unused_paths(self) -> list[str]:
        """List old commits and superseded or incomplete writes. Delete them only while no job uses the table."""
        referenced_paths = self._needed()
        paths = [f"_commits/{name}" for name in (self._root / "_commits").names()]
        for name in self._root.names():
            if name.startswith("rows-"):
                paths += self._files_in(name) if name in referenced_paths else [name]
        return [
            (self._root / path).uri for path in paths if path not in referenced_paths
        ]

    def _month(self) -> Column:
        if self.by_month_of is None:
            return lit(0)
        return coalesce(
            year(self.by_month_of) * 100 + F.month(self.by_month_of), lit(0)
        )

    def _completed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.derived) if self.derived else df

    def _files_in(self, write_id: str) -> dict[str, int]:
        sizes = (self._root / write_id).file_sizes()
        return {
            "/".join(path.split("/")[-3:]): size
            for path, size in sizes.items()
            if path.endswith(".parquet")
        }

    def _write(self, df: DataFrame) -> dict[str, int]:
        """Write ``df`` to a new folder and return the written files with their sizes."""
        write_id = f"rows-{uuid4().hex}"
        folder = self._root / write_id
        rows_per_file = self.spark.conf.get(ROWS_PER_FILE_SETTING, str(ROWS_PER_FILE))
        options = {**COMPACT_PARQUET_OPTIONS, "maxRecordsPerFile": rows_per_file}
        with_month_df = df.withColumn(_MONTH, self._month())
        if self.sorted_by:
            with_month_df = with_month_df.sortWithinPartitions(_MONTH, self.sorted_by)
            options[f"parquet.enable.dictionary#{self.sorted_by}"] = "false"
        if self.sorted_by or self.by_month_of:
            writer = self._completed(with_month_df).write.partitionBy(_MONTH)
            target = folder
        else:
            writer = self._completed(df).write
            target = folder / f"{_MONTH}=0"
        with small_scans(self.spark):
            writer.options(**options).parquet(target.uri)
        if not (new_files := self._files_in(write_id)):
            folder.discard()
        return new_files

    def _needed(self) -> set[str]:
        return _with_folders([_commit_file_path(self._commit)], self._commit["files"])

    def _release_own(self, new_paths: set[str]) -> None:
        version = self._commit["version"]
        owned_paths = _made[self._root.uri]
        owned_paths.update(
            dict.fromkeys(new_paths | (owned_paths.keys() & self._needed()), version)
        )
        retained_versions = max(
            int(self.spark.conf.get(KEPT_VERSIONS_SETTING, str(KEPT_VERSIONS))), 1
        )
        for path in [
            path
            for path, last_version in owned_paths.items()
            if last_version <= version - retained_versions
        ]:
            (self._root / path).discard()
            del owned_paths[path]


def _commit_file_path(commit: dict) -> str:
    return f"_commits/{commit['version']:012d}.json"


def _get_file_month(name: str) -> int:
    return int(name.split("/")[1].removeprefix(f"{_MONTH}="))


def _get_file_write_id(name: str) -> str:
    return name.split("/")[0]


def _with_folders(other_paths: Collection[str], files: Collection[str]) -> set[str]:
    return {*other_paths, *files, *map(_get_file_write_id, files)}


def _find_files_to_compact(files: dict[str, int]) -> set[str]:
    """For each month with too many small writes, return the files of all but the largest of those writes."""
    sizes_by_month = defaultdict(Counter)
    for name, size in files.items():
        sizes_by_month[_get_file_month(name)][_get_file_write_id(name)] += size
    writes_to_compact = set()
    for month, write_sizes in sizes_by_month.items():
        small_writes = [
            (month, write_id)
            for write_id, size in write_sizes.most_common()
            if size < _SMALL_WRITE_BYTES
        ]
        writes_to_compact.update(
            small_writes[1:] if len(small_writes) >= _MAX_SMALL_WRITES else ()
        )
    return {
        name
        for name in files
        if (_get_file_month(name), _get_file_write_id(name)) in writes_to_compact
    }
