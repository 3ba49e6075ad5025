"""Versioned Parquet tables with atomic commits.

Spark's `append` can leave a partial write behind, and `overwrite` deletes the old rows before
the new ones exist. Each write therefore goes to a hidden staging folder and is published with
a single rename:

    facts/version=0000000001/dates=2025-03-03/part-*.parquet
    facts/version=0000000002/dates=2025-03-03/part-*.parquet
    facts/version=0000000002/_version.json

The latest `_version.json` manifest lists the table's active folders and its writers' *progress*
(such as a watermark or micro-batch ID). Data and progress are committed together, so a job
interrupted at any point can resume without losing or duplicating rows. As with streaming
checkpoints, the file system must support atomic folder renames.
"""

import json
import time
import uuid
from bisect import bisect
from collections import defaultdict, deque
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField, StructType

from clickledger.schemas import LONG, SchemaError
from clickledger.session import create_local_df
from clickledger.sources.files import Folder, escape_glob

# How long a running job retains its own replaced files, so readers of older versions can finish.
READER_GRACE_SECONDS = 6 * 3600

# Minimum number of folders in a day partition to compact at once.
FOLD_FOLDERS = 8
# Partition column derived from the name of a row's version folder.
VERSION = "version"
# Marker column present only in files that replace others. Streaming readers must skip these files.
REWRITTEN = "_rewritten"

_MANIFEST = "_version.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Day = date | None
Progress = Mapping[str, Any]


class ConcurrentWriteError(RuntimeError):
    """Another job changed the rows or the progress that a write was based on."""


@dataclass(frozen=True)
class StagedWrite:
    """Data written to a staging folder but not yet committed."""

    name: str
    schema: StructType
    row_count: int
    # Non-empty partition subfolders, such as "/dates=2025-03-03", or "" for the folder itself.
    parts: Sequence[str] = ()


class VersionedTable:
    """A table snapshot that advances only on `refresh` or its own commits.

    If `day` (a date column name or expression) is set, the table is partitioned by day and each
    partition can be read or replaced independently. Filters on a named column prune partitions.
    Compacted files are range-partitioned by `order`, so filters on that column skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: Column | str | None = None,
        version: int | None = None,
        order: str | None = None,
    ):
        self.spark = spark
        self.version = 0
        self.schema = StructType()
        self.progress: Progress = {}
        self.was_rewritten = False
        self.day, self._day_name = (
            (col(day), day) if isinstance(day, str) else (day, "day")
        )
        self._order = order
        self._root = Folder(spark, path)
        self._folders: list[str] = []
        self._own_folders: set[str] = set()
        self._own_replaced: deque[tuple[float, str]] = deque()
        if version is not None:
            self._load(version)
        else:
            self.refresh()

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    def refresh(self) -> None:
        """Load the latest version. Versions are contiguous, so an exponential search finds it."""

        def is_version_missing(offset: int) -> bool:
            return not self._root.has(_version_name(self.version + offset))

        upper_bound = 1
        while not is_version_missing(upper_bound):
            upper_bound *= 2
        if offset := bisect(
            range(1, upper_bound), False, lo=upper_bound // 2, key=is_version_missing
        ):
            self._load(self.version + offset)

    def days(self) -> set[Day]:
        """Return the days that contain rows, with None for the null partition."""
        return {_parse_partition_day(folder) for folder in self._folders}

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `days`."""
        return self._scan(self._folders if days is None else self._folders_of(days))

    def read_since(self, version: int) -> DataFrame:
        """Read the rows written after `version`."""
        return self._scan(
            [name for name in self._folders if name >= _version_name(version + 1)]
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Append `df` without repartitioning and return its row count."""
        with self.staging(df) as staged:
            self.commit(staged, progress)
        return staged.row_count

    def replace(
        self,
        df: DataFrame,
        days: Iterable[Day] | None = None,
        progress: Progress | None = None,
        gather: bool = True,
    ) -> int:
        """Overwrite the table, or the partitions for `days`, with `df` and return its row count.

        Set `gather=False` to skip rebalancing by day and avoid a shuffle.
        """
        replaced = self._folders if days is None else self._folders_of(days)
        if gather and self.day is not None:
            df = rebalance_by_day(df, self.day)
        with self.staging(df, rewrites=bool(replaced)) as staged:
            self.commit(staged, progress, set(replaced))
        return staged.row_count

    def replace_their_days(self, df: DataFrame) -> int:
        """Overwrite only the day partitions present in `df` and return its row count."""
        with self.staging(
            rebalance_by_day(df, self.day), rewrites=bool(self._folders)
        ) as staged:
            self.commit(
                staged,
                replaced=set(self._folders_of(map(_parse_partition_day, staged.parts))),
            )
        return staged.row_count

    def fold(self) -> None:
        """Compact small folders in the partitions just written, without changing the data.

        A folder is compacted only with newer ones whose combined size is at least its own. This
        keeps both the rewrites per row and the folders per partition logarithmic.
        """
        folders = []
        for group in self._by_day(self._folders):
            if len(group) >= FOLD_FOLDERS and group[-1].startswith(
                _version_name(self.version)
            ):
                sizes = list(map(self._root.size, group))
                eligible_indices = (
                    i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
                )
                candidates = group[next(eligible_indices, len(group)) :]
                folders += candidates if len(candidates) >= FOLD_FOLDERS else []
        if not folders:
            return
        df = self._folded(folders)
        if self._order:
            df = df.repartitionByRange(self._order)
        else:
            df = (
                df.hint("rebalance")
                if self.day is None
                else rebalance_by_day(df, self.day)
            )
        # If a concurrent job has replaced these folders, they no longer need compaction.
        with self.staging(df, rewrites=True) as staged, suppress(ConcurrentWriteError):
            self.commit(staged, replaced=set(folders))

    def expire(self, grace_seconds: float = 0) -> None:
        """Delete files that this instance wrote and then replaced at least `grace_seconds` ago."""
        while (
            self._own_replaced
            and time.monotonic() - self._own_replaced[0][0] >= grace_seconds
        ):
            folder = self._own_replaced.popleft()[1]
            for name in self._root.names(f"{folder}/part-*"):
                self._root.remove(f"{folder}/{name}")

    def record(self, progress: Progress) -> None:
        """Commit a progress update without writing any rows."""
        self.commit(StagedWrite(_staging_name(), self.schema, 0), progress)

    @contextmanager
    def staging(self, df: DataFrame, rewrites: bool = False) -> Iterator[StagedWrite]:
        """Write `df` to a staging folder that is deleted on exit unless committed."""
        if not self.exists and self._holds_plain_parquet():
            raise FileExistsError(
                f"{self._root.path} holds data that a new table would hide"
            )
        name, metrics = _staging_name(), Observation()
        observed_df = df.observe(metrics, count("*").alias("rows"))
        if rewrites:
            observed_df = observed_df.withColumn(REWRITTEN, lit(True))
        try:
            if self.day is None:
                observed_df.write.parquet(f"{self._root.path}/{name}")
                partitions = [""] if metrics.get["rows"] else []
            else:
                dated_df = observed_df.withColumn(self._day_name, self.day)
                dated_df.write.parquet(
                    f"{self._root.path}/{name}", partitionBy=self._day_name
                )
                partitions = self._day_parts(name)
            yield StagedWrite(name, df.schema, metrics.get["rows"], partitions)
        finally:
            self._root.remove(name)

    def commit(
        self,
        staged: StagedWrite,
        progress: Progress | None = None,
        replaced: Collection[str] = (),
    ) -> None:
        """Atomically commit staged rows and `progress` updates, which must be JSON-serializable.

        Uses optimistic concurrency: the commit is retried on top of concurrent commits, provided
        they changed neither the `replaced` folders nor the same progress keys.
        """
        progress = progress or {}
        expected_progress = {key: self.progress.get(key) for key in progress}
        while True:
            name = _version_name(self.version + 1)
            retained = [folder for folder in self._folders if folder not in replaced]
            added = [name + partition for partition in staged.parts]
            schema = (
                _merge_schemas(self.schema, staged.schema)
                if retained
                else staged.schema
            )
            manifest = {
                "schema": schema.jsonValue(),
                "folders": retained + added,
                "progress": {**self.progress, **progress},
                "rewritten": self.was_rewritten or bool(replaced),
            }
            self._root.write_text(f"{staged.name}/{_MANIFEST}", json.dumps(manifest))
            if self._root.rename_if_free(staged.name, name):
                break
            self.refresh()
            progress_changed = any(
                self.progress.get(key) != value
                for key, value in expected_progress.items()
            )
            if progress_changed or not set(replaced) <= set(self._folders):
                raise ConcurrentWriteError(
                    f"{self._root.path} was changed by another job"
                )
        self._load(self.version + 1)
        now = time.monotonic()
        self._own_replaced.extend(
            (now, name) for name in replaced if name in self._own_folders
        )
        self._own_folders = self._own_folders.difference(replaced).union(added)
        self.expire(READER_GRACE_SECONDS)

    def history(self) -> Iterator[Progress]:
        """Iterate over the progress recorded at each version, oldest first."""
        return (
            self._manifest(version)["progress"]
            for version in range(1, self.version + 1)
        )

    def replaced_folders(self) -> list[str]:
        """List folders from earlier versions that are unreferenced but still contain data files."""
        written = {
            name + partition
            for name in map(_version_name, range(1, self.version))
            for partition in self._day_parts(name) or [""]
        }
        unreferenced = written.difference(self._folders)
        return sorted(
            folder
            for folder in unreferenced
            if self._root.last_name(f"{folder}/part-*")
        )

    def _day_parts(self, name: str) -> list[str]:
        return [f"/{partition}" for partition in self._root.names(f"{name}/*=*")]

    def _holds_plain_parquet(self) -> bool:
        names = self._root.names("{*.parquet,*=*}")
        return self._root.is_file() or any(
            not name.startswith(f"{VERSION}=") for name in names
        )

    def _manifest(self, version: int) -> dict:
        return json.loads(self._root.read_text(f"{_version_name(version)}/{_MANIFEST}"))

    def _load(self, version: int) -> None:
        manifest = self._manifest(version)
        self.version = version
        self.schema = StructType.fromJson(manifest["schema"])
        self.progress = manifest["progress"]
        self.was_rewritten = manifest.get("rewritten", False)
        self._folders = manifest["folders"]

    def _folders_of(self, days: Iterable[Day]) -> list[str]:
        requested_days = set(days)
        return [
            folder
            for folder in self._folders
            if _parse_partition_day(folder) in requested_days
        ]

    @staticmethod
    def _by_day(folders: list[str]) -> list[list[str]]:
        """Group folders by day partition, oldest first within each group."""
        groups = defaultdict(list)
        for folder in folders:
            groups[folder.partition("/")[2]].append(folder)
        return list(groups.values())

    def _folded(self, folders: list[str]) -> DataFrame:
        return self._scan(folders)

    def _scan(self, folders: list[str], with_version: bool = False) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self._root.path}")
        schema = StructType(
            [*self.schema, *[StructField(VERSION, LONG)] * with_version]
        )
        if not folders:
            return create_local_df(self.spark, [], schema)
        paths = [escape_glob(f"{self._root.path}/{folder}") for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", self._root.path)
        return reader.parquet(*paths).select(schema.names)


def rebalance_by_day(df: DataFrame, day: Column) -> DataFrame:
    """Rebalance `df` so small days produce one file each and large days are split across tasks."""
    return df.withColumn("day", day).hint("rebalance", "day").drop("day")


def _staging_name() -> str:
    """Return a unique staging folder name. The leading underscore hides it from Spark readers."""
    return f"_staging-{uuid.uuid4().hex}"


def _version_name(version: int) -> str:
    return f"{VERSION}={version:010d}"


def _parse_partition_day(folder: str) -> Day:
    _, separator, day = folder.partition("/")[2].partition("=")
    if not separator:
        raise ValueError(f"{folder} was not written by day")
    return None if day == _NULL_PARTITION else date.fromisoformat(day)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Merge schemas by column name. Columns missing from a file are read as null."""
    for field in incoming:
        if (
            field.name in existing.names
            and existing[field.name].dataType != field.dataType
        ):
            raise SchemaError(
                f"{field.name} is stored as {existing[field.name].dataType}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )
