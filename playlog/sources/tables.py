"""Versioned Parquet tables with atomic commits, so a failed job never exposes a partial write.

Spark's overwrite mode deletes old files before the new ones are fully written. Here every write
goes to a new folder and is committed by a small versioned pointer file that lists the table's
folders. Until that file exists, readers see the previous version. Files are never deleted, and
each table supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, to_date
from pyspark.sql.types import StructType

from playlog.execution import repartition_for_write
from playlog.schemas import DATE, TIME
from playlog.sources import files
from playlog.sources.inputs import create_empty_df
from playlog.sources.slices import Slices

MAX_FOLDERS = 16

_FOLDER_NAME_PATTERN = "data-[0-9a-f]{32}"
_MIN_PARTITION_BYTES = 16 * 2**20
_ISO_DATE_PREFIX_LENGTHS = {"year": 4, "month": 7, "day": 10}
# Names, links and IDs repeat throughout a file and exceed the default 1 MB dictionary page size.
_FILE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(16 * 2**20)}


class VersionPointer:
    """A versioned JSON commit record for the data under ``path``; the latest by default."""

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self._spark, self.path = spark, path
        version_glob = "*" if version is None else f"{version:012d}"
        latest = files.find_last_glob_match(
            spark, f"{path}/_current/{version_glob}.json"
        )
        self.record: dict[str, Any] = (
            json.loads(files.read_text(spark, latest)) if latest else {}
        )

    def advance(self, **changes: Any) -> None:
        """Commit the next version. Fails if another writer committed since this one was read."""
        version = self.record.get("version", 0) + 1
        record = {**self.record, **changes, "version": version}
        path = f"{self.path}/_current/{version:012d}.json"
        files.create_text_file(self._spark, path, json.dumps(record))
        self.record = record

    def read(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given Parquet folders, relative to ``path``."""
        if paths := [f"{self.path}/{folder}" for folder in folders]:
            return self._spark.read.schema(schema).parquet(*paths)
        return create_empty_df(self._spark, schema)

    def unused_folders(self) -> list[str]:
        """List data folders this version does not reference, including in-progress writes."""
        referenced = set(re.findall(_FOLDER_NAME_PATTERN, json.dumps(self.record)))
        unused = set(files.list_child_names(self._spark, self.path)) - referenced
        return sorted(
            f"{self.path}/{name}"
            for name in unused
            if re.fullmatch(_FOLDER_NAME_PATTERN, name)
        )


def new_folder_name() -> str:
    """Generate a unique folder name that no committed or uncommitted write has used."""
    return f"data-{uuid.uuid4().hex}"


def write_partitions(
    rows: DataFrame,
    root: str,
    folder: str,
    rule: str,
    order: Sequence[str],
    regroup: bool = True,
) -> dict[str, str]:
    """Write ``rows`` to a new ``folder`` under ``root`` and return each partition's subfolder.

    Pass ``regroup=False`` to skip repartitioning when the rows come directly from files or slices
    partitioned by the same ``rule``.
    """
    rows = rows.withColumn("part", expr(rule))
    partitioned_df = repartition_for_write(rows, "part") if regroup else rows
    sorted_df = partitioned_df.sortWithinPartitions("part", *order)
    sorted_df.write.options(**_FILE_OPTIONS).partitionBy("part").parquet(
        f"{root}/{folder}"
    )
    return {
        child.removeprefix("part="): f"{folder}/{child}"
        for child in files.list_child_names(rows.sparkSession, f"{root}/{folder}")
        if child.startswith("part=")
    }


@dataclass(frozen=True)
class Layout:
    """Partitioning settings for new tables: the time ``grain`` and number of hash ``buckets``."""

    grain: str = "day"
    buckets: int = 1024

    @classmethod
    def for_size(cls, size_in_bytes: int) -> "Layout":
        """Choose a layout that avoids small files and huge partitions at this play log size."""
        num_partitions = size_in_bytes // _MIN_PARTITION_BYTES
        grain = (
            "year"
            if num_partitions < 1
            else "month" if num_partitions < cls.buckets else "day"
        )
        return cls(grain, min(max(num_partitions, 4), cls.buckets))


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and partition column.

    ``stated_date`` is a date column that usually, but not always, matches the date of
    ``partition_by``. ``alike_by`` is a clustering column: rows with the same value share other
    values too, so they compress well together.
    """

    name: str
    schema: StructType
    key: list[str]
    partition_by: str
    stated_date: str | None = None
    alike_by: str | None = None

    def partition_rule(self, layout: Layout) -> str:
        """Return the SQL expression that computes a row's partition value."""
        if self.schema[self.partition_by].dataType in (TIME, DATE):
            date_expr = f"cast(to_date({self.partition_by}) AS string)"
            return f"left({date_expr}, {_ISO_DATE_PREFIX_LENGTHS[layout.grain]})"
        return f"cast(pmod(xxhash64({self.partition_by}), {layout.buckets}) AS string)"


class Table:
    """A snapshot of a partitioned table when opened, plus writes made through this instance.

    A missing table reads as empty and is created by its first write. Its layout is fixed at
    creation. ``notes`` are metadata committed atomically with a write, so a job can record its
    progress.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, layout: Layout
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._pointer = VersionPointer(spark, path)
        default_rule = spec.partition_rule(layout)
        self.partition_rule = self._pointer.record.get("partition_rule", default_rule)

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist."""
        return self._pointer.record.get("version", 0)

    @property
    def notes(self) -> dict[str, Any]:
        return self._pointer.record.get("notes", {})

    @property
    def folders(self) -> dict[str, list[str]]:
        """The data folders of each partition, relative to ``path``."""
        return self._pointer.record.get("folders", {})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        selected = self.folders if partitions is None else partitions
        folders = [folder for name in selected for folder in self.folders.get(name, [])]
        return self._pointer.read(folders, self.spec.schema)

    def read_dates(self, *date_ranges: tuple[date, date]) -> DataFrame:
        """Read the folders that may overlap any range, by partition column or ``stated_date``."""

        def overlaps(folder: str) -> bool:
            min_date, max_date = self._pointer.record.get("dates", {}).get(
                folder, ("0", "9999-99")
            )
            return any(
                min_date <= str(end) and str(start) <= max_date
                for start, end in date_ranges
            )

        folders = [
            folder
            for paths in self.folders.values()
            for folder in paths
            if overlaps(folder)
        ]
        return self._pointer.read(folders, self.spec.schema)

    def changed_partitions(self, since_version: int) -> set[str]:
        """Return the partitions written or dropped after ``since_version``."""
        new = self.folders
        old = self._at(since_version).folders
        return {
            name for name in new.keys() | old.keys() if new.get(name) != old.get(name)
        }

    def changes(self, since_version: int, columns: Sequence[str]) -> DataFrame:
        """Return the distinct values of ``columns`` added or removed after ``since_version``."""
        partitions = self.changed_partitions(since_version)
        new_df, old_df = (
            table.read(partitions).select(*columns, lit(table is self).alias("_is_now"))
            for table in (self, self._at(since_version))
        )
        is_changed = (F.min("_is_now") == F.max("_is_now")).alias("_one_sided")
        return (
            new_df.union(old_df)
            .groupBy(*columns)
            .agg(is_changed)
            .filter("_one_sided")
            .select(*columns)
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``: at most one per date or bucket."""
        return {
            name
            for (name,) in rows.select(expr(self.partition_rule)).distinct().collect()
        }

    def slices(self, *sources: DataFrame) -> Slices:
        """Build the slices used to write the rows of ``sources`` to this table."""
        cluster_col = self.spec.alike_by or self.spec.key[0]
        slice_cols = {self.spec.partition_by, cluster_col}
        rows = reduce(
            DataFrame.unionByName, [source.select(*slice_cols) for source in sources]
        )
        return Slices(rows, self.partition_rule, self.spec.key, cluster_col)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to."""
        return self.read(self.partitions_of(rows) if self.folders else [])

    def rewrite(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        regroup: bool = True,
        **notes: Any,
    ) -> None:
        """Atomically drop the given partitions and add ``rows``. Missing columns are set to null.

        Also compacts partitions that appends have fragmented across many folders. Pass
        ``regroup=False`` for rows already distributed by this table's :meth:`slices`.
        """
        fragmented = {
            name for name, paths in self.folders.items() if len(paths) >= MAX_FOLDERS
        }
        to_compact = self.read(fragmented.difference(partitions))
        regroup = regroup or not fragmented.issubset(partitions)
        new_folders = self._write(
            to_compact.unionByName(rows, allowMissingColumns=True), regroup
        )
        dropped = fragmented.union(partitions)
        folders = {
            name: paths for name, paths in self.folders.items() if name not in dropped
        }
        for name, folder in new_folders.items():
            folders[name] = [*folders.get(name, []), folder]
        date_stats = self._pointer.record.get("dates", {}) | self._date_ranges(
            new_folders
        )
        self._pointer.advance(
            partition_rule=self.partition_rule,
            folders=folders,
            dates={
                f: date_stats[f]
                for paths in folders.values()
                for f in paths
                if f in date_stats
            },
            notes=self.notes | notes,
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        if self.spec.alike_by in rows.columns:
            self.rewrite(self.folders, self.slices(rows).deal(rows), regroup=False)
        else:
            self.rewrite(self.folders, rows)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, keeping all existing rows."""
        self.rewrite([], rows)

    def update(
        self,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite only the partitions that ``affected_rows`` belong to, applying ``transform``."""
        if partitions := self.partitions_of(affected_rows):
            self.rewrite(partitions, transform(self.read(partitions)), **notes)

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing existing rows with the same key."""
        if partitions := self.partitions_of(rows):
            existing = self.read(partitions)
            upserted = self.slices(existing, rows).deal_without(
                existing, rows, plus=rows
            )
            self.rewrite(partitions, upserted, regroup=False)

    def _write(self, rows: DataFrame, regroup: bool) -> dict[str, str]:
        typed_df = rows.select(
            *[col(f.name).cast(f.dataType) for f in self.spec.schema]
        )
        folder = new_folder_name()
        rule = self.partition_rule
        return write_partitions(
            typed_df, self.path, folder, rule, self.spec.key, regroup
        )

    def _date_ranges(self, new_folders: dict[str, str]) -> dict[str, list[str]]:
        """Compute each new folder's min and max date from the data actually written."""
        if not self.spec.stated_date or not new_folders:
            return {}
        dates = to_date(self.spec.partition_by), col(self.spec.stated_date)
        ranges = (
            self._pointer.read(new_folders.values(), self.spec.schema)
            .groupBy(expr(self.partition_rule))
            .agg(
                F.min(least(*dates)).cast("string"),
                F.max(greatest(*dates)).cast("string"),
            )
        )
        return {
            new_folders[name]: bounds
            for name, *bounds in ranges.collect()
            if name in new_folders
        }

    def _at(self, version: int) -> "Table":
        snapshot = copy(self)
        snapshot._pointer = VersionPointer(self.spark, self.path, version)
        return snapshot
