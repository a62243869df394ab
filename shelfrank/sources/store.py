"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no ``MERGE``, and rewriting a large table for every small update is too expensive. Each
commit therefore writes only its own rows to new directories, then publishes a small manifest that lists
the data directories of every table::

    <store>/commits/0000000002.json
    <store>/documents/commit=0000000001-<id>/part-*.parquet
    <store>/documents/commit=0000000002-<id>/part-*.parquet

Readers use the latest manifest, so they never see a partial commit, and an interrupted write leaves the store
unchanged. Files are never overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.sources import filesystem

_COMMIT_NO_COLUMN = "_commit_no"
_COMMIT_NO_DIGITS = 10

RESERVED_COLUMNS = ("commit", _COMMIT_NO_COLUMN)


@dataclass(frozen=True)
class Table:
    """A table definition: its physical layout and how appended rows are merged with existing rows.

    Attributes:
        key: Upsert key. New rows replace all earlier rows with the same key. Without a key, the table is append-only.
        owner: The parent table, if any, whose rows determine when a key is superseded. For example, postings
            are dropped when their document is rewritten, even if the new text produces no postings.
        sums: Counter columns that are summed per key rather than replaced. A key is dropped when its first counter is 0.
        partition_by: Partition column, which enables partition pruning.
        sort_by: Column to sort each file by, so that filters on it skip most row groups and pages.
        cluster_by: Columns to range-partition by before writing. With many table partitions, this prevents
            each task from writing to all of them. If empty, rows are written without a shuffle.
    """

    name: str
    key: tuple[str, ...] = ()
    owner: str | None = None
    sums: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    @classmethod
    def from_json(cls, layout: Mapping[str, Any]) -> Table:
        """Deserialize a table definition from a commit manifest."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in layout.items()
            }
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` as Parquet to a new directory."""
        if self.cluster_by:
            df = df.repartitionByRange(*self.cluster_by)
        options = {"parquet.bloom.filter.adaptive.enabled": True}
        if self.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, (self.partition_by, self.sort_by))
            )
            options[f"parquet.bloom.filter.enabled#{self.sort_by}"] = True
        df.write.options(**options).parquet(path, partitionBy=self.partition_by)


TableDataFrames = Mapping[Table, DataFrame]


def encode_partition_value(text: Column) -> Column:
    """Encode any string as a safe partition value.

    Raw strings are unsafe: '' is read back as null, and some filesystems are case-insensitive.
    """
    sanitized_prefix = F.regexp_replace(F.substring(text, 1, 32), "[^A-Za-z0-9]", "_")
    return F.concat_ws("-", sanitized_prefix, F.hex(F.crc32(text.cast("binary"))))


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of a store at one commit, isolated from later commits."""

    spark: SparkSession
    path: str
    commit_no: int
    tables: dict[str, dict[str, Any]]
    settings: dict[str, Any]

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows of ``table``, optionally filtered to those matching a row of ``keys``."""
        if not table.sums:
            return self._current(table, keys).drop(_COMMIT_NO_COLUMN)
        df = self._scan(table.name, keys).drop(_COMMIT_NO_COLUMN)
        if len(self.tables[table.name]["folders"]) == 1:
            return df
        totals = df.groupBy(*table.key).agg(
            *(F.sum(counter).alias(counter) for counter in table.sums)
        )
        return totals.filter(F.col(table.sums[0]) != 0)

    def _current(self, table: Table, keys: DataFrame | None) -> DataFrame:
        df = self._scan(table.name, keys)
        owner = table.owner or table.name
        if not table.key or len(self.tables[owner]["folders"]) == 1:
            return df
        # Only appended rows can supersede others, so exclude the large base directory from this side of the join.
        latest = self._scan(owner, keys, skip=1).groupBy(
            *(F.col(name).alias(f"_newer_{name}") for name in table.key)
        )
        latest = latest.agg(F.max(_COMMIT_NO_COLUMN).alias("_newest"))
        keys_match = reduce(
            and_, (F.col(name) == F.col(f"_newer_{name}") for name in table.key)
        )
        return df.join(
            latest,
            keys_match & (F.col(_COMMIT_NO_COLUMN) < F.col("_newest")),
            "left_anti",
        )

    def _scan(self, name: str, keys: DataFrame | None, skip: int = 0) -> DataFrame:
        root = f"{self.path}/{name}"
        schema = StructType.fromJson(self.tables[name]["schema"])
        columns = schema.fieldNames()
        reader = self.spark.read.schema(schema.add("commit", "string")).option(
            "basePath", root
        )
        df = reader.parquet(
            *(
                f"{root}/{commit_dir}"
                for commit_dir in self.tables[name]["folders"][skip:]
            )
        )
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return df.select(
            *columns,
            F.substring("commit", 1, _COMMIT_NO_DIGITS)
            .cast("long")
            .alias(_COMMIT_NO_COLUMN),
        )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Extend ``existing`` with the new columns in ``incoming``. Existing rows read the new columns as null."""
    existing_types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        data_type = field.dataType.simpleString()
        if existing_types.get(field.name, data_type) != data_type:
            raise TypeError(
                f"column {field.name} is stored as {existing_types[field.name]}, not {data_type}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing_types)]
    )


class Store:
    """A set of versioned Parquet tables stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Return whether the store has at least one commit."""
        return self._latest().commit_no > 0

    def snapshot(self) -> Snapshot:
        """Return the snapshot at the latest commit."""
        latest = self._latest()
        if latest.commit_no == 0:
            raise FileNotFoundError(f"there is no store at {self.path}")
        return latest

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if the store already exists."""
        if self.exists():
            raise FileExistsError(
                f"{self.path} already exists; ask to replace it if that is intended"
            )

    def start(
        self,
        tables: TableDataFrames,
        settings: Mapping[str, Any] | None = None,
        replace: bool = False,
    ) -> Snapshot:
        """Initialize the store with exactly these tables. Fail if it already exists, unless ``replace`` is set."""
        if not replace:
            self.require_absent()
        empty_snapshot = Snapshot(
            self.spark, self.path, self._latest().commit_no, {}, dict(settings or {})
        )
        return self._commit(empty_snapshot, tables, {})

    def commit(
        self,
        append: TableDataFrames | None = None,
        replace: TableDataFrames | None = None,
    ) -> Snapshot:
        """Atomically append to some tables and replace others, creating any missing tables and columns."""
        return self._commit(self._latest(), replace or {}, append or {})

    def compact(self, max_folders: int = 1) -> None:
        """Compact every multi-directory table into one directory if any table exceeds ``max_folders`` directories.

        The tables must be compacted together, because only an owner's older directories record which rows of its
        dependent tables are superseded.
        """
        snapshot = self.snapshot()
        if any(
            len(entry["folders"]) > max_folders for entry in snapshot.tables.values()
        ):
            fragmented_entries = (
                entry for entry in snapshot.tables.values() if len(entry["folders"]) > 1
            )
            tables = [Table.from_json(entry["layout"]) for entry in fragmented_entries]
            self._commit(
                snapshot, {table: snapshot.read(table) for table in tables}, {}
            )

    def _latest(self) -> Snapshot:
        name = filesystem.get_last_file_name(self.spark, f"{self.path}/commits")
        if name is None:
            return Snapshot(self.spark, self.path, 0, {}, {})
        manifest = json.loads(
            filesystem.read_bytes(self.spark, f"{self.path}/commits/{name}")
        )
        return Snapshot(
            self.spark,
            self.path,
            int(name[:_COMMIT_NO_DIGITS]),
            manifest["tables"],
            manifest["settings"],
        )

    def _commit(
        self, base: Snapshot, replace: TableDataFrames, append: TableDataFrames
    ) -> Snapshot:
        commit_no = f"{base.commit_no + 1:0{_COMMIT_NO_DIGITS}d}"
        attempt_id = f"{commit_no}-{uuid.uuid4().hex[:12]}"
        commit_dir = f"commit={attempt_id}"
        table_dfs = {**replace, **append}

        tables = dict(base.tables)
        for table, df in table_dfs.items():
            schema, existing_dirs = df.schema, []
            if table in append and table.name in tables:
                schema = _merge_schemas(
                    StructType.fromJson(tables[table.name]["schema"]), schema
                )
                existing_dirs = tables[table.name]["folders"]
            tables[table.name] = {
                "layout": asdict(table),
                "schema": schema.jsonValue(),
                "folders": [*existing_dirs, commit_dir],
            }

        self._write(table_dfs, commit_dir)
        manifest = json.dumps({"tables": tables, "settings": base.settings}).encode()
        staging_path = f"{self.path}/drafts/{attempt_id}.json"
        filesystem.publish(
            self.spark, f"{self.path}/commits/{commit_no}.json", manifest, staging_path
        )
        return Snapshot(
            self.spark, self.path, base.commit_no + 1, tables, base.settings
        )

    def _write(self, tables: TableDataFrames, commit_dir: str) -> None:
        """Write the tables as concurrent jobs, so that small tables don't leave the cluster idle."""

        def write_table(table: Table) -> None:
            table.write(tables[table], f"{self.path}/{table.name}/{commit_dir}")

        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_table), table)
                for table in tables
            ]
        for future in futures:
            future.result()
