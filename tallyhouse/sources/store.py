"""A Parquet table store with atomic multi-table commits.

Data files are immutable. A load writes its rows to new directories, ``<root>/<table>/<random name>``, validates
them, and commits the next numbered manifest under ``<root>/_loads``, which lists every table's directories.
Readers use the latest manifest, so a load that fails or is killed leaves the previous version readable.

Upserts are merge-on-read. Inserts are appended, and updates are written as change files, which readers
apply to the base rows until the table is compacted.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import enforce_constraints
from tallyhouse.operators.dedupe import keep_last
from tallyhouse.operators.joins import fits_broadcast, split_by_keys
from tallyhouse.operators.upsert import INSERT, UNCHANGED
from tallyhouse.runtime import files
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import BULK_CODEC, new_scratch_path, scratch_scope
from tallyhouse.schemas import Table, ddl

log = logging.getLogger(__name__)

# Tiered compaction: this many appended directories are merged into one, and likewise at each higher tier, so that
# a streaming table has few directories while each row is rewritten only a few times.
FOLDERS_PER_MERGE = 16

_CHANGE_COLUMNS = {"_change_no": "int", "_deleted": "boolean"}
_ROW_COUNTS = Table("row_counts", {"table_name": "string", "total_rows": "bigint"})


@dataclass
class _ManifestEntry:
    """Manifest metadata for one table: its base and change directories, and the number of writes to each list."""

    columns: dict[str, str]
    identity: list[str]
    rows: list[str]
    changes: list[str] = field(default_factory=list)
    row_writes: int = 0
    change_writes: int = 0
    has_deletions: bool = False


class Snapshot:
    """A view of a store's tables at one version, isolated from later loads.

    ``marks`` holds job bookmarks, such as the last batch loaded, which are committed together with the data.
    """

    def __init__(self, store: Store, version: int, manifest: Mapping):
        self.spark = store.spark
        self.version = version
        self.marks = dict(manifest.get("marks", {}))
        self._root = store.root
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    @property
    def table_names(self) -> list[str]:
        """The names of all tables, sorted."""
        return sorted(self._tables)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table. A declared table that was never written is empty; an unknown name raises ``KeyError``."""
        if isinstance(table, Table):
            return (
                self.read(table.name)
                if table.name in self._tables
                else table.empty(self.spark)
            )
        if table not in self._tables:
            raise KeyError(f"{self._root} has no table {table}.")
        entry = self._tables[table]
        df = self._scan(entry.columns, entry.rows)
        if not entry.changes:
            return df
        changes_df = self._scan({**entry.columns, **_CHANGE_COLUMNS}, entry.changes)
        base_df = df.withColumn("_change_no", F.lit(-1))
        changed_keys = changes_df.select(*entry.identity)
        if fits_broadcast(changed_keys):
            unchanged_df = base_df.join(
                F.broadcast(changed_keys), entry.identity, "anti"
            )
            versions_df = changes_df
        else:
            matched_df, unchanged_df = split_by_keys(
                base_df, changed_keys, entry.identity
            )
            versions_df = matched_df.unionByName(changes_df, allowMissingColumns=True)
        latest_df = unchanged_df.unionByName(
            keep_last(versions_df, entry.identity, "_change_no"),
            allowMissingColumns=True,
        )
        return (
            latest_df.filter("_deleted IS NOT TRUE")
            if entry.has_deletions
            else latest_df
        ).select(*entry.columns)

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.table_names:
            self.read(name).createOrReplaceTempView(name)

    def row_counts(self) -> DataFrame:
        """Count the rows of every table, as ``table_name`` and ``total_rows``."""
        counts = (
            self.read(name).agg(
                F.lit(name).alias("table_name"), F.count("*").alias("total_rows")
            )
            for name in self.table_names
        )
        return reduce(DataFrame.union, counts, _ROW_COUNTS.empty(self.spark))

    def _scan(self, columns: Mapping[str, str], folders: list[str]) -> DataFrame:
        paths = (f"{self._root}/{folder}" for folder in folders)
        return self.spark.read.schema(ddl(columns)).parquet(*paths)


class Load(Snapshot):
    """An open write transaction. It reads its own writes, which are invisible to others until it commits.

    Every write is validated against the table's not-null and uniqueness constraints. Different tables may be
    written from different threads.
    """

    def ensure(self, table: Table, initial_df: DataFrame | None = None) -> None:
        """Create the table with its declared schema if it does not exist, either empty or from ``initial_df``."""
        if table.name not in self._tables:
            self.replace(
                table, table.empty(self.spark) if initial_df is None else initial_df
            )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        folder = self._write(table.name, table.conform(df))
        enforce_constraints(table, self._scan(table.columns, [folder]))
        self._tables[table.name] = _ManifestEntry(
            dict(table.columns), table.identity, [folder]
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting existing data. Their keys must never have existed in the table."""
        if table.name not in self._tables:
            self.replace(table, df)
            return
        folder = self._write(table.name, table.conform(df))
        enforce_constraints(
            table, self._scan(table.columns, [folder]), self.read(table)
        )
        self._add_rows(table.name, folder)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        is_new: Column | None = None,
        is_deleted: Column | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key and preserve existing surrogate keys.

        Only these rows are written. ``is_new`` flags keys that never existed in the table, which add no
        merge-on-read cost. ``is_deleted`` flags tombstones, which delete their key from the table.
        """
        insert_flag, delete_flag = (
            F.lit(False) if flag is None else flag.eqNullSafe(True)
            for flag in (is_new, is_deleted)
        )
        if table.name not in self._tables:
            self.replace(table, df.filter(~delete_flag))
            return
        entry = self._tables[table.name]
        flagged_df = df.withColumns(
            {
                "_change_no": F.lit(entry.change_writes),
                "_deleted": delete_flag,
                "_new": insert_flag,
            }
        )
        change_schema = Table(
            table.name, {**table.columns, **_CHANGE_COLUMNS, "_new": "boolean"}
        )
        folder = self._write(
            table.name, change_schema.conform(flagged_df), partition_by="_new"
        )
        written_df = self._scan(change_schema.columns, [folder])
        existing_df = self.read(table) if table.surrogate else None
        enforce_constraints(
            table, written_df, existing_df, replaced=written_df.filter(~F.col("_new"))
        )

        entry.has_deletions |= is_deleted is not None
        for partition_dir, register in (
            (f"{folder}/_new=true", self._add_rows),
            (f"{folder}/_new=false", self._add_changes),
        ):
            if files.exists(self.spark, f"{self._root}/{partition_dir}"):
                register(table.name, partition_dir)

    def write_merge(self, table: Table, merged_df: DataFrame) -> DataFrame:
        """Upsert the new and changed rows of a ``merge`` result, and return the full result."""
        changed_df = merged_df.filter(F.col("action") != UNCHANGED)
        self.upsert(
            table.with_generated_ids(), changed_df, is_new=F.col("action") == INSERT
        )
        return merged_df

    def compact(self, name: str) -> None:
        """Rewrite a table as one plain Parquet directory with all changes applied, unless already compacted."""
        entry = self._tables[name]
        if len(entry.rows) + len(entry.changes) > 1:
            self._tables[name] = _ManifestEntry(
                entry.columns, entry.identity, [self._write(name, self.read(name))]
            )

    def manifest(self) -> dict:
        """Build the manifest from the current tables and bookmarks."""
        return {
            "tables": {name: asdict(entry) for name, entry in self._tables.items()},
            "marks": self.marks,
        }

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self._root}/{folder}", partitionBy=partition_by, compression=BULK_CODEC
        )
        return folder

    def _add_rows(self, name: str, folder: str) -> None:
        entry = self._tables[name]
        entry.row_writes += 1
        entry.rows = self._merged(
            name,
            [*entry.rows, folder],
            entry.row_writes,
            partial(self._scan, entry.columns),
        )

    def _add_changes(self, name: str, folder: str) -> None:
        entry = self._tables[name]

        def read_latest_changes(folders: list[str]) -> DataFrame:
            return keep_last(
                self._scan({**entry.columns, **_CHANGE_COLUMNS}, folders),
                entry.identity,
                "_change_no",
            )

        entry.change_writes += 1
        entry.changes = self._merged(
            name, [*entry.changes, folder], entry.change_writes, read_latest_changes
        )

    def _merged(
        self,
        name: str,
        folders: list[str],
        write_count: int,
        read: Callable[[list[str]], DataFrame],
    ) -> list[str]:
        while write_count % FOLDERS_PER_MERGE == 0:
            folders = [
                *folders[:-FOLDERS_PER_MERGE],
                self._write(name, read(folders[-FOLDERS_PER_MERGE:])),
            ]
            write_count //= FOLDERS_PER_MERGE
        return folders


class Store:
    """The tables under one root directory. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Open an empty store in the shared checkpoint directory, for dry runs."""
        return cls(spark, new_scratch_path(spark, "store"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (starting from 1), or the latest by default."""
        version = self._latest_version() if version is None else version
        return Snapshot(self, version, self._manifest(version))

    def read(self, table: Table | str) -> DataFrame:
        """Read the latest version of one table. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(table)

    @contextmanager
    def load(self, from_scratch: bool = False) -> Iterator[Load]:
        """Open a transaction that commits unless the block raises. ``from_scratch`` starts with no tables.

        Raises ``FileExistsError`` if a concurrent load commits first. Intermediate tables created inside
        the block are removed on exit.
        """
        version = self._latest_version()
        load = Load(self, version + 1, {} if from_scratch else self._manifest(version))
        with scratch_scope(self.spark):
            yield load
            files.create_bytes(
                self.spark,
                self._manifest_path(load.version),
                json.dumps(load.manifest()).encode(),
            )
        log.info("published load %d of %s", load.version, self.root)

    def publish(self, results: Mapping[str, DataFrame]) -> Snapshot:
        """Replace the named tables in one transaction, writing each to its own directory."""
        with self.load() as load:
            write_tasks = (
                partial(load.replace, Table.like(name, df), df)
                for name, df in results.items()
            )
            run_concurrently(self.spark, *write_tasks)
        return self.snapshot(load.version)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_loads/{version:012d}.json"

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(files.read_bytes(self.spark, self._manifest_path(version)))
            if version
            else {}
        )

    def _latest_version(self) -> int:
        # Versions are contiguous, so exponential search needs few lookups even after a million micro-batches.
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
