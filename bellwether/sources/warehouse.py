"""Atomic updates to plain Parquet tables using immutable folders and a commit log.

Parquet has no MERGE or atomic overwrite. A job therefore writes its changes to new folders with Spark's native
writer, then publishes a small versioned manifest that lists the current folders of every table and the job's
progress. Readers use the latest manifest, so a failed job leaves only unreferenced folders.
Only one writer is supported at a time; a concurrent writer fails on commit.

Small updates to a large table are appended to a separate patch table and merged on read.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod
from pyspark.sql.types import StructType

from bellwether.session import (
    MAX_BROADCAST_ROWS,
    repartition_for_write,
    shuffle_partitions,
    sort_for_write,
)
from bellwether.sources import catalog
from bellwether.sources.files import Folder
from bellwether.sources.tables import empty_frame

BYTES_PER_BUCKET = 64 << 30
MAX_BUCKETS = 1024

# Maps each partition of a table to the IDs of the writes that contain its rows.
Partitions = dict[str, list[str]]

# Progress key for the mapping of catalog names to tables. Each commit keeps these catalog entries up to date.
FOLLOWERS = "followers"


class ConcurrentWriteError(RuntimeError):
    """Another job committed after this transaction began. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Table:
    """A stored table, partitioned by `period` (a SQL expression) and, if `bucketed`, by a hash of `series_id`.

    Both must be derived from `key`, so that all versions of a row belong to the same partition. `patch_notes`
    declares extra patch columns that hold metadata about the row being replaced.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    period: str = "'all'"
    bucketed: bool = True
    patch_notes: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @cached_property
    def patches(self) -> "Table":
        """The patch table of newer row versions. `patch` is the commit version that wrote each row."""
        schema = ", ".join(
            [self.schema, "patch long", "is_deleted boolean", *self.patch_notes]
        )
        return Table(
            f"{self.name}_patches", schema, self.key, self.period, self.bucketed
        )

    @property
    def _slot_sql(self) -> str:
        return f"pmod(xxhash64({', '.join(self.key[:-1] or self.key)}), {MAX_BROADCAST_ROWS})"

    def near_sql(self, join_type: str, rows: str, keys: str) -> str:
        """Build a join that selects the `rows` that may match `keys` (`SEMI`) or cannot match them (`ANTI`).

        A row may match if its last key column, such as a date, is within the min/max range of `keys` for its series.
        Series are hashed into a fixed number of slots, so the ranges can be broadcast at any table size and `rows`
        is never shuffled.
        """
        range_column = self.key[-1]
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in self.key)
        # Spark infers null checks for the semi join only. Making them explicit lets both joins reuse one broadcast.
        return f"""
            SELECT /*+ BROADCAST(spans) */ * FROM {rows} {join_type} JOIN (
                SELECT * FROM (SELECT {self._slot_sql} AS span_slot, min({range_column}) AS span_start, max({range_column}) AS span_end
                               FROM {keys} GROUP BY ALL)
                WHERE span_slot IS NOT NULL AND span_start IS NOT NULL AND span_end IS NOT NULL) AS spans
            ON {self._slot_sql} = span_slot AND {range_column} >= span_start AND {range_column} <= span_end AND {key_not_null}"""

    @property
    def patched_sql(self) -> str:
        """The merge-on-read query over `{base}` and `{patches}`. A key's latest patch replaces all its earlier rows.

        Only the patches and the base rows in their key ranges are shuffled, in a single repartition by series.
        """
        columns, key, series = (
            ", ".join(names)
            for names in (self.columns, self.key, self.key[:-1] or self.key)
        )
        candidates, unaffected = (
            self.near_sql(join_type, "{base}", "{patches}")
            for join_type in ("SEMI", "ANTI")
        )
        return f"""
            SELECT {columns} FROM ({unaffected})
            UNION ALL
            SELECT {columns}
            FROM (SELECT *, rank() OVER (PARTITION BY {key} ORDER BY patch DESC) AS age
                  FROM (SELECT /*+ REPARTITION({series}) */ *
                        FROM (SELECT {columns}, 0 AS patch, false AS is_deleted FROM ({candidates})
                              UNION ALL
                              SELECT {columns}, patch, is_deleted FROM {{patches}})))
            WHERE age = 1 AND NOT is_deleted"""


def compute_bucket_count(size_in_bytes: int) -> int:
    """Return a power-of-two bucket count that limits how much of a table a job on a few series must scan."""
    buckets = 1
    while buckets < MAX_BUCKETS and buckets * BYTES_PER_BUCKET < size_in_bytes:
        buckets *= 2
    return buckets


def _commit_name(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _period(partition: str) -> str:
    return partition.rpartition("-")[0]


def _folders(partitions: Partitions) -> list[str]:
    return [
        f"{write_id}/part={name}"
        for name, write_ids in sorted(partitions.items())
        for write_id in write_ids
    ]


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables as of one commit."""

    spark: SparkSession
    root: Folder
    version: int
    series_buckets: int
    tables: dict[str, Partitions]
    progress: dict[str, Any]

    def has(self, table: Table) -> bool:
        return table.name in self.tables or table.patches.name in self.tables

    def partitions(self, table: Table) -> Partitions:
        return self.tables.get(table.name, {})

    def writes(self, table: Table) -> list[str]:
        """Return the IDs of the writes that make up the table, excluding patches."""
        return sorted(
            {
                write_id
                for write_ids in self.partitions(table).values()
                for write_id in write_ids
            }
        )

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given `partitions`, with patches applied. An unwritten table is empty."""
        base = self.read_base(table, partitions)
        if not self._paths(table.patches, partitions):
            return base
        return self.spark.sql(
            table.patched_sql,
            base=base,
            patches=self.read_base(table.patches, partitions),
        )

    def read_history(
        self, table: Table, keys: DataFrame, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all row versions in the key ranges of `keys`, with `is_deleted` and `patch` (0 for base rows).

        The result may include other keys that fall within those ranges.
        """
        base = self.read_base(table, partitions).withColumns(
            {"patch": lit(0), "is_deleted": lit(False)}
        )
        versions = base.union(
            self.read_base(table.patches, partitions).select(base.columns)
        )
        return self.spark.sql(
            table.near_sql("SEMI", "{rows}", "{keys}"), rows=versions, keys=keys
        )

    def read_base(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the table without applying its patches."""
        if not (paths := self._paths(table, partitions)):
            return empty_frame(self.spark, table.schema)
        return (
            self.spark.read.schema(table.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def _paths(self, table: Table, partitions: Iterable[str] | None) -> list[str]:
        stored = self.partitions(table)
        selected = (
            stored
            if partitions is None
            else {name: stored[name] for name in partitions if name in stored}
        )
        return [self.root / f"{table.name}/{folder}" for folder in _folders(selected)]

    def _location(self, table: Table) -> str:
        write_ids = self.writes(table) or ["empty"]
        return self.root / f"{table.name}/" + (
            write_ids[0] if len(write_ids) == 1 else "{" + ",".join(write_ids) + "}"
        )

    def publish(self, table: Table, name: str) -> None:
        """Register a table in the catalog under the quoted `name`, as a view if it has patches.

        Catalog entries point to entire writes, so do not use this for tables with individually rewritten partitions.
        """
        if not self.partitions(table.patches):
            catalog.publish_table(self.spark, name, table.schema, self._location(table))
            return
        names = {suffix: f"{name[:-1]}_{suffix}`" for suffix in ("base", "patches")}
        for source, source_name in zip((table, table.patches), names.values()):
            catalog.publish_table(
                self.spark, source_name, source.schema, self._location(source)
            )
        catalog.publish_view(self.spark, name, table.patched_sql.format(**names))

    def partition_of(self, table: Table) -> Column:
        """Return an expression for a row's partition name. Buckets use the same hash as Spark's shuffle."""
        bucket = (
            pmod(F.hash("series_id"), lit(self.series_buckets))
            if table.bucketed
            else lit(0)
        )
        return concat_ws("-", expr(table.period).cast("string"), bucket.cast("string"))

    def partitions_near(self, table: Table, df: DataFrame) -> list[str]:
        """Return the names of partitions that may contain the keys in `df`, at most one per period and bucket."""
        stored = self.partitions(table)
        # Partition pruning requires a scan of `df`, which is only worthwhile if there are partitions to skip.
        if len(stored) < 2:
            return list(stored)
        return [
            name for (name,) in df.select(self.partition_of(table)).distinct().collect()
        ]

    def partitions_from(self, table: Table, df: DataFrame) -> list[str]:
        """Return the partitions from the earliest period in `df` onwards."""
        min_period = min(map(_period, self.partitions_near(table, df)), default=None)
        return [
            name
            for name in self.partitions(table)
            if min_period is not None and _period(name) >= min_period
        ]

    def read_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the partitions that may contain the keys in `df`."""
        return self.read(table, self.partitions_near(table, df))


class Warehouse:
    """The tables under one root folder. `series_buckets` cannot change after the first commit."""

    def __init__(self, spark: SparkSession, root: str, series_buckets: int = 1):
        self.spark = spark
        self.root = Folder(spark, root)
        self._series_buckets = series_buckets

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Version 0 is the empty warehouse."""
        name = self.root.last("_commits/[0-9]*.json")
        if name is None:
            return Snapshot(self.spark, self.root, 0, self._series_buckets, {}, {})
        return Snapshot(self.spark, self.root, **json.loads(self.root.read_text(name)))

    def exists(self) -> bool:
        """Return whether the warehouse has at least one commit."""
        return self.snapshot().version > 0

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> "Transaction":
        return Transaction(self)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df` in its own transaction."""
        transaction = self.begin()
        transaction.replace(table, df)
        transaction.commit()

    def compact(self, table: Table) -> None:
        """Merge a table's patches and compact the small files left by appends. This rewrites the entire table."""
        transaction = self.begin()
        transaction.replace(table, transaction.base.read(table))
        transaction.commit()


class Transaction:
    """An atomic set of changes to any number of tables, visible only through `staged` until `commit` is called.

    Different tables may be staged from different threads. Set `shuffled` to skip repartitioning on write when the
    input comes directly from a shuffle. For a bucketed table, that shuffle must be by `series_id`.
    """

    def __init__(self, warehouse: Warehouse):
        self.base = warehouse.snapshot()
        self.progress: dict[str, Any] = {}
        self._changed: dict[str, Partitions] = {}
        self._tables: dict[str, Table] = {}

    @property
    def staged(self) -> Snapshot:
        return dataclasses.replace(self.base, tables=self.base.tables | self._changed)

    def replace(self, table: Table, df: DataFrame, shuffled: bool = False) -> None:
        self._stage(table, {}, df, shuffled)
        if self.staged.partitions(table.patches):
            self._changed[table.patches.name] = {}

    def patch(self, table: Table, df: DataFrame, shuffled: bool = False) -> None:
        """Upsert `df` by key, deleting the keys flagged `is_deleted`. Only the patch rows are written."""
        is_deleted = col("is_deleted") if "is_deleted" in df.columns else lit(False)
        patch_columns = {
            "patch": lit(self.base.version + 1).cast("long"),
            "is_deleted": is_deleted,
        }
        self.append(table.patches, df.withColumns(patch_columns), shuffled)
        self._tables[table.name] = table

    def append(self, table: Table, df: DataFrame, shuffled: bool = False) -> None:
        self._stage(table, self.staged.partitions(table), df, shuffled)

    def rewrite(
        self,
        table: Table,
        partitions: Iterable[str],
        update_fn: Callable[[DataFrame], DataFrame],
        shuffled: bool = False,
    ) -> None:
        """Overwrite `partitions` with `update_fn` applied to their rows. Other partitions are not read or written."""
        affected = set(partitions)
        retained = {
            name: write_ids
            for name, write_ids in self.staged.partitions(table).items()
            if name not in affected
        }
        self._stage(
            table, retained, update_fn(self.staged.read(table, affected)), shuffled
        )

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(stored, changes)`."""
        self.rewrite(
            table,
            self.staged.partitions_near(table, changes),
            lambda stored: merge_fn(stored, changes),
        )

    def _stage(
        self, table: Table, retained: Partitions, df: DataFrame, shuffled: bool
    ) -> None:
        base, write_id = self.base, uuid.uuid4().hex[:16]
        folder = f"{table.name}/{write_id}"
        df = df.select(*table.columns, base.partition_of(table).alias("part"))
        buckets = base.series_buckets if table.bucketed else 1
        one_bucket_per_task = shuffled and shuffle_partitions(base.spark) % buckets == 0
        if not one_bucket_per_task:
            # Rows that differ only in the last key column, such as a series' dates, compress best in one file.
            df = repartition_for_write(df, "part", table.key[:-1] or table.key)
        # Measurements have high cardinality, so dictionary encoding slows the write without reducing file size.
        write_options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name, dtype in df.dtypes
            if dtype == "double"
        }
        writer = sort_for_write(df, "part", table.key).write.options(**write_options)
        writer.partitionBy("part").parquet(base.root / folder)
        written = [
            name.rpartition("=")[2] for name in base.root.subfolders(f"{folder}/part=*")
        ]
        self._changed[table.name] = retained | {
            name: [*retained.get(name, []), write_id] for name in written
        }
        self._tables[table.name] = table

    def commit(self) -> None:
        """Commit the staged tables and `progress`, then refresh the catalog entries that track those tables."""
        staged = self.staged
        progress = self.base.progress | self.progress
        version = staged.version + 1
        manifest = {
            "version": version,
            "series_buckets": staged.series_buckets,
            "tables": staged.tables,
            "progress": progress,
        }
        if not staged.root.publish_text(_commit_name(version), json.dumps(manifest)):
            raise ConcurrentWriteError(
                f"another job has committed to {staged.root.path} meanwhile"
            )
        for name, table in progress.get(FOLLOWERS, {}).items():
            if table in self._tables and staged.spark.catalog.tableExists(name):
                staged.publish(self._tables[table], name)
