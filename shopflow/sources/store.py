"""Layered table store: bronze, silver, gold and ops tables as Parquet.

Tables live under one shared root as ``<root>/<layer>/<table>`` and are
registered in the session catalog as ``<layer>.<table>`` (an optional
prefix keeps several stores apart in one session). Without an explicit
root, every store with the same prefix uses the same warehouse under the
work folder.

A table, or a partition of one, has two folders. A write goes to the one
that is not in use, and the catalog points to it only once it is complete: a
write that fails leaves the rows as they were, frames read before the last
write stay valid, and no more than one old copy is kept.
"""

from __future__ import annotations

import datetime as dt
import threading
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopflow.session import path_exists, stable_dir, write_files

LAYERS = ("bronze", "silver", "gold", "ops")


VERSIONS = ("a", "b")


class Written(NamedTuple):
    """What a write did: a scan of the table, its new rows, the tables they come from, and when."""
    table: DataFrame
    rows: int
    sources: list[str]
    at: dt.datetime


class LayerStore:
    def __init__(self, spark: SparkSession, root: str | None = None, db_prefix: str = ""):
        self.spark = spark
        # One warehouse per catalog prefix: writing a table replaces it in place.
        self.root = (root or stable_dir(spark, "warehouse", db_prefix)).rstrip("/")
        self.db_prefix = db_prefix
        # Catalog changes are serialised; the data writes themselves run in parallel.
        self._catalog_lock = threading.Lock()

    def database(self, layer: str) -> str:
        return f"{self.db_prefix}{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def _ensure_db(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}`")

    def _point(self, layer: str, name: str, df: DataFrame, path: str, partition: str | None = None) -> None:
        """Let the catalog table read ``path``, keeping its comments while its columns stay the same.

        A partitioned table that is new to the catalog gets the complete partitions found under ``path``.
        """
        with self._catalog_lock:
            self._ensure_db(layer)
            table = self.qualified(layer, name)
            columns = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
            if self.exists(layer, name):
                if [(f.name, f.dataType.simpleString()) for f in self.spark.table(table).schema.fields] == columns:
                    if not partition:
                        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                    self.spark.catalog.refreshTable(table)
                    return
                self.spark.sql(f"DROP TABLE {table}")  # the files are external and stay
            ddl = ", ".join(f"`{n}` {kind}" for n, kind in columns)
            parts = f"PARTITIONED BY (`{partition}`) " if partition else ""
            self.spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet {parts}LOCATION '{path}'")
            for folder in self._folders(path) if partition else []:
                version = self._current(f"{path}/{folder}")
                if version:
                    self._point_partition(table, partition, folder.split("=", 1)[1], f"{path}/{folder}/{version}")

    def _point_partition(self, table: str, column: str, value: str, path: str) -> None:
        part = f"PARTITION (`{column}` = '{value}')"
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(table)

    def _status(self, path: str) -> dict[str, int]:
        """Name and time of change of everything in a folder."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return {s.getPath().getName(): s.getModificationTime() for s in files.listStatus(place)} \
            if files.exists(place) else {}

    def _folders(self, path: str) -> list[str]:
        return [name for name in self._status(path) if "=" in name]

    def _current(self, path: str) -> str | None:
        """The version that was completed last; an unfinished one has no success marker."""
        done = {v: self._status(f"{path}/{v}").get("_SUCCESS") for v in VERSIONS}
        done = {version: time for version, time in done.items() if time}
        return max(done, key=done.get) if done else None

    def _write_version(self, df: DataFrame, path: str, used: str | None) -> str:
        """Write to the folder that is not ``used``; return its path."""
        in_use = (used or self._current(path) or "").rsplit("/", 1)[-1]
        version = VERSIONS[1] if in_use == VERSIONS[0] else VERSIONS[0]
        write_files(df, f"{path}/{version}", "overwrite")
        return f"{path}/{version}"

    def _location(self, layer: str, name: str, partition: tuple[str, str] | None = None) -> str | None:
        """The folder that the catalog table, or its partition, reads now."""
        if not self.exists(layer, name):
            return None
        table = self.qualified(layer, name)
        if partition:
            column, value = partition
            if not self.spark.sql(f"SHOW PARTITIONS {table} PARTITION (`{column}` = '{value}')").take(1):
                return None
            table += f" PARTITION (`{column}` = '{value}')"
        rows = self.spark.sql(f"DESCRIBE EXTENDED {table}").where("trim(col_name) = 'Location'").collect()
        return rows[0].data_type if rows else None

    LOADED_MARKERS = "_loaded"

    def _invalidate_markers(self) -> None:
        """Any write makes earlier 'this load is complete' markers stale."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.LOADED_MARKERS}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)

    def mark_loaded(self, key: str) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.LOADED_MARKERS}/{key}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(
            path, True).close()

    def is_loaded(self, key: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{self.LOADED_MARKERS}/{key}")

    def write_snapshot(self, df: DataFrame, layer: str, name: str,
                       describes_load: bool = False) -> DataFrame:
        """Replace a table in full; return a scan of what was written.

        ``describes_load`` marks metadata about the loaded tables (registries,
        snapshots), which leaves a completed load's marker in place.
        """
        if not describes_load:
            self._invalidate_markers()
        path = self._write_version(df, self.path(layer, name), self._location(layer, name))
        self._point(layer, name, df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_partition(self, df: DataFrame, layer: str, name: str, column: str, value: str) -> DataFrame:
        """Replace the partition ``column`` = ``value`` by ``df``, which may be empty; others stay."""
        self._invalidate_markers()
        rows = df.drop(column)
        whole = rows.withColumn(column, F.lit(value))
        self._point(layer, name, whole, self.path(layer, name), column)
        path = self._write_version(rows, f"{self.path(layer, name)}/{column}={value}",
                                   self._location(layer, name, (column, value)))
        with self._catalog_lock:
            self._point_partition(self.qualified(layer, name), column, value, path)
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        self._invalidate_markers()
        path = self.path(layer, name)
        write_files(df, path, "append")
        self._point(layer, name, df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_counted(self, df: DataFrame, layer: str, name: str,
                      partition: tuple[str, str] | None = None, sources: list[str] | None = None) -> Written:
        """Replace a table, or one (column, value) partition, and tell what was written.

        Rows are counted as they are written. Sources are the layered tables that
        the optimized plan still reads, so a table that can't change the rows isn't one.
        A caller that has persisted a part of the plan gives those found before that.
        """
        sources = self.sources_of(df) if sources is None else sources
        obs = Observation(f"rows_{layer}_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        table = self.write_partition(observed, layer, name, *partition) if partition \
            else self.write_snapshot(observed, layer, name)
        return Written(table, int(obs.get.get("rows", 0) or 0), sources, dt.datetime.now())

    def sources_of(self, df: DataFrame) -> list[str]:
        """``layer.table`` of each table of this store that the plan of ``df`` reads."""
        layers = {self.database(layer): layer for layer in LAYERS}
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        found = set()
        for i in range(leaves.size()):
            leaf = leaves.apply(i)
            if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.catalogTable().isDefined():
                table = leaf.catalogTable().get().identifier()
                layer = layers.get(table.database().get()) if table.database().isDefined() else None
                if layer:
                    found.add(f"{layer}.{table.table()}")
        return sorted(found)

    def tables(self, layer: str) -> list[str]:
        if not self.spark.catalog.databaseExists(self.database(layer)):
            return []
        return sorted(t.name for t in self.spark.catalog.listTables(self.database(layer)))

    def read(self, layer: str, name: str) -> DataFrame:
        """The table as it stands now."""
        return self.spark.table(self.qualified(layer, name))

    def reopen(self, layer: str, name: str, partition: str) -> bool:
        """Whether a partitioned table is there; one that an earlier session wrote is registered again."""
        path = self.path(layer, name)
        for folder in [] if self.exists(layer, name) else self._folders(path):
            version = self._current(f"{path}/{folder}")
            if version:
                rows = self.spark.read.parquet(f"{path}/{folder}/{version}")
                self._point(layer, name, rows.withColumn(partition, F.lit("")), path, partition)
                break
        return self.exists(layer, name)

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")
