"""A versioned store of tables, by default the network tables, in a shared folder.

Readers must never see a table that mixes two loads, and a load stopped half
way must leave nothing visible.  Plain Parquet folders cannot be replaced
atomically, so every write goes to a new folder and a small manifest, written
last, says which folders make up the current snapshot::

    <root>/data/<run id>/<table>/          Parquet written by one run
    <root>/_manifests/v<version>/          JSON manifest rows of one version

Spark's output committer publishes a folder's files only when its job
commits, so a manifest version is visible either whole or not at all; a run
that stops before committing its manifest is never read.  A table may consist
of several folders (appended slices).  Old versions stay until
:meth:`SnapshotStore.clean_up` frees their storage.  One writer at a time is
assumed.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake.schema import NETWORK_SCHEMAS
from transitlake.sources.records import write_counted

MANIFEST_SCHEMA = ("version bigint, table_name string, paths array<string>, row_count bigint, "
                   "slices array<string>, run_id string")
RESULT_SCHEMA = "table_name string, row_count bigint"

_runs_here: dict[str, list["StoreRun"]] = {}
"""The runs that this process began, by store."""


def _delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder wherever Spark can write; nothing happens if it is gone."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] = NETWORK_SCHEMAS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    # -- reading ---------------------------------------------------------------------
    def manifest(self) -> dict:
        """The current version's manifest as {table: row}; empty for a new store.

        Manifests hold one row per table, so this is metadata, not data.  The
        files are listed by name and only the newest is opened."""
        try:
            files = self.spark.read.format("binaryFile").load(f"{self.root}/_manifests/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        newest = files.where(F.col("path").endswith(".json")).agg(F.max("path")).first()[0]
        if newest is None:
            return {}
        return {r["table_name"]: r for r in self.spark.read.schema(MANIFEST_SCHEMA).json(newest).collect()}

    def current(self) -> dict:
        """The current manifest; a folder that holds no snapshot is an error."""
        rows = self.manifest()
        if not rows:
            raise FileNotFoundError(f"no snapshot is stored in {self.root}")
        return rows

    def version(self) -> int:
        rows = self.manifest()
        return max((r["version"] for r in rows.values()), default=0)

    def read(self, table: str) -> DataFrame:
        return self._read(self.current(), table)

    def read_or_empty(self, table: str) -> DataFrame:
        """Like :meth:`read`, but without rows where nothing is stored yet."""
        return self._read(self.manifest(), table)

    def _read(self, rows: dict, table: str) -> DataFrame:
        if table not in rows or not rows[table]["paths"]:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*rows[table]["paths"])

    def tables(self) -> dict[str, DataFrame]:
        """All tables of one version, even while another load commits."""
        rows = self.current()
        return {name: self._read(rows, name) for name in self.schemas}

    # -- writing ---------------------------------------------------------------------
    def begin(self) -> "StoreRun":
        return StoreRun(self)

    def commit(self, run: "StoreRun", entries: dict, slices: list[str]) -> int:
        """Publish a new version whose tables are ``entries``
        ({table: (paths, row_count)}); returns the version number.

        The folder carries the run's id, so what a stopped commit left behind
        is never in the way of the next."""
        version = self.version() + 1
        run.manifest = f"{self.root}/_manifests/v{version:020d}-{run.run_id}"
        rows = [(version, name, list(paths), int(count), list(slices), run.run_id)
                for name, (paths, count) in entries.items()]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(run.manifest))
        return version

    def clean_up(self) -> dict[str, int]:
        """Free the storage of all runs that the current snapshot does not use,
        stopped ones included, and return the number of rows removed per table.

        Only folders that this process wrote itself are deleted.  Manifests go
        before the tables they name, and each table is either whole or gone
        from the count, so a clean-up that stops can simply run again."""
        rows = self.current()
        used = {path for row in rows.values() for path in row["paths"]}
        current = next(iter(rows.values()))["run_id"]
        removed = dict.fromkeys(self.schemas, 0)
        runs = _runs_here.get(self.root, [])
        for run in runs:
            if run.manifest and run.run_id != current:
                _delete_folder(self.spark, run.manifest)
                run.manifest = None
        for run in runs:
            for table, path in list(run.written.items()):
                if path not in used:
                    # a stopped job may have left no folder, and rows set aside belong to no table
                    if table in removed and _exists(self.spark, path):
                        removed[table] += self._read({table: {"paths": [path]}}, table).count()
                    run.discard(table)
            if not run.written:
                _delete_folder(self.spark, f"{self.root}/data/{run.run_id}")
        _runs_here[self.root] = [run for run in runs if run.written or run.manifest]
        return removed


class StoreRun:
    """The folders written by one load; invisible until committed."""

    def __init__(self, store: SnapshotStore):
        self.store = store
        stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self.run_id = f"{stamp}-{uuid.uuid4().hex[:12]}"
        self.written: dict[str, str] = {}
        self.manifest: str | None = None
        _runs_here.setdefault(store.root, []).append(self)

    def path(self, table: str) -> str:
        return f"{self.store.root}/data/{self.run_id}/{table}"

    def write(self, table: str, df: DataFrame, sort_by: list[str] | None = None) -> tuple[str, int]:
        """Write one table into this run's folder; returns (path, rows written).

        With ``sort_by`` each file holds its own range of those columns, so a
        lookup by them opens few files."""
        path = self.path(table)
        self.written[table] = path
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.store.schemas[table].fields])
        if sort_by:
            out = out.orderBy(*sort_by)
        return path, write_counted(out, path)

    def write_parts(self, df: DataFrame, column: str, tables: list[str],
                    sort_by: list[str] | None = None) -> dict[str, tuple[list[str], int]]:
        """Write several tables with one job; ``column`` holds the table of each row.

        Rows stay in the partitions they are dealt to, sorted by ``sort_by`` in each.
        Returns the paths and number of rows per table; one without rows has no path."""
        folder = self.path(f"{tables[0]}-parts")
        paths = {table: f"{folder}/{column}={table}" for table in tables}
        self.written |= paths
        observation = Observation()
        counts = [F.count_if(F.col(column) == table).alias(table) for table in tables]
        (df.observe(observation, *counts).sortWithinPartitions(column, *(sort_by or []))
         .write.mode("errorifexists").partitionBy(column).parquet(folder))
        found = {table: int(observation.get[table]) for table in tables}
        for table in tables:
            if not found[table]:
                del self.written[table]
        return {table: ([paths[table]] if found[table] else [], found[table]) for table in tables}

    def discard(self, table: str) -> None:
        """Delete what this run wrote of a table."""
        _delete_folder(self.store.spark, self.written[table])
        del self.written[table]
