"""State tables that jobs change run by run.

A run never overwrites what it reads. It writes its tables to a folder of its own under the runs folder, and then
adds one row to the list of completed runs. Readers only see completed runs: the latest version of a table that
runs replace, and the starting table with all additions of a table that runs append to. What a run read must still be
current when it completes, so runs follow each other in the order in which they complete, whatever times they act at.
A run that was interrupted can be repeated under the same time, and one that completed is not applied twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import schema
from shelfwise.sources.tables import Tables, table_path, write_table

COMPLETED = "number BIGINT, run_id STRING, finished_for TIMESTAMP, replaced ARRAY<STRING>, appended ARRAY<STRING>"


def completed_runs(spark: SparkSession, runs_dir: str) -> list[Row]:
    """A row for each completed run, in order of completion."""
    try:
        runs = spark.read.schema(COMPLETED).parquet(f"{runs_dir}/completed")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return runs.orderBy("number").collect()


class RunTables(Tables):
    """The tables of a folder as the completed runs left them: ``RunTables(spark, d, runs).warehouse_stock``."""

    def __init__(self, spark: SparkSession, folder: str, runs_dir: str):
        super().__init__(spark, folder)
        self.runs_dir = runs_dir.rstrip("/")
        self.completed = completed_runs(spark, self.runs_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("runs_dir", "completed"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]

    def optional(self, name: str) -> DataFrame:
        return getattr(self, name)

    def set(self, name: str, table: DataFrame) -> None:
        """Show another version of a table from now on."""
        self._cache[name] = table

    def _read(self, name: str) -> DataFrame:
        added: list[str] = []
        start = None
        for run in self.completed:
            if name in run["replaced"]:
                start, added = run["run_id"], []
            elif name in run["appended"]:
                added.append(run["run_id"])
        table = Tables(self.spark, self._run_folder(start) if start else self.folder).optional(name)
        if added:
            paths = [table_path(self._run_folder(run_id), name) for run_id in added]
            table = table.unionByName(self.spark.read.schema(schema(name)).parquet(*paths))
        return table

    def _run_folder(self, run_id: str) -> str:
        return f"{self.runs_dir}/{run_id}"


class Run:
    """One run of a job at a point in time, and the tables it writes."""

    def __init__(self, tables: RunTables, job: str, now: dt.datetime):
        self.tables, self.now = tables, now
        self.run_id = f"{job}-{now.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
        self.folder = f"{tables.runs_dir}/{self.run_id}"
        self.done = any(run["run_id"] == self.run_id for run in tables.completed)
        self._written: dict[str, list[str]] = {"replaced": [], "appended": []}

    def write(self, df: DataFrame, name: str, how: str = "report") -> DataFrame:
        """Write a table of the run and read it back. how: replaced or appended for state, else a report.

        The run's own tables show changed state at once, so a later step of the run builds on it.
        """
        if how not in self._written:
            return self.tables.spark.read.parquet(write_table(df, self.folder, name))
        before = self.tables.optional(name)
        columns = [F.col(field.name).cast(field.dataType) for field in self._columns(name)]
        written = self.tables.spark.read.parquet(write_table(df.select(*columns), self.folder, name))
        self._written[how].append(name)
        self.tables.set(name, written if how == "replaced" else before.unionByName(written))
        return written

    def _columns(self, name: str) -> list:
        return self.tables.spark.createDataFrame([], schema(name)).schema.fields

    def finish(self) -> str:
        """Make the run's tables the current state; returns its folder.

        Fails if another run completed since this one began, as its changes would be lost. Repeat the run then. Two runs
        that complete in the same instant can both pass this check, so let one at a time change the same tables.
        """
        before = self.tables.completed
        if completed_runs(self.tables.spark, self.tables.runs_dir) != before:
            raise RuntimeError(f"another run completed since {self.run_id} began; repeat it")
        row = (before[-1]["number"] + 1 if before else 1, self.run_id, self.now, self._written["replaced"], self._written["appended"])
        done = self.tables.spark.createDataFrame([row], COMPLETED)
        done.coalesce(1).write.mode("append").parquet(f"{self.tables.runs_dir}/completed")
        return self.folder
