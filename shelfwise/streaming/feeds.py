"""Streaming sources and per-run state folders shared by the streaming jobs.

A streaming job keeps its state as ordinary Parquet tables under one run
folder inside the cluster's checkpoint folder: the stream checkpoint, and
one sub-folder per micro-batch for every table the batch changes. A batch
reads the tables of the previous batch and writes only its own folder, so a
batch replayed after a failure overwrites exactly what it wrote before.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import schema
from shelfwise.session import checkpoint_root
from shelfwise.sources.tables import table_path


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """Folder for one streaming run under the checkpoint folder; reuse ``run_id`` to resume a run."""
    return f"{checkpoint_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def read_feed_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """A table of the folder as a streaming source with its declared schema.

    A table stored as a folder of part files streams file by file; a table
    stored as one file streams from its parent folder filtered to that file.
    """
    path = table_path(tables_dir, name)
    files = spark.read.schema(schema(name)).parquet(path).inputFiles()
    reader = spark.readStream.schema(schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)
    return reader.parquet(path)


def batch_path(folder: str, table: str, batch_id: int) -> str:
    return f"{folder}/{table}/batch_id={batch_id}"


def read_batches(spark: SparkSession, folder: str, table: str, ddl: str) -> DataFrame:
    """Every batch folder of an appended table (empty when no batch has written yet)."""
    path = f"{folder}/{table}"
    if last_batch_id(spark, folder, table) is None:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(path)


def read_state(spark: SparkSession, folder: str, table: str, batch_id: int, initial: DataFrame) -> DataFrame:
    """A table rewritten per batch, as left by the batch before ``batch_id`` (``initial`` before any)."""
    if batch_id == 0:
        return initial
    return spark.read.schema(initial.schema).parquet(batch_path(folder, table, batch_id - 1))


def last_batch_id(spark: SparkSession, folder: str, table: str) -> int | None:
    """Largest batch id written for a per-batch table, or None when none was written."""
    try:
        row = spark.read.parquet(f"{folder}/{table}").agg(F.max("batch_id").alias("b")).collect()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row["b"]


def latest_state(spark: SparkSession, folder: str, table: str, initial: DataFrame) -> DataFrame:
    """A table rewritten per batch, as left by the last finished batch."""
    last = last_batch_id(spark, folder, table)
    if last is None:
        return initial
    return spark.read.schema(initial.schema).parquet(batch_path(folder, table, last))
