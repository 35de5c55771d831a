"""Typed access to the state tables of one table folder.

A table named ``t`` lives at ``<folder>/t.parquet`` (a file or a folder of
part files). Reads use the declared schema, so Parquet column pruning and
filter pushdown apply to every scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one state table with its declared schema."""
    return spark.read.schema(schema(name)).parquet(table_path(folder, name))


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a table the jobs create themselves; empty when it does not exist yet."""
    try:
        df = read_table(spark, folder, name)
        df.schema  # resolve now so a missing path is detected here
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema(name))


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> str:
    """Write a table as Parquet and return its path."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


class Tables:
    """Lazy, cached readers for the tables of one folder: ``Tables(spark, d).skus``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def optional(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_optional_table(self.spark, self.folder, name)
        return self._cache[name]
