"""Loading the project's Parquet tables, each one file or a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(data_dir: str, name: str) -> str:
    """A pattern for all files of a table, for streams: be the table one file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Column selection is left to the caller: the plan's projection reaches
    the Parquet scan, so only the columns a job uses are read.
    """
    return spark.read.parquet(table_path(data_dir, name))
