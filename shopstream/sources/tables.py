"""Stored tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def single_file_glob(path: str) -> str:
    """A glob matching exactly the file ``path``; a file stream source needs a
    folder or a glob rather than a plain file name."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
