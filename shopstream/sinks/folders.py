"""Names and removal of folders on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str) -> tuple:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def numbered(spark: SparkSession, path: str, key: str) -> list[int]:
    """Numbers of the folders ``<key>=<number>`` in ``path``, ascending; none if there is no such path."""
    files, target = _open(spark, path)
    if not files.exists(target):
        return []
    names = [status.getPath().getName() for status in files.listStatus(target)]
    return sorted(int(name[len(key) + 1:]) for name in names if name.startswith(f"{key}="))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended: its marker comes last, in one step."""
    files, target = _open(spark, f"{path}/_SUCCESS")
    return files.exists(target)


def remove(spark: SparkSession, path: str) -> None:
    files, target = _open(spark, path)
    files.delete(target, True)
