"""Intermediate tables in the cluster's shared checkpoint folder.

A written table cuts lineage, so a lost executor costs only the tasks that
were running, and it is compressed, unlike an RDD checkpoint.  The shuffle files
behind it go as soon as it is written.  The folders are deleted when the Python
process ends.
"""

from __future__ import annotations

import atexit

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from shopstream.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return the table read back."""
    spark = df.sparkSession
    path = run_folder(spark, label)
    atexit.register(_remove, spark, path)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``stored`` made; a stopped session leaves it."""
    try:
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    except (Py4JError, OSError, AttributeError):
        pass
