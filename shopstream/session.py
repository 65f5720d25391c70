"""Session settings and shared working folders.

All dates and months in this package are UTC, so every job pins the session
time zone.  Jobs that write intermediate tables or streaming checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir``; a fresh
local folder is only made when Spark runs in local mode and nothing is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Largest generated method HotSpot still compiles to native code.  Plans whose
# fused whole-stage method is larger run without whole-stage fusion instead
# of running interpreted (the message checks generate such a method).
JIT_METHOD_LIMIT = "8000"
_SPARK_DEFAULT_METHOD_LIMIT = "65535"


def ensure_utc(spark: SparkSession) -> None:
    """Prepare the session for the jobs.

    Pins the time zone to UTC (dates, months and parsing rely on it) and,
    unless configured otherwise, keeps generated methods small enough for
    the JIT compiler.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    limit = spark.conf.get("spark.sql.codegen.hugeMethodLimit", _SPARK_DEFAULT_METHOD_LIMIT)
    if limit == _SPARK_DEFAULT_METHOD_LIMIT:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", JIT_METHOD_LIMIT)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); in local mode a
    fresh folder is made and registered when it is missing.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and staged tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstream-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
