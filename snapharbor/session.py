"""Session construction and shared scratch locations.

Jobs that cut lineage or keep stream state write under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting (tests, a laptop)
gets a private folder created here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.speculation": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "snapharbor",
                  extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session configured the way the jobs expect: UTC, AQE on, no UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the context). Only when
    neither is set and the master is local, a fresh private folder is made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="snapharbor-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the checkpoint folder and continue from the written copy: reused
    intermediates are computed once and lineage is cut, so a lost executor does not trigger a
    recomputation of everything before this point."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, purpose: str):
    """``df`` written once as Parquet under the checkpoint folder and read back. Like ``materialize``,
    but later steps read only the columns and row groups they need, and other jobs can read the table."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
