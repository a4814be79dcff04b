"""Shared pieces of the file-stream jobs.

What a stream has seen is kept as keyed state in Spark's state store, on disk and checkpointed, so no
batch reads earlier output to find out. No event is ever too late, so no watermark may drop state.

Each micro-batch writes its rows under ``{out}/batch_id={N}``. A batch replayed after a crash has the
same input files, state and id. When its folder holds a marked write, the replay writes nothing. An
attempt that died while committing may have left some of its files without the marker; the replay adds
only the rows missing from that one folder. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def batch_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def write_batch_once(df: DataFrame, out: str, batch_id: int, keys: list[str]) -> None:
    """Write one micro-batch's rows, told apart by ``keys``, unless a committed write exists."""
    spark = df.sparkSession
    path = batch_path(out, batch_id)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(spark._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
        return
    try:
        df = df.join(spark.read.parquet(path).select(*keys), keys, "left_anti")
    except AnalysisException:  # no attempt has left a file
        pass
    df.write.mode("append").parquet(path)


def first_arrivals(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Each key of a stream once, when it first arrives: of that batch the row first in ``order``.

    The state remembers when a key came first and last; in its first batch both are the batch's own
    time, which Spark logs and repeats when it replays the batch."""
    payload = [c for c in rows.columns if c not in keys]
    seen = rows.withColumn("_at", F.current_timestamp()).groupBy(*keys).agg(
        F.min_by(F.struct(*payload), F.struct(*order)).alias("_row"), F.min("_at").alias("_since"), F.max("_at").alias("_at"))
    return seen.where(F.col("_since") == F.col("_at")).select(*keys, "_row.*")


def read_output(spark: SparkSession, out: str, schema: str) -> DataFrame:
    try:
        return spark.read.option("basePath", out).parquet(out).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stream_parquet(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet dataset folder, a glob of folders, or one Parquet file (its
    folder, filtered to that file name: the file source watches folders, not files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in path for ch in "*?[{"):
        return reader.parquet(path)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


def run_available(stream_df: DataFrame, handler, checkpoint: str):
    """Run a stream over everything available now, then stop (resumable from ``checkpoint``)."""
    spark = stream_df.sparkSession
    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        q = (stream_df.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
