"""Request-log streams: the file source, the run loop and per-batch sinks.

Streams read new request-log Parquet files as they land in a folder, in
micro-batches. Every sink writes one folder per batch id and skips a batch
an earlier attempt already committed, so a restart from the checkpoint after
a failure re-runs the batch and changes nothing (exactly-once output). The checkpoint and output folders
live under the cluster's shared checkpoint folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import scratch_path
from bazaar.sources.sinks import write_snapshot
from bazaar.sources.tables import SCHEMAS, Tables, load_tables
from bazaar.sources.versions import latest_version, publish, stored_files


def log_stream(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    """The request log as a stream: `location` is a folder or a glob of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS["request_log"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(location)


def log_location(path: str) -> str:
    """Glob of the request-log file(s) in a snapshot folder."""
    return f"{path.rstrip('/')}/request_log*.parquet"


@dataclass(frozen=True)
class StreamFolders:
    """Where one stream keeps its checkpoint and its outputs."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "StreamFolders":
        return cls(scratch_path(spark, label))

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def tables(self) -> str:
        """Folder of the snapshot versions that the stream publishes; see `load_tables`."""
        return self.output("snapshot")


def batch_writer(*targets):
    """foreachBatch function writing each (folder, transform) per batch id.

    A batch's rows go to `<folder>/batch_id=<id>/attempt=<uuid>`. When a
    restart re-runs a batch whose earlier attempt already committed (its
    `_SUCCESS` marker exists), the batch is skipped, so output is written
    exactly once and nothing is ever deleted. An attempt that died before
    committing leaves only Spark's hidden temporary files, which readers
    ignore. The batch is cached once when it feeds several outputs.
    """
    def write(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        pending = [(f"{folder}/batch_id={batch_id}", transform) for folder, transform in targets
                   if not _committed(spark, f"{folder}/batch_id={batch_id}")]
        if not pending:
            return
        cached = batch.persist() if len(pending) > 1 else batch
        try:
            for base, transform in pending:
                out = transform(cached) if transform else cached
                out.write.parquet(f"{base}/attempt={uuid.uuid4().hex}")
        finally:
            if len(pending) > 1:
                cached.unpersist()
    return write


def start_tables(t: Tables | None, folders: StreamFolders) -> None:
    """Publish the tables that a stream starts from as its first version, unless it has one."""
    if t is not None and not latest_version(t.app_users.sparkSession, folders.tables):
        write_snapshot(t, folders.tables, whole=False)


def table_merger(folders: StreamFolders, merge: Callable[[Tables, DataFrame, int], dict]):
    """foreachBatch function that publishes one new version of the stream's tables for each batch.

    `merge` gets the newest tables, the batch and its id, and returns the files of the tables that
    it changed. The version's number follows from the batch id, so a batch that runs again
    after its version was published changes nothing.
    """
    def write(batch: DataFrame, batch_id: int):
        spark, number = batch.sparkSession, batch_id + 2
        if latest_version(spark, folders.tables) >= number:
            return
        t = load_tables(spark, folders.tables, with_log=False)
        files = {name: stored_files(df) for name, df in t.items()}
        publish(spark, folders.tables, {**files, **merge(t, batch, batch_id)}, number)
    return write


def in_turn(*writers):
    """foreachBatch function that gives each batch to several others, reading it once."""
    def write(batch: DataFrame, batch_id: int):
        cached = batch.persist()
        try:
            for writer in writers:
                writer(cached, batch_id)
        finally:
            cached.unpersist()
    return write


def _committed(spark: SparkSession, base: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(conf).globStatus(pattern)
    return found is not None and len(found) > 0


def run(query_writer, checkpoint: str, mode: str = "append", available_now: bool = True,
        name: str | None = None):
    """Start a streaming write and, with `available_now`, wait until every file
    present at start is processed."""
    w = query_writer.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Everything a per-batch sink wrote, with its `batch_id` (`schema`
    describes the rows when nothing was written yet)."""
    if _exists(spark, folder):
        return spark.read.parquet(folder).drop("attempt")
    return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))


def _exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    return p.getFileSystem(conf).exists(p)


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Current state from an update-mode output: per key, the row of the newest batch.

    A batch emits a key's whole current state, so the newest batch's row wins;
    the state's own fields (such as the highest seq) can stay equal across
    batches when a late, lower-seq event changes another field.
    """
    cols = [c for c in df.columns if c not in (key, "batch_id")]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_row"))
            .select(key, "_row.*"))
