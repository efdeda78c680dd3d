"""Run streaming queries over bounded input and keep their results on storage.

Results are never collected into the Spark driver: append-mode queries write a
Parquet file sink (exactly-once through its metadata log), and
update/complete-mode queries write one folder per micro-batch with
``foreachBatch``.  Overwriting the folder of a batch id makes a replayed
batch idempotent, and readers only see batches whose write committed.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"
TURN_COLUMN = "turn"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Late rows are tested against the watermark of the batch before (the one
# eviction uses), not one batch further back as chained stateful operators
# require.  Used by queries with a single watermarked state.
SAME_BATCH_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# State kept in RocksDB on local disk instead of executor memory, with
# changelog checkpointing: for keyed tables and windows with many keys.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


#: State partitions of a query that starts while a cluster still has few cores.
LEAST_STATE_PARTITIONS = 8


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings for starting a query that keeps state: a state partition for each core, however large its input.

    Every micro-batch has a task for each state partition, and each task reports to the Spark driver on
    all of them.  With as many as batch jobs have shuffle partitions for large tables, these reports
    grow with the square of the input and take longer than the rows.  The state itself is on disk, so it
    need not fit into the memory of these cores.
    """
    cores = max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return ROCKSDB_STATE | {SHUFFLE_PARTITIONS: str(min(cores, int(spark.conf.get(SHUFFLE_PARTITIONS))))}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings for the duration of a block, then restore them.

    A streaming query copies the session settings when it starts, so
    starting (and draining) it inside the block is enough.
    """
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def drain(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = None,
          query_name: str | None = None) -> None:
    """Start a query, let it process all input available now, then stop it.

    Without ``processing_time`` the query uses the ``availableNow`` trigger
    (honours per-trigger limits, ends by itself).  With it, the query runs
    on that fixed interval until everything present has been processed.
    The query is always stopped, also on failure; its failure is raised.  The
    session's shuffle partitions fix the number of state partitions for good
    when a query first starts.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    query = w.start()
    try:
        if processing_time:
            query.processAllAvailable()
        else:
            query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
    finally:
        query.stop()


def to_files(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append-mode Parquet file sink."""
    return stream.writeStream.format("parquet").option("path", path).outputMode("append")


def per_batch_folders(path: str):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``.

    Dynamic partition overwrite stages the batch's folder and moves it into
    place when the write commits: a batch is visible only once complete, and
    a replayed batch replaces its earlier copy instead of adding to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(path))
    return write


def latest_two_folders(path: str):
    """A ``foreachBatch`` function keeping only the newest two complete results.

    Batches take turns between two folders, so storage stays bounded and the
    result before stays readable while a new one is written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumns({BATCH_COLUMN: F.lit(batch_id).cast("bigint"), TURN_COLUMN: F.lit(batch_id % 2)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(TURN_COLUMN).parquet(path))
    return write


def to_batch_folders(stream: DataFrame, path: str, mode: str) -> DataStreamWriter:
    """Update-mode sink keeping every micro-batch's rows, or complete-mode sink keeping the newest."""
    write = latest_two_folders(path) if mode == "complete" else per_batch_folders(path)
    return stream.writeStream.outputMode(mode).foreachBatch(write)


def read_output(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A stream's stored rows.  With its ``schema``, a stream that wrote nothing has no rows."""
    if schema is None:
        return spark.read.parquet(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All committed micro-batch outputs with their ``batch_id``; ``schema`` is that of the stream."""
    return read_output(spark, path, schema and StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())]))


def read_latest_batch(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The output of the newest committed micro-batch (a complete-mode result)."""
    batches = read_batches(spark, path, schema)
    newest = batches.agg(F.max(BATCH_COLUMN)).first()[0]
    return batches.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN, TURN_COLUMN)


def snapshot(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Current table from a changelog: per key, the row of the newest batch.

    ``max_by`` over the batch id aggregates per key with map-side partial
    results, so no key's history is gathered in one place.
    """
    values = [c for c in changelog.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row")
    return changelog.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])



def expose_as_view(spark: SparkSession, path: str, name: str, keys: list[str] | None = None) -> DataFrame:
    """Make a stream's stored result queryable in SQL as a temporary view.

    Without ``keys`` the view is the newest complete-mode batch; with
    ``keys`` it is the current snapshot of an update-mode changelog.  The
    view reads storage, so results never have to fit in the Spark driver.
    """
    df = read_latest_batch(spark, path) if keys is None else snapshot(read_batches(spark, path), keys)
    df.createOrReplaceTempView(name)
    return df
