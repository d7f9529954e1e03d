"""Structured Streaming plumbing shared by the streaming jobs.

Sources are Parquet folders read as streams with a declared schema. Sinks
are :class:`~ledgerspark.sinks.batches.BatchTable` folders written from
``foreachBatch``: each micro-batch is published under its batch id, so when
a restart replays a micro-batch whose output was already published, the
replay is skipped and no row is counted twice. Progress is kept in the
query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sinks.batches import BatchTable
from ledgerspark.sources.tables import SCHEMAS


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``:
    files whose names start with the table's, or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_until_drained(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append"
) -> None:
    """Process everything available now, micro-batch by micro-batch, then
    stop. Re-running with the same checkpoint resumes where it stopped.
    Keyed state is kept in RocksDB, on disk, so that it may outgrow memory."""
    conf, provider = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(provider)
    conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (
            stream.writeStream.foreachBatch(handler)
            .outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        conf.set(provider, before)


def publish_batch(table: BatchTable, df: DataFrame, batch_id: int) -> None:
    """Publish ``df`` as micro-batch ``batch_id`` of ``table`` (skipped when
    already published)."""
    tag = f"{batch_id:012d}"
    table.load(df.withColumn("_micro_batch", F.lit(tag)), "_micro_batch", [tag])


def merge(table: BatchTable, changes: DataFrame, key: str, present: str | None = None) -> None:
    """Put the rows of ``changes`` in the place of those with the same ``key``, so
    that ``table`` has one row per key. Where column ``present`` is false, the key
    goes. Merging the same changes again changes nothing."""
    changes = changes.persist()
    try:
        if changes.isEmpty():
            return
        kept = table.read().join(changes.select(key), key, "left_anti")
        new = changes.where(F.col(present)) if present else changes
        table.replace(kept.select(*table.columns).unionByName(new.select(*table.columns)))
    finally:
        changes.unpersist()
