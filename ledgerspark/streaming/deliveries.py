"""Streaming delivery jobs: keep the latest version of every delivery, and
count new deliveries per fleet and creation hour, while report pages arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.columns import utc_hour_start
from ledgerspark.operators import deliveries as ops
from ledgerspark.session import work_dir
from ledgerspark.sinks.batches import BatchTable
from ledgerspark.sources.tables import DELIVERY, DELIVERY_COLUMNS
from ledgerspark.streaming.first_rows import CHANGES, FirstRows
from ledgerspark.streaming.runner import publish_batch, run_until_drained, stream_table

REJECTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])
VERSION_KEYS = [
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request_id_v", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
]
VERSIONS = T.StructType(DELIVERY.fields + VERSION_KEYS)
COUNTS = T.StructType([
    T.StructField("fleet", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("micro_batch", T.LongType()),
])
GROUPS = 1 << 12  # deliveries are dealt into so many keys of the stream


def delivery_stream_upsert(
    spark: SparkSession,
    root: str,
    state_path: str | None = None,
    max_files_per_trigger: int | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Stream ``delivery_reports``, or the stream ``reports`` of landed files, and
    keep one latest version per delivery.

    The stored table has one row per delivery. Each micro-batch merges its good
    rows into it, by the same order as the batch merge, so an older version
    arriving later never replaces a newer one, and merging the same rows again
    changes nothing. Rejects go to a table of their own. Returns the current
    table after the stream is drained."""
    path = state_path or work_dir(spark, "delivery_stream")
    current = BatchTable(spark, f"{path}/current", VERSIONS)
    rejects = BatchTable(spark, f"{path}/rejects", REJECTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        entries = ops.report_entries(ops.decode_pages(batch)).persist()
        try:
            publish_batch(rejects, entries.where(F.col("reason").isNotNull()).select("request_id", "row_number", "reason"), batch_id)
            good = entries.where(F.col("row_number").isNotNull() & F.col("reason").isNull())
            if not good.isEmpty():
                keyed = good.select(*DELIVERY_COLUMNS, "fetched_at", F.col("request_id").alias("request_id_v"), "row_number")
                current.replace(_pick(current.read().unionByName(keyed)))
        finally:
            entries.unpersist()

    pages = reports if reports is not None else stream_table(spark, root, "delivery_reports", max_files_per_trigger)
    run_until_drained(pages, handle, f"{path}/_checkpoint")
    return current.read().select(*DELIVERY_COLUMNS)


def _pick(keyed: DataFrame) -> DataFrame:
    """Best version per delivery_uuid among ``keyed`` rows, keeping the
    version keys so later merges can compare across micro-batches."""
    rank = F.struct(
        F.col("last_delivery_status_timestamp").alias("lst"),
        F.col("fetched_at"),
        F.col("request_id_v"),
        F.col("row_number"),
        F.struct(*DELIVERY_COLUMNS).alias("v"),
    )
    best = keyed.groupBy("delivery_uuid").agg(F.max(rank).alias("pick"))
    return best.select("pick.v.*", "pick.fetched_at", "pick.request_id_v", "pick.row_number")


def delivery_hourly_counts_stream(
    spark: SparkSession,
    root: str,
    state_path: str | None = None,
    max_files_per_trigger: int | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Stream ``delivery_reports``, or the stream ``reports`` of landed files, and
    count each delivery once, in the fleet and UTC creation hour of its first good
    row (by fetched_at, then page, then row order).

    The first row of every delivery is keyed state (:class:`FirstRows`), so a
    micro-batch costs what it brings, however many deliveries came before. What
    it changes is added to the stored counts, which have one row per (fleet,
    window_start); late rows update earlier hours and none is dropped. A count
    keeps the number of the last micro-batch that changed it, so one that is
    repeated after a failure is not added twice. Returns the counts after the
    stream is drained."""
    path = state_path or work_dir(spark, "delivery_hourly")
    counts = BatchTable(spark, f"{path}/counts", COUNTS)
    rejects = BatchTable(spark, f"{path}/rejects", REJECTS)
    rejected = F.col("reason").isNotNull()
    pages = reports if reports is not None else stream_table(spark, root, "delivery_reports", max_files_per_trigger)
    entries = ops.report_entries(ops.decode_pages(pages))
    rows = entries.where(rejected | F.col("delivery_uuid").isNotNull()).select(
        F.when(~rejected, F.col("delivery_uuid")).alias("delivery"),
        F.pmod(F.when(rejected, F.hash("request_id", "row_number")).otherwise(F.hash("delivery_uuid")), F.lit(GROUPS)).alias("group"),
        F.unix_micros("fetched_at").alias("fetched"),
        "page",
        "row_number",
        "fleet",
        F.unix_micros(utc_hour_start("created_at_timestamp")).alias("hour"),
        "request_id",
        "reason",
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            publish_batch(rejects, batch.where(rejected).select("request_id", "row_number", "reason"), batch_id)
            stored = counts.read()
            if batch.where(~rejected).isEmpty() or not stored.where(F.col("micro_batch") >= batch_id).isEmpty():
                return
            window = F.timestamp_micros("hour").alias("window_start")
            changes = batch.where(~rejected).groupBy("fleet", window).agg(F.sum("change").alias("deliveries"))
            changes = changes.where(F.col("deliveries") != 0).withColumn("micro_batch", F.lit(batch_id).cast("long"))
            merged = stored.unionByName(changes).groupBy("fleet", "window_start")
            merged = merged.agg(F.sum("deliveries").alias("deliveries"), F.max("micro_batch").alias("micro_batch"))
            counts.replace(merged.where(F.col("deliveries") > 0))
        finally:
            batch.unpersist()

    changes = rows.groupBy("group").transformWithState(FirstRows(), CHANGES, "Update", "None")
    run_until_drained(changes, handle, f"{path}/_checkpoint", "update")
    return counts.read().select("fleet", "window_start", "deliveries")
