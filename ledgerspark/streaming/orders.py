"""Streaming order analytics: threshold alerts and returns figures kept up to
date while purchases and item rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.columns import exact_status, safe_ratio
from ledgerspark.session import work_dir
from ledgerspark.sinks.batches import BatchTable
from ledgerspark.streaming.runner import merge, run_until_drained, stream_table
from ledgerspark.streaming.running_totals import ThresholdCrossing, wall_micros

SUM_TYPE = "decimal(38,2)"

ALERTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
])
CHANGES = T.StructType([*ALERTS.fields, T.StructField("present", T.BooleanType())])


def purchase_stream_threshold_alerts(
    spark: SparkSession,
    root: str,
    threshold=100,
    state_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``purchases`` and keep one current alert per customer: the
    earliest time its running revenue exceeds ``threshold``.

    The running totals are keyed state (:class:`ThresholdCrossing`), so late
    purchases can move an alert or remove it, and a micro-batch costs what it
    brings, however many purchases came before. Customers whose alert changed are
    merged into the stored table, which has one row per customer. Returns it after
    the stream is drained.
    """
    path = state_path or work_dir(spark, "purchase_alerts")
    alerts = BatchTable(spark, f"{path}/alerts", ALERTS)
    changes = (
        stream_table(spark, root, "purchases", max_files_per_trigger)
        .select("customer_id", wall_micros(F.col("purchase_date")).alias("time"), (F.col("purchase_revenue") * 100).cast("long").alias("cents"))
        .groupBy("customer_id")
        .transformWithState(ThresholdCrossing(threshold), CHANGES, "Update", "None")
    )
    run_until_drained(changes, lambda batch, _: merge(alerts, batch, "customer_id", "present"), f"{path}/_checkpoint", "update")
    return alerts.read()


RETURNS_STATE = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("extra_revenue", T.DecimalType(38, 2)),
    T.StructField("original_revenue", T.DecimalType(38, 2)),
    T.StructField("new_revenue", T.DecimalType(38, 2)),
])


def returns_impact_stream(
    spark: SparkSession, root: str, state_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``order_details`` and keep per-customer returns figures.

    A streaming aggregation keeps three running sums per customer in the
    state store (partial sums are combined map-side each micro-batch); in
    update mode each micro-batch emits the customers it changed, which are
    merged into the stored table of one row per customer. Returns it with the
    ratio, after the stream is drained.
    """
    path = state_path or work_dir(spark, "returns_impact_stream")
    table = BatchTable(spark, f"{path}/figures", RETURNS_STATE)
    signed = (
        F.when(exact_status("item_status", "sold"), F.col("purchase_price"))
        .when(exact_status("item_status", "returned"), -F.col("purchase_price"))
        .otherwise(F.lit(0))
    )
    items = stream_table(spark, root, "order_details", max_files_per_trigger)
    sums = items.groupBy("customer_id").agg(
        F.sum(F.when(exact_status("item_status", "returned"), F.col("purchase_price")).otherwise(F.lit(0)))
        .cast(SUM_TYPE)
        .alias("extra_revenue"),
        F.sum(signed).cast(SUM_TYPE).alias("original_revenue"),
        F.sum(F.when(exact_status("item_status", "sold"), F.col("purchase_price")).otherwise(F.lit(0)))
        .cast(SUM_TYPE)
        .alias("new_revenue"),
    )

    run_until_drained(sums, lambda batch, _: merge(table, batch, "customer_id"), f"{path}/_checkpoint", "update")
    return table.read().withColumn("percentage_increase", safe_ratio("new_revenue", "original_revenue"))
