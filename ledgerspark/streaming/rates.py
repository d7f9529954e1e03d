"""Streaming normalisation of exchange-rate responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.operators import rates as ops
from ledgerspark.session import work_dir
from ledgerspark.sinks.batches import BatchTable
from ledgerspark.sources.tables import CURRENCY_CONVERSION
from ledgerspark.streaming.runner import publish_batch, run_until_drained, stream_table

REJECTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def fx_stream_normalize(
    spark: SparkSession, root: str, state_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``fx_responses`` and append normalised rate rows as responses
    arrive; rejected responses go to a separate rejects table
    (``<state>/rejects``). Each micro-batch's rows and rejects are published
    under its batch id, so a restart neither loses nor repeats a response.
    Returns the normalised rows after the stream is drained."""
    path = state_path or work_dir(spark, "fx_stream")
    rows_table = BatchTable(spark, f"{path}/rates", CURRENCY_CONVERSION)
    rejects_table = BatchTable(spark, f"{path}/rejects", REJECTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = ops.decode_fx_responses(batch).persist()
        try:
            publish_batch(rejects_table, decoded.where(~F.col("accepted")).select("request_id", "status_code", "reason"), batch_id)
            publish_batch(rows_table, ops.normalize_decoded(decoded), batch_id)
        finally:
            decoded.unpersist()

    run_until_drained(stream_table(spark, root, "fx_responses", max_files_per_trigger), handle, f"{path}/_checkpoint")
    return rows_table.read().select("base_code", "date", "rate", "currency_code")


def stream_rejects(spark: SparkSession, state_path: str) -> DataFrame:
    """The rejects published by :func:`fx_stream_normalize`."""
    return BatchTable(spark, f"{state_path}/rejects", REJECTS).read()


def fx_stream_rejects(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Stream ``fx_responses`` and return the responses that could not be used,
    each once, with its reason."""
    path = state_path or work_dir(spark, "fx_stream")
    fx_stream_normalize(spark, root, path)
    return stream_rejects(spark, path)
