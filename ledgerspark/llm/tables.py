"""Small helpers shared by the operators: reading the text tables, writing an
intermediate table to shared storage, and grouping rows that arrive sorted."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.session import work_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back. This cuts
    the lineage: a lost executor costs a re-read, never a re-computation."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows of a
    few numbers each; a larger one is returned as it is and will be shuffled."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def running_total(df: DataFrame, key: str, bucket: str, order: list[str], value: Column, into: str, same: DataFrame | None = None) -> DataFrame:
    """``df`` with ``into``: the sum of ``value`` over all earlier rows of the
    same ``key``, in the order of ``bucket`` (an integer from 0) and ``order``.

    However many rows a key has, a task sorts only those of one bucket: totals of
    buckets, and of a thousand buckets each, bridge the rest. Keys and buckets
    must not be null. ``same`` may name a table with the same keys, buckets and
    values that costs less to read twice."""
    so_far = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda column, by, *within: F.coalesce(F.sum(column).over(so_far.partitionBy(*within).orderBy(by)), F.lit(0))
    buckets = (df if same is None else same).groupBy(key, bucket).agg(F.sum(value).alias("_sum")).withColumn("_block", F.floor(F.col(bucket) / 1000))
    blocks = buckets.groupBy(key, "_block").agg(F.sum("_sum").alias("_sum"))
    blocks = blocks.select(key, "_block", earlier("_sum", "_block", key).alias("_before"))
    starts = buckets.join(blocks, [key, "_block"]).select(
        key, bucket, (F.col("_before") + earlier("_sum", bucket, key, "_block")).alias("_start")
    )
    inside = F.coalesce(F.sum(value).over(so_far.partitionBy(key, bucket).orderBy(*order)), F.lit(0))
    return df.join(starts, [key, bucket]).withColumn(into, F.col("_start") + inside).drop("_start")


def text_parts(batches: Iterable[pa.RecordBatch], size: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text each, so that
    what is computed from a batch stays small however long its texts are."""
    for batch in batches:
        start = total = 0
        for i, length in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
            total += length or 0
            if total >= size:
                yield batch.slice(start, i + 1 - start)
                start, total = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``keys``, one table per run, from batches of
    a partition that is sorted by those keys. A run may span batches."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        start = 0
        for i, key in enumerate(zip(*columns)):
            if key != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, current, start = [], key, i
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
