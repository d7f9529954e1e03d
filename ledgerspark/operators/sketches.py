"""Distinct counts by mergeable sketches, and exact medians of large groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# log2 of a sketch's registers. With 2^14 the standard error is under 1%, for
# small groups too.
SKETCH_BITS = 14


def approx_distinct(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per group of ``keys``: the estimated number of distinct non-null
    ``value``s. Sketches merge map-side, so a large group never ships its
    values. NULL keys form their own groups."""
    sketch = F.hll_sketch_agg(value, F.lit(SKETCH_BITS))
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def exact_median(df: DataFrame, keys: list[str], value: str, out: str, accuracy: int = 10000) -> DataFrame:
    """Exact median of ``value`` per group (the middle value, or the mean of
    the two middle values), without sorting a whole group in one task.

    A quantile sketch (merged map-side) gives per group a value band that
    should contain the middle ranks; exact counts of the rows below and
    inside the band confirm it (a group where it does not is given an
    unbounded band). Only the rows inside the band are then ranked, so even
    a group holding a large share of all rows sorts about 4 / accuracy of
    itself. NULL values are ignored; NULL keys form their own groups.
    """
    eps = 2.0 / accuracy
    rows = df.where(F.col(value).isNotNull())
    sketch = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"),
    )
    sk = sketch.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    on = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(sk[f"_k_{k}"]) for k in keys])
    tagged = rows.join(sk, on).select(*keys, value, "_n", "_lo", "_hi")
    counts = tagged.groupBy(*keys).agg(
        F.first("_n").alias("_n"),
        F.first("_lo").alias("_lo"),
        F.first("_hi").alias("_hi"),
        F.count(F.when(F.col(value) < F.col("_lo"), 1)).alias("_below"),
        F.count(F.when(F.col(value).between(F.col("_lo"), F.col("_hi")), 1)).alias("_inside"),
    )
    m1 = F.floor((F.col("_n") + 1) / 2)
    m2 = F.ceil((F.col("_n") + 1) / 2)
    bracketed = (F.col("_below") < m1) & (m2 <= F.col("_below") + F.col("_inside"))
    bands = counts.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.when(bracketed, F.col("_lo")).alias("_lo"),
        F.when(bracketed, F.col("_hi")).alias("_hi"),
        F.when(bracketed, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
        m1.alias("_m1"),
        m2.alias("_m2"),
    )
    on = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(bands[f"_k_{k}"]) for k in keys])
    band = rows.join(bands, on).where(
        F.col("_lo").isNull() | F.col(value).between(F.col("_lo"), F.col("_hi"))
    ).select(*keys, value, "_below", "_m1", "_m2")
    rank = F.col("_below") + F.row_number().over(Window.partitionBy(*keys).orderBy(value))
    middle = band.withColumn("_rank", rank).where((F.col("_rank") == F.col("_m1")) | (F.col("_rank") == F.col("_m2")))
    return middle.groupBy(*keys).agg(F.avg(value).alias(out))
