"""Exact rank counts without a single-partition window.

``count_strictly_lower`` gives every row the number of rows whose value is
strictly lower. A global ``Window.orderBy`` would sort every row in one task;
instead the distinct values are split into ranges by a quantile sketch, each
range is ranked in its own window partition, and the range offsets (one row
per range, a bounded table) are added back with a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_strictly_lower(df: DataFrame, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """``df`` plus column ``out``: how many rows of ``df`` have a strictly
    lower non-null ``value``. Rows with a NULL value get NULL. There are as
    many ranges as shuffle partitions unless ``ranges`` says otherwise."""
    ranges = ranges or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / ranges for i in range(1, ranges)]
    # The sketch returns at most ranges - 1 cut points: bounded driver data.
    cuts_row = hist.agg(F.percentile_approx(value, probs, 1000).alias("cuts")).first()
    cuts = sorted(set(c for c in (cuts_row["cuts"] or []) if c is not None))
    if cuts:
        cut_array = F.array(*[F.lit(c) for c in cuts])
        bucket = F.size(F.filter(cut_array, lambda c: c <= F.col(value)))
    else:
        bucket = F.lit(0)
    hist = hist.withColumn("_bucket", bucket)
    bucket_sizes = hist.groupBy("_bucket").agg(F.sum("_n").alias("_size"))
    offsets = bucket_sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("_lower", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    counts = ranked.join(F.broadcast(offsets), "_bucket").select(
        value, (F.col("_offset") + F.col("_lower")).cast("bigint").alias(out)
    )
    return df.join(counts, value, "left")
