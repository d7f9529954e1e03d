"""Model jobs meet their held-out quality bars, and segments are a
converged k-means assignment."""

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerspark.functions.columns import minutes_between
from ledgerspark.plans import deliveries, orders


def test_return_propensity_beats_chance_on_held_out_items(spark, sf001):
    scored = orders.return_propensity_model(spark, sf001).persist()
    assert scored.where(F.pmod("order_id", F.lit(10)) != 0).count() == 0
    assert scored.where((F.col("p_return") < 0) | (F.col("p_return") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_return", labelCol="y").evaluate(
        scored.withColumn("y", F.col("label").cast("double"))
    )
    assert auc >= 0.60


def test_duration_model_beats_the_mean(spark, sf001):
    scored = deliveries.delivery_duration_model(spark, sf001).persist()
    current = deliveries.current_deliveries(spark, sf001)
    labelled = current.where(
        (F.col("last_delivery_status") == "delivered")
        & F.col("created_at_timestamp").isNotNull()
        & F.col("delivered_timestamp").isNotNull()
    ).withColumn("m", minutes_between("created_at_timestamp", "delivered_timestamp"))
    held = F.substring("delivery_uuid", -1, 1).isin("0", "1")
    assert scored.count() == labelled.where(held).count()
    mean = labelled.where(~held).agg(F.avg("m")).first()[0]
    mae = scored.agg(F.avg(F.abs(F.col("minutes") - F.col("predicted_minutes")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.col("minutes") - F.lit(mean)))).first()[0]
    assert mae <= 0.85 * base


def test_segments_are_converged(spark, sf001):
    seg = orders.customer_kmeans_segments(spark, sf001, 5).toPandas()
    x = seg[["f1", "f2", "f3"]].to_numpy()
    labels = sorted(seg.segment.unique())
    assert len(labels) == min(5, len(np.unique(x, axis=0)))
    centroids = np.stack([x[seg.segment.to_numpy() == k].mean(0) for k in labels])
    d = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), [labels.index(s) for s in seg.segment]]
    assert np.all(own <= d.min(1) * (1 + 1e-9) + 1e-12)
    for c in ("f1", "f2", "f3"):
        assert abs(seg[c].mean()) < 1e-9
