"""Learned models on Spark ML: item return propensity, delivery duration, and
customer segments.

Feature tables are built with DataFrame aggregations; training and scoring
are distributed Spark ML pipelines. Only model parameters (for k-means the
k centroids) ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.columns import exact_status, minutes_between
from ledgerspark.operators.orders import customer_return_rate, unique_purchases
from ledgerspark.session import checkpoint_root

# ------------------------------------------------------------------ returns


def return_propensity_model(purchases: DataFrame, order_details: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Train on sold/returned item rows of orders whose id is not a multiple
    of 10 and score the held-out rows (order_id % 10 == 0) with a return
    probability.

    Features: log price, whether the price is over 40, the purchase's item
    count and revenue, and the customer's return rate among training rows
    (smoothed towards the overall rate; a training row's own label is left
    out of its customer's rate). Held-out statuses are never used.
    """
    is_sold = exact_status("item_status", "sold")
    is_returned = exact_status("item_status", "returned")
    labelled = order_details.where(is_sold | is_returned).select(
        "order_id", "customer_id", "purchase_price", is_returned.alias("label")
    )
    held = F.pmod(F.col("order_id"), F.lit(10)) == 0
    train = labelled.where(~held)
    test = labelled.where(held)

    stats = train.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("c_n"), F.sum(F.col("label").cast("double")).alias("c_ret")
    )
    prior = train.agg(F.avg(F.col("label").cast("double")).alias("prior")).first()["prior"] or 0.0
    orders = unique_purchases(purchases).select("order_id", "number_items", "purchase_revenue")

    def features(df: DataFrame, leave_out: bool) -> DataFrame:
        own = F.col("label").cast("double") if leave_out else F.lit(0.0)
        own_n = F.lit(1.0) if leave_out else F.lit(0.0)
        n = F.coalesce(F.col("c_n"), F.lit(0)).cast("double") - own_n
        ret = F.coalesce(F.col("c_ret"), F.lit(0.0)) - own
        rate = (ret + F.lit(prior_weight * prior)) / (n + F.lit(prior_weight))
        price = F.coalesce(F.col("purchase_price").cast("double"), F.lit(0.0))
        return (
            df.join(stats, "customer_id", "left")
            .join(orders, "order_id", "left")
            .select(
                "order_id",
                "customer_id",
                "purchase_price",
                "label",
                F.log1p(F.greatest(price, F.lit(0.0))).alias("f_log_price"),
                (price > 40).cast("double").alias("f_over_40"),
                F.coalesce(F.col("number_items").cast("double"), F.lit(0.0)).alias("f_items"),
                F.log1p(F.greatest(F.coalesce(F.col("purchase_revenue").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
                    "f_log_revenue"
                ),
                rate.alias("f_customer_rate"),
                F.log1p(F.greatest(n, F.lit(0.0))).alias("f_customer_n"),
            )
        )

    cols = ["f_log_price", "f_over_40", "f_items", "f_log_revenue", "f_customer_rate", "f_customer_n"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=1e-4),
        ]
    )
    checkpoint_root(purchases.sparkSession)
    train_f = features(train, leave_out=True).withColumn("y", F.col("label").cast("double")).checkpoint()
    model = pipeline.fit(train_f)
    # Score with the fitted parameters as a column expression: the scaler's
    # means and deviations and the model's coefficients are a handful of
    # numbers, and the expression stays in generated code.
    scaler, logistic = model.stages[1], model.stages[2]
    score = F.lit(float(logistic.intercept))
    for name, mean, std, coef in zip(cols, scaler.mean.toArray(), scaler.std.toArray(), logistic.coefficients.toArray()):
        if std > 0:
            score = score + F.lit(float(coef)) * (F.col(name) - F.lit(float(mean))) / F.lit(float(std))
    scored = features(test, leave_out=False)
    return scored.select(
        "order_id",
        "customer_id",
        "purchase_price",
        "label",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-score))).alias("p_return"),
    )


# ------------------------------------------------------------------ deliveries


def _category(c):
    """A category label for encoding: NULL and blank text become '(none)'."""
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit("(none)")).otherwise(c)


def delivery_duration_model(current: DataFrame, seed: int = 7) -> DataFrame:
    """Predict delivery minutes from facts known at creation: fleet, payment
    type, distances, order value and fee, and the UTC hour and weekday of
    creation. Trains on delivered deliveries whose id does not end in 0 or 1
    and scores those that do, with a random forest (all trees grow together,
    one pass over the data per tree level). The labelled table is
    checkpointed so the pipeline stages do not re-run the report merge."""
    labelled = current.where(
        exact_status("last_delivery_status", "delivered")
        & F.col("created_at_timestamp").isNotNull()
        & F.col("delivered_timestamp").isNotNull()
    ).select(
        "delivery_uuid",
        minutes_between("created_at_timestamp", "delivered_timestamp").alias("minutes"),
        _category(F.col("fleet")).alias("fleet"),
        _category(F.lower(F.trim("payment_type"))).alias("payment"),
        F.coalesce(F.col("distance_restaurant_to_customer"), F.lit(-1.0)).alias("d_customer"),
        F.coalesce(F.col("distance_driver_to_restaurant"), F.lit(-1.0)).alias("d_driver"),
        F.coalesce(F.col("total").cast("double"), F.lit(-1.0)).alias("total"),
        F.coalesce(F.col("delivery_fee").cast("double"), F.lit(-1.0)).alias("fee"),
        (F.pmod(F.floor(F.unix_seconds("created_at_timestamp") / 3600), F.lit(24))).cast("double").alias("hour"),
        (F.pmod(F.floor(F.unix_seconds("created_at_timestamp") / 86400) + 4, F.lit(7))).cast("double").alias("weekday"),
    )
    checkpoint_root(current.sparkSession)
    labelled = labelled.checkpoint()
    held = F.substring("delivery_uuid", -1, 1).isin("0", "1")
    train = labelled.where(~held)
    test = labelled.where(held)
    stages = [
        StringIndexer(inputCols=["fleet", "payment"], outputCols=["fleet_i", "payment_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["fleet_i", "payment_i"], outputCols=["fleet_v", "payment_v"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["fleet_v", "payment_v", "d_customer", "d_driver", "total", "fee", "hour", "weekday"],
            outputCol="features",
        ),
        RandomForestRegressor(
            featuresCol="features", labelCol="minutes", numTrees=60, maxDepth=8, minInstancesPerNode=5, seed=seed
        ),
    ]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select("delivery_uuid", "minutes", F.col("prediction").alias("predicted_minutes"))


# ------------------------------------------------------------------ segments


def customer_segment_features(purchases: DataFrame, order_details: DataFrame) -> DataFrame:
    """Standardised features per purchasing customer: log revenue, log order
    count and item return rate; (x - mean) / population std, 0 when the
    std is 0."""
    per = unique_purchases(purchases).groupBy("customer_id").agg(
        F.coalesce(F.sum("purchase_revenue"), F.lit(0)).cast("double").alias("rev"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    rates = customer_return_rate(order_details).select("customer_id", "return_rate")
    raw = per.join(rates, "customer_id", "left").select(
        "customer_id",
        F.log1p(F.greatest(F.col("rev"), F.lit(0.0))).alias("a"),
        F.log1p(F.col("n_orders").cast("double")).alias("b"),
        F.coalesce(F.col("return_rate"), F.lit(0.0)).alias("c"),
    )
    m = raw.agg(*[F.avg(x).alias(f"m_{x}") for x in "abc"], *[F.stddev_pop(x).alias(f"s_{x}") for x in "abc"]).first()

    def standard(x: str):
        mean, std = m[f"m_{x}"] or 0.0, m[f"s_{x}"] or 0.0
        return (F.col(x) - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)

    return raw.select("customer_id", *[standard(x).alias(f"f{i}") for i, x in enumerate("abc", start=1)])


def _nearest(centroids: list[tuple[float, float, float]]):
    """Column: index of the nearest centroid (ties go to the lowest index)."""
    dists = [
        (F.col("f1") - c[0]) ** 2 + (F.col("f2") - c[1]) ** 2 + (F.col("f3") - c[2]) ** 2 for c in centroids
    ]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(d, best_d)
    return best.cast("int")


def _own_distance(centroids: list[tuple[float, float, float]]):
    own = F.lit(0.0)
    for i, c in enumerate(centroids):
        d = (F.col("f1") - c[0]) ** 2 + (F.col("f2") - c[1]) ** 2 + (F.col("f3") - c[2]) ** 2
        own = F.when(F.col("segment") == i, d).otherwise(own)
    return own


def customer_kmeans_segments(
    purchases: DataFrame, order_details: DataFrame, k: int = 5, seed: int = 11, max_rounds: int = 10_000
) -> DataFrame:
    """Converged k-means segments of the standardised customer features.

    The feature table is checkpointed (written to the shared checkpoint
    folder) so that every round reads it instead of recomputing it. Spark
    ML's k-means (k-means|| seeding) gives the starting centroids; Lloyd
    rounds then run as one Spark job each: assign every customer to its
    nearest centroid under the previous and the current centroids, average
    per current segment, and count customers whose segment changed. When
    none changed, the current centroids are the means of their own
    assignment, so every customer is nearest to its own segment's mean. An
    empty segment is re-seeded at the customer farthest from its centroid.
    Only the k centroids reach the driver.
    """
    from pyspark.ml.clustering import KMeans

    checkpoint_root(purchases.sparkSession)
    # Checkpointed (lineage cut to shared storage) and cached for the rounds;
    # after the rounds the cache is dropped and reads fall back to the files.
    features = customer_segment_features(purchases, order_details).checkpoint().persist()
    distinct_points = features.select("f1", "f2", "f3").distinct().limit(k).count()
    kk = max(1, min(k, distinct_points))
    vec = VectorAssembler(inputCols=["f1", "f2", "f3"], outputCol="v").transform(features)
    model = KMeans(k=kk, seed=seed, featuresCol="v", maxIter=20, tol=0.0).fit(vec)
    previous = None
    centroids = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        cur = _nearest(centroids)
        prev = _nearest(previous) if previous is not None else F.lit(-1)
        stats = (
            features.select("f1", "f2", "f3", cur.alias("segment"), (cur != prev).cast("long").alias("moved"))
            .groupBy("segment")
            .agg(F.avg("f1").alias("f1"), F.avg("f2").alias("f2"), F.avg("f3").alias("f3"), F.sum("moved").alias("moved"))
            .collect()
        )
        means = {r["segment"]: (r["f1"], r["f2"], r["f3"]) for r in stats}
        moved = sum(r["moved"] for r in stats)
        if moved == 0 and len(means) == len(centroids):
            break
        if len(means) < len(centroids):
            current = [means.get(i, centroids[i]) for i in range(len(centroids))]
            far = (
                features.withColumn("segment", _nearest(current))
                .withColumn("_d", _own_distance(current))
                .orderBy(F.desc("_d"), "customer_id")
                .first()
            )
            empty = [i for i in range(len(centroids)) if i not in means]
            means[empty[0]] = (far["f1"], far["f2"], far["f3"])
        previous = centroids
        centroids = [means.get(i, centroids[i]) for i in range(len(centroids))]
    else:
        raise RuntimeError(f"k-means did not converge within {max_rounds} rounds")
    features.unpersist()
    return features.select("customer_id", "f1", "f2", "f3", _nearest(centroids).alias("segment"))
