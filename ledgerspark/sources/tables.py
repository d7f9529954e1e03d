"""Declared schemas of the raw tables and readers that apply them.

Every job reads its inputs through :func:`read_table`, so a file whose columns
drift from the declared schema fails fast instead of being silently inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerspark.session import create_schema, work_dir

MONEY = T.DecimalType(18, 2)

PURCHASES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("purchase_date", T.TimestampNTZType()),
    T.StructField("number_items", T.IntegerType()),
    T.StructField("purchase_revenue", MONEY),
])

ORDER_DETAILS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("purchase_timestamp", T.TimestampNTZType()),
    T.StructField("purchase_price", MONEY),
    T.StructField("item_status", T.StringType()),
])

FX_RESPONSES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("base", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
])

CURRENCY_CONVERSION = T.StructType([
    T.StructField("base_code", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("currency_code", T.StringType()),
])

DELIVERY_REPORTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
])

# The 21 delivery report fields, in report order, with their stored types.
DELIVERY_FIELDS = [
    ("fleet", T.StringType()),
    ("timezone", T.StringType()),
    ("delivery_uuid", T.StringType()),
    ("restaurant_name", T.StringType()),
    ("restaurant_city", T.StringType()),
    ("driver_username", T.StringType()),
    ("customer_phone_number", T.StringType()),
    ("customer_street", T.StringType()),
    ("customer_number", T.StringType()),
    ("customer_zipcode", T.StringType()),
    ("customer_city", T.StringType()),
    ("distance_restaurant_to_customer", T.DoubleType()),
    ("distance_driver_to_restaurant", T.DoubleType()),
    ("total", MONEY),
    ("payment_type", T.StringType()),
    ("delivery_fee", MONEY),
    ("last_delivery_status", T.StringType()),
    ("last_delivery_status_timestamp", T.TimestampType()),
    ("created_at_timestamp", T.TimestampType()),
    ("pickup_timestamp", T.TimestampType()),
    ("delivered_timestamp", T.TimestampType()),
]
DELIVERY_COLUMNS = [name for name, _ in DELIVERY_FIELDS]
DELIVERY = T.StructType([T.StructField(n, t) for n, t in DELIVERY_FIELDS])

SCHEMAS = {
    "purchases": PURCHASES,
    "order_details": ORDER_DETAILS,
    "fx_responses": FX_RESPONSES,
    "currency_conversion": CURRENCY_CONVERSION,
    "delivery_reports": DELIVERY_REPORTS,
    "delivery_dwh": DELIVERY,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has task slots.

    Parquet splits by row group, so a small file of large rows (report
    bodies) becomes one task however heavy its parsing is. A large table
    already has at least one split per slot and is returned unchanged; a
    small one is redistributed round-robin (deterministic on retry, since
    Spark sorts rows before a round-robin repartition)."""
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (remote clients) keep the scan as is.
        return df
    return df if partitions * 2 >= slots else df.repartition(slots)


def save_order_tables(spark: SparkSession, root: str, schema: str, buckets: int) -> None:
    """Store ``purchases`` and ``order_details`` of ``root`` as tables of the catalog
    schema ``schema``, dealt into ``buckets`` by customer. Order jobs that read them
    there group by customer without a shuffle. Choose about as many buckets as a
    shuffle of the larger table would have partitions."""
    create_schema(spark, schema)
    for name in ("purchases", "order_details"):
        rows = read_table(spark, root, name).repartition(buckets, "customer_id")
        path = f"{work_dir(spark, name)}/rows"
        rows.write.mode("overwrite").option("path", path).bucketBy(buckets, "customer_id").saveAsTable(f"{schema}.{name}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema. ``root`` is a folder of Parquet
    tables, or a schema of the catalog."""
    if "/" not in root and spark.catalog.databaseExists(root):
        return spark.table(f"{root}.{name}").select(*[f.name for f in SCHEMAS[name].fields])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
