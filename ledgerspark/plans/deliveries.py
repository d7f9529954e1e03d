"""Delivery jobs: read ``delivery_reports`` / ``delivery_dwh`` from a folder
of Parquet tables, validate and load report batches, and analyse the current
version of every delivery.

"Current deliveries" are the warehouse rows merged with every accepted
report row, one chosen version per delivery_uuid
(:func:`ledgerspark.operators.deliveries.latest_versions`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.operators import deliveries as ops
from ledgerspark.operators import delivery_analytics as an
from ledgerspark.session import checkpoint_root, remove_own_folder, work_dir
from ledgerspark.sinks.batches import BASE, BatchTable
from ledgerspark.sources.tables import DELIVERY, DELIVERY_COLUMNS, read_table, spread

DEFAULT_AS_OF = "2016-04-01"
AS_OF = T.StructField("as_of", T.DateType())
WAREHOUSE = T.StructType([AS_OF, *DELIVERY.fields])
LOADS = T.StructType([AS_OF, T.StructField("pages", T.LongType())])
REJECTS = T.StructType([
    AS_OF,
    T.StructField("request_id", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def _reports(spark: SparkSession, root: str) -> DataFrame:
    # Few rows of large bodies: parsing them needs every task slot.
    return spread(read_table(spark, root, "delivery_reports"))


def _warehouse(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_dwh")


def current_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One current version per delivery from the warehouse and all reports."""
    return ops.delivery_upsert_latest(_reports(spark, root), _warehouse(spark, root))


def checkpointed_deliveries(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Columns of the current deliveries, written once to the checkpoint
    folder, for jobs that read them several times: reports are parsed once."""
    checkpoint_root(spark)
    return current_deliveries(spark, root).select(*(columns or DELIVERY_COLUMNS)).checkpoint()


# ------------------------------------------------------------------ parsing


def delivery_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed delivery rows of every accepted report page."""
    return ops.delivery_parse(_reports(spark, root))


def delivery_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Report pages and rows that cannot be loaded, with reasons."""
    return ops.delivery_rejects(_reports(spark, root))


def delivery_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per fetched run: pages, accepted pages, good rows, rejects, chosen."""
    return ops.delivery_run_audit(_reports(spark, root))


def warehouse_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries stored more than once in the warehouse."""
    return ops.warehouse_duplicate_deliveries(_warehouse(spark, root))


def delivery_upsert_latest(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge every received version into the table of current deliveries, which
    starts as the warehouse, and publish the result in its place (one row per
    delivery). Rejected pages and rows are quarantined in a table beside it.
    Report pages are parsed once: the entries are staged, then split into merge
    input and rejects. Returns the table."""
    path = table_path or work_dir(spark, "delivery_current")
    table = BatchTable(spark, f"{path}/current", DELIVERY, _warehouse(spark, root))
    staging = f"{path}/_staging/{uuid.uuid4().hex[:12]}"
    ops.report_entries(ops.decode_pages(_reports(spark, root))).write.parquet(staging)
    staged = spark.read.parquet(staging)
    BatchTable(spark, f"{path}/rejects", REJECTS).replace(
        staged.where(F.col("reason").isNotNull()).withColumn("as_of", F.date_add("end_date", 1))
    )
    table.replace(ops.latest_versions(staged.where(F.col("reason").isNull()), table.read()))
    remove_own_folder(spark, staging)
    return table.read()


# ------------------------------------------------------------------ loads


def delivery_warehouse(spark: SparkSession, path: str, initial: DataFrame | None, name: str | None = None) -> BatchTable:
    """The warehouse table, stored below ``path``, with the run date that loaded
    each row. Where it doesn't exist, it starts with the rows of ``initial``."""
    base = None if initial is None else initial.withColumn("as_of", F.lit(None).cast("date"))
    return BatchTable(spark, f"{path}/deliveries", WAREHOUSE, base, name)


def load_delivery_batches(table: BatchTable, reports: DataFrame, first, last) -> None:
    """Load the daily batch of every run date from ``first`` to ``last`` that has
    a report.

    The pages of all chosen runs are decoded and typed in one distributed pass and
    staged once (a written table cuts the lineage, so nothing is parsed twice and a
    lost executor costs only its own tasks). Each run date becomes one batch. Its
    rejected pages and rows, and the record of its pages, go to tables beside the
    warehouse and are there before the batch is published. Published run dates are
    skipped, so a restart loads no batch twice.
    """
    spark = table.spark
    table.recover()
    chosen = ops.chosen_runs(reports).withColumn("as_of", F.date_add("end_date", 1))
    chosen = chosen.where(F.col("as_of").between(F.lit(first).cast("date"), F.lit(last).cast("date")) & (F.col("start_date") == F.date_sub("as_of", 2)))
    # One id per run date: metadata bounded by the length of the range.
    todo = sorted({r["as_of"].isoformat() for r in chosen.select("as_of").collect()} - set(table.published_ids()))
    if not todo:
        return
    pending = chosen.where(F.col("as_of").cast("string").isin(todo)).select("run_id", "start_date", "end_date", "as_of")
    pages = reports.join(F.broadcast(pending), ["run_id", "start_date", "end_date"])
    staging = f"{table.path}/_staging/{uuid.uuid4().hex[:12]}"
    entries = ops.report_entries(ops.decode_pages(pages)).withColumn("as_of", F.date_add("end_date", 1))
    entries.write.parquet(staging)
    staged = spark.read.parquet(staging)
    # Left over from a job that stopped, these may be there already.
    rejects, loads = _load_records(table)
    rejects.load(staged.where(F.col("reason").isNotNull()), "as_of", todo, again=True)
    loads.load(pages.groupBy("as_of").agg(F.count("*").alias("pages")), "as_of", todo, again=True)
    table.load(staged.where(F.col("reason").isNull()), "as_of", todo)
    remove_own_folder(spark, staging)


def _load_records(table: BatchTable) -> tuple[BatchTable, BatchTable]:
    """The tables of rejects and of pages per batch that belong to a warehouse."""
    beside = lambda part, schema: BatchTable(table.spark, f"{table.path}_{part}", schema, name=f"{table.name}_{part}")
    return beside("rejects", REJECTS), beside("loads", LOADS)


def load_report(table: BatchTable) -> DataFrame:
    """One row per published run date of a warehouse: its pages, the rows that the
    table holds from it, and its rejected pages and rows."""
    rejects, loads = _load_records(table)
    count = lambda df, into: df.groupBy("as_of").agg(F.count("*").alias(into))
    published = loads.read_batches(table.published_ids())
    return (
        published.join(count(table.read(), "rows_loaded"), "as_of", "left")
        .join(count(rejects.read(), "rows_rejected"), "as_of", "left")
        .na.fill(0, ["rows_loaded", "rows_rejected"])
        .select("as_of", "pages", "rows_loaded", "rows_rejected")
    )


def _loaded_warehouse(spark: SparkSession, root: str, first, last, table_path: str | None, name: str | None = None) -> BatchTable:
    table = delivery_warehouse(spark, table_path or work_dir(spark, "delivery_warehouse"), _warehouse(spark, root), name)
    load_delivery_batches(table, _reports(spark, root), first, last)
    return table


def delivery_backfill(
    spark: SparkSession, root: str, first="2016-03-01", last="2016-06-30", table_path: str | None = None
) -> DataFrame:
    """Load every daily batch from ``first`` to ``last`` into the warehouse
    (which starts as ``delivery_dwh``); re-running resumes after the last
    published batch. Returns one row per run date: as_of, status, pages,
    rows_loaded, rows_rejected."""
    report = load_report(_loaded_warehouse(spark, root, first, last, table_path))
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("as_of"))
    status = F.when(F.col("pages").isNull(), "no_report").otherwise("loaded").alias("status")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pages", "rows_loaded", "rows_rejected")]
    return dates.join(report, "as_of", "left").select("as_of", status, *counts)


def delivery_load_report(
    spark: SparkSession, root: str, first="2016-03-01", last="2016-06-30", table_path: str | None = None
) -> DataFrame:
    """What the warehouse loads of the run dates ``first`` to ``last`` brought, read
    from the published batches. A warehouse without batches is loaded first."""
    path = table_path or work_dir(spark, "delivery_warehouse")
    table = delivery_warehouse(spark, path, _warehouse(spark, root))
    if table.published_ids() == [BASE]:
        load_delivery_batches(table, _reports(spark, root), first, last)
    return load_report(table).where(F.col("as_of").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def delivery_warehouse_publish(
    spark: SparkSession, root: str, first="2016-03-01", last="2016-06-30", table_path: str | None = None, name: str | None = None
) -> DataFrame:
    """Publish the daily batches of ``first`` to ``last`` to the warehouse table and
    return the table as anyone reads it by its name. Rows that were in the warehouse
    before have no as_of; overlapping windows load a delivery again."""
    table = _loaded_warehouse(spark, root, first, last, table_path, name)
    return spark.table(table.name).select("as_of", *DELIVERY_COLUMNS)


def delivery_daily_load(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, table_path: str | None = None) -> DataFrame:
    """The daily load of run date ``as_of``: validate the chosen run of the
    two-day window and append its rows to the warehouse all or nothing.
    Returns the rows this call appended (none when the batch was already
    published or the window has no report)."""
    table = delivery_warehouse(spark, table_path or work_dir(spark, "delivery_warehouse"), _warehouse(spark, root))
    before = set(table.published_ids())
    load_delivery_batches(table, _reports(spark, root), as_of, as_of)
    return table.read_batches(set(table.published_ids()) - before).select(*DELIVERY_COLUMNS)


# ------------------------------------------------------------------ analytics


def delivery_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return an.delivery_status_counts(current_deliveries(spark, root))


def delivery_duration_by_fleet(spark: SparkSession, root: str) -> DataFrame:
    return an.delivery_duration_by_fleet(
        checkpointed_deliveries(spark, root, "fleet", "created_at_timestamp", "delivered_timestamp")
    )


def approx_delivery_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_delivery_duration_quantiles(current_deliveries(spark, root))


def driver_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return an.driver_daily_stats(current_deliveries(spark, root))


def restaurant_city_revenue(spark: SparkSession, root: str) -> DataFrame:
    return an.restaurant_city_revenue(current_deliveries(spark, root))


def delivery_fee_share(spark: SparkSession, root: str) -> DataFrame:
    return an.delivery_fee_share(current_deliveries(spark, root))


def late_deliveries(spark: SparkSession, root: str, limit_minutes: float = 60) -> DataFrame:
    return an.late_deliveries(current_deliveries(spark, root), limit_minutes)


def delivery_local_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return an.delivery_local_hour_profile(current_deliveries(spark, root))


def delivery_timestamp_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return an.delivery_timestamp_anomalies(current_deliveries(spark, root))


def delivery_invalid_fields(spark: SparkSession, root: str) -> DataFrame:
    return an.delivery_invalid_fields(current_deliveries(spark, root))


def approx_distinct_customers_per_city(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_distinct_customers_per_city(current_deliveries(spark, root))


def top_restaurants_per_city(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return an.top_restaurants_per_city(current_deliveries(spark, root), k)


def restaurant_name_canonical(spark: SparkSession, root: str) -> DataFrame:
    return an.restaurant_name_canonical(checkpointed_deliveries(spark, root, "restaurant_name"))


def delivery_pii_masked_export(spark: SparkSession, root: str, export_path: str | None = None) -> DataFrame:
    """Write current deliveries with customer data masked; returns the export."""
    path = export_path or work_dir(spark, "delivery_export")
    an.delivery_pii_masked_export(current_deliveries(spark, root)).write.mode("overwrite").parquet(f"{path}/data")
    return spark.read.schema(DELIVERY).parquet(f"{path}/data").select(*DELIVERY_COLUMNS)


def delivery_stratified_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return an.delivery_stratified_sample(checkpointed_deliveries(spark, root), fraction, seed)


def driver_shift_sessions(spark: SparkSession, root: str, gap_minutes: float = 120) -> DataFrame:
    return an.driver_shift_sessions(
        checkpointed_deliveries(spark, root, "driver_username", "created_at_timestamp"), gap_minutes
    )


def fleet_peak_open_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per fleet and day, the most deliveries under way at once."""
    return an.fleet_peak_open_deliveries(current_deliveries(spark, root))


# ------------------------------------------------------------------ SQL statements
#
# The same validation, typing and version choice stated in DuckDB SQL over
# views named after the raw tables. Cell expressions are generated from the
# field list so that the 21 columns are written once.

_NUMERIC_JSON = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_ISO = ops.ISO_DATE_TIME
_OFFSET = ops.HAS_OFFSET


def _cell_sql(i: int, name: str) -> tuple[str, str]:
    t = f"json_type(el->{i})"
    txt = f"(el->>{i})"
    if name in ops.STRING_FIELDS:
        return txt, f"{t} IN ('VARCHAR', 'NULL')"
    if name in ops.DOUBLE_FIELDS:
        v = f"TRY_CAST({txt} AS DOUBLE)"
        return v, f"({t} = 'NULL' OR ({t} IN {_NUMERIC_JSON[:-1]}, 'VARCHAR') AND {v} IS NOT NULL))"
    if name in ops.MONEY_FIELDS:
        wide = f"TRY_CAST({txt} AS DECIMAL(38,18))"
        exact = f"TRY_CAST({wide} AS DECIMAL(18,2))"
        return exact, f"({t} = 'NULL' OR ({t} IN {_NUMERIC_JSON[:-1]}, 'VARCHAR') AND {exact} = {wide}))"
    zoned = f"CASE WHEN regexp_matches({txt}, '{_OFFSET}') THEN {txt} ELSE {txt} || 'Z' END"
    ts = f"TRY_CAST({zoned} AS TIMESTAMPTZ)"
    return ts, f"({t} = 'NULL' OR ({t} = 'VARCHAR' AND regexp_matches({txt}, '{_ISO}') AND {ts} IS NOT NULL))"


_CELLS = [_cell_sql(i, n) for i, n in enumerate(DELIVERY_COLUMNS)]
_VALUES_SQL = ",\n         ".join(f"{v} AS {n}" for (v, _), n in zip(_CELLS, DELIVERY_COLUMNS))
_OKS_SQL = "\n           AND ".join(ok for _, ok in _CELLS)
_HEADER_SQL = "[" + ", ".join(f"'{n}'" for n in DELIVERY_COLUMNS) + "]"
_COLS_SQL = ", ".join(DELIVERY_COLUMNS)

_PARSED_SQL = f"""
p AS (
  SELECT request_id, run_id, start_date, end_date, page, fetched_at, status_code,
         octet_length(body) AS n_bytes, try(decode(body)) AS text
  FROM delivery_reports),
j AS (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM p),
pages AS (
  SELECT *, CASE
      WHEN status_code <> 200 THEN 'http_status'
      WHEN n_bytes > {ops.MAX_BODY_BYTES} THEN 'too_large'
      WHEN text IS NULL THEN 'invalid_utf8'
      WHEN doc IS NULL THEN 'invalid_json'
      WHEN json_type(doc) <> 'ARRAY' OR json_array_length(doc) = 0 THEN 'empty_report'
      WHEN json_type(doc->0) <> 'ARRAY'
           OR NOT COALESCE(list_bool_and([json_type(doc->0->k) = 'VARCHAR'
                                          FOR k IN range(CAST(json_array_length(doc->0) AS BIGINT))]), false)
           OR TRY_CAST(doc->0 AS VARCHAR[]) IS DISTINCT FROM {_HEADER_SQL} THEN 'header_mismatch'
    END AS page_reason
  FROM j),
elements AS (
  SELECT request_id, run_id, start_date, end_date, page, fetched_at, CAST(i AS INTEGER) AS row_number, doc->i AS el
  FROM (SELECT *, unnest(range(1, CAST(json_array_length(doc) AS BIGINT))) AS i FROM pages WHERE page_reason IS NULL)),
typed AS (
  SELECT request_id, run_id, start_date, end_date, page, fetched_at, row_number,
         COALESCE(json_type(el) = 'ARRAY' AND json_array_length(el) = {len(DELIVERY_COLUMNS)}, false) AS count_ok,
         {_VALUES_SQL},
         COALESCE({_OKS_SQL}, false) AS cells_ok
  FROM elements),
good AS (SELECT * FROM typed WHERE count_ok AND cells_ok),
rejects AS (
  SELECT request_id, run_id, CAST(NULL AS INTEGER) AS row_number, page_reason AS reason FROM pages
  WHERE page_reason IS NOT NULL
  UNION ALL
  SELECT request_id, run_id, row_number, CASE WHEN NOT count_ok THEN 'cell_count' ELSE 'bad_value' END
  FROM typed WHERE NOT (count_ok AND cells_ok))
"""

_ORDER_ALL = ", ".join(f"{c} DESC NULLS LAST" for c in DELIVERY_COLUMNS)
_CURRENT_SQL = f"""
{_PARSED_SQL},
versions AS (
  SELECT {_COLS_SQL}, 1 AS src, fetched_at, request_id, row_number FROM good
  UNION ALL
  SELECT {_COLS_SQL}, 0 AS src, NULL AS fetched_at, NULL AS request_id, NULL AS row_number FROM delivery_dwh),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY delivery_uuid
      ORDER BY last_delivery_status_timestamp DESC NULLS LAST, src DESC, fetched_at DESC NULLS LAST,
               request_id DESC NULLS LAST, row_number DESC NULLS LAST, {_ORDER_ALL}) AS rn
  FROM versions),
current AS (SELECT {_COLS_SQL} FROM ranked WHERE rn = 1)
"""

DELIVERY_PARSE_SQL = f"WITH {_PARSED_SQL}\nSELECT {_COLS_SQL} FROM good"
DELIVERY_REJECTS_SQL = f"WITH {_PARSED_SQL}\nSELECT request_id, row_number, reason FROM rejects"
DELIVERY_UPSERT_LATEST_SQL = f"WITH {_CURRENT_SQL}\nSELECT {_COLS_SQL} FROM current"

_UTC_DAY = "CAST(timezone('UTC', created_at_timestamp) AS DATE)"
_MINUTES = "(epoch_us(delivered_timestamp) - epoch_us(created_at_timestamp)) / 60000000.0"

DELIVERY_STATUS_COUNTS_SQL = f"""WITH {_CURRENT_SQL}
SELECT fleet, {_UTC_DAY} AS day, last_delivery_status, COUNT(*) AS deliveries FROM current GROUP BY 1, 2, 3
"""

DELIVERY_DURATION_BY_FLEET_SQL = f"""WITH {_CURRENT_SQL},
m AS (SELECT fleet, {_UTC_DAY} AS day, {_MINUTES} AS minutes FROM current
      WHERE created_at_timestamp IS NOT NULL AND delivered_timestamp IS NOT NULL)
SELECT fleet, day, COUNT(*) AS delivered, AVG(minutes) AS mean_minutes, median(minutes) AS median_minutes,
       MAX(minutes) AS max_minutes
FROM m GROUP BY 1, 2
"""

DRIVER_DAILY_STATS_SQL = f"""WITH {_CURRENT_SQL}
SELECT driver_username, {_UTC_DAY} AS day, COUNT(*) AS deliveries,
       COUNT(*) FILTER (WHERE last_delivery_status = 'delivered') AS delivered,
       COALESCE(SUM(distance_restaurant_to_customer), 0.0) AS km,
       CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS revenue
FROM current GROUP BY 1, 2
"""

DELIVERY_FEE_SHARE_SQL = f"""WITH {_CURRENT_SQL},
g AS (
  SELECT fleet, lower(trim(payment_type)) AS payment, COUNT(*) AS deliveries,
         CAST(COALESCE(SUM(delivery_fee), 0) AS DECIMAL(38,2)) AS fee_total,
         CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS order_total
  FROM current GROUP BY 1, 2)
SELECT *, CAST(fee_total AS DOUBLE) / NULLIF(CAST(order_total AS DOUBLE), 0) AS fee_share FROM g
"""

LATE_DELIVERIES_SQL = f"""WITH {_CURRENT_SQL}
SELECT delivery_uuid, fleet, created_at_timestamp, delivered_timestamp, {_MINUTES} AS minutes
FROM current
WHERE created_at_timestamp IS NOT NULL AND delivered_timestamp IS NOT NULL AND {_MINUTES} > 60
"""

DELIVERY_TIMESTAMP_ANOMALIES_SQL = f"""WITH {_CURRENT_SQL}
SELECT delivery_uuid, 'pickup_before_created' AS anomaly, fleet FROM current WHERE pickup_timestamp < created_at_timestamp
UNION ALL SELECT delivery_uuid, 'delivered_before_pickup', fleet FROM current WHERE delivered_timestamp < pickup_timestamp
UNION ALL SELECT delivery_uuid, 'delivered_without_time', fleet FROM current
  WHERE last_delivery_status = 'delivered' AND delivered_timestamp IS NULL
UNION ALL SELECT delivery_uuid, 'time_without_delivered', fleet FROM current
  WHERE delivered_timestamp IS NOT NULL AND last_delivery_status IS DISTINCT FROM 'delivered'
"""

DELIVERY_INVALID_FIELDS_SQL = f"""WITH {_CURRENT_SQL}
SELECT delivery_uuid, 'customer_zipcode' AS field, customer_zipcode AS value FROM current
  WHERE NOT COALESCE(regexp_full_match(customer_zipcode, '[0-9]{{5}}'), false)
UNION ALL SELECT delivery_uuid, 'customer_phone_number', customer_phone_number FROM current
  WHERE NOT COALESCE(regexp_full_match(customer_phone_number, '\\+[0-9]+( [0-9]+)*'), false)
UNION ALL SELECT delivery_uuid, 'timezone', NULL FROM current WHERE timezone IS NULL
UNION ALL SELECT delivery_uuid, 'distance_restaurant_to_customer', NULL FROM current
  WHERE distance_restaurant_to_customer IS NULL OR distance_restaurant_to_customer < 0
UNION ALL SELECT delivery_uuid, 'distance_driver_to_restaurant', NULL FROM current
  WHERE distance_driver_to_restaurant IS NULL OR distance_driver_to_restaurant < 0
UNION ALL SELECT delivery_uuid, 'total', NULL FROM current WHERE total IS NULL OR total < 0
"""

DRIVER_SHIFT_SESSIONS_SQL = f"""WITH {_CURRENT_SQL},
d AS (
  SELECT driver_username, created_at_timestamp AS t,
         LAG(created_at_timestamp) OVER (PARTITION BY driver_username ORDER BY created_at_timestamp) AS prev
  FROM current WHERE driver_username IS NOT NULL AND created_at_timestamp IS NOT NULL),
s AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(t) - epoch_us(prev) > 7200000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY driver_username ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM d)
SELECT driver_username, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS deliveries
FROM s GROUP BY driver_username, session
"""

DELIVERY_RUN_AUDIT_SQL = f"""WITH {_PARSED_SQL},
runs AS (
  SELECT run_id, start_date, end_date, COUNT(*) AS pages,
         COUNT(*) FILTER (WHERE page_reason IS NULL) AS accepted_pages, MIN(fetched_at) AS first_fetched_at,
         MAX(fetched_at) AS last_fetch
  FROM pages GROUP BY 1, 2, 3),
g AS (SELECT run_id, COUNT(*) AS good_rows FROM good GROUP BY 1),
r AS (SELECT run_id, COUNT(*) AS rejects FROM rejects GROUP BY 1),
c AS (
  SELECT run_id FROM (
    SELECT run_id, ROW_NUMBER() OVER (PARTITION BY start_date, end_date ORDER BY last_fetch DESC, run_id DESC) AS rn
    FROM runs) WHERE rn = 1)
SELECT runs.run_id, start_date, end_date, pages, accepted_pages, COALESCE(good_rows, 0) AS good_rows,
       COALESCE(rejects, 0) AS rejects, first_fetched_at, c.run_id IS NOT NULL AS chosen
FROM runs LEFT JOIN g USING (run_id) LEFT JOIN r USING (run_id) LEFT JOIN c ON c.run_id = runs.run_id
"""

WAREHOUSE_DUPLICATE_DELIVERIES_SQL = f"""
SELECT delivery_uuid, COUNT(*) AS copies, COUNT(DISTINCT last_delivery_status) AS statuses,
       COUNT(DISTINCT ({_COLS_SQL})) = 1 AS identical
FROM delivery_dwh GROUP BY delivery_uuid HAVING COUNT(*) > 1
"""


def delivery_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted minutes of held-out delivered deliveries."""
    from ledgerspark.operators.models import delivery_duration_model as model

    return model(current_deliveries(spark, root))

FLEET_PEAK_OPEN_DELIVERIES_SQL = f"""WITH {_CURRENT_SQL},
o AS (
  SELECT fleet, timezone('UTC', created_at_timestamp) AS s, timezone('UTC', delivered_timestamp) AS e
  FROM current WHERE created_at_timestamp < delivered_timestamp),
d AS (
  SELECT *, unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND)::TIMESTAMP,
                                   INTERVAL 1 DAY)) AS midnight
  FROM o),
m AS (SELECT DISTINCT fleet, CAST(midnight AS DATE) AS day, greatest(s, midnight) AS moment FROM d),
c AS (
  SELECT m.fleet, m.day, m.moment, COUNT(*) AS n
  FROM m JOIN d ON m.fleet IS NOT DISTINCT FROM d.fleet AND m.day = CAST(d.midnight AS DATE)
             AND d.s <= m.moment AND m.moment < d.e
  GROUP BY 1, 2, 3)
SELECT fleet, day, MAX(n) AS peak_open, timezone('UTC', arg_max(moment, (n, -epoch_us(moment)))) AS peak_at
FROM c GROUP BY 1, 2
"""
