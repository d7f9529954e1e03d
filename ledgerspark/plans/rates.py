"""Exchange-rate jobs: read ``fx_responses`` / ``currency_conversion`` from a
folder of Parquet tables and run one operator.

``*_SQL`` constants restate a job's result in DuckDB SQL over views named
after the raw tables; the tests run both and compare.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.operators import rates as ops
from ledgerspark.operators.orders import unique_purchases
from ledgerspark.sinks.batches import BatchTable
from ledgerspark.session import work_dir
from ledgerspark.sources.tables import CURRENCY_CONVERSION, read_table, spread


def _responses(spark: SparkSession, root: str) -> DataFrame:
    # Few rows of large bodies: parsing them needs every task slot.
    return spread(read_table(spark, root, "fx_responses"))


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "currency_conversion")


def daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """One rate per (base_code, date, currency_code): received responses
    merged over the stored rates (the input of the daily-series jobs)."""
    return ops.upsert_rates(_responses(spark, root), _stored(spark, root))


# Acceptance rule and normalisation: a 200 response whose body is a UTF-8 JSON
# object with success true, a text base, and rates mapping date keys to
# objects of JSON numbers or nulls.
_DECODED_SQL = """
raw AS (
  SELECT request_id, base AS requested_base, start_date, end_date, fetched_at, status_code,
         CASE WHEN json_valid(try(decode(body))) THEN try(decode(body))::JSON END AS doc
  FROM fx_responses),
chk AS (
  SELECT *,
         COALESCE(json_type(doc) = 'OBJECT', false) AS is_object,
         COALESCE(json_type(doc, '$.success') = 'BOOLEAN', false) AS success_is_bool,
         COALESCE(json_extract(doc, '$.success')::VARCHAR = 'true', false) AS success_true,
         COALESCE(json_type(doc, '$.base') = 'VARCHAR', false) AS base_ok,
         COALESCE(json_type(doc, '$.rates') = 'OBJECT', false) AS rates_obj
  FROM raw),
dates AS (
  SELECT request_id, k AS date_key, doc->'rates'->k AS quotes
  FROM (SELECT request_id, doc, unnest(json_keys(doc, '$.rates')) AS k FROM chk WHERE rates_obj)),
quotes AS (
  SELECT request_id, date_key, c AS currency_code, quotes->c AS v
  FROM (SELECT request_id, date_key, quotes, unnest(json_keys(quotes)) AS c
        FROM dates WHERE json_type(quotes) = 'OBJECT')),
bad AS (
  SELECT request_id FROM dates
  WHERE NOT (regexp_full_match(date_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(date_key, '%Y-%m-%d') IS NOT NULL
             AND json_type(quotes) = 'OBJECT')
  UNION
  SELECT request_id FROM quotes WHERE json_type(v) NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')),
decoded AS (
  SELECT *,
         status_code = 200 AND is_object AND success_is_bool AND success_true AND base_ok AND rates_obj
           AND request_id NOT IN (SELECT request_id FROM bad) AS accepted
  FROM chk),
normalized AS (
  SELECT d.request_id, d.fetched_at, d.doc->>'base' AS base_code, CAST(q.date_key AS DATE) AS date,
         TRY_CAST(q.v AS DOUBLE) AS rate, q.currency_code
  FROM quotes q JOIN decoded d USING (request_id)
  WHERE d.accepted)
"""

FX_NORMALIZE_SQL = f"""
WITH {_DECODED_SQL}
SELECT base_code, date, rate, currency_code FROM normalized
"""


def fx_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Accepted responses to one row per (base, date, quote currency)."""
    return ops.fx_normalize(_responses(spark, root))


FX_RESPONSE_ERRORS_SQL = f"""
WITH {_DECODED_SQL}
SELECT request_id, status_code,
       CASE WHEN is_object AND success_is_bool AND NOT success_true
                 AND COALESCE(json_type(doc, '$.error.info') = 'VARCHAR', false)
            THEN doc->>'$.error.info'
            WHEN status_code <> 200 THEN 'http ' || CAST(status_code AS VARCHAR)
            ELSE 'malformed body' END AS reason
FROM decoded WHERE NOT accepted
"""


def fx_response_errors(spark: SparkSession, root: str) -> DataFrame:
    """Rejected responses with the reason."""
    return ops.fx_response_errors(_responses(spark, root))


FX_AVERAGE_RATE_SQL = """
SELECT AVG(rate) AS avg_rate, printf('%.4f', AVG(rate)) AS avg_rate_text
FROM currency_conversion
WHERE base_code = 'EUR' AND currency_code = 'USD' AND date BETWEEN DATE '2021-03-20' AND DATE '2021-11-26'
"""


def fx_average_rate(
    spark: SparkSession, root: str, base="EUR", target="USD", start="2021-03-20", end="2021-11-26"
) -> DataFrame:
    """Mean stored rate of one pair over an inclusive period."""
    return ops.fx_average_rate(_stored(spark, root), base, target, start, end)


_DAILY_SQL = f"""
{_DECODED_SQL},
latest AS (
  SELECT base_code, date, currency_code, rate FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY base_code, date, currency_code
                                 ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM normalized) WHERE rn = 1),
daily AS (
  SELECT * FROM latest
  UNION ALL
  SELECT s.base_code, s.date, s.currency_code, MAX(s.rate) AS rate
  FROM currency_conversion s
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.base_code = s.base_code AND l.date = s.date
                    AND l.currency_code = s.currency_code)
  GROUP BY 1, 2, 3)
"""

FX_UPSERT_RATES_SQL = f"""
WITH {_DAILY_SQL}
SELECT base_code, date, currency_code, rate FROM daily
"""


def fx_upsert_rates(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge received rates into the stored table (one rate per key) and
    publish the result as the table's new snapshot; returns that snapshot.

    The table at ``table_path`` starts as ``currency_conversion``; later runs
    merge into what it holds, so running again on the same responses changes
    nothing."""
    table = BatchTable(spark, table_path or work_dir(spark, "fx_rates"), CURRENCY_CONVERSION, base=_stored(spark, root))
    table.replace(ops.upsert_rates(_responses(spark, root), table.read()))
    return table.read().select("base_code", "date", "currency_code", "rate")


FX_MONTHLY_AVERAGE_SQL = f"""
WITH {_DAILY_SQL}
SELECT base_code, currency_code, strftime(date, '%Y-%m') AS month, AVG(rate) AS avg_rate,
       COUNT(*) AS n_days, MIN(rate) AS min_rate, MAX(rate) AS max_rate
FROM daily WHERE rate IS NOT NULL GROUP BY 1, 2, 3
"""


def fx_monthly_average(spark: SparkSession, root: str) -> DataFrame:
    return ops.fx_monthly_average(daily_rates(spark, root))


FX_PERIOD_AVERAGE_ALL_PAIRS_SQL = f"""
WITH {_DAILY_SQL}
SELECT base_code, currency_code, AVG(rate) AS avg_rate, COUNT(*) AS n_days
FROM daily WHERE rate IS NOT NULL AND date BETWEEN DATE '2021-03-20' AND DATE '2021-11-26'
GROUP BY 1, 2
"""


def fx_period_average_all_pairs(spark: SparkSession, root: str, start="2021-03-20", end="2021-11-26") -> DataFrame:
    return ops.fx_period_average_all_pairs(daily_rates(spark, root), start, end)


FX_CROSS_RATES_SQL = f"""
WITH {_DAILY_SQL},
legs AS (SELECT date, currency_code, rate FROM daily WHERE base_code = 'EUR' AND rate IS NOT NULL AND rate <> 0)
SELECT a.date, a.currency_code AS from_code, b.currency_code AS to_code, b.rate / a.rate AS rate
FROM legs a JOIN legs b ON a.date = b.date AND a.currency_code <> b.currency_code
"""


def fx_cross_rates(spark: SparkSession, root: str, pivot="EUR") -> DataFrame:
    return ops.fx_cross_rates(daily_rates(spark, root), pivot)


FX_INVERSE_RATES_SQL = f"""
WITH {_DAILY_SQL}
SELECT currency_code AS base_code, date, base_code AS currency_code, 1.0 / rate AS rate
FROM daily WHERE rate IS NOT NULL AND rate <> 0 AND base_code <> currency_code
"""


def fx_inverse_rates(spark: SparkSession, root: str) -> DataFrame:
    return ops.fx_inverse_rates(daily_rates(spark, root))


FX_GAP_FILL_DAILY_SQL = f"""
WITH {_DAILY_SQL},
k AS (SELECT base_code, currency_code, date, rate FROM daily WHERE rate IS NOT NULL),
span AS (
  SELECT base_code, currency_code,
         CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM k GROUP BY 1, 2)
SELECT s.base_code, s.currency_code, s.date, k.rate, k.date AS source_date, s.date <> k.date AS filled
FROM span s ASOF JOIN k
  ON s.base_code = k.base_code AND s.currency_code = k.currency_code AND s.date >= k.date
"""


def fx_gap_fill_daily(spark: SparkSession, root: str) -> DataFrame:
    return ops.fx_gap_fill_daily(daily_rates(spark, root))


FX_DAILY_CHANGE_SQL = f"""
WITH {_DAILY_SQL},
p AS (
  SELECT base_code, currency_code, date, rate,
         LAG(date) OVER w AS prev_date, LAG(rate) OVER w AS prev_rate
  FROM daily WHERE rate IS NOT NULL AND rate > 0
  WINDOW w AS (PARTITION BY base_code, currency_code ORDER BY date))
SELECT base_code, currency_code, date, prev_date, CAST(date - prev_date AS INTEGER) AS days_apart,
       rate / prev_rate - 1 AS pct_change
FROM p WHERE prev_date IS NOT NULL
"""


def fx_daily_change(spark: SparkSession, root: str) -> DataFrame:
    return ops.fx_daily_change(daily_rates(spark, root))


FX_ROLLING_AVERAGE_7D_SQL = f"""
WITH {_DAILY_SQL}
SELECT base_code, currency_code, date,
       AVG(rate) OVER w AS avg_7d, CAST(COUNT(rate) OVER w AS INTEGER) AS n_days
FROM daily WHERE rate IS NOT NULL
WINDOW w AS (PARTITION BY base_code, currency_code ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def fx_rolling_average_7d(spark: SparkSession, root: str) -> DataFrame:
    return ops.fx_rolling_average_7d(daily_rates(spark, root))


FX_MONTHLY_VOLATILITY_SQL = f"""
WITH {_DAILY_SQL},
r AS (
  SELECT base_code, currency_code, date,
         ln(rate / LAG(rate) OVER (PARTITION BY base_code, currency_code ORDER BY date)) AS r
  FROM daily WHERE rate IS NOT NULL AND rate > 0)
SELECT base_code, currency_code, strftime(date, '%Y-%m') AS month, COUNT(*) AS n_returns,
       CASE WHEN COUNT(*) > 1 THEN stddev_samp(r) END AS volatility
FROM r WHERE r IS NOT NULL GROUP BY 1, 2, 3
"""


def fx_monthly_volatility(spark: SparkSession, root: str) -> DataFrame:
    return ops.fx_monthly_volatility(daily_rates(spark, root))


FX_OUTLIER_RATES_SQL = f"""
WITH {_DAILY_SQL},
n AS (
  SELECT base_code, currency_code, date, rate,
         LAG(rate) OVER w AS prev_rate, LEAD(rate) OVER w AS next_rate
  FROM daily WHERE rate IS NOT NULL
  WINDOW w AS (PARTITION BY base_code, currency_code ORDER BY date))
SELECT * FROM n
WHERE prev_rate IS NOT NULL AND next_rate IS NOT NULL AND rate > 0 AND prev_rate > 0 AND next_rate > 0
  AND abs(rate / prev_rate - 1) > 0.5 AND abs(rate / next_rate - 1) > 0.5
"""


def fx_outlier_rates(spark: SparkSession, root: str, limit: float = 0.5) -> DataFrame:
    return ops.fx_outlier_rates(daily_rates(spark, root), limit)


FX_MISSING_DATES_SQL = f"""
WITH {_DECODED_SQL},
periods AS (
  SELECT request_id, doc->>'base' AS base_code,
         try_strptime(doc->>'start_date', '%Y-%m-%d')::DATE AS s,
         try_strptime(doc->>'end_date', '%Y-%m-%d')::DATE AS e
  FROM decoded WHERE accepted),
covered AS (
  SELECT base_code, date, COUNT(*) AS n_responses FROM (
    SELECT base_code, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date
    FROM periods WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e)
  GROUP BY 1, 2),
keyed AS (
  SELECT DISTINCT d.doc->>'base' AS base_code, CAST(t.date_key AS DATE) AS date
  FROM dates t JOIN decoded d USING (request_id) WHERE d.accepted)
SELECT c.base_code, c.date, c.n_responses FROM covered c
WHERE NOT EXISTS (SELECT 1 FROM keyed k WHERE k.base_code = c.base_code AND k.date = c.date)
"""


def fx_missing_dates(spark: SparkSession, root: str) -> DataFrame:
    return ops.fx_missing_dates(_responses(spark, root))


FX_CONFLICTING_RATES_SQL = f"""
WITH {_DECODED_SQL},
allr AS (
  SELECT base_code, date, currency_code, rate FROM normalized
  UNION ALL SELECT base_code, date, currency_code, rate FROM currency_conversion),
g AS (
  SELECT base_code, date, currency_code, COUNT(DISTINCT rate) AS n_values,
         MIN(rate) AS min_rate, MAX(rate) AS max_rate
  FROM allr WHERE rate IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN min_rate > 0 THEN max_rate / min_rate - 1 END AS spread
FROM g WHERE n_values >= 2
"""


def fx_conflicting_rates(spark: SparkSession, root: str) -> DataFrame:
    return ops.fx_conflicting_rates(_responses(spark, root), _stored(spark, root))


FX_REFETCH_SLICES_SQL = f"""
WITH {_DECODED_SQL},
e AS (
  SELECT request_id, status_code,
         CASE WHEN is_object AND success_is_bool AND NOT success_true
                   AND COALESCE(json_type(doc, '$.error.info') = 'VARCHAR', false)
              THEN doc->>'$.error.info'
              WHEN status_code <> 200 THEN 'http ' || CAST(status_code AS VARCHAR)
              ELSE 'malformed body' END AS reason
  FROM decoded),
s AS (
  SELECT upper(trim(d.requested_base)) AS base, d.start_date, d.end_date, d.accepted, d.fetched_at,
         d.request_id, d.status_code, e.reason
  FROM decoded d JOIN e USING (request_id)),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY base, start_date, end_date
                               ORDER BY fetched_at DESC, request_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY base, start_date, end_date) AS attempts,
         bool_or(accepted) OVER (PARTITION BY base, start_date, end_date) AS any_ok
  FROM s)
SELECT base, start_date, end_date, attempts, status_code AS last_status, reason AS last_reason
FROM ranked WHERE rn = 1 AND NOT any_ok
"""


def fx_refetch_slices(spark: SparkSession, root: str) -> DataFrame:
    return ops.fx_refetch_slices(_responses(spark, root))


def fx_rate_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day rate forecast per pair from its daily history."""
    return ops.fx_rate_forecast(daily_rates(spark, root))


# Stored rates as loaded by this package: the four rate columns plus the id
# of the response each row came from (NULL for rows loaded elsewhere).
RATE_STORE = T.StructType(CURRENCY_CONVERSION.fields + [T.StructField("request_id", T.StringType())])
RATE_REJECTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def rate_store(spark: SparkSession, path: str, initial: DataFrame | None = None, name: str | None = None) -> BatchTable:
    """The stored-rates table below ``path``. Where it doesn't exist, it starts
    with the rows of ``initial``."""
    base = None if initial is None else initial.withColumn("request_id", F.lit(None).cast("string"))
    return BatchTable(spark, f"{path}/rates", RATE_STORE, base, name)


def load_rate_responses(table: BatchTable, responses: DataFrame, on_error: str = "skip") -> tuple[int, DataFrame]:
    """Append the normalised rows of ``responses`` to ``table`` as one batch.

    Responses whose rows an earlier published batch already holds are
    skipped, so a restart after a stop appends no response twice. Rejected
    responses append nothing; they are kept with their reasons in a table beside
    it. Returns (rows appended, rejects).

    With ``on_error="raise"`` a rejected response stops the load before
    anything is appended; the error states the provider's reason.
    """
    if on_error not in ("skip", "raise"):
        raise ValueError(f"on_error must be 'skip' or 'raise', not {on_error!r}")
    decoded = ops.decode_fx_responses(responses)
    if on_error == "raise":
        failed = decoded.where(~F.col("accepted")).select("request_id", "reason").first()
        if failed:
            raise ValueError(f"rate request {failed['request_id']} failed: {failed['reason']}")
    table.recover()
    loaded = table.read().where(F.col("request_id").isNotNull()).select("request_id").distinct()
    pending = decoded.join(loaded, "request_id", "left_anti")
    batch = f"load-{uuid.uuid4().hex[:12]}"
    rejects = BatchTable(table.spark, f"{table.path}_rejects", RATE_REJECTS, name=f"{table.name}_rejects")
    failed = decoded.where(~F.col("accepted")).select("request_id", "status_code", "reason")
    rejects.load(failed.withColumn("_batch", F.lit(batch)), "_batch", [batch])
    rows = ops.normalize_decoded(pending, keep=["request_id"]).withColumn("_batch", F.lit(batch))
    return table.load(rows, "_batch", [batch])[batch], rejects.read_batches([batch])


def fx_replay_loads(
    spark: SparkSession,
    root: str,
    base="EUR",
    target="USD",
    start="2021-03-20",
    end="2021-11-26",
    table_path: str | None = None,
    name: str | None = None,
    on_error: str = "skip",
) -> DataFrame:
    """Run the exchange-rate job once for every received response, in the order in
    which they came, on one stored table. Returns a log line per run: what it added,
    what the table held after it, and the mean rate of one pair at that moment.

    All runs are appended in one pass; the state after each follows from running
    sums. A response that the table holds already adds nothing. With
    ``on_error="raise"`` the first failed run ends the replay: the runs before it
    stay, and the error states its reason."""
    table = rate_store(spark, table_path or work_dir(spark, "rate_store"), _stored(spark, root), name)
    responses = _responses(spark, root)
    runs = ops.decode_fx_responses(responses).select("request_id", "fetched_at", "accepted", "reason")
    failed = None
    if on_error == "raise":
        failed = runs.where(~F.col("accepted")).orderBy("fetched_at", "request_id").first()
    if failed:
        earlier = F.struct("fetched_at", "request_id") < F.struct(F.lit(failed["fetched_at"]), F.lit(failed["request_id"]))
        responses = responses.where(earlier)
    sums = ops.pair_sums(base, target, start, end)
    before = table.read().agg(*sums).first()
    known = set(table.published_ids())
    load_rate_responses(table, responses)
    if failed:
        raise ValueError(f"rate request {failed['request_id']} failed: {failed['reason']}")
    added = table.read_batches(set(table.published_ids()) - known).groupBy("request_id").agg(*sums)
    return ops.replay_log(runs, added, before.asDict())


def fx_load_and_average(
    spark: SparkSession,
    root: str,
    base="EUR",
    target="USD",
    start="2021-03-20",
    end="2021-11-26",
    table_path: str | None = None,
    on_error: str = "skip",
) -> DataFrame:
    """The exchange-rate job end to end: normalise the received responses,
    append them to the stored rates (which start as ``currency_conversion``),
    then average one pair over a period from the stored table. ``on_error``
    is that of :func:`load_rate_responses`."""
    table = rate_store(spark, table_path or work_dir(spark, "rate_store"), _stored(spark, root))
    appended, _ = load_rate_responses(table, _responses(spark, root), on_error)
    stored = table.read()
    avg = ops.fx_average_rate(stored, base, target, start, end)
    return avg.select(F.lit(appended).cast("bigint").alias("rows_appended"), "avg_rate", "avg_rate_text")


FX_LOAD_AND_AVERAGE_SQL = f"""
WITH {_DECODED_SQL},
stored AS (
  SELECT base_code, date, rate, currency_code FROM currency_conversion
  UNION ALL SELECT base_code, date, rate, currency_code FROM normalized)
SELECT (SELECT COUNT(*) FROM normalized) AS rows_appended, AVG(rate) AS avg_rate,
       printf('%.4f', AVG(rate)) AS avg_rate_text
FROM stored
WHERE base_code = 'EUR' AND currency_code = 'USD' AND date BETWEEN DATE '2021-03-20' AND DATE '2021-11-26'
"""


FX_PAIR_COVERAGE_SQL = f"""
WITH {_DAILY_SQL},
g AS (
  SELECT base_code, currency_code, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS days_with_rate
  FROM daily WHERE rate IS NOT NULL GROUP BY 1, 2)
SELECT base_code, currency_code, first_date, last_date, days_with_rate,
       CAST(last_date - first_date + 1 AS BIGINT) AS calendar_days,
       days_with_rate / CAST(last_date - first_date + 1 AS DOUBLE) AS coverage
FROM g
"""


def fx_pair_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How completely each pair's daily series is filled."""
    return ops.fx_pair_coverage(daily_rates(spark, root))


FX_RATE_HISTORY_SQL = f"""
WITH {_DECODED_SQL},
known AS (
  SELECT base_code, date, currency_code, 1 AS received, fetched_at AS known_from, arg_max(ROW(rate), request_id)[1] AS rate
  FROM normalized GROUP BY ALL
  UNION ALL
  SELECT base_code, date, currency_code, 0, NULL, MAX(rate) FROM currency_conversion GROUP BY ALL),
marked AS (
  SELECT *, ROW_NUMBER() OVER w = 1 OR rate IS DISTINCT FROM LAG(rate) OVER w AS is_new
  FROM known WINDOW w AS (PARTITION BY base_code, date, currency_code ORDER BY received, known_from))
SELECT base_code, date, currency_code, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, rate, known_from,
       LEAD(known_from) OVER w AS known_to
FROM marked WHERE is_new
WINDOW w AS (PARTITION BY base_code, date, currency_code ORDER BY received, known_from)
"""


def fx_rate_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each daily rate, to reproduce earlier reports."""
    return ops.fx_rate_history(_responses(spark, root), _stored(spark, root))


REVENUE_IN_CURRENCIES_SQL = f"""
WITH {_DAILY_SQL},
quoted AS (SELECT currency_code, date, rate FROM daily WHERE base_code = 'EUR' AND rate > 0),
orders AS (
  SELECT DISTINCT order_id, purchase_date, purchase_revenue FROM purchases
  WHERE purchase_date IS NOT NULL AND purchase_revenue IS NOT NULL),
pairs AS (
  SELECT o.*, CAST(o.purchase_date AS DATE) AS day, c.currency_code
  FROM orders o CROSS JOIN (SELECT DISTINCT currency_code FROM quoted) c)
SELECT strftime(p.day, '%Y-%m') AS month, p.currency_code, COUNT(*) AS orders, COUNT(q.rate) AS converted_orders,
       SUM(CAST(p.purchase_revenue AS DOUBLE) * q.rate) AS converted_revenue
FROM pairs p ASOF LEFT JOIN quoted q ON p.currency_code = q.currency_code AND p.day >= q.date
GROUP BY 1, 2
"""


def revenue_in_currencies(spark: SparkSession, root: str, booked_in: str = "EUR") -> DataFrame:
    """Monthly revenue, booked in one currency, in every quoted currency."""
    purchases = unique_purchases(read_table(spark, root, "purchases"))
    return ops.revenue_in_currencies(purchases, daily_rates(spark, root), booked_in)
