"""Order analytics jobs: read ``purchases`` / ``order_details`` from a folder
of Parquet tables and run one operator.

Each job has the signature ``(spark, root, **params)``. Where a job's result
can be stated in plain SQL, the ``*_SQL`` constant beside it computes the same
result over views named after the raw tables; the test suite runs it in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import orders as ops
from ledgerspark.sources.tables import read_table


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


def _details(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_details")


# Running total per customer by purchase time, NULL times last, equal times
# as peers, then the least qualifying time.
FIRST_THRESHOLD_CROSSING_SQL = """
WITH running AS (
  SELECT customer_id, purchase_date,
         SUM(purchase_revenue) OVER (
           PARTITION BY customer_id ORDER BY purchase_date ASC NULLS LAST
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
  FROM purchases)
SELECT customer_id, MIN(purchase_date) AS date
FROM running
WHERE running_revenue > 100
GROUP BY customer_id
"""


def first_threshold_crossing(spark: SparkSession, root: str, threshold=100) -> DataFrame:
    """When each customer's running revenue first exceeded ``threshold``."""
    return ops.first_threshold_crossing(_purchases(spark, root), threshold)


CUSTOMERS_OVER_THRESHOLD_SQL = """
SELECT customer_id FROM purchases
GROUP BY customer_id
HAVING SUM(purchase_revenue) > 100
"""


def customers_over_threshold(spark: SparkSession, root: str, threshold=100) -> DataFrame:
    """Customers whose total revenue exceeds ``threshold``."""
    return ops.customers_over_threshold(_purchases(spark, root), threshold)


CUSTOMER_REVENUE_PER_DAY_SQL = """
WITH c AS (
  SELECT customer_id,
         (epoch_us(MAX(purchase_date)) - epoch_us(MIN(purchase_date))) // 86400000000 AS days,
         SUM(purchase_revenue) AS revenue
  FROM purchases GROUP BY customer_id)
SELECT customer_id,
       CAST(days AS BIGINT) AS days_between_last_and_first_purchase,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(days AS DOUBLE), 0) AS revenue_per_day
FROM c
"""


def customer_revenue_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Whole days from first to last purchase and revenue per such day."""
    return ops.customer_revenue_per_day(_purchases(spark, root))


RECONCILE_ORDERS_SQL = """
SELECT p.customer_id, i.order_id,
       CAST(NULLIF(p.number_items * i.purchase_price - p.purchase_revenue, 0) AS DECIMAL(38,2)) AS difference,
       COALESCE(p.number_items * i.purchase_price - p.purchase_revenue = 0, false) AS verified
FROM purchases p
LEFT JOIN order_details i
  ON p.customer_id = i.customer_id AND p.purchase_date = i.purchase_timestamp
"""


def reconcile_orders(spark: SparkSession, root: str) -> DataFrame:
    """Purchases against item rows matched by customer and purchase time."""
    return ops.reconcile_orders(_purchases(spark, root), _details(spark, root))


RECONCILE_BY_ORDER_ID_SQL = """
SELECT p.customer_id, i.order_id,
       CAST(NULLIF(p.number_items * i.purchase_price - p.purchase_revenue, 0) AS DECIMAL(38,2)) AS difference,
       COALESCE(p.number_items * i.purchase_price - p.purchase_revenue = 0, false) AS verified
FROM purchases p
LEFT JOIN order_details i ON p.order_id = i.order_id
"""


def reconcile_by_order_id(spark: SparkSession, root: str) -> DataFrame:
    """Purchases against item rows matched by order id."""
    return ops.reconcile_by_order_id(_purchases(spark, root), _details(spark, root))


RETURNS_IMPACT_SQL = """
WITH s AS (
  SELECT customer_id,
         SUM(CASE WHEN item_status = 'returned' THEN purchase_price ELSE 0 END) AS extra_revenue,
         SUM(CASE WHEN item_status = 'sold' THEN purchase_price
                  WHEN item_status = 'returned' THEN -purchase_price ELSE 0 END) AS original_revenue,
         SUM(CASE WHEN item_status = 'sold' THEN purchase_price ELSE 0 END) AS new_revenue
  FROM order_details GROUP BY customer_id)
SELECT customer_id,
       CAST(extra_revenue AS DECIMAL(38,2)) AS extra_revenue,
       CAST(original_revenue AS DECIMAL(38,2)) AS original_revenue,
       CAST(new_revenue AS DECIMAL(38,2)) AS new_revenue,
       CAST(new_revenue AS DOUBLE) / NULLIF(CAST(original_revenue AS DOUBLE), 0) AS percentage_increase
FROM s
"""


def returns_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: returned, net and sold revenue and their ratio."""
    return ops.returns_impact(_details(spark, root))


TOP_RETURN_UPLIFT_SQL = f"""
WITH r AS ({RETURNS_IMPACT_SQL}),
ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY percentage_increase DESC, customer_id) AS INTEGER) AS rank, *
  FROM r WHERE percentage_increase IS NOT NULL)
SELECT rank, customer_id, extra_revenue, original_revenue, new_revenue, percentage_increase
FROM ranked WHERE rank <= 1
"""


def top_return_uplift(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The ``k`` customers with most to gain if nothing were returned."""
    return ops.top_return_uplift(_details(spark, root), k)


AMBIGUOUS_PURCHASE_KEYS_SQL = """
SELECT customer_id, purchase_date, COUNT(*) AS n_purchases
FROM purchases WHERE purchase_date IS NOT NULL
GROUP BY customer_id, purchase_date HAVING COUNT(*) > 1
"""


def ambiguous_purchase_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customer and time keys shared by several purchase rows."""
    return ops.ambiguous_purchase_keys(_purchases(spark, root))


MONTHLY_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month
  FROM purchases WHERE purchase_date IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort),
a AS (
  SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS month_offset,
         COUNT(*) AS active_customers
  FROM m JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, month_offset, cohort_size, active_customers,
       active_customers / cohort_size AS retention
FROM a JOIN s USING (cohort)
"""


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-purchase month's customers active k months later."""
    return ops.monthly_cohort_retention(_purchases(spark, root))


TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH t AS (
  SELECT customer_id, CAST(SUM(purchase_revenue) AS DECIMAL(38,2)) AS total_revenue
  FROM (SELECT DISTINCT * FROM purchases) GROUP BY customer_id
  HAVING SUM(purchase_revenue) IS NOT NULL),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS rank, * FROM t)
SELECT rank, customer_id, total_revenue FROM r WHERE rank <= 10
"""


def top_customers_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest booked revenue."""
    return ops.top_customers_by_revenue(_purchases(spark, root), k)


CUSTOMER_RETURN_RATE_SQL = """
SELECT customer_id,
       COUNT(*) FILTER (WHERE item_status IN ('sold', 'returned')) AS items,
       COUNT(*) FILTER (WHERE item_status = 'returned') AS returned_items,
       CAST(COUNT(*) FILTER (WHERE item_status = 'returned') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE item_status IN ('sold', 'returned')), 0) AS return_rate
FROM order_details GROUP BY customer_id
"""


def customer_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of sold-or-returned item rows that were returned, per customer."""
    return ops.customer_return_rate(_details(spark, root))


REVENUE_ROLLUP_MONTH_STATUS_SQL = """
SELECT CASE GROUPING(month, item_status) WHEN 0 THEN 'status' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month, item_status, COUNT(*) AS items,
       CAST(COALESCE(SUM(purchase_price), 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT strftime(purchase_timestamp, '%Y-%m') AS month, item_status, purchase_price FROM order_details)
GROUP BY ROLLUP (month, item_status)
"""


def revenue_rollup_month_status(spark: SparkSession, root: str) -> DataFrame:
    """Item rows and revenue by month and status with subtotals."""
    return ops.revenue_rollup_month_status(_details(spark, root))


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (
  SELECT customer_id, MAX(purchase_date) AS last, COUNT(*) AS frequency,
         CAST(COALESCE(SUM(purchase_revenue), 0) AS DECIMAL(38,2)) AS monetary
  FROM (SELECT DISTINCT * FROM purchases) GROUP BY customer_id
  HAVING MAX(purchase_date) IS NOT NULL),
r AS (
  SELECT *, (epoch_us(TIMESTAMP '2022-01-01 00:00:00') - epoch_us(last)) // 86400000000 AS recency_days
  FROM c),
n AS (SELECT COUNT(*) AS n FROM r)
SELECT customer_id, CAST(recency_days AS BIGINT) AS recency_days, frequency, monetary,
       CAST(1 + (5 * (RANK() OVER (ORDER BY recency_days DESC) - 1)) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY frequency) - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY monetary) - 1)) // n AS INTEGER) AS m_score
FROM r, n
"""


def customer_rfm_scores(spark: SparkSession, root: str, as_of="2022-01-01 00:00:00") -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer."""
    return ops.customer_rfm_scores(_purchases(spark, root), as_of)


def approx_daily_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per day (within 5%)."""
    return ops.approx_daily_distinct_customers(_purchases(spark, root))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly revenue quantiles of unique orders."""
    return ops.approx_revenue_quantiles(_purchases(spark, root))


ORPHAN_ORDER_DETAILS_SQL = """
SELECT order_id, MIN(customer_id) AS customer_id, COUNT(*) AS item_rows,
       CAST(SUM(purchase_price) AS DECIMAL(38,2)) AS item_total, MIN(purchase_timestamp) AS first_seen
FROM order_details
WHERE order_id NOT IN (SELECT order_id FROM purchases)
GROUP BY order_id
"""


def orphan_order_details(spark: SparkSession, root: str) -> DataFrame:
    """Orders with item rows but no purchase."""
    return ops.orphan_order_details(_purchases(spark, root), _details(spark, root))


PURCHASES_WITHOUT_DETAILS_SQL = """
SELECT DISTINCT order_id, customer_id, purchase_date, number_items, purchase_revenue
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = p.order_id)
"""


def purchases_without_details(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose order has no item rows."""
    return ops.purchases_without_details(_purchases(spark, root), _details(spark, root))


DUPLICATE_PURCHASE_ROWS_SQL = """
SELECT order_id, COUNT(*) AS copies FROM purchases GROUP BY order_id HAVING COUNT(*) > 1
"""


def duplicate_purchase_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order ids landed more than once."""
    return ops.duplicate_purchase_rows(_purchases(spark, root))


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH o AS (
  SELECT customer_id, COUNT(*) AS n_orders, CAST(SUM(purchase_revenue) AS DECIMAL(38,2)) AS total_revenue,
         MIN(purchase_date) AS first_purchase, MAX(purchase_date) AS last_purchase,
         COUNT(purchase_revenue) AS priced
  FROM (SELECT DISTINCT * FROM purchases) GROUP BY customer_id),
r AS (SELECT customer_id, COUNT(*) AS returned_items FROM order_details
      WHERE item_status = 'returned' GROUP BY customer_id)
SELECT o.customer_id, n_orders, total_revenue, first_purchase, last_purchase,
       CAST(total_revenue AS DOUBLE) / NULLIF(priced, 0) AS avg_order_revenue,
       COALESCE(returned_items, 0) AS returned_items
FROM o LEFT JOIN r USING (customer_id)
"""


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per purchasing customer."""
    return ops.customer_lifetime_summary(_purchases(spark, root), _details(spark, root))


DAILY_REVENUE_SQL = """
SELECT CAST(purchase_date AS DATE) AS day, COUNT(DISTINCT order_id) AS n_orders,
       COUNT(DISTINCT customer_id) AS n_customers,
       CAST(SUM(purchase_revenue) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM purchases)
WHERE purchase_date IS NOT NULL
GROUP BY 1
"""


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers and revenue per day."""
    return ops.daily_revenue(_purchases(spark, root))


DAILY_ITEM_STATUS_REVENUE_SQL = """
WITH d AS (
  SELECT CAST(purchase_timestamp AS DATE) AS day,
         COALESCE(SUM(purchase_price) FILTER (WHERE item_status = 'sold'), 0) AS sold,
         COALESCE(SUM(purchase_price) FILTER (WHERE item_status = 'returned'), 0) AS returned,
         COUNT(*) FILTER (WHERE item_status IS NULL OR item_status NOT IN ('sold', 'returned')) AS other_rows
  FROM order_details WHERE purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT day, CAST(sold AS DECIMAL(38,2)) AS sold_revenue, CAST(returned AS DECIMAL(38,2)) AS returned_revenue,
       CAST(sold - returned AS DECIMAL(38,2)) AS net_revenue, other_rows
FROM d
"""


def daily_item_status_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sold, returned and net item revenue per day."""
    return ops.daily_item_status_revenue(_details(spark, root))


RUNNING_CUSTOMER_REVENUE_SQL = """
SELECT order_id, customer_id, purchase_date, purchase_revenue,
       CAST(SUM(purchase_revenue) OVER (
         PARTITION BY customer_id ORDER BY purchase_date ASC NULLS LAST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM purchases
"""


def running_customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase row with its customer's running revenue."""
    return ops.running_customer_revenue(_purchases(spark, root))


TIME_TO_THRESHOLD_SQL = f"""
WITH f AS ({FIRST_THRESHOLD_CROSSING_SQL}),
first AS (SELECT customer_id, MIN(purchase_date) AS first_purchase FROM purchases GROUP BY customer_id)
SELECT f.customer_id, first.first_purchase, f.date AS crossed_at,
       CAST((epoch_us(f.date) - epoch_us(first.first_purchase)) // 86400000000 AS BIGINT) AS days_to_cross
FROM f JOIN first USING (customer_id)
WHERE f.date IS NOT NULL
"""


def time_to_threshold(spark: SparkSession, root: str, threshold=100) -> DataFrame:
    """Whole days from first purchase to the threshold crossing."""
    return ops.time_to_threshold(_purchases(spark, root), threshold)


MONTHLY_THRESHOLD_CROSSERS_SQL = f"""
WITH f AS ({FIRST_THRESHOLD_CROSSING_SQL})
SELECT strftime(date, '%Y-%m') AS month, COUNT(*) AS customers
FROM f WHERE date IS NOT NULL GROUP BY 1
"""


def monthly_threshold_crossers(spark: SparkSession, root: str, threshold=100) -> DataFrame:
    """Customers per month of first threshold crossing."""
    return ops.monthly_threshold_crossers(_purchases(spark, root), threshold)


PURCHASE_GAP_STATS_SQL = """
WITH t AS (SELECT DISTINCT customer_id, purchase_date FROM purchases WHERE purchase_date IS NOT NULL),
g AS (
  SELECT customer_id,
         (epoch_us(purchase_date) - epoch_us(LAG(purchase_date) OVER (
            PARTITION BY customer_id ORDER BY purchase_date))) / 86400000000.0 AS gap
  FROM t)
SELECT customer_id, COUNT(*) AS n_times, AVG(gap) AS mean_gap_days, MAX(gap) AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
"""


def purchase_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest gap between a customer's purchases."""
    return ops.purchase_gap_stats(_purchases(spark, root))


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH u AS (SELECT DISTINCT order_id, customer_id, purchase_revenue FROM purchases),
i AS (
  SELECT order_id, COUNT(*) AS item_rows,
         CASE WHEN COUNT(purchase_price) = COUNT(*) THEN SUM(purchase_price) END AS item_total
  FROM order_details GROUP BY order_id)
SELECT u.order_id, u.customer_id, u.purchase_revenue, COALESCE(i.item_rows, 0) AS item_rows,
       CAST(i.item_total AS DECIMAL(38,2)) AS item_total,
       CAST(i.item_total - u.purchase_revenue AS DECIMAL(38,2)) AS difference,
       COALESCE(i.item_total - u.purchase_revenue = 0, false) AS verified
FROM u LEFT JOIN i USING (order_id)
"""


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Booked revenue against item totals per order."""
    return ops.order_total_reconciliation(_purchases(spark, root), _details(spark, root))


ORDER_DETAIL_CUSTOMER_MISMATCH_SQL = """
WITH u AS (SELECT DISTINCT order_id, customer_id AS purchase_customer_id FROM purchases)
SELECT d.order_id, u.purchase_customer_id, d.customer_id AS detail_customer_id, COUNT(*) AS item_rows
FROM order_details d JOIN u ON d.order_id = u.order_id
WHERE d.customer_id <> u.purchase_customer_id
GROUP BY 1, 2, 3
"""


def order_detail_customer_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Item rows whose customer differs from their order's customer."""
    return ops.order_detail_customer_mismatch(_purchases(spark, root), _details(spark, root))


def return_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Return probability of held-out sold/returned item rows."""
    from ledgerspark.operators.models import return_propensity_model as model

    return model(_purchases(spark, root), _details(spark, root))


def customer_kmeans_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Converged k-means segments of customers by revenue, orders and returns."""
    from ledgerspark.operators.models import customer_kmeans_segments as model

    return model(_purchases(spark, root), _details(spark, root), k)


ORDER_RECONCILIATION_MONTHLY_SQL = f"""
WITH r AS ({ORDER_TOTAL_RECONCILIATION_SQL}),
m AS (SELECT DISTINCT order_id, strftime(purchase_date, '%Y-%m') AS month FROM purchases)
SELECT m.month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE verified) AS verified,
       COUNT(*) FILTER (WHERE NOT verified AND item_rows > 0) AS mismatched,
       COUNT(*) FILTER (WHERE item_rows = 0) AS without_items,
       CAST(COALESCE(SUM(abs(difference)), 0) AS DECIMAL(38,2)) AS abs_difference
FROM r JOIN m USING (order_id)
GROUP BY m.month
"""


def order_reconciliation_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly roll-up of per-order reconciliation."""
    return ops.order_reconciliation_monthly(_purchases(spark, root), _details(spark, root))
