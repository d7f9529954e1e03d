"""Order jobs against their SQL definitions, run in DuckDB over the same tables."""

import pytest

from ledgerspark.plans import orders as plans
from support import assert_matches_sql

CASES = [
    ("first_threshold_crossing", plans.FIRST_THRESHOLD_CROSSING_SQL),
    ("customers_over_threshold", plans.CUSTOMERS_OVER_THRESHOLD_SQL),
    ("customer_revenue_per_day", plans.CUSTOMER_REVENUE_PER_DAY_SQL),
    ("reconcile_orders", plans.RECONCILE_ORDERS_SQL),
    ("reconcile_by_order_id", plans.RECONCILE_BY_ORDER_ID_SQL),
    ("returns_impact", plans.RETURNS_IMPACT_SQL),
    ("top_return_uplift", plans.TOP_RETURN_UPLIFT_SQL),
    ("ambiguous_purchase_keys", plans.AMBIGUOUS_PURCHASE_KEYS_SQL),
    ("monthly_cohort_retention", plans.MONTHLY_COHORT_RETENTION_SQL),
    ("top_customers_by_revenue", plans.TOP_CUSTOMERS_BY_REVENUE_SQL),
    ("customer_return_rate", plans.CUSTOMER_RETURN_RATE_SQL),
    ("revenue_rollup_month_status", plans.REVENUE_ROLLUP_MONTH_STATUS_SQL),
    ("customer_rfm_scores", plans.CUSTOMER_RFM_SCORES_SQL),
    ("orphan_order_details", plans.ORPHAN_ORDER_DETAILS_SQL),
    ("purchases_without_details", plans.PURCHASES_WITHOUT_DETAILS_SQL),
    ("duplicate_purchase_rows", plans.DUPLICATE_PURCHASE_ROWS_SQL),
    ("customer_lifetime_summary", plans.CUSTOMER_LIFETIME_SUMMARY_SQL),
    ("daily_revenue", plans.DAILY_REVENUE_SQL),
    ("daily_item_status_revenue", plans.DAILY_ITEM_STATUS_REVENUE_SQL),
    ("running_customer_revenue", plans.RUNNING_CUSTOMER_REVENUE_SQL),
    ("time_to_threshold", plans.TIME_TO_THRESHOLD_SQL),
    ("monthly_threshold_crossers", plans.MONTHLY_THRESHOLD_CROSSERS_SQL),
    ("purchase_gap_stats", plans.PURCHASE_GAP_STATS_SQL),
    ("order_total_reconciliation", plans.ORDER_TOTAL_RECONCILIATION_SQL),
    ("order_detail_customer_mismatch", plans.ORDER_DETAIL_CUSTOMER_MISMATCH_SQL),
    ("order_reconciliation_monthly", plans.ORDER_RECONCILIATION_MONTHLY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_job_matches_sql(spark, data_root, name, sql, folder):
    root = f"{data_root}/{folder}"
    df = getattr(plans, name)(spark, root)
    assert_matches_sql(df, root, sql)
