"""Delivery jobs against their SQL definitions, run in DuckDB."""

import pytest

from ledgerspark.plans import deliveries as plans
from support import assert_matches_sql

CASES = [
    ("delivery_parse", plans.DELIVERY_PARSE_SQL),
    ("delivery_rejects", plans.DELIVERY_REJECTS_SQL),
    ("delivery_upsert_latest", plans.DELIVERY_UPSERT_LATEST_SQL),
    ("delivery_status_counts", plans.DELIVERY_STATUS_COUNTS_SQL),
    ("delivery_duration_by_fleet", plans.DELIVERY_DURATION_BY_FLEET_SQL),
    ("driver_daily_stats", plans.DRIVER_DAILY_STATS_SQL),
    ("delivery_fee_share", plans.DELIVERY_FEE_SHARE_SQL),
    ("late_deliveries", plans.LATE_DELIVERIES_SQL),
    ("delivery_timestamp_anomalies", plans.DELIVERY_TIMESTAMP_ANOMALIES_SQL),
    ("delivery_invalid_fields", plans.DELIVERY_INVALID_FIELDS_SQL),
    ("driver_shift_sessions", plans.DRIVER_SHIFT_SESSIONS_SQL),
    ("fleet_peak_open_deliveries", plans.FLEET_PEAK_OPEN_DELIVERIES_SQL),
    ("delivery_run_audit", plans.DELIVERY_RUN_AUDIT_SQL),
    ("warehouse_duplicate_deliveries", plans.WAREHOUSE_DUPLICATE_DELIVERIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_job_matches_sql(spark, data_root, name, sql, folder):
    root = f"{data_root}/{folder}"
    df = getattr(plans, name)(spark, root)
    assert_matches_sql(df, root, sql)
