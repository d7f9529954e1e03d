"""Results do not depend on the session time zone: days and hours of
instants are taken in UTC (or a delivery's own zone), and wall-clock order
times carry no zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.plans import deliveries, orders


def as_rows(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize(
    "job",
    [
        deliveries.delivery_status_counts,
        deliveries.delivery_local_hour_profile,
        deliveries.driver_shift_sessions,
        deliveries.delivery_parse,
        orders.daily_revenue,
        orders.first_threshold_crossing,
        orders.monthly_cohort_retention,
        orders.customer_revenue_per_day,
        orders.purchase_gap_stats,
        orders.time_to_threshold,
        orders.customer_rfm_scores,
    ],
)
def test_same_result_in_another_session_zone(spark, sf001, job):
    utc = as_rows(job(spark, sf001))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = as_rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_days_across_a_daylight_saving_change_are_24_hours(spark):
    from ledgerspark.functions.columns import elapsed_days

    times = "select timestamp_ntz'2021-03-13 03:00:00' a, timestamp_ntz'2021-03-14 02:30:00' b, timestamp_ntz'2021-03-14 03:00:00' c"
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.sql(times).select(elapsed_days("a", "b"), elapsed_days("a", "c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (0, 1)
