"""Daily delivery loads and backfills: batches are appended whole, once,
and a stopped backfill resumes to the same table as one uninterrupted run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import deliveries as ops
from ledgerspark.plans import deliveries as plans
from ledgerspark.session import work_dir
from ledgerspark.sources.tables import DELIVERY_COLUMNS, read_table
from support import assert_same_bag


def expected_batches(spark, root, first, last):
    """Good rows per run date from the chosen run of each window, computed
    with plain Python over the parsed pages."""
    reports = read_table(spark, root, "delivery_reports")
    runs = {}
    for r in reports.select("run_id", "start_date", "end_date", "fetched_at").collect():
        key = (r["start_date"], r["end_date"])
        cand = (r["fetched_at"], r["run_id"])
        runs[key] = max(runs.get(key, cand), cand)
    chosen = {v[1] for v in runs.values()}
    rows = ops.parsed_rows(reports).where(F.col("run_id").isin(sorted(chosen))).collect()
    out = {}
    d = dt.date.fromisoformat(first)
    while d <= dt.date.fromisoformat(last):
        out[d] = [tuple(r[c] for c in DELIVERY_COLUMNS) for r in rows if r["end_date"] == d - dt.timedelta(days=1)]
        d += dt.timedelta(days=1)
    return out


def test_daily_load_appends_the_chosen_run_once(spark, sf001):
    path = work_dir(spark, "test-daily")
    first = plans.delivery_daily_load(spark, sf001, "2016-04-01", table_path=path)
    want = expected_batches(spark, sf001, "2016-04-01", "2016-04-01")[dt.date(2016, 4, 1)]
    assert_same_bag([tuple(r) for r in first.collect()], want)
    again = plans.delivery_daily_load(spark, sf001, "2016-04-01", table_path=path)
    assert again.count() == 0
    table = plans.delivery_warehouse(spark, path, read_table(spark, sf001, "delivery_dwh"))
    assert table.read().count() == read_table(spark, sf001, "delivery_dwh").count() + len(want)


def test_backfill_resumes_without_loading_twice(spark, sf001):
    want = expected_batches(spark, sf001, "2016-03-01", "2016-03-20")
    one = work_dir(spark, "test-backfill-one")
    full = {r["as_of"]: tuple(r) for r in plans.delivery_backfill(spark, sf001, "2016-03-01", "2016-03-20", one).collect()}
    assert {d: r[3] for d, r in full.items()} == {d: len(v) for d, v in want.items()}

    two = work_dir(spark, "test-backfill-two")
    plans.delivery_backfill(spark, sf001, "2016-03-01", "2016-03-09", two)
    resumed = {r["as_of"]: tuple(r) for r in plans.delivery_backfill(spark, sf001, "2016-03-01", "2016-03-20", two).collect()}
    assert resumed == full
    base = read_table(spark, sf001, "delivery_dwh")
    a = plans.delivery_warehouse(spark, one, base).read()
    b = plans.delivery_warehouse(spark, two, base).read()
    assert_same_bag([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])


def test_upsert_result_replaces_the_table_with_one_row_per_delivery(spark, sf001):
    path = work_dir(spark, "test-upsert")
    out = plans.delivery_upsert_latest(spark, sf001, table_path=path)
    n = out.count()
    assert n == out.select("delivery_uuid").distinct().count()
    again = plans.delivery_upsert_latest(spark, sf001, table_path=path)
    assert_same_bag([tuple(r) for r in again.collect()], [tuple(r) for r in out.collect()])


def test_a_second_merge_keeps_what_the_table_holds(spark, sf001, tmp_path):
    """Deliveries merged earlier stay when later reports no longer have them."""
    path = work_dir(spark, "test-merge")
    first = {tuple(r) for r in plans.delivery_upsert_latest(spark, sf001, table_path=path).collect()}
    later = str(tmp_path)
    for name in ("delivery_reports", "delivery_dwh"):
        read_table(spark, sf001, name).limit(0).write.parquet(f"{later}/{name}.parquet")
    assert {tuple(r) for r in plans.delivery_upsert_latest(spark, later, table_path=path).collect()} == first


def test_load_report_equals_the_backfill(spark, sf001):
    dates = ("2016-03-01", "2016-03-20")
    path = work_dir(spark, "test-report")
    loaded = plans.delivery_backfill(spark, sf001, *dates, table_path=path).where("status = 'loaded'").drop("status").collect()
    report = plans.delivery_load_report(spark, sf001, *dates, table_path=path).collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, loaded)) and any(r.rows_rejected for r in report)
