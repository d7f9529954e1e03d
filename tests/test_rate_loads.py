"""Replayed rate loads against runs made one by one, and wide rate sheets."""

import datetime as dt

import pytest

from ledgerspark.operators import rates as ops
from ledgerspark.plans import rates as plans
from ledgerspark.session import work_dir
from ledgerspark.sources.tables import read_table


def test_replayed_runs_equal_single_runs(spark, sf001):
    path = work_dir(spark, "test-replay")
    found = {r.request_id: r for r in plans.fx_replay_loads(spark, sf001, table_path=path).collect()}

    responses = read_table(spark, sf001, "fx_responses")
    errors = {r.request_id: r.reason for r in ops.fx_response_errors(responses).collect()}
    rows = {}
    for r in ops.normalize_decoded(ops.decode_fx_responses(responses), keep=["request_id"]).collect():
        rows.setdefault(r.request_id, []).append(r)
    stored = read_table(spark, sf001, "currency_conversion").collect()
    picked = lambda r: r.base_code == "EUR" and r.currency_code == "USD" and dt.date(2021, 3, 20) <= r.date <= dt.date(2021, 11, 26) and r.rate is not None
    n, rates = len(stored), [r.rate for r in stored if picked(r)]
    order = sorted(responses.select("fetched_at", "request_id").collect())
    assert len(order) == len(found)
    for _, request in order:
        run = found[request]
        added = rows.get(request, [])
        n += len(added)
        rates += [r.rate for r in added if picked(r)]
        assert (run.status, run.message) == (("failed", errors[request]) if request in errors else ("loaded", None))
        assert (run.rows_appended, run.rows_stored) == (len(added), n)
        mean = sum(rates) / len(rates) if rates and request not in errors else None
        assert run.avg_rate == (mean if mean is None else pytest.approx(mean, rel=1e-12))
    last = [found[request].avg_rate for _, request in order if request not in errors][-1]
    assert plans.fx_load_and_average(spark, sf001).first().avg_rate == pytest.approx(last, rel=1e-12)

    again = plans.fx_replay_loads(spark, sf001, table_path=path).collect()
    assert {(r.rows_appended, r.rows_stored) for r in again} == {(0, n)}


def test_a_strict_replay_stops_at_the_first_failed_run(spark, sf001):
    path, name = work_dir(spark, "test-strict"), "test_rates.stored"
    log = plans.fx_replay_loads(spark, sf001).collect()
    order = {r.request_id: r.fetched_at for r in read_table(spark, sf001, "fx_responses").collect()}
    log = sorted(log, key=lambda r: (order[r.request_id], r.request_id))
    first = next(i for i, r in enumerate(log) if r.status == "failed")
    with pytest.raises(ValueError, match=log[first].request_id):
        plans.fx_replay_loads(spark, sf001, table_path=path, name=name, on_error="raise")
    assert spark.table(name).count() == log[first].rows_stored


def test_wide_sheets_give_one_row_per_cell(spark):
    day = dt.date(2021, 3, 1)
    rows = [("EUR", day, 1.5, None, 2), ("EUR", day, 1.5, None, 2), ("usd", None, None, 0.25, None)]
    sheets = spark.createDataFrame(rows, "base string, date date, `rates.USD` double, `rates.a.b` double, `rates.` int")
    found = [tuple(r) for r in ops.unpivot_rates(sheets).collect()]
    cells = lambda base, date, *rates: [(base, date, rate, code) for rate, code in zip(rates, ["USD", "a.b", ""])]
    assert sorted(found, key=str) == sorted(cells("EUR", day, 1.5, None, 2.0) * 2 + cells("usd", None, None, 0.25, None), key=str)
    assert ops.unpivot_rates(sheets.select("base", "date")).count() == 0
