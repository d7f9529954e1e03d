"""Exchange-rate validation, normalisation, averaging and loading on
hand-built responses (made up for the test)."""

import datetime as dt
import json

import pytest

from ledgerspark.operators import rates as ops
from ledgerspark.plans.rates import load_rate_responses, rate_store
from ledgerspark.session import work_dir
from ledgerspark.sources.tables import CURRENCY_CONVERSION, FX_RESPONSES
from support import assert_same_bag

GOOD = {
    "success": True,
    "timeseries": True,
    "base": "EUR",
    "start_date": "2021-03-19",
    "end_date": "2021-03-22",
    "rates": {
        "2021-03-19": {"USD": 1.10, "GBP": 0.85},
        "2021-03-20": {"USD": 1.20, "GBP": None},
        "2021-03-21": {"USD": 1.30, "EUR": 1},
        "2021-03-22": {"USD": 1.50},
    },
}
FETCHED = dt.datetime(2021, 3, 23, 8, 0, 0)


def response(rid, body, status=200, fetched=FETCHED):
    raw = body if isinstance(body, bytes) else json.dumps(body).encode()
    return (rid, "EUR", dt.date(2021, 3, 19), dt.date(2021, 3, 22), fetched, status, bytearray(raw))


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), FX_RESPONSES)


def test_good_response_normalises_to_seven_rows(spark):
    rows = ops.fx_normalize(frame(spark, response("r1", GOOD))).collect()
    assert len(rows) == 7
    assert sum(r["rate"] is None for r in rows) == 1
    assert {(r["date"].isoformat(), r["currency_code"]) for r in rows} >= {("2021-03-21", "EUR")}


def test_averages_over_inclusive_periods(spark):
    stored = ops.fx_normalize(frame(spark, response("r1", GOOD)))
    one = ops.fx_average_rate(stored, "EUR", "USD", "2021-03-20", "2021-03-21").first()
    assert one["avg_rate"] == pytest.approx(1.25) and one["avg_rate_text"] == "1.2500"
    assert ops.fx_average_rate(stored, "EUR", "GBP", "2021-01-01", "2021-12-31").first()["avg_rate"] == pytest.approx(0.85)
    none = ops.fx_average_rate(stored, "EUR", "JPY", "2021-01-01", "2021-12-31").collect()
    assert len(none) == 1 and none[0]["avg_rate"] is None and none[0]["avg_rate_text"] is None


def test_four_decimals_round_the_exact_binary_value(spark):
    # 1.00005 is stored slightly above the tie, 1.03125 exactly on it.
    df = spark.createDataFrame([(1.00005,), (1.03125,), (2.67385,), (None,)], "v double")
    from ledgerspark.functions.columns import format_fixed4

    got = [r[0] for r in df.select(format_fixed4("v")).collect()]
    assert got == ["1.0001", "1.0312", "2.6738", None]


@pytest.mark.parametrize(
    "body,status,reason",
    [
        ({"success": False, "error": {"info": "bad key"}}, 200, "bad key"),
        (GOOD, 500, "http 500"),
        (b"<html>busy</html>", 502, "http 502"),
        (b'{"success": true, "base": "EUR", "rates": {"2021-03-19": {"USD": 1.1', 200, "malformed body"),
        ({**GOOD, "rates": {"2021-03-19": {"USD": "abc"}}}, 200, "malformed body"),
        ({**GOOD, "rates": {"2021-3-19": {"USD": 1.0}}}, 200, "malformed body"),
        ({**GOOD, "success": "true"}, 200, "malformed body"),
        (b"\xff\xfe not utf-8", 200, "malformed body"),
    ],
)
def test_rejected_responses_give_no_rows_and_a_reason(spark, body, status, reason):
    df = frame(spark, response("bad", body, status))
    assert ops.fx_normalize(df).count() == 0
    assert [tuple(r) for r in ops.fx_response_errors(df).collect()] == [("bad", status, reason)]


def test_empty_rates_and_extra_keys(spark):
    empty = frame(spark, response("e", {**GOOD, "rates": {}}))
    assert ops.fx_normalize(empty).count() == 0 and ops.fx_response_errors(empty).count() == 0
    extra = {"motd": {"msg": "hi"}, **GOOD, "historical": True}
    assert ops.fx_normalize(frame(spark, response("x", extra))).count() == 7


def test_upsert_takes_latest_fetch_and_keeps_old_keys(spark):
    later = {**GOOD, "rates": {"2021-03-19": {"USD": 9.99, "GBP": None}}}
    responses = frame(
        spark, response("r1", GOOD), response("r2", later, fetched=FETCHED + dt.timedelta(hours=1))
    )
    stored = spark.createDataFrame(
        [("EUR", dt.date(2021, 3, 1), 1.0, "USD"), ("EUR", dt.date(2021, 3, 1), 2.0, "USD"),
         ("EUR", dt.date(2021, 3, 19), 5.0, "USD")],
        CURRENCY_CONVERSION,
    )
    got = {(r[0], r[1].isoformat(), r[2]): r[3] for r in ops.upsert_rates(responses, stored).collect()}
    assert got[("EUR", "2021-03-19", "USD")] == 9.99
    assert got[("EUR", "2021-03-19", "GBP")] is None
    assert got[("EUR", "2021-03-01", "USD")] == 2.0
    assert got[("EUR", "2021-03-20", "USD")] == 1.2


def test_load_appends_each_response_once(spark):
    store = rate_store(spark, work_dir(spark, "test-rates"))
    responses = frame(spark, response("r1", GOOD), response("bad", GOOD, 500))
    appended, rejects = load_rate_responses(store, responses)
    assert appended == 7 and [r["request_id"] for r in rejects.collect()] == ["bad"]
    again, _ = load_rate_responses(store, responses)
    assert again == 0 and store.read().count() == 7
    twice = frame(spark, response("r1", GOOD), response("r1b", GOOD))
    more, _ = load_rate_responses(store, twice)
    assert more == 7 and store.read().count() == 14
    avg = ops.fx_average_rate(store.read(), "EUR", "USD", "2021-03-20", "2021-03-21").first()["avg_rate"]
    assert avg == pytest.approx(1.25)


def test_strict_load_stops_at_a_failed_request(spark):
    store = rate_store(spark, work_dir(spark, "test-rates-strict"))
    with pytest.raises(ValueError, match="request bad failed: http 500"):
        load_rate_responses(store, frame(spark, response("r1", GOOD), response("bad", GOOD, 500)), on_error="raise")
    assert store.read().count() == 0
    assert load_rate_responses(store, frame(spark, response("r1", GOOD)), on_error="raise")[0] == 7


def test_failed_load_leaves_the_table_unchanged(spark, monkeypatch):
    store = rate_store(spark, work_dir(spark, "test-rates-fail"))
    load_rate_responses(store, frame(spark, response("r1", GOOD)))

    def broken(counts):
        raise RuntimeError("simulated crash before publishing")

    monkeypatch.setattr(store, "publish", broken)
    with pytest.raises(RuntimeError):
        load_rate_responses(store, frame(spark, response("r2", GOOD)))
    assert store.read().count() == 7
    monkeypatch.undo()
    assert load_rate_responses(store, frame(spark, response("r2", GOOD)))[0] == 7


def test_gap_fill_and_daily_change(spark):
    daily = spark.createDataFrame(
        [("EUR", dt.date(2021, 1, 1), 1.0, "USD"), ("EUR", dt.date(2021, 1, 4), 2.0, "USD"),
         ("EUR", dt.date(2021, 1, 2), None, "USD")],
        CURRENCY_CONVERSION,
    )
    filled = [tuple(r) for r in ops.fx_gap_fill_daily(daily).orderBy("date").collect()]
    assert [(r[2].day, r[3], r[4].day, r[5]) for r in filled] == [
        (1, 1.0, 1, False), (2, 1.0, 1, True), (3, 1.0, 1, True), (4, 2.0, 4, False)
    ]
    change = ops.fx_daily_change(daily).collect()
    assert len(change) == 1 and change[0]["days_apart"] == 3 and change[0]["pct_change"] == pytest.approx(1.0)


def test_outliers_need_both_neighbours(spark):
    rows = [("EUR", dt.date(2021, 1, d), r, "USD") for d, r in [(1, 1.0), (2, 10.0), (3, 1.0), (4, 1.05)]]
    got = ops.fx_outlier_rates(spark.createDataFrame(rows, CURRENCY_CONVERSION), 0.5).collect()
    assert [r["date"].day for r in got] == [2]
    assert_same_bag([(r["rate"], r["prev_rate"], r["next_rate"]) for r in got], [(10.0, 1.0, 1.0)])
