"""Bodies that are no JSON, text that is no number, tables of several files,
and small groups in sketches."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.columns import parse_whole_json
from ledgerspark.operators import deliveries, orders, rates, sketches
from ledgerspark.sources.tables import DELIVERY_COLUMNS, DELIVERY_REPORTS, FX_RESPONSES, read_table
from ledgerspark.streaming import orders as order_streams
from support import assert_same_bag

# Bodies made up for the test: good JSON with something after it.
AFTER = ["}}<html>", " xyz", "[1]", ",2", '],["end', " {}"]


@pytest.mark.parametrize("rest", AFTER)
def test_text_after_the_json_value_rejects_the_body(spark, rest):
    day = dt.date(2021, 3, 1)
    body = json.dumps({"success": True, "base": "EUR", "rates": {"2021-03-01": {"USD": 1.2}}})
    rows = [(i, "EUR", day, day, dt.datetime(2021, 3, 2), 200, (body + end).encode()) for i, end in (("good", " "), ("bad", rest))]
    found = rates.fx_response_errors(spark.createDataFrame(rows, FX_RESPONSES)).collect()
    assert [tuple(r) for r in found] == [("bad", 200, "malformed body")]


def test_whole_json_values_are_accepted(spark):
    texts = [("[1,2]", True), ("null", True), (" 3 ", True), ("", False), (None, False), ("[1", False), ("1 2", False)]
    df = parse_whole_json(spark.createDataFrame(texts, "t string, want boolean"), "t", "doc")
    assert df.where("doc_ok <> want").count() == 0


@pytest.mark.parametrize("text,good", [("12.5", True), ("1e1", True), ("NaN", False), ("Infinity", False), ("12.5d", False), ("1.5f", False)])
def test_distances_must_be_numbers(spark, text, good):
    row = [None] * len(DELIVERY_COLUMNS)
    row[DELIVERY_COLUMNS.index("distance_restaurant_to_customer")] = text
    page = ("r", "run", dt.date(2016, 3, 1), dt.date(2016, 3, 2), 1, dt.datetime(2016, 3, 3), 200)
    body = json.dumps([DELIVERY_COLUMNS, row]).encode()
    found = deliveries.delivery_rejects(spark.createDataFrame([(*page, body)], DELIVERY_REPORTS)).collect()
    assert [r.reason for r in found] == ([] if good else ["bad_value"])


def test_streams_read_a_table_of_part_files(spark, sf0001, tmp_path):
    details = read_table(spark, sf0001, "order_details")
    details.repartition(3).write.parquet(f"{tmp_path}/order_details.parquet")
    found = order_streams.returns_impact_stream(spark, str(tmp_path), state_path=str(tmp_path / "state"))
    want = orders.returns_impact(details)
    assert_same_bag([tuple(r) for r in found.select(want.columns).collect()], [tuple(r) for r in want.collect()])


def test_distinct_counts_hold_for_every_group_size(spark):
    rows = spark.range(1, 301).select(F.col("id").alias("size"), F.explode(F.sequence(F.lit(1), F.col("id"))).alias("value"))
    found = sketches.approx_distinct(rows, ["size"], "value", "n")
    assert found.where("abs(n - size) > 0.05 * size").count() == 0


def test_rollup_of_no_rows_has_a_grand_total(spark, sf0001):
    found = orders.revenue_rollup_month_status(read_table(spark, sf0001, "order_details").limit(0)).collect()
    assert [(r.level, r["items"]) for r in found] == [("all", 0)]


def test_forecast_is_no_worse_than_the_last_rate(spark):
    # Made-up rates: a slow walk with one slip of the decimal point, on the last day known.
    start = dt.date(2021, 1, 1)
    walk = [1 + 0.001 * (i % 7) for i in range(40)]
    given = [(("EUR"), start + dt.timedelta(i), r * (10 if i == 38 else 1), "USD") for i, r in enumerate(walk[:39])]
    daily = spark.createDataFrame(given, "base_code string, date date, rate double, currency_code string")
    forecast = rates.fx_rate_forecast(daily).first()
    assert abs(forecast.forecast_rate - walk[39]) <= abs(given[-1][2] - walk[39])
    assert abs(forecast.forecast_rate - walk[39]) < 0.01
