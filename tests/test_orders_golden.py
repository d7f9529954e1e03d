"""Order analytics on small hand-built tables covering the edge cases:
peers at equal times, exactly-the-threshold, crossing then falling back,
undated rows, repeated join keys and zero-day spans."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerspark.operators import orders as ops
from ledgerspark.sources.tables import ORDER_DETAILS, PURCHASES
from support import assert_same_bag


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


PURCHASE_ROWS = [
    (10, 1, "2021-01-01 10:00:00", 2, "60.00"),
    (11, 1, "2021-01-11 09:00:00", 1, "130.00"),
    (12, 1, "2021-01-21 10:00:00", 1, "90.00"),
    (20, 2, "2021-02-01 12:00:00", 1, "100.00"),
    (30, 3, "2021-03-01 08:00:00", 1, "150.00"),
    (31, 3, "2021-03-01 08:00:00", 1, "-100.00"),
    (40, 4, "2021-04-01 23:00:00", 1, "120.00"),
    (41, 4, "2021-04-03 01:00:00", 1, "-50.00"),
    (50, 5, None, 1, "90.00"),
    (51, 5, "2021-05-01 00:00:00", 1, "20.00"),
]
ITEM_ROWS = [
    (10, 1, "2021-01-01 10:00:00", "30.00", "sold"),
    (10, 1, "2021-01-01 10:00:00", "30.00", "sold"),
    (11, 1, "2021-01-11 09:00:00", "130.00", "sold"),
    (12, 1, "2021-01-21 10:00:00", "90.00", "returned"),
    (20, 2, "2021-02-01 12:00:00", "95.00", "sold"),
    (30, 3, "2021-03-01 08:00:00", "150.00", "sold"),
    (31, 3, "2021-03-01 08:00:00", "150.00", "returned"),
    (40, 4, "2021-04-01 23:00:00", "120.00", "returned"),
    (50, 5, None, "90.00", "pending"),
]


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [(o, c, ts(t), n, D(r)) for o, c, t, n, r in PURCHASE_ROWS]
    return spark.createDataFrame(rows, PURCHASES)


@pytest.fixture(scope="module")
def items(spark):
    rows = [(o, c, ts(t), D(p), s) for o, c, t, p, s in ITEM_ROWS]
    return spark.createDataFrame(rows, ORDER_DETAILS)


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_first_threshold_crossing(purchases):
    got = collect(ops.first_threshold_crossing(purchases, 100))
    assert sorted(got, key=lambda r: r[0]) == [
        (1, ts("2021-01-11 09:00:00")),
        (4, ts("2021-04-01 23:00:00")),
        (5, None),
    ]


def test_customers_over_threshold_differs_from_crossing(purchases):
    assert sorted(r[0] for r in collect(ops.customers_over_threshold(purchases, 100))) == [1, 5]


def test_revenue_per_day(purchases):
    got = {r[0]: r[1:] for r in collect(ops.customer_revenue_per_day(purchases))}
    assert got[1] == (20, 14.0)
    assert got[2] == (0, None)
    assert got[3] == (0, None)
    assert got[4] == (1, 70.0)
    assert got[5] == (0, None)


def test_returns_impact(items):
    got = {r[0]: r[1:] for r in collect(ops.returns_impact(items))}
    assert got[1] == (D("90.00"), D("100.00"), D("190.00"), 1.9)
    assert got[2] == (D("0.00"), D("95.00"), D("95.00"), 1.0)
    assert got[3] == (D("150.00"), D("0.00"), D("150.00"), None)
    assert got[4][:3] == (D("120.00"), D("-120.00"), D("0.00")) and got[4][3] == 0.0
    assert got[5] == (D("0.00"), D("0.00"), D("0.00"), None)


def test_top_return_uplift(items):
    assert collect(ops.top_return_uplift(items, 1)) == [(1, 1, D("90.00"), D("100.00"), D("190.00"), 1.9)]


def test_reconcile_orders_gives_the_bag_of_joined_rows(purchases, items):
    got = collect(ops.reconcile_orders(purchases, items))
    expected = [
        (1, 10, None, True), (1, 10, None, True), (1, 11, None, True), (1, 12, None, True),
        (2, 20, D("-5.00"), False),
        (3, 30, None, True), (3, 31, None, True), (3, 30, D("250.00"), False), (3, 31, D("250.00"), False),
        (4, 40, None, True), (4, None, None, False),
        (5, None, None, False), (5, None, None, False),
    ]
    assert_same_bag(got, expected)


def test_reconcile_by_order_id(purchases, items):
    got = collect(ops.reconcile_by_order_id(purchases, items))
    assert len(got) == 11
    assert (3, 30, None, True) in got and (3, 31, D("250.00"), False) in got
    assert (5, 50, None, True) in got


def test_ambiguous_purchase_keys(purchases):
    assert collect(ops.ambiguous_purchase_keys(purchases)) == [(3, ts("2021-03-01 08:00:00"), 2)]


def test_running_revenue_peers_and_undated_rows(purchases):
    got = {r[0]: r[4] for r in collect(ops.running_customer_revenue(purchases))}
    assert got[30] == got[31] == D("50.00")
    assert got[50] == D("110.00")
    assert got[51] == D("20.00")
    assert got[41] == D("70.00")


def test_all_null_revenue_never_qualifies(spark):
    rows = [(1, 7, ts("2021-01-01 00:00:00"), 1, None), (2, 7, ts("2021-01-02 00:00:00"), 1, None)]
    df = spark.createDataFrame(rows, PURCHASES)
    assert collect(ops.first_threshold_crossing(df, -1)) == []
    assert collect(ops.running_customer_revenue(df))[0][4] is None


def test_rfm_scores_share_scores_on_ties(spark):
    rows = [(i, i % 3, ts("2021-06-01 00:00:00"), 1, D("10.00")) for i in range(9)]
    scores = collect(ops.customer_rfm_scores(spark.createDataFrame(rows, PURCHASES)))
    assert {r[4:] for r in scores} == {(1, 1, 1)}


def test_purchase_gap_stats_across_days(spark):
    rows = [
        (1, 1, ts("2021-01-01 23:00:00"), 1, D("1")),
        (2, 1, ts("2021-01-02 01:00:00"), 1, D("1")),
        (3, 1, ts("2021-01-05 01:00:00"), 1, D("1")),
        (4, 1, ts("2021-01-05 01:00:00"), 1, D("1")),
    ]
    got = collect(ops.purchase_gap_stats(spark.createDataFrame(rows, PURCHASES)))
    (cust, n, mean_gap, max_gap), = got
    assert (cust, n) == (1, 3)
    assert mean_gap == pytest.approx((3 * 86400 + 7200) / 86400 / 2)
    assert max_gap == pytest.approx(3.0)
