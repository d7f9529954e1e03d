"""Property tests: random inputs against brute-force Python versions and
exact round trips. Names and values are generated for the test."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerspark.operators import deliveries as dops
from ledgerspark.operators import orders as oops
from ledgerspark.sources.tables import DELIVERY_COLUMNS, DELIVERY_REPORTS, PURCHASES

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

times = st.one_of(st.none(), st.sampled_from([dt.datetime(2021, 1, d, h) for d in (1, 2, 5) for h in (0, 9, 23)]))
revenue = st.one_of(st.none(), st.integers(-30000, 30000).map(lambda c: Decimal(c) / 100))
purchase = st.tuples(st.integers(1, 3), times, st.integers(0, 3), revenue)


def brute_force_crossing(rows, threshold):
    out = {}
    for c in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == c]
        keys = sorted({r[2] for r in mine}, key=lambda t: (t is None, t))
        for k in keys:
            # Undated rows come last: their running total covers every row.
            vals = [r[4] for r in mine if k is None or (r[2] is not None and r[2] <= k)]
            vals = [v for v in vals if v is not None]
            if vals and sum(vals) > threshold:
                out[c] = k
                break
    return out


@SETTINGS
@given(st.lists(purchase, min_size=1, max_size=25), st.integers(-50, 200))
def test_threshold_crossing_matches_brute_force(spark, rows, threshold):
    data = [(i, c, t, n, None if r is None else Decimal(r).quantize(Decimal("0.01"))) for i, (c, t, n, r) in enumerate(rows)]
    df = spark.createDataFrame(data, PURCHASES).repartition(3)
    got = {r["customer_id"]: r["date"] for r in oops.first_threshold_crossing(df, threshold).collect()}
    assert got == brute_force_crossing(data, Decimal(threshold))


@SETTINGS
@given(st.lists(purchase, min_size=1, max_size=25))
def test_running_total_matches_brute_force(spark, rows):
    data = [(i, c, t, n, None if r is None else Decimal(r).quantize(Decimal("0.01"))) for i, (c, t, n, r) in enumerate(rows)]
    df = spark.createDataFrame(data, PURCHASES)
    got = {r["order_id"]: r["running_revenue"] for r in oops.running_customer_revenue(df).collect()}
    for order_id, c, t, _, _ in data:
        vals = [r[4] for r in data if r[1] == c and r[4] is not None and (t is None or (r[2] is not None and r[2] <= t))]
        assert got[order_id] == (sum(vals) if vals else None)


text = st.one_of(st.none(), st.text(st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12))
money = st.one_of(st.none(), st.integers(0, 10**6).map(lambda c: Decimal(c) / 100))
distance = st.one_of(st.none(), st.floats(0, 500, allow_nan=False).map(lambda x: round(x, 3)))
instant = st.one_of(st.none(), st.datetimes(dt.datetime(2015, 1, 1), dt.datetime(2017, 1, 1)).map(lambda d: d.replace(microsecond=0)))


def delivery_row():
    fields = []
    for name in DELIVERY_COLUMNS:
        if name in dops.STRING_FIELDS:
            fields.append(text)
        elif name in dops.DOUBLE_FIELDS:
            fields.append(distance)
        elif name in dops.MONEY_FIELDS:
            fields.append(money)
        else:
            fields.append(instant)
    return st.tuples(*fields)


def encode(value, name, style):
    if value is None:
        return None
    if name in dops.MONEY_FIELDS:
        return str(value) if style else float(value)
    if name in dops.TIME_FIELDS:
        return value.isoformat() + ("Z" if style else "")
    return value


@SETTINGS
@given(st.lists(delivery_row(), min_size=0, max_size=6), st.booleans())
def test_report_rows_round_trip(spark, rows, style):
    body = [DELIVERY_COLUMNS] + [[encode(v, n, style) for v, n in zip(r, DELIVERY_COLUMNS)] for r in rows]
    raw = json.dumps(body, ensure_ascii=False).encode()
    page = ("p", "run", dt.date(2016, 1, 1), dt.date(2016, 1, 2), 1, dt.datetime(2016, 1, 3), 200, bytearray(raw))
    parsed = dops.delivery_parse(spark.createDataFrame([page], DELIVERY_REPORTS)).collect()
    assert sorted(map(tuple, parsed), key=repr) == sorted(rows, key=repr)
