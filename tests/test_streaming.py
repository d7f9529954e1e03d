"""Streaming jobs: land a table as several files, drain part of them, stop,
land the rest, restart from the same state, and compare the final output
with the batch job over the whole table."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from ledgerspark.operators import deliveries as dops
from ledgerspark.operators import orders as oops
from ledgerspark.operators import rates as rops
from ledgerspark.sources.tables import read_table
from ledgerspark.streaming import deliveries as sd
from ledgerspark.streaming import orders as so
from ledgerspark.streaming import rates as sr
from ledgerspark.streaming import running_totals
from ledgerspark.streaming.first_rows import FirstRow, FirstRows
from support import assert_same_bag


def land(table_file, folder, name, parts, first, last):
    """Write chunks ``first``..``last`` of ``parts`` equal slices of the
    table, in table order, as separate files with increasing times."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_file)
    n = table.num_rows
    size = -(-n // parts)
    for i in range(first, last):
        path = f"{folder}/{name}-{i:04d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "state")


def run_in_two_parts(job, table_file, name, landing, parts=6, split=3, **kw):
    folder, state = landing
    land(table_file, folder, name, parts, 0, split)
    job(state_path=state, root=folder, max_files_per_trigger=1, **kw)
    land(table_file, folder, name, parts, split, parts)
    return job(state_path=state, root=folder, max_files_per_trigger=1, **kw)


def test_purchase_alerts_match_batch_after_restart(spark, sf001, landing):
    def job(**kw):
        return so.purchase_stream_threshold_alerts(spark, **kw)

    out = run_in_two_parts(job, f"{sf001}/purchases.parquet", "purchases", landing)
    expected = oops.first_threshold_crossing(read_table(spark, sf001, "purchases"))
    assert_same_bag(rows(out), rows(expected))


@pytest.mark.parametrize("few", [500, 2])
def test_alerts_follow_purchases_in_any_order(few, monkeypatch):
    """Made-up purchases, in micro-batches, against the running total of all so far. Each
    access to state is slow, so a customer with few times has two per micro-batch."""
    calls = []

    class Value:
        value = None

        def get(self):
            calls.append("get")
            return self.value

        def update(self, value):
            calls.append("update")
            self.value = value

    class Days(dict):
        def containsKey(self, key):
            calls.append("day")
            return key in self

        getValue, updateValue = dict.__getitem__, dict.__setitem__

        def iterator(self):
            return iter(self.items())

    monkeypatch.setattr(running_totals, "FEW", few)
    draw = random.Random(5)
    for _ in range(200):
        crossing = running_totals.ThresholdCrossing(1)
        crossing.customer, crossing.days, crossing.times = Value(), Days(), Days()
        held, answer = [], (None, False)
        for _ in range(4):
            new = [(draw.choice([None, *range(0, 40)]), draw.choice([None, -90, 30, 60])) for _ in range(draw.randrange(1, 5))]
            new = [(None if t is None else (t - 20) * running_totals.DAY_MICROS // 4, cents) for t, cents in new]
            held += new
            calls.clear()
            for row in crossing.handleInputRows((7,), iter([Row(time=t, cents=c) for t, c in new]), None):
                answer = row.date, row.present
            assert few == 2 or calls == ["get", "update"]
            times = sorted({t for t, c in held if t is not None})
            total = lambda last: sum(c or 0 for t, c in held if last is None or t is not None and t <= last)
            crossed = [t for t in times if total(t) > 100]
            date = running_totals.EPOCH + dt.timedelta(microseconds=crossed[0]) if crossed else None
            undated = any(t is None for t, _ in held) and total(None) > 100
            assert answer == (date, bool(crossed or undated))


def test_returns_stream_matches_batch_after_restart(spark, sf001, landing):
    def job(**kw):
        return so.returns_impact_stream(spark, **kw)

    out = run_in_two_parts(job, f"{sf001}/order_details.parquet", "order_details", landing)
    expected = oops.returns_impact(read_table(spark, sf001, "order_details"))
    assert out.columns == expected.columns
    assert_same_bag(rows(out), rows(expected))


def test_fx_stream_matches_batch_and_keeps_rejects_apart(spark, sf001, landing):
    def job(**kw):
        return sr.fx_stream_normalize(spark, **kw)

    out = run_in_two_parts(job, f"{sf001}/fx_responses.parquet", "fx_responses", landing)
    responses = read_table(spark, sf001, "fx_responses")
    assert_same_bag(rows(out), rows(rops.fx_normalize(responses)))
    rejects = sr.stream_rejects(spark, landing[1])
    assert_same_bag(rows(rejects), rows(rops.fx_response_errors(responses)))


def test_delivery_stream_upsert_matches_batch_after_restart(spark, sf001, landing):
    def job(**kw):
        return sd.delivery_stream_upsert(spark, **kw)

    out = run_in_two_parts(job, f"{sf001}/delivery_reports.parquet", "delivery_reports", landing)
    expected = dops.delivery_upsert_latest(read_table(spark, sf001, "delivery_reports"), None)
    assert_same_bag(rows(out), rows(expected))


def test_hourly_counts_count_each_delivery_once(spark, sf001, landing):
    def job(**kw):
        return sd.delivery_hourly_counts_stream(spark, **kw)

    out = run_in_two_parts(job, f"{sf001}/delivery_reports.parquet", "delivery_reports", landing)
    # Brute force: first good row per delivery in fetched_at, page, row order.
    parsed = dops.parsed_rows(read_table(spark, sf001, "delivery_reports")).collect()
    first = {}
    for r in sorted(parsed, key=lambda r: (r["fetched_at"], r["page"], r["row_number"])):
        if r["delivery_uuid"] is not None and r["delivery_uuid"] not in first:
            first[r["delivery_uuid"]] = r
    counts = {}
    for r in first.values():
        ts = r["created_at_timestamp"]
        hour = None if ts is None else ts.replace(minute=0, second=0, microsecond=0)
        counts[(r["fleet"], hour)] = counts.get((r["fleet"], hour), 0) + 1
    assert_same_bag(rows(out), [(f, h, n) for (f, h), n in counts.items()])
    assert sum(r["deliveries"] for r in out.collect()) == len(first)


def test_replaying_the_same_files_adds_nothing(spark, sf001, landing):
    folder, state = landing
    land(f"{sf001}/fx_responses.parquet", folder, "fx_responses", 4, 0, 4)
    first = sr.fx_stream_normalize(spark, folder, state_path=state).count()
    again = sr.fx_stream_normalize(spark, folder, state_path=state).count()
    assert first == again


def test_an_earlier_row_that_arrives_late_moves_the_count():
    class Kept:
        """State of one delivery."""

        value = None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    counter = FirstRow()
    counter.first = Kept()
    row = lambda fetched, fleet, hour: Row(fetched=fetched, page=1, row_number=1, fleet=fleet, hour=hour, request_id="r", reason=None)
    changes = lambda *rows: [(r.fleet, r.hour, r.change) for r in counter.handleInputRows(("d", None), iter(rows), None)]
    assert changes(row(5, "b", 50), row(4, "a", None)) == [("a", None, 1)]
    assert changes(row(6, "c", 60)) == []
    assert changes(row(3, None, 30)) == [("a", None, -1), (None, 30, 1)]
    assert changes(row(3, None, 30)) == []


def test_deliveries_that_share_a_key_are_counted_one_by_one():
    class States(dict):
        containsKey, getValue, updateValue = dict.__contains__, dict.__getitem__, dict.__setitem__

    counter = FirstRows()
    counter.states = States()
    row = lambda delivery, fetched, fleet, reason=None: Row(
        delivery=delivery, fetched=fetched, page=1, row_number=1, fleet=fleet, hour=0, request_id="r", reason=reason
    )
    changes = lambda *rows: [(r.fleet, r.change, r.reason) for r in counter.handleInputRows((7,), iter(rows), None)]
    assert changes(row("d", 5, "b"), row("e", 9, "c"), row(None, 1, None, "bad_value"), row("d", 4, "a")) == [
        (None, 0, "bad_value"), ("a", 1, None), ("c", 1, None)
    ]
    assert changes(row("d", 6, "b"), row("e", 8, None)) == [("c", -1, None), (None, 1, None)]
