"""Delivery report validation and typing on hand-built pages. Names,
phone numbers and addresses below are made up for the test."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from ledgerspark.operators import deliveries as ops
from ledgerspark.sources.tables import DELIVERY_COLUMNS, DELIVERY_REPORTS

SAMPLE = [
    "north", "Europe/Berlin", "00000000-0000-0000-0000-000000000001", "Café Eins", "Sampletown",
    "driver_1", "+00 000 0001", "Teststraße", "12a", "01234", "Sampletown", 2.4, 0.8, 23.50, "card",
    2.90, "picked_up", "2016-05-01T10:15:00Z", "2016-05-01T12:00:00+02:00", "2016-05-01 10:15:00", None,
]
UTC = dt.timezone.utc


def page(rid, body, status=200, page_no=1, fetched=dt.datetime(2016, 5, 2, 5, 0, tzinfo=UTC)):
    raw = body if isinstance(body, bytes) else json.dumps(body, ensure_ascii=False).encode()
    return (rid, "run-1", dt.date(2016, 4, 29), dt.date(2016, 4, 30), page_no, fetched, status, bytearray(raw))


def frame(spark, *pages):
    return spark.createDataFrame(list(pages), DELIVERY_REPORTS)


def rejects(spark, *pages, **kw):
    return sorted(
        (tuple(r) for r in ops.rejects_of(ops.decode_pages(frame(spark, *pages), **kw)).select("request_id", "row_number", "reason").collect()),
        key=str,
    )


def test_sample_row_is_typed(spark):
    rows = ops.delivery_parse(frame(spark, page("p1", [DELIVERY_COLUMNS, SAMPLE]))).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["customer_zipcode"] == "01234"
    assert r["total"] == D("23.50") and r["delivery_fee"] == D("2.90")
    assert r["created_at_timestamp"] == dt.datetime(2016, 5, 1, 10, 0)
    assert r["pickup_timestamp"] == dt.datetime(2016, 5, 1, 10, 15)
    assert r["delivered_timestamp"] is None


def test_header_only_page_gives_nothing(spark):
    df = frame(spark, page("p1", [DELIVERY_COLUMNS]))
    assert ops.delivery_parse(df).count() == 0 and ops.delivery_rejects(df).count() == 0


@pytest.mark.parametrize(
    "header",
    [
        DELIVERY_COLUMNS[::-1],
        DELIVERY_COLUMNS[:-1],
        DELIVERY_COLUMNS + ["vehicle_type"],
        ["Fleet"] + DELIVERY_COLUMNS[1:],
    ],
    ids=["reordered", "shortened", "extended", "recased"],
)
def test_header_mismatch_rejects_the_page(spark, header):
    assert rejects(spark, page("p1", [header, SAMPLE])) == [("p1", None, "header_mismatch")]


@pytest.mark.parametrize(
    "body,status,reason",
    [
        ([], 200, "empty_report"),
        ({"rows": []}, 200, "empty_report"),
        (b'[["fleet", "timezone"', 200, "invalid_json"),
        (b"[\xff\xfe]", 200, "invalid_utf8"),
        (b"Service Unavailable", 503, "http_status"),
    ],
)
def test_page_reasons(spark, body, status, reason):
    assert rejects(spark, page("p1", body, status)) == [("p1", None, reason)]


def test_bad_rows_are_rejected_and_good_rows_kept(spark):
    bad_total = list(SAMPLE)
    bad_total[13] = "n/a"
    three_decimals = list(SAMPLE)
    three_decimals[15] = 2.905
    number_as_string_field = list(SAMPLE)
    number_as_string_field[8] = 12
    text_money = list(SAMPLE)
    text_money[13] = "23.50"
    no_offset = list(SAMPLE)
    no_offset[17] = "2016-05-01 10:15:00"
    body = [DELIVERY_COLUMNS, SAMPLE, SAMPLE[:20], SAMPLE + [1], bad_total, three_decimals,
            number_as_string_field, text_money, 7, no_offset]
    df = frame(spark, page("p1", body))
    assert ops.delivery_parse(df).count() == 3
    assert rejects(spark, page("p1", body)) == [
        ("p1", 2, "cell_count"), ("p1", 3, "cell_count"), ("p1", 4, "bad_value"), ("p1", 5, "bad_value"),
        ("p1", 6, "bad_value"), ("p1", 8, "cell_count"),
    ]


def test_size_cap_counts_bytes_and_exact_size_passes(spark):
    body = json.dumps([DELIVERY_COLUMNS, SAMPLE], ensure_ascii=False).encode()
    exact = len(body)
    assert rejects(spark, page("p1", body), max_bytes=exact) == []
    assert rejects(spark, page("p1", body), max_bytes=exact - 1) == [("p1", None, "too_large")]
    assert len(body) > len(body.decode())


def test_latest_version_wins_and_reports_beat_the_warehouse(spark):
    older = list(SAMPLE)
    newer = list(SAMPLE)
    newer[16], newer[17] = "delivered", "2016-05-01T11:00:00Z"
    df = frame(
        spark,
        page("p2", [DELIVERY_COLUMNS, older], fetched=dt.datetime(2016, 5, 3, 5, 0, tzinfo=UTC)),
        page("p1", [DELIVERY_COLUMNS, newer], fetched=dt.datetime(2016, 5, 2, 5, 0, tzinfo=UTC)),
    )
    warehouse = ops.delivery_parse(frame(spark, page("w", [DELIVERY_COLUMNS, older])))
    got = ops.delivery_upsert_latest(df, warehouse).collect()
    assert len(got) == 1 and got[0]["last_delivery_status"] == "delivered"
    same_time = ops.delivery_upsert_latest(frame(spark, page("p2", [DELIVERY_COLUMNS, older])), warehouse).collect()
    assert len(same_time) == 1
