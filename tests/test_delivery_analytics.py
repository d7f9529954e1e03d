"""Delivery analytics without a SQL statement, checked against brute force
in Python over the current deliveries, or against their stated laws."""

import math
import unicodedata
import zoneinfo
from collections import Counter, defaultdict

import pytest

from ledgerspark.operators import delivery_analytics as an
from ledgerspark.plans import deliveries as plans


@pytest.fixture(scope="module")
def current(spark, sf001):
    return plans.current_deliveries(spark, sf001).persist()


@pytest.fixture(scope="module")
def rows(current):
    return [r.asDict() for r in current.collect()]


def fold(s):
    return None if s is None else s.strip().casefold()


def canon(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_city_revenue_groups_case_variants(current, rows):
    want = Counter((fold(r["restaurant_city"]), r["created_at_timestamp"].strftime("%Y-%m")) for r in rows)
    got = {(r["city"], r["month"]): r["deliveries"] for r in an.restaurant_city_revenue(current).collect()}
    assert got == dict(want)


def test_top_restaurants_per_city(current, rows):
    counts = Counter((fold(r["restaurant_city"]), canon(r["restaurant_name"])) for r in rows if r["restaurant_name"])
    per_city = defaultdict(list)
    for (city, name), n in counts.items():
        per_city[city].append((-n, name))
    want = {(c, i + 1, name, -n) for c, lst in per_city.items() for i, (n, name) in enumerate(sorted(lst)[:5])}
    got = {tuple(r) for r in an.top_restaurants_per_city(current, 5).collect()}
    assert got == want


def test_canonical_names_law(current):
    got = {r["raw_name"]: r for r in an.restaurant_name_canonical(current).collect()}
    for raw, r in got.items():
        assert r["canonical_name"] == canon(raw)
        assert r["variants"] == sum(1 for x in got.values() if x["canonical_name"] == r["canonical_name"])


def test_local_hour_profile(current, rows):
    known = zoneinfo.available_timezones()
    want = Counter(
        (r["fleet"], r["created_at_timestamp"].replace(tzinfo=zoneinfo.ZoneInfo("UTC")).astimezone(zoneinfo.ZoneInfo(r["timezone"])).hour)
        for r in rows
        if r["timezone"] in known and r["created_at_timestamp"] is not None
    )
    got = {(r["fleet"], r["local_hour"]): r["deliveries"] for r in an.delivery_local_hour_profile(current).collect()}
    assert got == dict(want)


def test_stratified_sample_has_exact_counts(current, rows):
    sample = an.delivery_stratified_sample(current, 0.05).collect()
    sizes = Counter(r["fleet"] for r in rows)
    got = Counter(r["fleet"] for r in sample)
    assert got == {f: math.ceil(0.05 * n) for f, n in sizes.items()}
    assert len({r["delivery_uuid"] for r in sample}) == len(sample)
    by_id = {r["delivery_uuid"]: r for r in rows}
    assert all(tuple(by_id[s["delivery_uuid"]].values()) == tuple(s) for s in sample)


def test_pii_export_masks_customer_fields(current):
    out = an.delivery_pii_masked_export(current).collect()
    for r in out:
        assert r["customer_street"] is None and r["customer_number"] is None
        phone = r["customer_phone_number"]
        if phone is not None:
            assert sum(ch.isdigit() for ch in phone) <= 2
        if r["customer_zipcode"] is not None:
            assert r["customer_zipcode"].endswith("***") and len(r["customer_zipcode"]) <= 5


def test_approx_distinct_customers_within_five_percent(current, rows):
    exact = defaultdict(set)
    for r in rows:
        digits = "".join(ch for ch in (r["customer_phone_number"] or "") if ch in "0123456789")
        if digits:
            exact[(fold(r["restaurant_city"]), r["created_at_timestamp"].strftime("%Y-%m"))].add(digits)
    got = {(r["city"], r["month"]): r["approx_customers"] for r in an.approx_distinct_customers_per_city(current).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_duration_quantiles_within_rank_error(current, rows):
    minutes = defaultdict(list)
    for r in rows:
        if r["created_at_timestamp"] and r["delivered_timestamp"]:
            minutes[r["fleet"]].append((r["delivered_timestamp"] - r["created_at_timestamp"]).total_seconds() / 60)
    for r in an.approx_delivery_duration_quantiles(current).collect():
        values = sorted(minutes[r["fleet"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
            # For small n no integer rank may lie within 0.01 * n of q * n;
            # the nearest achievable rank, ceil(q * n), is then accepted.
            allowed = max(0.01 * n, math.ceil(q * n) - q * n) + 1e-9
            assert ranks and min(abs(k - q * n) for k in ranks) <= allowed
