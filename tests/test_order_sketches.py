"""Sketch-based order jobs against exact answers computed in Python."""

import math
from collections import defaultdict

from ledgerspark.plans import orders as plans
from ledgerspark.sources.tables import read_table


def test_daily_distinct_customers_within_five_percent(spark, sf001):
    rows = read_table(spark, sf001, "purchases").collect()
    exact = defaultdict(set)
    for r in rows:
        if r["purchase_date"] is not None:
            exact[r["purchase_date"].date()].add(r["customer_id"])
    got = {r["day"]: r["approx_customers"] for r in plans.approx_daily_distinct_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, customers in exact.items():
        assert abs(got[day] - len(customers)) <= 0.05 * len(customers)


def test_revenue_quantiles_within_rank_error(spark, sf001):
    orders = {}
    for r in read_table(spark, sf001, "purchases").collect():
        orders[r["order_id"]] = r
    by_month = defaultdict(list)
    for r in orders.values():
        if r["purchase_date"] is not None and r["purchase_revenue"] is not None:
            by_month[r["purchase_date"].strftime("%Y-%m")].append(float(r["purchase_revenue"]))
    got = plans.approx_revenue_quantiles(spark, sf001).collect()
    assert {r["month"] for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r["month"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
            allowed = max(0.01 * n, math.ceil(q * n) - q * n) + 1e-9
            assert ranks and min(abs(k - q * n) for k in ranks) <= allowed


def test_exact_median_matches_sorting(spark):
    import random

    from ledgerspark.operators.sketches import exact_median

    rng = random.Random(5)
    # One hot group with many equal values, small groups, a NULL key, NULL values.
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(20000)]
    rows += [("small", 3.0), ("small", 1.0), ("pair", 1.0), ("pair", 4.0), (None, 7.0), ("solo", None), ("solo", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m", accuracy=1000).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        want[g] = (vals[(n - 1) // 2] + vals[n // 2]) / 2
    assert got == want
