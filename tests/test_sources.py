"""Raw tables read from landed files and from the catalog."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import deliveries, rates
from ledgerspark.plans import orders
from ledgerspark.sources.landed import landed_responses, landed_stream
from ledgerspark.sources.tables import read_table, save_order_tables
from ledgerspark.streaming.deliveries import delivery_stream_upsert
from support import assert_same_bag
from test_plans import plan_of

KEYS = {"fx_responses": ["base", "start_date", "end_date"], "delivery_reports": ["start_date", "end_date", "run_id", "page"]}


def land(spark, root, name, folder):
    """Write the successful responses of a table as files."""
    good = read_table(spark, root, name).where("status_code = 200")
    for row in good.collect():
        path = "/".join([folder, *(f"{key}={row[key]}" for key in KEYS[name])])
        os.makedirs(path, exist_ok=True)
        with open(f"{path}/{row.request_id}.json", "wb") as file:
            file.write(row.body)
    return good


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_landed_files_hold_the_same_responses(spark, sf0001, tmp_path):
    good = land(spark, sf0001, "fx_responses", f"{tmp_path}/fx")
    found = landed_responses(spark, f"{tmp_path}/fx", "fx_responses")
    columns = [c for c in good.columns if c != "fetched_at"]
    assert found.drop("length").schema.simpleString() == good.schema.simpleString()
    assert sorted(rows(found, *columns)) == sorted(rows(good, *columns))
    assert_same_bag(rows(rates.fx_normalize(found), "*"), rows(rates.fx_normalize(good), "*"))
    one = plan_of(found.where("start_date = date'2021-03-01'"))
    assert "PartitionFilters: [isnotnull(start_date" in one


def test_bodies_over_the_cap_are_rejected_unread(spark, sf0001, tmp_path):
    good = land(spark, sf0001, "delivery_reports", str(tmp_path))
    cap = sorted(len(r.body) for r in good.select("body").collect())[-5]
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, cap)  # Spark fails if it has to read a longer file
    try:
        with pytest.raises(Exception, match="length"):
            landed_responses(spark, str(tmp_path), "delivery_reports").collect()
        pages = landed_responses(spark, str(tmp_path), "delivery_reports", cap)
        found = deliveries.decode_pages(pages, cap).select("request_id", "page_reason").collect()
    finally:
        spark.conf.unset(limit)
    want = deliveries.decode_pages(good, cap).select("request_id", "page_reason").collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, want), key=str)
    assert any(r.page_reason == "too_large" for r in found)


def test_landed_files_stream_in_the_order_they_came(spark, sf0001, tmp_path):
    folder, state = f"{tmp_path}/landed", f"{tmp_path}/state"
    land(spark, sf0001, "delivery_reports", folder)
    files = sorted(f"{at}/{name}" for at, _, names in os.walk(folder) for name in names)
    for i, file in enumerate(reversed(files)):
        os.utime(file, (1_700_000_000 + i, 1_700_000_000 + i))
    cap = sorted(map(os.path.getsize, files))[-2]
    step = -(-len(files) // 3)
    seen = []
    stream = landed_stream(spark, folder, "delivery_reports", cap, step)
    look = stream.writeStream.foreachBatch(lambda batch, _: seen.append(rows(batch, "fetched_at", "request_id", F.isnull("body"))))
    look.option("checkpointLocation", f"{tmp_path}/look").trigger(availableNow=True).start().awaitTermination()
    assert [len(batch) for batch in seen] == [len(files[i : i + step]) for i in range(0, len(files), step)]
    assert all(max(a)[0] < min(b)[0] for a, b in zip(seen, seen[1:]))
    assert sum(unread for batch in seen for *_, unread in batch) == 1
    found = delivery_stream_upsert(spark, folder, state, reports=landed_stream(spark, folder, "delivery_reports"))
    assert_same_bag(rows(found, "*"), rows(deliveries.delivery_upsert_latest(landed_responses(spark, folder, "delivery_reports"), None), "*"))


def test_tables_bucketed_by_customer_are_not_shuffled(spark, sf0001):
    save_order_tables(spark, sf0001, "shop", 8)
    jobs = {orders.customers_over_threshold: 0, orders.customer_revenue_per_day: 0, orders.returns_impact: 0}
    jobs[orders.first_threshold_crossing] = 1  # of the times at which customers are over the threshold
    for job, shuffles in jobs.items():
        found = job(spark, "shop")
        assert plan_of(found).count("Exchange hashpartitioning") == shuffles < plan_of(job(spark, sf0001)).count("Exchange hashpartitioning")
        assert_same_bag(rows(found, "*"), rows(job(spark, sf0001), "*"))
