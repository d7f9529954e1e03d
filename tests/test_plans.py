"""Physical plans have the shape the jobs are designed for."""

from ledgerspark.plans import deliveries, orders, rates


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_average_pushes_its_filters_into_the_scan(spark, sf001):
    plan = plan_of(rates.fx_average_rate(spark, sf001))
    assert "PushedFilters: [IsNotNull(base_code), IsNotNull(currency_code), IsNotNull(date), EqualTo(base_code,EUR)" in plan
    assert "ReadSchema: struct<base_code:string,date:date,rate:double,currency_code:string>" in plan


def test_order_jobs_prune_columns_and_run_no_python(spark, sf001):
    for job in (orders.first_threshold_crossing, orders.returns_impact, orders.reconcile_orders, orders.customer_rfm_scores):
        plan = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = plan_of(orders.customers_over_threshold(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,purchase_revenue:decimal(18,2)>" in plan


def test_running_totals_never_window_a_whole_customer(spark, sf001):
    plan = plan_of(orders.first_threshold_crossing(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    assert all("partitionBy" not in w or "day" in w or "specifiedwindowframe(RowFrame, unboundedpreceding$(), -1)" in w for w in windows)


def test_report_cells_are_decoded_once(spark, sf001):
    plan = plan_of(deliveries.delivery_parse(spark, sf001))
    assert plan.count("try_variant_get") <= 70
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_run_audit_reads_the_report_bodies_once(spark, sf001):
    plan = plan_of(deliveries.delivery_run_audit(spark, sf001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert sum("body:binary" in line for line in scans) == 1


def test_sampling_leaves_the_deliveries_of_a_fleet_where_they_are(spark, sf001):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as for tables of unknown size
    try:
        plan = plan_of(deliveries.delivery_stratified_sample(spark, sf001))
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
