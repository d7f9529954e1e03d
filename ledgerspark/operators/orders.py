"""Order analytics over ``purchases`` and ``order_details``.

Each function takes DataFrames with the declared raw schemas and returns a
DataFrame; nothing is collected. Repeated purchase rows are kept where a job
counts rows and collapsed (they are exact copies sharing an ``order_id``)
where a job counts purchases.

Skew: one customer may hold a large share of all rows, so no operator here
puts a whole customer's history into one window partition. Running totals
are built in two levels: per-day sums get a per-customer prefix (a customer
has at most one row per calendar day there), and the rows of one customer
and day are summed in their own window partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.columns import (
    elapsed_days,
    exact_status,
    wall_clock_micros,
    line_amount_delta,
    month_text,
    nonzero_difference,
    safe_ratio,
    verified_flag,
)

SUM_TYPE = "decimal(38,2)"


def unique_purchases(purchases: DataFrame) -> DataFrame:
    """One row per ``order_id``; repeated rows of an order are exact copies."""
    return purchases.dropDuplicates(["order_id"])


# ---------------------------------------------------------------- running totals


def _timestamp_sums(purchases: DataFrame) -> DataFrame:
    """Per (customer, purchase time, day): revenue sum and count of non-null
    revenues; rows with an equal time are peers and collapse here."""
    dated = purchases.where(F.col("purchase_date").isNotNull())
    return (
        dated.withColumn("day", F.to_date("purchase_date"))
        .groupBy("customer_id", "day", "purchase_date")
        .agg(F.sum("purchase_revenue").alias("ts_sum"), F.count("purchase_revenue").alias("ts_cnt"))
    )


def dated_running_totals(purchases: DataFrame) -> DataFrame:
    """Running revenue at each distinct (customer_id, purchase_date).

    Columns: customer_id, day, purchase_date, running_revenue (NULL while the
    customer has no non-null revenue yet). Null dates are not included.
    """
    ts = _timestamp_sums(purchases)
    day_totals = ts.groupBy("customer_id", "day").agg(
        F.sum("ts_sum").alias("day_sum"), F.sum("ts_cnt").alias("day_cnt")
    )
    before_day = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_totals.select(
        "customer_id",
        "day",
        F.coalesce(F.sum("day_sum").over(before_day), F.lit(0)).alias("prev_sum"),
        F.coalesce(F.sum("day_cnt").over(before_day), F.lit(0)).alias("prev_cnt"),
    )
    # Timestamps are unique per (customer, day) after _timestamp_sums, so a
    # ROWS frame equals the RANGE frame that makes equal times peers.
    within_day = (
        Window.partitionBy("customer_id", "day")
        .orderBy("purchase_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = ts.select(
        "customer_id",
        "day",
        "purchase_date",
        F.sum("ts_sum").over(within_day).alias("in_sum"),
        F.sum("ts_cnt").over(within_day).alias("in_cnt"),
    )
    joined = running.join(offsets, ["customer_id", "day"])
    total = F.when(
        F.col("prev_cnt") + F.col("in_cnt") > 0,
        F.col("prev_sum") + F.coalesce(F.col("in_sum"), F.lit(0)),
    )
    return joined.select("customer_id", "day", "purchase_date", total.cast(SUM_TYPE).alias("running_revenue"))


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Per customer: sum of non-null revenue over every row (NULL when all
    revenues are NULL) and whether any row has a NULL purchase date."""
    return purchases.groupBy("customer_id").agg(
        F.sum("purchase_revenue").cast(SUM_TYPE).alias("total_revenue"),
        F.max(F.col("purchase_date").isNull()).alias("has_undated"),
    )


def running_customer_revenue(purchases: DataFrame) -> DataFrame:
    """Every purchases row with the customer's running revenue up to and
    including its purchase time; undated rows come last and carry the full
    total."""
    dated_totals = dated_running_totals(purchases).drop("day")
    dated = purchases.where(F.col("purchase_date").isNotNull()).join(
        dated_totals, ["customer_id", "purchase_date"], "left"
    )
    undated = purchases.where(F.col("purchase_date").isNull()).join(
        customer_totals(purchases).select("customer_id", F.col("total_revenue").alias("running_revenue")),
        "customer_id",
        "left",
    )
    cols = ["order_id", "customer_id", "purchase_date", "purchase_revenue", "running_revenue"]
    return dated.select(*cols).unionByName(undated.select(*cols))


def first_threshold_crossing(purchases: DataFrame, threshold=100) -> DataFrame:
    """Earliest purchase time at which a customer's running revenue exceeds
    ``threshold`` (strictly). Customers crossing only on undated rows get a
    NULL date; customers who never cross are absent.

    Qualifying dated times and qualifying undated customers (whose full
    total exceeds the threshold) meet in one aggregate: ``min`` skips the
    NULL date of the undated candidate unless it is the only one."""
    limit = F.lit(Decimal(str(threshold)))
    dated = (
        dated_running_totals(purchases)
        .where(F.col("running_revenue") > limit)
        .select("customer_id", F.col("purchase_date").alias("date"))
    )
    undated = (
        customer_totals(purchases)
        .where(F.col("has_undated") & (F.col("total_revenue") > limit))
        .select("customer_id", F.lit(None).cast("timestamp_ntz").alias("date"))
    )
    return dated.unionByName(undated).groupBy("customer_id").agg(F.min("date").alias("date"))


def customers_over_threshold(purchases: DataFrame, threshold=100) -> DataFrame:
    """Customers whose total revenue, every row counted, exceeds ``threshold``."""
    return (
        purchases.groupBy("customer_id")
        .agg(F.sum("purchase_revenue").alias("total"))
        .where(F.col("total") > F.lit(Decimal(str(threshold))))
        .select("customer_id")
    )


def customer_revenue_per_day(purchases: DataFrame) -> DataFrame:
    """Whole days from first to last purchase and revenue per such day."""
    agg = purchases.groupBy("customer_id").agg(
        F.min("purchase_date").alias("first"),
        F.max("purchase_date").alias("last"),
        F.sum("purchase_revenue").alias("revenue"),
    )
    days = elapsed_days("first", "last")
    return agg.select(
        "customer_id",
        days.cast("bigint").alias("days_between_last_and_first_purchase"),
        safe_ratio("revenue", days).alias("revenue_per_day"),
    )


def time_to_threshold(purchases: DataFrame, threshold=100) -> DataFrame:
    """Whole days from the first purchase to the threshold crossing."""
    crossed = first_threshold_crossing(purchases, threshold).where(F.col("date").isNotNull())
    first = purchases.groupBy("customer_id").agg(F.min("purchase_date").alias("first_purchase"))
    return crossed.join(first, "customer_id").select(
        "customer_id",
        "first_purchase",
        F.col("date").alias("crossed_at"),
        elapsed_days("first_purchase", "date").cast("bigint").alias("days_to_cross"),
    )


def monthly_threshold_crossers(purchases: DataFrame, threshold=100) -> DataFrame:
    """Customers per calendar month of their first threshold crossing."""
    return (
        first_threshold_crossing(purchases, threshold)
        .where(F.col("date").isNotNull())
        .groupBy(month_text("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


# ---------------------------------------------------------------- reconciliation


def _reconcile(joined: DataFrame) -> DataFrame:
    delta = line_amount_delta("number_items", "purchase_price", "purchase_revenue")
    return joined.select(
        "customer_id",
        "order_id",
        nonzero_difference(delta).alias("difference"),
        verified_flag(delta).alias("verified"),
    )


def reconcile_orders(purchases: DataFrame, order_details: DataFrame) -> DataFrame:
    """Each purchase row against the item rows of the same customer and
    purchase time (left outer, a bag: m x n rows per shared key)."""
    p = purchases.select("customer_id", "purchase_date", "number_items", "purchase_revenue")
    i = order_details.select(
        F.col("customer_id").alias("i_customer_id"), "purchase_timestamp", "order_id", "purchase_price"
    )
    joined = p.join(
        i,
        (p.customer_id == i.i_customer_id) & (p.purchase_date == i.purchase_timestamp),
        "left",
    )
    return _reconcile(joined)


def reconcile_by_order_id(purchases: DataFrame, order_details: DataFrame) -> DataFrame:
    """As :func:`reconcile_orders`, matching item rows by order id only."""
    p = purchases.select(F.col("order_id").alias("p_order_id"), "customer_id", "number_items", "purchase_revenue")
    i = order_details.select("order_id", "purchase_price")
    joined = p.join(i, p.p_order_id == i.order_id, "left")
    return _reconcile(joined)


def ambiguous_purchase_keys(purchases: DataFrame) -> DataFrame:
    """Dated (customer, purchase time) keys shared by two or more rows."""
    return (
        purchases.where(F.col("purchase_date").isNotNull())
        .groupBy("customer_id", "purchase_date")
        .agg(F.count(F.lit(1)).alias("n_purchases"))
        .where(F.col("n_purchases") > 1)
    )


def order_total_reconciliation(purchases: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per order: booked revenue against the sum of its item prices."""
    items = order_details.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("purchase_price").alias("price_sum"),
        F.count("purchase_price").alias("priced_rows"),
    )
    orders = unique_purchases(purchases).select("order_id", "customer_id", "purchase_revenue")
    joined = orders.join(items, "order_id", "left")
    item_total = F.when(F.col("priced_rows") == F.col("item_rows"), F.col("price_sum")).cast(SUM_TYPE)
    difference = (item_total - F.col("purchase_revenue")).cast(SUM_TYPE)
    return joined.select(
        "order_id",
        "customer_id",
        "purchase_revenue",
        F.coalesce(F.col("item_rows"), F.lit(0)).cast("bigint").alias("item_rows"),
        item_total.alias("item_total"),
        difference.alias("difference"),
        verified_flag(difference).alias("verified"),
    )


def order_detail_customer_mismatch(purchases: DataFrame, order_details: DataFrame) -> DataFrame:
    """Item rows whose customer differs from their order's purchase customer."""
    items = order_details.groupBy("order_id", F.col("customer_id").alias("detail_customer_id")).agg(
        F.count(F.lit(1)).alias("item_rows")
    )
    orders = unique_purchases(purchases).select("order_id", F.col("customer_id").alias("purchase_customer_id"))
    return (
        items.join(orders, "order_id")
        .where(F.col("detail_customer_id") != F.col("purchase_customer_id"))
        .select("order_id", "purchase_customer_id", "detail_customer_id", "item_rows")
    )


def orphan_order_details(purchases: DataFrame, order_details: DataFrame) -> DataFrame:
    """Orders with item rows but no purchase row."""
    per_order = order_details.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("purchase_price").cast(SUM_TYPE).alias("item_total"),
        F.min("purchase_timestamp").alias("first_seen"),
    )
    return per_order.join(purchases.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "item_rows", "item_total", "first_seen"
    )


def purchases_without_details(purchases: DataFrame, order_details: DataFrame) -> DataFrame:
    """Purchases whose order id has no item rows."""
    return unique_purchases(purchases).join(order_details.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "purchase_date", "number_items", "purchase_revenue"
    )


def duplicate_purchase_rows(purchases: DataFrame) -> DataFrame:
    """Order ids landed more than once, with their number of copies."""
    return (
        purchases.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# ---------------------------------------------------------------- returns


def _status_price(status: str):
    """Price when the status matches exactly (NULL price stays NULL), else 0."""
    return F.when(exact_status("item_status", status), F.col("purchase_price")).otherwise(F.lit(0))


def returns_impact(order_details: DataFrame) -> DataFrame:
    """Per customer: returned revenue, net revenue (sold minus returned),
    sold revenue, and sold / net as a multiplier."""
    signed = (
        F.when(exact_status("item_status", "sold"), F.col("purchase_price"))
        .when(exact_status("item_status", "returned"), -F.col("purchase_price"))
        .otherwise(F.lit(0))
    )
    agg = order_details.groupBy("customer_id").agg(
        F.sum(_status_price("returned")).cast(SUM_TYPE).alias("extra_revenue"),
        F.sum(signed).cast(SUM_TYPE).alias("original_revenue"),
        F.sum(_status_price("sold")).cast(SUM_TYPE).alias("new_revenue"),
    )
    return agg.withColumn("percentage_increase", safe_ratio("new_revenue", "original_revenue"))


def top_return_uplift(order_details: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` customers with the largest returns_impact ratio."""
    ranked = returns_impact(order_details).where(F.col("percentage_increase").isNotNull())
    return top_k(ranked, [F.desc("percentage_increase"), F.asc("customer_id")], k)


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with rank 1..k. The global sort becomes a
    per-partition top-k followed by a merge of k rows per partition."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *df.columns
    )


def customer_return_rate(order_details: DataFrame) -> DataFrame:
    """Share of a customer's sold-or-returned item rows that were returned."""
    is_sold = exact_status("item_status", "sold")
    is_returned = exact_status("item_status", "returned")
    agg = order_details.groupBy("customer_id").agg(
        F.count(F.when(is_sold | is_returned, 1)).alias("items"),
        F.count(F.when(is_returned, 1)).alias("returned_items"),
    )
    return agg.withColumn("return_rate", safe_ratio("returned_items", "items"))


def daily_item_status_revenue(order_details: DataFrame) -> DataFrame:
    """Per wall-clock day: sold, returned and net item revenue, other rows."""
    is_sold = exact_status("item_status", "sold")
    is_returned = exact_status("item_status", "returned")
    agg = (
        order_details.where(F.col("purchase_timestamp").isNotNull())
        .groupBy(F.to_date("purchase_timestamp").alias("day"))
        .agg(
            F.coalesce(F.sum(F.when(is_sold, F.col("purchase_price"))), F.lit(0)).cast(SUM_TYPE).alias("sold_revenue"),
            F.coalesce(F.sum(F.when(is_returned, F.col("purchase_price"))), F.lit(0))
            .cast(SUM_TYPE)
            .alias("returned_revenue"),
            F.count(F.when(~(is_sold | is_returned), 1)).alias("other_rows"),
        )
    )
    return agg.select(
        "day",
        "sold_revenue",
        "returned_revenue",
        (F.col("sold_revenue") - F.col("returned_revenue")).cast(SUM_TYPE).alias("net_revenue"),
        "other_rows",
    )


def revenue_rollup_month_status(order_details: DataFrame) -> DataFrame:
    """Item rows and revenue by (month, status), with month subtotals and a
    grand total; ``level`` tells the kinds apart since NULL is a real status."""
    rolled = order_details.withColumn("month", month_text("purchase_timestamp")).rollup("month", "item_status").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("purchase_price"), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "status").otherwise("month")
    parts = rolled.where("gid < 3").select(level.alias("level"), "month", "item_status", "items", "revenue")
    # Counted apart, because a rollup of no rows has no grand total.
    total = order_details.agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("purchase_price"), F.lit(0)).cast(SUM_TYPE).alias("revenue")
    )
    none = F.lit(None).cast("string")
    return parts.union(total.select(F.lit("all"), none, none, "items", "revenue"))


# ---------------------------------------------------------------- customers


def customer_lifetime_summary(purchases: DataFrame, order_details: DataFrame) -> DataFrame:
    """One row per purchasing customer: orders, revenue, first and last
    purchase, average order revenue and returned item rows."""
    orders = unique_purchases(purchases).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("purchase_revenue").cast(SUM_TYPE).alias("total_revenue"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        F.count("purchase_revenue").alias("priced_orders"),
    )
    returned = (
        order_details.where(exact_status("item_status", "returned"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("returned_items"))
    )
    return orders.join(returned, "customer_id", "left").select(
        "customer_id",
        "n_orders",
        "total_revenue",
        "first_purchase",
        "last_purchase",
        safe_ratio("total_revenue", "priced_orders").alias("avg_order_revenue"),
        F.coalesce(F.col("returned_items"), F.lit(0)).cast("bigint").alias("returned_items"),
    )


def top_customers_by_revenue(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total revenue over unique orders."""
    totals = (
        unique_purchases(purchases)
        .groupBy("customer_id")
        .agg(F.sum("purchase_revenue").cast(SUM_TYPE).alias("total_revenue"))
        .where(F.col("total_revenue").isNotNull())
    )
    return top_k(totals, [F.desc("total_revenue"), F.asc("customer_id")], k)


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Orders, customers and booked revenue per wall-clock day."""
    return (
        unique_purchases(purchases)
        .where(F.col("purchase_date").isNotNull())
        .groupBy(F.to_date("purchase_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.countDistinct("customer_id").alias("n_customers"),
            F.sum("purchase_revenue").cast(SUM_TYPE).alias("revenue"),
        )
    )


def monthly_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers active k months later."""
    months = (
        purchases.where(F.col("purchase_date").isNotNull())
        .select("customer_id", F.trunc(F.to_date("purchase_date"), "month").alias("month"))
        .distinct()
    )
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohorts, "customer_id")
        .select("cohort", F.months_between("month", "cohort").cast("int").alias("month_offset"))
        .groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort").select(
        month_text("cohort").alias("cohort_month"),
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def purchase_gap_stats(purchases: DataFrame) -> DataFrame:
    """Mean and longest gap in days between a customer's consecutive distinct
    purchase times.

    The mean telescopes to (last - first) / (n - 1). The longest gap is the
    larger of the gaps inside each (customer, day) partition and the gaps
    between consecutive days, so no window ever holds a whole customer.
    """
    times = (
        purchases.where(F.col("purchase_date").isNotNull())
        .select("customer_id", F.to_date("purchase_date").alias("day"), "purchase_date")
        .distinct()
    )
    in_day = Window.partitionBy("customer_id", "day").orderBy("purchase_date")
    with_gap = times.withColumn("t", wall_clock_micros("purchase_date")).withColumn("gap", F.col("t") - F.lag("t").over(in_day))
    days = with_gap.groupBy("customer_id", "day").agg(
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).alias("n"),
        F.max("gap").alias("max_in_day"),
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = days.withColumn("cross_gap", F.col("first_t") - F.lag("last_t").over(by_day))
    per_customer = days.groupBy("customer_id").agg(
        F.sum("n").alias("n_times"),
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        F.greatest(F.max("max_in_day"), F.max("cross_gap")).alias("max_gap"),
    )
    day_micros = 86_400_000_000.0
    return per_customer.where(F.col("n_times") >= 2).select(
        "customer_id",
        F.col("n_times").cast("bigint").alias("n_times"),
        ((F.col("last_t") - F.col("first_t")) / day_micros / (F.col("n_times") - 1)).alias("mean_gap_days"),
        (F.col("max_gap") / day_micros).alias("max_gap_days"),
    )


def approx_daily_distinct_customers(purchases: DataFrame) -> DataFrame:
    """Distinct buying customers per day within 5%, by one sketch per day."""
    from ledgerspark.operators.sketches import approx_distinct

    dated = purchases.where(F.col("purchase_date").isNotNull()).select(
        F.to_date("purchase_date").alias("day"), "customer_id"
    )
    return approx_distinct(dated, ["day"], "customer_id", "approx_customers")


def approx_revenue_quantiles(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: exact count and sketch-based 0.5/0.9/0.99 revenue quantiles
    over unique orders (rank error at most 1/accuracy of the month)."""
    q = F.percentile_approx("purchase_revenue", [0.5, 0.9, 0.99], accuracy)
    agg = (
        unique_purchases(purchases)
        .where(F.col("purchase_date").isNotNull() & F.col("purchase_revenue").isNotNull())
        .groupBy(month_text("purchase_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return agg.select(
        "month",
        "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def customer_rfm_scores(purchases: DataFrame, as_of="2022-01-01 00:00:00") -> DataFrame:
    """Recency, frequency and monetary value per dated customer, each scored
    1..5 as 1 + floor(5 * L / N), L counting customers ranked strictly below."""
    from ledgerspark.operators.ranking import count_strictly_lower

    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    per = (
        unique_purchases(purchases)
        .groupBy("customer_id")
        .agg(
            F.max("purchase_date").alias("last"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("purchase_revenue"), F.lit(0)).cast(SUM_TYPE).alias("monetary"),
        )
        .where(F.col("last").isNotNull())
        .select(
            "customer_id",
            elapsed_days("last", as_of_ts).cast("bigint").alias("recency_days"),
            "frequency",
            "monetary",
        )
        .withColumn("_neg_recency", -F.col("recency_days"))
    )
    # One row per customer, read by four actions (the count and three rank
    # sketches): checkpoint it once instead of re-running the scan and dedupe.
    from ledgerspark.session import checkpoint_root

    checkpoint_root(purchases.sparkSession)
    per = per.checkpoint()
    n = per.count()
    scored = count_strictly_lower(per, "monetary", "_lm")
    scored = count_strictly_lower(scored, "frequency", "_lf")
    scored = count_strictly_lower(scored, "_neg_recency", "_lr")

    def score(lower):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(lower) / F.lit(max(n, 1)))).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_lr").alias("r_score"),
        score("_lf").alias("f_score"),
        score("_lm").alias("m_score"),
    )


def order_reconciliation_monthly(purchases: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per calendar month of the purchase (NULL month for undated orders):
    unique orders, orders whose items add up to the booked revenue, orders
    with items that do not, orders without items, and the sum of absolute
    differences of the orders that have one."""
    recon = order_total_reconciliation(purchases, order_details)
    months = unique_purchases(purchases).select("order_id", month_text("purchase_date").alias("month"))
    joined = recon.join(months, "order_id")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("verified"), 1)).alias("verified"),
        F.count(F.when(~F.col("verified") & (F.col("item_rows") > 0), 1)).alias("mismatched"),
        F.count(F.when(F.col("item_rows") == 0, 1)).alias("without_items"),
        F.coalesce(F.sum(F.abs("difference")), F.lit(0)).cast(SUM_TYPE).alias("abs_difference"),
    )
