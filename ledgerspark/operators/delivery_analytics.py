"""Analytics over current deliveries (one chosen version per delivery).

Inputs have the 21 delivery columns. Times are instants; days, months and
hours are taken in UTC, independent of the session zone, unless a job says
otherwise.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.columns import digits_only, exact_status, minutes_between, safe_ratio, utc_date, utc_month
from ledgerspark.functions.text import canonical_name, folded_city
from ledgerspark.operators.sketches import SKETCH_BITS
from ledgerspark.sources.tables import DELIVERY_COLUMNS

SUM_TYPE = "decimal(38,2)"


def delivery_status_counts(current: DataFrame) -> DataFrame:
    return current.groupBy("fleet", utc_date("created_at_timestamp").alias("day"), "last_delivery_status").agg(
        F.count(F.lit(1)).alias("deliveries")
    ).select("fleet", "day", "last_delivery_status", "deliveries")


def _with_minutes(current: DataFrame) -> DataFrame:
    return current.where(
        F.col("created_at_timestamp").isNotNull() & F.col("delivered_timestamp").isNotNull()
    ).withColumn("minutes", minutes_between("created_at_timestamp", "delivered_timestamp"))


def delivery_duration_by_fleet(current: DataFrame) -> DataFrame:
    """Per fleet and UTC day: delivered count, mean, exact median and maximum
    minutes. The median ranks only a sketch-confirmed band around the middle
    of each group, so a busy fleet-day is never sorted whole."""
    from ledgerspark.operators.sketches import exact_median

    d = _with_minutes(current).withColumn("day", utc_date("created_at_timestamp"))
    stats = d.groupBy("fleet", "day").agg(
        F.count(F.lit(1)).alias("delivered"), F.avg("minutes").alias("mean_minutes"), F.max("minutes").alias("max_minutes")
    )
    median = exact_median(d.select("fleet", "day", "minutes"), ["fleet", "day"], "minutes", "median_minutes")
    on = stats.fleet.eqNullSafe(median.fleet) & (stats.day == median.day)
    return stats.join(median, on).select(
        stats.fleet, stats.day, "delivered", "mean_minutes", "median_minutes", "max_minutes"
    )


def approx_delivery_duration_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    agg = _with_minutes(current).groupBy("fleet").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "fleet", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def driver_daily_stats(current: DataFrame) -> DataFrame:
    return current.groupBy("driver_username", utc_date("created_at_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(exact_status("last_delivery_status", "delivered"), 1)).alias("delivered"),
        F.coalesce(F.sum("distance_restaurant_to_customer"), F.lit(0.0)).alias("km"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
    )


def restaurant_city_revenue(current: DataFrame) -> DataFrame:
    """Grouped by the raw names first, so that only distinct names are folded."""
    raw = current.groupBy("restaurant_city", utc_month("created_at_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("total").alias("revenue"), F.sum("delivery_fee").alias("fees")
    )
    return raw.groupBy(folded_city("restaurant_city").alias("city"), "month").agg(
        F.sum("deliveries").alias("deliveries"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
        F.coalesce(F.sum("fees"), F.lit(0)).cast(SUM_TYPE).alias("fees"),
    )


def delivery_fee_share(current: DataFrame) -> DataFrame:
    agg = current.groupBy("fleet", F.lower(F.trim("payment_type")).alias("payment")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum("delivery_fee"), F.lit(0)).cast(SUM_TYPE).alias("fee_total"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(SUM_TYPE).alias("order_total"),
    )
    return agg.withColumn("fee_share", safe_ratio("fee_total", "order_total"))


def late_deliveries(current: DataFrame, limit_minutes: float = 60) -> DataFrame:
    return (
        _with_minutes(current)
        .where(F.col("minutes") > F.lit(float(limit_minutes)))
        .select("delivery_uuid", "fleet", "created_at_timestamp", "delivered_timestamp", "minutes")
    )


def known_time_zones(spark=None) -> list[str]:
    """IANA zone names known to the Python time zone database and, when the
    session's JVM is reachable, also to Java's (the conversion runs there)."""
    names = set(zoneinfo.available_timezones())
    if spark is None:
        return sorted(names)
    try:
        zone_id = spark.sparkContext._jvm.java.time.ZoneId
        java_names = set(zone_id.getAvailableZoneIds())
    except Exception:
        return sorted(names)
    known = names & java_names
    for name in names - java_names:
        # Java resolves some names (EST, GMT+0) without listing them.
        try:
            zone_id.of(name, zone_id.SHORT_IDS)
            known.add(name)
        except Exception:
            pass
    return sorted(known)


def delivery_local_hour_profile(current: DataFrame) -> DataFrame:
    """Deliveries per fleet by hour of creation in each delivery's own zone."""
    utc_wall = F.timestamp_add(
        "MICROSECOND", F.unix_micros("created_at_timestamp"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    local = F.convert_timezone(F.lit("UTC"), F.col("timezone"), utc_wall)
    return (
        current.where(
            F.col("timezone").isin(known_time_zones(current.sparkSession)) & F.col("created_at_timestamp").isNotNull()
        )
        .groupBy("fleet", F.hour(local).cast("int").alias("local_hour"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def delivery_timestamp_anomalies(current: DataFrame) -> DataFrame:
    created, pickup, delivered = (F.col(c) for c in ("created_at_timestamp", "pickup_timestamp", "delivered_timestamp"))
    is_delivered = exact_status("last_delivery_status", "delivered")
    rules = F.array(
        F.when(pickup < created, F.lit("pickup_before_created")),
        F.when(delivered < pickup, F.lit("delivered_before_pickup")),
        F.when(is_delivered & delivered.isNull(), F.lit("delivered_without_time")),
        F.when(delivered.isNotNull() & ~is_delivered, F.lit("time_without_delivered")),
    )
    return current.select(
        "delivery_uuid", "fleet", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("anomaly")
    ).select("delivery_uuid", "anomaly", "fleet")


ZIPCODE = r"^[0-9]{5}\z"
PHONE = r"^\+[0-9]+( [0-9]+)*\z"


def delivery_invalid_fields(current: DataFrame) -> DataFrame:
    def finding(field: str, bad, value):
        return F.when(bad, F.struct(F.lit(field).alias("field"), value.cast("string").alias("value")))

    def neg_or_null(c):
        return F.col(c).isNull() | (F.col(c) < 0)

    checks = F.array(
        finding(
            "customer_zipcode",
            ~F.coalesce(F.col("customer_zipcode").rlike(ZIPCODE), F.lit(False)),
            F.col("customer_zipcode"),
        ),
        finding(
            "customer_phone_number",
            ~F.coalesce(F.col("customer_phone_number").rlike(PHONE), F.lit(False)),
            F.col("customer_phone_number"),
        ),
        finding("timezone", F.col("timezone").isNull(), F.lit(None)),
        finding("distance_restaurant_to_customer", neg_or_null("distance_restaurant_to_customer"), F.lit(None)),
        finding("distance_driver_to_restaurant", neg_or_null("distance_driver_to_restaurant"), F.lit(None)),
        finding("total", neg_or_null("total"), F.lit(None)),
    )
    return current.select("delivery_uuid", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("f")).select(
        "delivery_uuid", "f.field", "f.value"
    )


def approx_distinct_customers_per_city(current: DataFrame) -> DataFrame:
    """Distinct customers (phone digits) per folded city and UTC month within
    5%. Sketches are built per raw city name and merged per folded one, so
    only distinct names are folded."""
    keyed = current.select(
        "restaurant_city",
        utc_month("created_at_timestamp").alias("month"),
        digits_only("customer_phone_number").alias("customer"),
    ).where(F.col("customer").isNotNull() & (F.length("customer") > 0))
    raw = keyed.groupBy("restaurant_city", "month").agg(F.hll_sketch_agg("customer", F.lit(SKETCH_BITS)).alias("sketch"))
    merged = raw.groupBy(folded_city("restaurant_city").alias("city"), "month").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("city", "month", F.hll_sketch_estimate("sketch").cast("double").alias("approx_customers"))


def top_restaurants_per_city(current: DataFrame, k: int = 5) -> DataFrame:
    """Per city, the ``k`` canonical restaurants with most deliveries. Counts
    are aggregated by raw names first: only distinct names are folded, and the
    ranking window sees one row per (city, restaurant)."""
    raw = current.where(F.col("restaurant_name").isNotNull()).groupBy("restaurant_city", "restaurant_name")
    counts = (
        raw.agg(F.count(F.lit(1)).alias("deliveries"))
        .groupBy(folded_city("restaurant_city").alias("city"), canonical_name("restaurant_name").alias("restaurant"))
        .agg(F.sum("deliveries").alias("deliveries"))
    )
    w = Window.partitionBy("city").orderBy(F.desc("deliveries"), F.asc("restaurant"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("city", "rank", "restaurant", "deliveries")
    )


def restaurant_name_canonical(current: DataFrame) -> DataFrame:
    raw = (
        current.where(F.col("restaurant_name").isNotNull())
        .groupBy(F.col("restaurant_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .withColumn("canonical_name", canonical_name("raw_name"))
    )
    variants = raw.groupBy("canonical_name").agg(F.count(F.lit(1)).alias("variants"))
    return raw.join(variants, "canonical_name").select("raw_name", "canonical_name", "deliveries", "variants")


def delivery_pii_masked_export(current: DataFrame) -> DataFrame:
    """Current deliveries with customer phone (all but the last two digits),
    street, house number and zip code (all but the first two characters)
    masked."""
    masked_phone = F.regexp_replace("customer_phone_number", r"[0-9](?=(?:[^0-9]*[0-9]){2})", "*")
    masked_zip = F.when(
        F.col("customer_zipcode").isNotNull(), F.concat(F.substring("customer_zipcode", 1, 2), F.lit("***"))
    )
    replaced = {
        "customer_phone_number": masked_phone,
        "customer_street": F.lit(None).cast("string"),
        "customer_number": F.lit(None).cast("string"),
        "customer_zipcode": masked_zip,
    }
    return current.select(*[replaced.get(c, F.col(c)).alias(c) for c in DELIVERY_COLUMNS])


def delivery_stratified_sample(current: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Exactly ceil(fraction * n) deliveries of every fleet (NULL fleet is its
    own stratum), drawn uniformly without replacement.

    Each delivery gets a pseudo-random draw u in [0, 1) from a seeded hash of
    its id (stable when tasks are retried). A fleet keeps candidates with u
    below a bound set a few standard deviations above its target share, and
    only the candidates are ranked, so the largest fleet is never sorted
    whole. A fleet whose candidates would fall short keeps all its rows as
    candidates instead, so the count stays exact. The plan is lazy. The
    per-fleet tables have one row per fleet and are broadcast, because a
    shuffle by fleet would put all deliveries of the largest one into one task.
    """
    bits = F.xxhash64(F.col("delivery_uuid"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    rows = current.withColumn("_u", bits.cast("double") / F.lit(float(2**63))).withColumn(
        "_fleet", F.coalesce(F.col("fleet"), F.lit(""))
    ).withColumn("_fleet_null", F.col("fleet").isNull())
    keys = ["_fleet", "_fleet_null"]
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    want = F.ceil(F.lit(fraction) * F.col("_n"))
    bound = F.least(F.lit(1.0), (want + F.lit(5.0) * F.sqrt(want) + F.lit(10.0)) / F.col("_n"))
    plan = sizes.select(*keys, want.alias("_k"), bound.alias("_p"))
    with_plan = rows.join(F.broadcast(plan), keys)
    enough = (
        with_plan.where(F.col("_u") < F.col("_p"))
        .groupBy(*keys, "_k")
        .agg(F.count(F.lit(1)).alias("_c"))
        .select(*keys, (F.col("_c") >= F.col("_k")).alias("_enough"))
    )
    cand = with_plan.join(F.broadcast(enough), keys, "left").where(
        (F.col("_u") < F.col("_p")) | ~F.coalesce(F.col("_enough"), F.lit(False))
    )
    w = Window.partitionBy(*keys).orderBy("_u", "delivery_uuid")
    picked = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.col("_k"))
    return picked.select(*DELIVERY_COLUMNS)


def driver_shift_sessions(current: DataFrame, gap_minutes: float = 120) -> DataFrame:
    """Split each driver's deliveries into sessions separated by pauses of
    more than ``gap_minutes``.

    Two levels keep a busy driver out of a single window partition: gaps and
    in-day session starts are found per (driver, UTC day); a day's first
    delivery starts a session when it is more than the gap after the
    previous day's last one; session numbers are then an in-day count plus
    a prefix over the driver's days (at most one row per calendar day).
    """
    gap = F.lit(int(gap_minutes * 60_000_000))
    rows = current.where(F.col("driver_username").isNotNull() & F.col("created_at_timestamp").isNotNull()).select(
        "driver_username",
        F.col("created_at_timestamp").alias("t"),
        F.unix_micros("created_at_timestamp").alias("us"),
        utc_date("created_at_timestamp").alias("day"),
    )
    in_day = Window.partitionBy("driver_username", "day").orderBy("us")
    prev = F.lag("us").over(in_day)
    rows = rows.withColumn("_start", F.coalesce(((F.col("us") - prev) > gap).cast("int"), F.lit(0)))
    rows = rows.withColumn(
        "_starts_so_far", F.sum("_start").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    days = rows.groupBy("driver_username", "day").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.sum("_start").alias("in_day_starts")
    )
    by_day = Window.partitionBy("driver_username").orderBy("day")
    days = days.withColumn(
        "_first_starts",
        F.coalesce(((F.col("first_us") - F.lag("last_us").over(by_day)) > gap).cast("int"), F.lit(1)),
    )
    days = days.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_first_starts") + F.col("in_day_starts")).over(
                by_day.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    numbered = rows.join(days.select("driver_username", "day", "_first_starts", "_offset"), ["driver_username", "day"])
    numbered = numbered.withColumn("session", F.col("_offset") + F.col("_first_starts") + F.col("_starts_so_far"))
    return numbered.groupBy("driver_username", "session").agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"), F.count(F.lit(1)).alias("deliveries")
    ).select("driver_username", "session_start", "session_end", "deliveries")



def fleet_peak_open_deliveries(current: DataFrame) -> DataFrame:
    """Most deliveries a fleet had under way at one moment of each UTC day, and
    the first moment with that many.

    A delivery is open from its creation until just before it is delivered, and
    counts on every day it touches. Openings and closings are added up per
    moment; a running total within each fleet and day gives the open ones.
    """
    start, end = F.col("created_at_timestamp"), F.col("delivered_timestamp")
    last_moment = F.timestamp_micros(F.unix_micros(end) - 1)
    days = current.where(start < end).select(
        "fleet", start.alias("start"), end.alias("end"), F.explode(F.sequence(utc_date(start), utc_date(last_moment))).alias("day")
    )
    midnight = F.timestamp_micros(F.unix_date("day").cast("long") * 86_400_000_000)
    changes = F.array(
        F.struct(F.greatest("start", midnight).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")),
    )
    moments = (
        days.select("fleet", "day", F.inline(changes))
        .where(utc_date(F.col("moment")) == F.col("day"))
        .groupBy("fleet", "day", "moment")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("fleet", "day").orderBy("moment")
    earliest_of_most = F.struct("open", -F.unix_micros("moment"))
    return (
        moments.withColumn("open", F.sum("change").over(so_far))
        .groupBy("fleet", "day")
        .agg(F.max("open").alias("peak_open"), F.max_by("moment", earliest_of_most).alias("peak_at"))
    )
