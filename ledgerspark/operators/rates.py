"""Exchange rates: validate received rate responses, normalise their nested
``rates`` objects into one row per (base, date, quote), merge them with the
stored rates and derive daily series.

A body is decoded once into a Variant (``try_parse_json``), which keeps JSON
types, so checks such as "a rate must be a JSON number" are exact and run in
the JVM. Validation never raises: rejected responses are listed with a
reason by :func:`fx_response_errors`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.columns import format_fixed4, month_text, parse_whole_json, with_computed

NUMERIC_VARIANT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]
DATE_KEY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
RATE_KEYS = ["base_code", "date", "currency_code"]


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_number_or_null(v: Column) -> Column:
    t = variant_type(v)
    return v.isNull() | F.is_variant_null(v) | t.isin(NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL")


def _field(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def decode_fx_responses(responses: DataFrame) -> DataFrame:
    """Responses (without their body) plus ``doc`` (the body as a Variant,
    NULL when it is not valid UTF-8 JSON), ``rates`` (map date -> map
    currency -> variant), ``accepted`` and ``reason`` (NULL for accepted
    responses). The body is parsed once and each Variant lookup is
    evaluated once per response."""
    text = F.try_validate_utf8(F.col("body").cast("string"))
    decoded = parse_whole_json(with_computed(responses, _text=text).drop("body"), "_text", "doc").drop("_text", "doc_ok")
    doc = F.col("doc")
    decoded = with_computed(
        decoded,
        _doc_type=variant_type(doc),
        _success_type=variant_type(_field(doc, "$.success")),
        _success=F.try_variant_get(doc, "$.success", "boolean"),
        _base_type=variant_type(_field(doc, "$.base")),
        _info_type=variant_type(_field(doc, "$.error.info")),
        _info=F.try_variant_get(doc, "$.error.info", "string"),
        rates=F.try_variant_get(doc, "$.rates", "map<string,map<string,variant>>"),
    )
    is_object = F.coalesce(F.col("_doc_type").startswith("OBJECT"), F.lit(False))
    success_is_bool = F.coalesce(F.col("_success_type") == "BOOLEAN", F.lit(False))
    base_ok = F.coalesce(F.col("_base_type") == "STRING", F.lit(False))
    rates = F.col("rates")
    rates_ok = rates.isNotNull() & F.forall(
        F.map_entries(rates),
        lambda e: e["key"].rlike(DATE_KEY)
        & F.try_to_date(e["key"], "yyyy-MM-dd").isNotNull()
        & e["value"].isNotNull()
        & F.forall(F.map_values(e["value"]), is_json_number_or_null),
    )
    accepted = (
        (F.col("status_code") == 200)
        & is_object
        & success_is_bool
        & F.coalesce(F.col("_success"), F.lit(False))
        & base_ok
        & F.coalesce(rates_ok, F.lit(False))
    )
    provider_error = (
        is_object
        & success_is_bool
        & ~F.coalesce(F.col("_success"), F.lit(True))
        & F.coalesce(F.col("_info_type") == "STRING", F.lit(False))
    )
    decoded = with_computed(decoded, accepted=accepted, _provider_error=provider_error)
    reason = (
        F.when(F.col("accepted"), F.lit(None).cast("string"))
        .when(F.col("_provider_error"), F.col("_info"))
        .when(F.col("status_code") != 200, F.concat(F.lit("http "), F.col("status_code").cast("string")))
        .otherwise(F.lit("malformed body"))
    )
    helpers = ["_doc_type", "_success_type", "_success", "_base_type", "_info_type", "_info", "_provider_error"]
    return decoded.withColumn("reason", reason).drop(*helpers)


def fx_response_errors(responses: DataFrame) -> DataFrame:
    """Every rejected response with the provider's or the check's reason."""
    return (
        decode_fx_responses(responses)
        .where(~F.col("accepted"))
        .select("request_id", "status_code", "reason")
    )


def normalize_decoded(decoded: DataFrame, keep=()) -> DataFrame:
    """Accepted decoded responses to (base_code, date, rate, currency_code)
    rows plus any ``keep`` columns of the response."""
    accepted = decoded.where(F.col("accepted")).select(
        *keep,
        F.try_variant_get("doc", "$.base", "string").alias("base_code"),
        F.explode("rates").alias("date_key", "quotes"),
    )
    rows = accepted.select(
        *keep,
        "base_code",
        F.to_date("date_key", "yyyy-MM-dd").alias("date"),
        F.explode("quotes").alias("currency_code", "value"),
    )
    return rows.select(
        *keep,
        "base_code",
        "date",
        F.try_variant_get("value", "$", "double").alias("rate"),
        "currency_code",
    )


def fx_normalize(responses: DataFrame) -> DataFrame:
    """One row per (accepted response, date key, currency key); a bag."""
    return normalize_decoded(decode_fx_responses(responses))


def fx_average_rate(rates: DataFrame, base="EUR", target="USD", start="2021-03-20", end="2021-11-26") -> DataFrame:
    """Unweighted mean of the stored non-null rates of one pair over an
    inclusive period; always one row (NULL when nothing matches)."""
    picked = rates.where(
        (F.col("base_code") == base)
        & (F.col("currency_code") == target)
        & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    avg = picked.agg(F.avg("rate").alias("avg_rate"))
    return avg.select("avg_rate", format_fixed4("avg_rate").alias("avg_rate_text"))


def pair_sums(base: str, target: str, start, end) -> list[Column]:
    """Number of rates, and number and sum of the non-null rates of one pair over an
    inclusive period: what is needed to carry its mean on."""
    pair = (F.col("base_code") == base) & (F.col("currency_code") == target)
    picked = F.when(pair & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")), F.col("rate"))
    return [F.count("*").alias("rows"), F.count(picked).alias("rates"), F.coalesce(F.sum(picked), F.lit(0.0)).alias("total")]


def replay_log(runs: DataFrame, added: DataFrame, before: dict) -> DataFrame:
    """A log line per run of a rates table that starts with the sums ``before``.

    ``runs`` has request_id, fetched_at, accepted and reason; ``added`` has the sums
    (:func:`pair_sums`) of the rows that a request added. Sums run on within an hour
    and from hour to hour, so no task sorts all runs."""
    sums = ["rows", "rates", "total"]
    lines = runs.join(added, "request_id", "left").na.fill(0, sums).withColumn("_hour", F.date_trunc("hour", "fetched_at"))
    so_far = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = lines.groupBy("_hour").agg(*[F.sum(c).alias(c) for c in sums])
    hours = hours.select("_hour", *[(F.coalesce(F.sum(c).over(so_far), F.lit(0)) + before[c]).alias(f"_{c}") for c in sums])
    inside = Window.partitionBy("_hour").orderBy("fetched_at", "request_id").rowsBetween(Window.unboundedPreceding, 0)
    state = lines.join(hours, "_hour").select("*", *[(F.sum(c).over(inside) + F.col(f"_{c}")).alias(f"{c}_after") for c in sums])
    return state.select(
        "request_id",
        F.when(F.col("accepted"), "loaded").otherwise("failed").alias("status"),
        F.col("reason").alias("message"),
        F.col("rows").alias("rows_appended"),
        F.col("rows_after").alias("rows_stored"),
        F.when(F.col("accepted") & (F.col("rates_after") > 0), F.col("total_after") / F.col("rates_after")).alias("avg_rate"),
    )


def unpivot_rates(sheets: DataFrame, prefix: str = "rates.") -> DataFrame:
    """Wide rate sheets to one row per rate.

    ``sheets`` has base, date and one column per currency, named ``prefix`` and the
    currency's code. Codes are taken as they stand, further dots included. Null cells
    keep their row; repeated sheet rows give repeated rates. A sheet without rate
    columns has no rates."""
    named = [c for c in sheets.columns if c.startswith(prefix)]
    if not named:
        return sheets.select(F.col("base").alias("base_code"), "date", F.lit(None).cast("double").alias("rate"), F.lit("").alias("currency_code")).limit(0)
    rates = [F.col(f"`{c}`").cast("double").alias(c) for c in named]
    # Names with dots are columns, not fields of a struct.
    cells = sheets.select(F.col("base").alias("base_code"), "date", *rates)
    long = cells.unpivot(["base_code", "date"], [F.col(f"`{c}`") for c in named], "_column", "rate")
    return long.select("base_code", "date", "rate", F.substr("_column", F.lit(len(prefix) + 1)).alias("currency_code"))


def upsert_rates(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """One rate per (base_code, date, currency_code).

    Keys with received rows take the rate of the latest ``fetched_at`` (ties:
    greatest ``request_id``), even a NULL one; keys only in ``stored`` take
    their greatest non-null stored rate. One aggregation with map-side
    partial aggregation does both.
    """
    received = normalize_decoded(decode_fx_responses(responses), keep=["fetched_at", "request_id"]).select(
        *RATE_KEYS,
        F.struct("fetched_at", "request_id", "rate").alias("pick"),
        F.lit(None).cast("double").alias("old_rate"),
    )
    old = stored.select(*RATE_KEYS, F.lit(None).alias("pick"), F.col("rate").alias("old_rate"))
    old = old.withColumn("pick", F.col("pick").cast(received.schema["pick"].dataType))
    merged = received.unionByName(old).groupBy(*RATE_KEYS).agg(
        F.max("pick").alias("pick"), F.max("old_rate").alias("old_rate")
    )
    rate = F.when(F.col("pick").isNotNull(), F.col("pick.rate")).otherwise(F.col("old_rate"))
    return merged.select("base_code", "date", "currency_code", rate.alias("rate"))


def fx_monthly_average(daily: DataFrame) -> DataFrame:
    return (
        daily.where(F.col("rate").isNotNull())
        .groupBy("base_code", "currency_code", month_text("date").alias("month"))
        .agg(
            F.avg("rate").alias("avg_rate"),
            F.count(F.lit(1)).alias("n_days"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
    )


def fx_period_average_all_pairs(daily: DataFrame, start="2021-03-20", end="2021-11-26") -> DataFrame:
    return (
        daily.where(F.col("rate").isNotNull() & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .groupBy("base_code", "currency_code")
        .agg(F.avg("rate").alias("avg_rate"), F.count(F.lit(1)).alias("n_days"))
    )


def fx_cross_rates(daily: DataFrame, pivot="EUR") -> DataFrame:
    """Rates between every two quotes of ``pivot`` on each date.

    The join is on date; each side holds at most one row per currency and
    date, so a date's output is bounded by the square of the currency
    universe, not by data volume.
    """
    legs = daily.where((F.col("base_code") == pivot) & F.col("rate").isNotNull() & (F.col("rate") != 0))
    a = legs.select("date", F.col("currency_code").alias("from_code"), F.col("rate").alias("from_rate"))
    b = legs.select("date", F.col("currency_code").alias("to_code"), F.col("rate").alias("to_rate"))
    return (
        a.join(b, "date")
        .where(F.col("from_code") != F.col("to_code"))
        .select("date", "from_code", "to_code", (F.col("to_rate") / F.col("from_rate")).alias("rate"))
    )


def fx_inverse_rates(daily: DataFrame) -> DataFrame:
    return daily.where(
        F.col("rate").isNotNull() & (F.col("rate") != 0) & (F.col("base_code") != F.col("currency_code"))
    ).select(
        F.col("currency_code").alias("base_code"),
        "date",
        F.col("base_code").alias("currency_code"),
        (F.lit(1.0) / F.col("rate")).alias("rate"),
    )


def _pair_window():
    return Window.partitionBy("base_code", "currency_code").orderBy("date")


def fx_gap_fill_daily(daily: DataFrame) -> DataFrame:
    """Every calendar day of each pair from its first to its last known
    date, carrying the last known rate forward. Each known date expands to
    itself and the missing days before the next known date."""
    known = daily.where(F.col("rate").isNotNull()).select("base_code", "currency_code", "date", "rate")
    nxt = F.lead("date").over(_pair_window())
    spans = known.withColumn("until", F.coalesce(F.date_sub(nxt, 1), F.col("date")))
    return spans.select(
        "base_code",
        "currency_code",
        F.explode(F.sequence("date", "until")).alias("day"),
        "rate",
        F.col("date").alias("source_date"),
    ).select(
        "base_code",
        "currency_code",
        F.col("day").alias("date"),
        "rate",
        "source_date",
        (F.col("day") != F.col("source_date")).alias("filled"),
    )


def _positive(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("rate").isNotNull() & (F.col("rate") > 0))


def fx_daily_change(daily: DataFrame) -> DataFrame:
    w = _pair_window()
    prev = _positive(daily).select(
        "base_code",
        "currency_code",
        "date",
        "rate",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("rate").over(w).alias("prev_rate"),
    )
    return prev.where(F.col("prev_date").isNotNull()).select(
        "base_code",
        "currency_code",
        "date",
        "prev_date",
        F.datediff("date", "prev_date").alias("days_apart"),
        (F.col("rate") / F.col("prev_rate") - 1).alias("pct_change"),
    )


def fx_rolling_average_7d(daily: DataFrame) -> DataFrame:
    day_no = F.unix_date("date")
    w = Window.partitionBy("base_code", "currency_code").orderBy(day_no).rangeBetween(-6, 0)
    return daily.where(F.col("rate").isNotNull()).select(
        "base_code",
        "currency_code",
        "date",
        F.avg("rate").over(w).alias("avg_7d"),
        F.count("rate").over(w).cast("int").alias("n_days"),
    )


def fx_monthly_volatility(daily: DataFrame) -> DataFrame:
    w = _pair_window()
    returns = _positive(daily).select(
        "base_code", "currency_code", "date", F.log(F.col("rate") / F.lag("rate").over(w)).alias("r")
    )
    return (
        returns.where(F.col("r").isNotNull())
        .groupBy("base_code", "currency_code", month_text("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_returns"), F.stddev_samp("r").alias("volatility"))
        .withColumn("volatility", F.when(F.col("n_returns") > 1, F.col("volatility")))
    )


def fx_outlier_rates(daily: DataFrame, limit: float = 0.5) -> DataFrame:
    w = _pair_window()
    nb = daily.where(F.col("rate").isNotNull()).select(
        "base_code",
        "currency_code",
        "date",
        "rate",
        F.lag("rate").over(w).alias("prev_rate"),
        F.lead("rate").over(w).alias("next_rate"),
    )
    cond = (
        F.col("prev_rate").isNotNull()
        & F.col("next_rate").isNotNull()
        & (F.col("rate") > 0)
        & (F.col("prev_rate") > 0)
        & (F.col("next_rate") > 0)
        & (F.abs(F.col("rate") / F.col("prev_rate") - 1) > limit)
        & (F.abs(F.col("rate") / F.col("next_rate") - 1) > limit)
    )
    return nb.where(cond)


def fx_missing_dates(responses: DataFrame) -> DataFrame:
    """(base, date) inside some accepted response's period that no accepted
    response of that base carries as a rates key."""
    acc = decode_fx_responses(responses).where(F.col("accepted"))
    periods = acc.select(
        F.try_variant_get("doc", "$.base", "string").alias("base_code"),
        F.try_to_date(F.try_variant_get("doc", "$.start_date", "string"), "yyyy-MM-dd").alias("s"),
        F.try_to_date(F.try_variant_get("doc", "$.end_date", "string"), "yyyy-MM-dd").alias("e"),
    ).where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
    covered = (
        periods.select("base_code", F.explode(F.sequence("s", "e")).alias("date"))
        .groupBy("base_code", "date")
        .agg(F.count(F.lit(1)).alias("n_responses"))
    )
    keyed = acc.select(
        F.try_variant_get("doc", "$.base", "string").alias("base_code"),
        F.explode(F.map_keys("rates")).alias("k"),
    ).select("base_code", F.to_date("k", "yyyy-MM-dd").alias("date")).distinct()
    return covered.join(keyed, ["base_code", "date"], "left_anti")


def fx_conflicting_rates(responses: DataFrame, stored: DataFrame) -> DataFrame:
    received = fx_normalize(responses).select(*RATE_KEYS, "rate")
    rows = received.unionByName(stored.select(*RATE_KEYS, "rate")).where(F.col("rate").isNotNull())
    agg = (
        rows.groupBy(*RATE_KEYS)
        .agg(F.countDistinct("rate").alias("n_values"), F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
        .where(F.col("n_values") >= 2)
    )
    return agg.select(
        *RATE_KEYS,
        "n_values",
        "min_rate",
        "max_rate",
        F.when(F.col("min_rate") > 0, F.col("max_rate") / F.col("min_rate") - 1).alias("spread"),
    )


def fx_refetch_slices(responses: DataFrame) -> DataFrame:
    """Requested (base, start, end) slices with no accepted response."""
    d = decode_fx_responses(responses).select(
        F.upper(F.trim("base")).alias("base"),
        "start_date",
        "end_date",
        "accepted",
        F.struct("fetched_at", "request_id", "status_code", "reason").alias("last"),
    )
    agg = d.groupBy("base", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.col("accepted").cast("int")).alias("ok"), F.max("last").alias("last")
    )
    return agg.where(F.col("ok") == 0).select(
        "base",
        "start_date",
        "end_date",
        "attempts",
        F.col("last.status_code").alias("last_status"),
        F.col("last.reason").alias("last_reason"),
    )


def fx_rate_forecast(daily: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Next-day forecast per pair: its last plausible rate, with the count and
    volatility of the daily log returns behind it.

    Daily rates move like a random walk, for which no trend beats the last
    value. What can be improved is the last value itself: rates over three
    times above or below the median of the trailing ``lookback_days`` days are
    slips of the decimal point and are left out."""
    w = _pair_window()
    pos = _positive(daily)
    pair = ["base_code", "currency_code"]
    newest = pos.groupBy(*pair).agg(F.max("date").alias("_newest"))
    recent = pos.join(newest, pair).where(F.col("date") > F.date_sub("_newest", lookback_days))
    middle = recent.groupBy(*pair).agg(F.median("rate").alias("_middle"))
    pos = recent.join(middle, pair).where(F.col("rate").between(F.col("_middle") / 3, F.col("_middle") * 3)).select(pos.columns)
    rets = pos.select(
        "base_code",
        "currency_code",
        "date",
        "rate",
        (F.log(F.col("rate") / F.lag("rate").over(w)) / F.datediff("date", F.lag("date").over(w))).alias("r"),
    )
    last = pos.groupBy("base_code", "currency_code").agg(F.max_by("rate", "date").alias("last_rate"), F.max("date").alias("last_date"))
    joined = rets.join(last, ["base_code", "currency_code"]).where(
        F.col("date") > F.date_sub("last_date", lookback_days)
    )
    stats = joined.groupBy("base_code", "currency_code", "last_date", "last_rate").agg(
        F.count("r").alias("n_returns"), F.stddev_samp("r").alias("volatility")
    )
    return stats.select(
        "base_code",
        "currency_code",
        "last_date",
        "last_rate",
        F.date_add("last_date", 1).alias("forecast_date"),
        F.col("last_rate").alias("forecast_rate"),
        "n_returns",
        "volatility",
    )


def fx_pair_coverage(daily: DataFrame) -> DataFrame:
    """Per (base_code, currency_code): first and last date with a rate, the
    number of days with a rate, the calendar days between (inclusive), and
    the share of those days that have a rate."""
    agg = (
        daily.where(F.col("rate").isNotNull())
        .groupBy("base_code", "currency_code")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days_with_rate"))
    )
    span = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return agg.select(
        "base_code",
        "currency_code",
        "first_date",
        "last_date",
        "days_with_rate",
        span.alias("calendar_days"),
        (F.col("days_with_rate") / span).alias("coverage"),
    )


def fx_rate_history(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Every value each daily rate has had, and from when to when it was known.

    A key's values are its stored rate, then the received ones in order of
    ``fetched_at`` (ties: the greatest ``request_id`` counts). Equal neighbours
    form one version. ``known_from`` is null for a version that begins with the
    stored rate, ``known_to`` for the current one.
    """
    received = (
        normalize_decoded(decode_fx_responses(responses), keep=["fetched_at", "request_id"])
        .groupBy(*RATE_KEYS, "fetched_at")
        .agg(F.max(F.struct("request_id", "rate"))["rate"].alias("rate"))
        .select(*RATE_KEYS, F.lit(True).alias("received"), F.col("fetched_at").alias("known_from"), "rate")
    )
    initial = stored.groupBy(*RATE_KEYS).agg(F.max("rate").alias("rate")).select(
        *RATE_KEYS, F.lit(False).alias("received"), F.lit(None).cast("timestamp").alias("known_from"), "rate"
    )
    in_order = Window.partitionBy(*RATE_KEYS).orderBy("received", "known_from")
    repeats = (F.row_number().over(in_order) > 1) & F.lag("rate").over(in_order).eqNullSafe(F.col("rate"))
    versions = initial.unionByName(received).withColumn("_repeats", repeats).where(~F.col("_repeats"))
    return versions.select(
        *RATE_KEYS,
        F.row_number().over(in_order).alias("version"),
        "rate",
        "known_from",
        F.lead("known_from").over(in_order).alias("known_to"),
    )


def revenue_in_currencies(purchases: DataFrame, daily: DataFrame, booked_in: str = "EUR") -> DataFrame:
    """Monthly revenue converted at the rate valid on each purchase's day.

    ``purchases`` holds one row per order. Purchases are added up per day first.
    Each rate is then laid out over the days it is valid for, up to the next
    rate, so that days and rates meet in a plain equality join. Days before a
    currency's first rate have a null rate: their orders aren't converted.
    """
    per_day = (
        purchases.where(F.col("purchase_date").isNotNull() & F.col("purchase_revenue").isNotNull())
        .groupBy(F.col("purchase_date").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("purchase_revenue").cast("double").alias("revenue"))
    )
    first, last = (F.lit(day).cast("date") for day in per_day.agg(F.min("day"), F.max("day")).first())
    rates = daily.where((F.col("base_code") == booked_in) & (F.col("rate") > 0)).select("currency_code", "date", "rate")
    unknown = rates.select(
        "currency_code", F.lit("0001-01-01").cast("date").alias("date"), F.lit(None).cast("double").alias("rate")
    ).distinct()
    following = F.lead("date").over(Window.partitionBy("currency_code").orderBy("date"))
    valid = (
        rates.unionByName(unknown)
        .withColumn("until", F.least(F.date_sub(following, 1), last))
        .withColumn("since", F.greatest("date", first))
        .where("since <= until")
        .select("currency_code", "rate", F.explode(F.sequence("since", "until")).alias("day"))
    )
    return (
        per_day.join(valid, "day")
        .groupBy(month_text("day").alias("month"), "currency_code")
        .agg(
            F.sum("orders").alias("orders"),
            F.coalesce(F.sum(F.when(F.col("rate").isNotNull(), F.col("orders"))), F.lit(0)).alias("converted_orders"),
            F.sum(F.col("revenue") * F.col("rate")).alias("converted_revenue"),
        )
    )
