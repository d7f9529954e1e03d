"""Delivery reports: validate report pages, type their rows, keep rejects,
and merge every received version into one current row per delivery.

A report page body is a JSON array whose first element names the 21 fields
and whose later elements are positional delivery rows. Bodies are decoded
once into a Variant (``try_parse_json``), which keeps JSON types, so "string
fields need JSON strings" and "money has at most two decimals" are exact
checks that run in the JVM. Nothing raises on bad input: pages and rows that
cannot be loaded are listed by :func:`delivery_rejects` with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.columns import parse_whole_json, with_computed
from ledgerspark.sources.tables import DELIVERY_COLUMNS, DELIVERY_FIELDS, MONEY

MAX_BODY_BYTES = 104_857_600
STRING_FIELDS = {n for n, t in DELIVERY_FIELDS if t.typeName() == "string"}
DOUBLE_FIELDS = {"distance_restaurant_to_customer", "distance_driver_to_restaurant"}
MONEY_FIELDS = {"total", "delivery_fee"}
TIME_FIELDS = {
    "last_delivery_status_timestamp",
    "created_at_timestamp",
    "pickup_timestamp",
    "delivered_timestamp",
}
NUMERIC_VARIANT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
HAS_OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"
PAGE_KEYS = ["request_id", "run_id", "start_date", "end_date", "page", "fetched_at"]


def decode_pages(reports: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    """Report pages (without their body) plus ``doc`` (the body as a
    Variant), ``elements`` (its top-level array) and ``page_reason``: NULL
    for an accepted page, else the first failed check in the order
    http_status, too_large, invalid_utf8, invalid_json, empty_report,
    header_mismatch. The size cap counts bytes and a body of exactly
    ``max_bytes`` passes. The body is decoded and parsed once per page. Where
    ``reports`` has the body's ``length``, a body over the cap may be null."""
    fits = (F.col("length") if "length" in reports.columns else F.octet_length("body")) <= F.lit(max_bytes)
    text = F.when(fits, F.try_validate_utf8(F.col("body").cast("string")))
    step = with_computed(reports, _fits=fits, _text=text).drop("body")
    step = parse_whole_json(step, "_text", "doc").withColumn("_text_ok", F.col("_text").isNotNull()).drop("_text")
    step = with_computed(
        step,
        elements=F.try_variant_get("doc", "$", "array<variant>"),
        _header=F.try_variant_get("doc", "$[0]", "array<variant>"),
    )
    header_text = F.transform("_header", lambda x: F.try_variant_get(x, "$", "string"))
    header_ok = F.coalesce(
        F.forall("_header", lambda x: F.schema_of_variant(x) == "STRING")
        & (header_text == F.array(*[F.lit(n) for n in DELIVERY_COLUMNS])),
        F.lit(False),
    )
    reason = (
        F.when(F.col("status_code") != 200, "http_status")
        .when(~F.col("_fits"), "too_large")
        .when(~F.col("_text_ok"), "invalid_utf8")
        .when(~F.col("doc_ok"), "invalid_json")
        .when(F.col("elements").isNull() | (F.size("elements") == 0), "empty_report")
        .when(~header_ok, "header_mismatch")
    )
    return step.withColumn("page_reason", reason).drop("_fits", "_text_ok", "_header", "doc_ok")


def _cell_type(c: Column) -> Column:
    return F.schema_of_variant(c)


def _is_null_cell(c: Column) -> Column:
    return c.isNull() | F.coalesce(F.is_variant_null(c), F.lit(False))


def _convert(name: str, c: Column) -> tuple[Column, Column]:
    """(typed value, cell ok) for one report cell."""
    t = _cell_type(c)
    null = _is_null_cell(c)
    numeric = t.isin(NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL")
    if name in STRING_FIELDS:
        return F.try_variant_get(c, "$", "string"), null | (t == "STRING")
    if name in DOUBLE_FIELDS:
        v = F.try_variant_get(c, "$", "double")
        text_ok = (t == "STRING") & F.try_variant_get(c, "$", "string").rlike(NUMBER_TEXT)
        return v, null | ((numeric | text_ok) & v.isNotNull())
    if name in MONEY_FIELDS:
        wide = F.try_variant_get(c, "$", "decimal(38,18)")
        exact = wide.try_cast(MONEY)
        ok = (numeric | (t == "STRING")) & wide.isNotNull() & exact.isNotNull() & (exact == wide)
        return exact, null | F.coalesce(ok, F.lit(False))
    s = F.try_variant_get(c, "$", "string")
    with_zone = F.when(s.rlike(HAS_OFFSET), s).otherwise(F.concat(s, F.lit("Z")))
    ts = with_zone.try_cast("timestamp")
    ok = (t == "STRING") & s.rlike(ISO_DATE_TIME) & ts.isNotNull()
    return ts, null | F.coalesce(ok, F.lit(False))


def report_entries(decoded: DataFrame) -> DataFrame:
    """One pass over decoded pages: one entry per rejected page (row_number
    NULL) and one per element after the header of every accepted page, with
    the typed 21 columns and ``reason`` (NULL for a good row; else the page
    reason, cell_count or bad_value). Each cell is converted once."""
    as_cells = F.transform("elements", lambda e: F.try_variant_get(e, "$", "array<variant>"))
    source = F.when(F.col("page_reason").isNull(), as_cells)
    entries = decoded.select(*PAGE_KEYS, "page_reason", F.posexplode_outer(source).alias("pos", "cells")).where(
        (F.col("page_reason").isNotNull() & F.col("pos").isNull())
        | (F.col("page_reason").isNull() & (F.col("pos") > 0))
    )
    count_ok = F.coalesce(F.size("cells") == len(DELIVERY_COLUMNS), F.lit(False))
    converted = {}
    for i, (name, _) in enumerate(DELIVERY_FIELDS):
        value, ok = _convert(name, F.get(F.col("cells"), i))
        converted[name] = value
        converted[f"_ok{i}"] = ok
    typed = with_computed(entries.withColumn("_count_ok", count_ok), **converted)
    all_ok = F.lit(True)
    for i in range(len(DELIVERY_FIELDS)):
        all_ok = all_ok & F.coalesce(F.col(f"_ok{i}"), F.lit(False))
    reason = (
        F.when(F.col("page_reason").isNotNull(), F.col("page_reason"))
        .when(~F.col("_count_ok"), "cell_count")
        .when(~all_ok, "bad_value")
    )
    good = F.col("page_reason").isNull() & F.col("_count_ok")
    values = [F.when(good, F.col(n)).alias(n) for n in DELIVERY_COLUMNS]
    return typed.select(*PAGE_KEYS, F.col("pos").cast("int").alias("row_number"), *values, reason.alias("reason"))


def report_rows(decoded: DataFrame) -> DataFrame:
    """Entries of accepted pages only, with ``row_reason``."""
    return (
        report_entries(decoded)
        .where(F.col("row_number").isNotNull())
        .withColumnRenamed("reason", "row_reason")
    )


def parsed_rows(reports: DataFrame) -> DataFrame:
    """Good rows of accepted pages with their page keys and row number."""
    return report_rows(decode_pages(reports)).where(F.col("row_reason").isNull()).drop("row_reason")


def delivery_parse(reports: DataFrame) -> DataFrame:
    """Typed delivery rows of every accepted page (a bag)."""
    return parsed_rows(reports).select(*DELIVERY_COLUMNS)


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Rejected pages (row_number NULL) and rejected rows of accepted pages,
    with page keys and reason."""
    return report_entries(decoded).where(F.col("reason").isNotNull()).select(*PAGE_KEYS, "row_number", "reason")


def delivery_rejects(reports: DataFrame) -> DataFrame:
    """Quarantine list: (request_id, row_number, reason)."""
    return rejects_of(decode_pages(reports)).select("request_id", "row_number", "reason")


def latest_versions(report_rows_df: DataFrame, warehouse: DataFrame | None) -> DataFrame:
    """One row per delivery_uuid: the chosen version among parsed report rows
    and warehouse rows.

    Order of choice: greatest last_delivery_status_timestamp (NULL lowest),
    report rows before warehouse rows, later fetched_at, greater request_id,
    later row in the page, then the greatest values column by column in report
    order (NULL lowest). This is exactly the ordering of a struct, so one
    ``max`` per key does it, with map-side partial aggregation.
    """
    values = F.struct(*DELIVERY_COLUMNS)

    def rank(src: int) -> Column:
        return F.struct(
            F.col("last_delivery_status_timestamp").alias("lst"),
            F.lit(src).alias("src"),
            F.col("fetched_at"),
            F.col("request_id"),
            F.col("row_number"),
            values.alias("v"),
        )

    received = report_rows_df.select("delivery_uuid", rank(1).alias("pick"))
    versions = received
    if warehouse is not None:
        stored = warehouse.select(
            *DELIVERY_COLUMNS,
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit(None).cast("string").alias("request_id"),
            F.lit(None).cast("int").alias("row_number"),
        ).select("delivery_uuid", rank(0).alias("pick"))
        versions = received.unionByName(stored)
    best = versions.groupBy("delivery_uuid").agg(F.max("pick").alias("pick"))
    return best.select("pick.v.*")


def delivery_upsert_latest(reports: DataFrame, warehouse: DataFrame | None) -> DataFrame:
    """The current version of every delivery in the reports or warehouse."""
    return latest_versions(parsed_rows(reports), warehouse)


def chosen_runs(reports: DataFrame) -> DataFrame:
    """Per report window, the run owning the latest page fetched_at (ties:
    greatest run_id): (start_date, end_date, run_id)."""
    runs = reports.groupBy("start_date", "end_date", "run_id").agg(F.max("fetched_at").alias("last_fetch"))
    best = runs.groupBy("start_date", "end_date").agg(F.max(F.struct("last_fetch", "run_id")).alias("b"))
    return best.select("start_date", "end_date", F.col("b.run_id").alias("run_id"))


def delivery_run_audit(reports: DataFrame) -> DataFrame:
    """Per fetched run: pages, accepted pages, good rows, rejects, first fetch
    time and whether the daily load uses it. Bodies are read and parsed once;
    what concerns whole pages comes from the other columns."""
    run = ["run_id", "start_date", "end_date"]
    pages = reports.groupBy(*run).agg(F.count(F.lit(1)).alias("pages"), F.min("fetched_at").alias("first_fetched_at"))
    entries = report_entries(decode_pages(reports)).groupBy(*[F.col(c).alias(f"_{c}") for c in run]).agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("good_rows"),
        F.count("reason").alias("rejects"),
        F.count(F.when(F.col("row_number").isNull(), 1)).alias("page_rejects"),
    )
    same_run = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in run]
    chosen = chosen_runs(reports).select("run_id", F.lit(True).alias("chosen"))
    out = pages.join(entries, same_run, "left").join(chosen, "run_id", "left")
    return out.select(
        *run,
        "pages",
        (F.col("pages") - F.coalesce("page_rejects", F.lit(0))).alias("accepted_pages"),
        F.coalesce("good_rows", F.lit(0)).cast("bigint").alias("good_rows"),
        F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects"),
        "first_fetched_at",
        F.coalesce("chosen", F.lit(False)).alias("chosen"),
    )


def warehouse_duplicate_deliveries(warehouse: DataFrame) -> DataFrame:
    """Deliveries stored more than once, with their distinct statuses and
    whether all copies are identical."""
    agg = warehouse.groupBy("delivery_uuid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("last_delivery_status").alias("statuses"),
        F.countDistinct(F.struct(*DELIVERY_COLUMNS)).alias("variants"),
    )
    return agg.where(F.col("copies") > 1).select(
        "delivery_uuid", "copies", "statuses", (F.col("variants") == 1).alias("identical")
    )
