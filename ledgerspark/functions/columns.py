"""Column expressions shared by the jobs. All but :func:`format_fixed4` are
built-in Spark expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(first, last) -> Column:
    """Complete 24-hour periods from ``first`` to ``last`` (no +1; calendar
    boundaries do not count): 26 hours is 1, 23:00 to 01:00 is 0."""
    return F.extract(F.lit("DAY"), col(last) - col(first)).cast("bigint")


def nonzero_difference(delta) -> Column:
    """The signed difference when it is non-zero, otherwise NULL."""
    return F.nullif(col(delta), F.lit(0))


def verified_flag(delta) -> Column:
    """True exactly when the difference is zero; never NULL."""
    return F.coalesce(col(delta) == 0, F.lit(False))


def line_amount_delta(count, price, revenue) -> Column:
    """Exact ``count * price - revenue`` in decimal arithmetic."""
    return (col(count) * col(price) - col(revenue)).cast("decimal(38,2)")


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as doubles; NULL for a zero or NULL divisor."""
    den = col(denominator).cast("double")
    return F.when(den != 0, col(numerator).cast("double") / den)


def wall_clock_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp."""
    # The difference of zone-free times is exact; timestamp_diff would go through the session zone.
    since = col(ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    part = lambda unit, micros: (F.extract(F.lit(unit), since).cast("decimal(18,6)") * micros).cast("bigint")
    return part("DAY", MICROS_PER_DAY) + part("HOUR", 3_600_000_000) + part("MINUTE", 60_000_000) + part("SECOND", 1_000_000)


def month_text(ts) -> Column:
    """Calendar month of a wall-clock timestamp or date as 'yyyy-MM'."""
    return F.date_format(col(ts), "yyyy-MM")


def utc_date(instant) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(instant)) / MICROS_PER_DAY).cast("int"))


def utc_month(instant) -> Column:
    return F.date_format(utc_date(instant), "yyyy-MM")


def utc_hour_start(instant) -> Column:
    """Start of the UTC hour holding an instant."""
    micros = F.unix_micros(col(instant))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def minutes_between(start, end) -> Column:
    """(end - start) in seconds / 60, as a double; negative spans kept."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("double") / 60e6


def format_fixed4(value) -> Column:
    """Text with exactly four decimals, correctly rounded from the double's
    exact binary value (ties of that exact value go to even); NULL stays NULL.

    Spark's own double-to-decimal casts round from the shortest decimal form
    of the double, which differs from exact rounding (1.00005 is stored as
    1.0000500000000001..., so it must give 1.0001). Python's formatter works on
    the exact value, so this vectorised helper uses it. It is meant for small
    result columns such as a single average.
    """
    return _format_fixed4_udf(col(value))


@F.pandas_udf(T.StringType())
def _format_fixed4_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda x: None if pd.isna(x) else format(float(x), ".4f"))


def exact_status(status, wanted: str) -> Column:
    """Case- and space-sensitive status match; NULL counts as no match."""
    return F.coalesce(col(status) == F.lit(wanted), F.lit(False))


def digits_only(text) -> Column:
    """Every character except ASCII digits removed."""
    return F.regexp_replace(col(text), "[^0-9]", "")


JSON_END = "end of the parsed text"


def parse_whole_json(df, text: str, into: str):
    """``df`` plus ``into``, the Variant of a JSON text, and ``<into>_ok``,
    whether the whole text is one JSON value.

    Spark's parser stops after the first value and ignores what follows. So
    the text is parsed as the first of two array elements, of which the second
    marks the end: anything after the value breaks the array or adds elements.
    """
    wrapped = F.concat(F.lit("["), F.col(text), F.lit(f',"{JSON_END}"]'))
    df = with_computed(df, _wrapped=F.try_parse_json(wrapped))
    parts = F.try_variant_get("_wrapped", "$", "array<variant>")
    df = with_computed(df, _parts=parts).drop("_wrapped")
    marked = F.try_variant_get(F.get("_parts", F.lit(1)), "$", "string") == JSON_END
    ok = F.coalesce((F.size("_parts") == 2) & marked, F.lit(False))
    return with_computed(df, **{into: F.when(ok, F.get("_parts", F.lit(0))), f"{into}_ok": ok}).drop("_parts")


def with_computed(df, **columns):
    """``df`` plus ``columns``, each evaluated once per row.

    Catalyst inlines a projected expression into every later expression and
    pushed-down filter that reads it, so an expensive expression (a JSON
    parse, a Variant cast) read in many places is evaluated many times. A
    one-element ``inline`` generator is an optimizer barrier: the columns it
    produces are plain attributes to everything above it.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
