"""Exchange-rate jobs against their SQL definitions, run in DuckDB."""

import pytest

from ledgerspark.plans import rates as plans
from ledgerspark.streaming import rates as streams
from support import assert_matches_sql

CASES = [
    ("fx_normalize", plans.FX_NORMALIZE_SQL),
    ("fx_response_errors", plans.FX_RESPONSE_ERRORS_SQL),
    ("fx_average_rate", plans.FX_AVERAGE_RATE_SQL),
    ("fx_upsert_rates", plans.FX_UPSERT_RATES_SQL),
    ("fx_monthly_average", plans.FX_MONTHLY_AVERAGE_SQL),
    ("fx_period_average_all_pairs", plans.FX_PERIOD_AVERAGE_ALL_PAIRS_SQL),
    ("fx_cross_rates", plans.FX_CROSS_RATES_SQL),
    ("fx_inverse_rates", plans.FX_INVERSE_RATES_SQL),
    ("fx_gap_fill_daily", plans.FX_GAP_FILL_DAILY_SQL),
    ("fx_daily_change", plans.FX_DAILY_CHANGE_SQL),
    ("fx_rolling_average_7d", plans.FX_ROLLING_AVERAGE_7D_SQL),
    ("fx_monthly_volatility", plans.FX_MONTHLY_VOLATILITY_SQL),
    ("fx_outlier_rates", plans.FX_OUTLIER_RATES_SQL),
    ("fx_missing_dates", plans.FX_MISSING_DATES_SQL),
    ("fx_conflicting_rates", plans.FX_CONFLICTING_RATES_SQL),
    ("fx_refetch_slices", plans.FX_REFETCH_SLICES_SQL),
    ("fx_load_and_average", plans.FX_LOAD_AND_AVERAGE_SQL),
    ("fx_pair_coverage", plans.FX_PAIR_COVERAGE_SQL),
    ("fx_rate_history", plans.FX_RATE_HISTORY_SQL),
    ("revenue_in_currencies", plans.REVENUE_IN_CURRENCIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_job_matches_sql(spark, data_root, name, sql, folder):
    root = f"{data_root}/{folder}"
    df = getattr(plans, name)(spark, root)
    assert_matches_sql(df, root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_lists_every_rejected_response_once(spark, data_root, tmp_path, folder):
    root = f"{data_root}/{folder}"
    for _ in range(2):  # the second run finds nothing new
        rejects = streams.fx_stream_rejects(spark, root, str(tmp_path / "state"))
        assert_matches_sql(rejects, root, plans.FX_RESPONSE_ERRORS_SQL)
