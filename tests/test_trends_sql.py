"""Per-venue trend reports, compared with the SQL that states their results, run in DuckDB."""

import pytest

from tessera.plans import trends
from tests.compare import assert_same_rows, duckdb_result

PAIRS = {
    "venue_day_reindex": (trends.venue_day_reindex, trends.VENUE_DAY_REINDEX_SQL),
    "venue_daily_trend": (trends.venue_daily_trend, trends.VENUE_DAILY_TREND_SQL),
    "venue_rolling_24h": (trends.venue_rolling_24h, trends.VENUE_ROLLING_24H_SQL),
    "shift_server_gap": (trends.shift_server_gap, trends.SHIFT_SERVER_GAP_SQL),
    "bill_tip_zscore": (trends.bill_tip_zscore, trends.BILL_TIP_ZSCORE_SQL),
    "venue_revenue_bars": (trends.venue_revenue_bars, trends.VENUE_REVENUE_BARS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    job, sql = PAIRS[name]
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
