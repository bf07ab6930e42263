"""Calendar, ledger, menu and audit reports, compared with the SQL that states their results, run in DuckDB."""

import pytest

from tessera.plans import audits, cold_chain, deliveries, menu, periods
from tests.compare import assert_same_rows, duckdb_result

PAIRS = {
    "region_period_report": (periods.region_period_report, periods.REGION_PERIOD_REPORT_SQL),
    "venue_unusual_days": (periods.venue_unusual_days, periods.VENUE_UNUSUAL_DAYS_SQL),
    "card_payout_schedule": (periods.card_payout_schedule, periods.CARD_PAYOUT_SCHEDULE_SQL),
    "staffing_week_roll": (periods.staffing_week_roll, periods.STAFFING_WEEK_ROLL_SQL),
    "venue_ledger": (deliveries.venue_ledger, deliveries.VENUE_LEDGER_SQL),
    "venue_stock_cover": (deliveries.venue_stock_cover, deliveries.VENUE_STOCK_COVER_SQL),
    "key_integrity_audit": (audits.key_integrity_audit, audits.KEY_INTEGRITY_AUDIT_SQL),
    "bill_correction_log": (audits.bill_correction_log, audits.BILL_CORRECTION_LOG_SQL),
    "revenue_restatement": (audits.revenue_restatement, audits.REVENUE_RESTATEMENT_SQL),
    "warm_fridge_recall": (cold_chain.warm_fridge_recall, cold_chain.WARM_FRIDGE_RECALL_SQL),
    "price_band_sales": (menu.price_band_sales, menu.PRICE_BAND_SALES_SQL),
    "dish_pair_affinity": (menu.dish_pair_affinity, menu.DISH_PAIR_AFFINITY_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    job, sql = PAIRS[name]
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
