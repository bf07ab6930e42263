"""Reports over checks, compared with the SQL that states their results, run in DuckDB."""

import pytest

from tessera.plans import checks
from tests.compare import assert_same_rows, duckdb_result

PAIRS = {
    "dinner_tip_rate_head": (checks.dinner_tip_rate_head, checks.DINNER_TIP_RATE_HEAD_SQL),
    "bill_columns_head": (checks.bill_columns_head, checks.BILL_COLUMNS_HEAD_SQL),
    "bill_tip_rate_head": (checks.bill_tip_rate_head, checks.BILL_TIP_RATE_HEAD_SQL),
    "dinner_bills_head": (checks.dinner_bills_head, checks.DINNER_BILLS_HEAD_SQL),
    "dinner_mask_counts": (checks.dinner_mask_counts, checks.DINNER_MASK_COUNTS_SQL),
    "bills_table_info": (checks.bills_table_info, checks.BILLS_TABLE_INFO_SQL),
    "bills_missing_counts": (checks.bills_missing_counts, checks.BILLS_MISSING_COUNTS_SQL),
    "bills_column_bytes": (checks.bills_column_bytes, checks.BILLS_COLUMN_BYTES_SQL),
    "bill_numeric_columns": (checks.bill_numeric_columns, checks.BILL_NUMERIC_COLUMNS_SQL),
    "bills_time_slice": (checks.bills_time_slice, checks.BILLS_TIME_SLICE_SQL),
    "bill_missing_flags": (checks.bill_missing_flags, checks.BILL_MISSING_FLAGS_SQL),
    "bills_dropna_thresh": (checks.bills_dropna_thresh, checks.BILLS_DROPNA_THRESH_SQL),
    "bills_fill_defaults": (checks.bills_fill_defaults, checks.BILLS_FILL_DEFAULTS_SQL),
    "bills_row_position": (checks.bills_row_position, checks.BILLS_ROW_POSITION_SQL),
    "bills_every_nth": (checks.bills_every_nth, checks.BILLS_EVERY_NTH_SQL),
    "bills_duplicated_flags": (checks.bills_duplicated_flags, checks.BILLS_DUPLICATED_FLAGS_SQL),
    "bill_id_is_unique": (checks.bill_id_is_unique, checks.BILL_ID_IS_UNIQUE_SQL),
    "venue_bill_stats": (checks.venue_bill_stats, checks.VENUE_BILL_STATS_SQL),
    "bill_total_bins": (checks.bill_total_bins, checks.BILL_TOTAL_BINS_SQL),
    "party_size_bins": (checks.party_size_bins, checks.PARTY_SIZE_BINS_SQL),
    "party_size_astype_int8": (checks.party_size_astype_int8, checks.PARTY_SIZE_ASTYPE_INT8_SQL),
    "bill_eval_columns": (checks.bill_eval_columns, checks.BILL_EVAL_COLUMNS_SQL),
    "bill_column_insert": (checks.bill_column_insert, checks.BILL_COLUMN_INSERT_SQL),
    "bill_column_drop": (checks.bill_column_drop, checks.BILL_COLUMN_DROP_SQL),
    "bills_shift_month": (checks.bills_shift_month, checks.BILLS_SHIFT_MONTH_SQL),
    "smoker_unique_first_seen": (checks.smoker_unique_first_seen, checks.SMOKER_UNIQUE_FIRST_SEEN_SQL),
    "day_lookup_join": (checks.day_lookup_join, checks.DAY_LOOKUP_JOIN_SQL),
    "bill_calendar": (checks.bill_calendar, checks.BILL_CALENDAR_SQL),
    "server_codes_factorize": (checks.server_codes_factorize, checks.SERVER_CODES_FACTORIZE_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    job, sql = PAIRS[name]
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
