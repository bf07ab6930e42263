"""Venue-labelled reports, compared with the SQL that states their results, run in DuckDB."""

import pytest

from tessera.plans import venues
from tests.compare import assert_same_rows, duckdb_result

PAIRS = {
    "venue_relabel": (venues.venue_relabel, venues.VENUE_RELABEL_SQL),
    "region_cross_section": (venues.region_cross_section, venues.REGION_CROSS_SECTION_SQL),
    "venue_get_seats": (venues.venue_get_seats, venues.VENUE_GET_SEATS_SQL),
    "venue_take_list": (venues.venue_take_list, venues.VENUE_TAKE_LIST_SQL),
    "region_summary_transpose": (venues.region_summary_transpose, venues.REGION_SUMMARY_TRANSPOSE_SQL),
    "bills_venues_sorted": (venues.bills_venues_sorted, venues.BILLS_VENUES_SORTED_SQL),
    "bills_venues_left": (venues.bills_venues_left, venues.BILLS_VENUES_LEFT_SQL),
    "region_city_subtotals": (venues.region_city_subtotals, venues.REGION_CITY_SUBTOTALS_SQL),
    "staffing_on_index": (venues.staffing_on_index, venues.STAFFING_ON_INDEX_SQL),
    "venue_side_by_side": (venues.venue_side_by_side, venues.VENUE_SIDE_BY_SIDE_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    job, sql = PAIRS[name]
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
