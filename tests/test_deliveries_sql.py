"""Delivery reports, compared with the SQL that states their results, run in DuckDB."""

import pytest

from tessera.plans import deliveries
from tests.compare import assert_same_rows, duckdb_result

PAIRS = {
    "delivery_cost_numeric": (deliveries.delivery_cost_numeric, deliveries.DELIVERY_COST_NUMERIC_SQL),
    "delivery_qty_numeric_ignore": (
        deliveries.delivery_qty_numeric_ignore,
        deliveries.DELIVERY_QTY_NUMERIC_IGNORE_SQL,
    ),
    "delivery_dates_parse": (deliveries.delivery_dates_parse, deliveries.DELIVERY_DATES_PARSE_SQL),
    "delivery_epoch_times": (deliveries.delivery_epoch_times, deliveries.DELIVERY_EPOCH_TIMES_SQL),
    "delivery_shelf_life": (deliveries.delivery_shelf_life, deliveries.DELIVERY_SHELF_LIFE_SQL),
    "deliveries_venue_named": (deliveries.deliveries_venue_named, deliveries.DELIVERIES_VENUE_NAMED_SQL),
    "revenue_minus_cost": (deliveries.revenue_minus_cost, deliveries.REVENUE_MINUS_COST_SQL),
    "deliveries_delimited_roundtrip": (
        deliveries.deliveries_delimited_roundtrip,
        deliveries.DELIVERIES_DELIMITED_ROUNDTRIP_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    job, sql = PAIRS[name]
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
