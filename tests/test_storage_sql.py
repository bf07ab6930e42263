"""Storage and streaming jobs, compared with the SQL that states their results, run in DuckDB."""

import pytest

from tessera.plans import storage, streams
from tests.compare import assert_same_rows, duckdb_result

PAIRS = {
    "bills_store_roundtrip": (storage.bills_store_roundtrip, storage.BILLS_STORE_ROUNDTRIP_SQL),
    "bills_current_upsert": (storage.bills_current_upsert, storage.BILLS_CURRENT_UPSERT_SQL),
    "table_shapes": (storage.table_shapes, storage.TABLE_SHAPES_SQL),
    "bills_stream_ingest": (streams.bills_stream_ingest, streams.BILLS_STREAM_INGEST_SQL),
    "readings_stream_hourly": (streams.readings_stream_hourly, streams.READINGS_STREAM_HOURLY_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    job, sql = PAIRS[name]
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
