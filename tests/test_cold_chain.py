"""Deliveries kept in warm fridges, on rows worked out by hand."""

from datetime import datetime, timedelta

import duckdb
import pyarrow.parquet as pq

from tessera.plans.cold_chain import WARM_FRIDGE_RECALL_SQL, warm_fridge_recall
from tessera.sources.schemas import schema_of
from tests.compare import assert_same_rows

START = datetime(2023, 5, 1, 23, 0)


def write(spark, folder, name, rows):
    schema = schema_of(name)
    filled = [tuple(row.get(c) for c in schema.names) for row in rows]
    pq.write_table(spark.createDataFrame(filled, schema).toArrow(), f"{folder}/{name}.parquet")


def test_recalls_what_was_in_date_during_a_spell(spark, tmp_path):
    def reading(sensor, minute, temp, venue=1001):
        at = START + timedelta(minutes=minute)
        return {"sensor_id": sensor, "venue_id": venue, "read_at": at, "temp_c": temp, "received_at": at, "firmware": "v1"}

    # Sensor 1 is warm from 23:00 to 01:30, over an error code and a gap; sensor 2 for 29 minutes only; sensor 3 from 01:00 to 01:30.
    readings = [reading(1, m, t) for m, t in [(0, 6.0), (30, -99.0), (60, None), (90, float("nan")), (150, 5.1), (155, 5.0), (160, 9.0)]]
    readings += [reading(2, 0, 8.0), reading(2, 29, 8.0), reading(2, 30, 4.0), reading(3, 120, 7.0), reading(3, 150, 7.0), reading(1, 0, 6.0)]
    goods = [
        (" V1001 ", "2023-05-01 22:00:00", "1 day"),  # in date during both spells
        ("1001", "2023-05-01 22:00:00", "1 hour"),  # expires as the first spell begins
        ("1001", "20230502", " 30 MIN "),  # arrives during the first spell, expires before the second
        ("1001", "2023-05-02T01:30", "2 hours"),  # arrives as both end
        ("1001", "2023-05-02T01:31", "2 hours"), ("1002", "20230501", "3 days"), ("1001", "20230501", "3"), ("1001", "31/02/2023", "3 days"),
        ("1001", "01/05/2023", "0 days"), (None, "20230501", "3 days"),
    ]
    deliveries = [
        {"source_file": "a", "line_no": i, "supplier": "s", "venue_code": code, "delivered_text": at, "shelf_life_text": life}
        for i, (code, at, life) in enumerate(goods)
    ]
    write(spark, tmp_path, "readings", readings)
    write(spark, tmp_path, "deliveries", deliveries + deliveries[:1])
    found = warm_fridge_recall(spark, str(tmp_path))
    late = datetime(2023, 5, 2, 1, 30)
    assert {(r.line_no, r.n_spells, r.first_warm_at) for r in found.collect()} == {(0, 2, START), (2, 1, datetime(2023, 5, 2)), (3, 2, late)}

    con = duckdb.connect()
    for name in ("readings", "deliveries"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet')")
    assert_same_rows(found, con.execute(WARM_FRIDGE_RECALL_SQL).df())
