"""Streaming jobs run to completion over the exports: the current-check table
and hourly sensor statistics, each kept by a stream with saved progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import export_files, work_folder
from tessera.streaming.checks import current_checks_table, start_bill_stream
from tessera.streaming.readings import hourly_table, start_hourly_stream


def bills_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill exports read as a stream and folded into the current-check table."""
    work = work_folder(spark, "bill-stream")
    folder, files = export_files(spark, data_dir, "bills")
    query = start_bill_stream(spark, folder, f"{work}/table", f"{work}/progress", file_glob=files)
    query.awaitTermination()
    return current_checks_table(spark, f"{work}/table")


BILLS_STREAM_INGEST_SQL = """
SELECT * FROM bills QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY exported_at DESC) = 1
"""


def readings_stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fridge readings streamed into hourly statistics per sensor."""
    work = work_folder(spark, "reading-stream")
    folder, files = export_files(spark, data_dir, "readings")
    query = start_hourly_stream(spark, folder, f"{work}/table", f"{work}/progress", file_glob=files)
    query.awaitTermination()
    return hourly_table(spark, f"{work}/table")


READINGS_STREAM_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT ON (sensor_id, read_at) sensor_id, date_trunc('hour', read_at) AS hour_start,
                  CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS t FROM readings)
SELECT sensor_id, hour_start, count(*) AS n_readings, count(t) AS n_valid, avg(t) AS mean_temp_c,
       min(t) AS min_temp_c, max(t) AS max_temp_c
FROM r GROUP BY 1, 2
"""
