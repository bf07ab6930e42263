"""Goods that lay in a fridge that was too warm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import strip_blank
from tessera.functions.temporal import DURATION_UNITS, parse_duration_micros, parse_timestamp
from tessera.plans.common import distinct_deliveries, distinct_readings, table, venue_from_code
from tessera.plans.deliveries import DELIVERY_DATE_FORMATS, delivery_dates_sql, delivery_venue_sql

#: Degrees above which a fridge is too warm, minutes that make it a spell, and readings that are error codes.
WARM_ABOVE, SPELL_MINUTES, ERROR_BELOW = 5.0, 30, -50
#: The longest shelf life that a timestamp can still hold, in microseconds.
_LONGEST = 1 << 61


def warm_spells(readings: DataFrame) -> DataFrame:
    """(venue_id, began, ended) for each unbroken run of a sensor's warm readings that lasts long enough.

    Missing readings and error codes neither belong to a run nor break one.
    The venue is that of the run's first reading.
    """
    known = distinct_readings(readings).where((F.nanvl("temp_c", F.lit(None)) >= ERROR_BELOW))
    warm = F.col("temp_c") > WARM_ABOVE
    runs = known.withColumn("run", F.count_if(~warm).over(Window.partitionBy("sensor_id").orderBy("read_at")))
    spells = runs.where(warm).groupBy("sensor_id", "run").agg(
        F.min_by("venue_id", "read_at").alias("venue_id"), F.min("read_at").alias("began"), F.max("read_at").alias("ended")
    )
    return spells.where(F.col("ended") >= F.col("began") + F.expr(f"INTERVAL {SPELL_MINUTES} MINUTES")).select("venue_id", "began", "ended")


def warm_fridge_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries still within shelf life while a fridge of their venue was too warm, to check or discard them.

    Spells and deliveries meet by venue and day, so a busy venue's are not all
    compared with each other. A pair counts on the first day that it shares.
    """
    spells = warm_spells(table(spark, data_dir, "readings"))
    life = F.when(strip_blank("shelf_life_text").rlike(r"^[0-9]+\s+[A-Za-z]+$"), parse_duration_micros("shelf_life_text"))
    goods = (
        distinct_deliveries(table(spark, data_dir, "deliveries"))
        .select("source_file", "line_no", venue_from_code("venue_code").alias("venue_id"), parse_timestamp("delivered_text", DELIVERY_DATE_FORMATS).alias("delivered_at"), life.alias("life"))
        .where(F.col("life") < _LONGEST)
        .withColumn("expires_at", F.timestamp_add("MICROSECOND", "life", "delivered_at"))
    )
    warm_days = spells.groupBy("venue_id").agg(F.to_date(F.min("began")).alias("first_day"), F.to_date(F.max("ended")).alias("last_day"))
    first, last = F.greatest(F.to_date("delivered_at"), "first_day"), F.least(F.to_date("expires_at"), "last_day")
    kept = goods.join(warm_days, "venue_id").where(first <= last).withColumn("day", F.explode(F.sequence(first, last)))
    by_day = spells.withColumn("day", F.explode(F.sequence(F.to_date("began"), F.to_date("ended"))))
    met = kept.join(by_day, ["venue_id", "day"]).withColumn("shared", F.greatest("delivered_at", "began"))
    met = met.where((F.col("shared") <= F.col("ended")) & (F.col("shared") < F.col("expires_at")) & (F.to_date("shared") == F.col("day")))
    return met.groupBy("source_file", "line_no", "venue_id", "delivered_at", "expires_at").agg(
        F.count("*").alias("n_spells"), F.min("shared").alias("first_warm_at")
    )


_LIFE = r"regexp_replace(shelf_life_text, '^\s+|\s+$', '', 'g')"
_UNITS = " ".join(f"WHEN '{unit}' THEN {micros}" for unit, micros in DURATION_UNITS.items())
WARM_FRIDGE_RECALL_SQL = f"""
WITH r AS (SELECT DISTINCT ON (sensor_id, read_at) * FROM readings),
k AS (SELECT *, count(*) FILTER (WHERE temp_c <= {WARM_ABOVE}) OVER (PARTITION BY sensor_id ORDER BY read_at) AS run
      FROM r WHERE temp_c >= {ERROR_BELOW} AND NOT isnan(temp_c)),
s AS (SELECT arg_min(venue_id, read_at) AS venue_id, min(read_at) AS began, max(read_at) AS ended
      FROM k WHERE temp_c > {WARM_ABOVE} GROUP BY sensor_id, run HAVING max(read_at) - min(read_at) >= INTERVAL {SPELL_MINUTES} MINUTE),
d AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, {delivery_venue_sql('venue_code')} AS venue_id,
             {delivery_dates_sql('delivered_text')} AS delivered_at,
             CASE WHEN regexp_full_match({_LIFE}, '[0-9]+\\s+[A-Za-z]+') THEN CAST(regexp_extract({_LIFE}, '^[0-9]+') AS BIGINT)
                  * CASE lower(regexp_extract({_LIFE}, '[A-Za-z]+$')) {_UNITS} END END AS life
      FROM deliveries),
e AS (SELECT *, delivered_at + to_microseconds(life) AS expires_at FROM d)
SELECT source_file, line_no, e.venue_id, delivered_at, expires_at, count(*) AS n_spells, min(greatest(delivered_at, began)) AS first_warm_at
FROM e JOIN s ON e.venue_id = s.venue_id AND greatest(delivered_at, began) <= ended AND greatest(delivered_at, began) < expires_at
GROUP BY ALL
"""
