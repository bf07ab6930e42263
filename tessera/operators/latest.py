"""One current row per key: the latest export, plan or answer wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "_tessera_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """Keep, per ``keys``, the row that sorts first by ``newest_first``.

    ``newest_first`` is a list of sort columns such as
    ``[F.col('exported_at').desc()]``. Spark plans ``row_number() = 1`` as a
    per-partition top-1 before the shuffle, so repeats and superseded
    versions are mostly dropped before rows move.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)
