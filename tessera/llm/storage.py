"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.sources.tables import work_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read again, so that later steps neither repeat its work nor lose it with an executor."""
    folder = work_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
