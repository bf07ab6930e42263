"""Relational database tables read in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC, split into ``partitions`` slices of ``partition_column``.

    Each slice is one query ``lower <= key < upper`` run by its own task;
    ``bounds`` only sets the slice width, rows outside it still land in
    the first or last slice. Without a partition column the table is read
    by one task.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None or partitions is None:
        raise ValueError("partitioned reads need bounds and partitions")
    lower, upper = bounds
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=props,
    )
