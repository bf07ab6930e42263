"""Table profiles: shape, missing values, logical size and an info report.

Each profile is one aggregate over the table (a single scan, combined per
partition), reshaped into one row per column with the schema as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tessera.functions.missing import missing_flag

# Bytes per value of fixed-width types, as stored in a column of that type.
FIXED_WIDTH = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    DateType: 4,
    FloatType: 4,
    LongType: 8,
    DoubleType: 8,
    TimestampType: 8,
    TimestampNTZType: 8,
}


def table_shape(df: DataFrame, name: str | None = None) -> DataFrame:
    """One row: ``n_rows``, ``n_columns``, ``n_cells`` and ``is_empty``.

    ``n_columns`` counts top-level columns. With ``name``, a ``table_name``
    column comes first.
    """
    n_cols = len(df.columns)
    out = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.col("n_rows"),
        F.lit(n_cols).cast("int").alias("n_columns"),
        (F.col("n_rows") * F.lit(n_cols)).cast("bigint").alias("n_cells"),
        (F.col("n_rows") == 0).alias("is_empty"),
    )
    if name is not None:
        out = out.select(F.lit(name).alias("table_name"), "*")
    return out


def _per_column(df: DataFrame, values: dict[str, F.Column], value_type: str) -> DataFrame:
    """One aggregate row, turned into (position, column_name, value) rows."""
    row = df.agg(
        F.count(F.lit(1)).alias("_tessera_rows"),
        *[v.alias(f"_tessera_{i}") for i, v in enumerate(values.values())],
    )
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(name).alias("column_name"),
            F.col(f"_tessera_{i}").cast(value_type).alias("value"),
        )
        for i, name in enumerate(values)
    ]
    return row.select(F.col("_tessera_rows").alias("n_rows"), F.inline(F.array(*entries)))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: ``has_missing`` and ``n_missing`` (NULL, or NaN if floating).

    An empty or blank string is a value, not a missing one.
    """
    counts = {c: F.count_if(missing_flag(df, c)) for c in df.columns}
    return _per_column(df, counts, "bigint").select(
        "position",
        "column_name",
        (F.col("value") > 0).alias("has_missing"),
        F.col("value").alias("n_missing"),
    )


def table_info(df: DataFrame) -> DataFrame:
    """Per column: position, name, SQL type name and count of present values."""
    counts = {c: F.count_if(~missing_flag(df, c)) for c in df.columns}
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    type_map = F.create_map(*[x for n, t in types.items() for x in (F.lit(n), F.lit(t))])
    return _per_column(df, counts, "bigint").select(
        "position",
        "column_name",
        type_map[F.col("column_name")].alias("data_type"),
        F.col("value").alias("non_missing"),
        "n_rows",
    )


def column_bytes(df: DataFrame) -> DataFrame:
    """Per column: logical ``total_bytes`` and ``bytes_per_row``.

    Fixed-width types count their width for every row, missing slots
    included; strings and binaries count the UTF-8 bytes of present values.
    Other types are NULL.
    """
    sizes = {}
    for f in df.schema.fields:
        width = FIXED_WIDTH.get(type(f.dataType))
        if width is not None:
            sizes[f.name] = F.count(F.lit(1)) * F.lit(width)
        elif isinstance(f.dataType, StringType) or f.dataType.typeName() == "binary":
            sizes[f.name] = F.coalesce(F.sum(F.octet_length(F.col(f.name))), F.lit(0))
        else:
            sizes[f.name] = F.lit(None)
    return _per_column(df, sizes, "bigint").select(
        "column_name",
        F.col("value").alias("total_bytes"),
        F.try_divide(F.col("value").cast("double"), F.col("n_rows").cast("double")).alias(
            "bytes_per_row"
        ),
    )
