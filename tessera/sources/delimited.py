"""Delimited text files (CSV and similar) that round-trip without loss.

Spark's defaults trim blanks on write and read an empty string back as NULL.
The options here keep blanks, quote with doubled quotes (so commas, quotes
and line breaks inside values survive), write an empty string as ``""`` and
a NULL as a marker made of private-use characters that do not occur in
exported text. Files are always read with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Written in place of NULL; private-use code points, so no real text equals it.
NULL_MARKER = "\ue000NULL\ue000"


def _options(sep: str, header: bool) -> dict[str, str]:
    return {
        "sep": sep,
        "header": str(header).lower(),
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "nullValue": NULL_MARKER,
    }


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "error"
) -> None:
    """Write ``df`` as delimited text files with a header line."""
    opts = _options(sep, header) | {"emptyValue": '""'}
    df.write.mode(mode).options(**opts).csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    na_values: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read delimited files with a declared schema (never an inferred one).

    Values may span lines. ``na_values`` reads that text as NULL instead of
    the library's marker (for files written elsewhere). With ``strict`` a
    malformed line fails the read instead of becoming NULLs.
    """
    opts = _options(sep, header) | {"emptyValue": "", "multiLine": "true"}
    if na_values is not None:
        opts["nullValue"] = na_values
    if strict:
        opts["mode"] = "FAILFAST"
    return spark.read.schema(schema).options(**opts).csv(path)
