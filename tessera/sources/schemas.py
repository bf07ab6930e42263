"""Declared schemas of the restaurant chain's exports.

Tables are always read with these schemas, never inferred, so a file with a
drifted type fails at the scan instead of producing wrong joins later.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT, _INT, _DOUBLE, _STRING = LongType(), IntegerType(), DoubleType(), StringType()
_TS, _DATE, _BOOL = TimestampNTZType(), DateType(), BooleanType()

_COLUMNS: dict[str, list[tuple[str, DataType]]] = {
    "venues": [
        ("venue_id", _BIGINT), ("venue_name", _STRING), ("city", _STRING), ("region", _STRING),
        ("seats", _INT), ("opened_on", _DATE), ("smoking_area", _BOOL),
    ],
    "dishes": [
        ("dish_id", _BIGINT), ("dish_name", _STRING), ("category", _STRING),
        ("list_price", _DOUBLE), ("vegetarian", _BOOL), ("added_on", _DATE),
    ],
    "bills": [
        ("bill_id", _BIGINT), ("venue_id", _BIGINT), ("server_id", _BIGINT),
        ("opened_at", _TS), ("closed_at", _TS), ("total_bill", _DOUBLE), ("tip", _DOUBLE),
        ("smoker", _STRING), ("time", _STRING), ("day", _STRING), ("party_size", _INT),
        ("payment", _STRING), ("exported_at", _TS), ("note", _STRING),
    ],
    "bill_lines": [
        ("bill_id", _BIGINT), ("line_no", _INT), ("dish_id", _BIGINT), ("qty", _INT),
        ("unit_price", _DOUBLE), ("modifiers", ArrayType(_STRING)), ("note", _STRING),
    ],
    "readings": [
        ("sensor_id", _BIGINT), ("venue_id", _BIGINT), ("read_at", _TS), ("temp_c", _DOUBLE),
        ("door_open", _BOOL), ("received_at", _TS), ("firmware", _STRING),
    ],
    "deliveries": [
        ("source_file", _STRING), ("line_no", _BIGINT), ("delivery_ref", _STRING),
        ("venue_code", _STRING), ("supplier", _STRING), ("qty_text", _STRING),
        ("unit_cost_text", _STRING), ("delivered_text", _STRING),
        ("shelf_life_text", _STRING), ("logged_epoch_s", _BIGINT),
    ],
    "staffing": [
        ("plan_id", _BIGINT), ("venue_id", _BIGINT), ("week_start", _DATE),
        ("mon", _DOUBLE), ("tue", _DOUBLE), ("wed", _DOUBLE), ("thu", _DOUBLE),
        ("fri", _DOUBLE), ("sat", _DOUBLE), ("sun", _DOUBLE), ("plan_version", _INT),
        ("created_at", _TS),
    ],
    "feedback": [
        ("response_id", _BIGINT), ("bill_id", _BIGINT), ("question", _STRING),
        ("score", _INT), ("answered_at", _TS), ("comment", _STRING),
    ],
}

SCHEMAS: dict[str, StructType] = {
    name: StructType([StructField(c, t, True) for c, t in cols]) for name, cols in _COLUMNS.items()
}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name`` (a fresh copy, safe to extend)."""
    return StructType(list(SCHEMAS[name].fields))


def text_schema(name: str) -> StructType:
    """The schema of ``name`` with every column read as text (for raw files)."""
    return StructType([StructField(f.name, StringType(), True) for f in SCHEMAS[name].fields])
