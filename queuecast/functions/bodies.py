"""Lossless serialization of rows to and from JSON message bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": _TIME_FORMAT,
    "timestampNTZFormat": _TIME_FORMAT,
}


def to_json_body(value: Column) -> Column:
    """Serialize to JSON, preserving nulls and microseconds. Timestamps without a time zone are treated as UTC."""
    return F.to_json(value, _JSON_OPTIONS)


def row_to_json_body(df: DataFrame, *columns: str) -> Column:
    """Serialize each row to a JSON object with one key per column, defaulting to all columns of ``df``.

    Decimals are written as strings, because many consumers parse JSON numbers as floats and lose precision.
    Binary values are Base64-encoded.
    """
    fields = [df.schema[name] for name in columns or df.columns]
    return to_json_body(
        F.struct(
            *(
                F.col(f.name).cast(_decimals_to_strings(f.dataType)).alias(f.name)
                for f in fields
            )
        )
    )


def from_json_body(body: Column | str, schema: StructType | str) -> Column:
    """Parse a body produced by ``row_to_json_body`` or ``to_json_body`` into a struct."""
    return F.from_json(body, schema, _JSON_OPTIONS | {"mode": "FAILFAST"})


def _decimals_to_strings(data_type: DataType) -> DataType:
    if isinstance(data_type, DecimalType):
        return StringType()
    if isinstance(data_type, ArrayType):
        return ArrayType(_decimals_to_strings(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(
            _decimals_to_strings(data_type.keyType),
            _decimals_to_strings(data_type.valueType),
        )
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _decimals_to_strings(field.dataType))
                for field in data_type
            ]
        )
    return data_type
