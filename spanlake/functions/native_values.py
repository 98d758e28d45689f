"""Convert natively typed values, such as structs, arrays and timestamps, to their JSON representation.

Structs and maps become objects, and lists become arrays. Timestamps and dates become epoch milliseconds, rounded down,
and timestamps without a time zone are treated as UTC. NaN and infinity become null, binary values become Base64, and
map keys become strings. Every function traverses the data type at plan time, so no row is ever parsed.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spanlake.functions import json_values as js
from spanlake.functions.feedback import finite_or_null

_MILLIS_PER_UNIT = {
    "day": 86_400_000,
    "hour": 3_600_000,
    "minute": 60_000,
    "second": 1000,
}


class Member(NamedTuple):
    name: str
    value: Column
    data_type: DataType


def members(value: Column, data_type: StructType) -> list[Member]:
    """Return the fields of a struct in order, including those whose names are ambiguous to Spark."""
    names = data_type.names
    if len({name.casefold() for name in names}) < len(names):
        names = list(map(str, range(len(names))))
        value = value.cast(
            StructType(
                [
                    StructField(name, field.dataType)
                    for name, field in zip(names, data_type)
                ]
            )
        )
    return [
        Member(field.name, value.getField(name), field.dataType)
        for name, field in zip(names, data_type)
    ]


def to_json_compatible(value: Column, data_type: DataType) -> Column:
    """Recursively convert the values that `to_json` would not serialize according to this module's rules."""
    match data_type:
        case TimestampType():
            return F.unix_millis(value)
        case DateType():
            return F.unix_date(value).cast("long") * _MILLIS_PER_UNIT["day"]
        case TimestampNTZType():
            millis_of_day = sum(
                F.extract(F.lit(unit), value) * _MILLIS_PER_UNIT[unit]
                for unit in ("hour", "minute", "second")
            )
            return to_json_compatible(value.cast("date"), DateType()) + F.floor(
                millis_of_day
            ).cast("long")
        case FloatType() | DoubleType():
            return finite_or_null(value)
        case StructType():
            fields = (
                to_json_compatible(field, field_type).alias(name)
                for name, field, field_type in members(value, data_type)
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value,
                lambda element: to_json_compatible(element, data_type.elementType),
            )
        case MapType():
            string_keyed_map = value.cast(MapType(StringType(), data_type.valueType))
            return F.transform_values(
                string_keyed_map,
                lambda _key, map_value: to_json_compatible(
                    map_value, data_type.valueType
                ),
            )
    return value


def to_json_text(value: Column, data_type: DataType) -> Column:
    """Serialize a struct, map, array or variant as compact JSON, including null fields. Return null for null input."""
    return F.to_json(
        to_json_compatible(value, data_type), {"ignoreNullFields": "false"}
    )


def as_cell(value: Column, data_type: DataType) -> Column:
    """Convert an array or scalar to a `json_values.CELL_SCHEMA` struct holding its JSON representation."""
    if isinstance(data_type, ArrayType):
        value_type = "array"
        text = to_json_text(value, data_type)
    elif isinstance(data_type, BinaryType):
        value_type = "string"
        text = F.translate(F.base64(value), "\r\n", "")
    else:
        is_number = isinstance(
            data_type, NumericType | DateType | TimestampType | TimestampNTZType
        )
        value_type = (
            "number"
            if is_number
            else "boolean" if isinstance(data_type, BooleanType) else "string"
        )
        value = to_json_compatible(value, data_type)
        text = value.cast("string")
    return js.make_cell(F.nvl2(value, F.lit(value_type), F.lit("null")), text)
