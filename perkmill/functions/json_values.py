"""Strict JSON parsing and schema enforcement for untyped JSON.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in an array and followed by its own checksum. The checksum is parsed as the second element
only if the input was exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from perkmill.functions.columns import ColumnOrName, evaluate_once, nested_lit
from perkmill.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, build_schema

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_INTEGER = r"\A-?[0-9]+\z"
_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_ISO_TIMESTAMP = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_UP_TO_MISSING_SECONDS = r"\A(.{16})(?!:)"


def parse_value(text: ColumnOrName, data_type: str = "variant") -> Column:
    """Parse a single JSON value. Return null if it is malformed or has trailing content."""
    return evaluate_once(
        F.try_parse_json(_wrap_with_checksum("[", text, ",", "]")),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(text),
            F.try_variant_get(pair, "$[0]", data_type),
        ),
    )


def parse_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse the text into a ``schema`` struct. Return null unless it is exactly one JSON object.

    ``from_json`` is faster, but a single type mismatch invalidates the whole object. Those records
    fall back to variant parsing, which nulls only the mismatched value.
    """
    element_ddl = _to_ddl(build_schema(schema, _seal=STRING))
    parsed = F.from_json(
        _wrap_with_checksum('{"pair":[', text, ',{"_seal":', "}]}"),
        f"pair array<{element_ddl}>, broken string",
        _STRICT_JSON,
    )

    def verify_and_unwrap(result: Column) -> Column:
        pair = result["pair"]
        is_valid = F.isnull(result["broken"]) & (
            F.get(pair, 1)["_seal"] == _checksum(text)
        )
        return F.when(is_valid, F.get(pair, 0).dropFields("_seal"))

    if all(field.dataType == VariantType() for field in schema):
        return evaluate_once(parsed, verify_and_unwrap)
    return F.coalesce(
        evaluate_once(parsed, verify_and_unwrap), parse_value(text, _to_ddl(schema))
    )


def variant_schema(field_names: Iterable[str]) -> StructType:
    """Build a schema with a variant field for each name."""
    return build_schema(**dict.fromkeys(field_names, VariantType()))


def _checksum(text: ColumnOrName) -> Column:
    return F.xxhash64(text).cast("string")


def _wrap_with_checksum(
    prefix: str, text: ColumnOrName, separator: str, suffix: str
) -> Column:
    return F.concat(
        F.lit(prefix), text, F.lit(separator), _checksum(text), F.lit(suffix)
    )


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object'; null if missing."""
    type_by_first_char = {"{": "object", "[": "array", "t": "boolean", "f": "boolean"}
    first_char = F.substring(value.try_cast("string"), 1, 1)
    type_name = F.try_element_at(
        nested_lit(type_by_first_char, "map<string,string>"), first_char
    )
    return (
        F.when(F.is_variant_null(value), "null")
        .when(F.isnotnull(as_string(value)), "string")
        .when(F.isnotnull(value), F.coalesce(type_name, F.lit("number")))
    )


def as_string(value: Column) -> Column:
    """Extract a JSON string. Other types return null because only strings can be cast to binary."""
    return value.try_cast("binary").cast("string")


def _as_boolean(value: Column) -> Column:
    is_boolean = F.isnull(as_string(value)) & value.try_cast("string").isin(
        "true", "false"
    )
    return F.when(is_boolean, value.try_cast("boolean"))


def _as_long(value: Column) -> Column:
    text = value.try_cast("string")
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _as_double(value: Column) -> Column:
    text = value.try_cast("string")
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _as_timestamp(value: Column) -> Column:
    text = value.try_cast("string")
    with_seconds = F.regexp_replace(text, _UP_TO_MISSING_SECONDS, "$1:00")
    return F.when(text.rlike(_ISO_TIMESTAMP), with_seconds.try_cast("timestamp"))


_SCALAR_READERS = {
    STRING: as_string,
    BOOLEAN: _as_boolean,
    LONG: _as_long,
    DOUBLE: _as_double,
    TIMESTAMP: _as_timestamp,
}


def conform_schema(text: ColumnOrName, schema: StructType) -> Column:
    """Parse JSON and conform it to the schema. Return null unless it is exactly one JSON object.

    Undeclared keys are dropped, and missing or mistyped values become null. Numbers may be quoted,
    and timestamps must be ISO-8601 with a time zone. Arrays keep only elements of the declared
    type; a non-array value becomes an empty array, never null.
    """
    return _conform_fields(parse_object(text, variant_schema(schema.names)), schema)


def _conform_fields(variant_struct: Column, schema: StructType) -> Column:
    def cast_fields(fields: Column) -> Column:
        typed_fields = [
            _conform(fields[f.name], f.dataType).alias(f.name) for f in schema
        ]
        return F.when(F.isnotnull(fields), F.struct(*typed_fields))

    return evaluate_once(variant_struct, cast_fields)


def _conform(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return _conform_fields(
            value.try_cast(_to_ddl(variant_schema(data_type.names))), data_type
        )
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        typed = F.transform(
            elements, lambda element: _conform(element, data_type.elementType)
        )
        return F.coalesce(
            F.filter(typed, lambda element: F.isnotnull(element)), F.array()
        )
    if data_type not in _SCALAR_READERS:
        raise TypeError(
            f"JSON values cannot be conformed to {data_type.simpleString()}"
        )
    return _SCALAR_READERS[data_type](value)


def _to_ddl(data_type: DataType) -> str:
    """Return the type as a DDL string. Unlike ``simpleString``, this quotes field names."""
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ",".join(f"`{f.name}`:{_to_ddl(f.dataType)}" for f in data_type)
            + ">"
        )
    if isinstance(data_type, ArrayType):
        return f"array<{_to_ddl(data_type.elementType)}>"
    return data_type.simpleString()
