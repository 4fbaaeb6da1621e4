"""Strict parsing of JSON payloads whose fields may have unexpected types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    schema_of_variant,
    size,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tickloom.functions.columns import ColumnOrName, let
from tickloom.schemas import build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_untyped_schema(field_names: Iterable[str]) -> StructType:
    """Build a schema of variant fields, so that a type mismatch in one field doesn't affect the others."""
    return build_schema(**dict.fromkeys(field_names, VariantType()))


def parse_object(body: ColumnOrName, schema: StructType | MapType) -> Column:
    """Parse ``body`` if it is exactly one JSON object; otherwise return null.

    ``from_json`` ignores trailing content after the first value, so the body is wrapped as the first
    element of a two-element array. Trailing content then breaks the parse or changes the array size.
    """
    parsed = from_json(
        concat(lit("["), body, lit(",{}]")), ArrayType(schema), _STRICT_JSON_OPTIONS
    )
    return let(parsed, lambda values: when(size(values) == 2, values[0]))


def is_object(body: ColumnOrName) -> Column:
    """Check whether ``body`` is exactly one JSON object. Its content is validated but not decoded."""
    return parse_object(body, StructType()).isNotNull()


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; other values, such as ``"12"`` and ``true``, become null."""
    return to_json(value).try_cast("double")


def as_type(value: Column, sql_type: str) -> Column:
    """Cast a variant to ``sql_type`` (``STRING``, ``BOOLEAN`` or ``BIGINT``); return null if it holds another type."""
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def as_list(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for any other value."""
    return try_variant_get(value, "$", "array<variant>")
