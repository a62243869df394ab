"""Strict parsing of strings that must each contain exactly one JSON object."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_STRING_PREFIX = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_PREFIX: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# Randomized so that input data can't predict or spoof the key.
_SENTINEL_KEY = f"k{uuid.uuid4().hex[:16]}"


def _parse(text: Column | str, schema: StructType | MapType) -> Column:
    """Return a single-element array containing either the parsed object or null.

    ``from_json`` ignores trailing content and returns partial results. To detect both, the text is wrapped in an
    array with a sentinel as its second element, which is only parsed after one complete, well-typed object.
    If the text closes the array itself, the sentinel falls outside the array and the text is rejected.
    """
    is_struct = isinstance(schema, StructType)
    element_schema = (
        StructType([*schema]).add(_SENTINEL_KEY, "string") if is_struct else schema
    )
    envelope_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(element_schema))
        .add("corrupt", "string")
    )
    parsed = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_KEY}":['),
            text,
            F.lit(f',{{"{_SENTINEL_KEY}":""}}]}}'),
        ),
        envelope_schema,
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_object(envelope: Column) -> Column:
        elements = envelope[_SENTINEL_KEY]
        is_valid = (
            envelope["corrupt"].isNull() & F.get(elements, 1)[_SENTINEL_KEY].isNotNull()
        )
        return F.when(
            is_valid,
            elements[0].dropFields(_SENTINEL_KEY) if is_struct else elements[0],
        )

    return F.transform(F.array(parsed), extract_valid_object)


def _string_keys(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _string_keys(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from (
                [field.name]
                if isinstance(field.dataType, StringType)
                else _string_keys(field.dataType)
            )


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse ``text`` into a struct, or null unless it is exactly one JSON object matching ``schema``.

    Unknown keys are ignored. In string fields, numbers are preserved verbatim, and arrays and objects are
    serialized as compact JSON. The result is a one-row generator, which keeps Catalyst from repeating the parse
    in every filter that references it.
    """
    key_pattern = "|".join(map(re.escape, sorted(set(_string_keys(schema)))))
    numbers_quoted = F.regexp_replace(
        text, rf'("(?:{key_pattern})"\s*+:\s*+)({_NUMBER_LITERAL})', '$1"$2"'
    )
    return F.explode(_parse(numbers_quoted, schema))


def object_entries(text: Column | str) -> Column:
    """Return a JSON object's top-level ``(key, value)`` entries as strings, or null for any other input.

    Duplicate keys keep their last value.
    """

    def deduplicate_keys(json_map: Column) -> Column:
        keys = F.map_keys(json_map)
        return F.filter(
            F.map_entries(json_map),
            lambda entry, index: ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            ),
        )

    return F.transform(
        _parse(text, MapType(StringType(), StringType())), deduplicate_keys
    )[0]


def key_types(text: Column | str) -> Column:
    """Return a JSON object's top-level ``(json_key, json_type)`` pairs, or null for any other input.

    Every string is prefixed before parsing, since ``"37"`` and ``37`` would otherwise be indistinguishable.
    """

    def infer_entry_type(entry: Column) -> Column:
        json_type = F.when(entry["value"].isNull(), "null")
        for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
            json_type = json_type.when(entry["value"].startswith(first_char), type_name)
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("json_key"),
            json_type.otherwise("number").alias("json_type"),
        )

    return F.transform(
        object_entries(
            F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_PREFIX}$1"')
        ),
        infer_entry_type,
    )
