"""Infer typed columns for JSON keys that are not part of a declared schema.

One pass collects the value types at each path, and a second converts the objects to the inferred schema.
Spark's built-in schema inference is unsuitable for storage: it treats empty strings as null, reformats numbers
that end up as strings, and turns keys that differ only in case into columns that can't be written to Parquet.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Column metadata entry holding the original JSON key, since the column name may have been sanitized.
JSON_KEY = "json_key"

# Dynamic keys, such as IDs, would create an unbounded number of columns. Exceeding this limit raises an error.
MAX_PATHS = 10_000

# The sequence of keys leading to a value, with ``None`` marking an array element.
_Path = tuple[str | None, ...]

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class _RawNumber(str):
    """A JSON number kept in its original text form."""


def _parse_extra_keys(line: str, known_keys: Collection[str]) -> dict:
    parsed = json.loads(line, parse_int=_RawNumber, parse_float=_RawNumber)
    return {key: value for key, value in parsed.items() if key not in known_keys}


def _iter_path_types(value: object, path: _Path) -> Iterator[tuple[_Path, str]]:
    if isinstance(value, _RawNumber):
        is_long = re.fullmatch(r"-?\d{1,19}", value) and -(2**63) <= int(value) < 2**63
        yield path, "long" if is_long else "double"
    else:
        yield path, type(value).__name__
    if isinstance(value, (dict, list)):
        for segment, child in (
            value.items()
            if isinstance(value, dict)
            else ((None, element) for element in value)
        ):
            yield from _iter_path_types(child, (*path, segment))


def _unique_column_name(key: str, used_names: set[str]) -> str:
    name = re.sub(r"\W", "_", key) or "_"
    while name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name


def _build_schema(
    types_by_path: dict[_Path, set[str]], reserved_names: Collection[str]
) -> StructType:
    child_keys = defaultdict(list)
    for path in types_by_path:
        if path and path[-1] is not None:
            child_keys[path[:-1]].append(path[-1])

    def build_fields(path: _Path, used_names: set[str]) -> list[StructField]:
        keys = sorted(child_keys[path])
        return [
            StructField(
                _unique_column_name(key, used_names),
                infer_type((*path, key)),
                metadata={JSON_KEY: key},
            )
            for key in keys
        ]

    def infer_type(path: _Path) -> DataType:
        match sorted(types_by_path.get(path, set()) - {"NoneType"}):
            case ["bool"]:
                return BooleanType()
            case ["long"]:
                return LongType()
            case ["double"] | ["double", "long"]:
                return DoubleType()
            case ["list"]:
                return ArrayType(infer_type((*path, None)))
            case ["dict"]:
                # Parquet doesn't support empty structs, so fall back to a placeholder field.
                return StructType(
                    build_fields(path, set()) or [StructField("_", StringType())]
                )
        return StringType()

    return StructType(build_fields((), {name.lower() for name in reserved_names}))


def infer_columns(
    df: DataFrame,
    json_col: str,
    known_keys: Collection[str],
    reserved_names: Collection[str],
) -> StructType:
    """Infer a schema from all JSON objects in ``json_col``, excluding ``known_keys``.

    Ignoring nulls, a path is ``boolean`` if all its values are booleans, ``bigint`` if all are 64-bit integers,
    ``double`` if all are numbers, a struct if all are objects, an array if all are lists, and ``string`` otherwise.
    The result is independent of row and key order.

    Args:
        reserved_names: Names that inferred columns must not use. Case-insensitive collisions with these names or
            with sibling columns are resolved by appending underscores.
    """

    def extract_path_types(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path_types = {
                path_type
                for line in batch[json_col].to_pylist()
                for path_type in _iter_path_types(
                    _parse_extra_keys(line, known_keys), ()
                )
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {"path": json.dumps(path), "kind": type_name}
                    for path, type_name in path_types
                ]
            )

    observed_types = df.select(json_col).mapInArrow(
        extract_path_types, "path string, kind string"
    )
    paths = (
        observed_types.groupBy("path")
        .agg(F.collect_set("kind"))
        .limit(MAX_PATHS + 1)
        .collect()
    )
    if len(paths) > MAX_PATHS:
        raise ValueError(
            f"the objects have over {MAX_PATHS} different keys; keep them in a map instead"
        )
    return _build_schema(
        {tuple(json.loads(path)): set(type_names) for path, type_names in paths},
        reserved_names,
    )


def _to_json_text(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(key)}:{_to_json_text(child)}"
                for key, child in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    return (
        str(value)
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _convert(value: object, data_type: DataType) -> object:
    if value is None or isinstance(data_type, BooleanType):
        return value
    if isinstance(data_type, StructType):
        return {
            field.name: _convert(
                value.get(field.metadata.get(JSON_KEY)), field.dataType
            )
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [_convert(element, data_type.elementType) for element in value]
    if isinstance(data_type, StringType):
        return _LONE_SURROGATE.sub(
            "?", value if isinstance(value, str) else _to_json_text(value)
        )
    return int(value) if isinstance(data_type, LongType) else float(value)


def with_typed_columns(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Replace ``json_col`` with typed columns, using the ``schema`` returned by :func:`infer_columns`."""
    if not schema.fields:
        return df.drop(json_col)

    @F.arrow_udf(f"struct<{schema.toDDL()}>")
    def parse_json(lines: pa.Array) -> pa.Array:
        return pa.array(
            [
                _convert(_parse_extra_keys(line, ()), schema)
                for line in lines.to_pylist()
            ],
            to_arrow_type(schema),
        )

    typed_columns = (
        F.col(json_col)[field.name].alias(field.name, metadata=field.metadata)
        for field in schema
    )
    return (
        df.withColumn(json_col, parse_json(json_col).cast(schema))
        .select("*", *typed_columns)
        .drop(json_col)
    )


def _flatten_scalars(value: Column, data_type: DataType, path: Column) -> Column:
    """Recursively flatten ``value`` into an array with one struct per scalar. The result may be null."""
    if isinstance(data_type, ArrayType):
        nested_scalars = F.transform(
            value,
            lambda element, i: _flatten_scalars(
                element, data_type.elementType, F.concat_ws("/", path, i)
            ),
        )
    elif isinstance(data_type, StructType):
        json_fields = [
            (field, field.metadata[JSON_KEY])
            for field in data_type
            if JSON_KEY in field.metadata
        ]
        segments = (
            (field, F.lit("/" + key.replace("~", "~0").replace("/", "~1")))
            for field, key in json_fields
        )
        field_scalars = [
            _flatten_scalars(value[field.name], field.dataType, F.concat(path, segment))
            for field, segment in segments
        ]
        nested_scalars = F.array(
            *field_scalars or [_flatten_scalars(F.lit(None), StringType(), path)]
        )
    else:
        value_type = (
            "double" if isinstance(data_type, LongType) else data_type.simpleString()
        )
        column_types = {
            "text_value": "string",
            "number_value": "double",
            "boolean_value": "boolean",
        }
        value_columns = (
            (value if column_type == value_type else F.lit(None))
            .cast(column_type)
            .alias(name)
            for name, column_type in column_types.items()
        )
        scalar = F.struct(
            path.alias("path"),
            F.lit(data_type.simpleString()).alias("stored_type"),
            *value_columns,
        )
        return F.when(value.isNotNull(), F.array(scalar))
    return F.flatten(F.array_compact(nested_scalars))


def typed_values(products: DataFrame) -> DataFrame:
    """Explode inferred columns to one row per ``item_id`` and scalar, with JSON Pointer ``path``, type and value."""
    return products.select(
        "item_id",
        F.inline(
            _flatten_scalars(F.struct(*products.columns), products.schema, F.lit(""))
        ),
    )
