"""Strict parsing of JSON lines in the JVM.

By default, Spark's JSON reader ignores trailing content after an object, unwraps arrays of objects and
coerces numbers to strings. This module treats each of these cases as a malformed line.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, StructType

from reviewmart.functions.values import is_blank
from reviewmart.operators.frames import (
    aggregate,
    prevent_recomputation,
    with_expressions,
)
from reviewmart.schemas import REQUIRED_COLUMNS

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# JSON types compatible with each column type, as named by `schema_of_variant`. VOID is JSON null.
_COMPATIBLE_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"],
}


def parse_lines(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Drop blank lines and parse each ``line`` into typed ``fields``, recording any error in ``problem``.

    A line is malformed if it is not exactly one JSON object or a value has an incompatible type; all its
    fields are then null. Missing fields are null and unknown ones are ignored. ``has_keys`` flags whether
    each field is present in the line, even as a JSON null.
    """
    error_cases = ["WHEN _record IS NULL THEN 'not one JSON object'"]
    for name, dtype in fields.items():
        json_type = f"substring_index(schema_of_variant(_record.{name}), '(', 1)"
        error_cases.append(
            f"WHEN {json_type} NOT IN {('VOID', *_COMPATIBLE_TYPES[dtype])} THEN '{name} is no {dtype}'"
        )
    records = _with_parsed_record(lines.filter(f"NOT {is_blank('line')}"), fields)
    casts = {
        name: f"IF(problem IS NULL, try_cast(_record.{name} AS {dtype}), NULL)"
        for name, dtype in fields.items()
    }
    has_keys = ", ".join(f"_record.{name} IS NOT NULL" for name in fields)
    validated = with_expressions(
        records,
        problem=f"CASE {' '.join(error_cases)} END",
        has_keys=f"array({has_keys})",
    )
    return with_expressions(validated, **casts).drop("_record")


def further_fields(fields: Mapping[str, str]) -> str:
    """Return SQL for a map from each top-level key of ``line`` that is not in ``fields`` to its JSON value.

    A nested object with duplicate keys is not a valid variant, so it is kept as a string.
    """
    fallback = "transform_values(from_json(line, 'map<string, string>'), (k, v) -> nvl(try_parse_json(v), v::variant))"
    parsed = f"coalesce(from_json(line, 'map<string, variant>'), {fallback})"
    extra_fields = f"map_filter({parsed}, (key, value) -> key NOT IN {tuple(fields)})"
    return f"transform_values({extra_fields}, (key, value) -> to_json(value))"


def cast_if_compatible(json_text: str, dtype: str) -> str:
    """Return SQL that casts a JSON string to ``dtype``, or yields null on a type mismatch at any nesting level."""
    value = f"try_parse_json({json_text})"
    return f"IF({_type_check_sql(value, DataType.fromDDL(dtype))}, try_cast({value} AS {dtype}), NULL)"


def check_required_columns(lines: DataFrame) -> DataFrame:
    """Report the top-level JSON keys and the missing required columns for each ``file_name``.

    A file is classified as reviews if it has a ``rating`` key, and as item metadata otherwise.
    """
    key_expr = "explode_outer(IF(_record IS NULL, NULL, json_object_keys(line))) AS key"
    keys = _with_parsed_record(lines, {}).selectExpr("file_name", key_expr)
    file_columns = aggregate(
        keys.distinct(), ["file_name"], found_columns="sort_array(collect_list(key))"
    )
    required = " ".join(
        f"WHEN '{mode}' THEN array{tuple(sorted(names))}"
        for mode, names in REQUIRED_COLUMNS.items()
    )
    return file_columns.selectExpr(
        "file_name",
        "IF(array_contains(found_columns, 'rating'), 'reviews', 'meta') AS mode",
        "found_columns",
        f"array_except(CASE mode {required} END, found_columns) AS missing_columns",
        "size(missing_columns) = 0 AS is_valid",
    )


def _type_check_sql(value: str, dtype: DataType) -> str:
    """Return a SQL predicate that checks a variant against ``dtype``. Nulls always pass; unknown keys are ignored."""
    if isinstance(dtype, ArrayType):
        elem = f"element_{len(dtype.simpleString())}"
        all_match = f"forall(try_cast({value} AS array<variant>), {elem} -> {_type_check_sql(elem, dtype.elementType)})"
        allowed_types = ["ARRAY"]
        checks = [f"coalesce({all_match}, true)"]
    elif isinstance(dtype, StructType):
        allowed_types = ["OBJECT"]
        checks = [
            _type_check_sql(
                f"try_variant_get({value}, '$.{field.name}')", field.dataType
            )
            for field in dtype
        ]
    else:
        allowed_types = _COMPATIBLE_TYPES[dtype.simpleString()]
        checks = []
    json_type = f"regexp_extract(schema_of_variant({value}), '[A-Z]+', 0)"
    return " AND ".join(
        [f"coalesce({json_type} IN {('VOID', *allowed_types)}, true)", *checks]
    )


def _with_parsed_record(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add ``_record``, a struct of variant fields that is null unless the line is exactly one JSON object.

    The line is wrapped in a JSON array and followed by a sentinel that holds the line's hash.
    The sentinel parses as the second element only if the object has no trailing content.
    """
    schema = ", ".join([*(f"{name} variant" for name in fields), "_seal variant"])
    wrapped_line = """concat('[', line, ',{"_seal":', xxhash64(line), '}]')"""
    array_col = expr(
        f"from_json({wrapped_line}, 'array<struct<{schema}>>', {_STRICT_JSON_OPTIONS})"
    )
    parsed = lines.withColumn("_list", prevent_recomputation(array_col))
    is_single_object = (
        "size(_list) = 2 AND try_cast(get(_list, 1)._seal AS BIGINT) = xxhash64(line)"
    )
    return with_expressions(
        parsed, _record=f"IF({is_single_object}, get(_list, 0), NULL)"
    ).drop("_list")
