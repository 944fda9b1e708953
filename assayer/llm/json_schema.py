"""Compile JSON Schemas into Spark expressions that validate variant values."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, ge, gt, le, lt, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    forall,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    rint,
    schema_of_variant,
    size,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

Schema = Mapping | bool

# Keywords that describe a value without constraining it.
_ANNOTATIONS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
# Maps each JSON type to a regex matching the prefix of Spark's variant type name.
_TYPE_NAMES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "array": "ARRAY",
    "object": "OBJECT",
}
# Maps each range or size keyword to the JSON type it applies to and its comparison operator.
_LIMITS = {
    "minimum": ("number", ge),
    "maximum": ("number", le),
    "exclusiveMinimum": ("number", gt),
    "exclusiveMaximum": ("number", lt),
    "minLength": ("string", ge),
    "maxLength": ("string", le),
    "minItems": ("array", ge),
    "maxItems": ("array", le),
}


def conforms(value: Column, schema: Schema) -> Column:
    """Return a boolean column indicating whether a non-null variant satisfies ``schema``.

    Supports ``type``, ``enum``, ``const``, ``properties``, ``required``,
    ``additionalProperties``, ``items``, ``pattern``, ``anyOf``, ``allOf``, and bounds on numbers,
    lengths and item counts. Any other constraint raises ``ValueError`` instead of being ignored.
    """
    if isinstance(schema, bool):
        return lit(schema)
    return _all_of(
        _check_keyword(value, keyword, schema)
        for keyword in schema
        if keyword not in _ANNOTATIONS
    )


def _check_keyword(value: Column, keyword: str, schema: Mapping) -> Column:
    constraint = schema[keyword]
    fields = try_variant_get(value, "$", "map<string, variant>")
    items = try_variant_get(value, "$", "array<variant>")
    text = try_variant_get(value, "$", "string")
    match keyword:
        case "type":
            return _any_of(
                _is_type(value, json_type)
                for json_type in (
                    [constraint] if isinstance(constraint, str) else constraint
                )
            )
        case "enum":
            return _any_of(_equals(value, option) for option in constraint)
        case "const":
            return _equals(value, constraint)
        case "anyOf":
            return _any_of(conforms(value, subschema) for subschema in constraint)
        case "allOf":
            return _all_of(conforms(value, subschema) for subschema in constraint)
        case "required":
            return _check_if_type(
                value,
                "object",
                _all_of(map_contains_key(fields, name) for name in constraint),
            )
        case "properties":
            properties = (
                (try_element_at(fields, lit(name)), subschema)
                for name, subschema in constraint.items()
            )
            return _check_if_type(
                value,
                "object",
                _all_of(
                    v.isNull() | conforms(v, subschema) for v, subschema in properties
                ),
            )
        case "additionalProperties":
            declared_names = list(schema.get("properties", {}))
            additional_values = map_values(
                map_filter(fields, lambda name, _: ~name.isin(declared_names))
            )
            return _check_if_type(
                value, "object", forall(additional_values, _make_validator(constraint))
            )
        case "items":
            return _check_if_type(
                value, "array", forall(items, _make_validator(constraint))
            )
        case "pattern":
            return _check_if_type(value, "string", text.rlike(constraint))
        case _ if keyword in _LIMITS:
            json_type, compare = _LIMITS[keyword]
            actual = {
                "number": _as_double(value),
                "string": length(text),
                "array": size(items),
            }[json_type]
            return _check_if_type(value, json_type, compare(actual, constraint))
    raise ValueError(f"the schema keyword {keyword!r} is not supported")


def _is_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _is_type(value, "number") & (
            rint(_as_double(value)) == _as_double(value)
        )
    return schema_of_variant(value).rlike(f"^({_TYPE_NAMES[json_type]})")


def _check_if_type(value: Column, json_type: str, condition: Column) -> Column:
    return when(_is_type(value, json_type), condition).otherwise(True)


def _equals(value: Column, expected: object) -> Column:
    if isinstance(expected, int | float) and not isinstance(expected, bool):
        return _is_type(value, "number") & (_as_double(value) == float(expected))
    return to_json(value) == to_json(parse_json(lit(json.dumps(expected))))


def _as_double(value: Column) -> Column:
    return try_variant_get(value, "$", "double")


def _make_validator(schema: Schema) -> Callable[[Column], Column]:
    return lambda value: conforms(value, schema)


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
