"""Strict parsing, canonical serialization and schema validation for JSON values."""

import json
import math
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each keyword to the JSON type it applies to (None for all types) and its validator.
_KEYWORD_VALIDATORS = {
    "type": (
        None,
        lambda value, type_names: any(
            type(value) in _TYPES[name] for name in _as_list(type_names)
        ),
    ),
    "enum": (None, lambda value, allowed: canonical(value) in map(canonical, allowed)),
    "const": (None, lambda value, expected: canonical(value) == canonical(expected)),
    "anyOf": (
        None,
        lambda value, schemas: any(
            not any(iter_violations(value, schema)) for schema in schemas
        ),
    ),
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "exclusiveMinimum": ("number", lambda value, bound: value > bound),
    "exclusiveMaximum": ("number", lambda value, bound: value < bound),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_SUBSCHEMA_KEYWORDS = {"properties", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def _as_list(type_names: str | list[str]) -> list[str]:
    return [type_names] if isinstance(type_names, str) else type_names


def _parse_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("An object has a key twice")
    return members


def _parse_number(digits: str) -> int | float:
    value = float(digits)
    if not math.isfinite(value):
        raise ValueError(f"{digits} is not a finite number")
    return (
        int(Decimal(repr(value))) if value.is_integer() and abs(value) < 1e21 else value
    )


def parse(text: str) -> Any:
    """Parse JSON, converting whole floats like 1.0 to int. Raise ``ValueError`` on duplicate keys, NaN or infinity."""
    return json.loads(
        text,
        object_pairs_hook=_parse_object,
        parse_float=_parse_number,
        parse_constant=_parse_number,
    )


def canonical(value: Any) -> str:
    """Serialize a value as canonical JSON (RFC 8785), except that integers beyond 2^53 keep full precision."""
    if isinstance(value, str):
        return json.encoder.encode_basestring(value)
    if isinstance(value, dict):
        names = sorted(value, key=lambda name: name.encode("utf-16-be"))
        return (
            "{"
            + ",".join(f"{canonical(name)}:{canonical(value[name])}" for name in names)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, float):
        digits = Decimal(repr(value + 0.0)).normalize()
        return format(digits, "f" if value == 0 or 1e-6 <= abs(value) < 1e21 else "e")
    return json.dumps(value)


def is_reference(value: Any) -> bool:
    """Check whether a value is ``{"$ref": "<call id>"}``, a placeholder for a call's result that matches any schema."""
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )


def iter_references(value: Any) -> Iterator[str]:
    """Recursively yield the call ids that a value references."""
    if is_reference(value):
        yield value["$ref"]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_references(child)


def check_supported(schema: Schema) -> None:
    """Raise ``ValueError`` if a JSON Schema uses a keyword that ``iter_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _KEYWORD_VALIDATORS.keys()
        - _SUBSCHEMA_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
    direct_subschemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    for subschema in (
        *direct_subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_supported(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Validate a value against a JSON Schema and yield each violation as ``<path>:<keyword>``."""
    if schema is False:
        yield f"{path}:unexpected"
    if isinstance(schema, bool) or is_reference(value):
        return
    for keyword in sorted(schema.keys() & _KEYWORD_VALIDATORS.keys()):
        type_name, validator = _KEYWORD_VALIDATORS[keyword]
        if (type_name is None or type(value) in _TYPES[type_name]) and not validator(
            value, schema[keyword]
        ):
            yield f"{path}:{keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[name], subschema, f"{path}.{name}")
