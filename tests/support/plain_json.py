"""Strict JSON parsing and serialization in plain Python, preserving the original text of numbers."""

import json
from dataclasses import dataclass

INVALID = object()


@dataclass(frozen=True)
class Number:
    text: str


def _reject_constant(constant):
    raise ValueError(constant)


def load(text):
    """Parse JSON text, returning INVALID if parsing fails."""
    try:
        return json.loads(
            text, parse_int=Number, parse_float=Number, parse_constant=_reject_constant
        )
    except (TypeError, ValueError):
        return INVALID


def load_object(text):
    """Parse a JSON object, returning an empty dict for any other input."""
    return as_object(load(text))


def load_records(text):
    """Parse a JSON array of objects, returning None for any other input."""
    return as_records(load(text))


def as_object(value):
    return value if isinstance(value, dict) else {}


def as_records(value):
    return (
        value
        if isinstance(value, list) and all(isinstance(item, dict) for item in value)
        else None
    )


def as_string(value):
    return value if isinstance(value, str) else None


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return str(value) if isinstance(value, bool) else to_compact_json(value)


def to_compact_json(value, comma=",", colon=":", ascii_only=False):
    def serialize(item):
        return to_compact_json(item, comma, colon, ascii_only)

    if isinstance(value, dict):
        return (
            "{"
            + comma.join(
                serialize(key) + colon + serialize(item) for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + comma.join(map(serialize, value)) + "]"
    return (
        value.text
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=ascii_only)
    )


def get_json_type(value):
    type_names = {
        type(None): "null",
        str: "string",
        Number: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return type_names[type(value)]
