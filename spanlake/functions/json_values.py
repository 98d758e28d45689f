"""Strict, lossless JSON access using only built-in Spark functions.

A migration must preserve its data exactly, which `from_json` alone does not: it reformats numbers
(`1.50` becomes `1.5`), cannot distinguish the string `"{}"` from the object `{}` or JSON null from
a missing key, and accepts trailing garbage. Variants preserve types but sort keys.

To avoid this, a regular expression first rewrites every scalar as a string marked with `|`, and
`from_json` then parses the text. The result is a *node*, a string whose first character identifies
its JSON type:

    JSON        "hi"    1.50     true     null     [1,"a"]        {"k":1}
    node        |hi     1.50|    true|    null|    ["1|","|a"]    {"k":"1|"}

A SQL null node means "missing" or "invalid JSON". Objects are parsed as `map<string, node>` in
source order, and the last value wins for duplicate keys. Nodes are an intermediate representation
only: convert them for output with `as_*` or `compact`.

Values that exceed the limits of Spark's parser are first escaped by `large_json`, then parsed as usual.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.functions import large_json
from spanlake.functions.binding import let, with_columns_evaluated_once
from spanlake.functions.text import empty_to_null

CELL_SCHEMA = "struct<value_type:string,value:string>"
OBJECT_SCHEMA = "map<string,string>"

_WHITESPACE = r"[ \t\r\n]*+"
_STRING_BODY = large_json.STRING_BODY
_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
# Matches keys and punctuation up to the next scalar. Anchoring at the previous match keeps the scan
# aligned with string boundaries and leaves everything after a syntax error for the parser to reject.
_SCALAR_PREFIX = rf'\G((?:[{{,]{_WHITESPACE}"{_STRING_BODY}"{_WHITESPACE}:|[\[\]{{}},]|[ \t\r\n]++)*+)'
_NEXT_SCALAR = rf'{_SCALAR_PREFIX}(?:"({_STRING_BODY})"|({_LITERAL})(?!{_WHITESPACE}:))'
_NEXT_MARKED = rf'{_SCALAR_PREFIX}(?:(")\|({_STRING_BODY}")|"([^|]++)\|")'
_STRICT_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_PLAIN_DEPTH = 3

_UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_OPTIONS = {
    **_UNLIMITED_LENGTH_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _parse_as(text: Column, data_type: str) -> Column:
    def unwrap(parsed: Column) -> Column:
        values = parsed["fenced"]
        is_single_value = (F.size(values) == 3) & F.coalesce(
            values[0], values[2]
        ).isNull()
        return F.when(parsed["broken"].isNull() & is_single_value, values[1])

    def try_parse(wrapped: Column) -> Column:
        return let(
            F.from_json(
                wrapped, f"fenced array<{data_type}>, broken string", _STRICT_OPTIONS
            ),
            unwrap,
        )

    def parse_with_fallback(wrapped: Column) -> Column:
        return F.coalesce(
            try_parse(wrapped),
            try_parse(large_json.escape_text(wrapped, 2 + _nesting_depth(data_type))),
        )

    # Marked text contains no unquoted null, so finding exactly one value between the two null
    # sentinels proves that the text was a single complete value.
    marked = F.regexp_replace(text, _NEXT_SCALAR, '$1"$3|$2"')
    return let(
        F.concat(F.lit('{"fenced":[null,'), marked, F.lit(",null]}")),
        parse_with_fallback,
    )


def parse(text: Column) -> Column:
    """Parse JSON text into a node, or null unless the text is exactly one standard JSON value."""
    return _parse_as(text, "string")


def is_valid(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON value. Never returns null."""
    return parse(text).isNotNull()


def is_plain_object(text: Column, without: Sequence[str]) -> Column:
    """Cheaply check that the text is a valid object with none of the keys in `without`. False is inconclusive.

    Uses a regex instead of parsing, and returns false for escaped keys or members nested deeper than `_PLAIN_DEPTH`.
    """

    def container_pattern(opening: str, item: str, closing: str) -> str:
        return rf"\{opening}{_WHITESPACE}(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}(?!\{closing})|(?=\{closing})))*+\{closing}"

    def object_pattern(key: str, value: str) -> str:
        return container_pattern(
            "{", f"{key}{_WHITESPACE}:{_WHITESPACE}(?:{value})", "}"
        )

    def add_nesting_level(value: str, _level: int) -> str:
        return "|".join(
            [
                scalar,
                object_pattern(_STRICT_STRING, value),
                container_pattern("[", f"(?:{value})", "]"),
            ]
        )

    scalar = f"{_STRICT_STRING}|{_LITERAL}"
    allowed_key = rf'"(?!(?:{"|".join(map(re.escape, without))})")[^"\\\x00-\x1f]*+"'
    return text.rlike(
        rf"\A{_WHITESPACE}{object_pattern(allowed_key, reduce(add_nesting_level, range(_PLAIN_DEPTH), scalar))}{_WHITESPACE}\z"
    )


def parse_object(text: Column) -> Column:
    """Parse JSON text into a map of nodes, or null unless the text is a valid object."""
    return large_json.restore_long_keys(F.array(_parse_as(text, OBJECT_SCHEMA)))[0]


def parse_records(text: Column) -> Column:
    """Parse JSON text into an array of maps of nodes, or null unless it is a valid array of objects."""
    return large_json.restore_long_keys(_parse_as(text, f"array<{OBJECT_SCHEMA}>"))


def members(node: Column) -> Column:
    """Parse an object node into a map of nodes. Return null for other nodes."""
    return large_json.restore_long_keys(
        F.array(F.when(is_object(node), _parse_node(node, OBJECT_SCHEMA)))
    )[0]


def parse_nested_members(node: Column) -> Column:
    """Like `members`, but for recursive traversal. Members that are objects must only be passed back to this function."""
    objects = F.from_json(
        large_json.escape_for_traversal(node),
        f"array<{OBJECT_SCHEMA}>",
        _UNLIMITED_LENGTH_OPTIONS,
    )
    return large_json.restore_long_keys(F.when(is_object(node), objects))[0]


def elements(node: Column) -> Column:
    """Parse an array node into an array of nodes. Return null for other nodes."""
    return F.when(is_array(node), _parse_node(node, "array<string>"))


def records(node: Column) -> Column:
    """Parse an array node into an array of maps, or null unless every element is an object."""
    return large_json.restore_long_keys(
        F.when(is_array(node), _parse_node(node, f"array<{OBJECT_SCHEMA}>"))
    )


def _parse_node(node: Column, data_type: str) -> Column:
    return F.from_json(
        large_json.escape_node(node, _nesting_depth(data_type)),
        data_type,
        _UNLIMITED_LENGTH_OPTIONS,
    )


def _nesting_depth(data_type: str) -> int:
    """Return the nesting depth of the nodes in a DDL type string."""
    return data_type.count("<")


def string_node(text: Column) -> Column:
    """Build a string node with the given content."""
    return F.concat(F.lit("|"), text)


def add_member(node: Column, key: str, scalar: Column) -> Column:
    """Append a member, whose value is a scalar node, to an object node."""
    escape_marker = F.when(
        large_json.is_escaped(node), large_json.ESCAPE_MARKER
    ).otherwise("")
    body = F.concat_ws(
        ",", object_body(node), serialize_member(F.lit(key), quote(scalar))
    )
    return F.concat(F.lit("{"), escape_marker, body, F.lit("}"))


def is_string(node: Column) -> Column:
    return node.startswith("|")


def is_object(node: Column) -> Column:
    return node.startswith("{")


def is_array(node: Column) -> Column:
    return node.startswith("[")


def is_non_null(node: Column) -> Column:
    """Check whether the node is neither missing nor JSON null. Never returns null."""
    return node.isNotNull() & (node != "null|")


def type_of(node: Column) -> Column:
    """Return `string`, `number`, `boolean`, `array`, `object` or `null`, or SQL null for a missing node."""
    type_by_first_char = F.expr(
        "map('|','string', '{','object', '[','array', 'n','null', 't','boolean', 'f','boolean')"
    )
    return F.coalesce(
        type_by_first_char[F.substring(node, 1, 1)], F.when(node.isNotNull(), "number")
    )


def as_string(node: Column) -> Column:
    """Return the content of a string node, or null for other nodes."""
    return F.when(is_string(node), F.substr(node, F.lit(2)))


def as_number_text(node: Column) -> Column:
    """Return the original text of a number node, or null for other nodes."""
    return F.when(
        F.substring(node, 1, 1).between("-", "9"), F.substring_index(node, "|", 1)
    )


def as_integer(node: Column) -> Column:
    """Convert a whole number, such as `7` or `7.0`, to a bigint. Return null for other nodes."""
    return F.regexp_replace(as_number_text(node), r"\.0+\z", "").try_cast("long")


def as_text(node: Column) -> Column:
    """Convert a node to text: strings unchanged, booleans as `True` or `False`, null as null, the rest as compact JSON."""
    return (
        F.when(is_string(node), F.substr(node, F.lit(2)))
        .when(node == "true|", "True")
        .when(node == "false|", "False")
        .when(node != "null|", _compact_non_string(node))
    )


def make_cell(value_type: Column, value: Column) -> Column:
    return F.struct(value_type.alias("value_type"), value.alias("value"))


def as_cell(node: Column) -> Column:
    """Convert a node to a `CELL_SCHEMA` struct whose value is a string's content, null for JSON null, or compact JSON."""
    non_string_cell = make_cell(
        type_of(node), F.when(node != "null|", _compact_non_string(node))
    )
    return F.when(
        is_string(node), make_cell(F.lit("string"), F.substr(node, F.lit(2)))
    ).otherwise(non_string_cell)


def extract_text_fields(record: Column, keys: Mapping[str, Column | str]) -> Column:
    """Extract an object's values into a struct using `as_text`. `keys` maps struct field names to JSON keys."""
    values = F.transform(F.array(*(record[key] for key in keys.values())), as_text)
    return let(
        values,
        lambda texts: F.struct(
            *(texts[index].alias(name) for index, name in enumerate(keys))
        ),
    )


def with_text_fields(
    rows: DataFrame, record: Column, keys: Mapping[str, str], **extra_columns: Column
) -> DataFrame:
    """Add the fields from `extract_text_fields` and any extra columns, evaluating each only once.

    Strings and nulls stay within Spark codegen, unlike with `extract_text_fields` and `with_columns_evaluated_once`.
    """
    nodes = {name: record[key] for name, key in keys.items()}
    has_non_strings = reduce(
        or_, (~is_string(node) & (node != "null|") for node in nodes.values())
    )
    strings = F.struct(*(as_string(node).alias(name) for name, node in nodes.items()))
    values = {
        "_texts": F.when(has_non_strings, extract_text_fields(record, keys)).otherwise(
            strings
        ),
        **extra_columns,
    }
    values_df = rows.withColumn(
        "_values", F.struct(*(value.alias(name) for name, value in values.items()))
    )
    evaluated_df = with_columns_evaluated_once(values_df, _values=F.col("_values"))
    return evaluated_df.select(
        *rows.columns,
        "_values._texts.*",
        *(f"_values.{name}" for name in extra_columns),
    )


def quote(text: Column) -> Column:
    """Encode text as a JSON string, using only the escapes JSON requires."""
    return _strip_brackets(F.to_json(F.array(text)))


def serialize_value(value: Column) -> Column:
    """Serialize a typed value as compact JSON, including null fields. A null value becomes `null`."""
    return _strip_brackets(F.to_json(F.array(value), {"ignoreNullFields": "false"}))


def _strip_brackets(text: Column) -> Column:
    """Remove the enclosing brackets. Slicing by bytes avoids scanning the characters."""
    return let(
        text.cast("binary"), lambda raw: F.substr(raw, F.lit(2), F.length(raw) - 2)
    ).cast("string")


def compact(node: Column) -> Column:
    """Serialize a node as compact JSON, preserving key order and number formatting."""
    return F.when(is_string(node), quote(F.substr(node, F.lit(2)))).otherwise(
        _compact_non_string(node)
    )


def _compact_non_string(node: Column) -> Column:
    unescaped = F.when(
        node.contains(r"\uD"), _unescape_surrogate_pairs(node)
    ).otherwise(node)
    unmarked = F.regexp_replace(
        large_json.unescape_node(unescaped), _NEXT_MARKED, "$1$2$3$4"
    )
    return F.when(node.endswith("|"), F.substring_index(node, "|", 1)).otherwise(
        unmarked
    )


def _unescape_surrogate_pairs(text: Column) -> Column:
    """Restore the emoji and other non-BMP characters that `from_json` escapes in nested values.

    Quoting the text doubles every backslash. Undoing that only for surrogate pairs makes them the
    only escapes of the original text that are decoded when it is unquoted.
    """
    backslash_or_pair = r"(\\{4})|\\(\\uD[89AB]\w\w)\\(\\uD[C-F]\w\w)"
    quoted = F.regexp_replace(F.to_json(F.array(text)), backslash_or_pair, "$1$2$3")
    return F.from_json(quoted, "array<string>")[0]


def serialize_member(key: Column, value_text: Column) -> Column:
    """Build `"key":value` from a key and a value that is already JSON text."""
    return F.concat(quote(key), F.lit(":"), value_text)


def entries(record: Column, without: Sequence[str] = ()) -> Column:
    """Return an object's (key, value) entries in source order, excluding the keys in `without`."""
    all_entries = F.map_entries(record)
    return (
        F.filter(all_entries, lambda entry: ~entry["key"].isin(*without))
        if without
        else all_entries
    )


def serialize_members(record: Column, without: Sequence[str] = ()) -> Column:
    """Serialize each of an object's `entries` with `serialize_member`."""
    return F.transform(
        entries(record, without),
        lambda entry: serialize_member(entry["key"], compact(entry["value"])),
    )


def build_object_json(member_texts: Column) -> Column:
    """Build a JSON object from an array of `serialize_member` results, skipping nulls."""
    return F.concat(F.lit("{"), F.array_join(member_texts, ","), F.lit("}"))


def build_array_json(element_texts: Column) -> Column:
    """Build a JSON array from an array of serialized elements, skipping nulls."""
    return F.concat(F.lit("["), F.array_join(element_texts, ","), F.lit("]"))


def object_body(text: Column) -> Column:
    """Return the text between the braces of a valid JSON object, or null for an empty object."""

    def trim(padded: Column) -> Column:
        return F.when(padded.startswith("{") & padded.endswith("}"), padded).otherwise(
            F.btrim(padded, whitespace)
        )

    whitespace = F.lit(" \t\r\n")
    return let(F.ltrim(_strip_brackets(let(text, trim)), whitespace), empty_to_null)


def serialize_fields(*columns: Column | str, keep_nulls: bool = True) -> Column:
    """Serialize typed columns as a JSON object."""
    options = {
        "ignoreNullFields": str(not keep_nulls).lower(),
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return F.to_json(F.struct(*columns), options)


def hash_fields(*columns: Column | str) -> Column:
    """Return a null-safe SHA-256 hash of the columns, for comparing wide rows without shuffling them."""
    return F.unhex(F.sha2(serialize_fields(*columns), 256))


def serialize_fields_body(*columns: Column | str, keep_nulls: bool = True) -> Column:
    """Like `serialize_fields`, but without braces so that more members can be appended. Return null if empty."""
    return let(
        _strip_brackets(serialize_fields(*columns, keep_nulls=keep_nulls)),
        empty_to_null,
    )
