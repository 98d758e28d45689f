"""Escape JSON that exceeds the limits of Spark's parser, so that the same parser can read every input.

The parser rejects nesting deeper than 1,000 levels and keys longer than 50,000 characters, and these limits cannot
be raised. Escaping operates on text whose scalars are marked (see `json_values`):

- A deeply nested value is replaced by a string containing its node. That node has a tab after its first bracket,
  and is escaped again when it is parsed. The surrounding values are unchanged.
- A long key is replaced by two members: `"key":value` becomes `"":":key","":value`. No node starts with a colon.

Each step makes a fixed number of passes over the text. The expressions are written in SQL because they are part of
every JSON plan and must be cheap to build.
"""

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_BODY = r'(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+'
ESCAPE_MARKER = "\t"
# Both leave headroom below the parser's limits.
_MAX_DEPTH, _MAX_KEY = 990, 20_000

_STRING = f'"{STRING_BODY}"'
_COLON = r"[ \t\r\n]*+:"
_NEXT_LONG_KEY = rf'\G((?:[^"]++|{_STRING}(?!{_COLON})|"(?:[^"\\]|\\.){{0,{_MAX_KEY}}}+")*+)"({STRING_BODY})"{_COLON}'
# Values up to this depth are *shallow*: a regular expression consumes them in a single match.
_SHALLOW_DEPTH = 4
_PARSE_OPTIONS_SQL = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                   'maxStringLen', '{2**31 - 1}', 'maxNestingDepth', '{2**31 - 1}')"""


def is_escaped(node: Column) -> Column:
    return node.startswith("{" + ESCAPE_MARKER) | node.startswith("[" + ESCAPE_MARKER)


def escape_text(marked_text: Column, depth: int) -> Column:
    """Escape the long keys of an unvalidated object, and the deeply nested values that start at `depth`.

    The result is valid JSON if and only if the input is. Returns null if there was nothing to escape.
    """
    skeleton = f"""'{{"value":' || regexp_replace(piece, r'{_STRING}', '""') || ',"whole":true}}'"""
    token_runs = rf"""regexp_extract_all(piece, r'(?:"[^"\\\x00-\x1f]*+"|[^" \t\r\n])++|{_STRING}', 0)"""
    reserialized = f"btrim(to_json(from_json('[' || run || ']', 'array<string>', {_PARSE_OPTIONS_SQL})), '[]')"
    normalized = rf"array_join(transform({token_runs}, run -> if(run RLIKE r'[\\\x00-\x1f]', {reserialized}, run)), '', '\n')"
    validated = rf"""if(from_json({skeleton}, 'whole boolean', {_PARSE_OPTIONS_SQL}).whole,
                      regexp_substr({normalized}, r'\A[^\n]*+\z'), NULL)"""
    keys_escaped = f"""regexp_replace(input, r'{_NEXT_LONG_KEY}', '$1"":":$2","":')"""
    may_need_escaping = (
        f"octet_length(input) > {_MAX_DEPTH} AND NOT contains(input, chr(0))"
    )
    escaped_or_null = (
        f"get(array_remove(array({_folded(keys_escaped, depth, validated)}), input), 0)"
    )
    return _apply_sql_expr(
        marked_text, f"if({may_need_escaping}, {escaped_or_null}, NULL)"
    )


def escape_node(node: Column, depth: int) -> Column:
    """Escape the deeply nested values that start at `depth` within a node."""
    return F.when(
        is_escaped(node), _apply_sql_expr(node, _folded("input", depth, "piece"))
    ).otherwise(node)


def escape_for_traversal(node: Column) -> Column:
    """Wrap an object node in an array and escape it so that nested objects need no further escaping for many levels.

    Nested arrays are escaped whole, so they remain valid nodes. Nested objects can only be used for further traversal.
    """
    arrays_escaped = _folded(
        "'[' || input || ']'", 1, "piece", more_than=0, only_arrays=True
    )
    escaped = _apply_sql_expr(
        node, _folded(arrays_escaped, _MAX_DEPTH, "piece", more_than=0)
    )
    return F.when(is_escaped(node), escaped).otherwise(
        F.concat(F.lit("["), node, F.lit("]"))
    )


def unescape_node(node: Column) -> Column:
    """Convert an object or array node back to unescaped marked text."""
    keys_restored = rf"""regexp_replace(input, r'"":":({STRING_BODY})","":', '"$1":')"""
    return _apply_sql_expr(
        node,
        f"""replace(if(contains(input, '"":":'), {keys_restored}, input), '{ESCAPE_MARKER}')""",
    )


def restore_long_keys(objects: Column) -> Column:
    """Restore the long keys in an array of parsed objects. A duplicate key keeps its first position and last value."""
    restored_key = "if(startswith(get(entries, at - 1).value, ':'), substr(get(entries, at - 1).value, 2), entry.key)"
    indexed = f"transform(entries, (entry, at) -> named_struct('key', {restored_key}, 'at', at, 'value', entry.value))"
    sorted_by_key = f"""transform(array(map_entries(object)),
                           entries -> sort_array(filter({indexed}, entry -> NOT startswith(entry.value, ':'))))"""
    deduplicated = f"""transform({sorted_by_key}, entries -> map_from_entries(sort_array(zip_with(
        filter(entries, (entry, at) -> NOT entry.key <=> get(entries, at - 1).key),
        filter(entries, (entry, at) -> NOT entry.key <=> get(entries, at + 1).key),
        (first, last) -> named_struct('at', first.at, 'entry', struct(first.key, last.value)))).entry))[0]"""
    has_duplicate_keys = "size(array_distinct(map_keys(object))) < size(object)"
    rebuilt = (
        f"transform(input, object -> if({has_duplicate_keys}, {deduplicated}, object))"
    )
    return _apply_sql_expr(
        objects, f"if(exists(input, object -> {has_duplicate_keys}), {rebuilt}, input)"
    )


def _bracket_segment_pattern(opening: str, closing: str, shallow_depth: int) -> str:
    """Build a regex matching a bracket and the text after it, up to the next bracket outside a shallow value."""
    opening, closing = re.escape(opening), re.escape(closing)
    flat = rf'{_STRING}|[^"{opening}{closing}]++'
    shallow = reduce(
        lambda inner, _: rf"{flat}|[{opening}](?:{inner})*+[{closing}]",
        range(shallow_depth),
        flat,
    )
    return rf'[{opening}{closing}](?:{shallow}|"(?s:.*+))*+'


def _folded(
    text_sql: str,
    depth: int,
    node_sql: str,
    more_than: int = _MAX_DEPTH,
    only_arrays: bool = False,
) -> str:
    """Build SQL that splits the text around the values at `depth` and escapes the deeply nested ones.

    Each such `piece` with more opening brackets than `more_than` is replaced by the quoted result of `node_sql`.

    If the bracket at index `at` is the opening bracket at index `nth`, then `at - nth` closing brackets precede it.
    That gives the depth of every bracket without a running sum.
    """
    segment_pattern = (
        _bracket_segment_pattern("[", "]", 0)
        if only_arrays
        else _bracket_segment_pattern("[{", "]}", _SHALLOW_DEPTH)
    )
    segments = f"transform(regexp_extract_all({text_sql}, r'{segment_pattern}', 0), (text, at) -> struct(at, text))"
    is_opening = "left(stretch.text, 1) IN ('[', '{')"

    def insert_delimiters(predicate: str, depth_sql: str, position: int) -> str:
        delimited = f"if({depth_sql} = {depth}, overlay(stretch.text, chr(0), {position}, 0), stretch.text)"
        return f"transform(filter(found, stretch -> {predicate}), (stretch, nth) -> (stretch.at AS at, {delimited} AS text))"

    delimited_segments = f"{insert_delimiters(is_opening, '2 * nth - stretch.at', 1)} || {insert_delimiters(f'NOT {is_opening}', 'stretch.at - 2 * nth - 1', 2)}"
    pieces = rf"split(transform(array({segments}), found -> array_join(sort_array({delimited_segments}).text, ''))[0], r'\x00')"
    is_deep = f"nth % 2 = 1 AND octet_length(piece) - octet_length(replace(replace(piece, '['), '{{')) > {more_than}"
    quoted = rf"""'"' || overlay(regexp_replace({node_sql}, r'["\\]', r'\\$0'), r'\t', 2, 0) || '"'"""
    return f"array_join(transform({pieces}, (piece, nth) -> if({is_deep}, {quoted}, piece)), '', 'invalid')"


def _apply_sql_expr(value: Column, body: str) -> Column:
    """Evaluate a SQL expression with `input` bound to a column, using the same technique as `binding.let`."""
    merge = F.expr("(input, element) -> input")
    finish = F.expr(f"input -> {body}")
    return F.call_function("aggregate", F.array(), value, merge, finish)
