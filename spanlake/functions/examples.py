"""Flatten the nested sections of a dataset example into unqualified field names."""

from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType, VariantType

from spanlake.functions import json_values as js
from spanlake.functions import native_values
from spanlake.functions.binding import let
from spanlake.functions.native_values import Member
from spanlake.functions.text import empty_to_null

# The sections of an example. Later sections overwrite fields from earlier ones.
SECTIONS = ("input", "output", "metadata")
# Audit keys that are skipped during flattening, along with any values nested under them.
SKIPPED_KEYS = ("created_at", "updated_at")


def _write(field: Column, path: Column, node: Column) -> Column:
    return F.struct(field.alias("field"), path.alias("path"), node.alias("node"))


def _is_nested(write: Column) -> Column:
    return js.is_object(write["node"])


def _expand_object(write: Column) -> Column:
    entries = js.entries(js.parse_nested_members(write["node"]), without=SKIPPED_KEYS)
    children = F.transform(
        entries,
        lambda entry: _write(
            entry["key"], F.concat_ws(".", write["path"], entry["key"]), entry["value"]
        ),
    )
    return F.coalesce(children, F.array(write))


def field_writes(example_id: Column, sections: Mapping[str, Column]) -> Column:
    """Return every value written by flattening as (field, seq, path, node), sorted by field and then seq.

    A non-empty id comes first, then the sections depth-first in document order; `seq` numbers the
    writes in that order. Lists and strings are treated as leaf values and are not expanded.
    """
    id_node = js.string_node(empty_to_null(example_id))
    roots = (
        _write(F.lit(name), F.lit(name), node)
        for name, node in {"id": id_node, **sections}.items()
    )
    return _sort_by_field(_expand_to_leaves(*roots), "path", "node")


def native_fields(
    example_id: Column,
    sections: Sequence[Member],
    json_section_names: Collection[str] = (),
) -> Column:
    """Like `flat_fields`, but for sections of any type. Sections in `json_section_names` are JSON strings.

    The result matches flattening the sections' JSON form with nulls included, so a null struct yields one null field.
    Structs are traversed at plan time. Only maps and variants, whose keys depend on the data, are expanded per row.
    """
    id_write = F.when(
        example_id != "",
        _make_cell_write(F.lit("id"), native_values.as_cell(example_id, StringType())),
    )
    writes = [F.array(id_write)]
    for name, value, data_type in sections:
        if name in json_section_names:
            writes.append(_flatten_json_node(F.lit(name), js.parse(value)))
        else:
            writes.extend(_flatten_typed_value(F.lit(name), value, data_type))
    last_writes = last_write_per_field(
        _sort_by_field(F.array_compact(F.concat(*writes)), "cell")
    )
    return F.map_from_entries(
        F.transform(last_writes, lambda write: F.struct(write["field"], write["cell"]))
    )


def _make_cell_write(field: Column, cell: Column) -> Column:
    return F.struct(field.alias("field"), cell.alias("cell"))


def _flatten_typed_value(
    field: Column, value: Column, data_type: DataType, parent: Column | None = None
) -> Iterator[Column]:
    """Yield arrays of the writes for a value, in order. They contain only nulls when the `parent` struct is null."""
    is_reachable = F.lit(True) if parent is None else parent.isNotNull()
    if not isinstance(data_type, StructType | MapType | VariantType):
        yield F.array(
            F.when(
                is_reachable,
                _make_cell_write(field, native_values.as_cell(value, data_type)),
            )
        )
        return
    null_cell = js.make_cell(F.lit("null"), F.lit(None).cast("string"))
    yield F.array(
        F.when(is_reachable & value.isNull(), _make_cell_write(field, null_cell))
    )
    if isinstance(data_type, StructType):
        for name, member, member_type in native_values.members(value, data_type):
            if name not in SKIPPED_KEYS:
                yield from _flatten_typed_value(F.lit(name), member, member_type, value)
    elif isinstance(data_type, MapType):
        entries = js.entries(
            value.cast(MapType(StringType(), data_type.valueType)), without=SKIPPED_KEYS
        )
        children = F.transform(
            entries,
            lambda entry: F.concat(
                *_flatten_typed_value(entry["key"], entry["value"], data_type.valueType)
            ),
        )
        yield F.coalesce(F.flatten(children), F.array())
    else:
        yield _flatten_json_node(
            field, js.parse(native_values.to_json_text(value, data_type))
        )


def _flatten_json_node(field: Column, node: Column) -> Column:
    leaves = _expand_to_leaves(_write(field, field, node))
    return F.transform(
        leaves,
        lambda write: _make_cell_write(write["field"], js.as_cell(write["node"])),
    )


def _sort_by_field(writes: Column, *extra_fields: str) -> Column:
    def add_seq(write: Column, seq: Column) -> Column:
        return F.struct(
            write["field"].alias("field"),
            seq.alias("seq"),
            *(write[name].alias(name) for name in extra_fields)
        )

    return F.sort_array(F.transform(writes, add_seq))


def _expand_to_leaves(*roots: Column) -> Column:
    """Recursively replace each object in the root writes with the writes of its members."""
    non_null_roots = F.filter(F.array(*roots), lambda write: write["node"].isNotNull())

    def expand_one_level(state: Column, _level: Column) -> Column:
        expanded = let(
            F.flatten(F.transform(state["writes"], _expand_object)), make_state
        )
        return F.when(state["is_nested"], expanded).otherwise(state)

    def make_state(writes: Column) -> Column:
        return F.struct(
            writes.alias("writes"), F.exists(writes, _is_nested).alias("is_nested")
        )

    def expand_all_levels(writes: Column) -> Column:
        # The number of opening braces is an upper bound on the nesting depth.
        brace_count = F.regexp_count(F.array_join(writes["node"], ""), F.lit(r"\{"))
        return F.aggregate(
            F.array_repeat(F.lit(0), brace_count), make_state(writes), expand_one_level
        )["writes"]

    return let(
        non_null_roots.cast("array<struct<field:string,path:string,node:string>>"),
        expand_all_levels,
    )


def last_write_per_field(writes: Column) -> Column:
    """Deduplicate the output of `field_writes`, keeping the last write to each field."""

    def is_last(sorted_writes: Column, write: Column, index: Column) -> Column:
        return ~write["field"].eqNullSafe(F.get(sorted_writes, index + 1)["field"])

    return let(
        writes,
        lambda sorted_writes: F.filter(
            sorted_writes, lambda write, index: is_last(sorted_writes, write, index)
        ),
    )


def colliding_writes(writes: Column) -> Column:
    """Filter the output of `field_writes` to the fields that are written more than once."""

    def collides(sorted_writes: Column, write: Column, index: Column) -> Column:
        return write["field"].isin(
            F.get(sorted_writes, index - 1)["field"],
            F.get(sorted_writes, index + 1)["field"],
        )

    return let(
        writes,
        lambda sorted_writes: F.filter(
            sorted_writes, lambda write, index: collides(sorted_writes, write, index)
        ),
    )


def flat_fields(writes: Column) -> Column:
    """Return the flattened example as a map from field to (value_type, value)."""
    entries = F.transform(
        last_write_per_field(writes),
        lambda write: F.struct(write["field"], js.as_cell(write["node"])),
    )
    return F.map_from_entries(entries)
