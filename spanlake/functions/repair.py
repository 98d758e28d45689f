"""Coerce span attributes to the types that the target requires.

A key ending in `.documents` must hold a list of documents, and one ending in `.parameters` must
hold a string of valid JSON. Both repairs are idempotent.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanlake.functions import json_values as js
from spanlake.functions.binding import let

DOCUMENTS_SUFFIX = ".documents"
PARAMETERS_SUFFIX = ".parameters"
SUFFIXES = (DOCUMENTS_SUFFIX, PARAMETERS_SUFFIX)


def documents(node: Column) -> Column:
    """Extract the documents in a value as an array of nodes, or null if it is not an object or a list.

    A string is first parsed as JSON, once. An object is treated as a single document, and nulls are dropped from a list.
    """
    decoded = F.when(js.is_string(node), js.parse(js.as_string(node))).otherwise(node)
    return let(
        decoded,
        lambda value: F.when(js.is_object(value), F.array(value)).otherwise(
            F.filter(js.elements(value), js.is_non_null)
        ),
    )


def serialize_documents(document_nodes: Column) -> Column:
    """Serialize the result of `documents` as compact JSON."""
    return js.build_array_json(F.transform(document_nodes, js.compact))


def _repair_documents(node: Column) -> Column:
    """Serialize the documents in a value. A list without nulls or escaped surrogates does not need to be parsed."""
    is_clean_array = (
        js.is_array(node) & ~node.contains('"null|"') & ~node.contains(r"\uD")
    )
    return F.when(is_clean_array, js.compact(node)).otherwise(
        serialize_documents(documents(node))
    )


def parameters_action(node: Column) -> Column:
    """Return the repair action for a parameters value: `missing`, `encoded`, `kept` or `quoted`."""
    return (
        F.when(~js.is_non_null(node), "missing")
        .when(~js.is_string(node), "encoded")
        .when(js.is_valid(js.as_string(node)), "kept")
        .otherwise("quoted")
    )


def serialize_parameters(node: Column, action: Column) -> Column:
    """Serialize a value as valid JSON according to its `parameters_action`."""
    return F.when(action == "kept", js.as_string(node)).when(
        action != "missing", js.compact(node)
    )


def _repair_parameters(node: Column) -> Column:
    return let(
        parameters_action(node), lambda action: serialize_parameters(node, action)
    )


def repair_cell(key: Column, node: Column) -> Column:
    """Convert an attribute to a typed cell, repairing the value if its key ends in one of `SUFFIXES`."""

    def make_typed_cell(value_type: str, text: Column) -> Column:
        return let(
            text,
            lambda value: js.make_cell(
                F.nvl2(value, F.lit(value_type), F.lit("null")), value
            ),
        )

    return (
        F.when(
            key.endswith(DOCUMENTS_SUFFIX),
            make_typed_cell("array", _repair_documents(node)),
        )
        .when(
            key.endswith(PARAMETERS_SUFFIX),
            make_typed_cell("string", _repair_parameters(node)),
        )
        .otherwise(js.as_cell(node))
    )


def _repair_member(entry: Column, suffixes: Sequence[str]) -> Column:
    key, node = entry["key"], entry["value"]
    value = js.compact(node)
    if PARAMETERS_SUFFIX in suffixes:
        parameters_json = js.quote(_repair_parameters(node))
        value = F.when(key.endswith(PARAMETERS_SUFFIX), parameters_json).otherwise(
            value
        )
    if DOCUMENTS_SUFFIX in suffixes:
        documents_json = F.coalesce(serialize_documents(documents(node)), F.lit("null"))
        value = F.when(key.endswith(DOCUMENTS_SUFFIX), documents_json).otherwise(value)
    return js.serialize_member(key, value)


def may_have_key(attributes: Column, suffixes: Sequence[str]) -> Column:
    """Check whether the text may contain a key with one of the suffixes. This cheap prefilter avoids parsing most rows."""
    has_escaped_ascii = attributes.contains(r"\u00") & attributes.rlike(r"\\u00[2-7]")
    return (
        reduce(or_, (attributes.contains(f'{suffix}"') for suffix in suffixes))
        | has_escaped_ascii
    )


def repair_attributes(attributes: Column, suffixes: Sequence[str] = SUFFIXES) -> Column:
    """Repair the values in attribute JSON. Text with nothing to repair is returned unchanged."""

    def needs_repair(key: Column) -> Column:
        return reduce(or_, (key.endswith(suffix) for suffix in suffixes))

    def rewrite(members: Column) -> Column:
        repaired = F.transform(
            F.map_entries(members), lambda entry: _repair_member(entry, suffixes)
        )
        return F.when(
            F.exists(F.map_keys(members), needs_repair), js.build_object_json(repaired)
        )

    rewritten = F.when(
        may_have_key(attributes, suffixes), let(js.parse_object(attributes), rewrite)
    )
    return F.coalesce(rewritten, attributes)
