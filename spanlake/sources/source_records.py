"""Serialize span and feedback tables with arbitrary schemas as archive records.

Only `project` and `ord` are required. Columns declared in `spanlake.schemas` are written under their archive keys,
which are also accepted as column names. Each extra column is written under its own name, using the JSON encoding in
`spanlake.functions.native_values`. Key collisions are resolved by prepending `attributes.` until the key is unique.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType, VariantType

from spanlake.functions import json_values as js
from spanlake.functions.binding import let
from spanlake.functions.native_values import to_json_text, to_json_compatible
from spanlake.schemas import (
    FEEDBACK_SCORE_KEY,
    FEEDBACK_TEXT_KEYS,
    SPAN_COUNT_KEYS,
    SPAN_KEY,
    SPAN_TEXT_KEYS,
    SPAN_TIME_KEYS,
)
from spanlake.sources.archive_records import STATUS_KEY, UNPARSED_KEY

ATTRIBUTE_PREFIX = "attributes."

_SPAN_KEYS = SPAN_TEXT_KEYS | {
    name: name for name in (*SPAN_TIME_KEYS, *SPAN_COUNT_KEYS, STATUS_KEY)
}
_FEEDBACK_KEYS = FEEDBACK_TEXT_KEYS | {"score": FEEDBACK_SCORE_KEY}


@dataclass(frozen=True)
class SourceRecords:
    """A source table prepared for export: its `rows`, plus `members`, which maps each record key to its value.

    Extra columns have placeholder names in `rows`, so they cannot collide with each other or with columns added
    by a job. `further` lists their record keys.
    """

    rows: DataFrame
    members: Mapping[str, Column]
    further: Sequence[str]

    def columns(self, keys: Sequence[str] | None = None) -> list[Column]:
        return [
            self.members[key].alias(key)
            for key in (self.members if keys is None else keys)
        ]


def build_span_records(spans_df: DataFrame) -> SourceRecords:
    """Build span records whose rows always include nullable `span_id`, `trace_id` and `attributes` (JSON text).

    If there is no trace ID column, `trace_id` falls back to the first column whose lowercased name contains `trace_id`.
    """
    records = _build_source_records(spans_df, _SPAN_KEYS, "attributes")
    trace_id_columns = [
        alias
        for alias, name in zip(records.rows.columns, spans_df.columns)
        if "trace_id" in name.lower()
    ]
    df = _add_missing_columns(
        records.rows,
        span_id=None,
        trace_id=next(iter(trace_id_columns), None),
        attributes=None,
    )
    attributes = F.col("attributes")
    data_type = df.schema["attributes"].dataType
    is_native = isinstance(data_type, StructType | MapType | VariantType)
    attributes_json = (
        to_json_text(attributes, data_type) if is_native else attributes.cast("string")
    )
    return replace(records, rows=df.withColumn("attributes", attributes_json))


def build_feedback_records(feedback_df: DataFrame) -> SourceRecords:
    """Build feedback records whose rows always include nullable `span_id` and `annotator_kind`."""
    records = _build_source_records(feedback_df, _FEEDBACK_KEYS)
    return replace(
        records,
        rows=_add_missing_columns(records.rows, span_id=None, annotator_kind=None),
    )


def get_reserved_keys(spans: SourceRecords) -> list[str]:
    """Return the span record keys that attributes are not allowed to use."""
    return [*_SPAN_KEYS.values(), UNPARSED_KEY, *spans.further]


def resolve_key_collision(key: Column, used_keys: Column) -> Column:
    """Rename a key that is already in `used_keys`, adding the fewest prefixes needed to make it unique."""
    prefix_counts = F.sequence(F.lit(1), F.size(used_keys))
    return F.array_except(
        F.transform(
            prefix_counts,
            lambda count: F.concat(F.repeat(F.lit(ATTRIBUTE_PREFIX), count), key),
        ),
        used_keys,
    )[0]


def span_record(spans: SourceRecords) -> Column:
    """Serialize a span as an archive record: its columns (including nulls), then its attributes as top-level keys."""
    attributes_json = F.col("attributes")
    reserved_keys = F.lit(get_reserved_keys(spans))

    def flatten_attributes(attributes: Column) -> Column:
        keys = F.map_keys(attributes)
        colliding_keys = F.array_intersect(keys, reserved_keys)

        def append_unique_key(acc: Column, key: Column) -> Column:
            return F.array_append(
                acc, resolve_key_collision(key, F.concat(keys, reserved_keys, acc))
            )

        def serialize_entry(rename_map: Column, entry: Column) -> Column:
            return js.serialize_member(
                F.coalesce(rename_map[entry["key"]], entry["key"]),
                js.compact(entry["value"]),
            )

        def serialize_entries(rename_map: Column) -> Column:
            return F.array_join(
                F.transform(
                    js.entries(attributes),
                    lambda entry: serialize_entry(rename_map, entry),
                ),
                ",",
            )

        new_keys = F.aggregate(
            colliding_keys, F.array().cast("array<string>"), append_unique_key
        )
        renamed_members = let(
            F.map_from_arrays(colliding_keys, new_keys), serialize_entries
        )
        return (
            F.when(F.arrays_overlap(keys, reserved_keys), renamed_members)
            .when(attributes.isNotNull(), js.object_body(attributes_json))
            .when(
                attributes_json.isNotNull(),
                js.serialize_member(F.lit(UNPARSED_KEY), js.quote(attributes_json)),
            )
        )

    is_plain = js.is_plain_object(attributes_json, get_reserved_keys(spans))
    members = F.when(is_plain, js.object_body(attributes_json)).otherwise(
        let(js.parse_object(attributes_json), flatten_attributes)
    )
    return js.build_object_json(
        F.array(js.serialize_fields_body(*spans.columns()), members)
    )


def feedback_record(feedback: SourceRecords) -> Column:
    return js.serialize_fields(*feedback.columns())


def _build_source_records(
    source_df: DataFrame, archive_keys: Mapping[str, str], *passthrough_columns: str
) -> SourceRecords:
    rename_map = {
        name: name for name in ("project", "ord", *passthrough_columns, *archive_keys)
    }
    rename_map |= {
        key: name for name, key in archive_keys.items() if name not in source_df.columns
    }
    df = source_df.toDF(
        *(
            rename_map.pop(name, f"further_{i}")
            for i, name in enumerate(source_df.columns)
        )
    )
    df = df.withColumns(
        {name: F.col(name).cast("string") for name in SPAN_KEY if name in df.columns}
    )
    values = {
        field.name: to_json_compatible(F.col(field.name), field.dataType)
        for field in df.schema
    }
    members = {
        key: values[name] for name, key in archive_keys.items() if name in values
    }
    extra_keys = []
    for name, key in zip(df.columns, source_df.columns):
        if name.startswith("further_"):
            while key in members or key == UNPARSED_KEY:
                key = ATTRIBUTE_PREFIX + key
            members[key] = values[name]
            extra_keys.append(key)
    return SourceRecords(df, members, extra_keys)


def _add_missing_columns(df: DataFrame, **fallbacks: str | None) -> DataFrame:
    """Add each named column that `df` lacks, using its fallback column cast to string, or null if it has none."""
    missing_columns = {
        name: fallback for name, fallback in fallbacks.items() if name not in df.columns
    }
    return df.withColumns(
        {
            name: F.expr(f"string({fallback or 'NULL'})")
            for name, fallback in missing_columns.items()
        }
    )
