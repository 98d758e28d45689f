"""Convert between table rows and archive file records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.functions import json_values as js
from spanlake.functions import runs as run_fields
from spanlake.functions.binding import let, with_columns_evaluated_once
from spanlake.functions.examples import SECTIONS
from spanlake.functions.feedback import parse_score
from spanlake.functions.repair import DOCUMENTS_SUFFIX, repair_cell
from spanlake.functions.times import is_time_key, parse_time
from spanlake.schemas import (
    FEEDBACK_SCORE_KEY,
    FEEDBACK_TEXT_KEYS,
    REQUIRED_SPAN_KEYS,
    SPAN_COUNT_KEYS,
    SPAN_TEXT_KEYS,
    SPAN_TIME_KEYS,
)
from spanlake.sources.archive import (
    ANNOTATIONS,
    CATALOGUE,
    EVALUATIONS,
    EXAMPLES,
    EXPERIMENTS,
    TRACES,
)
from spanlake.sources.json_arrays import ArrayScan

STATUS_KEY = "status"
RUNS_KEY = "task_runs"
# Malformed JSON is preserved as a raw string under this key.
UNPARSED_KEY = "unparsed"
# Column holding the undeclared columns of a dataset or example, serialized as JSON object members.
EXTRA_FIELDS = "further"
# Keys whose presence a scan must track for `read_spans`.
TRACKED_SPAN_KEYS = (*REQUIRED_SPAN_KEYS, STATUS_KEY)


def metadata_document() -> Column:
    """Return a project's metadata unchanged if it is valid JSON, otherwise wrapped under `UNPARSED_KEY`."""
    metadata = F.col("metadata")
    return F.when(js.is_valid(metadata), metadata).otherwise(
        js.serialize_fields(metadata.alias(UNPARSED_KEY))
    )


def dataset_record() -> Column:
    base_fields = js.serialize_fields_body(
        F.col("dataset_id").alias("id"), "name", "description", "created_at"
    )
    return js.build_object_json(F.array(base_fields, EXTRA_FIELDS))


def example_record() -> Column:
    """Serialize an example row as an archive record, omitting missing or malformed sections but keeping JSON nulls."""
    base_fields = js.serialize_fields_body(
        F.col("example_id").alias("id"), "updated_at", keep_nulls=False
    )
    sections = (
        F.when(js.is_valid(F.col(name)), F.concat(F.lit(f'"{name}":'), name))
        for name in SECTIONS
    )
    return js.build_object_json(F.array(base_fields, *sections, EXTRA_FIELDS))


def has_required_keys(required_keys: tuple[str, ...]) -> Column:
    """Check whether a scanned file's tracked `keys` include all the required keys."""
    return reduce(and_, (F.array_contains("keys", key) for key in required_keys))


def read_spans(scan: ArrayScan) -> DataFrame:
    """Read typed, repaired spans from the trace files that have the required keys.

    `status` falls back to `status_code` only when it is missing from the entire file. Extra keys go into the
    `attributes` map, along with any timestamp or count that cannot be cast to its column type. Attributes with a
    timestamp key are also parsed into the `times` map. `lost_documents` counts the values that could not be repaired.
    """
    record = F.col("record")
    raw_attributes = F.col("rest")
    text_keys = {**SPAN_TEXT_KEYS, "status": STATUS_KEY}
    typed_columns = {
        **{key: parse_time(record[key]) for key in SPAN_TIME_KEYS},
        **{key: js.as_integer(record[key]) for key in SPAN_COUNT_KEYS},
    }
    records_df = scan.records().where(
        (F.col("kind") == TRACES) & has_required_keys(REQUIRED_SPAN_KEYS)
    )
    spans_df = js.with_text_fields(
        records_df.select("project", "pos", "keys", "record"),
        record,
        text_keys,
        **typed_columns,
    )
    invalid_keys = [
        F.when(F.isnull(key) & js.is_non_null(record[key]), key)
        for key in typed_columns
    ]

    def is_extra_key(key: Column, _node: Column) -> Column:
        return ~key.isin(*text_keys.values(), *typed_columns)

    def is_unrepairable(key: Column, node: Column) -> Column:
        return (
            key.endswith(DOCUMENTS_SUFFIX)
            & js.is_non_null(node)
            & F.col("attributes")[key]["value"].isNull()
        )

    extra_or_invalid = F.map_filter(
        record,
        lambda key, node: is_extra_key(key, node)
        | key.isin(*invalid_keys).eqNullSafe(True),
    )
    attribute_nodes = F.when(
        F.coalesce(*invalid_keys).isNull(), F.map_filter(record, is_extra_key)
    ).otherwise(extra_or_invalid)
    time_nodes = F.map_filter(raw_attributes, lambda key, _node: is_time_key(key))
    times = F.transform_values(time_nodes, lambda _key, node: parse_time(node))
    return (
        spans_df.withColumn("rest", attribute_nodes)
        .withColumn("attributes", F.transform_values(raw_attributes, repair_cell))
        .select(
            "project",
            "pos",
            *SPAN_TEXT_KEYS,
            F.expr(
                f"if(array_contains(keys, '{STATUS_KEY}'), status, status_code) AS status"
            ),
            *typed_columns,
            "attributes",
            F.map_filter(times, lambda _key, time: time.isNotNull()).alias("times"),
            F.size(F.map_filter(raw_attributes, is_unrepairable))
            .cast("long")
            .alias("lost_documents"),
        )
    )


def read_feedback(scan: ArrayScan) -> DataFrame:
    """Read typed records from the evaluation and annotation files. `bad_score` flags non-numeric scores."""
    record = F.col("record")
    records_df = scan.records().where(F.col("kind").isin(EVALUATIONS, ANNOTATIONS))
    return js.with_text_fields(
        records_df,
        record,
        FEEDBACK_TEXT_KEYS,
        score=parse_score(record[FEEDBACK_SCORE_KEY]),
    ).select(
        "project",
        F.col("kind").alias("source_file"),
        "pos",
        "span_id",
        "annotation_name",
        "annotator_kind",
        "label",
        "score",
        "explanation",
        (js.is_non_null(record[FEEDBACK_SCORE_KEY]) & F.col("score").isNull()).alias(
            "bad_score"
        ),
    )


def filter_feedback_by_kind(feedback_df: DataFrame, kind: str) -> DataFrame:
    """Filter the output of `read_feedback` to one file kind and rename `pos` to `ord`."""
    return feedback_df.where(F.col("source_file") == kind).withColumnRenamed(
        "pos", "ord"
    )


def read_catalogues(scan: ArrayScan) -> DataFrame:
    """Return one row per catalogue record with folder, pos, dataset_id and name."""
    fields = js.extract_text_fields(
        F.col("record"), {"dataset_id": "id", "name": "name"}
    )
    return with_columns_evaluated_once(
        scan.records().where(F.col("kind") == CATALOGUE), text=fields
    ).select("folder", "pos", "text.*")


def read_examples(scan: ArrayScan) -> DataFrame:
    """Read example records with each section as compact JSON. A section is null only if it is missing."""
    record = F.col("record")
    sections = F.transform(F.array(*(record[name] for name in SECTIONS)), js.compact)
    return with_columns_evaluated_once(
        scan.records().where(F.col("kind") == EXAMPLES), sections=sections
    ).select(
        "folder",
        "dataset_id",
        "pos",
        js.as_string(record["id"]).alias("example_id"),
        *(F.col("sections")[index].alias(name) for index, name in enumerate(SECTIONS)),
    )


def read_experiments(scan: ArrayScan) -> DataFrame:
    """Return one row per experiment record with folder, dataset_id, experiment_pos and experiment_name."""
    # A record split inside its runs array has its keys spread across several rows, so aggregate them.
    name_nodes = (F.max(F.col("record")[key]) for key in run_fields.NAME_KEYS)
    name_fields = F.map_from_arrays(
        F.lit(list(run_fields.NAME_KEYS)), F.array(*name_nodes)
    )
    return (
        scan.records()
        .where(F.col("kind") == EXPERIMENTS)
        .groupBy("folder", "dataset_id", F.col("pos").alias("experiment_pos"))
        .agg(let(name_fields, run_fields.experiment_name).alias("experiment_name"))
    )


def read_runs(scan: ArrayScan) -> DataFrame:
    """Return one row per nested run with folder, dataset_id, experiment_pos, run_pos and the run's JSON `node`."""
    runs_df = scan.list_elements(RUNS_KEY).where(F.col("kind") == EXPERIMENTS)
    return runs_df.selectExpr(
        "folder",
        "dataset_id",
        "pos AS experiment_pos",
        "element_pos AS run_pos",
        "element AS node",
    )
