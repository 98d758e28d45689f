"""Repair, profile and rank the JSON attributes of spans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import top_n_per_group
from spanlake.functions import json_values as js
from spanlake.functions import repair
from spanlake.functions.binding import let, with_columns_evaluated_once
from spanlake.operators.spans import get_latest_spans
from spanlake.schemas import SPAN_KEY

RETRIEVED_DOCUMENTS = "attributes.retrieval.documents"


def repair_spans(
    spans_df: DataFrame, suffixes: Sequence[str] = repair.SUFFIXES
) -> DataFrame:
    """Repair the attributes whose keys end in one of `suffixes`, leaving everything else unchanged."""
    return spans_df.withColumn(
        "attributes", repair.repair_attributes(F.col("attributes"), suffixes)
    )


def _explode_attributes(spans_df: DataFrame, *columns: str) -> DataFrame:
    return spans_df.select(
        *columns,
        F.explode(js.parse_object(F.col("attributes"))).alias("attribute", "node"),
    )


def _get_attributes_by_suffix(spans_df: DataFrame, suffix: str) -> DataFrame:
    candidates_df = spans_df.where(repair.may_have_key(F.col("attributes"), [suffix]))
    return _explode_attributes(candidates_df, "ord").where(
        F.col("attribute").endswith(suffix)
    )


def get_repaired_documents(spans_df: DataFrame) -> DataFrame:
    """Return one row per `.documents` attribute, with its repaired document list and document count."""
    attributes_df = with_columns_evaluated_once(
        _get_attributes_by_suffix(spans_df, repair.DOCUMENTS_SUFFIX),
        found=repair.documents(F.col("node")),
    )
    return attributes_df.select(
        "ord",
        "attribute",
        repair.serialize_documents(F.col("found")).alias("documents"),
        F.array_size("found").cast("long").alias("document_count"),
    )


def get_repaired_parameters(spans_df: DataFrame) -> DataFrame:
    """Return one row per `.parameters` attribute, with the repair action applied and the resulting JSON string."""
    attributes_df = with_columns_evaluated_once(
        _get_attributes_by_suffix(spans_df, repair.PARAMETERS_SUFFIX),
        action=repair.parameters_action(F.col("node")),
    )
    parameters_json = repair.serialize_parameters(F.col("node"), F.col("action"))
    return attributes_df.select(
        "ord", "attribute", "action", parameters_json.alias("parameters")
    )


def profile_attributes(spans_df: DataFrame) -> DataFrame:
    """Return JSON type counts, maximum string length and first/last seen times per project and attribute."""
    attributes_df = _explode_attributes(spans_df, "project", "start_time").withColumn(
        "type", js.type_of(F.col("node"))
    )
    json_types = ("null", "string", "number", "boolean", "array", "object")
    return attributes_df.groupBy("project", "attribute").agg(
        F.count("*").alias("present"),
        *(F.expr(f"count_if(type = '{name}') AS {name}_values") for name in json_types),
        F.max(F.length(js.as_string(F.col("node"))))
        .cast("long")
        .alias("longest_string"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
    )


def get_top_documents(spans_df: DataFrame, size: int) -> DataFrame:
    """Return the `size` most frequently retrieved documents per project, with their span count and mean score."""

    def extract_hit(document):
        score = js.as_number_text(document["document.score"]).cast("double")
        return F.struct(
            js.as_string(document["document.id"]).alias("document_id"),
            score.alias("score"),
        )

    # Extract hits before deduplicating spans so that document text is never shuffled.
    attributes = F.col("attributes")
    parsed_attributes = F.when(
        repair.may_have_key(attributes, [RETRIEVED_DOCUMENTS]),
        js.parse_object(attributes),
    )
    hits = F.transform(
        let(parsed_attributes[RETRIEVED_DOCUMENTS], repair.documents),
        lambda node: let(js.members(node), extract_hit),
    )
    span_hits_df = (
        get_latest_spans(with_columns_evaluated_once(spans_df, hits=hits), "hits")
        .select(*SPAN_KEY, F.inline("hits"))
        .where("document_id IS NOT NULL")
        .groupBy(*SPAN_KEY, "document_id")
        .agg(
            F.count("*").alias("hits"),
            F.count("score").alias("scored"),
            F.sum("score").alias("score_sum"),
        )
    )
    document_stats_df = span_hits_df.groupBy("project", "document_id").agg(
        F.sum("hits").alias("hits"),
        F.count("*").alias("span_count"),
        F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("mean_score"),
    )
    ranked_df = top_n_per_group(
        document_stats_df, ["project"], [F.desc("hits"), "document_id"], size, "top_pos"
    )
    return ranked_df.select(
        "project", "top_pos", "document_id", "hits", "span_count", "mean_score"
    )
