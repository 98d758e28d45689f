"""Parse raw responses from the source's HTTP API into tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import filter_matching_keys
from spanlake.core.ordering import with_cumulative_offset
from spanlake.core.scratch import checkpoint
from spanlake.functions import json_values as js
from spanlake.functions.binding import with_columns_evaluated_once
from spanlake.functions.feedback import parse_score
from spanlake.schemas import FEEDBACK_SCORE_KEY, FEEDBACK_TEXT_KEYS

LISTING_RESOURCES = ("projects", "datasets", "examples")
# Some feedback batches store the span id under this key instead of the one the archive uses.
_INDEX_KEY = "span_id"


def _with_response_data(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add the body's `data` node, which is null for failed requests."""
    data = F.when(F.col("http_status") == 200, js.parse_object(F.col("body"))["data"])
    return with_columns_evaluated_once(
        responses.dropDuplicates(["response_id"]), data=data
    )


def _parse_listings(responses: DataFrame) -> DataFrame:
    data = F.col("data")
    items = F.when(
        F.col("resource") == "examples", js.members(data)["examples"]
    ).otherwise(data)
    return with_columns_evaluated_once(
        _with_response_data(
            responses.where(F.col("resource").isin(*LISTING_RESOURCES))
        ),
        items=items,
    )


def explode_listing_items(responses: DataFrame) -> DataFrame:
    """Explode the project, dataset and example listings into one row per item."""
    item_nodes = _parse_listings(responses).select(
        "*", F.posexplode(js.elements(F.col("items"))).alias("pos", "node")
    )
    item = F.col("item_members")
    return with_columns_evaluated_once(
        item_nodes, item_members=js.members(F.col("node"))
    ).select(
        "response_id",
        F.col("pos").cast("long"),
        "resource",
        "subject",
        js.as_string(item["id"]).alias("item_id"),
        js.as_string(item["name"]).alias("name"),
        js.compact(F.col("node")).alias("item"),
    )


def find_unusable_listings(responses: DataFrame) -> DataFrame:
    """Return the listing responses that produce no items because they `failed` or are `malformed`."""
    unusable = _parse_listings(responses).where(
        ~js.is_array(F.col("items")).eqNullSafe(True)
    )
    return unusable.select(
        *responses.columns,
        F.expr("if(http_status <=> 200, 'malformed', 'failed') AS problem")
    )


def union_feedback_batches(responses: DataFrame) -> DataFrame:
    """Concatenate each project's feedback batches in request order, numbering the records in `seq`.

    The span id key is detected per batch, not per record. Projects with no such key in any batch are excluded.
    """

    def has_key(key: str) -> Column:
        return F.exists("records", lambda record: F.map_contains_key(record, key))

    archive_key = FEEDBACK_TEXT_KEYS["span_id"]
    feedback_responses = responses.where(
        "resource = 'feedback' AND http_status = 200 AND subject IS NOT NULL"
    )
    batches = (
        with_columns_evaluated_once(
            _with_response_data(feedback_responses), records=js.records(F.col("data"))
        )
        .select(
            F.col("subject").alias("project"),
            "response_id",
            "records",
            F.array_size("records").alias("size"),
            F.when(has_key(archive_key), archive_key)
            .when(has_key(_INDEX_KEY), _INDEX_KEY)
            .alias("span_key"),
        )
        .where("size > 0")
        .transform(checkpoint)
    )
    batch_sizes = filter_matching_keys(
        batches.select("project", "response_id", "size"),
        batches.where("span_key IS NOT NULL"),
        ["project"],
    )
    offsets = with_cumulative_offset(
        batch_sizes, ["project"], "response_id", "size"
    ).select("response_id", "offset")
    exploded = batches.join(offsets, "response_id").select(
        "*", F.posexplode("records").alias("pos", "record")
    )

    record = F.col("record")
    text_fields = js.extract_text_fields(
        record, {**FEEDBACK_TEXT_KEYS, "span_id": F.col("span_key")}
    )
    return with_columns_evaluated_once(exploded, text=text_fields).select(
        "project",
        F.expr("offset + pos AS seq"),
        "response_id",
        "text.span_id",
        "text.annotation_name",
        "text.annotator_kind",
        "text.label",
        parse_score(record[FEEDBACK_SCORE_KEY]).alias("score"),
        "text.explanation",
    )
