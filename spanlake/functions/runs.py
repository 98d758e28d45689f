"""Extract fields from task runs and experiment records. Arguments are objects parsed into maps of JSON nodes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanlake.functions import json_values as js
from spanlake.functions.binding import let
from spanlake.functions.text import empty_to_null, has_text, strip

# Keys that may hold a run's outcome, in order of preference.
OUTCOME_KEYS = ("output", "result", "response", "answer")
# Keys that may hold the id of a run's example, in order of preference.
EXAMPLE_ID_KEYS = ("dataset_example_id", "example_id", "exampleId", "example", "id")
# Keys excluded from the extra fields, because the target assigns or derives them.
CONSUMED_KEYS = (
    "dataset_example_id",
    "experiment_id",
    "id",
    "output",
    "result",
    "example_id",
)
# Keys that may hold an experiment's name, in order of preference, and the default name.
NAME_KEYS = ("project_name", "name", "experiment_id")
UNNAMED_EXPERIMENT = "Unnamed Experiment"
# Prefix of a streamed response that was logged without being consumed.
GENERATOR_REPR_PREFIX = "<generator object"


def example_id(run: Column) -> Column:
    """Return the run's `dataset_example_id` if it is a non-empty string, otherwise null."""
    return empty_to_null(js.as_string(run["dataset_example_id"]))


def candidate_example_id(run: Column) -> Column:
    """Return the value of the first of `EXAMPLE_ID_KEYS` that is present, as text. JSON null becomes `"None"`."""
    first_present = F.coalesce(*(run[key] for key in EXAMPLE_ID_KEYS))
    return let(
        first_present,
        lambda node: F.coalesce(js.as_text(node), F.when(node.isNotNull(), "None")),
    )


def extract_outcome(run: Column) -> Column:
    """Return the node of the first outcome that is not null, blank or the repr of an unconsumed generator."""

    def is_usable(node: Column) -> Column:
        text = js.as_string(node)
        return F.coalesce(
            has_text(text) & ~text.startswith(GENERATOR_REPR_PREFIX),
            js.is_non_null(node),
        )

    return F.get(F.filter(F.array(*(run[key] for key in OUTCOME_KEYS)), is_usable), 0)


def output_text(outcome_node: Column) -> Column:
    """Convert an outcome to the trimmed text that the target stores."""
    return strip(js.as_text(outcome_node))


def extract_extra_fields(run: Column) -> Column:
    """Serialize the run's remaining fields as a JSON object of scalars. Lists, objects and nulls become strings."""

    def serialize_entry(entry: Column) -> Column:
        needs_quoting = js.type_of(entry["value"]).isin("array", "object", "null")
        value = let(
            js.compact(entry["value"]),
            lambda text: F.when(needs_quoting, js.quote(text)).otherwise(text),
        )
        return js.serialize_member(entry["key"], value)

    return js.build_object_json(
        F.transform(js.entries(run, without=CONSUMED_KEYS), serialize_entry)
    )


def experiment_name(record: Column) -> Column:
    """Return the first non-empty string among `NAME_KEYS`, defaulting to `UNNAMED_EXPERIMENT`."""
    candidates = (empty_to_null(js.as_string(record[key])) for key in NAME_KEYS)
    return F.coalesce(*candidates, F.lit(UNNAMED_EXPERIMENT))
