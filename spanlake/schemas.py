"""The tables of the data model, and the names their columns have in the archive."""

# Sorts compare the first bytes of the first key before anything else, so the id leads.
SPAN_KEY = ["span_id", "project"]
TRACE_KEY = ["trace_id", "project"]
EXAMPLE_KEY = ["example_id", "dataset_id"]
EXPERIMENT_KEY = ["experiment_key", "dataset_id"]
DATASET_FILE_KEY = ["dataset_id", "folder"]

# `ord` is a unique position in source order. Of two rows about the same thing, the higher is the later.
TABLE_SCHEMAS = {
    "projects": "project string, metadata string",
    "spans": """
        ord bigint, project string, span_id string, trace_id string, parent_id string, name string,
        span_kind string, start_time timestamp_ltz, end_time timestamp_ltz, status_code string,
        status_message string, session_id string, model string, prompt_tokens bigint,
        completion_tokens bigint, attributes string""",
    "feedback": """
        ord bigint, project string, span_id string, annotation_name string, annotator_kind string,
        label string, score double, explanation string, annotator string, created_at timestamp_ltz""",
    "datasets": "dataset_id string, ord bigint, name string, description string, created_at timestamp_ltz",
    "examples": """
        ord bigint, dataset_id string, example_id string, input string, output string,
        metadata string, updated_at timestamp_ltz""",
    "experiments": "ord bigint, dataset_id string, listed_id string, detail string, created_at timestamp_ltz",
    "task_runs": "ord bigint, dataset_id string, experiment_key bigint, run string",
    "api_responses": """
        response_id bigint, resource string, subject string, http_status int,
        fetched_at timestamp_ltz, body string""",
    "archive_files": "path string, content string, modified_at timestamp_ltz",
    "import_ledger": """
        project string, status string, message string, trace_count bigint, evaluations_count bigint,
        human_annotations_count bigint, import_date string""",
    "target_spans": """
        span_id string, project string, end_time timestamp_ltz, status_code string, indexed_at timestamp_ltz""",
    "target_datasets": "name string, target_id string, created_at timestamp_ltz",
}

# Column name to archive key. Dots in the keys are literal.
SPAN_TEXT_KEYS = {
    "span_id": "context.span_id",
    "trace_id": "context.trace_id",
    "parent_id": "parent_id",
    "name": "name",
    "span_kind": "span_kind",
    "status_code": "status_code",
    "status_message": "status_message",
    "session_id": "session_id",
    "model": "model",
}
SPAN_TIME_KEYS = ("start_time", "end_time")
SPAN_COUNT_KEYS = ("prompt_tokens", "completion_tokens")
FEEDBACK_TEXT_KEYS = {
    "span_id": "context.span_id",
    "annotation_name": "annotation_name",
    "annotator_kind": "annotator_kind",
    "label": "result.label",
    "explanation": "result.explanation",
}
FEEDBACK_SCORE_KEY = "result.score"

# Keys that must occur somewhere in a file for it to be imported.
REQUIRED_SPAN_KEYS = ("context.span_id", "context.trace_id", "name")
REQUIRED_FEEDBACK_KEYS = ("context.span_id",)

# What can become of an archived feedback record, and all that an import counts about its losses.
FEEDBACK_OUTCOMES = ("wrong_file", "no_span", "no_name", "no_value", "usable")
LOSS_COUNT_COLUMNS = (
    "feedback_records",
    "unreadable_files",
    *FEEDBACK_OUTCOMES,
    "bad_scores",
    "lost_documents",
)
