"""Helpers for building test archive records and inspecting the resulting rows."""


def span(span_id, **extra_fields):
    return {
        "context.span_id": span_id,
        "context.trace_id": "t",
        "name": "chat",
        **extra_fields,
    }


def make_feedback_record(span_id, name, kind, label=None, score=None, explanation=None):
    base_fields = {
        "context.span_id": span_id,
        "annotation_name": name,
        "annotator_kind": kind,
    }
    return base_fields | {
        "result.label": label,
        "result.score": score,
        "result.explanation": explanation,
    }


def to_non_null_dicts(df):
    """Collect a DataFrame as a list of dicts, omitting null values."""
    rows = df.toArrow().to_pylist(maps_as_pydicts="strict")
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
