"""Row-by-row reference implementations of queries that SQL cannot express exactly. Each yields the expected rows."""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import accumulate, pairwise

from tests.support.plain_json import (
    INVALID,
    Number,
    as_object,
    as_records,
    as_string,
    as_text,
    to_compact_json,
    load,
    load_object,
    load_records,
    get_json_type,
)

SECTIONS = ("input", "output", "metadata")
SPAN_KEYS = {"context.span_id", "context.trace_id", "name"}


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def summarize_types(values):
    non_null = [value for value in values if value is not None]
    return (
        len(values),
        len(non_null),
        ",".join(sorted(set(map(get_json_type, non_null)))) or None,
    )


def is_valid_folder_name(name):
    return name not in ("", ".", "..") and "/" not in name


# Span attributes


def parse_documents(value):
    value = load(value) if isinstance(value, str) else value
    if isinstance(value, list):
        return [item for item in value if item is not None]
    return [value] if isinstance(value, dict) else None


def normalize_parameters(value):
    if value is None:
        return "missing", None
    if isinstance(value, str):
        return (
            ("quoted", to_compact_json(value))
            if load(value) is INVALID
            else ("kept", value)
        )
    return "encoded", to_compact_json(value)


def repair_attributes(attributes):
    def repair(key, value):
        if key.endswith(".documents"):
            return parse_documents(value)
        return normalize_parameters(value)[1] if key.endswith(".parameters") else value

    return {key: repair(key, value) for key, value in attributes.items()}


def explode_attributes(tables):
    return [
        (span, key, value)
        for span in tables.spans
        for key, value in load_object(span.attributes).items()
    ]


def repair_span_documents(tables):
    for span, key, value in explode_attributes(tables):
        if key.endswith(".documents"):
            docs = parse_documents(value)
            yield (
                (span.ord, key, None, None)
                if docs is None
                else (span.ord, key, to_compact_json(docs), len(docs))
            )


def repair_span_parameters(tables):
    for span, key, value in explode_attributes(tables):
        if key.endswith(".parameters"):
            yield span.ord, key, *normalize_parameters(value)


def span_attribute_profile(tables):
    for key, group in group_by(
        explode_attributes(tables), lambda item: (item[0].project, item[1])
    ).items():
        types = Counter(get_json_type(value) for *_, value in group)
        counts = (
            types[name]
            for name in ("null", "string", "number", "boolean", "array", "object")
        )
        max_length = max(
            (len(value) for *_, value in group if isinstance(value, str)), default=None
        )
        start_times = [span.start_time for span, *_ in group if span.start_time]
        yield *key, len(group), *counts, max_length, min(
            start_times, default=None
        ), max(start_times, default=None)


def top_retrieved_documents(tables):
    hits = defaultdict(lambda: defaultdict(list))
    for span in {
        (span.project, span.span_id): span
        for span in tables.spans
        if span.span_id is not None
    }.values():
        for document in (
            parse_documents(
                load_object(span.attributes).get("attributes.retrieval.documents")
            )
            or []
        ):
            if isinstance(as_object(document).get("document.id"), str):
                hits[span.project][document["document.id"]].append(
                    (span.span_id, document.get("document.score"))
                )
    for project, documents in hits.items():
        ranked = sorted(documents.items(), key=lambda item: (-len(item[1]), item[0]))
        for rank, (doc_id, doc_hits) in enumerate(ranked[:10]):
            scores = [
                float(score.text) for _, score in doc_hits if isinstance(score, Number)
            ]
            yield project, rank + 1, doc_id, len(doc_hits), len(dict(doc_hits)), (
                sum(scores) / len(scores) if scores else None
            )


# Examples


def get_field_writes(record):
    """Return the (field, path, value) writes made when flattening an example record, in order."""

    def walk(field, path, value):
        if not isinstance(value, dict):
            return [(field, path, value)]
        child_keys = (key for key in value if key not in ("created_at", "updated_at"))
        return [
            write
            for key in child_keys
            for write in walk(key, f"{path}.{key}", value[key])
        ]

    id_writes = [("id", "id", record["id"])] if record.get("id") else []
    return id_writes + [
        write
        for name in SECTIONS
        if name in record
        for write in walk(name, name, record[name])
    ]


def flat(record):
    return {field: value for field, _, value in get_field_writes(record)}


def example_record(example):
    sections = {name: load(getattr(example, name)) for name in SECTIONS}
    return {"id": example.example_id} | {
        name: value for name, value in sections.items() if value is not INVALID
    }


def flatten_examples(tables):
    for example in tables.examples:
        fields = [
            (field, *to_typed_cell(value).values())
            for field, value in flat(example_record(example)).items()
        ]
        for field in fields or [(None, None, None)]:
            yield example.ord, example.dataset_id, example.example_id, *field


def infer_column_type(values):
    if all(isinstance(value, bool) for value in values):
        return "boolean"
    if not all(isinstance(value, Number) for value in values):
        return "string"
    fits_bigint = all(
        re.fullmatch(r"-?\d+", value.text) and -(2**63) <= int(value.text) < 2**63
        for value in values
    )
    return "bigint" if fits_bigint else "double"


def write_typed_datasets(tables):
    converters = {
        "string": lambda value: to_typed_cell(value)["value"],
        "bigint": lambda value: int(value.text),
        "double": lambda value: float(value.text),
        "boolean": bool,
    }
    columns = defaultdict(dict)
    for example in tables.examples:
        for field, value in flat(example_record(example)).items():
            if value is not None:
                columns[example.dataset_id, field][example.ord] = value
    for (dataset, field), values in columns.items():
        column_type = infer_column_type(values.values())
        for example_ord, value in values.items():
            typed = (
                convert(value) if name == column_type else None
                for name, convert in converters.items()
            )
            yield dataset, example_ord, field, column_type, *typed


def flattened_example_schemas(tables):
    values = defaultdict(list)
    for example in tables.examples:
        for field, value in flat(example_record(example)).items():
            values[example.dataset_id, field].append(value)
    case_variant_counts = Counter((dataset, field.lower()) for dataset, field in values)
    for (dataset, field), field_values in values.items():
        yield dataset, field, *summarize_types(field_values), case_variant_counts[
            dataset, field.lower()
        ] > 1


def flatten_collisions(tables):
    for example in tables.examples:
        for field, writes in group_by(
            get_field_writes(example_record(example)), lambda write: write[0]
        ).items():
            *overwritten_paths, final_path = (path for _, path, _ in writes)
            if overwritten_paths:
                yield example.ord, example.dataset_id, field, len(
                    writes
                ), final_path, overwritten_paths


def example_span_lineage(tables):
    source, target = (
        {(row.project, row.span_id) for row in rows}
        for rows in (tables.spans, tables.target_spans)
    )
    links = defaultdict(list)
    for example in tables.examples:
        link = tuple(
            as_string(load_object(example.metadata).get(key))
            for key in ("project", "span_id")
        )
        if None not in link:
            links[example.dataset_id, link[0]].append(link)
    for key, group in links.items():
        in_source, in_target = (
            sum(link in spans for link in group) for spans in (source, target)
        )
        yield *key, len(group), len(set(group)), in_source, in_target, len(
            (set(group) & source) - target
        )


# Experiments and runs


def is_usable_output(value):
    return (
        bool(value.strip()) and not value.startswith("<generator object")
        if as_string(value)
        else value != ""
    )


def get_raw_run_output(run):
    candidates = (run.get(key) for key in ("output", "result", "response", "answer"))
    return next(
        (
            value
            for value in candidates
            if value is not None and is_usable_output(value)
        ),
        None,
    )


def get_run_output_text(run):
    return as_text(get_raw_run_output(run)).strip()


def get_run_metadata(run):
    excluded_keys = (
        "dataset_example_id",
        "experiment_id",
        "id",
        "output",
        "result",
        "example_id",
    )
    metadata = {key: value for key, value in run.items() if key not in excluded_keys}
    return {
        key: value if isinstance(value, str | Number | bool) else to_compact_json(value)
        for key, value in metadata.items()
    }


def is_valid_run(run, example_ids):
    return (
        as_string(run.get("dataset_example_id")) in example_ids
        and get_raw_run_output(run) is not None
    )


def get_experiment_name(experiment):
    names = (
        as_string(experiment.get(key))
        for key in ("project_name", "name", "experiment_id")
    )
    return next(filter(None, names), "Unnamed Experiment")


def index_examples_by_id(tables):
    """Index examples by dataset and example ID, keeping the last example for duplicate IDs."""
    example_index = defaultdict(dict)
    for example in tables.examples:
        if example.example_id:
            example_index[example.dataset_id][example.example_id] = example
    return example_index


def group_runs_by_experiment(tables):
    """Map each (dataset, experiment) to a pair of dicts keyed by `ord`: all runs and valid runs."""
    example_index = index_examples_by_id(tables)
    groups = defaultdict(lambda: ({}, {}))
    for row in tables.task_runs:
        all_runs, valid_runs = groups[row.dataset_id, row.experiment_key]
        all_runs[row.ord] = load_object(row.run)
        if is_valid_run(all_runs[row.ord], example_index[row.dataset_id]):
            valid_runs[row.ord] = all_runs[row.ord]
    return groups


def get_fetched_experiments(tables):
    return [
        (row, load(row.detail))
        for row in tables.experiments
        if row.listed_id and load(row.detail) is not INVALID
    ]


def normalize_experiments(tables):
    for row, detail in get_fetched_experiments(tables):
        wrapped = not isinstance(detail, dict)
        record = (
            {"id": row.listed_id, "data": detail}
            if wrapped
            else detail | {"id": detail.get("id", row.listed_id)}
        )
        yield row.ord, row.dataset_id, as_string(record["id"]), get_experiment_name(
            record
        ), wrapped, to_compact_json(record)


def convert_task_runs(tables):
    for key, (_, valid_runs) in group_runs_by_experiment(tables).items():
        for run_ord, run in valid_runs.items():
            yield run_ord, *key, run["dataset_example_id"], get_run_output_text(
                run
            ), to_compact_json(get_run_metadata(run))


def rejected_task_runs(tables):
    example_index = index_examples_by_id(tables)
    for row in tables.task_runs:
        run, example_ids = load_object(row.run), example_index[row.dataset_id]
        example_id = as_string(run.get("dataset_example_id"))
        failures = {
            "malformed": not isinstance(load(row.run), dict),
            "no_example_id": not example_id,
            "unknown_example": example_id not in example_ids,
            "no_output": get_raw_run_output(run) is None,
        }
        reason = next((name for name, failed in failures.items() if failed), None)
        id_keys = ("dataset_example_id", "example_id", "exampleId", "example", "id")
        candidate_id = next(
            (str(as_text(run[key])) for key in id_keys if key in run), None
        )
        if reason:
            relinkable = (
                reason == "no_example_id"
                and candidate_id in example_ids
                and not failures["no_output"]
            )
            yield row.ord, row.dataset_id, row.experiment_key, reason, candidate_id, relinkable


def nest_experiment_runs(tables):
    runs = group_runs_by_experiment(tables)
    for row, detail in get_fetched_experiments(tables):
        valid_runs = runs[row.dataset_id, row.ord][1].values()
        if valid_runs and isinstance(detail, dict):
            nested = [
                {
                    "example_id": run["dataset_example_id"],
                    "output": get_run_output_text(run),
                }
                for run in valid_runs
            ]
            yield row.ord, row.dataset_id, get_experiment_name(detail), len(
                nested
            ), nested


def experiment_outcomes(tables):
    runs = group_runs_by_experiment(tables)
    created = set()
    for row, detail in get_fetched_experiments(tables):
        all_runs, valid_runs = (
            runs[row.dataset_id, row.ord] if isinstance(detail, dict) else ({}, {})
        )
        name = get_experiment_name(as_object(detail))
        if valid_runs:
            outcome = (
                "already_exists" if (row.dataset_id, name) in created else "created"
            ), None
            created.add((row.dataset_id, name))
        else:
            outcome = "error", (
                "No valid task runs after conversion"
                if all_runs
                else "No task runs found"
            )
        yield row.ord, row.dataset_id, name, len(all_runs), len(valid_runs), *outcome


def experiment_accuracy(tables):
    example_index = index_examples_by_id(tables)
    for (dataset, key), (_, valid_runs) in group_runs_by_experiment(tables).items():
        grades = []
        for run in valid_runs.values():
            output = load(example_index[dataset][run["dataset_example_id"]].output)
            expected = as_string(
                output.get("answer") if isinstance(output, dict) else output
            )
            actual = get_raw_run_output(run)
            if expected is not None:
                grades.append(
                    isinstance(actual, str)
                    and actual.strip().lower() == expected.strip().lower()
                )
        if valid_runs:
            coverage = len(
                {run["dataset_example_id"] for run in valid_runs.values()}
            ) / len(example_index[dataset])
            accuracy = sum(grades) / len(grades) if grades else None
            yield dataset, key, len(valid_runs), coverage, len(grades), sum(
                grades
            ), accuracy


def experiment_output_changes(tables):
    outputs = {
        key: {
            run["dataset_example_id"]: get_run_output_text(run)
            for run in valid_runs.values()
        }
        for key, (_, valid_runs) in group_runs_by_experiment(tables).items()
        if valid_runs
    }
    for previous_key, current_key in pairwise(sorted(outputs)):
        if previous_key[0] == current_key[0]:
            old = outputs[previous_key]
            new = outputs[current_key]
            unchanged = len(old.items() & new.items())
            shared = len(old.keys() & new.keys())
            yield *current_key, previous_key[1], unchanged, shared - unchanged, len(
                new
            ) - shared, len(old) - shared


def experiment_token_cost(tables):
    traces = defaultdict(dict)
    for span in tables.spans:
        if span.span_id is not None:
            traces[span.trace_id][span.span_id] = (span.prompt_tokens or 0) + (
                span.completion_tokens or 0
            )
    for key, (all_runs, _) in group_runs_by_experiment(tables).items():
        trace_ids = {as_string(run.get("trace_id")) for run in all_runs.values()} - {
            None,
            "",
        }
        matched_traces = [
            traces[trace_id] for trace_id in trace_ids if trace_id in traces
        ]
        tokens = [count for trace in matched_traces for count in trace.values()]
        yield *key, len(all_runs), len(trace_ids), len(matched_traces), len(
            tokens
        ), sum(tokens)


def stream_experiment_progress(tables):
    example_index = index_examples_by_id(tables)
    for key, (all_runs, valid_runs) in group_runs_by_experiment(tables).items():
        covered = len({run["dataset_example_id"] for run in valid_runs.values()})
        yield *key, len(valid_runs), len(all_runs) - len(valid_runs), covered, len(
            example_index[key[0]]
        ) - covered


# API responses


def get_successful_responses(tables):
    return sorted(
        {
            row.response_id: row
            for row in tables.api_responses
            if row.http_status == 200
        }.items()
    )


def extract_feedback_fields(record, span_key="context.span_id"):
    """Return (span_id, name, kind, label, score, explanation) for a feedback record."""
    score = record.get("result.score")
    if isinstance(score, Number):
        score = float(score.text)
    else:
        score = (
            float(score)
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", as_string(score) or "")
            else None
        )
    text_fields = (
        as_text(record.get(key))
        for key in (span_key, "annotation_name", "annotator_kind", "result.label")
    )
    return *text_fields, score, as_text(record.get("result.explanation"))


def unwrap_listings(tables):
    for response_id, row in get_successful_responses(tables):
        items = load_object(row.body).get("data")
        items = (
            as_object(items).get("examples") if row.resource == "examples" else items
        )
        if row.resource != "feedback" and isinstance(items, list):
            for pos, item in enumerate(items):
                identifiers = (
                    as_string(as_object(item).get(key)) for key in ("id", "name")
                )
                yield response_id, pos, row.resource, row.subject, *identifiers, to_compact_json(
                    item
                )


def union_feedback_batches(tables):
    rows = defaultdict(list)
    projects_with_span_key = set()
    for response_id, row in get_successful_responses(tables):
        if row.resource == "feedback" and row.subject is not None:
            records = as_records(load_object(row.body).get("data")) or []
            keys = set().union(*records)
            if keys & {"context.span_id", "span_id"}:
                projects_with_span_key.add(row.subject)
            span_key = "context.span_id" if "context.span_id" in keys else "span_id"
            rows[row.subject] += [
                (response_id, *extract_feedback_fields(record, span_key))
                for record in records
            ]
    return [
        (project, seq, *row)
        for project in projects_with_span_key
        for seq, row in enumerate(rows[project])
    ]


# Archive files


def find_matching_files(tables, pattern):
    """Return the content of each file whose path matches the pattern, keyed by the regex capture groups."""
    matches = (
        (re.fullmatch(pattern, file.path), file) for file in tables.archive_files
    )
    return {match.groups(""): file.content for match, file in matches if match}


def load_project_files(tables, name):
    return {
        key[0]: load_records(text)
        for key, text in find_matching_files(
            tables, rf"projects/([^/]+)/{name}\.json"
        ).items()
    }


def load_dataset_files(tables, kind, folder_pattern="(?:([^/]+)/)?"):
    return {
        key: load_records(text)
        for key, text in find_matching_files(
            tables, rf"datasets/{folder_pattern}dataset_([^/]*)_{kind}\.json"
        ).items()
    }


def load_catalogue_records(tables):
    """Return (folder, pos, id, name) for each catalogue record, ordered by folder and position."""
    return [
        (
            folder,
            pos,
            as_text(record.get("id")),
            as_text(record.get("name")) or as_text(record.get("id")),
        )
        for (folder,), text in sorted(
            find_matching_files(tables, r"datasets/(?:([^/]+)/)?datasets\.json").items()
        )
        for pos, record in enumerate(load_records(text) or [])
    ]


def validate_archive(tables):
    catalogue_keys = {
        (folder, dataset) for folder, _, dataset, _ in load_catalogue_records(tables)
    }
    required = {
        "traces": SPAN_KEYS,
        "evaluations": {"context.span_id"},
        "annotations": {"context.span_id"},
    }
    for file in tables.archive_files:
        project_match = re.fullmatch(
            r"projects/[^/]+/(?:project_(metadata)|(traces|evaluations|annotations))\.json",
            file.path,
        )
        dataset_match = re.fullmatch(
            r"datasets/(?:([^/]+)/)?dataset_([^/]*)_(examples|experiments)\.json",
            file.path,
        )
        match = project_match or dataset_match
        is_catalogue = re.fullmatch(r"datasets/(?:[^/]+/)?datasets\.json", file.path)
        kind = (
            match[match.lastindex]
            if match
            else "catalogue" if is_catalogue else "other"
        )
        records = None if kind in ("other", "metadata") else load_records(file.content)
        status_rules = [
            ("ignored", kind == "other"),
            ("ok", kind == "metadata" and load(file.content) is not INVALID),
            ("malformed", records is None),
            ("empty", not records),
            ("missing_column", required.get(kind, set()) - set().union(*records or [])),
            (
                "uncatalogued",
                dataset_match and dataset_match.groups("")[:2] not in catalogue_keys,
            ),
        ]
        status = next((name for name, applies in status_rules if applies), "ok")
        yield file.path, kind, status, None if records is None else len(records), len(
            file.content.encode()
        )


def archive_span_columns(tables):
    for project, records in load_project_files(tables, "traces").items():
        for key in set().union(*records or []):
            repair = next(
                (
                    name
                    for name in ("documents", "parameters")
                    if key.endswith(f".{name}")
                ),
                None,
            )
            yield project, key, *summarize_types(
                [record[key] for record in records if key in record]
            ), repair


def scan_archive_feedback(tables):
    for name in ("evaluations", "annotations"):
        for project, records in load_project_files(tables, name).items():
            for pos, record in enumerate(records or []):
                fields = extract_feedback_fields(record)
                yield project, name, pos, *fields, fields[4] is None and record.get(
                    "result.score"
                ) is not None


def scan_archive_examples(tables):
    catalogue_keys = {
        (folder, dataset) for folder, _, dataset, _ in load_catalogue_records(tables)
    }
    for key, records in load_dataset_files(tables, "examples", "([^/]+)/").items():
        for pos, record in enumerate(records or []):
            sections = (
                to_compact_json(record[name]) if name in record else None
                for name in SECTIONS
            )
            yield *key, pos, as_string(
                record.get("id")
            ), *sections, key in catalogue_keys


def get_nested_runs(experiment):
    return (
        experiment["task_runs"] if isinstance(experiment.get("task_runs"), list) else []
    )


def scan_archive_task_runs(tables):
    for key, records in load_dataset_files(tables, "experiments", "([^/]+)/").items():
        for pos, record in enumerate(records or []):
            for run_pos, run in enumerate(get_nested_runs(record)):
                example_id = as_string(as_object(run).get("dataset_example_id"))
                yield *key, pos, run_pos, get_experiment_name(
                    record
                ), example_id, to_compact_json(run)
            if not get_nested_runs(record):
                yield *key, pos, -1, get_experiment_name(record), None, None


# Imports


def get_loadable_spans(tables):
    """Return each project's span records, or an empty list if its traces file cannot be imported."""
    files = load_project_files(tables, "traces")
    return {
        project: records if SPAN_KEYS <= set().union(*records or []) else []
        for project, records in files.items()
    }


def get_attempted_projects(tables):
    imported = {row.project for row in tables.import_ledger if row.status == "imported"}
    return {
        project: records
        for project, records in get_loadable_spans(tables).items()
        if project not in imported
    }


def get_import_outcome(records):
    if not records:
        return "skipped", "No traces found", 0
    return "imported", f"Imported {len(records)} traces", len(records)


def count_feedback_names_per_span(feedback):
    """Count the evaluation and annotation names loaded per span, given ordered `extract_feedback_fields` rows."""
    labels, scored = {}, set()
    for span, name, kind, label, score, *_ in feedback:
        if span is not None and name:
            key = kind == "HUMAN", span, re.sub("[ -]", "_", name.lower())
            if label is not None:
                labels[key] = label
            if score is not None:
                scored.add(key)
    loaded = scored | {
        key for key, label in labels.items() if label.strip() or not key[0]
    }
    return [
        Counter(span for is_human, span, _ in loaded if is_human == human_flag)
        for human_flag in (False, True)
    ]


def pivot_feedback(feedback):
    """Pivot ordered `extract_feedback_fields` rows into the value written to the target for each (span, column)."""
    cells, notes = {}, defaultdict(list)
    for span, name, kind, label, score, explanation in feedback:
        if span is None or not name:
            continue
        values = {"label": label, "score": score}
        if kind == "HUMAN" and explanation is not None:
            notes[span].append(explanation)
        if kind != "HUMAN" and (label, score) != (None, None):
            values["explanation"] = explanation or None
        column = ("annotation." if kind == "HUMAN" else "eval.") + re.sub(
            "[ -]", "_", name.lower()
        )
        cells |= {
            (span, f"{column}.{field}"): value
            for field, value in values.items()
            if value is not None
        }
    cells = {
        key: value
        for key, value in cells.items()
        if key[1].startswith("eval.") or str(value).strip()
    }
    joined_notes = {
        span: " | ".join(notes[span])
        for span, column in cells
        if column.startswith("annotation.")
    }
    return cells | {
        (span, "annotation.notes"): text
        for span, text in joined_notes.items()
        if text.strip()
    }


def import_held_annotations(tables):
    annotations = load_project_files(tables, "annotations")
    for project, records in get_attempted_projects(tables).items():
        start_times = {
            as_text(record.get("context.span_id")): parse_timestamp(
                record.get("start_time")
            )
            for record in records
        }
        annotation_rows = map(
            extract_feedback_fields, records and annotations.get(project) or []
        )
        for (span, column), value in pivot_feedback(
            row for row in annotation_rows if row[2] == "HUMAN"
        ).items():
            is_expired = start_times.get(span) and start_times[span] < datetime(
                2024, 1, 15, tzinfo=UTC
            )
            outcome = (
                "pending"
                if span not in start_times
                else "expired" if is_expired else "loaded"
            )
            yield project, span, column, *(
                (value, None) if isinstance(value, str) else (None, value)
            ), outcome


def import_traces(tables):
    """Return the updated import ledger, excluding its date columns."""
    ledger = {
        row.project: (
            row.status,
            row.message,
            row.trace_count,
            row.evaluations_count,
            row.human_annotations_count,
        )
        for row in tables.import_ledger
    }
    evaluations = load_project_files(tables, "evaluations")
    annotations = load_project_files(tables, "annotations")
    for project, records in get_attempted_projects(tables).items():
        evaluated = count_feedback_names_per_span(
            map(extract_feedback_fields, records and evaluations.get(project) or [])
        )[0]
        annotated = count_feedback_names_per_span(
            map(extract_feedback_fields, annotations.get(project) or [])
        )[1]
        span_ids = {as_text(record.get("context.span_id")) for record in records}
        ledger[project] = (
            *get_import_outcome(records),
            len(evaluated) or None,
            len(span_ids & set(annotated)) or None,
        )
    return [(project, *row) for project, row in ledger.items()]


def audit_trace_import(tables):
    files = {
        is_human: load_project_files(tables, name)
        for is_human, name in ((False, "evaluations"), (True, "annotations"))
    }
    for project, records in get_attempted_projects(tables).items():
        span_ids = {as_text(record.get("context.span_id")) for record in records} - {
            None
        }
        outcome_counts, invalid_scores = Counter(), 0
        for is_human, record in (
            (is_human, record)
            for is_human in files
            for record in files[is_human].get(project) or []
        ):
            span, name, kind, label, score, _ = extract_feedback_fields(record)
            conditions = [
                (kind == "HUMAN") != is_human,
                span not in span_ids,
                not name,
                (label, score) == (None, None),
                True,
            ]
            outcome_counts[conditions.index(True)] += 1
            invalid_scores += score is None and record.get("result.score") is not None
        unreadable_files = sum(
            project_files.get(project, []) is None for project_files in files.values()
        )
        documents = (
            value
            for record in records
            for key, value in record.items()
            if key.endswith(".documents")
        )
        invalid_docs = sum(
            value is not None and parse_documents(value) is None for value in documents
        )
        if records:
            yield project, outcome_counts.total(), unreadable_files, *(
                outcome_counts[i] for i in range(5)
            ), invalid_scores, invalid_docs


def load_spans(tables):
    evaluations = load_project_files(tables, "evaluations")
    for project, records in get_attempted_projects(tables).items():
        cells = pivot_feedback(
            row
            for row in map(extract_feedback_fields, evaluations.get(project) or [])
            if row[2] != "HUMAN"
        )
        for pos, span in enumerate(
            as_text(record.get("context.span_id")) for record in records
        ):
            for column, value in [
                (key[1], value) for key, value in cells.items() if key[0] == span
            ] or [(None, None)]:
                yield project, pos, span, column, *(
                    (value, None) if isinstance(value, str) else (None, value)
                )


def write_typed_projects(tables):
    files = {
        is_human: load_project_files(tables, name)
        for is_human, name in ((False, "evaluations"), (True, "annotations"))
    }
    for project, records in get_loadable_spans(tables).items():
        feedback = (
            (is_human, extract_feedback_fields(record))
            for is_human in files
            for record in files[is_human].get(project) or []
        )
        pivoted = pivot_feedback(
            fields
            for is_human, fields in feedback
            if (fields[2] == "HUMAN") == is_human
        )
        has_status = any("status" in record for record in records)
        cells = []
        for pos, record in enumerate(records):
            row = repair_attributes(record) | {
                key: parse_timestamp(record[key])
                for key in ("start_time", "end_time")
                if key in record
            }
            row |= {} if has_status else {"status": record.get("status_code")}
            row |= {
                key[1]: value
                for key, value in pivoted.items()
                if key[0] == as_text(record.get("context.span_id"))
            }
            cells += [
                (pos, column, value)
                for column, value in row.items()
                if value is not None
            ]
        for column, column_cells in group_by(cells, lambda cell: cell[1]).items():
            values = [value for *_, value in column_cells]
            column_type = {float: "double", datetime: "timestamp"}.get(
                type(values[0])
            ) or infer_column_type(values)
            for pos, _, value in column_cells:
                if column_type == "string":
                    value = to_typed_cell(value)["value"]
                elif isinstance(value, Number):
                    value = (
                        int(value.text)
                        if column_type == "bigint"
                        else float(value.text)
                    )
                data_types = ("string", "bigint", "double", "boolean", "timestamp")
                yield project, pos, column, column_type, *(
                    value if dtype == column_type else None for dtype in data_types
                )


def parse_timestamp(value):
    if isinstance(value, Number):
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
            milliseconds=int(value.text)
        )
    try:
        timestamp = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def import_traces_restart(tables):
    for project, records in get_attempted_projects(tables).items():
        status_key = (
            "status" if any("status" in record for record in records) else "status_code"
        )
        for pos, record in enumerate(records):
            text_fields = (
                as_text(record.get(key))
                for key in ("context.span_id", "context.trace_id", "name", status_key)
            )
            yield project, pos, *text_fields, parse_timestamp(
                record.get("start_time")
            ), parse_timestamp(record.get("end_time"))


def to_typed_cell(value):
    return {
        "value_type": get_json_type(value),
        "value": (
            value if value is None or isinstance(value, str) else to_compact_json(value)
        ),
    }


def parse_count(value):
    return (
        int(float(value.text))
        if isinstance(value, Number) and float(value.text).is_integer()
        else None
    )


def scan_spans(tables):
    text_keys = [
        "context.span_id",
        "context.trace_id",
        "parent_id",
        "name",
        "span_kind",
    ]
    text_keys += ["status_code", "status_message", "session_id", "model"]
    converters = {
        "start_time": parse_timestamp,
        "end_time": parse_timestamp,
        "prompt_tokens": parse_count,
        "completion_tokens": parse_count,
    }
    for project, records in get_loadable_spans(tables).items():
        status_key = (
            "status" if any("status" in record for record in records) else "status_code"
        )
        for pos, record in enumerate(records):
            text_fields = {
                key: as_text(record.get(key)) for key in (*text_keys, "status")
            }
            typed_fields = {
                key: convert(record.get(key)) for key, convert in converters.items()
            }
            extracted_keys = {
                *text_fields,
                *(
                    key
                    for key in typed_fields
                    if typed_fields[key] is not None or record.get(key) is None
                ),
            }
            attributes = [
                {"key": key, "value": to_typed_cell(value)}
                for key, value in repair_attributes(record).items()
                if key not in extracted_keys
            ]
            yield project, pos, *(
                text_fields[key] for key in (*text_keys, status_key)
            ), *typed_fields.values(), attributes


def stream_import_archive(tables):
    for project, records in get_loadable_spans(tables).items():
        trace_ids = {as_text(record.get("context.trace_id")) for record in records} - {
            None
        }
        yield project, *get_import_outcome(records), len(trace_ids)


def import_datasets(tables):
    examples = load_dataset_files(tables, "examples")
    experiments = load_dataset_files(tables, "experiments")
    existing_names = {row.name for row in tables.target_datasets}
    for folder, pos, dataset, name in load_catalogue_records(tables):
        key = folder, dataset
        if not examples.get(key):
            outcome = (
                "error",
                (
                    "No examples in dataset"
                    if key in examples
                    else "Examples file not found"
                ),
                0,
                0,
                0,
            )
        elif name in existing_names:
            outcome = (
                "already_exists",
                "Dataset name already exists (experiments skipped - need dataset_id)",
                0,
                0,
                0,
            )
        else:
            existing_names.add(name)
            example_ids = {as_string(record.get("id")) for record in examples[key]} - {
                None,
                "",
            }
            experiment_records = experiments.get(key) or []
            names = [
                get_experiment_name(record)
                for record in experiment_records
                if any(
                    is_valid_run(as_object(run), example_ids)
                    for run in get_nested_runs(record)
                )
            ]
            outcome = (
                "created",
                None,
                len(set(names)),
                len(names) - len(set(names)),
                len(experiment_records) - len(names),
            )
        yield folder, pos, dataset, name, *outcome


def admit_datasets(tables):
    examples = load_dataset_files(tables, "examples")
    for row in import_datasets(tables):
        records = examples.get((row[0], row[2]))
        yield *row[:6], None if records is None else len(records)


def load_experiments(tables):
    examples = load_dataset_files(tables, "examples")
    experiments = load_dataset_files(tables, "experiments")
    for folder, _, dataset, name, *_ in (
        row for row in import_datasets(tables) if row[4] == "created"
    ):
        example_ids, loaded = {
            as_string(record.get("id")) for record in examples[folder, dataset]
        } - {None, ""}, {}
        for record in experiments.get((folder, dataset)) or []:
            valid_runs = [
                (pos, run)
                for pos, run in enumerate(get_nested_runs(record))
                if is_valid_run(as_object(run), example_ids)
            ]
            loaded[get_experiment_name(record)] = (
                loaded.get(get_experiment_name(record)) or valid_runs
            )
        for experiment, valid_runs in loaded.items():
            for pos, run in valid_runs:
                yield name, experiment, pos, run[
                    "dataset_example_id"
                ], get_run_output_text(run), to_compact_json(get_run_metadata(run))


def import_datasets_restart(tables):
    examples = load_dataset_files(tables, "examples")
    for folder, _, dataset, name, status, *_ in import_datasets(tables):
        for pos, record in enumerate(
            examples[folder, dataset] if status == "created" else []
        ):
            yield name, pos, as_text(record.get("id")), len(flat(record))


def import_all(tables):
    datasets = list(import_datasets(tables))
    statuses = Counter(row[4] for row in datasets)
    totals = {"total_datasets": len(datasets)}
    status_by_suffix = {
        "created": "created",
        "existing": "already_exists",
        "errors": "error",
    }
    for offset, (suffix, status) in enumerate(status_by_suffix.items()):
        totals[f"datasets_{suffix}"] = statuses[status]
        totals[f"total_experiments_{suffix}"] = sum(row[6 + offset] for row in datasets)
    for metric in totals.items():
        yield "datasets-experiments", *metric, statuses["error"] < len(datasets)
    project_statuses = Counter(row[1] for row in import_traces(tables))
    successful = project_statuses["imported"] + project_statuses["skipped"]
    for metric, value in (
        ("processed", project_statuses.total()),
        ("imported", project_statuses["imported"]),
        ("successful", successful),
    ):
        yield "traces", f"projects_{metric}", value, successful > 0


# Exports and migrations


def export_datasets(tables):
    example_counts = Counter(row.dataset_id for row in tables.examples)
    experiment_counts = Counter(
        row.dataset_id for row, _ in get_fetched_experiments(tables)
    )
    for row in tables.datasets:
        outcome = (
            ("error", 0, 0)
            if "/" in row.dataset_id
            else (
                "success",
                example_counts[row.dataset_id],
                experiment_counts[row.dataset_id],
            )
        )
        yield row.dataset_id, row.name or row.dataset_id, *outcome


def get_exported_spans(tables):
    valid_projects = {
        row.project for row in tables.projects if is_valid_folder_name(row.project)
    }
    return [span for span in tables.spans if span.project in valid_projects]


def get_exported_feedback(tables):
    exported_keys = {
        (span.project, span.span_id)
        for span in get_exported_spans(tables)
        if span.span_id is not None
    }
    return [
        row for row in tables.feedback if (row.project, row.span_id) in exported_keys
    ]


def export_all(tables):
    datasets = list(export_datasets(tables))
    yield "datasets-experiments", "datasets", len(datasets), True
    yield "datasets-experiments", "examples", sum(row[3] for row in datasets), True
    yield "datasets-experiments", "experiments", sum(row[4] for row in datasets), True
    counts_by_is_human = Counter(
        row.annotator_kind == "HUMAN" for row in get_exported_feedback(tables)
    )
    totals = {
        "projects": sum(is_valid_folder_name(row.project) for row in tables.projects),
        "traces": len(
            {
                (span.project, span.trace_id)
                for span in get_exported_spans(tables)
                if span.trace_id is not None
            }
        ),
        "annotations": counts_by_is_human[True],
        "evaluations": counts_by_is_human[False],
    }
    for metric in totals.items():
        yield "traces", *metric, bool(tables.projects)


def finite_or_none(score):
    return score if score is not None and math.isfinite(score) else None


def truncate_to_milliseconds(timestamp):
    return timestamp and timestamp.replace(
        microsecond=timestamp.microsecond // 1000 * 1000
    )


def migrate_traces(tables):
    feedback = group_by(tables.feedback, lambda row: row.project)
    for project, spans in group_by(
        get_exported_spans(tables), lambda span: span.project
    ).items():
        evaluated, annotated = count_feedback_names_per_span(
            (
                row.span_id,
                row.annotation_name,
                row.annotator_kind,
                row.label,
                finite_or_none(row.score),
            )
            for row in feedback[project]
        )
        for pos, span in enumerate(spans):
            columns = (
                span.span_id,
                span.trace_id,
                span.parent_id,
                span.name,
                span.status_code,
            )
            name_counts = evaluated[span.span_id], annotated[span.span_id]
            yield project, pos, *columns, truncate_to_milliseconds(
                span.start_time
            ), *name_counts


def verify_migration(tables):
    migrated = {span.project for span in get_exported_spans(tables)}
    feedback = group_by(tables.feedback, lambda row: row.project)
    for project, spans in group_by(tables.spans, lambda span: span.project).items():
        span_id_counts = Counter(span.span_id for span in spans)
        cells = pivot_feedback(
            (
                row.span_id,
                row.annotation_name,
                row.annotator_kind,
                row.label,
                finite_or_none(row.score),
                row.explanation,
            )
            for row in feedback[project]
            if row.span_id in span_id_counts
        )
        totals = len(spans), sum(
            span_id_counts[span] if column.startswith("eval.") else 1
            for span, column in cells
        )
        counts = [
            (total, total, 0, 0) if project in migrated else (total, 0, total, 0)
            for total in totals
        ]
        yield project, *counts[0], *counts[1], (
            "intact" if project in migrated else "excluded"
        )


def migrate_datasets(tables):
    example_counts = Counter(row.dataset_id for row in tables.examples)
    created = group_by(
        (row for row in experiment_outcomes(tables) if row[5] == "created"),
        lambda row: row[1],
    )
    existing_names = {row.name for row in tables.target_datasets}
    for row in sorted(tables.datasets, key=lambda row: (row.ord, row.dataset_id)):
        name, experiments = row.name or row.dataset_id, created[row.dataset_id]
        if (
            "/" not in row.dataset_id
            and example_counts[row.dataset_id]
            and name not in existing_names
        ):
            existing_names.add(name)
            run_count = sum(experiment[4] for experiment in experiments)
            yield row.dataset_id, name, example_counts[row.dataset_id], len(
                experiments
            ), run_count


def audit_dataset_migration(tables):
    exported = {row.dataset_id for row in tables.datasets if "/" not in row.dataset_id}
    non_empty = {row.dataset_id for row in tables.examples}
    created = {row[0] for row in migrate_datasets(tables)}
    statuses = {(row[1], row[0]): row[5] for row in experiment_outcomes(tables)}
    valid_run_ords = {row[0] for row in convert_task_runs(tables)}

    def classify(entity, dataset, status="created", is_valid=True):
        outcome_rules = {
            "dataset_not_exported": dataset not in exported,
            "dataset_empty": dataset not in non_empty,
            "dataset_exists": dataset not in created,
            "experiment_not_exported": status is None,
            "rejected": status == "error" or not is_valid,
            "experiment_exists": status == "already_exists",
        }
        return (
            dataset,
            entity,
            next(
                (outcome for outcome, applies in outcome_rules.items() if applies),
                "intact",
            ),
        )

    counts = Counter(classify("example", row.dataset_id) for row in tables.examples)
    for row in tables.experiments:
        counts[
            classify(
                "experiment", row.dataset_id, statuses.get((row.dataset_id, row.ord))
            )
        ] += 1
    for row in tables.task_runs:
        status = statuses.get((row.dataset_id, row.experiment_key))
        counts[classify("run", row.dataset_id, status, row.ord in valid_run_ords)] += 1
    return [(*key, row_count) for key, row_count in counts.items()]


# Models


def fit_isotonic_regression(pair_counts, positive_counts):
    """Fit an isotonic regression with the max-min formula, independently of the pool adjacent violators algorithm."""
    cum_weights = [0, *accumulate(pair_counts)]
    cum_positives = [0, *accumulate(positive_counts)]
    return [
        max(
            min(
                (cum_positives[end] - cum_positives[start])
                / (cum_weights[end] - cum_weights[start])
                for end in range(i + 1, len(cum_positives))
            )
            for start in range(i + 1)
        )
        for i in range(len(pair_counts))
    ]


def get_scores_and_verdicts(tables):
    scores, verdicts = {}, {}
    for row in tables.feedback:
        if (
            row.span_id is not None
            and (row.annotation_name or "").lower() == "correctness"
        ):
            if row.annotator_kind != "HUMAN" and finite_or_none(row.score) is not None:
                scores[row.project, row.span_id] = row.score
            if row.annotator_kind == "HUMAN" and row.label in ("correct", "incorrect"):
                verdicts[row.project, row.span_id] = int(row.label == "correct")
    return scores, verdicts


def calibrate_judge_scores(tables):
    scores, verdicts = get_scores_and_verdicts(tables)
    for project, spans in group_by(
        scores.keys() & verdicts.keys(), lambda key: key[0]
    ).items():
        points = sorted(group_by(spans, scores.get).items())
        pair_counts = [len(group) for _, group in points]
        positive_counts = [sum(map(verdicts.get, group)) for _, group in points]
        for (score, _), *columns in zip(
            points,
            pair_counts,
            positive_counts,
            fit_isotonic_regression(pair_counts, positive_counts),
        ):
            yield project, score, *columns
