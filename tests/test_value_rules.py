"""Tests for value-level transformation rules, using hand-computed expected results."""

import json
from datetime import UTC, datetime

from pyspark.sql import functions as F

from spanlake.functions import examples, repair, runs, text, times
from spanlake.functions import json_values as js
from spanlake.functions.binding import let
from tests.support.tables import evaluate_expression


def assert_rule_results(spark, rule, cases):
    assert dict(zip(cases, evaluate_expression(spark, rule, list(cases)))) == cases


def wrap_node_rule(rule):
    return lambda json_col: let(js.parse(json_col), rule)


def wrap_object_rule(rule):
    return lambda json_col: let(js.parse_object(json_col), rule)


def test_normalize_name_lowercases_and_replaces_separators_without_trimming(spark):
    assert_rule_results(
        spark,
        text.normalize_name,
        {
            "QA Check": "qa_check",
            "qa-check": "qa_check",
            " A.b\t": "_a.b\t",
            "QUALITÉ": "qualité",
        },
    )


def test_all_unicode_whitespace_is_treated_as_blank(spark):
    assert_rule_results(
        spark,
        text.blank_to_null,
        {"": None, text.WHITE_SPACE: None, " a ": " a ", "\u200b": "\u200b"},
    )
    assert_rule_results(
        spark, text.strip, {f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b"}
    )


def test_documents_are_normalized_to_json_array(spark):
    cases = {
        "null": None,
        '{"a": 1}': '[{"a":1}]',
        r'"{\"a\":  1}"': '[{"a":1}]',
        '[{"a":1},null,3]': '[{"a":1},3]',
        '"[]"': "[]",
        r'"\"[]\""': None,
        '"1 x"': None,
        '""': None,
        "7": None,
    }
    assert_rule_results(
        spark,
        wrap_node_rule(lambda node: repair.serialize_documents(repair.documents(node))),
        cases,
    )


def test_parameters_are_serialized_to_json_string(spark):
    cases = {
        "null": None,
        '{"a": 1}': '{"a":1}',
        r'"{\"a\":  1}"': '{"a":  1}',
        '[{"a":1},null,3]': '[{"a":1},null,3]',
        '"1 x"': '"1 x"',
        '""': '""',
        "7.10": "7.10",
    }
    assert_rule_results(
        spark,
        wrap_node_rule(
            lambda node: repair.serialize_parameters(
                node, repair.parameters_action(node)
            )
        ),
        cases,
    )


def test_attributes_needing_no_repair_are_preserved_verbatim(spark):
    cases = {
        '{ "a" : 1.50 }': '{ "a" : 1.50 }',
        '{"a": {"x.documents": 1}}': '{"a": {"x.documents": 1}}',
        '{"x.documents": {': '{"x.documents": {',
        r'{"x\u002edocuments": {}, "b": 1.50}': '{"x.documents":[{}],"b":1.50}',
        '{"x.parameters": 1, "x.parameters": 2}': '{"x.parameters":"2"}',
    }
    assert_rule_results(spark, repair.repair_attributes, cases)


def test_flattening_keeps_last_value_per_leaf_key(spark):
    def flatten_record(record):
        writes = examples.field_writes(
            js.as_text(record["id"]), {name: record[name] for name in examples.SECTIONS}
        )
        return F.transform_values(
            examples.flat_fields(writes), lambda _field, cell: cell["value"]
        )

    cases = [
        (
            {"id": "e1", "input": {"q": "a"}, "output": {"r": {"q": "b"}}},
            {"id": "e1", "q": "b"},
        ),
        ({"input": {"z": {"k": 1}, "a": {"k": 2}}}, {"k": "2"}),
        ({"metadata": {"k": None}, "input": {"k": 1}}, {"k": None}),
        ({"id": "e2", "metadata": {"id": "m", "created_at": {"x": 1}}}, {"id": "m"}),
        (
            {"input": "hi", "output": None, "metadata": {}},
            {"input": "hi", "output": None},
        ),
        (
            {"input": {"l": [{"created_at": 1}], "s": '{"k":9}'}},
            {"l": '[{"created_at":1}]', "s": '{"k":9}'},
        ),
        ({"id": ""}, {}),
    ]
    assert_rule_results(
        spark,
        wrap_object_rule(flatten_record),
        {json.dumps(record): list(fields.items()) for record, fields in cases},
    )


def test_output_uses_first_valid_outcome_field(spark):
    cases = {
        r'{"output": " hi\n"}': "hi",
        '{"output": "<generator object f>", "answer": "x"}': "x",
        '{"output": " <generator object f>"}': "<generator object f>",
        '{"result": "b", "output": "a"}': "a",
        '{"output": {}}': "{}",
        '{"output": null, "response": 0}': "0",
        '{"output": false}': "False",
        '{"output": "  "}': None,
    }
    assert_rule_results(
        spark,
        wrap_object_rule(lambda run: let(runs.extract_outcome(run), runs.output_text)),
        cases,
    )


def test_extra_run_fields_are_converted_to_scalars(spark):
    run_json = '{"id": "r", "output": "a", "result": "b", "n": 2.0, "error": null, "tags": ["x"], "answer": true}'
    assert_rule_results(
        spark,
        wrap_object_rule(runs.extract_extra_fields),
        {run_json: r'{"n":2.0,"error":"null","tags":"[\"x\"]","answer":true}'},
    )


def test_experiment_name_never_falls_back_to_id_field(spark):
    cases = {
        '{"name": "b", "project_name": "a"}': "a",
        '{"project_name": "", "name": null, "experiment_id": "c"}': "c",
        '{"id": "d", "name": 5}': "Unnamed Experiment",
    }
    assert_rule_results(spark, wrap_object_rule(runs.experiment_name), cases)


def test_parse_time_accepts_epoch_millis_or_iso_strings(spark):
    cases = {
        "1704067200123": datetime(2024, 1, 1, 0, 0, 0, 123000, UTC),
        "1.7040672e12": datetime(2024, 1, 1, tzinfo=UTC),
        "-1.5": datetime(1969, 12, 31, 23, 59, 59, 998500, UTC),
        '"2024-03-10"': datetime(2024, 3, 10, tzinfo=UTC),
        '"2024-03-10 02:30"': datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        '"2024-03-10T02:30:01.123456789+0130"': datetime(
            2024, 3, 10, 1, 0, 1, 123456, UTC
        ),
        **dict.fromkeys(
            [
                "1e30",
                '"2024-02-31"',
                '"2024"',
                '"1704067200123"',
                '"now"',
                "true",
                "null",
            ]
        ),
    }
    assert_rule_results(spark, wrap_node_rule(times.parse_time), cases)
