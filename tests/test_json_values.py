"""Tests comparing the JSON column expressions with Python's JSON parser. The corrupted inputs are synthetic."""

import json
import random
import time

import pytest
from pyspark.sql import functions as F

from spanlake.functions import json_values as js
from spanlake.functions import large_json, repair
from spanlake.functions.binding import let
from spanlake.functions.examples import field_writes, flat_fields
from tests.support import plain_json
from tests.support.tables import evaluate_expression

LITERALS = ["1", "1.50", "-0", "1e3", "1E+2", "true", "false", "null"]
STRINGS = [
    '"a"',
    '"|"',
    '"1|"',
    '""',
    '"🙂"',
    r'"\ud83d\ude43"',
    r'"\\uD83D\\uDE42"',
    r'"\\🙂"',
    r'"\"🙂\n"',
    r'"{\"a\":1}"',
    '"a:b,"',
    r'"\/\u00e9"',
]
CORRUPTION_TOKENS = [
    "",
    ",",
    "]",
    "}",
    "[",
    "{",
    ":",
    '"',
    "\\",
    "x",
    "1",
    " ",
    "'",
    "NaN",
    "null",
    ",null]}",
    "\t",
    "\ufeff",
    "/**/",
]


def generate_random_json(rng, depth=0):
    space = rng.choice(["", " ", "\n"])
    type_sample = rng.random()
    if type_sample < 0.4 or depth > 3:
        return rng.choice(LITERALS + STRINGS)
    values = [generate_random_json(rng, depth + 1) for _ in range(rng.randrange(4))]
    if type_sample < 0.7:
        return "[" + space + f"{space},".join(values) + "]"
    members = (
        f"{space}{key}{space}:{value}"
        for key, value in zip(rng.sample(STRINGS, 4), values)
    )
    return "{" + ",".join(members) + space + "}"


def corrupt_text(rng, text):
    for _ in range(rng.randrange(3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(CORRUPTION_TOKENS)
            + text[pos + rng.choice([0, 0, 1, 1, 99]) :]
        )
    return text


def test_validation_and_compact_output_match_strict_parser(spark):
    rng = random.Random(3)
    values = {
        text: plain_json.load(text)
        for text in (corrupt_text(rng, generate_random_json(rng)) for _ in range(8000))
    }
    expected = {
        text: None if value is plain_json.INVALID else plain_json.to_compact_json(value)
        for text, value in values.items()
    }
    # Skip unpaired surrogates: they have no UTF-8 encoding, so a string column cannot store them.
    texts = [
        text
        for text, compact_json in expected.items()
        if not any("\ud800" <= char <= "\udfff" for char in compact_json or "")
    ]

    def build_parse_results(text):
        return F.struct(
            let(js.parse(text), js.compact),
            js.parse_object(text).isNotNull(),
            js.parse_records(text).isNotNull(),
        )

    for text, actual in zip(
        texts, evaluate_expression(spark, build_parse_results, texts)
    ):
        value = values[text]
        assert tuple(actual.values()) == (
            expected[text],
            isinstance(value, dict),
            plain_json.as_records(value) is not None,
        ), text


def test_is_plain_object_accepts_only_valid_objects_without_excluded_keys(spark):
    rng = random.Random(5)
    texts = [corrupt_text(rng, generate_random_json(rng)) for _ in range(8000)] + [
        r'{"\u0061":1}',
        '{"b":1,}',
        '{"b":[1,]}',
    ]
    results = evaluate_expression(
        spark, lambda text: js.is_plain_object(text, ["a", "1|", "🙂"]), texts
    )
    values = [
        plain_json.load(text) for text, is_plain in zip(texts, results) if is_plain
    ]
    assert sum(map(bool, values)) > 50
    assert all(
        isinstance(value, dict) and not {"a", "1|", "🙂"} & set(value)
        for value in values
    )


def test_repaired_document_list_matches_split_and_reserialized_list(spark):
    def repair_both_ways(node):
        repaired = repair.repair_cell(F.lit(repair.DOCUMENTS_SUFFIX), node)["value"]
        return F.array(repaired, repair.serialize_documents(repair.documents(node)))

    rng = random.Random(6)
    texts = [generate_random_json(rng) for _ in range(4000)] + [
        r'["\ud83d", "\u001f"]',
        "[" * 1100 + r'"\/"' + "]" * 1100,
    ]
    results = evaluate_expression(
        spark, lambda text: let(js.parse(text), repair_both_ways), texts
    )
    assert [repaired for repaired, _ in results] == [
        reserialized for _, reserialized in results
    ]


def test_rejects_malformed_json_accepted_by_lenient_parsers(spark):
    texts = [
        None,
        "",
        " ",
        "1 x",
        "{} {}",
        "[1,]",
        "{1:2}",
        "'a'",
        "NaN",
        "-Infinity",
        "01",
        "1.",
        "+1",
        "1,2",
        '"\\1',
        '"\t"',
        '1],"fenced":[null,2',
        "\u00a01",
    ]
    assert evaluate_expression(spark, js.is_valid, texts) == [False] * len(texts)


@pytest.mark.parametrize(
    ("view", "expected"),
    [
        (
            js.type_of,
            [
                "string",
                "string",
                "number",
                "number",
                "boolean",
                "null",
                "array",
                "object",
                None,
            ],
        ),
        (js.as_string, ["{}", "7", None, None, None, None, None, None, None]),
        (js.as_integer, [None, None, 7, None, None, None, None, None, None]),
        (
            js.as_text,
            ["{}", "7", "7.0", "-1.50", "False", None, '[1e3,"é"]', "{}", None],
        ),
        (js.is_non_null, [True, True, True, True, True, False, True, True, False]),
    ],
)
def test_accessors_distinguish_json_types_and_missing_keys(spark, view, expected):
    values = ['"{}"', '"7"', "7.0", "-1.50", "false", "null", r'[1e3, "\u00e9"]', "{ }"]
    texts = [*(f'{{"k": {value}}}' for value in values), '{"K": 1}']
    assert (
        evaluate_expression(
            spark, lambda text: let(js.parse_object(text)["k"], view), texts
        )
        == expected
    )


def test_long_and_deeply_nested_values_round_trip(spark):
    texts = [
        json.dumps({"k": 'x"\\' * 300_000}, separators=(",", ":")),
        json.dumps("y" * 21_000_000),
        json.dumps({"k" * 60_000: 1}, separators=(",", ":")),
        *("[" * depth + "]" * depth for depth in (900, *range(995, 1003), 20_000)),
    ]
    assert all(
        evaluate_expression(
            spark, lambda text: let(js.parse(text), js.compact) == text, texts
        )
    )
    element_lengths = evaluate_expression(
        spark,
        lambda text: F.length(let(js.parse(text), js.elements)[0]),
        [f"[{texts[1]}]"],
    )
    assert element_lengths == [21_000_001]


def test_validates_and_parses_values_exceeding_parser_limits(spark):
    rng = random.Random(4)
    deep_array = "[" * 1001 + "]" * 1001
    fragments = {corrupt_text(rng, generate_random_json(rng)) for _ in range(500)} | {
        "1}]",
        '1,"k":2',
        '"\\x"',
        '"\t"',
    }
    values = {
        text: plain_json.load(text)
        for text in (f'[ {{"deep": 0, "v":{text}}}, {{}}]' for text in fragments)
    }
    expected = {
        text: None if value is plain_json.INVALID else plain_json.to_compact_json(value)
        for text, value in values.items()
    }
    texts = [
        text
        for text, compact_json in expected.items()
        if not any("\ud800" <= char <= "\udfff" for char in compact_json or "")
    ]

    def build_parse_results(text):
        deep_json = F.replace(text, F.lit('"deep": 0'), F.lit(f'"deep": {deep_array}'))
        compacted = F.replace(
            let(js.parse(deep_json), js.compact), F.lit(deep_array), F.lit("0")
        )
        return F.array(compacted, let(js.parse_records(deep_json)[0]["v"], js.compact))

    for text, actual in zip(
        texts, evaluate_expression(spark, build_parse_results, texts)
    ):
        records = plain_json.as_records(values[text])
        assert actual == [
            expected[text],
            records and plain_json.to_compact_json(records[0]["v"]),
        ], text


def test_rejects_truncated_json_with_many_escaped_quotes_in_one_pass(spark):
    assert evaluate_expression(spark, js.is_valid, ['{"k":"' + '\\"a' * 500_000]) == [
        False
    ]


def test_duplicate_key_keeps_last_value_regardless_of_depth_or_key_length(spark):
    sibling_members = [f'"z":{"[" * depth}{"]" * depth}' for depth in (10, 1100)] + [
        f'"{"z" * 60_000}":0,"{"z" * 60_000}":3'
    ]
    texts = [
        f'{{"a":1,"":{{"lost":0}},"a":2,"":":",{sibling}}}'
        for sibling in sibling_members
    ]

    def extract_values(text):
        fields = flat_fields(field_writes(F.lit(""), {"input": js.parse(text)}))
        parsed = F.transform(F.map_values(js.parse_object(text)), js.as_text)
        return F.array(F.map_values(fields)["value"], parsed)

    last_values = ["[" * 10 + "]" * 10, "[" * 1100 + "]" * 1100, "3"]
    assert evaluate_expression(spark, extract_values, texts) == [
        [[":", "2", last], ["2", ":", last]] for last in last_values
    ]


def test_deeply_nested_record_parses_in_linear_time_without_affecting_other_nodes(
    spark,
):
    shallow_records = [
        json.dumps({"id": i, "a": {"b": ["é]", "\\"]}}) for i in range(40_000)
    ]

    def run_timed_parse(depth):
        text = (
            "["
            + ",".join(
                [
                    *shallow_records[:-9],
                    f'{{"a":{"[" * depth}{"]" * depth}}}',
                    *shallow_records[-9:],
                ]
            )
            + "]"
        )

        def parse_top_level_and_nested(text):
            nested = js.parse_object(F.concat(F.lit('{"data":'), text, F.lit("}")))[
                "data"
            ]
            nodes = F.transform(
                F.concat(js.parse_records(text), let(nested, js.records)),
                lambda record: record["a"],
            )
            return let(
                nodes,
                lambda node_array: F.struct(
                    F.size(node_array), F.array_distinct(node_array)
                ),
            )

        start_time = time.perf_counter()
        return (
            tuple(
                evaluate_expression(spark, parse_top_level_and_nested, [text])[
                    0
                ].values()
            ),
            time.perf_counter() - start_time,
        )

    runs = {depth: [run_timed_parse(depth) for _ in range(2)] for depth in (1100, 10)}
    shallow_node = '{"b":["|é]","|\\\\"]}'
    deep_node = "[" + large_json.ESCAPE_MARKER + "[" * 1099 + "]" * 1100
    assert runs[10][0][0] == (80_002, [shallow_node, "[" * 10 + "]" * 10])
    assert runs[1100][0][0] == (80_002, [shallow_node, deep_node])
    assert min(seconds for _, seconds in runs[1100]) < 4 * max(
        seconds for _, seconds in runs[10]
    )


def test_flattens_objects_at_any_depth_and_preserves_arrays(spark):
    def nest_in_objects(depth, inner):
        return '{"k":' * depth + inner + "}" * depth

    def get_flattened_values(text):
        return F.map_values(
            flat_fields(field_writes(F.lit(""), {"input": js.parse(text)}))
        )["value"]

    arrays_by_depth = {
        depth: f"""[{nest_in_objects(depth, '"]"')},"\\""]"""
        for depth in (3, *range(986, 997), 2500)
    }
    template = '{"a":2,"list":%s,"created_at":{"a":3},"z":{"z":[]}}'
    texts = [
        f'{{"a":1,"b":{nest_in_objects(depth, template % array_json)},"y":"é"}}'
        for depth, array_json in arrays_by_depth.items()
    ]
    assert evaluate_expression(spark, get_flattened_values, texts) == [
        ["2", array_json, "é", "[]"] for array_json in arrays_by_depth.values()
    ]
