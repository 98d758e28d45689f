"""Test secret detection and redaction. All credentials in this file are fake."""

import math
import os
import random
import string
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spanlake.llm import queries
from spanlake.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    generate_labelled_samples,
    redact_secrets,
)
from tests.llm import brute_force
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df

HEX_DIGEST = "9f86d081884c7d659a2feaa0c55ad015"
UNPREFIXED_KEY = "q7Zk2VxN9bLw4RtY8mPc3HsD"


@pytest.fixture(scope="module")
def scanner(spark, sample):
    return SecretScanner.train(
        generate_labelled_samples(queries.read_table(spark, sample.folder))
    )


def test_query_detects_patterns_without_flagging_prose(spark, sample, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = brute_force.find_pattern_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(span[0] for span in spans)
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                brute_force.sha256(serialized),
                serialized,
            )
        )
    assert sorted(
        map(tuple, queries.secret_spans(spark, sample.folder).collect())
    ) == sorted(expected)


def test_assignment_span_includes_keyword_but_only_value_is_redacted(
    spark, scanner, tmp_path
):
    docs = make_documents_df(
        spark,
        {1: f'é "Api_Key": "{HEX_DIGEST}" token=short', 2: "passwd = AKIA000011112222"},
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    first_spans = "assign:3:46,hex:14:46"
    second_spans = "assign:0:25,access:9:25"
    assert sorted(map(tuple, queries.secret_spans(spark, tmp_path).collect())) == [
        (1, 1, 0, 1, brute_force.sha256(first_spans), first_spans),
        (2, 1, 1, 0, brute_force.sha256(second_spans), second_spans),
    ]
    redacted = dict(redact_secrets(docs, scanner).collect())
    assert redacted == {
        1: 'é "Api_Key": "[SECRET]" token=short',
        2: "passwd = [SECRET]",
    }


def test_pattern_spans_match_brute_force_on_fuzzed_input(scanner):
    rng = random.Random(0)
    keywords = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "\N{LATIN SMALL LETTER LONG S}ecret",
        "to\N{KELVIN SIGN}en",
    ]
    parts = [
        *keywords,
        *"=:\"' \né😀.",
        "AKIA",
        "AB12CD",
        "abcd",
        HEX_DIGEST[:16],
        HEX_DIGEST,
    ]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=14))
        assert [
            span for span in scanner.spans(text) if span.kind != "random"
        ] == brute_force.find_pattern_spans(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
    ],
)
def test_detects_held_out_random_strings(scanner, alphabet):
    rng = random.Random(1)
    detections = [
        scanner.spans(
            f"use {''.join(rng.choices(alphabet, k=rng.randint(24, 48)))} here"
        )
        for _ in range(1000)
    ]
    assert sum(map(bool, detections)) >= 980


@pytest.mark.parametrize(
    "form",
    [
        "https://hooks.example.org/services/notifications/incoming/{}/messages/latest",
        "/var/lib/application/cache/sessions/{}",
        "export_service_account_credential_{}",
    ],
)
def test_detects_keys_embedded_in_paths_and_identifiers(scanner, form):
    rng, start = random.Random(2), form.index("{")
    texts = [
        form.format("".join(rng.choices(string.ascii_letters + string.digits, k=24)))
        for _ in range(500)
    ]
    covered = [
        any(
            span.start <= start and start + 24 <= span.end
            for span in scanner.spans(text)
        )
        for text in texts
    ]
    assert sum(covered) >= 490
    assert scanner.spans(form.format("troubleshooting")) == []


def test_low_false_positive_rate_on_held_out_identifiers(scanner, spark):
    namespaces = [
        spark,
        spark.range(0),
        spark.sparkContext,
        spark.catalog,
        pytest,
        random,
        os,
        pa,
        np,
    ]
    names = {
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    }
    names |= {
        "4111111111111111",
        "internationalization",
        "usr/local/share/doc",
        "2024-01-31-release-notes",
    }
    assert len(names) > 150
    for template in ("{}", "docs/api/v2/{}/index"):
        assert len(
            [name for name in names if scanner.spans(template.format(name))]
        ) <= 0.02 * len(names)


def test_markup_dunder_names_and_uuids_are_not_redacted(spark, scanner):
    rng = random.Random(3)
    dunders = {
        name
        for namespace in (object, type, int, dict, os, Counter)
        for name in dir(namespace)
        if name.startswith("__")
    }
    texts = [
        "| name             | value            |\n|------------------|:----------------:|",
        "+------------------+---+-+-+-+-+-+-+-+-+-+-+-+",
        "A long heading here\n-------------------",
        *(char * 40 for char in "_/+-Xz"),
        "// ----------------- section ------------------ //",
        "-----BEGIN-----, hahahahahahahahahaha, --disable-everything-else, _Parser__read_next_block",
        *(f"value.{name}() in docs/reference/{name}" for name in dunders),
        *(
            f"GET /orders/{uuid.UUID(int=rng.getrandbits(128))}/items"
            for _ in range(50)
        ),
    ]
    assert dict(
        redact_secrets(make_documents_df(spark, enumerate(texts)), scanner).collect()
    ) == dict(enumerate(texts))
    assert scanner.spans(f"token: {uuid.UUID(HEX_DIGEST)}") == [("assign", 0, 43)]
    assert scanner.spans(f"-----{UNPREFIXED_KEY}-----") == [("random", 5, 29)]


def test_log_likelihood_ratio_matches_reference_markov_models(spark):
    rng = random.Random(4)
    alphabet = string.ascii_letters + string.digits + "+/_-"
    samples = {
        True: ["".join(rng.choices(alphabet, k=20)) for _ in range(40)],
        False: dir(dict) + dir(random),
    }
    rows = [(sample, label) for label in samples for sample in samples[label]]
    trained_scanner = SecretScanner.train(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    for text in (UNPREFIXED_KEY, "__getattribute__", "a+b/C-9", samples[True][0]):
        expected = brute_force.markov_log_likelihood(
            text, samples[True]
        ) - brute_force.markov_log_likelihood(text, samples[False])
        assert math.isclose(
            trained_scanner.bits_per_character(text) * len(text), expected, abs_tol=1e-3
        )


def test_scores_are_learned_from_training_labels(spark):
    samples = [
        ("abab" * 9, True),
        ("x?y" * 9, False),
        (None, True),
        ("zzzz", None),
        ("", False),
    ]
    trained_scanner = SecretScanner.train(
        spark.createDataFrame(samples, "sample string, is_random boolean")
    )
    assert (
        trained_scanner.bits_per_character("ab" * 8)
        > 1
        > -1
        > trained_scanner.bits_per_character("xy" * 8)
    )


def test_edge_case_rows_are_scanned_without_truncation(spark, scanner):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "é" * 300_000 + f" {UNPREFIXED_KEY}"),
        (21, f"😀 token={HEX_DIGEST}"),
    ]
    actual = find_secrets(
        make_documents_df(spark, rows, clashing=True), scanner
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(key for key, _ in rows)
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual if row.spans} == {
        8: [("hex", 0, 3000)],
        20: [("random", 300_001, 300_025)],
        21: [("assign", 2, 40), ("hex", 8, 40)],
    }


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark, scanner):
    docs = make_documents_df(
        spark,
        {
            1: f'{UNPREFIXED_KEY} then token = "x.{HEX_DIGEST}" end',
            2: "nothing here",
            3: None,
        },
    )
    redacted = dict(redact_secrets(docs, scanner).collect())
    assert redacted == {
        1: '[SECRET] then token = "[SECRET]" end',
        2: "nothing here",
        3: None,
    }
    assert scanner.spans(redacted[1]) == []


def test_training_on_empty_corpus_returns_usable_scanner(spark):
    trained_scanner = SecretScanner.train(
        generate_labelled_samples(make_documents_df(spark, []))
    )
    assert trained_scanner.spans(UNPREFIXED_KEY) and not trained_scanner.spans(
        "createElementFactory"
    )
    assert find_secrets(make_documents_df(spark, []), trained_scanner).collect() == []
