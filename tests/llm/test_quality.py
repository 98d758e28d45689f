import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spanlake.llm import quality, queries
from spanlake.llm.quality import Rule, RuleEstimate
from tests.llm import brute_force
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def verdicts(spark, sample):
    return queries.quality_verdicts(spark, sample.folder)


def test_query_matches_reference_sql_and_labels(verdicts, sample):
    rows = sorted(map(tuple, verdicts.collect()))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample.folder}/documents.parquet'"
        )
        assert rows == sorted(
            connection.sql(queries.get_reference_sql("quality_verdicts")).fetchall()
        )
    labels = pq.read_table(f"{sample.folder}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    confusion_matrix = Counter(
        (label_by_id.get(doc_id), is_kept)
        for doc_id, *_, base_failed, is_kept in rows
        if not base_failed
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_physical_plan_has_no_python_udfs(verdicts):
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_metrics_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (100 + size, "".join(rng.choices("ab#  \n", k=3 * size))) for size in range(150)
    ]
    rows += [
        (20, "a a a a a"),
        (21, "a a a a a a"),
        (22, "a b c d e x a b c d e"),
        (23, "ab c d e f a bc d e f"),
    ]
    actual = quality.assess_documents(
        make_documents_df(spark, rows, clashing=True)
    ).collect()
    expected = [(key, *brute_force.compute_quality_metrics(text)) for key, text in rows]
    assert Counter(row[:-1] for row in actual) == Counter(expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_low_quality_texts_are_rejected_by_expected_rule(spark):
    clean_text = generate_text(0, 200)
    texts = {
        None: clean_text,
        "too_few_words": "one two three four five six seven eight nine",
        "repeated_words": clean_text + clean_text[:400],
        "symbols": clean_text.replace(" ", " | "),
        "capitals": clean_text.upper(),
        "digits": " ".join(str(number**5) for number in range(100, 200)),
        "repeated_lines": "".join(
            f"{word}\nok\nok\n" for word in set(clean_text.split())
        ),
    }
    rules = [rule for rule in quality.RULES if rule.name != "repeated_words"] + [
        quality.BASE_RULES[1]
    ]
    docs = spark.createDataFrame(list(texts.items()), "expected string, text string")
    failed_rules = docs.select(
        "expected", quality.first_failed_rule(F.col("text"), rules)
    ).collect()
    assert all(expected == actual for expected, actual in failed_rules)


def test_rules_are_ordered_by_rejection_rate_per_cost():
    rule_stats = {
        "dear": (0.5, 10),
        "idle": (0, 0.2),
        "best": (0.1, 0.1),
        "cheap_idle": (0, 0.1),
        "good": (0.4, 1),
    }
    ordered = quality.order_rules(
        [RuleEstimate(Rule(name, None), *values) for name, values in rule_stats.items()]
    )
    assert [rule.name for rule in ordered] == [
        "best",
        "good",
        "dear",
        "cheap_idle",
        "idle",
    ]


def test_estimates_rule_cost_and_selectivity(spark):
    def slow_predicate(text):
        steps = F.sequence(F.lit(1), F.length(text) * 3000)
        return (
            F.aggregate(steps, F.lit(0).cast("long"), lambda acc, x: F.xxhash64(acc, x))
            != 0
        )

    docs = make_documents_df(
        spark, {number: "x" * (10 + number % 4) for number in range(200)}
    )
    slow, quick = quality.estimate_rules(
        docs,
        [
            Rule("slow", slow_predicate),
            Rule("quick", lambda text: F.length(text) == 10),
        ],
    )
    assert (slow.selectivity, quick.selectivity) == (1, 0.25)
    assert slow.seconds > quick.seconds


def test_rules_short_circuit_on_first_failure(spark):
    rules = [
        Rule("first", lambda text: text != ""),
        Rule("second", lambda text: F.raise_error(text).isNull()),
    ]
    assert (
        make_documents_df(spark, {1: "x"})
        .select(quality.first_failed_rule(F.col("text"), rules))
        .first()[0]
        == "first"
    )


def test_empty_input(spark):
    assert quality.assess_documents(make_documents_df(spark, [])).collect() == []
