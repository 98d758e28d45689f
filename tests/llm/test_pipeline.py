from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spanlake.llm import queries
from tests.llm import brute_force
from tests.llm.documents import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
)
from tests.llm.test_packing import validate_sequences_and_get_fill_ratio

STAGES = dict(corpus_pipeline.STAGES)
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [-(2**63), 3, 3, 5, 5, None, 7, 2**63 - 1],
    "line_dedup": [*EDGE_CASE_TEXTS, None, None],
    "near_duplicates": [*(EDGE_CASE_TEXTS.keys() - {3, 2**63 - 1}), None, None],
    "secret_scan": [doc_id for doc_id, _ in EDGE_CASE_ROWS],
}


def test_each_stage_processes_previous_stage_output(
    spark, sample, sample_texts, tokenizer, tmp_path
):
    sequences = corpus_pipeline.run(spark, sample.folder, str(tmp_path)).collect()

    def read_stage_texts(stage):
        table = pq.read_table(tmp_path / stage).to_pydict()
        assert list(table) == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(
            size in (None, len(text))
            for size, text in zip(table["n_chars"], table["text"])
        )
        return dict(zip(table["doc_id"], table["text"]))

    filtered, line_deduped, doc_deduped, redacted = map(
        read_stage_texts, list(STAGES)[:4]
    )
    quality_results = queries.quality_verdicts(spark, sample.folder).collect()
    assert filtered == {
        row.doc_id: sample_texts[row.doc_id] for row in quality_results if row.kept
    }
    assert (
        line_deduped
        == {
            key: text
            for key, (_, _, text) in brute_force.remove_boilerplate(filtered).items()
        }
        != filtered
    )
    components = brute_force.summarize_components(
        line_deduped, brute_force.find_similar_pairs(line_deduped)
    )
    assert (
        doc_deduped
        == {key: line_deduped[key] for key, _, _, is_kept in components if is_kept}
        != line_deduped
    )
    assert all(
        (redacted[key] != text) == bool(brute_force.find_pattern_spans(text))
        for key, text in doc_deduped.items()
    )
    assert redacted != doc_deduped and not any(
        map(brute_force.find_pattern_spans, redacted.values())
    )
    assert (
        validate_sequences_and_get_fill_ratio(
            sequences, tokenizer, redacted, queries.PAD_ID
        )
        > 0.99
    )


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, name):
    docs = make_documents_df(spark, EDGE_CASE_ROWS, clashing=True).select(
        F.lit(None).cast("int").alias("n_chars"), "*"
    )
    result = STAGES[name](spark, docs, "unused")
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in rows) == Counter(EXPECTED_IDS_BY_STAGE[name])
    assert all(
        row[column] == f"my {column}" for row in rows for column in CLASHING_COLUMNS
    )


def test_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
