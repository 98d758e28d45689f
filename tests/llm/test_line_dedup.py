import duckdb
import numpy as np
import pytest

from spanlake.llm import line_dedup, queries
from spanlake.llm.cuckoo import CuckooFilter, FilterFullError
from spanlake.llm.line_dedup import LineIndex, LineRules
from tests.llm.brute_force import remove_boilerplate
from tests.llm.documents import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, make_documents_df

FOOTER = "All rights reserved by nobody"


def report(index, spark, texts):
    return {
        row.doc_id: row[1:]
        for row in index.report(make_documents_df(spark, texts)).collect()
    }


def count_filter_entries(index):
    return sum(len(CuckooFilter(row.stored)) for row in index.filters.collect())


def test_cuckoo_filter_retains_remaining_members_after_deletes():
    members, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, 45_000)
    )
    cuckoo = CuckooFilter(CuckooFilter.of(members).to_bytes())
    assert (
        cuckoo.contains(members).all() and cuckoo.contains(non_members).mean() < 0.001
    )
    cuckoo.delete(members[::2])
    assert len(cuckoo) == 22_500
    assert (
        cuckoo.contains(members[1::2]).all()
        and cuckoo.contains(members[::2]).mean() < 0.001
    )
    with pytest.raises(FilterFullError):
        cuckoo.insert(non_members)


def test_duplicate_fingerprints_are_deleted_one_at_a_time():
    cuckoo = CuckooFilter.of(np.array([7, 7]))
    cuckoo.delete(np.array([7]))
    assert cuckoo.contains(np.array([7])).all()


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample.folder}/documents.parquet'"
        )
        expected = connection.sql(
            queries.get_reference_sql("dropped_boilerplate")
        ).fetchall()
    assert sorted(
        map(tuple, queries.dropped_boilerplate(spark, sample.folder).collect())
    ) == sorted(expected)


def test_edge_case_rows_and_line_keys_at_thresholds(spark):
    short_line, long_line = "é" * 19, "é" * 20
    boundary_texts = {
        20: f"{FOOTER}\n{short_line}\n{long_line}\n{FOOTER}\nonly two documents hold this\nonly two documents hold this",
        21: f" \t{FOOTER.upper()}\r\n{short_line}\n{long_line}\n\nonly two documents hold this",
        22: f"{FOOTER}\xa0\n{short_line}\n{long_line.upper()}",
        23: f"{long_line}\n{FOOTER}\n{FOOTER}\n",
        19: FOOTER,
    }
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *boundary_texts.items()], clashing=True
    )
    actual = LineIndex.empty(spark).insert(docs).report(docs).collect()
    expected = remove_boilerplate(EDGE_CASE_TEXTS | boundary_texts)
    rows_with_id = sorted(tuple(row) for row in actual if row.doc_id is not None)
    assert rows_with_id == sorted((key, *expected[key]) for key in expected)
    assert [expected[key][1] for key in boundary_texts] == [3, 2, 0, 0, 1]
    assert [row.n_dropped for row in actual if row.doc_id is None] == [0, 0]


@pytest.mark.parametrize(
    "rules",
    [LineRules(), LineRules(shard_keys=10, broadcast_bytes=0)],
    ids=["broadcast", "sharded"],
)
def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path, rules):
    first_batch = {key: f"{FOOTER}\nthe own line of document {key}" for key in range(3)}
    shared_lines = [f"a line that is shared, number {number}" for number in range(40)]
    second_batch = {key: "\n".join([FOOTER, *shared_lines]) for key in range(3, 6)}
    after_insert = (
        LineIndex.empty(spark, rules)
        .insert(make_documents_df(spark, first_batch))
        .insert(make_documents_df(spark, second_batch))
    )
    assert report(
        after_insert, spark, first_batch | second_batch
    ) == remove_boilerplate(first_batch | second_batch)
    assert count_filter_entries(after_insert) == 41

    after_insert.save(str(tmp_path))
    after_delete = LineIndex.load(spark, str(tmp_path)).delete(
        make_documents_df(spark, {**second_batch, 99: "unknown"})
    )
    assert report(after_delete, spark, first_batch) == remove_boilerplate(first_batch)
    assert count_filter_entries(after_delete) == 1

    after_upsert = after_delete.insert(
        make_documents_df(spark, {2: "no footer any more"})
    )
    assert (
        after_upsert.dropped_lines().collect() == []
        and count_filter_entries(after_upsert) == 0
    )


def test_small_update_sends_only_added_and_removed_keys_to_filter(spark, monkeypatch):
    texts = {key: f"a line that three share, number {key // 3}" for key in range(902)}
    index = LineIndex.empty(spark).insert(make_documents_df(spark, texts))
    change_count = spark.sparkContext.accumulator(0)
    original_update = line_dedup._update_shard

    def update_and_count(previous, changes):
        change_count.add(len(changes))
        return original_update(previous, changes)

    def fail_on_rebuild(members):
        raise AssertionError("the filter was built again")

    monkeypatch.setattr(line_dedup, "_update_shard", update_and_count)
    monkeypatch.setattr(line_dedup, "_build_shard", fail_on_rebuild)
    updates = {0: texts[901]}
    assert report(
        index.insert(make_documents_df(spark, updates)), spark, texts | updates
    ) == remove_boilerplate(texts | updates)
    assert 2 <= change_count.value < 10


def test_hot_line_key_triggers_skew_join(spark, settings):
    text_expr = f"if(id % 3 = 0, '{FOOTER}', concat('a line that four share, number ', id div 6))"
    docs = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    index = LineIndex.empty(spark).insert(docs)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    dropped_df = index.dropped_lines()
    assert len(dropped_df.collect()) == 19_999 + 30_000
    assert "skew=true" in dropped_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input(spark):
    assert (
        report(LineIndex.empty(spark).insert(make_documents_df(spark, [])), spark, {})
        == {}
    )
