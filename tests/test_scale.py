"""Use small datasets to test query plan properties that only matter at cluster scale."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spanlake.core.filesystem import HadoopDirectory
from spanlake.core.keyed import join_lookup_table
from spanlake.core.ordering import (
    repartition_by_sampled_range,
    with_cumulative_offset,
    with_previous_value,
)
from spanlake.core.scratch import ScratchDirectory, get_checkpoint_dir
from spanlake.operators.archive_audit import validate
from spanlake.operators.spans import limit_per_project, sample_traces
from spanlake.queries import datasets, feedback, spans
from spanlake.sources.archive import TRACES, FolderArchive, PackedArchive
from spanlake.sources.archive_records import TRACKED_SPAN_KEYS, read_spans
from spanlake.sources.tables import SourceTables
from spanlake.sources.versioned_table import DIVERTED, VersionedTable
from tests.support.tables import assert_same_rows, get_physical_plan, collect_rows


def test_lookup_join_with_aggregate_splits_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(120_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = skewed_df.groupBy("key").count()

    def get_hot_key_partitions(joined_df):
        return {
            row["task"]
            for row in joined_df.withColumn("task", F.spark_partition_id())
            .toArrow()
            .to_pylist()
            if row["key"] == 0
        }

    assert len(get_hot_key_partitions(skewed_df.join(lookup_df, "key", "left"))) == 1
    assert (
        len(get_hot_key_partitions(join_lookup_table(skewed_df, lookup_df, ["key"])))
        == 8
    )


def test_blockwise_offset_and_lag_match_window_functions(spark, awkward):
    spans_df = SourceTables(spark, awkward.folder)["spans"].select(
        "project", "ord", "prompt_tokens"
    )
    actual_df = with_previous_value(
        with_cumulative_offset(
            spans_df, ["project"], "ord", "prompt_tokens"
        ).checkpoint(),
        ["project"],
        "ord",
        "previous",
    )
    expected_sql = """SELECT ord, coalesce(sum(prompt_tokens) OVER earlier, 0)::BIGINT, max(ord) OVER earlier FROM spans
                  WINDOW earlier AS (PARTITION BY project ORDER BY ord
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    assert_same_rows(
        actual_df.select("ord", "offset", "previous"), awkward.sql(expected_sql)
    )


def test_range_partitions_are_balanced_and_ordered_without_rereading_wide_columns(
    spark,
):
    rows_read = spark.sparkContext.accumulator(0)

    @F.pandas_udf("string")
    def compute_wide_column(ids):
        rows_read.add(len(ids))
        return ids.astype(str)

    df = spark.range(40_000).select(
        F.expr("if(id % 3 = 0, 'hot', string(id % 50)) AS path"),
        "id",
        compute_wide_column("id"),
    )
    partitioned_df = repartition_by_sampled_range(
        df, ["path", "id"], 40_000
    ).withColumn("task", F.spark_partition_id())
    partition_ids = [
        partition_id for *_, partition_id in sorted(collect_rows(partitioned_df))
    ]
    assert (
        partition_ids == sorted(partition_ids)
        and max(Counter(partition_ids).values()) < 8000
    )
    assert rows_read.value == 40_000


def test_range_bounds_are_not_copied_or_parsed_per_row(spark):
    df = spark.range(40_000).selectExpr("string(nullif(id % 5, 0)) AS path", "id")
    assert not re.search(
        "Subquery|from_json|sort_array",
        get_physical_plan(repartition_by_sampled_range(df, ["path", "id"], 40_000)),
    )


def test_read_spans_uses_a_single_generate_node(spark, awkward_archive):
    with FolderArchive(spark, awkward_archive) as archive:
        scan = archive.scan(archive.files_of(TRACES), TRACKED_SPAN_KEYS)
        assert get_physical_plan(read_spans(scan)).count("Generate ") == 1


def test_validation_reads_each_packed_file_once(spark, awkward):
    files_read = spark.sparkContext.accumulator(0)

    @F.pandas_udf("string")
    def count_reads(contents):
        files_read.add(len(contents))
        return contents

    files_df = SourceTables(spark, awkward.folder)["archive_files"].withColumn(
        "content", count_reads("content")
    )
    assert (
        len(collect_rows(validate(PackedArchive(files_df))))
        == files_read.value
        == len(awkward.archive_files)
    )


@pytest.mark.parametrize(
    "query",
    [
        spans.repair_span_documents,
        spans.span_attribute_profile,
        datasets.flattened_example_schemas,
        datasets.convert_task_runs,
    ],
)
def test_json_is_parsed_once_without_python_udfs(spark, awkward, settings, query):
    settings({"spark.sql.debug.maxToStringFields": "1000"})
    plan = get_physical_plan(query(spark, awkward.folder))
    parsed_columns = re.findall(
        r"regexp_replace\((attributes|run|input|output|metadata)#", plan
    )
    assert parsed_columns and len(parsed_columns) == len(set(parsed_columns))
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "query",
    [
        feedback.attach_evaluations,
        spans.broken_traces,
        spans.trace_summaries,
        spans.daily_token_usage,
    ],
)
def test_unused_wide_columns_are_pruned(spark, awkward, query):
    assert "attributes#" not in get_physical_plan(query(spark, awkward.folder))


@pytest.mark.parametrize(
    "query", [feedback.review_queue, spans.top_retrieved_documents]
)
def test_top_k_limit_is_applied_before_the_shuffle(spark, awkward, query):
    assert re.search(
        "WindowGroupLimit .*Partial", get_physical_plan(query(spark, awkward.folder))
    )


def test_per_project_limit_and_sampling_do_not_shuffle_spans(spark, sample, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    source = SourceTables(spark, sample.folder)
    limited = limit_per_project(source["spans"], [10])
    sampled = sample_traces(source["spans"], source["feedback"], 0.1)
    assert "hashpartitioning" not in get_physical_plan(
        limited.spans
    ) + get_physical_plan(sampled.spans)


def test_scratch_directory_uses_shared_storage_and_is_cleaned_up(
    spark, tmp_path_factory
):
    with ScratchDirectory(spark, "probe") as scratch:
        assert scratch.path("x").startswith(
            "file:" + spark.conf.get("spark.checkpoint.dir")
        )
        scratch.stage(spark.range(1))
        assert list(tmp_path_factory.getbasetemp().glob("checkpoints*/*/probe-*"))
    assert not list(tmp_path_factory.getbasetemp().glob("checkpoints*/*/probe-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_has_no_local_fallback_on_a_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_table_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "odd [name]", "id bigint")
    table.append(spark.range(1), 0)
    with pytest.raises(Exception, match="made-up"):
        table.append(
            spark.range(8).selectExpr(
                "if(id < 7, id, raise_error('made-up failure')) AS id"
            ),
            1,
        )
    assert table.last_version() == 0
    for start in (1, 99):
        table.append(spark.range(start, start + 1), 1)
    table.replace(spark.range(5, 6))
    table.append(spark.range(6, 7))
    assert_same_rows(table.read(before=2), [(0,), (1,)])
    assert_same_rows(table.read(), [(5,), (6,)])


@pytest.mark.parametrize("stopped_at", ["even", "odd"])
def test_interrupted_two_table_write_commits_exactly_once_on_retry(
    spark, tmp_path, monkeypatch, stopped_at
):
    even_table, odd_table = (
        VersionedTable(spark, tmp_path / name, "id bigint") for name in ("even", "odd")
    )
    df = spark.range(4).withColumn(DIVERTED, F.expr("id % 2 = 1"))
    original_create_once = HadoopDirectory.create_once

    def failing_create_once(directory, *args):
        if f"/{stopped_at}/" in directory.location:
            raise OSError("made-up failure for the test")
        return original_create_once(directory, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(HadoopDirectory, "create_once", failing_create_once)
        even_table.append(df, 0, divert_to=odd_table)
    assert even_table.read().isEmpty()
    for _ in range(2):
        even_table.append(df, 0, divert_to=odd_table)
    assert_same_rows(even_table.read(), [(0,), (2,)])
    assert_same_rows(odd_table.read(), [(1,), (3,)])
