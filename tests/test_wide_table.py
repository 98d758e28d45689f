"""Tests for the sparse wide table, which stores each feedback column only in files where it is populated."""

import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from spanlake.operators.wide import EVAL, with_cells
from spanlake.sources import wide_table
from spanlake.sources.wide_table import WideTable
from tests.support.tables import assert_same_rows


def make_scored_spans(spark, num_rows, project_expr, name_expr):
    """Build spans with one score each, deriving the project and score name from SQL expressions over `id`."""
    value_expr = "named_struct('label', string(NULL), 'score', double(id), 'explanation', string(NULL))"
    columns = (
        f"string({project_expr}) AS project",
        "string(id) AS span_id",
        f"map(string({name_expr}), {value_expr}) AS values",
    )
    return with_cells(spark.range(num_rows).selectExpr(*columns), EVAL)


def read_parquet_footers(directory):
    return [pq.read_metadata(file) for file in directory.glob("*.parquet")]


def test_each_project_stores_only_its_own_columns(spark, tmp_path):
    WideTable.write(
        make_scored_spans(spark, 3000, "id % 300", "id % 300"), tmp_path / "wide"
    )
    assert [
        footer.num_columns for footer in read_parquet_footers(tmp_path / "wide")
    ] == [3] * 300

    table = WideTable.open(spark, tmp_path / "wide")
    assert set(table.read().columns) == {
        "project",
        "span_id",
        *(f"eval.{name}.score" for name in range(300)),
    }
    project_df = table.of("7").read()
    assert (
        project_df.columns == ["project", "span_id", "eval.7.score"]
        and len(project_df.inputFiles()) == 1
    )
    assert_same_rows(project_df, [("7", str(i), float(i)) for i in range(7, 3000, 300)])
    assert (
        table.of("unknown").read().isEmpty() and table.of("unknown").cells().isEmpty()
    )


def test_null_padding_is_proportional_to_cell_count_for_wide_project(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(wide_table, "_FREE_CELLS", 1000)
    table = WideTable.write(
        make_scored_spans(spark, 20_000, "'p'", "id % 1000"), tmp_path / "wide"
    )
    assert (
        sum(
            footer.num_rows * (footer.num_columns - 2)
            for footer in read_parquet_footers(tmp_path / "wide")
        )
        <= 16 * 20_000
    )
    expected = [
        ("p", str(i), f"eval.{i % 1000}.score", None, float(i)) for i in range(20_000)
    ]
    assert_same_rows(table.cells(), expected)


def test_skewed_project_is_split_across_tasks_with_bounded_file_size(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    df = make_scored_spans(
        spark, 60_000, "if(id % 3 = 0, string(id % 7), 'hot')", "'n'"
    ).selectExpr("*", "2L AS losses")
    files = (
        WideTable.write(df, tmp_path / "wide", summed=["losses"], file_bytes=60_000)
        .of("hot")
        .files.collect()
    )
    assert (
        len({file.file.split("-")[1] for file in files}) > 2
        and max(file.size for file in files) < 120_000
    )
    assert (sum(file.rows for file in files), sum(file.losses for file in files)) == (
        40_000,
        80_000,
    )


def test_large_rows_are_written_and_read_in_bounded_batches(spark, tmp_path):
    df = (
        make_scored_spans(spark, 3000, "'p'", "'n'")
        .selectExpr("*", "repeat('x', 10000) AS text")
        .coalesce(1)
    )
    table = WideTable.write(df, tmp_path / "wide", file_bytes=8 * 2**20)
    files = table.files.toArrow()
    assert max(files["size"].to_pylist()) < 13 * 2**20
    batches = list(
        wide_table._read_files(
            table.root, pa.schema({"text": pa.string()}), files.to_batches()
        )
    )
    assert (
        sum(map(len, batches)) == 3000
        and max(batch.nbytes for batch in batches) < 5 * 2**20
    )
    assert_same_rows(
        table.cells(),
        [("p", str(i), "eval.n.score", None, float(i)) for i in range(3000)],
    )


def test_preserves_special_characters_in_names_and_rows_without_cells(spark, tmp_path):
    special_chars_df = make_scored_spans(
        spark, 3, "'a/b [c]'", "array('a.`b`', 'a', 'a.score é,;')[int(id)]"
    )
    no_cells_df = spark.sql("SELECT 'a/b [c]' AS project, 'bare' AS span_id")
    table = WideTable.write(
        special_chars_df.unionByName(no_cells_df, allowMissingColumns=True),
        tmp_path / "odd [name]",
    )
    assert table.read().columns[2:] == [
        "eval.a.score",
        "eval.a.`b`.score",
        "eval.a.score é,;.score",
    ]
    expected = [
        ("0", None, 0.0, None),
        ("1", 1.0, None, None),
        ("2", None, None, 2.0),
        ("bare", None, None, None),
    ]
    assert_same_rows(table.read().drop("project"), expected)
    assert_same_rows(
        table.sparse().selectExpr("span_id", "size(cells)"),
        [("0", 1), ("1", 1), ("2", 1), ("bare", 0)],
    )
    with pytest.raises(FileExistsError):
        WideTable.write(special_chars_df, tmp_path / "odd [name]")


def test_task_retry_after_write_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    original_write_files = wide_table._write_files

    def fail_first_attempt(*args):
        yield from original_write_files(*args)
        if TaskContext.get().attemptNumber() == 0:
            time.sleep(0.2)
            raise OSError("made-up failure for the test")

    monkeypatch.setattr(wide_table, "_write_files", fail_first_attempt)
    table = WideTable.write(
        make_scored_spans(spark, 500, "id % 9", "id % 4"), tmp_path / "wide"
    )
    assert (
        table.cells().count()
        == spark.read.parquet(f"{tmp_path}/wide", mergeSchema=True).count()
        == 500
    )


def test_selecting_names_prunes_files_without_matching_columns(spark, tmp_path):
    df = make_scored_spans(
        spark, 30, "id % 3", "array('my_tone.v2', 'my_tone', 'other')[int(id % 3)]"
    )
    table = WideTable.write(df, tmp_path / "wide")
    selected = table.only(["My Tone.v2", "unknown"])
    assert (
        selected.read().columns == ["project", "span_id", "eval.my_tone.v2.score"]
        and selected.read().count() == 30
    )
    assert (
        table.only([]).read().columns == ["project", "span_id"]
        and table.only([]).cells().isEmpty()
    )

    for file in table.files.where("project != '0'").collect():
        (tmp_path / "wide" / file.file).write_text("damage made up for the test")
    expected = [
        ("0", str(i), "eval.my_tone.v2.score", None, float(i)) for i in range(0, 30, 3)
    ]
    assert_same_rows(selected.cells(), expected)


def test_pooled_table_reads_match_file_per_project_layout(spark, tmp_path):
    df = make_scored_spans(spark, 700, "nullif(id % 70, 0)", "'n' || id % 35")
    edge_cases_df = spark.sql(
        "SELECT * FROM VALUES ('bare', 'x'), ('7', NULL), ('7', NULL), ('', '') AS t(project, span_id)"
    )
    df = df.union(df.where("span_id = '7'")).unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    df = df.union(make_scored_spans(spark, 20_000, "'large'", "'n7'")).selectExpr(
        "*", "2L AS losses"
    )
    unpooled, pooled = (
        WideTable.write(
            df, tmp_path / f"[{is_pooled}] ", summed=["losses"], pooled=is_pooled
        )
        for is_pooled in (False, True)
    )
    assert len(read_parquet_footers(tmp_path / "[True] ")) < 15
    assert [row.file[:4] for row in pooled.of("large").files.collect()] == ["part"]
    views = (
        lambda table: table.files.select("project", "rows", "columns", "losses"),
        lambda table: table.read(),
        lambda table: table.sparse(),
        lambda table: table.of("7").read(),
        lambda table: table.of("7").sparse("span_id"),
        lambda table: table.of("bare").sparse(),
        lambda table: table.only(["n8"]).cells(),
    )
    for view in views:
        assert view(pooled).schema == view(unpooled).schema
        assert_same_rows(view(pooled), view(unpooled))
    assert WideTable.write(df.limit(0), tmp_path / "none", pooled=True).read().isEmpty()


def test_pooled_file_is_split_to_limit_null_padding(spark, tmp_path):
    table = WideTable.write(
        make_scored_spans(spark, 6000, "id % 20", "id % 600").coalesce(1),
        tmp_path / "wide",
        pooled=True,
    )
    assert (
        max(
            footer.num_rows * (footer.num_columns - 2)
            for footer in read_parquet_footers(tmp_path / "wide")
        )
        <= 2**20
    )
    expected = [
        (str(i % 20), str(i), f"eval.{i % 600}.score", None, float(i))
        for i in range(6000)
    ]
    assert_same_rows(table.cells(), expected)
    assert_same_rows(table.of("3").cells(), expected[3::20])
