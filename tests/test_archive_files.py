"""Tests for splittable archive reads and distributed writes. Corrupt files are synthetic."""

import json
import time
from contextlib import ExitStack
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from spanlake.core.batches import BATCH_BYTES, limit_arrow_batch_size
from spanlake.core.filesystem import HadoopDirectory, open_location
from spanlake.core.scratch import ScratchDirectory
from spanlake.operators import archive_audit
from spanlake.sources import archive_records, fragments, json_documents, json_segments
from spanlake.sources.archive import ANNOTATIONS, EVALUATIONS, FolderArchive, unpack
from spanlake.sources.json_documents import write_arrays, write_files
from spanlake.sources.ledger import read_ledger, write_ledger
from spanlake.sources.tables import SourceTables
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    read_files,
    make_dataframe,
    write_archive,
)


def read_feedback_table(archive):
    return archive_records.read_feedback(
        archive.scan(archive.files_of(EVALUATIONS, ANNOTATIONS))
    )


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (archive_audit.validate, brute_force.validate_archive),
        (archive_audit.profile_span_columns, brute_force.archive_span_columns),
        (archive_audit.read_archived_examples, brute_force.scan_archive_examples),
        (archive_audit.read_archived_runs, brute_force.scan_archive_task_runs),
        (read_feedback_table, brute_force.scan_archive_feedback),
    ],
)
def test_small_byte_ranges_match_brute_force(
    spark, awkward, awkward_archive, read, expected
):
    with FolderArchive(
        spark,
        awkward_archive,
        flat_datasets=read is archive_audit.validate,
        range_bytes=97,
    ) as archive:
        assert_same_rows(read(archive), list(expected(awkward)))


def test_range_can_start_at_any_byte_offset(spark, tmp_path):
    records = [
        {"name": name, "n": [{"a": 1}, {"b": "},{"}]}
        for name in ('"},{"', "\\", '\\\\"', "é🙂", "[[")
    ]
    valid_json = json.dumps(records, ensure_ascii=False)
    malformed = [
        valid_json[:-1],
        valid_json + ",",
        valid_json + valid_json,
        valid_json[:-1] + ",]",
        valid_json.replace("}]}, {", "}]},, {", 1),
        valid_json[:-1] + ",1]",
        valid_json.encode("utf-16"),
    ]
    files = {
        f"projects/{i}/traces.json": content
        for i, content in enumerate([valid_json, *malformed])
    }
    with FolderArchive(spark, write_archive(tmp_path, files), range_bytes=1) as archive:
        scan = archive.scan(archive.files)
        assert_same_rows(
            scan.files.select("project", "records"),
            [(str(i), None if i else 5) for i in range(len(files))],
        )
        names_df = scan.records().select(
            "project", "pos", F.expr("substr(record.name, 2)")
        )
        assert_same_rows(
            names_df, [("0", i, record["name"]) for i, record in enumerate(records)]
        )


def test_large_experiment_is_split_across_segments(spark, tmp_path):
    runs = [{"dataset_example_id": f"e{i}"} for i in range(300)]
    experiment = {
        "before": runs[:50],
        "task_runs": runs,
        "after": runs[:50],
        "name": "late name",
    }
    files = {
        "datasets/f/dataset_d_experiments.json": [
            {"name": "first"},
            experiment,
            {"task_runs": runs[:1]},
        ]
    }
    with FolderArchive(
        spark, write_archive(tmp_path, files), range_bytes=500
    ) as archive:
        assert archive.scan(archive.files).rows.where("continues").count() > 20
        actual_df = archive_audit.read_archived_runs(archive).select(
            "experiment_pos", "experiment_name", "run_pos", "example_id"
        )
        expected = [(1, "late name", i, f"e{i}") for i in range(300)]
        assert_same_rows(
            actual_df,
            [(0, "first", -1, None), *expected, (2, "Unnamed Experiment", 0, "e0")],
        )


def test_record_can_span_multiple_ranges(spark, tmp_path):
    records = [{"name": "x" * size} for size in (5, 300_000, 5, 200_000)]
    write_archive(tmp_path, {"projects/p/traces.json": records})
    with FolderArchive(spark, tmp_path, range_bytes=70_000) as archive:
        sizes_df = (
            archive.scan(archive.files)
            .records()
            .select("pos", F.length("record.name") - 1)
        )
        assert_same_rows(
            sizes_df, [(i, len(record["name"])) for i, record in enumerate(records)]
        )


def test_splits_files_with_long_whitespace_around_commas(spark, tmp_path):
    padding = " \n" * 40_000
    records = f"{padding},{padding}".join(
        json.dumps({"name": str(i)}) for i in range(5)
    )
    write_archive(tmp_path, {"projects/p/traces.json": f"[{records}]"})
    with FolderArchive(spark, tmp_path, range_bytes=50_000) as archive:
        segments_df = archive.scan(archive.files).rows.select(
            "first_pos", "count", "record.name"
        )
        assert_same_rows(segments_df, [(i, 1, f"|{i}") for i in range(5)])


def test_scan_retries_reads_and_fails_on_persistent_errors(
    spark, tmp_path, monkeypatch
):
    class FlakyFileSystem:
        calls = 0

        def open_input_file(self, path):
            self.calls += 1
            if self.calls % 2 or "/broken/" in path:
                raise OSError("made-up failure for the test")
            return LocalFileSystem().open_input_file(path)

    monkeypatch.setattr(json_segments, "_RETRY_WAITS", (0, 0))
    monkeypatch.setattr(
        json_segments,
        "open_location",
        lambda root: (FlakyFileSystem(), open_location(root)[1]),
    )
    records = [{"context.span_id": "s"}]
    write_archive(
        tmp_path,
        {f"projects/{name}/evaluations.json": records for name in ("flaky", "broken")},
    )
    with FolderArchive(spark, tmp_path) as archive:
        validation_df = archive_audit.validate(archive).select("verdict", "records")
        assert_same_rows(validation_df, [("ok", 1), ("unreadable", None)])
        with pytest.raises(PythonException, match="made-up"):
            read_feedback_table(archive)
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_feedback_table(FolderArchive(spark, tmp_path / "nowhere"))


def test_max_name_length_depends_on_filesystem(spark, tmp_path):
    directory = HadoopDirectory(spark, tmp_path)
    assert directory.max_name_bytes() == 255
    directory.location = "s3a://bucket/archive"
    assert directory.max_name_bytes() > 900


def test_multipart_upload_is_distributed_across_tasks(
    spark, tmp_path, settings, monkeypatch
):
    class FakeS3Client:
        """Fake client for a single upload that stores parts as local files and buckets as directories."""

        def create_multipart_upload(self, **_kwargs):
            (tmp_path / "upload").mkdir()
            return {"UploadId": "upload"}

        def upload_part(self, **part):
            etag = f"{part['PartNumber']}-by-{TaskContext.get().partitionId()}"
            (tmp_path / part["UploadId"] / etag).write_bytes(part["Body"])
            return {"ETag": etag}

        def complete_multipart_upload(self, **upload):
            parts = [
                (tmp_path / "upload" / part["ETag"]).read_bytes()
                for part in upload["MultipartUpload"]["Parts"]
            ]
            assert min(map(len, parts[:-1])) >= 1000
            (tmp_path / upload["Bucket"] / upload["Key"]).write_bytes(b"".join(parts))

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for module in (fragments, json_documents):
        make_filesystem = partial(SubTreeFileSystem, str(tmp_path), LocalFileSystem())
        monkeypatch.setattr(
            module, "open_location", lambda _root: (make_filesystem(), "bucket")
        )
    monkeypatch.setattr(
        json_documents, "joining_method", lambda *_args: fragments.MULTIPART
    )
    monkeypatch.setattr(fragments, "s3_client", FakeS3Client)
    monkeypatch.setattr(fragments, "_RANGE_BYTES", 1000)
    records_df = spark.range(3000).selectExpr(
        "id AS ord", "'big.json' AS path", "string(id) AS text"
    )
    write_arrays(records_df, records_df.select("path").distinct(), tmp_path, ["ord"])
    assert json.loads((tmp_path / "bucket/big.json").read_bytes()) == list(range(3000))
    assert (
        len(
            {path.name.partition("-by-")[2] for path in (tmp_path / "upload").iterdir()}
        )
        > 1
    )


@pytest.mark.parametrize(
    "method", [fragments.IN_PLACE, fragments.CONCATENATE, fragments.APPEND]
)
def test_distributed_write_produces_complete_ordered_document(
    spark, tmp_path, settings, monkeypatch, method
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(fragments, "_RANGE_BYTES", 777)

    def choose_method(_spark, root):
        # Without its checksum wrapper, Hadoop's local file system supports concat like HDFS.
        root._fs = root._fs.getRawFileSystem()
        assert root.can_concatenate()
        return method

    monkeypatch.setattr(json_documents, "joining_method", choose_method)
    records_df = spark.range(3000).selectExpr(
        "-id AS ord",
        "if(id < 2900, 'big', string(id)) || '.json' AS path",
        "string(id) AS text",
    )
    paths_df = (
        records_df.select("path").distinct().union(spark.sql("SELECT 'a/empty.json'"))
    )
    write_arrays(records_df, paths_df, tmp_path, ["ord"])
    expected = {"big.json": list(range(2899, -1, -1)), "a/empty.json": []} | {
        f"{i}.json": [i] for i in range(2900, 3000)
    }
    assert {
        path: json.loads(text) for path, text in read_files(tmp_path).items()
    } == expected


def test_single_task_append_requires_opt_in(spark, settings):
    directory = SimpleNamespace(
        location="abfss://archive", can_concatenate=lambda: False
    )
    with pytest.raises(ValueError, match="appendInOneTask"):
        fragments.joining_method(spark, directory)
    settings({fragments.APPEND_SETTING: "true"})
    assert fragments.joining_method(spark, directory) == fragments.APPEND


def test_task_retries_do_not_write_duplicates(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            time.sleep(0.5)
            raise OSError("made-up failure for the test")

    chunks_df = spark.range(60_000, numPartitions=2).selectExpr(
        "string(id div 7000) AS path", "string(id) AS text"
    )
    write_files(chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema), tmp_path)
    written = [
        number
        for _, text in sorted(read_files(tmp_path).items())
        for number in json.loads(f"[{text}]")
    ]
    assert written == list(range(60_000))


def test_unpack_preserves_content_and_skips_unsafe_paths(spark, awkward, tmp_path):
    paths = ["../out", "/out", "a/./b", "x" * 300]
    unsafe_files_df = make_dataframe(
        spark, "archive_files", [{"path": path, "content": "x"} for path in paths]
    )
    unpack(
        SourceTables(spark, awkward.folder)["archive_files"].union(unsafe_files_df),
        tmp_path / "archive",
    )
    written = read_files(tmp_path)
    assert json.loads(written.pop("archive/skipped_files.json")) == paths
    assert written == {
        f"archive/{file.path}": file.content for file in awkward.archive_files
    }


def test_unpack_writes_large_file_intact_in_small_batches(spark, tmp_path, monkeypatch):
    write_partition = json_documents._write_partition

    def check_batch_size(batch):
        if batch.nbytes > 6 * 2**20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def write_with_size_check(root, staging, batches):
        return write_partition(root, staging, map(check_batch_size, batches))

    monkeypatch.setattr(json_documents, "_write_partition", write_with_size_check)
    files = {
        "large": "a[é😀}" * 2_000_000,
        "empty": "",
        "one block": "x" * 2**20,
        "two blocks": "y" * (2**20 + 1),
    }
    packed_df = make_dataframe(
        spark,
        "archive_files",
        [{"path": path, "content": text} for path, text in files.items()],
    )
    unpack(packed_df.coalesce(1), tmp_path)
    assert read_files(tmp_path) == files


def test_overlapping_writes_restore_session_batch_size(spark, settings):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    settings({key: "50m"})
    first_context = ExitStack()
    first_context.enter_context(limit_arrow_batch_size(spark))
    with limit_arrow_batch_size(spark):
        first_context.close()
        assert spark.conf.get(key) == str(BATCH_BYTES)
    assert spark.conf.get(key) == "50m"


def test_failed_write_preserves_existing_file_and_cleans_up_staging(spark, tmp_path):
    write_archive(tmp_path, {"kept.json": "old"})
    chunks_df = spark.createDataFrame(
        [("kept.json", "new"), ("../out", "x")], "path string, text string"
    ).coalesce(1)
    with pytest.raises(PythonException, match="is not a path inside"):
        write_files(chunks_df, tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["kept.json"]
    assert read_files(tmp_path) == {"kept.json": "old"}


@pytest.mark.parametrize("range_bytes", [64, 2**20])
def test_ledger_round_trip(spark, awkward, tmp_path, range_bytes):
    ledger_df = SourceTables(spark, awkward.folder)["import_ledger"]
    write_ledger(ledger_df, f"{tmp_path}/ledger.json")
    assert (
        json.loads(Path(tmp_path, "ledger.json").read_bytes())["retired"][
            "project_name"
        ]
        == "retired"
    )
    with ScratchDirectory(spark, "test") as scratch:
        assert_same_rows(
            read_ledger(f"{tmp_path}/ledger.json", scratch, range_bytes), ledger_df
        )


@pytest.mark.parametrize(
    "content", [None, "", "[]", '{"p": {"status": "imported"}, "q": {"sta']
)
def test_missing_or_malformed_ledger_reads_as_empty(spark, tmp_path, content):
    write_archive(tmp_path, {} if content is None else {"ledger.json": content})
    with ScratchDirectory(spark, "test") as scratch:
        assert read_ledger(f"{tmp_path}/ledger.json", scratch, range_bytes=16).isEmpty()
