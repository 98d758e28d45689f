"""Tests for the batch and streaming file listing data source."""

from datetime import timedelta

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from spanlake.core import listing
from spanlake.core.listing import FileListing, list_files, watch_files
from tests.support.tables import assert_same_rows, write_archive

EDGE_CASE_FILES = {
    "top": "1",
    "a/_hidden/.dot": "22",
    "a/b c+%20é/empty": "",
    "a/k=v/x/y/deep": "4444",
}


def get_file_sizes(files):
    return [(path, len(content)) for path, content in files.items()]


def test_lists_all_files_and_balances_large_directory_across_partitions(
    spark, tmp_path
):
    files = EDGE_CASE_FILES | {f"datasets/dataset_{i}.json": "" for i in range(2400)}
    listing_df = list_files(spark, write_archive(tmp_path, files))
    assert_same_rows(listing_df, get_file_sizes(files))
    partition_sizes = [
        row["count"]
        for row in listing_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == min(
        64, spark.sparkContext.defaultParallelism
    ) and max(partition_sizes) < 2 * 2400 / len(partition_sizes)
    with pytest.raises(FileNotFoundError):
        list_files(spark, tmp_path / "missing")


def test_lists_files_in_unmounted_object_store(tmp_path, monkeypatch):
    write_archive(tmp_path / "bucket", EDGE_CASE_FILES)
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setattr(listing, "open_location", lambda _root: (filesystem, "bucket"))
    reader = FileListing({"root": "store://bucket", "tasks": "3"}).reader(None)
    rows = [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    assert_same_rows(
        [tuple(row.values()) for row in rows], get_file_sizes(EDGE_CASE_FILES)
    )


def test_stream_resumes_from_checkpointed_offsets(spark, tmp_path):
    def collect_new_files():
        rows = []
        stream = watch_files(spark, tmp_path / "watched", overlap=timedelta(0))
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _batch_id: rows.extend(map(tuple, batch_df.collect()))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=f"{tmp_path}/progress"
        ).awaitTermination()
        return rows

    write_archive(tmp_path, {"draft": "old"})
    write_archive(tmp_path / "watched", EDGE_CASE_FILES)
    assert_same_rows(collect_new_files(), get_file_sizes(EDGE_CASE_FILES))
    (tmp_path / "draft").rename(tmp_path / "watched/a/renamed")
    write_archive(tmp_path / "watched", {"a/new/empty": ""})
    assert_same_rows(collect_new_files(), [("a/renamed", 3), ("a/new/empty", 0)])
