"""WARC fixity tests. All pages and archive corruption in this module are synthetic."""

import gzip
import random
import shutil
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from spanlake.llm import queries, warc
from spanlake.llm.fixity import (
    MerkleTree,
    audit_replicas,
    diff_nodes,
    locate_corruption,
)
from spanlake.llm.warc import scan_records, write_warc
from tests.llm.documents import generate_text, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 2, 15, tzinfo=UTC)
PAGES = [
    (page_id, f"https://example.org/{page_id}", generate_text(page_id, 900))
    for page_id in range(300)
]
PAGES += [PAGES[0], (None, None, None), (300, "https://example.org/é\r\nX: y", "")]
PAGES += [(301, "https://example.org/long", generate_text(0, 200_000))]


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "original"
    pages = with_clashing_columns(spark.createDataFrame(PAGES, SCHEMA)).coalesce(1)
    assert write_warc(pages, str(folder), CAPTURED_AT, file_bytes=130_000) == len(PAGES)
    return folder


@pytest.fixture(scope="module")
def records(spark, original):
    return sorted(scan_records(spark, str(original)).collect())


def test_query_reports_exactly_the_corrupted_records(spark, sample):
    expected = []

    def copy_and_corrupt(*folders):
        for path in Path(
            shutil.copytree(*(folder.removeprefix("file:") for folder in folders))
        ).iterdir():
            content = bytearray(path.read_bytes())
            offset = 0
            rng = random.Random(path.name)
            while offset < len(content):
                decompressor = zlib.decompressobj(31)
                decompressor.decompress(content[offset:])
                end = len(content) - len(decompressor.unused_data)
                if rng.random() < 0.1:
                    content[rng.randrange(offset, end)] ^= 1
                    expected.append(("copy", path.name, offset, end - offset))
                offset = end
            path.write_bytes(content)

    actual = queries.replica_damage(spark, sample.folder, copy_and_corrupt).collect()
    assert expected and sorted(row[:4] for row in actual) == sorted(expected)


def test_long_uri_is_not_truncated(spark, tmp_path):
    url = "https://example.org/" + random.Random(0).randbytes(35_000).hex()
    write_warc(
        spark.createDataFrame([(1, url, "page")], SCHEMA).coalesce(1),
        str(tmp_path),
        CAPTURED_AT,
    )
    assert [
        record.target_uri for record in scan_records(spark, str(tmp_path)).collect()
    ] == [url]


def test_task_failure_mid_write_leaves_no_partial_file(
    spark, original, tmp_path, monkeypatch
):
    build_record = warc._record

    def fail_once(page_id, *args):
        if page_id == 0:
            assert all(
                path.read_bytes() == (original / path.name).read_bytes()
                for path in tmp_path.glob("*.gz")
            )
        if page_id == 100 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure for the test")
        return build_record(page_id, *args)

    monkeypatch.setattr(warc, "_record", fail_once)
    write_warc(
        spark.createDataFrame(PAGES, SCHEMA).coalesce(1),
        str(tmp_path),
        CAPTURED_AT,
        file_bytes=130_000,
    )
    actual, expected = (
        {path.name: path.read_bytes() for path in folder.iterdir()}
        for folder in (tmp_path, original)
    )
    assert actual == expected


def test_output_is_valid_warc_and_contains_every_page(original):
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in original.iterdir()
    )
    bodies = []
    while content:
        header, content = content.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and fields["WARC-Date"] == "2024-02-15T00:00:00Z"
            and "X" not in fields
        )
        size = int(fields["Content-Length"])
        bodies.append(content[:size].decode())
        content = content[size + 4 :]
    assert sorted(bodies) == sorted(html or "" for _, _, html in PAGES)


def test_scan_covers_each_byte_once_regardless_of_split_size(spark, original, tmp_path):
    rng = random.Random(0)
    content = bytearray(min(original.iterdir()).read_bytes())
    content[:20] = bytes(20)
    content[30_000:50_000] = rng.randbytes(20_000)
    (tmp_path / "damaged.warc.gz").write_bytes(content[:-5])
    unsplit, split = (
        sorted(scan_records(spark, str(tmp_path), size).collect())
        for size in (2**20, 9000)
    )
    assert unsplit == split and [entry.readable for entry in unsplit].count(False) == 3
    end_offsets = [entry.offset + entry.length for entry in unsplit]
    assert [*(entry.offset for entry in unsplit), len(content) - 5] == [0, *end_offsets]


def test_audit_locates_each_corruption_type(spark, original, records, tmp_path):
    replica = shutil.copytree(original, tmp_path / "copy")
    by_file = [
        [record for record in records if record.file == path.name]
        for path in sorted(replica.iterdir())
    ]
    overwritten, mtime_changed, record_deleted, truncated, emptied = by_file[:5]

    def splice(record, start, stop, replacement):
        content = (replica / record.file).read_bytes()
        before = content[: record.offset + start]
        after = content[record.offset + stop :]
        (replica / record.file).write_bytes(before + replacement + after)

    splice(overwritten[7], 100, 104, b"oops")
    splice(mtime_changed[3], 4, 5, b"\x01")
    splice(record_deleted[-3], 0, record_deleted[-3].length, b"")
    splice(truncated[-2], 50, 10**6, b"")
    splice(emptied[0], 0, 10**7, b"")
    (replica / "_extra.warc.gz").write_bytes(
        (original / overwritten[0].file).read_bytes()[: overwritten[0].length]
    )

    problems = {
        "unreadable": [overwritten[7], truncated[-2], emptied[0]],
        "altered": [mtime_changed[3], record_deleted[-3]],
        "moved": record_deleted[-2:],
        "missing": [truncated[-1], *emptied[1:]],
    }
    expected = [
        ("copy", *record[:3], problem, *record[-2:])
        for problem, rows in problems.items()
        for record in rows
    ]
    expected.append(
        (
            "copy",
            "_extra.warc.gz",
            0,
            overwritten[0].length,
            "unexpected",
            *overwritten[0][-2:],
        )
    )
    actual = audit_replicas(
        spark, str(original), {"copy": str(replica), "intact": str(original)}
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_merkle_diff_traverses_only_mismatched_subtrees(
    spark, records, original, tmp_path
):
    schema = scan_records(spark, str(original)).schema
    target = records[40]
    modified = [
        (*row[:3], b"other", *row[4:]) if row == target else row for row in records
    ]
    intact_tree = MerkleTree.build(
        spark.createDataFrame(records, schema), str(tmp_path / "good")
    )
    corrupt_tree = MerkleTree.build(
        spark.createDataFrame(modified, schema), str(tmp_path / "bad")
    )
    assert (
        intact_tree.root != corrupt_tree.root
        and locate_corruption(intact_tree, intact_tree).collect() == []
    )
    ranges = diff_nodes(intact_tree, corrupt_tree, 4).collect()
    assert [(row.file, row.range) for row in ranges] == [
        (target.file, target.offset >> 16)
    ]

    # Drop all leaves but keep the internal nodes: only the target record's byte range should be compared.
    shutil.copytree(
        tmp_path / "bad", tmp_path / "grafted", ignore=shutil.ignore_patterns("depth-5")
    )
    corrupt_tree.nodes(5).limit(0).write.parquet(str(tmp_path / "grafted/depth-5"))
    mismatches = locate_corruption(
        intact_tree, MerkleTree(spark, str(tmp_path / "grafted"))
    ).collect()
    assert {(row.file, row.offset >> 16) for row in mismatches} == {
        (target.file, target.offset >> 16)
    }


def test_merkle_diff_skips_stored_leaves_of_intact_files(
    spark, records, original, tmp_path, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": "20"})
    schema = scan_records(spark, str(original)).schema
    target = records[0]
    intact_tree = MerkleTree.build(
        spark.createDataFrame(records, schema), str(tmp_path / "good")
    )
    corrupt_tree = MerkleTree.build(
        spark.createDataFrame(records[1:], schema), str(tmp_path / "bad")
    )

    # Zero out the data in unrelated leaf files, keeping the Parquet footers, so reading any of their rows would fail.
    warc_files = {
        path: set(pq.read_table(path)["file"].to_pylist())
        for path in tmp_path.glob("*/depth-5/*.parquet")
    }
    unrelated_paths = [
        path
        for path, files in warc_files.items()
        if len(files) == 1 and target.file not in files
    ]
    assert len(unrelated_paths) > 10
    for path in unrelated_paths:
        content = path.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    assert [
        row[:4] for row in locate_corruption(intact_tree, corrupt_tree).collect()
    ] == [(*target[:3], "missing")]


def test_handles_empty_input_and_rejects_non_empty_output_directory(
    spark, original, tmp_path
):
    assert (
        write_warc(
            spark.createDataFrame([], SCHEMA).coalesce(1), str(tmp_path), CAPTURED_AT
        )
        == 0
    )
    assert audit_replicas(spark, str(tmp_path), {"copy": str(tmp_path)}).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame([], SCHEMA), str(original), CAPTURED_AT)
