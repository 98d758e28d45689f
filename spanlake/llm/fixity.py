"""Verify that replicas of a WARC collection are identical, and locate the records that differ.

Each replica is summarised as a Merkle tree. The leaves are record digests, and each internal node
hashes its children in order:

    record -> 64 KiB range of offsets -> 16 MiB section -> file -> one of 1,024 groups of files -> root

Trees are persisted, so a replica is scanned once, in place, and can be compared with another replica or an earlier
snapshot of itself. Matching roots end the audit. Otherwise only the children of differing nodes are compared, level
by level. Nodes are clustered by file group, so Parquet statistics let the traversal skip intact groups.
"""

from collections.abc import Mapping
from functools import cached_property, partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.filesystem import escape_glob
from spanlake.core.frames import create_empty_df
from spanlake.core.scratch import ScratchDirectory, checkpoint, stage
from spanlake.llm.warc import scan_records

# A node at depth `d` is keyed by the first `d` of these columns.
PATH_LEVELS = ("file_group", "file", "section", "range", "offset")
FINDINGS_SCHEMA = "file string, offset long, length long, problem string, record_id string, target_uri string"
_FILE_GROUPS = 1024
_SECTION_BITS = 24
_RANGE_BITS = 16


class MerkleTree:
    """A Merkle tree stored in `folder` as one Parquet table per depth."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def build(cls, records: DataFrame, folder: str) -> Self:
        """Build a tree from the output of `warc.scan_records` and write it to a new folder."""
        tree = cls(records.sparkSession, folder)
        path_columns = {
            "file_group": F.pmod(F.xxhash64("file"), F.lit(_FILE_GROUPS)),
            "section": F.shiftright("offset", _SECTION_BITS),
            "range": F.shiftright("offset", _RANGE_BITS),
        }
        records.withColumns(path_columns).write.parquet(
            f"{folder}/depth-{len(PATH_LEVELS)}"
        )
        for depth in reversed(range(len(PATH_LEVELS))):
            children = F.sort_array(
                F.collect_list(F.struct(PATH_LEVELS[depth], "digest"))
            )
            digest = F.unhex(F.sha2(F.to_json(children), 256)).alias("digest")
            nodes = tree.nodes(depth + 1).groupBy(*PATH_LEVELS[:depth]).agg(digest)
            nodes.sortWithinPartitions(nodes.columns).write.parquet(
                f"{folder}/depth-{depth}"
            )
        return tree

    def nodes(self, depth: int) -> DataFrame:
        return self.spark.read.parquet(f"{escape_glob(self.folder)}/depth-{depth}")

    @cached_property
    def root(self) -> str:
        return self.nodes(0).first()["digest"].hex()


def diff_nodes(trusted: MerkleTree, replica: MerkleTree, depth: int) -> DataFrame:
    """Return the nodes at `depth` that differ or exist in only one tree, as `expected` and `found` structs."""

    def union_nodes(level: int) -> DataFrame:
        expected = trusted.nodes(level).select(
            *PATH_LEVELS[:level], F.struct("*").alias("expected")
        )
        found = replica.nodes(level).select(
            *PATH_LEVELS[:level], F.struct("*").alias("found")
        )
        return expected.unionByName(found, allowMissingColumns=True)

    def find_mismatches(nodes: DataFrame, level: int) -> DataFrame:
        aggs = (
            F.first(side, ignorenulls=True).alias(side)
            for side in ("expected", "found")
        )
        return stage(
            nodes.groupBy(*PATH_LEVELS[:level])
            .agg(*aggs)
            .where("expected.digest IS DISTINCT FROM found.digest")
        )

    mismatches = find_mismatches(union_nodes(1), 1)
    # At most `_FILE_GROUPS` values are collected. As a literal list, they are pushed down to all lower-level scans.
    file_groups = [
        row["file_group"] for row in mismatches.select("file_group").collect()
    ]
    for level in range(2, depth + 1):
        children = union_nodes(level).where(F.col("file_group").isin(file_groups))
        mismatches = find_mismatches(
            children.join(mismatches, list(PATH_LEVELS[: level - 1]), "left_semi"),
            level,
        )
    return mismatches


def locate_corruption(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return a `FINDINGS_SCHEMA` row for each offset where the trees differ. The `problem` column is one of:

    unreadable   the replica's bytes at this offset are not a valid record
    altered      the replica has a complete record here, but not the expected one
    moved        the expected record is elsewhere in the file, as happens after bytes are deleted or inserted
    missing      the replica does not contain the expected record
    unexpected   the replica has a record here that is not in the trusted file
    """
    if trusted.root == replica.root:
        return create_empty_df(trusted.spark, FINDINGS_SCHEMA)
    leaves = diff_nodes(trusted, replica, len(PATH_LEVELS)).select(
        "file", "offset", "expected", "found"
    )
    unpivoted = leaves.selectExpr(
        "*",
        "stack(2, 'expected', expected.digest, 'found', found.digest) AS (side, digest)",
    )
    digest_window = Window.partitionBy("file", "digest")
    on_both_sides = F.min("side").over(digest_window) != F.max("side").over(
        digest_window
    )
    flagged = unpivoted.where("digest IS NOT NULL").withColumn("moved", on_both_sides)
    problem_expr = """CASE
        WHEN NOT found.readable THEN 'unreadable'
        WHEN side = 'found' THEN 'unexpected'
        WHEN moved THEN 'moved'
        WHEN found IS NULL THEN 'missing'
        ELSE 'altered' END AS problem"""
    return flagged.where(
        "side = 'expected' OR (expected IS NULL AND NOT moved)"
    ).selectExpr(
        "file",
        "offset",
        "coalesce(expected.length, found.length) AS length",
        problem_expr,
        "coalesce(expected.record_id, found.record_id) AS record_id",
        "coalesce(expected.target_uri, found.target_uri) AS target_uri",
    )


def audit_replicas(
    spark: SparkSession, trusted_folder: str, replicas: Mapping[str, str]
) -> DataFrame:
    """Compare folders of `.warc.gz` files, keyed by replica name, with a trusted folder.

    Returns a `replica` column followed by the `FINDINGS_SCHEMA` columns. Intact replicas produce no rows, and
    neither does an audit of empty folders. A missing, extra, empty or truncated file is reported through its
    records. Duplicate records are distinguished by offset.
    """
    with ScratchDirectory(spark, "fixity") as scratch:

        def build_tree(index: int, folder: str) -> MerkleTree:
            return MerkleTree.build(
                scan_records(spark, folder), scratch.path(f"tree-{index}")
            )

        tasks = (
            partial(build_tree, *args)
            for args in enumerate([trusted_folder, *replicas.values()])
        )
        trusted_tree, *replica_trees = run_concurrently(spark, *tasks)
        findings = (
            locate_corruption(trusted_tree, tree).select(F.lit(name), "*")
            for name, tree in zip(replicas, replica_trees)
        )
        return checkpoint(
            reduce(
                DataFrame.union,
                findings,
                create_empty_df(spark, f"replica string, {FINDINGS_SCHEMA}"),
            )
        )
