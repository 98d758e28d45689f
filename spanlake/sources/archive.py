"""The JSON archive used as the intermediate format between the source and the target.

    projects/<project>/project_metadata.json
    projects/<project>/traces.json, evaluations.json, annotations.json
    datasets/[<folder>/]datasets.json
    datasets/[<folder>/]dataset_<id>_examples.json, dataset_<id>_experiments.json

A single export writes its dataset files directly into `datasets/` (the *flat* layout). An archive that
combines several exports stores each in its own subfolder. The layouts may be mixed: files directly
in `datasets/` are treated as an additional folder with an empty name.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.filesystem import HadoopDirectory
from spanlake.core.frames import create_single_row_df
from spanlake.core.listing import list_files
from spanlake.core.scratch import ScratchDirectory, stage
from spanlake.functions import json_values as js
from spanlake.schemas import SPAN_TEXT_KEYS
from spanlake.sources.json_arrays import ArrayScan, explode_segments, summarize_files
from spanlake.sources.json_documents import write_arrays, write_files
from spanlake.sources.json_segments import RANGE_BYTES, FileSizeStats, read_segments

METADATA = "metadata"
TRACES = "traces"
EVALUATIONS = "evaluations"
ANNOTATIONS = "annotations"
CATALOGUE = "catalogue"
EXAMPLES = "examples"
EXPERIMENTS = "experiments"
OTHER_KIND = "other"

FILE_COLUMNS = ("path", "kind", "project", "folder", "dataset_id")
FLAT_CATALOGUE_PATH = "datasets/datasets.json"
SKIPPED_FILES_REPORT = "skipped_files.json"

_ID_KEY_SQL = f"if(kind = '{TRACES}', '{SPAN_TEXT_KEYS['span_id']}', 'id') AS id_key"

logger = logging.getLogger(__name__)


def is_valid_file_name(name: Column, max_bytes: int | None = None) -> Column:
    """Check that `name` is a single valid path component, no longer than `max_bytes` if given."""
    is_component = ~name.rlike(r"\A\.{0,2}\z|[/\x00]")
    return (
        is_component
        if max_bytes is None
        else is_component & (F.octet_length(name) <= max_bytes)
    )


def project_path(kind: Column | str) -> Column:
    """Build the archive path of the file of the given kind for each row's project."""
    stem = "project_metadata" if isinstance(kind, str) and kind == METADATA else kind
    return F.concat(
        F.lit("projects/"), "project", F.lit("/"), F.lit(stem), F.lit(".json")
    ).alias("path")


def dataset_file_name(kind: str) -> Column:
    return F.concat(F.lit("dataset_"), "dataset_id", F.lit(f"_{kind}.json"))


def dataset_path(kind: str) -> Column:
    """Build the flat-layout path of the examples or experiments file for each row's dataset."""
    return F.concat(F.lit("datasets/"), dataset_file_name(kind)).alias("path")


def with_path_metadata(files: DataFrame, flat_datasets: bool = True) -> DataFrame:
    """Add the `kind`, `project`, `folder` and `dataset_id` columns parsed from each file's `path`.

    If `flat_datasets` is false, files directly in `datasets/` are classified as `OTHER_KIND`.
    """
    folder_sql = f"CASE WHEN size(steps) > 2 THEN nullif(steps[1], '') WHEN size(steps) = 2 AND {flat_datasets} THEN '' END"
    dataset_regex = r"r'(?s)\Adataset_(.*)_(examples|experiments)\.json\z'"
    parsed_df = files.withColumn("steps", F.split("path", "/")).selectExpr(
        "*",
        "if(steps[0] = 'projects' AND size(steps) > 2, nullif(steps[1], ''), NULL) AS project",
        f"if(steps[0] = 'datasets', {folder_sql}, NULL) AS folder",
        "if(size(steps) <= 3, element_at(steps, -1), NULL) AS file_name",
    )
    kind_sql = f"""CASE
        WHEN project IS NOT NULL AND file_name = 'project_metadata.json' THEN '{METADATA}'
        WHEN project IS NOT NULL AND file_name IN ('traces.json', 'evaluations.json', 'annotations.json')
            THEN substring_index(file_name, '.', 1)
        WHEN folder IS NOT NULL AND file_name = 'datasets.json' THEN '{CATALOGUE}'
        WHEN folder IS NOT NULL AND file_name RLIKE {dataset_regex} THEN regexp_extract(file_name, {dataset_regex}, 2)
        ELSE '{OTHER_KIND}' END"""
    dataset_id_sql = f"if(kind IN ('{EXAMPLES}', '{EXPERIMENTS}'), regexp_extract(file_name, {dataset_regex}, 1), NULL)"
    classified_df = parsed_df.withColumn("kind", F.expr(kind_sql)).withColumn(
        "dataset_id", F.expr(dataset_id_sql)
    )
    return classified_df.drop("steps", "file_name")


class Archive(ABC):
    """Read interface for an archive. Filter `files`, then pass the result to `scan` or `contents`."""

    files: DataFrame
    """One row per file, with the `FILE_COLUMNS` and its `size` in bytes."""

    def files_of(self, *kinds: str) -> DataFrame:
        return self.files.where(F.col("kind").isin(*kinds))

    @abstractmethod
    def scan(
        self,
        files: DataFrame,
        tracked_keys: Sequence[str] = (),
        keep_errors: bool = False,
    ) -> ArrayScan:
        """Read files as JSON arrays of records, reporting which `tracked_keys` appear in each file.

        An unreadable file fails the scan unless `keep_errors` is true, in which case its `error` is recorded.
        """

    @abstractmethod
    def contents(self, files: DataFrame, keep_errors: bool = False) -> DataFrame:
        """Read small files in full, returning the `FILE_COLUMNS`, `content` and any read `error` (see `scan`)."""

    @abstractmethod
    def inspect(self, tracked_keys: Sequence[str]) -> ArrayScan:
        """Scan the archive, reading each file at most once and recording errors. Only catalogue rows are guaranteed.

        The result's `files` lists every file with its `size` and, for metadata files, an `is_json` flag.
        """


class PackedArchive(Archive):
    """An archive stored as a table with the `path` and `content` of each file."""

    def __init__(self, packed_df: DataFrame, flat_datasets: bool = True):
        files_df = packed_df.selectExpr(
            "path", "content", "bigint(octet_length(content)) AS size"
        )
        self.files = with_path_metadata(files_df, flat_datasets)

    def scan(
        self,
        files: DataFrame,
        tracked_keys: Sequence[str] = (),
        keep_errors: bool = False,
    ) -> ArrayScan:
        rows = self._rows(
            files.selectExpr(*FILE_COLUMNS, "content AS text"), tracked_keys
        )
        return ArrayScan(
            rows, summarize_files(rows, FILE_COLUMNS), FILE_COLUMNS, any_split=False
        )

    def contents(self, files: DataFrame, keep_errors: bool = False) -> DataFrame:
        return files.selectExpr(*FILE_COLUMNS, "content", "string(NULL) AS error")

    def inspect(self, tracked_keys: Sequence[str]) -> ArrayScan:
        kind, content = F.col("kind"), F.col("content")
        is_json = F.when(kind == METADATA, js.is_valid(content)).alias("is_json")
        text = F.when(~kind.isin(OTHER_KIND, METADATA), content).alias("text")
        rows = stage(
            self._rows(
                self.files.select(*FILE_COLUMNS, "size", is_json, text), tracked_keys
            )
            .where((kind == CATALOGUE) | F.expr("index IS NULL OR index = 0"))
            .withColumn("record", F.when(kind == CATALOGUE, F.col("record")))
        )
        return ArrayScan(
            rows,
            summarize_files(rows, [*FILE_COLUMNS, "size", "is_json"]),
            FILE_COLUMNS,
            any_split=False,
        )

    @staticmethod
    def _rows(df: DataFrame, tracked_keys: Sequence[str]) -> DataFrame:
        defaults = (
            "0L AS part",
            "false AS split",
            "0L AS first_pos",
            "false AS continues",
            "string(NULL) AS error",
        )
        return explode_segments(
            df.selectExpr("*", *defaults, "bigint(NULL) AS digest", _ID_KEY_SQL),
            tracked_keys,
        )


def unpack(packed_df: DataFrame, folder: str) -> None:
    """Extract a packed archive to files under `folder`.

    Paths that escape the folder or exceed the file system's name limit are skipped and listed in
    `SKIPPED_FILES_REPORT`.
    """
    spark = packed_df.sparkSession
    max_bytes = HadoopDirectory(spark, folder).max_name_bytes()
    is_valid_path = F.forall(
        F.split("path", "/"), lambda component: is_valid_file_name(component, max_bytes)
    )
    report_path = F.lit(SKIPPED_FILES_REPORT).alias("path")
    skipped_df = packed_df.where(~is_valid_path).select(
        report_path, js.quote(F.col("path")).alias("text")
    )
    _, is_complete = run_concurrently(
        spark,
        lambda: write_files(
            packed_df.where(is_valid_path).selectExpr("path", "content AS text"), folder
        ),
        skipped_df.isEmpty,
    )
    if not is_complete:
        write_arrays(
            skipped_df, create_single_row_df(spark, report_path), folder, ["text"]
        )
        logger.warning(
            "Some files could not be laid out; see %s/%s", folder, SKIPPED_FILES_REPORT
        )


class FolderArchive(Archive):
    """An archive stored on a file system. Files are listed and read in Spark tasks, and large files are split.

    Read results are staged in shared storage and removed on exit when the archive is used as a context manager.
    Pass `entries`, a DataFrame of file paths and sizes, to read only those files and skip the directory listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        flat_datasets: bool = True,
        entries: DataFrame | None = None,
        range_bytes: int = RANGE_BYTES,
    ):
        self.spark = spark
        self._entries = entries
        self._root = HadoopDirectory(spark, folder).location
        self._flat_datasets = flat_datasets
        self._range_bytes = range_bytes
        self.scratch = ScratchDirectory(spark, "archive")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.scratch.__exit__(*error)

    @cached_property
    def files(self) -> DataFrame:
        entries = (
            list_files(self.spark, self._root)
            if self._entries is None
            else self._entries
        )
        return self.scratch.stage(with_path_metadata(entries, self._flat_datasets))

    def scan(
        self,
        files: DataFrame,
        tracked_keys: Sequence[str] = (),
        keep_errors: bool = False,
    ) -> ArrayScan:
        size_stats = FileSizeStats.of(files)
        segments_df = self._segments(files, size_stats, self._range_bytes, keep_errors)
        rows = self.scratch.stage(
            explode_segments(segments_df.selectExpr("*", _ID_KEY_SQL), tracked_keys)
        )
        summaries_df = summarize_files(rows, FILE_COLUMNS)
        any_split = size_stats.largest > self._range_bytes
        # With split files or `keep_errors`, every downstream step rereads the summaries, so materialise them.
        summaries_df = (
            self.scratch.stage(summaries_df)
            if any_split or keep_errors
            else summaries_df
        )
        return ArrayScan(
            rows, summaries_df, FILE_COLUMNS, any_split, size_stats.largest
        )

    def contents(self, files: DataFrame, keep_errors: bool = False) -> DataFrame:
        size_stats = FileSizeStats.of(files)
        unsplit_df = self._segments(
            files, size_stats, max(self._range_bytes, size_stats.largest), keep_errors
        )
        return self.scratch.stage(
            unsplit_df.selectExpr(*FILE_COLUMNS, "text AS content", "error")
        )

    def digests(self, files: DataFrame) -> DataFrame:
        """Return each file's `FILE_COLUMNS` and the same `digest` as `scan`. Files are read but not parsed."""
        segments_df = self._segments(
            files, FileSizeStats.of(files), self._range_bytes, keep_errors=True
        )
        return segments_df.groupBy(*FILE_COLUMNS).agg(
            F.bit_xor("digest").alias("digest")
        )

    def inspect(self, tracked_keys: Sequence[str]) -> ArrayScan:
        scan = self.scan(
            self.files.where(~F.col("kind").isin(OTHER_KIND, METADATA)),
            tracked_keys,
            keep_errors=True,
        )
        metadata_df = self.contents(self.files_of(METADATA), keep_errors=True)
        metadata_checks_df = metadata_df.select(
            "path", "error", js.is_valid(F.col("content")).alias("is_json")
        )
        array_summaries_df = scan.files.select(
            "path", "records", "keys", "error", "split"
        )
        summaries_df = array_summaries_df.unionByName(
            metadata_checks_df, allowMissingColumns=True
        )
        return replace(scan, files=self.files.join(summaries_df, "path", "left"))

    def _segments(
        self,
        files: DataFrame,
        size_stats: FileSizeStats,
        range_bytes: int,
        keep_errors: bool,
    ) -> DataFrame:
        # A single experiment can contain most of a file's runs, so allow splitting within an experiment too.
        inputs_df = files.withColumn("cut_lists", F.col("kind") == EXPERIMENTS)
        segments_df = read_segments(
            inputs_df,
            self._root,
            size_stats,
            range_bytes=range_bytes,
            keep_errors=keep_errors,
        )
        return with_path_metadata(segments_df, self._flat_datasets)
