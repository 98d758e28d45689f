"""Migration target tables, stored as Parquet and published atomically after they are written.

Each load writes to new folders and stays invisible until a single commit (see `manifest`) publishes all of its
data. An interrupted load leaves only unreferenced files that readers ignore, and concurrent loads do not lose rows.
"""

from collections.abc import Sequence
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spanlake.core.frames import create_empty_df
from spanlake.functions.json_values import CELL_SCHEMA
from spanlake.schemas import LOSS_COUNT_COLUMNS, TABLE_SCHEMAS
from spanlake.sources.commit_log import ConcurrentCommitError
from spanlake.sources.manifest import ManifestLayout, PublishedTables
from spanlake.sources.wide_table import CELLS_COLUMN, MANIFEST_SCHEMA, WideTable

SPANS = "spans"
ANNOTATIONS = "annotations"
HELD_ANNOTATIONS = "held_annotations"
EXAMPLES = "examples"
EXPERIMENTS = "experiments"
RUNS = "runs"

_SCHEMAS = {
    SPANS: f"""
        project string, pos bigint, span_id string, trace_id string, parent_id string, name string,
        span_kind string, status_code string, status_message string, session_id string, model string,
        status string, start_time timestamp_ltz, end_time timestamp_ltz, prompt_tokens bigint,
        completion_tokens bigint, attributes map<string,{CELL_SCHEMA}>, times map<string,timestamp_ltz>""",
    ANNOTATIONS: "project string, span_id string",
    HELD_ANNOTATIONS: """
        project string, span_id string, values map<string,struct<label:string,score:double>>, notes string""",
    EXAMPLES: f"target_id string, pos bigint, example_id string, fields map<string,{CELL_SCHEMA}>",
    EXPERIMENTS: "target_id string, experiment_id string, name string, runs_count bigint",
    RUNS: "target_id string, experiment_id string, pos bigint, example_id string, output string, extras string",
}


class TraceTarget(PublishedTables):
    """Target tables for spans with wide-format evaluations, wide-format annotations, and held annotations.

    Publishing a project overwrites it. The manifest lists each project's active files, so reads never open replaced
    files. Each span file contains a single project. There are far fewer annotations, so small projects share
    annotation files and replaced rows are filtered out on read.
    """

    layout = ManifestLayout(
        log="trace_commits",
        owner="project",
        record=", ".join(
            [
                TABLE_SCHEMAS["import_ledger"],
                *(f"{name} bigint" for name in (*LOSS_COUNT_COLUMNS, "digest")),
            ]
        ),
        file=MANIFEST_SCHEMA.removeprefix("project string, "),
        tables=(SPANS, ANNOTATIONS, HELD_ANNOTATIONS),
        counted=(SPANS, ANNOTATIONS),
    )

    def write(self, table: str, df: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
        """Write sparse wide rows without publishing them. Return the new files with totals for the `summed` columns."""
        template_df = create_empty_df(self.spark, _SCHEMAS[table])
        folder = f"{table}/{uuid4().hex}"
        extra_columns = [name for name in (CELLS_COLUMN, *summed) if name in df.columns]
        aligned_df = template_df.unionByName(df, allowMissingColumns=True).select(
            *template_df.columns, *extra_columns
        )
        key_col = "pos" if table == SPANS else "span_id"
        wide_table = WideTable.write(
            aligned_df,
            self._folder.child(folder),
            key_col,
            summed,
            pooled=table != SPANS,
        )
        return wide_table.files.withColumns(
            {"table": F.lit(table), "file": F.concat(F.lit(f"{folder}/"), "file")}
        )

    def publish(
        self, projects_df: DataFrame, file_dfs: Sequence[DataFrame] = ()
    ) -> None:
        """Commit `projects_df` as the project records and replace those projects' files with `file_dfs`.

        Projects are fully overwritten, so on a commit conflict this simply retries with the next version.
        """
        project_files_df = self._united(file_dfs).join(
            projects_df, "project", "left_semi"
        )
        while True:
            with suppress(ConcurrentCommitError):
                return self._commit([projects_df, project_files_df], self.version() + 1)

    def amend(self, table: str, df: DataFrame, seen: int | None = None) -> None:
        """Append late-arriving rows to published projects in a single commit.

        The rows are dropped the next time their project is overwritten. Raises `ConcurrentCommitError` if `seen`
        is no longer the latest version.
        """
        seen = self.version() if seen is None else seen
        self._commit(
            [self.write(table, df).join(self.projects(), "project", "left_semi")],
            seen + 1,
        )

    def projects(self) -> DataFrame:
        """Return one record per project: its ledger fields, loss counts, file `digest` and `version`."""
        return self._records()

    def table(self, name: str) -> WideTable:
        files_df = (
            self._files()
            .where(F.col("table") == name)
            .select(*DataType.fromDDL(MANIFEST_SCHEMA).names)
        )
        return WideTable(
            self._folder.location, DataType.fromDDL(_SCHEMAS[name]), files_df
        )

    def spans(
        self, project: str | None = None, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return spans with their populated evaluation columns, optionally filtered by project and evaluation name."""
        return self.table(SPANS).of(project).only(names).read()

    def annotations(
        self, project: str | None = None, names: Sequence[str] | None = None
    ) -> DataFrame:
        return self.table(ANNOTATIONS).of(project).only(names).read()

    def held_annotations(self) -> DataFrame:
        """Return the cleaned annotations that were not loaded during import, grouped by span."""
        held_table = self.table(HELD_ANNOTATIONS)
        return held_table.sparse(*held_table.shared.names)

    def pending_annotations(self) -> DataFrame:
        """Return the held annotations that have not been loaded yet."""
        loaded_df = (
            self.table(ANNOTATIONS)
            .among(self.table(HELD_ANNOTATIONS).files)
            .sparse("project", "span_id")
        )
        return self.held_annotations().join(
            loaded_df, ["project", "span_id"], "left_anti"
        )


class DatasetTarget(PublishedTables):
    """Target tables for flattened examples, experiments and runs. A dataset exists once it is in the catalogue.

    Small datasets share files. The manifest lists the files that contain each dataset's active rows, so reads open
    only those files and filter out replaced rows in files that another dataset still references.
    """

    layout = ManifestLayout(
        log="dataset_commits",
        owner="dataset_name",
        record="""
            dataset_name string, target_id string, created_at timestamp_ltz,
            folder string, dataset_id string, examples_count bigint, digest bigint, withdrawn boolean""",
        file="file string, rows bigint",
        tables=(EXAMPLES, EXPERIMENTS, RUNS),
        counted=(EXAMPLES, EXPERIMENTS, RUNS),
    )

    def next_version(self) -> int:
        """Return the version number for the next commit.

        Call this before reading the catalogue, so `publish` can detect concurrent commits that may have used the names.
        """
        return self.version() + 1

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write rows without publishing them. Return the row count (`rows`) per `target_id` and new `file`."""
        folder = f"{table}/{uuid4().hex}"
        df.write.parquet(self._folder.child(folder))
        file_path = F.concat(F.lit(f"{folder}/"), "_metadata.file_name").alias("file")
        written_df = self._read([folder], "target_id string").select(
            "target_id", F.lit(table).alias("table"), file_path
        )
        return written_df.groupBy(*written_df.columns).agg(F.count("*").alias("rows"))

    def publish(
        self, datasets_df: DataFrame, version: int, file_dfs: Sequence[DataFrame] = ()
    ) -> None:
        """Upsert datasets by `name` along with their files in `file_dfs`, and remove those marked `withdrawn`.

        Raises `ConcurrentCommitError` if `version` has already been committed.
        """
        records_df = datasets_df.withColumnRenamed("name", "dataset_name")
        names_df = records_df.select("target_id", "dataset_name")
        self._commit(
            [
                records_df,
                *(files_df.join(names_df, "target_id") for files_df in file_dfs),
            ],
            version,
        )

    def datasets(self) -> DataFrame:
        """Return one record per dataset. `folder`, `dataset_id` and `digest` are set only for imported datasets."""
        return self._records().where("withdrawn IS NOT TRUE").drop("withdrawn")

    def catalogue(self) -> DataFrame:
        return self.datasets().selectExpr(
            "dataset_name AS name", "target_id", "created_at"
        )

    def examples(self, dataset_name: str | None = None) -> DataFrame:
        return self._rows(EXAMPLES, dataset_name)

    def experiments(self, dataset_name: str | None = None) -> DataFrame:
        return self._rows(EXPERIMENTS, dataset_name)

    def runs(self, dataset_name: str | None = None) -> DataFrame:
        return self._rows(RUNS, dataset_name)

    def _rows(self, table: str, dataset_name: str | None) -> DataFrame:
        """Read a table's active rows with a `dataset_name` column, optionally filtered to one dataset."""
        files_df = self._files().where(F.col("table") == table)
        files_df = (
            files_df
            if dataset_name is None
            else files_df.where(F.col("dataset_name") == dataset_name)
        )
        paths = files_df.select("file").distinct().toArrow()[0].to_pylist()
        if not paths:
            return create_empty_df(
                self.spark, f"{_SCHEMAS[table]}, dataset_name string"
            )
        stored_df = self._read(paths, _SCHEMAS[table])
        # File names are safe to use as a join key because Spark includes the write job's ID in each one.
        active_files_df = files_df.join(self._records(), "dataset_name").select(
            "target_id",
            F.substring_index("file", "/", -1).alias("file_name"),
            "dataset_name",
        )
        return (
            stored_df.select("*", "_metadata.file_name")
            .join(active_files_df, ["target_id", "file_name"])
            .drop("file_name")
        )
