"""Versioned Parquet tables whose active files are tracked in a manifest, by owner (a project or dataset).

Each manifest row is either an owner record or, when `table` is set, one of the owner's data files. A new record
fully replaces the owner's data. Each commit (see `commit_log`) adds one manifest part and creates a new version.
"""

from collections.abc import Sequence
from copy import copy
from typing import ClassVar, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spanlake.core.filesystem import HadoopDirectory, escape_glob
from spanlake.core.frames import create_empty_df
from spanlake.core.keyed import join_lookup_table, total
from spanlake.core.listing import list_files
from spanlake.sources.commit_log import CommitLog

# Once the manifest has this many parts, the next commit compacts them into one.
MAX_MANIFEST_PARTS = 16

_CHANGE_TYPE_SQL = """CASE
    WHEN count(before) = 0 THEN 'added'
    WHEN count(after) = 0 THEN 'withdrawn'
    WHEN count(after) < count(*) THEN 'replaced'
    WHEN count(before) < count(*) THEN 'amended' END"""


class ManifestLayout(NamedTuple):
    """Manifest configuration: the commit `log` folder, the `owner` column, and the `record` and `file` schemas.

    `counted` is the subset of `tables` for which `PublishedTables.changes` reports row counts.
    """

    log: str
    owner: str
    record: str
    file: str
    tables: Sequence[str]
    counted: Sequence[str]

    @property
    def schema(self) -> str:
        return f"{self.record}, version bigint, table string, {self.file}"


class PublishedTables:
    """Base class for manifest-backed tables.

    With `as_of`, reads are pinned to that version regardless of later commits, as long as its files are retained.
    """

    layout: ClassVar[ManifestLayout]

    def __init__(self, spark: SparkSession, folder: str, as_of: int | None = None):
        self.spark = spark
        self._folder = HadoopDirectory(spark, folder)
        self._commits = CommitLog(spark, self._folder.child(self.layout.log))
        self._as_of = as_of
        self._hidden: DataFrame | None = None
        if as_of is not None and not 0 <= as_of <= self.version():
            raise ValueError(f"{self._folder.location} has no version {as_of}")

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return self._commits.last_version()

    def at(self, version: int) -> Self:
        return type(self)(self.spark, self._folder.location, version)

    def differences(self, since: int) -> tuple[Self, Self]:
        """Return snapshots of version `since` and this version, excluding the (file, owner) pairs common to both."""
        before, after = self.at(since), copy(self)
        after._as_of = self.version() if self._as_of is None else self._as_of
        before._hidden, after._hidden = after._files(), before._files()
        return before, after

    def changes(self, since: int) -> DataFrame:
        """Return the owners whose files differ from version `since`, reading only the manifest.

        Each row has the `change` type (added, withdrawn, replaced, or amended if files were only appended) and
        row counts in `<table>_before` and `<table>_after`.
        """
        snapshots = {"before": self.at(since), "after": self}
        owner_col = self.layout.owner
        before_df, after_df = (
            snapshot._files().withColumn(side, F.lit(True))
            for side, snapshot in snapshots.items()
        )
        row_counts = (
            total(F.when(F.col(side) & (F.col("table") == table), F.col("rows"))).alias(
                f"{table}_{side}"
            )
            for table in self.layout.counted
            for side in snapshots
        )
        files_by_owner = before_df.join(
            after_df, ["file", owner_col, "table", "rows"], "full"
        ).groupBy(owner_col)
        return files_by_owner.agg(
            F.expr(_CHANGE_TYPE_SQL).alias("change"), *row_counts
        ).where("change IS NOT NULL")

    def restore(self, version: int, records: DataFrame, seen: int) -> None:
        """Roll back the owners in `records` to the files they had at `version`, without copying any data.

        Raises `FileNotFoundError` if any of those files has since been deleted, and `ConcurrentCommitError` if
        `seen` is no longer the latest version. In both cases the target is left unchanged.
        """
        owner_col = self.layout.owner
        files_df = self.at(version)._files().join(records, owner_col, "left_semi")
        stored_files_df = list_files(self.spark, self._folder.location).selectExpr(
            "path AS file"
        )
        if missing := files_df.join(stored_files_df, "file", "left_anti").first():
            raise FileNotFoundError(
                f"{missing[owner_col]} of version {version} has lost its file {missing.file}"
            )
        self._commit([records, files_df], seen + 1)

    def unused_files(self) -> DataFrame:
        """Return the `path` and `size` of data files that the manifest does not reference.

        These come from replaced or incomplete loads, including loads that are still running.
        """
        is_data_file = F.col("path").rlike(
            rf"\A(?:{'|'.join(self.layout.tables)})/[^/]+/[^/]+(?<!\.crc|/_SUCCESS)\z"
        )
        stored_files_df = list_files(self.spark, self._folder.location).where(
            is_data_file
        )
        return stored_files_df.join(
            self._manifest().selectExpr("file AS path"), "path", "left_anti"
        )

    def _records(self) -> DataFrame:
        return (
            self._manifest()
            .where("table IS NULL")
            .select(*DataType.fromDDL(self.layout.record).names, "version")
        )

    def _files(self) -> DataFrame:
        columns = "table", self.layout.owner, *DataType.fromDDL(self.layout.file).names
        files_df = self._manifest().where("table IS NOT NULL").select(*columns)
        return (
            files_df
            if self._hidden is None
            else files_df.join(self._hidden, ["file", self.layout.owner], "left_anti")
        )

    def _manifest(self) -> DataFrame:
        parts = self._commits.folders(self._as_of)
        entries = self._read(parts, self.layout.schema)
        return self._live(entries) if len(parts) > 1 else entries

    def _live(self, entries: DataFrame) -> DataFrame:
        """Return each owner's latest record and the files committed with or after it."""
        latest_versions_df = (
            entries.where("table IS NULL")
            .groupBy(self.layout.owner)
            .agg(F.max("version").alias("since"))
        )
        joined_df = join_lookup_table(
            entries, latest_versions_df, [self.layout.owner], "inner"
        )
        return joined_df.where("version >= since").select(*entries.columns)

    def _united(self, change_dfs: Sequence[DataFrame]) -> DataFrame:
        """Union owner records and file entries into a DataFrame with the manifest schema."""
        entries = create_empty_df(self.spark, self.layout.schema)
        for change_df in change_dfs:
            entries = entries.unionByName(change_df, allowMissingColumns=True).select(
                *entries.columns
            )
        return entries

    def _commit(self, change_dfs: Sequence[DataFrame], version: int) -> None:
        entries = self._united(change_dfs).withColumn(
            "version", F.lit(version).cast("long")
        )
        parts = self._commits.folders(version - 1)
        if len(parts) >= MAX_MANIFEST_PARTS:
            entries = self._live(entries.union(self._read(parts, self.layout.schema)))
            parts = []
        new_part = f"manifest/{uuid4().hex}"
        entries.hint("rebalance").write.parquet(self._folder.child(new_part))
        self._commits.commit(version, [*parts, new_part])

    def _read(self, paths: Sequence[str], schema: str) -> DataFrame:
        locations = [escape_glob(self._folder.child(path)) for path in paths]
        return (
            self.spark.read.schema(schema).parquet(*locations)
            if locations
            else create_empty_df(self.spark, schema)
        )
