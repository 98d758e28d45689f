"""Versioned commit log with optimistic concurrency control."""

from collections.abc import Sequence

from pyarrow.fs import FileSelector
from pyspark.sql import SparkSession

from spanlake.core.filesystem import HadoopDirectory, open_location


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer committed the version first. None of this writer's changes are visible."""


class CommitLog:
    """A log with one small commit file per version, listing the folders in that version.

    A writer reads `last_version`, writes new folders that readers cannot see yet, and commits them as the next version.
    The commit succeeds only if no other writer has committed in the meantime, so it is never based on stale state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = HadoopDirectory(spark, folder)
        self._filesystem, self._base = open_location(self._folder.location)

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if the log is empty."""
        entries = self._filesystem.get_file_info(
            FileSelector(self._base, allow_not_found=True)
        )
        return max(
            (int(entry.base_name) for entry in entries if entry.base_name.isdecimal()),
            default=-1,
        )

    def folders(self, version: int | None = None) -> list[str]:
        """Return the folders in the given version, defaulting to the latest."""
        version = self.last_version() if version is None else version
        if version < 0:
            return []
        with self._filesystem.open_input_stream(
            f"{self._base}/{version:020d}"
        ) as commit_file:
            return commit_file.read().decode().split()

    def commit(self, version: int, folders: Sequence[str]) -> None:
        if not self._folder.create_once(f"{version:020d}", "\n".join(folders).encode()):
            raise ConcurrentCommitError(
                f"another job has just written version {version} of {self._folder.location}"
            )
