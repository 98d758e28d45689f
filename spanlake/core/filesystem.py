"""File operations on any file system that Spark supports."""

import os
import re
from collections.abc import Sequence
from pathlib import Path
from posixpath import basename, dirname
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORE_SCHEMES = {"s3", "s3a", "s3n", "gs", "abfs", "abfss", "wasb", "wasbs"}
# Common file systems limit the length of a file name; object stores limit the length of the full key.
_MAX_NAME_BYTES = 255
_MAX_KEY_BYTES = 1024
_SPARE_KEY_BYTES = 40
# Object stores that lack atomic rename but support conditional writes (put-if-absent).
_CONDITIONAL_STORES = {"s3", "s3a", "s3n", "gs"}
_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, using the Spark application's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._gateway = spark.sparkContext._gateway
        path = self._path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString()

    def child(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self) -> bool:
        return self._fs.exists(self._path(self.location))

    def max_name_bytes(self) -> int:
        """Return the maximum entry name length. Object stores limit the full key, so reserve room for the rest."""
        uri_match = _URI_PATTERN.fullmatch(self.location)
        if uri_match["scheme"] in _OBJECT_STORE_SCHEMES:
            return _MAX_KEY_BYTES - _SPARE_KEY_BYTES - len(uri_match["path"].encode())
        return _MAX_NAME_BYTES

    def parents_of(self, pattern: str) -> list[str]:
        """Return the parent directory name of each path that matches a glob pattern."""
        return [
            basename(dirname(status.getPath().toString()))
            for status in self._glob(pattern)
        ]

    def size_of(self, name: str) -> int | None:
        """Return the total size in bytes of a file or directory, or None if it does not exist."""
        path = self._path(self.child(name))
        return (
            self._fs.getContentSummary(path).getLength()
            if self._fs.exists(path)
            else None
        )

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._path(self.child(name)))

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(
            self._path(self.child(name)), self._path(self.child(new_name))
        ):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def adopt(self, location: str, name: str) -> None:
        """Move a file or directory on the same file system into this directory as `name`."""
        self._fs.mkdirs(self._path(self.location))
        if not self._fs.rename(self._path(location), self._path(self.child(name))):
            raise OSError(f"could not move {location} to {self.child(name)}")

    def create_once(self, name: str, content: bytes) -> bool:
        """Atomically create a small file if it does not exist. Exactly one of any concurrent writers gets True."""
        uri_match = _URI_PATTERN.fullmatch(self.location)
        temp_name = f".{uuid4().hex}"
        if uri_match["scheme"] in _CONDITIONAL_STORES:
            return self._create(name, content)
        if uri_match["scheme"] == "file":
            return _link_if_absent(Path(uri_match["path"], temp_name), name, content)
        self._create(temp_name, content)
        if not (
            created := self._fs.rename(
                self._path(self.child(temp_name)), self._path(self.child(name))
            )
        ):
            self._fs.delete(self._path(self.child(temp_name)), False)
        return created

    def can_concatenate(self) -> bool:
        return self._fs.hasPathCapability(
            self._path(self.location), "fs.capability.paths.concat"
        )

    def concatenate(self, target: str, sources: Sequence[str]) -> None:
        """Move the blocks of `sources` into the empty file `target`. All are absolute paths in one directory of this store."""
        paths = self._gateway.new_array(self._path, len(sources))
        for i, source in enumerate(sources):
            paths[i] = self._path(source)
        self._fs.concat(self._path(target), paths)

    def _create(self, name: str, content: bytes) -> bool:
        path = self._path(self.child(name))
        try:
            stream = (
                self._fs.createFile(path)
                .recursive()
                .overwrite(False)
                .opt(_CONDITIONAL_CREATE_OPTION, True)
                .build()
            )
            stream.write(bytearray(content))
            stream.close()
        except Py4JJavaError:
            if self._fs.exists(path):
                return False
            raise
        return True

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(self._path(f"{escape_glob(self.location)}/{pattern}"))
            or []
        )


def _link_if_absent(draft: Path, name: str, content: bytes) -> bool:
    """Create a file atomically with a hard link, since a rename on a mounted file system overwrites its target."""
    draft.parent.mkdir(parents=True, exist_ok=True)
    draft.write_bytes(content)
    try:
        os.link(draft, draft.with_name(name))
    except FileExistsError:
        return False
    finally:
        draft.unlink()
    return True


def escape_glob(location: str) -> str:
    """Escape glob metacharacters, since Spark's readers interpret paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def open_location(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a `HadoopDirectory.location`, for tasks that handle raw files."""
    uri_match = _URI_PATTERN.fullmatch(location)
    if uri_match["scheme"] == "file":
        return arrow_fs.LocalFileSystem(), uri_match["path"]
    scheme = _ARROW_SCHEMES.get(uri_match["scheme"], uri_match["scheme"])
    filesystem, root = arrow_fs.FileSystem.from_uri(
        f"{scheme}://{uri_match['authority'] or ''}/"
    )
    return filesystem, root.rstrip("/") + uri_match["path"]
