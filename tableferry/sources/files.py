"""Access file metadata and small records through the same Hadoop file systems that Spark uses.

This module never reads or writes table rows: data files are only listed and renamed.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from contextlib import closing
from functools import lru_cache, partial
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from tableferry.errors import FerryError

# A copy must fail on corrupt or missing files, even if the session is configured to ignore them.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Hadoop URI schemes of object stores, where a rename copies every object.
OBJECT_STORES = {"s3", "s3a", "s3n", "gs", "wasb", "wasbs", "oss", "cosn"}

_TOKEN_PATTERN = re.compile("ferry_[0-9a-f]{32}")
_PATH_CACHE_SIZE = 1024


def new_token() -> str:
    """Generate a unique token that a run includes in the names of all its internal folders and tables."""
    return f"ferry_{uuid.uuid4().hex}"


def version_id(token: str) -> str:
    """Return the token's UUID. It identifies the table versions that a run writes, which persist after the run."""
    return token.removeprefix("ferry_")


def has_token(name: str) -> bool:
    return _TOKEN_PATTERN.search(name) is not None


def parent_of(path: str) -> str:
    return path.rpartition("/")[0]


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _scheme_and_authority(path: str) -> tuple[str, str]:
    """Return a path's URI scheme and authority."""
    return urlsplit(path)[:2]


def same_file_system(first_path: str, second_path: str) -> bool:
    """Return whether two qualified paths share a file system, so files can be renamed between them."""
    return _scheme_and_authority(first_path) == _scheme_and_authority(second_path)


def supports_metadata_rename(path: str) -> bool:
    """Return whether renaming a qualified path is a metadata-only operation."""
    return _scheme_and_authority(path)[0] not in OBJECT_STORES


class Files:
    def __init__(self, spark: SparkSession):
        # Cache Path and FileSystem objects: each costs one Py4J round trip to create and another to release.
        self._path = lru_cache(_PATH_CACHE_SIZE)(
            partial(getattr(spark._jvm, "org.apache.hadoop.fs.Path"))
        )
        self._systems: dict[tuple[str, str], Any] = {}
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, location: str) -> tuple[Any, Any]:
        path = self._path(location)
        fs_key = _scheme_and_authority(location)
        if fs_key not in self._systems:
            self._systems[fs_key] = path.getFileSystem(self._conf)
        return self._systems[fs_key], path

    def qualify(self, location: str) -> str:
        """Return the canonical path: absolute, with its scheme, and with local symlinks resolved."""
        fs, path = self._open(location)
        qualified = fs.makeQualified(path).toString()
        if qualified.startswith("file:"):
            return "file:" + os.path.realpath(qualified.removeprefix("file:"))
        return qualified.rstrip("/")

    def exists(self, location: str) -> bool:
        fs, path = self._open(location)
        return fs.exists(path)

    def is_file(self, location: str) -> bool:
        fs, path = self._open(location)
        return fs.isFile(path)

    def make_folder(self, location: str) -> None:
        """Create a folder if it does not exist. An existing folder is accepted regardless of who created it."""
        fs, path = self._open(location)
        if not fs.mkdirs(path):
            raise OSError(f"could not create {location}")

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths, relative to ``folder``, that match a glob pattern."""
        fs, path = self._open(f"{escape_glob(folder)}/{pattern}")
        statuses = fs.globStatus(path)
        if not statuses:
            return []
        depth = pattern.count("/") + 1
        # Concatenate the paths in the JVM, since fetching them individually costs several Py4J calls per file.
        listing = self._as_sequence(self._paths_of(statuses)).mkString("\n")
        return sorted(
            "/".join(line.split("/")[-depth:]) for line in listing.split("\n")
        )

    def rename(self, source: str, destination: str) -> None:
        fs, path = self._open(source)
        if not fs.rename(path, self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def read_text(self, location: str) -> str:
        fs, path = self._open(location)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, location: str, text: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_location = f"{location}.{uuid.uuid4().hex}.draft"
        fs, path = self._open(temp_location)
        with closing(fs.create(path)) as stream:
            stream.write(text.encode())
        self.rename(temp_location, location)

    def read_record(self, location: str) -> dict | None:
        return json.loads(self.read_text(location)) if self.exists(location) else None

    def write_record(self, location: str, record: dict) -> None:
        self.write_text(location, json.dumps(record))

    def discard(self, folder: str, token: str) -> None:
        """Delete a folder owned by the run that ``token`` identifies. Raise ``FerryError`` for any other path."""
        if not _TOKEN_PATTERN.fullmatch(token) or version_id(token) not in self.qualify(
            folder
        ):
            raise FerryError(f"{folder} was not made by this run and is left alone")
        fs, path = self._open(folder)
        fs.delete(path, True)

    def make_scratch_folder(self, parent: str) -> str:
        """Create a temporary folder under ``parent`` that is deleted when the Spark application exits."""
        folder = f"{self.qualify(parent)}/{uuid.uuid4().hex}"
        self.make_folder(folder)
        fs, path = self._open(folder)
        fs.deleteOnExit(path)
        return folder
