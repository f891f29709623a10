"""Atomic writes of output folders on any file system that Spark can write to.

Output is written to a hidden staging folder and renamed on completion, so readers never see
partial results from an interrupted job. Output is never deleted, only superseded by publishing a
newer version. Each folder supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

Writer = Callable[[str], object]

_VERSION_PREFIX = "version-"
_RUN_PREFIX = "run-"


class TemporaryFolder:
    """A randomly named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/threatsift-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    """Check if any file or folder matches ``path``, which may be a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def to_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, in the format Spark uses for input file names."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString().replace(":///", ":/")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its resolved absolute path, including the scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_once(spark: SparkSession, folder: str, name: str, write_fn: Writer) -> str:
    """Atomically write ``folder/name`` with ``write_fn`` unless it exists, and return its path."""
    path = f"{folder}/{name}"
    fs, target_path = _get_fs_and_path(spark, path)
    if not fs.exists(target_path):
        staging_path = f"{folder}/_staging-{uuid.uuid4().hex}"
        write_fn(staging_path)
        if fs.exists(target_path) or not fs.rename(
            _get_fs_and_path(spark, staging_path)[1], target_path
        ):
            raise OSError(
                f"Could not move {staging_path} to {path}; is another job writing there?"
            )
    return path


def publish_version(spark: SparkSession, folder: str, write_fn: Writer) -> str:
    """Write a new version of ``folder`` that supersedes earlier ones, and return its path."""
    return _write_next(spark, folder, _VERSION_PREFIX, write_fn)


def append(spark: SparkSession, folder: str, write_fn: Writer, label: str = "") -> str:
    """Append a new run to ``folder`` with ``write_fn`` and return its path.

    An optional ``label`` identifies the writer and follows the number: ``run-00000007.<label>``.
    """
    return _write_next(spark, folder, _RUN_PREFIX, write_fn, label and f".{label}")


def number_of(path: str) -> int:
    """Return the one-based sequence number of a run or version."""
    return int(_basename(path).partition(".")[0][-8:])


def get_run_label(path: str) -> str:
    """Return the run label set by :func:`append`, or an empty string if there is none."""
    return _basename(path).partition(".")[2]


def runs(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all appended runs, oldest first."""
    return _list_numbered_paths(spark, folder, _RUN_PREFIX)


def get_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest published version, if any."""
    return max(_list_numbered_paths(spark, folder, _VERSION_PREFIX), default=None)


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the latest version under ``path``, or ``path`` itself if it is unversioned."""
    return get_latest_version(spark, path) or path


def _write_next(
    spark: SparkSession, folder: str, prefix: str, write_fn: Writer, suffix: str = ""
) -> str:
    last_number = max(
        map(number_of, _list_numbered_paths(spark, folder, prefix)), default=0
    )
    return write_once(spark, folder, f"{prefix}{last_number + 1:08d}{suffix}", write_fn)


def _list_numbered_paths(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    pattern = rf"{prefix}\d{{8}}" + (r"(\..+)?" if prefix == _RUN_PREFIX else "")
    return [
        f"{folder}/{name}"
        for name in list_children(spark, folder)
        if re.fullmatch(pattern, name)
    ]


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
