"""Parquet tables with atomic overwrite, upsert and append."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatsift.operators.narrowing import KeySet
from threatsift.sources import folders
from threatsift.sources.partitions import Partitioning

_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"


def publish_table(rows: DataFrame, folder: str) -> DataFrame:
    """Publish ``rows`` as the folder's latest version and read them back."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(
        folders.publish_version(spark, folder, rows.write.parquet)
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest published version of the table in ``folder``."""
    return spark.read.parquet(folders.resolve_read_path(spark, folder))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key.

    Each commit atomically writes one folder containing only the changed rows. Reads apply these
    changes to the latest snapshot. After ``snapshot_every`` commits the changes are compacted:
    into a new snapshot if they have reached half its size, otherwise into a single change set.
    ``partitioning`` applies to snapshots, including the first commit.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 16
    partitioning: Partitioning | None = None

    def has_commit(self, commit_id: int) -> bool:
        """Check if the given commit has completed."""
        return any(number == commit_id for number, _ in self._commits())

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a commit.

        ``near`` enables partition pruning. The result includes at least the rows with its keys.
        """
        base_folder, *change_folders = self._needed(before) or [None]
        if base_folder is None:
            return _empty_dataframe(self.spark, self.schema)
        if self.partitioning:
            snapshot_df = self.partitioning.read(
                self.spark, f"{self.path}/{base_folder}", self.schema, near
            )
        else:
            snapshot_df = self._load(base_folder)
        if not change_folders:
            return snapshot_df
        unchanged_df = snapshot_df.join(
            self._load(*change_folders), list(self.keys), "left_anti"
        )
        return self._latest(change_folders).unionByName(unchanged_df)

    def lookup(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Add a ``stored`` struct with the table's row for each key, or null if there is none."""
        if not self._needed(before):
            return rows.withColumn("stored", F.lit(None).cast(f"struct<{self.schema}>"))
        key_set = KeySet(rows, self.keys)
        return key_set.with_stored(self.read(before, near=key_set.table))

    def upsert(self, changes_df: DataFrame, commit_id: int | None = None) -> DataFrame:
        """Upsert rows, at most one per key, and return the written rows.

        Reusing a ``commit_id`` writes nothing, so replaying a micro-batch is idempotent.
        Columns outside the table schema appear only in the returned DataFrame.
        """
        if commit_id is None:
            commit_id = max((number for number, _ in self._commits()), default=-1) + 1
        commit_path = self._write(changes_df, commit_id, _CHANGES)
        active_folders = self._needed(commit_id + 1)
        if len(active_folders) > self.snapshot_every:
            sizes = [
                folders.size_in_bytes(self.spark, f"{self.path}/{name}")
                for name in active_folders
            ]
            if 2 * sum(sizes[1:]) >= sizes[0]:
                self._write(self.read(commit_id + 1), commit_id, _SNAPSHOT)
            else:
                self._write(self._latest(active_folders[1:]), commit_id, _MERGED)
        return (
            self.spark.read.schema(changes_df.schema)
            .parquet(commit_path)
            .select(changes_df.columns)
        )

    def _write(self, rows: DataFrame, commit_id: int, kind: str) -> str:
        write_fn = rows.sortWithinPartitions(*self.keys).write.parquet
        if self.partitioning and (kind == _SNAPSHOT or not self._needed(commit_id)):
            write_fn = partial(self.partitioning.write, rows, self.keys)
        return folders.write_once(
            self.spark, self.path, _commit_folder_name(commit_id, kind), write_fn
        )

    def _latest(self, change_folders: list[str]) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(F.desc("commit_path"))
        changes_df = self._load(*change_folders).withColumn(
            "commit_path", F.col("_metadata.file_path")
        )
        latest_df = changes_df.withColumn("age", F.row_number().over(window)).filter(
            "age = 1"
        )
        return latest_df.drop("commit_path", "age")

    def _commits(self) -> list[tuple[int, str]]:
        name_parts = (
            name.split(".") for name in folders.list_children(self.spark, self.path)
        )
        return [(int(number), kind) for number, kind in name_parts]

    def _needed(self, before: int | None) -> list[str]:
        """Return the folder names of the latest snapshot (or first commit) and later changes."""
        commits = [
            (number, kind)
            for number, kind in self._commits()
            if before is None or number < before
        ]
        base_idx = max(
            (i for i, (_, kind) in enumerate(commits) if kind == _SNAPSHOT), default=0
        )
        merged_idx = max(
            (i for i, (_, kind) in enumerate(commits) if kind == _MERGED), default=0
        )
        active_commits = (
            commits[base_idx : base_idx + 1] + commits[max(base_idx + 1, merged_idx) :]
        )
        return [_commit_folder_name(*commit) for commit in active_commits]

    def _load(self, *folder_names: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in folder_names)
        )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, written one run at a time, that skips keys it already contains.

    The first key column should distinguish runs, as a timestamp does, so earlier runs can be
    skipped. Files are sorted by it, so checking a few late rows reads only a few Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def runs(self) -> list[str]:
        """Return the paths of the completed runs, oldest first."""
        return folders.runs(self.spark, self.path)

    def read(self, run_paths: Sequence[str] | None = None) -> DataFrame:
        """Read the given runs, or all runs by default."""
        run_paths = self.runs() if run_paths is None else run_paths
        if not run_paths:
            return _empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*run_paths)

    def append_missing(
        self, rows: DataFrame, label: str = "", disjoint_runs: Collection[str] = ()
    ) -> DataFrame:
        """Append the rows with new keys as a run tagged with ``label``, and return only those.

        ``disjoint_runs`` are assumed to contain none of the incoming keys and are not read.
        """
        if runs_to_check := [run for run in self.runs() if run not in disjoint_runs]:
            existing_keys_df = self.read(runs_to_check).select(*self.keys)
            joined_df = KeySet(rows, self.keys).with_stored(existing_keys_df)
            rows = joined_df.filter("stored IS NULL").drop("stored")
        write_fn = rows.sortWithinPartitions(self.keys[0]).write.parquet
        return self.read([folders.append(self.spark, self.path, write_fn, label)])


def _commit_folder_name(commit_id: int, kind: str) -> str:
    return f"{commit_id:010d}.{kind}"


def _empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)
