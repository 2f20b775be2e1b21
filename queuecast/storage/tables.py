"""Parquet tables with numbered, atomic commits.

Stateful jobs need two guarantees that a plain Parquet folder lacks: partial writes must be invisible
to readers, and replayed writes must be idempotent. Existing files are never overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuecast.storage.folders import (
    create_file,
    ensure_folder,
    matching_paths,
    read_file,
    remove_temp_folder,
)

COMMIT_NO = "commit_no"
DELETED = "deleted"
BUCKET = "key_bucket"

_COMMIT_MARKER = "_COMMITTED"
_NOTE = "_NOTE"


class CommitTable:
    """An append-only, single-writer table. A commit becomes visible once its marker file exists.

    Marker lookups require storage requests, so each call checks only the commits it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self._partition_by = partition_by
        self._written: dict[int, str] = {}
        self.path = ensure_folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def commits(self, after: int = -1, before: int | None = None) -> dict[int, str]:
        """Map commit numbers between ``after`` and ``before`` (exclusive) to their folders, in ascending order."""
        return {
            number: folder
            for number in self._begun(before)
            if number > after and (folder := self._folder(number))
        }

    def last_commit(self, before: int | None = None) -> int:
        """Return the latest commit number (less than ``before``, if given), or -1 if there is none."""
        return next(filter(self.has_commit, reversed(self._begun(before))), -1)

    def has_commit(self, number: int) -> bool:
        """Return whether the commit exists. The lookup cost is independent of table size."""
        return self._folder(number) is not None

    def commit(
        self, rows: DataFrame, number: int | None = None, note: str | None = None
    ) -> int:
        """Append ``rows`` as commit ``number``, which defaults to the next number. No-op if that commit exists.

        Args:
            note: Short text to store as commit metadata.
        """
        number = self.last_commit() + 1 if number is None else number
        if not self.has_commit(number):
            folder = f"{self.path}/{COMMIT_NO}={number}/write_id={uuid.uuid4().hex}"
            rows.select(self.schema.names).write.parquet(
                folder, partitionBy=self._partition_by
            )
            if note is not None:
                create_file(self.spark, f"{folder}/{_NOTE}", note.encode())
            create_file(self.spark, f"{folder}/{_COMMIT_MARKER}")
            self._written[number] = folder
        return number

    def note(self, number: int) -> str:
        """Return a commit's note. The commit must have been written with one."""
        return read_file(self.spark, f"{self._folder(number)}/{_NOTE}").decode()

    def drop_own_commits(self, max_number: int) -> None:
        """Delete commits written by this instance, up to and including ``max_number``. Earlier runs' commits are kept."""
        for number in [number for number in self._written if number <= max_number]:
            remove_temp_folder(self.spark, self._written.pop(number))

    def read(self, numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given commits (all by default), including a ``commit_no`` column. Commit -1 is treated as empty."""
        commits = (
            self.commits()
            if numbers is None
            else {number: self._folder(number) for number in numbers if number >= 0}
        )
        if missing_commits := [
            number for number, folder in commits.items() if folder is None
        ]:
            raise KeyError(f"{self.path} has no commit {missing_commits[0]}")
        folders = list(commits.values())
        schema = (
            StructType(list(self.schema))
            .add(COMMIT_NO, "long")
            .add("write_id", "string")
        )
        if not folders:
            empty_df = (
                self.spark.range(0)
                .select(F.lit(None).cast(schema.toNullable()).alias("row"))
                .limit(0)
            )
            return empty_df.select("row.*").drop("write_id")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .drop("write_id")
        )

    def _begun(self, before: int | None) -> list[int]:
        """Return the numbers of started commits, complete or not, from a single listing of the table root."""
        numbers = (
            int(path.rpartition("=")[2])
            for path in matching_paths(self.spark, f"{self.path}/{COMMIT_NO}=*")
        )
        return sorted(number for number in numbers if before is None or number < before)

    def _folder(self, number: int) -> str | None:
        markers = matching_paths(
            self.spark, f"{self.path}/{COMMIT_NO}={number}/write_id=*/{_COMMIT_MARKER}"
        )
        return markers[0].removesuffix(f"/{_COMMIT_MARKER}") if markers else None


class Snapshot(NamedTuple):
    """A point-in-time view of a ``RewritableTable``, with the commit number of the last append it covers."""

    rows: DataFrame
    last_append: int


class RewritableTable:
    """An unkeyed table that one job appends to while another deletes rows. Duplicates are preserved.

    Deletes are copy-on-write: the remaining rows of a snapshot are committed as a rewrite that supersedes only that
    snapshot. Concurrent appends are unaffected, and an interrupted rewrite leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._appends = CommitTable(spark, f"{path}/appends", schema)
        self._rewrites = CommitTable(spark, f"{path}/rewrites", schema)
        self.spark, self.schema = spark, self._appends.schema

    def append(self, rows: DataFrame) -> None:
        _, rewritten_through = self._last_rewrite()
        self._appends.commit(
            rows, max(rewritten_through, self._appends.last_commit()) + 1
        )

    def snapshot(self) -> Snapshot:
        rewrite_no, rewritten_through = self._last_rewrite()
        append_commits = self._appends.commits(after=rewritten_through)
        snapshot_df = self._rewrites.read([rewrite_no]).unionByName(
            self._appends.read(append_commits)
        )
        return Snapshot(
            snapshot_df.drop(COMMIT_NO), max(append_commits, default=rewritten_through)
        )

    def read(self) -> DataFrame:
        return self.snapshot().rows

    def rewrite(self, snapshot: Snapshot, remaining_df: DataFrame) -> None:
        """Replace the rows of ``snapshot`` with ``remaining_df``."""
        self._rewrites.commit(remaining_df, note=str(snapshot.last_append))

    def superseded_folders(self) -> list[str]:
        """Return the folders that new snapshots no longer read. Their owner may delete them once existing readers finish."""
        rewrite_no, rewritten_through = self._last_rewrite()
        return [
            *self._appends.commits(before=rewritten_through + 1).values(),
            *self._rewrites.commits(before=rewrite_no).values(),
        ]

    def _last_rewrite(self) -> tuple[int, int]:
        """Return the commit numbers of the latest rewrite and the last append it covers, or (-1, -1) if there is none."""
        rewrite_no = self._rewrites.last_commit()
        return rewrite_no, (
            int(self._rewrites.note(rewrite_no)) if rewrite_no >= 0 else -1
        )


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the changed rows, and reads take the latest version of each key. Every ``snapshot_every``
    upserts, a full snapshot is written as the base for later reads. Snapshots are hash-partitioned on the first key
    column into ``buckets`` partitions, so key lookups benefit from partition pruning. The bucket count must never change.
    The previous snapshot is retained so that the last upsert can be replayed. Commits superseded by that snapshot are
    deleted, but only if this run wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key_columns: Sequence[str],
        snapshot_every: int = 20,
        buckets: int = 256,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage_schema = StructType(list(schema)).add(DELETED, "boolean")
        self.changes = CommitTable(spark, f"{path}/changes", storage_schema)
        self._snapshots = CommitTable(
            spark,
            f"{path}/snapshots",
            StructType([*storage_schema]).add(BUCKET, "integer"),
            BUCKET,
        )
        self._columns = schema.names
        self._keys = list(key_columns)
        self._snapshot_every = snapshot_every
        self._buckets = buckets

    def upsert(self, rows: DataFrame, number: int | None = None) -> int:
        """Upsert ``rows``, which must be unique by key. Rows whose ``deleted`` column is true delete their key.

        As with ``CommitTable.commit``, replaying a commit ``number`` is idempotent.
        """
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, F.lit(False))
        number = self.changes.commit(rows, number)
        last_snapshot_no = self._snapshots.last_commit()
        if number - last_snapshot_no >= self._snapshot_every:
            snapshot_df = self.read(before=number + 1).withColumns(
                {DELETED: F.lit(False), BUCKET: self._bucket()}
            )
            self._snapshots.commit(snapshot_df.repartition(BUCKET), number)
            self._snapshots.drop_own_commits(last_snapshot_no - 1)
            self.changes.drop_own_commits(last_snapshot_no)
        return number

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Args:
            matching: Filter by a semi join with this DataFrame on all its columns, which must be key columns.
            before: Read the table as it was before this commit, which must not predate the second most recent snapshot.
        """
        snapshot_no = self._snapshots.last_commit(before)
        change_commits = self.changes.commits(snapshot_no, before)
        snapshot_df = self._snapshots.read([snapshot_no])
        if (
            snapshot_no >= 0
            and matching is not None
            and self._keys[0] in matching.columns
        ):
            matching_buckets = matching.select(self._bucket()).distinct().collect()
            snapshot_df = snapshot_df.where(
                F.col(BUCKET).isin([bucket for (bucket,) in matching_buckets])
            )
        versions_df = snapshot_df.drop(BUCKET).unionByName(
            self.changes.read(change_commits)
        )
        if matching is not None:
            versions_df = versions_df.join(matching, matching.columns, "left_semi")
        if (snapshot_no >= 0) + len(change_commits) > 1:
            value_columns = [
                name
                for name in versions_df.columns
                if name not in (*self._keys, COMMIT_NO)
            ]
            latest_version = F.max_by(F.struct(*value_columns), COMMIT_NO).alias(
                "newest"
            )
            versions_df = (
                versions_df.groupBy(self._keys)
                .agg(latest_version)
                .select(*self._keys, "newest.*")
            )
        return versions_df.where(~F.col(DELETED)).select(self._columns)

    def _bucket(self) -> Column:
        key_field = self.changes.schema[self._keys[0]]
        return F.pmod(
            F.hash(F.col(key_field.name).cast(key_field.dataType)), F.lit(self._buckets)
        )
