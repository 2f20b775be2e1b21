"""Move messages accepted by their queue from an outbox table to an archive, leaving pending messages in place."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuecast.operators.joins import prefilter_for_join
from queuecast.storage.folders import passing_stages, stage_measuring
from queuecast.storage.tables import COMMIT_NO, CommitTable, RewritableTable

_ARCHIVE_METADATA_SCHEMA = "archived_run int, first_accepted_at timestamp_ntz"
_SHOULD_REMOVE = "_leaves"


class ArchiveCounts(NamedTuple):
    """Counts of messages archived and removed from the outbox. ``removed`` is higher when resuming an interrupted move."""

    archived: int
    removed: int


class OutboxArchive:
    """The archive for an outbox with ``msg_id`` and ``queue_name`` columns. Rows with the same id are duplicates.

    No transaction spans the two tables, so a move takes two commits: append to the archive, then delete from the
    outbox. A failure between them leaves messages in both tables but never loses any. The next run finds them in the
    archive and only deletes them from the outbox. Late-arriving duplicates of archived messages are handled the same
    way. Runs must not be concurrent; the producer may append to the outbox at any time.
    """

    def __init__(self, outbox: RewritableTable, path: str):
        self._outbox = outbox
        self._archive = CommitTable(
            outbox.spark,
            path,
            StructType([*outbox.schema, *StructType.fromDDL(_ARCHIVE_METADATA_SCHEMA)]),
        )

    def read(self) -> DataFrame:
        """Return one row per archived message: its original columns, ``archived_run`` and ``first_accepted_at``."""
        return self._archive.read().drop(COMMIT_NO)

    @passing_stages()
    def move_delivered(self, send_log: DataFrame, run_no: int) -> ArchiveCounts:
        """Archive every message that ``send_log`` shows as accepted by the queue in the message's ``queue_name``.

        All other rows are left unchanged, including duplicates and rows with a null id or queue. Nothing is written if
        there is nothing to move. Messages are selected by id alone; bodies are read and joined once for both commits.
        """
        snapshot = self._outbox.snapshot()
        is_new = ~F.col("is_archived")
        with _persisted_on_disk(snapshot.rows.select("msg_id", "queue_name")) as ids:
            to_remove, *counts = stage_measuring(
                self._leaving(ids, send_log), F.count_if(is_new), F.count("*")
            )
        archive_counts = ArchiveCounts(*counts)
        if not archive_counts.removed:
            return archive_counts
        removal_flags = to_remove.select("msg_id", F.lit(True).alias(_SHOULD_REMOVE))
        with _persisted_on_disk(
            snapshot.rows.join(removal_flags, "msg_id", "left")
        ) as flagged:
            if archive_counts.archived:
                self.add(
                    flagged.where(_SHOULD_REMOVE).drop(_SHOULD_REMOVE),
                    to_remove.where(is_new),
                    run_no,
                )
            self._outbox.rewrite(
                snapshot, flagged.where(F.isnull(_SHOULD_REMOVE)).drop(_SHOULD_REMOVE)
            )
        return archive_counts

    def add(self, rows: DataFrame, confirmed: DataFrame, run_no: int) -> None:
        """Archive the messages whose ``msg_id`` and ``first_accepted_at`` are in ``confirmed`` (a move's first commit)."""
        messages = join_deduplicated(
            rows, confirmed.select("msg_id", "first_accepted_at")
        )
        self._archive.commit(messages.withColumn("archived_run", F.lit(run_no)))

    def _leaving(self, rows: DataFrame, send_log: DataFrame) -> DataFrame:
        """Return the outbox messages to remove: those confirmed as accepted or already archived."""
        in_range = id_range_filter(rows)
        accepted = send_log.where(F.col("accepted") & in_range).select(
            "msg_id", "queue_name", "sent_at"
        )
        archived = (
            self._archive.read()
            .where(in_range)
            .select("msg_id", "queue_name", "archived_run")
        )
        outbox_keys = rows.where(in_range & F.isnotnull("queue_name")).select(
            "msg_id", "queue_name"
        )
        combined = (
            outbox_keys.withColumn("waits", F.lit(True))
            .unionByName(
                accepted.withColumn("confirms", F.lit(True)), allowMissingColumns=True
            )
            .unionByName(archived, allowMissingColumns=True)
        )
        messages = combined.groupBy("msg_id", "queue_name").agg(
            F.bool_or("waits").alias("waits"),
            F.bool_or("confirms").alias("is_confirmed"),
            (F.count("archived_run") > 0).alias("is_archived"),
            F.min("sent_at").alias("first_accepted_at"),
        )
        to_remove = messages.where(
            F.col("waits") & (F.col("is_confirmed") | F.col("is_archived"))
        )
        return to_remove.select("msg_id", "is_archived", "first_accepted_at")


def id_range_filter(rows: DataFrame) -> Column:
    """Build a predicate that restricts ``msg_id`` to the min/max range of ``rows``.

    Ids increase over time, so this lets scans skip most of an append-only log or archive.
    """
    min_id, max_id = rows.agg(F.min("msg_id"), F.max("msg_id")).first()
    return F.col("msg_id").between(min_id or 0, max_id or 0)


def join_deduplicated(rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Deduplicate ``rows`` by ``msg_id`` and join them to ``messages``, which must have one row per ``msg_id``."""
    return (
        prefilter_for_join(rows, messages, ["msg_id"])
        .dropDuplicates(["msg_id"])
        .join(messages, "msg_id")
    )


@contextmanager
def _persisted_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on executor disks for the duration of the block. Unlike staging, this preserves partitioning."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
