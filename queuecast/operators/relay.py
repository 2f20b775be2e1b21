"""Relay an outbox table to its queues over repeated runs, until each message is archived or dead-lettered."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.messages import (
    MAX_REQUEST_BYTES,
    first_matching_check,
    is_fifo,
    is_non_empty,
    stable_dedup_id,
)
from queuecast.operators.archive import (
    OutboxArchive,
    id_range_filter,
    join_deduplicated,
)
from queuecast.operators.dead_letters import message_checks
from queuecast.operators.send_log import is_unreachable, publish_with_log, read_log
from queuecast.sink.messages import GROUP
from queuecast.sink.options import QueueOptions
from queuecast.sources.tables import SCHEMAS
from queuecast.storage.folders import (
    ensure_folder,
    passing_stages,
    stage,
    stage_measuring,
)
from queuecast.storage.tables import COMMIT_NO, CommitTable, RewritableTable, Snapshot

MAX_FAULTS = 3

#: A settled message is already archived or dead-lettered, and only needs to be removed from the outbox.
_SETTLED = "settled"
_DELIVERED = "delivered"
_HOPELESS = "hopeless"
_OWED = "owed"
_DEDUP_ID = "_dedup_id"


class RelayRunStats(NamedTuple):
    """Message counts for one run. ``unreachable`` messages are excluded from ``offered`` and stay pending (``owed``)."""

    run_no: int
    offered: int
    unreachable: int
    archived: int
    given_up: int
    owed: int


class OutboxRelay:
    """Scheduled job that relays an outbox. Its directory holds the outbox, send log, archive and dead-letter tables.

    Producers may append to ``outbox`` at any time. Each run deduplicates the pending messages, sends each once and logs
    the replies. It then archives accepted messages and dead-letters undeliverable ones: those the service would reject
    as invalid, and those rejected ``max_faults`` times with a sender fault. Messages that were throttled, got no reply or
    have an unreachable queue stay pending for the next run. Rows without a ``msg_id`` cannot be tracked and are not sent.

    All decisions are based on the stored tables, and removing a message from the outbox is its last step. A run can
    therefore fail at any point: the next one resends nothing the log confirms and writes no duplicates.
    Runs must not overlap.
    """

    def __init__(self, spark: SparkSession, path: str, max_faults: int = MAX_FAULTS):
        if max_faults < 1:
            raise ValueError(
                "A message must be rejected at least once before it is given up"
            )
        self.outbox = RewritableTable(spark, f"{path}/outbox", SCHEMAS["outbox"])
        self.archive = OutboxArchive(self.outbox, f"{path}/archive")
        self._dead_letters = CommitTable(
            spark,
            f"{path}/dead-letters",
            f"{SCHEMAS['outbox']}, given_up_run int, reason string",
        )
        self._runs = CommitTable(
            spark,
            f"{path}/runs",
            ", ".join(f"{name} long" for name in RelayRunStats._fields),
        )
        self._log_path = ensure_folder(spark, f"{path}/log")
        self._spark = spark
        self._max_faults = max_faults

    def send_log(self) -> DataFrame:
        return read_log(self._spark, self._log_path)

    def dead_letters(self) -> DataFrame:
        """Return the dead-lettered messages, with ``given_up_run`` and the failed check or last error code as ``reason``.

        To retry a message, append it to the outbox under a new id, with the old id as ``resend_of``.
        """
        return self._dead_letters.read().drop(COMMIT_NO)

    def history(self) -> DataFrame:
        """Return the ``RelayRunStats`` of every completed run. An interrupted run's number is reused by the next run."""
        return self._runs.read().drop(COMMIT_NO)

    @passing_stages()
    def run(self, options: QueueOptions) -> RelayRunStats:
        """Send each pending message in the current snapshot to its queue, log the replies and clean up the outbox.

        Messages for FIFO queues carry their group and a deduplication id, so the queue can deduplicate an in-doubt message
        that is resent. Later messages can arrive before one that stays pending; use ``hold_back`` where order matters.
        """
        run_no = self._runs.last_commit() + 1
        snapshot = self.outbox.snapshot()
        validated = stage(_validate_messages(snapshot.rows))
        in_id_range = id_range_filter(validated)
        send_counts = self._offer(
            snapshot.rows, self._standings(validated, in_id_range), options
        )
        stats = RelayRunStats(
            run_no,
            *send_counts,
            *self._clear(snapshot, self._standings(validated, in_id_range), run_no),
        )
        columns = (
            F.lit(count).cast("long").alias(name)
            for name, count in stats._asdict().items()
        )
        self._runs.commit(
            self._spark.range(1, numPartitions=1).select(*columns), run_no
        )
        return stats

    def _standings(self, validated: DataFrame, in_id_range: Column) -> DataFrame:
        """Derive each message's status from the log, archive and dead letters in one aggregation, without reading bodies."""
        is_sender_fault = ~F.col("accepted") & F.col("sender_fault")
        sources = (
            validated.withColumn("waits", F.lit(True)),
            self.send_log()
            .where(in_id_range)
            .select("msg_id", "accepted", "sender_fault", "sent_at", "error_code"),
            self.archive.read().where(in_id_range).select("msg_id", "archived_run"),
            self.dead_letters().where(in_id_range).select("msg_id", "given_up_run"),
        )
        messages = (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
            .groupBy("msg_id")
            .agg(
                F.bool_or("waits").alias("waits"),
                F.min("flaw").alias("flaw"),
                F.min(F.when(F.col("accepted"), F.col("sent_at"))).alias(
                    "first_accepted_at"
                ),
                F.count_if(is_sender_fault).alias("faults"),
                F.max_by("error_code", F.when(is_sender_fault, F.col("sent_at"))).alias(
                    "last_fault"
                ),
                (F.count("archived_run") + F.count("given_up_run") > 0).alias(
                    "is_settled"
                ),
            )
        )
        status_checks = {
            _SETTLED: F.col("is_settled"),
            _DELIVERED: F.isnotnull("first_accepted_at"),
            _HOPELESS: F.isnotnull("flaw") | (F.col("faults") >= self._max_faults),
        }
        status = first_matching_check(status_checks, _OWED)
        reason = F.coalesce("flaw", "last_fault")
        return messages.where("waits").select(
            "msg_id",
            status.alias("standing"),
            reason.alias("reason"),
            "first_accepted_at",
        )

    def _offer(
        self, rows: DataFrame, statuses: DataFrame, options: QueueOptions
    ) -> tuple[int, int]:
        """Send the pending messages, and return the number attempted and the number whose queue was unreachable."""
        pending, num_pending = stage_measuring(
            statuses.where(F.col("standing") == _OWED).select("msg_id"), F.count("*")
        )
        if not num_pending:
            return 0, 0
        fifo_columns = {
            GROUP: F.when(is_fifo(), F.col(GROUP)),
            _DEDUP_ID: F.when(is_fifo(), stable_dedup_id("msg_id")),
        }
        # Cap the request size: an oversized request would count as a sender fault for every message in it.
        request_bytes = options.max_request_bytes or MAX_REQUEST_BYTES
        send_options = replace(
            options,
            optional_group_column=GROUP,
            dedup_id_column=_DEDUP_ID,
            max_request_bytes=request_bytes,
        )
        receipts = publish_with_log(
            stage(join_deduplicated(rows, pending)).withColumns(fifo_columns),
            send_options,
            self._log_path,
        )
        num_unreachable = (
            receipts.where(is_unreachable()).agg(F.sum("rows")).first()[0] or 0
        )
        return num_pending - num_unreachable, num_unreachable

    def _clear(
        self, snapshot: Snapshot, statuses: DataFrame, run_no: int
    ) -> tuple[int, int, int]:
        """Move finished messages out of the outbox, and return the archived, dead-lettered and pending counts."""
        status = F.col("standing")
        counts = (
            F.count_if(status == value)
            for value in (_SETTLED, _DELIVERED, _HOPELESS, _OWED)
        )
        finished, num_settled, num_delivered, num_failed, num_pending = stage_measuring(
            statuses, *counts, keep=status != _OWED
        )
        if num_delivered:
            self.archive.add(
                snapshot.rows, finished.where(status == _DELIVERED), run_no
            )
        if num_failed:
            reasons = finished.where(status == _HOPELESS).select("msg_id", "reason")
            self._dead_letters.commit(
                join_deduplicated(snapshot.rows, reasons).withColumn(
                    "given_up_run", F.lit(run_no)
                )
            )
        if num_settled or num_delivered or num_failed:
            self.outbox.rewrite(
                snapshot, snapshot.rows.join(finished, "msg_id", "left_anti")
            )
        return num_delivered, num_failed, num_pending


def _validate_messages(rows: DataFrame) -> DataFrame:
    """Return each non-null ``msg_id`` with its first failed validation check as ``flaw``, or null if it is valid."""
    failed_check = first_matching_check(
        {"no_queue": ~is_non_empty("queue_name"), **message_checks()}
    )
    with_size_limit = rows.where(F.isnotnull("msg_id")).withColumn(
        "max_bytes", F.lit(MAX_REQUEST_BYTES)
    )
    return with_size_limit.select("msg_id", failed_check.alias("flaw"))
