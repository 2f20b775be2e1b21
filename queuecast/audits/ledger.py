"""Persistent table of per-message delivery state, loaded incrementally from the send log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.audits.delivery import MESSAGE_KEY_COLUMNS
from queuecast.functions.times import timestamp_ntz_literal
from queuecast.storage.tables import CommitTable, KeyedTable

_ENTRY_SCHEMA = "entry_id string, queue_name string, msg_id long, sent_at timestamp_ntz, accepted boolean"
_TOTALS_SCHEMA = """
    queue_name string, msg_id long, offers long, accepts long, unanswered long,
    first_accepted_at timestamp_ntz, last_sent_at timestamp_ntz"""


class DeliveryLedger:
    """Tracks delivery state idempotently: increments may overlap, be replayed or contain late-arriving rows.

    A load first commits the new entries, then upserts the totals under the same commit number. If it fails
    between the two steps, readers still see the previous totals and the next load applies the pending
    commit. Only messages affected by an increment are written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = CommitTable(spark, f"{path}/entries", _ENTRY_SCHEMA)
        self._totals = KeyedTable(
            spark, f"{path}/totals", _TOTALS_SCHEMA, MESSAGE_KEY_COLUMNS
        )

    def load(
        self, send_log: DataFrame, since: str | None = None, before: str | None = None
    ) -> None:
        """Ingest entries sent between ``since`` (inclusive) and ``before`` (exclusive).

        The bounds also limit which stored entries are scanned for deduplication.
        """
        in_range = F.lit(True)
        if since:
            in_range &= F.col("sent_at") >= timestamp_ntz_literal(since)
        if before:
            in_range &= F.col("sent_at") < timestamp_ntz_literal(before)
        increment_df = (
            send_log.where(in_range)
            .where(F.isnotnull("msg_id"))
            .select(self._entries.schema.names)
            .distinct()
        )
        self._entries.commit(
            increment_df.join(
                self._entries.read().where(in_range), "entry_id", "left_anti"
            )
        )
        for commit_number in sorted(
            self._entries.commits().keys() - self._totals.changes.commits().keys()
        ):
            self._add_to_totals(commit_number)

    def read(self) -> DataFrame:
        """Return one row per queue and message, with a ``state`` of ``delivered``, ``in_doubt`` or ``rejected``."""
        state = (
            F.when(F.col("accepts") > 0, "delivered")
            .when(F.col("unanswered") > 0, "in_doubt")
            .otherwise("rejected")
        )
        return self._totals.read().withColumn("state", state).drop("unanswered")

    def _add_to_totals(self, commit_number: int) -> None:
        is_accepted = F.col("accepted").eqNullSafe(True)
        increment_df = self._entries.read([commit_number]).select(
            *MESSAGE_KEY_COLUMNS,
            F.lit(1).alias("offers"),
            is_accepted.cast("long").alias("accepts"),
            F.isnull("accepted").cast("long").alias("unanswered"),
            F.when(is_accepted, F.col("sent_at")).alias("first_accepted_at"),
            F.col("sent_at").alias("last_sent_at"),
        )
        existing_df = self._totals.read(
            matching=increment_df.select(MESSAGE_KEY_COLUMNS).distinct()
        )
        totals_df = (
            increment_df.unionByName(existing_df)
            .groupBy(MESSAGE_KEY_COLUMNS)
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in ("offers", "accepts", "unanswered")
                ),
                F.min("first_accepted_at").alias("first_accepted_at"),
                F.max("last_sent_at").alias("last_sent_at"),
            )
        )
        self._totals.upsert(totals_df, commit_number)
