"""Monitor the outbox and send log streams, and flag messages that their queue did not accept in time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from queuecast.functions.times import timestamp_ntz_literal
from queuecast.storage.folders import passing_stages, stage
from queuecast.storage.tables import DELETED, KeyedTable

_MESSAGE_KEY = ["msg_id", "queue_name"]
_UNCONFIRMED_SCHEMA = "msg_id long, queue_name string, created_at timestamp_ntz, first_accepted_at timestamp_ntz"


class ConfirmationWatch:
    """Maintains a table of messages that have not been accepted within ``timeout`` of their creation.

    A stream-stream join would buffer every row and need a watermark that drops late data. Instead, both
    streams feed one aggregation with two timestamps per message. Either stream may run ahead, late rows are
    never dropped, and a late-arriving confirmation corrects the table. State grows with the number of messages,
    so start the writer through ``runs``, which configures a disk-backed state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        timeout: timedelta = timedelta(hours=1),
    ):
        self._table = KeyedTable(spark, table_path, _UNCONFIRMED_SCHEMA, _MESSAGE_KEY)
        self._deadline = F.col("created_at") + F.lit(timeout)

    def writer(
        self, outbox_df: DataFrame, send_log_df: DataFrame, checkpoint_path: str
    ) -> DataStreamWriter:
        created_df = outbox_df.where(
            F.isnotnull("value") & F.isnotnull("queue_name")
        ).select(*_MESSAGE_KEY, "created_at")
        accepted_df = (
            send_log_df.where("accepted")
            .where(F.isnotnull("msg_id"))
            .select(*_MESSAGE_KEY, "sent_at")
        )
        messages_df = (
            created_df.unionByName(accepted_df, allowMissingColumns=True)
            .groupBy(_MESSAGE_KEY)
            .agg(
                F.min("created_at").alias("created_at"),
                F.min("sent_at").alias("first_accepted_at"),
            )
        )
        writer = messages_df.writeStream.outputMode("update").foreachBatch(self._update)
        return writer.option("checkpointLocation", checkpoint_path)

    def flagged(self, as_of: str | None = None) -> DataFrame:
        """Return messages that missed a deadline earlier than ``as_of``. If omitted, all deadlines count as expired."""
        unconfirmed_df = self._table.read()
        return (
            unconfirmed_df.where(self._deadline < timestamp_ntz_literal(as_of))
            if as_of
            else unconfirmed_df
        )

    @passing_stages()
    def _update(self, batch_df: DataFrame, batch_no: int) -> None:
        """Upsert unconfirmed messages and delete stored ones now known to have been accepted on time."""
        if self._table.changes.has_commit(batch_no):
            # This replayed batch is already committed, but the aggregation must still run to checkpoint its state.
            batch_df.write.format("noop").mode("append").save()
            return
        is_on_time = F.coalesce(
            F.col("first_accepted_at") <= self._deadline, F.lit(False)
        )
        status_df = stage(
            batch_df.where(F.isnotnull("created_at")).withColumn(DELETED, is_on_time)
        )
        confirmed_df = self._table.read(
            matching=status_df.where(DELETED).select(_MESSAGE_KEY), before=batch_no
        )
        self._table.upsert(
            status_df.where(~F.col(DELETED)).unionByName(
                confirmed_df.withColumn(DELETED, F.lit(True))
            ),
            batch_no,
        )
