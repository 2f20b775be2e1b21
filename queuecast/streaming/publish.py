"""Publish a stream to its queues, writing undeliverable rows to a table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from queuecast.operators.dead_letters import body_checks, split_by_verdict, with_verdict
from queuecast.operators.publish import split_by_schema, select_message_columns, publish
from queuecast.session import register
from queuecast.sink.format import FORMAT
from queuecast.sink.messages import ATTRIBUTES, GROUP
from queuecast.sink.options import QueueOptions
from queuecast.storage.tables import CommitTable


def stream_writer(
    df: DataFrame, options: QueueOptions, checkpoint_path: str
) -> DataStreamWriter:
    """Send each row of a stream as one message, using the ``sqs`` format.

    Set ``dedup_id_column`` so that messages from a replayed batch can be deduplicated.
    """
    messages_df = select_message_columns(df, options)
    register(df.sparkSession)
    return messages_df.writeStream.format(FORMAT).options(
        **options.as_text(), checkpointLocation=checkpoint_path
    )


def update_writer(
    aggregated_df: DataFrame, options: QueueOptions, checkpoint_path: str
) -> DataStreamWriter:
    """Send a message for each new or updated row of a streaming aggregation.

    Python data sources support only append mode, so each micro-batch is published as a batch write.
    """
    messages_df = select_message_columns(aggregated_df, options)
    register(aggregated_df.sparkSession)
    writer = messages_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: publish(batch_df, options)
    )
    return writer.option("checkpointLocation", checkpoint_path)


def validating_stream_writer(
    df: DataFrame,
    schema: StructType,
    options: QueueOptions,
    checkpoint_path: str,
    quarantine_path: str,
) -> DataStreamWriter:
    """Send rows that conform to ``schema`` and write the rest exactly once to the ``CommitTable`` at ``quarantine_path``."""
    options.require_queue()
    register(df.sparkSession)
    quarantine_table = CommitTable(
        df.sparkSession, quarantine_path, split_by_schema(df, schema)[1].schema
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        valid_df, invalid_df = split_by_schema(batch_df, schema)
        quarantine_table.commit(invalid_df, batch_no)
        publish(valid_df, options)

    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def routing_stream_writer(
    df: DataFrame,
    queues_df: DataFrame,
    default_account: str,
    options: QueueOptions,
    checkpoint_path: str,
    dead_letters: CommitTable,
) -> DataStreamWriter:
    """Route each message body by its row's ``queue_name``, and dead-letter rows that would stall the stream.

    These rows are committed to ``dead_letters`` with their ``verdict``, under the batch number, so replays add no duplicates.
    """
    register(df.sparkSession)
    routing_options = replace(options, queue_name_column="queue_name")
    account = options.owner_account or default_account

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        valid_df, undeliverable_df = split_by_verdict(
            with_verdict(batch_df, queues_df, options.region, account, body_checks())
        )
        dead_letters.commit(undeliverable_df, batch_no)
        publish(valid_df.drop(ATTRIBUTES, GROUP), routing_options)

    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
