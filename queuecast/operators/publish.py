"""Publish a DataFrame through the ``sqs`` format. Any rejection fails the job."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from queuecast.functions.messages import first_matching_check, has_null_value
from queuecast.operators.groups import OrderedGroups, get_rows_per_segment
from queuecast.operators.sizes import get_num_sender_tasks
from queuecast.session import register
from queuecast.sink.errors import WriteRefused
from queuecast.sink.format import FORMAT
from queuecast.sink.messages import (
    ATTRIBUTE_VALUE,
    ATTRIBUTES,
    BODY,
    GROUP,
    MessageColumns,
)
from queuecast.sink.options import SAVE_MODE, QueueOptions, require_append
from queuecast.storage.folders import passing_stages, stage

_BODY_FIELD = StructField(BODY, StringType(), False)
_GROUP_FIELD = StructField(GROUP, StringType(), False)
_ATTRIBUTES_FIELD = StructField(
    ATTRIBUTES, MapType(StringType(), StringType(), False), False
)

# Schemas for input validation. Each lists the required message fields, all non-nullable.
GROUPED_MESSAGE_SCHEMA = StructType([_BODY_FIELD, _GROUP_FIELD])
ATTRIBUTED_MESSAGE_SCHEMA = StructType([_BODY_FIELD, _ATTRIBUTES_FIELD])
FULL_MESSAGE_SCHEMA = StructType([_BODY_FIELD, _ATTRIBUTES_FIELD, _GROUP_FIELD])

NULL_IN = "null_in"
THROTTLE_RETRIES = 10


def publish(rows: DataFrame, options: QueueOptions, mode: str = SAVE_MODE) -> None:
    """Send each row as one message, from all partitions in parallel and without a shuffle.

    Equivalent to ``rows.write.format("sqs")``, except that only the message columns are read and an invalid
    write raises ``WriteRefused`` before Spark starts a job.
    """
    require_append(mode)
    messages = select_message_columns(rows, options)
    register(rows.sparkSession)
    messages.write.format(FORMAT).options(**options.as_text()).mode(SAVE_MODE).save()


def select_message_columns(rows: DataFrame, options: QueueOptions) -> DataFrame:
    """Validate the queue options and input schema, and select only the columns the write needs."""
    options.require_queue()
    names = MessageColumns.bind(rows.schema, options).names
    # Spark resolves names case-insensitively, so rename unused columns such as VALUE first to avoid ambiguity.
    distinct_names = (
        name if name in names else f"_unused_{index}"
        for index, name in enumerate(rows.columns)
    )
    return rows.toDF(*distinct_names).select(names)


def split_by_schema(rows: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into messages that conform to ``schema`` and invalid rows whose nulls would fail the write.

    The messages have only the columns of ``schema``. Invalid rows keep all their columns and gain ``null_in``.
    """
    for field in schema:
        if (field.name, field.dataType.simpleString()) not in rows.dtypes:
            raise WriteRefused(
                f"Column {field.name} must be {field.dataType.simpleString()}; found {rows.dtypes}"
            )
    invalid_rows = rows.where(has_null_field(schema)).withColumn(
        NULL_IN, first_matching_check(_null_checks(schema))
    )
    return rows.where(~has_null_field(schema)).select(schema.names), invalid_rows


def has_null_field(schema: StructType) -> Column:
    """Return a predicate for rows with a null in any ``schema`` field, in a form that supports predicate pushdown."""
    return reduce(or_, _null_checks(schema).values())


def _null_checks(schema: StructType) -> dict[str, Column]:
    checks = {name: F.isnull(name) for name in schema.names}
    return (
        checks | {ATTRIBUTE_VALUE: has_null_value()} if ATTRIBUTES in checks else checks
    )


def publish_conforming(
    rows: DataFrame,
    schema: StructType,
    options: QueueOptions,
    quarantine_path: str,
    num_tasks: int | None = None,
) -> None:
    """Append invalid rows to the table at ``quarantine_path``, then publish the rows that conform to ``schema``.

    Row order within each partition is preserved unless ``num_tasks`` is set; see ``repartition_for_send``.
    """
    options.require_queue()
    messages, invalid_rows = split_by_schema(rows, schema)
    invalid_rows.write.parquet(quarantine_path, mode="append")
    publish(repartition_for_send(messages, num_tasks), options)


@passing_stages()
def publish_in_order(
    rows: DataFrame,
    options: QueueOptions,
    order: Sequence[str],
    drop_copies: bool = False,
) -> None:
    """Publish so that the messages of each queue and ``group_id`` arrive sorted by ``order``.

    Groups are sent in parallel, but requests within a group must be sequential. A very large group is sorted
    across the cluster and sent in segments, each starting after the previous one has succeeded.
    Set ``dedup_id_column`` so that a FIFO queue deduplicates messages resent by a retried task.

    Args:
        drop_copies: Deduplicate rows by queue, group and ``order``. This needs no additional shuffle.
    """
    for segment in iter_ordered_segments(rows, options, order, drop_copies):
        publish(segment, options)


def iter_ordered_segments(
    rows: DataFrame,
    options: QueueOptions,
    order: Sequence[str],
    drop_copies: bool = False,
) -> Iterator[DataFrame]:
    """Yield segments to send sequentially. Within a segment, each group is in one partition, sorted by ``order``."""
    keys = [name for name in (options.queue_name_column, GROUP) if name]
    required_columns = dict.fromkeys(
        [*select_message_columns(rows, options).columns, *order]
    )
    groups = OrderedGroups(rows.select(*required_columns), keys, order, drop_copies)
    for index in range(groups.leg_count):
        segment = groups.leg(index).repartition(
            groups.tasks_for_leg(index, get_num_sender_tasks(rows)), *keys
        )
        if drop_copies:
            segment = segment.dropDuplicates([*keys, *order])
        yield segment.sortWithinPartitions(*keys, *order)


@passing_stages()
def publish_at_rate(
    rows: DataFrame,
    options: QueueOptions,
    messages_per_second: int,
    lanes: int | None = None,
) -> None:
    """Publish with a cluster-wide rate limit of ``messages_per_second`` in any one-second window.

    Workers cannot coordinate, so the rate is divided among a fixed number of parallel tasks (``lanes``), by
    default one per core. Rows are sent in waves of exactly that many tasks, each of bounded size, so that neither
    autoscaling nor a task retry raises the rate. Throttled messages are retried after a backoff.
    Order is not preserved, so input with a group column raises ``WriteRefused``.
    """
    if messages_per_second < 1:
        raise WriteRefused(f"The rate must be positive, not {messages_per_second}")
    spark = rows.sparkSession
    batch_size = min(options.batch_size, messages_per_second)
    lanes = max(
        1,
        min(
            lanes or spark.sparkContext.defaultParallelism,
            messages_per_second // (4 * batch_size),
        ),
    )
    rate_limited_options = replace(
        options,
        batch_size=batch_size,
        # Leave headroom: a window can start with a request that counted against the previous window's quota.
        task_messages_per_second=messages_per_second // lanes - batch_size + 1,
        throttle_retries=options.throttle_retries or THROTTLE_RETRIES,
    )
    messages = select_message_columns(rows, options)
    if {GROUP, options.optional_group_column} & set(messages.columns):
        raise WriteRefused(
            "Lanes would reorder groups; use publish_in_order with task_messages_per_second"
        )
    num_messages = messages.count()
    num_waves = math.ceil(
        num_messages / (lanes * get_rows_per_segment(spark, num_messages))
    )
    if num_waves <= 1:
        publish(messages.repartition(lanes), rate_limited_options)
        return
    by_wave = stage(
        messages.repartition(num_waves * lanes).withColumn(
            "_wave", F.spark_partition_id() % num_waves
        ),
        "_wave",
    )
    for wave in range(num_waves):
        publish(
            by_wave.where(F.col("_wave") == wave).repartition(lanes),
            rate_limited_options,
        )


def repartition_for_send(rows: DataFrame, num_tasks: int | None) -> DataFrame:
    """Repartition ``rows`` into ``num_tasks`` partitions, or return them unchanged if it is None.

    Sending is I/O-bound, so an input with few files benefits from more tasks. The shuffle does not preserve row order.
    Rows with the same ``group_id`` stay in one task; ``publish_in_order`` also sorts them and splits large groups.
    """
    if num_tasks is None:
        return rows
    return (
        rows.repartition(num_tasks, GROUP)
        if GROUP in rows.columns
        else rows.repartition(num_tasks)
    )
