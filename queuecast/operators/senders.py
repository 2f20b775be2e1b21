"""Run many independent senders in one Spark job: one per shard, file, route or queue.

In a plain write, each partition is a sender and a single rejection fails the job. Here, key columns define the
senders. Each one looks up its queue once and sends its rows, isolated from the failures of other senders.
The result has one receipt row per sender, with its keys and these columns:

* ``attempt``: the sender's last attempt (zero-based); the counts refer to that attempt;
* ``rows``: rows to send; ``requests``: requests made; ``delivered``: messages accepted;
* ``dropped``: rows still buffered for a request when the sender failed;
* ``failure`` and ``error``: the type and message of the first failure, both null on success;
* ``null_in`` and ``failed_label``: the null field and its row's label, if a null caused the failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from queuecast.operators.groups import (
    LAST_SEGMENT,
    SEGMENT,
    NUM_SEGMENTS,
    LargeGroups,
    OrderedGroups,
)
from queuecast.operators.joins import lookup_join
from queuecast.operators.sender_task import (
    HANDOVER,
    LOGGED,
    SenderTask,
    count_only_handover,
)
from queuecast.operators.sizes import get_num_sender_tasks
from queuecast.sink.errors import SendFailure, WriteRefused
from queuecast.sink.messages import BODY
from queuecast.sink.options import QueueOptions
from queuecast.storage.folders import create_temp_folder, stage


def send_groups(
    rows: DataFrame,
    options: QueueOptions,
    senders: Sequence[str],
    order: Sequence[str] = (),
    *,
    own_options: Sequence[str] = (),
    where: Column | None = None,
    max_attempts: int = 1,
    log_path: str | None = None,
) -> DataFrame:
    """Send ``rows`` with one sender per distinct key in the ``senders`` columns, and return their receipts.

    With an ``order``, a sender stops at its first failure. Without one, it attempts all its rows unless the
    queue lookup fails, and its receipt reports one of the failures and the number of messages delivered.

    Very large senders are split into segments so that no single task processes all their rows. With an ``order``,
    each segment passes its state (queue, counts and buffered rows) to the next, so splitting does not change the
    requests. Without one, all segments run in parallel and a final task flushes their remaining rows.

    Args:
        order: Columns to sort each sender's rows by.
        own_options: Columns that override the ``QueueOptions`` field of the same name for each sender.
        where: Filter for the rows to send. A sender with no matching rows still looks up its queue and emits a receipt.
        max_attempts: Maximum total attempts per sender. Each retry restarts from the sender's first row. Rows of
            failed senders are staged, so further attempts neither rescan the source nor recompute sender sizes.
        log_path: Path of the send log. Every attempted entry and its response are appended after each segment. Since
            the log identifies undelivered messages, senders continue after a failure even with an ``order``.
            Receipts also include the ``task_id`` that identifies the sender in the log.
    """
    if max_attempts < 1:
        raise ValueError("A sender needs at least one attempt")
    if (order or log_path) and options.requests_in_flight > 1:
        raise WriteRefused("Senders keep their order only if requestsInFlight is 1")
    task = replace(
        SenderTask.plan(rows, options, senders, own_options), goes_on=not order
    )
    if log_path:
        task = replace(task.with_log(), goes_on=True)
    messages = task.select(rows, where, order)
    large_groups = LargeGroups.find(messages, task.keys)
    receipts = _send_once(task, messages, large_groups, order, log_path)
    successful_receipts: list[DataFrame] = []
    for attempt in range(1, max_attempts):
        failed_keys = failures(receipts).select(task.keys)
        if failed_keys.isEmpty():
            break
        successful_receipts.append(receipts.where(F.isnull("failure")))
        messages = stage(lookup_join(messages, failed_keys, task.keys, "left_semi"))
        large_groups = large_groups and large_groups.among(failed_keys)
        receipts = _send_once(
            replace(task, attempt=attempt), messages, large_groups, order, log_path
        )
    return reduce(DataFrame.unionByName, successful_receipts, receipts)


def send_runs(
    rows: DataFrame,
    options: QueueOptions,
    senders: Sequence[str],
    *,
    own_options: Sequence[str] = (),
    where: Column | None = None,
    interleaved: bool = False,
) -> DataFrame:
    """Like ordered ``send_groups``, but without a shuffle: each run of consecutive rows with the same key is a sender.

    Args:
        interleaved: Treat all rows with the same key in a partition as one sender, which avoids a sort. Each task
            then buffers one request per key, so use this only for keys known to have low cardinality.
    """
    task = replace(
        SenderTask.plan(rows, options, senders, own_options), interleaved=interleaved
    )
    return stage(
        task.run(task.select(rows, where).withColumn(LAST_SEGMENT, F.lit(True))).drop(
            HANDOVER
        )
    )


def failures(receipts: DataFrame) -> DataFrame:
    """Return the receipts of failed senders."""
    return receipts.where(F.isnotnull("failure"))


def summarize_failures(receipts: DataFrame) -> str | None:
    """Return a one-line summary of the failed senders, or None if none failed."""
    failure_count, sample_error = receipts.agg(
        F.count("failure"), F.min("error")
    ).first()
    return (
        f"{failure_count} sender(s) failed, for example with: {sample_error}"
        if failure_count
        else None
    )


def raise_on_failure(receipts: DataFrame) -> DataFrame:
    """Return ``receipts`` if every sender succeeded; otherwise raise ``SendFailure``."""
    if summary := summarize_failures(receipts):
        raise SendFailure(summary)
    return receipts


class _SendAttempt:
    """A single attempt to send ``messages``, run as a series of Spark jobs that write their receipts to storage."""

    def __init__(self, task: SenderTask, messages: DataFrame, log_path: str | None):
        self._task = task
        self._log_path = log_path
        self.tasks = get_num_sender_tasks(messages)
        self._no_messages = messages.limit(0)
        self._reader = messages.sparkSession.read.schema(task.schema).option(
            "recursiveFileLookup", True
        )
        self._folder = create_temp_folder(messages.sparkSession, "receipts")
        self._steps = 0
        self._last_step = Observation()

    def send(
        self,
        *dfs: DataFrame,
        order: Sequence[str] = (),
        legs_of: LargeGroups | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Run one send step on the messages and handover state in ``dfs``, and return the state of unfinished senders.

        Args:
            legs_of: The large senders that the rows belong to. All their segments are sent in parallel.
            tasks: Overrides the default task count, for steps with few senders.
        """
        keys = self._task.keys
        rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            dfs,
            self._no_messages,
        )
        handovers_first = [F.isnull(HANDOVER)] if HANDOVER in rows.columns else []
        partitioned_df = (
            legs_of.one_leg_per_task(rows)
            if legs_of
            else rows.repartition(tasks or self.tasks, *keys)
        )
        sorted_df = partitioned_df.sortWithinPartitions(*keys, *handovers_first, *order)
        self._steps += 1
        self._last_step = Observation()
        active_count = F.count_if(F.isnotnull(HANDOVER) & F.isnull("failure")).alias(
            "can_go_on"
        )
        self._task.run(sorted_df).observe(self._last_step, active_count).write.parquet(
            f"{self._folder}/{self._steps}"
        )
        output_df = self._reader.parquet(f"{self._folder}/{self._steps}")
        if self._log_path:
            output_df.select(F.inline(LOGGED)).write.parquet(
                self._log_path, mode="append"
            )
        return output_df.where(F.isnotnull(HANDOVER)).select(*keys, HANDOVER)

    def has_given_up(self) -> bool:
        """Return whether every sender left unfinished by the last step has stopped on a failure."""
        return not self._last_step.get["can_go_on"]

    def receipts(self) -> DataFrame:
        return (
            self._reader.parquet(self._folder)
            .where(F.isnotnull("attempt"))
            .drop(HANDOVER, LOGGED)
        )


def _send_once(
    task: SenderTask,
    messages: DataFrame,
    large_groups: LargeGroups | None,
    order: Sequence[str],
    log_path: str | None,
) -> DataFrame:
    attempt = _SendAttempt(task, messages, log_path)
    if order:
        return _send_segments_sequentially(
            OrderedGroups(messages, task.keys, order, large=large_groups), attempt
        )
    return _send_segments_in_parallel(messages, large_groups, attempt)


def _send_segments_sequentially(
    groups: OrderedGroups, attempt: _SendAttempt
) -> DataFrame:
    handovers = attempt.send(groups.leg(0), order=groups.order)
    for segment in range(1, groups.leg_count):
        tasks = groups.tasks_for_leg(segment, attempt.tasks)
        if attempt.has_given_up():
            # The remaining rows are only counted, so they do not need sorting.
            unsent_counts = (
                groups.cut.where(F.col(SEGMENT) >= segment)
                .groupBy(groups.keys)
                .agg(count_only_handover())
            )
            final_df = handovers.unionByName(
                unsent_counts.withColumn(SEGMENT, F.lit(segment)),
                allowMissingColumns=True,
            )
            attempt.send(_last_leg(final_df, True), order=[SEGMENT], tasks=tasks)
            break
        handovers = attempt.send(
            handovers, groups.leg(segment), order=groups.order, tasks=tasks
        )
    return attempt.receipts()


def _send_segments_in_parallel(
    messages: DataFrame, large_groups: LargeGroups | None, attempt: _SendAttempt
) -> DataFrame:
    if large_groups is None:
        attempt.send(_last_leg(messages, True))
        return attempt.receipts()
    lookup_states = attempt.send(
        _last_leg(large_groups.rows_outside(messages), True),
        _last_leg(large_groups.table, False),
    )
    initial_states = large_groups.rows_inside(lookup_states).withColumn(
        SEGMENT, F.explode(F.sequence(F.lit(0), F.col(NUM_SEGMENTS) - 1))
    )
    # Include the input partition ID in the salt so that identical bodies are also distributed across segments.
    salt = F.pmod(F.xxhash64(BODY, F.spark_partition_id()), F.col(NUM_SEGMENTS))
    salted_df = large_groups.rows_inside(messages).withColumn(SEGMENT, salt)
    handovers = attempt.send(
        _last_leg(initial_states, False),
        _last_leg(salted_df, False),
        legs_of=large_groups,
    )
    attempt.send(_last_leg(handovers, True))
    return attempt.receipts()


def _last_leg(rows: DataFrame, is_last: bool) -> DataFrame:
    return rows.withColumn(LAST_SEGMENT, F.lit(is_last))
