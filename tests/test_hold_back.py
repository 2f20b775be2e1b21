"""Tests that FIFO order is preserved across throttling, rejections and multiple runs."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType

from queuecast.operators.hold_back import HoldBackPublisher
from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import RecordingQueue, arrival_sort_key
from tests.support import (
    simulate_large_tables,
    collect_bodies,
    get_request_sizes,
    collect_row_counts,
)

SCHEMA = "msg_id long, queue_name string, group_id string, value string, note string"
STRICT_BEHAVIOUR = Behaviour(max_body_bytes=5, throttled_once_modulus=3)


@pytest.fixture
def run(spark, tmp_path):
    def publish(rows, behaviour=STRICT_BEHAVIOUR, given_up=None, **options):
        queue = RecordingQueue(spark, behaviour)
        publisher = HoldBackPublisher(
            spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["msg_id"], max_offers=3
        )
        messages_df = spark.createDataFrame(
            [(*row, "kept") for row in rows], SCHEMA
        ).coalesce(2)
        publisher.publish(
            messages_df,
            queue.options(queue_name_column="queue_name", **options),
            given_up,
        )
        pending = (
            publisher.waiting()
            .select("msg_id", "state", "blocked_by", "error_code", "note")
            .collect()
        )
        assert all(row.note == "kept" for row in pending) and len(pending) == len(
            {row.msg_id for row in pending}
        )
        return queue, {
            row.msg_id: (row.state, row.blocked_by or row.error_code) for row in pending
        }

    return publish


def get_attempted_ids(queue, group_id):
    return [
        row.label
        for row in queue.offers()
        .where(f"group_id = '{group_id}'")
        .orderBy(arrival_sort_key())
        .collect()
    ]


def test_sends_one_message_per_group_per_request_and_preserves_order_when_throttled(
    run,
):
    queue, pending = run(
        [(n, "q", f"g{n % 12}", "x" if n == 12 else "xx") for n in range(36)] * 2
    )
    assert not pending and get_attempted_ids(queue, "g0") == [0, 12, 12, 24]
    assert set(
        collect_row_counts(
            queue.offers().select("partition_id", "received_ns", "group_id")
        ).values()
    ) == {1}
    assert max(get_request_sizes(queue)) > 1
    attempts = queue.offers().where("label = 12").collect()
    assert (
        len({row.entry_id for row in attempts}) == 2
        and len({row.dedup_id for row in attempts}) == 1
    )


def test_group_stays_blocked_across_runs_until_rejected_message_is_fixed_or_discarded(
    spark, run
):
    rows = [
        (1, "q", "a", "ok"),
        (2, "q", "a", "too long"),
        (3, "q", "a", "a3"),
        (4, "q", "b", None),
        (5, "q", "b", "b5"),
    ]
    blocked = {
        2: ("rejected", "BodyTooLong"),
        3: ("held", 2),
        4: ("rejected", "NullInMessage"),
        5: ("held", 4),
    }
    queue, pending = run([*rows, (6, "other", "a", "on")])
    assert (sorted(collect_bodies(queue.messages())), pending) == (
        ["ok", "on"],
        blocked,
    )

    queue, pending = run([(7, "q", "a", "a7"), (8, "q", "c", "c8")])
    assert (collect_bodies(queue.offers()), pending) == (
        ["c8"],
        blocked | {7: ("held", 2)},
    )

    queue, pending = run(
        [(2, "q", "a", "short")], given_up=spark.range(4, 5).toDF("msg_id")
    )
    assert (get_attempted_ids(queue, "a"), get_attempted_ids(queue, "b"), pending) == (
        [2, 3, 7],
        [5],
        {},
    )


def test_transient_failures_block_group_only_until_next_run(run):
    rows = [
        (1, "down", "a", "a1"),
        (2, "down", "a", "a2"),
        (3, "busy", "b", "b3"),
        (4, "busy", "b", "b4"),
    ]
    queue, pending = run(
        rows, Behaviour(unreachable=("down",), throttled_request_every=1)
    )
    assert pending == {
        1: ("rejected", "NoReply"),
        2: ("held", 1),
        3: ("rejected", "Throttled"),
        4: ("held", 3),
    }
    assert (get_attempted_ids(queue, "a"), get_attempted_ids(queue, "b")) == (
        [],
        [3, 3, 3],
    )
    queue, pending = run([], Behaviour(lost_reply_request_no=0))
    assert (get_attempted_ids(queue, "a"), get_attempted_ids(queue, "b"), pending) == (
        [1, 1, 2],
        [3, 3, 4],
        {},
    )


@pytest.mark.parametrize("options", [{}, {"max_request_bytes": 10}])
def test_rejects_only_message_exceeding_request_size_limit(run, options):
    rows = [(n, "q", f"g{n}", "x" * (11 if n == 7 else 6)) for n in range(1, 30)]
    queue, pending = run(rows, Behaviour(max_request_bytes=10), **options)
    assert (
        pending == {7: ("rejected", "BatchRequestTooLong")}
        and queue.messages().count() == 28
    )
    assert (queue.offers().count() == 29) == bool(options)


def test_large_groups_are_sent_in_segments_and_rejection_blocks_later_segments(
    spark, run
):
    rows = [
        (n, "q", "ab"[n % 2], "too long" if n == 100 else "x" * (1 + n % 5))
        for n in range(240)
    ]
    with simulate_large_tables(spark, leg_rows=45):
        queue, pending = run(rows + rows[::7])
    assert pending == {100: ("rejected", "BodyTooLong")} | {
        n: ("held", 100) for n in range(102, 240, 2)
    }
    for group_id, msg_ids in (("a", range(0, 101, 2)), ("b", range(1, 240, 2))):
        assert get_attempted_ids(queue, group_id) == [
            n for n in msg_ids for _ in range(2 if len(rows[n][3]) in (1, 4) else 1)
        ]
    assert (
        max(Counter(queue.messages().select("stage_id", "group_id").collect()).values())
        < 70
    )
