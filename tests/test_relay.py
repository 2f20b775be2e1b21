"""Tests for the outbox relay, covering queue failures and crash recovery at each step."""

from collections import Counter
from datetime import datetime
from hashlib import sha256
from unittest import mock

import pytest
from pyspark.sql import functions as F

from queuecast import cli
from queuecast.jobs.common import create_report_df
from queuecast.operators.relay import OutboxRelay
from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import RecordingQueue
from queuecast.sources.tables import SCHEMAS
from queuecast.storage.tables import CommitTable
from tests.support import collect_row_counts


def message(msg_id, value="fine", queue_name="q", group_id="g"):
    return (
        msg_id,
        0,
        queue_name,
        value,
        {},
        group_id,
        datetime(2025, 3, 3),
        None,
        "shop",
    )


def append_to_outbox(spark, relay_dir, *messages):
    OutboxRelay(spark, str(relay_dir)).outbox.append(
        create_report_df(spark, messages, SCHEMAS["outbox"]).coalesce(1)
    )


def ids_of(df, column="msg_id"):
    return Counter(row[0] for row in df.select(column).collect())


def test_messages_are_retried_until_archived_or_dead_lettered(spark, tmp_path):
    pending = [
        message(2, "too long a body"),
        message(3, queue_name="down"),
        message(4, "x" * 8, "q.fifo"),
    ]
    invalid = [
        message(5, None),
        message(6, queue_name=""),
        *[message(7, queue_name="q.fifo", group_id=None)] * 2,
    ]
    append_to_outbox(
        spark, tmp_path, message(1), message(1), *pending, *invalid, message(None)
    )
    queue = RecordingQueue(spark, Behaviour(max_body_bytes=9))
    relay = OutboxRelay(spark, str(tmp_path), max_faults=2)

    failing_behaviour = Behaviour(
        max_body_bytes=9, unreachable=("down",), dropped_connection_modulus=7
    )
    first_run = relay.run(queue.options(behaviour=failing_behaviour))
    assert first_run._asdict() == {
        "run_no": 0,
        "offered": 3,
        "unreachable": 1,
        "archived": 1,
        "given_up": 3,
        "owed": 3,
    }
    second_run = relay.run(queue.options())
    assert second_run._asdict() == {
        "run_no": 1,
        "offered": 3,
        "unreachable": 0,
        "archived": 2,
        "given_up": 1,
        "owed": 0,
    }

    assert collect_row_counts(relay.history()) == {first_run: 1, second_run: 1}
    assert ids_of(relay.outbox.read()) == {None: 1}
    assert collect_row_counts(
        relay.archive.read().select("msg_id", "archived_run")
    ) == {(1, 0): 1, (3, 1): 1, (4, 1): 1}
    expected_reasons = [
        (2, 1, "BodyTooLong"),
        (5, 0, "null_body"),
        (6, 0, "no_queue"),
        (7, 0, "missing_group"),
    ]
    assert collect_row_counts(
        relay.dead_letters().select("msg_id", "given_up_run", "reason")
    ) == Counter(expected_reasons)
    # The message whose response was lost is delivered twice with the same deduplication ID.
    delivery_counts = collect_row_counts(
        queue.messages().select("label", "group_id", "dedup_id")
    )
    assert delivery_counts == {
        (1, None, None): 1,
        (3, None, None): 1,
        (4, "g", sha256(b"4").hexdigest()): 2,
    }


@pytest.mark.parametrize("unwritten", ["archive", "dead-letters", "rewrites", "runs"])
def test_restart_after_crash_does_not_send_or_store_duplicates(
    spark, queue, tmp_path, unwritten
):
    append_to_outbox(spark, tmp_path, message(1), message(2), message(3, ""))
    original_commit = CommitTable.commit

    def commit_or_fail(table, *args, **kwargs):
        if table.path.endswith(unwritten):
            raise OSError("stopped")
        return original_commit(table, *args, **kwargs)

    with mock.patch.object(CommitTable, "commit", commit_or_fail), pytest.raises(
        OSError, match="stopped"
    ):
        OutboxRelay(spark, str(tmp_path)).run(queue.options())
    append_to_outbox(spark, tmp_path, message(1), message(3, ""))
    relay = OutboxRelay(spark, str(tmp_path))
    assert relay.run(queue.options())[:2] == (0, 0)
    assert (
        ids_of(queue.offers(), "label") == ids_of(relay.archive.read()) == {1: 1, 2: 1}
    )
    assert (ids_of(relay.dead_letters()), relay.outbox.read().count()) == ({3: 1}, 0)


def test_throttled_messages_stay_pending_and_large_messages_do_not_fail_batch(
    spark, tmp_path
):
    append_to_outbox(
        spark,
        tmp_path,
        *(message(msg_id, "x" * 100_000) for msg_id in range(3)),
        message(3, "odd"),
    )
    queue = RecordingQueue(
        spark, Behaviour(max_request_bytes=262_144, throttled_attempts_modulus=2)
    )
    assert OutboxRelay(spark, str(tmp_path), max_faults=1).run(queue.options())[
        -3:
    ] == (3, 0, 1)
    with pytest.raises(ValueError, match="at least once"):
        OutboxRelay(spark, str(tmp_path), max_faults=0)


def test_relay_command(spark, queue, tmp_path, capsys):
    append_to_outbox(spark, tmp_path, *map(message, range(25)))
    cli.main(
        ["relay", str(tmp_path), "--region", "us-east-2"],
        spark,
        queue.options(None).as_text(),
    )
    assert '"archived": 25' in capsys.readouterr().out
    assert queue.messages().groupBy("queue_name", "region_name").agg(
        F.count("*"), F.max("pos")
    ).collect() == [("q", "us-east-2", 25, 9)]
