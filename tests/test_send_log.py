"""Tests for senders that log every entry and continue after failures."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuecast.operators.recovery import resume
from queuecast.operators.send_log import (
    reconcile_receipts,
    is_unreachable,
    publish_with_log,
    read_log,
)
from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import RecordingQueue
from queuecast.sink.errors import WriteRefused
from queuecast.sources.tables import SCHEMAS
from tests.support import simulate_large_tables, collect_bodies, collect_row_counts

SCHEMA = "msg_id long, shard_id long, queue_name string, value string"


def test_logs_every_outcome_and_unreachable_queue_does_not_block_others(
    spark, tmp_path, caplog
):
    bodies = [
        "ab",
        "c",
        "abcde",
        "fghij",
        "abcde",
        "fghijk",
        "too long a body",
        "ok",
        "end",
    ]
    rows = [(msg_id, 1, "up", body) for msg_id, body in enumerate(bodies)] + [
        (20, 1, "down", "x"),
        (21, 2, None, "y"),
    ]
    queue = RecordingQueue(
        spark,
        Behaviour(
            unreachable=("down",), dropped_connection_modulus=10, max_body_bytes=9
        ),
    )
    receipts_df = publish_with_log(
        spark.createDataFrame(rows[::-1], SCHEMA),
        queue.options(batch_size=2),
        str(tmp_path),
    )

    send_log = spark.read.parquet(str(tmp_path))
    assert send_log.schema == StructType.fromDDL(SCHEMAS["send_log"])
    entries = send_log.orderBy("request_no", "pos").collect()
    assert [
        (row.msg_id, row.request_no, row.pos, row.body_bytes) for row in entries
    ] == [
        (msg_id, msg_id // 2, msg_id % 2, len(body))
        for msg_id, body in enumerate(bodies)
    ]
    accepted = (True, None, None)
    no_reply = (None, "NoReply", None)
    assert [row[-3:] for row in entries] == [
        accepted,
        accepted,
        no_reply,
        no_reply,
        no_reply,
        no_reply,
        (False, "BodyTooLong", True),
        accepted,
        accepted,
    ]
    assert len({row.entry_id for row in entries}) == len(bodies) and all(
        row.sent_at and row.duration_ms for row in entries
    )
    assert collect_bodies(queue.messages()) == [
        "ab",
        "c",
        "abcde",
        "fghijk",
        "ok",
        "end",
    ]

    reconciled_df = reconcile_receipts(receipts_df, send_log).select(
        "queue_name", is_unreachable(), "confirmed", "in_doubt", "unsent"
    )
    assert set(collect_row_counts(reconciled_df)) == {
        ("up", False, 5, 4, 0),
        ("down", True, 0, 0, 1),
        (None, True, 0, 0, 1),
    }
    assert "2 sender(s) could not reach" in caplog.text


def test_splitting_hot_shard_preserves_request_boundaries(spark, tmp_path):
    df = spark.range(400).selectExpr(
        "id AS msg_id",
        "if(id < 380, 0, id) AS shard_id",
        "if(id % 2 = 0, 'up', 'down') AS queue_name",
        "repeat('x', int(1 + pmod(hash(id), 7))) AS value",
    )
    queue = RecordingQueue(
        spark,
        Behaviour(
            unreachable=("down",), dropped_connection_modulus=3, lost_reply_request_no=0
        ),
    )
    with simulate_large_tables(spark, leg_rows=64):
        receipts_df = publish_with_log(df, queue.options(), str(tmp_path))
    send_log = read_log(spark, str(tmp_path))
    hot_shard_rows = send_log.where("msg_id < 380").orderBy("sent_at", "pos").collect()
    assert [(row.msg_id, row.request_no, row.pos) for row in hot_shard_rows] == [
        (2 * n, n // 10, n % 10) for n in range(190)
    ]
    assert len({row.task_id for row in hot_shard_rows}) == 1 and {
        row.accepted for row in hot_shard_rows[100:]
    } == {True, None}
    stage_counts = (
        queue.offers().where("label < 380").groupBy("stage_id").count().collect()
    )
    assert len(stage_counts) > 1 and max(count for _, count in stage_counts) < 100
    assert (
        reconcile_receipts(receipts_df, send_log)
        .where(is_unreachable())
        .agg(F.sum("unsent"))
        .first()[0]
        == 200
    )


def test_resume_sends_unconfirmed_messages_and_runs_are_isolated(
    spark, queue, tmp_path
):
    df = spark.createDataFrame(
        [(msg_id, msg_id % 2, "q", str(msg_id)) for msg_id in range(30)], SCHEMA
    )
    log_path = str(tmp_path / "log")
    first_receipts_df = publish_with_log(
        df,
        RecordingQueue(spark, Behaviour(lost_reply_request_no=1)).options(),
        log_path,
    )
    resume(df, read_log(spark, log_path), queue.options(), str(tmp_path / "resumed"))
    assert Counter(collect_bodies(queue.messages())) == Counter(map(str, range(20, 30)))
    publish_with_log(df, RecordingQueue(spark).options(), log_path)
    assert collect_row_counts(
        reconcile_receipts(first_receipts_df, read_log(spark, log_path)).select(
            "confirmed", "in_doubt"
        )
    ) == {(10, 5): 2}


def test_rejects_concurrent_requests(spark, queue, tmp_path):
    with pytest.raises(WriteRefused, match="requestsInFlight"):
        publish_with_log(
            spark.createDataFrame([], SCHEMA),
            queue.options(requests_in_flight=2),
            str(tmp_path),
        )
