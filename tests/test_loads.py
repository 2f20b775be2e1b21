"""Tests for consumer-side validation of loads against their completion markers."""

import json
import zlib

from pyspark.sql import functions as F

from queuecast.audits.loads import check_loads
from queuecast.jobs.common import create_report_df
from queuecast.operators.markers import (
    LOAD_ATTRIBUTE,
    MARKER_ATTRIBUTE,
    ROW_ATTRIBUTE,
    with_load_attributes,
    publish_with_marker,
)
from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import RecordingQueue
from tests.support import collect_row_counts

RECEIVED_SCHEMA = "queue_name string, value string, msg_attributes map<string,string>"


def data(load_id, *bodies):
    return [
        ("q", body, {LOAD_ATTRIBUTE: load_id, ROW_ATTRIBUTE: str(row_id)})
        for row_id, body in enumerate(bodies)
    ]


def marker(load_id, *bodies):
    checksum = sum(zlib.crc32(body.encode()) for body in bodies) % 2**32
    return [
        (
            "q",
            json.dumps({"accepted": len(bodies), "rejected": 0, "checksum": checksum}),
            {MARKER_ATTRIBUTE: load_id},
        )
    ]


def test_check_loads_returns_expected_verdict_for_each_load(spark):
    # Synthetic loads covering missing, extra and corrupted messages, plus a truncated marker.
    message_batches = [
        marker("twice", "é", "é", "b")
        + marker("twice", "é")
        + data("twice", "é", "é", "b") * 2,
        marker("empty"),
        data("lost", "a") + marker("lost", "a", "b"),
        data("more", "a", "b") + marker("more", "a"),
        data("corrupt", "a", "B") + marker("corrupt", "a", "b"),
        data("cut", "a") + [("q", '{"accepted": 1, "rej', {MARKER_ATTRIBUTE: "cut"})],
        [("q", "of no load", {}), ("q", "nor this", None)],
    ]
    result_df = check_loads(
        create_report_df(spark, sum(message_batches, []), RECEIVED_SCHEMA)
    )
    assert set(collect_row_counts(result_df.drop("queue_name"))) == {
        ("twice", 3, 3, 3, "complete"),
        ("empty", 0, 0, 0, "complete"),
        ("lost", 2, 1, 0, "short"),
        ("more", 1, 2, 0, "excess"),
        ("corrupt", 2, 2, 0, "altered"),
        ("cut", None, 1, 0, "open"),
    }


def test_load_is_complete_despite_task_retries_and_rejected_rows(spark):
    queue = RecordingQueue(
        spark,
        Behaviour(outage_request_no=2, checks_content=True),
        every_task_attempt=True,
    )
    messages_df = spark.range(100, numPartitions=2).select(
        "id",
        F.expr("if(id % 10 = 0, '', 'same') AS value"),
        F.expr(f"map('own', 'kept', '{LOAD_ATTRIBUTE}', 'old') AS msg_attributes"),
    )
    publish_with_marker(
        with_load_attributes(messages_df, "nightly", "id"), queue.options(), "nightly"
    )
    assert check_loads(queue.received()).collect() == [
        ("rehearsal", "nightly", 90, 90, 36, "complete")
    ]
    assert queue.received().where("msg_attributes.own = 'kept'").count() == 126
