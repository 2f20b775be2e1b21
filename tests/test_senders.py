"""Tests for keyed senders and their receipts, and for sending with per-row replies."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from queuecast import SendFailure, WriteRefused
from queuecast.jobs.common import read_sendable_outbox
from queuecast.operators.groups import LargeGroups
from queuecast.operators.offers import send_with_replies
from queuecast.operators.senders import (
    failures,
    raise_on_failure,
    send_groups,
    send_runs,
)
from queuecast.rehearsal.connector import OWN_ACCOUNT, Behaviour
from queuecast.rehearsal.queue import RecordingQueue, sender_key
from queuecast.storage.folders import stage
from tests.support import (
    simulate_large_tables,
    collect_bodies,
    get_request_sizes,
    collect_row_counts,
)

KNOWN_QUEUE_BEHAVIOUR = Behaviour(
    queues=(("known", "us-east-1", OWN_ACCOUNT, 1),), max_body_bytes=5
)
CRASHING_CONNECTOR_SOURCE = """
import os
from pyspark import TaskContext
from queuecast.rehearsal.connector import RecordingConnector

class DyingConnector(RecordingConnector):
    calls = 0

    def now(self):
        self.calls += 1
        if self.calls == 3 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return super().now()
"""


def make_skewed_shards_df(spark, body="string(id)"):
    """Build a skewed DataFrame with ids 0 to 99 in shard 0 and five rows in each of shards 1 to 4."""
    return spark.range(120, numPartitions=3).selectExpr(
        "if(id < 100, 0, 1 + id % 4) AS shard", "id", f"{body} AS value"
    )


def test_segmented_sender_looks_up_queue_once_and_preserves_request_batches(
    spark, queue
):
    with simulate_large_tables(spark, leg_rows=23):
        receipts = send_groups(
            make_skewed_shards_df(spark), queue.options(batch_size=7), ["shard"], ["id"]
        )
    hot_shard_calls = queue.calls().where(sender_key("shard") == 0)
    assert hot_shard_calls.where("is_lookup").count() == 1
    assert hot_shard_calls.select("stage_id").distinct().count() > 3
    sent_df = hot_shard_calls.where("accepted").select("body", "request_no", "pos")
    assert collect_row_counts(sent_df) == {
        (str(n), n // 7, n % 7): 1 for n in range(100)
    }
    assert collect_row_counts(
        receipts.select("shard", "rows", "requests", "delivered", "failure")
    ) == {
        (0, 100, 15, 100, None): 1,
        **{(shard, 5, 1, 5, None): 1 for shard in range(1, 5)},
    }


def test_segment_failure_stops_later_segments_without_affecting_other_senders(
    spark, queue
):
    with simulate_large_tables(spark, leg_rows=23):
        df = make_skewed_shards_df(spark, body="nullif(string(id), '45')")
        receipts = send_groups(
            df, queue.options(label_column="id"), ["shard"], ["id"], max_attempts=2
        )
    failed_df = receipts.where("shard = 0").select(
        "attempt", "rows", "delivered", "dropped", "null_in", "failed_label"
    )
    assert collect_row_counts(failed_df) == {(1, 100, 40, 5, "value", 45): 1}
    assert collect_row_counts(queue.messages().select("label")) == {
        (n,): 2 for n in range(40)
    } | {(n,): 1 for n in range(100, 120)}
    with pytest.raises(SendFailure, match="1 sender.*row 45: its value is null"):
        raise_on_failure(receipts)


@pytest.mark.parametrize(
    "null_id, repeated_ids, is_cut",
    [(95, range(94), True), (116, (100, 104, 108, 112), False)],
)
def test_large_groups_are_detected_once_and_still_split_on_retry(
    spark, queue, null_id, repeated_ids, is_cut
):
    df = make_skewed_shards_df(spark, body=f"nullif(string(id), '{null_id}')")
    with simulate_large_tables(spark, leg_rows=60), patch.object(
        LargeGroups, "find", wraps=LargeGroups.find
    ) as find_spy:
        send_groups(df, queue.options(batch_size=2), ["shard"], ["id"], max_attempts=2)
    assert find_spy.call_count == 1
    resent_df = queue.calls().where("accepted AND attempt = 1")
    assert collect_row_counts(resent_df.select("body")) == {
        (str(n),): 1 for n in repeated_ids
    }
    assert (resent_df.select("stage_id").distinct().count() > 1) == is_cut


def test_segments_after_failure_are_counted_in_one_pass(spark, queue):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    with simulate_large_tables(spark, leg_rows=25):
        df = spark.range(1000).selectExpr(
            "0 AS shard", "id", "nullif(string(id), '12') AS value"
        )
        previous_job_id = max(get_job_ids(), default=0)
        receipts = send_groups(
            df, queue.options(), ["shard"], ["id"], where=F.col("id") != 999
        )
    assert max(get_job_ids()) - previous_job_id < 1000 // 25
    assert collect_row_counts(
        receipts.select("rows", "delivered", "dropped", "null_in")
    ) == {(999, 10, 2, "value"): 1}
    assert queue.calls().where("is_lookup").count() == 1


def test_unordered_segments_run_in_parallel_and_send_full_batches(spark, queue):
    with simulate_large_tables(spark, leg_rows=23):
        receipts = send_groups(
            make_skewed_shards_df(spark), queue.options(batch_size=7), ["shard"]
        )
    hot_shard_calls = queue.calls().where(sender_key("shard") == 0)
    assert hot_shard_calls.where("is_lookup").count() == 1
    assert collect_row_counts(hot_shard_calls.where("accepted").select("body")) == {
        (str(n),): 1 for n in range(100)
    }
    requests = (
        hot_shard_calls.where("accepted")
        .groupBy("stage_id", "partition_id", "received_ns")
        .count()
    )
    assert collect_row_counts(requests.select("count")) == {(7,): 14, (2,): 1}
    tasks_per_stage = requests.groupBy("stage_id").agg(
        F.count_distinct("partition_id").alias("tasks")
    )
    assert collect_row_counts(tasks_per_stage.select("tasks")) == {(5,): 1, (1,): 1}
    assert collect_row_counts(
        receipts.where("shard = 0").select("rows", "requests", "delivered")
    ) == {(100, 15, 100): 1}


@pytest.mark.parametrize("requests_in_flight", [1, 4])
@pytest.mark.parametrize("leg_rows", [23, 10_000])
def test_unordered_sender_attempts_all_rows_regardless_of_segment_size(
    spark, leg_rows, requests_in_flight
):
    queue = RecordingQueue(spark, KNOWN_QUEUE_BEHAVIOUR)
    df = make_skewed_shards_df(
        spark,
        "CASE WHEN id IN (0, 45) THEN 'too long' WHEN id != 70 THEN string(id) END",
    )
    with simulate_large_tables(spark, leg_rows):
        receipts = send_groups(
            df, queue.options("known", requests_in_flight=requests_in_flight), ["shard"]
        )
    assert queue.messages().where(sender_key("shard") == 0).count() == 97
    assert collect_row_counts(
        failures(receipts).select("shard", "rows", "requests", "delivered", "dropped")
    ) == {(0, 100, 10, 97, 0): 1}
    assert queue.calls().where("is_lookup").count() == 5


def test_failed_lookup_stops_all_parallel_segments(spark):
    queue = RecordingQueue(spark, KNOWN_QUEUE_BEHAVIOUR)
    with simulate_large_tables(spark, leg_rows=23):
        receipts = send_groups(
            make_skewed_shards_df(spark), queue.options("other"), ["shard"]
        )
    assert collect_row_counts(
        receipts.where("shard = 0").select("rows", "delivered", "failure")
    ) == {(100, 0, "lookup_failed"): 1}
    assert queue.calls().count() == 5


def test_small_senders_are_distributed_across_partitions(spark, queue, data_dir):
    send_groups(
        read_sendable_outbox(spark, data_dir, "shard_id"), queue.options(), ["shard_id"]
    )
    assert (
        queue.calls().select("partition_id").distinct().count()
        > spark.sparkContext.defaultParallelism / 2
    )


def test_ordered_senders_reject_concurrent_requests(spark, queue):
    with pytest.raises(WriteRefused, match="requestsInFlight"):
        send_groups(
            make_skewed_shards_df(spark),
            queue.options(requests_in_flight=2),
            ["shard"],
            ["id"],
        )


def test_senders_recover_from_worker_crash_mid_segment(spark, queue, tmp_path):
    (tmp_path / "dying_connector.py").write_text(CRASHING_CONNECTOR_SOURCE)
    spark.sparkContext.addPyFile(str(tmp_path / "dying_connector.py"))
    options = replace(
        queue.options(batch_size=7), connector="dying_connector:DyingConnector"
    )
    with simulate_large_tables(spark, leg_rows=60):
        receipts = send_groups(make_skewed_shards_df(spark), options, ["shard"], ["id"])
    assert collect_row_counts(receipts.select("rows", "delivered", "failure")) == {
        (100, 100, None): 1,
        (5, 5, None): 4,
    }
    assert collect_bodies(queue.messages().where(sender_key("shard") == 0)) == [
        str(n) for n in range(100)
    ]


def test_reading_receipts_does_not_resend_messages(spark, queue):
    receipts = send_groups(make_skewed_shards_df(spark), queue.options(), ["shard"])
    assert receipts.count() == receipts.count() == 5
    assert queue.messages().count() == 120


def test_senders_use_their_own_options_and_fail_independently(spark):
    queue = RecordingQueue(spark, KNOWN_QUEUE_BEHAVIOUR)
    rows = [
        ("known", 2, "a"),
        ("known", 2, "b"),
        ("known", 2, "c"),
        ("other", 1, "d"),
        (None, 1, "e"),
    ]
    df = spark.createDataFrame(
        rows, "queue_name string, batch_size int, value string"
    ).coalesce(1)
    receipts = send_runs(
        df, queue.options(None), [], own_options=["queue_name", "batch_size"]
    )
    assert collect_row_counts(
        receipts.select("queue_name", "rows", "delivered", "failure")
    ) == {
        ("known", 3, 3, None): 1,
        ("other", 1, 0, "lookup_failed"): 1,
        (None, 1, 0, "lookup_failed"): 1,
    }
    assert get_request_sizes(queue) == [2, 1]


def test_send_with_replies_returns_matching_reply_for_each_row(spark):
    queue = RecordingQueue(spark, KNOWN_QUEUE_BEHAVIOUR)
    df = spark.range(40, numPartitions=2).selectExpr(
        "id",
        "if(id % 5 = 0, 'other', 'known') AS to",
        "if(id % 3 = 0, 'too long', string(id)) AS value",
    )
    with simulate_large_tables(spark, leg_rows=1000):
        replies = stage(
            send_with_replies(df, queue.options(queue_name_column="to", batch_size=4))
        )

    def get_expected_reply(row_id):
        body = "too long" if row_id % 3 == 0 else str(row_id)
        if row_id % 5 == 0:
            return row_id, body, False, "QueueDoesNotExist", len(body)
        return (
            (row_id, body, False, "BodyTooLong", 8)
            if row_id % 3 == 0
            else (row_id, None, True, None, len(body))
        )

    assert collect_row_counts(
        replies.select("id", "value", "accepted", "error_code", "body_bytes")
    ) == {get_expected_reply(n): 1 for n in range(40)}
    assert collect_row_counts(
        replies.where("accepted").select("entry_id")
    ) == collect_row_counts(queue.messages().select("entry_id"))
    assert replies.select("task_id", "request_no", "pos").distinct().count() == 40


def test_send_with_replies_reports_unknown_status_when_reply_is_lost(spark):
    queue = RecordingQueue(spark, Behaviour(lost_reply_request_no=1))
    df = spark.range(5, numPartitions=1).select(
        F.col("id").cast("string").alias("value")
    )
    replies = stage(send_with_replies(df, queue.options(batch_size=2)))
    assert collect_row_counts(replies.select("value", "accepted", "error_code")) == {
        (None, True, None): 3,
        ("2", None, "NoReply"): 1,
        ("3", None, "NoReply"): 1,
    }
    assert collect_bodies(queue.messages()) == list("01234")
