"""Tests for live-run requirements: transport error isolation, persistent outputs and no silent changes."""

import logging
import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from queuecast.jobs.failures import stop_at_rejected_message
from queuecast.jobs.limits import send_with_dead_letters
from queuecast.jobs.outbox import (
    DEAD_LETTER_PATH_SETTING,
    publish_to_configured_queue,
    send_outbox,
)
from queuecast.operators.groups import SEGMENT_ROWS_SETTING
from queuecast.operators.offers import send_with_replies
from queuecast.operators.routing import publish_routes, send_to_named_queues
from queuecast.operators.text_files import publish_lines
from queuecast.rehearsal.connector import OWN_ACCOUNT
from queuecast.rehearsal.queue import (
    RecordingQueue,
    behaviour_from_catalogue,
    with_send_rank,
)
from queuecast.session import settings
from queuecast.sink.channel import Channel
from queuecast.sink.connector import Caller
from queuecast.sink.errors import WriteRefused
from queuecast.sink.options import QueueOptions
from queuecast.sources.tables import read_table
from queuecast.storage.folders import stage
from tests.support import (
    ScriptedService,
    collect_bodies,
    get_request_sizes,
    collect_row_counts,
)

# Fake SDK. As in the real SDK, its transport errors do not subclass OSError.
FLAKY_SDK_SOURCE = """
class HTTPClientError(Exception):
    pass

class ConnectionClosedError(HTTPClientError):
    pass

class Client:
    def __init__(self, endpoint):
        self.endpoint = endpoint

    def get_queue_url(self, QueueName, **owner):
        if self.endpoint == "unreachable":
            raise ConnectionClosedError("no route to host")
        return {"QueueUrl": QueueName}

    def send_message_batch(self, QueueUrl, Entries):
        if self.endpoint == "dropping":
            raise ConnectionClosedError("connection closed")
        return {}

class Connector:
    def __init__(self, config):
        pass

    def client(self, region, endpoint, caller):
        return Client(endpoint)

    def close(self):
        pass
"""


@pytest.fixture(scope="module")
def own_options(spark, tmp_path_factory):
    module_path = tmp_path_factory.mktemp("sdk") / "flaky_sdk.py"
    module_path.write_text(FLAKY_SDK_SOURCE)
    spark.sparkContext.addPyFile(str(module_path))
    return QueueOptions("q", batch_size=10, connector="flaky_sdk:Connector")


def test_endpoint_failure_is_isolated_to_its_route(spark, own_options, tmp_path):
    messages_df = spark.range(30, numPartitions=2).selectExpr(
        "string(id) AS value", "'q' AS queue_name"
    )
    routes_df = spark.sql(
        "FROM VALUES (1, 'q', 'up'), (2, 'q', 'dropping'), (3, 'q', 'unreachable') AS (route_id, queue_name, endpoint)"
    )
    queues_df = spark.sql(
        "SELECT 1 queue_id, 'q' queue_name, 'us-east-1' region_name, 'me' owner_account, 99 max_bytes"
    )
    outcomes_df, receipts_df = publish_routes(
        messages_df, routes_df, queues_df, own_options, "me", str(tmp_path / "aside")
    )
    assert collect_row_counts(outcomes_df.select("route_id", "failure")) == {
        (1, None): 1,
        (2, "no_reply"): 1,
        (3, "lookup_failed"): 1,
    }
    assert collect_row_counts(receipts_df.groupBy("route_id").sum("delivered")) == {
        (1, 30): 1,
        (2, 0): 1,
        (3, 0): 1,
    }


@pytest.mark.parametrize(
    ("endpoint", "accepted"), [("dropping", None), ("unreachable", False)]
)
def test_send_with_replies_logs_transport_error_as_no_reply(
    spark, own_options, endpoint, accepted
):
    replies_df = send_with_replies(
        spark.range(3).selectExpr("string(id) AS value"),
        replace(own_options, endpoint=endpoint),
    )
    assert collect_row_counts(replies_df.select("accepted", "error_code")) == {
        (accepted, "NoReply"): 3
    }


def test_send_with_replies_handles_large_bodies_within_timeout(spark, own_options):
    messages_df = spark.range(600, numPartitions=2).select(
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 3000).alias("value")
    )
    watchdog = threading.Timer(120, spark.sparkContext.cancelAllJobs)
    watchdog.start()
    try:
        assert (
            stage(send_with_replies(messages_df, own_options)).where("accepted").count()
            == 600
        )
    finally:
        watchdog.cancel()


def test_throttled_message_is_not_retried_after_later_message_in_group_is_delivered():
    service = ScriptedService(
        {"a1": ("Throttled", "slow"), "b2": ("Throttled", "slow")}
    )
    entries = [
        {"Id": body, "MessageBody": body, "MessageGroupId": body[0]}
        for body in ("a1", "b1", "a2", "b2")
    ]
    assert list(
        Channel(service, service.options(throttle_retries=2), Caller()).send(entries)
    ) == ["a1"]
    assert service.bodies[1:] == [["b2"]]


def test_job_with_custom_connector_writes_dead_letters_to_given_path(
    spark, own_options, data_dir, tmp_path
):
    send_with_dead_letters(
        spark, data_dir, own_options, OWN_ACCOUNT, str(tmp_path / "dead")
    )
    verdict_counts = collect_row_counts(
        spark.read.parquet(str(tmp_path / "dead")).select("verdict")
    )
    assert {("null_body",), ("unknown_queue",)} <= verdict_counts.keys()


def test_live_run_requires_dead_letter_path_and_allows_concurrent_requests_to_standard_queue(
    spark, own_options, data_dir, tmp_path
):
    live_conf = {
        "spark.queuecast.queueName": "q",
        "spark.queuecast.connector": own_options.connector,
    }
    with settings(spark, live_conf | {"spark.queuecast.requestsInFlight": 8}):
        with pytest.raises(WriteRefused, match=DEAD_LETTER_PATH_SETTING):
            publish_to_configured_queue(spark, data_dir)
        with settings(spark, {DEAD_LETTER_PATH_SETTING: str(tmp_path / "aside")}):
            totals = publish_to_configured_queue(spark, data_dir).first()
    assert not totals.dry_run
    assert totals.set_aside == spark.read.parquet(totals.set_aside_path).count() > 0
    assert (
        totals.delivered + totals.set_aside
        == read_table(spark, data_dir, "outbox").count()
    )


def test_rejects_batch_size_above_limit(spark, data_dir):
    with settings(spark, {"spark.queuecast.batchSize": 11}), pytest.raises(
        WriteRefused, match="at most 10"
    ):
        publish_to_configured_queue(spark, data_dir)


def test_fifo_queue_receives_each_group_in_creation_order(
    spark, queue, data_dir, tmp_path
):
    with settings(spark, {SEGMENT_ROWS_SETTING: 300}):
        send_outbox(
            spark,
            data_dir,
            queue.options("q.fifo", label_column="msg_id"),
            str(tmp_path / "aside"),
        )
    created_at_by_id = {
        row.msg_id: row.created_at
        for row in read_table(spark, data_dir, "outbox").collect()
    }
    received_rows = (
        with_send_rank(queue.messages(), "label")
        .orderBy("group_id", "send_rank")
        .collect()
    )
    sort_keys = [
        (row.group_id, created_at_by_id[row.label], row.label) for row in received_rows
    ]
    assert len(sort_keys) > 3000 and all(
        a[0] != b[0] or a <= b for a, b in zip(sort_keys, sort_keys[1:])
    )


def test_each_failed_sender_is_reported(spark, data_dir, tmp_path):
    attempts_df = stop_at_rejected_message(spark, data_dir, str(tmp_path / "failed"))
    failed_shards_df = spark.read.parquet(str(tmp_path / "failed")).select("shard_id")
    assert collect_row_counts(failed_shards_df) == collect_row_counts(
        attempts_df.where(~F.col("accepted")).select("shard_id").distinct()
    )


def test_sends_small_file_as_one_ordered_request_and_warns_about_hidden_files(
    spark, queue, tmp_path, caplog
):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "a.txt").write_text("".join(f"{n}\n" for n in range(10)))
    for name in ("_b.txt", "deep/.c.txt", "_SUCCESS"):
        (tmp_path / "in" / name).write_text("hidden")
    with caplog.at_level(logging.WARNING):
        publish_lines(spark, str(tmp_path / "in"), queue.options())
    assert collect_bodies(queue.messages()) == [str(n) for n in range(10)]
    assert get_request_sizes(queue) == [10]
    assert (
        "2 hidden" in caplog.text
        and "_b.txt" in caplog.text
        and ".c.txt" in caplog.text
    )


def test_catalogue_supports_large_number_of_queues(spark):
    columns = (
        "id queue_id",
        "concat('q', id) queue_name",
        "'us-east-1' region_name",
        f"'{OWN_ACCOUNT}' owner_account",
    )
    queue = RecordingQueue(
        spark, behaviour_from_catalogue(spark.range(20_000).selectExpr(*columns))
    )
    messages_df = spark.sql(
        "FROM VALUES ('a', 'q19999'), ('b', 'q20000') AS (value, queue_name)"
    )
    send_to_named_queues(messages_df, queue.options())
    assert collect_row_counts(queue.messages().select("body", "queue_id")) == {
        ("a", 19_999): 1
    }
