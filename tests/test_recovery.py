"""Tests for the stored output and rerun behaviour of publishing jobs that persist state or tables."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from queuecast.audits.ledger import DeliveryLedger
from queuecast.jobs.audits import DELIVERY_STATES_SQL
from queuecast.operators.changes import publish_changes, published_state
from queuecast.operators.dead_letters import (
    message_checks,
    publish_or_dead_letter,
    with_verdict,
)
from queuecast.operators.recovery import drain, redrive, resume, send_halving
from queuecast.operators.routing import publish_routes
from queuecast.rehearsal.connector import OWN_ACCOUNT, Behaviour
from queuecast.rehearsal.queue import RecordingQueue, sender_key
from queuecast.sources.tables import read_table
from queuecast.storage.tables import KeyedTable
from tests.support import (
    assert_matches_sql,
    collect_bodies,
    collect_row_counts,
    run_sql,
)


@pytest.fixture
def outbox(spark, awkward_dir):
    return read_table(spark, awkward_dir, "outbox")


@pytest.fixture
def send_log(spark, awkward_dir):
    return read_table(spark, awkward_dir, "send_log")


def test_resume_sends_only_undelivered_messages(spark, outbox, send_log, tmp_path):
    size_limited_queue = RecordingQueue(spark, Behaviour(max_body_bytes=1024))
    default_queue = RecordingQueue(spark)
    first_log_df = resume(
        outbox,
        send_log,
        size_limited_queue.options(label_column="msg_id"),
        str(tmp_path),
    )
    assert first_log_df.dtypes == send_log.dtypes
    rejected_ids = collect_row_counts(
        first_log_df.where(~F.col("accepted")).select("msg_id")
    )
    assert rejected_ids and first_log_df.count() == size_limited_queue.offers().count()

    resume(
        outbox, send_log, default_queue.options(label_column="msg_id"), str(tmp_path)
    )
    assert resume(outbox, send_log, default_queue.options(), str(tmp_path)).count() == 0
    assert collect_row_counts(default_queue.offers().select("label")) == rejected_ids


def test_redrive_preserves_dead_letter_body_and_error_code(
    spark, queue, outbox, send_log, tmp_path
):
    plan_df = redrive(send_log, outbox, queue.options(), str(tmp_path))
    dead_letters_df = spark.read.parquet(str(tmp_path))
    assert {"value", "last_error_code"} <= set(
        dead_letters_df.columns
    ) and dead_letters_df.count() > 0
    assert collect_row_counts(dead_letters_df) == collect_row_counts(
        plan_df.where("action = 'dead_letter'")
    )
    resent_df = plan_df.where("action = 'resent'").select("queue_name", "value")
    assert collect_row_counts(
        queue.messages().select("queue_name", "body")
    ) == collect_row_counts(resent_df)


def test_drain_does_not_retry_sender_faults(spark, tmp_path):
    queue = RecordingQueue(
        spark, Behaviour(max_body_bytes=5, throttled_attempts_modulus=6)
    )
    df = spark.createDataFrame([("",), ("a",), ("abc",), ("too long",)], "value string")
    drain(df, queue.options(), str(tmp_path), max_offers=3, pause_seconds=0.01)
    assert collect_row_counts(queue.offers().select("body")) == {
        ("",): 1,
        ("a",): 2,
        ("abc",): 3,
        ("too long",): 1,
    }
    assert dict(
        spark.read.parquet(str(tmp_path)).select("value", "error_code").collect()
    ) == {"abc": "Throttled", "too long": "BodyTooLong"}


def test_batch_halving_isolates_oversized_message(spark, tmp_path):
    queue = RecordingQueue(spark, Behaviour(max_request_bytes=10))
    df = spark.createDataFrame(
        [(1, n, "x" * 11 if n == 3 else str(n)) for n in range(5)],
        "shard int, id int, value string",
    )
    send_halving(df, queue.options(), ["shard"], ["id"], str(tmp_path))
    assert collect_bodies(queue.messages()) == ["0", "1", "2", "4"]
    assert collect_row_counts(spark.read.parquet(str(tmp_path))) == {
        (1, 3, "x" * 11, 3, "BatchRequestTooLong"): 1
    }


def test_dead_letters_keep_all_columns_and_only_fifo_messages_have_group_id(
    spark, queue, outbox, awkward_dir, tmp_path
):
    validated_df = with_verdict(
        outbox,
        read_table(spark, awkward_dir, "queues"),
        "us-east-1",
        OWN_ACCOUNT,
        message_checks(),
    )
    publish_or_dead_letter(validated_df, queue.options(), str(tmp_path))
    dead_letters_df = spark.read.parquet(str(tmp_path))
    assert dead_letters_df.columns == [*outbox.columns, "verdict"]
    assert dead_letters_df.count() + queue.messages().count() == outbox.count()
    assert set(
        collect_row_counts(
            queue.messages().select("queue_name", F.isnotnull("group_id"))
        )
    ) == {("a.fifo", True), ("b", False)}
    assert queue.messages().where(F.size("attributes") > 0).count() > 0


def test_each_route_sends_with_its_own_options(
    spark, queue, outbox, awkward_dir, tmp_path
):
    routes_df = read_table(spark, awkward_dir, "routes")
    queues_df = read_table(spark, awkward_dir, "queues")
    messages_df = outbox.where(F.isnotnull("value")).select("queue_name", "value")
    publish_routes(
        messages_df, routes_df, queues_df, queue.options(), OWN_ACCOUNT, str(tmp_path)
    )
    connections = queue.messages().groupBy(
        sender_key("route_id"), "client_region", "client_endpoint", "owner_account"
    )
    assert set(collect_row_counts(connections.agg(F.max("pos") > 0))) == {
        (1, "us-east-1", None, OWN_ACCOUNT, True),
        (3, "us-east-2", "http://queue.invalid", OWN_ACCOUNT, False),
        (5, "us-east-1", None, "000000000002", False),
    }


def test_publish_changes_resends_after_failure_but_not_after_success(
    spark, awkward_dir, tmp_path
):
    changes_df = read_table(spark, awkward_dir, "record_changes")
    tracked_columns = ["tier", "balance"]
    state = published_state(changes_df, tracked_columns, str(tmp_path))
    publish_changes(
        changes_df.where("revision <= 2"),
        tracked_columns,
        RecordingQueue(spark).options(),
        str(tmp_path),
    )
    before = collect_row_counts(state.read())
    with pytest.raises(Exception, match="too long"):
        publish_changes(
            changes_df,
            tracked_columns,
            RecordingQueue(spark, Behaviour(max_body_bytes=1)).options(),
            str(tmp_path),
        )
    assert collect_row_counts(state.read()) == before

    retry_queue = RecordingQueue(spark)
    rerun_queue = RecordingQueue(spark)
    publish_changes(changes_df, tracked_columns, retry_queue.options(), str(tmp_path))
    publish_changes(changes_df, tracked_columns, rerun_queue.options(), str(tmp_path))
    assert retry_queue.messages().count() > 0 and rerun_queue.offers().count() == 0
    active_records_sql = """SELECT record_id, tier, balance FROM (SELECT DISTINCT ON (record_id) * FROM record_changes
              ORDER BY record_id, revision DESC) WHERE change_kind <> 'delete'"""
    assert collect_row_counts(state.read()) == collect_row_counts(
        run_sql(awkward_dir, active_records_sql)
    )


def test_ledger_handles_interrupted_load_late_rows_and_reruns(
    spark, send_log, awkward_dir, tmp_path
):
    ledger = DeliveryLedger(spark, str(tmp_path))
    ledger.load(send_log.where("attempt = 0"), before="2025-03-10")
    before = collect_row_counts(ledger.read())
    with mock.patch.object(
        KeyedTable, "upsert", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        ledger.load(send_log, since="2025-03-09")
    assert collect_row_counts(ledger.read()) == before

    for _ in range(2):
        DeliveryLedger(spark, str(tmp_path)).load(send_log, before="2025-03-10")
        assert_matches_sql(ledger.read(), awkward_dir, DELIVERY_STATES_SQL)
