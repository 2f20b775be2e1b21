"""Tests for streaming restarts and replays. Each ``run_until_caught_up`` call starts a new query on the same checkpoint."""

import json
import os
from datetime import datetime, timedelta
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queuecast.functions.messages import stable_dedup_id
from queuecast.operators.publish import GROUPED_MESSAGE_SCHEMA
from queuecast.rehearsal.connector import OWN_ACCOUNT, Behaviour
from queuecast.rehearsal.queue import RecordingQueue, attribute
from queuecast.sources.tables import read_table, watch_table
from queuecast.sources.text import read_files
from queuecast.storage.tables import CommitTable
from queuecast.streaming.confirmations import ConfirmationWatch
from queuecast.streaming.digests import digest_writer
from queuecast.streaming.folders import FolderJob
from queuecast.streaming.publish import (
    validating_stream_writer,
    routing_stream_writer,
    stream_writer,
)
from queuecast.streaming.resequence import Resequencer
from queuecast.streaming.runs import STATE_STORE_SETTING, run_until_caught_up, start
from tests.support import simulate_large_tables, collect_bodies, collect_row_counts

NOON = datetime(2025, 3, 9, 12)
LOST_REPLY_BEHAVIOUR = Behaviour(lost_reply_request_no=0)


class LandingDirectory:
    """A streaming source directory that receives test rows as Parquet files."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self.stream = watch_table(spark, str(folder), self._schema)

    def land(self, *rows):
        table = pa.Table.from_pylist(
            [dict(zip(self._schema.names, row)) for row in rows],
            to_arrow_schema(self._schema),
        )
        pq.write_table(table, self._folder / f"{len(os.listdir(self._folder))}.parquet")


@pytest.fixture
def checkpoint(tmp_path):
    return tmp_path / "checkpoint"


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash just before the batch was committed."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for path in (checkpoint / "commits").glob(f"*{last_batch_id}*"):
        path.unlink()


def test_restart_replays_only_failed_batch_with_same_dedup_ids(
    spark, queue, tmp_path, checkpoint
):
    source = LandingDirectory(spark, tmp_path / "in", "id long, value string")

    def run_stream(behaviour=None):
        options = queue.options(
            batch_size=2, behaviour=behaviour, dedup_id_column="dedup_id"
        )
        run_until_caught_up(
            spark,
            stream_writer(
                source.stream.withColumn("dedup_id", stable_dedup_id("id")),
                options,
                str(checkpoint),
            ),
        )

    source.land((1, "a"))
    run_stream()
    source.land((2, "b"), (3, "b"), (4, "c"))
    with pytest.raises(StreamingQueryException, match="connection was lost"):
        run_stream(LOST_REPLY_BEHAVIOUR)
    run_stream()
    run_stream()
    assert collect_bodies(queue.messages()) == ["a", "b", "b", "b", "b", "c"]
    assert sorted(collect_row_counts(queue.messages().select("dedup_id")).values()) == [
        1,
        1,
        2,
        2,
    ]


def test_rows_with_nulls_are_quarantined_once(spark, queue, tmp_path, checkpoint):
    source = LandingDirectory(spark, tmp_path / "in", "value string, group_id string")
    quarantine_path = str(tmp_path / "set-aside")
    for rows in ([("a", "g"), (None, "g")], [("a", "g"), ("b", None)]):
        source.land(*rows)
        run_until_caught_up(
            spark,
            validating_stream_writer(
                source.stream,
                GROUPED_MESSAGE_SCHEMA,
                queue.options(),
                str(checkpoint),
                quarantine_path,
            ),
        )
    assert collect_bodies(queue.messages()) == ["a", "a"]
    quarantined_df = CommitTable(
        spark, quarantine_path, "value string, group_id string, null_in string"
    ).read()
    assert collect_row_counts(quarantined_df) == {
        (None, "g", "value", 0): 1,
        ("b", None, "group_id", 1): 1,
    }


def test_replayed_batch_does_not_duplicate_dead_letters(
    spark, queue, awkward_dir, tmp_path, checkpoint
):
    schema = "queue_name string, value string, group_id string"
    source = LandingDirectory(spark, tmp_path / "in", schema)
    source.land(
        ("b", "ok", None),
        ("b", "", None),
        ("b", "x" * 1025, None),
        (None, "lost", None),
        ("a.fifo", None, "g"),
    )
    dead_letters = CommitTable(
        spark, str(tmp_path / "dead"), f"{schema}, verdict string"
    )

    def run_stream(behaviour=None):
        queues_df = read_table(spark, awkward_dir, "queues")
        options = queue.options(behaviour=behaviour)
        run_until_caught_up(
            spark,
            routing_stream_writer(
                source.stream,
                queues_df,
                OWN_ACCOUNT,
                options,
                str(checkpoint),
                dead_letters,
            ),
        )

    with pytest.raises(StreamingQueryException):
        run_stream(LOST_REPLY_BEHAVIOUR)
    run_stream()
    assert collect_row_counts(queue.messages().select("queue_name", "body")) == {
        ("b", "ok"): 2
    }
    assert collect_row_counts(dead_letters.read().select("verdict")) == {
        ("no_body",): 2,
        ("too_large",): 1,
        ("unknown_queue",): 1,
    }


def test_folder_job_processes_each_file_once_and_commits_only_sent_files(
    spark, queue, tmp_path
):
    input_dir = tmp_path / "drop box"
    (input_dir / "day 1").mkdir(parents=True)

    def make_job():
        return FolderJob(spark, "nightly", str(input_dir), str(tmp_path / "bookmarks"))

    assert (
        make_job().run(queue.options()) == -1
        and make_job().committed_files().count() == 0
    )
    (input_dir / "day 1" / "a+b 50%.txt").write_text("one\n\none")
    (input_dir / "empty.txt").write_text("")
    assert make_job().run(queue.options()) == 0

    (input_dir / "ancient.txt").write_text("one")
    os.utime(input_dir / "ancient.txt", (1000, 1000))
    with pytest.raises(PythonException, match="connection was lost"):
        make_job().run(RecordingQueue(spark, LOST_REPLY_BEHAVIOUR).options())
    assert make_job().committed_files().count() == 2
    assert make_job().run(queue.options()) == make_job().run(queue.options()) == 1

    assert dict(make_job().committed_files().collect()) == {
        "day 1/a+b 50%.txt": 0,
        "empty.txt": 0,
        "ancient.txt": 1,
    }
    assert collect_row_counts(
        queue.messages().select(attribute("file_path"), "body")
    ) == {
        ("day 1/a+b 50%.txt", "one"): 2,
        ("day 1/a+b 50%.txt", ""): 1,
        ("ancient.txt", "one"): 1,
    }


def test_driver_collects_only_new_paths_per_batch_in_scheduled_and_streaming_modes(
    spark, queue, tmp_path, caplog
):
    input_dir = tmp_path / "drop"
    initial_files = [f"{n % 3}/{n % 2}/deep/day={n % 5}/{n}.txt" for n in range(60)]
    new_files = ["a[1]*{x,y}?.txt", "0/back\\slash.txt", "later.txt"]

    def capture_read_paths(file_names, run_job):
        for name in file_names:
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / name).write_text(name)
        with mock.patch(
            "queuecast.streaming.folders.read_files", wraps=read_files
        ) as read_files_spy:
            run_job(
                FolderJob(
                    spark,
                    "watch",
                    str(input_dir),
                    str(tmp_path / "bookmarks"),
                    files_per_batch=20,
                )
            )
        return [sorted(call.args[2]) for call in read_files_spy.call_args_list]

    def run_as_stream(job):
        run_until_caught_up(spark, job.writer(queue.options()))

    batches = capture_read_paths(
        [*initial_files, "_SUCCESS", "1/.part/x.txt"],
        lambda job: job.run(queue.options()),
    )
    assert len(batches) == 3 and max(map(len, batches)) < 30
    assert "1 hidden file(s) or folder(s), such as 1/.part," in caplog.text
    assert [
        capture_read_paths(file_names, run_as_stream)
        for file_names in (new_files[:2], [], new_files[2:])
    ] == [[sorted(new_files[:2])], [], [new_files[2:]]]
    assert collect_row_counts(
        queue.messages().select(attribute("file_path"), "body")
    ) == {(name, name): 1 for name in initial_files + new_files}


def test_late_event_updates_only_affected_digest(spark, queue, tmp_path, checkpoint):
    source = LandingDirectory(
        spark, tmp_path / "in", "ts timestamp_ntz, event_type string"
    )
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    for rows in (
        [(dst_gap_ts, None), (NOON, "view"), (None, "view")],
        [(dst_gap_ts - timedelta(minutes=30), None)],
    ):
        source.land(*rows)
        run_until_caught_up(
            spark, digest_writer(source.stream, queue.options(), str(checkpoint))
        )
    digests = [json.loads(body) for body in collect_bodies(queue.messages())]
    assert len(digests) == 3
    assert digests[-1] == {
        "window_start": "2025-03-09T02:00:00.000000Z",
        "event_type": None,
        "event_count": 2,
        "first_ts": "2025-03-09T02:00:00.000000Z",
        "last_ts": "2025-03-09T02:30:00.000000Z",
    }


def test_out_of_order_revisions_are_buffered_across_restarts_and_replays(
    spark, queue, tmp_path, checkpoint
):
    source = LandingDirectory(spark, tmp_path / "in", "record_id long, revision int")

    def run_stream(*changes):
        source.land(*changes) if changes else delete_last_commit(checkpoint)
        run_until_caught_up(
            spark,
            Resequencer(spark, str(checkpoint)).writer(source.stream, queue.options()),
        )

    def get_sent_revisions(record_id):
        return [
            json.loads(body)["revision"]
            for body in collect_bodies(
                queue.messages().where(F.col("group_id") == str(record_id))
            )
        ]

    run_stream((1, 3), (1, 1), (1, 1), (2, 2), (2, 0), (1, 5))
    assert (get_sent_revisions(1), get_sent_revisions(2)) == ([1], [])
    run_stream((1, 1), (1, 2), (2, 0), (1, 5))
    run_stream()
    assert get_sent_revisions(1) == [1, 2, 3, 2, 3]
    assert queue.messages().select("dedup_id").distinct().count() == 3
    with simulate_large_tables(spark, leg_rows=15):
        run_stream(*((2, revision) for revision in range(40, 0, -1)), (1, 3))
    assert get_sent_revisions(2) == list(range(1, 41))
    assert set(
        collect_row_counts(Resequencer(spark, str(checkpoint)).held().drop("value"))
    ) == {(1, 5), (2, 0)}


def test_state_reads_per_batch_do_not_grow_with_stored_keys(
    spark, queue, tmp_path, checkpoint
):
    source = LandingDirectory(spark, tmp_path / "in", "record_id long, revision int")
    resequencer = Resequencer(spark, str(checkpoint))

    def measure_state_reads(*changes):
        source.land(*changes)
        query = start(
            spark,
            resequencer.writer(source.stream, queue.options()).trigger(
                availableNow=True
            ),
        )
        query.awaitTermination()
        metrics = query.recentProgress[0].stateOperators[0].customMetrics
        return (
            metrics["rocksdbGetCount"],
            metrics["rocksdbTotalBytesReadThroughIterator"],
        )

    assert resequencer.held().count() == 0
    baseline_reads = measure_state_reads((-1, 1), (-1, 3))
    measure_state_reads(
        *((record_id, revision) for record_id in range(1, 1000) for revision in (1, 3)),
        *((0, n) for n in range(2, 3000)),
    )
    assert (
        measure_state_reads((-2, 1), (-2, 3)) == baseline_reads
        and baseline_reads[0] > 0
    )
    measure_state_reads((0, 1))
    assert [
        json.loads(body)["revision"]
        for body in collect_bodies(queue.messages().where("group_id = '0'"))
    ] == list(range(1, 3000))
    assert collect_row_counts(resequencer.held().select("revision")) == {(3,): 1001}


def test_record_with_few_buffered_revisions_writes_state_once_per_batch(
    spark, queue, tmp_path, checkpoint
):
    source = LandingDirectory(spark, tmp_path / "in", "record_id long, revision int")
    resequencer = Resequencer(spark, str(checkpoint))

    def measure_state_writes(*revisions):
        source.land(
            *(
                (record_id, revision)
                for record_id in range(50)
                for revision in revisions
            )
        )
        query = start(
            spark,
            resequencer.writer(source.stream, queue.options()).trigger(
                availableNow=True
            ),
        )
        query.awaitTermination()
        return (
            query.recentProgress[0].stateOperators[0].customMetrics["rocksdbPutCount"]
        )

    assert measure_state_writes(1, 3, 500) == 50
    assert measure_state_writes(2, 5) == 50
    assert collect_row_counts(resequencer.held().select("revision")) == {
        (5,): 50,
        (500,): 50,
    }


def test_edge_case_and_duplicate_changes_are_buffered_once_as_backlog_grows_and_drains(
    spark, queue, tmp_path, checkpoint
):
    source = LandingDirectory(
        spark, tmp_path / "in", "record_id long, revision int, batch int"
    )
    resequencer = Resequencer(spark, str(checkpoint))
    batch_no = F.get_json_object("value", "$.batch").cast("int")

    def run_and_collect_buffered(batch, *changes):
        source.land(*((*change, batch) for change in changes))
        run_until_caught_up(spark, resequencer.writer(source.stream, queue.options()))
        return collect_row_counts(
            resequencer.held().select("record_id", "revision", batch_no)
        )

    blocked_changes = [(None, 2), (2, 0), (2, -70), (2, 2**31 - 1)]
    always_buffered = {(*change, 1): 1 for change in blocked_changes}
    assert run_and_collect_buffered(
        1, (1, 3), (1, 3), (1, None), (3, None), *blocked_changes
    ) == always_buffered | {(1, 3, 1): 1}
    backlog = [
        (record_id, revision) for record_id in (1, 2) for revision in range(2, 150)
    ]
    assert run_and_collect_buffered(
        2, *backlog, *blocked_changes
    ) == always_buffered | {
        (*change, 1 if change == (1, 3) else 2): 1 for change in backlog
    }
    assert run_and_collect_buffered(3, (1, 1), (2, 1), (1, 70)) == always_buffered
    assert run_and_collect_buffered(
        4, (1, 3), (1, 150), (1, 152), *blocked_changes
    ) == always_buffered | {(1, 152, 4): 1}
    sent_changes = [
        json.loads(body)
        for body in collect_bodies(queue.messages().where("group_id = '1'"))
    ]
    assert [(change["revision"], change["batch"]) for change in sent_changes] == list(
        enumerate([3, 2, 1, *[2] * 146, 4], start=1)
    )


def test_late_confirmations_update_flagged_messages(spark, tmp_path, checkpoint):
    outbox = LandingDirectory(
        spark,
        tmp_path / "outbox",
        "msg_id long, queue_name string, value string, created_at timestamp_ntz",
    )
    send_log = LandingDirectory(
        spark,
        tmp_path / "log",
        "msg_id long, queue_name string, accepted boolean, sent_at timestamp_ntz",
    )
    monitor = ConfirmationWatch(spark, str(tmp_path / "flagged"))
    at_deadline = NOON + timedelta(hours=1)
    after_deadline = NOON + timedelta(hours=1, microseconds=1)

    def run_and_collect_flagged():
        run_until_caught_up(
            spark, monitor.writer(outbox.stream, send_log.stream, str(checkpoint))
        )
        return dict(monitor.flagged().select("msg_id", "first_accepted_at").collect())

    outbox.land(
        *((msg_id, "q", "body", NOON) for msg_id in (1, 1, 2, 3, 4)),
        (5, "q", None, NOON),
    )
    send_log.land(
        (2, "q", True, after_deadline),
        (3, "other", True, NOON),
        (4, "q", None, NOON),
        (6, "q", True, NOON),
    )
    assert run_and_collect_flagged() == {1: None, 2: after_deadline, 3: None, 4: None}
    assert monitor.flagged(as_of="2025-03-09 12:30:00").count() == 0
    delete_last_commit(checkpoint)
    outbox.land((6, "q", "body", NOON + timedelta(days=1)))
    send_log.land((1, "q", True, after_deadline), (2, "q", True, at_deadline))
    assert run_and_collect_flagged() == {1: after_deadline, 3: None, 4: None}
    tombstones = spark.read.parquet(str(tmp_path / "flagged" / "changes")).where(
        "deleted"
    )
    assert [row.msg_id for row in tombstones.collect()] == [2]
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets" / "0").read_text()
    assert spark.conf.get(STATE_STORE_SETTING, None) is None
