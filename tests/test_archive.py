"""Tests for archiving delivered outbox messages, including failures at each step."""

from datetime import datetime
from unittest import mock

import pytest

from queuecast.operators.archive import OutboxArchive
from queuecast.session import settings
from queuecast.storage.tables import CommitTable, RewritableTable
from tests.support import collect_row_counts

OUTBOX_SCHEMA = (
    "msg_id long, queue_name string, value string, msg_attributes map<string,string>"
)
SEND_LOG_SCHEMA = (
    "msg_id long, queue_name string, accepted boolean, sent_at timestamp_ntz"
)
MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)

DELIVERED_ROWS = [(1, "q", "one", {"k": None})] * 3 + [(2, "q", None, None)]
PENDING_ROWS = [(3, "q", "in doubt", {})] * 2 + [
    (4, "Q ", "wrong queue", {}),
    (5, None, "no queue", {}),
    (None, "q", "no id", {}),
]
SEND_LOG_ROWS = [
    (1, "q", True, TUESDAY),
    (1, "q", True, MONDAY),
    (2, "q", False, MONDAY),
    (2, "q", True, TUESDAY),
    (3, "q", None, MONDAY),
    (4, "q", True, MONDAY),
    (5, None, True, MONDAY),
    (None, "q", True, MONDAY),
    (99, "q", True, MONDAY),
]


class Tables:
    """Test helper that reopens the tables on every call to simulate separate runs."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.add(*DELIVERED_ROWS, *PENDING_ROWS)

    def outbox(self):
        return RewritableTable(self.spark, str(self.folder / "outbox"), OUTBOX_SCHEMA)

    def archive(self):
        return OutboxArchive(self.outbox(), str(self.folder / "archive"))

    def add(self, *rows):
        self.outbox().append(
            self.spark.createDataFrame(rows, OUTBOX_SCHEMA).coalesce(2)
        )

    def run(self, run_no, send_log_rows=SEND_LOG_ROWS):
        return self.archive().move_delivered(
            self.spark.createDataFrame(send_log_rows, SEND_LOG_SCHEMA).coalesce(1),
            run_no,
        )

    def waiting(self):
        return sorted(map(tuple, self.outbox().read().collect()), key=repr)

    def archived(self):
        return collect_row_counts(
            self.archive().read().select("msg_id", "archived_run")
        )


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, tmp_path)


def test_archives_only_messages_accepted_by_their_queue_and_rerun_is_noop(
    tables, tmp_path
):
    assert tables.run(1) == (2, 2)
    assert sorted(map(tuple, tables.archive().read().collect())) == [
        (*DELIVERED_ROWS[0], 1, MONDAY),
        (*DELIVERED_ROWS[3], 1, TUESDAY),
    ]
    assert tables.waiting() == PENDING_ROWS
    files_before = set(tmp_path.rglob("*"))
    assert tables.run(2) == (0, 0)
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_run_scans_ids_once_and_bodies_at_most_once(spark, tables, broadcast_limit):
    rows_scanned = spark.sparkContext.accumulator(0)
    original_snapshot = RewritableTable.snapshot
    tables.add((2, None, None, None), (None, None, None, None))

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def take_instrumented_snapshot(table):
        snapshot = original_snapshot(table)
        return snapshot._replace(
            rows=snapshot.rows.mapInArrow(count_rows, snapshot.rows.schema)
        )

    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    join_settings = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    with join_settings, mock.patch.object(
        RewritableTable, "snapshot", take_instrumented_snapshot
    ):
        assert (tables.run(1), tables.run(2)) == ((2, 2), (0, 0))
    expected_pending = [*PENDING_ROWS, (None, None, None, None)]
    assert (tables.waiting(), tables.archived()) == (
        expected_pending,
        {(1, 1): 1, (2, 1): 1},
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert rows_scanned.value == 2 * (len(DELIVERED_ROWS + PENDING_ROWS) + 2) + len(
        expected_pending
    )


def test_failure_between_writes_causes_no_data_loss_or_duplicates(tables):
    with mock.patch.object(
        RewritableTable, "rewrite", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        tables.run(1, SEND_LOG_ROWS[:2])
    assert (tables.waiting(), tables.archived()) == (
        DELIVERED_ROWS + PENDING_ROWS,
        {(1, 1): 1},
    )
    # The rerun completes the move even though the first message is no longer in its send log.
    assert tables.run(2, SEND_LOG_ROWS[2:]) == (1, 2)
    assert (tables.waiting(), tables.archived()) == (
        PENDING_ROWS,
        {(1, 1): 1, (2, 2): 1},
    )


def test_failed_archive_write_leaves_outbox_unchanged(tables):
    with mock.patch(
        "queuecast.storage.tables.create_file", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        tables.run(1)
    assert (tables.waiting(), tables.archived()) == (DELIVERED_ROWS + PENDING_ROWS, {})
    assert tables.run(2) == (2, 2)
    assert (tables.waiting(), tables.archived()) == (
        PENDING_ROWS,
        {(1, 2): 1, (2, 2): 1},
    )


def test_concurrent_appends_are_preserved_and_late_duplicate_is_not_rearchived(tables):
    original_commit = CommitTable.commit
    late_rows = [DELIVERED_ROWS[0], (6, "q", "new", {})]

    def commit_with_concurrent_append(table, *args, **kwargs):
        if table.path.endswith("archive"):
            tables.add(*late_rows)
        return original_commit(table, *args, **kwargs)

    with mock.patch.object(CommitTable, "commit", commit_with_concurrent_append):
        tables.run(1)
    assert tables.waiting() == sorted(PENDING_ROWS + late_rows, key=repr)
    assert tables.run(2) == (0, 1)
    assert (tables.waiting(), tables.archived()) == (
        sorted(PENDING_ROWS + late_rows[1:], key=repr),
        {(1, 1): 1, (2, 1): 1},
    )
    superseded = tables.outbox().superseded_folders()
    assert len(superseded) == 3
    assert not any(
        folder.rpartition("/")[2] in path
        for folder in superseded
        for path in tables.outbox().read().inputFiles()
    )
