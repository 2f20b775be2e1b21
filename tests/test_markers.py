"""Tests for end-of-load marker messages."""

import json
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from queuecast.jobs.guarantees import CLOSING_COUNTS_SQL, publish_closed_loads
from queuecast.operators.markers import MARKER_ATTRIBUTE, publish_with_marker
from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import RecordingQueue, attribute
from tests.support import assert_matches_sql, collect_bodies, read_table_rows


def get_marker_messages(queue):
    return queue.messages().where(attribute(MARKER_ATTRIBUTE).isNotNull())


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_markers_match_reference_sql_and_checksums(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    crc_sums = Counter()
    for row in read_table_rows(input_dir, "outbox"):
        if row["value"] is not None and len(row["value"].encode()) <= 262_144:
            crc_sums[row["queue_name"]] += zlib.crc32(row["value"].encode())
    markers_df = publish_closed_loads(spark, input_dir)
    assert_matches_sql(markers_df.drop("checksum"), input_dir, CLOSING_COUNTS_SQL)
    assert all(
        row.checksum == crc_sums[row.queue_name] % 2**32 for row in markers_df.collect()
    )


@pytest.mark.parametrize(("partitions", "in_flight"), [(1, 1), (7, 4)])
def test_marker_is_sent_last_with_correct_totals_regardless_of_partitioning(
    spark, partitions, in_flight
):
    queue = RecordingQueue(spark, Behaviour(checks_content=True))
    df = spark.range(300, numPartitions=partitions).selectExpr(
        "if(id % 10 = 0, '', concat('é', id)) AS value"
    )
    totals_df = publish_with_marker(
        df, queue.options(requests_in_flight=in_flight), "load-1"
    )
    checksum = sum(zlib.crc32(f"é{n}".encode()) for n in range(300) if n % 10) % 2**32
    *data_bodies, marker_body = collect_bodies(queue.messages())
    assert (len(data_bodies), json.loads(marker_body)) == (
        270,
        {"accepted": 270, "rejected": 30, "checksum": checksum},
    )
    assert totals_df.collect() == [("rehearsal", 270, 30, checksum)]
    assert get_marker_messages(queue).select(attribute(MARKER_ATTRIBUTE)).collect() == [
        ("load-1",)
    ]


@pytest.mark.parametrize(
    "failure", [Behaviour(unreachable=("q1",)), Behaviour(lost_reply_request_no=1)]
)
def test_no_marker_is_sent_after_permanent_sender_failure(spark, failure):
    queue = RecordingQueue(spark, failure)
    df = spark.range(40, numPartitions=2).selectExpr(
        "string(id) AS value", "if(id < 35, 'q0', 'q1') AS queue_name"
    )
    with pytest.raises(PythonException, match="cannot be reached|connection was lost"):
        publish_with_marker(df, queue.options(queue_name_column="queue_name"))
    assert queue.messages().count() > 0 == get_marker_messages(queue).count()


def test_empty_fifo_load_sends_marker_with_group_id(spark, queue):
    publish_with_marker(
        spark.sql("SELECT 'x' AS value, 'g' AS group_id").limit(0),
        queue.options("q.fifo"),
        "load-2",
    )
    (marker,) = queue.messages().collect()
    assert json.loads(marker.body) == {"accepted": 0, "rejected": 0, "checksum": 0}
    assert marker.group_id == "load-2" and marker.dedup_id
