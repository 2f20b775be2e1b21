"""Helpers shared by the tests."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from queuecast.operators.groups import SEGMENT_ROWS_SETTING
from queuecast.rehearsal.connector import FakeClientError
from queuecast.session import settings
from queuecast.sink.options import QueueOptions


def collect_row_counts(result):
    """Return the rows of a DataFrame or Arrow table as a multiset, with floats rounded."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def collect_bodies(messages):
    """Return the bodies of recorded messages in arrival order."""
    return [
        row.body
        for row in messages.orderBy("stage_id", "received_ns", "pos")
        .select("body")
        .collect()
    ]


def get_request_sizes(queue):
    requests = (
        queue.offers()
        .groupBy("stage_id", "partition_id", "received_ns")
        .agg(F.count("*").alias("entries"))
    )
    return [
        row.entries
        for row in requests.orderBy("stage_id", "partition_id", "received_ns").collect()
    ]


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, data_dir, sql):
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert collect_row_counts(actual) == collect_row_counts(expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_large_tables(spark, leg_rows):
    """Exercise large-table code paths on small inputs by shrinking segments and Arrow batches and disabling automatic broadcast joins."""
    return settings(
        spark,
        {
            SEGMENT_ROWS_SETTING: leg_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    )


class ScriptedService:
    """Test double that acts as both a connector and its client, for tests that run without Spark.

    ``replies`` are consumed in order, one per request. Each is an exception to raise or a mapping
    from failed message body to (error code, error message).
    """

    current = None

    def __init__(self, *replies):
        self.replies = list(replies)
        self.connections = []
        self.lookups = []
        self.requests = []
        self.closed = False
        ScriptedService.current = self

    def options(self, **overrides):
        return QueueOptions(
            **{
                "queue_name": "q",
                "connector": f"{__name__}:scripted_service",
                **overrides,
            }
        )

    @property
    def bodies(self):
        return [
            [entry["MessageBody"] for entry in request] for request in self.requests
        ]

    def client(self, region, endpoint, caller):
        self.connections.append((region, endpoint))
        return self

    def close(self):
        self.closed = True

    def get_queue_url(self, **request):
        self.lookups.append(request)
        if request["QueueName"] == "missing":
            raise FakeClientError("QueueDoesNotExist", "no such queue")
        return {"QueueUrl": f"url:{request['QueueName']}"}

    def send_message_batch(self, QueueUrl, Entries):
        self.requests.append(list(Entries))
        reply = self.replies.pop(0) if self.replies else {}
        if isinstance(reply, Exception):
            raise reply
        failed = [
            (entry["Id"], *reply[entry["MessageBody"]])
            for entry in Entries
            if entry["MessageBody"] in reply
        ]
        return {
            "Failed": [
                {"Id": entry_id, "Code": code, "Message": message, "SenderFault": True}
                for entry_id, code, message in failed
            ]
        }


def scripted_service(config):
    return ScriptedService.current
