"""End-to-end tests for ``df.write.format("sqs")``."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import RecordingQueue, attribute_values
from tests.support import collect_bodies, get_request_sizes, collect_row_counts


def write(rows, queue, mode="append", **options):
    connector_options = {
        key: value
        for key, value in queue.options().as_text().items()
        if key.startswith("connector")
    }
    rows.write.format("sqs").mode(mode).options(
        **{"queueName": "my-test", **connector_options, **options}
    ).save()


def make_numbers_df(spark, num_rows, partitions=1):
    return spark.range(num_rows, numPartitions=partitions).select(
        F.col("id").cast("string").alias("value")
    )


def make_text_file_df(spark, tmp_path, text):
    (tmp_path / "lines.txt").write_text(text)
    return spark.read.text(str(tmp_path / "lines.txt"))


def test_writes_single_line_as_one_message(spark, queue, tmp_path):
    write(make_text_file_df(spark, tmp_path, "größer 🚚"), queue)
    received_df = queue.messages().select(
        "queue_name", "region_name", "client_endpoint", "body", "group_id"
    )
    assert collect_row_counts(received_df) == {
        ("my-test", "us-east-1", None, "größer 🚚", None): 1
    }


def test_splits_rows_into_requests_by_batch_size(spark, queue, tmp_path):
    lines = [f"line {i}" for i in range(10)]
    write(make_text_file_df(spark, tmp_path, "\n".join(lines)), queue, batchSize="3")
    assert collect_bodies(queue.messages()) == lines
    assert get_request_sizes(queue) == [3, 3, 3, 1]


def test_only_last_request_is_partial_across_arrow_batches(spark, queue):
    write(make_numbers_df(spark, 10_001), queue, batchSize="7")
    assert get_request_sizes(queue) == [7] * 1428 + [5]


def test_batch_size_defaults_to_1000(spark, queue):
    write(make_numbers_df(spark, 2001), queue)
    assert get_request_sizes(queue) == [1000, 1000, 1]


def test_looks_up_queue_once_per_partition_including_empty_partitions(spark, queue):
    write(make_numbers_df(spark, 2, partitions=4), queue)
    assert collect_row_counts(
        queue.calls().where("is_lookup").select("partition_id")
    ) == {(n,): 1 for n in range(4)}
    assert get_request_sizes(queue) == [1, 1]


def test_resolves_group_and_attribute_columns_by_name(spark, queue):
    rows = [
        (None, "id1", {"a": 1000, "b": "2000"}, [1.5], "value 1"),
        (None, "id2", {}, None, "value 2"),
    ]
    schema = "other int, group_id string, msg_attributes map<string,string>, more array<double>, value string"
    write(
        spark.createDataFrame(rows, schema).coalesce(1), queue, queueName="my-test.fifo"
    )
    received_rows = (
        queue.messages()
        .orderBy("pos")
        .select("body", "group_id", attribute_values())
        .collect()
    )
    assert list(map(tuple, received_rows)) == [
        ("value 1", "id1", {"a": "1000", "b": "2000"}),
        ("value 2", "id2", {}),
    ]


def test_ignores_columns_without_exact_name_match(spark, queue):
    write(
        make_numbers_df(spark, 1).withColumns(
            {"Group_Id": F.lit(None).cast("string"), "attributes": F.lit(5)}
        ),
        queue,
    )
    assert collect_row_counts(
        queue.messages().select("body", "group_id", F.size("attributes"))
    ) == {("0", None, 0): 1}


def test_passes_address_options_to_queue_lookup(spark, queue):
    address_options = {
        "region": "us-east-2",
        "endpoint": "http://queue.invalid",
        "queueOwnerAWSAccountId": "1234567890",
    }
    write(make_numbers_df(spark, 1), queue, service=" sns", **address_options)
    lookups_df = (
        queue.calls()
        .where("is_lookup")
        .select("client_region", "client_endpoint", "lookup_owner")
    )
    assert collect_row_counts(lookups_df) == {tuple(address_options.values()): 1}
    assert collect_bodies(queue.messages()) == ["0"]


def test_oversized_request_delivers_no_messages(spark, tmp_path):
    queue = RecordingQueue(spark, Behaviour(max_request_bytes=262_144))
    with pytest.raises(Exception, match="BatchRequestTooLong"):
        write(make_text_file_df(spark, tmp_path, "x" * 262_145), queue)
    assert queue.messages().count() == 0


def test_oversized_message_fails_job_but_rest_of_batch_is_delivered(spark, tmp_path):
    queue = RecordingQueue(spark, Behaviour(max_body_bytes=1024))
    with pytest.raises(
        Exception, match=r"rejected some messages of a request: \[too long\]"
    ):
        write(
            make_text_file_df(
                spark,
                tmp_path,
                "\n".join(["a" * 1024, "b" * 1024, "c" * 1032, "never"]),
            ),
            queue,
            batchSize="3",
        )
    assert collect_bodies(queue.messages()) == ["a" * 1024, "b" * 1024]


def test_spark_retries_failed_task_from_first_row(spark):
    queue = RecordingQueue(
        spark, Behaviour(outage_request_no=2), every_task_attempt=True
    )
    write(make_numbers_df(spark, 7), queue, batchSize="2")
    assert collect_bodies(queue.messages()) == list("0123" + "0123456")
    assert (
        queue.offers().select("entry_id").distinct().count() == queue.offers().count()
    )


def test_append_accumulates_messages_and_other_save_modes_are_rejected(spark, queue):
    write(make_numbers_df(spark, 2), queue)
    for mode in ("overwrite", "errorifexists", "ignore"):
        with pytest.raises(AnalysisException, match="(?i)mode"):
            write(make_numbers_df(spark, 2), queue, mode)
    write(make_numbers_df(spark, 2), queue)
    assert collect_bodies(queue.messages()) == list("0101")


@pytest.mark.parametrize(
    ("columns", "options", "at_fault"),
    [
        (["value AS VALUE"], {}, "named value"),
        (["value", "7 AS group_id"], {}, "Column group_id must be string"),
        (["value"], {"queueName": ""}, "queueName"),
        (["value"], {"batchSize": "abc"}, "batchSize"),
    ],
)
def test_rejects_invalid_schema_or_options_before_any_api_call(
    spark, queue, columns, options, at_fault
):
    with pytest.raises(AnalysisException, match=at_fault):
        write(make_numbers_df(spark, 1).selectExpr(columns), queue, **options)
    assert queue.calls().count() == 0
