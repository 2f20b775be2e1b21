import bisect

import pytest
from pyspark.sql import functions as F

from queuecast import (
    WriteRefused,
    publish,
    publish_at_rate,
    publish_conforming,
    publish_in_order,
)
from queuecast.operators.publish import (
    FULL_MESSAGE_SCHEMA,
    GROUPED_MESSAGE_SCHEMA,
    split_by_schema,
    select_message_columns,
    repartition_for_send,
)
from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import RecordingQueue
from queuecast.sources.tables import read_table
from tests.support import (
    simulate_large_tables,
    collect_bodies,
    get_executed_plan,
    collect_row_counts,
)


@pytest.mark.parametrize(
    ("columns", "at_fault"),
    [
        (["'x' AS body"], "named value"),
        (["'x' AS value", "'y' AS value"], "named value"),
        (["id AS value"], "Column value must be string"),
        (
            ["'x' AS value", "array(map('k', 'v')) AS msg_attributes"],
            "Column msg_attributes must be map",
        ),
        (
            ["'x' AS value", "map('k', 1) AS msg_attributes"],
            "Column msg_attributes must be map",
        ),
    ],
)
def test_schema_error_names_invalid_column(spark, queue, columns, at_fault):
    with pytest.raises(WriteRefused, match=at_fault):
        publish(spark.range(1).selectExpr(columns), queue.options())


def test_rejects_concurrent_requests_for_grouped_messages(spark, queue):
    with pytest.raises(WriteRefused, match="requestsInFlight must be 1"):
        publish(
            spark.range(1).selectExpr("'x' AS value", "'g' AS group_id"),
            queue.options(requests_in_flight=2),
        )


def test_ignores_column_differing_only_in_case(spark, queue):
    publish(
        spark.range(1).selectExpr("'wrong' AS VALUE", "'right' AS value", "1 AS `a.b`"),
        queue.options(),
    )
    assert collect_bodies(queue.messages()) == ["right"]


def test_write_prunes_columns_and_does_not_shuffle(spark, queue, data_dir):
    outbox = (
        read_table(spark, data_dir, "outbox")
        .drop("msg_attributes")
        .where(F.col("shard_id") > 3)
    )
    plan = get_executed_plan(select_message_columns(outbox, queue.options()))
    assert "ReadSchema: struct<shard_id:bigint,value:string,group_id:string>" in plan
    assert "GreaterThan(shard_id,3)" in plan and "Exchange" not in plan


def test_null_checks_use_whole_stage_codegen(spark, data_dir):
    messages_df, _ = split_by_schema(
        read_table(spark, data_dir, "outbox"), FULL_MESSAGE_SCHEMA
    )
    assert "*(1) Filter" in get_executed_plan(messages_df)


@pytest.mark.parametrize("files", [1, 12])
def test_preserves_group_sort_order_regardless_of_file_count(
    spark, queue, tmp_path, files
):
    df = spark.range(200, numPartitions=files).selectExpr(
        "id", "string(id) AS value", "'g' AS group_id"
    )
    df.write.parquet(str(tmp_path / "rows"))
    sorted_df = (
        spark.read.parquet(str(tmp_path / "rows"))
        .repartition("group_id")
        .sortWithinPartitions("id")
    )
    publish_conforming(
        sorted_df, GROUPED_MESSAGE_SCHEMA, queue.options(), str(tmp_path / "aside")
    )
    assert collect_bodies(queue.messages()) == [str(n) for n in range(200)]
    assert queue.calls().where("is_lookup").count() == 1


def test_repartitions_by_group_only_when_requested(spark, data_dir):
    messages_df, _ = split_by_schema(
        read_table(spark, data_dir, "outbox"), GROUPED_MESSAGE_SCHEMA
    )
    assert "Exchange" not in get_executed_plan(repartition_for_send(messages_df, None))
    assignments_df = (
        repartition_for_send(messages_df, 5)
        .select("group_id", F.spark_partition_id().alias("task"))
        .distinct()
    )
    assert assignments_df.select("task").distinct().count() == 5
    assert (
        assignments_df.count() == assignments_df.select("group_id").distinct().count()
    )


def test_publish_at_rate_rejects_grouped_messages(spark, queue):
    with pytest.raises(WriteRefused, match="reorder groups"):
        publish_at_rate(
            spark.sql("SELECT 'a' AS value, 'g' AS group_id"), queue.options(), 100
        )


def test_rows_with_nulls_are_quarantined_with_all_columns(spark, queue, tmp_path):
    rows = [
        (1, "a", {}, ""),
        (2, None, {}, "g"),
        (3, "c", None, "g"),
        (4, "d", {"k": None}, "g"),
        (5, "e", {}, None),
    ]
    df = spark.createDataFrame(
        rows, "id int, value string, msg_attributes map<string,string>, group_id string"
    )
    publish_conforming(df, FULL_MESSAGE_SCHEMA, queue.options(), str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path))
    assert collect_bodies(queue.messages()) == ["a"]
    assert quarantined_df.columns == [*df.columns, "null_in"]
    assert dict(quarantined_df.select("id", "null_in").collect()) == {
        2: "value",
        3: "msg_attributes",
        4: "attribute_value",
        5: "group_id",
    }


def test_schema_mismatch_writes_nothing(spark, queue, tmp_path):
    with pytest.raises(WriteRefused, match="group_id"):
        publish_conforming(
            spark.range(1).selectExpr("'x' AS value"),
            GROUPED_MESSAGE_SCHEMA,
            queue.options(),
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_hot_group_stays_ordered_when_split_across_tasks(spark, queue):
    df = spark.range(900, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 'hub', string(id % 50)) AS group_id",
        "(id * 7919) % 900 AS seq",
        "string((id * 7919) % 900) AS value",
    )
    with simulate_large_tables(spark, leg_rows=100):
        publish_in_order(df, queue.options(), ["seq"])
    received_by_group = {}
    for message in queue.messages().orderBy("received_ns", "pos").collect():
        received_by_group.setdefault(message.group_id, []).append(int(message.body))
    assert all(sequence == sorted(sequence) for sequence in received_by_group.values())
    assert sorted(sum(received_by_group.values(), [])) == list(range(900))
    task_counts_df = (
        queue.messages()
        .where("group_id = 'hub'")
        .groupBy("stage_id", "partition_id")
        .count()
    )
    assert max(row["count"] for row in task_counts_df.collect()) < 200


@pytest.mark.parametrize(
    ("rate", "count", "leg_rows"), [(400, 900, 10_000), (600, 900, 150), (3, 5, 10_000)]
)
def test_rate_limit_applies_across_all_workers(spark, rate, count, leg_rows):
    queue = RecordingQueue(spark, Behaviour(throttled_request_every=4))
    df = spark.range(count, numPartitions=16).selectExpr("string(id) AS value")
    with simulate_large_tables(spark, leg_rows):
        publish_at_rate(df, queue.options(), rate, lanes=3)
    assert collect_row_counts(queue.messages().select("body")) == {
        (str(n),): 1 for n in range(count)
    }
    timestamps = sorted(
        row.received_ns for row in queue.offers().select("received_ns").collect()
    )
    peak_rate = max(
        bisect.bisect_left(timestamps, start + 10**9) - index
        for index, start in enumerate(timestamps)
    )
    assert peak_rate <= rate
    assert count < 10 or len(timestamps) > count
