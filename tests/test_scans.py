"""Tests for table scan counts and shuffled columns in the large jobs."""

import re

from pyspark.sql import functions as F

from queuecast.jobs import audits, limits, routes
from queuecast.operators import dead_letters, routing
from queuecast.operators.senders import send_groups
from tests.support import simulate_large_tables


def get_formatted_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(df):
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", get_formatted_plan(df), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def count_table_scans(df, table):
    return len(
        re.findall(
            rf"^Location: .*/{table}\.parquet", get_formatted_plan(df), re.MULTILINE
        )
    )


def watch(monkeypatch, module, name):
    """Spy on a function and return a list that records the first argument of each call."""
    captured_dfs, original = [], getattr(module, name)

    def spy(df, *args, **kwargs):
        captured_dfs.append(df)
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return captured_dfs


def test_valid_rows_are_published_in_one_scan_without_shuffling_bodies(
    spark, data_dir, monkeypatch
):
    sent_dfs = watch(monkeypatch, dead_letters, "publish")
    limits.publish_with_dead_letters(spark, data_dir)
    assert [count_table_scans(df, "outbox") for df in sent_dfs] == [1]
    assert "queue_name" in get_shuffled_columns(
        sent_dfs[0]
    ) and "value" not in get_shuffled_columns(sent_dfs[0])


def test_all_routes_share_one_scan_without_shuffle_or_sort(
    spark, data_dir, monkeypatch
):
    sent_dfs = watch(monkeypatch, routing, "send_runs")
    routes.publish_all_routes(spark, data_dir)
    assert [count_table_scans(df, "outbox") for df in sent_dfs] == [1]
    assert not get_shuffled_columns(sent_dfs[0]) and not re.search(
        r"\bSort\b", get_formatted_plan(sent_dfs[0])
    )


def test_only_misrouted_messages_are_looked_up_again(spark, data_dir):
    with simulate_large_tables(spark, 1000):
        report_df = audits.misrouted_tasks(spark, data_dir)
        assert (
            count_table_scans(report_df, "outbox"),
            count_table_scans(report_df, "send_log"),
        ) == (0, 1)
        assert (
            len(
                re.findall(
                    r"^\(\d+\) SortMergeJoin",
                    get_formatted_plan(report_df),
                    re.MULTILINE,
                )
            )
            == 1
        )


def test_additional_retries_do_not_rescan_source(spark, queue):
    def count_rows_read(max_attempts):
        counter = spark.sparkContext.accumulator(0)

        def count_batch_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        body = F.when(F.col("id") != 7, F.col("id").cast("string"))
        df = spark.range(40, numPartitions=2).select(
            "id", (F.col("id") % 4).alias("shard"), body.alias("value")
        )
        source_df = df.mapInArrow(count_batch_rows, df.schema)
        receipts_df = send_groups(
            source_df,
            queue.options(queue_name="q"),
            ["shard"],
            ["id"],
            max_attempts=max_attempts,
        )
        assert sorted(row.attempt for row in receipts_df.collect()) == [
            0,
            0,
            0,
            max_attempts - 1,
        ]
        return counter.value

    assert count_rows_read(4) == count_rows_read(2)
