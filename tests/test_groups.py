"""Tests for the operators that handle data skew in ordered groups and joins."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from queuecast.operators.chains import find_roots
from queuecast.operators.groups import (
    LAST_SEGMENT,
    SEGMENT,
    LargeGroups,
    OrderedGroups,
    get_rows_per_segment,
)
from queuecast.operators.joins import lookup_join
from queuecast.session import settings
from queuecast.storage.folders import stage
from tests.support import simulate_large_tables, get_executed_plan, collect_row_counts

RNG = random.Random(3)
ROWS = [
    (
        RNG.choice([None, None, "hot", "hot", f"k{n % 11}", "k1"]),
        n * 37 % 601,
        RNG.randrange(900),
    )
    for n in range(601)
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, seq int, amount int")


def in_order():
    sorted_rows = sorted(ROWS, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.mark.parametrize("leg_rows", [50, 1000])
def test_row_number_and_running_max_match_python_reference(spark, rows, leg_rows):
    with simulate_large_tables(spark, leg_rows):
        groups = OrderedGroups(rows, ["key"], ["seq"])
        assert (groups.cut is None) == (leg_rows == 1000)
        numbered = collect_row_counts(groups.numbered("n"))
        with_max = collect_row_counts(groups.with_max_before(F.col("amount"), "m"))
    assert numbered == Counter(
        (*row, n) for group in in_order() for n, row in enumerate(group)
    )
    assert with_max == Counter(
        (*row, max((prev_row[2] for prev_row in group[:n]), default=None))
        for group in in_order()
        for n, row in enumerate(group)
    )


def test_segments_are_bounded_contiguous_and_complete(spark, rows):
    with simulate_large_tables(spark, leg_rows=50):
        groups = OrderedGroups(rows, ["key"], ["seq"])
        segments = [
            groups.leg(i).select("key", "seq", SEGMENT, LAST_SEGMENT).collect()
            for i in range(groups.leg_count)
        ]
    assert sum(map(len, segments)) == len(ROWS)
    assert (
        max(
            count
            for segment in segments
            for count in Counter(row.key for row in segment).values()
        )
        <= 75
    )
    for key in {row[0] for row in ROWS}:
        group_rows = sorted(
            (row for segment in segments for row in segment if row.key == key),
            key=lambda row: row.seq,
        )
        segment_ids = [row[SEGMENT] for row in group_rows]
        assert segment_ids == sorted(segment_ids) and set(segment_ids) == set(
            range(segment_ids[-1] + 1)
        )
        assert all(
            row[LAST_SEGMENT] == (row[SEGMENT] == segment_ids[-1]) for row in group_rows
        )


def test_splits_identical_rows_into_segments(spark):
    duplicates_df = spark.range(400, numPartitions=8).selectExpr(
        "'k' AS key", "1 AS seq"
    )
    with simulate_large_tables(spark, leg_rows=100):
        groups = OrderedGroups(duplicates_df, ["key"], ["seq"])
        assert groups.leg_count > 2
        assert collect_row_counts(groups.numbered("n").select("n")) == {
            (n,): 1 for n in range(400)
        }


def test_detects_hot_key_in_highly_compressed_file(spark, tmp_path):
    spark.range(2_000_000, numPartitions=1).selectExpr("1 AS key").write.parquet(
        str(tmp_path / "rows")
    )
    assert (
        LargeGroups.find(spark.read.parquet(str(tmp_path / "rows")), ["key"]).count == 1
    )


def test_detects_large_groups_by_estimated_size(spark):
    skewed_df = spark.range(3_000_000).selectExpr(
        "CASE WHEN id < 1500000 THEN -1 WHEN id < 1540000 THEN -2 ELSE id END AS key"
    )
    large_groups = LargeGroups.find(skewed_df, ["key"])
    assert [row.key for row in large_groups.table.collect()] == [-1]
    assert (
        0.9
        <= large_groups.total_legs * get_rows_per_segment(spark, 3_000_000) / 1_500_000
        <= 1.7
    )


def test_small_groups_use_single_shuffle(rows):
    assert (
        get_executed_plan(OrderedGroups(rows, ["key"], ["seq"]).numbered("n")).count(
            "Exchange"
        )
        == 1
    )


def test_segment_size_is_clamped_to_bounds(spark):
    assert (get_rows_per_segment(spark, 0), get_rows_per_segment(spark, 10**12)) == (
        50_000,
        1_000_000,
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (-1, "SortMergeJoin")]
)
def test_lookup_join_matches_null_safe_join_with_and_without_broadcast(
    spark, rows, how, limit, join
):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), (NULL, 3), ('unused', 4) AS t (key, found)"
    )
    expected_df = rows.join(
        lookup_df.toDF("other", "found"), F.col("key").eqNullSafe(F.col("other")), how
    ).drop("other")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup_join(rows, lookup_df, ["key"], how)
        assert join in get_executed_plan(joined_df)
        assert joined_df.columns == expected_df.columns and collect_row_counts(
            joined_df
        ) == collect_row_counts(expected_df)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).withColumn("key", F.lit("hot"))
    with simulate_large_tables(spark, 1000), settings(
        spark, {"spark.sql.adaptive.enabled": False}
    ):
        joined_df = lookup_join(
            skewed_df, spark.sql("SELECT 'hot' AS key, 1 AS found"), ["key"]
        )
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 1600
        )


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(40_000, numPartitions=8).select(
        F.lit("hot").alias("key"), (F.col("id") * 0).alias("same")
    )
    aqe_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    }
    with simulate_large_tables(spark, 1000), settings(spark, aqe_conf):
        joined_df = lookup_join(
            stage(duplicates_df), spark.sql("SELECT 'hot' AS key, 1 AS found"), ["key"]
        )
        rows_per_task = Counter(
            row.task
            for row in joined_df.select(
                "*", F.spark_partition_id().alias("task")
            ).collect()
        )
    assert (
        sum(rows_per_task.values()) == 40_000 and max(rows_per_task.values()) <= 10_000
    )


@pytest.mark.parametrize(
    ("limit", "batch_rows"), [(10**7, 1), (-1, 7), (10**7, 10_000)]
)
def test_find_roots_returns_root_and_depth_for_each_node(spark, limit, batch_rows):
    parents = {n: n - 1 for n in range(1, 70)} | {n: 100 for n in range(101, 160)}
    parents |= {n: RNG.randrange(200, n) for n in range(203, 300)}

    def get_root_and_depth(node):
        depth = 0
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": limit,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(spark, conf):
        actual = collect_row_counts(
            find_roots(
                spark.createDataFrame(list(parents.items()), "node long, parent long")
            )
        )
    assert actual == Counter((node, *get_root_and_depth(node)) for node in parents)


def test_find_roots_sums_edge_lengths(spark):
    edges_df = spark.createDataFrame(
        [(1, 0, 5), (2, 1, 7), (3, 0, 2)], "node long, parent long, length int"
    )
    assert collect_row_counts(find_roots(edges_df)) == {
        (1, 0, 5): 1,
        (2, 0, 12): 1,
        (3, 0, 2): 1,
    }


def test_find_roots_returns_no_rows_for_empty_input(spark):
    assert find_roots(spark.createDataFrame([], "node long, parent long")).count() == 0
