"""Test the join and row-numbering helpers shared by the operators."""

import pytest
from pyspark.sql import functions as F

from queuecast.llm import sieves
from queuecast.llm.positions import with_position, with_stored_position
from queuecast.llm.sieves import BloomFilteredTable
from queuecast.session import settings
from tests.support import simulate_large_tables, get_executed_plan, collect_row_counts


@pytest.mark.parametrize("most_words", [1, 1000])
def test_bloom_filtered_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(sieves, "_MOST_WORDS", most_words)
    df = spark.range(600, numPartitions=2).selectExpr(
        "nullif(id % 500, 3) AS key", "id"
    )
    with simulate_large_tables(spark, leg_rows=10):
        lookup = BloomFilteredTable(
            spark.range(60, numPartitions=1).selectExpr(
                "nullif(id % 50 * 11, 0) AS key", "id AS found"
            ),
            "key",
        )
        for how in ("inner", "left", "left_semi", "left_anti"):
            assert "bit_or" in get_executed_plan(lookup.join(df, how))
            assert collect_row_counts(lookup.join(df, how)) == collect_row_counts(
                df.join(lookup.table, "key", how)
            )


def test_positions_follow_sort_order_and_skewed_key_spans_range_partitions(spark):
    df = spark.range(3000).selectExpr("if(id % 2 = 0, 7, hash(id)) AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_rows = (
            with_position(df, [F.desc("value")], "position")
            .withColumn("file", F.input_file_name())
            .collect()
        )
    numbered_rows.sort(key=lambda row: row.position)
    assert [row[:2] for row in numbered_rows] == [
        (value, n) for n, (value,) in enumerate(sorted(df.collect(), reverse=True))
    ]
    assert len({row.file for row in numbered_rows if row.value == 7}) > 2


def test_unmaterialized_rows_are_numbered_in_input_order(spark):
    assert all(
        row.id == row.position
        for row in with_stored_position(
            spark.range(100, numPartitions=12), "position"
        ).collect()
    )
