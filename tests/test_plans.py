"""Tests comparing approximate reports with exact counts, and collision detection with a sequential reference."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from queuecast.jobs import audits, planning
from queuecast.plans.collisions import find_content_collisions
from queuecast.plans.latency import LatencyModel, estimate_backfill, predict_held_out
from queuecast.plans.profiles import (
    profile_body_sizes,
    profile_distinct_counts,
    find_hot_groups,
)
from queuecast.sources.tables import read_table
from tests.support import (
    simulate_large_tables,
    collect_row_counts,
    run_sql,
    read_table_rows,
)

pytestmark = pytest.mark.filterwarnings("error::RuntimeWarning")


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, values, q, rank_error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (q + rank_error) * len(values)
    assert sum(value <= estimate for value in values) >= math.floor(
        (q - rank_error) * len(values)
    )


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_hot_groups(report, counts):
    total = sum(counts.values())
    estimates = {row.group_id: row.estimated_rows for row in report}
    assert len(estimates) == len(report) and all(
        row.total_rows == total for row in report
    )
    assert {
        group for group, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    assert all(counts[group] >= 0.001 * total for group in estimates)
    assert all(
        abs(estimate - counts[group]) <= 0.001 * total
        for group, estimate in estimates.items()
    )


def test_body_size_quantiles(spark, folder):
    sizes = defaultdict(list)
    for row in read_table_rows(folder, "outbox"):
        if row["value"] is not None:
            sizes[row["queue_name"]].append(len(row["value"].encode()))
    report = planning.body_size_quantiles(spark, folder).collect()
    assert Counter(row[:3] for row in report) == Counter(
        (name, len(s), max(s)) for name, s in sizes.items()
    )
    for row in report:
        for estimate, q in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert_quantile(estimate, sizes[row.queue_name], q, 0.002)


def test_delivery_lag_quantiles(spark, folder):
    sql = """
        SELECT queue_name, created_at::DATE AS created_on, list(lag) AS lags
        FROM (SELECT queue_name, created_at, epoch_us(min(sent_at)) - epoch_us(created_at) AS lag
              FROM outbox JOIN send_log USING (msg_id, queue_name) WHERE accepted GROUP BY msg_id, queue_name, created_at)
        GROUP BY ALL"""
    lags = {
        (row["queue_name"], row["created_on"]): row["lags"]
        for row in run_sql(folder, sql).to_pylist()
    }
    report = audits.delivery_lag(spark, folder).collect()
    assert Counter(row[:4] for row in report) == Counter(
        (*key, len(v), max(v)) for key, v in lags.items()
    )
    for row in report:
        assert_quantile(row.p50_lag_micros, lags[row[:2]], 0.5, 0.01)
        assert_quantile(row.p95_lag_micros, lags[row[:2]], 0.95, 0.01)


def test_distinct_estimates(spark, folder):
    sql = """SELECT queue_name, created_at::DATE, count(*), count(DISTINCT value), count(DISTINCT group_id)
             FROM outbox WHERE value IS NOT NULL GROUP BY ALL"""
    exact = {row[:3]: row[3:] for row in collect_row_counts(run_sql(folder, sql))}
    report = planning.distinct_bodies(spark, folder).collect()
    assert Counter(row[:3] for row in report) == Counter(exact.keys())
    for row in report:
        assert_close(row.distinct_bodies, exact[row[:3]][0])
        assert_close(row.distinct_groups, exact[row[:3]][1])


def test_hot_groups(spark, folder):
    counts = Counter(
        row["group_id"]
        for row in read_table_rows(folder, "outbox")
        if row["group_id"] is not None
    )
    assert_hot_groups(planning.hot_groups(spark, folder).collect(), counts)


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    outbox = spark.range(400_000, numPartitions=7).selectExpr(
        "'q' AS queue_name",
        "TIMESTAMP_NTZ '2025-03-01' AS created_at",
        "concat(repeat('x', id % 997), id) AS value",
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 3 = 1 THEN string(int(sqrt(id))) ELSE concat('rare', id) END AS group_id",
    )
    outbox = outbox.withColumn(
        "group_id",
        F.expr("if(group_id RLIKE '^[0-9]+$', string(int(group_id) div 3), group_id)"),
    )
    counts = Counter(dict(outbox.groupBy("group_id").count().collect()))
    assert_hot_groups(find_hot_groups(outbox).collect(), counts)

    original = profile_distinct_counts(outbox).first()
    duplicated = profile_distinct_counts(outbox.union(outbox).coalesce(1)).first()
    assert_close(original.distinct_bodies, 400_000)
    assert_close(original.distinct_groups, len(counts))
    assert original[3:] == duplicated[3:]

    sizes = [n % 997 + len(str(n)) for n in range(400_000)]
    for estimate, q in zip(
        profile_body_sizes(outbox).first()[3:], (0.5, 0.9, 0.99), strict=True
    ):
        assert_quantile(estimate, sizes, q, 0.002)


def test_latency_predictions_are_as_accurate_as_least_squares(spark, folder):
    sql = """
        SELECT task_id, attempt, request_no, count(*), sum(body_bytes)::BIGINT, max(duration_ms)
        FROM (SELECT DISTINCT * FROM send_log) GROUP BY ALL HAVING bool_and(coalesce(accepted AND isfinite(duration_ms), false))"""
    requests = list(collect_row_counts(run_sql(folder, sql)))
    predictions_df = planning.request_latency_predictions(spark, folder)
    assert collect_row_counts(predictions_df.drop("predicted_ms")) == Counter(
        row for row in requests if row[0] % 5 == 0
    )
    if requests:
        training = np.array([(1, *row[3:]) for row in requests if row[0] % 5])
        weights = np.linalg.lstsq(training[:, :3], training[:, 3])[0]
        held_out = np.array([(1, *row[3:]) for row in predictions_df.collect()])
        model_mae, baseline_mae = (
            np.abs(y_pred - held_out[:, 3]).mean()
            for y_pred in (held_out[:, 4], held_out[:, :3] @ weights)
        )
        assert model_mae <= 1.001 * baseline_mae


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir):
    send_log = read_table(spark, awkward_dir, "send_log")
    altered_df = send_log.withColumn(
        "duration_ms", F.expr("duration_ms * if(task_id % 5 = 0, 50, 1)")
    )
    assert collect_row_counts(
        predict_held_out(altered_df).drop("duration_ms")
    ) == collect_row_counts(predict_held_out(send_log).drop("duration_ms"))
    assert predict_held_out(send_log.where("task_id % 5 = 0")).count() == 0


@pytest.mark.parametrize(
    "requests",
    [[(10, 500, 7.0)], [(10, 100, 3.0), (10, 300, 5.0)], [(1, 50, 2.0), (2, 100, 4.0)]],
)
def test_model_handles_constant_and_collinear_features(spark, requests):
    df = spark.createDataFrame(
        requests, "entries long, request_bytes long, duration_ms double"
    )
    predictions_df = df.select(
        LatencyModel.fit(df).predict(df.entries, df.request_bytes)
    )
    assert [row[0] for row in predictions_df.collect()] == pytest.approx(
        [request[2] for request in requests]
    )


def test_backfill_estimate_is_max_of_per_sender_time_and_slowest_fifo_group(spark):
    rows = [(n, "q.fifo", "hub" if n < 25 else str(n), "é") for n in range(40)] + [
        (n, "q", "hub", "é") for n in range(40, 80)
    ]
    edge_case_rows = [rows[0], (80, "q", "hub", None), (81, None, "hub", "x")]
    outbox = spark.createDataFrame(
        rows + edge_case_rows,
        "msg_id long, queue_name string, group_id string, value string",
    )
    model = LatencyModel(fixed_ms=100, ms_per_entry=10, ms_per_byte=1)
    assert set(collect_row_counts(estimate_backfill(outbox, model, senders=4))) == {
        ("q.fifo", 40, 80, 0.6, 0.6, True),
        ("q", 40, 80, None, 0.22, False),
    }


def test_backfill_job_covers_every_queue(spark, folder):
    sql = """SELECT queue_name, count(*), sum(strlen(value))::BIGINT FROM (SELECT DISTINCT msg_id, queue_name, value FROM outbox)
             WHERE value IS NOT NULL AND queue_name IS NOT NULL GROUP BY ALL"""
    estimate_df = planning.preflight_backfill_time(spark, folder)
    assert collect_row_counts(
        estimate_df.select("queue_name", "messages", "body_bytes")
    ) == collect_row_counts(run_sql(folder, sql))
    assert all(row.estimated_seconds > 0 for row in estimate_df.collect())


@pytest.mark.parametrize("leg_rows", [20, 150, 10_000])
def test_collisions_match_sequential_reference(spark, leg_rows):
    rng = random.Random(11)
    steady = [
        (rng.randrange(400) * 10**7 + rng.choice([0, 0, 1]), "beat") for _ in range(500)
    ]
    sparse = [
        (rng.randrange(200) * 10**8, rng.choice(["Beat", "", f"body {n}"]))
        for n in range(300)
    ]
    bursts = [
        (start * 10**8 + rng.randrange(10**8), "burst")
        for start in (-9, 0, 2, 3, 30)
        for _ in range(70)
    ]
    messages = [
        (micros, 400 - index, body)
        for index, (micros, body) in enumerate(steady + sparse + bursts)
    ]

    expected, last_retained = Counter(), {}
    for micros, msg_id, body in sorted(messages):
        if body in last_retained and micros - last_retained[body][0] < 300 * 10**6:
            expected[
                msg_id,
                "q.fifo",
                last_retained[body][1],
                micros - last_retained[body][0],
            ] += 1
        else:
            last_retained[body] = (micros, msg_id)

    start = datetime(2025, 3, 9, 1, 45)
    rows = [
        {"msg_id": i, "value": body, "created_at": start + timedelta(microseconds=t)}
        for t, i, body in messages * 2
    ]
    outbox = spark.createDataFrame(
        pa.Table.from_pylist(rows),
        "msg_id long, value string, created_at timestamp_ntz",
    )
    with simulate_large_tables(spark, leg_rows):
        assert (
            collect_row_counts(
                find_content_collisions(
                    outbox.withColumn("queue_name", F.lit("q.fifo"))
                )
            )
            == expected
        )
