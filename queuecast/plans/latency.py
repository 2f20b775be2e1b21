"""Model request latency from the send log."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.messages import MAX_BATCH_SIZE, body_bytes, is_fifo
from queuecast.storage.folders import stage

FEATURES = ("entries", "request_bytes")
LABEL = "duration_ms"


@dataclass(frozen=True)
class LatencyModel:
    """Linear model of request latency: a fixed overhead plus per-message and per-byte costs."""

    fixed_ms: float
    ms_per_entry: float
    ms_per_byte: float

    @classmethod
    def fit(cls, requests: DataFrame) -> LatencyModel | None:
        """Fit the model by least squares, or return None if ``requests`` is empty.

        The three coefficients are derived from means and covariances computed in a single aggregation.
        """
        columns = (*FEATURES, LABEL)
        covariance_exprs = [
            F.array(*(F.covar_pop(feature, column) for column in columns))
            for feature in FEATURES
        ]
        count, means, covariances = requests.agg(
            F.count("*"), F.array(*map(F.avg, columns)), F.array(*covariance_exprs)
        ).first()
        if not count:
            return None
        covariances = np.array(covariances)
        # Normalize to correlations to distinguish constant or collinear features from those with a small scale.
        scale = np.sqrt(covariances.diagonal())
        scale[scale == 0] = 1
        correlations = covariances[:, :-1] / np.outer(scale, scale)
        slopes = (
            np.linalg.lstsq(correlations, covariances[:, -1] / scale, rcond=1e-10)[0]
            / scale
        )
        return cls(float(means[-1] - slopes @ means[:-1]), *map(float, slopes))

    def predict(
        self, num_entries: Column, request_bytes: Column, num_requests: Column | int = 1
    ) -> Column:
        """Predict the duration in milliseconds of one or more requests from their total entries and bytes."""
        return (
            num_requests * F.lit(self.fixed_ms)
            + num_entries * self.ms_per_entry
            + request_bytes * self.ms_per_byte
        )


def extract_timed_requests(send_log: DataFrame) -> DataFrame:
    """Return one row with ``FEATURES`` and ``LABEL`` per request whose entries were all accepted and timed."""
    request_keys = ["task_id", "attempt", "request_no"]
    is_valid = F.coalesce(F.col("accepted") & (F.abs(LABEL) < math.inf), F.lit(False))
    return (
        send_log.select(
            "entry_id", *request_keys, "body_bytes", LABEL, is_valid.alias("usable")
        )
        .distinct()
        .groupBy(request_keys)
        .agg(
            F.count("*").alias("entries"),
            F.sum("body_bytes").alias("request_bytes"),
            F.max(LABEL).alias(LABEL),
            F.bool_and("usable").alias("usable"),
        )
        .where("usable")
        .drop("usable")
    )


def predict_held_out(send_log: DataFrame, num_folds: int = 5) -> DataFrame:
    """Hold out one in ``num_folds`` tasks, fit on the rest, and return the held-out requests with ``predicted_ms``.

    The split is by task to avoid leakage, since a task's requests share a worker and a time of day.
    """
    requests = stage(extract_timed_requests(send_log))
    is_held_out = F.col("task_id") % num_folds == 0
    model = LatencyModel.fit(requests.where(~is_held_out))
    if model is None:
        return requests.where(F.lit(False)).withColumn(
            "predicted_ms", F.lit(None).cast("double")
        )
    return requests.where(is_held_out).withColumn(
        "predicted_ms", model.predict(*map(F.col, FEATURES))
    )


def estimate_backfill(
    outbox: DataFrame,
    model: LatencyModel | None,
    senders: int,
    batch_size: int = MAX_BATCH_SIZE,
) -> DataFrame:
    """Estimate the time per queue to publish each message once, using ``senders`` parallel senders.

    Requests within a FIFO group are sequential, so the slowest group sets a lower bound on a FIFO queue's duration
    regardless of parallelism. ``limited_by_group`` flags queues where that group is the bottleneck.
    Durations are null if ``model`` is None.
    """
    fifo_group_id = F.when(is_fifo(), F.col("group_id")).alias("group_id")
    sendable_df = outbox.where(F.isnotnull("value") & F.isnotnull("queue_name"))
    messages = sendable_df.select(
        "msg_id", "queue_name", fifo_group_id, body_bytes().alias("bytes")
    ).distinct()
    totals = (F.sum("messages").alias("messages"), F.sum("bytes").alias("body_bytes"))

    def estimate_seconds(byte_column: str) -> Column:
        if model is None:
            return F.lit(None).cast("double")
        return (
            model.predict(
                F.col("messages"),
                F.col(byte_column),
                F.ceil(F.col("messages") / batch_size),
            )
            / 1000
        )

    queue_stats = (
        messages.groupBy("queue_name", "group_id")
        .agg(F.count("*").alias("messages"), F.sum("bytes").alias("bytes"))
        .withColumn(
            "group_seconds", F.when(F.isnotnull("group_id"), estimate_seconds("bytes"))
        )
        .groupBy("queue_name")
        .agg(*totals, F.max("group_seconds").alias("slowest_group_seconds"))
    )
    seconds_per_sender = estimate_seconds("body_bytes") / senders
    return queue_stats.withColumns(
        {
            "estimated_seconds": F.greatest(
                seconds_per_sender, "slowest_group_seconds"
            ),
            "limited_by_group": F.coalesce(
                F.col("slowest_group_seconds") > seconds_per_sender, F.lit(False)
            ),
        }
    )
