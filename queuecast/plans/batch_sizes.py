"""Compare batch sizes by the number and size of the requests they would produce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.messages import MAX_REQUEST_BYTES, message_size_bytes
from queuecast.operators.groups import OrderedGroups


def compare_batch_sizes(
    outbox: DataFrame,
    batch_sizes: Sequence[int],
    max_request_bytes: int = MAX_REQUEST_BYTES,
) -> DataFrame:
    """For each batch size, count the requests needed across all shards and those that would exceed the size limit.

    Only message sizes are shuffled, not bodies, and row numbers are computed once for all batch sizes.
    """
    batch_size_col = F.explode(F.array(*map(F.lit, dict.fromkeys(batch_sizes)))).alias(
        "batch_size"
    )
    messages = outbox.where(F.isnotnull("value")).select(
        "shard_id", "msg_id", message_size_bytes().alias("bytes")
    )
    requests = (
        OrderedGroups(messages, ["shard_id"], ["msg_id"])
        .numbered("position")
        .select("*", batch_size_col)
        .groupBy("batch_size", "shard_id", F.expr("position div batch_size"))
        .agg(F.sum("bytes").alias("bytes"))
    )
    shard_stats = requests.groupBy("batch_size", "shard_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("bytes") > max_request_bytes).alias("oversize"),
        F.max("bytes").alias("largest"),
    )
    default_stats = outbox.sparkSession.range(1, numPartitions=1).select(
        batch_size_col,
        *(
            F.lit(0).cast("long").alias(name)
            for name in ("requests", "oversize", "largest")
        ),
    )
    return (
        shard_stats.drop("shard_id")
        .unionByName(default_stats)
        .groupBy("batch_size")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("oversize").alias("oversize_requests"),
            F.count_if(F.col("oversize") > 0).alias("failing_shards"),
            F.max("largest").alias("max_request_bytes"),
        )
    )
