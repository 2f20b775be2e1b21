"""Trace resent outbox messages back to their original message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.operators.chains import find_roots
from queuecast.operators.joins import lookup_join


def resolve_resend_lineage(outbox: DataFrame) -> DataFrame:
    """Return each message's original (``root_msg_id``), resend ``depth`` and ``family_size``.

    ``resend_of`` is followed only if it references an earlier outbox message, which rules out cycles. Only
    resends are traversed; the much larger set of originals is joined once, at the end.
    """
    messages_df = outbox.select("msg_id").distinct()
    candidate_edges_df = (
        outbox.where(F.col("resend_of") < F.col("msg_id"))
        .select(F.col("msg_id").alias("node"), F.col("resend_of").alias("parent"))
        .distinct()
    )
    edges_df = lookup_join(
        candidate_edges_df, messages_df.toDF("parent"), ["parent"], "left_semi"
    )
    resends_df = find_roots(edges_df).select(
        F.col("node").alias("msg_id"), F.col("root").alias("root_msg_id"), "depth"
    )
    family_sizes_df = resends_df.groupBy("root_msg_id").agg(
        (F.count("*") + 1).alias("family_size")
    )

    originals_df = (
        messages_df.join(resends_df, "msg_id", "left_anti")
        .join(
            family_sizes_df.withColumnRenamed("root_msg_id", "msg_id"), "msg_id", "left"
        )
        .select(
            "msg_id",
            F.col("msg_id").alias("root_msg_id"),
            F.lit(0).alias("depth"),
            "family_size",
        )
    )
    return originals_df.fillna({"family_size": 1}).unionByName(
        lookup_join(resends_df, family_sizes_df, ["root_msg_id"], "inner")
    )
