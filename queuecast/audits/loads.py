"""Consumer-side completeness checks that reconcile received messages against end-of-load markers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.messages import first_matching_check
from queuecast.operators.markers import (
    CHECKSUM_MODULUS,
    LOAD_ATTRIBUTE,
    MARKER_SCHEMA,
    MARKER_ATTRIBUTE,
    ROW_ATTRIBUTE,
)
from queuecast.sink.messages import ATTRIBUTES, BODY

_LOAD_KEY_COLUMNS = ["queue_name", "load_id"]


def check_loads(received_df: DataFrame) -> DataFrame:
    """Return expected (``stated``), ``received`` and duplicate (``repeats``) counts and a ``verdict`` per queue and load.

    A load is ``open`` if it has no valid marker, ``short`` or ``excess`` if the counts differ, ``altered`` if only the
    checksums differ, and ``complete`` otherwise. Messages may be duplicated or out of order. If a load was rerun, the
    marker with the highest count is used. Messages without a load id are ignored, and bodies are never shuffled.

    Args:
        received_df: ``queue_name``, ``value`` and ``msg_attributes`` of markers and of rows tagged by
            ``with_load_attributes``.
    """
    attributes = F.col(ATTRIBUTES)
    marker = F.from_json(BODY, MARKER_SCHEMA)
    is_marker = F.isnotnull(attributes[MARKER_ATTRIBUTE])
    has_required_fields = F.isnotnull(marker["accepted"]) & F.isnotnull(
        marker["checksum"]
    )
    messages_df = received_df.select(
        "queue_name",
        F.coalesce(attributes[MARKER_ATTRIBUTE], attributes[LOAD_ATTRIBUTE]).alias(
            "load_id"
        ),
        attributes[ROW_ATTRIBUTE].alias("row"),
        F.when(~is_marker, F.crc32(BODY)).alias("crc"),
        F.when(is_marker & has_required_fields, marker).alias("marker"),
    )
    deduped_df = (
        messages_df.where(F.isnotnull("load_id"))
        .groupBy(messages_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    loads_df = deduped_df.groupBy(_LOAD_KEY_COLUMNS).agg(
        F.max("marker").alias("marker"),
        F.count("crc").alias("received"),
        F.sum(F.when(F.isnotnull("crc"), F.col("copies") - 1).otherwise(0)).alias(
            "repeats"
        ),
        # Sum as decimal, since a few billion 32-bit checksums would overflow a long.
        F.coalesce(
            F.sum(F.col("crc").cast("decimal(20,0)")) % CHECKSUM_MODULUS, F.lit(0)
        ).alias("checksum"),
    )
    expected_count = F.col("marker.accepted")
    checks = {
        "open": F.isnull(expected_count),
        "short": F.col("received") < expected_count,
        "excess": F.col("received") > expected_count,
        "altered": F.col("checksum") != F.col("marker.checksum"),
    }
    return loads_df.select(
        *_LOAD_KEY_COLUMNS,
        expected_count.alias("stated"),
        "received",
        "repeats",
        first_matching_check(checks, "complete").alias("verdict"),
    )
