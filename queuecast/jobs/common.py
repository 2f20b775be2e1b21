"""Readers, report helpers and SQL fragments shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queuecast.sources.tables import read_table


def read_sendable_outbox(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``value`` and the given columns from outbox rows with a non-null body, keeping duplicates."""
    return (
        read_table(spark, data_dir, "outbox")
        .where(F.isnotnull("value"))
        .select("value", *columns)
    )


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of result rows built on the driver."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def request_count() -> Column:
    """Return an aggregate expression that counts requests in the recorded calls."""
    return F.count_if(F.col("pos") == 0)


def message_count() -> Column:
    """Return an aggregate expression that counts accepted messages in the recorded calls."""
    return F.count_if("accepted")


def total_bytes() -> Column:
    """Return an aggregate expression that sums body bytes in the recorded calls."""
    return F.coalesce(F.sum("body_bytes"), F.lit(0))


# Outbox rows with a non-null body, numbered from 0 in send order within each shard.
NUMBERED_ROWS_SQL = """
    SELECT *, strlen(value) AS bytes, row_number() OVER (PARTITION BY shard_id ORDER BY msg_id) - 1 AS place
    FROM outbox WHERE value IS NOT NULL"""

# The lines of each text file, numbered from 0.
FILE_LINES_SQL = r"""
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (
        SELECT file_id, CASE WHEN parts[-1] = '' THEN parts[:-2] ELSE parts END AS lines
        FROM (
            SELECT file_id, string_split(
                regexp_replace(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g'), chr(10)
            ) AS parts
            FROM text_files
        )
    )"""

# SQL expressions evaluated per outbox row.
HAS_NULL_ATTRIBUTE_SQL = "(msg_attributes IS NULL OR list_count(map_values(msg_attributes)) < cardinality(msg_attributes))"
HAS_INVALID_CHARACTER_SQL = r"regexp_matches(value, '[\x00-\x08\x0B\x0C\x0E-\x1F]')"
MESSAGE_BYTES_SQL = """(strlen(value) + coalesce(list_sum(list_transform(
    map_entries(msg_attributes), lambda e: strlen(e.key) + coalesce(strlen(e.value), 0) + 6)), 0))::BIGINT"""
