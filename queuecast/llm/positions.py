"""Assign global zero-based row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.frames import unused_name
from queuecast.llm.texts import counts_to_offsets
from queuecast.storage.folders import stage


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    lasting: bool = False,
) -> DataFrame:
    """Range-partition, sort and stage ``df``, then add row numbers. Ties are ordered arbitrarily and may span partitions.

    Spark evaluates ``df`` twice because it samples the range boundaries, so stage it first if it is expensive to compute.
    """
    tiebreaker_column = unused_name("tie")
    partitioned_df = df.withColumn(
        tiebreaker_column, F.monotonically_increasing_id()
    ).repartitionByRange(*order_by, tiebreaker_column)
    return with_stored_position(
        stage(
            partitioned_df.sortWithinPartitions(*order_by).drop(tiebreaker_column),
            lasting=lasting,
        ),
        output_column,
    )


def with_stored_position(df: DataFrame, output_column: str) -> DataFrame:
    """Add row numbers in the order in which Spark wrote a Parquet table, without shuffling the rows.

    Spark reads files in order of size, so the write order is otherwise lost. A DataFrame that is not read directly from
    files is staged first. One offset per file is broadcast, which is smaller than the driver's own file listing.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return with_stored_position(stage(df, lasting=True), output_column)
    file_hash_column = unused_name("file")
    offset_column = unused_name("first")
    row_counts = df.groupBy(metadata["file_path"].alias("path")).agg(
        F.max(metadata["row_index"]) + 1
    )
    files = sorted(
        row_counts.withColumn(file_hash_column, F.xxhash64("path")).collect(),
        key=lambda row: (len(row.path), row.path),
    )
    file_offsets = {
        file_hash_column: pa.array(
            [row[file_hash_column] for row in files], pa.int64()
        ),
        offset_column: counts_to_offsets([row[1] for row in files])[:-1],
    }
    indexed_df = df.withColumns(
        {
            file_hash_column: F.xxhash64(metadata["file_path"]),
            output_column: metadata["row_index"],
        }
    )
    joined_df = indexed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.table(file_offsets))),
        file_hash_column,
    )
    return joined_df.withColumn(
        output_column, F.col(offset_column) + F.col(output_column)
    ).drop(file_hash_column, offset_column)
