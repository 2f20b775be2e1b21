"""Shared Spark helpers for corpus operators: size-bounded Arrow batch processing, staging and deterministic splits."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queuecast.session import settings, ship_package
from queuecast.storage.folders import passing_stages, stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Approximate amount of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 1 << 20

Arrays = Sequence[pa.Array | np.ndarray | list]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices in which ``column`` holds about ``size`` bytes (strings) or elements (lists)."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            np.cumsum(pc.fill_null(lengths, 0).to_numpy() + 1, dtype=np.int64) // size
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. Each item it yields must hold one array-like per field of ``schema``."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    input_columns = df.columns

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in func(batch.rename_columns(input_columns) for batch in batches):
            columns = [
                _to_arrow_array(values, field.type)
                for values, field in zip(arrays, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(columns, names=arrow_schema.names)

    # Use positional names because Spark would parse a dot in a column name as nested field access.
    return df.toDF(*(f"_{i}" for i in range(len(input_columns)))).mapInArrow(
        apply_and_cast, spark_schema
    )


def add_columns(
    df: DataFrame,
    source_column: str,
    func: Callable[[pa.Array], Arrays],
    schema: str,
    keep: Sequence[str] | None = None,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``source_column``, without a shuffle.

    Args:
        keep: Input columns to retain. Defaults to all columns. New columns replace those with the same name.
    """
    new_fields = StructType.fromDDL(schema)
    new_names = {name.lower() for name in new_fields.names}
    retained_columns = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in new_names
    ]
    input_df = df.select(
        *map(quoted, dict.fromkeys([*retained_columns, source_column]))
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in slice_batches(batches, source_column, slice_size):
            yield [
                *(batch.column(name) for name in retained_columns),
                *func(batch.column(source_column)),
            ]

    return map_batches(
        input_df,
        append_columns,
        StructType(
            [*(input_df.schema[name] for name in retained_columns), *new_fields]
        ),
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name so that ``select`` accepts it even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def unused_name(stem: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"{stem}_{uuid.uuid4().hex[:12]}"


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Hash the id and text into a key that distinguishes rows with null or duplicate ids, unless their texts also match."""
    return F.xxhash64(F.col(id_column).cast("string"), F.lit(0), F.col(text_column))


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return F.coalesce(
        F.crc32(F.col(id_column).cast("string")) % num_folds == fold, F.lit(False)
    )


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by the same, possibly skewed, join key.

    Spark splits skewed join partitions only if both sides come directly from a shuffle. An unmaterialised aggregate
    does not, so it is staged first.
    """
    return df.join(stage(aggregate_df), key, how)


@contextmanager
def scratch_work(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step, and delete temporary data staged inside the block on exit."""
    with passing_stages(), settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ):
        yield


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == data_type else values.cast(data_type)
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, data_type)
