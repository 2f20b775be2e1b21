"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.operators.sizes import fits_broadcast

_SALT = "_salt"


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key. The join is null-safe.

    The table is broadcast if it fits the session's broadcast threshold. Otherwise the join is salted.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(table):
        return _null_safe_join(rows, F.broadcast(table), keys, how)
    return salted_lookup_join(rows, table, keys, how)


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``lookup_join``, but never force a broadcast.

    Each row is salted with a hash of its non-key columns. Lookup rows are replicated once per distinct salt of
    their key, so only hot keys fan out, and their rows spread over all shuffle partitions. Identical rows
    share a salt; both sides come straight from a shuffle so that adaptive execution can split their partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_columns = [
        f.name
        for f in rows.schema
        if f.name not in keys and "map<" not in f.dataType.simpleString()
    ]
    salted = rows.withColumn(
        _SALT, F.pmod(F.xxhash64(*salt_columns, F.lit(0)), F.lit(4 * num_partitions))
    )
    salted_lookup = _null_safe_join(
        salted.select(*keys, _SALT).distinct(), table.hint("merge"), keys, "inner"
    )
    return _null_safe_join(
        salted, salted_lookup.hint("merge"), [*keys, _SALT], how
    ).drop(_SALT)


def prefilter_for_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows with no match in ``table`` before any shuffle, provided its join keys are small enough to broadcast."""
    lookup_keys = table.select(*keys)
    return (
        _null_safe_join(rows, F.broadcast(lookup_keys), keys, "left_semi")
        if fits_broadcast(lookup_keys)
        else rows
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
