"""Process ordered groups without assigning an entire skewed group to one task.

A window or a sort by key sends each group to a single task, which fails when one shard or account holds a
third of the table. This module estimates group sizes first. Normal groups use the usual single
shuffle. Oversized groups are range-partitioned into consecutive *segments* of bounded size. Each
segment is processed by its own task, and only a small aggregate is carried over to the next segment.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from types import EllipsisType

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from queuecast.operators.joins import lookup_join
from queuecast.session import SETTING_PREFIX
from queuecast.storage.folders import stage, stage_measuring

SEGMENT = "_leg"
NUM_SEGMENTS = "_legs"
LAST_SEGMENT = "_last_leg"

SEGMENT_ROWS_SETTING = SETTING_PREFIX + "legRows"
MIN_SEGMENT_ROWS = 50_000
MAX_SEGMENT_ROWS = 1_000_000

# Expected sample size for the smallest group that could count as large; enough to estimate its size within 10%.
_COUNTED_ROWS = 500

_RANGE = "_range"
_CARRY = "_carry"


def get_rows_per_segment(spark: SparkSession, total_rows: int) -> int:
    """Return the row limit per segment: the configured value, or an even share per task within fixed bounds."""
    if setting := spark.conf.get(SEGMENT_ROWS_SETTING, None):
        return int(setting)
    rows_per_task = math.ceil(total_rows / spark.sparkContext.defaultParallelism)
    return min(max(rows_per_task, MIN_SEGMENT_ROWS), MAX_SEGMENT_ROWS)


@dataclass(frozen=True)
class LargeGroups:
    """The groups that are too large for one task.

    Attributes:
        table: One row per large group, with its ``keys`` and required ``NUM_SEGMENTS``.
        total_legs: The total number of segments across all large groups.
        count: The number of large groups.
    """

    keys: list[str]
    table: DataFrame
    total_legs: int
    count: int

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> LargeGroups | None:
        """Detect the large groups in ``rows`` in a single scan. Return None if there are none.

        Sizes are estimated from a random sample to avoid a large shuffle when there are many small groups.
        The estimates only affect partitioning, never the results.
        """
        spark = rows.sparkSession
        min_rows = get_rows_per_segment(spark, 0)
        fraction = min(1.0, _COUNTED_ROWS / min_rows)
        size = F.col("_rows")
        sizes = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(*keys)
            .agg((F.count("*") / fraction).alias("_rows"))
        )
        candidates, total_rows, max_size = stage_measuring(
            sizes, F.sum(size), F.max(size), keep=size > min_rows
        )
        segment_rows = get_rows_per_segment(spark, int(total_rows or 0))
        if (max_size or 0) <= segment_rows:
            return None
        large = candidates.where(size > segment_rows).select(
            *keys, F.ceil(size / segment_rows).alias(NUM_SEGMENTS)
        )
        return cls(
            list(keys), large, *large.agg(F.sum(NUM_SEGMENTS), F.count("*")).first()
        )

    def among(self, groups: DataFrame) -> LargeGroups | None:
        """Return the large groups whose keys are in ``groups``, or None if none match. Does not rescan their rows."""
        matched = lookup_join(self.table, groups, self.keys, "left_semi")
        table, total_segments, count = stage_measuring(
            matched, F.sum(NUM_SEGMENTS), F.count("*")
        )
        return LargeGroups(self.keys, table, total_segments, count) if count else None

    @property
    def tasks(self) -> int:
        """A shuffle partition count high enough that segments rarely share a partition."""
        return 4 * self.total_legs

    def rows_inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to a large group, with the group's ``NUM_SEGMENTS``."""
        return lookup_join(rows, self.table, self.keys, "inner")

    def rows_outside(self, rows: DataFrame) -> DataFrame:
        return lookup_join(rows, self.table, self.keys, "left_anti")

    def one_leg_per_task(self, rows: DataFrame) -> DataFrame:
        """Repartition by group and ``SEGMENT`` so that no two segments of a group share a partition.

        Otherwise Spark would coalesce segments that compress well, even though they take just as long to send.
        """
        base_partition = F.pmod(F.hash(*self.keys), F.lit(self.tasks))
        return rows.repartitionById(
            self.tasks, (base_partition + F.col(SEGMENT)).cast("int")
        )


class OrderedGroups:
    """``rows`` grouped by ``keys`` and ordered by ``order`` within each group.

    The constructor runs a job to estimate group sizes, so materialize ``rows`` first if they are expensive
    to compute, or pass an existing ``LargeGroups.find`` result as ``large``.
    With ``drop_copies``, large groups are deduplicated on keys and order, so duplicates cannot span segments.

    Attributes:
        whole: The rows of the groups that fit in one task.
        cut: The rows of the groups that were split into segments, or None if there are none.
        leg_count: The maximum number of segments in any group.
        large: The groups that were split, or None.

    ``whole`` and ``cut`` include the columns ``SEGMENT`` (zero-based) and ``LAST_SEGMENT``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        drop_copies: bool = False,
        large: LargeGroups | None | EllipsisType = ...,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.cut: DataFrame | None = None
        self.leg_count = 1
        self.large = large = LargeGroups.find(rows, keys) if large is ... else large
        if large:
            skewed_rows = large.rows_inside(rows).drop(NUM_SEGMENTS)
            self._cut_into_legs(
                (
                    skewed_rows.dropDuplicates([*keys, *order])
                    if drop_copies
                    else skewed_rows
                ),
                large.total_legs,
            )
            rows = large.rows_outside(rows)
        self.whole = rows.withColumns({SEGMENT: F.lit(0), LAST_SEGMENT: F.lit(True)})

    def leg(self, segment: int) -> DataFrame:
        """Return the rows with the given segment index, across all groups."""
        if self.cut is None:
            return self.whole
        segment_rows = self._cut_by_leg.where(F.col(SEGMENT) == segment)
        return self.whole.unionByName(segment_rows) if segment == 0 else segment_rows

    def tasks_for_leg(self, segment: int, max_tasks: int) -> int:
        """Return a task count at which groups rarely share a task. Only large groups have multiple segments."""
        return min(max_tasks, self.large.count**2) if segment else max_tasks

    def numbered(self, name: str) -> DataFrame:
        """Add column ``name`` with each row's zero-based index within its group."""
        row_index = F.row_number().over(self._window()).cast("long") - 1
        if self.cut is not None:
            row_index += F.coalesce(F.col(_CARRY), F.lit(0))
        return (
            self._with_carry(F.count("*"), F.sum)
            .withColumn(name, row_index)
            .drop(_CARRY, SEGMENT, LAST_SEGMENT)
        )

    def with_max_before(self, value: Column, name: str) -> DataFrame:
        """Add column ``name`` with the maximum ``value`` over the preceding rows in the group."""
        running_max = F.max(value).over(
            self._window().rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.cut is not None:
            running_max = F.greatest(running_max, _CARRY)
        return (
            self._with_carry(F.max(value), F.max)
            .withColumn(name, running_max)
            .drop(_CARRY, SEGMENT, LAST_SEGMENT)
        )

    def _window(self) -> WindowSpec:
        segment_keys = [] if self.cut is None else [SEGMENT]
        return Window.partitionBy(*self.keys, *segment_keys).orderBy(*self.order)

    def _with_carry(
        self, segment_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        """Return all rows. For split groups, ``_CARRY`` holds the combined aggregates of the preceding segments."""
        if self.cut is None:
            return self.whole
        preceding = (
            Window.partitionBy(self.keys)
            .orderBy(SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        aggregates = self.cut.groupBy(*self.keys, SEGMENT).agg(
            segment_agg.alias(_CARRY)
        )
        cumulative = stage(
            aggregates.withColumn(_CARRY, combine(_CARRY).over(preceding))
        )
        return lookup_join(self.cut, cumulative, [*self.keys, SEGMENT]).unionByName(
            self.whole, allowMissingColumns=True
        )

    def _cut_into_legs(self, rows: DataFrame, num_ranges: int) -> None:
        # The input partition id breaks ties, so even a run of identical rows can be split. Range boundaries
        # are sampled, so materialize the result: every downstream step must see the same ranges.
        partitioned = stage(
            rows.withColumn(_RANGE, F.spark_partition_id())
            .repartitionByRange(num_ranges, *self.keys, *self.order, _RANGE)
            .withColumn(_RANGE, F.spark_partition_id())
        )
        window = Window.partitionBy(self.keys).orderBy(_RANGE)
        segment_columns = {
            SEGMENT: F.row_number().over(window) - 1,
            LAST_SEGMENT: F.lead(_RANGE).over(window).isNull(),
        }
        segments, max_segment = stage_measuring(
            partitioned.select(*self.keys, _RANGE)
            .distinct()
            .withColumns(segment_columns),
            F.max(SEGMENT),
        )
        self.leg_count = (max_segment or 0) + 1
        self.cut = lookup_join(
            partitioned, segments, [*self.keys, _RANGE], "inner"
        ).drop(_RANGE)

    @cached_property
    def _cut_by_leg(self) -> DataFrame:
        return stage(self.cut, partition_by=SEGMENT)
