"""Serialize each parent's child rows as one sorted JSON array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.bodies import to_json_body
from queuecast.operators.groups import SEGMENT, OrderedGroups


def with_children(
    parents: DataFrame, children: DataFrame, key: str, fields: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` to ``parents``: a JSON array of their children's ``fields``, sorted by those fields, nulls last.

    Parents without children get ``[]``; orphaned children are ignored. The array is part of one message,
    so it must end up in a single row. Very large groups are sorted and serialized per segment across
    the cluster, so the final step only concatenates the JSON fragments.
    """
    null_flags = {f"_{field}_is_null": F.isnull(field) for field in fields}
    order = [column for pair in zip(null_flags, fields) for column in pair]
    groups = OrderedGroups(
        children.select(key, *fields).where(F.isnotnull(key)).withColumns(null_flags),
        [key],
        order,
    )
    sorted_children = F.sort_array(F.collect_list(F.struct(*order)))
    children_json = to_json_body(
        F.transform(sorted_children, lambda child: child.dropFields(*null_flags))
    )

    # Shuffle the raw rows, since a map-side collect_list would not reduce the data size.
    arrays = groups.whole.repartition(key).groupBy(key).agg(children_json.alias(name))
    if groups.cut is not None:
        by_segment = groups.cut.repartition(groups.large.tasks, key, SEGMENT)
        segments = by_segment.groupBy(key, SEGMENT).agg(
            _strip_brackets(children_json).alias("piece")
        )
        fragments = F.sort_array(F.collect_list(F.struct(SEGMENT, "piece")))
        merged_json = F.concat(
            F.lit("["), F.array_join(fragments["piece"], ","), F.lit("]")
        )
        arrays = arrays.unionByName(
            segments.join(parents, key, "left_semi")
            .groupBy(key)
            .agg(merged_json.alias(name))
        )
    return parents.join(arrays.hint("merge"), key, "left").fillna({name: "[]"})


def _strip_brackets(json_array: Column) -> Column:
    return F.btrim(json_array, F.lit("[]"))
