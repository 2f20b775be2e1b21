"""Group near-duplicate documents by the exact Jaccard similarity of their word shingle sets.

When two sets match, at most a fraction ``1 - threshold`` of either one is missing from the other (see ``spec.spare``).
Prefix filtering therefore needs only a few shingles per set to rule out most documents without shuffling their text.
The remaining candidates are joined within recursive Voronoi regions, where pivots find every match; see ``regions``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.components import connected_components
from queuecast.llm.frames import (
    Arrays,
    add_columns,
    document_key,
    join_skewed_aggregate,
    scratch_work,
    unused_name,
)
from queuecast.llm.pivots import SimilarityJoinSpec
from queuecast.llm.regions import assign_initial_regions, join_regions
from queuecast.llm.sieves import BloomFilteredTable, deduplicate_by_key
from queuecast.llm.texts import (
    TextBatch,
    list_array,
    mix64,
    counts_to_offsets,
    segment_sums,
    shingle_hashes,
    sorted_unique,
)
from queuecast.storage.folders import delete_staged, stage

#: A set that allows ``n`` unmatched shingles uses ``n + n // _SURPLUS_STEP + _SURPLUS`` probes in the prefix filter.
_SURPLUS_STEP, _SURPLUS = 4, 3


def find_near_duplicate_groups(
    docs: DataFrame,
    spec: SimilarityJoinSpec = SimilarityJoinSpec(),
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each document is represented by its distinct shingles after ASCII lowercasing. A text with fewer than
    ``shingle_words`` words forms one shingle. A text that is null or has no words has an empty set and matches nothing.
    Texts are not truncated, and empty input returns no rows.

    Rows with duplicate or null ids are treated as separate documents. ``component_id`` is null only if every id in the
    group is null. If ``spec.count_links`` is set, ``n_links`` counts the other rows that each row matches.

    ``document_key`` identifies the row's id and text, and ``keeper_key`` is the key of the first row in its group.
    """
    rows = docs.select(
        id_column, document_key(id_column, text_column), text_column
    ).toDF("id", "key", "text")
    with scratch_work(docs.sparkSession):
        summaries, sets, candidate_keys = _build_candidate_sets(
            rows, spec, shingle_words
        )
        candidates = stage(_with_shingles(candidate_keys.join(rows), shingle_words))
        edges, links = join_regions(
            candidates, assign_initial_regions(candidates, spec), spec
        )
        delete_staged(candidates)
        components = connected_components(edges, contract=True)
        groups = _build_group_assignments(
            summaries, sets, components, links if spec.count_links else None
        )
        return stage(groups.withColumnRenamed("id", id_column), lasting=True)


def drop_near_duplicates(
    docs: DataFrame,
    spec: SimilarityJoinSpec = SimilarityJoinSpec(),
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Exact duplicate rows are also deduplicated. Rows in singleton groups pass through without a shuffle.
    """
    key_column = unused_name("key")
    groups = find_near_duplicate_groups(
        docs, spec, shingle_words, id_column, text_column
    ).withColumnRenamed("document_key", key_column)
    is_representative = F.col(key_column) == F.col("keeper_key")
    duplicate_keys = BloomFilteredTable(
        groups.where(~is_representative).select(key_column), key_column, lasting=True
    )
    retained_docs = duplicate_keys.join(
        docs.withColumn(key_column, document_key(id_column, text_column)), "left_anti"
    )
    return deduplicate_by_key(
        retained_docs, groups.where(is_representative), key_column
    ).drop(key_column)


def _build_shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    The top byte of each hash holds the shingle's length, so the longest (typically rarest) shingles sort last.
    """
    texts = TextBatch(column, lower=True)
    words = texts.words
    hashes, offsets = shingle_hashes(texts.hashes(words), words.offsets, width)
    cumulative_lengths = counts_to_offsets(words.ends - words.starts)
    shingle_starts = np.arange(len(hashes)) + np.repeat(
        (words.offsets - offsets)[:-1], np.diff(offsets)
    )
    shingle_ends = np.minimum(
        shingle_starts + width, np.repeat(words.offsets[1:], np.diff(offsets))
    )
    lengths = np.minimum(
        cumulative_lengths[shingle_ends] - cumulative_lengths[shingle_starts], 255
    ).astype(np.uint64)
    return [
        sorted_unique(part)
        for part in np.split(
            lengths << np.uint64(56) | hashes >> np.uint64(8), offsets[1:-1]
        )
    ]


def _summarise_shingle_sets(
    width: int, spec: SimilarityJoinSpec, column: pa.Array
) -> Arrays:
    sets = _build_shingle_sets(column, width)
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = mix64(np.concatenate(sets))
    digests = np.stack(
        [
            segment_sums(part, counts_to_offsets(sizes))
            for part in (hashes, mix64(hashes))
        ],
        axis=1,
    )
    max_unmatched = spec.spare(sizes)
    probe_counts = np.minimum(
        sizes, max_unmatched + max_unmatched // _SURPLUS_STEP + _SURPLUS
    )
    probes = np.concatenate(
        [
            shingles[len(shingles) - count :]
            for shingles, count in zip(sets, probe_counts)
        ]
    )
    return (
        [digest.tobytes() for digest in digests],
        sizes,
        list_array(probes, counts_to_offsets(probe_counts)),
    )


def _build_candidate_sets(
    rows: DataFrame, spec: SimilarityJoinSpec, width: int
) -> tuple[DataFrame, DataFrame, BloomFilteredTable]:
    """Find the candidate sets in a single scan of the texts. Staged probes are deleted before returning.

    Returns:
        A tuple of per-row summaries with each row's ``digest``; the distinct sets, each with a ``node`` id, its first
        row and its row count; and the candidate sets that may have a match, keyed by their first row's key.
    """
    schema = "digest binary, n_shingles long, probes array<long>"
    rows_with_probes = stage(
        add_columns(
            rows,
            "text",
            partial(_summarise_shingle_sets, width, spec),
            schema,
            ["id", "key"],
        )
    )
    first_row = F.min(
        F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    ).alias("first")
    by_set = rows_with_probes.where(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles"
    )
    sets_with_probes = by_set.agg(
        first_row, F.count("*").alias("weight"), F.any_value("probes").alias("probes")
    )
    sets_with_probes = stage(
        sets_with_probes.withColumn("node", F.monotonically_increasing_id())
    )
    summaries = stage(rows_with_probes.drop("probes"))
    delete_staged(rows_with_probes)
    sets = stage(sets_with_probes.drop("probes"))
    candidate_keys = BloomFilteredTable(
        _apply_prefix_filter(sets_with_probes, spec), "key"
    )
    delete_staged(sets_with_probes)
    return summaries, sets, candidate_keys


def _apply_prefix_filter(sets: DataFrame, spec: SimilarityJoinSpec) -> DataFrame:
    """Prune sets that cannot match, using only their probes: their last shingles in a global sort order.

    For two matching sets, consider the one whose probes start later in that order. Apart from at most ``spec.spare``
    unmatched shingles, all its probes are also probes of the other set. A candidate must therefore share at least as
    many probes with other sets as its smallest possible match has beyond that allowance.
    """
    tokens = sets.select(
        "node", "first.key", "weight", "n_shingles", F.explode("probes").alias("token")
    )
    shared_tokens = BloomFilteredTable(
        tokens.groupBy("token").count().where(F.col("count") > 1).select("token"),
        "token",
    )
    overlap_counts = (
        shared_tokens.join(tokens, "left_semi")
        .groupBy("node", "key", "weight", "n_shingles")
        .count()
    )
    min_match_size = F.col("n_shingles") - spec.spare(F.col("n_shingles"))
    min_overlap = F.floor(spec.spare(min_match_size) / _SURPLUS_STEP) + _SURPLUS
    return overlap_counts.where(
        F.col("count") >= F.least(min_overlap, min_match_size)
    ).select("key", "node", "weight")


def _with_shingles(docs: DataFrame, width: int) -> DataFrame:
    def compute_shingles(column: pa.Array) -> Arrays:
        sets = _build_shingle_sets(column, width)
        return [
            list_array(
                np.concatenate(sets),
                counts_to_offsets([len(shingles) for shingles in sets]),
            )
        ]

    return add_columns(
        docs.dropDuplicates(["key"]),
        "text",
        compute_shingles,
        "shingles array<long>",
        ["node", "weight"],
    )


def _build_group_assignments(
    summaries: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    links: DataFrame | None,
) -> DataFrame:
    matched_sets = sets.join(components, "node")
    representatives = matched_sets.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    groups = sets.join(
        join_skewed_aggregate(components, representatives, "component"), "node", "left"
    )
    link_columns = []
    if links is not None:
        groups = groups.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        link_columns = [
            (
                F.coalesce(F.col("weight") - 1, F.lit(0))
                + F.coalesce("links", F.lit(0))
            ).alias("n_links")
        ]
    first_row = F.coalesce("leader", "first")
    return summaries.join(groups.drop("n_shingles"), "digest", "left").select(
        "id",
        "n_shingles",
        F.coalesce(first_row["id"], "id").alias("component_id"),
        *link_columns,
        F.col("key").alias("document_key"),
        F.coalesce(first_row["key"], "key").alias("keeper_key"),
    )
