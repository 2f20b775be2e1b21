"""Remove passages that duplicate an earlier document, using MinHash LSH over paragraphs.

Paragraphs are delimited by line feeds, and all are banded regardless of length. Candidates that collide in a band are joined
on exact Jaccard similarity, and each connected component is kept only in its first document. Duplicate text is removed if
it is at least ``min_words`` long, whether it is one paragraph or several consecutive ones.

Paragraph matching misses a passage pasted into the middle of a paragraph. A second pass therefore treats every run of
``min_words`` consecutive words as a paragraph with a single band, and verifies collisions by equality. It keeps the first
copy of a run that the first pass leaves intact, so the two passes together never remove every copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from queuecast.llm.components import connected_components
from queuecast.llm.frames import (
    Arrays,
    add_columns,
    document_key,
    map_batches,
    quoted,
    scratch_work,
    slice_batches,
    unused_name,
)
from queuecast.llm.pivots import SimilarityJoinSpec
from queuecast.llm.regions import assign_initial_regions, join_regions
from queuecast.llm.sieves import BloomFilteredTable
from queuecast.llm.texts import (
    TextBatch,
    combine_hashes,
    list_array,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    shingle_hashes,
)
from queuecast.llm.word_ranges import RANGES_TYPE, WordRanges, remove_word_ranges
from queuecast.storage.folders import delete_staged, stage

_MAX_ID = 2**63 - 1
_PARAGRAPHS_SCHEMA = (
    "paragraphs array<struct<start:int, end:int, node:long, bands:array<long>>>"
)
_BAND_SPANS_SCHEMA = "stretches array<struct<start:int, end:int, band:long>>"
_RUNS_SCHEMA = "runs array<struct<start:int, end:int, run:long, intact:boolean>>"
_REMOVAL_STATS_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in ("n_removed_passages", "n_removed_words", "n_kept_words")
    ]
)


@dataclass(frozen=True)
class PassageSpec:
    """Passage deduplication configuration.

    Attributes:
        threshold: Minimum Jaccard similarity of shingles for two paragraphs to be near-duplicates.
        recall: Probability that two paragraphs at the threshold collide. Determines the number of bands.
        min_words: Duplicates of at least this length are removed in full. Shorter ones are kept to preserve common phrases.
        new_words: If a later paragraph has at least this many consecutive words not covered by a shingle of the retained
            paragraph, they are kept as new text and only the rest of the paragraph is removed.
        exact_runs: Also look for exact duplicates within paragraphs. When disabled, a ``min_words`` of 1 removes every
            duplicate paragraph, such as a short notice.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    band_rows: int = 4
    min_words: int = 50
    new_words: int = 50
    exact_runs: bool = True

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(1 - self.recall) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )


def repeated_passages(
    docs: DataFrame,
    spec: PassageSpec = PassageSpec(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``document_key`` and ``spans`` (ascending word index ranges) for each document with duplicate passages.

    The first document is the one with the smallest integer id. Rows with equal ids are not duplicates of each other, and
    null ids sort last. ASCII letters are compared case-insensitively.
    """
    return _find_duplicate_spans(
        docs, spec, id_column, text_column, "document_key", "spans"
    ).table


def remove_repeated_passages(
    docs: DataFrame,
    spec: PassageSpec = PassageSpec(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the ``repeated_passages`` from each text, and add counts of removed passages, removed words and kept words.

    Every input row is returned, so empty input gives empty output. Null texts and texts without duplicates are unchanged and
    are not shuffled; a fully duplicated text becomes empty. The words around a removed span are joined by the original
    whitespace, or by a line feed if either side had one.
    """
    key_column = unused_name("key")
    spans_column = unused_name("spans")
    retained_columns = [
        name for name in docs.columns if name.lower() not in _REMOVAL_STATS_SCHEMA.names
    ]
    keyed = docs.select(
        *map(quoted, retained_columns),
        document_key(id_column, text_column).alias(key_column),
    )
    with_spans = (
        _find_duplicate_spans(
            docs, spec, id_column, text_column, key_column, spans_column
        )
        .join(keyed, "left")
        .drop(key_column)
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in slice_batches(batches, text_column):
            texts, *counts = remove_word_ranges(
                batch.column(text_column), WordRanges.of(batch.column(spans_column))
            )
            yield [
                *(
                    texts if name == text_column else batch.column(name)
                    for name in retained_columns
                ),
                *counts,
            ]

    return map_batches(
        with_spans,
        remove_spans,
        StructType(
            [*(docs.schema[name] for name in retained_columns), *_REMOVAL_STATS_SCHEMA]
        ),
    )


def _find_duplicate_spans(
    docs: DataFrame,
    spec: PassageSpec,
    id_column: str,
    text_column: str,
    key: str,
    spans_column: str,
) -> BloomFilteredTable:
    rank = F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID))
    rows = docs.select(rank, document_key(id_column, text_column), text_column).toDF(
        "rank", "key", "text"
    )
    with scratch_work(docs.sparkSession):
        removals = _find_duplicate_paragraphs(rows, spec)
        if spec.exact_runs:
            paragraph_removals = BloomFilteredTable(removals, "key")
            removals = _merged(
                _find_duplicate_runs(rows, paragraph_removals, spec).union(
                    paragraph_removals.table.select("key", F.inline("cuts"))
                )
            )
        return BloomFilteredTable(removals.toDF(key, spans_column), key, lasting=True)


def _find_duplicate_paragraphs(rows: DataFrame, spec: PassageSpec) -> DataFrame:
    """Return ``cuts`` per ``key``: spans of consecutive paragraphs with exact or near duplicates in an earlier document."""
    paragraphs, candidates = _find_lsh_candidates(rows, spec)
    exact_duplicates = _find_duplicate_content(paragraphs, "node", F.col("rank"))
    first_ranks = exact_duplicates.unionByName(
        _cluster_similar_paragraphs(candidates, rows, spec), allowMissingColumns=True
    ).groupBy("node")
    first_ranks = BloomFilteredTable(
        first_ranks.agg(F.min("first").alias("first"), F.max("parts").alias("parts")),
        "node",
    )
    duplicates = first_ranks.join(paragraphs).where(F.col("rank") > F.col("first"))
    full_range = F.array(
        F.struct(F.lit(0).alias("start"), (F.col("end") - F.col("start")).alias("end"))
    )
    parts = duplicates.select(
        "key", "start", F.explode(F.coalesce("parts", full_range)).alias("part")
    )
    spans = parts.select(
        "key",
        *(
            (F.col("start") + F.col("part")[bound]).alias(bound)
            for bound in ("start", "end")
        ),
    )
    return _merged(spans, spec.min_words)


def _find_lsh_candidates(
    rows: DataFrame, spec: PassageSpec
) -> tuple[DataFrame, BloomFilteredTable]:
    """Return all paragraphs and, grouped by document, the first occurrence of each one that shares a band with another.

    Identical paragraphs are a single ``node``.
    """
    index = stage(
        add_columns(
            rows,
            "text",
            partial(_hash_paragraphs, spec),
            _PARAGRAPHS_SCHEMA,
            ["rank", "key"],
        )
    )
    paragraphs = index.select("rank", "key", F.inline("paragraphs"))
    bands = paragraphs.withColumn("band", F.explode("bands")).drop("bands")
    buckets = bands.groupBy("band").agg((F.min("node") < F.max("node")).alias("mixed"))
    collisions = BloomFilteredTable(buckets.where("mixed").select("band"), "band")
    first_occurrences = (
        collisions.join(bands, "left_semi")
        .groupBy("node")
        .agg(F.min(F.struct("rank", "key", "start", "end")).alias("at"))
    )
    candidates = first_occurrences.groupBy("at.key").agg(
        F.collect_list(F.struct("at.start", "at.end", "node")).alias("wanted")
    )
    result = stage(paragraphs.drop("bands")), BloomFilteredTable(candidates, "key")
    delete_staged(index, collisions.table)
    return result


def _cluster_similar_paragraphs(
    candidates: BloomFilteredTable, rows: DataFrame, spec: PassageSpec
) -> DataFrame:
    """For each ``node`` connected to an earlier one, return the ``first`` rank in its component and its duplicate ``parts``.

    LSH buckets are never expanded into pairs: the candidates go through the exact similarity join in ``regions``.
    """
    shingled = map_batches(
        candidates.join(rows),
        partial(_paragraph_shingles, spec),
        "node long, rank long, shingles array<long>",
    )
    # Every shingle is shuffled with its set's id, so use a compact number instead of the hash.
    numbered = stage(
        shingled.dropDuplicates(["node"]).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    shingle_sets = numbered.select(
        "number", F.lit(1), F.array_distinct("shingles")
    ).toDF("node", "weight", "shingles")
    join_spec = SimilarityJoinSpec(spec.threshold)
    edges, _ = join_regions(
        shingle_sets, assign_initial_regions(shingle_sets, join_spec), join_spec
    )
    components = BloomFilteredTable(
        connected_components(edges, contract=True).toDF("number", "component"), "number"
    )
    clustered = stage(components.join(numbered))
    representatives = stage(
        clustered.groupBy("component").agg(
            F.min(F.struct("rank", "node", "shingles")).alias("keeper")
        )
    )
    pairs = clustered.join(representatives, "component").where(
        F.col("node") != F.col("keeper.node")
    )
    pairs = pairs.select(
        "node", "keeper.rank", "shingles", F.col("keeper.shingles").alias("kept")
    )
    near_duplicates = stage(
        map_batches(
            pairs,
            partial(_find_repeated_ranges, spec),
            f"node long, first long, parts {RANGES_TYPE}",
        )
    )
    delete_staged(numbered, clustered, representatives)
    return near_duplicates


def _find_duplicate_runs(
    rows: DataFrame, paragraph_removals: BloomFilteredTable, spec: PassageSpec
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of each run with a copy in an earlier document that survives paragraph removal.

    Overlapping runs usually share a band, so they are indexed as one *band span*. Runs are hashed individually only where
    band spans from different documents collide. Band spans that are already removed are skipped. To identify those, the
    removals are joined to the index, which avoids shuffling text.
    """
    index = stage(
        add_columns(
            rows,
            "text",
            partial(_compute_band_spans, spec),
            _BAND_SPANS_SCHEMA,
            ["rank", "key"],
        )
    )
    remaining_spans = paragraph_removals.join(index, "left").select(
        "rank", F.inline(_filter_remaining_spans("stretches"))
    )
    shared_bands = BloomFilteredTable(
        _find_duplicate_content(remaining_spans, "band", F.col("rank")).select("band"),
        "band",
    )
    colliding_spans = shared_bands.join(
        index.select("key", F.inline("stretches")), "left_semi"
    )
    with_removals = colliding_spans.select(
        "key", F.struct("start", "end").alias("wanted")
    ).unionByName(paragraph_removals.table, True)
    candidates = with_removals.groupBy("key").agg(
        F.collect_set("wanted").alias("wanted"), F.max("cuts").alias("cuts")
    )
    candidate_docs = BloomFilteredTable(
        candidates.withColumn("wanted", _filter_remaining_spans("wanted")).where(
            F.size("wanted") > 0
        ),
        "key",
    ).join(rows)
    delete_staged(index)

    runs = stage(
        map_batches(
            candidate_docs, partial(_runs, spec), f"rank long, key long, {_RUNS_SCHEMA}"
        )
    )
    runs = runs.select("rank", "key", F.inline("runs"))
    first_ranks = stage(
        _find_duplicate_content(runs, "run", F.when(F.col("intact"), F.col("rank")))
    )
    return (
        runs.join(first_ranks, "run")
        .where(F.col("rank") > F.col("first"))
        .select("key", "start", "end")
    )


def _filter_remaining_spans(spans_column: str) -> Column:
    """Keep the spans with at least one word outside the row's ``cuts``, which must be merged or null."""

    def is_removed(span: Column) -> Column:
        return F.exists(
            "cuts",
            lambda removal: (removal["start"] <= span["start"])
            & (span["end"] <= removal["end"]),
        )

    return F.when(F.isnull("cuts"), F.col(spans_column)).otherwise(
        F.filter(spans_column, lambda span: ~is_removed(span))
    )


def _find_duplicate_content(
    occurrences: DataFrame, content_column: str, retained_rank: Column
) -> DataFrame:
    """Return each ``content_column`` value that occurs again after the ``first`` rank that retains it."""
    rank_bounds = occurrences.groupBy(content_column).agg(
        F.min(retained_rank).alias("first"), F.max("rank").alias("last")
    )
    return rank_bounds.where(F.col("first") < F.col("last")).drop("last")


def _merged(spans: DataFrame, min_words: int = 1) -> DataFrame:
    """Merge overlapping or adjacent spans per ``key``, and return those of at least ``min_words`` words as ``cuts``."""

    def merge_spans(span_lists: pa.ListArray) -> Arrays:
        merged = WordRanges.of(span_lists).merged()
        return [merged.where(merged.sizes >= min_words).as_lists()]

    grouped = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )
    return add_columns(grouped, "cuts", merge_spans, f"cuts {RANGES_TYPE}").where(
        F.size("cuts") > 0
    )


def _hash_paragraphs(spec: PassageSpec, column: pa.Array) -> Arrays:
    texts = TextBatch(column, lower=True)
    line_word_offsets = np.searchsorted(
        texts.words.starts, np.append(texts.lines.starts, len(texts.data))
    )
    non_empty = np.flatnonzero(np.diff(line_word_offsets))
    bounds = np.append(line_word_offsets[non_empty], line_word_offsets[-1])
    text_indices = offsets_to_segment_ids(texts.lines.offsets)[non_empty]
    shingles, offsets = shingle_hashes(
        texts.hashes(texts.words), bounds, spec.shingle_words
    )
    multipliers = mix64(
        np.arange(1, spec.bands * spec.band_rows + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    shingles32 = shingles.astype(np.uint32)
    bands = np.tile(np.arange(spec.bands, dtype=np.uint64), (len(non_empty), 1))
    for i, multiplier in enumerate(multipliers):
        band = i % spec.bands
        bands[:, band] = combine_hashes(
            bands[:, band], np.minimum.reduceat(shingles32 * multiplier, offsets[:-1])
        )
    nodes = segment_sums(
        combine_hashes(
            concat_ranges(np.zeros_like(non_empty), np.diff(offsets)), shingles
        ),
        offsets,
    )
    text_starts = texts.words.offsets[text_indices]
    paragraph_ranges = WordRanges(
        len(texts), text_indices, bounds[:-1] - text_starts, bounds[1:] - text_starts
    )
    return [
        paragraph_ranges.as_lists(
            node=nodes,
            bands=list_array(bands.ravel(), np.arange(len(non_empty) + 1) * spec.bands),
        )
    ]


def _paragraph_shingles(
    spec: PassageSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    for batch in slice_batches(batches, "text"):
        texts = TextBatch(batch.column("text"), lower=True)
        candidates = WordRanges.of(batch.column("wanted"))
        word_hashes = texts.hashes(texts.words)[
            concat_ranges(
                texts.words.offsets[candidates.owners] + candidates.starts,
                candidates.sizes,
            )
        ]
        shingles = list_array(
            *shingle_hashes(
                word_hashes, counts_to_offsets(candidates.sizes), spec.shingle_words
            )
        )
        yield batch.column("wanted").flatten().field("node"), batch.column("rank").take(
            candidates.owners
        ), shingles


def _find_repeated_ranges(
    spec: PassageSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    """Yield the duplicate ranges around each paragraph's new text, or None if it has no new text (the common case)."""

    def find_ranges(
        shingles: np.ndarray, retained_shingles: np.ndarray
    ) -> list[tuple[int, int]] | None:
        if (n_words := len(shingles) + spec.shingle_words - 1) < spec.new_words:
            return None
        is_new = (
            np.convolve(
                np.isin(shingles, retained_shingles), np.ones(spec.shingle_words)
            )
            == 0
        )
        new_ranges = np.flatnonzero(
            np.diff(is_new, prepend=False, append=False)
        ).reshape(-1, 2)
        bounds = [
            0,
            *new_ranges[new_ranges[:, 1] - new_ranges[:, 0] >= spec.new_words]
            .ravel()
            .tolist(),
            n_words,
        ]
        return (
            [
                (start, end)
                for start, end in zip(bounds[::2], bounds[1::2])
                if start < end
            ]
            if len(bounds) > 2
            else None
        )

    for batch in batches:
        nodes, first_ranks, *shingle_columns = batch.columns
        yield nodes, first_ranks, [
            find_ranges(duplicate.values.to_numpy(), retained.values.to_numpy())
            for duplicate, retained in zip(*shingle_columns)
        ]


def _compute_band_spans(spec: PassageSpec, column: pa.Array) -> Arrays:
    """Group consecutive runs with the same band into spans. A run's band is the minimum hash of its half-length shingles."""
    width = (spec.min_words + 1) // 2
    shingles_per_run = spec.min_words - width + 1
    texts = TextBatch(column, lower=True)
    hashes, offsets = shingle_hashes(
        texts.hashes(texts.words), texts.words.offsets, width
    )
    counts = np.maximum(np.diff(texts.words.offsets) - spec.min_words + 1, 0)
    bands = _sliding_minimum(hashes, shingles_per_run)[
        concat_ranges(offsets[:-1], counts)
    ]
    run_offsets = counts_to_offsets(counts)
    is_boundary = np.ones(len(bands) + 1, dtype=bool)
    is_boundary[1:-1] = bands[1:] != bands[:-1]
    is_boundary[run_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(run_offsets, bounds[:-1], side="right") - 1
    spans = WordRanges(
        len(texts),
        text_indices,
        bounds[:-1] - run_offsets[text_indices],
        bounds[1:] - run_offsets[text_indices] + spec.min_words - 1,
    )
    return [spans.as_lists(band=bands[bounds[:-1]])]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _runs(spec: PassageSpec, batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in slice_batches(batches, "text"):
        texts = TextBatch(batch.column("text"), lower=True)
        candidates = WordRanges.of(batch.column("wanted"))
        hashes, offsets = shingle_hashes(
            texts.hashes(texts.words), texts.words.offsets, spec.min_words
        )
        counts = candidates.sizes - spec.min_words + 1
        starts = concat_ranges(candidates.starts, counts)
        runs = WordRanges(
            len(texts),
            np.repeat(candidates.owners, counts),
            starts,
            starts + spec.min_words,
        )
        n_removed_words = WordRanges.of(batch.column("cuts")).overlaps(runs)
        has_remaining_words = n_removed_words < spec.min_words
        runs = runs.where(has_remaining_words)
        run_lists = runs.as_lists(
            run=hashes[offsets[runs.owners] + runs.starts],
            intact=n_removed_words[has_remaining_words] == 0,
        )
        yield batch.column("rank"), batch.column("key"), run_lists
