"""Tests for connected components, the region join and near-duplicate grouping, checked against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuecast.llm import jaccard
from queuecast.llm.components import connected_components
from queuecast.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from queuecast.llm.pivots import BOTH, Chunk, SimilarityJoinSpec
from queuecast.llm.queries import group_similar_documents
from queuecast.llm.regions import assign_initial_regions, join_regions
from queuecast.storage.folders import stage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
    reference_shingles,
    reference_connected_components,
)
from tests.support import read_table_rows


def reference_similar_pairs(sets, threshold_percent):
    pairs = combinations(
        sorted((len(members), node) for node, members in sets.items() if members), 2
    )
    candidates = (
        (a, b)
        for (smaller_size, a), (larger_size, b) in pairs
        if 100 * smaller_size >= threshold_percent * larger_size
    )
    return [
        (a, b)
        for a, b in candidates
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize("contract", [False, True])
def test_connected_components_of_path_star_and_random_graphs(spark, contract):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(300, 500)),
        *(rng.sample(range(600, 700), 2) for _ in range(50)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (999, 999), (998, None)], "a long, b long"
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(
        connected_components(edges_df, contract).collect()
    ) == reference_connected_components(nodes, edges)


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6), st.sampled_from([50, 80, 90]), st.booleans())
def test_in_task_cell_and_window_join_matches_brute_force(seed, percent, count_links):
    rng = random.Random(seed)
    starts = [rng.randrange(60) for _ in range(rng.randint(1, 70))]
    sets = {
        node: set(rng.sample(range(start, start + 30), rng.randint(27, 30)))
        for node, start in enumerate(starts)
    }
    arrays = [np.array(list(members)) for members in sets.values()]
    chunk = Chunk(
        np.array(list(sets)),
        np.ones(len(sets), dtype=int),
        arrays,
        SimilarityJoinSpec(percent / 100, count_links),
    )
    chunk.join(np.full(len(sets), BOTH), 0)
    links = reference_similar_pairs(sets, percent)
    assert reference_connected_components(
        sets, [edge[:2] for edge in chunk.edges]
    ) == reference_connected_components(sets, links)
    if count_links:
        assert Counter(dict(enumerate(chunk.links))) == Counter(
            node for link in links for node in link
        )


def test_groups_documents_across_multiple_partition_depths(spark, monkeypatch):
    words = generate_text(1, 700).split()
    depths = Counter()
    texts = [
        " ".join(words[start : start + 100])
        for start in range(0, 600, 6)
        if start % 150
    ]

    def join_and_record_depths(*args):
        edges, links = join_regions(*args)
        depths.update(row.depth for row in edges.collect())
        return edges, links

    monkeypatch.setattr(jaccard, "join_regions", join_and_record_depths)
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilarityJoinSpec(region_sets=40)
    )
    sets = {doc_id: reference_shingles(text, 5) for doc_id, text in enumerate(texts)}
    assert dict(
        groups.select("doc_id", "component_id").collect()
    ) == reference_connected_components(sets, reference_similar_pairs(sets, 80))
    assert {0, 1, 2} <= set(depths) and depths[0] < depths.total() / 2


@pytest.mark.parametrize("count_links", [False, True])
def test_recursive_region_join_matches_brute_force(spark, count_links):
    rng = random.Random(2)
    chained_sets = [set(range(start, start + 30)) for start in range(0, 120, 3)]
    clustered_sets = [
        set(rng.sample(range(1000, 1040), rng.randint(32, 39))) for _ in range(60)
    ]
    dissimilar_sets = [set(rng.sample(range(2000, 2300), 20)) for _ in range(30)]
    sets = dict(enumerate(chained_sets + clustered_sets + dissimilar_sets))
    rows = [(0, node, node % 3 + 1, sorted(members)) for node, members in sets.items()]
    sets_df = stage(
        spark.createDataFrame(
            rows, "region long, node long, weight long, shingles array<long>"
        )
    )
    members_df = sets_df.selectExpr(
        "region", "node", f"{BOTH} AS side", "size(shingles) AS size"
    )
    edges, link_counts = join_regions(
        sets_df.drop("region"),
        members_df,
        SimilarityJoinSpec(0.8, count_links, region_sets=24),
    )
    links = reference_similar_pairs(sets, 80)
    actual_edges = edges.drop("depth").collect()
    assert reference_connected_components(
        sets, actual_edges
    ) == reference_connected_components(sets, links)
    if count_links:
        expected = Counter(
            node
            for a, b in links
            for node, other in ((a, b), (b, a))
            for _ in range(other % 3 + 1)
        )
        assert dict(link_counts.groupBy("node").sum("links").collect()) == expected


@pytest.mark.parametrize("count_links", [False, True])
def test_candidate_filtering_preserves_links_between_edited_copies(spark, count_links):
    rng = random.Random(3)
    sets = {0: set(range(45))}
    for node in range(1, 90):
        shared_shingles = rng.sample(range(45), 45 - node % 9)
        sets[node] = {*shared_shingles, *range(100 * node, 100 * node + node % 13)}
    rows = [(node, 1, sorted(members)) for node, members in sets.items()]
    sets_df = stage(
        spark.createDataFrame(rows, "node long, weight long, shingles array<long>")
    )
    spec = SimilarityJoinSpec(0.8, count_links, region_sets=24)
    edges, link_counts = join_regions(
        sets_df, assign_initial_regions(sets_df, spec), spec
    )
    links = reference_similar_pairs(sets, 80)
    assert (
        1 < len(set(reference_connected_components(sets, links).values())) < len(sets)
    )
    assert reference_connected_components(
        sets, edges.drop("depth").collect()
    ) == reference_connected_components(sets, links)
    if count_links:
        assert dict(link_counts.groupBy("node").sum("links").collect()) == Counter(
            node for link in links for node in link
        )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 90)])
def test_groups_and_link_counts_near_threshold(spark, width, percent):
    base_texts = [
        generate_text(seed, size)
        for seed, size in enumerate([4, 9, 10, 14, 24, 50, 120, 300])
    ]
    texts = [edited(base, n, n % 4) for base in base_texts for n in range(8)] + [
        base.upper() for base in base_texts
    ]
    texts += [
        " ".join(base.split()[start:])
        for base in base_texts
        for start in (1, 2, len(base.split()) // 5)
    ]
    texts += [f"{base_texts[-2]} {generate_text(100 + n, 4 * n)}" for n in range(12)]
    sets = {
        doc_id: reference_shingles(text, width) for doc_id, text in enumerate(texts)
    }
    links = reference_similar_pairs(sets, percent)
    components = reference_connected_components(sets, links)
    degrees = Counter(node for link in links for node in link)
    groups = find_near_duplicate_groups(
        documents(spark, texts),
        SimilarityJoinSpec(percent / 100, count_links=True),
        width,
    )
    assert {row[0]: row[1:4] for row in groups.collect()} == {
        n: (len(sets[n]), components[n], degrees[n]) for n in sets
    }


def test_query_matches_brute_force(spark, data_dir):
    sets = {
        row["doc_id"]: reference_shingles(row["text"], 3)
        for row in read_table_rows(data_dir, "documents")
    }
    components = reference_connected_components(sets, reference_similar_pairs(sets, 90))
    assert sorted(group_similar_documents(spark, data_dir).collect()) == [
        (n, len(sets[n]), components[n]) for n in sorted(sets)
    ]


def test_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    groups = find_near_duplicate_groups(odd_docs).collect()
    assert len(groups) == len(EDGE_CASE_ROWS) and all(
        row.component_id == row.doc_id for row in groups
    )
    assert {row.doc_id for row in groups if not row.n_shingles} == {9001, 9002, 9003}
    assert Counter(drop_near_duplicates(odd_docs).collect()) == Counter(
        set(odd_docs.collect())
    )
    assert drop_near_duplicates(no_docs).count() == 0
