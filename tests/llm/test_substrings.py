"""Test passage-level deduplication."""

from collections import Counter
from itertools import combinations

from queuecast.llm import regions, sieves, substrings
from queuecast.llm.pivots import SimilarityJoinSpec
from queuecast.llm.queries import deduplicate_passages
from queuecast.llm.substrings import PassageSpec, remove_repeated_passages
from queuecast.session import settings
from tests.llm.support import (
    documents,
    edited,
    generate_text,
    reference_shingles,
    reference_connected_components,
    words_of,
)
from tests.support import read_table_rows
from tests.test_scans import get_shuffled_columns, watch

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def find_ids_with_duplicate_span(rows, length):
    """Return the IDs of documents that share a span of ``length`` words with a document that has a smaller ID."""
    first_id_by_span = {}
    spans = (
        (doc_id, tuple(words[i : i + length]))
        for doc_id, words in sorted(rows)
        for i in range(len(words) - length + 1)
    )
    return {
        doc_id
        for doc_id, span in spans
        if first_id_by_span.setdefault(span, doc_id) != doc_id
    }


def test_paragraph_recall_against_all_pairs_jaccard_similarity(spark):
    # Each edit at the end of a text changes one shingle, which puts most pairs just above or below the threshold.
    bases = [generate_text(seed, 14 + seed % 90) for seed in range(150)]
    prefix_lengths = [
        len(base.split()) - (len(base.split()) - 4) // 9 - (seed % 5 == 0)
        for seed, base in enumerate(bases)
    ]
    suffixes = [
        " ".join(
            f"new{seed}x{n}" for n in range(len(base.split()) - prefix_lengths[seed])
        )
        for seed, base in enumerate(bases)
    ]
    texts = [
        *bases,
        *(
            " ".join([*base.split()[:n], suffix])
            for base, n, suffix in zip(bases, prefix_lengths, suffixes)
        ),
        "Short.",
        "short.",
    ]
    shingles = {
        doc_id: reference_shingles(text, 5) for doc_id, text in enumerate(texts)
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    duplicate_ids = {
        doc_id
        for doc_id, min_id in reference_connected_components(shingles, edges).items()
        if min_id < doc_id
    }
    deduped_df = remove_repeated_passages(
        documents(spark, texts), PassageSpec(min_words=1, exact_runs=False)
    )
    removed_ids = {row.doc_id for row in deduped_df.collect() if not row.text}
    assert (
        len(texts) - 1 in removed_ids <= duplicate_ids
        and 100 < len(duplicate_ids) < 130
        and len(removed_ids) >= 0.95 * len(duplicate_ids)
    )


def test_keeps_one_copy_of_each_passage_using_a_single_length_threshold(spark):
    body = generate_text(1, 400)
    tail = generate_text(2, 60)
    fragment = generate_text(3, 30)
    other = generate_text(4, 400)
    overlapping = " ".join([*other.split()[-30:], fragment])
    lines = [generate_text(seed, 20) for seed in (5, 6, 7)]

    def add_context(index, passage):
        return f"{generate_text(100 + index, 60)} before{index} {passage} after{index} {generate_text(200 + index, 60)}".replace(
            "  ", " "
        )

    cases = [
        (body, body),
        (f"{body} {tail}", tail),
        (f"{body} {tail}", ""),
        (add_context(0, tail), add_context(0, "")),
        (other, other),
        (f"{other} {fragment}", ""),
        (add_context(1, overlapping), add_context(1, overlapping)),
        (add_context(2, overlapping), add_context(2, "")),
        ("\n".join(lines), "\n".join(lines)),
        ("\n".join(f"{line} more" for line in lines[::-1]), ""),
        ("\n".join(lines[:2]), "\n".join(lines[:2])),
    ]
    for index, length in enumerate([35, 42, 42, 49, 49, 49, 50, 50, 51], start=3):
        passage = generate_text(300 + index, length)
        cases.append((add_context(index, passage),) * 2)
        cases.append(
            (
                add_context(index + 20, passage),
                add_context(index + 20, passage if length < 50 else ""),
            )
        )
    texts, expected = map(list, zip(*cases))
    assert [
        row.text
        for row in remove_repeated_passages(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ] == expected


def test_keeps_only_first_occurrence_of_near_duplicate_paragraphs_and_exact_passages(
    spark,
):
    paragraph = generate_text(1, 48)
    passage = generate_text(2, 50)
    notice = generate_text(3, 20)
    similar_text = paragraph.rsplit(" ", 2)[0] + " other end"
    dissimilar_text = edited(paragraph, 1, 6)
    texts = [
        f"{paragraph}\n{notice}\n{generate_text(4, 9)} {passage} {generate_text(5, 9)}",
        f"Intro.\n{similar_text.upper()}\n\nEnd.\n",
        f"{dissimilar_text}\n{notice}",
        f"{generate_text(6, 30)} {passage.replace(' ', chr(10), 20)} {generate_text(7, 30)}",
        paragraph,
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, texts), PassageSpec(min_words=35)
    )
    original, similar, dissimilar, embedded, duplicate = deduped_df.orderBy(
        "doc_id"
    ).collect()
    assert (original.text, dissimilar.text) == (texts[0], texts[2])
    assert (
        similar.text,
        similar.n_removed_passages,
        similar.n_removed_words,
        similar.n_kept_words,
    ) == ("Intro.\nEnd.\n", 1, 48, 2)
    assert embedded.text.startswith(generate_text(6, 30)) and embedded.text.endswith(
        generate_text(7, 30)
    )
    assert embedded.n_removed_words == 50
    assert (duplicate.text, duplicate.n_kept_words) == ("", 0)


def test_removes_entire_duplicate_passage_when_its_prefix_appears_earlier(spark):
    def add_context(index, passage):
        return f"{generate_text(100 + index, 60)} before{index} {passage} after{index} {generate_text(200 + index, 60)}"

    passages = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate((50, 50, 57, 59, 130))
    ]
    prefixes = [" ".join(passage.split()[:45]) for passage in passages]
    texts = [
        add_context(index, passage)
        for index, passage in enumerate([*prefixes, *passages, *passages])
    ]
    rows = remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows[:5]] == texts[:5]
    assert {row.n_removed_words for row in rows[5:10]} == {0}
    assert [row.text for row in rows[10:]] == [
        add_context(index, "").replace("  ", " ") for index in range(10, 15)
    ]


def test_removes_all_long_duplicate_spans_and_preserves_unique_documents(
    spark, data_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    deduped_texts = {
        row.doc_id: row.text for row in deduplicate_passages(spark, data_dir).collect()
    }
    before, after = (
        [(doc_id, words_of(text)) for doc_id, text in corpus.items()]
        for corpus in (texts, deduped_texts)
    )
    changed_ids = {doc_id for doc_id in texts if deduped_texts[doc_id] != texts[doc_id]}
    assert (
        set()
        < find_ids_with_duplicate_span(before, 50)
        <= changed_ids
        <= find_ids_with_duplicate_span(before, 15)
    )
    assert not find_ids_with_duplicate_span(after, 50)


def test_span_index_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, monkeypatch
):
    body = generate_text(1, 400)
    tail = generate_text(2, 60)
    intro = generate_text(3, 70)
    cases = [
        (1, body, body),
        (1, body, body),
        (2, f"{body} {tail}", tail),
        (3, body, ""),
        (3, body, ""),
        (4, f"{body}\n{intro} {tail}", intro),
        (None, f"Without an id: {intro}", "Without an id:"),
        (5, None, None),
        (6, "", ""),
    ]
    docs = spark.createDataFrame(
        [row[:2] for row in cases], "doc_id long, text string"
    ).coalesce(2)
    staged_dfs = watch(monkeypatch, substrings, "stage")
    with settings(spark, NO_BROADCAST):
        actual = Counter(
            (row.doc_id, row.text) for row in remove_repeated_passages(docs).collect()
        )
        shuffled_columns = {
            name: get_shuffled_columns(df) for df in staged_dfs for name in df.columns
        }
    assert actual == Counter((doc_id, expected) for doc_id, _, expected in cases)
    assert not shuffled_columns["stretches"]
    # Paragraphs are joined to their connected components on "number" only once, upstream of these steps.
    assert "number" not in shuffled_columns["keeper"] | shuffled_columns["parts"]


def test_shingles_with_identical_posting_lists_share_one_lookup(spark, monkeypatch):
    shingles_by_node = {
        1: range(100),
        2: range(1, 101),
        3: range(2, 102),
        4: range(200, 300),
        5: range(200, 300),
        6: range(400, 500),
    }
    df = spark.createDataFrame(
        [(node, list(shingles)) for node, shingles in shingles_by_node.items()],
        "node long, shingles array<long>",
    )
    lookup_dfs = watch(monkeypatch, sieves, "stage_measuring")
    region = dict(
        regions.assign_initial_regions(df.coalesce(2), SimilarityJoinSpec())
        .select("node", "region")
        .collect()
    )
    assert (
        region[1] == region[2] == region[3] != region[4] == region[5]
        and 6 not in region
    )
    assert [
        sorted(row["count"] for row in lookup_df.collect()) for lookup_df in lookup_dfs
    ] == [[1, 1, 98, 100]]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    duplicated_df = odd_docs.union(odd_docs).coalesce(3)
    result_df = remove_repeated_passages(duplicated_df)
    assert Counter(result_df.select("doc_id", "text", "spans").collect()) == Counter(
        duplicated_df.select("doc_id", "text", "spans").collect()
    )
    assert remove_repeated_passages(no_docs).count() == 0
