"""Test line-level cleaning and document quality filtering."""

import re

from queuecast.llm.quality import BOILERPLATE_PHRASES, clean_lines
from queuecast.llm.queries import BASE_QUALITY_SQL, evaluate_document_quality
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import assert_matches_sql, read_table_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_removed_words(text):
    seen, n_removed = set(), 0
    for line in text.split("\n"):
        n_words = len(words_of(line))
        n_separators = len(re.findall(r"[ \t][|>»•·/][ \t\n]", line + "\n"))
        rule_violations = (
            sum(character in "#*$%&|<>!" for character in line) > max(n_words / 2, 1),
            n_words < 20
            and not line.rstrip().rstrip("\"'”’»)]").endswith(tuple(".!?:;…。！？؟।")),
            n_separators >= 2 and n_separators > 0.15 * n_words,
            line in seen
            or n_words <= 30
            and any(phrase in line.lower() for phrase in BOILERPLATE_PHRASES),
        )
        seen.add(line)
        n_removed += n_words * any(rule_violations)
    return n_removed


def test_quality_filter_matches_reference_line_rules(spark, data_dir):
    removed_counts = {
        row["doc_id"]: reference_removed_words(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    for row in evaluate_document_quality(spark, data_dir).collect():
        assert row.n_removed_words == removed_counts[row.doc_id]
        assert row.kept == (
            not row.base_failed and removed_counts[row.doc_id] <= 0.4 * row.n_words
        )


def test_base_counts_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        evaluate_document_quality(spark, corpus_dir).select(BASE_COLUMNS),
        corpus_dir,
        BASE_QUALITY_SQL,
    )


def test_removes_failing_lines_and_rejects_documents_above_removal_threshold(spark):
    first = f"{generate_text(1, 60)}."
    second = f'{generate_text(2, 60)}?"'
    unterminated = generate_text(3, 25)
    bad_lines = [
        "Home | About | Shop | Contact.",
        "Read more",
        "BUY!! NOW!! $$$!!",
        "© 2025. All Rights Reserved.",
        first,
    ]
    texts = [
        "\n".join([first, *bad_lines[:3], "", second, bad_lines[3], unterminated]),
        "\n".join([first, *bad_lines]),
    ]
    accepted, rejected = (
        clean_lines(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert accepted.kept and accepted.clean_text == "\n".join(
        [first, "", second, unterminated]
    )
    assert (
        accepted.n_navigation_lines,
        accepted.n_punctuation_lines,
        accepted.n_boilerplate_lines,
    ) == (1, 2, 1)
    assert (
        not rejected.kept
        and rejected.clean_text == first
        and rejected.n_removed_words == 77
    )


def test_removes_multilingual_boilerplate_ignoring_case_and_preserves_prose(spark):
    notices = [
        "© 2025. TOUS DROITS RÉSERVÉS.",
        "Diese Seite verwendet Cookies.",
        "Lea nuestra Política de Privacidad.",
    ]
    prose = f"{generate_text(1, 30)} Datenschutzerklärung {generate_text(2, 30)}."
    (row,) = clean_lines(documents(spark, ["\n".join([*notices, prose])])).collect()
    assert (row.kept, row.clean_text, row.n_boilerplate_lines) == (True, prose, 3)


def test_quality_filter_agrees_with_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    evaluated = [
        row
        for row in evaluate_document_quality(spark, data_dir).collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == bool(labels[row.doc_id]) for row in evaluated) >= 0.97 * len(
        evaluated
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = clean_lines(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [row.doc_id for row in rows if row.kept] == [9007]
    assert [
        (row.n_words, row.clean_text) for row in rows if row.doc_id in (9001, 9002)
    ] == [(0, "")] * 2
    assert clean_lines(no_docs).count() == 0
