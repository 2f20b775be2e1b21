"""Tests for language identification with rank-order n-gram profiles."""

from collections import Counter

import pytest

from queuecast.llm.language import LanguageProfiles, identify_language, learn_profiles
from queuecast.llm.queries import predict_languages
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import get_executed_plan, read_table_rows


def reference_profile(text, size):
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    ngrams = [
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    ]
    counts = Counter(
        sum(ord(char) << 21 * i for i, char in enumerate(ngram[::-1]))
        for ngram in ngrams
        if ngram != " "
    )
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def test_profiles_and_distances_match_reference(spark):
    texts = {
        "en": generate_text(1, 300) + " It's 42!",
        "xx": generate_text(2, 300, ("ké", "lo", "mü", "an")),
    }
    profiles = learn_profiles(
        documents(spark, [(0, text, lang, None, 0) for lang, text in texts.items()]),
        size=40,
    )
    assert profiles.ngrams == {
        lang: reference_profile(text, 40) for lang, text in texts.items()
    }
    doc_profile = reference_profile(generate_text(3, 30), 40)
    en_profile = profiles.ngrams["en"]
    distance = sum(
        abs(en_profile.index(ngram) - rank) if ngram in en_profile else 40
        for rank, ngram in enumerate(doc_profile)
    )
    assert profiles.closest(generate_text(3, 30)) == (
        "en",
        pytest.approx(1 - distance / 40 / len(doc_profile)),
    )


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    predictions = predict_languages(spark, data_dir)
    assert "Exchange" not in get_executed_plan(predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in predictions.where("held_out").collect()
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.97 * len(is_correct)


def test_breaks_ties_alphabetically_and_ignores_non_letters():
    profiles = LanguageProfiles({"b": [97], "a": [97]}, 5)
    assert profiles.closest("a")[0] == "a"
    assert profiles.closest("12 ² _ 🙂") == ("und", 0.0)


def test_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    rows = identify_language(odd_docs, learn_profiles(odd_docs)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row["a.b"] == "mine" for row in rows
    )
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {9001, 9002, 9003}
    assert {
        row.lang_pred
        for row in identify_language(odd_docs, learn_profiles(no_docs)).collect()
    } == {"und"}
    assert identify_language(no_docs, learn_profiles(odd_docs)).count() == 0
