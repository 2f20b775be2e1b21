"""Tests for Merkle manifests and proofs, checked against a pure-Python reference implementation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from queuecast.llm.manifest import (
    Manifest,
    build_manifest,
    diff_against_manifest,
    leaf_digest,
    build_multiproofs,
    proof_digest,
    build_proofs,
    verify_proofs,
)
from queuecast.llm.queries import MANIFEST_FIELDS, audit_documents
from queuecast.sources.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, documents, reference_proofs, sha256_hex
from tests.support import simulate_large_tables, collect_row_counts, read_table_rows


def expected_rows(rows, arity=2):
    return Counter(
        (row["doc_id"], *digests, sha256_hex(*sum(proof, ())))
        for row, *digests, proof in reference_proofs(rows, arity)
    )


def collect_proof_rows(proofs_df):
    return collect_row_counts(
        proofs_df.select("doc_id", "leaf", "subroot", "root", proof_digest())
    )


def test_all_document_proofs_match_reference(spark, data_dir):
    audit_df = audit_documents(
        read_table(spark, data_dir, "documents").withColumn(
            "found_leaf", leaf_digest(*MANIFEST_FIELDS)
        )
    )
    expected = expected_rows(read_table_rows(data_dir, "documents"))
    assert collect_row_counts(audit_df) == {
        (*row, row[3], True): count for row, count in expected.items()
    }


@pytest.mark.parametrize(("arity", "part_leaves"), [(2, 5), (3, 9)])
def test_edge_case_rows_and_uneven_groups_spanning_partitions(
    spark, odd_docs, arity, part_leaves
):
    group_sizes = {"": 1, "Z": 2, "a": 3, "aa": 4, "big": 41, "é": 5, "￿": 9, "🙂": 1}
    extra_docs = documents(
        spark,
        [
            (7 * n - 20, "x", lang, None, n)
            for lang, size in group_sizes.items()
            for n in range(size)
        ],
    )
    docs = odd_docs.unionByName(extra_docs, allowMissingColumns=True).withColumn(
        "root", F.lit("mine")
    )
    with simulate_large_tables(spark, leg_rows=10):
        manifest = build_manifest(
            docs,
            MANIFEST_FIELDS,
            keep=["row", "root", "a.b"],
            arity=arity,
            part_leaves=part_leaves,
        )
        proofs_df = verify_proofs(
            build_proofs(manifest, part_leaves=part_leaves), manifest.root
        )
        assert collect_proof_rows(proofs_df.where("verified")) == expected_rows(
            [row.asDict() for row in docs.collect()], arity
        )
    assert proofs_df.columns[:4] == ["doc_id", "row", "a.b", "leaf"]


def test_saved_manifest_builds_minimal_multiproofs_and_detects_changed_row(
    spark, tmp_path
):
    docs = documents(spark, [f"text {n}" for n in range(16)])
    build_manifest(docs, MANIFEST_FIELDS).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    selected_leaves = manifest.leaves.where(F.col("row.doc_id").isin(0, 1, 5))
    assert set(
        collect_row_counts(
            build_multiproofs(manifest, selected_leaves).select("level", "index")
        )
    ) == {(0, 4), (1, 1), (1, 3), (3, 1)}
    assert set(
        collect_row_counts(
            build_multiproofs(manifest, part_leaves=8).select("part", "level", "index")
        )
    ) == {(0, 3, 1), (1, 3, 0)}
    # Deliberately corrupt the copy by removing a character from one text.
    corrupted_docs = docs.withColumn(
        "text", F.replace("text", F.lit("t 5"), F.lit("t5"))
    )
    proofs_df = verify_proofs(
        build_proofs(manifest, selected_leaves).join(corrupted_docs, "doc_id"),
        manifest.root,
        leaf_digest(*MANIFEST_FIELDS),
    )
    assert dict(proofs_df.select("doc_id", "verified").collect()) == {
        0: True,
        1: True,
        5: False,
    }


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark, no_docs):
    manifest = build_manifest(
        documents(spark, [(-3, "é", None, "", None)]), MANIFEST_FIELDS
    )
    assert manifest.root == sha256_hex("2:-3", "0:", "-", "-", "2:é")
    assert collect_proof_rows(build_proofs(manifest)) == {
        (-3, manifest.root, manifest.root, manifest.root, sha256_hex()): 1
    }
    empty_manifest = build_manifest(no_docs, MANIFEST_FIELDS)
    assert (
        empty_manifest.root is None
        and verify_proofs(build_proofs(empty_manifest), empty_manifest.root).count()
        == 0
    )


def test_diff_against_saved_manifest_finds_missing_added_and_changed_rows(
    spark, odd_docs, no_docs, tmp_path
):
    build_manifest(odd_docs, MANIFEST_FIELDS).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert diff_against_manifest(manifest, odd_docs).count() == 0
    # Deliberately corrupt the copy: make a null text empty, drop one of two identical rows, duplicate a row and add a new one.
    corrupted_rows = [
        (9001, "", None, None, None),
        *EDGE_CASE_ROWS[1:8],
        *EDGE_CASE_ROWS[9:],
        EDGE_CASE_ROWS[7],
        (1, "new", "en", "a", 3),
    ]
    expected = [
        (9001, 1, 1, "changed"),
        (9008, 1, 0, "missing"),
        (None, 0, 1, "added"),
        (1, 0, 1, "added"),
    ]
    assert collect_row_counts(
        diff_against_manifest(manifest, documents(spark, corrupted_rows))
    ) == Counter(expected)
    assert dict(
        diff_against_manifest(manifest, no_docs).select("doc_id", "n_lost").collect()
    ) == Counter(row[0] for row in EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "value",
    ["array('a, b')", "map(1, 2)", "struct(1)", "timestamp'2025-03-09 12:00:00'"],
)
def test_rejects_field_with_ambiguous_or_session_dependent_string_cast(spark, value):
    with pytest.raises(ValueError, match="Field extra"):
        build_manifest(
            spark.sql(f"SELECT 1 AS doc_id, 'en' AS lang, {value} AS extra"),
            ["doc_id", "extra"],
        )
