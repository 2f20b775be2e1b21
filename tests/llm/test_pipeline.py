"""Test the five pipeline stages end to end, running each on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from corpus_pipeline import STAGES, run
from queuecast.llm.mixing import plan_mix
from queuecast.llm.pieces import decode_ids
from queuecast.llm.queries import SOURCE_MIX
from queuecast.session import settings
from queuecast.sources.tables import read_table
from queuecast.storage.folders import stage
from tests.llm.support import with_conflicting_columns
from tests.support import read_table_rows


def collect_pipeline_outputs(spark, docs, data_dir):
    outputs = [docs]
    for _, transform in STAGES:
        outputs.append(stage(transform(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return outputs


def test_every_stage_takes_effect(spark, data_dir):
    *outputs, encoded_df = collect_pipeline_outputs(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    raw, non_toxic, doc_deduped, passage_deduped, mixed = (
        output.collect() for output in outputs
    )
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    retained_ids = {row.doc_id for row in non_toxic}
    assert sum(
        (doc_id in retained_ids) != bool(label) for doc_id, label in labels.items()
    ) >= 0.95 * len(labels)
    assert set(doc_deduped) < set(non_toxic) < set(raw) and len(
        {row.text for row in doc_deduped}
    ) == len(doc_deduped)
    assert sum(len(row.text) for row in passage_deduped) < sum(
        len(row.text) for row in doc_deduped
    )
    assert all(row.n_chars == len(row.text) for row in passage_deduped)
    assert set(mixed) <= set(passage_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert Counter(
        decode_ids(encoded_df).select("doc_id", "decoded").collect()
    ) == Counter(row[:2] for row in mixed)


def test_output_stream_positions_match_mix_order(spark, data_dir, monkeypatch):
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX).collect()
    expected_ids = [
        doc_id
        for _, doc_id in sorted(
            (position, row.doc_id) for row in plan for position in row.positions
        )
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", STAGES[-2:])
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.maxRecordsPerFile": 100,
        },
    ):
        result_df = run(spark, data_dir)
    assert sorted(result_df.select("stream_position", "doc_id").collect()) == list(
        enumerate(expected_ids)
    )


def test_edge_case_rows_and_conflicting_columns_pass_through(spark, odd_corpus_dir):
    docs = with_conflicting_columns(read_table(spark, odd_corpus_dir, "documents"))
    rows = collect_pipeline_outputs(spark, docs, odd_corpus_dir)[-1].collect()
    assert rows and all(
        row.n_tokens == len(row.ids) > 0 and row.n_removed_words == row["a.b"] == "mine"
        for row in rows
    )


def test_handles_empty_input(spark, odd_corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, odd_corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert run(spark, str(tmp_path)).count() == 0
