"""Corpus pipeline from raw documents to token ids: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the table directory. All but the last preserve
their input columns. Every stage processes texts without truncation, passes extra columns through regardless of their
names, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.frames import unused_name
from queuecast.llm.jaccard import drop_near_duplicates
from queuecast.llm.mixing import mix_sources
from queuecast.llm.pieces import encode_texts
from queuecast.llm.positions import with_stored_position
from queuecast.llm.queries import SOURCE_MIX, TOXICITY_THRESHOLD
from queuecast.llm.substrings import remove_repeated_passages
from queuecast.llm.toxicity import drop_toxic, train_toxicity_model
from queuecast.sources.tables import read_table
from queuecast.storage.folders import delete_staged, stage


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null texts are scored as empty strings. The threshold is inclusive, and identical texts get the same classification.
    """
    return drop_toxic(
        docs,
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    The smallest id is kept, with nulls last and ties broken by text hash. Exact duplicate rows are reduced to one.
    Texts that are null or contain no words are never clustered.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents left with no words.

    Earlier means a smaller id, so rows sharing an id are treated alike and not deduplicated against each other.
    Texts that were already null or empty are kept.
    """
    temp_names = [
        name if name in ("doc_id", "text") else unused_name("column")
        for name in docs.columns
    ]
    deduped_df = remove_repeated_passages(docs.toDF(*temp_names))
    is_modified = F.col("n_removed_words") > 0
    columns = {
        original: F.col(name) for original, name in zip(docs.columns, temp_names)
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(columns["n_chars"])
    return (
        deduped_df.where(~is_modified | (F.col("n_kept_words") > 0))
        .select(*columns.values())
        .toDF(*columns)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight into a sorted training stream, with one row for each time a document is sampled.

    Documents with no words are excluded. Null counts as a separate source, duplicate rows count as separate documents,
    and ties in finish time are broken by the shuffled order.
    """
    return mix_sources(docs, SOURCE_MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and their count, ``n_tokens``. Null and empty texts have no tokens.

    ``stream_position`` is the zero-based row index in storage order, so the mix order is recoverable however the
    result is read. These three columns overwrite existing ones with the same names. No rows are dropped.
    """
    indexed_df = with_stored_position(docs, "stream_position")
    encoded_df = encode_texts(
        indexed_df, keep=[name for name in indexed_df.columns if name != "text"]
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in the shared folder, then deleted once the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        staged_df = stage(transform(spark, docs, sf_dir))
        delete_staged(docs)
        docs = staged_df
    return docs
