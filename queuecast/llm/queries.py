"""Queries that run each corpus operator on its full input table with production parameters.

Each query takes a Spark session and the directory containing the tables ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.frames import in_fold
from queuecast.llm.jaccard import find_near_duplicate_groups
from queuecast.llm.language import identify_language, learn_profiles
from queuecast.llm.manifest import (
    build_manifest,
    proof_digest,
    build_proofs,
    verify_proofs,
)
from queuecast.llm.maxent import score_texts, train_language_model
from queuecast.llm.mixing import MixSpec, plan_mix
from queuecast.llm.packing import PackingSpec, split_into_pieces, place_pieces
from queuecast.llm.pieces import encode_texts
from queuecast.llm.pivots import SimilarityJoinSpec
from queuecast.llm.quality import clean_lines
from queuecast.llm.resampling import ResamplingSpec, rank_by_importance
from queuecast.llm.substrings import remove_repeated_passages
from queuecast.llm.toxicity import score_toxicity, train_toxicity_model
from queuecast.llm.urls import (
    ALLOW,
    BLOCK,
    filter_urls,
    extract_page_links,
    build_rule_table,
)
from queuecast.sources.tables import read_table

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
SOURCE_MIX = MixSpec(weights=(3, 1, 2), budget=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.3
RESAMPLING = ResamplingSpec(
    max_words=1, buckets=10_000, percent=10, min_words=20, seed=2024
)
PACKING = PackingSpec(capacity=2048, end_id=1)
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

URL_RULES_SQL = """
    WITH rules(verdict, host, path) AS (VALUES
        ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
    parted AS (
        SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
            coalesce(translate(regexp_extract(url, '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'), '') AS host
        FROM pages)
    SELECT page_id, host, path, (
        SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
        WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS rule
    FROM parted p
"""

BASE_QUALITY_SQL = r"""
    WITH split AS (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
            regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
            list_filter(string_split(coalesce(text, ''), chr(10)),
                lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    windows AS (
        SELECT row_no, unnest(range(1, len(words) - 1)) AS place, unnest(words[1:-3]) AS a, unnest(words[2:-2]) AS b,
            unnest(words[3:]) AS c
        FROM split WHERE len(words) >= 3),
    twice AS (SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, a, b, c) > 1),
    repeats AS (SELECT row_no, count(DISTINCT place + step) AS n FROM twice, range(3) AS steps(step) GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
    FROM split LEFT JOIN repeats USING (row_no)
"""

#: Requires a ``held_out`` column in ``documents``.
UNIGRAM_SCORES_SQL = r"""
    WITH split AS (
        SELECT row_number() OVER () AS row_no, doc_id, held_out, list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'), ' ') AS tokens
        FROM documents),
    tokens AS (SELECT row_no, doc_id, held_out, unnest(tokens) AS token FROM split),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY row_no, doc_id, n
"""

IMPORTANCE_RANKS_SQL = r"""
    WITH split AS (
        SELECT row_number() OVER () AS row_no, doc_id, is_target, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)),
    features AS (SELECT row_no, is_target, unnest(words) AS word FROM split),
    spelled AS (SELECT DISTINCT word, encode(word)::BIT AS bits FROM features),
    buckets AS (
        SELECT word, xor(4294967295, list_reduce(
            list_transform(range(bit_length(bits)), lambda n: get_bit(bits, xor(n, 7)::INTEGER)::BIGINT),
            lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295)) % 10000 AS bucket
        FROM spelled),
    counts AS (
        SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
        FROM features JOIN buckets USING (word) GROUP BY bucket),
    gains AS (
        SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
        FROM counts),
    weights AS (
        SELECT row_no, floor(sum(gain) / count(*))::BIGINT AS mean
        FROM features JOIN buckets USING (word) JOIN gains USING (bucket) GROUP BY row_no),
    scored AS (
        SELECT doc_id, len(words) AS n_features, coalesce(mean, 0) AS weight, coalesce(mean, 0) + floor(-1000 * ln(-ln(
            (('0x' || sha256(concat('2024:', doc_id))[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
        FROM split LEFT JOIN weights USING (row_no) WHERE NOT is_target),
    placed AS (
        SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id NULLS LAST) AS place,
            count_if(n_features >= 20) OVER () // 10 AS n_drawn
        FROM scored)
    SELECT doc_id, n_features, weight, score, if(place <= n_drawn, place, NULL) AS rank FROM placed
"""


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents; the rest are ``held_out``."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    return identify_language(
        docs,
        learn_profiles(docs.where(~F.col("held_out"))),
        keep=["doc_id", "held_out"],
    )


def digest_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), keep=["doc_id"], round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``kept`` flag after line cleaning, with the underlying quality metrics."""
    return clean_lines(read_table(spark, data_dir, "documents"), keep=["doc_id"]).drop(
        "clean_text"
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, which also apply to aliases of blocked URLs."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(
        pages.select("page_id", "url"),
        build_rule_table(spark, URL_RULES),
        extract_page_links(pages),
    ).drop("url")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report how much was removed from each document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``SOURCE_MIX`` samples from each document, with its source's size and target."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityJoinSpec(threshold=0.9),
        shingle_words=3,
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability using a model trained on 90% of the documents; the rest are ``held_out``."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 10, 0)
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    scores = score_texts(docs, model, keep=["doc_id", "held_out"])
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity using a model trained on 75% of the documents; the rest are ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scores = score_toxicity(docs, model, keep=["doc_id"])
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight with ``benchmark`` as the target, and a ``rank`` for the sampled 10%."""
    docs = read_table(spark, data_dir, "documents")
    target = read_table(spark, data_dir, "benchmark")
    return rank_by_importance(docs, target, RESAMPLING).drop("document_key")


def place_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with the CRC-32 of its token IDs."""
    pieces = split_into_pieces(read_table(spark, data_dir, "documents"), PACKING)
    checksummed_pieces = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return place_pieces(
        checksummed_pieces, PACKING, order=["doc_id", "start", "ids_crc32"]
    )


def audit_documents(docs: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` by language and verify each Merkle proof for ``found_leaf``, a copy's leaf hash."""
    manifest = build_manifest(docs, MANIFEST_FIELDS, keep=["found_leaf"])
    return verify_proofs(build_proofs(manifest), manifest.root, "found_leaf").select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest().alias("proof_sha256"),
        "folded_root",
        "verified",
    )
