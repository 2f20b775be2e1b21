"""Small test corpora and reference implementations. All texts are synthetic; generated ones use random syllables."""

import random
import re
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Null, empty, whitespace-only and one-word texts, non-Latin scripts, a very long word and text, a null ID and duplicate rows.
EDGE_CASE_ROWS = [
    (9001, None, None, None, None),
    (9002, "", "en", "a", 0),
    (9003, " \t\r\n\x0b\x0c", "en", "a", 6),
    (9004, "Word", None, "b", 4),
    (9005, "日本語のテキスト 🙂\u00a0É\x00 \u2028 ▁x", "ja", None, 17),
    (9006, "ab" * 30_000, "en", "b", 60_000),
    (9007, " ".join(f"w{n % 9973}x{n % 7}" for n in range(60_000)), "en", "a", None),
    (None, "a row without an id", "en", "a", 19),
    (9008, "the very same row twice", "en", "b", 23),
    (9008, "the very same row twice", "en", "b", 23),
    (9008, "the same id with another text", "en", "b", 29),
]


def generate_text(
    seed,
    n_words,
    syllables=("th", "an", "er", "on", "ing", "ou", "st", "ble", "re", "ha"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def edited(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def documents(spark, rows):
    """Create a DataFrame from tuples matching ``SCHEMA``, or from strings, which get their index as ``doc_id``."""
    full_rows = [
        row if isinstance(row, tuple) else (index, row, "en", "a", len(row))
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(full_rows, SCHEMA).coalesce(3)


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = (
        "key",
        "node",
        "rank",
        "row",
        "score",
        "size",
        "kept",
        "ids",
        "spans",
        "n_removed_words",
        "position",
        "a.b",
    )
    return docs.select("*", *(F.lit("mine").alias(name) for name in names))


def words_of(text, lower=True):
    return WORD.findall((text or "").encode().lower().decode() if lower else text or "")


def reference_shingles(text, width):
    words = words_of(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        if words
        else set()
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_mix(value):
    """Apply the SplitMix64 finaliser to a Python integer."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_combine(first, second):
    return reference_mix((first * 0x9E3779B97F4A7C15 + second) % 2**64)


def reference_hash(data):
    """Compute the 64-bit hash that the operators use to identify a byte string."""
    first, *rest = (
        int.from_bytes(data[offset : offset + 8], "little")
        for offset in range(0, len(data) or 1, 8)
    )
    return reference_combine(
        len(data),
        reference_mix(first)
        + sum(reference_combine(*part) for part in enumerate(rest, start=1)),
    )


def sha256_hex(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row):
    fields = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256_hex(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def reference_proofs(rows, arity=2):
    """Yield each document with its leaf hash, subroot, root and Merkle proof (left and right siblings per level)."""

    def build_tree(nodes):
        indices, proofs = list(range(len(nodes))), [[] for _ in nodes]
        while len(nodes) > 1:
            for proof, index in zip(proofs, indices):
                start = index - index % arity
                proof.append(
                    (
                        "".join(nodes[start:index]),
                        "".join(nodes[index + 1 : start + arity]),
                    )
                )
            nodes, indices = [
                sha256_hex(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)
            ], [n // arity for n in indices]
        return nodes[0], proofs

    def sort_key(row):
        return (
            row["lang"] is not None,
            (row["lang"] or "").encode(),
            row["doc_id"] is None,
            row["doc_id"],
            reference_leaf_hash(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row["lang"])
    ]
    subtrees = [
        build_tree([reference_leaf_hash(row) for row in group]) for group in groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees])
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, reference_leaf_hash(row), subroot, root, leaf_proof + subroot_proof)
            for row, leaf_proof in zip(group, leaf_proofs)
        )
