"""Test line splitting, chunking, line packing and payload pointers against plain Python references."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from queuecast import publish
from queuecast.functions.text import pack_lines, chunk_text, text_lines
from queuecast.jobs.limits import publish_large_in_chunks, publish_packed_lines
from queuecast.operators.oversize import (
    PayloadStore,
    chunk_messages,
    reassemble_chunks,
    pack_files,
)
from queuecast.rehearsal.queue import attribute_values
from queuecast.sources.text import read_lines
from tests.support import collect_row_counts, read_table_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Generate random text from characters that exercise line and byte boundary edge cases.
ALPHABET = [
    "a",
    " ",
    "\n",
    "\n",
    "\r",
    "é",
    "\N{COMBINING ACUTE ACCENT}",
    "€",
    "🚚",
    BOM,
    "\x85",
    "\N{LINE SEPARATOR}",
    "\x00",
]
RNG = random.Random(5)
TEXTS = ["", *("".join(RNG.choices(ALPHABET, k=RNG.randrange(25))) for _ in range(400))]


def split_lines(text):
    lines = re.split("\r\n|\r|\n", text.removeprefix(BOM))
    return lines if lines[-1] else lines[:-1]


def split_into_chunks(text, max_bytes):
    chunks, chunk_bytes = [""], 0
    for character in text:
        chunk_bytes += len(character.encode())
        if chunk_bytes > max_bytes:
            chunks.append("")
            chunk_bytes = len(character.encode())
        chunks[-1] += character
    return chunks


def packs_of(lines, max_bytes):
    bodies = []
    for line in (line for line in lines if len(line.encode()) <= max_bytes):
        if bodies and len(f"{bodies[-1]}\n{line}".encode()) <= max_bytes:
            bodies[-1] += f"\n{line}"
        else:
            bodies.append(line)
    return bodies


def apply(spark, column_fn):
    texts_df = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    return dict(texts_df.select("text", column_fn(F.col("text"))).collect())


def received(queue):
    return queue.messages().select(
        F.col("body").alias("value"), attribute_values().alias("msg_attributes")
    )


def test_text_lines_matches_reference(spark):
    assert apply(spark, text_lines) == {text: split_lines(text) for text in TEXTS}


def test_read_lines_matches_reference(spark, tmp_path):
    texts = [*TEXTS[:25], BOM, BOM + "\n", BOM + BOM + "x"]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.txt").write_bytes(text.encode())
    assert collect_row_counts(read_lines(spark, str(tmp_path))) == Counter(
        (line,) for text in texts for line in split_lines(text)
    )


@pytest.mark.parametrize("limit", [4, 5, 11])
def test_chunk_text_matches_reference(spark, limit):
    assert apply(spark, lambda text: chunk_text(text, limit)) == {
        text: split_into_chunks(text, limit) for text in TEXTS
    }


def test_chunk_text_rejects_limit_below_max_utf8_character_size(spark):
    with pytest.raises(ValueError):
        chunk_text(F.col("text"), 3)


@pytest.mark.parametrize("limit", [1, 6, 15])
def test_pack_lines_matches_reference(spark, limit):
    packed = apply(spark, lambda text: pack_lines(text_lines(text), limit))
    assert packed == {text: packs_of(split_lines(text), limit) for text in TEXTS}


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_chunking_job_matches_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    bodies = {
        row["msg_id"]: row["value"]
        for row in read_table_rows(input_dir, "outbox")
        if row["value"] is not None
    }
    chunks_by_id = {
        msg_id: split_into_chunks(body, 1024) for msg_id, body in bodies.items()
    }
    expected = Counter(
        (msg_id, index, len(chunks), chunk)
        for msg_id, chunks in chunks_by_id.items()
        for index, chunk in enumerate(chunks)
    )
    assert collect_row_counts(publish_large_in_chunks(spark, input_dir)) == expected


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_packing_job_matches_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = Counter(
        (file["file_id"], index, body.count("\n") + 1, body)
        for file in read_table_rows(input_dir, "text_files")
        for index, body in enumerate(packs_of(split_lines(file["file_text"]), 1024))
    )
    assert collect_row_counts(publish_packed_lines(spark, input_dir)) == expected


def test_pack_files_returns_oversized_lines(spark):
    files_df = spark.createDataFrame(
        [(1, "ab\nééé\nc"), (2, "abc")], "id int, text string"
    )
    assert collect_row_counts(pack_files(files_df, "id", "text", 4)[1]) == {
        (1, 1, "ééé"): 1
    }


def test_reassemble_chunks_deduplicates_and_returns_null_for_incomplete_messages(
    spark, queue
):
    texts = ["0123456789", *TEXTS[:60]]
    chunks_df = chunk_messages(
        spark.createDataFrame(list(enumerate(texts)), "id int, value string"), "id", 5
    )
    publish(chunks_df.unionByName(chunks_df), queue.options())
    reassembled_df = reassemble_chunks(
        received(queue).where(F.col("value") != "56789"), "id"
    )
    assert dict(reassembled_df.collect()) == {
        str(n): text for n, text in enumerate(texts)
    } | {"0": None}


def test_payloads_are_stored_once_and_pointers_resolve(spark, queue, tmp_path):
    pointer_like_body = '{"payload":"' + "0" * 64 + '","bytes":5}'
    bodies = ["small", "é" * 50, "é" * 51, "é" * 51, "x" * 101, pointer_like_body]
    df = spark.createDataFrame(
        [(body, {"k": "v"}) for body in bodies],
        "value string, msg_attributes map<string,string>",
    )
    store = PayloadStore(spark, str(tmp_path))
    for _ in range(2):
        publish(store.check_in(df, max_bytes=100), queue.options())
    assert collect_row_counts(store.payloads().select("payload")) == {
        ("é" * 51,): 1,
        ("x" * 101,): 1,
    }
    resolved_df = store.resolve(received(queue)).select(
        "payload", "by_pointer", F.col("msg_attributes")["k"]
    )
    assert collect_row_counts(resolved_df) == Counter(
        (body, len(body.encode()) > 100, "v") for body in bodies * 2
    )
