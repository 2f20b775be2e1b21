"""Fit message bodies to a queue's size limit using payload pointers (claim checks), chunking or packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.bodies import to_json_body
from queuecast.functions.messages import build_attribute_map, body_bytes
from queuecast.functions.text import pack_lines, chunk_text, text_lines
from queuecast.operators.joins import salted_lookup_join
from queuecast.sink.messages import ATTRIBUTES, BODY
from queuecast.storage.tables import CommitTable

# Marks a message whose body is a pointer. The body alone is ambiguous, since ordinary text may look like one.
POINTER_ATTRIBUTE = "payload_pointer"


class PayloadStore:
    """A table of oversized message bodies, deduplicated and keyed by SHA-256 digest."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = CommitTable(spark, path, "digest string, payload string")

    def check_in(self, rows: DataFrame, max_bytes: int) -> DataFrame:
        """Eagerly store bodies larger than ``max_bytes`` and return ``rows`` with pointers in their place.

        A pointer is ``{"payload":"<digest>","bytes":<size>}``, marked by ``POINTER_ATTRIBUTE``.
        """
        is_oversized = body_bytes() > max_bytes
        digest = F.sha2(BODY, 256)
        oversized = rows.where(is_oversized).select(
            digest.alias("digest"), F.col(BODY).alias("payload")
        )
        self._table.commit(
            oversized.dropDuplicates(["digest"]).join(
                self.payloads(), "digest", "left_anti"
            )
        )

        pointer = to_json_body(
            F.struct(digest.alias("payload"), body_bytes().alias("bytes"))
        )
        attributes = (
            F.col(ATTRIBUTES)
            if ATTRIBUTES in rows.columns
            else F.create_map().cast("map<string,string>")
        )
        pointer_attributes = F.map_concat(
            attributes, build_attribute_map(**{POINTER_ATTRIBUTE: F.lit("sha256")})
        )
        return rows.withColumns(
            {
                BODY: F.when(is_oversized, pointer).otherwise(F.col(BODY)),
                ATTRIBUTES: F.when(is_oversized, pointer_attributes).otherwise(
                    attributes
                ),
            }
        )

    def resolve(self, messages: DataFrame) -> DataFrame:
        """Resolve pointers on the consumer side, adding ``by_pointer`` and the original body as ``payload``."""
        flagged = messages.withColumn(
            "by_pointer", F.map_contains_key(ATTRIBUTES, POINTER_ATTRIBUTE)
        )
        pointers = flagged.where("by_pointer").withColumn(
            "digest", F.get_json_object(BODY, "$.payload")
        )
        # Payloads compress so well that file size is not a reliable estimate of broadcast size.
        resolved = salted_lookup_join(pointers, self.payloads(), ["digest"]).drop(
            "digest"
        )
        return (
            flagged.where(~F.col("by_pointer"))
            .withColumn("payload", F.col(BODY))
            .unionByName(resolved)
        )

    def payloads(self) -> DataFrame:
        return self._table.read().select("digest", "payload")


def chunk_messages(rows: DataFrame, id_column: str, max_bytes: int) -> DataFrame:
    """Split each body into one message per chunk, with attributes ``<id_column>``, ``chunk_no`` and ``chunk_count``."""
    chunked = rows.select(id_column, chunk_text(F.col(BODY), max_bytes).alias("chunks"))
    exploded = chunked.select(
        id_column, F.size("chunks").alias("chunk_count"), "chunks"
    ).select(id_column, "chunk_count", F.posexplode("chunks").alias("chunk_no", BODY))
    attributes = build_attribute_map(
        **{id_column: id_column}, chunk_no="chunk_no", chunk_count="chunk_count"
    )
    return exploded.select(BODY, attributes.alias(ATTRIBUTES))


def reassemble_chunks(messages: DataFrame, id_column: str) -> DataFrame:
    """Reassemble chunks on the consumer side into ``<id_column>`` and ``value``, which is null if any are missing.

    Chunks may arrive out of order or more than once. Each aggregation group holds only one original body.
    """
    attributes = F.col(ATTRIBUTES)
    chunks = messages.select(
        attributes[id_column].alias(id_column),
        attributes["chunk_count"].cast("int").alias("chunk_count"),
        F.struct(attributes["chunk_no"].cast("int").alias("chunk_no"), BODY).alias(
            "piece"
        ),
    )
    grouped = chunks.groupBy(id_column, "chunk_count").agg(
        F.sort_array(F.collect_set("piece")).alias("pieces")
    )
    full_body = F.when(
        F.size("pieces") == F.col("chunk_count"), F.array_join(f"pieces.{BODY}", "")
    )
    return grouped.select(id_column, full_body.alias(BODY))


def pack_files(
    files: DataFrame, id_column: str, text_column: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Pack each file's lines, in order and joined by LF, into as few messages as ``max_bytes`` allows.

    Returns:
        The messages, with the attributes ``<id_column>`` and ``message_no``, and the lines that are too
        long for any message (``<id_column>``, ``line_no``, ``line``).
    """
    lines = text_lines(F.col(text_column))
    packed = files.select(
        id_column, F.posexplode(pack_lines(lines, max_bytes)).alias("message_no", BODY)
    )
    messages = packed.select(
        BODY,
        build_attribute_map(**{id_column: id_column}, message_no="message_no").alias(
            ATTRIBUTES
        ),
    )
    numbered_lines = files.where(body_bytes(text_column) > max_bytes).select(
        id_column, F.posexplode(lines).alias("line_no", "line")
    )
    return messages, numbered_lines.where(body_bytes("line") > max_bytes)
