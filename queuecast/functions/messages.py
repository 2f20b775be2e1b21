"""Column expressions for message sizes, ids, attributes and validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuecast.sink.messages import ATTRIBUTE_TYPE, ATTRIBUTES, BODY

# Limits of the hosted queue service.
MAX_BATCH_SIZE = 10
MAX_REQUEST_BYTES = 262_144
MAX_ATTRIBUTES = 10
FIFO_SUFFIX = ".fifo"
ALLOWED_CHARACTERS = r"\x20-\x{10FFFF}\t\n\r"


def body_bytes(body: Column | str = BODY) -> Column:
    """Return the size of a string in UTF-8 bytes."""
    return F.octet_length(body).cast("long")


def message_size_bytes(
    body: Column | str = BODY, attributes: Column | str = ATTRIBUTES
) -> Column:
    """Return the message size as the service measures it: the body plus each attribute's name, data type and value.

    A null map and null attribute values count as zero bytes.
    """
    names = F.map_keys(attributes)
    values = F.map_values(attributes)
    type_bytes = F.coalesce(F.array_size(names), F.lit(0)) * len(ATTRIBUTE_TYPE)
    return body_bytes(body) + body_bytes(F.concat_ws("", names, values)) + type_bytes


def has_null_value(attributes: Column | str = ATTRIBUTES) -> Column:
    """Check whether a map contains a null value. Returns null for a null map."""
    # Nulls sort first. ``exists`` is equivalent, but disables whole-stage codegen for the enclosing filter.
    values = F.map_values(attributes)
    return F.when(F.array_size(values) > 0, F.isnull(F.sort_array(values)[0])).when(
        F.array_size(values) == 0, False
    )


def has_invalid_character(body: Column | str = BODY) -> Column:
    """Check whether a string contains a control character other than tab, LF or CR."""
    # A single anchored match is twice as fast as searching for an invalid character.
    return ~F.regexp_like(body, F.lit(rf"\A[{ALLOWED_CHARACTERS}]*+\z"))


def is_fifo(queue_name: Column | str = "queue_name") -> Column:
    return F.endswith(queue_name, F.lit(FIFO_SUFFIX))


def is_non_empty(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return F.isnotnull(text) & (F.octet_length(text) > 0)


def first_matching_check(
    checks: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first check that evaluates to true, or ``default`` if none does."""
    matches = [F.when(condition, name) for name, condition in checks.items()]
    return F.coalesce(*matches, F.lit(default).cast("string"))


def stable_dedup_id(*key_columns: Column | str) -> Column:
    """Build a deterministic deduplication id from the message key, so it is stable across retries and reruns.

    The id is the hex SHA-256 of the non-null ``key_columns``, cast to strings and joined with colons.
    """
    return F.sha2(
        F.concat_ws(
            ":", *(_to_column(column).cast("string") for column in key_columns)
        ),
        256,
    )


def build_attribute_map(**values: Column | str) -> Column:
    """Build an attribute map from columns of any primitive type, casting the values to strings."""
    pairs = (
        (F.lit(name), _to_column(value).cast("string"))
        for name, value in values.items()
    )
    return F.create_map(*(part for pair in pairs for part in pair))


def format_attributes(attributes: Column | str) -> Column:
    """Format attributes as ``name=value;name=value`` for display and comparison, sorted by name in code point order."""
    entries = F.sort_array(F.map_entries(attributes))
    return F.array_join(
        F.transform(
            entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
        ),
        ";",
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
