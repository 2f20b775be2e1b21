"""Validate message columns and convert Arrow rows to batch request entries."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql.types import DataType, IntegralType, MapType, StringType, StructType

from queuecast.sink.errors import NullInMessage, WriteRefused
from queuecast.sink.options import QueueOptions

# Message column names. Matching is exact and case-sensitive.
BODY = "value"
ATTRIBUTES = "msg_attributes"
GROUP = "group_id"

ATTRIBUTE_TYPE = "String"
ATTRIBUTE_VALUE = "attribute_value"
LABEL_SEPARATOR = "_"

# One entry of a batch request, in the format expected by the SDK.
Entry = dict[str, Any]


@dataclass(frozen=True)
class MessageColumns:
    """Maps message fields to input column names; None means the field has no column."""

    body: str = BODY
    attributes: str | None = None
    group: str | None = None
    optional_group: str | None = None
    dedup_id: str | None = None
    label: str | None = None
    queue_name: str | None = None

    @classmethod
    def bind(cls, schema: StructType, options: QueueOptions) -> MessageColumns:
        """Resolve the message columns in ``schema``; raise ``WriteRefused`` if one is missing or has the wrong type."""
        columns = cls(
            attributes=ATTRIBUTES if ATTRIBUTES in schema.names else None,
            group=(
                GROUP
                if GROUP in schema.names and not options.optional_group_column
                else None
            ),
            optional_group=options.optional_group_column,
            dedup_id=options.dedup_id_column,
            label=options.label_column,
            queue_name=options.queue_name_column,
        )
        for name in columns.names:
            if schema.names.count(name) != 1:
                raise WriteRefused(
                    f"Exactly one column must be named {name}; found {schema.names}"
                )
            _check_type(columns, name, schema[name].dataType)
        if options.requests_in_flight > 1 and (
            group_col := columns.group or columns.optional_group
        ):
            raise WriteRefused(
                f"Option requestsInFlight must be 1 to keep the order within each {group_col}"
            )
        return columns

    @property
    def names(self) -> list[str]:
        return list(dict.fromkeys(name for name in astuple(self) if name))

    def entries(self, batch: pa.RecordBatch) -> list[Entry | NullInMessage]:
        """Build one entry per row. A null required field yields an error for the sender to raise at that row."""
        ids = random_ids(batch.num_rows)
        if self.label:
            labels = to_string_list(batch.column(self.label).cast(pa.string()))
            ids = [
                i if label is None else i + LABEL_SEPARATOR + label
                for i, label in zip(ids, labels)
            ]
        entries = [
            {"Id": i, "MessageBody": body}
            for i, body in zip(ids, to_string_list(batch.column(self.body)))
        ]
        if self.attributes:
            _add_attributes(entries, batch.column(self.attributes))
        if group_col := self.group or self.optional_group:
            _add_field(entries, "MessageGroupId", batch.column(group_col))
        if self.dedup_id:
            _add_field(entries, "MessageDeduplicationId", batch.column(self.dedup_id))
        for row_idx, field in self._null_parts(batch).items():
            entries[row_idx] = NullInMessage(
                field, batch.column(self.label)[row_idx].as_py() if self.label else None
            )
        return entries

    def _null_parts(self, batch: pa.RecordBatch) -> dict[int, str]:
        """Map the index of each invalid row to its first null required field.

        A message with a null optional group targets a standard queue, so its deduplication id may also be null.
        """

        def find_nulls(column: str | None) -> np.ndarray:
            return (
                _null_positions(batch.column(column))
                if column
                else np.empty(0, np.int64)
            )

        nulls_by_field = (
            (self.attributes, find_nulls(self.attributes)),
            (self.body, find_nulls(self.body)),
            (
                ATTRIBUTE_VALUE,
                (
                    _rows_with_null_value(batch.column(self.attributes))
                    if self.attributes
                    else []
                ),
            ),
            (self.group, find_nulls(self.group)),
            (
                self.dedup_id,
                np.setdiff1d(
                    find_nulls(self.dedup_id),
                    find_nulls(self.optional_group),
                    assume_unique=True,
                ),
            ),
            (self.queue_name, find_nulls(self.queue_name)),
        )
        return {
            int(row_idx): field
            for field, row_indices in reversed(nulls_by_field)
            for row_idx in row_indices
        }


def to_string_list(strings: pa.Array) -> list[str | None]:
    """Convert an Arrow string array to a list; several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def random_ids(count: int) -> list[str]:
    """Generate canonical UUID4 strings in one vectorised batch."""
    uuid_bytes = (
        np.frombuffer(os.urandom(16 * count), np.uint8).reshape(count, 16).copy()
    )
    uuid_bytes[:, 6] = uuid_bytes[:, 6] & 0x0F | 0x40
    uuid_bytes[:, 8] = uuid_bytes[:, 8] & 0x3F | 0x80
    hex_digits = np.frombuffer(uuid_bytes.tobytes().hex().encode(), "S1").reshape(
        count, 32
    )
    return (
        np.insert(hex_digits, [8, 12, 16, 20], b"-", axis=1)
        .ravel()
        .view("S36")
        .astype(str)
        .tolist()
    )


def text_bytes(text: str) -> int:
    return len(text) if text.isascii() else len(text.encode())


def entry_bytes(entry: Entry) -> int:
    """Return the size in bytes as SQS counts it: the body plus each attribute's name, data type and value."""
    size = text_bytes(entry["MessageBody"])
    for name, attribute in entry.get("MessageAttributes", {}).items():
        size += (
            text_bytes(name)
            + len(attribute["DataType"])
            + text_bytes(attribute["StringValue"])
        )
    return size


def _check_type(columns: MessageColumns, name: str, data_type: DataType) -> None:
    if name == columns.attributes:
        expected = "map<string,string>"
        is_valid = (
            isinstance(data_type, MapType)
            and _is_string_type(data_type.keyType)
            and _is_string_type(data_type.valueType)
        )
    elif name == columns.label:
        expected = "an integer"
        is_valid = isinstance(data_type, IntegralType)
    else:
        expected = "string"
        is_valid = _is_string_type(data_type)
    if not is_valid:
        raise WriteRefused(
            f"Column {name} must be {expected}, not {data_type.simpleString()}"
        )


def _is_string_type(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def _add_field(entries: list[Entry], field: str, values: pa.Array) -> None:
    for entry, value in zip(entries, to_string_list(values)):
        if value is not None:
            entry[field] = value


def _add_attributes(entries: list[Entry], maps: pa.MapArray) -> None:
    names = _map_distinct_strings(maps.keys, str)
    values = _map_distinct_strings(
        maps.items, lambda value: {"DataType": ATTRIBUTE_TYPE, "StringValue": value}
    )
    offsets = maps.offsets.to_numpy()
    pairs = islice(zip(names, values), offsets[0], None)
    for entry, num_attributes in zip(entries, np.diff(offsets).tolist()):
        if num_attributes:
            entry["MessageAttributes"] = dict(islice(pairs, num_attributes))


def _map_distinct_strings(
    strings: pa.Array, convert: Callable[[str], Any]
) -> Iterator[Any]:
    """Map ``convert`` over the strings. Attributes often repeat, so equal strings share one result."""
    encoded = strings.dictionary_encode(null_encoding="encode")
    converted = [convert(value) for value in to_string_list(encoded.dictionary)]
    return map(converted.__getitem__, encoded.indices.to_numpy().tolist())


def _null_positions(values: pa.Array) -> np.ndarray:
    if not values.null_count:
        return np.empty(0, np.int64)
    return np.flatnonzero(values.is_null().to_numpy(zero_copy_only=False))


def _rows_with_null_value(maps: pa.MapArray) -> list[int]:
    row_indices = (
        np.searchsorted(
            maps.offsets.to_numpy(), _null_positions(maps.items), side="right"
        )
        - 1
    )
    return row_indices[(row_indices >= 0) & (row_indices < len(maps))].tolist()
