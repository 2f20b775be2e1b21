"""Call log for a simulated run: one Parquet file per task, with a row per queue lookup and per submitted entry."""

from __future__ import annotations

from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext

from queuecast.sink.messages import Entry
from queuecast.storage.folders import get_arrow_filesystem

_CALLER_SCHEMA = pa.schema(
    {
        "sender": pa.map_(pa.string(), pa.string()),
        "attempt": pa.int32(),
        "client_region": pa.string(),
        "client_endpoint": pa.string(),
        "lookup_owner": pa.string(),
        "queue_name": pa.string(),
        "region_name": pa.string(),
        "owner_account": pa.string(),
        "queue_id": pa.int64(),
    }
)
_ATTRIBUTE_STRUCT = pa.struct({"data_type": pa.string(), "string_value": pa.string()})
SCHEMA = pa.schema(
    [
        *_CALLER_SCHEMA,
        ("stage_id", pa.int32()),
        ("partition_id", pa.int32()),
        ("received_ns", pa.int64()),
        ("is_lookup", pa.bool_()),
        ("request_no", pa.int64()),
        ("pos", pa.int32()),
        ("entry_id", pa.string()),
        ("body", pa.string()),
        ("body_bytes", pa.int64()),
        ("attributes", pa.map_(pa.string(), _ATTRIBUTE_STRUCT)),
        ("group_id", pa.string()),
        ("dedup_id", pa.string()),
        ("accepted", pa.bool_()),
        ("error_code", pa.string()),
    ]
)

_ENTRY_STRUCT = pa.struct(
    {
        "Id": pa.string(),
        "MessageBody": pa.string(),
        "MessageAttributes": pa.map_(
            pa.string(),
            pa.struct({"DataType": pa.string(), "StringValue": pa.string()}),
        ),
        "MessageGroupId": pa.string(),
        "MessageDeduplicationId": pa.string(),
    }
)
_BUFFER_ROWS = 20_000
_BUFFER_CHARACTERS = 32 << 20
_LOOKUP_ROW: Entry = {}
_NO_REQUEST = -1


class Journal:
    """Buffers a task's calls and commits them as a single file when the task ends.

    When Spark retries a task, for example after executor loss, the new file overwrites the old one,
    so cluster failures do not affect the result of a simulated run. With ``every_task_attempt``, files
    from all attempts are retained, showing the duplicates that a live queue would receive.
    """

    def __init__(self, folder_uri: str, every_task_attempt: bool):
        task_context = TaskContext.get()
        self._stage_id = task_context.stageId()
        self._partition_id = task_context.partitionId()
        self._files, folder = get_arrow_filesystem(folder_uri)
        task_name = f"{self._stage_id}-{self._partition_id}"
        attempt_name = f"{task_name}-{task_context.taskAttemptId()}"
        self._hidden_path = f"{folder}/.{attempt_name}.parquet"
        self._path = (
            f"{folder}/{attempt_name if every_task_attempt else task_name}.parquet"
        )
        self._writer: pq.ParquetWriter | None = None
        self._clear()

    def add_lookup(self, caller: dict[str, Any], received_ns: int) -> None:
        self._add(caller, received_ns, _NO_REQUEST, [_LOOKUP_ROW], [None])

    def add_request(
        self,
        caller: dict[str, Any],
        received_ns: int,
        request_no: int,
        entries: list[Entry],
        error_codes: list[str | None],
    ) -> None:
        self._characters += sum([len(entry["MessageBody"]) for entry in entries])
        self._add(caller, received_ns, request_no, entries, error_codes)

    def close(self) -> None:
        self._flush()
        if self._writer:
            self._writer.close()
            self._files.move(self._hidden_path, self._path)

    def _add(
        self,
        caller: dict[str, Any],
        received_ns: int,
        request_no: int,
        entries: list[Entry],
        error_codes: list[str | None],
    ) -> None:
        if not self._callers or self._callers[-1] is not caller:
            self._callers.append(caller)
        self._calls.append(
            (len(self._callers) - 1, received_ns, request_no, len(entries))
        )
        self._entries += entries
        self._codes += error_codes
        if len(self._entries) >= _BUFFER_ROWS or self._characters >= _BUFFER_CHARACTERS:
            self._flush()

    def _clear(self) -> None:
        self._callers: list[dict[str, Any]] = []
        self._calls: list[tuple[int, int, int, int]] = []
        self._entries: list[Entry] = []
        self._codes: list[str | None] = []
        self._characters = 0

    def _flush(self) -> None:
        if not self._calls:
            return
        if self._writer is None:
            self._writer = pq.ParquetWriter(
                self._hidden_path,
                SCHEMA,
                filesystem=self._files,
                write_statistics=False,
            )
        self._writer.write_table(
            pa.table(self._call_columns() | self._entry_columns(), schema=SCHEMA)
        )
        self._clear()

    def _call_columns(self) -> dict[str, Any]:
        calls = np.array(self._calls, np.int64)
        entry_counts = calls[:, 3]
        caller_indices, received_ns, request_no, _ = np.repeat(
            calls, entry_counts, axis=0
        ).T
        is_lookup = request_no == _NO_REQUEST
        positions = np.arange(len(request_no)) - np.repeat(
            np.cumsum(entry_counts) - entry_counts, entry_counts
        )
        callers = pa.Table.from_pylist(self._callers, _CALLER_SCHEMA).take(
            caller_indices
        )
        error_codes = pa.array(self._codes, pa.string())
        return dict(zip(callers.column_names, callers.columns)) | {
            "stage_id": np.full(len(request_no), self._stage_id, np.int32),
            "partition_id": np.full(len(request_no), self._partition_id, np.int32),
            "received_ns": received_ns,
            "is_lookup": is_lookup,
            "request_no": pa.array(request_no, mask=is_lookup),
            "pos": pa.array(positions.astype(np.int32), mask=is_lookup),
            "accepted": pc.and_(error_codes.is_null(), pa.array(~is_lookup)),
            "error_code": error_codes,
        }

    def _entry_columns(self) -> dict[str, Any]:
        entry_ids, bodies, attributes, group_ids, dedup_ids = pa.array(
            self._entries, _ENTRY_STRUCT
        ).flatten()
        attribute_values = pa.StructArray.from_arrays(
            attributes.items.flatten(), fields=_ATTRIBUTE_STRUCT
        )
        return {
            "entry_id": entry_ids,
            "body": bodies,
            "body_bytes": pc.binary_length(bodies).cast(pa.int64()),
            "attributes": pa.MapArray.from_arrays(
                attributes.offsets, attributes.keys, attribute_values
            ),
            "group_id": group_ids,
            "dedup_id": dedup_ids,
        }
