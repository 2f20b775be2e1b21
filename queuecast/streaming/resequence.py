"""Publish an unordered change stream to a FIFO queue in revision order, buffering out-of-order revisions.

Each record's cursor and buffered revisions are kept in Spark's RocksDB state store. A batch looks up only the records it
contains, and only the pages it updates or emits from, so its cost is independent of the total state size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.streaming.stateful_processor import TimerValues

from queuecast.functions.bodies import row_to_json_body
from queuecast.functions.messages import stable_dedup_id
from queuecast.operators.publish import publish_in_order
from queuecast.session import register
from queuecast.sink.messages import BODY, GROUP
from queuecast.sink.options import QueueOptions
from queuecast.storage.folders import glob_exists, passing_stages, stage

_CHANGE_KEY = ["record_id", "revision"]
_RENDERED_SCHEMA = f"record_id long, revision int, {BODY} string"
_PAGE_SCHEMA = f"revision array<int>, {BODY} array<string>"
#: Maximum revisions per state value. Larger buffers are split into pages that each span this many consecutive revisions.
_REVISIONS_PER_PAGE = 64
#: Maximum number of changes a task processes at a time for one record.
_CHUNK_ROWS = 10_000


class Resequencer:
    """Emits each record's revisions once each, in order from 1, using the record ID as the message group.

    A revision is buffered across batches and restarts until all earlier ones are emitted. Revisions below 1 are never sent.
    A replayed batch resends the same messages with the same deduplication IDs. Start the stream with ``streaming.runs``,
    which configures the state store; Spark requires the ``protobuf`` package to access it from Python.
    """

    def __init__(self, spark: SparkSession, checkpoint_path: str):
        self._spark = spark
        self._checkpoint = checkpoint_path

    def writer(self, changes_df: DataFrame, options: QueueOptions) -> DataStreamWriter:
        """Return a stream writer that sends the rows of ``changes_df`` as JSON message bodies."""
        register(changes_df.sparkSession)
        by_record = changes_df.select(
            *_CHANGE_KEY, row_to_json_body(changes_df).alias(BODY)
        ).groupBy("record_id")
        released_df = by_record.transformWithState(
            _RecordSequence(), _RENDERED_SCHEMA, outputMode="Append", timeMode="None"
        )
        writer = released_df.writeStream.foreachBatch(
            lambda batch_df, _: _send(batch_df, options)
        )
        return writer.option("checkpointLocation", self._checkpoint)

    def held(self) -> DataFrame:
        """Return the revisions that were still buffered at the end of the last batch."""
        if not glob_exists(self._spark, f"{self._checkpoint}/commits/[0-9]*"):
            return self._spark.createDataFrame([], _RENDERED_SCHEMA)
        inline_df = self._state("progress").select(
            "key.*", "value.revision", f"value.{BODY}"
        )
        paged_df = self._state("held").select("key.*", "user_map_value.*")
        return inline_df.unionByName(paged_df).select(
            "record_id", F.inline(F.arrays_zip("revision", BODY))
        )

    def _state(self, state_name: str) -> DataFrame:
        return (
            self._spark.read.format("statestore")
            .option("stateVarName", state_name)
            .load(self._checkpoint)
        )


@passing_stages()
def _send(released: DataFrame, options: QueueOptions) -> None:
    fifo_columns = {
        GROUP: F.col("record_id").cast("string"),
        "dedup_id": stable_dedup_id(*_CHANGE_KEY),
    }
    publish_in_order(
        stage(released).withColumns(fifo_columns),
        replace(options, dedup_id_column="dedup_id"),
        ["revision"],
    )


class _RecordSequence(StatefulProcessor):
    """Resequences one record's revisions. Memory use is bounded by one chunk of changes and one page, even for hot keys.

    Every state call is a JVM round trip, which dominates the per-record cost, so buffered revisions are stored inline in the
    same state value as the cursor. On overflow they all spill to pages, which stay in use until they are drained.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._progress = handle.getValueState(
            "progress", f"next_revision long, pages long, {_PAGE_SCHEMA}"
        )
        self._held = handle.getMapState("held", "page int", _PAGE_SCHEMA)

    def handleInputRows(
        self, key: tuple[int], rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        self._next_revision, self._pages, revisions, bodies = self._progress.get() or (
            1,
            0,
            [],
            [],
        )
        buffer = dict(zip(revisions, bodies))
        previous_state = self._next_revision, self._pages, buffer
        while chunk := list(islice(rows, _CHUNK_ROWS)):
            buffer = {
                revision: body
                for _, revision, body in chunk
                if self._is_unsent(revision)
            } | buffer
            if self._pages or len(buffer) > _REVISIONS_PER_PAGE:
                released, buffer = self._release_paged(buffer), {}
            else:
                released = self._release(buffer)
            for revision, body in released:
                yield Row(record_id=key[0], revision=revision, **{BODY: body})
        if (self._next_revision, self._pages, buffer) != previous_state:
            self._progress.update(
                (self._next_revision, self._pages, list(buffer), list(buffer.values()))
            )

    def _is_unsent(self, revision: int | None) -> bool:
        return revision is not None and not 1 <= revision < self._next_revision

    def _release(self, buffer: dict[int, str]) -> Iterator[tuple[int, str]]:
        """Pop and yield consecutive revisions from ``buffer``, advancing the cursor to the first gap."""
        while self._next_revision in buffer:
            yield self._next_revision, buffer.pop(self._next_revision)
            self._next_revision += 1

    def _release_paged(self, buffer: dict[int, str]) -> Iterator[tuple[int, str]]:
        """Yield revisions page by page, advancing the cursor to the first gap, and merge the rest of ``buffer`` into the pages."""
        incoming_pages: dict[int, dict[int, str]] = defaultdict(dict)
        for revision, body in buffer.items():
            incoming_pages[revision // _REVISIONS_PER_PAGE][revision] = body
        if self._next_revision in buffer:
            page_no = self._next_revision // _REVISIONS_PER_PAGE
            while self._next_revision // _REVISIONS_PER_PAGE == page_no:
                stored_page = self._load(page_no)
                page = incoming_pages.pop(page_no, {}) | stored_page
                yield from self._release(page)
                self._store(page_no, stored_page, page)
                page_no += 1
        for page_no, page in incoming_pages.items():
            stored_page = self._load(page_no)
            self._store(page_no, stored_page, page | stored_page)

    def _load(self, page_no: int) -> dict[int, str]:
        page_state = self._pages and self._held.getValue((page_no,))
        return dict(zip(*page_state)) if page_state else {}

    def _store(
        self, page_no: int, old_page: dict[int, str], new_page: dict[int, str]
    ) -> None:
        self._pages += bool(new_page) - bool(old_page)
        if new_page and new_page != old_page:
            self._held.updateValue(
                (page_no,), (list(new_page), list(new_page.values()))
            )
        elif old_page and not new_page:
            self._held.removeKey((page_no,))
