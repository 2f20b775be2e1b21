"""Publish text files as they land in a folder, continuously or as a scheduled job."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from queuecast.functions.messages import build_attribute_map
from queuecast.operators.publish import publish
from queuecast.sink.messages import ATTRIBUTES
from queuecast.sink.options import QueueOptions
from queuecast.sources.listing import list_folder, watch_folder
from queuecast.sources.text import read_files
from queuecast.storage.folders import passing_stages, stage, stage_measuring
from queuecast.storage.tables import KeyedTable

FILES_PER_BATCH = 100_000
POLL_INTERVAL = "10 seconds"

log = logging.getLogger(__name__)


class FolderJob:
    """Sends every line of every new file under a folder, with a ``file_path`` message attribute.

    Files are identified by path: each is processed once, regardless of age or content. The bookmark at
    ``<bookmarks>/<name>`` is a table of processed paths, and a distributed file listing is anti-joined against it. The
    driver holds only one batch of about ``files_per_batch`` new paths at a time, whereas Spark's file source would
    retain every path it has seen. A batch is committed to the bookmark only after it is sent, and runs share no other state.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        bookmarks: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self._spark = spark
        self._folder = folder
        self._bookmark = f"{bookmarks}/{name}"
        self._files_per_batch = files_per_batch
        self._taken = KeyedTable(
            spark,
            f"{self._bookmark}/taken",
            "file_path string, batch_no long",
            ["file_path"],
        )

    def run(self, options: QueueOptions) -> int:
        """Publish new files and return the last committed batch number, or -1 if there is none."""
        options.require_queue()
        self._publish_new(list_folder(self._spark, self._folder), options)
        return self._last_batch()

    def writer(self, options: QueueOptions) -> DataStreamWriter:
        """Return a stream writer that polls the folder and, like ``run``, publishes new files in each micro-batch."""
        options.require_queue()
        polling_writer = watch_folder(self._spark, self._folder).writeStream.trigger(
            processingTime=POLL_INTERVAL
        )
        writer = polling_writer.foreachBatch(
            lambda listing_df, _: self._publish_new(listing_df, options)
        )
        return writer.option("checkpointLocation", f"{self._bookmark}/stream")

    def committed_files(self) -> DataFrame:
        """Return the ``file_path`` and ``batch_no`` of every file in the bookmark, including empty files."""
        return self._taken.read()

    @passing_stages()
    def _publish_new(self, listing_df: DataFrame, options: QueueOptions) -> None:
        unprocessed_df = listing_df.join(
            self.committed_files(), "file_path", "left_anti"
        )
        hidden_path = F.when(F.col("hidden"), F.col("file_path"))
        new_files_df, n_unprocessed, n_hidden, example = stage_measuring(
            unprocessed_df,
            F.count("*"),
            F.count(hidden_path),
            F.min(hidden_path),
            keep=~F.col("hidden"),
        )
        if n_hidden:
            log.warning(
                "%d hidden file(s) or folder(s), such as %s, are not read; rename them to send them",
                n_hidden,
                example,
            )
        first_batch = self._last_batch() + 1
        n_batches = math.ceil((n_unprocessed - n_hidden) / self._files_per_batch)
        batched_df = new_files_df.select(
            "file_path",
            (first_batch + F.pmod(F.xxhash64("file_path"), F.lit(n_batches))).alias(
                "batch_no"
            ),
        )
        if n_batches > 1:
            batched_df = stage(
                batched_df.repartition("batch_no"), partition_by="batch_no"
            )
        for batch_no in range(first_batch, first_batch + n_batches):
            batch_df = batched_df.where(F.col("batch_no") == batch_no)
            if paths := [row.file_path for row in batch_df.collect()]:
                lines_df = read_files(self._spark, self._folder, paths)
                publish(
                    lines_df.withColumn(
                        ATTRIBUTES, build_attribute_map(file_path="file_path")
                    ),
                    options,
                )
            self._taken.upsert(batch_df, batch_no)

    def _last_batch(self) -> int:
        return self._taken.changes.last_commit()
