"""Driver-side dry-run API: write options for a mock queue, and its recorded calls as DataFrames."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from queuecast.functions.messages import MAX_BATCH_SIZE
from queuecast.operators.groups import OrderedGroups
from queuecast.rehearsal import journal
from queuecast.rehearsal.connector import Behaviour, RecordingConnector
from queuecast.session import register
from queuecast.sink.messages import ATTRIBUTES, BODY, LABEL_SEPARATOR
from queuecast.sink.options import QueueOptions
from queuecast.storage.folders import as_uri, create_temp_folder

# Sort columns for arrival order. Sort by stage first because of possible clock skew between workers.
_ARRIVAL_ORDER = ("stage_id", "received_ns", "pos")


class RecordingQueue:
    """Mock queue service that records requests and responds according to ``behaviour``.

    Tasks write their records to the shared folder and Spark reads them back, so a dry run scales
    like the real job. A retried task overwrites the records of its failed attempt, which hides the
    duplicates a live queue would receive; set ``every_task_attempt`` to keep all attempts.
    """

    def __init__(
        self,
        spark: SparkSession,
        behaviour: Behaviour = Behaviour(),
        every_task_attempt: bool = False,
    ):
        register(spark)
        self._spark = spark
        self._behaviour = behaviour
        self._every_task_attempt = every_task_attempt
        self._folder = create_temp_folder(spark, "queue")

    def options(
        self,
        queue_name: str | None = "rehearsal",
        batch_size: int = MAX_BATCH_SIZE,
        behaviour: Behaviour | None = None,
        **kwargs: Any,
    ) -> QueueOptions:
        """Build options for writing to this queue; ``behaviour`` overrides the responses for that write only."""
        config = {
            "folder": as_uri(self._spark, self._folder),
            "behaviour": asdict(behaviour or self._behaviour),
            "every_task_attempt": self._every_task_attempt,
        }
        return QueueOptions(
            queue_name=queue_name,
            batch_size=batch_size,
            connector=f"{RecordingConnector.__module__}:{RecordingConnector.__name__}",
            connector_config=json.dumps(config),
            **kwargs,
        )

    def calls(self) -> DataFrame:
        """Return all calls recorded so far, with one row per queue lookup (``is_lookup``) and per entry sent."""
        label = F.try_element_at(F.split("entry_id", LABEL_SEPARATOR), F.lit(2)).cast(
            "long"
        )
        calls_df = self._spark.read.schema(from_arrow_schema(journal.SCHEMA)).parquet(
            self._folder
        )
        return calls_df.withColumn("label", label)

    def offers(self) -> DataFrame:
        """Return one row per entry sent, whether ``accepted`` or not."""
        return self.calls().where(~F.col("is_lookup"))

    def messages(self) -> DataFrame:
        """Return one row per accepted message."""
        return self.calls().where("accepted")

    def received(self) -> DataFrame:
        """Return accepted messages as consumers see them: ``queue_name``, ``value``, ``msg_attributes`` and ``group_id``."""
        return self.messages().select(
            "queue_name",
            F.col("body").alias(BODY),
            attribute_values().alias(ATTRIBUTES),
            "group_id",
        )


def sender_key(name: str) -> Column:
    """Extract an integer sender key, such as ``shard_id``, from a recorded call."""
    return F.col("sender")[name].cast("long").alias(name)


def attribute(name: str) -> Column:
    """Extract one attribute value from a recorded message."""
    return F.col("attributes")[name]["string_value"]


def attribute_values() -> Column:
    """Return all attributes of a recorded message as a map from name to value."""
    return F.transform_values("attributes", lambda _, attr: attr["string_value"])


def arrival_sort_key() -> Column:
    """Return a sort key that orders recorded entries by arrival at the queue."""
    return F.struct(*_ARRIVAL_ORDER)


def with_send_rank(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Select the queue, group and ``columns`` of recorded messages, with a 1-based arrival rank within each group."""
    group_cols = ["queue_name", "group_id"]
    ordered_groups = OrderedGroups(
        messages_df.select(*group_cols, *_ARRIVAL_ORDER, *columns),
        group_cols,
        _ARRIVAL_ORDER,
    )
    return ordered_groups.numbered("place").select(
        *group_cols, (F.col("place") + 1).alias("send_rank"), *columns
    )


def behaviour_from_catalogue(queues_df: DataFrame) -> Behaviour:
    """Build a mock service behaviour in which only the queues in the given catalogue exist."""
    spark = queues_df.sparkSession
    folder = create_temp_folder(spark, "catalogue")
    queues_df.groupBy("queue_name", "region_name", "owner_account").agg(
        F.min("queue_id")
    ).write.parquet(folder, mode="append")
    return Behaviour(catalogue=as_uri(spark, folder))
