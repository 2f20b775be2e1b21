"""Source tables for publishing jobs, each stored as ``<data_dir>/<name>.parquet``.

Timestamps are in UTC. ``outbox``, ``send_log`` and ``record_changes`` may contain duplicates: rows with
the same ``msg_id``, ``entry_id`` or (``record_id``, ``revision``), respectively, are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    # Rows waiting to be published. A shard is the unit of work for one sender.
    "outbox": """
        msg_id long, shard_id long, queue_name string, value string, msg_attributes map<string,string>,
        group_id string, created_at timestamp_ntz, resend_of long, producer string""",
    # One row per entry submitted to a queue. ``accepted`` is null if no response was received.
    "send_log": """
        entry_id string, msg_id long, queue_name string, task_id long, attempt int, request_no int, pos int,
        body_bytes int, sent_at timestamp_ntz, duration_ms double, accepted boolean, error_code string,
        sender_fault boolean""",
    # Whole text files, one per row.
    "text_files": """
        file_id long, file_path string, landed_at timestamp_ntz, modified_at timestamp_ntz, file_text string""",
    # Raw lines from JSON Lines files that are expected to contain messages.
    "spool_lines": "line_id long, spool_name string, line_text string",
    # A change feed of account records; revisions start at 1.
    "record_changes": """
        record_id long, revision int, change_kind string, changed_at timestamp_ntz, tier string,
        balance decimal(18,2), due_on date, tag_list array<string>, place struct<town:string,district:int>,
        token binary""",
    # Existing queues and their maximum message sizes.
    "queues": "queue_id long, queue_name string, region_name string, owner_account string, max_bytes int",
    # Write configurations with raw, user-entered options; null means unset.
    "routes": """
        route_id long, queue_name string, region_name string, owner_account string, endpoint string,
        service string, batch_size string, save_mode string""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from Parquet if none is declared."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def watch_table(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land under ``folder`` as a stream.

    Overrides ``maxFileAge``, because by default Spark skips files more than a week older than the newest file.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)
