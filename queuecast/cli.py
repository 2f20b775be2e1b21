"""Command-line interface for the publishing jobs: ``python -m queuecast COMMAND ...``.

Options without a command-line argument can be set in the Spark session config as ``spark.queuecast.<option>``.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from queuecast.functions.messages import MAX_BATCH_SIZE
from queuecast.operators.publish import (
    ATTRIBUTED_MESSAGE_SCHEMA,
    FULL_MESSAGE_SCHEMA,
    GROUPED_MESSAGE_SCHEMA,
    publish_conforming,
)
from queuecast.operators.relay import MAX_FAULTS, OutboxRelay
from queuecast.operators.text_files import publish_line_events, publish_lines
from queuecast.session import get_configured_options
from queuecast.sink.options import OPTION_NAMES, QueueOptions
from queuecast.streaming.folders import FolderJob

_TABLE_SCHEMAS = {
    "grouped": GROUPED_MESSAGE_SCHEMA,
    "attributed": ATTRIBUTED_MESSAGE_SCHEMA,
    "full": FULL_MESSAGE_SCHEMA,
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Run a command using ``spark``, or a new session if none is given.

    Args:
        defaults: Write options keyed by their ``DataFrameWriter.option`` names. They override the session
            config and are overridden by command-line arguments.
    """
    args = _build_parser().parse_args(argv)
    spark = (
        spark or SparkSession.builder.appName(f"queuecast {args.command}").getOrCreate()
    )
    cli_options = {
        name: getattr(args, field)
        for field, name in OPTION_NAMES.items()
        if getattr(args, field, None) is not None
    }
    options = QueueOptions.parse(
        {
            "batchSize": str(MAX_BATCH_SIZE),
            **get_configured_options(spark),
            **(defaults or {}),
            **cli_options,
        }
    )

    if args.command == "text":
        publish_lines(spark, args.path, options, args.tasks)
    elif args.command == "events":
        publish_line_events(spark, args.path, options, tasks=args.tasks)
    elif args.command == "folder":
        FolderJob(spark, args.job_name, args.folder, args.bookmarks).run(options)
    elif args.command == "relay":
        print(
            json.dumps(
                OutboxRelay(spark, args.path, args.max_faults).run(options)._asdict()
            )
        )
    else:
        publish_conforming(
            spark.read.parquet(args.path),
            _TABLE_SCHEMAS[args.shape],
            options,
            args.set_aside,
            args.tasks,
        )


def _build_parser() -> argparse.ArgumentParser:
    service_parser = argparse.ArgumentParser(add_help=False)
    service_parser.add_argument("--region")
    service_parser.add_argument(
        "--endpoint", help="service address in place of the region's own"
    )
    service_parser.add_argument("--owner-account", help="account that owns the queue")
    service_parser.add_argument(
        "--batch-size", help=f"messages per request (default {MAX_BATCH_SIZE})"
    )

    queue_parser = argparse.ArgumentParser(add_help=False, parents=[service_parser])
    queue_parser.add_argument("--queue-name", help="queue to look up")

    repartition_parser = argparse.ArgumentParser(add_help=False)
    repartition_parser.add_argument(
        "--tasks",
        type=int,
        help="shuffle the rows to so many tasks, which gives up their order",
    )

    parser = argparse.ArgumentParser(
        prog="queuecast", description="Publish files and tables to a message queue."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    text_parser = subparsers.add_parser(
        "text",
        parents=[queue_parser, repartition_parser],
        help="publish every line of a text file or folder",
    )
    text_parser.add_argument("path")

    events_parser = subparsers.add_parser(
        "events",
        parents=[repartition_parser],
        help="publish lines tagged with an event type and the run's id",
    )
    for name in ("path", "region", "queue_name", "batch_size"):
        events_parser.add_argument(name)

    folder_parser = subparsers.add_parser(
        "folder",
        parents=[queue_parser],
        help="publish the text files that are new since the last run",
    )
    folder_parser.add_argument("job_name")
    folder_parser.add_argument("folder")
    folder_parser.add_argument(
        "--bookmarks",
        required=True,
        help="shared folder that keeps each job's bookmark",
    )

    table_parser = subparsers.add_parser(
        "table",
        parents=[queue_parser, repartition_parser],
        help="publish a Parquet table",
    )
    table_parser.add_argument("path")
    table_parser.add_argument(
        "--shape",
        choices=_TABLE_SCHEMAS,
        default="full",
        help="parts to send besides the body",
    )
    table_parser.add_argument(
        "--set-aside",
        required=True,
        help="table for the rows with a null in one of these parts",
    )

    relay_parser = subparsers.add_parser(
        "relay",
        parents=[service_parser],
        help="send what a stored outbox owes, and clear what is settled",
    )
    relay_parser.add_argument(
        "path",
        help="shared folder of the outbox, its send log, archive and dead letters",
    )
    relay_parser.add_argument(
        "--max-faults",
        type=int,
        default=MAX_FAULTS,
        help="rejections after which a message is given up",
    )
    return parser
