"""Read lines from text files on a local filesystem or in an object store."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.session import settings
from queuecast.sources.listing import WRITER_MARKERS
from queuecast.storage.folders import as_uri, glob_exists, matching_paths

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a folder, as one row (``value``) per line. Large files are split.

    Spark skips files and folders named ``_*`` or ``.*``; a warning is logged if any are found.
    """
    _warn_hidden_paths(spark, path)
    return spark.read.text(path, recursiveFileLookup=True)


def read_files(
    spark: SparkSession, folder: str, file_paths: Sequence[str]
) -> DataFrame:
    """Read ``file_paths``, relative to ``folder``, as one row (``value``, ``file_path``) per line.

    File listing is limited to one task per core; by default Spark starts one per file.
    """
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{folder}/{path}") for path in file_paths
    ]
    with settings(
        spark, {LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism}
    ):
        lines_df = spark.read.text(escaped_paths, recursiveFileLookup=True)
    return lines_df.select(
        "value",
        relative_path(spark, F.col("_metadata.file_path"), folder).alias("file_path"),
    )


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the files and folders under ``folder`` that Spark's readers skip, excluding writer markers."""
    hidden_paths, level_glob = [], folder.rstrip("/")
    while glob_exists(spark, f"{level_glob}/*"):
        hidden_paths += matching_paths(spark, f"{level_glob}/[_.]*")
        level_glob += "/[^_.]*"
    return sorted(path for path in hidden_paths if not path.endswith(WRITER_MARKERS))


def _warn_hidden_paths(spark: SparkSession, folder: str) -> None:
    if hidden := list_hidden_paths(spark, folder):
        log.warning(
            "%d hidden file(s) or folder(s) are not read; rename them to send them: %s",
            len(hidden),
            hidden[:20],
        )


def relative_path(spark: SparkSession, file_uri: Column, folder: str) -> Column:
    """Convert Spark's percent-encoded file URI to a decoded path relative to ``folder``."""
    prefix = unquote(urlparse(as_uri(spark, folder)).path).rstrip("/") + "/"
    encoded_path = F.regexp_replace(file_uri, "^[^:/]+:(//[^/]*)?", "")
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded_path, F.lit(len(prefix) + 1))
