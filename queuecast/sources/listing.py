"""Distributed file listing. Executors list the files under a folder, so the driver never holds their paths.

Listing uses Arrow filesystems and supports local paths, S3, Google Cloud Storage, Azure and HDFS.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from queuecast.session import ship_package
from queuecast.storage.folders import as_uri, get_arrow_filesystem

# Hidden files and folders that Spark's writers create alongside their output.
WRITER_MARKERS = ("_SUCCESS", "_temporary", "_spark_metadata")

_FILE = "file"
_FOLDER = "folder"
_HIDDEN = "hidden"
_ENTRY_STRUCT = pa.struct({"file_path": pa.string(), "kind": pa.string()})
#: Number of folder levels to repartition across all tasks. Each deeper subtree is walked by a single task.
_REPARTITION_LEVELS = 2
_BATCH_ROWS = 10_000


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``file_path`` of every file under ``folder``.

    Entries named ``_*`` or ``.*``, which Spark's readers skip, are flagged as ``hidden``. A hidden folder is
    returned as a single row and is not traversed.
    """
    return _build_listing(spark.range(1, numPartitions=1), folder)


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream in which each micro-batch is a fresh ``list_folder`` result."""
    return _build_listing(
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load(),
        folder,
    )


def _build_listing(seed_df: DataFrame, folder: str) -> DataFrame:
    spark = seed_df.sparkSession
    ship_package(spark)
    uri = as_uri(spark, folder)
    schema = from_arrow_schema(pa.schema(_ENTRY_STRUCT))
    entries_df = seed_df.select(
        F.lit("").alias("file_path"), F.lit(_FOLDER).alias("kind")
    )
    for _ in range(_REPARTITION_LEVELS):
        expanded_df = entries_df.mapInArrow(
            partial(_expand_folders, uri, False), schema
        )
        entries_df = expanded_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    entries_df = entries_df.mapInArrow(partial(_expand_folders, uri, True), schema)
    return entries_df.select("file_path", (F.col("kind") == _HIDDEN).alias("hidden"))


def _expand_folders(
    uri: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents and pass other entries through."""
    file_system, root = get_arrow_filesystem(uri)

    def iter_entries() -> Iterator[tuple[str, str]]:
        for batch in batches:
            for path, kind in zip(*batch.to_pydict().values()):
                yield from (
                    _walk(file_system, root.rstrip("/"), path, recursive)
                    if kind == _FOLDER
                    else [(path, kind)]
                )

    entries = iter_entries()
    while rows := list(islice(entries, _BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _ENTRY_STRUCT))


def _walk(
    file_system: FileSystem, root: str, prefix: str, recursive: bool
) -> Iterator[tuple[str, str]]:
    for entry in file_system.get_file_info(
        FileSelector(f"{root}/{prefix}".rstrip("/"))
    ):
        name = entry.base_name
        if name in WRITER_MARKERS or name.endswith("._COPYING_"):
            continue
        if name.startswith(("_", ".")):
            yield prefix + name, _HIDDEN
        elif entry.type == FileType.File:
            yield prefix + name, _FILE
        elif entry.type == FileType.Directory:
            yield from (
                _walk(file_system, root, f"{prefix}{name}/", recursive)
                if recursive
                else [(f"{prefix}{name}/", _FOLDER)]
            )
