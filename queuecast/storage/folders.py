"""Scratch space in the cluster's shared folder, and basic filesystem utilities."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}
_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_stages: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "passing_stages", default=None
)


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is accessible to all executors and deleted when the application exits."""
    return ensure_folder(
        spark, f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def stage(
    df: DataFrame, partition_by: str | None = None, lasting: bool = False
) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and return the staged copy.

    This truncates the lineage: reading the copy never repeats computation or side effects, even after executor loss.

    Args:
        lasting: Keep the copy until the application exits, even if it is created inside ``passing_stages``.
    """
    spark = df.sparkSession
    folder = create_temp_folder(spark, "stage")
    if not lasting and (temp_stages := _temporary_stages.get()) is not None:
        temp_stages.append((spark, folder))
    df.write.parquet(folder, mode="append", partitionBy=partition_by)
    staged_df = spark.read.schema(df.schema).parquet(folder)
    _stage_folders[staged_df] = folder
    return staged_df


def stage_measuring(
    df: DataFrame,
    *aggregates: Column,
    keep: Column | None = None,
    lasting: bool = False,
) -> tuple[Any, ...]:
    """Stage ``df`` and return the staged copy followed by the values of ``aggregates``, computed in the same pass.

    Args:
        keep: Filter condition for the rows to stage. The aggregates still cover all rows of ``df``.
    """
    observation = Observation()
    observed_df = df.observe(
        observation,
        *(aggregate.alias(str(i)) for i, aggregate in enumerate(aggregates)),
    )
    staged_df = stage(
        observed_df if keep is None else observed_df.where(keep), lasting=lasting
    )
    return staged_df, *(observation.get[str(i)] for i in range(len(aggregates)))


def delete_staged(*staged_dfs: DataFrame) -> None:
    """Delete copies returned by ``stage``, ignoring other DataFrames. Call only after all reads have finished."""
    for df in staged_dfs:
        if folder := _stage_folders.pop(df, None):
            remove_temp_folder(df.sparkSession, folder)


@contextmanager
def passing_stages() -> Iterator[None]:
    """Delete data staged inside this block on exit, so long-running jobs do not accumulate temporary files.

    Can also be used as a decorator on functions that do not return a DataFrame.
    """
    temp_stages: list[tuple[SparkSession, str]] = []
    token = _temporary_stages.set(temp_stages)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for spark, folder in temp_stages:
            remove_temp_folder(spark, folder)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` if it does not exist and return the fully qualified path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def get_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small new file; fails if ``path`` exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ()) > 0


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a randomly named folder that the caller created in this application."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    """Get or create this application's randomly named scratch folder, which is deleted when Spark exits."""
    cache_key = (spark.sparkContext.applicationId, _get_shared_folder(spark))
    if cache_key not in _scratch_roots:
        root = ensure_folder(
            spark, f"{cache_key[1].rstrip('/')}/queuecast-{uuid.uuid4().hex}"
        )
        file_system, hadoop_path = _resolve_hadoop_path(spark, root)
        file_system.deleteOnExit(hadoop_path)
        _scratch_roots[cache_key] = root
    return _scratch_roots[cache_key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Resolve ``path`` to a Hadoop ``FileSystem`` and ``Path``, the same way Spark's readers do."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
