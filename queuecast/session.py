"""Spark session setup and configuration helpers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from queuecast.sink.format import QueueDataSource
from queuecast.sink.options import OPTION_NAMES
from queuecast.storage.folders import create_file, create_temp_folder

SETTING_PREFIX = "spark.queuecast."

_REGISTERED_SETTING = SETTING_PREFIX + "registered"
_shipped_app_ids: set[str] = set()


def register(spark: SparkSession, ship: bool = True) -> None:
    """Register the data source for ``df.write.format("sqs")`` in ``spark``. Repeated calls are no-ops.

    Args:
        ship: Distribute this package to the workers. Pass False if it is already installed on all of them.
    """
    if spark.conf.get(_REGISTERED_SETTING, None):
        return
    if ship:
        ship_package(spark)
    spark.dataSource.register(QueueDataSource)
    spark.conf.set(_REGISTERED_SETTING, "true")


def get_configured_options(spark: SparkSession) -> dict[str, str]:
    """Return the write options set in the session config as ``spark.queuecast.<option>``."""
    options = {
        name: spark.conf.get(SETTING_PREFIX + name, None)
        for name in OPTION_NAMES.values()
    }
    return {name: value for name, value in options.items() if value is not None}


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the workers, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    is_archive = not package_dir.is_dir()
    if is_archive or sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for source_path in sorted(package_dir.rglob("*.py")):
            zip_file.write(source_path, source_path.relative_to(package_dir.parent))
    path = f"{create_temp_folder(spark, 'package')}/{package_dir.name}.zip"
    create_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)
