"""Distribute this package to executors so that Python workers can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillbook.session import scratch_path
from tillbook.sources.storage import StoragePath

_PACKAGE = Path(__file__).resolve().parent
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    No-op if the package was imported from an archive, since `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in _PACKAGE.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(_PACKAGE.parent))
    zip_path = StoragePath(spark, f"{scratch_path(spark, _PACKAGE.name)}.zip")
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.qualified())
    _shipped_app_ids.add(sc.applicationId)
