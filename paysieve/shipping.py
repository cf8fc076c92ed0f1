"""Distribute the library to executors so their Python workers can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import paysieve
from paysieve.storage import resolve_job_folder

_ARCHIVE = "paysieve-tasks.zip"
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute the package once per application, unless loaded from an archive (e.g. ``--py-files``)."""
    package_dir = Path(paysieve.__file__).parent
    with _lock:
        if not package_dir.is_dir() or any(
            file.endswith(_ARCHIVE) for file in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = resolve_job_folder(spark, "library")
        folder.write_bytes(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile((folder / _ARCHIVE).path)
