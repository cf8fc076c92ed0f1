"""Folders on the cluster's shared storage, and the tables and reports that jobs write to them.

Nothing here overwrites or removes existing data. Only staging files, scratch folders and outdated
streaming state are ever deleted, each by the run that created it.
"""

from __future__ import annotations

import atexit
import json
import logging
import re
import shutil
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def _locate(self) -> tuple[Any, Any]:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, hadoop_path = self._locate()
        return fs.getContentSummary(hadoop_path).getLength()

    def create(self) -> Folder:
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden direct children, or an empty list if the folder does not exist."""
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def publish_as(self, target: Folder) -> bool:
        """Atomically rename this completed folder to ``target``. Return False if ``target`` already exists."""
        fs, source = self._locate()
        _, destination = target._locate()
        if fs.exists(destination):
            return False
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not publish {self.path} as {target.path}")
        return True

    @contextmanager
    def scratch(self) -> Iterator[Folder]:
        """Yield a hidden temporary subfolder and delete it on exit."""
        folder = (self / f"_scratch-{uuid.uuid4().hex}").create()
        try:
            yield folder
        finally:
            fs, hadoop_path = folder._locate()
            fs.delete(hadoop_path, True)

    def write_table(self, df: DataFrame, divide_by: Sequence[str] = ()) -> None:
        """Write ``df`` here as a new Parquet table. Each task writes one file per table partition it has rows for."""
        df.write.parquet(self.path, partitionBy=list(divide_by) or None)

    def save_table(self, df: DataFrame, divide_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` here as a new Parquet table and return the written table."""
        self.write_table(df, divide_by)
        return self.spark.read.schema(df.schema).parquet(self.path).select(*df.columns)

    def write_json(self, name: str, content: Any) -> None:
        """Write a small document as ``<name>.json``."""
        self.write_bytes(
            f"{name}.json", json.dumps(content, indent=2, default=str).encode()
        )

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file, which must not exist yet."""
        staging_file = self / f"_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = staging_file._locate()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not staging_file.publish_as(self / name):
            fs.delete(hadoop_path, False)
            raise FileExistsError(f"{self.path} already holds {name}")

    def read_json(self, name: str) -> Any:
        fs, hadoop_path = (self / f"{name}.json")._locate()
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def once(self, name: str, action: Callable[[], Any]) -> Any:
        """Return the result cached in ``<name>.json``, running ``action`` to create it if it does not exist."""
        if not (self / f"{name}.json").exists():
            self.write_json(name, action())
        return self.read_json(name)

    def report(self, name: str, metrics: Any) -> None:
        """Log a job's metrics and save them as ``<name>.json``."""
        logger.info("%s: %s", name, metrics)
        self.write_json(name, metrics)


class RollingFolders:
    """Tracks the folders created by one run and retains only the latest ``n_retained``."""

    def __init__(self, n_retained: int) -> None:
        self._n_kept = n_retained
        self._made: deque[Folder] = deque()

    @contextmanager
    def making(self, folder: Folder) -> Iterator[None]:
        """Track ``folder`` as created by the block. A pre-existing folder is not this run's and is never deleted."""
        is_new = not folder.exists()
        yield
        if is_new:
            self._made.append(folder)
        if len(self._made) > self._n_kept:
            fs, hadoop_path = self._made.popleft()._locate()
            fs.delete(hadoop_path, True)


class VersionedStore:
    """Numbered versions of one artefact. Readers get the latest; incomplete versions are never visible."""

    def __init__(self, root: Folder) -> None:
        self.root = root

    def numbers(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self.root.names()
            if re.fullmatch(r"v[0-9]+", name)
        )

    def folder(self, version: int) -> Folder:
        return self.root / f"v{version:04d}"

    def latest(self) -> Folder:
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"nothing has been saved in {self.root.path}")
        return self.folder(versions[-1])

    @contextmanager
    def next(self) -> Iterator[Folder]:
        """Yield a staging folder and publish it as the next version if the block exits without an error."""
        with self.root.scratch() as scratch:
            staging_folder = (scratch / "draft").create()
            yield staging_folder
            version = max(self.numbers(), default=0) + 1
            while not staging_folder.publish_as(self.folder(version)):
                version += 1


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="paysieve-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def resolve_job_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new subfolder of the shared folder."""
    if output_dir is not None:
        return Folder(spark, output_dir)
    folder = get_shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex[:12]}"
    logger.info("%s writes to %s", job_name, folder.path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
