"""Parquet tables written by a streaming query one micro-batch at a time.

Spark retries interrupted batches, so writes are idempotent: each batch is written to a hidden staging
directory and then renamed to ``batch_id=<n>``, unless that directory exists. These tables require
atomic renames, like Spark's own streaming checkpoints, and a single writer per table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paysieve.operators.dedup import first_per_key
from paysieve.storage import Folder, RollingFolders

BATCH_ID = "batch_id"

# The batch ID for rows loaded before the stream starts.
INITIAL_LOAD = -1


class BatchTable:
    """An append-only table, optionally partitioned by one column as ``<column>=<value>/batch_id=<n>``."""

    def __init__(
        self, folder: Folder, schema: StructType | str, divide_by: str | None = None
    ) -> None:
        self.folder = folder.create()
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._divisions = [divide_by] if divide_by else []

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. A retry either is a no-op or completes an interrupted write."""
        with self._draft(batch_id) as staging_dir:
            staging_dir.write_table(rows.select(*self.schema.names), self._divisions)

    def append_and_count(self, rows: DataFrame, batch_id: int) -> int:
        """Like :meth:`append`, but also return the batch's row count, observed during the write."""
        observation = Observation()
        observed_df = rows.select(*self.schema.names).observe(
            observation, F.count("*").alias("n_rows")
        )
        with self._draft(batch_id) as staging_dir:
            staging_dir.save_table(observed_df, self._divisions)
        return observation.get["n_rows"]

    @contextmanager
    def _draft(self, batch_id: int) -> Iterator[Folder]:
        """Yield a hidden staging directory for the batch and commit it on successful exit."""
        batch_dir_name = f"{BATCH_ID}={batch_id}"
        with self.folder.scratch() as temp_dir:
            staging_dir = temp_dir / "draft"
            yield staging_dir
            if self._divisions:
                for partition in staging_dir.names():
                    (staging_dir / partition).publish_as(
                        self.folder / partition / batch_dir_name
                    )
            else:
                staging_dir.publish_as(self.folder / batch_dir_name)

    def read_batches(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read all rows with their ``batch_id``, or list and read only ``batch_ids`` of an unpartitioned table."""
        schema = StructType([*self.schema, StructField(BATCH_ID, LongType())])
        folders = [self.folder] if batch_ids is None else map(self._batch, batch_ids)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders)).select(
            *schema.names
        )

    def read(self) -> DataFrame:
        return self.read_batches().drop(BATCH_ID)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch of an unpartitioned table without listing the other batches."""
        batch_dir = self._batch(batch_id)
        return self.folder.spark.read.schema(self.schema).parquet(
            *([batch_dir.path] if batch_dir.exists() else [])
        )

    def batch_ids(self) -> list[int]:
        """Return the sorted batch IDs of an unpartitioned table."""
        return sorted(
            int(name.removeprefix(f"{BATCH_ID}=")) for name in self.folder.names()
        )

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"{BATCH_ID}={batch_id}"


class CarryoverState(BatchTable):
    """State carried between micro-batches. Each run prunes the older state versions it wrote."""

    # A retry needs the previous state version, and a concurrent reader may still be using a slightly older one.
    _N_KEPT = 10

    def __init__(self, folder: Folder, schema: StructType | str) -> None:
        super().__init__(folder, schema)
        self._own = RollingFolders(self._N_KEPT)

    def last_batch(self, before: float = math.inf) -> int:
        return max(
            (batch_id for batch_id in self.batch_ids() if batch_id < before),
            default=INITIAL_LOAD,
        )

    def before(self, batch_id: float = math.inf) -> DataFrame:
        """Return the input state for ``batch_id``, or the latest state by default."""
        return self.read_batch(self.last_batch(batch_id))

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        with self._own.making(self._batch(batch_id)):
            self.append(rows, batch_id)


class UpsertTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, so its cost does not grow with the table. Reads merge
    the changes per key, keeping the row from the latest batch by default. A custom ``merge``
    function receives rows with their ``batch_id``, returns one row per key, and must accept its
    own output as input. A snapshot of the merged table is written every ``snapshot_every`` batches,
    and readers skip all earlier changes.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        snapshot_every: int = 1_000,
    ) -> None:
        self.changes = BatchTable(folder / "changes", schema)
        self._snapshots = BatchTable(folder / "snapshots", self.changes.schema)
        self._merge = merge or (
            lambda rows: first_per_key(rows, keys, [F.desc(BATCH_ID)])
        )
        self._snapshot_every = snapshot_every

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Keys must be unique within the batch."""
        self.changes.append(rows, batch_id)
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            self._snapshots.append(self.read(), batch_id)

    def read(self) -> DataFrame:
        snapshot_ids = self._snapshots.batch_ids()[-1:]
        new_ids = [
            batch_id
            for batch_id in self.changes.batch_ids()
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
        df = self.changes.read_batches(new_ids)
        if snapshot_ids:
            df = self._snapshots.read_batches(snapshot_ids).unionByName(df)
        if len(snapshot_ids + new_ids) > 1:
            df = self._merge(df)
        return df.select(*self.changes.schema.names)
