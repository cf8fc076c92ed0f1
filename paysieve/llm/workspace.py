"""An operator's intermediate tables, materialized in shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.skew import size_aware_join
from paysieve.storage import Folder, resolve_job_folder, get_shared_folder

_BYTES_PER_FIELD = 32


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    n_rows: int

    def look_up(
        self, df: DataFrame, on: Sequence[str], how: str = "inner", text_bytes: int = 0
    ) -> DataFrame:
        """Join ``df`` to this table, which must have one row per join key and is broadcast only if it is small.

        The size estimate assumes fixed-width fields, plus ``text_bytes`` of variable-length data in total.
        """
        estimated_bytes = (
            self.n_rows * len(self.rows.columns) * _BYTES_PER_FIELD + text_bytes
        )
        return size_aware_join(df, self.rows, on, how, lookup_bytes=estimated_bytes)


class Workspace:
    """Writes sequentially numbered Parquet tables to a dedicated folder."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._numbers = count()

    @classmethod
    def lasting(cls, spark: SparkSession, job_name: str) -> Workspace:
        """Create a persistent workspace for tables that the operator's result still depends on."""
        return cls(resolve_job_folder(spark, job_name))

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Workspace]:
        """Yield a temporary workspace whose tables are deleted when the context exits."""
        with get_shared_folder(spark).scratch() as folder:
            yield cls(folder)

    def store(
        self,
        name: str,
        rows: DataFrame,
        *,
        bulky: bool = False,
        vectors: Sequence[str] = (),
    ) -> MaterializedTable:
        """Write ``rows`` to Parquet and read them back. Set ``bulky`` to use zstd for large rows, such as full texts.

        Dictionary encoding is disabled for the array columns in ``vectors``, since their values rarely repeat.
        """
        observation = Observation()
        path = (self._folder / f"{next(self._numbers)}-{name}").path
        encoding_options = {
            f"parquet.enable.dictionary#{column}.list.element": "false"
            for column in vectors
        }
        writer = rows.observe(observation, F.count("*").alias("n")).write.options(
            **encoding_options
        )
        writer.parquet(path, compression="zstd" if bulky else None)
        return MaterializedTable(
            rows.sparkSession.read.schema(rows.schema).parquet(path),
            observation.get["n"],
        )
