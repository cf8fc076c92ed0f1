"""Read and write the training dataset as CSV and JSON Lines files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paysieve.concurrency import run_concurrently
from paysieve.functions.times import ISO_TIME_OPTIONS
from paysieve.schemas import DATASET
from paysieve.storage import Folder

logger = logging.getLogger(__name__)

DEFAULT_BASE_NAME = "fraud_events"

_PARTS = ("csv", "jsonl", "counts")
# Marker file, ignored by readers, that identifies each output directory as an export and stores the row count.
_EXPORT_MARKER = "_export"

# RFC 4180: quotes are doubled, backslashes and surrounding spaces are literal, and cells may contain line breaks.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}
_CSV_OPTIONS = {**_CSV_DIALECT, **ISO_TIME_OPTIONS, "lineSep": "\n"}
_JSON_OPTIONS = {**ISO_TIME_OPTIONS, "ignoreNullFields": "false"}


@dataclass(frozen=True)
class DatasetExport:
    """An export at fixed paths in ``output``: ``<base_name>.csv``, ``.jsonl``, and the ``.counts`` table.

    A new export replaces the previous one, which is archived in ``_replaced`` rather than deleted.
    If those paths contain anything else, the export fails before making any changes.
    """

    output: Folder
    base_name: str = DEFAULT_BASE_NAME

    def write(self, dataset: DataFrame) -> None:
        """Export materialized ``DATASET`` rows. Output paths are updated only after all writes succeed."""
        existing_parts = [part for part in _PARTS if self.folder(part).exists()]
        for part in existing_parts:
            if not (self.folder(part) / f"{_EXPORT_MARKER}.json").exists():
                raise FileExistsError(
                    f"{self.folder(part).path} is not an earlier export, so it is left alone"
                )
        export_df = dataset.select(*DATASET.names).toDF(*DATASET.wire_struct.names)
        counts_df = dataset.groupBy("fraud_type").agg(F.count("*").alias("n_rows"))
        observation = Observation()
        counts_df = counts_df.observe(
            observation, F.zeroifnull(F.sum("n_rows")).alias("rows_written")
        )
        with self.output.scratch() as staging_dir:
            run_concurrently(
                staging_dir.spark,
                lambda: export_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(
                    (staging_dir / "csv").path
                ),
                lambda: export_df.write.options(**_JSON_OPTIONS).json(
                    (staging_dir / "jsonl").path
                ),
                lambda: (staging_dir / "counts").save_table(counts_df),
            )
            metrics = observation.get
            archive_dir = (
                self.output
                / "_replaced"
                / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
            )
            for part in _PARTS:
                (staging_dir / part).write_json(_EXPORT_MARKER, metrics)
                if part in existing_parts:
                    self.folder(part).publish_as(
                        archive_dir / f"{self.base_name}.{part}"
                    )
                if not (staging_dir / part).publish_as(self.folder(part)):
                    raise FileExistsError(
                        f"another job has just written {self.folder(part).path}"
                    )
        logger.info("%s: %s", self.base_name, metrics)

    def folder(self, part: str) -> Folder:
        return self.output / f"{self.base_name}.{part}"

    def read_csv(self) -> DataFrame:
        """Read the CSV export. Empty strings and nulls are indistinguishable, so both are read as null."""
        reader = self.output.spark.read.schema(DATASET.wire_struct).options(
            **_CSV_OPTIONS, mode="FAILFAST"
        )
        return reader.csv(self.folder("csv").path).toDF(*DATASET.names)

    def read_jsonl(self) -> DataFrame:
        reader = self.output.spark.read.schema(DATASET.wire_struct).options(
            **_JSON_OPTIONS, mode="FAILFAST"
        )
        return reader.json(self.folder("jsonl").path).toDF(*DATASET.names)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers as raw training rows: ``row_no`` plus the dataset columns as strings.

    Missing columns are filled with null, except that a missing ``label`` raises an error. ``row_no``
    increases monotonically within each file but is not consecutive.
    """
    raw_df = spark.read.options(**_CSV_DIALECT, enforceSchema="false").csv(path)
    if "label" not in raw_df.columns:
        raise ValueError(
            f"{path} has no 'label' column to train on; its header is {raw_df.columns}"
        )
    columns = (
        F.col(field.wire_name) if field.wire_name in raw_df.columns else F.lit(None)
        for field in DATASET
    )
    return raw_df.select(
        F.monotonically_increasing_id().alias("row_no"),
        *(
            column.cast("string").alias(name)
            for column, name in zip(columns, DATASET.names)
        ),
    )
