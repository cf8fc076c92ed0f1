"""Write a table in global sort order and assign row numbers in that order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.dedup import drop_duplicates_by_key, first_per_key
from paysieve.operators.skew import HotKeys
from paysieve.storage import Folder

# Spark part file names contain the task's partition id, the write job id and a per-task file counter.
_PART_FILE_PATTERN = r"part-([0-9]+)-(.+)[-.]c([0-9]+)\."


def sort_and_deduplicate(df: DataFrame, order: Sequence[str], row_id: str) -> DataFrame:
    """Deduplicate identical rows by id and sort ascending by ``order``, then by id.

    Sorting makes duplicates adjacent, so no extra shuffle is needed. Only heavily duplicated ids,
    which would overload a single task, are deduplicated before the sort.
    """
    sort_cols = [*order, row_id]
    hot_keys = HotKeys.find(df, row_id)
    reduced = hot_keys.route(
        df,
        ordinary=lambda subset: subset,
        hot=lambda subset: drop_duplicates_by_key(subset, row_id),
    )
    return first_per_key(
        reduced.repartitionByRange(*sort_cols), sort_cols, [row_id]
    ).sortWithinPartitions(*sort_cols)


def write_with_row_numbers(df: DataFrame, folder: Folder, number_as: str) -> DataFrame:
    """Write the sorted ``df`` to files in order and return it with 1-based row numbers.

    A row's number is derived from its index in its file plus the row counts of earlier files, so no rows are shuffled.
    """
    folder.write_table(df)
    stored = (
        df.sparkSession.read.schema(df.schema)
        .parquet(folder.path)
        .select(
            "*",
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.row_index").alias("_index"),
        )
    )
    partition_id, job_id, file_index = (
        F.regexp_extract("_file", _PART_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    file_window = Window.partitionBy(job_id).orderBy(
        partition_id.cast("int"), file_index.cast("int")
    )
    offsets = (
        stored.groupBy("_file")
        .count()
        .select(
            "_file",
            (F.sum("count").over(file_window) - F.col("count")).alias("_earlier"),
        )
    )
    # The offsets are small enough to broadcast: one per file, and the sort writes one file per shuffle partition.
    row_number = F.col("_earlier") + F.col("_index") + 1
    return stored.join(F.broadcast(offsets), "_file").select(
        *df.columns, row_number.alias(number_as)
    )
