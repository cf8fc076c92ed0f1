"""Readers for externally supplied dataset files: CSV with varying headers, and JSON Lines.

Files are loaded as a DataFrame of lines (``file_name``, ``line_no``, ``line_text``), so large files
are parsed in parallel and every rejected line can be traced to its file and line number.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.barrier import prevent_pushdown
from paysieve.functions.cells import (
    parse_cell,
    parse_label,
    parse_target,
    split_csv_line,
)
from paysieve.operators.running import RunningAggregate, running_in_blocks
from paysieve.operators.skew import size_aware_join
from paysieve.schemas import DATASET, Field, RecordSchema
from paysieve.sources.json_records import decode_objects, filter_non_objects
from paysieve.sources.tables import read_table
from paysieve.storage import materialize

LINE_KEY = ("file_name", "line_no")

# The columns that may hold a file's label, in order of preference.
TARGET_COLUMNS = ("label", "is_fraud", "target", "fraud_label", "fraud_type")

_BYTES_PER_COLUMN = 16


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as lines numbered from 1 per file; ``file_name`` is the full path."""
    df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.lit(1).alias("one"),
        F.col("value").alias("line_text"),
    )
    lines = running_in_blocks(
        df,
        ["file_name"],
        ["split_start", "read_order"],
        line_no=RunningAggregate("sum", "one"),
    )
    return lines.select(*LINE_KEY, "line_text")


def load_delivery_lines(
    spark: SparkSession, data_dir: str | None, input_path: str | None
) -> DataFrame:
    """Read lines from ``input_path`` if given, otherwise from the ``dataset_lines`` table in ``data_dir``."""
    return (
        read_lines(spark, input_path)
        if input_path
        else read_table(spark, data_dir, "dataset_lines")
    )


class JsonlDelivery:
    """Parser for the input lines that come from ``.jsonl`` files."""

    def __init__(self, lines: DataFrame) -> None:
        self._lines = lines.where(F.col("file_name").endswith(".jsonl"))

    def rows(self, schema: RecordSchema = DATASET) -> DataFrame:
        return decode_objects(self._lines, schema, "line_text").select(
            *LINE_KEY, *schema.names
        )

    def rejected_lines(self) -> DataFrame:
        return filter_non_objects(self._lines, "line_text").withColumn(
            "reason", F.lit("not_an_object")
        )


class CsvDelivery:
    """Parser for the input lines that come from ``.csv`` files. The first line of each file is its header."""

    def __init__(self, lines: DataFrame) -> None:
        lines = lines.where(F.col("file_name").endswith(".csv"))
        self._body = lines.where(F.col("line_no") > 1)
        header_lines = materialize(lines.where(F.col("line_no") == 1))
        self._headers = header_lines.select(
            "file_name", split_csv_line(F.col("line_text")).alias("header")
        )
        text_bytes = F.octet_length(F.concat_ws("", "file_name", "header"))
        entry_bytes = (
            text_bytes + (F.size("header") + len(DATASET.fields)) * _BYTES_PER_COLUMN
        )
        self._header_bytes = self._headers.agg(F.sum(entry_bytes)).first()[0] or 0

    def rows(self, schema: RecordSchema = DATASET) -> DataFrame:
        """Parse valid lines using ``schema``. Missing columns and unparseable cells become null."""
        by_type: dict[str, list[Field]] = defaultdict(list)
        for field in schema:
            by_type["label" if field.name == "label" else field.kind].append(field)
        indices = {
            dtype: F.array(
                *(_header_index(field.wire_name) for field in by_type[dtype])
            )
            for dtype in by_type
        }
        lines = self._split(self._headers.withColumns(indices), "inner").where(
            _rejection_reason().isNull()
        )
        # Use one transform per type; an expression per column would generate a method too large to JIT-compile.
        typed_df = lines.select(
            *LINE_KEY,
            *(_read_cells(F.col(dtype), dtype).alias(dtype) for dtype in by_type),
        )
        values = {
            field.name: F.col(dtype)[index]
            for dtype in by_type
            for index, field in enumerate(by_type[dtype])
        }
        return typed_df.select(
            *LINE_KEY, *(values[name].alias(name) for name in schema.names)
        )

    def rejected_lines(self) -> DataFrame:
        """Return rejected lines with a ``reason`` of no_header, cell_count or repeated_header."""
        lines = self._split(self._headers, "left").withColumn(
            "reason", _rejection_reason()
        )
        return lines.where(F.col("reason").isNotNull()).select(
            *LINE_KEY, "line_text", "reason"
        )

    def absent_columns(self, schema: RecordSchema) -> DataFrame:
        """Return each file that is missing columns from ``schema``, with the missing column names."""
        missing = F.array_except(F.lit([field.wire_name for field in schema]), "header")
        return self._headers.select("file_name", missing.alias("absent_columns")).where(
            F.size("absent_columns") > 0
        )

    def labels(self) -> DataFrame:
        """Return the 0/1 ``label`` of each valid line, parsed from its file's ``target_column``."""
        targets = self._targets().where(F.col("target_column").isNotNull())
        lines = self._split(
            targets.withColumn("position", _header_index(F.col("target_column"))),
            "inner",
        )
        label = parse_target(F.get("cells", F.col("position")))
        return lines.where(_rejection_reason().isNull()).select(
            *LINE_KEY, "target_column", label.alias("label")
        )

    def files_without_target(self) -> DataFrame:
        return (
            self._targets()
            .where(F.col("target_column").isNull())
            .select("file_name", "header")
        )

    def _targets(self) -> DataFrame:
        candidates = (
            F.when(F.array_contains("header", name), name) for name in TARGET_COLUMNS
        )
        return self._headers.withColumn("target_column", F.coalesce(*candidates))

    def _split(self, headers: DataFrame, how: str) -> DataFrame:
        lines = size_aware_join(
            self._body, headers, ["file_name"], how, lookup_bytes=self._header_bytes
        )
        return lines.withColumn(
            "cells", prevent_pushdown(split_csv_line(F.col("line_text")))
        )


def _read_cells(indices: Column, dtype: str) -> Column:
    def parse_cell_at(index: Column) -> Column:
        cell = F.get("cells", index)
        return F.when(
            cell != "",
            parse_label(cell) if dtype == "label" else parse_cell(cell, dtype),
        )

    return F.transform(indices, parse_cell_at)


def _header_index(column_name: Column | str) -> Column:
    """Return the column's zero-based index in the header, or -1 if it is missing."""
    return (F.array_position("header", column_name) - 1).cast("int")


def _rejection_reason() -> Column:
    return (
        F.when(F.col("header").isNull(), "no_header")
        .when(F.size("cells") != F.size("header"), "cell_count")
        .when(F.col("cells") == F.col("header"), "repeated_header")
    )
