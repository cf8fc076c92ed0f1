"""Corpus table readers and column expressions shared across operators."""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.storage import Folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_BYTES_TO_REPARTITION = 4 << 20
_BYTES_PER_ROW_GROUP = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    Parquet only splits at row group boundaries, so a table that may have just one is repartitioned to use all cores.
    """
    table = Folder(spark, data_dir) / "documents.parquet"
    documents = spark.read.parquet(table.path)
    if (
        _MIN_BYTES_TO_REPARTITION < table.size() < _BYTES_PER_ROW_GROUP
        and len(documents.inputFiles()) == 1
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with columns ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the machine that submits the job needs the file; its contents are sent to the executors.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name)


def whole_text(column: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long")


def in_fold(id_column: str, fold: int, n_folds: int = 5) -> Column:
    """Check whether the CRC-32 of the ID string modulo ``n_folds`` equals ``fold``. Null IDs belong to no fold."""
    return (F.crc32(F.col(id_column).cast("string")) % n_folds).eqNullSafe(fold)
