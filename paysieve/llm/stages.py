"""Pipeline stages that turn raw documents into training sequences, and the pipeline runner.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage handles nulls in
any column, empty and very long texts, duplicate rows and empty input. All stages except packing preserve their
input columns, including extra ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.llm.corpus import read_documents, resolve_tokenizer_path
from paysieve.llm.jaccard import drop_near_duplicates
from paysieve.llm.jobs import CONTEXT_TOKENS, TOKENIZER, TRAINING_MIX, get_pseudonym_key
from paysieve.llm.languages import fit_languages, filter_known_languages
from paysieve.llm.mixing import mix_documents
from paysieve.llm.packing import pack_pieces
from paysieve.llm.pseudonyms import pseudonymize
from paysieve.llm.tokens import tokenize_into_pieces
from paysieve.storage import resolve_job_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``."""
    return filter_known_languages(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity over five-word shingles, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def replace_private_values(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pseudonymize PII and secrets. Text lengths are preserved, so ``n_chars`` remains valid."""
    return pseudonymize(docs, get_pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share. Copies keep their ``doc_id``."""
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids``, sequence and offset in it."""
    return pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(TOKENIZER), CONTEXT_TOKENS),
        CONTEXT_TOKENS,
    )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``stages`` on the documents in order. Each stage's output is written as Parquet and read by the next.

    Outputs are published atomically, so rerunning with the ``output_dir`` of an interrupted run resumes after the
    last completed stage.
    """
    output = resolve_job_folder(spark, "corpus-pipeline", output_dir)
    docs = read_documents(spark, data_dir)
    for stage_number, (name, stage) in enumerate(stages, start=1):
        stage_output = output / f"{stage_number}-{name}"
        if not stage_output.exists():
            with output.scratch() as scratch:
                (scratch / name).write_table(stage(spark, docs, data_dir))
                (scratch / name).publish_as(stage_output)
        docs = spark.read.parquet(stage_output.path)
    return docs
