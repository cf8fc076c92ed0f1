"""Pipeline that turns raw documents into packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.llm import stages

STAGES = [
    ("language_id", stages.filter_languages),
    ("near_duplicates", stages.remove_near_duplicates),
    ("pii", stages.replace_private_values),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the packed chunks with their token ids."""
    return stages.run_stages(spark, sf_dir, STAGES, output_dir)
