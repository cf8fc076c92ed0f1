"""Jobs that profile and preprocess the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.profiling import (
    describe_numbers,
    summarize_counts,
    value_counts,
)
from paysieve.schemas import DATASET
from paysieve.sources.tables import read_table
from paysieve.storage import Folder, resolve_job_folder, materialize
from paysieve.streaming.scoring import extract_message_features
from paysieve.training import cleaning, scaling, splits, vocabulary
from paysieve.training.features import FEATURES, build_training_examples
from paysieve.training.parity import compute_feature_parity


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_rows")


def label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the raw training data after normalising its labels."""
    return cleaning.compute_label_distribution(_read_training_rows(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column of the raw training data."""
    numeric_schema = DATASET.only(*cleaning.NUMERIC_COLUMNS)
    return describe_numbers(
        cleaning.cast_columns(_read_training_rows(spark, data_dir), numeric_schema),
        numeric_schema.names,
    )


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw training column as a string: non-null count, distinct count and most frequent value."""
    return summarize_counts(
        value_counts(_read_training_rows(spark, data_dir), DATASET.names)
    ).drop("n_missing")


def training_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast, validate and deduplicate the training rows. Save the clean rows and quarantine the rest with a reason."""
    raw_df = _read_training_rows(spark, data_dir)
    output = resolve_job_folder(spark, "training_clean", output_dir)
    clean_df = (output / "clean").save_table(cleaning.clean_rows(raw_df))
    (output / "quarantine").write_table(cleaning.get_rejected_rows(raw_df, clean_df))
    return clean_df


def training_clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw training rows by label and cleaning outcome (kept, or the rejection reason)."""
    return cleaning.count_cleaning_outcomes(_read_training_rows(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that correct for class imbalance in the clean training rows."""
    return splits.weight_table(
        cleaning.clean_rows(_read_training_rows(spark, data_dir), DATASET.only("label"))
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = splits.TEST_SHARE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Randomly split the clean rows into train and test sets, stratified by label, and save both."""
    output = resolve_job_folder(spark, "stratified_split", output_dir)
    with output.scratch() as temp_folder:
        # Stage as Parquet so that column pruning limits the sampling scan to two columns.
        clean_df = (temp_folder / "clean").save_table(
            cleaning.clean_rows(_read_training_rows(spark, data_dir))
        )
        split = splits.split_by_label(clean_df, "row_no", test_share, seed)
        saved_df = (
            (output / "train")
            .save_table(split.train)
            .union((output / "test").save_table(split.test))
        )
    return saved_df.select("row_no", "label", "split")


def class_quota_sample(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = 100_000,
    fraud_share: float = 0.1,
    seed: int = splits.SEED,
) -> DataFrame:
    """Sample training rows from the archive with exactly the requested fraction of fraud."""
    label = F.col("is_fraud").cast("int").alias("label")
    labelled_df = read_table(spark, data_dir, "payments").select(
        "tx_id", "sender_id", "tx_ts", label
    )
    return splits.sample_with_fraud_share(
        labelled_df, "tx_id", max_rows, fraud_share, seed
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 22 model features and the label from the clean training rows."""
    return build_training_examples(_read_training_rows(spark, data_dir))


def train_serve_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training features with those from live messages to detect training-serving skew."""
    serving_features = extract_message_features(
        read_table(spark, data_dir, "payment_messages")
    )
    return compute_feature_parity(
        build_training_examples(_read_training_rows(spark, data_dir)), serving_features
    )


def numeric_preprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Median-impute and standardise the numeric features, saving the scaling parameters for reuse."""
    examples = materialize(
        build_training_examples(_read_training_rows(spark, data_dir), FEATURES.numeric)
    )
    scaling_params = scaling.fit_scales(examples, FEATURES.numeric)
    scaling.save_scales(
        scaling_params, resolve_job_folder(spark, "numeric_preprocess", output_dir)
    )
    return scaling.standardise(examples, scaling_params, keep=["row_no"])


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the imputation values and one-hot indices for the five categorical features."""
    return _build_and_save_vocabulary(
        spark, data_dir, resolve_job_folder(spark, "category_vocabulary", output_dir)
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the categorical features of the payment messages with the training vocabulary."""
    vocabulary_df = _build_and_save_vocabulary(
        spark, data_dir, resolve_job_folder(spark, "one_hot_encode", output_dir)
    )
    serving_features = extract_message_features(
        read_table(spark, data_dir, "payment_messages")
    )
    return vocabulary.encode_slots(
        serving_features, vocabulary_df, FEATURES.categorical, row_id="msg_offset"
    )


def _build_and_save_vocabulary(
    spark: SparkSession, data_dir: str, output: Folder
) -> DataFrame:
    examples = build_training_examples(
        _read_training_rows(spark, data_dir), FEATURES.categorical
    )
    return (output / "vocabulary").save_table(
        vocabulary.fit_vocabulary(examples, FEATURES.categorical)
    )
