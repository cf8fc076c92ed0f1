"""Parse, validate and deduplicate the raw string rows of the training file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.barrier import prevent_pushdown
from paysieve.functions.cells import parse_cell, parse_flag, parse_label, parse_number
from paysieve.operators.dedup import first_per_key
from paysieve.operators.totals import with_share
from paysieve.schemas import DATASET, Field, RecordSchema

# Counts are also parsed as doubles, so that a value such as 3.0 is accepted.
NUMERIC_COLUMNS = tuple(
    field.name for field in DATASET.without("label") if field.kind in ("double", "int")
)

# Fields that must be parsed before a row can be validated.
_VALIDATED_FIELDS = DATASET.only("label", "amount", "tx_ts")


def _parse_field(field: Field) -> Column:
    column = F.col(field.name)
    if field.name == "label":
        return parse_label(column)
    if field.name in NUMERIC_COLUMNS:
        return parse_number(column)
    if field.kind == "boolean":
        # is_fraud duplicates the label and is never used, so it is left unparsed.
        return column if field.name == "is_fraud" else parse_flag(column).cast("int")
    return parse_cell(column, field.kind)


def cast_columns(raw_df: DataFrame, schema: RecordSchema = DATASET) -> DataFrame:
    """Cast the columns in ``schema``. Flags become 1 or 0, and unparseable values become null."""
    return raw_df.withColumns({field.name: _parse_field(field) for field in schema})


def first_violated_rule() -> Column:
    """Return the name of the first validation rule that a parsed row fails, or null if it is valid."""
    return (
        F.when(F.isnull("label"), "bad_label")
        .when(F.isnull("amount"), "missing_amount")
        .when(F.col("amount") <= 0, "nonpositive_amount")
        .when(F.isnull("sender_id"), "missing_sender")
        .when(F.isnull("recipient_id"), "missing_recipient")
        .when(F.col("sender_id") == F.col("recipient_id"), "self_payment")
        .when(F.isnull("tx_ts"), "bad_time")
    )


def clean_rows(raw_df: DataFrame, schema: RecordSchema = DATASET) -> DataFrame:
    """Return ``row_no`` and the parsed ``schema`` columns of the first valid row per ``tx_id``, by file order.

    Rows with a null ``tx_id`` are deduplicated as a single payment.
    """
    parsed_df = raw_df.withColumns(
        {
            field.name: prevent_pushdown(_parse_field(field))
            for field in _VALIDATED_FIELDS
        }
    )
    valid_df = cast_columns(
        parsed_df.where(first_violated_rule().isNull()),
        schema.without(*_VALIDATED_FIELDS.names),
    )
    projected_df = valid_df.select("row_no", *dict.fromkeys(["tx_id", *schema.names]))
    return first_per_key(projected_df, ["tx_id"], ["row_no"]).select(
        "row_no", *schema.names
    )


def get_rejected_rows(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return the raw rows missing from ``clean_df``, with their original values and a rejection ``reason``."""
    rejected_df = raw_df.join(clean_df.select("row_no"), "row_no", "anti").withColumn(
        "written", F.struct(*raw_df.columns)
    )
    reason = F.coalesce(first_violated_rule(), F.lit("duplicate"))
    return cast_columns(rejected_df, _VALIDATED_FIELDS).select(
        "written.*", reason.alias("reason")
    )


def count_cleaning_outcomes(raw_df: DataFrame) -> DataFrame:
    """Count the raw rows that are kept and those rejected by each rule, per label."""
    rule, is_valid = F.col("rule"), F.isnull("rule")
    # Group valid rows by payment and invalid rows by rule and label, so a single scan covers both.
    grouped_df = (
        cast_columns(raw_df, _VALIDATED_FIELDS)
        .select("row_no", "tx_id", "label", first_violated_rule().alias("rule"))
        .groupBy(
            rule, F.when(is_valid, F.col("tx_id")), F.when(~is_valid, F.col("label"))
        )
        .agg(
            F.min_by("label", "row_no").alias("first"),
            F.count("*").alias("n"),
            F.sum("label").alias("n_fraud"),
        )
    )

    def build_outcome(name: Column, label: Column, n_rows: Column) -> Column:
        return F.struct(
            name.alias("outcome"), label.alias("label"), n_rows.alias("n_rows")
        )

    first_label = F.col("first")
    n = F.col("n")
    n_fraud = F.col("n_fraud")
    tx_outcomes = F.array(
        build_outcome(F.lit("kept"), first_label, F.lit(1)),
        build_outcome(F.lit("duplicate"), F.lit(1), n_fraud - first_label),
        build_outcome(F.lit("duplicate"), F.lit(0), n - n_fraud - (1 - first_label)),
    )
    return (
        grouped_df.select(
            F.inline(
                F.when(is_valid, tx_outcomes).otherwise(
                    F.array(build_outcome(rule, first_label, n))
                )
            )
        )
        .where(F.col("n_rows") > 0)
        .groupBy("outcome", "label")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def compute_label_distribution(raw_df: DataFrame) -> DataFrame:
    """Compute the class balance before cleaning. Unparseable labels are counted under null."""
    counts_df = raw_df.groupBy(parse_label(F.col("label")).alias("label")).agg(
        F.count("*").alias("n_rows")
    )
    return with_share(counts_df, "n_rows", "share")
