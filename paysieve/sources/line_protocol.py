"""Export alert points in line protocol, the text ingestion format for time-series databases::

fraud_alert,fraud_type=none,predicted_fraud=false tx_id="p1",fraud_probability=0.02,is_fraud=0i 1772452800000000000
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.cells import finite_or_null, null_if_empty
from paysieve.functions.times import utc_date
from paysieve.operators.running import (
    RunningAggregate,
    RunningAggregatePlan,
    running_in_blocks,
    running_in_window,
)
from paysieve.operators.skew import HotKeys, Transform
from paysieve.schemas import MEASUREMENT, POINT, Field
from paysieve.sources.point_store import POINT_DATE
from paysieve.storage import Folder

TAGS = ("fraud_type", "predicted_fraud")
TIEBREAKER = "tie"
FIELDS = POINT.without("point_ts", *TAGS)

_NANOS_PER_MICRO = 1_000


def export_lines(points: DataFrame, folder: Folder) -> DataFrame:
    """Write the points as date-partitioned text files and return the written ``point_date`` and ``line`` columns.

    The database keeps one point per tag set and timestamp. When points collide, all but the first by payment id
    get a sequence number in the ``tie`` tag, which keeps series cardinality far lower than tagging by id.
    """
    lines = _with_tiebreaker(points).select(
        utc_date("point_ts").alias(POINT_DATE), _format_line().alias("line")
    )
    lines.write.partitionBy(POINT_DATE).text(folder.path)
    return (
        folder.spark.read.schema(lines.schema).text(folder.path).select(*lines.columns)
    )


def _with_tiebreaker(points: DataFrame) -> DataFrame:
    key_cols = ["point_ts", *TAGS]

    def make_transform(plan: RunningAggregatePlan) -> Transform:
        return lambda df: plan(
            df,
            key_cols,
            ["tx_id"],
            **{TIEBREAKER: RunningAggregate("sum", "one", "before")},
        )

    tagged = points.withColumns(
        {"one": F.lit(1), **{name: null_if_empty(name) for name in TAGS}}
    )
    return HotKeys.find(tagged, *key_cols).route(
        tagged, make_transform(running_in_window), make_transform(running_in_blocks)
    )


def _format_line() -> Column:
    """Format a point as one line, omitting null tags and null or non-finite fields."""
    tags = (
        F.concat(F.lit(f"{name}="), _escape(F.col(name).cast("string"), ", ="))
        for name in (*TAGS, TIEBREAKER)
    )
    fields = (
        F.concat(F.lit(f"{field.name}="), _format_field_value(field))
        for field in FIELDS
    )
    nanos = F.unix_micros("point_ts").cast("decimal(20)") * _NANOS_PER_MICRO
    return F.concat_ws(
        " ",
        F.concat_ws(",", F.lit(MEASUREMENT), *tags),
        F.concat_ws(",", *fields),
        nanos,
    )


def _format_field_value(field: Field) -> Column:
    value = F.col(field.name)
    if field.kind == "string":
        return F.concat(F.lit('"'), _escape(value, '"'), F.lit('"'))
    return (
        F.concat(value, F.lit("i"))
        if field.kind == "int"
        else finite_or_null(value).cast("string")
    )


def _escape(text: Column, special_chars: str) -> Column:
    """Backslash-escape backslashes and ``special_chars``, and replace line breaks with escape sequences."""
    escaped = F.regexp_replace(text, rf"[\\{special_chars}]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r")
    )
