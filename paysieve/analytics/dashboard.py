"""Queries over stored alert points for the four dashboard panels: throughput, fraud rate, scenarios and map."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.payments import NO_SCENARIO
from paysieve.functions.cells import is_finite
from paysieve.operators.totals import with_share
from paysieve.schemas import MEASUREMENT, SCENARIOS

# Fraud rates, in percent, at which the panel turns yellow and red.
YELLOW_THRESHOLD_PCT = 5
RED_THRESHOLD_PCT = 15

NUMERIC_FIELDS = ("fraud_probability", "is_fraud", "sender_lat", "sender_lon")


def is_flagged() -> Column:
    return F.col("predicted_fraud") == "true"


def aggregate_by_minute(points: DataFrame) -> DataFrame:
    """Compute the point count, predicted fraud count and fraud percentage for each non-empty UTC minute."""
    return (
        points.groupBy(F.window("point_ts", "1 minute"))
        .agg(F.count("*").alias("tx_per_min"), F.sum("is_fraud").alias("flagged"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "tx_per_min",
            "flagged",
            (100 * F.col("flagged") / F.col("tx_per_min")).alias("fraud_rate_pct"),
        )
    )


def throughput(points: DataFrame) -> DataFrame:
    return aggregate_by_minute(points).select(
        "window_start", "window_end", "tx_per_min"
    )


def fraud_rate(points: DataFrame) -> DataFrame:
    """Return the fraud rate and warning ``level`` per minute. Integer arithmetic keeps the threshold checks exact."""

    def meets_threshold(threshold_pct: int) -> Column:
        return 100 * F.col("flagged") >= threshold_pct * F.col("tx_per_min")

    level = (
        F.when(meets_threshold(RED_THRESHOLD_PCT), "red")
        .when(meets_threshold(YELLOW_THRESHOLD_PCT), "yellow")
        .otherwise("green")
    )
    return aggregate_by_minute(points).select(
        "window_start", "window_end", "fraud_rate_pct", level.alias("level")
    )


def _filter_flagged_with_scenario(points: DataFrame) -> DataFrame:
    return points.where(is_flagged() & ~F.col("fraud_type").isin(NO_SCENARIO, ""))


def _count_alerts_by_scenario(points: DataFrame) -> DataFrame:
    return (
        _filter_flagged_with_scenario(points)
        .groupBy("fraud_type")
        .agg(F.count("*").alias("n_alerts"))
    )


def compute_scenario_breakdown(points: DataFrame) -> DataFrame:
    """Count flagged points per reported scenario and add each scenario's percentage of the total."""
    return with_share(
        _count_alerts_by_scenario(points), "n_alerts", "share_pct", scale=100.0
    )


def pivot_scenario_counts(points: DataFrame) -> DataFrame:
    """Pivot flagged point counts into one row, with a column per known scenario plus ``other_types``."""
    scenario = F.col("fraud_type")
    return _filter_flagged_with_scenario(points).agg(
        *(F.count_if(scenario == name).alias(name) for name in SCENARIOS),
        F.count_if(~scenario.isin(*SCENARIOS)).alias("other_types"),
    )


def get_map_points(points: DataFrame) -> DataFrame:
    """Return the flagged points that have a location."""
    has_location = is_finite(F.col("sender_lat")) & is_finite(F.col("sender_lon"))
    return points.where(is_flagged() & has_location).select(
        "point_ts", "tx_id", "sender_lat", "sender_lon", "fraud_type"
    )


def unpivot_numeric_fields(points: DataFrame) -> DataFrame:
    """Unpivot to one row per point and finite numeric field, the long format that time-series tools expect."""
    id_columns = ["point_ts", "tx_id", "predicted_fraud", "fraud_type"]
    return (
        points.unpivot(id_columns, list(NUMERIC_FIELDS), "field_name", "field_value")
        .where(is_finite(F.col("field_value")))
        .withColumn("measurement", F.lit(MEASUREMENT))
        .select(
            "point_ts",
            "tx_id",
            "field_name",
            "measurement",
            "predicted_fraud",
            "fraud_type",
            "field_value",
        )
    )


def build_dashboard_panels(points: DataFrame) -> DataFrame:
    """Union the four panels. Per-minute rows use the window end as their timestamp, and unused columns are null."""
    time_series = (
        aggregate_by_minute(points)
        .withColumnsRenamed(
            {
                "window_end": "panel_ts",
                "tx_per_min": "throughput",
                "fraud_rate_pct": "fraud_rate",
            }
        )
        .unpivot("panel_ts", ["throughput", "fraud_rate"], "panel", "metric")
    )
    scenarios = _count_alerts_by_scenario(points).select(
        F.lit("scenarios").alias("panel"),
        "fraud_type",
        F.col("n_alerts").cast("double").alias("metric"),
    )
    map_points = (
        get_map_points(points)
        .withColumnRenamed("point_ts", "panel_ts")
        .withColumn("panel", F.lit("map"))
    )
    panels = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [time_series, scenarios, map_points],
    )
    return panels.select(
        "panel", "panel_ts", "fraud_type", "tx_id", "metric", "sender_lat", "sender_lon"
    )
