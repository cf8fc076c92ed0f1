"""Median imputation and standardisation of numeric features."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row

from paysieve.operators.profiling import describe_numbers
from paysieve.storage import Folder


@dataclass(frozen=True)
class FeatureScale:
    """A feature's median, and its mean and population standard deviation after median imputation."""

    feature: str
    median: float | None
    mean: float | None
    deviation: float | None

    def sql(self) -> str:
        """Return a SQL expression that imputes and standardises the feature. Constant features map to 0."""
        if not self.deviation or not math.isfinite(self.deviation):
            return "0.0D"
        value = f"CAST(`{self.feature}` AS DOUBLE)"
        imputed = (
            f"IF(abs({value}) <= {sys.float_info.max!r}D, {value}, {self.median!r}D)"
        )
        return f"({imputed} - ({self.mean!r}D)) / {self.deviation!r}D"


def fit_scales(df: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Compute exact scaling statistics for each feature, in the given order."""
    stats_by_feature = {
        row["column_name"]: row
        for row in describe_numbers(df, features, {"median": 0.5}).collect()
    }
    return [_compute_imputed_scale(stats_by_feature[feature]) for feature in features]


def _compute_imputed_scale(stats: Row) -> FeatureScale:
    """Derive post-imputation moments without a second scan, since imputation only adds copies of the median."""
    if stats.n_present == 0:
        return FeatureScale(stats.column_name, None, None, None)
    if stats.min_value == stats.max_value:
        return FeatureScale(stats.column_name, stats.median, stats.median, 0.0)
    n_rows = stats.n_present + stats.n_missing
    delta = stats.median - stats.mean
    missing_rate = stats.n_missing / n_rows
    sum_sq = (
        stats.std * stats.std * (stats.n_present - 1)
        + delta * delta * stats.n_present * missing_rate
    )
    return FeatureScale(
        stats.column_name,
        stats.median,
        stats.mean + delta * missing_rate,
        math.sqrt(sum_sq / n_rows),
    )


def standardise(
    df: DataFrame, scales: Sequence[FeatureScale], keep: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        *keep, *(f"{scale.sql()} AS `{scale.feature}`" for scale in scales)
    )


def save_scales(scales: Sequence[FeatureScale], folder: Folder) -> None:
    folder.write_json("scales", [asdict(scale) for scale in scales])


def load_scales(folder: Folder) -> list[FeatureScale]:
    return [FeatureScale(**fields) for fields in folder.read_json("scales")]
