"""Synthetic labelled data and helpers for tree ensemble tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paysieve.storage import materialize
from paysieve.training.features import FeatureSet
from paysieve.training.models import Algorithm, FitConfig, FraudModel, TrainingSet
from tests.support import collect_as_dict

PACKED_FIT_CONFIG = FitConfig(max_dense_cells=0)
MIXED_TYPE_FEATURES = FeatureSet(
    (
        ("amount", "double"),
        ("hour", "int"),
        ("currency", "string"),
        ("app_version", "string"),
    )
)


def make_labelled_rows(
    spark: SparkSession, n_rows: int, n_versions: int, n_amounts: int = 20
) -> DataFrame:
    """Generate labelled rows with higher fraud probability for large amounts, night hours, USD and the last app version."""
    rng = np.random.default_rng(7)
    amount, hour, currency = (
        rng.integers(n_values, size=n_rows) for n_values in (n_amounts, 24, 3)
    )
    version = np.minimum(rng.integers(n_versions * 1.1, size=n_rows), n_versions - 1)
    fraud_probability = (
        0.02
        + 0.5 * (amount > 0.8 * n_amounts)
        + 0.2 * (hour < 4)
        + 0.1 * (currency == 1)
    )
    columns = {
        "row_no": np.arange(n_rows),
        "label": (
            rng.random(n_rows) < fraud_probability + 0.4 * (version == n_versions - 1)
        ).astype(np.int32),
        "amount": pa.array(amount.astype(float), mask=np.arange(n_rows) % 50 == 0),
        "hour": hour,
        "currency": [("EUR", "USD", None)[code] for code in currency],
        "app_version": [f"v{code}" for code in version],
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


def fitted(
    df: DataFrame, algorithm: Algorithm, fit_config: FitConfig = FitConfig()
) -> FraudModel:
    class_counts = {0: 0, 1: 0} | dict(df.groupBy("label").count().collect())
    return TrainingSet(df, "row_no", class_counts, MIXED_TYPE_FEATURES, fit_config).fit(
        algorithm
    )


def scores(model: FraudModel, df: DataFrame) -> dict[int, float]:
    return collect_as_dict(model.score(df), "row_no", "fraud_probability")
