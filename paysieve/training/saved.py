"""Metadata for MLlib's persistence format, used to load models fitted on packed rows as MLlib models."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.sql import SparkSession


def get_explicit_params(estimator: Estimator) -> dict[str, object]:
    return {
        param.name: estimator.getOrDefault(param)
        for param in estimator.params
        if estimator.isSet(param)
    }


def saved_metadata(
    spark: SparkSession,
    java_class: str,
    name: str,
    settings: Mapping[str, object],
    **sizes: int,
) -> str:
    metadata = {"class": f"org.apache.spark.ml.{java_class}", "uid": name, **sizes}
    metadata |= {"timestamp": int(time.time() * 1_000), "sparkVersion": spark.version}
    return json.dumps({**metadata, "paramMap": settings, "defaultParamMap": {}})
