"""Helpers for building small test tables and comparing results. All rows built here are synthetic."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from paysieve.sources.tables import TABLE_SCHEMAS
from paysieve.streaming.runtime import cached

Values = dict[str, Any]

NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)

# Exercise large-data code paths on small inputs: force hot keys, and disable broadcasts and partition coalescing.
FORCE_SKEW_HANDLING_CONF = {
    HOT_KEY_ROWS_SETTING: "3",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a new session on the same SparkContext so its settings do not leak into other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def payment(
    tx_id: str | None,
    sender: str | None,
    recipient: str | None,
    second: float,
    amount=20.0,
    **extra_fields,
) -> Values:
    parties = {"sender_id": sender, "recipient_id": recipient}
    return {
        "tx_id": tx_id,
        **parties,
        "tx_ts": at(second),
        "amount": amount,
        **extra_fields,
    }


def make_app_event(
    event_id: str, tx_id: str | None, second: float, **extra_fields: Any
) -> Values:
    return {
        "event_id": event_id,
        "tx_id": tx_id,
        "event_ts": at(second),
        **extra_fields,
    }


def mule(user_id: str) -> Values:
    return {
        "user_id": user_id,
        "account_age_days": 60,
        "monthly_tx_count": 100,
        "avg_tx_amount": 80.0,
    }


def make_point(
    tx_id: str, second: float, flagged: bool = False, **extra_fields: Any
) -> Values:
    fraud_fields = {
        "predicted_fraud": str(flagged).lower(),
        "is_fraud": int(flagged),
        "fraud_probability": 0.9 * flagged,
    }
    return {
        "tx_id": tx_id,
        "point_ts": at(second),
        "fraud_type": "none",
        **fraud_fields,
        **extra_fields,
    }


def to_json_message(record: Values) -> str:
    """Serialize a payment, app event or alert in its producer's JSON format."""
    payload = {
        "timestamp" if name in ("tx_ts", "event_ts") else name: value
        for name, value in record.items()
    }
    return json.dumps(payload, default=datetime.isoformat)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence | Values]
) -> DataFrame:
    struct = _to_struct_type(schema)
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_arrow_table(struct: StructType, rows: Iterable[Sequence | Values]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))


class Tables:
    """A directory of Parquet tables. Each write appends one file, which a streaming source picks up as new data."""

    def __init__(self, root: Path) -> None:
        self.path = str(root)
        self._file_numbers = count()
        self._offsets = count(1)
        for name in TABLE_SCHEMAS:
            (root / f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    def add(self, name: str, rows: Iterable[Sequence | Values]) -> None:
        file = Path(
            self.path, f"{name}.parquet", f"{next(self._file_numbers):05d}.parquet"
        )
        temp_file = file.with_name(f".{file.name}")
        pq.write_table(
            _to_arrow_table(_to_struct_type(TABLE_SCHEMAS[name]), rows), temp_file
        )
        temp_file.rename(file)

    def send(
        self, name: str, *messages: Values | str | None, arrival: float = 0
    ) -> None:
        """Append messages with increasing offsets. Dicts are JSON-encoded; other values are written as is."""
        payloads = (
            to_json_message(message) if isinstance(message, dict) else message
            for message in messages
        )
        self.add(
            name,
            [
                (next(self._offsets), 0, at(arrival), None, payload)
                for payload in payloads
            ],
        )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def records(result: DataFrame | pa.Table) -> list[Values]:
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def collect_sorted_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row.values())
        for row in records(result.select(*columns or result.columns))
    )


def collect_as_dict(result: DataFrame, key: str, value: str) -> dict:
    pairs = collect_sorted_tuples(result, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    assert result.columns == expected.column_names
    actual_rows = collect_sorted_tuples(result)
    expected_rows = _sort_rows(tuple(row.values()) for row in records(expected))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first so rounding errors cannot reorder rows."""
    rows = list(rows)
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        ordered = (
            row[index]
            for index in sorted(range(len(row)), key=float_indices.__contains__)
        )
        return [
            (0, 0) if value is None else (2, 0) if value != value else (1, value)
            for value in ordered
        ]

    return sorted(rows, key=sort_key)


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted


def capture_cached_texts(monkeypatch: pytest.MonkeyPatch, module: str) -> list[str]:
    """Return a list that accumulates the non-empty strings from every micro-batch cached by ``module``."""
    texts: list[str] = []

    def capture_and_cache(batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        texts.extend(
            value
            for row in batch_df.collect()
            for value in row
            if value and isinstance(value, str)
        )
        return cached(batch_df)

    monkeypatch.setattr(f"{module}.cached", capture_and_cache)
    return texts


def capture_query_plans(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession
) -> list[str]:
    """Return a list that accumulates the physical plan of each DataFrame that is counted or collected."""
    plans: list[str] = []

    def wrap_action(action: Callable[[DataFrame], Any]) -> Callable[[DataFrame], Any]:
        def wrapper(df: DataFrame) -> Any:
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    dataframe_class = type(spark.range(0))
    for name in ("count", "collect"):
        monkeypatch.setattr(
            dataframe_class, name, wrap_action(getattr(dataframe_class, name))
        )
    return plans


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(result: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or Python/pandas UDFs.

    Single-partition exchanges are allowed only after a partial aggregation.
    """
    plan = get_physical_plan(result)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in exchange_child


def roc_auc(labelled_scores: Sequence[tuple[int, float]]) -> float:
    """Compute ROC AUC by brute force over all (fraud, normal) score pairs, counting ties as half."""
    fraud_scores = np.array([score for label, score in labelled_scores if label])
    normal_scores = np.array([score for label, score in labelled_scores if not label])
    return float(
        (np.sign(np.subtract.outer(fraud_scores, normal_scores)).mean() + 1) / 2
    )
