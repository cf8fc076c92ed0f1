"""Compare approximate jobs with exact results, using synthetic data large enough to make sketches lossy."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pytest

from paysieve.plans import (
    archive,
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    streams,
)
from tests.hostile_tables import HostileTables
from tests.support import (
    Tables,
    at,
    collect_as_dict,
    payment,
    make_point,
    records,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case tables plus many typical rows and return their directory."""
    tables = Tables(tmp_path_factory.mktemp("estimates"))
    rng = np.random.default_rng(19)
    HostileTables(seed=2).fill(tables)
    amounts = rng.lognormal(4, 1, 40_000)
    delays = rng.exponential(0.3, 40_000) - 0.05
    tables.add(
        "payments",
        [
            payment(f"m{n}", f"s{n % 9_000}", "r", 3 * n, amount)
            for n, amount in enumerate(amounts)
        ],
    )
    tables.add(
        "alert_points",
        [make_point(f"m{n}", 3 * n + delay) for n, delay in enumerate(delays)],
    )
    labels = (rng.random(40_000) < 0.1).astype(int)
    base_scores = 1 / (1 + np.exp(-rng.normal(labels)))
    for name, scores in {
        "spread": base_scores,
        "crowded": 0.5 + base_scores / 1e9,
        "coarse": base_scores.round(1),
    }.items():
        tables.add(
            "holdout_scores",
            [(f"s{n}", name, *row) for n, row in enumerate(zip(labels, scores))],
        )
    return tables.path


def assert_near_quantile(
    estimate: float, sorted_values: Sequence[float], q: float, rank_error: float
) -> None:
    min_rank = max(math.floor((q - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((q + rank_error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_profile_approx_is_close_to_exact_profile(spark, data_dir):
    payments = run_sql(data_dir, "FROM payments").to_pydict()
    profile = records(archive.profile_approx(spark, data_dir))
    assert len(profile) == 10
    for row in profile:
        non_null_values = [
            value for value in payments[row["column_name"]] if value is not None
        ]
        is_string = isinstance(non_null_values[0], str)
        values = sorted(
            value for value in non_null_values if is_string or math.isfinite(value)
        )
        assert row["n_present"] == len(values)
        assert row["n_distinct"] == pytest.approx(len(set(values)), rel=0.04)
        for name, q in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            if is_string:
                assert row[name] is None
            else:
                assert_near_quantile(row[name], values, q, 0.001)


def test_profile_approx_lists_every_column_for_empty_archive(spark, empty_dir):
    assert (
        collect_sorted_tuples(
            archive.profile_approx(spark, empty_dir), "n_present", "n_distinct", "p50"
        )
        == [(0, 0, None)] * 10
    )


def test_alert_latency_counts_are_exact_and_quantiles_within_tolerance(spark, data_dir):
    delays_by_date = {
        row["tx_date"]: row["delays_ms"]
        for row in records(run_sql(data_dir, dashboard_sql.DAILY_ALERT_DELAYS))
    }
    for row in records(dashboard.alert_latency(spark, data_dir)):
        delays = delays_by_date.pop(row["tx_date"])
        assert (row["n_scored"], row["max_ms"]) == (len(delays), delays[-1])
        assert row["n_within_goal"] == sum(delay < 200 for delay in delays)
        for name, q in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            assert_near_quantile(row[name], delays, q, 0.001)
    assert not delays_by_date


def test_roc_auc_approx_is_within_tolerance_across_score_distributions(spark, data_dir):
    exact = records(run_sql(data_dir, evaluation_sql.MODEL_LEADERBOARD))
    estimated = {
        row["model_name"]: row
        for row in records(evaluation.roc_auc_approx(spark, data_dir))
    }
    assert len(estimated) == len(exact)
    for expected in exact:
        row = estimated[expected["model_name"]]
        assert row["n_fraud"] + row["n_normal"] == expected["n_rows"]
        assert row["roc_auc"] == pytest.approx(expected["roc_auc"], abs=0.003)


def test_unique_recipients_stream_is_within_tolerance_and_ignores_duplicates(
    spark, tables, output
):
    n_recipients = {"hub": 5_000, "busy": 120, "few": 3, None: 2}
    messages = [
        payment("p", sender, f"r{n}", n % 3_600)
        for sender, count in n_recipients.items()
        for n in range(count)
    ]
    tables.send(
        "payment_messages",
        *messages,
        payment("p", "nobody", None, 0),
        '{"sender_id": "untimed"}',
        "broken",
    )
    first_run_df = streams.unique_recipients_1h_stream(spark, tables.path, output.path)
    estimates = collect_as_dict(first_run_df, "sender_id", "unique_recipients_1h")
    assert estimates == pytest.approx(n_recipients | {"nobody": 0}, rel=0.15)
    assert set(collect_sorted_tuples(first_run_df, "window_start", "window_end")) == {
        (at(0), at(3_600))
    }

    tables.send("payment_messages", *messages)
    second_run_df = streams.unique_recipients_1h_stream(spark, tables.path, output.path)
    assert (
        collect_as_dict(second_run_df, "sender_id", "unique_recipients_1h") == estimates
    )
