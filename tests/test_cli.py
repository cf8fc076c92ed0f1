"""Tests for the CLI, run in-process on a test Spark session. All payments are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from paysieve import cli
from paysieve.detectors.layering import LayeringRule
from paysieve.storage import VersionedStore
from paysieve.training.models import Forest
from paysieve.training.registry import ModelSelection
from tests.support import (
    collect_as_dict,
    payment,
    create_isolated_session,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, tmp_path_factory, monkeypatch):
    """Return a function that runs a CLI command and reads back its saved result."""
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(cli, "build_session", lambda *_: session)

    def run_command(*args: str):
        result_path = str(tmp_path_factory.mktemp("saved") / "result")
        cli.main([*args, "--save", result_path])
        return spark.read.parquet(result_path)

    return run_command


def parse_args(*args: str):
    return cli.build_parser().parse_args(args)


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        parse_args("--help")
    assert set(cli.COMMANDS) <= set(capsys.readouterr().out.split())


def test_options_are_parsed_to_declared_types():
    assert parse_args(
        "confusion_matrix", "data", "--thresholds", "0.1", "1"
    ).thresholds == [0.1, 1.0]
    assert parse_args(
        "throughput_1m", "data", "--start", "2026-03-02T12:00"
    ).start == datetime(2026, 3, 2, 12)
    assert parse_args("topic_replay", "data", "--dry-run").dry_run is True
    training_args = parse_args(
        "model_training_run",
        "--csv-path",
        "a.csv",
        "--algorithms",
        '{"random_forest": {"n_trees": 9}}',
    )
    assert (training_args.data_dir, training_args.algorithms) == (
        None,
        {"random_forest": Forest(n_trees=9)},
    )


def test_partial_rule_override_preserves_other_defaults():
    rule = parse_args(
        "layering_chains",
        "data",
        "--rule",
        '{"max_hops": 7, "hop": {"max_gap_sec": 900}}',
    ).rule
    assert (rule.max_hops, rule.hop.max_gap_sec) == (7, 900)
    assert (rule.min_hops, rule.hop.min_ratio) == (
        LayeringRule().min_hops,
        LayeringRule().hop.min_ratio,
    )


@pytest.mark.parametrize(
    "rule, reason",
    [('{"hops": 3}', "hops"), ('{"min_hops": 9}', "a chain needs"), ("{", "{")],
)
def test_rejects_invalid_rule_with_reason(capsys, rule, reason):
    with pytest.raises(SystemExit):
        parse_args("layering_chains", "data", "--rule", rule)
    assert reason in capsys.readouterr().err.splitlines()[-1]


def test_payments_flow_end_to_end_from_archive_to_dashboard(
    run, tables, output, model_dir
):
    broker_path = (output / "broker").path
    backfill_args = ["--from-earliest", "--once"]
    tables.add(
        "payments",
        [
            payment(f"p{n}", "a", "b", n, sender_lat=1.0, sender_lon=2.0)
            for n in range(3)
        ],
    )
    with VersionedStore(output / "tuned").next() as version:
        ModelSelection("scoring", threshold=0.0).save(version)

    run("topic_replay", tables.path, "--destination", broker_path)
    assert run("peek", broker_path, "--n-messages", "2").count() == 2
    threshold_args = ["--threshold-from", (output / "tuned").path]
    summary_df = run(
        "serve",
        broker_path,
        model_dir,
        (output / "service").path,
        *threshold_args,
        *backfill_args,
    )
    assert (
        collect_as_dict(summary_df, "query_name", "output_rows")["fraud_scoring"] == 3
    )
    run("bridge", broker_path, (output / "store").path, *backfill_args)
    panels_df = run("panels", (output / "store" / "points").path)
    assert collect_sorted_tuples(panels_df, "panel", "metric") == [
        ("fraud_rate", 100.0),
        *[("map", None)] * 3,
        ("throughput", 3.0),
    ]

    replies_df = run(
        "respond", broker_path, model_dir, (output / "responder").path, *backfill_args
    )
    assert collect_sorted_tuples(replies_df, "tx_id") == [("p0",), ("p1",), ("p2",)]


def test_serve_rejects_threshold_tuned_for_another_model(run, output, model_dir):
    with VersionedStore(output).next() as version:
        ModelSelection("another model", threshold=0.1).save(version)
    with pytest.raises(ValueError, match="tuned for another model"):
        run(
            "serve",
            output.path,
            model_dir,
            output.path,
            "--threshold-from",
            output.path,
            "--once",
        )


def test_service_skips_backlog_on_first_start_and_catches_up_on_restart(
    run, tables, output
):
    broker_path = (output / "broker").path
    tables.add("payments", [payment("p", "a", "b", 0)])
    for expected in ([], [("tx_counts_5min", 1), ("unique_recipients_1h", 1)]):
        run("topic_replay", tables.path, "--destination", broker_path)
        assert (
            collect_sorted_tuples(
                run("monitor", broker_path, (output / "monitors").path, "--once"),
                "monitor",
                "metric",
            )
            == expected
        )
