"""Tests for the corpus job CLI."""

from __future__ import annotations

from paysieve import cli
from paysieve.llm import jobs
from paysieve.llm.__main__ import COMMANDS
from tests.llm.support import documents, make_documents
from tests.support import collect_sorted_tuples


def test_parses_job_config_from_cli_options():
    args = cli.build_parser(COMMANDS).parse_args(
        ["source_mix", "data", "--mix", '{"weights": {"books": 3}}']
    )
    assert (args.mix.weights, args.mix.max_repeats) == (
        {"books": 3},
        jobs.TRAINING_MIX.max_repeats,
    )


def test_command_saves_output_and_distributes_package_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    documents(spark, make_documents(["one two", None])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for output_name in ("first", "second"):
        cli.main(
            ["token_counts", str(tmp_path), "--save", str(tmp_path / output_name)],
            COMMANDS,
        )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "second"))) == [
        (0, 7, 2, False),
        (1, 0, 0, False),
    ]
    assert sum(file.endswith(".zip") for file in spark.sparkContext.listFiles) == 1
