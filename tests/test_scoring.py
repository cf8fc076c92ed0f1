"""Tests for streaming, service and batch scoring with a saved model. Messages built here are synthetic."""

from __future__ import annotations

import json
import shutil
import statistics
import time
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paysieve.analytics.alerts import LATENCY_TARGET_MS
from paysieve.plans import dashboard_sql, ingest_sql, modelling, streams
from paysieve.schemas import ALERT, PAYMENT, RISK
from paysieve.sources.brokers import FolderBroker, KafkaBroker
from paysieve.sources.json_records import encode_json
from paysieve.sources.tables import read_table, stream_table
from paysieve.storage import Folder
from paysieve.streaming.scoring import ScoringStream, build_payment_alerts, risk_replies
from paysieve.streaming.service import DetectorService, ServiceSettings
from paysieve.training.models import Boosting
from paysieve.training.runs import train_for_scoring
from tests.support import (
    to_json_message,
    at,
    capture_cached_texts,
    create_df,
    collect_as_dict,
    payment,
    get_physical_plan,
    records,
    roc_auc,
    run_sql,
    create_isolated_session,
    collect_sorted_tuples,
)


@dataclass(frozen=True)
class UnreachableBroker(FolderBroker):
    def publish(self, topic, messages, delivery):
        raise ConnectionError("the broker is down")


@pytest.fixture(scope="module")
def decoded(sample_dir) -> dict[int, dict]:
    return {
        row["msg_offset"]: row
        for row in records(run_sql(sample_dir, ingest_sql.PAYMENT_DECODE))
    }


def test_scoring_stream_scores_every_message_with_high_auc(
    spark, sample_dir, model_dir, decoded
):
    alerts = records(
        streams.fraud_scoring_stream(spark, sample_dir, model_dir=model_dir)
    )
    assert sorted(alert["msg_offset"] for alert in alerts) == sorted(decoded)
    for alert in alerts:
        payment_row, probability = (
            decoded[alert["msg_offset"]],
            alert["fraud_probability"],
        )
        assert all(
            alert[name] == (payment_row[name] or "")
            for name in ("tx_id", "fraud_type", "sender_city")
        )
        assert all(
            alert[name] == payment_row[name] for name in ("sender_lat", "sender_lon")
        )
        assert 0 <= probability == round(probability, 4) <= 1
        assert alert["predicted_fraud"] == (probability >= 0.87) or probability == 0.87
    labelled = [
        (decoded[alert["msg_offset"]]["is_fraud"], alert["fraud_probability"])
        for alert in alerts
    ]
    assert roc_auc([row for row in labelled if row[0] is not None]) > 0.9


def test_scoring_stream_scores_all_edge_case_messages(spark, hostile_dir, model_dir):
    alerts = streams.fraud_scoring_stream(spark, hostile_dir, model_dir=model_dir)
    scores = collect_as_dict(alerts, "msg_offset", "fraud_probability")
    assert sorted(scores) == sorted(
        run_sql(hostile_dir, ingest_sql.PAYMENT_DECODE)["msg_offset"].to_pylist()
    )
    assert all(0 <= score <= 1 for score in scores.values())


def test_scoring_has_no_shuffle_or_label_leakage(spark, model):
    labels = [
        {"is_fraud": True, "fraud_type": "layering"},
        {"is_fraud": False, "fraud_type": ""},
        {},
    ]
    payments = create_df(
        spark, PAYMENT.struct, [payment("p", "a", "b", 0, **label) for label in labels]
    )
    alerts = build_payment_alerts(payments, model, threshold=0.87)
    assert len(set(collect_sorted_tuples(alerts, "fraud_probability"))) == 1
    assert "Exchange" not in get_physical_plan(alerts)


def test_failed_publish_is_retried_after_restart(spark, tables, output, model):
    tables.send(
        "payment_messages",
        payment("p", "a", "b", 0),
        "cut off {",
        payment(None, "a", "b", 0),
    )
    messages = stream_table(spark, tables.path, "payment_messages")
    with pytest.raises(StreamingQueryException, match="the broker is down"):
        ScoringStream(output, model, UnreachableBroker(output / "topics")).drain(
            messages
        )

    job = ScoringStream(output, model, FolderBroker(output / "topics"), threshold=0.0)
    job.drain(messages)
    published = collect_sorted_tuples(job.broker.read("alerts"), "msg_key", "msg_value")
    assert [(key, list(json.loads(value))) for key, value in published] == [
        (None, ALERT.names),
        ("p", ALERT.names),
    ]
    assert collect_sorted_tuples(job.quarantine.read(), "msg_value") == [("cut off {",)]
    assert job.reports() == [
        {"rows": 2, "flagged": 2, "quarantined": 1, "flagged_pct": 100.0}
    ]


def test_scoring_stream_caches_raw_messages_only_for_quarantine(
    spark, monkeypatch, tables, output, model
):
    cached_texts = capture_cached_texts(monkeypatch, ScoringStream.__module__)
    payment_json = to_json_message(payment("p", "a", "b", 0))
    tables.add(
        "payment_messages",
        [(1, 3, at(5), "a", payment_json), (2, 4, at(6), "c", "cut off {")],
    )
    job = ScoringStream(output, model, FolderBroker(output / "topics"))
    job.drain(stream_table(spark, tables.path, "payment_messages"))
    assert sorted(cached_texts) == ["c", "cut off {", "p"]
    [(*envelope, alert)] = collect_sorted_tuples(job.broker.read("alerts"))
    assert (envelope, list(json.loads(alert))) == ([1, 3, at(5), "p"], ALERT.names)
    assert collect_sorted_tuples(job.quarantine.read()) == [
        (2, 4, at(6), "c", "cut off {")
    ]


def test_scoring_stream_skips_expired_unread_messages(spark, output, model):
    broker = FolderBroker(output / "topics")

    def publish_payment(tx_id: str, offset: int) -> None:
        message = (offset, tx_id, to_json_message(payment(tx_id, "a", "b", 0)))
        broker.publish(
            "paid",
            create_df(
                spark, "msg_offset bigint, msg_key string, msg_value string", [message]
            ),
            tx_id,
        )

    publish_payment("history", 0)
    messages = broker.subscribe("paid", newest_for=output)
    publish_payment("expired", 1)
    publish_payment("waiting", 2)
    with pytest.raises(StreamingQueryException, match="the broker is down"):
        ScoringStream(output, model, UnreachableBroker(broker.root)).drain(messages)
    shutil.rmtree((broker.root / "paid" / "expired").path)
    publish_payment("new", 3)
    job = ScoringStream(output, model, broker)
    job.drain(messages)
    assert collect_sorted_tuples(job.published_alerts(), "tx_id") == [
        ("new",),
        ("waiting",),
    ]


def test_dashboard_counts_every_scored_message(spark, sample_dir, model_dir, decoded):
    rollup_rows = records(
        streams.payments_to_dashboard(spark, sample_dir, model_dir=model_dir)
    )
    n_fraud = sum(row["is_fraud"] is True for row in decoded.values())
    assert sum(row["tx_per_min"] for row in rollup_rows) == len(decoded)
    assert n_fraud / 2 < sum(row["flagged"] for row in rollup_rows) < 1.5 * n_fraud


def test_service_resumes_with_latest_model(
    spark, sample_dir, tables, output, model_dir, tmp_path
):
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})
    registry = Folder(spark, str(shutil.copytree(model_dir, tmp_path / "models")))

    def send_payment_and_run_service() -> DetectorService:
        tables.send("payment_messages", payment("p", "a", "b", 0))
        service = DetectorService(
            session, ServiceSettings(registry.path, output.path, trigger_sec=None)
        )
        service.run(stream_table(session, tables.path, "payment_messages"))
        return service

    send_payment_and_run_service()
    send_payment_and_run_service()
    train_for_scoring(
        read_table(spark, sample_dir, "training_rows"),
        registry,
        Boosting(n_trees=1, max_depth=1),
    )
    service = send_payment_and_run_service()
    scores = collect_as_dict(
        service.scoring.published_alerts(), "msg_offset", "fraud_probability"
    )
    assert scores[1] == scores[2] != scores[3]
    assert collect_sorted_tuples(service.account()) == [
        ("fraud_scoring", 3, 3),
        ("tx_counts_5min", 1, 3),
        ("unique_recipients_1h", 1, None),
    ]


def test_service_fails_to_start_without_model(spark, output):
    with pytest.raises(FileNotFoundError):
        DetectorService(
            spark, ServiceSettings((output / "no models").path, output.path)
        )
    assert not output.exists()


def test_service_stops_all_queries_when_one_fails(spark, tables, output, model_dir):
    tables.send("payment_messages", payment("p", "a", "b", 0))
    service = DetectorService(
        spark,
        ServiceSettings(model_dir, output.path),
        UnreachableBroker(output / "topics"),
    )
    with pytest.raises(StreamingQueryException, match="the broker is down"):
        service.run(stream_table(spark, tables.path, "payment_messages"))
    assert not spark.streams.active


def test_risk_replies_meet_latency_target_with_kafka_trigger(spark, model):
    rate_stream = (
        spark.readStream.format("rate")
        .options(rowsPerSecond=200, numPartitions=1)
        .load()
    )
    messages = rate_stream.withColumn("tx_id", F.col("value").cast("string")).select(
        F.col("value").alias("msg_offset"),
        F.lit(0).alias("partition_no"),
        F.col("timestamp").alias("broker_ts"),
        F.lit("a").alias("msg_key"),
        encode_json(PAYMENT.only("tx_id")).alias("msg_value"),
    )
    writer = (
        risk_replies(messages, model).writeStream.format("memory").queryName("replies")
    )
    query = writer.trigger(**KafkaBroker.fastest_trigger).start()
    try:
        deadline = time.monotonic() + 60
        while spark.table("replies").count() < 1_000 and time.monotonic() < deadline:
            query.awaitTermination(1)
        latest_rows = collect_sorted_tuples(
            spark.table("replies"), "msg_offset", "msg_key", "msg_value"
        )[-200:]
    finally:
        query.stop()
    replies = {key: json.loads(value) for _, key, value in latest_rows}
    assert all(
        list(reply) == RISK.names and reply["tx_id"] == key
        for key, reply in replies.items()
    )
    assert (
        statistics.median(reply["latency_ms"] for reply in replies.values())
        < LATENCY_TARGET_MS
    )


def test_batch_scoring_handles_files_with_missing_columns(
    spark, sample_dir, model_dir, output
):
    ingested_rows = records(run_sql(sample_dir, ingest_sql.DATASET_CSV_INGEST))
    labels = {
        (row["file_name"], row["line_no"], row["tx_id"]): row["label"]
        for row in ingested_rows
    }
    scored_rows = collect_sorted_tuples(
        modelling.score_delivered_files(spark, sample_dir, output.path, model_dir)
    )
    scores = {row[:3]: row[3] for row in scored_rows}
    assert len(scored_rows) == len(labels) and scores.keys() == labels.keys()
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        roc_auc(
            [
                (label, scores[row_key])
                for row_key, label in labels.items()
                if label is not None
            ]
        )
        > 0.85
    )
    assert output.read_json("incomplete_files")["files_lacking_features"] > 0


def test_backfill_of_unscored_payments_matches_streaming_alerts(
    spark, hostile_dir, tables, model_dir
):
    unscored_sql = f"SELECT DISTINCT * FROM payments SEMI JOIN ({dashboard_sql.UNSCORED_PAYMENTS}) USING (tx_id)"
    tables.send("payment_messages", *records(run_sql(hostile_dir, unscored_sql)))
    stream_alerts = collect_sorted_tuples(
        streams.fraud_scoring_stream(spark, tables.path, model_dir=model_dir),
        *ALERT.names,
    )
    assert (
        collect_sorted_tuples(
            modelling.rescore_unscored_payments(spark, hostile_dir, model_dir=model_dir)
        )
        == stream_alerts
        != []
    )
