"""Tests that compare job output on small synthetic tables with hand-computed results."""

from __future__ import annotations

import pytest

from paysieve.plans import (
    dashboard,
    detection,
    evaluation,
    ingest,
    preparation,
    streams,
)
from tests.support import (
    at,
    collect_as_dict,
    payment,
    make_point,
    create_isolated_session,
    collect_sorted_tuples,
)


def make_raw_row(row_no: int, **overrides: str | None) -> dict:
    """Build a raw training row from valid defaults and the given column overrides."""
    defaults = {
        "tx_id": f"t{row_no}",
        "sender_id": "a",
        "recipient_id": "b",
        "amount": "10",
        "label": "0",
    }
    return {"row_no": row_no, **defaults, "tx_ts": "2026-03-02 12:00:00", **overrides}


def test_cleaning_keeps_first_valid_row_per_tx_id_and_quarantines_the_rest(
    spark, tables, output
):
    rows = [
        make_raw_row(1, tx_id="x", label="pending", amount="0"),
        make_raw_row(
            2, tx_id="x", label=" YES ", amount=" 1.25e2 ", device_trusted="True"
        ),
        make_raw_row(3, tx_id="x"),
        make_raw_row(4, amount="12,50"),
        make_raw_row(5, amount="nan", label="fraud"),
        make_raw_row(6, amount="-1", sender_id=None),
        make_raw_row(7, sender_id=None, recipient_id=None),
        make_raw_row(8, recipient_id=None),
        make_raw_row(9, recipient_id="a", tx_ts=None),
        make_raw_row(10, tx_ts="2026-02-30T00:00:00"),
        make_raw_row(
            11, tx_id=None, tx_ts="2026-03-02T14:00:01+02:00", device_trusted="yes"
        ),
        make_raw_row(12, tx_id=None),
    ]
    tables.add("training_rows", rows)
    clean_df = preparation.training_clean(spark, tables.path, output.path)
    assert collect_sorted_tuples(
        clean_df, "row_no", "amount", "label", "device_trusted", "tx_ts"
    ) == [
        (2, 125.0, 1, 1, at(0)),
        (11, 10.0, 0, None, at(1)),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet((output / "quarantine").path), "row_no", "amount", "reason"
    ) == [
        (1, "0", "bad_label"),
        (3, "10", "duplicate"),
        (4, "12,50", "missing_amount"),
        (5, "nan", "missing_amount"),
        (6, "-1", "nonpositive_amount"),
        (7, "10", "missing_sender"),
        (8, "10", "missing_recipient"),
        (9, "10", "self_payment"),
        (10, "10", "bad_time"),
        (12, "10", "duplicate"),
    ]
    assert collect_sorted_tuples(
        preparation.training_clean_report(spark, tables.path)
    ) == [
        ("bad_label", None, 1),
        ("bad_time", 0, 1),
        ("duplicate", 0, 2),
        ("kept", 0, 1),
        ("kept", 1, 1),
        ("missing_amount", 0, 1),
        ("missing_amount", 1, 1),
        ("missing_recipient", 0, 1),
        ("missing_sender", 0, 1),
        ("nonpositive_amount", 0, 1),
        ("self_payment", 0, 1),
    ]


def test_invalid_json_lines_are_quarantined_with_file_name_and_line_number(
    spark, tables, output
):
    lines = [
        '{"tx_id": "a", "label": 1.0}',
        "",
        '{"tx_id":"b"},null] junk',
        ' {"tx_id": 7, "label": 1} ',
    ]
    tables.add(
        "dataset_lines",
        [
            *(("d.jsonl", i, line) for i, line in enumerate(lines, 1)),
            ("d.csv", 1, "tx_id"),
        ],
    )
    ingested_df = ingest.dataset_jsonl_ingest(spark, tables.path, output.path)
    assert collect_sorted_tuples(ingested_df, "line_no", "tx_id", "label") == [
        (1, "a", None),
        (4, "7", 1),
    ]
    quarantine_df = spark.read.parquet((output / "quarantine").path)
    assert collect_sorted_tuples(
        quarantine_df, "file_name", "line_no", "line_text"
    ) == [("d.jsonl", 2, ""), ("d.jsonl", 3, lines[2])]


def test_schema_violations_counts_valid_missing_and_mistyped_values_per_field(
    spark, tables
):
    tables.send(
        "payment_messages",
        '{"amount": 5, "pin_failures": 3, "tx_id": "a", "timestamp": "2026-03-02 12:00:00"}',
        '{"amount": "5", "pin_failures": 3.0, "tx_id": 7, "timestamp": "yesterday"}',
        '{"amount": NaN, "pin_failures": 2147483648, "tx_id": null, "x": {"timestamp": "2026-03-02 12:00:00"}}',
        "no object",
    )
    counts = {
        (topic, field): rest
        for topic, field, *rest in collect_sorted_tuples(
            ingest.schema_violations(spark, tables.path)
        )
    }
    expected = {
        "amount": [1, 1, 1],
        "pin_failures": [1, 0, 2],
        "tx_id": [1, 1, 1],
        "timestamp": [1, 1, 1],
    }
    assert len(counts) == 33
    for (topic, field), actual in counts.items():
        assert actual == (
            expected.get(field, [0, 3, 0]) if topic == "transactions" else [0, 0, 0]
        )


def test_late_payment_audit_identifies_rows_late_only_due_to_future_timestamp(
    spark, tables
):
    for arrival_sec, event_sec in [(0, 1_000), (9, 5), (10, 6), (330, 330), (340, 299)]:
        tables.send(
            "payment_messages", payment("p", "a", "b", event_sec), arrival=arrival_sec
        )
    assert collect_sorted_tuples(ingest.late_payment_audit(spark, tables.path)) == [
        (1, at(1_000), None, None, False, False),
        (2, at(5), None, None, False, False),
        (3, at(6), at(970), at(-25), True, False),
        (4, at(330), at(970), at(-24), True, False),
        (5, at(299), at(970), at(300), True, True),
    ]


def test_category_vocabulary_one_hot_encoding_and_train_serve_parity(spark, tables):
    currencies = ["pln", "PLN", "EUR", None]
    tables.add(
        "training_rows",
        [make_raw_row(i, currency=currency) for i, currency in enumerate(currencies)],
    )
    serving_payments = [
        payment("p", "a", "b", 0, 20.0, currency="pln"),
        payment("q", "a", "c", 0, 40.0, currency=""),
    ]
    tables.send("payment_messages", *serving_payments, {}, {})
    assert collect_sorted_tuples(
        preparation.category_vocabulary(spark, tables.path)
    ) == [
        ("currency", "EUR", 2, True, 0),
        ("currency", "PLN", 1, False, 1),
        ("currency", "pln", 1, False, 2),
        ("sender_recipient_pair", "a->b", 4, True, 3),
    ]
    assert collect_sorted_tuples(preparation.one_hot_encode(spark, tables.path)) == [
        (1, 2, None, None, None, 3, 4),
        (2, None, None, None, None, None, 4),
        (3, 0, None, None, None, 3, 4),
        (4, 0, None, None, None, 3, 4),
    ]
    parity = {
        feature: stats
        for feature, *stats in collect_sorted_tuples(
            preparation.train_serve_parity(spark, tables.path)
        )
    }
    assert parity["currency"] == [0.25, 0.5, None, None, 0.5]
    assert parity["amount"] == [0.0, 0.5, 10.0, 30.0, None]
    assert parity["event_delay_sec"] == [1.0, 0.0, None, 0.0, None]


def test_pr_curve_and_min_cost_threshold_with_tied_scores(spark, tables):
    labelled_scores = [
        (1, 1.0),
        (1, 0.5),
        (0, 0.5),
        (0, 0.5),
        (0, 0.1),
        (2, 0.7),
        (1, 1.5),
    ]
    tables.add(
        "holdout_scores",
        [(f"p{i}", "m", *row) for i, row in enumerate(labelled_scores)],
    )
    assert collect_sorted_tuples(
        evaluation.pr_curve(spark, tables.path).drop("model_name")
    ) == [
        (0.1, False, 0.4, 1.0, pytest.approx(4 / 7)),
        (0.5, False, 0.5, 1.0, pytest.approx(2 / 3)),
        (1.0, False, 1.0, 0.5, pytest.approx(2 / 3)),
        (1.0, True, 1.0, 0.0, 0.0),
    ]
    assert collect_sorted_tuples(evaluation.threshold_by_cost(spark, tables.path)) == [
        ("m", 0.5, 2, 0, 2.0, 18.0)
    ]
    assert collect_sorted_tuples(
        evaluation.threshold_by_cost(spark, tables.path, review_cost=5)
    ) == [("m", 1.0, 0, 1, 10.0, 10.0)]


def test_detectors_are_evaluated_against_reported_fraud_types(spark, tables):
    rows = [
        payment("out", "a", "b", 0, 100.0, fraud_type="round_trip"),
        payment("back", "b", "a", 60, 95.0, fraud_type=""),
        *(
            payment(f"missed{i}", "c", None, 0, fraud_type="round_trip")
            for i in range(3)
        ),
        payment("lone", "d", "e", 0, fraud_type="layering"),
    ]
    tables.add("payments", rows * 2)
    assert collect_sorted_tuples(detection.detector_quality(spark, tables.path)) == [
        ("account_takeover", 0, 0, 0, None, None),
        ("geo_anomaly", 0, 0, 0, None, None),
        ("layering", 0, 1, 0, None, 0.0),
        ("rapid_fire", 0, 0, 0, None, None),
        ("round_trip", 2, 4, 1, 0.5, 0.25),
    ]


def test_fraud_rate_level_changes_exactly_at_thresholds(spark, tables):
    counts_by_window = {0: (0, 1), 60: (1, 21), 120: (1, 20), 240: (3, 20)}
    for window_start, (n_flagged, n_points) in counts_by_window.items():
        points = [
            make_point(f"p{i}", window_start + 59.999999 * (i % 2), i < n_flagged)
            for i in range(n_points)
        ]
        tables.add("alert_points", points)
    assert collect_sorted_tuples(
        dashboard.fraud_rate_1m(spark, tables.path),
        "window_start",
        "fraud_rate_pct",
        "level",
    ) == [
        (at(0), 0.0, "green"),
        (at(60), pytest.approx(100 / 21), "green"),
        (at(120), 5.0, "yellow"),
        (at(240), 15.0, "red"),
    ]


def test_payment_is_counted_in_five_sliding_windows(spark, tables):
    tables.send(
        "payment_messages",
        payment("p", None, "b", 59.999999),
        payment("q", None, "b", 60),
    )
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})
    counts = collect_as_dict(
        streams.tx_count_sliding_5min_stream(session, tables.path),
        "window_start",
        "tx_count_last_5min",
    )
    assert counts == {
        at(-240): 1,
        at(-180): 2,
        at(-120): 2,
        at(-60): 2,
        at(0): 2,
        at(60): 1,
    }
