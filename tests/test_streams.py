"""Tests for checkpoint recovery, late data and state across streaming runs. All messages are synthetic."""

from __future__ import annotations

import shutil
from datetime import datetime, timezone
from pathlib import Path

import pytest

from paysieve.concurrency import map_concurrently
from paysieve.plans import streams, streams_sql
from paysieve.sources.batch_tables import CarryoverState
from paysieve.sources.brokers import FolderBroker
from paysieve.sources.tables import BATCH_BYTES_SETTING, stream_table
from paysieve.storage import VersionedStore
from paysieve.streaming.alerts import AlertBridge
from paysieve.streaming.feed import MonitorFeed
from paysieve.streaming.intake import ArchiveMerge, PaymentDeduplicator
from paysieve.streaming.joins import PaymentEventJoin
from paysieve.streaming.monitors import PAYMENT_COUNTS, SenderMonitor, WatermarkPolicy
from paysieve.streaming.patterns import BurstStream, RoundTripStream
from paysieve.streaming.runtime import supervise
from tests.support import (
    make_app_event,
    to_json_message,
    capture_query_plans,
    assert_same_rows,
    at,
    capture_cached_texts,
    create_df,
    collect_as_dict,
    payment,
    make_point,
    run_sql,
    create_isolated_session,
    collect_sorted_tuples,
)


@pytest.fixture
def session(spark):
    """Return a session with few state partitions, since each one writes several files per batch."""
    return create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def run(session, tables, output):
    """Return a function that runs a job on the available input, reusing the same checkpoint on every call."""
    return lambda job, **settings: job(session, tables.path, output.path, **settings)


@pytest.fixture
def payments(session, tables):
    return stream_table(session, tables.path, "payment_messages")


def delete_last_commit(output) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output.path, "progress", "commits")
    last_commit = max(
        (file.name for file in commits_dir.iterdir() if file.name.isdigit()), key=int
    )
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink()


def count_tail_rows(job, *inputs) -> int:
    job.drain(*inputs)
    return job.tail.before().count()


def make_fraud_pattern_payments(start_sec: float) -> list[dict]:
    """Build an eight-payment burst and a round trip, both starting at ``start_sec``."""
    burst = [
        payment(f"b{start_sec}+{n}", "a", f"r{n}", start_sec + n) for n in range(8)
    ]
    outgoing_tx = payment(f"out{start_sec}", "x", "y", start_sec, 100.0)
    return_tx = payment(f"back{start_sec}", "y", "x", start_sec + 60, 95.0)
    return [*burst, outgoing_tx, return_tx]


def test_monitor_updates_open_windows_and_reports_late_rows(tables, output, payments):
    monitor = SenderMonitor(output, PAYMENT_COUNTS)
    late_row_counts = []
    for seconds in ([0, 299.999999, 329], [10, 331], [20, 300]):
        tables.send(
            "payment_messages",
            *(payment("p", "a", "b", second) for second in seconds),
            arrival=331,
        )
        late_row_counts.append(monitor.drain(payments).late_rows)
    assert collect_as_dict(
        monitor.windows.read(), "window_start", "tx_count_last_5min"
    ) == {at(0): 3, at(300): 3}
    expected_updates = [
        (at(0), 2),
        (at(0), 3),
        (at(300), 1),
        (at(300), 2),
        (at(300), 3),
    ]
    assert (
        collect_sorted_tuples(monitor.feed(), "window_start", "metric")
        == expected_updates
    )
    assert late_row_counts == [0, 0, 1]
    assert len((output / "runs").names()) == 3


@pytest.mark.parametrize("max_lead_sec, on_time_count", [(None, 1), (30, 2)])
def test_future_timestamp_closes_windows_unless_max_lead_is_set(
    tables, run, max_lead_sec, on_time_count
):
    for seconds in ([0, 1_200], [5]):
        tables.send(
            "payment_messages", *(payment("p", "a", "b", second) for second in seconds)
        )
        windows = run(
            streams.tx_count_5min_stream,
            timeliness=WatermarkPolicy(max_lead_sec=max_lead_sec),
        )
    assert collect_as_dict(windows, "window_start", "tx_count_last_5min") == {
        at(0): on_time_count,
        at(1_200): 1,
    }


def test_monitor_uses_rocksdb_state_store_and_evicts_closed_windows(
    tables, output, payments
):
    tables.send(
        "payment_messages",
        *(payment("p", "a", "b", second) for second in (0, 300, 900)),
        arrival=900,
    )
    query = SenderMonitor(output, PAYMENT_COUNTS).start(payments)
    supervise([query])
    [state] = query.lastProgress.stateOperators
    assert state.numRowsTotal == 1 and "rocksdbSstFileSize" in state.customMetrics


def test_backlog_keeps_timestamps_at_or_before_unix_epoch(session, tables):
    epoch_offset_sec = (
        datetime(1970, 1, 1, tzinfo=timezone.utc) - at(0)
    ).total_seconds()
    seconds = (epoch_offset_sec, epoch_offset_sec - 40 * 365 * 86_400, 0)
    tables.send(
        "payment_messages",
        *(row for second in seconds for row in make_fraud_pattern_payments(second)),
    )
    tables.send(
        "app_event_messages",
        *(make_app_event("e", f"out{second}", second) for second in seconds),
    )
    job_names = [
        "tx_count_5min",
        "tx_count_sliding_5min",
        "payment_event_join",
        "payment_event_outer_join",
    ]
    job_names = [
        f"{name}_stream"
        for name in (
            *job_names,
            "rapid_fire_sessions",
            "round_trip",
            "unique_recipients_1h",
        )
    ]

    def assert_matches_reference_sql(job_name: str) -> None:
        expected = run_sql(
            tables.path,
            getattr(
                streams_sql, job_name.upper(), streams_sql.HOURLY_MESSAGE_RECIPIENTS
            ),
        )
        job_session = create_isolated_session(
            session, {"spark.sql.shuffle.partitions": "2"}
        )
        assert_same_rows(getattr(streams, job_name)(job_session, tables.path), expected)
        assert expected.num_rows >= len(seconds)

    map_concurrently(session, assert_matches_reference_sql, job_names)


@pytest.mark.parametrize(
    "job",
    [
        streams.rapid_fire_sessions_stream,
        streams.round_trip_stream,
        streams.payment_event_join_stream,
    ],
)
def test_future_dated_payment_does_not_make_subsequent_rows_late(tables, run, job):
    tables.send("payment_messages", payment("ahead", "f", "g", 3_600))
    tables.send("app_event_messages", make_app_event("ahead", "unknown", 3_600))
    run(job)
    tables.send("payment_messages", *make_fraud_pattern_payments(10), arrival=70)
    tables.send("app_event_messages", make_app_event("e", "out10", 11), arrival=70)
    assert run(job).count() == 1


def test_monitor_feed_is_independent_of_run_boundaries(tables, output, run):
    def send_payments(arrival: int, *seconds: int) -> None:
        tables.send(
            "payment_messages",
            *(payment("p", "a", f"r{n % 3}", n) for n in seconds),
            arrival=arrival,
        )

    send_payments(100, 0, 10, 9_000)
    send_payments(331, 330)
    run(streams.monitor_update_feed)
    delete_last_commit(output)
    send_payments(339, 20)
    send_payments(340, 30, 340)
    send_payments(3_700, 3_700)
    send_payments(3_710, 40)
    feed = run(streams.monitor_update_feed)
    counts = collect_sorted_tuples(
        feed.where("query_name = 'tx_counts_5min'"),
        "batch_ts",
        "window_start",
        "n_messages",
    )
    expected_updates = [
        (100, 0, 2),
        (100, 9_000, 1),
        (330, 0, 3),
        (330, 300, 1),
        (340, 300, 2),
        (3_700, 3_600, 1),
    ]
    assert counts == [
        (at(batch_sec), at(start_sec), n)
        for batch_sec, start_sec, n in expected_updates
    ]
    assert_same_rows(feed, run_sql(tables.path, streams_sql.MONITOR_UPDATE_FEED))
    job = MonitorFeed(output)
    assert job.reports()[-1] == {
        "late_for_tx_counts_5min": 2,
        "late_for_unique_recipients_1h": 1,
    }
    assert min(collect_sorted_tuples(job.tail.before(), "window_start")) == (at(3_600),)


def test_stateless_job_splits_large_backlog_into_micro_batches(
    session, tables, output, run
):
    session.conf.set(BATCH_BYTES_SETTING, "1")
    for tx_id in "abc":
        tables.send("alert_messages", {"tx_id": tx_id})
    assert collect_sorted_tuples(run(streams.alert_bridge_stream), "tx_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert AlertBridge(output).reports() == [{"points": 1, "broken": 0}] * 3


def test_carryover_state_prunes_only_old_batches_from_current_run(session, output):
    df = create_df(session, "n int", [(1,)])
    CarryoverState(output, "n int").replace(df, 0)
    state = CarryoverState(output, "n int")
    for batch_id in range(13):
        state.replace(df, batch_id)
    assert state.batch_ids() == [0, *range(3, 13)]


@pytest.mark.parametrize(
    "job, table, content",
    [
        (streams.online_features_stream, "payment_messages", payment("p", "a", "b", 0)),
        (
            streams.future_dated_guard_stream,
            "payment_messages",
            payment("p", "a", "b", 0),
        ),
        (streams.alert_bridge_stream, "alert_messages", {"tx_id": "p"}),
        (streams.dead_letter_stream, "app_event_messages", "cut off {"),
    ],
    ids=["features", "guard", "bridge", "dead letters"],
)
def test_rows_are_written_exactly_once_after_crash(
    tables, output, run, job, table, content
):
    tables.send(table, content, content)
    run(job)
    delete_last_commit(output)
    tables.send(table, content)
    assert collect_sorted_tuples(run(job), "msg_offset") == [(1,), (2,), (3,)]


def test_stream_resumes_after_messages_expire_during_downtime(session, output):
    broker = FolderBroker(output / "topics")
    bridge = AlertBridge(output)

    def publish_and_bridge(tx_id: str) -> None:
        alert = create_df(
            session,
            "msg_key string, msg_value string",
            [(tx_id, to_json_message({"tx_id": tx_id}))],
        )
        broker.publish("alerts", alert, delivery=tx_id)
        bridge.drain(broker.subscribe("alerts"))

    publish_and_bridge("old")
    delete_last_commit(output)
    shutil.rmtree(Path(broker.root.path, "alerts", "old"))
    publish_and_bridge("new")
    assert collect_sorted_tuples(bridge.points.read(), "tx_id") == [("new",), ("old",)]


def test_dead_letters_are_counted_by_first_failure_reason(tables, output, run):
    tables.send(
        "payment_messages",
        " \n",
        "[]",
        {"tx_id": ""},
        {"tx_id": "p", "tx_ts": "2026-02-30T00:00:00"},
        None,
    )
    tables.send(
        "alert_messages", {"tx_id": "needs no time"}, {"fraud_probability": 0.5}
    )
    run(streams.dead_letter_stream)
    report = VersionedStore(output / "counts").latest().read_json("dead_letters")
    assert [tuple(entry.values()) for entry in report] == [
        ("alerts", "missing_id", 1),
        ("transactions", "bad_time", 1),
        ("transactions", "empty", 2),
        ("transactions", "missing_id", 1),
        ("transactions", "not_an_object", 1),
    ]


def test_bridge_quarantines_malformed_alerts(tables, output, run):
    tables.send(
        "alert_messages",
        {},
        {"fraud_probability": None},
        {"fraud_probability": "0.9"},
        "cut off {",
    )
    assert collect_sorted_tuples(
        run(streams.alert_bridge_stream), "tx_id", "fraud_type", "fraud_probability"
    ) == [("", "none", 0.0)]
    bridge = AlertBridge(output)
    assert bridge.reports() == [{"points": 1, "broken": 3}]
    assert collect_sorted_tuples(bridge.broken.read(), "msg_offset") == [
        (2,),
        (3,),
        (4,),
    ]
    assert bridge.points.folder.names() == ["point_date=2026-03-02"]


def test_bridge_caches_message_keys_only_for_malformed_alerts(
    monkeypatch, tables, output, run
):
    cached_texts = capture_cached_texts(monkeypatch, AlertBridge.__module__)
    tables.add(
        "alert_messages",
        [
            (1, 3, at(5), "p", to_json_message({"tx_id": "p"})),
            (2, 4, at(6), "q", "cut off {"),
        ],
    )
    assert collect_sorted_tuples(run(streams.alert_bridge_stream), "tx_id") == [("p",)]
    assert sorted(cached_texts) == ["cut off {", "p", "q"]
    assert collect_sorted_tuples(AlertBridge(output).broken.read()) == [
        (2, 4, at(6), "q", "cut off {")
    ]


def test_dedup_drops_late_duplicates_after_restart(tables, output, run):
    tables.send(
        "payment_messages",
        {"tx_id": "p"},
        payment("p", "a", "b", 0),
        payment("", "a", "b", 0),
    )
    run(streams.payment_dedup_stream)
    delete_last_commit(output)
    tables.send(
        "payment_messages",
        payment("q", "a", "b", 900_000),
        payment("p", "a", "b", 900_000),
        arrival=900_000,
    )
    assert collect_sorted_tuples(
        run(streams.payment_dedup_stream), "msg_offset", "tx_id", "amount"
    ) == [(1, "p", None), (4, "q", 20)]
    assert PaymentDeduplicator(output).reports() == [
        {"stored": 1, "repeats": 1, "quarantined": 1},
        {"stored": 1, "repeats": 1, "quarantined": 0},
    ]


def test_archive_merge_never_updates_existing_rows(tables, output, run):
    tables.add("payments", [payment("old", "a", "b", -86_400, 1.0)] * 2)
    for amount in (2.0, 3.0):
        tables.send(
            "payment_messages",
            payment("old", "a", "b", 0, amount),
            {"tx_id": "untimed", "amount": amount},
        )
        merged = run(streams.payment_archive_merge)
    assert collect_sorted_tuples(merged, "tx_id", "amount", "origin") == [
        ("old", 1.0, "archive"),
        ("untimed", 2.0, "topic"),
    ]
    assert len((output / "payments").names()) == 2


def test_archive_merge_computes_batch_metrics_once_from_cache(
    monkeypatch, session, tables, run
):
    run(streams.payment_archive_merge)
    tables.send("payment_messages", payment("p", "a", "b", 0))
    plans = capture_query_plans(monkeypatch, session)
    run(streams.payment_archive_merge)
    assert ["InMemoryTableScan" in plan for plan in plans] == [True]


def test_archive_merge_counts_duplicates_and_missing_ids_across_retries(
    either_session, tables, output
):
    archived_tx = payment("old", "a", "b", 0)
    new_tx = payment("new", "a", "b", 0)
    tables.add("payments", [archived_tx, archived_tx])
    for messages in (
        [],
        [archived_tx, new_tx, new_tx, {"tx_id": ""}, {"tx_id": "untimed"}],
        [None, {"tx_id": None}],
        [archived_tx, new_tx],
    ):
        tables.send("payment_messages", *messages)
        merged = streams.payment_archive_merge(either_session, tables.path, output.path)
        delete_last_commit(output)
    assert collect_sorted_tuples(merged, "tx_id", "origin") == [
        ("new", "topic"),
        ("old", "archive"),
        ("untimed", "topic"),
    ]
    assert collect_sorted_tuples(
        ArchiveMerge(output).quarantine.read(), "msg_offset"
    ) == [(4,), (6,), (7,)]
    assert ArchiveMerge(output).reports() == [
        {"stored": 2, "repeats": 2, "quarantined": 1},
        {"stored": 0, "repeats": 0, "quarantined": 2},
        {"stored": 0, "repeats": 2, "quarantined": 0},
    ]


def test_older_alert_is_counted_but_does_not_overwrite_verdict(tables, output, run):
    tables.add(
        "alert_points",
        [make_point("p", 100, flagged=True), make_point("q", 100, flagged=True)],
    )
    tables.send("alert_messages", {"tx_id": "q", "fraud_probability": 0.1}, arrival=100)
    run(streams.alert_verdict_upsert)
    delete_last_commit(output)
    tables.send(
        "alert_messages",
        {"tx_id": "p"},
        {"tx_id": "q", "predicted_fraud": True},
        arrival=50,
    )
    assert collect_sorted_tuples(run(streams.alert_verdict_upsert)) == [
        ("p", at(100), "store", 0.9, True, 2),
        ("q", at(100), "topic", 0.1, False, 3),
    ]


def test_minute_rollup_accumulates_across_runs(tables, run):
    for flags, arrival in [([True, False], 10), ([False, "true"], 59.999999)]:
        tables.send(
            "alert_messages",
            *({"predicted_fraud": flag} for flag in flags),
            arrival=arrival,
        )
        rollup = run(streams.dashboard_rollup_stream)
    assert collect_sorted_tuples(rollup) == [(at(0), at(60), 4, 1, 3, 25.0)]


def test_event_join_matches_across_runs_and_evicts_expired_state(
    session, tables, output, payments
):
    job = PaymentEventJoin(output)
    events = stream_table(session, tables.path, "app_event_messages")
    tables.send("payment_messages", payment("p", "a", "b", 0))
    tables.send("app_event_messages", make_app_event("early", "q", 1))
    assert count_tail_rows(job, payments, events) == 2

    tables.send(
        "payment_messages",
        payment("q", "a", "b", 3),
        payment("newest", "a", "b", 900),
        arrival=900,
    )
    tables.send(
        "app_event_messages",
        *(make_app_event(f"e{n}", "p", n) for n in (10, 10.000001, 900)),
        arrival=900,
    )
    assert count_tail_rows(job, payments, events) == 2
    assert collect_sorted_tuples(
        job.read(), "tx_id", "event_id", "event_delay_sec"
    ) == [("p", "e10", 10.0), ("q", "early", -2.0)]


def test_outer_join_resumes_and_writes_unmatched_payment_only_after_window_closes(
    tables, output, run
):
    def run_outer_join() -> list[tuple]:
        return collect_sorted_tuples(
            run(streams.payment_event_outer_join_stream), "tx_id", "event_id"
        )

    unmatched_table = PaymentEventJoin(output).unmatched
    tables.send(
        "payment_messages", payment("p", "a", "b", 0), payment("q", "a", "b", 0)
    )
    assert run_outer_join() == [("p", None), ("q", None)]
    assert collect_sorted_tuples(unmatched_table.read()) == []
    tables.send("payment_messages", payment("last", "a", "b", 100), arrival=100)
    tables.send(
        "app_event_messages",
        make_app_event("e", "p", 2),
        make_app_event("stray", "unknown", 100),
        arrival=100,
    )
    assert run_outer_join() == [("last", None), ("p", "e"), ("q", None)]
    delete_last_commit(output)
    assert run_outer_join() == [("last", None), ("p", "e"), ("q", None)]
    assert collect_sorted_tuples(unmatched_table.read(), "tx_id") == [("q",)]


def test_outer_join_handles_key_skew_in_both_streams_after_first_run(
    split_session, tables, output
):
    tables.send("payment_messages", payment("p", "a", "b", 50))
    streams.payment_event_outer_join_stream(split_session, tables.path, output.path)
    tables.send("payment_messages", *[payment("p", "a", "b", 0)] * 10)
    tables.send("app_event_messages", *[make_app_event("e", "p", 1)] * 20)
    joined = streams.payment_event_outer_join_stream(
        split_session, tables.path, output.path
    )
    pairs = [
        (payment_offset, event_offset)
        for payment_offset in range(2, 12)
        for event_offset in range(12, 32)
    ]
    assert collect_sorted_tuples(joined, "payment_offset", "event_offset") == [
        (1, None),
        *pairs,
    ]


def test_round_trip_matches_out_of_order_payments(tables, output, payments):
    job = RoundTripStream(output)
    outgoing_tx = payment("out", "a", "b", 0, 100.0)
    return_tx = payment("back", "b", "a", 60, 95.0)
    tables.send("payment_messages", return_tx, arrival=60)
    assert count_tail_rows(job, payments) == 1
    tables.send(
        "payment_messages",
        outgoing_tx,
        return_tx,
        return_tx | {"tx_ts": at(86_400)},
        arrival=86_400,
    )
    assert count_tail_rows(job, payments) == 1
    tables.send("payment_messages", outgoing_tx, return_tx, arrival=86_401)
    assert count_tail_rows(job, payments) == 1
    assert collect_sorted_tuples(job.read(), "out_tx_id", "back_tx_id") == [
        ("out", "back")
    ]
    assert job.reports() == [{"late": 0}, {"late": 0}, {"late": 2}]


def test_late_payment_merges_two_sessions_into_one_burst(tables, output, run):
    def send_payments_and_run(*seconds: int) -> list[tuple]:
        tables.send(
            "payment_messages",
            *(payment(f"p{n}", "a", f"r{n % 3}", n) for n in seconds),
            arrival=max(seconds),
        )
        return collect_sorted_tuples(run(streams.rapid_fire_sessions_stream))

    expected_burst = ("a", at(0), at(40), 9, 3, 180.0)
    assert send_payments_and_run(0, 5, 10, 15, 25, 30, 35, 40) == []
    assert send_payments_and_run(20, 15, 9_000) == [expected_burst]
    assert send_payments_and_run(9_100) == [expected_burst]
    assert send_payments_and_run(9_200) == [expected_burst]
    partial_sessions = BurstStream(output).pieces
    assert min(
        collect_sorted_tuples(
            partial_sessions.read_batch(partial_sessions.batch_ids()[-1]), "burst_start"
        )
    ) == (at(9_000),)
