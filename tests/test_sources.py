"""Tests for readers, writers and brokers. All messages and files, including corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import json
import math
import random
import re
import time
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from paysieve.plans import archive, dashboard, ingest
from paysieve.schemas import APP_EVENT, DATASET, PAYMENT, POINT, RecordSchema
from paysieve.sources.brokers import FolderBroker, KafkaBroker, open_broker
from paysieve.sources.deliveries import read_lines
from paysieve.sources.json_records import decode_json
from paysieve.sources.point_store import TimeRange, read_range, save_points
from paysieve.sources.tables import read_table, stream_table
from tests.support import (
    make_app_event,
    capture_query_plans,
    at,
    create_df,
    payment,
    get_physical_plan,
    make_point,
    records,
    run_sql,
    create_isolated_session,
    collect_sorted_tuples,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


def nullify_non_finite(row: dict) -> dict:
    return {
        name: None if isinstance(value, float) and not math.isfinite(value) else value
        for name, value in row.items()
    }


def test_record_schema_rejects_unsupported_types():
    with pytest.raises(ValueError, match="decimal"):
        RecordSchema.declare({"amount": "decimal"})


def test_decode_json_nulls_only_fields_with_type_mismatch(spark):
    expected = {
        ' {"pin_failures": 3, "is_fraud": true, "amount": 5, "tx_id": "a\\u00e9"}\n': (
            True,
            "aé",
            5.0,
            3,
            True,
        ),
        '{"tx_id": 17, "amount": "5", "pin_failures": 3.0, "is_fraud": "true"}': (
            True,
            "17",
            None,
            None,
            None,
        ),
        '{"tx_id": NaN, "amount": NaN, "pin_failures": 2147483648, "is_fraud": false}': (
            True,
            None,
            None,
            None,
            False,
        ),
        '{"tx_id": {"tx_id": "a"}, "x": {"amount": 1}, "Amount": 2, "pin_failures": 1}': (
            True,
            None,
            None,
            1,
            None,
        ),
        '{"tx_id": "{\\"a\\": 1}", "amount": [1]}': (
            True,
            '{"a": 1}',
            None,
            None,
            None,
        ),
        "{}": (True, None, None, None, None),
    }
    for text in (
        None,
        "",
        "null",
        '[{"tx_id": "a"}]',
        '{"tx_id": "a"',
        '{"tx_id": "a"} x',
        "{},{}",
        "{'tx_id': 1}",
    ):
        expected[text] = (False, None, None, None, None)
    for suffix in (",null] junk", ",{}] junk", ',{"_seal": "a guess"}]', "]"):
        expected['{"tx_id":"a"}' + suffix] = (False, None, None, None, None)
    messages = create_df(spark, "msg_value string", [(text,) for text in expected])
    decoded = decode_json(
        messages, PAYMENT.only("tx_id", "amount", "pin_failures", "is_fraud")
    )
    assert {
        text: tuple(fields) for text, *fields in collect_sorted_tuples(decoded)
    } == expected


def test_payment_decode_quarantines_non_object_messages(spark, tables, output):
    tables.send("payment_messages", payment("p", "a", "b", 0), '{"tx_id": "cut', None)
    assert collect_sorted_tuples(
        ingest.payment_decode(spark, tables.path, output.path), "msg_offset", "tx_id"
    ) == [(1, "p")]
    quarantined = spark.read.parquet((output / "quarantine").path)
    assert collect_sorted_tuples(quarantined, "msg_offset", "msg_value") == [
        (2, '{"tx_id": "cut'),
        (3, None),
    ]


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "payment_messages")


def test_read_table_repartitions_large_row_group_for_parallel_parsing(spark, tables):
    def count_nonempty_partitions() -> int:
        return (
            read_table(spark, tables.path, "alert_messages")
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )

    tables.send("alert_messages", "a few", "short messages")
    assert count_nonempty_partitions() == 1
    tables.send(
        "alert_messages",
        *(random.Random(seed).randbytes(1_000).hex() for seed in range(3_000)),
    )
    assert count_nonempty_partitions() >= spark.sparkContext.defaultParallelism / 2


def test_read_lines_preserves_line_numbers_across_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 2_001))
    )
    lines = read_lines(
        create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": "1000"}),
        str(tmp_path),
    )
    assert collect_sorted_tuples(lines, "line_no", "line_text") == [
        (number, str(number)) for number in range(1, 2_001)
    ]


def test_csv_ingest_maps_columns_by_header_and_quarantines_bad_lines(
    spark, tmp_path, output
):
    (tmp_path / "a.csv").write_text(
        'amount,tx_id,extra,fraud_type\n1.5,"p,1",x,layering\n2,p2\n'
    )
    (tmp_path / "b.csv").write_text("tx_id,tx_id\np3,other\ntx_id,tx_id\n")
    csv_glob = str(tmp_path / "*.csv")
    ingested = ingest.dataset_csv_ingest(spark, None, output.path, csv_glob)
    assert collect_sorted_tuples(ingested, "tx_id", "line_no", "amount") == [
        ("p,1", 2, 1.5),
        ("p3", 2, None),
    ]
    quarantined = spark.read.parquet((output / "quarantine").path)
    assert collect_sorted_tuples(quarantined, "line_text", "reason") == [
        ("2,p2", "cell_count"),
        ("tx_id,tx_id", "repeated_header"),
    ]

    labels = ingest.dataset_target_discovery(spark, None, output.path, csv_glob)
    assert collect_sorted_tuples(labels, "target_column", "label") == [
        ("fraud_type", 1)
    ]
    assert output.read_json("target_discovery") == {"files_without_target": 1}


def test_export_is_readable_by_standard_parsers_and_overwritten_on_rerun(
    spark, tables, output
):
    app_version = 'say "hi",\nback\\slash é '
    tables.add(
        "payments",
        [payment("p1", "a", "b", 0.000001, is_fraud=True, fraud_type="layering")],
    )
    tables.add(
        "app_events",
        [
            make_app_event("e1", "p1", 1, app_version=app_version),
            make_app_event("e2", "p2", 1),
        ],
    )
    archive.dataset_export(spark, tables.path, output.path, "set")

    export_dir = Path(output.path)
    [line] = [
        line
        for file in export_dir.glob("set.jsonl/part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    csv_texts = (file.read_text("utf-8") for file in export_dir.glob("set.csv/part-*"))
    [csv_row] = [
        row
        for text in csv_texts
        for row in csv.DictReader(text.splitlines(keepends=True))
    ]
    for record in (json.loads(line), csv_row):
        assert list(record) == DATASET.wire_struct.names
        assert (record["timestamp"], record["app_version"]) == (
            "2026-03-02T12:00:00.000001+00:00",
            app_version,
        )

    tables.add(
        "payments",
        [payment("p2", "a", "b", 5, fraud_type="phishing"), payment("p3", "a", "b", 5)],
    )
    tables.add("app_events", [make_app_event("e3", "p3", 1)])
    assert archive.dataset_export(spark, tables.path, output.path, "set").count() == 6
    assert output.names() == ["set.counts", "set.csv", "set.jsonl"]
    assert collect_sorted_tuples(spark.read.parquet((output / "set.counts").path)) == [
        (None, 1),
        ("layering", 1),
        ("phishing", 1),
    ]
    assert (output / "set.counts").read_json("_export") == {"rows_written": 3}


def test_export_counts_rows_without_extra_query(monkeypatch, spark, tables, output):
    tables.add("payments", [payment("p1", "a", "b", 0)])
    tables.add("app_events", [make_app_event("e1", "p1", 1)])
    plans = capture_query_plans(monkeypatch, spark)
    archive.dataset_export(spark, tables.path, output.path, "set")
    assert plans == []
    assert (output / "set.csv").read_json("_export") == {"rows_written": 1}


def test_export_counts_exclude_duplicates_and_unmatched_rows(
    either_session, tables, output
):
    def export_and_read_counts() -> tuple[int, list[tuple]]:
        archive.dataset_export(either_session, tables.path, output.path, "set")
        counts_folder = output / "set.counts"
        return counts_folder.read_json("_export")[
            "rows_written"
        ], collect_sorted_tuples(either_session.read.parquet(counts_folder.path))

    assert export_and_read_counts() == (0, [])
    tables.add(
        "payments",
        [payment("p1", "a", "b", 0), payment("p2", "a", "b", 0, fraud_type="")] * 2,
    )
    tables.add(
        "app_events", [make_app_event("e0", None, 1), make_app_event("e1", "other", 1)]
    )
    assert export_and_read_counts() == (0, [])
    tables.add(
        "app_events",
        [
            make_app_event("e2", "p1", 1),
            make_app_event("e3", "p1", 2),
            make_app_event("e4", "p2", 1),
        ]
        * 2,
    )
    assert export_and_read_counts() == (2, [(None, 1), ("", 1)])


def test_export_does_not_overwrite_unrelated_files(spark, tables, tmp_path):
    (tmp_path / "set.jsonl").write_text("someone else's")
    with pytest.raises(FileExistsError, match="left alone"):
        archive.dataset_export(spark, tables.path, str(tmp_path), "set")
    assert (tmp_path / "set.jsonl").read_text() == "someone else's" and not (
        tmp_path / "set.csv"
    ).exists()


def test_replayed_messages_match_archived_records(spark, hostile_dir, output):
    messages = records(archive.topic_replay(spark, hostile_dir, output.path))
    [report] = (
        output.read_json(name.removesuffix(".json"))
        for name in output.names()
        if name.endswith(".json")
    )
    for topic, table, schema, id_field, key_field in [
        ("transactions", "payments", PAYMENT, "tx_id", "sender_id"),
        ("app_events", "app_events", APP_EVENT, "event_id", "user_id"),
    ]:
        archived = {
            row[id_field]: nullify_non_finite(row)
            for row in records(run_sql(hostile_dir, f"FROM {table}"))
        }
        assert report[topic] == {"messages": len(archived)}
        for message in (message for message in messages if message["topic"] == topic):
            payload, row = json.loads(message["msg_value"]), archived.pop(
                message["record_id"]
            )
            payload["timestamp"] = payload["timestamp"] and datetime.fromisoformat(
                payload["timestamp"]
            )
            assert payload == {field.wire_name: row[field.name] for field in schema}
            assert message["msg_key"] == (row[key_field] or None)
        assert not archived


def test_replay_dry_run_publishes_nothing(spark, tables, output):
    tables.add("payments", [payment("p", "a", "b", 0)])
    messages = archive.topic_replay(
        spark, tables.path, output.path, payment_topic="paid", dry_run=True
    )
    assert collect_sorted_tuples(messages, "topic", "record_id", "msg_key") == [
        ("paid", "p", "a")
    ]
    assert not output.exists()


def test_folder_broker_assigns_offsets_and_publishes_idempotently(spark, output):
    broker = open_broker(spark, output.path)
    assert isinstance(broker, FolderBroker)
    for delivery_id, values in [("first", "ab"), ("first", "ab"), ("second", "c")]:
        broker.publish(
            "topic",
            create_df(spark, "msg_key string, msg_value string", zip(values, values)),
            delivery_id,
        )
    assert [
        value
        for _, value in collect_sorted_tuples(
            broker.read("topic"), "msg_offset", "msg_value"
        )
    ] == ["a", "b", "c"]


def test_kafka_broker_sets_options_and_converts_records(spark, monkeypatch):
    """The Kafka connector is mocked, so this only checks the options passed to it and the record conversion."""
    calls = []
    kafka_records = create_df(
        spark, KAFKA_RECORD_SCHEMA, [(b"a", "é".encode(), 2, 7, at(0))]
    )
    for io_class in (DataFrameReader, DataFrameWriter):
        monkeypatch.setattr(
            io_class, "options", lambda self, **options: calls.append(options) or self
        )
    monkeypatch.setattr(DataFrameReader, "load", lambda self: kafka_records)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: calls.append(records(self._df))
    )

    broker = open_broker(
        spark, "kafka://broker.invalid:9092?kafka.security.protocol=SSL"
    )
    assert isinstance(broker, KafkaBroker)
    messages = broker.read("transactions")
    assert collect_sorted_tuples(messages) == [(7, 2, at(0), "a", "é")]
    broker.publish("alerts", messages, "delivery")
    read_options, write_options, published = calls
    assert (
        read_options["kafka.bootstrap.servers"]
        == write_options["kafka.bootstrap.servers"]
        == "broker.invalid:9092"
    )
    assert (
        read_options["kafka.security.protocol"]
        == write_options["kafka.security.protocol"]
        == "SSL"
    )
    assert (read_options["subscribe"], read_options["failOnDataLoss"]) == (
        "transactions",
        "false",
    )
    assert (write_options["topic"], write_options["kafka.acks"]) == ("alerts", "all")
    assert published == [{"key": "a", "value": "é"}]


def test_kafka_read_end_limits_messages_read(spark, monkeypatch):
    """The mocked Kafka connector returns one message per hour of requested lookback."""
    captured_options = []

    def fake_load(reader):
        n_hours = (
            time.time() - int(captured_options[-1].get("startingTimestamp", 0)) / 1_000
        ) // 3_600
        return create_df(
            spark,
            KAFKA_RECORD_SCHEMA,
            [
                (None, b"{}", 0, offset, at(0))
                for offset in range(min(int(n_hours), 99))
            ],
        )

    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda self, **options: captured_options.append(options) or self,
    )
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    broker = KafkaBroker(spark, "broker.invalid:9092")
    assert broker.read_end("transactions", 3, newest=False).count() == 3
    assert 3 <= broker.read_end("transactions", 3, newest=True).count() <= 12


def test_kafka_stream_starts_from_latest_offsets_when_requested(
    spark, output, monkeypatch
):
    captured_options = []
    kafka_records = create_df(spark, KAFKA_RECORD_SCHEMA, [])
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda self, **options: captured_options.append(options) or self,
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda self: kafka_records)
    for job_folder in (output, None):
        KafkaBroker(spark, "broker.invalid:9092").subscribe(
            "transactions", newest_for=job_folder
        )
    assert [options["startingOffsets"] for options in captured_options] == [
        "latest",
        "earliest",
    ]


def test_range_scan_across_midnight_prunes_to_two_date_partitions(spark, tables):
    midnight = 43_200
    seconds = {
        "long ago": -200_000,
        "early": midnight - 61,
        "start": midnight - 60,
        "last": midnight + 59.999999,
    }
    tables.add(
        "alert_points",
        [
            make_point(tx_id, second)
            for tx_id, second in (seconds | {"stop": midnight + 60}).items()
        ],
    )
    points = dashboard.alert_range_scan(
        spark, tables.path, start=at(midnight - 60), stop=at(midnight + 60)
    )
    assert collect_sorted_tuples(points, "tx_id", "point_date") == [
        ("last", date(2026, 3, 3)),
        ("start", date(2026, 3, 2)),
    ]
    assert re.search(
        r"PartitionFilters: \[[^\]]*point_date#\d+ >= 2026-03-02",
        get_physical_plan(points),
    )


def test_read_range_lists_only_date_partitions_in_range(spark, output):
    save_points(
        create_df(
            spark,
            POINT.struct,
            [make_point(f"p{day}", day * 86_400) for day in range(4)],
        ),
        output,
    )
    for time_range, day in [(TimeRange(), 3), (TimeRange(stop=at(86_460)), 1)]:
        points = read_range(output, time_range)
        assert (
            collect_sorted_tuples(points, "tx_id") == [(f"p{day}",)]
            and len(points.inputFiles()) == 1
        )
    assert read_range(output, TimeRange(stop=at(-86_400))).count() == 0


def parse_line(line: str) -> dict:
    """Parse an InfluxDB line protocol record into a point dict."""

    def unescape(text: str) -> str:
        return re.sub(
            r"\\(.)", lambda match: {"n": "\n", "r": "\r"}.get(match[1], match[1]), text
        )

    tags, fields, nanos = re.fullmatch(
        r"fraud_alert((?:\\.|[^\\ ])*) (.*) (-?\d+)", line
    ).groups()
    parsed = dict.fromkeys(POINT.names) | {
        "point_ts": EPOCH + timedelta(microseconds=int(nanos) // 1_000)
    }
    parsed |= {
        name: unescape(value)
        for name, value in re.findall(r",(\w+)=((?:\\.|[^\\,])+)", tags)
    }
    for name, text, number in re.findall(
        r'(\w+)=(?:"((?:\\.|[^\\"])*)"|([^,]+))', fields
    ):
        parsed[name] = (
            unescape(text)
            if not number
            else int(number[:-1]) if number.endswith("i") else float(number)
        )
    return parsed


def test_line_protocol_round_trips_points(spark, tables):
    points = [
        make_point("", 0, sender_lat=math.nan),
        make_point(
            'a "b", c=d\\',
            0,
            True,
            fraud_type="odd type,a=b",
            sender_lat=-1e-9,
            sender_lon=0.0,
        ),
        make_point(
            "next day", 50_000.000001, fraud_type="two\nlines\\n", sender_city="Żar\r\n"
        ),
    ]
    tables.add("alert_points", points)
    lines = collect_sorted_tuples(dashboard.points_line_protocol(spark, tables.path))
    assert [day for day, _ in lines] == [
        date(2026, 3, 2),
        date(2026, 3, 2),
        date(2026, 3, 3),
    ]
    parsed = sorted(
        (parse_line(line) for _, line in lines), key=lambda row: row["tx_id"]
    )
    assert parsed == [
        nullify_non_finite(dict.fromkeys(POINT.names) | row) for row in points
    ]


def test_simultaneous_points_keep_timestamp_and_get_distinct_series_keys(
    either_session, tables
):
    tables.add("alert_points", [make_point(f"p{n}", 0) for n in range(5_000)])
    lines = [
        line.split(" ")
        for _, line in collect_sorted_tuples(
            dashboard.points_line_protocol(either_session, tables.path)
        )
    ]
    assert len({tags for tags, _, _ in lines}) == 5_000
    assert {int(nanos) for _, _, nanos in lines} == {int(at(0).timestamp()) * 10**9}
