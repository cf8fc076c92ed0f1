"""Tests for column expressions on hand-picked values. The malformed cells and addresses are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from paysieve.functions import cells, geo, network, times
from tests.support import at, create_df, records


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row["result"]
        for row in records(df.select(function(F.col("value")).alias("result")))
    ]


def assert_maps(spark, function, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"3": 3.0, " -2.5 ": -2.5, "1.25e2": 125.0, ".5": 0.5, "7.": 7.0}
    invalid_cases = dict.fromkeys(
        ["", "nan", "inf", "1e999", "12,50", "1d", "0x10", "\t1", None]
    )
    assert_maps(spark, cells.parse_number, valid_cases | invalid_cases)


def test_parse_whole_number_accepts_only_32_bit_integers(spark):
    expected = {
        "3.0": 3,
        "1e2": 100,
        "3.5": None,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "-2147483648": -(2**31),
    }
    assert_maps(spark, cells.parse_whole_number, expected)


def test_parse_flag_ignores_case_but_not_whitespace(spark):
    assert_maps(
        spark,
        cells.parse_flag,
        {"TRUE": True, "1": True, "False": False, " true": None, "yes": None},
    )


def test_unknown_value_parses_as_null_label_but_fraud_target(spark):
    assert_maps(
        spark,
        cells.parse_label,
        {" Normal ": 0, "YES": 1, "pending": None, "layering": None, None: None},
    )
    assert_maps(
        spark,
        cells.parse_target,
        {" Not_Fraud ": 0, "NaN": 0, "": 0, None: 0, "pending": 1, "layering": 1},
    )


def test_split_csv_line_round_trips_csv_writer_output(spark):
    rng = random.Random(7)

    def make_random_cell() -> str:
        return "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))

    def to_csv_line(row: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        return buffer.getvalue()

    rows = [
        [make_random_cell() for _ in range(rng.randrange(1, 6))] for _ in range(500)
    ]
    rows.append(['"' * 50_000, "x," * 50_000])
    assert (
        apply_column_function(spark, cells.split_csv_line, map(to_csv_line, rows))
        == rows
    )


def test_parse_iso_time_defaults_to_utc(spark):
    valid_cases = {
        "2026-03-02 12:00:00": at(0),
        "2026-03-02T12:00:00.000001Z": at(0.000001),
        "2026-03-02T08:30:02.5-03:30": at(2.5),
    }
    invalid_cases = dict.fromkeys(
        [
            "2026-02-30T10:15:00Z",
            "2026-03-02",
            "2026-03-02T24:00:00",
            "02/03/2026 12:00:00",
        ]
    )
    assert_maps(spark, times.parse_iso_time, valid_cases | invalid_cases)


def test_date_parts_use_utc_and_handle_pre_epoch_timestamps(spark):
    end_of_day = at(43_199.999999)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    dates = {
        end_of_day: date(2026, 3, 2),
        at(43_200): date(2026, 3, 3),
        pre_epoch: date(1969, 12, 31),
    }
    assert_maps(spark, times.utc_date, dates, "timestamp")
    assert_maps(
        spark,
        times.utc_hour,
        {end_of_day: 23, at(43_200): 0, pre_epoch: 23},
        "timestamp",
    )
    period_starts = {
        at(299.999999): at(0),
        at(300): at(300),
        pre_epoch: pre_epoch.replace(minute=55, second=0, microsecond=0),
    }
    assert_maps(
        spark, lambda time: times.period_start(time, 300), period_starts, "timestamp"
    )


def test_classifies_ip_addresses(spark):
    addresses_by_class = {
        "missing": [None, ""],
        "malformed": [
            "1.2.3",
            "1.2.3.256",
            " 8.8.8.8",
            "8.8.8.8\n",
            "8.8.8.0008",
            "::1",
        ],
        "private": [
            "10.0.0.0",
            "010.1.1.1",
            "172.16.0.1",
            "172.31.255.255",
            "192.168.1.1",
        ],
        "loopback": ["127.0.0.1"],
        "link_local": ["169.254.9.9"],
        "out_of_range": ["0.1.1.1", "224.0.0.1", "203.0.113.0", "203.0.113.255"],
        "public": ["172.15.0.1", "172.32.0.1", "223.255.255.254", "100.64.0.1"],
    }
    expected = {
        address: ip_class
        for ip_class, addresses in addresses_by_class.items()
        for address in addresses
    }
    assert_maps(
        spark,
        lambda address: network.classify_ip(address, network.ip_number(address)),
        expected,
    )


def test_distance_km_along_equator(spark):
    zero = F.lit(0.0)
    distances = apply_column_function(
        spark,
        lambda lon: geo.distance_km(zero, zero, zero, lon),
        [0.0, 90.0, -180.0],
        "double",
    )
    assert distances == pytest.approx([0, math.pi * 6371 / 2, math.pi * 6371])
