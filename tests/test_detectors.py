"""Tests for the detectors, using synthetic payments at and just beyond each threshold."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from paysieve.detectors.bursts import BurstRule
from paysieve.detectors.hops import HopRule
from paysieve.detectors.layering import LayeringRule
from paysieve.detectors.suite import DetectorRules
from paysieve.operators.skew import HOT_KEY_ROWS_SETTING
from paysieve.plans import detection
from paysieve.plans.detection_sql import LAYERING_DEPTH
from tests.support import (
    make_app_event,
    assert_same_rows,
    at,
    collect_as_dict,
    mule,
    payment,
    records,
    run_sql,
    create_isolated_session,
    collect_sorted_tuples,
)

CITY_BOXES = [
    ("Home", 10.0, 11.0, -0.5, 0.5, "XA", False),
    ("Beside", 11.0, 12.0, -0.5, 0.5, "XA", False),
    ("Risky", 40.0, 41.0, 20.0, 22.0, "XB", True),
]


def make_payment_series(
    sender: str, n_payments: int, gap_sec: float, amount: float = 20.0
) -> list[dict]:
    return [
        payment(f"{sender}{i}", sender, f"r{i % 3}", i * gap_sec, amount)
        for i in range(n_payments)
    ]


def make_payment_chain(accounts: str) -> list[dict]:
    hops = enumerate(pairwise(accounts))
    return [
        payment(f"{i}{src}{dst}", src, dst, 100 * i, round(1_000 * 0.9**i, 2))
        for i, (src, dst) in hops
    ]


def test_account_takeover_requires_all_six_signals(spark, tables):
    payment_fields = {"sender_city": "Home", "sender_lat": 41.0, "sender_lon": 20.0}
    payment_fields |= {"device_id": "unknown-1", "device_trusted": False}
    event_fields = {
        "pin_failures": 3,
        "device_changed": True,
        "new_device_id": "unknown-1",
        "is_offhours_login": True,
    }
    cases = {
        "nothing": ({}, {}),
        "risky_place": ({"sender_city": "Risky"}, {}),
        "untrusted_device": ({"device_trusted": None}, {}),
        "changed_device": ({}, {"device_changed": False}),
        "offhours": ({}, {"is_offhours_login": None}),
        "unknown_device": ({}, {"new_device_id": "unknown-2"}),
        "many_pin_failures": ({}, {"pin_failures": 2}),
    }
    tables.add("city_boxes", CITY_BOXES)
    tables.add(
        "payments",
        [
            payment(name, "a", "b", 0, **payment_fields | overrides)
            for name, (overrides, _) in cases.items()
        ],
    )
    tables.add(
        "app_events",
        [
            make_app_event(name, name, 0, **event_fields | overrides)
            for name, (_, overrides) in cases.items()
        ],
    )
    actual = {
        row["tx_id"]: row
        for row in records(detection.account_takeover(spark, tables.path))
    }
    assert actual.keys() == cases.keys()
    assert actual.pop("nothing")["is_takeover"]
    assert all(
        (row[signal], row["n_signs"], row["is_takeover"]) == (False, 5, False)
        for signal, row in actual.items()
    )


def test_rapid_fire_lookback_window_is_exactly_70_seconds(spark, tables):
    tables.add(
        "payments",
        make_payment_series("a", 9, 10)
        + make_payment_series("b", 8, 10.000001)
        + make_payment_series("c", 8, 1, amount=50.01),
    )
    assert collect_as_dict(
        detection.rapid_fire(spark, tables.path), "tx_id", "n_recent"
    ) == {"a7": 8, "a8": 8}


def test_rapid_fire_sessions_include_every_payment_in_burst(spark, tables):
    large_payment = payment("large", "a", "r0", 12, amount=900.0)
    tables.add(
        "payments",
        [
            *make_payment_series("a", 8, 5, amount=5.0),
            large_payment,
            *make_payment_series("b", 7, 1),
            *make_payment_series("c", 8, 5.000001),
        ],
    )
    result_df = detection.rapid_fire_sessions(spark, tables.path)
    assert collect_sorted_tuples(result_df) == [
        (f"a{i}", "a", at(0), at(35), 8, 3, 40.0) for i in range(8)
    ]


def test_geo_anomaly_home_bounding_box_is_inclusive(spark, tables):
    locations = {
        "edge": (11.0, 0.5),
        "beside": (11.01, 0.0),
        "abroad": (40.5, 21.5),
        "at sea": (0.0, 0.0),
        "bad": (91, 0),
    }
    rows = [
        payment(name, "a", "b", 0, sender_lat=lat, sender_lon=lon)
        for name, (lat, lon) in locations.items()
    ]
    tables.add("city_boxes", CITY_BOXES)
    tables.add("payments", [row | {"sender_city": "Home"} for row in rows])
    assert collect_sorted_tuples(
        detection.geo_anomaly(spark, tables.path),
        "tx_id",
        "located_city",
        "same_country",
        "high_risk",
    ) == [
        ("abroad", "Risky", False, True),
        ("at sea", None, None, None),
        ("beside", "Beside", True, False),
    ]


def test_round_trip_bounds(spark, tables):
    in_bounds = [(30, 90.0), (120, 99.0)]
    out_of_bounds = [
        (29.999999, 95.0),
        (120.000001, 95.0),
        (60, 89.99),
        (60, 99.01),
        (-60, 95.0),
    ]
    return_payments = [
        payment(f"{gap_sec} {amount}", "b", "a", gap_sec, amount)
        for gap_sec, amount in in_bounds + out_of_bounds
    ]
    tables.add(
        "payments",
        [
            payment("out", "a", "b", 0, 100.0),
            payment("onward", "b", "c", 60, 95.0),
            *return_payments,
        ],
    )
    assert collect_sorted_tuples(
        detection.round_trip(spark, tables.path), "gap_sec", "amount_ratio"
    ) == [(30, 0.9), (120, 0.99)]


def test_round_trip_avoids_pairwise_comparison_of_equal_amounts(spark, tables):
    equal_payments = [
        payment(f"{src}{n}", src, dst, n / 1_000, 10.0)
        for src, dst in ("ab", "ba")
        for n in range(100_000)
    ]
    tables.add("payments", [*equal_payments, payment("reduced", "b", "a", 30.002, 9.5)])
    result_df = detection.round_trip(spark, tables.path)
    assert collect_sorted_tuples(result_df, "out_tx_id", "back_tx_id") == [
        (f"a{n}", "reduced") for n in range(3)
    ]


def test_layering_chains_exclude_cycles_but_layering_depth_allows_them(spark, tables):
    tables.add("accounts", map(mule, "abcd"))
    tables.add("payments", make_payment_chain("xabcdb"))
    assert collect_as_dict(
        detection.layering_chains(spark, tables.path), "chain", "n_hops"
    ) == {
        "0xa>1ab>2bc": 3,
        "1ab>2bc>3cd": 3,
        "0xa>1ab>2bc>3cd": 4,
    }
    actual = collect_sorted_tuples(detection.layering_depth(spark, tables.path))
    assert actual == [
        (tx_id, depth, "0xa", "x")
        for depth, tx_id in enumerate(["1ab", "2bc", "3cd", "4db"], 2)
    ]


def test_layering_chains_support_two_hop_rule(spark, tables):
    tables.add("accounts", map(mule, "ab"))
    tables.add("payments", make_payment_chain("xab"))
    result_df = detection.layering_chains(
        spark, tables.path, LayeringRule(min_hops=2, max_hops=2)
    )
    assert collect_sorted_tuples(result_df, "chain") == [("0xa>1ab",)]


def test_layering_avoids_join_explosion_on_high_volume_mule(spark, tables):
    incoming = [
        payment(f"in{n}", f"s{n}", "hub", n / 1_000, 100.0) for n in range(20_000)
    ]
    outgoing = [
        payment(f"out{n}", "hub", "sink", 150 + n / 1_000, 90.0) for n in range(20_000)
    ]
    tables.add("accounts", map(mule, ["hub", "sink", *"abc"]))
    tables.add("payments", [*incoming, *outgoing, *make_payment_chain("xabc")])
    assert collect_sorted_tuples(
        detection.layering_chains(spark, tables.path), "chain"
    ) == [("0xa>1ab>2bc",)]
    expected = [
        ("1ab", 2, "0xa", "x"),
        ("2bc", 3, "0xa", "x"),
        *((row["tx_id"], 2, "in0", "s0") for row in outgoing),
    ]
    assert collect_sorted_tuples(
        detection.layering_depth(spark, tables.path)
    ) == sorted(expected)


def test_layering_depth_matches_sql_on_dense_and_sparse_hops(split_session, tables):
    rng = random.Random(5)
    rows = [
        payment(
            f"{rng.random()}",
            *parties,
            layer * 200 + rng.randrange(0, 300, 10),
            float(amount),
        )
        for layer, (parties, n_payments) in enumerate(
            [("xa", 150), ("ab", 150), ("bc", 4), ("cd", 150)]
        )
        for amount in rng.choices(range(85 - 9 * layer, 105 - 9 * layer), k=n_payments)
    ]
    tables.add("accounts", map(mule, "abcd"))
    tables.add("payments", rows)
    assert_same_rows(
        detection.layering_depth(split_session, tables.path),
        run_sql(tables.path, LAYERING_DEPTH),
    )


def test_layering_is_exact_on_dense_layers_with_mostly_cyclic_chains(spark, tables):
    layers = [("ab", 0, 100.0), ("bc", 200, 90.0), ("ca", 400, 80.0)]
    rows = [
        payment(f"{pair}{n}", *pair, start + n, amount)
        for pair, start, amount in layers
        for n in range(200)
    ]
    rows += [
        payment("way in", "x", "b", -95, 100.0),
        payment("way out", "c", "z", 698, 80.0),
    ]
    tables.add("accounts", map(mule, "abcz"))
    tables.add("payments", rows)
    session = create_isolated_session(spark, {HOT_KEY_ROWS_SETTING: "50"})
    flagged = collect_as_dict(
        detection.all_detectors(session, tables.path, scenarios=["layering"]),
        "tx_id",
        "scenario",
    )
    entry_chain_tx_ids = [
        "way in",
        *(f"bc{n}" for n in range(6)),
        *(f"ca{n}" for n in range(106)),
    ]
    exit_chain_tx_ids = [
        "way out",
        "bc198",
        "bc199",
        *(f"ab{n}" for n in range(98, 200)),
    ]
    assert sorted(flagged) == sorted(entry_chain_tx_ids + exit_chain_tx_ids)


def test_layering_flags_fan_in_fan_out_without_enumerating_chains(spark, tables):
    fan_in = [payment(f"in{n}", f"s{n}", "a", n / 1_000, 100.0) for n in range(30_000)]
    fan_out = [
        payment(f"out{n}", "b", "c", 300 + n / 1_000, 80.0) for n in range(30_000)
    ]
    tables.add("accounts", map(mule, "abc"))
    tables.add("payments", [*fan_in, payment("neck", "a", "b", 150, 90.0), *fan_out])
    assert (
        detection.all_detectors(spark, tables.path, scenarios=["layering"]).count()
        == 60_001
    )


@pytest.mark.parametrize(
    "min_hops, flagged",
    [(3, ["1bc", "2ca", "other"]), (2, ["0ab", "1bc", "2ca", "other"])],
)
def test_layering_excludes_payments_found_only_in_cyclic_chains(
    spark, tables, min_hops, flagged
):
    tables.add("accounts", map(mule, "abc"))
    tables.add(
        "payments",
        [*make_payment_chain("abca"), payment("other", "x", "b", 0, 1_000.0)],
    )
    rules = DetectorRules(layering=LayeringRule(min_hops=min_hops))
    hits_df = detection.all_detectors(
        spark, tables.path, scenarios=["layering"], rules=rules
    )
    assert sorted(collect_as_dict(hits_df, "tx_id", "scenario")) == flagged


def test_mule_rings_include_round_trip_counterparties(spark, tables):
    def make_round_trip(src: str, dst: str) -> list[dict]:
        return [
            payment(src + dst, src, dst, 9_000, 10.0),
            payment(dst + src, dst, src, 9_060, 9.5),
        ]

    tables.add("accounts", map(mule, "abc"))
    tables.add(
        "payments",
        [
            *make_payment_chain("xabc"),
            *make_round_trip("c", "z"),
            *make_round_trip("p", "q"),
            payment("plain", "a", "p", 0),
        ],
    )
    expected = {(user, "a", 5, 5) for user in "xabcz"} | {
        (user, "p", 2, 2) for user in "pq"
    }
    assert collect_sorted_tuples(detection.mule_rings(spark, tables.path)) == sorted(
        expected
    )


def test_all_detectors_runs_selected_scenarios_with_custom_thresholds(
    spark, tables, output
):
    tables.add(
        "payments",
        [*make_payment_series("a", 3, 1), payment("back", "r0", "a", 60, 19.0)],
    )
    rules = DetectorRules(rapid_fire=BurstRule(min_payments=3))
    hits_df = detection.all_detectors(
        spark, tables.path, output.path, ["rapid_fire"], rules
    )
    assert collect_sorted_tuples(hits_df, "tx_id", "scenario") == [
        (f"a{i}", "rapid_fire") for i in range(3)
    ]
    assert (output / "hits").names() == ["scenario=rapid_fire"]


def test_rejects_invalid_settings(spark, tables):
    with pytest.raises(ValueError, match="choose one or more"):
        detection.all_detectors(spark, tables.path, scenarios=["phishing"])
    with pytest.raises(ValueError, match="must be positive"):
        HopRule(min_gap_sec=0, max_gap_sec=10, min_ratio=0.5, max_ratio=1)
    with pytest.raises(ValueError, match="min_hops"):
        LayeringRule(min_hops=6)
