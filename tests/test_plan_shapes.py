"""Check physical plans for efficiency: shuffle counts, column pruning, predicate pushdown and a single JSON parse."""

from __future__ import annotations

import re

import pytest

from paysieve.analytics.payments import deduplicate_and_sort_by_time
from paysieve.plans import archive, dashboard, ingest
from paysieve.plans.catalog import JOBS
from paysieve.sources.tables import read_table
from tests.support import at, get_physical_plan, create_isolated_session

EXPECTED_SHUFFLE_COUNTS = {
    "payment_decode": 0,
    "account_segment": 0,
    "gps_points": 0,
    "points_unpivot": 0,
    "throughput_1m": 1,
    "profile_approx": 1,
    "confusion_matrix": 1,
    "training_features": 1,
    "rapid_fire": 1,
    "tx_count_trailing_5min": 1,
    "unique_recipients_trailing_1h": 1,
    "unique_recipients_1h_exact": 1,
    "embed_app_fields": 2,
    "payment_event_reconcile": 2,
    "profile_enrich": 2,
    "unscored_payments": 2,
}


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    return create_isolated_session(spark, conf)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_number_of_shuffles(session, sample_dir, name):
    assert (
        get_physical_plan(JOBS[name](session, sample_dir)).count("Exchange ")
        == EXPECTED_SHUFFLE_COUNTS[name]
    )


def test_archive_deduplication_and_sort_share_one_shuffle(session, sample_dir):
    assert (
        get_physical_plan(
            deduplicate_and_sort_by_time(read_table(session, sample_dir, "payments"))
        ).count("Exchange ")
        == 1
    )


def test_dashboard_filters_are_pushed_down_to_scan(session, sample_dir):
    [pushed_filters] = re.findall(
        r"PushedFilters: \[(.*?)\]",
        get_physical_plan(dashboard.gps_points(session, sample_dir, at(0))),
    )
    assert "EqualTo(predicted_fraud,true)" in pushed_filters
    assert "GreaterThanOrEqual(point_ts" in pushed_filters


def test_scan_prunes_unused_columns(session, sample_dir):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(archive.ip_public(session, sample_dir)),
    )
    assert read_schema == "tx_id:string,sender_ip:string"


def test_message_json_is_parsed_once_for_all_fields(session, sample_dir):
    plan = get_physical_plan(
        ingest.payment_decode(session, sample_dir).select("amount", "tx_ts", "is_fraud")
    )
    assert plan.count("from_json") == 1
