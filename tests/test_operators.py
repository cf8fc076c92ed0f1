"""Compare the generic operators with brute-force results, using synthetic data skewed towards one hot key."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.operators import profiling
from paysieve.operators.covering import max_covering_value
from paysieve.operators.dedup import first_per_key
from paysieve.operators.graphs import connected_components, longest_paths
from paysieve.operators.ordering import sort_and_deduplicate, write_with_row_numbers
from paysieve.operators.profiling import describe_numbers
from paysieve.operators.running import RunningAggregate, running_in_blocks
from paysieve.operators.sampling import StratifiedSampler, prefilter_sample_candidates
from paysieve.operators.sessions import assign_sessions
from paysieve.operators.skew import HotKeys, size_aware_join, salted_join, split_join
from paysieve.operators.trailing import trailing_count, trailing_distinct_count
from paysieve.storage import Folder
from tests.support import (
    at,
    create_df,
    collect_as_dict,
    get_physical_plan,
    records,
    create_isolated_session,
    collect_sorted_tuples,
)

EVENT_SCHEMA = "id string, key string, time timestamp, value string"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(3)

    def make_timestamp():
        return at(
            rng.choice([0, 5 * rng.randrange(200)]) + rng.choice([0, 0, 0.000001])
        )

    return [
        (
            f"e{n}",
            rng.choice("hhhhab"),
            make_timestamp(),
            rng.choice(["x", "y", "z", None]),
        )
        for n in range(300)
    ]


def test_hot_keys_detects_only_skewed_key_in_large_table(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000).alias("key")
    )
    assert collect_sorted_tuples(
        df.where(HotKeys.find(df, "key").is_hot).distinct()
    ) == [(-1,)]


def test_salted_join_distributes_hot_key_across_partitions(split_session):
    df = split_session.range(8_000).withColumn("key", F.lit("hot"))
    lookup_df = create_df(split_session, "key string, name string", [("hot", "H")])
    joined_df = salted_join(
        df, lookup_df, ["key"], "inner", hot=HotKeys.find(df, "key"), spread_by=["id"]
    )
    partition_sizes = [
        n_rows
        for _, n_rows in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 8_000
    assert max(partition_sizes) < 4_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(split_session, events, how):
    df = create_df(
        split_session, EVENT_SCHEMA, [*events, ("keyless", None, at(0), None)]
    )
    lookup_df = create_df(
        split_session,
        "key string, name string",
        [("h", "one"), ("h", "two"), ("a", "three"), (None, "no")],
    )
    joined_df = salted_join(
        df, lookup_df, ["key"], how, hot=HotKeys.find(df, "key"), spread_by=["id"]
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_split_join_matches_regular_join(split_session, events, how):
    df = create_df(
        split_session,
        EVENT_SCHEMA,
        [*events, *[("copy", None, at(0), None)] * 50, ("rare", "r", at(0), "x")],
    )
    lookup_df = create_df(
        split_session,
        "key string, name string",
        [("h", "one"), ("r", "two"), (None, "no")],
    )
    assert collect_sorted_tuples(
        split_join(df, lookup_df, how, hot=HotKeys.find(df, "key"))
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_split_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        split_join(
            spark.range(3),
            spark.range(3).selectExpr("int(id) AS id"),
            "inner",
            hot=HotKeys(("id",)),
        )


def test_size_aware_join_broadcasts_only_small_lookups(spark, events):
    df = create_df(
        create_isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        EVENT_SCHEMA,
        events,
    )
    keys_df = df.select("key").distinct()
    assert "Broadcast" in get_physical_plan(
        size_aware_join(df, keys_df, ["key"], "semi", lookup_bytes=100)
    )
    assert "Broadcast" not in get_physical_plan(
        size_aware_join(df, keys_df, ["key"], "semi", lookup_bytes=1 << 40)
    )


def test_first_per_key_partially_deduplicates_before_shuffle(spark, events):
    plan = get_physical_plan(
        first_per_key(create_df(spark, EVENT_SCHEMA, events), ["key"], ["id"])
    )
    assert "Partial" in plan.split("Exchange")[1]


def test_running_aggregates_carry_across_blocks(split_session):
    rng = random.Random(5)
    groups = {
        key: [rng.randrange(-9, 99) for _ in range(n)]
        for key, n in [(None, 60), ("a", 1), ("hot", 400)]
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    result_df = running_in_blocks(
        create_df(
            split_session,
            "key string, place int, value int",
            rng.sample(rows, len(rows)),
        ),
        ["key"],
        ["place"],
        so_far=RunningAggregate("sum", "value"),
        record=RunningAggregate("max", "value", "before"),
        total=RunningAggregate("sum", "value", "all"),
    )
    assert collect_sorted_tuples(
        result_df, "key", "place", "so_far", "record", "total"
    ) == [
        (key, position, running_sum, max(values[:position], default=None), sum(values))
        for key, values in groups.items()
        for position, running_sum in enumerate(accumulate(values))
    ]


def test_running_sum_distributes_large_group_across_partitions(split_session):
    running_sum_df = running_in_blocks(
        split_session.range(80_000), [], ["id"], so_far=RunningAggregate("sum", "id")
    )
    partition_sizes_df = running_sum_df.groupBy(F.spark_partition_id()).agg(
        F.count("so_far")
    )
    assert (
        max(n_rows for _, n_rows in collect_sorted_tuples(partition_sizes_df)) < 16_000
    )


def test_trailing_counts_use_inclusive_bounds_and_ignore_duplicates(
    either_session, events
):
    df = create_df(either_session, EVENT_SCHEMA, events + events[:40])
    window_kwargs = {
        "row_id": "id",
        "key": "key",
        "time": "time",
        "seconds": 20,
        "hot": HotKeys.find(df, "key"),
    }
    windows = {
        row_id: [
            value
            for _, k, t, value in events
            if k == key and time - timedelta(seconds=20) <= t <= time
        ]
        for row_id, key, time, _ in events
    }
    counts = collect_as_dict(trailing_count(df, name="n", **window_kwargs), "id", "n")
    assert counts == {row_id: len(values) for row_id, values in windows.items()}
    distinct_counts = collect_as_dict(
        trailing_distinct_count(df, value="value", name="n", **window_kwargs), "id", "n"
    )
    assert distinct_counts == {
        row_id: len(set(values) - {None}) for row_id, values in windows.items()
    }


def test_session_gap_threshold_is_inclusive(either_session, events):
    expected = {}
    last_event_times = {}
    session_starts = {}
    for row_id, key, time, _ in sorted(events, key=lambda event: event[2]):
        if key not in last_event_times or time - last_event_times[key] > timedelta(
            seconds=5
        ):
            session_starts[key] = time
        expected[row_id], last_event_times[key] = session_starts[key], time
    df = create_df(either_session, EVENT_SCHEMA, events)
    hot_keys = HotKeys.find(df, "key")
    sessionized_df = assign_sessions(
        df, key="key", start="time", end="time", gap_sec=5, name="session", hot=hot_keys
    )
    assert collect_as_dict(sessionized_df, "id", "session") == expected


def test_connected_components_on_path_star_and_cycle_graphs(either_session):
    rng = random.Random(11)
    path = rng.sample(range(100, 160), 60)
    edges = [
        *pairwise(path),
        *((300, leaf) for leaf in range(200, 300)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (9, 9),
    ]
    result_df = connected_components(
        create_df(either_session, "a int, b int", edges), "a", "b"
    )
    expected = {
        node: min(component)
        for component in (path, range(200, 301), (1, 2, 3))
        for node in component
    }
    assert collect_as_dict(result_df, "node", "component") == expected


def test_longest_paths_on_dag_with_branches_and_long_chain(either_session):
    rng = random.Random(13)
    branching_edges = {
        (node, node + rng.randrange(1, 9)) for node in range(25) for _ in range(2)
    }
    edges = sorted(branching_edges | set(pairwise(range(30, 100))))
    best_paths: dict[int, tuple[int, int]] = {}
    for src, dst in edges:
        neg_length, origin = best_paths.get(src, (0, src))
        best_paths[dst] = min(best_paths.get(dst, (0, 0)), (neg_length - 1, origin))
    result_df = longest_paths(
        create_df(either_session, "tail int, head int", edges), "tail", "head"
    )
    expected = sorted(
        (node, -neg_length, origin) for node, (neg_length, origin) in best_paths.items()
    )
    assert collect_sorted_tuples(result_df, "node", "length", "origin") == expected


def test_max_covering_value_matches_brute_force(split_session):
    rng, duration = random.Random(3), 7
    coordinates = [
        (rng.choice("hhha"), rng.randint(-20, 20), float(rng.randrange(60)))
        for _ in range(800)
    ]
    boxes = [
        (key, n, start, min_amount, min_amount + rng.randrange(25))
        for n, (key, start, min_amount) in enumerate(coordinates[:150])
    ]
    points = [
        (key, n, time, amount)
        for n, (key, time, amount) in enumerate(coordinates[100:])
    ]
    expected = {
        point_id: value
        for key, value, start, min_amount, max_amount in boxes
        for point_key, point_id, time, amount in points
        if key == point_key
        and start <= time <= start + duration
        and min_amount <= amount <= max_amount
    }
    boxes_df = create_df(
        split_session,
        "key string, value int, start bigint, least double, most double",
        boxes,
    )
    points_df = create_df(
        split_session, "key string, id int, time bigint, amount double", points
    )
    assert collect_sorted_tuples(
        max_covering_value(boxes_df, points_df, duration)
    ) == sorted(expected.items())


def test_stratified_sample_has_exact_size_and_is_deterministic_across_plans(
    spark, split_session
):
    def collect_sample(session, n_partitions: int, seed: int) -> list[tuple]:
        df = session.range(0, 9_000, 1, n_partitions).withColumn(
            "label", (F.col("id") % 9 == 0).cast("int")
        )
        return collect_sorted_tuples(
            df.where(
                StratifiedSampler(df, row_id="id", label="label", seed=seed).draw(
                    {0: 1_234, 1: 1_000}
                )
            )
        )

    sample = collect_sample(spark, 1, seed=42)
    assert Counter(label for _, label in sample) == {0: 1_234, 1: 1_000}
    assert collect_sample(split_session, 7, seed=42) == sample
    assert collect_sample(spark, 1, seed=43) != sample


def test_prefiltering_preserves_sample_when_most_rows_are_duplicates(spark):
    df = (
        spark.range(100_000)
        .selectExpr("least(id, 5000) AS id")
        .selectExpr("id", "int(id < 20) AS label")
    )
    sampler_kwargs = {"row_id": "id", "label": "label", "seed": 42}
    candidates_df = prefilter_sample_candidates(df, n_wanted=30, **sampler_kwargs)
    assert candidates_df.count() < 1_000
    result_df, expected_df = (
        source_df.where(
            StratifiedSampler(source_df, **sampler_kwargs).draw({0: 30, 1: 20})
        )
        for source_df in (candidates_df, df.distinct())
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)


def test_sampler_rejects_sample_size_exceeding_class_size(spark):
    sampler = StratifiedSampler(
        spark.range(3).withColumn("label", F.lit(0)), row_id="id", label="label", seed=1
    )
    with pytest.raises(ValueError, match="cannot draw"):
        sampler.draw({1: 1})


def test_quantiles_are_exact_on_large_columns(either_session):
    rng = np.random.default_rng(17)
    columns = {
        "spread": rng.lognormal(3, 2, 60_002),
        "sorted": np.arange(60_002.0) ** 2,
        "two_halves": np.repeat([1.0, 9.0], 30_001),
        "crowded": np.where(rng.random(60_002) < 0.4, 0.0, rng.normal(size=60_002)),
        "holes": np.where(np.arange(60_002) < 5_002, rng.normal(size=60_002), math.inf),
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_df(either_session, schema, zip(*columns.values())).repartition(7)
    stats_by_column = {
        row["column_name"]: row for row in records(describe_numbers(df, list(columns)))
    }
    for name, values in columns.items():
        finite = values[np.isfinite(values)]
        expected = [
            len(finite),
            finite.mean(),
            finite.std(ddof=1),
            *np.quantile(finite, [0, 0.25, 0.5, 0.75, 1]),
        ]
        stat_names = (
            "n_present",
            "mean",
            "std",
            "min_value",
            "p25",
            "p50",
            "p75",
            "max_value",
        )
        assert [stats_by_column[name][stat] for stat in stat_names] == pytest.approx(
            expected, rel=1e-11
        ), name


@pytest.mark.parametrize(
    "guess", [(-9.0, -8.0), (2e6, 3e6), (249_001.0, 249_001.0), (250_000.0, 250_000.0)]
)
def test_quantiles_are_exact_despite_inaccurate_initial_bounds(
    spark, monkeypatch, guess
):
    monkeypatch.setattr(
        profiling,
        "_guess_brackets",
        lambda _, columns, __: dict.fromkeys(columns, [guess] * 3),
    )
    df = spark.range(1_000).selectExpr("id * id AS squares", "double(NULL) AS empty")
    quartiles = collect_sorted_tuples(
        describe_numbers(df, df.columns), "column_name", "p25", "p50", "p75"
    )
    expected = np.quantile(np.arange(1_000) ** 2, [0.25, 0.5, 0.75])
    assert quartiles == [("empty", None, None, None), ("squares", *expected)]


def test_row_numbers_are_consecutive_across_partitions_and_files(
    split_session, tmp_path
):
    split_session.conf.set("spark.sql.files.maxRecordsPerFile", "9")
    df = split_session.range(600).selectExpr("if(id < 300, id * 37 % 200, 7) AS value")
    folder = Folder(split_session, str(tmp_path / "sorted"))
    numbered_df = write_with_row_numbers(
        sort_and_deduplicate(df, [], "value"), folder, number_as="place"
    )
    assert collect_sorted_tuples(numbered_df) == [
        (value, value + 1) for value in range(200)
    ]
