"""Test source mixing targets against a reference implementation and check the properties of dependent rounding."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from paysieve.llm import jobs
from paysieve.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.support import (
    make_document,
    documents,
    make_edge_case_documents,
    load_sample_documents,
    split_words,
)
from tests.support import records, collect_sorted_tuples


def reference_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sizes.total() - sum(capped_targets.values())) / sum(
            weights[source] for source in sizes if source not in capped_targets
        )
        exceeded_caps = {
            source: 3 * size
            for source, size in sizes.items()
            if weights[source] * scale > 3 * size
        }
        if exceeded_caps.keys() <= capped_targets.keys():
            return {
                source: capped_targets.get(source, weights[source] * scale)
                for source in sizes
            }
        capped_targets |= exceeded_caps


def assert_follows_targets(plan, rows):
    plan_by_id = {row["doc_id"]: row for row in plan}
    targets = reference_targets(rows)
    assert len(plan) == len(rows)
    for source, target in targets.items():
        sizes = {
            row["doc_id"]: len(split_words(row["text"]))
            for row in rows
            if row["source"] == source
        }
        for doc_id, size in sizes.items():
            plan_row = plan_by_id[doc_id]
            assert (plan_row["size"], plan_row["source_size"]) == (
                size,
                sum(sizes.values()),
            )
            assert plan_row["target"] == pytest.approx(target)
            assert plan_row["taken"] == plan_row["copies"] * size <= 3 * size
            assert (
                not size or abs(plan_row["copies"] - target / sum(sizes.values())) < 1
            )
        assert (
            abs(sum(plan_by_id[doc_id]["taken"] for doc_id in sizes) - target)
            <= max(sizes.values()) / 2 + 1e-6
        )


def make_skewed_rows():
    rng = random.Random(2)
    sources = (
        ["hot"] * 600
        + ["Zeta"] * 2
        + ["alpha"] * 90
        + ["é"] * 200
        + [None] * 150
        + [""] * 5
    )
    rows = [
        make_document(doc_id, "w " * rng.randint(0, 40), source=source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, make_document(-1, None, source="silent")]


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(
    spark, split_session
):
    rows = make_skewed_rows()
    config = MixConfig((5, 2, 1), fan_in=16)
    split_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    plan_df = plan_mix(documents(spark, rows), config)
    assert_follows_targets(records(plan_df), rows)
    assert collect_sorted_tuples(
        plan_mix(documents(split_session, rows[::-1]).repartition(5), config)
    ) == collect_sorted_tuples(plan_df)


def test_sampling_probability_is_independent_of_document_length(spark):
    rows = [
        make_document(doc_id, "w " * (1, 5, 30)[doc_id % 3]) for doc_id in range(9_000)
    ]
    plan = records(
        plan_mix(
            documents(spark, rows), MixConfig({"web": 1}, total_share=0.3, fan_in=100)
        )
    )
    for size in (1, 5, 30):
        assert sum(
            row["copies"] for row in plan if row["size"] == size
        ) / 3_000 == pytest.approx(0.3, abs=0.04)


def test_excludes_sources_without_weights(spark):
    rows = [
        make_document(1, "a b", source="kept"),
        make_document(2, "c d", source=None),
        make_document(3, "e f g h", source="other"),
    ]
    plan_df = plan_mix(documents(spark, rows), MixConfig({"kept": 3, None: 1}))
    assert collect_sorted_tuples(plan_df, "doc_id", "taken") == [(1, 6), (2, 2), (3, 0)]


def test_edge_case_mix_matches_planned_copies_and_preserves_schema(spark):
    df = documents(spark, make_edge_case_documents())
    plan = records(plan_mix(df, jobs.TRAINING_MIX))
    mixed_df = mix_documents(df, jobs.TRAINING_MIX)
    assert len(plan) == len(make_edge_case_documents()) and mixed_df.dtypes == df.dtypes
    expected = Counter(
        (row["doc_id"], row["size"]) for row in plan for _ in range(row["copies"])
    )
    assert (
        Counter(
            (doc_id, len(split_words(text)))
            for doc_id, text in collect_sorted_tuples(mixed_df, "doc_id", "text")
        )
        == expected
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), jobs.TRAINING_MIX).count() == 0


def test_job_meets_targets_on_sample_corpus(spark, sample_dir):
    assert_follows_targets(
        records(jobs.source_mix(spark, sample_dir)), load_sample_documents(sample_dir)
    )
