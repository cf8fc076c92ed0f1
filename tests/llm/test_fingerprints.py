"""Test differences decoded from fingerprints against exact set differences."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from paysieve.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
    paragraph_digests,
)
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, records, collect_sorted_tuples


def lines(paragraph_ids) -> str:
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


def extract_paragraphs(text: str | None) -> frozenset[str]:
    return frozenset(re.findall(r"[^\r\n]+", text or ""))


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    pairs = [
        (lines(rng.sample(range(90), size)), lines(rng.sample(range(90), size // 2)))
        for size in range(80)
    ]
    pairs += [
        (lines(range(20_000)), lines(range(3, 20_002))),
        (lines(range(6_000)), lines(range(6_000, 9_000))),
    ]
    pairs += [
        (None, ""),
        (None, "a"),
        ("a\r\n\r\nb\nb", "b\na"),
        ("é", "é"),
        ("same", "same"),
        ("same", "same"),
    ]
    versions_df = with_conflicting_columns(
        create_df(spark, "old string, new string", pairs)
    )
    diff_df = compare_versions(versions_df, "old", "new")
    assert set(diff_df.columns) == {*versions_df.columns, "new_difference"}
    assert not re.search("Exchange|Python", get_physical_plan(diff_df))

    old, new = (
        paragraph_digests(F.coalesce(name, F.lit(""))) for name in ("old", "new")
    )
    rows = records(
        diff_df.withColumns(
            {"only_old": F.array_except(old, new), "only_new": F.array_except(new, old)}
        )
    )
    assert len(rows) == len(pairs)
    for row in rows:
        diff = row["new_difference"]
        old_set = extract_paragraphs(row["old"])
        new_set = extract_paragraphs(row["new"])
        assert (diff["removed"], diff["added"]) == (
            sorted(row["only_old"]),
            sorted(row["only_new"]),
        )
        assert diff["likeness"] == pytest.approx(
            len(old_set & new_set) / len(old_set | new_set) if old_set | new_set else 1
        )
        assert (row["fingerprint"] == diff["fingerprint"]) == (old_set == new_set)
        assert (
            len(old_set ^ new_set)
            <= diff["n_cells"]
            <= 24 * max(len(old_set ^ new_set), 3)
        )


def test_stored_fingerprints_decode_small_diffs_and_return_null_when_undecodable(spark):
    pairs = [
        (lines(range(500)), lines(range(shift, 500 + shift))) for shift in (0, 2, 100)
    ]
    diff_df = compare_versions(
        create_df(spark, "old string, new string", pairs), "old", "new"
    )
    stored_pairs = [
        (row["fingerprint"], row["new_difference"]["fingerprint"])
        for row in records(diff_df)
    ]
    stored_pairs += [(None, ",,"), (",,,,,", ",,")]
    identical, similar, *undecodable = records(
        compare_fingerprints(
            create_df(spark, "old string, new string", stored_pairs), "old", "new"
        )
    )
    assert identical["difference"] == {"removed": [], "added": [], "likeness": 1.0}
    assert similar["difference"]["likeness"] == pytest.approx(498 / 502)
    assert [row["difference"] for row in undecodable] == [None] * 3


def test_edge_case_fingerprints_match_iff_paragraph_sets_match(spark):
    rows = make_edge_case_documents()
    actual = records(fingerprint_documents(documents(spark, rows)))
    assert [row["doc_id"] for row in actual] == [row["doc_id"] for row in rows]
    fingerprints = [row["fingerprint"] for row in actual]
    paragraph_sets = [extract_paragraphs(row["text"]) for row in rows]
    assert (
        len(set(zip(fingerprints, paragraph_sets)))
        == len(set(fingerprints))
        == len(set(paragraph_sets))
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert collect_sorted_tuples(fingerprint_documents(documents(spark, []))) == []
    assert compare_versions(documents(spark, []), "text", "source").count() == 0
