"""Test licence scanning against a brute-force search. The test documents and their authors are fictional."""

from __future__ import annotations

import re
from collections import Counter

from paysieve.llm import jobs
from paysieve.llm.licence_notices import LICENCE_NAMES, TEMPLATES, LicenceTemplate
from paysieve.llm.licences import LicenceIndex, scan_licences
from tests.llm.support import (
    make_document,
    documents,
    lower_ascii,
    make_documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import get_physical_plan, records, collect_sorted_tuples

MIT_GRANT = TEMPLATES[1].text


def reference_mentions(text: str | None) -> tuple[int, tuple[tuple[int, str], ...]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = [(name.split(), label) for name, label in LICENCE_NAMES.items()]
    candidates = (
        (start, phrase, label)
        for start in range(len(words))
        for phrase, label in phrases
    )
    mentions = (
        (start, label)
        for start, phrase, label in candidates
        if words[start : start + len(phrase)] == phrase
    )
    return len(words), tuple(mentions)


def test_finds_all_licence_mentions_in_edge_case_rows(spark):
    near_misses = ["general public", "submit license", "MİT license", "mit licenseé"]
    texts = ["MIT-License, mit\nLICENSE; Apache_License", *near_misses]
    rows = [
        *make_edge_case_documents(),
        *make_documents(texts),
        make_document(50, generate_text(1, 50_000) + " General Public License"),
    ]
    scan_df = scan_licences(documents(spark, rows))
    assert not re.search("Exchange|Python", get_physical_plan(scan_df))
    actual = [
        (row.doc_id, row.n_words, tuple(map(tuple, row.mentions)))
        for row in scan_df.collect()
    ]
    assert Counter(actual) == Counter(
        (row["doc_id"], *reference_mentions(row["text"])) for row in rows
    )


def test_matches_every_template_at_correct_offset(spark):
    texts = [
        f"{generate_text(i, i)}\n# {template.text.upper()}\n{generate_text(i, 30)}"
        for i, template in enumerate(TEMPLATES)
    ]
    for row in records(scan_licences(documents(spark, make_documents(texts)))):
        label = TEMPLATES[row["doc_id"]].label
        assert {"label": label, "start": row["doc_id"], "score": 1.0} in row["notices"]
        assert {notice["label"] for notice in row["notices"]} == {
            label
        } and label in row["labels"]


def test_reworded_notice_matches_only_if_key_phrases_are_intact(spark):
    reworded = MIT_GRANT.replace("this software", "the Example Widget toolkit").replace(
        "free of charge, ", ""
    )
    negated = MIT_GRANT.replace("is hereby", "is not hereby")
    scrambled = " ".join(sorted(MIT_GRANT.split()))
    texts = [reworded, negated, scrambled, generate_text(1, 500)]
    reworded_row, *unmatched_rows = collect_sorted_tuples(
        scan_licences(documents(spark, make_documents(texts))),
        "doc_id",
        "labels",
        "score",
    )
    assert reworded_row[1] == ["mit"] and 0.7 <= reworded_row[2] < 1
    assert [row[1:] for row in unmatched_rows] == [([], 0.0)] * 3


def test_accepts_custom_templates_and_names(spark):
    index = LicenceIndex(
        [
            LicenceTemplate(
                "house", "For use inside Example Works only", ("Example Works",)
            )
        ]
    )
    df = documents(
        spark, make_documents(["for use inside example works only!", "MIT License"])
    )
    assert collect_sorted_tuples(
        scan_licences(df, index, names={}), "doc_id", "labels"
    ) == [(0, ["house"]), (1, [])]


def test_empty_input_returns_no_matches(spark):
    assert scan_licences(documents(spark, [])).count() == 0


def test_job_preserves_baseline_labels_and_adds_detected_labels(spark, sample_dir):
    results_by_id = {
        row["doc_id"]: row for row in records(jobs.licence_scan(spark, sample_dir))
    }
    for row in load_sample_documents(sample_dir):
        (n_words, mentions), result = (
            reference_mentions(row["text"]),
            results_by_id[row["doc_id"]],
        )
        starts = [start for start, _ in mentions]
        labels = sorted({label for _, label in mentions})
        baseline = (
            n_words,
            len(mentions),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert tuple(result.values())[1:6] == baseline
        assert (
            set(labels) <= set(result["labels"].split(","))
            and 0 <= result["score"] <= 1
        )
        assert ("cc-by-nc" in result["labels"]) == (
            "cc by-nc 4.0" in row["text"].lower()
        )
