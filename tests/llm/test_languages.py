"""Test language profiles against a reference implementation and check accuracy on held-out documents."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm import jobs
from paysieve.llm.languages import (
    HypervectorSpace,
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from tests.llm.support import (
    make_document,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import collect_as_dict, records, collect_sorted_tuples

# Synthetic sentences in two languages.
ENGLISH = "The weather in the north is colder than they thought, and the ships are waiting in the harbour."
RUSSIAN = "Погода на севере холоднее, чем они думали, и корабли ждут в гавани."


def reference_profile(space: HypervectorSpace, text: str) -> np.ndarray:
    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    profile = np.zeros(space.n_dimensions)
    for ngram, count in Counter(
        zip(normalized, normalized[1:], normalized[2:])
    ).items():
        letter_vectors = [
            1 - 2.0 * np.unpackbits(space._letter_bits(letter))
            for letter in reversed(ngram)
        ]
        profile += round(4 * count**0.5) * np.prod(
            [np.roll(vector, 8 * i) for i, vector in enumerate(letter_vectors)], axis=0
        )
    return profile / max(np.linalg.norm(profile), 1)


def test_hypervector_profiles_match_reference():
    space = HypervectorSpace(n_dimensions=256)
    texts = [ENGLISH, "", "a", "12 + 3", RUSSIAN, generate_text(1, 2_000)]
    [(_, profiles)] = space.profiles(pa.array(texts))
    assert profiles == pytest.approx(
        np.array([reference_profile(space, text) for text in texts])
    )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in load_sample_documents(sample_dir)
    }
    predictions = records(jobs.language_identification(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_labels) and np.mean(is_correct) >= 0.97


def test_prediction_uses_full_text_and_breaks_ties_by_language_order(spark):
    text_by_lang = {"en": ENGLISH, "en-GB": ENGLISH, "ru": RUSSIAN, "xx": "7"}
    training_rows = [
        make_document(1, text, lang) for lang, text in text_by_lang.items()
    ]
    model = fit_languages(documents(spark, training_rows))
    assert model.languages == ("en", "en-GB", "ru")
    rows = make_documents([ENGLISH * 100 + RUSSIAN * 5_000, "they are in the north"])
    assert collect_as_dict(
        identify_languages(documents(spark, rows), model), "doc_id", "lang_pred"
    ) == {0: "ru", 1: "en"}


def test_edge_case_language_is_undetermined_iff_text_has_no_letters(spark):
    rows = make_edge_case_documents()
    df = documents(spark, rows)
    predictions = records(identify_languages(df, fit_languages(df)))
    expected = Counter(
        (row["doc_id"], not any(map(str.isalpha, row["text"] or ""))) for row in rows
    )
    assert (
        Counter((row["doc_id"], row["lang_pred"] == "und") for row in predictions)
        == expected
    )
    assert all(0 <= row["score"] <= (row["lang_pred"] != "und") for row in predictions)


def test_filter_drops_documents_matching_no_known_language(spark):
    model = fit_languages(documents(spark, [make_document(1, ENGLISH)]))
    df = documents(
        spark, make_documents(["the north is waiting", RUSSIAN, None, "1 2 3"])
    )
    filtered_df = filter_known_languages(df, model)
    assert filtered_df.columns == df.columns and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(0,)]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    model = fit_languages(documents(spark, []))
    df = documents(spark, make_documents([ENGLISH, "42"]))
    assert collect_sorted_tuples(identify_languages(df, model)) == [
        (0, "und", 0.0),
        (1, "und", 0.0),
    ]
    assert collect_sorted_tuples(filter_known_languages(df, model), "doc_id") == [(0,)]
    assert identify_languages(documents(spark, []), model).count() == 0
