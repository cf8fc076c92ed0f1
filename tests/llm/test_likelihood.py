"""Test lattice likelihoods against enumerated segmentations and document scores against a reference implementation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysieve.llm import jobs
from paysieve.llm.corpus import resolve_tokenizer_path
from paysieve.llm.lattice import Lattice, PieceVocabulary
from paysieve.llm.likelihood import AdaptationConfig, score_documents
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_documents,
    load_sample_documents,
    split_words,
)
from tests.support import assert_same_rows, collect_as_dict

# A synthetic vocabulary with many overlapping subword pieces.
VOCABULARY = PieceVocabulary.of(
    {
        b" ": 3,
        b"a": 9,
        b"b": 7,
        b" a": 4,
        b"ab": 5,
        b"ba": 2,
        b"aba": 1,
        "é".encode(): 2,
    }
)


def enumerate_segmentations(encoded: bytes) -> list[list[int]]:
    if not encoded:
        return [[]]
    prefixes = (
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if encoded.startswith(piece)
    )
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(encoded[len(piece) :])
    ]


def reference_scores(rows, is_training) -> pa.Table:
    """Run one expectation-maximisation step and compute both scores locally, without lookup tables."""
    counts = Counter(
        token
        for row in rows
        if is_training(row)
        for token in [*split_words(row["text"]), None]
    )
    words = sorted({word for row in rows for word in split_words(row["text"])})
    lattice = Lattice(VOCABULARY, pa.array(words))
    prior_counts = np.append(VOCABULARY.prior * 1000, 1)
    expected_counts = lattice.expected_uses(
        np.log(prior_counts / prior_counts.sum()),
        np.array([counts[word] for word in words]),
        2**-12,
    )
    fitted_counts = prior_counts + np.append(
        expected_counts[:-1] * 2**-12, counts[None]
    )
    log_probs = np.log(fitted_counts / fitted_counts.sum())
    scores = dict(zip(words, lattice.log_probabilities(log_probs))) | {
        None: log_probs[-1]
    }
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return pa.Table.from_pylist(
        [
            {
                "doc_id": row["doc_id"],
                "n_tokens": len(tokens),
                "n_known": sum(token in counts for token in tokens),
                "train_tokens": counts.total(),
                "base_score": sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                ),
                "score": float(sum(scores[token] for token in tokens)) / math.log(10),
            }
            for row in rows
            for tokens in [[*split_words(row["text"]), None]]
        ]
    )


def test_forward_backward_sums_over_all_segmentations():
    words = ["a", "abababa", "baé", "zab", "東"]
    counts = np.array([1, 3, 2, 1, 5])
    lattice = Lattice(VOCABULARY, pa.array(words))
    log_probs = np.log(VOCABULARY.prior)
    likelihoods = []
    expected_counts = np.zeros(len(log_probs))
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(f" {word}".encode())
        likelihoods.append(sum(VOCABULARY.prior[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                count * VOCABULARY.prior[path].prod() / likelihoods[-1],
            )
    assert lattice.log_probabilities(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_uses(log_probs, counts, 1e-9) * 1e-9 == pytest.approx(
        expected_counts, abs=1e-7
    )


@pytest.mark.parametrize("n_common_words", [0, 300])
def test_edge_case_scores_match_reference_regardless_of_broadcast_size(
    split_session, n_common_words
):
    rows = make_edge_case_documents()
    df = documents(split_session, rows)
    is_training = F.col("doc_id") < 11
    scores_df = score_documents(
        df, VOCABULARY, is_training, AdaptationConfig(1), n_common_words=n_common_words
    )
    assert_same_rows(
        scores_df,
        reference_scores(
            rows, lambda row: row["doc_id"] is not None and row["doc_id"] < 11
        ),
    )


def test_scores_use_vocabulary_prior_without_training_rows(spark):
    rows = make_documents(["ab ba", None])
    scores_df = score_documents(
        documents(spark, rows), VOCABULARY, F.lit(False), AdaptationConfig(1)
    )
    assert_same_rows(scores_df, reference_scores(rows, lambda row: False))


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), VOCABULARY, F.lit(True)).count() == 0


def test_fitting_improves_held_out_likelihood(spark, sample_dir):
    held_out_scores = collect_as_dict(
        jobs.lattice_likelihood(spark, sample_dir).where("held_out"), "doc_id", "score"
    )
    texts = (
        row["text"]
        for row in load_sample_documents(sample_dir)
        if row["doc_id"] in held_out_scores
    )
    words = [word for text in texts for word in split_words(text)]
    vocabulary = PieceVocabulary.load(resolve_tokenizer_path(jobs.PIECE_VOCABULARY))
    prior_score = Lattice(vocabulary, pa.array(words)).log_probabilities(
        np.log(vocabulary.prior)
    ).sum() / math.log(10)
    assert 0.8 * prior_score < sum(held_out_scores.values()) < 0
