"""Tests for sequence packing: plan efficiency bounds and lossless document-to-sequence round trips."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import jobs
from paysieve.llm.configurations import (
    pack_best_fit_decreasing,
    plan_sequences,
    solve_lp_relaxation,
)
from paysieve.llm.corpus import resolve_tokenizer_path
from paysieve.llm.packing import assemble_sequences, pack_pieces
from paysieve.llm.tokens import tokenize_into_pieces
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.llm.test_tokens import library_ids
from tests.support import create_df, records, collect_sorted_tuples


def expected_pieces(rows, capacity):
    for row in rows:
        ids = np.array([*library_ids(row["text"]), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield row["doc_id"], piece_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(pieces, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_places_every_piece_exactly_once(histogram):
    placed_counts = Counter()
    for configuration, n_sequences in plan_sequences(histogram, 40).items():
        assert 0 < sum(configuration) <= 40 and n_sequences > 0
        for length in configuration:
            placed_counts[length] += n_sequences
    assert placed_counts == histogram


def test_lp_plan_beats_best_fit_without_short_pieces():
    rng = random.Random(1)
    histogram = Counter(rng.randint(100, 225) for _ in range(20_000))
    lower_bound = sum(length * n for length, n in histogram.items()) / 512
    assert sum(solve_lp_relaxation(histogram, 512).values()) > 0.99 * lower_bound
    assert sum(plan_sequences(histogram, 512).values()) < 1.01 * lower_bound
    assert sum(pack_best_fit_decreasing(histogram, 512).values()) > 1.05 * lower_bound


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = make_edge_case_documents()
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), resolve_tokenizer_path(jobs.TOKENIZER), 128
        ),
        128,
    )
    pieces = records(packed_df)
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert count_gapless_sequences(pieces, 128) == len(sequences)
    unpacked = [
        (
            *list(piece.values())[:4],
            sequences[piece["sequence_id"]][4 * piece["offset"] :][
                : 4 * piece["length"]
            ],
        )
        for piece in pieces
    ]
    assert Counter(unpacked) == Counter(expected_pieces(rows, 128))


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, split_session):
    rows = [(number, 7 if number % 3 else number % 50 + 1) for number in range(3_000)]
    single_partition_df, multi_partition_df = (
        pack_pieces(
            with_conflicting_columns(
                create_df(session, "number int, length int", rows)
            ).repartition(n_partitions),
            50,
        )
        for session, n_partitions in ((spark, 1), (split_session, 5))
    )
    assert (
        count_gapless_sequences(records(single_partition_df), 50)
        < 1.02 * sum(length for _, length in rows) / 50
    )
    columns = ("number", "row", "sequence_id", "offset")
    assert collect_sorted_tuples(
        single_partition_df, *columns
    ) == collect_sorted_tuples(multi_partition_df, *columns)


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), resolve_tokenizer_path(jobs.TOKENIZER), 8
            ),
            8,
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(create_df(spark, "length int", [(3,), (length,)]), 8)


def test_job_packs_sample_corpus_near_optimally(spark, sample_dir):
    pieces = records(jobs.sequence_packing(spark, sample_dir))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(load_sample_documents(sample_dir), 2048)
    ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert (
        count_gapless_sequences(pieces, 2048)
        <= sum(piece["length"] for piece in pieces) / 2048 + 2
    )
