"""Segmentation lattices, which encode every way to split a word into subword pieces from a vocabulary."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from paysieve.llm.ragged import RaggedArray

_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceVocabulary:
    """Subword pieces as bytes, with prior probabilities from the model file. Word-initial pieces start with a space.

    Every single byte is a piece (byte fallback), so any word can be segmented. Pieces are stored in a trie:
    ``branches[i]`` is the edge into node ``i + 1``, encoded as ``256 * parent + byte``.
    """

    pieces: tuple[bytes, ...]
    prior: np.ndarray
    branches: pd.Index
    piece_of_node: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> PieceVocabulary:
        weights = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
            | weights
        )
        trie: dict[int, int] = {}
        terminal_nodes = []
        for piece in weights:
            node = 0
            for byte in piece:
                node = trie.setdefault(node * 256 + byte, len(trie) + 1)
            terminal_nodes.append(node)
        piece_of_node = np.full(len(trie) + 1, -1)
        piece_of_node[terminal_nodes] = np.arange(len(weights))
        prior = np.array(list(weights.values()))
        return cls(
            tuple(weights), prior / prior.sum(), pd.Index(list(trie)), piece_of_node
        )

    @classmethod
    def load(cls, path: str | Path) -> PieceVocabulary:
        """Load a SentencePiece model, merging pieces that differ only in ASCII case.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank the
        pieces, so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        ]
        scores = np.array(model.get_score(piece_ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights: dict[bytes, float] = defaultdict(float)
        for piece, weight in zip(
            model.id_to_piece(piece_ids),
            1 / ranks if (scores % 1 == 0).all() else np.exp(scores),
        ):
            weights[piece.replace(_WORD_START_MARKER, " ").encode().lower()] += weight
        return cls.of(weights)


class Lattice:
    """Segmentation lattices for a batch of words, processed together one byte position at a time.

    Each word has a state at every byte boundary and an edge for every occurrence of a vocabulary piece.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array) -> None:
        word_bytes = RaggedArray.of_bytes(words)
        space_prefixed = RaggedArray.of_lengths(
            np.insert(word_bytes.values, word_bytes.offsets[:-1], ord(" ")),
            word_bytes.lengths + 1,
        )
        states = space_prefixed.followed_by(0)
        self._word_of_state = states.owners
        self._first = states.offsets[:-1]
        self._last = states.offsets[1:] - 1
        has_next_byte = np.ones(len(states.values), bool)
        has_next_byte[self._last] = False

        edges = []
        tails = heads = np.flatnonzero(has_next_byte)
        nodes = np.zeros(len(tails), np.int64)
        while len(tails):
            nodes = (
                vocabulary.branches.get_indexer(nodes * 256 + states.values[heads]) + 1
            )
            heads = heads + 1
            piece_ids = vocabulary.piece_of_node[nodes]
            is_match = piece_ids >= 0
            can_extend = (nodes > 0) & has_next_byte[heads]
            edges.append(
                np.stack([tails[is_match], heads[is_match], piece_ids[is_match]])
            )
            tails = tails[can_extend]
            heads = heads[can_extend]
            nodes = nodes[can_extend]
        edges = np.concatenate(edges, axis=1)
        positions = edges[0] - self._first[self._word_of_state[edges[0]]]
        edge_order = np.argsort(
            positions.astype(np.min_scalar_type(positions.max())), kind="stable"
        )
        self._tails, self._heads, self._pieces = edges[:, edge_order]
        self._step_bounds = np.concatenate(
            [[0], np.cumsum(np.bincount(positions))]
        ).tolist()

    def log_probabilities(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all its segmentations."""
        return self._sweep(log_weights[self._pieces], forward=True)[self._last]

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray, unit: float
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, in integer multiples of ``unit``."""
        edge_weights = log_weights[self._pieces]
        log_alpha = self._sweep(edge_weights, forward=True)
        log_beta = self._sweep(edge_weights, forward=False)
        word_indices = self._word_of_state[self._tails]
        posteriors = np.exp(
            log_alpha[self._tails]
            + edge_weights
            + log_beta[self._heads]
            - log_alpha[self._last][word_indices]
        )
        expected_counts = np.rint(posteriors * word_counts[word_indices] / unit)
        return np.bincount(self._pieces, expected_counts, len(log_weights)).astype(
            np.int64
        )

    def _sweep(self, edge_weights: np.ndarray, *, forward: bool) -> np.ndarray:
        """Return each state's log total path weight, from the word's start (forward) or to its end (backward)."""
        log_totals = np.full(len(self._word_of_state), -np.inf)
        log_totals[self._first if forward else self._last] = 0
        sources, targets = (
            (self._tails, self._heads) if forward else (self._heads, self._tails)
        )
        positions = range(len(self._step_bounds) - 1)
        for position in positions if forward else reversed(positions):
            edge_slice = slice(*self._step_bounds[position : position + 2])
            np.logaddexp.at(
                log_totals,
                targets[edge_slice],
                log_totals[sources[edge_slice]] + edge_weights[edge_slice],
            )
        return log_totals
