"""Shingle (word n-gram) sets stored as sorted 64-bit hashes. Hash order defines the global shingle ordering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from paysieve.llm.ragged import RaggedArray, concat_ranges, split_words

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    word_ids, vocab = split_words(texts)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(vocab),
    )
    padded = word_ids.with_values(word_hashes[word_ids.values]).followed_by(
        0, shingle_size - 1
    )
    hashes = np.zeros(len(padded.values) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes += padded.values[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    n_shingles = np.maximum(word_ids.lengths - shingle_size + 1, word_ids.lengths > 0)
    shingles = RaggedArray.of_lengths(
        hashes[concat_ranges(padded.offsets[:-1], n_shingles)].view(np.int64),
        n_shingles,
    )
    for row in shingles:
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])
