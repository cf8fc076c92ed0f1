"""Vectorized byte-pair encoding (BPE) that applies merges in rank order across a batch of texts."""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from paysieve.llm.ragged import RaggedArray, blocks, dictionary_encode

# Default split pattern for a byte-level pre-tokenizer, used unless the tokenizer file specifies one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Vocabulary files map these bytes to the same code points, and all others to characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Lookup mask covering the leading bytes of all UTF-8 whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Latin text with single spaces. It can be normalized per character, with the same result in every Unicode version.
_SIMPLE_CHUNK_PATTERN = r"^(?:[ \n]?[\x{21}-\x{7E}\x{A1}-\x{24F}])*$"
_SIMPLE_CODE_POINTS = range(0x250)
_VALIDATION_TEXT = "So it's  2,048 Cafés --\n\n we'll see\tthe Ünïcode: 東京 ok. "

_NO_MERGE = np.iinfo(np.int32).max
_MERGE_BLOCK_BYTES = 256 << 10
_CACHE_BYTES = 8 << 20


class MergeTable:
    """Lookup table for a vocabulary's ranked BPE merge rules."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left, right, self._merged = np.array(ids, np.int32).reshape(-1, 3).T
        self._boundary = max(vocabulary.values()) + 1
        self._pairs = pd.Index(self._pair_keys(left, right))

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._boundary + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(self._pair_keys(left, right)).astype(np.int32)
        ranks[ranks < 0] = _NO_MERGE
        return ranks

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Apply the merge rules to each sequence and return the resulting symbols.

        In each iteration, every sequence merges all occurrences of its own lowest-ranked pair.
        Sequences with no mergeable pairs are removed from the arrays, so later iterations process only active ones.
        """
        if not len(sequences):
            return sequences
        symbols = sequences.followed_by(self._boundary).values
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        active_rows = np.arange(len(sequences))
        finished, finished_rows = [], []
        while len(active_rows):
            ends = np.flatnonzero(symbols == self._boundary) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            done = min_ranks == _NO_MERGE
            keep_mask = np.repeat(~done, lengths)
            finished.append(RaggedArray.of_lengths(symbols[~keep_mask], lengths[done]))
            finished_rows.append(active_rows[done])

            pair_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[pair_idx] = self._merged[ranks[pair_idx]]
            ranks[pair_idx] = -1
            keep_mask[pair_idx + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_rows = active_rows[~done]
            merged_idx = np.flatnonzero(ranks < 0)
            ranks[merged_idx] = self._ranks(
                symbols[merged_idx], symbols[merged_idx + 1]
            )
            ranks[merged_idx - 1] = self._ranks(
                symbols[merged_idx - 1], symbols[merged_idx]
            )
        merged = RaggedArray.concatenate(finished).take(
            np.argsort(np.concatenate(finished_rows))
        )
        return merged.where(merged.values != self._boundary)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run, such as "aaaa", starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


class BytePairEncoder:
    """Byte-level BPE encoder that produces the same token IDs as ``tokenizers``, without adding special tokens.

    Texts are first split into roughly word-sized chunks, at boundaries that no pre-token spans.
    Only distinct chunks are encoded, and a bounded cache retains the earliest ones for reuse in later batches.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        model = config["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(vocabulary, pairs)

        substitute_codes = iter(range(0x100, 0x200))
        byte_chars = [
            chr(byte if byte in _PRINTABLE_BYTES else next(substitute_codes))
            for byte in range(256)
        ]
        self._bytes_by_spelling = {
            ord(char): byte for byte, char in enumerate(byte_chars)
        }
        self._inner_ids = np.array([vocabulary[char] for char in byte_chars], np.int32)
        self._final_ids = np.array(
            [vocabulary[char + word_suffix] for char in byte_chars], np.int32
        )

        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._specials = pa.array(list(specials), pa.string())
        self._special_ids = RaggedArray(
            np.array(list(specials.values()), np.int32), np.arange(len(specials) + 1)
        )
        longest_first = "|".join(
            map(regex.escape, sorted(specials, key=len, reverse=True))
        )
        self._special_pattern = regex.compile(f"({longest_first or '(?!)'})")

        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._pre_tokenizer = tokenizer.pre_tokenizer
        steps = config["pre_tokenizer"].get("pretokenizers", [])
        patterns = [
            step["pattern"]["Regex"] for step in steps if step["type"] == "Split"
        ]
        self._plain_pattern = regex.compile(
            patterns[0] if patterns else _BYTE_LEVEL_PATTERN
        )
        self._plain_forms = [self._normalize(chr(code)) for code in _SIMPLE_CODE_POINTS]

        self._memo_chunks = pa.array([], pa.binary())
        self._memo_ids = self._special_ids.take(np.empty(0, np.int64))

    @staticmethod
    def load(path: str | Path) -> BytePairEncoder:
        """Load a ``tokenizers`` file, raising ``ValueError`` if it fails the compatibility check."""
        return _build_validated_encoder(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple[type, tuple[str]]:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs for each text."""
        chunks, ids = self._encode_chunks(texts)
        return chunks.expand(ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count for each text."""
        chunks, ids = self._encode_chunks(texts)
        return chunks.with_values(ids.lengths[chunks.values]).sums()

    def _encode_chunks(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the chunk indices for each text and the token IDs for each chunk."""
        chunks, distinct = _split_into_chunks(texts)
        batch_positions = (
            pc.index_in(self._memo_chunks, value_set=distinct).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(batch_positions >= 0)
        row_indices = np.full(len(distinct), -1)
        row_indices[batch_positions[cache_hits]] = cache_hits
        misses = distinct.filter(row_indices < 0)
        row_indices[row_indices < 0] = len(self._memo_chunks) + np.arange(len(misses))
        encoded = [
            self._merge_chunks(misses[block].cast(pa.string()))
            for block in blocks(misses, _MERGE_BLOCK_BYTES)
        ]
        ids = RaggedArray.concatenate([self._memo_ids, *encoded])
        if self._memo_chunks.nbytes + misses.nbytes <= _CACHE_BYTES:
            self._memo_chunks, self._memo_ids = (
                pa.concat_arrays([self._memo_chunks, misses]),
                ids,
            )
        return chunks.with_values(row_indices[chunks.values]), ids

    def _merge_chunks(self, chunks: pa.Array) -> RaggedArray:
        pre_tokens = self._pre_tokenize(chunks)
        # Special tokens come first among the distinct pre-tokens and bypass merging.
        n_specials = len(self._specials)
        distinct = pa.concat_arrays(
            [self._specials, pre_tokens.flatten()]
        ).dictionary_encode()
        token_bytes = RaggedArray.of_bytes(distinct.dictionary[n_specials:])
        symbols = self._inner_ids[token_bytes.values]
        last_idx = token_bytes.offsets[1:] - 1
        symbols[last_idx] = self._final_ids[token_bytes.values[last_idx]]
        ids = RaggedArray.concatenate(
            [self._special_ids, self._merges.merge(token_bytes.with_values(symbols))]
        )
        return RaggedArray(
            distinct.indices.to_numpy()[n_specials:], pre_tokens.offsets.to_numpy()
        ).expand(ids)

    def _pre_tokenize(self, chunks: pa.Array) -> pa.ListArray:
        simple_mask = pc.match_substring_regex(chunks, _SIMPLE_CHUNK_PATTERN)
        for special in self._specials.to_pylist():
            simple_mask = pc.and_not(simple_mask, pc.match_substring(chunks, special))
        find_all = self._plain_pattern.findall
        normalization_table = self._plain_forms
        pre_tokens = [
            (
                find_all(chunk.translate(normalization_table))
                if is_simple
                else self._pre_tokenize_any(chunk)
            )
            for chunk, is_simple in zip(
                chunks.to_numpy(False), simple_mask.to_numpy(False).tolist()
            )
        ]
        return pa.array(pre_tokens, pa.list_(pa.string()))

    def _pre_tokenize_any(self, chunk: str) -> list[str]:
        """Pre-tokenize a chunk with ``tokenizers``, whose Unicode version may differ from Python's."""
        pre_tokens = []
        for index, part in enumerate(self._special_pattern.split(chunk)):
            if index % 2:
                pre_tokens.append(part)
                continue
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(
                self._normalize(part)
            ):
                pre_tokens.append(
                    pre_token.translate(self._bytes_by_spelling)
                    .encode("latin-1")
                    .decode()
                )
        return pre_tokens


@lru_cache(maxsize=2)
def _build_validated_encoder(definition: str) -> BytePairEncoder:
    reference = Tokenizer.from_str(definition)
    reference.no_truncation()
    reference.no_padding()
    unsupported_error = ValueError(
        "the file is not a byte-level BPE tokenizer whose pre-tokens end at spaces"
    )
    try:
        encoder = BytePairEncoder(definition)
    except (KeyError, TypeError, AttributeError) as error:
        raise unsupported_error from error
    sample = _VALIDATION_TEXT + " x ".join(
        token.content for token in reference.get_added_tokens_decoder().values()
    )
    if (
        encoder.encode(pa.array([sample])).values.tolist()
        != reference.encode(sample, add_special_tokens=False).ids
    ):
        raise unsupported_error
    return encoder


def _split_into_chunks(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split before each space whose next byte cannot start whitespace, and dictionary-encode the chunks."""
    text_bytes = RaggedArray.of_bytes(texts)
    is_split = np.append(text_bytes.values == ord(" "), True)
    spaces = np.flatnonzero(is_split[:-2])
    is_split[spaces[_MAY_START_SPACE[text_bytes.values[spaces + 1]]]] = False
    is_split[text_bytes.offsets] = True
    splits = np.flatnonzero(is_split)
    return dictionary_encode(
        RaggedArray(text_bytes.values, splits).to_binary(),
        np.searchsorted(splits, text_bytes.offsets),
    )
