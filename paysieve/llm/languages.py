"""Language identification with hyperdimensional profiles.

Each letter maps to a random +1/-1 vector. An n-gram is the element-wise product of its letter vectors, each
rotated by its position, and a text or language profile is the sum of its n-grams (Joshi, Halseth and Kanerva,
"Language geometry using random indexing", 2016). This implementation weights each n-gram by the square root
of its count, so that a few frequent n-grams do not dominate the profile.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.corpus import whole_text
from paysieve.llm.ragged import RaggedArray, blocks
from paysieve.shipping import ship_library

UNDETERMINED = "und"

_BLOCK_BYTES = 256 << 10
_BLOCK_ROWS = 256
_TILE_NGRAMS = 512
_MAX_PROTOTYPE_BYTES = 256 << 20
# Fixed-point scale. Profiles are summed as integers so the result does not depend on summation order.
_RESOLUTION = 1 << 20


@dataclass(frozen=True)
class HypervectorSpace:
    """Random letter vectors, derived from code points so that no alphabet needs to be stored or shared."""

    n_dimensions: int = 1024
    ngram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.ngram <= 3 or self.n_dimensions < 64 or self.n_dimensions % 8:
            raise ValueError(
                "ngram must be 1 to 3, and n_dimensions a multiple of 8 from 64 on"
            )

    def profiles(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices of ``texts`` with their unit-length profiles. Texts without letters get the zero vector."""
        for rows in blocks(texts, _BLOCK_BYTES, _BLOCK_ROWS):
            bundles = self._bundle(*_encode_characters(texts[rows])).astype(np.float64)
            yield rows, bundles / np.maximum(
                np.linalg.norm(bundles, axis=1, keepdims=True), 1
            )

    def _bundle(self, texts: RaggedArray, alphabet: list[str]) -> np.ndarray:
        n_texts = len(texts)
        n_positions = max(len(texts.values) - self.ngram + 1, 0)
        ngram_codes = np.zeros(n_positions, np.int64)
        for offset in range(self.ngram):
            ngram_codes = (
                ngram_codes * len(alphabet)
                + texts.values[offset : offset + n_positions]
            )
        text_indices = texts.owners
        is_within_text = text_indices[:n_positions] == text_indices[self.ngram - 1 :]
        ngram_text_keys, counts = np.unique(
            (ngram_codes * n_texts + text_indices[:n_positions])[is_within_text],
            return_counts=True,
        )
        ngrams, columns = np.unique(ngram_text_keys // n_texts, return_inverse=True)
        # Integer weights keep the sums exact, and therefore independent of the other texts in the block.
        rows = ngram_text_keys % n_texts
        weights = np.rint(4 * np.sqrt(counts))

        letter_vectors = np.array([self._letter_bits(letter) for letter in alphabet])
        bundles = np.zeros((n_texts, self.n_dimensions), np.float32)
        for start in range(0, len(ngrams), _TILE_NGRAMS):
            bits = self._bind(ngrams[start : start + _TILE_NGRAMS], letter_vectors)
            tile = slice(*np.searchsorted(columns, [start, start + _TILE_NGRAMS]))
            weight_matrix = np.zeros((n_texts, len(bits)), np.float32)
            weight_matrix[rows[tile], columns[tile] - start] = weights[tile]
            bundles += weight_matrix.sum(axis=1, keepdims=True) - 2 * (
                weight_matrix @ bits
            )
        return bundles

    def _letter_bits(self, letter: str) -> np.ndarray:
        hasher = hashlib.shake_128(f"{self.seed}:{letter}".encode())
        return np.frombuffer(hasher.digest(self.n_dimensions // 8), np.uint8)

    def _bind(self, ngrams: np.ndarray, letter_vectors: np.ndarray) -> np.ndarray:
        """Bind letter vectors into n-gram vectors. A set bit encodes -1, so multiplication is a bitwise XOR."""
        ngram_vectors = np.zeros((len(ngrams), letter_vectors.shape[1]), np.uint8)
        for position in range(self.ngram):
            ngrams, letter_ids = np.divmod(ngrams, len(letter_vectors))
            ngram_vectors ^= np.roll(letter_vectors, position, axis=1)[letter_ids]
        return np.unpackbits(ngram_vectors, axis=1).astype(np.float32)


def _encode_characters(texts: pa.Array) -> tuple[RaggedArray, list[str]]:
    """Encode texts as alphabet indices, keeping lowercased letters and marks with one space around each word."""
    padded = "".join(f" {text} " for text in texts.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    symbols = [
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in map(chr, unique_code_points)
    ]
    alphabet, symbol_ids = np.unique(symbols, return_inverse=True)
    symbol_id_by_code_point = np.zeros(unique_code_points[-1] + 1, np.int32)
    symbol_id_by_code_point[unique_code_points] = symbol_ids
    encoded = RaggedArray.of_lengths(
        symbol_id_by_code_point[code_points], pc.utf8_length(texts).to_numpy() + 2
    )

    keep_mask = encoded.values > 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[encoded.offsets[:-1]] = True
    has_letter = (
        encoded.with_values(np.strings.isalpha(alphabet)[encoded.values]).sums() > 0
    )
    return (
        encoded.where(keep_mask & np.repeat(has_letter, encoded.lengths)),
        alphabet.tolist(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier with one unit-length prototype per language, in ``languages`` order."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for rows, profiles in self.space.profiles(texts) if self.languages else ():
            similarities = (profiles @ self.prototypes.T).round(12)
            language_ids[rows] = np.where(
                profiles.any(axis=1), similarities.argmax(axis=1), len(self.languages)
            )
            scores[rows] = similarities.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_languages(
    training_df: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit one prototype per language by summing the profiles of all labelled rows that contain a letter.

    Each task pre-aggregates its rows before the shuffle, so a dominant language does not cause skew.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["language"].dictionary_encode()
            language_ids = languages.indices.to_numpy()
            sums = np.zeros((len(languages.dictionary), space.n_dimensions), np.int64)
            for rows, profiles in space.profiles(batch["text"]):
                for language_id, profile in zip(
                    language_ids[rows], np.rint(profiles * _RESOLUTION).astype(np.int64)
                ):
                    sums[language_id] += profile
            sum_lists = pa.array(list(sums), pa.list_(pa.int64()))
            yield pa.record_batch({"language": languages.dictionary, "sums": sum_lists})

    ship_library(training_df.sparkSession)
    language = F.col(language_column).cast("string")
    labelled_texts = training_df.select(
        language.alias("language"), whole_text(text_column).alias("text")
    )
    max_languages = _MAX_PROTOTYPE_BYTES // (8 * space.n_dimensions)
    language_sums = (
        labelled_texts.dropna()
        .mapInArrow(sum_profiles, "language string, sums array<bigint>")
        .select("language", F.posexplode("sums").alias("dimension", "value"))
        .groupBy("language", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "sums"
            )
        )
        .where(F.exists("sums", lambda value: value != 0))
        .orderBy("language")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(language_sums) > max_languages:
        raise ValueError(
            f"{language_column} has over {max_languages} values, too many to be languages"
        )
    sums = (
        pc.list_flatten(language_sums["sums"])
        .to_numpy()
        .reshape(-1, space.n_dimensions)
        .astype(np.float64)
    )
    prototypes = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return LanguageModel(
        space, tuple(language_sums["language"].to_pylist()), prototypes
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, nearest language (``lang_pred``) and cosine similarity to it (``score``, 0 to 1).

    Predictions use only the text, untruncated. Texts that are null or have no letters get ``und`` with score 0,
    as do all texts if the model has no languages. Ties go to the language that sorts first. Null and duplicate
    ids are allowed, and other columns are ignored.
    """
    ship_library(documents.sparkSession)
    predictions = documents.select(
        F.col(id_column).alias("id"),
        _predict_language(model, text_column).alias("verdict"),
    )
    return predictions.select(F.col("id").alias(id_column), "verdict.*")


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.1,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least ``min_score`` for some language, with all columns.

    Text unrelated to a language has a cosine similarity of about ``1 / sqrt(n_dimensions)`` with it. If the
    model has no languages, nothing can be scored and only texts without letters are dropped.
    """
    if not model.languages:
        return documents.where(whole_text(text_column).rlike(r"\p{L}"))
    ship_library(documents.sparkSession)
    prediction = _predict_language(model, text_column)
    return documents.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    def classify(texts: pa.Array) -> pa.Array:
        return model.classify(texts)

    return F.arrow_udf(classify, "lang_pred string, score double")(
        whole_text(text_column)
    )
