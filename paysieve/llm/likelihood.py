"""Score documents by their likelihood under a subword unigram model, summed over all segmentations.

Subword pieces never span whitespace, so a text's lattice is the concatenation of its word lattices and its
probability is the product of the word probabilities. Each distinct word in the corpus is therefore scored only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.llm.corpus import whole_text
from paysieve.llm.lattice import Lattice, PieceVocabulary
from paysieve.llm.ragged import RaggedArray, blocks, split_words
from paysieve.llm.workspace import Workspace
from paysieve.operators.skew import HotKeys, salted_join
from paysieve.shipping import ship_library

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
_SMOOTHING = 0.5
_TEXT_BLOCK_BYTES = 4 << 20
_WORD_BLOCK_BYTES = 128 << 10
_MAX_COMMON_WORD_BYTES = 64
# Expected counts and scores are summed as fixed-point integers in these units, so sums are order-independent.
_COUNT_UNIT = 2.0**-12
_SCORE_UNIT = 2.0**-32
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class AdaptationConfig:
    """Settings for fitting the vocabulary's probabilities to the training texts. The set of pieces stays fixed.

    Each of ``n_passes`` is one expectation-maximisation (EM) iteration over all training words. The vocabulary
    file's probabilities act as a prior worth ``prior_pieces`` pseudo-counts. With zero passes they are used as is.
    """

    n_passes: int = 2
    prior_pieces: float = 1000.0


def score_documents(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    is_training: Column,
    adaptation: AdaptationConfig = AdaptationConfig(),
    *,
    n_common_words: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Fit the model on the rows where ``is_training`` is true, then score the full text of every row.

    A text's tokens are its ASCII-lowercased words plus an end-of-text token. The result contains the id and:

    - ``score``: the log10 probability of the text under the subword model;
    - ``base_score``: the log10 probability under a baseline word unigram model with add-0.5 smoothing;
    - ``n_tokens``, ``n_known``: the number of tokens in the text, and how many of them were seen in training;
    - ``train_tokens``: the total number of training tokens.

    Scores for up to ``n_common_words`` of the most frequent words are broadcast. Only the remaining words go
    through a shuffle join, with any hot keys salted.

    A null or empty text consists of the end-of-text token only. There is one output row per input row, even for
    null ids and duplicate rows. Without training rows, the vocabulary's prior probabilities are used. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    ship_library(spark)
    texts = documents.select(
        F.col(id_column).alias("id"),
        whole_text(text_column).alias("text"),
        is_training.eqNullSafe(True).alias("trains"),
    )
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    with Workspace.temporary(spark) as workspace:
        counts = workspace.store("counts", _count_tokens(texts)).rows
        training_counts = counts.where(F.col("n_training") > 0)
        n_tokens, n_distinct, n_texts = (
            training_counts.agg(
                F.sum("n_training"),
                F.count("*"),
                F.sum(F.when(F.col("word") == _END_TOKEN, F.col("n_training"))),
            )
            .fillna(0)
            .first()
        )
        log_weights = _fit_weights(
            training_counts.where(F.col("word") != _END_TOKEN),
            n_texts,
            vocabulary_bc,
            adaptation,
        )
        base_score = F.log10(
            (F.col("n_training") + _SMOOTHING)
            / (n_tokens + _SMOOTHING * (n_distinct + 1))
        )
        word_scores = _with_scores(counts, vocabulary_bc, log_weights).select(
            "word",
            "n_all",
            (F.col("n_training") > 0).cast("long").alias("n_known"),
            F.rint(base_score / _SCORE_UNIT).cast("long").alias("base_score"),
            F.rint(F.col("score") / _SCORE_UNIT).cast("long").alias("score"),
        )
        word_scores = (
            Workspace.lasting(spark, "likelihood").store("words", word_scores).rows
        )
    return _sum_per_text(texts, word_scores, n_common_words).select(
        F.col("id").alias(id_column),
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") * _SCORE_UNIT).alias("base_score"),
        (F.col("score") * _SCORE_UNIT).alias("score"),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch["text"], _TEXT_BLOCK_BYTES):
                tokens, words = _tokens(batch["text"][rows])
                training_mask = np.repeat(
                    batch["trains"][rows].to_numpy(False), tokens.lengths
                )
                n_training = np.bincount(
                    tokens.values[training_mask], minlength=len(words)
                )
                yield pa.record_batch(
                    {
                        "word": words,
                        "n_all": np.bincount(tokens.values),
                        "n_training": n_training,
                    }
                )

    partial_counts = texts.select("text", "trains").mapInArrow(
        count_partition_tokens, "word string, n_all bigint, n_training bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_training").alias("n_training")
    )


def _tokens(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    word_ids, words = split_words(texts)
    return word_ids.followed_by(len(words)), pa.concat_arrays(
        [words, pa.array([_END_TOKEN], words.type)]
    )


def _fit_weights(
    words: DataFrame,
    n_texts: int,
    vocabulary: Broadcast[PieceVocabulary],
    adaptation: AdaptationConfig,
) -> np.ndarray:
    """Run EM and return the natural log probabilities of the pieces, followed by that of the end-of-text token."""
    prior = vocabulary.value.prior * adaptation.prior_pieces
    counts = np.append(prior, 1)
    for _ in range(adaptation.n_passes):
        counts = np.append(
            prior
            + _compute_expected_counts(
                words, vocabulary, np.log(counts / counts.sum())
            ),
            1 + n_texts,
        )
    return np.log(counts / counts.sum())


def _compute_expected_counts(
    words: DataFrame, vocabulary: Broadcast[PieceVocabulary], log_weights: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_weights), np.int64)
        for batch in batches:
            for rows in blocks(batch["word"], _WORD_BLOCK_BYTES):
                lattice = Lattice(vocabulary.value, batch["word"][rows])
                counts += lattice.expected_uses(
                    log_weights, batch["n_training"][rows].to_numpy(), _COUNT_UNIT
                )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = words.select("word", "n_training").mapInArrow(
        run_e_step, "piece bigint, uses bigint"
    )
    # Safe to collect: at most one row per vocabulary piece.
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(),
        totals["uses"].to_numpy() * _COUNT_UNIT,
        len(log_weights) - 1,
    )


def _with_scores(
    counts: DataFrame, vocabulary: Broadcast[PieceVocabulary], log_weights: np.ndarray
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch["word"], _WORD_BLOCK_BYTES):
                words = batch["word"][rows]
                scores = Lattice(vocabulary.value, words).log_probabilities(log_weights)
                scores[pc.equal(words, _END_TOKEN).to_numpy(False)] = log_weights[-1]
                yield batch[rows].append_column(
                    "score", pa.array(scores / math.log(10))
                )

    return counts.mapInArrow(
        score_batches, StructType([*counts.schema]).add("score", "double")
    )


def _sum_per_text(
    texts: DataFrame, word_scores: DataFrame, n_common_words: int
) -> DataFrame:
    """Sum the token scores and known-token counts of each text.

    Each text emits one row of partial sums for its common words, plus one row per rare word occurrence. Duplicate
    rows (same id and text) aggregate into one group, so its totals are divided by the number of duplicates and
    exploded back to one row each.
    """
    is_common = _is_frequent_word(word_scores, n_common_words)
    common_scores = (
        word_scores.where(is_common)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    common_scores_bc = texts.sparkSession.sparkContext.broadcast(common_scores)
    hot_keys = HotKeys.of_counts(word_scores.where(~is_common), "word", count="n_all")

    def look_up_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch["text"], _TEXT_BLOCK_BYTES):
                yield from _sum_common_and_emit_rare_words(
                    batch[rows], common_scores_bc.value
                )

    fields = "digest bigint, word string, n_tokens bigint" + "".join(
        f", common_{name} bigint" for name in _SUM_COLUMNS
    )
    keyed = texts.select("id", F.xxhash64("text").alias("digest"), "text")
    partials = keyed.mapInArrow(
        look_up_common_words,
        StructType([keyed.schema["id"], *StructType.fromDDL(fields)]),
    )
    # Give partial-sum rows a synthetic join key to avoid null-key skew. It contains a space, so it matches no word.
    keyed_partials = partials.withColumn(
        "word", F.coalesce("word", F.concat(F.lit(" "), F.hash("id", "digest")))
    )
    totals = (
        salted_join(
            keyed_partials,
            word_scores.where(~is_common),
            ["word"],
            "left",
            hot=hot_keys,
            spread_by=["id", "digest"],
        )
        .groupBy("id", "digest")
        .agg(
            F.count("n_tokens").alias("n_rows"),
            F.max("n_tokens").alias("n_tokens"),
            *(
                F.sum(F.coalesce(f"common_{name}", name).cast("decimal(19,0)")).alias(
                    name
                )
                for name in _SUM_COLUMNS
            ),
        )
    )
    per_row_sums = (
        F.call_function("div", F.col(name), F.col("n_rows")).alias(name)
        for name in _SUM_COLUMNS
    )
    return totals.select(
        "id", "n_tokens", *per_row_sums, F.explode(F.sequence(F.lit(1), "n_rows"))
    )


def _is_frequent_word(word_scores: DataFrame, max_words: int) -> Column:
    """Return a predicate matching at most ``max_words`` of the most frequent words within the length limit.

    Words are bucketed by ``floor(log2(count))``, and only whole buckets are included.
    """
    is_short = F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
    count_bucket = F.floor(F.log2("n_all"))
    running_total = 0
    for bucket, n_rows in sorted(
        word_scores.where(is_short).groupBy(count_bucket).count().collect(),
        reverse=True,
    ):
        running_total += n_rows
        if running_total > max_words:
            return is_short & (count_bucket > bucket)
    return is_short


def _sum_common_and_emit_rare_words(
    texts: pa.RecordBatch, common_scores: pa.Table
) -> Iterator[pa.RecordBatch]:
    tokens, words = _tokens(texts["text"])
    indices = (
        pc.index_in(words, value_set=common_scores["word"])
        .fill_null(-1)
        .to_numpy()[tokens.values]
    )
    sums = {
        "n_tokens": tokens.lengths,
        **{
            f"common_{name}": tokens.with_values(
                np.append(common_scores[name], 0)[indices]
            ).sums()
            for name in _SUM_COLUMNS
        },
    }
    null_words = pa.nulls(len(texts), words.type)
    yield pa.record_batch(
        {"id": texts["id"], "digest": texts["digest"], "word": null_words, **sums}
    )
    rare_tokens = tokens.where(indices < 0)
    doc_keys = texts.drop_columns("text").take(rare_tokens.owners)
    null_sums = dict.fromkeys(sums, pa.nulls(len(doc_keys), pa.int64()))
    yield pa.record_batch(
        {
            "id": doc_keys["id"],
            "digest": doc_keys["digest"],
            "word": words.take(rare_tokens.values),
            **null_sums,
        }
    )
