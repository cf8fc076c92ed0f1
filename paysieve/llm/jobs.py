"""Jobs that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.corpus import (
    in_fold,
    read_documents,
    read_embeddings,
    resolve_tokenizer_path,
)
from paysieve.llm.fingerprints import DEFAULT_CELLS, fingerprint_documents
from paysieve.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from paysieve.llm.languages import fit_languages, identify_languages
from paysieve.llm.lattice import PieceVocabulary
from paysieve.llm.licences import scan_licences
from paysieve.llm.likelihood import score_documents
from paysieve.llm.mixing import MixConfig, plan_mix
from paysieve.llm.packing import pack_pieces
from paysieve.llm.pivots import find_near_duplicate_vectors
from paysieve.llm.pseudonyms import pseudonymize
from paysieve.llm.tokens import count_tokens, tokenize_into_pieces

logger = logging.getLogger(__name__)

TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
TRAINING_MIX = MixConfig(weights=(5, 2, 1), total_share=1.0, max_repeats=3)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.paysieve.pseudonymSecret"
_INSECURE_DEMO_KEY = "public key for trial runs"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to a public demo key that offers no protection."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logger.warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or _INSECURE_DEMO_KEY


def document_fingerprints(
    spark: SparkSession, data_dir: str, n_cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Compute a fingerprint per document that can be used to recover the paragraphs changed in a later version."""
    return fingerprint_documents(read_documents(spark, data_dir), n_cells)


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity, and flag one per group to keep."""
    return find_near_duplicate_vectors(
        read_embeddings(spark, data_dir), min_cosine, label_column="label"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence mentions and notices per document. The base columns cover mentions; ``labels`` covers both."""
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def ngram_jaccard_join(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(n_words=4, threshold=0.85),
) -> DataFrame:
    """Group near-duplicate documents by word n-gram Jaccard similarity, and count each document's links."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), similarity, count_links=True
    )


def pseudonymous_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII and secrets in each text, and report the number and kinds of replacements."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize(
        documents, get_pseudonym_key(spark), report_column="replaced"
    ).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("replaced.kind")), ",").alias(
            "kinds"
        ),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences. Each piece has a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        CONTEXT_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a subword model fitted on an 80% training split."""
    vocabulary = PieceVocabulary.load(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    held_out = in_fold("doc_id", 1)
    scores = score_documents(
        read_documents(spark, data_dir), vocabulary, is_training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using prototypes fitted on an 80% training split."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 0)
    predictions = identify_languages(
        documents, fit_languages(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(
    spark: SparkSession, data_dir: str, mix: MixConfig = TRAINING_MIX
) -> DataFrame:
    """Compute how many times to sample each document for training, so each source meets its target share of words."""
    return plan_mix(read_documents(spark, data_dir), mix)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


JOBS = (
    document_fingerprints,
    embedding_near_duplicates,
    licence_scan,
    ngram_jaccard_join,
    pseudonymous_texts,
    sequence_packing,
    lattice_likelihood,
    language_identification,
    source_mix,
    token_counts,
)
