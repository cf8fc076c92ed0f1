"""Count document tokens and split token ids into pieces that fit a model's context window."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.llm.byte_pairs import BytePairEncoder
from paysieve.llm.corpus import whole_text
from paysieve.llm.ragged import RaggedArray, blocks, concat_ranges
from paysieve.shipping import ship_library

_BLOCK_BYTES = 4 << 20
_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | Path,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, UTF-8 ``n_bytes`` and ``n_tokens`` of each input row, without a shuffle.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null or empty
    text has zero bytes and zero tokens, and long texts are never truncated. Ids are passed through
    unchanged, so they may be null or duplicated. Other columns are ignored.
    """
    encoder = _broadcast_encoder(documents, tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], _BLOCK_BYTES):
                n_tokens = pa.array(encoder.value.count(batch["text"][block]))
                yield batch[block].drop_columns("text").append_column(
                    "n_tokens", n_tokens
                )

    texts = _select_id_and_text(documents, id_column, text_column).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    schema = StructType([texts.schema["id"], texts.schema["n_bytes"]]).add(
        "n_tokens", "long"
    )
    return texts.mapInArrow(count_batch_tokens, schema).withColumnRenamed(
        "id", id_column
    )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | Path,
    max_length: int,
    *,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append the EOS token ``end_id``, and split into pieces of at most ``max_length`` tokens.

    Each output row has the document id, the zero-based ``piece`` index, its ``start`` token offset in the document,
    its ``length``, and the token ``ids`` as little-endian uint32. Null or empty text yields one piece containing
    only ``end_id``. Every input row is processed, even if its id is null or duplicated.
    Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    encoder = _broadcast_encoder(documents, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], _BLOCK_BYTES):
                token_ids = encoder.value.encode(batch["text"][block]).followed_by(
                    end_id
                )
                yield _pieces(batch["id"][block], token_ids, max_length)

    texts = _select_id_and_text(documents, id_column, text_column)
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_column)


def _pieces(
    document_ids: pa.Array, token_ids: RaggedArray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-token_ids.lengths // max_length)
    document_index = np.repeat(np.arange(len(token_ids)), n_pieces)
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    start = piece_index * max_length
    length = np.minimum(token_ids.lengths[document_index] - start, max_length)
    return pa.record_batch(
        {
            "id": document_ids.take(document_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": length,
            "ids": RaggedArray.of_lengths(
                token_ids.values.astype("<u4"), length
            ).to_binary(),
        }
    )


def _select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return documents.select(
        F.col(id_column).alias("id"), whole_text(text_column).alias("text")
    )


def _broadcast_encoder(
    documents: DataFrame, tokenizer_path: str | Path
) -> Broadcast[BytePairEncoder]:
    """Load and broadcast the tokenizer. The broadcast size depends only on the tokenizer file, not on the data."""
    ship_library(documents.sparkSession)
    return documents.sparkSession.sparkContext.broadcast(
        BytePairEncoder.load(tokenizer_path)
    )
