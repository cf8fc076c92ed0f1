"""Compact blocks of rows for tree training, with one small bin index per numeric or categorical feature.

MLlib's trees store four bytes per one-hot indicator in every row and scan them all on every pass, although
a row sets only one per feature. Here the cost of a row does not depend on the number of categories.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paysieve.shipping import ship_library
from paysieve.storage import materialize

MAX_BLOCK_ROWS = 250_000

_PIECE_SCHEMA = "block int, records binary"
_MIN_BLOCK_ROWS = 2_000
# Matches the sample size MLlib uses to compute bin edges.
_ROWS_FOR_EDGES = 10_000

# Encodes a batch of numeric features, column by column, into the arrays stored in a block.
_Encoder = Callable[[np.ndarray], list[np.ndarray]]


class Bins:
    """A flat index of all columns' bins: numeric bins from ``edges``, then categorical bins from ``indicators``.

    Each bin except a column's first also defines a candidate split of the feature vector at its ``feature``
    and ``threshold``. The split sends the bins from that one through its ``last`` to the right child: that
    bin and all higher ones for a numeric column, or the single category for a categorical column.
    """

    def __init__(
        self, edges: Sequence[np.ndarray], indicators: Sequence[Sequence[str]]
    ) -> None:
        self.n_numbers = len(edges)
        self.n_features = len(edges) + sum(map(len, indicators))
        self.widths = np.array([len(values) + 1 for values in (*edges, *indicators)])
        self.starts = np.cumsum(self.widths) - self.widths
        self.column = np.repeat(np.arange(len(self.widths)), self.widths)
        bin_indices = np.arange(len(self.column))
        self.code = bin_indices - self.starts[self.column]
        is_numeric = self.column < self.n_numbers
        self.last = np.where(
            is_numeric, (self.starts + self.widths - 1)[self.column], bin_indices
        )
        self.feature = np.where(
            is_numeric,
            self.column,
            self.n_numbers - 1 + np.cumsum(~is_numeric & (self.code > 0)),
        )
        self.first_of_feature = np.flatnonzero(is_numeric == (self.code == 0))
        self.threshold = np.full(len(bin_indices), 0.5)
        self.threshold[is_numeric & (self.code > 0)] = np.concatenate([[], *edges])


@dataclass(frozen=True)
class Block:
    """One partition's rows in columnar form: feature ``codes``, ``labels`` and row ID hashes (``lots``)."""

    codes: list[np.ndarray]
    labels: np.ndarray
    lots: np.ndarray

    def take(self, rows: np.ndarray) -> Block:
        return Block(
            [codes.take(rows) for codes in self.codes],
            self.labels.take(rows),
            self.lots.take(rows),
        )

    def draws(self, tree_index: int) -> np.ndarray:
        """Return 32 pseudorandom bits per row for one tree, derived from the row ID regardless of partitioning."""
        return self.lots * (
            np.random.default_rng(tree_index).integers(1 << 32, dtype=np.uint32)
            | np.uint32(1)
        )


@dataclass(frozen=True)
class PackedRows:
    """Materialized ``blocks``, one per partition, with their ``bins`` and class ``weights``."""

    blocks: RDD
    bins: Bins
    weights: np.ndarray


def pack_rows(
    rows: DataFrame,
    n_rows: int,
    indicators: Sequence[Sequence[str]],
    weights: Mapping[int, float],
    max_bins: int,
) -> PackedRows:
    """Bin training rows and pack them into blocks.

    Each row has a ``label``, a 64-bit row hash (``lot``), an array of numeric features (``numbers``)
    and categorical ``tokens``, which are looked up in ``indicators``.
    """
    class_weights = np.array([weights[0], weights[1]])
    sample = (
        rows.where(F.pmod("lot", F.lit(n_rows)) < _ROWS_FOR_EDGES)
        .select("lot", "label", "numbers")
        .collect()
    )
    _, labels, numeric_features = map(np.array, zip(*sorted(sample)))
    edges = [
        _compute_bin_edges(values, class_weights[labels], max_bins)
        for values in numeric_features.T
    ]
    dtypes = [np.min_scalar_type(len(values)) for values in (*edges, *indicators)]
    blocks = _pack_into_blocks(
        rows, n_rows, partial(_bin_numeric_features, edges), indicators, dtypes
    )
    return PackedRows(blocks, Bins(edges, indicators), class_weights)


def pack_unbinned(
    rows: DataFrame, n_rows: int, n_numbers: int, indicators: Sequence[Sequence[str]]
) -> RDD:
    """Pack rows into blocks like :func:`pack_rows`, but keep raw numeric values instead of bin indices."""
    dtypes = [np.dtype(float)] * n_numbers + [
        np.min_scalar_type(len(tokens)) for tokens in indicators
    ]
    return _pack_into_blocks(rows, n_rows, list, indicators, dtypes)


def compute_num_blocks(n_rows: int, n_cores: int) -> int:
    """Return a block count that bounds block size and is a multiple of ``n_cores``, except for small inputs."""
    return min(
        n_cores * math.ceil(n_rows / (n_cores * MAX_BLOCK_ROWS)),
        math.ceil(n_rows / _MIN_BLOCK_ROWS),
    )


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints between adjacent distinct values that form bins of roughly equal weight."""
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = distinct_values[:-1] / 2 + distinct_values[1:] / 2
    if len(distinct_values) <= max_bins:
        return midpoints
    weighted_cdf = np.cumsum(np.bincount(inverse_indices, weights))[:-1] / weights.sum()
    return midpoints[
        np.unique(
            [np.abs(weighted_cdf - i / max_bins).argmin() for i in range(1, max_bins)]
        )
    ]


def _pack_into_blocks(
    rows: DataFrame,
    n_rows: int,
    encode: _Encoder,
    indicators: Sequence[Sequence[str]],
    dtypes: Sequence[np.dtype],
) -> RDD:
    """Encode rows map-side and repartition them into blocks, so only the encoded records are shuffled."""
    ship_library(rows.sparkSession)
    record_dtype = np.dtype([("", dtype) for dtype in (*dtypes, np.uint8, np.uint32)])
    n_blocks = compute_num_blocks(
        n_rows, rows.sparkSession.sparkContext.defaultParallelism
    )
    rows_with_block_id = rows.withColumn(
        "block", F.pmod(F.hash("lot"), F.lit(n_blocks))
    )
    chunks = rows_with_block_id.mapInArrow(
        partial(_pack_batches, encode, indicators, record_dtype), _PIECE_SCHEMA
    )
    return materialize(chunks.repartitionById(n_blocks, "block")).rdd.mapPartitions(
        partial(_unpack_partition, record_dtype)
    )


def _bin_numeric_features(
    edges: Sequence[np.ndarray], numbers: np.ndarray
) -> list[np.ndarray]:
    return [
        feature_edges.searchsorted(values)
        for feature_edges, values in zip(edges, numbers)
    ]


def _pack_batches(
    encode: _Encoder,
    indicators: Sequence[Sequence[str]],
    record: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabularies = [pa.array(tokens) for tokens in indicators]
    for batch in filter(len, batches):
        codes = encode(np.asarray(batch["numbers"].flatten()).reshape(len(batch), -1).T)
        for i, vocabulary in enumerate(vocabularies):
            codes.append(
                pc.index_in(pc.list_element(batch["tokens"], i), vocabulary)
                .fill_null(-1)
                .to_numpy()
                + 1
            )
        records = np.empty(len(batch), record)
        for name, values in zip(
            record.names, [*codes, batch["label"], batch["lot"]], strict=True
        ):
            records[name] = np.asarray(values)
        row_block_ids = batch["block"].to_numpy()
        sort_order = row_block_ids.argsort(kind="stable")
        block_ids, offsets = np.unique(
            row_block_ids.take(sort_order), return_index=True
        )
        chunks = [
            chunk.tobytes() for chunk in np.split(records.take(sort_order), offsets[1:])
        ]
        yield pa.RecordBatch.from_pydict({"block": block_ids, "records": chunks})


def _unpack_partition(record: np.dtype, pieces: Iterator[Row]) -> Iterator[Block]:
    if buffer := b"".join(chunk.records for chunk in pieces):
        records = np.frombuffer(buffer, record)
        *codes, labels, row_hashes = (records[name].copy() for name in record.names)
        yield Block(codes, labels, row_hashes)
