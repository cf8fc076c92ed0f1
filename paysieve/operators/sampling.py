"""Stratified sampling with an exact row count per class, without a full sort or shuffle.

Each row's id is hashed with the seed, and the rows with the lowest hashes in a class form its
sample. Only the cutoff hash has to be found: a histogram of the hashes locates the narrow range
that contains it, and only that range is sorted. The sample depends on the ids and the seed, not
on the physical layout of the data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.skew import get_hot_key_threshold
from paysieve.storage import materialize

_HASH_BITS = 60
_HASH_SPACE_SIZE = 1 << _HASH_BITS
_BITS_PER_HISTOGRAM = 10


@dataclass(frozen=True)
class _HashRange:
    """The hashes that start with ``prefix``: ``n_rows`` rows, of which the lowest ``n_wanted`` are sampled."""

    prefix: int
    n_rows: int
    n_wanted: int


class StratifiedSampler:
    """A reproducible random sampler over ``rows``, which must have a unique ``row_id`` and a 0/1 ``label``."""

    def __init__(self, rows: DataFrame, *, row_id: str, label: str, seed: int) -> None:
        self._row_id = F.col(row_id)
        self._label = F.col(label)
        self._rows = rows.where(self._label.isin(0, 1))
        self._lot = _lot(row_id, seed)
        self._coarse = self._histograms(self._rows, _BITS_PER_HISTOGRAM)

    @property
    def sizes(self) -> dict[int, int]:
        """The number of rows per label."""
        return {label: sum(self._coarse[label].values()) for label in (0, 1)}

    def draw(self, quotas: Mapping[int, int]) -> Column:
        """Return a predicate that selects exactly ``quotas[label]`` rows of each label."""
        if any(quota > self.sizes[label] for label, quota in quotas.items()):
            raise ValueError(f"cannot draw {dict(quotas)} rows from {self.sizes}")
        bits = _BITS_PER_HISTOGRAM
        ranges = {
            label: _find_range_for_rank(self._coarse[label], quota)
            for label, quota in quotas.items()
            if quota > 0
        }
        if not ranges:
            return F.lit(False)
        max_rows_per_task = get_hot_key_threshold(self._rows.sparkSession)
        while bits < _HASH_BITS and any(
            bucket.n_rows > max_rows_per_task for bucket in ranges.values()
        ):
            histograms = self._histograms(
                self._inside(ranges, bits), bits + _BITS_PER_HISTOGRAM
            )
            ranges = {
                label: _find_range_for_rank(histograms[label], bucket.n_wanted)
                for label, bucket in ranges.items()
            }
            bits += _BITS_PER_HISTOGRAM
        predicates = [
            (self._label == label)
            & (
                (self._lot < cutoff_hash)
                | ((self._lot == cutoff_hash) & (self._row_id <= row_id))
            )
            for label, cutoff_hash, row_id in self._last_winners(ranges, bits)
        ]
        return reduce(or_, predicates)

    def _prefix(self, bits: int) -> Column:
        return F.shiftright(self._lot, _HASH_BITS - bits)

    def _histograms(self, rows: DataFrame, bits: int) -> dict[int, dict[int, int]]:
        histograms: dict[int, dict[int, int]] = defaultdict(dict)
        for label, prefix, n_rows in (
            rows.groupBy(self._label, self._prefix(bits)).count().collect()
        ):
            histograms[label][prefix] = n_rows
        return histograms

    def _inside(self, ranges: Mapping[int, _HashRange], bits: int) -> DataFrame:
        predicates = (
            (self._label == label) & (self._prefix(bits) == bucket.prefix)
            for label, bucket in ranges.items()
        )
        return self._rows.where(reduce(or_, predicates))

    def _last_winners(self, ranges: Mapping[int, _HashRange], bits: int) -> list[tuple]:
        row_number = F.row_number().over(
            Window.partitionBy(self._label).orderBy(self._lot, self._row_id)
        )
        is_cutoff = (
            (self._label == label) & (F.col("_place") == bucket.n_wanted)
            for label, bucket in ranges.items()
        )
        ranked = self._inside(ranges, bits).withColumn("_place", row_number)
        return (
            ranked.where(reduce(or_, is_cutoff))
            .select(self._label, self._lot, self._row_id)
            .collect()
        )


def prefilter_sample_candidates(
    rows: DataFrame, *, row_id: str, label: str, seed: int, n_wanted: int
) -> DataFrame:
    """Materialize the distinct rows that :class:`StratifiedSampler` needs to sample up to ``n_wanted`` per label.

    Only low hashes can be selected, so the rest are filtered out during the scan without changing the sample,
    and a small sample of a large table shuffles very little. If deduplication leaves a label with too few
    rows, the hash threshold is raised until it has enough.
    """
    label_counts = dict(
        rows.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()
    )
    n_expected = 2 * n_wanted + 1
    while True:
        fractions = {
            value: min(n_expected / label_counts.get(value, 1), 1.0) for value in (0, 1)
        }
        predicates = (
            (F.col(label) == value)
            & (_lot(row_id, seed) < int(fractions[value] * _HASH_SPACE_SIZE))
            for value in fractions
        )
        candidates = materialize(rows.where(reduce(or_, predicates)).distinct())
        downsampled_labels = (
            value for value, fraction in fractions.items() if fraction < 1
        )
        if all(
            candidates.where(F.col(label) == value).count() >= n_wanted
            for value in downsampled_labels
        ):
            return candidates
        n_expected *= 8


def _lot(row_id: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 64 - _HASH_BITS)


def _find_range_for_rank(histogram: Mapping[int, int], rank: int) -> _HashRange:
    for prefix, n_rows in sorted(histogram.items()):
        if rank <= n_rows:
            return _HashRange(prefix, n_rows, rank)
        rank -= n_rows
    raise RuntimeError("the rows changed while they were being drawn")
