"""Detection of hot keys, which have too many rows for one task, and skew-aware joins.

Classifying a key as hot only selects between two exact plans. A false negative or false positive
affects performance but never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.paysieve.hotKeyRows"
BROADCAST_BYTES_SETTING = "spark.paysieve.broadcastBytes"
DEFAULT_HOT_KEY_ROWS = 25_000
DEFAULT_BROADCAST_BYTES = 32 << 20

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 250
_BYTES_PER_KEY = 32
_SALT = "_salt"

Transform = Callable[[DataFrame], DataFrame]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and spread across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a table of ``n_bytes`` is within the broadcast threshold."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of the given key columns, stored as hashes."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    @classmethod
    def find(cls, df: DataFrame, *columns: str, n_rows: int | None = None) -> HotKeys:
        """Detect hot keys in one sampled scan of the key columns, skipped if ``n_rows`` is below the threshold."""
        threshold = get_hot_key_threshold(df.sparkSession)
        if n_rows is not None and n_rows < threshold:
            return cls(columns)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        top_keys = (
            df.select(*columns)
            .sample(fraction, seed=1)
            .groupBy(F.xxhash64(*columns).alias("hash"))
            .count()
            .where(F.col("count") >= threshold * fraction)
            .orderBy(F.desc("count"), "hash")
            .limit(_MAX_HOT_KEYS)
        )
        return cls(columns, tuple(row["hash"] for row in top_keys.collect()))

    @classmethod
    def of_counts(
        cls, counts: DataFrame, *columns: str, count: str = "count"
    ) -> HotKeys:
        """Detect hot keys from precomputed row counts per key."""
        hot = counts.where(F.col(count) >= get_hot_key_threshold(counts.sparkSession))
        top_keys = hot.select(F.xxhash64(*columns).alias("hash"), count).orderBy(
            F.desc(count), "hash"
        )
        return cls(
            columns,
            tuple(row["hash"] for row in top_keys.limit(_MAX_HOT_KEYS).collect()),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.hashes)

    def route(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply one plan to the rows of ordinary keys and another to those of hot keys."""
        if not self:
            return ordinary(df)
        return ordinary(df.where(~self.is_hot)).unionByName(hot(df.where(self.is_hot)))

    def route_distinct(
        self, df: DataFrame, ordinary: Transform, hot: Transform | None = None
    ) -> DataFrame:
        """Like :meth:`route`, but deduplicate first. An aggregation by the key needs no separate ``hot`` transform.

        Ordinary keys are deduplicated in the shuffle that their transform already needs. Heavy duplication
        makes a key hot, so its rows are deduplicated map-side before the shuffle.
        """
        return self.route(
            df,
            ordinary=lambda subset: ordinary(
                subset.repartition(*self.columns).distinct()
            ),
            hot=lambda subset: (hot or ordinary)(subset.distinct()),
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    hot: HotKeys,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key. Supports inner, left, semi and anti joins.

    Rows with hot keys are salted across all shuffle partitions by a hash of ``spread_by``, and only those
    keys' lookup rows are replicated for each salt. The columns of ``hot`` must be a subset of ``on``.
    """
    _require_same_types(df, lookup, hot.columns)
    if not hot:
        return df.join(lookup, list(on), how)
    n_salts = F.when(hot.is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted = df.withColumn(_SALT, F.pmod(F.hash(*spread_by), n_salts))
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*on, _SALT], how).drop(_SALT)


def split_join(
    df: DataFrame, lookup: DataFrame, how: str, *, hot: HotKeys
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that is unique on the columns of ``hot``.

    Rows with hot keys avoid the shuffle through a broadcast join with their lookup rows (at most 1,000).
    This scans ``df`` twice, but unlike salting it also handles skew caused by identical rows.
    """
    join_keys = list(hot.columns)
    _require_same_types(df, lookup, join_keys)
    return hot.route(
        df,
        ordinary=lambda subset: subset.join(lookup, join_keys, how),
        hot=lambda subset: subset.join(
            F.broadcast(lookup.where(hot.is_hot)), join_keys, how
        ),
    )


def size_aware_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, *, lookup_bytes: int
) -> DataFrame:
    """Use a broadcast join if ``lookup_bytes`` is within the threshold, and :func:`split_join` otherwise."""
    if fits_broadcast(df.sparkSession, lookup_bytes):
        return df.join(F.broadcast(lookup), list(on), how)
    return split_join(df, lookup, how, hot=HotKeys.find(df, *on))


def estimate_key_bytes(key: str) -> Column:
    """Build an aggregate that estimates the broadcast size of the non-null values of a string ``key``."""
    return F.zeroifnull(F.sum(F.octet_length(key) + _BYTES_PER_KEY))


def prefilter_by_keys(
    df: DataFrame, other_df: DataFrame, key: str, n_bytes: int | None = None
) -> DataFrame:
    """Prefilter ``df`` with a semi join on a string ``key`` if the keys of the stored ``other_df`` fit in a broadcast.

    Unmatched rows are then dropped during the scan. Above the threshold, the downstream join has to drop them.
    Pass a precomputed :func:`estimate_key_bytes` result as ``n_bytes`` to avoid an extra scan of ``other_df``.
    """
    keys = other_df.select(key).dropna()
    if n_bytes is None:
        n_bytes = keys.agg(estimate_key_bytes(key)).first()[0]
    return (
        df.join(F.broadcast(keys), key, "semi")
        if fits_broadcast(df.sparkSession, n_bytes)
        else df
    )


def _require_same_types(
    df: DataFrame, lookup: DataFrame, columns: Sequence[str]
) -> None:
    """Reject mismatched join key types: they hash differently, so a key would be hot on only one side."""
    left_types, right_types = (
        {name: dict(side.dtypes)[name] for name in columns} for side in (df, lookup)
    )
    if left_types != right_types:
        raise TypeError(
            f"the join keys must have the same types on both sides, not {left_types} and {right_types}"
        )
