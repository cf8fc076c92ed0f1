"""Bin-pack document pieces into as few fixed-capacity sequences as possible."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.configurations import Configuration, plan_sequences
from paysieve.llm.workspace import Workspace
from paysieve.operators.skew import get_shuffle_partitions

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
# Salt buckets are hash-partitioned, so the load is only balanced if each partition gets many of them.
_SALT_BUCKETS_PER_PARTITION = 16


class _RankRange(NamedTuple):
    """The ranks of one piece length assigned to one packing configuration, with their starting sequence and offset."""

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack_pieces(
    pieces: DataFrame, capacity: int, *, length_column: str = "length"
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Sequences are filled contiguously from offset 0.

    Only the length histogram, at most ``capacity`` counts, is collected to the driver for planning. The plan
    assigns slots by length and rank, and the pieces of each length are ranked in parallel.

    Every row, including each duplicate, is placed exactly once, and the result does not depend on partitioning.
    Empty input produces no sequences. A length that is null or outside 1 to ``capacity`` raises an error.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and all other columns are preserved.
    """
    spark = pieces.sparkSession
    wrapped = pieces.drop(*_PLACEMENT_COLUMNS).select(
        F.col(length_column).cast("long").alias("length"), F.struct("*").alias("row")
    )
    # Spark cannot hash map or variant columns.
    hashable_fields = (
        field
        for field in wrapped.schema["row"].dataType
        if not re.search("map<|variant", field.simpleString())
    )
    hashed = wrapped.withColumn(
        "ticket",
        F.xxhash64("length", *(F.col("row")[field.name] for field in hashable_fields)),
    )
    stored = (
        Workspace.lasting(spark, "packing").store("pieces", hashed, bulky=True).rows
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(stored.groupBy(valid_length).count().collect())
    # The planner takes a bounded number of steps per length, so the capacity also bounds the number of rank ranges.
    rank_ranges = list(_iter_rank_ranges(plan_sequences(histogram, capacity)))
    # Binned range join: each length gets as many bins as it has rank ranges, so a piece joins about two ranges.
    n_ranges = Counter(rank_range.length for rank_range in rank_ranges)
    bin_size = _lookup_by_length(
        {length: n // n_ranges[length] + 1 for length, n in histogram.items()}
    )

    def get_bin(rank: Column) -> Column:
        return F.floor(rank / bin_size)

    range_table = pa.table(
        {
            name: pa.array([rank_range[i] for rank_range in rank_ranges], pa.int64())
            for i, name in enumerate(_RankRange._fields)
        }
    )
    bins = F.sequence(get_bin(F.col("first_rank")), get_bin(F.col("end_rank") - 1))
    binned_ranges = spark.createDataFrame(range_table).withColumn(
        "stretch", F.explode(bins)
    )
    rank_in_range = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_lengths(stored, histogram)
        .withColumn("stretch", get_bin(F.col("rank")))
        .join(F.broadcast(binned_ranges), ["length", "stretch"])
        .where((rank_in_range >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            (
                F.col("first_sequence") + F.floor(rank_in_range / F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + rank_in_range % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its pieces' concatenated ``ids`` and start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def _rank_within_lengths(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign zero-based ranks to the pieces of each length.

    To avoid skew, frequent lengths are salted into buckets that are ranked separately and then offset.
    """
    n_pieces = sum(histogram.values())
    n_tokens = sum(length * n for length, n in histogram.items())
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        pieces.sparkSession
    )
    shares = {
        length: max(n / n_pieces, length * n / n_tokens)
        for length, n in histogram.items()
    }
    n_buckets = _lookup_by_length(
        {length: math.ceil(share * total_buckets) for length, share in shares.items()}
    )
    salted = pieces.withColumn("lane", F.pmod("ticket", n_buckets))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    # Small enough to broadcast: at most one row per length plus a fixed number per shuffle partition.
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("lane_start"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("ticket")) - 1
    )
    return (
        salted.withColumn("in_lane", rank_in_bucket)
        .join(F.broadcast(bucket_offsets), ["length", "lane"])
        .select("row", "length", (F.col("lane_start") + F.col("in_lane")).alias("rank"))
    )


def _lookup_by_length(values_by_length: Mapping[int, int]) -> Column:
    """Look up the value for each row's ``length`` in an array literal."""
    values = [
        values_by_length.get(length, 1)
        for length in range(max(values_by_length, default=0) + 1)
    ]
    return F.from_json(F.lit(str(values)), "array<bigint>")[F.col("length").cast("int")]


def _iter_rank_ranges(plan: Mapping[Configuration, int]) -> Iterator[_RankRange]:
    next_rank, next_sequence = Counter(), 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            end_rank = next_rank[length] + per_sequence * n_sequences
            yield _RankRange(
                length, next_rank[length], end_rank, per_sequence, next_sequence, offset
            )
            next_rank[length] = end_rank
            offset += per_sequence * length
        next_sequence += n_sequences
