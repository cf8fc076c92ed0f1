"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents the same fractional number of copies. Rounding each document
independently would accumulate random error and miss the target. Instead, sampling mass is randomly transferred
between two undecided documents until one is rounded up or down. This preserves each expected value as well as
the total (Deville and Tillé, "Unequal probability sampling without replacement through a splitting method", 1998).
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.corpus import whole_text, word_count
from paysieve.llm.workspace import Workspace
from paysieve.operators.running import RunningAggregate, running_in_blocks
from paysieve.shipping import ship_library

_PLAN_COLUMNS = ("size", "source_size", "target", "taken", "copies")


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` is either a mapping from source name to weight, where unlisted sources get 0, or a sequence that is
    cycled over the sources in code point order, nulls last. The word budget is ``total_share`` times the total word
    count and is allocated by weight. Each source's target is capped at ``max_repeats`` times its own word count,
    and any excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    fan_in: int = 512

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.total_share, self.max_repeats) < 0
            or self.fan_in < 2
        ):
            raise ValueError(
                "a mix needs weights, no negative setting, and a fan_in of at least 2"
            )


def plan_mix(
    documents: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row with its id, its ``size`` in words, its source's ``source_size`` and ``target``,
    the number of ``copies``, and the number of words those copies contribute (``taken``).

    Documents are never split, and each source meets its target to within half the size of one of its documents.
    The result is deterministic for the same rows and seed, regardless of partitioning or retries. A null source is
    treated as its own source. A null or empty text has size 0 and no copies. Rows with a null or duplicate id are
    sampled individually. Empty input produces an empty plan. Other columns are ignored.
    """
    workspace = Workspace.lasting(documents.sparkSession, "mixing")
    doc_sizes = _with_word_counts(
        documents, F.col(id_column), id_column, text_column, source_column
    )
    plan = _sample_copy_counts(
        workspace.store("sizes", doc_sizes).rows, config, workspace
    )
    return plan.select(F.col("row").alias(id_column), *_PLAN_COLUMNS)


def mix_documents(
    documents: DataFrame,
    config: MixConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeat each row by its :func:`plan_mix` copy count, preserving all input columns regardless of their names."""
    workspace = Workspace.lasting(documents.sparkSession, "mixing")
    plan = _sample_copy_counts(
        _with_word_counts(
            documents, F.struct("*"), id_column, text_column, source_column
        ),
        config,
        workspace,
    )
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _with_word_counts(
    documents: DataFrame,
    payload: Column,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    """Select each document's payload, source, word count and sampling hash.

    The source is wrapped in a struct to make it a null-safe join key: structs with null fields compare equal.
    """
    return documents.select(
        payload.alias("row"),
        F.struct(F.col(source_column).cast("string").alias("name")).alias("source"),
        word_count(whole_text(text_column)).alias("size"),
        F.xxhash64(id_column, whole_text(text_column)).alias("ticket"),
    )


def _sample_copy_counts(
    doc_sizes: DataFrame, config: MixConfig, workspace: Workspace
) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_open")
    )
    sources = workspace.store(
        "weights", _with_weights(workspace.store("sources", totals).rows, config)
    )
    n_words, max_source_rows, name_bytes = sources.rows.agg(
        F.sum("source_size"), F.max("n_open"), F.sum(F.octet_length("source.name"))
    ).first()
    words_per_weight = _solve_words_per_weight(
        sources.rows, config, config.total_share * (n_words or 0)
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    undecided = (
        sources.look_up(doc_sizes, ["source"], text_bytes=name_bytes or 0)
        .withColumn(
            "target",
            F.least(
                F.col("weight") * words_per_weight,
                F.col("source_size") * float(config.max_repeats),
            ),
        )
        .withColumn("mass", (rate - F.floor(rate)) * F.col("size"))
    )
    rounded = _tree_pivotal_sample(undecided, max_source_rows or 0, config, workspace)
    # At most one document per source is still undecided. Round it to the nearest whole copy.
    extra_copy = (2 * F.col("mass") > F.col("size")).cast("int")
    copies = (
        F.when(F.col("size") > 0, F.floor(rate) + extra_copy).otherwise(0).cast("int")
    )
    return rounded.withColumns({"copies": copies, "taken": copies * F.col("size")})


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    name = F.col("source.name")
    if isinstance(config.weights, Mapping):
        weight_cases = (
            F.when(name.eqNullSafe(source), float(weight))
            for source, weight in config.weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    with_ones = sources.withColumn("one", F.lit(1))
    ranked = running_in_blocks(
        with_ones, [], [name.asc_nulls_last()], rank=RunningAggregate("sum", "one")
    )
    weight_index = ((F.col("rank") - 1) % len(config.weights)).cast("int")
    return ranked.select(
        *sources.columns,
        F.lit([float(weight) for weight in config.weights])[weight_index].alias(
            "weight"
        ),
    )


def _solve_words_per_weight(
    sources: DataFrame, config: MixConfig, budget: float
) -> float:
    """Find the words per unit weight at which uncapped sources use up the remaining budget (water-filling)."""
    words_per_weight = 0.0
    cap = F.col("source_size") * config.max_repeats
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
        ).first()
        if (
            not uncapped_weight
            or (next_estimate := (budget - capped_words) / float(uncapped_weight))
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = next_estimate


def _tree_pivotal_sample(
    undecided: DataFrame, max_source_rows: int, config: MixConfig, workspace: Workspace
) -> DataFrame:
    """Round each row's ``mass`` to 0 or to its ``size``, leaving at most one undecided row per source.

    Runs a tree reduction per source: each node takes about ``fan_in`` undecided rows and passes at most one to
    the next level.
    """
    ship_library(undecided.sparkSession)
    decided = []
    while True:
        max_source_rows = -(-max_source_rows // config.fan_in)
        n_nodes = F.ceil(F.col("n_open") / config.fan_in)
        bucket = F.pmod(
            F.xxhash64("ticket", F.lit(config.seed), F.lit(len(decided))), n_nodes
        )
        node_id = F.xxhash64(
            F.lit(config.seed),
            F.lit(len(decided)),
            "source",
            F.col("source.name").isNull(),
            bucket,
        )
        with_nodes = undecided.withColumns({"node": node_id, "n_open": n_nodes})
        # Process the longest documents first, so that the one left undecided is likely to be short.
        sorted_rows = with_nodes.repartition("node").sortWithinPartitions(
            "node", F.desc("size"), "ticket", "mass"
        )
        sampled = workspace.store(
            "level",
            sorted_rows.mapInArrow(_pivotal_sample_batches, with_nodes.schema),
            bulky=True,
        ).rows
        if max_source_rows <= 1:
            return reduce(DataFrame.union, decided, sampled)
        is_undecided = (F.col("mass") > 0) & (F.col("mass") < F.col("size"))
        decided.append(sampled.where(~is_undecided))
        undecided = sampled.where(is_undecided)


def _pivotal_sample_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pair each undecided row with its node's current pivot. Only the pivot row is carried over between batches."""
    carryover = None
    current_node = None
    rng = random.Random()
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        nodes, sizes, masses = (
            batch[name].to_numpy().tolist() for name in ("node", "size", "mass")
        )
        pivot = None
        for row in range(len(batch)):
            if nodes[row] != current_node:
                current_node, pivot = nodes[row], None
                rng.seed(current_node)
            if not 0 < masses[row] < sizes[row]:
                continue
            if pivot is not None:
                draw = rng.random()
                masses[pivot], masses[row] = _apply_pivotal_step(
                    masses[pivot], sizes[pivot], masses[row], sizes[row], draw
                )
            pivot = next(
                (i for i in (row, pivot) if i is not None and 0 < masses[i] < sizes[i]),
                None,
            )
        mass_index = batch.schema.get_field_index("mass")
        batch = batch.set_column(
            mass_index, batch.schema.field(mass_index), pa.array(masses, pa.float64())
        )
        carryover = None if pivot is None else batch.take([pivot])
        yield batch if pivot is None else batch.filter(np.arange(len(batch)) != pivot)
    if carryover is not None:
        yield carryover


def _apply_pivotal_step(
    mass: float, size: int, other_mass: float, other_size: int, draw: float
) -> tuple[float, float]:
    """Transfer as much mass as possible to one of two rows, chosen at random so as to preserve both expected values."""
    total = mass + other_mass
    max_mass = min(size, total)
    other_max_mass = min(other_size, total)
    min_mass = total - other_max_mass
    return (
        (max_mass, total - max_mass)
        if draw * (max_mass - min_mass) < mass - min_mass
        else (min_mass, other_max_mass)
    )
