"""Exact near-duplicate search over embeddings, using a pivot-based inverted index.

Two vectors are *linked* if their cosine similarity meets the threshold. Each vector has a *primary* entry in the
list of its nearest pivot, and *replicas* (``is_visitor``) in the lists of pivots that could be nearest to a linked
vector. A pivot is pruned only if the hyperplane bisecting it and the vector's nearest pivot lies beyond the distance
threshold (Connor et al., "Hilbert Exclusion", 2016). Primary entries are compared with each other and with the
list's replicas by exact cosine similarity, so no link is missed, regardless of pivot density.

Lists are split into partitions and compared in tiles of bounded size: one primary partition against a run of later
partitions, processed in blocks. Tiles emit link counts and spanning edges instead of all linked pairs. For uniformly
distributed high-dimensional vectors, few pivots are pruned, and the cost is quadratic in the number of vectors
per label.

A pivot's *core* is the set of its primary vectors within half the threshold angle. By the triangle inequality they
are all linked, so a large near-duplicate cluster, which the pivot sample will hit, needs no pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.llm.groups import assign_component_ids
from paysieve.llm.ragged import RaggedArray, concat_ranges
from paysieve.llm.workspace import MaterializedTable, Workspace
from paysieve.operators.graphs import connected_components
from paysieve.operators.skew import get_shuffle_partitions
from paysieve.shipping import ship_library
from paysieve.storage import materialize

_COMPARED_AT_ONCE = 192
_DESCRIBED_AT_ONCE = 128
_LIST = ("list", "scope")
_NO_CORE = -1
_PARTS_PER_RUN = 4
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class PivotIndexConfig:
    """Index tuning parameters. They affect search performance but never the result.

    Pivots are chosen from a sample of at most ``n_pivots`` vectors; every vector is indexed. More pivots give
    shorter inverted lists. Lists are compared in partitions of about ``tile_rows`` vectors.
    """

    n_pivots: int = 1024
    tile_rows: int = 512

    def __post_init__(self) -> None:
        if self.n_pivots < 1 or self.tile_rows < 1:
            raise ValueError("n_pivots and tile_rows must be positive")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    index: PivotIndexConfig = PivotIndexConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Link exactly those pairs of vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: its id, ``n_links`` to other rows, ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether that id is its own). If ``label_column`` is set, only rows with the
    same non-null label are compared. Vectors that are null, empty or zero, or contain a null or non-finite value,
    are never linked, nor are vectors of different lengths. Duplicate rows link to each other. A row with a null
    id is kept only if its component has no other id. Empty input returns no rows. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    ship_library(embeddings.sparkSession)
    label = F.lit(0) if label_column is None else F.col(label_column)
    vector = F.col(vector_column).cast("array<double>")
    hashed_df = embeddings.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).alias("vector"),
        _compute_digest(label, F.size(vector)).alias("scope"),
        F.when(
            label.isNotNull() & _is_finite_nonzero(vector),
            _compute_digest(label, vector),
        ).alias("digest"),
    )
    with Workspace.temporary(embeddings.sparkSession) as workspace:
        deduplicated_df = (
            hashed_df.dropna(subset="digest")
            .groupBy("digest", "scope")
            .agg(
                F.min("id").alias("first_id"),
                F.count("*").alias("n_copies"),
                F.first("vector").alias("vector"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        nodes = workspace.store("classes", deduplicated_df, vectors=["vector"])
        edges = workspace.store(
            "found", _search_neighbours(nodes.rows, min_cosine, index, workspace)
        ).rows
        components = connected_components(edges, "node", "root")
        component_ids = assign_component_ids(
            nodes, MaterializedTable(components, components.count()), workspace
        )
        duplicate_counts = nodes.rows.select(
            "node", (F.col("n_copies") - 1).alias("n_links")
        )
        partial_counts = duplicate_counts.union(edges.select("node", "n_links"))
        link_counts = partial_counts.groupBy("node").agg(
            F.sum("n_links").alias("n_links")
        )
        results = workspace.store(
            "results", component_ids.join(link_counts, "node").drop("node")
        )
        component_id = F.coalesce("component_id", "id")
        return materialize(
            results.look_up(
                hashed_df.select("id", "digest"), ["digest"], "left"
            ).select(
                F.col("id").alias(id_column),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def _compute_digest(*values: Column) -> Column:
    return F.struct(
        F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _search_neighbours(
    nodes: DataFrame, min_cosine: float, index: PivotIndexConfig, workspace: Workspace
) -> DataFrame:
    """Return the local ``n_links`` and component ``root`` of each linked ``node`` in each core or tile."""
    pivots = _choose_pivots(nodes, index.n_pivots, min_cosine)
    core_cosine = math.cos(math.acos(min_cosine) / 2) + _ROUNDING_MARGIN

    def assign_lists_and_cores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pruning_bounds = _reach(pivots, min_cosine)
        for batch in batches:
            for start in range(0, len(batch), _DESCRIBED_AT_ONCE):
                block = batch.slice(start, _DESCRIBED_AT_ONCE)
                cosines = _compute_cosine_similarities(block["vector"], pivots)
                cores = np.where(
                    cosines.max(axis=1) >= core_cosine, cosines.argmax(axis=1), _NO_CORE
                )
                lists = _assign_inverted_lists(
                    cosines, pruning_bounds, block["n_lists"].to_numpy()
                )
                yield block.append_column("lists", lists.to_lists()).append_column(
                    "core", pa.array(cores, pa.int32())
                )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine)

    # In small scopes, pivots share lists so that each list has enough primary entries to fill a partition.
    n_lists = F.least(F.ceil(F.count("*") / index.tile_rows), F.lit(len(pivots)))
    scopes = workspace.store(
        "scopes", nodes.groupBy("scope").agg(n_lists.alias("n_lists"))
    )
    vectors = scopes.look_up(
        nodes.select("node", "scope", "n_copies", "vector"), ["scope"]
    )
    schema = StructType(
        [*vectors.schema, *StructType.fromDDL("lists array<int>, core int")]
    )
    indexed_df = workspace.store(
        "described",
        vectors.mapInArrow(assign_lists_and_cores, schema),
        vectors=["vector"],
    ).rows
    tile_edges = _tiles(indexed_df, index, workspace).applyInArrow(
        compare, "node bigint, n_links bigint, root bigint"
    )
    return tile_edges.unionByName(_count_links_within_cores(indexed_df, workspace))


def _count_links_within_cores(described: DataFrame, workspace: Workspace) -> DataFrame:
    members = described.where(F.col("core") != _NO_CORE).select(
        "node", "scope", "core", "n_copies"
    )
    cores = members.groupBy("scope", "core").agg(
        F.sum("n_copies").alias("n_rows"), F.min("node").alias("root")
    )
    members_with_counts = workspace.store("cores", cores).look_up(
        members, ["scope", "core"]
    )
    return members_with_counts.select(
        "node", (F.col("n_rows") - F.col("n_copies")).alias("n_links"), "root"
    )


def _tiles(
    described: DataFrame, index: PivotIndexConfig, workspace: Workspace
) -> GroupedData:
    """Group the inverted lists into tiles, each pairing a ``low_part`` with the later partitions of one ``run``.

    A list's partitions are numbered in this order: main core, other primary entries, replicas.
    Two main-core partitions are never paired, nor are two replica partitions.
    """
    entries = described.select("*", F.posexplode("lists").alias("place", "list"))
    entries = entries.withColumn("is_visitor", F.col("place") > 0)
    is_replica = F.col("is_visitor")
    in_main_core = F.col("core") == F.col("main_core")
    core_end = F.col("core_end")
    primary_end = F.col("residents_end")
    n_parts = F.col("n_parts")
    node_hash = F.xxhash64("node")
    part = (
        F.when(is_replica, primary_end + F.pmod(node_hash, n_parts - primary_end))
        .when(in_main_core, F.pmod(node_hash, core_end))
        .otherwise(core_end + F.pmod(node_hash, primary_end - core_end))
    )
    first_paired_part = F.when(in_main_core, core_end).otherwise(0)
    last_paired_part = F.when(is_replica, primary_end).otherwise(n_parts) - 1
    # Emit a vector once for each earlier paired partition, but only once per run for the later ones.
    other_part = F.col("other_part")
    is_new_tile = (other_part <= F.greatest("part", first_paired_part)) | (
        other_part % _PARTS_PER_RUN == 0
    )
    run = F.floor(F.greatest("part", other_part) / _PARTS_PER_RUN)
    tile_keys = (*_LIST, "low_part", "run")
    return (
        _plan_list_partitions(entries, index.tile_rows, workspace)
        .look_up(entries, _LIST)
        .where(first_paired_part <= last_paired_part)
        .withColumn("part", part)
        .withColumn(
            "other_part", F.explode(F.sequence(first_paired_part, last_paired_part))
        )
        .where(is_new_tile)
        .withColumns({"low_part": F.least("part", other_part), "run": run})
        .select(*tile_keys, "part", "node", "n_copies", "vector", "core")
        .repartition(get_shuffle_partitions(described.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


def _plan_list_partitions(
    entries: DataFrame, tile_rows: int, workspace: Workspace
) -> MaterializedTable:
    """Compute each list's partition boundaries and main core (its largest core, if larger than ``tile_rows``)."""
    is_primary = ~F.col("is_visitor")
    count = F.col("count")
    is_large_core = is_primary & (F.col("core") != _NO_CORE) & (count > tile_rows)
    list_stats = (
        entries.groupBy(
            *_LIST, "is_visitor", F.when(is_primary, F.col("core")).alias("core")
        )
        .count()
        .groupBy(*_LIST)
        .agg(
            F.sum(count).alias("n"),
            F.sum(F.when(is_primary, count).otherwise(0)).alias("n_residents"),
            F.max(F.when(is_large_core, F.struct("count", "core"))).alias("largest"),
        )
    )
    n_in_core = F.zeroifnull("largest.count")
    core_end = F.ceil(n_in_core / tile_rows)
    # Every primary partition receives a copy of all replicas, so avoid adding one for a small overflow.
    fractional_parts = (F.col("n_residents") - n_in_core) / tile_rows
    primary_end = core_end + F.when(
        fractional_parts < 1, F.ceil(fractional_parts)
    ).otherwise(F.round(fractional_parts).cast("long"))
    partition_plan = list_stats.select(
        *_LIST,
        F.col("largest.core").alias("main_core"),
        core_end.alias("core_end"),
        primary_end.alias("residents_end"),
        (primary_end + F.ceil((F.col("n") - F.col("n_residents")) / tile_rows)).alias(
            "n_parts"
        ),
    )
    return workspace.store("parts", partition_plan)


def _choose_pivots(nodes: DataFrame, n_pivots: int, min_cosine: float) -> np.ndarray:
    """Sample pivots by hash, dropping near duplicates that would split a dense cluster across several cores."""
    sample = (
        nodes.orderBy("digest")
        .limit(n_pivots)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not len(sample):
        return np.ones((1, 1))
    unit_vectors = _normalize_vectors(sample)
    is_pivot = np.ones(len(unit_vectors), bool)
    for i, unit_vector in enumerate(unit_vectors):
        if is_pivot[i]:
            is_pivot[i + 1 :] &= unit_vectors[i + 1 :] @ unit_vector < min_cosine
    return unit_vectors[is_pivot]


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as an L2-normalized matrix, right-padding shorter rows with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    flat_indices = concat_ranges(np.arange(len(vectors)) * lengths.max(), lengths)
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix.ravel()[flat_indices] = pc.list_flatten(vectors).to_numpy()
    del flat_indices
    # Scaling by a power of two is lossless and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_cosine_similarities(vectors: pa.Array, pivots: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between each vector and each pivot."""
    unit_vectors = _normalize_vectors(vectors)
    n_dims = min(unit_vectors.shape[1], pivots.shape[1])
    return (unit_vectors[:, :n_dims] @ pivots[:, :n_dims].T).round(12)


def _distance_upper_bound(cosine: float | np.ndarray) -> np.ndarray:
    """Return the Euclidean distance between unit vectors, with a margin so that rounding never prunes a match."""
    return np.sqrt(2 - 2 * cosine + _ROUNDING_MARGIN)


def _reach(pivots: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return each pivot pair's pruning bound: the cosine gap at the threshold distance from their bisecting plane."""
    return _distance_upper_bound(pivots @ pivots.T) * _distance_upper_bound(min_cosine)


def _assign_inverted_lists(
    cosines: np.ndarray, pruning_bounds: np.ndarray, n_lists: np.ndarray
) -> RaggedArray:
    """Return each vector's primary list, followed by the lists it is replicated to."""
    nearest_pivot = cosines.argmax(axis=1)
    is_candidate = (
        cosines.max(axis=1, keepdims=True) - cosines <= pruning_bounds[nearest_pivot]
    )
    membership = np.zeros((len(cosines), n_lists.max()), bool)
    for n in np.unique(n_lists):
        # Pivots map to lists round-robin, so after reshaping to n columns each column holds one list's pivots.
        padded = np.pad(
            is_candidate[n_lists == n], [(0, 0), (0, -len(pruning_bounds) % n)]
        )
        membership[n_lists == n, :n] = padded.reshape(len(padded), -1, n).any(axis=1)
    # Linked vectors are candidates for each other's lists, so compare them only in the higher-numbered one.
    membership &= np.arange(membership.shape[1]) >= (nearest_pivot % n_lists)[:, None]
    return RaggedArray.of_lengths(
        np.nonzero(membership)[1].astype(np.int32), membership.sum(axis=1)
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    nodes, n_copies = (tile[name].to_numpy() for name in ("node", "n_copies"))
    n_links = np.zeros(len(tile))
    roots = np.arange(len(tile))
    for src, dst in _iter_linked_pairs(tile, min_cosine):
        n_links += np.bincount(src, n_copies[dst], len(tile)) + np.bincount(
            dst, n_copies[src], len(tile)
        )
        roots = _find_component_roots(len(tile), roots[src], roots[dst])[roots]
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "node": nodes[linked],
            "n_links": n_links[linked].astype(np.int64),
            "root": nodes[roots[linked]],
        }
    )


def _iter_linked_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of linked pairs by block. ``low_part`` is compared with itself only in its own run."""
    low_part, run = (tile[name][0].as_py() for name in ("low_part", "run"))
    parts, cores = (tile[name].to_numpy() for name in ("part", "core"))
    build_rows = np.flatnonzero(parts == low_part)
    in_run = parts // _PARTS_PER_RUN == run
    if not len(build_rows):
        return
    build_vectors = _normalize_vectors(tile["vector"].take(build_rows))
    for start in range(0, len(tile), _COMPARED_AT_ONCE):
        block = slice(start, start + _COMPARED_AT_ONCE)
        linked = (
            _normalize_vectors(tile["vector"][block]) @ build_vectors.T >= min_cosine
        )
        has_link = linked.any(axis=1) & in_run[block]
        probe_rows = start + np.flatnonzero(has_link)
        linked = linked[has_link]
        linked &= np.not_equal.outer(cores[probe_rows], cores[build_rows]) | (
            cores[build_rows] == _NO_CORE
        )
        linked &= np.greater.outer(probe_rows, build_rows) | (
            parts[probe_rows, None] != low_part
        )
        probe_matches, build_matches = np.nonzero(linked)
        if len(probe_matches):
            yield probe_rows[probe_matches], build_rows[build_matches]


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
