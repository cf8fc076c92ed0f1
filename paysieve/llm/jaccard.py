"""Exact Jaccard similarity join over word n-gram (shingle) sets, using vertical partitioning.

The global n-gram ordering is split into fragments, and each set is split at the same boundaries. The overlap
of two sets is computed per fragment and summed per pair (Rong et al., "Fast and Scalable Distributed Set
Similarity Joins for Big Data Analytics", 2017). Three filters prune candidate pairs without splitting a group:

1. Prefilter: a set with too many globally unique n-grams cannot meet the threshold with any other set.
2. Prefix filter: two similar sets must share one of their rarest n-grams, at a position early enough to allow
   the required overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
3. Connectivity filter: sets in the same component are not compared. Each set is first compared with the most
   central member of its longest posting list, which connects near duplicates with one comparison per member.

The third filter finds only enough links (similar pairs) to connect a group. To count all links, every pair of
distinct sets within a group is then compared in tiles, which emit counts rather than the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from paysieve.llm.corpus import whole_text
from paysieve.llm.groups import assign_component_ids
from paysieve.llm.ragged import RaggedArray, blocks
from paysieve.llm.shingles import build_shingle_sets
from paysieve.llm.workspace import MaterializedTable, Workspace
from paysieve.operators.graphs import connected_components
from paysieve.operators.skew import HotKeys, salted_join, get_shuffle_partitions
from paysieve.shipping import ship_library
from paysieve.storage import materialize

_BLOCK_BYTES = 2 << 20
# The prefilter scans a fraction of the hash range: this margin times the unique n-gram fraction a set may have.
_SCREEN_MARGIN = 1.5
# Approximate number of posting list members per task when joining a list with its outsiders.
_LANE_MEMBERS = 256
# At or below this average posting list length, another pass against the representatives is not worthwhile.
_FEW_MEMBERS = 8
# Approximate maximum number of sets and shingles per partition when a group is split for link counting.
_PART_SETS = 512
_PART_SHINGLES = 1 << 19
# Shingles per fragment when summing a tile's overlaps; small enough for float32 counts to be exact.
_FRAGMENT_SHINGLES = 2048
_SIZE_BITS = 24
_LARGEST_SIZE = (1 << _SIZE_BITS) - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: texts are linked if their ``n_words``-word shingle sets have Jaccard similarity >= ``threshold``."""

    n_words: int = 5
    threshold: float = 0.8
    n_fragments: int = 4

    def __post_init__(self) -> None:
        if self.n_words < 1 or self.n_fragments < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "n_words and n_fragments must be positive, and threshold above 0 and at most 1"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def holds(self, intersection: Column, union: Column) -> Column:
        numerator, denominator = self._ratio
        return intersection.cast("long") * denominator >= union.cast("long") * numerator

    def reach(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size`` while sharing at most ``overlap`` shingles."""
        numerator, denominator = self._ratio
        return (
            F.call_function(
                "div",
                overlap.cast("long") * (denominator + numerator),
                F.lit(numerator),
            )
            - size
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return each input row's id, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    ``count_links`` adds ``n_links``, the exact number of other rows similar to it, including exact duplicates.
    This takes time quadratic in the number of distinct sets per group.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle gets a single shingle
    of all its words. Null or empty texts have no shingles and match nothing. Texts are never truncated.
    Rows with duplicate ids are compared independently, and a null id is never chosen as the smallest.
    Empty input produces empty output. Other columns are ignored.
    """
    ship_library(documents.sparkSession)
    # Wrap the id in a struct to make the join key null-safe.
    texts = documents.select(
        F.struct(F.col(id_column).alias("id")).alias("key"),
        whole_text(text_column).alias("text"),
    )
    with Workspace.temporary(documents.sparkSession) as workspace:
        prefiltered = workspace.store(
            "screened", _prefilter_texts(texts, similarity)
        ).rows
        candidates = workspace.store(
            "suspects", prefiltered.where(F.col("size").isNull()).select("key")
        )
        shingled = workspace.store(
            "members",
            _with_shingle_sets(candidates.look_up(texts, ["key"], "semi"), similarity),
        ).rows
        # Deduplicate identical sets, keeping the smallest node as the representative.
        by_digest = shingled.where(F.col("size") > 0).groupBy("digest")
        representatives = workspace.store(
            "classes",
            by_digest.agg(F.min("node").alias("node"), F.min("id").alias("first_id")),
        )
        sets = representatives.look_up(
            shingled.select("node", "size", "shingles"), ["node"], "semi"
        )
        groups = _cluster_sets(sets, similarity, workspace)
        component_ids = assign_component_ids(representatives, groups, workspace)
        if count_links:
            copies = by_digest.agg(
                *(F.min(name).alias(name) for name in ("node", "size")),
                F.count("*").alias("n_copies"),
            )
            component_ids = component_ids.join(
                _count_links(
                    copies.drop("digest"), sets, groups, similarity, workspace
                ),
                "node",
            )
        grouped = workspace.store("names", component_ids).look_up(
            shingled.select("id", "size", "digest"), ["digest"], "left"
        )
        singletons = prefiltered.where(F.col("size").isNotNull()).select(
            "key.id", "size"
        )
        return materialize(
            grouped.unionByName(singletons, allowMissingColumns=True).select(
                F.col("id").alias(id_column),
                F.col("size").cast("long").alias("n_shingles"),
                F.coalesce("component_id", "id").alias("component_id"),
                *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicate_groups` group, with all its columns.

    Rows with null or duplicate ids are distinguished by their text. Rows with the same id and text are reduced to one.
    Texts without words are not treated as near duplicates of each other.
    """
    text = whole_text(text_column)
    doc_id = F.col(id_column)
    row_key = F.struct(
        doc_id.isNull().alias("last"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("hash"),
    )
    keyed_df = documents.select(
        row_key.alias("identity"), text.alias("text"), F.struct("*").alias("row")
    )
    groups = find_near_duplicate_groups(keyed_df, similarity, id_column="identity")
    key_stats = groups.groupBy("identity").agg(
        F.count("*").alias("n_rows"), F.min("component_id").alias("first")
    )
    workspace = Workspace.lasting(documents.sparkSession, "near-duplicates")
    is_canonical = F.col("identity") == F.col("first")
    duplicate_keys = key_stats.where(~is_canonical | (F.col("n_rows") > 1)).select(
        "identity", is_canonical.alias("one_stays")
    )
    duplicate_keys = workspace.store("surplus", duplicate_keys)
    deduplicated_df = duplicate_keys.look_up(keyed_df, ["identity"], "anti").select(
        "row"
    )
    tied_keys = workspace.store("repeated", duplicate_keys.rows.where("one_stays"))
    if tied_keys.n_rows:
        ties_by_key = tied_keys.look_up(keyed_df, ["identity"], "semi").groupBy(
            "identity"
        )
        deduplicated_df = deduplicated_df.unionByName(
            ties_by_key.agg(F.min_by("row", F.to_json("row")).alias("row")).select(
                "row"
            )
        )
    return deduplicated_df.select("row.*")


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    for batch in batches:
        for rows in blocks(batch["text"], _BLOCK_BYTES):
            sets = build_shingle_sets(batch["text"][rows], n_words)
            yield batch[rows].drop_columns("text").append_column(
                "size", pa.array(sets.lengths, pa.int32())
            ), sets


def _prefilter_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct ``key``, with its set ``size`` only if a prefix of the hash range rules out any match.

    Each shingle is shuffled with a single long that packs its set size and 40 bits of the key hash. Rows
    that collide on those bits cannot be distinguished here, so they pass through to the join.
    """
    prefix_fraction = min(_SCREEN_MARGIN * (1 - similarity.threshold) + 0.01, 1)
    max_prefix_hash = int(prefix_fraction * 2**64) - 2**63 - 1

    def extract_prefix_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, sets in _shingle_batches(batches, similarity.n_words):
            yield batch.append_column(
                "shingles", sets.where(sets.values <= max_prefix_hash).to_lists()
            )

    tagged = texts.withColumn(
        "tag", F.shiftrightunsigned(F.xxhash64("key"), _SIZE_BITS)
    )
    postings = (
        tagged.select("tag", "text")
        .mapInArrow(
            extract_prefix_shingles, "tag bigint, size int, shingles array<bigint>"
        )
        .select(
            (
                F.shiftleft("tag", _SIZE_BITS) + F.least("size", F.lit(_LARGEST_SIZE))
            ).alias("owner"),
            F.explode("shingles").alias("shingle"),
        )
    )
    unique_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("owner").alias("owner"))
        .where("n = 1")
    )
    size = F.col("owner").bitwiseAND(_LARGEST_SIZE)
    singletons = (
        unique_shingles.groupBy("owner")
        .count()
        .where((size < _LARGEST_SIZE) & ~similarity.holds(size - F.col("count"), size))
        .select(
            F.shiftrightunsigned("owner", _SIZE_BITS).alias("tag"),
            size.cast("int").alias("size"),
        )
    )
    keys = (
        tagged.groupBy("tag", "key")
        .count()
        .withColumn("n_rows", F.sum("count").over(Window.partitionBy("tag")))
    )
    sizes = singletons.groupBy("tag").agg(F.min("size").alias("size"))
    return keys.join(sizes, "tag", "left").select(
        "key", F.when(F.col("n_rows") == 1, F.col("size")).alias("size")
    )


def _with_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle set and digest. ``node`` ids are arbitrary, and stable only once materialized."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _shingle_batches(batches, similarity.n_words):
            digests = pa.array(map(xxh3_128_digest, sets), pa.binary())
            yield batch.append_column("digest", digests).append_column(
                "shingles", sets.to_lists()
            )

    texts = texts.select("key.id", "text")
    schema = StructType(
        [
            texts.schema["id"],
            *StructType.fromDDL("size int, digest binary, shingles array<bigint>"),
        ]
    )
    return texts.mapInArrow(add_shingles, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _cluster_sets(
    sets: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> MaterializedTable:
    """Return the connected ``component`` of every ``node`` with at least one link.

    Sets are first compared with their posting list representatives. This repeats while the lists are long and
    each pass at least halves the unresolved pairs. A final pass compares all remaining pairs.
    """
    postings = workspace.store(
        "prefixes", _build_prefix_index(sets, similarity, workspace)
    )
    groups = MaterializedTable(postings.rows.select("node", "component").limit(0), 0)
    prev_n_unresolved = None
    while True:
        postings = workspace.store(
            "lists", _filter_unresolved_postings(postings, workspace)
        )
        n_unresolved = (
            postings.rows.where("is_outsider")
            .agg(F.sum(F.col("n_members").cast("double")))
            .first()[0]
        )
        if not n_unresolved:
            return groups
        is_final_pass = (
            prev_n_unresolved is not None
            and not _FEW_MEMBERS * postings.n_rows
            < n_unresolved
            <= prev_n_unresolved / 2
        )
        pairs = workspace.store(
            "pairs",
            (
                _generate_candidate_pairs(postings.rows)
                if is_final_pass
                else _pair_with_representatives(postings.rows)
            ),
        )
        links = (
            workspace.store("links", _similar_pairs(pairs, sets, similarity, workspace))
            if pairs.n_rows
            else pairs
        )
        if links.n_rows:
            edges = links.rows.unionByName(
                groups.rows.withColumnRenamed("component", "partner")
            )
            components = connected_components(edges, "node", "partner")
            groups = MaterializedTable(components, components.count())
        if is_final_pass:
            return groups
        regrouped = groups.look_up(
            postings.rows.select("node", "shingle", "size", "reach"), ["node"], "left"
        )
        postings = MaterializedTable(
            regrouped.withColumn("component", F.coalesce("component", "node")),
            postings.n_rows,
        )
        prev_n_unresolved = n_unresolved


def _build_prefix_index(
    sets: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Build an inverted index on each set's prefix: the rare shingles that could be the first shared with a match."""
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = workspace.store(
        "shared", postings.groupBy("shingle").count().where(F.col("count") > 1)
    )
    hot_keys = HotKeys.of_counts(shared_shingles.rows, "shingle")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    max_overlap = F.col("n_shared") - F.col("position")
    return (
        salted_join(
            postings,
            shared_shingles.rows,
            ["shingle"],
            "inner",
            hot=hot_keys,
            spread_by=["node"],
        )
        .groupBy("node", "size")
        .agg(F.count("*").alias("n_shared"), rarest_first.alias("shingles"))
        .select(
            "node",
            "size",
            "n_shared",
            F.posexplode("shingles").alias("position", "shingle"),
        )
        .where(similarity.holds(max_overlap, F.col("size")))
        .select(
            "node",
            "shingle",
            "size",
            similarity.reach(F.col("size"), max_overlap).alias("reach"),
            F.col("node").alias("component"),
        )
    )


def _filter_unresolved_postings(
    postings: MaterializedTable, workspace: Workspace
) -> DataFrame:
    """Return the postings that could still link two components, with their list's length and representative.

    The representative (``head``) is the most central member of the largest component; members of others are outsiders.
    """
    member = F.struct(
        (F.col("reach") / F.col("size")).alias("centrality"),
        "node",
        "size",
        "reach",
        "component",
    )
    list_stats = (
        postings.rows.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("n"),
            F.max(member).alias("head"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n_members"),
            F.max(F.struct("n", "head")).alias("largest"),
            F.min("size").alias("min_size"),
            F.max("reach").alias("max_reach"),
        )
        .where(F.col("n_members") > F.col("largest.n"))
    )
    list_stats = workspace.store("heads", list_stats).rows
    hot_keys = HotKeys.of_counts(list_stats, "shingle", count="n_members")
    return (
        salted_join(
            postings.rows,
            list_stats,
            ["shingle"],
            "inner",
            hot=hot_keys,
            spread_by=["node"],
        )
        .where(
            (F.col("reach") >= F.col("min_size"))
            & (F.col("size") <= F.col("max_reach"))
        )
        .select(
            *postings.rows.columns,
            "n_members",
            "largest.head",
            (F.col("component") != F.col("largest.head.component")).alias(
                "is_outsider"
            ),
        )
    )


def _passes_length_filter(other_column: str) -> Column:
    return (F.col("size") <= F.col(f"{other_column}.reach")) & (
        F.col(f"{other_column}.size") <= F.col("reach")
    )


def _pair_with_representatives(postings: DataFrame) -> DataFrame:
    representative = F.max(F.struct("n_members", "head"))["head"]["node"]
    return (
        postings.where(F.col("is_outsider") & _passes_length_filter("head"))
        .groupBy("node")
        .agg(representative.alias("partner"))
    )


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair outsiders with members of other components in their posting lists. Long lists are salted to limit skew."""
    n_salt_buckets = F.ceil(F.col("n_members") / _LANE_MEMBERS)
    members = postings.select(
        "shingle",
        F.pmod(F.xxhash64("node"), n_salt_buckets).alias("lane"),
        F.struct("node", "size", "reach", "component", "is_outsider").alias("other"),
    )
    outsiders = postings.where("is_outsider").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salt_buckets - 1))
    )
    is_new_pair = ~F.col("other.is_outsider") | (
        F.col("component") < F.col("other.component")
    )
    endpoints = ("node", "other.node")
    return (
        outsiders.join(members, ["shingle", "lane"])
        .where(is_new_pair & _passes_length_filter("other"))
        .select(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("partner")
        )
        .distinct()
    )


def _similar_pairs(
    pairs: MaterializedTable,
    sets: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``pairs`` that meet the similarity threshold, summing their per-fragment overlaps."""
    joined, extra_join_keys = pairs.rows, []
    for endpoint in ("node", "partner"):
        node_counts = workspace.store(
            "ends", pairs.rows.groupBy(F.col(endpoint).alias("node")).count()
        )
        segments = node_counts.look_up(sets, ["node"], "semi").select(
            F.col("node").alias(endpoint),
            F.col("size").alias(f"{endpoint}_size"),
            F.posexplode(
                _split_into_fragments(F.col("shingles"), similarity.n_fragments)
            ).alias("fragment", f"{endpoint}_segment"),
        )
        hot_keys = HotKeys.of_counts(
            node_counts.rows.withColumnRenamed("node", endpoint), endpoint
        )
        joined = salted_join(
            joined,
            segments,
            [endpoint, *extra_join_keys],
            "inner",
            hot=hot_keys,
            spread_by=["node", "partner"],
        )
        extra_join_keys = ["fragment"]
    overlap = F.col("overlap")
    return (
        joined.groupBy(
            "node",
            "partner",
            (F.col("node_size").cast("long") + F.col("partner_size")).alias("both"),
        )
        .agg(
            F.sum(F.size(F.array_intersect("node_segment", "partner_segment"))).alias(
                "overlap"
            )
        )
        .where(similarity.holds(overlap, F.col("both") - overlap))
        .select("node", "partner")
    )


def _split_into_fragments(shingles: Column, n_fragments: int) -> Column:
    """Split a shingle set into ``n_fragments`` equal-width hash ranges."""
    boundaries = [
        -(2**63) + 2**64 * fragment // n_fragments
        for fragment in range(n_fragments + 1)
    ]

    def filter_range(start: int, end: int) -> Column:
        return F.filter(shingles, lambda shingle: shingle.between(start, end - 1))

    return F.array(*map(filter_range, boundaries, boundaries[1:]))


def _count_links(
    copies: DataFrame,
    sets: DataFrame,
    groups: MaterializedTable,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return ``n_links`` for each ``node`` in ``copies``: the link count of each of its ``n_copies`` rows."""
    copies = workspace.store("copies", copies).rows
    linked = groups.look_up(copies, ["node"])
    group_totals = linked.groupBy("component").agg(
        F.count("*").alias("n_sets"),
        F.sum("n_copies").alias("n_rows"),
        F.ceil(
            F.greatest(F.count("*") / _PART_SETS, F.sum("size") / _PART_SHINGLES)
        ).alias("n_parts"),
    )
    linked = workspace.store("totals", group_totals).look_up(linked, ["component"])
    duplicate_links = copies.select("node", (F.col("n_copies") - 1).alias("n_links"))
    # In a group of exactly two sets, they must be linked, so no comparison is needed.
    two_set_links = linked.where(F.col("n_sets") == 2).select(
        "node", (F.col("n_rows") - F.col("n_copies")).alias("n_links")
    )
    large_groups = workspace.store(
        "crowds", linked.where(F.col("n_sets") > 2).drop("size", "n_sets", "n_rows")
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return _count_links_in_tile(tile, similarity)

    tile_links = _tiles(large_groups.look_up(sets, ["node"])).applyInArrow(
        count_tile_links, "node bigint, n_links bigint"
    )
    return (
        duplicate_links.union(two_set_links)
        .union(tile_links)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _tiles(sets: DataFrame) -> GroupedData:
    """Split each group into tiles (pairs of partitions), so any two of its sets are compared in exactly one tile."""
    tile_keys = ("component", "low_part", "high_part")
    return (
        sets.withColumn("part", F.pmod(F.xxhash64("node"), F.col("n_parts")))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .withColumns(
            {
                "low_part": F.least("part", "other_part"),
                "high_part": F.greatest("part", "other_part"),
            }
        )
        .select(*tile_keys, "part", "node", "n_copies", "shingles")
        .repartition(get_shuffle_partitions(sets.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


def _count_links_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    low_part, high_part = (tile[name][0].as_py() for name in ("low_part", "high_part"))
    parts, nodes, n_copies = (
        tile[name].to_numpy() for name in ("part", "node", "n_copies")
    )
    shingles = tile["shingles"]
    sets = RaggedArray.of_lengths(
        pc.list_flatten(shingles).to_numpy(), pc.list_value_length(shingles).to_numpy()
    )
    left = np.flatnonzero(parts == low_part)
    right = np.flatnonzero(parts == high_part)
    overlaps = _count_shared_shingles(sets.take(left), sets.take(right))
    numerator, denominator = similarity._ratio
    adjacency = (
        overlaps * denominator
        >= (np.add.outer(sets.lengths[left], sets.lengths[right]) - overlaps)
        * numerator
    )
    if low_part == high_part:
        adjacency = np.triu(adjacency, 1)
    n_links = np.zeros(len(tile), np.int64)
    n_links[left] += adjacency @ n_copies[right]
    n_links[right] += n_copies[left] @ adjacency
    return pa.table({"node": nodes, "n_links": n_links})


def _count_shared_shingles(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between left and right sets, accumulated one fragment at a time."""
    shared_shingles = np.intersect1d(left.values, right.values)

    def iter_indicator_matrices(sets: RaggedArray) -> Iterator[np.ndarray]:
        order = np.argsort(sets.values)
        values = sets.values[order]
        set_indices = sets.owners[order]
        for start in range(0, len(shared_shingles), _FRAGMENT_SHINGLES):
            fragment = shared_shingles[start : start + _FRAGMENT_SHINGLES]
            value_slice = slice(
                values.searchsorted(fragment[0]),
                values.searchsorted(fragment[-1], "right"),
            )
            columns = fragment.searchsorted(values[value_slice])
            is_shared = fragment[columns] == values[value_slice]
            indicator = np.zeros((len(sets), len(fragment)), np.float32)
            indicator[set_indices[value_slice][is_shared], columns[is_shared]] = 1
            yield indicator

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        iter_indicator_matrices(left), iter_indicator_matrices(right)
    ):
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps
