"""Tests for embedding near-duplicate detection against a brute-force reference. All vectors are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from paysieve.llm import jobs, pivots
from paysieve.llm.pivots import PivotIndexConfig, find_near_duplicate_vectors
from paysieve.llm.workspace import Workspace
from tests.llm.support import compute_component_ids, with_conflicting_columns
from tests.support import create_df, collect_as_dict, collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def find_near_duplicates(session, rows, index_config=PivotIndexConfig()):
    df = with_conflicting_columns(create_df(session, SCHEMA, rows))
    return find_near_duplicate_vectors(df, 0.93, index_config, label_column="label")


def brute_force_duplicates(rows) -> Counter:
    ids, vectors, labels = zip(*rows)
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    components = compute_component_ids(ids, zip(*np.nonzero(adjacency)))
    return Counter(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            components,
            np.equal(ids, components).tolist(),
        )
    )


def rotate_vector(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    direction = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ direction * direction
    return cosine * direction + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1_500, 64))
    rotated = [
        rotate_vector(vector, 0.9301 if i < 1_000 else 0.9299, rng)
        for i, vector in enumerate(originals)
    ]
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate([*originals, *rotated])]
    actual_links = collect_as_dict(
        find_near_duplicates(spark, rows), "vec_id", "n_links"
    )
    expected_links = {
        vec_id: n_links for vec_id, n_links, _, _ in brute_force_duplicates(rows)
    }
    assert all(
        actual_links[vec_id] <= n_links for vec_id, n_links in expected_links.items()
    )
    assert sum(actual_links.values()) >= 0.95 * sum(expected_links.values())


@pytest.mark.parametrize("mean_cosine", [0.85, 0.88, 0.90])
def test_finds_all_links_in_cluster_with_mean_similarity_just_below_threshold(
    spark, mean_cosine
):
    vectors = np.random.default_rng(4).normal(size=(4_500, 64))
    vectors[:1_500] += math.sqrt(mean_cosine / (1 - mean_cosine))
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    actual = Counter(collect_sorted_tuples(find_near_duplicates(spark, rows)))
    expected = brute_force_duplicates(rows)
    n_actual, n_expected = (
        sum(n_links for _, n_links, _, _ in result) // 2
        for result in (actual, expected)
    )
    assert n_actual == n_expected > 0
    assert actual == expected


def test_inverted_list_pruning_preserves_all_links_in_low_dimensions(spark):
    vectors = np.random.default_rng(5).normal(size=(2_000, 5))
    rows = [(i, vector.tolist(), int(i % 9 == 0)) for i, vector in enumerate(vectors)]
    assert Counter(
        collect_sorted_tuples(
            find_near_duplicates(
                spark, rows, PivotIndexConfig(n_pivots=100, tile_rows=16)
            )
        )
    ) == brute_force_duplicates(rows)


def test_assigns_inverted_lists_by_distance_to_pivot_bisectors_for_any_list_count():
    rng = np.random.default_rng(8)
    points = rng.normal(size=(230, 5))
    pivot_vectors, vectors = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [30]
    )
    n_lists = rng.choice([1, 7, 10, 30], len(vectors))
    assignments = pivots._assign_inverted_lists(
        vectors @ pivot_vectors.T, pivots._reach(pivot_vectors, 0.93), n_lists
    )
    for vector, n, list_ids in zip(vectors, n_lists, assignments, strict=True):
        nearest = (pivot_vectors @ vector).argmax()
        normals = pivot_vectors[nearest] - pivot_vectors
        candidate_pivots = np.flatnonzero(
            normals @ vector
            <= np.linalg.norm(normals, axis=1) * math.sqrt(2 - 2 * 0.93)
        )
        assert list_ids.tolist() == sorted(
            {pivot % n for pivot in candidate_pivots if pivot % n >= nearest % n}
        )


def test_skewed_inverted_lists_count_each_link_once(split_session):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=32)
    chain = [rng.normal(size=32)]
    for _ in range(3):
        chain.append(rotate_vector(chain[-1], 0.96, rng))
    dense_cluster = [
        rotate_vector(centre, cosine, rng) for cosine in [0.999] * 200 + [0.98] * 80
    ]
    vectors = [
        *chain,
        *dense_cluster,
        *[centre] * 60,
        4 * centre,
        *rng.normal(size=(150, 32)),
    ]
    rows = [
        (1_000 - i, vector.tolist(), int(i % 7 == 6))
        for i, vector in enumerate(vectors)
    ]
    assert Counter(
        collect_sorted_tuples(
            find_near_duplicates(
                split_session, rows, PivotIndexConfig(n_pivots=64, tile_rows=32)
            )
        )
    ) == brute_force_duplicates(rows)


def test_vector_replication_and_tile_size_are_bounded(spark, monkeypatch):
    list_counts = []
    tile_sizes = []
    original_tiles = pivots._tiles

    def capture_tile_sizes(vectors_df, *args):
        tiles = original_tiles(vectors_df, *args)
        list_counts.extend(
            len(row["lists"]) for row in vectors_df.select("lists").collect()
        )
        tile_sizes.extend(row["count"] for row in tiles.count().collect())
        return tiles

    monkeypatch.setattr(pivots, "_tiles", capture_tile_sizes)
    rows = [
        (i, vector.tolist(), 0)
        for i, vector in enumerate(np.random.default_rng(6).normal(size=(2_000, 64)))
    ]
    assert Counter(
        collect_sorted_tuples(
            find_near_duplicates(spark, rows, PivotIndexConfig(tile_rows=100))
        )
    ) == brute_force_duplicates(rows)
    assert sum(tile_sizes) < 1.5 * sum(list_counts)
    assert max(tile_sizes) < 700


def test_links_across_chunks_of_long_lists_count_once_with_edge_case_rows(spark):
    rng = np.random.default_rng(7)
    vectors = np.vstack(
        [1 + rng.normal(scale=0.02, size=(700, 4)), rng.normal(size=(800, 4))]
    )
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    rows += rows[::10]
    edge_case_rows = [
        (2_000, None, 0),
        (2_001, [], 0),
        (2_002, [1.0] * 4, None),
        (None, [1.0] * 5, 0),
    ]
    expected = brute_force_duplicates(rows) + Counter(
        (vec_id, 0, vec_id, True) for vec_id, _, _ in edge_case_rows
    )
    assert (
        Counter(
            collect_sorted_tuples(
                find_near_duplicates(
                    spark,
                    rows + edge_case_rows,
                    PivotIndexConfig(n_pivots=4, tile_rows=40),
                )
            )
        )
        == expected
    )


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [1 + rng.normal(scale=0.02, size=(30_000, 32)), rng.normal(size=(600, 32))]
    )
    result_df = find_near_duplicates(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors)]
    )
    expected = [
        (i, 29_999, 0) if i < 30_000 else (i, 0, i) for i in range(len(vectors))
    ]
    assert (
        collect_sorted_tuples(result_df, "vec_id", "n_links", "component_id")
        == expected
    )


def test_vectors_are_stored_without_dictionary_encoding(spark, monkeypatch):
    encodings, original_store = set(), Workspace.store

    def capture_encodings(*args, **kwargs):
        stored = original_store(*args, **kwargs)
        for file in stored.rows.inputFiles():
            for row_group in pq.read_metadata(file).to_dict()["row_groups"]:
                vector_columns = (
                    column
                    for column in row_group["columns"]
                    if column["path_in_schema"].startswith("vector.")
                )
                encodings.update(*(column["encodings"] for column in vector_columns))
        return stored

    monkeypatch.setattr(Workspace, "store", capture_encodings)
    rows = [(1, [1.0] * 64, 0), (2, [-1.0] * 64, 0)]
    assert Counter(
        collect_sorted_tuples(find_near_duplicates(spark, rows))
    ) == brute_force_duplicates(rows)
    assert encodings == {"PLAIN", "RLE"}


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    isolated_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    linked_rows = [
        (31, [1.0, 1.0], 1),
        (31, [1.0, 1.0], 1),
        (30, [1e300, 1e300], 1),
        (None, [1e-300, 1.1e-300], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in linked_rows]
    assert Counter(
        collect_sorted_tuples(find_near_duplicates(spark, isolated_rows + linked_rows))
    ) == Counter(expected)


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicates(spark, []).count() == 0


def test_job_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    assert Counter(
        collect_sorted_tuples(jobs.embedding_near_duplicates(spark, sample_dir))
    ) == brute_force_duplicates(rows)
