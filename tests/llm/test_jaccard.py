"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from paysieve.llm import jaccard, jobs
from paysieve.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    make_document,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    compute_component_ids,
    split_words,
)
from tests.support import collect_as_dict, collect_sorted_tuples


def brute_force_duplicates(
    rows, config: SimilarityConfig, count_links: bool = False
) -> Counter:
    n = config.n_words
    threshold = Fraction(str(config.threshold))
    tokenized = [split_words(row["text"]) for row in rows]
    ngram_sets = [
        {
            " ".join(words[i : i + n])
            for i in range(max(len(words) - n + 1, bool(words)))
        }
        for words in tokenized
    ]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    ids = [row["doc_id"] for row in rows]
    edges = [
        pair
        for pair in combinations(range(len(rows)), 2)
        if is_similar(ngram_sets[pair[0]], ngram_sets[pair[1]])
    ]
    columns = [ids, map(len, ngram_sets), compute_component_ids(ids, edges)]
    if count_links:
        degrees = Counter(node for pair in edges for node in pair)
        columns.append([degrees[node] for node in range(len(rows))])
    return Counter(zip(*columns))


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Chain random edits over a small vocabulary so that many pairs fall near any threshold and share rare words."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(150)]
    texts = [rng.sample(vocabulary, length) for length in (3, 12, 20, 30, 40, 60)]
    for _ in range(350):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 4)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = rng.sample(
                vocabulary, rng.randint(0, 1)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_hot_key_plan_matches_brute_force_on_edge_cases_and_near_duplicates(
    split_session,
):
    rows = [
        *make_edge_case_documents(),
        *(
            make_document(100 + i, text)
            for i, text in enumerate(generate_near_duplicate_texts(1))
        ),
    ]
    config = SimilarityConfig(n_words=2, threshold=0.7, n_fragments=3)
    groups_df = find_near_duplicate_groups(documents(split_session, rows), config)
    assert Counter(collect_sorted_tuples(groups_df)) == brute_force_duplicates(
        rows, config
    )


def test_similarity_threshold_is_inclusive(spark):
    prefix = " ".join(f"s{i}" for i in range(17))
    rows = make_documents(
        [
            f"{prefix} a",
            f"{prefix} b c",
            f"{prefix} d e f",
            *generate_near_duplicate_texts(2),
        ]
    )
    config = SimilarityConfig(n_words=1, threshold=0.85)
    groups_df = find_near_duplicate_groups(documents(spark, rows), config)
    assert collect_sorted_tuples(groups_df)[:3] == [(0, 18, 0), (1, 19, 0), (2, 20, 2)]
    assert Counter(collect_sorted_tuples(groups_df)) == brute_force_duplicates(
        rows, config
    )


def test_counts_all_links_including_exact_duplicates(split_session):
    prefix = " ".join(f"s{i}" for i in range(17))
    long_text = generate_text(7, 6_000)
    boundary_texts = [f"{prefix} a", f"{prefix} b c", f"{prefix} d e f", prefix]
    near_duplicates = generate_near_duplicate_texts(3)
    texts = [
        *boundary_texts,
        *near_duplicates,
        *near_duplicates[:60],
        *(f"{long_text} end{i}" for i in range(3)),
    ]
    repeated_pair = [generate_text(8, 50)] * 3 + [f"{generate_text(8, 50)} end"] * 2
    rows = [
        *make_edge_case_documents(),
        *(make_document(100 + i, text) for i, text in enumerate(texts + repeated_pair)),
    ]
    config = SimilarityConfig(n_words=1, threshold=0.85)
    groups_df = find_near_duplicate_groups(
        documents(split_session, rows), config, count_links=True
    )
    assert Counter(collect_sorted_tuples(groups_df)) == brute_force_duplicates(
        rows, config, count_links=True
    )


def test_counts_each_link_once_when_group_spans_multiple_tiles(spark):
    rng = random.Random(4)
    base_words = generate_text(1, 60).split()
    near_duplicates = [
        " ".join(word for word in base_words if rng.random() > 0.04)
        for _ in range(1_300)
    ]
    rows = make_documents(near_duplicates)
    config = SimilarityConfig(n_words=2, threshold=0.8)
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), config, count_links=True
    )
    assert Counter(collect_sorted_tuples(groups_df)) == brute_force_duplicates(
        rows, config, count_links=True
    )


def test_candidate_pairs_stay_bounded_with_many_near_duplicates_and_boilerplate(
    spark, monkeypatch
):
    candidate_counts = []
    original_similar_pairs = jaccard._similar_pairs

    def similar_pairs_spy(pairs, *args):
        candidate_counts.append(pairs.n_rows)
        return original_similar_pairs(pairs, *args)

    monkeypatch.setattr(jaccard, "_similar_pairs", similar_pairs_spy)
    base_words = generate_text(1, 150).split()
    boilerplate = generate_text(2, 80)
    near_duplicates = [
        " ".join([*base_words[: i % 150], f"edit{i}", *base_words[i % 150 + 1 :]])
        for i in range(1_500)
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(10 + i, 18)}" for i in range(1_000)
    ]
    component_ids = collect_as_dict(
        find_near_duplicate_groups(
            documents(spark, make_documents(near_duplicates + boilerplate_texts))
        ),
        "doc_id",
        "component_id",
    )
    assert component_ids == {
        doc_id: doc_id if doc_id >= 1_500 else 0 for doc_id in range(2_500)
    }
    assert sum(candidate_counts) < 2 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = make_edge_case_documents()
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected = Counter(
        (row["doc_id"], row["text"]) for row in rows if row["doc_id"] not in (5, 10)
    )
    assert Counter(collect_sorted_tuples(deduplicated_df, "doc_id", "text")) == expected


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
    assert (
        find_near_duplicate_groups(documents(spark, []), count_links=True).count() == 0
    )


def test_job_matches_brute_force_on_sample_corpus(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    expected = brute_force_duplicates(
        load_sample_documents(data_dir),
        SimilarityConfig(n_words=4, threshold=0.85),
        count_links=True,
    )
    assert (
        Counter(collect_sorted_tuples(jobs.ngram_jaccard_join(spark, data_dir)))
        == expected
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
