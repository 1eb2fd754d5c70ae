from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    assert_input_columns_preserved,
    brute_force_components,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import embeddings
from tillhouse.llm.cross_polytope import (
    HashPlan,
    hadamard_transform,
    probes_home_bucket,
    normalize_rows,
)
from tillhouse.llm.embeddings import embedding_duplicates

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    vectors, orthogonal, cosines = (
        normalize_rows(vectors),
        rng.normal(size=vectors.shape),
        np.reshape(cosines, (-1, 1)),
    )
    orthogonal = normalize_rows(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def generate_test_vectors(dim: int) -> np.ndarray:
    """Generate pairs above and below the threshold, a cluster where about half the pairs match, and duplicates."""
    rng = np.random.default_rng(dim)
    base_vectors = rng.normal(size=(300, dim))
    neighbours = 7 * generate_vectors_at_cosine(
        base_vectors[:200], rng.uniform(0.93, 0.97, 200), rng
    )
    cluster = generate_vectors_at_cosine(
        np.repeat(base_vectors[-1:], 150, axis=0), rng.uniform(0.96, 0.99, 150), rng
    )
    return rng.permutation(
        np.concatenate(
            [base_vectors, neighbours, cluster, np.repeat(cluster[:2], 40, axis=0)]
        )
    )


def get_actual_and_expected_links(
    spark, vectors: np.ndarray, **options
) -> tuple[list, list]:
    result_df = embedding_duplicates(
        table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist())), **options
    ).orderBy("vec_id")
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    expected = brute_force_components(
        range(len(vectors)), lambda i, j: is_similar[i, j]
    )
    return result_df.select("n_links", "component_id").collect(), expected


def test_links_have_high_recall_and_are_not_overcounted(spark):
    actual, expected = get_actual_and_expected_links(spark, generate_test_vectors(64))
    assert all(
        row.n_links <= n_links
        for row, (n_links, _) in zip(actual, expected, strict=True)
    )
    assert sum(row.n_links for row in actual) >= 0.995 * sum(
        n_links for n_links, _ in expected
    )
    assert (
        np.mean(
            [
                row.component_id == component_id
                for row, (_, component_id) in zip(actual, expected)
            ]
        )
        >= 0.99
    )


def test_links_are_counted_once_when_skewed_buckets_are_split(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "CELL_SIDE", 25)
    actual, expected = get_actual_and_expected_links(
        spread_spark, generate_test_vectors(48), recall=1 - 1e-9
    )
    assert actual == expected


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    similar = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1.1e300]),
        (21, [1e-300, 1e-300]),
    ]
    rows = [
        *enumerate(invalid),
        *similar,
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (24, [3.0]),
        (25, [5.0]),
    ]
    actual = embedding_duplicates(
        with_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows))
    ).collect()
    assert_input_columns_preserved(actual)
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)]
    duplicates = [
        (20, 3, 20, True),
        (20, 3, 20, False),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    expected = [*singletons, *duplicates, (24, 1, 24, True), (25, 1, 24, False)]
    assert Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in actual
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(table(spark, EMBEDDING_SCHEMA, [])).collect() == []


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert hadamard_transform(np.eye(16)).tolist() == matrix.tolist()


@pytest.mark.parametrize(("count", "length"), [(1000, 64), (10**6, 20), (10**10, 200)])
def test_recall_at_threshold_holds_for_any_table_size(count, length):
    rng = np.random.default_rng(1)
    hash_tables = HashPlan(count, 0.95, 0.99, probes=4, seed=0).tables_for(length)
    vectors = rng.normal(size=(500, length))
    keys = hash_tables.keys(vectors)
    similar_keys = hash_tables.keys(generate_vectors_at_cosine(vectors, 0.95, rng))
    assert (
        probes_home_bucket(keys, similar_keys) | probes_home_bucket(similar_keys, keys)
    ).any(axis=1).mean() >= 0.97
    assert probes_home_bucket(keys, np.roll(keys, 1, axis=0)).any(axis=1).mean() < 0.01
