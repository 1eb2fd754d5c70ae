import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    brute_force_components,
    mutate_text,
    generate_text,
    shingles,
    table,
    with_conflicting_columns,
)
from tests.support import collect_row_counts
from tillhouse.llm import jaccard, links
from tillhouse.llm.jaccard import Tile, drop_near_duplicates, jaccard_join
from tillhouse.llm.shingles import shingle_sets


def numbered(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def build_corpus() -> list[str | None]:
    original = generate_text(1, 150)
    passage = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *["ONE", "zwei wörter", "ZWEI WÖRTER", None, ""],
        *[original] * 30,
        *(mutate_text(original, seed, seed % 5) for seed in range(120)),
        *(f"{passage} {generate_text(seed, seed % 40)}" for seed in range(100, 160)),
        # A chain where only adjacent texts match, plus pairs exactly at and just below the 0.8 threshold.
        *(numbered(8 * step, 8 * step + 100) for step in range(25)),
        *[
            numbered(1000, 1084),
            numbered(1000, 1104),
            numbered(2000, 2083),
            numbered(2000, 2104),
        ],
        *[
            generate_text(3, 20_000),
            mutate_text(generate_text(3, 20_000), 0, 300),
            "la " * 50,
            "la " * 6,
        ],
    ]
    random.Random(0).shuffle(texts)
    return texts


def expected(texts: list, bar: Fraction, width: int) -> Counter:
    sets = [shingles(text, width) for text in texts]

    def is_linked(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= bar * (len(left) + len(right) - overlap)

    components = brute_force_components(sets, is_linked)
    return Counter(
        (i, len(sets[i]), n_links, root, i == root)
        for i, (n_links, root) in enumerate(components)
    )


@pytest.mark.parametrize(("bar", "width"), [(Fraction(4, 5), 5), (Fraction(1, 2), 2)])
def test_links_and_components_match_brute_force(spark, bar, width):
    joined_df = jaccard_join(
        table(spark, DOCUMENT_SCHEMA, enumerate(build_corpus())), float(bar), width
    )
    assert collect_row_counts(joined_df.drop("text")) == expected(
        build_corpus(), bar, width
    )


def test_result_is_unchanged_when_every_group_is_split(spread_spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 7)
    monkeypatch.setattr(links, "BRIDGES_IN_ONE_TASK", 0)
    joined_df = jaccard_join(
        table(spread_spark, DOCUMENT_SCHEMA, enumerate(build_corpus()))
    )
    assert collect_row_counts(joined_df.drop("text")) == expected(
        build_corpus(), Fraction(4, 5), 5
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    text = generate_text(1, 50)
    other = generate_text(2, 50)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, other),
        (7, "short"),
        (None, "alone"),
        (None, None),
    ]
    documents = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows)
    ).selectExpr("*", "'old' as n_links")
    actual = jaccard_join(documents).collect()
    assert_input_columns_preserved(actual)
    assert Counter(
        (row.doc_id, row.n_links, row.component_id, row.kept) for row in actual
    ) == {
        (5, 2, 5, True): 1,
        (5, 2, 5, False): 1,
        (None, 2, 5, False): 1,
        (7, 0, 7, True): 2,
        (None, 0, None, True): 2,
    }


def test_empty_input_returns_no_rows(spark):
    deduplicated_df = drop_near_duplicates(table(spark, DOCUMENT_SCHEMA, []))
    assert (deduplicated_df.columns, deduplicated_df.collect()) == (
        ["doc_id", "text"],
        [],
    )


def test_set_sizes_match_distinct_shingle_counts():
    texts = [
        *build_corpus(),
        "a\x0bb\x0cc\x1cd\xa0e f g",
        "a" * 8 + " " + "a" * 9 + " " + "a" * 16 + " a a a a a a",
    ]
    assert shingle_sets(pa.array(texts), 5)[1].tolist() == [
        len(shingles(text)) for text in texts
    ]


def test_pivot_based_overlaps_are_exact():
    rng = random.Random(0)
    groups = [
        [set(rng.sample(range(60), rng.randint(1, 55))) for _ in range(size)]
        for size in (1, 2, 9)
    ]

    def make_tile(sets: list[set]) -> Tile:
        counts = np.array([len(tokens) for tokens in sets])
        return Tile.of(
            counts,
            counts,
            counts,
            counts,
            np.concatenate([sorted(tokens) for tokens in sets]),
        )

    for left, right in combinations(groups, 2):
        assert make_tile(left).overlaps(make_tile(right)).tolist() == [
            [len(a & b) for b in right] for a in left
        ]


def test_block_skipping_finds_exactly_the_pairs_within_size_bounds():
    rng = np.random.default_rng(0)
    tokens = np.sort(rng.integers(0, 3, 300))
    sizes = rng.integers(20, 200, 300)
    max_sizes = (sizes * rng.uniform(0.8, 1.25, 300)).astype(int)
    batch = pa.record_batch(
        {"token": tokens, "tile": np.arange(300), "size": sizes, "reach": max_sizes}
    )
    candidates = jaccard._probe_index_lists(batch, Fraction(4, 5))
    assert sorted(
        pair for chunk in candidates for pair in zip(chunk["tile"], chunk["other"])
    ) == [
        (i, j)
        for i, j in combinations(range(300), 2)
        if tokens[i] == tokens[j]
        and sizes[i] <= max_sizes[j]
        and sizes[j] <= max_sizes[i]
    ]


def test_invalid_threshold_raises(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(table(spark, DOCUMENT_SCHEMA, []), threshold=0)
