import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    mutate_text,
    generate_text,
    repeated_byte_masks,
    repeated_word_masks,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import substrings
from tillhouse.llm.substrings import find_repeated_passages, remove_repeated_passages
from tillhouse.llm.suffix_sort import sort_suffixes


def build_corpus(window: int) -> list[str | None]:
    passage = generate_text(1, 120)
    original = generate_text(2, 400)
    letters = generate_text(3, 2000, "abcdefghijklmnop")
    full_window = letters[:window]
    too_short = letters[window : 2 * window - 1]
    split_passage = letters[2 * window : 3 * window]
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 30)} {passage} {generate_text(seed + 100, 30)}"
            for seed in range(10, 50)
        ),
        *(mutate_text(original, seed, seed % 4) for seed in range(20)),
        *[f"<{full_window}>", f"[{full_window}]", f"<{too_short}>", f"[{too_short}]"],
        # The halves are adjacent in a file and would match the full passage if matches crossed document boundaries.
        *[
            split_passage[: window // 2],
            "",
            "",
            split_passage[window // 2 :],
            split_passage,
        ],
        f"{generate_text(4, 100)} # {generate_text(5, 50)} # {generate_text(4, 100)}",
        *["y" * (window + 1), "z" * window, "ab" * window + "!", "ä" * window + "ö"],
        f"{generate_text(6, 15_000)} {passage} {generate_text(7, 15_000)}",
    ]


def build_word_corpus(word_window: int) -> list[str | None]:
    words = generate_text(8, 3 * word_window, "abcdefghijklmnopqrstuvwxyz").split()
    full_window = words[:word_window]
    too_short = words[word_window : 2 * word_window - 1]
    split_passage = words[2 * word_window :]
    return [
        *build_corpus(400),
        *[
            f"< {' '.join(full_window)} >",
            "\n\t".join(full_window),
            f"( {' '.join(too_short)} )",
            f"[ {' '.join(too_short)} ]",
        ],
        *[
            " ".join(split_passage[: word_window // 2]),
            None,
            " ",
            " ".join(split_passage[word_window // 2 :]),
            " ".join(split_passage),
        ],
        *[
            "Y " * (word_window + 1),
            "Z " * word_window,
            "AB C " * (word_window // 2),
            "A BC " * (word_window // 2),
        ],
    ]


def assert_equals_brute_force(
    spark, texts: list, window: int, word_window: int | None = None
) -> None:
    documents = table(spark, DOCUMENT_SCHEMA, enumerate(texts))
    masks = repeated_byte_masks(texts, window)
    if word_window:
        masks = list(map(np.logical_or, masks, repeated_word_masks(texts, word_window)))
    actual = find_repeated_passages(documents, window, words=word_window).collect()
    for row, text, mask in zip(sorted(actual), texts, masks, strict=True):
        expected_spans = np.flatnonzero(
            np.diff(mask, prepend=False, append=False)
        ).reshape(-1, 2)
        assert [
            list(span) for span in row.removed_spans
        ] == expected_spans.tolist(), row.doc_id
        assert (
            row.kept_bytes
            == np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()
        )


@pytest.mark.parametrize("window", [400, 13, 2])
def test_removed_bytes_match_brute_force(spark, window):
    assert_equals_brute_force(spark, build_corpus(window), window)


def test_removed_bytes_match_brute_force_when_buckets_exceed_window_limit(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(substrings, "WINDOWS_PER_BUCKET", 300)
    assert_equals_brute_force(spread_spark, build_corpus(60), 60)


@pytest.mark.parametrize("words", [50, 2])
def test_removed_words_match_brute_force(spark, words):
    assert_equals_brute_force(spark, build_word_corpus(words), 400, words)


def test_removed_words_match_brute_force_when_buckets_exceed_byte_limit(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(substrings, "BYTES_PER_BUCKET", 1000)
    assert_equals_brute_force(spread_spark, build_word_corpus(12), 400, 12)


@pytest.mark.parametrize("sizes", [{"window": 0}, {"words": 0}])
def test_rejects_zero_window_size(spark, sizes):
    with pytest.raises(ValueError):
        find_repeated_passages(table(spark, DOCUMENT_SCHEMA, []), **sizes)


def test_handles_passage_shared_by_thousands_of_documents(spark):
    passage = generate_text(1, 110)
    assert_equals_brute_force(
        spark,
        [f"{generate_text(seed, 70)}{passage}{seed}" for seed in range(2, 2500)],
        400,
    )


def test_handles_null_and_duplicate_ids_partial_utf8_and_conflicting_columns(spark):
    # The two accented letters share their first byte, which is removed with the passage.
    rows = [
        (1, "a copy of a row"),
        (1, "a copy of a row"),
        (None, "Xthe passageäY"),
        (2, "the passageö"),
        (3, None),
    ]
    documents = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    deduplicated_df = remove_repeated_passages(documents, window=10)
    assert deduplicated_df.columns == documents.columns
    actual = deduplicated_df.orderBy("doc_id").collect()
    assert_input_columns_preserved(actual)
    assert [row[:2] for row in actual] == [
        (None, "XY"),
        (1, ""),
        (1, ""),
        (2, ""),
        (3, None),
    ]


def test_texts_are_shuffled_once(spread_spark, capsys):
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(
            table(spread_spark, DOCUMENT_SCHEMA, enumerate(build_corpus(60)))
        ),
        60,
    )
    deduplicated_df.collect()
    deduplicated_df.explain()
    assert re.search(r"ReusedExchange \[row#\d+L, text#\d+\]", capsys.readouterr().out)


def test_each_search_shuffles_its_segments_once(spread_spark, capsys):
    remove_repeated_passages(
        table(spread_spark, DOCUMENT_SCHEMA, enumerate([generate_text(1, 200)] * 2)),
        words=50,
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(anchor#") == 2


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(table(spark, DOCUMENT_SCHEMA, [])).collect() == []


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 255]), min_size=30, max_size=300).map(bytes),
    st.integers(1, 30),
)
def test_radix_sort_compares_suffixes_only_up_to_depth(content, depth):
    starts = np.arange(len(content) - depth + 1)
    sorted_starts, is_group_start = sort_suffixes(
        np.frombuffer(content, np.uint8), starts, starts // 100, depth
    )
    keys = [(start // 100, content[start : start + depth]) for start in sorted_starts]
    assert sorted_starts.tolist() == sorted(
        starts, key=lambda start: (start // 100, content[start : start + depth])
    )
    assert is_group_start.tolist() == [
        key != previous_key for key, previous_key in zip(keys, [None, *keys])
    ]
