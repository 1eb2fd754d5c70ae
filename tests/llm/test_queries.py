"""Test the operators on the sample tables with their production settings."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    brute_force_components,
    repeated_byte_masks,
    repeated_word_masks,
    shingles,
    table,
)
from tests.support import collect_row_counts, sample_folder
from tillhouse.llm import queries
from tillhouse.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="module")
def folder() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    documents = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def sha256(content) -> str:
    return hashlib.sha256(content).hexdigest()


def test_near_duplicate_documents(spark, folder, texts):
    doc_ids = list(texts)
    shingle_sets = [shingles(text) for text in texts.values()]
    components = brute_force_components(
        shingle_sets, lambda a, b: bool(a) and 100 * len(a & b) >= 80 * len(a | b)
    )
    expected = [
        (doc_ids[i], len(shingle_sets[i]), doc_ids[root], edge_count, i == root)
        for i, (edge_count, root) in enumerate(components)
    ]
    assert collect_row_counts(
        queries.near_duplicate_documents(spark, folder)
    ) == Counter(expected)


def test_repeated_passages(spark, folder, texts):
    def build_expected_row(
        doc_id: int, byte_mask: np.ndarray, word_mask: np.ndarray
    ) -> tuple:
        content = np.frombuffer(texts[doc_id].encode(), np.uint8)
        combined_mask = byte_mask | word_mask
        byte_stats = (
            byte_mask.sum(),
            (np.diff(byte_mask, prepend=False) & byte_mask).sum(),
            sha256(content[~byte_mask]),
        )
        return (
            doc_id,
            len(byte_mask),
            *byte_stats,
            combined_mask.sum(),
            content[~combined_mask].tobytes().decode(errors="ignore"),
        )

    expected = map(
        build_expected_row,
        texts,
        repeated_byte_masks(list(texts.values()), 400),
        repeated_word_masks(list(texts.values()), 50),
    )
    assert collect_row_counts(queries.repeated_passages(spark, folder)) == Counter(
        expected
    )


def test_word_level_match_is_removed_from_text_without_affecting_byte_level_counts(
    spark, tmp_path
):
    # Synthetic passages: 51 words in 193 bytes, 49 words in 185 bytes, and one word of 400 bytes.
    short_words, too_few_words = (
        " ".join(f"{letter}{i}" for i in range(word_count))
        for letter, word_count in (("a", 51), ("b", 49))
    )
    long_word = "".join(f"{i:04}" for i in range(100))
    texts = [
        f"x {short_words} y",
        f"<{long_word}> {short_words}",
        f"[{long_word}]",
        too_few_words,
        too_few_words,
        "",
        None,
    ]
    table(
        spark,
        DOCUMENT_SCHEMA,
        enumerate(texts),
        path=str(tmp_path / "documents.parquet"),
    )
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert [tuple(row) for row in result_df.orderBy("doc_id").collect()] == [
        (0, 197, 0, 0, sha256(texts[0].encode()), 193, "x  y"),
        (1, 596, 400, 1, sha256(f"<> {short_words}".encode()), 593, "<> "),
        (2, 402, 400, 1, sha256(b"[]"), 400, "[]"),
        (3, 185, 0, 0, sha256(too_few_words.encode()), 0, too_few_words),
        (4, 185, 0, 0, sha256(too_few_words.encode()), 0, too_few_words),
        (5, 0, 0, 0, sha256(b""), 0, ""),
        (6, 0, 0, 0, sha256(b""), 0, None),
    ]
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_removed_with_words",
        "text",
    ]


def test_round_trips_and_token_files(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    encoded_docs = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts.values()
    ]
    assert collect_row_counts(queries.bpe_round_trips(spark, folder)) == Counter(
        (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4")),
            sha256(tokenizer.decode(token_ids, False).encode()),
        )
        for doc_id, token_ids in zip(texts, encoded_docs)
    )
    offsets = accumulate((len(token_ids) + 1 for token_ids in encoded_docs), initial=0)
    assert collect_row_counts(queries.token_file_contents(spark, folder)) == Counter(
        (
            doc_id,
            offset,
            len(token_ids) + 1,
            zlib.crc32(np.array([*token_ids, 1], "<u4")),
        )
        for doc_id, offset, token_ids in zip(texts, offsets, encoded_docs)
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_f1"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.99),
        (queries.toxicity_scores, "toxic", 4, 2, 0.88),
    ],
)
def test_classifiers_meet_minimum_f1_on_held_out_labels(
    spark, query, label, folds, fold, least_f1
):
    folder = sample_folder("sf0.1")
    scored = query(spark, folder).toPandas()
    assert len(scored) == pq.read_metadata(f"{folder}/documents.parquet").num_rows
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        pq.read_table(f"{folder}/labels.parquet").to_pandas()
    )
    assert (
        2
        * (held_out.predicted & held_out[label]).sum()
        / (held_out.predicted.sum() + held_out[label].sum())
        >= least_f1
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, folder, tmp_path, query, label, folds, fold
):
    labels, documents = (
        pq.read_table(f"{folder}/{name}.parquet").to_pandas()
        for name in ("labels", "documents")
    )
    labels[label] ^= np.array(
        [zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in labels.doc_id]
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    documents.assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    baseline_scores, perturbed_scores = (
        dict(query(spark, path).select("doc_id", "score").collect())
        for path in (folder, str(tmp_path))
    )
    assert baseline_scores == pytest.approx(perturbed_scores, abs=1e-6)


def test_mixing_meets_the_target_weights(spark, sample):
    mixture = queries.build_mixture(
        *(queries.read_table(spark, sample, name) for name in ("documents", "labels"))
    )
    total_tokens = sum(mixture.fit.natural.values())
    shares = {
        domain: tokens / total_tokens for domain, tokens in mixture.fit.expected.items()
    }
    assert shares == pytest.approx(queries.TARGET_WEIGHTS, abs=0.002)


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.mixing_rates, "documents"),
        (queries.near_duplicate_embeddings, "embeddings"),
    ],
)
def test_non_null_row_count_matches_input(spark, folder, query, name):
    assert (
        query(spark, folder).dropna().count()
        == pq.read_metadata(f"{folder}/{name}.parquet").num_rows
    )
