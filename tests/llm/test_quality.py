import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.quality import (
    STATISTICS,
    VARIANCE_FLOOR,
    QualityModel,
    compute_text_statistics,
    with_statistics,
)

LABEL_SCHEMA = "doc_id long, quality int"


def text_of(seed: int) -> str:
    """Generate a text, applying one of three synthetic corruptions for every fourth seed."""
    words = generate_text(seed, 40 + seed % 200).split(" ")
    if seed % 4:
        return " ".join(words)
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * len(words)),
    ][seed % 3]


def test_statistics_match_hand_computed_values():
    text = "Go go go!\nGo go go!\nwait wait 42 #"
    actual = dict(
        zip(STATISTICS, compute_text_statistics(pa.array([None, text]))[1], strict=True)
    )
    sizes = {"log_words": 10, "log_word_length": 2.5, "log_words_per_line": 10 / 3}
    ratios = {
        "short_words": 0.8,
        "distinct_words": 0.6,
        "top_word": 0.2,
        "doubled_words": 0.1,
    }
    ratios |= {"repeated_lines": 1 / 3, "finished_lines": 2 / 3}
    ratios |= {
        "capitals": 2 / 34,
        "digits": 2 / 34,
        "punctuation": 2 / 34,
        "symbols": 1 / 34,
    }
    expected = {name: math.log1p(size) for name, size in sizes.items()}
    assert actual == pytest.approx(
        expected | {name: math.asin(ratio**0.5) for name, ratio in ratios.items()}
    )


def test_held_out_and_edge_case_scores_match_reference_formula(spark):
    texts = [*map(text_of, range(400)), *EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    labels = [(seed, int(seed % 4 > 0)) for seed in range(300)]
    features_df = with_statistics(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, enumerate(texts)))
    )
    model = QualityModel.fit(
        features_df,
        table(spark, LABEL_SCHEMA, [*labels, *labels[:7], (None, 1), (301, None)]),
        0.2,
        0.1,
    )
    scored_rows = model.score(features_df).orderBy("doc_id").collect()
    assert_input_columns_preserved(scored_rows)
    assert [row.score >= 0.3 for row in scored_rows[300:400]] == [
        seed % 4 > 0 for seed in range(300, 400)
    ]

    features = compute_text_statistics(pa.array(texts))
    class_features = [
        features[[seed for seed, label in labels if label == class_label]]
        for class_label in (0, 1)
    ]
    pooled_covariance = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_features
    ) / len(labels)

    def log_density(samples: np.ndarray) -> np.ndarray:
        covariance = 0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_covariance
        covariance = 0.9 * covariance + np.diag(
            0.1 * np.diag(covariance) + VARIANCE_FLOOR
        )
        centered = features - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return (
            math.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )

    log_odds = log_density(class_features[1]) - log_density(class_features[0])
    assert model.good.log_density(features) - model.poor.log_density(
        features
    ) == pytest.approx(log_odds)
    assert [row.score for row in scored_rows] == pytest.approx(
        (1 + np.tanh(log_odds / 2)) / 2, abs=1e-9
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 0.75)])
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    features_df = with_statistics(
        table(spark, DOCUMENT_SCHEMA, [(1, "twice"), (1, "twice"), (None, None)])
    )
    scored_df = QualityModel.fit(features_df, table(spark, LABEL_SCHEMA, labels)).score(
        features_df
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_empty_input_returns_no_rows(spark):
    features_df = with_statistics(table(spark, DOCUMENT_SCHEMA, []))
    assert (
        QualityModel.fit(features_df, table(spark, LABEL_SCHEMA, [(1, 1)]))
        .score(features_df)
        .collect()
        == []
    )
