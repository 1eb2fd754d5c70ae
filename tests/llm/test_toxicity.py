import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.convnet import ConvNet, sigmoid
from tillhouse.llm.toxicity import (
    ToxicityFilter,
    calibrate_thresholds,
    sample_training_data,
)
from tillhouse.scratch import workspace

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"
# Synthetic placeholders for real insults.
INSULTS = ["grimblet", "snarkwad", "Dorfkopf"]


def generate_labelled_text(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 150).split(" ")
    for _ in range(2 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


TRAINING_LABELS = [(seed, int(seed % 6 == 0)) for seed in range(400)]
TRAINING_ROWS = [
    (seed, generate_labelled_text(seed, label), ["en", "de", None][seed % 7 % 3])
    for seed, label in TRAINING_LABELS
]


@pytest.fixture(scope="module")
def fitted(spark) -> ToxicityFilter:
    labels = [*TRAINING_LABELS, *TRAINING_LABELS[:9], (None, 1), (1, None), (10**6, 1)]
    return ToxicityFilter(
        table(spark, DOCUMENTS, [*TRAINING_ROWS, *TRAINING_ROWS[:5]]),
        table(spark, LABELS, labels),
    )


def test_classifies_unseen_documents(fitted):
    labels = np.arange(200) % 5 == 0
    scores = fitted.network.scores(
        pa.array(
            [
                generate_labelled_text(1000 + i, int(label))
                for i, label in enumerate(labels)
            ]
        )
    )
    assert ((scores >= 0.3) == labels).mean() >= 0.99


def test_detects_insult_anywhere_in_long_text_without_affecting_adjacent_rows(fitted):
    filler = "ba de fi " * 50_000
    texts = [
        "ba de",
        f"{filler} GRIMBLET!",
        "ba de",
        filler,
        "",
        f"grimblet, {filler}",
        None,
    ]
    scores = fitted.network.scores(pa.array(texts))
    assert (scores >= 0.3).tolist() == [False, True, False, False, False, True, False]
    assert scores == pytest.approx(
        [fitted.network.scores(pa.array([text or ""]))[0] for text in texts], abs=1e-5
    )


def test_filter_preserves_edge_case_rows_and_conflicting_columns(spark, fitted):
    clean_rows = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, "ba de", "xx")
    ] * 2
    documents = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS,
            [*clean_rows, (1, generate_labelled_text(2000, True), None)],
        )
    )
    filtered_df = fitted.keep_clean(documents)
    assert filtered_df.columns == documents.columns
    assert_input_columns_preserved(rows := filtered_df.collect())
    assert sorted((row[:3] for row in rows), key=str) == sorted(clean_rows, key=str)


def test_filtering_and_verdicts_agree(spark, fitted):
    verdicts = fitted.verdicts().collect()
    thresholds = dict(fitted.thresholds.collect())
    assert thresholds and thresholds.items() <= {
        (row.language, row.threshold) for row in verdicts
    }
    retained_ids = {
        row.doc_id
        for row in fitted.keep_clean(table(spark, DOCUMENTS, TRAINING_ROWS)).collect()
    }
    assert retained_ids == {row[0] for row in TRAINING_ROWS} - {
        row.id for row in verdicts if row.rejected
    }


def test_filter_scores_each_text_once_without_shuffle(spread_spark, fitted, capsys):
    fitted.keep_clean(table(spread_spark, DOCUMENTS, TRAINING_ROWS)).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "hashpartitioning" not in plan


def test_calibration_selects_lowest_cost_threshold_nearest_default_per_language(spark):
    def make_language_rows(
        language: str | None, clean_score: float, toxic_score: float, count: int
    ) -> list[tuple]:
        return [(language, clean_score, 0), (language, toxic_score, 1)] * count

    rows = [
        *make_language_rows("harsh", 0.65, 0.9, 10),
        *make_language_rows("mild", 0.01, 0.11, 10),
        *make_language_rows("plain", 0.1, 1.0, 10),
    ]
    rows += [
        *make_language_rows("rare", 0.65, 0.9, 9),
        *make_language_rows(None, 0.65, 0.9, 10),
    ]
    thresholds = calibrate_thresholds(
        table(spark, "language string, score double, label int", rows)
    )
    assert dict(thresholds.collect()) == {"harsh": 0.66, "mild": 0.1, "plain": 0.3}


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), (TRAINING_ROWS[:5], []), (TRAINING_ROWS[:5], [(1, 0), (2, 0)])],
)
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, rows, labels):
    documents = table(spark, DOCUMENTS, rows)
    assert ToxicityFilter(documents, table(spark, LABELS, labels)).keep_clean(
        documents
    ).count() == len(rows)


def test_training_sample_is_deduplicated_and_respects_row_and_byte_limits(spark):
    rows = [
        (seed, text if seed % 2 else generate_labelled_text(0, True), 1 - seed % 2)
        for seed, text, _ in TRAINING_ROWS
    ]
    labelled_df = table(spark, "id long, text string, label int", rows)
    texts = labelled_df.drop("label")
    labels = labelled_df.drop("text")
    with workspace(spark) as scratch:
        assert sample_training_data(texts, labels, 40, 10**9, scratch).count() == 21
        sample = sample_training_data(texts, labels, 10**4, 5000, scratch).collect()
    assert 4000 < sum(len(row.text.encode()) for row in sample) <= 5000


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(1, 4), (5, 12), 5, (5, 2), 1]
    network = ConvNet(np.zeros(0), *(rng.normal(size=shape) / 3 for shape in shapes))
    vectors = rng.normal(size=(22, 4))
    offsets = np.array([0, 9, 20])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        windows = np.array([vectors[i : i + 3].ravel() for i in range(20)])
        pooled = np.array(
            [
                np.sort(feature_map, axis=0)[:-3:-1]
                for feature_map in np.split(windows @ network.filters.T, [9])
            ]
        )
        hidden = np.maximum(pooled + network.filter_bias, 0)
        scores = sigmoid((hidden * network.weights.T).sum(axis=(1, 2)) + network.bias)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    def compute_numerical_gradient(values: np.ndarray) -> np.ndarray:
        numerical_gradient = np.zeros_like(values)
        baseline_loss = compute_loss()
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_gradient[index] = (compute_loss() - baseline_loss) / 1e-7
            values[index] -= 1e-7
        return numerical_gradient

    dense_gradients, positions, position_gradients = network.gradients(
        vectors, offsets, labels
    )
    for name, gradient in dense_gradients.items():
        assert gradient == pytest.approx(
            compute_numerical_gradient(getattr(network, name)), abs=1e-5
        )
    vector_gradients = np.zeros_like(vectors)
    np.add.at(vector_gradients, positions, position_gradients)
    assert vector_gradients == pytest.approx(
        compute_numerical_gradient(vectors), abs=1e-5
    )
