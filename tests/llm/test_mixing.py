from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_row_counts
from tillhouse.llm.mixing import UNLABELLED, DomainClassifier, Mixture, fit_rates

LABEL_SCHEMA = "doc_id long, domain string"
SYLLABLES = {
    "code": "if fn va re".split(),
    "news": "to da se ye".split(),
    "web": "bu cl ik no".split(),
}
DOMAINS = ["web"] * 7 + ["news"] * 2 + ["code"]
ROWS = [
    (seed, generate_text(seed, 30 + seed % 50, SYLLABLES[DOMAINS[seed % 10]]))
    for seed in range(2000)
]


@pytest.fixture(scope="module")
def classifier(spark) -> DomainClassifier:
    labels = [(seed, DOMAINS[seed % 10]) for seed in range(200)] + [
        (0, "web"),
        (None, "odd"),
        (300, None),
    ]
    return DomainClassifier.fit(
        table(spark, DOCUMENT_SCHEMA, ROWS),
        table(spark, LABEL_SCHEMA, labels),
        rows_per_domain=50,
    )


def test_posteriors_reflect_domain_vocabulary(spark, classifier):
    rows = [
        (0, "if fn if"),
        (1, "if to"),
        (2, None),
        (3, "unknown words"),
        (4, "to " * 100_000),
    ]
    actual = (
        classifier.memberships(table(spark, "row long, text string", rows))
        .orderBy("row")
        .collect()
    )
    code, mixed, null_text, unknown, long_text = (row.posterior for row in actual)
    assert [row.n_tokens for row in actual] == [3, 2, 0, 2, 100_000]
    assert code[0] > 0.99 and long_text[1] > 0.99 and min(mixed[:2]) > 0.3
    assert null_text == unknown == pytest.approx([0.1, 0.2, 0.7])


def test_sample_matches_target_proportions_of_true_domains(
    spread_spark, classifier, capsys
):
    weights = {"web": 0.4, "news": 0.35, "code": 0.25}
    mixture = Mixture(table(spread_spark, DOCUMENT_SCHEMA, ROWS), classifier, weights)
    assert mixture.fit.expected == pytest.approx(mixture.fit.target, rel=0.005)
    token_counts = Counter()
    for doc_id, text in mixture.draw().collect():
        token_counts[DOMAINS[doc_id % 10]] += len(text.split())
    total_tokens = sum(len(text.split()) for _, text in ROWS)
    assert {
        domain: count / total_tokens for domain, count in token_counts.items()
    } == pytest.approx(weights, abs=0.025)
    mixture.draw().explain()
    assert "Python" not in capsys.readouterr().out


def test_sample_depends_on_seed_but_not_partitioning(spark, classifier):
    def sample_ids(n_files: int, seed: int) -> Counter:
        documents = table(spark, DOCUMENT_SCHEMA, ROWS[:200], n_files)
        return collect_row_counts(
            Mixture(documents, classifier, {"web": 1, "code": 1}, seed).draw(), "doc_id"
        )

    assert sample_ids(1, seed=0) == sample_ids(5, seed=0) != sample_ids(5, seed=1)


@pytest.mark.parametrize(
    "weights",
    [{"a": 1, "b": 1, "c": 1}, {"a": 0, "b": 0, "c": 1}],
    ids=["feasible", "not"],
)
def test_rates_match_full_matrix_projected_gradient_descent(spark, weights):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.0, 0.5, 0.2], 300)
    n_tokens = rng.integers(0, 500, 300)
    memberships = table(
        spark,
        "n_tokens long, posterior array<double>",
        zip(n_tokens.tolist(), posteriors.tolist()),
    )
    fit = fit_rates(
        memberships, "abc", weights, token_budget=60_000, max_rate=2, max_steps=12
    )
    rates = np.ones(300)
    baseline = n_tokens @ posteriors
    target = np.array(list(fit.target.values()))
    losses = []
    for _ in fit.steps:
        residual = target - (rates * n_tokens) @ posteriors
        rates = np.clip(rates + posteriors @ (residual / baseline), 0, 2)
        losses.append((residual**2 / baseline).sum())
    assert target.sum() == pytest.approx(60_000)
    assert losses == sorted(losses, reverse=True) and rates.min() == 0
    assert sorted(
        row[0] for row in memberships.select(fit.rate()).collect()
    ) == pytest.approx(sorted(rates), abs=1e-6)
    assert list(fit.expected.values()) == pytest.approx((rates * n_tokens) @ posteriors)


def test_unweighted_domain_keeps_its_original_proportion(spark):
    memberships = table(
        spark,
        "n_tokens long, posterior array<double>",
        zip([60, 20, 20], np.eye(3).tolist()),
    )
    fit = fit_rates(memberships, "abc", {"a": 1, "b": 1, "absent": 5})
    assert fit.expected == pytest.approx({"a": 40, "b": 40, "c": 20})


def test_edge_case_rows_are_sampled_once_without_labels(spark):
    rows = [*((None, text) for text in EDGE_CASE_TEXTS), (1, "twice"), (1, "twice")]
    documents = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    mixture = Mixture(
        documents,
        DomainClassifier.fit(documents, table(spark, LABEL_SCHEMA, [])),
        {"web": 1},
    )
    assert collect_row_counts(mixture.draw()) == collect_row_counts(documents)
    assert_input_columns_preserved(rate_rows := mixture.rates().collect())
    assert all(
        (row.posterior, row.rate, row.copies) == ({UNLABELLED: 1.0}, 1.0, 1)
        for row in rate_rows
    )


def test_empty_input_returns_no_rows(spark, classifier):
    assert (
        Mixture(
            table(spark, DOCUMENT_SCHEMA, []), classifier, {"web": 1}, token_budget=100
        )
        .draw()
        .collect()
        == []
    )
