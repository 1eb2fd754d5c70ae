"""Resample a corpus to target domain weights with soft domain membership, using only built-in Spark functions.

A naive Bayes classifier, fitted on a table of labelled documents, assigns each document a posterior ``p`` over the
domains. A document with ``t`` tokens sampled at rate ``r`` is then expected to contribute ``r * t * p[k]`` tokens
to domain ``k``. Projected gradient descent finds the non-negative sampling rates that minimise

    sum over k of (expected tokens of k - target of k)**2 / natural tokens of k.

A document's update is the dot product of its posterior and the relative residuals, so each step needs only one
aggregation that returns a single value per domain. Posteriors sum to 1, which makes 1 a safe step size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from tillhouse.llm.labelled import deduplicate_labels, sample_per_class
from tillhouse.llm.rows import KeyedRows, quoted_col, unique_column_name
from tillhouse.operators.tables import project
from tillhouse.scratch import materialize

WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 64
# Interpolation weight for smoothing each domain's word distribution with the pooled distribution.
SMOOTHING = 0.1
UNLABELLED = "unlabelled"


def _words(text_column: str) -> Column:
    return array_remove(split(text_column, r"\s+"), "")


def _word_bucket(word_column: str) -> Column:
    return when(
        isnotnull(word_column), pmod(F.hash(word_column), lit(WORD_BUCKETS))
    ).alias("bucket")


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes on hashed words. ``evidence`` holds a log-likelihood ratio per bucket and domain."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    evidence: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        rows_per_domain: int = 2000,
        id_column: str = "doc_id",
        text_column: str = "text",
        domain_column: str = "domain",
    ) -> "DomainClassifier":
        """Estimate each domain's word distribution from at most ``rows_per_domain`` labelled documents.

        Priors use all non-null labels. If there are none, the model has a single domain, ``unlabelled``.
        """
        labels_df = deduplicate_labels(labels, id_column, domain_column).withColumn(
            "label", col("label").cast("string")
        )
        labels_df = materialize(labels_df, "labels")
        label_counts = dict(
            sorted(labels_df.groupBy("label").count().take(MAX_DOMAINS + 1))
        ) or {UNLABELLED: 1}
        if len(label_counts) > MAX_DOMAINS:
            raise ValueError(f"The labels name more than {MAX_DOMAINS} domains.")
        texts = project(
            documents, id=quoted_col(id_column), text=quoted_col(text_column)
        )
        sample = sample_per_class(texts, labels_df, list(label_counts), rows_per_domain)
        words = sample.select("label", explode(_words("text")).alias("word"))
        domain_cols = [f"d{index}" for index in range(len(label_counts))]
        count_exprs = [
            count_if(col("label") == domain).alias(name)
            for domain, name in zip(label_counts, domain_cols)
        ]
        counts = materialize(
            words.groupBy(_word_bucket("word")).agg(
                F.count("*").alias("uses"), *count_exprs
            ),
            "word-counts",
        )
        total_words, *totals = (
            total or 0
            for total in counts.agg(*map(F.sum, ["uses", *domain_cols])).first()
        )
        ratios = (
            col(name) / col("uses") * (total_words / max(total, 1))
            for name, total in zip(domain_cols, totals)
        )
        evidence = counts.select(
            "bucket", *(log((1 - SMOOTHING) * ratio + SMOOTHING) for ratio in ratios)
        )
        log_priors = [
            math.log(count / sum(label_counts.values()))
            for count in label_counts.values()
        ]
        return cls(
            list(label_counts), log_priors, evidence.toDF("bucket", *domain_cols)
        )

    def memberships(self, texts: DataFrame, max_effective_words: int = 20) -> DataFrame:
        """Compute ``n_tokens`` (word count) and the ``posterior`` array from ``text`` for each distinct ``row``.

        Words are highly correlated, so plain naive Bayes is overconfident on long texts. Every word contributes,
        but their total weight is capped at ``max_effective_words``. A text with no words falls back to the priors.
        """
        domain_cols = self.evidence.columns[1:]
        words = texts.select("row", explode_outer(_words("text")).alias("word")).select(
            "row", _word_bucket("word")
        )
        # The broadcast is bounded by WORD_BUCKETS x MAX_DOMAINS. Words are aggregated per document before the shuffle.
        totals = words.join(broadcast(self.evidence), "bucket", "left").groupBy("row")
        totals = totals.agg(
            F.count("bucket").alias("n_tokens"),
            *(F.sum(name).alias(name) for name in domain_cols),
        )
        weight = max_effective_words / greatest("n_tokens", lit(max_effective_words))
        logits = [
            prior + weight * coalesce(name, lit(0.0))
            for prior, name in zip(self.log_priors, domain_cols)
        ]
        odds = totals.select(
            "row", "n_tokens", array(*logits).alias("logits")
        ).selectExpr(
            "row",
            "n_tokens",
            "transform(logits, logit -> exp(logit - array_max(logits))) as odds",
        )
        posterior = "aggregate(odds, 0D, (total, one) -> total + one, total -> transform(odds, one -> one / total))"
        return odds.select("row", "n_tokens", expr(posterior).alias("posterior"))


@dataclass(frozen=True)
class RateFit:
    """Per-domain token totals and the gradient ``steps`` from an initial rate of 1 to the fitted rates."""

    natural: Mapping[str, float]
    target: Mapping[str, float]
    expected: Mapping[str, float]
    steps: Sequence[Sequence[float]]
    max_rate: float

    def rate(self) -> Column:
        """Replay the projected steps on a row's ``posterior``, which is cheaper than materializing rates per step."""
        if not self.steps:
            return lit(min(1.0, self.max_rate))
        steps = ", ".join(
            f"array({', '.join(f'{value!r}D' for value in step)})"
            for step in self.steps
        )
        gradient = " + ".join(
            f"posterior[{index}] * step[{index}]" for index in range(len(self.natural))
        )
        projected = f"least(greatest(rate + {gradient}, 0D), {self.max_rate!r}D)"
        return expr(
            f"aggregate(array({steps}), {min(1.0, self.max_rate)!r}D, (rate, step) -> {projected})"
        )


def _sum_tokens_by_domain(
    memberships: DataFrame, domains: Sequence[str], rate: Column
) -> dict[str, float]:
    weighted = memberships.select("posterior", (rate * col("n_tokens")).alias("tokens"))
    totals = weighted.agg(
        *(
            F.sum(col("tokens") * col("posterior")[index])
            for index in range(len(domains))
        )
    ).first()
    return {domain: total or 0.0 for domain, total in zip(domains, totals)}


def _targets(
    natural: Mapping[str, float], weights: Mapping[str, float], budget: float | None
) -> dict[str, float]:
    total = sum(natural.values())
    active_weights = {
        domain: weights[domain]
        for domain in natural
        if domain in weights and natural[domain]
    }
    active_tokens = sum(natural[domain] for domain in active_weights)
    total_weight = sum(active_weights.values())
    allocations = {
        domain: active_tokens * weight / (total_weight or 1)
        for domain, weight in active_weights.items()
    }
    scale = 1 if budget is None or not total else budget / total
    return {
        domain: scale * tokens
        for domain, tokens in (dict(natural) | allocations).items()
    }


def fit_rates(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> RateFit:
    """Fit per-row sampling rates in ``[0, max_rate]`` for a materialized table of ``n_tokens`` and ``posterior``.

    :param weights: relative domain weights. A domain without a weight keeps its natural proportion, and the
        weighted domains split the remainder. Weights for unknown domains are ignored.
    :param token_budget: expected token count of the mixture. Defaults to the input token count.
    :param tolerance: stop once every domain's error is within this fraction of the budget. Infeasible targets
        yield the least-squares solution, which is reported in ``expected``.
    """
    if any(weight < 0 for weight in weights.values()) or not 0 < max_rate < math.inf:
        raise ValueError(
            "Weights must not be negative, and the greatest rate must be a positive number."
        )
    natural = _sum_tokens_by_domain(memberships, domains, lit(1.0))
    target = _targets(natural, weights, token_budget)
    abs_tolerance = tolerance * max(sum(target.values()), 1)
    fit = RateFit(
        natural,
        target,
        {d: min(1.0, max_rate) * natural[d] for d in domains},
        [],
        float(max_rate),
    )
    while len(fit.steps) < max_steps and any(
        abs(target[d] - fit.expected[d]) > abs_tolerance for d in domains
    ):
        # Round so that Spark's nondeterministic floating-point summation order does not affect the rates.
        steps = [
            *fit.steps,
            [
                round((target[d] - fit.expected[d]) / max(natural[d], 1), 9)
                for d in domains
            ],
        ]
        expected = _sum_tokens_by_domain(
            memberships,
            domains,
            RateFit(natural, target, {}, steps, fit.max_rate).rate(),
        )
        max_delta = max(abs(expected[d] - fit.expected[d]) for d in domains)
        fit = RateFit(natural, target, expected, steps, fit.max_rate)
        if max_delta < abs_tolerance / max_steps:
            break
    return fit


class Mixture:
    """Per-document sampling rates and a deterministic sample at those rates.

    Each document is sampled ``floor(rate)`` times, plus once more with probability equal to the fractional part,
    based on a seeded hash. Each row is a separate document, regardless of its id. Null or empty texts contribute
    no tokens and are sampled at the rate implied by the priors. ``fit_kwargs`` are passed to :func:`fit_rates`.
    """

    def __init__(
        self,
        documents: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        **fit_kwargs,
    ):
        self._keyed = KeyedRows.of(documents, id_column)
        memberships = materialize(
            classifier.memberships(self._keyed.select(text=text_column)), "memberships"
        )
        self.fit = fit_rates(memberships, classifier.domains, weights, **fit_kwargs)
        uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "row"), 11) / float(
            1 << 53
        )
        rates_df = memberships.withColumn("rate", self.fit.rate())
        self._rates = rates_df.withColumns(
            {
                "posterior": map_from_arrays(
                    lit(list(classifier.domains)), "posterior"
                ),
                "copies": floor(col("rate") + uniform_hash).cast("int"),
            }
        )

    def rates(self) -> DataFrame:
        """Return all rows, adding or replacing ``n_tokens``, ``posterior`` (by domain), ``rate`` and ``copies``."""
        return self._keyed.with_columns(self._rates)

    def draw(self) -> DataFrame:
        """Return one row per sampled copy, with the input columns unchanged."""
        joined, result_col = self._keyed.with_results(
            self._rates.select("row", "copies")
        )
        copy_col = unique_column_name(joined, "_copy")
        return joined.withColumn(
            copy_col, explode(array_repeat(lit(0), col(result_col).copies))
        ).drop(result_col, copy_col)
