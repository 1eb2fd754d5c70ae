"""Evaluate the models on holdout data against simple baselines."""

import math
import random
from collections import Counter, defaultdict
from itertools import chain, pairwise

import numpy as np
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.small_shop import PRODUCT_DECIMAL, values
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_records,
    collect_row_counts,
    sample_folder,
    stored,
    write_export,
)
from tillhouse.models import TRAINING_END_DATE, recommendations
from tillhouse.models.cancellations import order_cancellation_risk
from tillhouse.models.costs import estimate_missing_line_cost
from tillhouse.models.demand import product_demand_forecast
from tillhouse.models.recommendations import (
    DISCOUNT,
    SMOOTHING,
    product_recommendations,
    recommend,
)
from tillhouse.models.segments import RFM_FEATURES, customer_segments
from tillhouse.plain_sql import build_statement
from tillhouse.scratch import materialize


@pytest.fixture(params=["sample", "awkward", "small", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_assigns_segment_to_every_buyer(spark, folder):
    segments_df = customer_segments(spark, folder)
    expected_sql = f"""
        select source_customer_id, (max(last_order_at::date) over () - last_order_at::date)::int as recency_days,
            order_count, revenue
        from ({build_statement("buyer_totals")})
    """
    assert_matches_sql(
        segments_df.where("segment between 0 and 4").drop("segment"),
        expected_sql,
        folder,
    )


def test_segments_converge_with_lower_inertia_than_revenue_quintiles(spark, sample):
    buyers = (
        customer_segments(spark, sample)
        .orderBy("revenue", "source_customer_id")
        .collect()
    )
    features = np.log1p(
        [[float(buyer[feature]) for feature in RFM_FEATURES] for buyer in buyers]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    indices = np.arange(len(buyers))

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    segments = np.array([buyer.segment for buyer in buyers])
    quintiles = 5 * indices // len(buyers)
    assert set(segments) == set(range(5))
    assert (squared_distances(segments).argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances(segments)[indices, segments].sum()
        < squared_distances(quintiles)[indices, quintiles].sum()
    )


def query_purchases(folder: str, comparison: str) -> set[tuple]:
    query = f"""
        select customer_id, product_id
        from sales_order_item
        join sales_order o on o.entity_id = order_id and o.created_at {comparison} '{TRAINING_END_DATE}'
        join customer_entity buyer on buyer.entity_id = customer_id
        join catalog_product_entity listed on listed.entity_id = product_id
        where parent_item_id is null
    """
    return set(connect_duckdb(folder).sql(query).fetchall())


def test_recommends_up_to_ten_ranked_unpurchased_products_per_buyer(
    spread_spark, folder
):
    train_purchases = query_purchases(folder, "<")
    recs = defaultdict(list)
    for rec in sorted(product_recommendations(spread_spark, folder).collect()):
        recs[rec.source_customer_id].append(rec)
    buyers = {customer for customer, _ in train_purchases}
    products = {product for _, product in train_purchases}
    assert set(recs) <= buyers
    for customer in buyers:
        candidates = {
            product
            for product in products
            if (customer, product) not in train_purchases
        }
        scores = [rec.score for rec in recs[customer]]
        assert [rec.offer_rank for rec in recs[customer]] == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert len(
            {rec.source_product_id for rec in recs[customer]} & candidates
        ) == len(scores)
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)


def test_recommendations_match_brute_force_with_small_initial_depth(spread_spark):
    rng, top_k = random.Random(0), 3
    sizes = [60, *(rng.randint(1, 6) for _ in range(400))]
    histories = [
        list(dict.fromkeys(int(rng.paretovariate(0.6)) % 90 for _ in range(size)))
        for size in sizes
    ]
    buyer_counts = Counter(chain(*histories))
    pair_counts = Counter(
        pair
        for history in histories
        for pair in chain(pairwise(history), pairwise(history[::-1]))
    )

    def get_top_products(history: list[int]) -> list[int]:
        def score(candidate: int) -> float:
            rule_scores = (
                max(pair_counts[product, candidate] - DISCOUNT, 0)
                / (2 * buyer_counts[product] + SMOOTHING)
                for product in history
            )
            return round(
                buyer_counts[candidate] / buyer_counts.total() + sum(rule_scores), 12
            )

        return sorted(
            set(buyer_counts) - set(history),
            key=lambda candidate: (-score(candidate), candidate),
        )[:top_k]

    rows = [
        (customer, product, i, i)
        for customer, history in enumerate(histories)
        for i, product in enumerate(history)
    ]
    recs_df = recommend(
        stored(spread_spark, "customer_id product_id bought_at line_id", rows),
        top_k,
        depth=5,
    )
    expected = [
        (customer, *rec)
        for customer, history in enumerate(histories)
        for rec in enumerate(get_top_products(history), 1)
    ]
    assert collect_row_counts(recs_df.drop("score")) == Counter(expected)


def test_candidates_are_never_broadcast_and_few_are_materialized(
    spark, monkeypatch, capsys
):
    rng = random.Random(0)
    num_customers = 300
    top_k = 3
    scored_counts = []

    def materialize_spy(df, label: str):
        materialized_df = materialize(df, label)
        if label == "scores":
            df.explain()
            scored_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    histories = [
        {int(rng.paretovariate(0.4)) % 200 for _ in range(4)}
        for _ in range(num_customers)
    ]
    rows = [
        (customer, product, i, i)
        for customer, history in enumerate(histories)
        for i, product in enumerate(history)
    ]
    recs_df = recommend(
        stored(spark, "customer_id product_id bought_at line_id", rows), top_k
    )
    recs_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert recs_df.count() == num_customers * top_k
    assert 0 < sum(scored_counts) < num_customers * recommendations.INITIAL_DEPTH / 2


def test_recommendations_outperform_popularity_baseline(spark, sample):
    train_purchases = query_purchases(sample, "<")
    holdout_purchases = query_purchases(sample, ">=")
    buyer_counts = Counter(product for _, product in train_purchases)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in train_purchases}
        for product in [
            product
            for product in popular_products
            if (customer, product) not in train_purchases
        ][:10]
    }
    recs = set(
        collect_row_counts(
            product_recommendations(spark, sample),
            "source_customer_id",
            "source_product_id",
        )
    )
    assert len(recs & holdout_purchases) > 1.3 * len(baseline & holdout_purchases)


def test_estimates_cost_for_every_missing_cost_and_holdout_line(spark, folder):
    expected_sql = f"""
        select item_id as source_order_item_id, if(base_cost is null, 'missing', 'holdout') as line_role,
            round(base_cost, 2)::decimal(12, 2) as actual_cost
        from sales_order_item
        left join sales_order on entity_id = order_id
        where base_cost is null or created_at >= '{TRAINING_END_DATE}'
    """
    estimates_df = estimate_missing_line_cost(spark, folder).where(
        "estimated_cost between 0 and 1e300"
    )
    assert_matches_sql(estimates_df.drop("estimated_cost"), expected_sql, folder)


def test_cost_estimates_outperform_median_baseline(spark, sample):
    holdout_df = estimate_missing_line_cost(spark, sample).where(
        "line_role = 'holdout'"
    )
    actual, estimated = np.array(
        holdout_df.select("actual_cost", "estimated_cost").collect(), dtype=float
    ).T
    assert (
        np.abs(actual - estimated).mean()
        < 0.25 * np.abs(actual - np.median(actual)).mean()
    )


def test_cost_falls_back_from_history_to_catalog_and_ignores_holdout_lines(
    spark, tmp_path
):
    catalog_values = [
        (1, 78, 0, 1, 20),
        (2, 74, 0, 1, 40),
        (3, 78, 0, 2, 6),
        (4, 74, 0, 2, 99),
        (5, 74, 0, 3, 8),
    ]
    order_lines = [
        (1, 1, 1, 10),
        (2, 2, 1, 5000),
        (3, 2, 2, 5000),
        (4, 1, 3, None),
        (5, 1, None, None),
    ]
    export = write_export(
        tmp_path,
        sales_order=make_records(
            "entity_id created_at", (1, "2024-06-30 23:59:59"), (2, "2024-07-01")
        ),
        sales_order_item=make_records(
            "item_id order_id product_id base_cost", *order_lines
        ),
        catalog_entity_value=values(PRODUCT_DECIMAL, "value_decimal", *catalog_values),
    )
    estimates_df = estimate_missing_line_cost(spark, export).select(
        "source_order_item_id", "estimated_cost"
    )
    assert dict(estimates_df.collect()) == pytest.approx({2: 10, 3: 3, 4: 2, 5: 10})


def test_scores_cancellation_risk_for_every_holdout_order(spark, folder):
    expected_sql = f"""
        select entity_id as source_order_id, (lower(trim(status)) = 'canceled') is true as is_canceled
        from sales_order
        where created_at >= '{TRAINING_END_DATE}'
    """
    scored_df = order_cancellation_risk(spark, folder).where("risk between 0 and 1")
    assert_matches_sql(scored_df.drop("risk"), expected_sql, folder)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.67)])
def test_cancellation_risk_meets_minimum_auc(spark, scale, least_area):
    scored_pdf = order_cancellation_risk(spark, sample_folder(scale)).toPandas()
    num_positives = scored_pdf.is_canceled.sum()
    num_negatives = (~scored_pdf.is_canceled).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.is_canceled].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= least_area


def test_cancellation_risk_has_no_target_leakage(spark, awkward, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    for order in tables["sales_order"]:
        if order["created_at"] and order["created_at"].date() >= TRAINING_END_DATE:
            order.update(status=None, updated_at=None)
    with_outcomes, without_outcomes = (
        dict(order_cancellation_risk(spark, export).drop("is_canceled").collect())
        for export in (awkward, write_export(tmp_path, **tables))
    )
    assert with_outcomes == pytest.approx(without_outcomes)


def test_cancellation_risk_distinguishes_customer_groups(spark, tmp_path):
    train_orders = [
        (order, order % 2, ["canceled", "complete"][order % 2], "2024-01-01")
        for order in range(200)
    ]
    holdout_orders = [
        (1000 + customer, customer, None, "2024-08-01") for customer in (0, 1)
    ]
    export = write_export(
        tmp_path,
        customer_entity=make_records("entity_id group_id", (0, 1), (1, 1 + 2**32)),
        sales_order=make_records(
            "entity_id customer_id status created_at", *train_orders, *holdout_orders
        ),
    )
    risks = dict(order_cancellation_risk(spark, export).drop("is_canceled").collect())
    assert risks[1000] > 0.9 and risks[1001] < 0.1


def test_single_month_of_demand_yields_flat_forecast(spark, small):
    (forecast,) = product_demand_forecast(spark, small).collect()
    assert (forecast.slope, forecast.forecast_units, str(forecast.forecast_month)) == (
        0.0,
        3.0,
        "2024-04-01",
    )
