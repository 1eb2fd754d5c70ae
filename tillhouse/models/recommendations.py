"""Top-k product recommendations per customer, from association rules over consecutive purchases.

A product's score for a customer is its share of all purchases plus the confidence of every rule that
leads to it from a product the customer owns. Rules come from consecutive purchases, so mining them is
linear in the size of the history, and no step cross joins customers with products.

A best seller has a rule to nearly every product, too many to apply for each of its buyers. Rules are therefore
applied strongest first, up to a depth limit, and the confidence beyond that depth bounds any product's remaining gain.
If that bound keeps every unscored product out of a customer's top k, the weaker rules are looked up only for the few
remaining candidates. Other customers are rescored at a greater depth. The result is the exact top k over all rules.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    nth_value,
    rint,
    row_number,
    sequence,
    when,
)

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import is_before
from tillhouse.models import TRAINING_END_DATE
from tillhouse.operators.joins import semi_join_ids, lookup
from tillhouse.operators.ordering import SlicedWindow, add_row_numbers
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.operators.tables import count_by, project, union_all
from tillhouse.reports.measures import join_order_columns
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Shop, Source, open_shop

INITIAL_DEPTH = 32
DEPTH_GROWTH_FACTOR = 8
# Subtracted from every product pair's co-occurrence count, because a single co-occurrence is nearly always noise.
DISCOUNT = 0.99
# Floating-point tolerance: scores closer than this may be ties that were summed in a different order.
ROUNDING_MARGIN = 1e-9
# Pseudo-count of neighbours per product, so that a rare product's few co-occurrences do not produce strong rules.
SMOOTHING = 10
# Purchases scored per task, and the maximum number of skewed customers that are split across tasks.
PURCHASES_PER_TASK = 25_000
SPLIT_CUSTOMERS = 1024

# Disable broadcast joins: these tables take a few bytes per row on disk but fan out by the depth once read, so a side
# that looks small enough to broadcast may not fit on a single machine.
_lookup = partial(lookup, broadcast=False)


def get_first_purchases(shop: Shop, training_ends: date) -> DataFrame:
    """Return each known customer's first purchase of each catalogue product, among orders before ``training_ends``."""
    orders = shop.raw("sales_order").filter(
        is_before("created_at", training_ends) & isnotnull("customer_id")
    )
    orders = semi_join_ids(
        orders, shop.ids("customer_entity"), "customer_id", spread_by="entity_id"
    )
    lines = shop.raw("sales_order_item").filter(
        "parent_item_id is null and product_id is not null"
    )
    purchases = join_order_columns(
        lines, orders, "inner", customer_id="customer_id", created_at="created_at"
    )
    product_ids = shop.ids("catalog_product_entity")
    valid_purchases = semi_join_ids(
        purchases, product_ids, "product_id", spread_by="item_id", keys_like=lines
    )
    return valid_purchases.groupBy("customer_id", "product_id").agg(
        F.min("created_at").alias("bought_at"), F.min("item_id").alias("line_id")
    )


def recommend(
    purchases: DataFrame, offers: int, depth: int = INITIAL_DEPTH
) -> DataFrame:
    """Return the top ``offers`` products that each customer in :func:`get_first_purchases` has not bought yet.

    The initial ``depth`` affects only performance.
    """
    history = materialize(
        _with_purchase_sequence(materialize(purchases, "purchases")), "history"
    )
    buyer_counts = count_by(history, "product_id", name="buyers")
    popularity = add_row_numbers(
        buyer_counts, [desc("buyers"), "product_id"], "popular_rank"
    )
    popularity = popularity.withColumn(
        "share", safe_divide("buyers", lit(history.count()))
    )
    rules = materialize(_learn_association_rules(history, popularity), "rules")

    final_scores, depth = [], max(depth, offers)
    while not final_scores or not history.isEmpty():
        rule_bounds = rules.filter(col("strength_rank") == depth + 1).selectExpr(
            "product_id", "confidence as left"
        )
        residuals = _lookup(
            history,
            rule_bounds,
            "product_id",
            "inner",
            spread_by="customer_id",
            unique=True,
        )
        residuals = materialize(
            residuals.select("customer_id", "product_id", "left"), "unfinished"
        )
        scores = _prune_by_upper_bound(
            _compute_partial_scores(history, rules, popularity, residuals, depth),
            offers,
        )
        candidates = _select_candidates(
            materialize(scores, "scores"), residuals, offers
        )
        final_scores.append(
            _add_remaining_scores(
                candidates.filter("is_settled"), residuals, rules, depth
            )
        )
        pending_customers = (
            candidates.filter("not is_settled").select("customer_id").distinct()
        )
        history = _lookup(
            history,
            pending_customers,
            "customer_id",
            "left_semi",
            spread_by="product_id",
            unique=True,
        )
        history = materialize(history, "history")
        depth *= DEPTH_GROWTH_FACTOR

    # Round away differences caused by floating-point summation order, so ties break deterministically.
    top_k = _top_k_per_customer(
        union_all(final_scores).withColumn("score", rint(col("score") * 1e12) / 1e12),
        offers,
    )
    return project(
        top_k,
        source_customer_id="customer_id",
        offer_rank="offer_rank",
        source_product_id="product_id",
        score="score",
    )


def _top_k_per_customer(scores: DataFrame, offers: int) -> DataFrame:
    """Return each customer's top ``offers`` rows. Spark applies the limit per task before the shuffle, so skew is safe."""
    window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return scores.withColumn("offer_rank", row_number().over(window)).filter(
        col("offer_rank") <= offers
    )


def _compute_partial_scores(
    history: DataFrame,
    rules: DataFrame,
    popularity: DataFrame,
    residuals: DataFrame,
    depth: int,
) -> DataFrame:
    """Compute a partial ``score`` for unpurchased products that are popular or suggested by a rule within ``depth``.

    ``popular_share`` is set for the popular products and is an upper bound on the share of any product without a row.
    Both columns are null for owned products, which only carry ``left``, the highest rule confidence beyond ``depth``.
    """
    top_rules = rules.filter(col("strength_rank") <= depth)
    rule_matches = _lookup(
        history, top_rules, "product_id", "inner", spread_by="customer_id"
    )
    popular = _get_popular_candidates(history, popularity, depth).withColumn(
        "popular_share", col("share")
    )
    score_inputs = (
        rule_matches.selectExpr(
            "customer_id", "suggested_id as product_id", "share", "confidence"
        )
        .unionByName(popular, allowMissingColumns=True)
        .unionByName(
            history.selectExpr("customer_id", "product_id", "true as is_owned"),
            allowMissingColumns=True,
        )
        .unionByName(residuals, allowMissingColumns=True)
    )
    is_new = count("is_owned") == 0
    return (
        _repartition_with_salt(score_inputs, history, depth)
        .groupBy("customer_id", "part", "product_id")
        .agg(
            when(
                is_new, F.max("share") + coalesce(F.sum("confidence"), lit(0.0))
            ).alias("score"),
            when(is_new, F.max("popular_share")).alias("popular_share"),
            F.sum("left").alias("left"),
        )
    )


def _repartition_with_salt(
    score_inputs: DataFrame, history: DataFrame, depth: int
) -> DataFrame:
    """Repartition by customer and a salt, ``part``: the product id for customers with long histories, otherwise null."""
    purchase_count = history.count()
    skew_threshold = max(purchase_count // SPLIT_CUSTOMERS, PURCHASES_PER_TASK // depth)
    skewed_customers = [
        row.customer_id
        for row in history.filter(col("place") == skew_threshold + 1).collect()
    ]
    salted = score_inputs.withColumn(
        "part", when(col("customer_id").isin(skewed_customers), col("product_id"))
    )
    num_partitions = max(
        get_shuffle_partitions(history.sparkSession),
        purchase_count // PURCHASES_PER_TASK,
    )
    return salted.repartition(num_partitions, "customer_id", "part")


def _prune_by_upper_bound(scores: DataFrame, offers: int) -> DataFrame:
    """Drop products that cannot reach the top ``offers`` with the remaining rules, without another shuffle.

    The popular candidate with the lowest share is kept, as it bounds the unscored products. So is any product
    that is alone in its ``part``.
    """
    window = Window.partitionBy("customer_id", "part").orderBy(desc("score"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kth_score = nth_value("score", max(offers, 1))
    bounds = {
        "bar": kth_score,
        "gain": F.sum("left"),
        "unseen_share": F.min("popular_share"),
    }
    with_bounds = scores.withColumns(
        {name: bound.over(window) for name, bound in bounds.items()}
    )
    upper_bound = col("score") + coalesce("gain", lit(0.0)) + 2 * ROUNDING_MARGIN
    candidates = with_bounds.filter(
        (upper_bound >= coalesce("bar", lit(0.0)))
        | (col("popular_share") == col("unseen_share"))
    )
    return candidates.select("customer_id", "product_id", "score", "popular_share")


def _select_candidates(
    scores: DataFrame, residuals: DataFrame, offers: int
) -> DataFrame:
    """Return scored products that could reach the top ``offers``, with ``is_settled`` true if no unscored one could."""
    cutoffs = (
        _top_k_per_customer(scores, offers)
        .filter(col("offer_rank") == offers)
        .selectExpr("customer_id", "score as bar")
    )
    bound_inputs = cutoffs.unionByName(scores, allowMissingColumns=True).unionByName(
        residuals, allowMissingColumns=True
    )
    bounds = bound_inputs.groupBy("customer_id").agg(
        coalesce(F.max("bar"), lit(0.0)).alias("bar"),
        F.min("popular_share").alias("unseen_share"),
        F.sum("left").alias("left"),
    )
    max_gain = coalesce("left", lit(0.0)) + ROUNDING_MARGIN
    with_bounds = _lookup(
        scores,
        materialize(bounds, "bounds"),
        "customer_id",
        spread_by="product_id",
        unique=True,
    )
    is_settled = isnull("left") | (col("unseen_share") + max_gain < col("bar"))
    candidates = with_bounds.filter(
        col("score") + when(is_settled, max_gain).otherwise(0) >= col("bar")
    )
    return materialize(
        candidates.select(
            "customer_id", "product_id", "score", is_settled.alias("is_settled")
        ),
        "best",
    )


def _add_remaining_scores(
    candidates: DataFrame, residuals: DataFrame, rules: DataFrame, depth: int
) -> DataFrame:
    """Add the confidence of matching rules ranked beyond ``depth`` to each candidate's score."""
    candidate_keys = project(
        candidates, customer_id="customer_id", suggested_id="product_id"
    )
    pairs = _lookup(
        candidate_keys, residuals, "customer_id", "inner", spread_by="suggested_id"
    )
    weak_rules = rules.filter(col("strength_rank") > depth)
    # The same pair of best sellers is looked up for many customers, so the pair can be a hot join key.
    pairs, weak_rules = (
        df.withColumn("pair", concat_ws(" ", "product_id", "suggested_id"))
        for df in (pairs, weak_rules)
    )
    pairs, weak_rules = pairs.select("pair", "customer_id"), weak_rules.select(
        "pair", "suggested_id", "confidence"
    )
    rule_matches = _lookup(
        pairs, weak_rules, "pair", "inner", spread_by="customer_id", unique=True
    )
    gains = project(
        rule_matches,
        customer_id="customer_id",
        product_id="suggested_id",
        score="confidence",
    )
    scores = candidates.drop("is_settled").unionByName(gains)
    return scores.groupBy("customer_id", "product_id").agg(
        F.sum("score").alias("score")
    )


def _with_purchase_sequence(purchases: DataFrame) -> DataFrame:
    """Return each purchase with its per-customer sequence number (``place``) and the previously purchased product."""
    window = SlicedWindow(["customer_id"], ["bought_at", "line_id"])
    history = window.previous(window.slice(purchases), ["product_id"], "before")
    history = window.running_totals(history, {"place": lit(1)})
    return history.selectExpr(
        "customer_id", "product_id", "place", "before.product_id as previous_id"
    )


def _learn_association_rules(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """Mine rules from how often ``suggested_id`` is purchased immediately before or after ``product_id``."""
    transitions = history.filter("previous_id is not null")
    neighbours = project(
        transitions, product_id="previous_id", suggested_id="product_id"
    ).unionByName(
        project(transitions, product_id="product_id", suggested_id="previous_id")
    )
    pair_counts = materialize(
        count_by(neighbours, "product_id", "suggested_id", name="meetings"), "pairs"
    )
    window = SlicedWindow(["product_id"], ["weakness", "suggested_id"])
    ranked = window.slice(pair_counts.withColumn("weakness", -col("meetings")))
    ranked = window.running_totals(ranked, {"strength_rank": lit(1)})
    buyer_counts = popularity.select("product_id", "buyers")
    rules = _lookup(
        ranked,
        buyer_counts,
        "product_id",
        spread_by="suggested_id",
        unique=True,
        keys_like=pair_counts,
    )
    confidence = (col("meetings") - DISCOUNT) / (2 * col("buyers") + SMOOTHING)
    rules = rules.select(
        "product_id", "suggested_id", "strength_rank", confidence.alias("confidence")
    )
    shares = project(popularity, suggested_id="product_id", share="share")
    return _lookup(
        rules,
        shares,
        "suggested_id",
        spread_by="product_id",
        unique=True,
        keys_like=pair_counts,
    )


def _get_popular_candidates(
    history: DataFrame, popularity: DataFrame, depth: int
) -> DataFrame:
    """Return the ``depth + n`` most popular products for a customer who owns ``n``, so at least ``depth`` are new."""
    # The first purchase generates ranks 1 to depth + 1, and each later purchase adds the next rank.
    last_rank = col("place") + depth
    ranks = sequence(when(col("place") == 1, 1).otherwise(last_rank), last_rank)
    customer_ranks = history.select("customer_id", explode(ranks).alias("popular_rank"))
    popular = _lookup(
        customer_ranks,
        popularity,
        "popular_rank",
        "inner",
        spread_by="customer_id",
        unique=True,
    )
    return popular.select("customer_id", "product_id", "share")


def product_recommendations(
    spark: SparkSession,
    source: Source,
    training_ends: date = TRAINING_END_DATE,
    offers: int = 10,
) -> DataFrame:
    """Return ranked, not yet purchased products for every customer with a purchase before ``training_ends``."""
    return recommend(
        get_first_purchases(open_shop(spark, source), training_ends), offers
    )
