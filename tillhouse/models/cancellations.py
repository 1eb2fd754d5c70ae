"""Predict order cancellation risk from features available at checkout."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log

from tillhouse.functions.text import normalize_text
from tillhouse.functions.times import is_before
from tillhouse.models import TRAINING_END_DATE
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import count_by, project
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Source, open_shop

CANCELED = "canceled"
# Pseudo-count of orders used to smooth each group's cancellation rate towards the shop-wide rate.
PRIOR_ORDERS = 50

# Numeric features are log-transformed and bucketed in steps of 0.5, with null and negative values
# treated as zero. Categorical features are small integer codes, listed with their cardinality.
_NUMERIC_FEATURES = {
    name: f"floor(2 * log1p(greatest(double({amount}), 0))) / 2"
    for name, amount in {
        "value": "subtotal",
        "quantity": "total_qty_ordered",
        "discount": "-discount_amount",
    }.items()
}
_CATEGORICAL_FEATURES = {
    "is_guest": ("int(customer_id is null)", 2),
    "has_coupon": ("int((trim(coupon_code) != '') is true)", 2),
    "pays_shipping": ("int(shipping_amount > 0)", 2),
    "time_of_day": ("hour(created_at) div 6", 4),
}
FEATURE_EXPRESSIONS = {
    **_NUMERIC_FEATURES,
    **{name: expression for name, (expression, _) in _CATEGORICAL_FEATURES.items()},
}
_ONE_HOT_FEATURES = [
    f"if({name} = {value}, 1d, 0d)"
    for name, (_, cardinality) in _CATEGORICAL_FEATURES.items()
    for value in range(cardinality)
]
_MODEL_INPUTS = [*_NUMERIC_FEATURES, *_ONE_HOT_FEATURES, "coalesce(group_effect, 0d)"]


def order_cancellation_risk(
    spark: SparkSession, source: Source, training_ends: date = TRAINING_END_DATE
) -> DataFrame:
    """Fit a logistic regression on the orders before ``training_ends``, and score all later ones.

    The actual outcome is returned alongside the predicted risk, so that the model can be evaluated.
    """
    shop = open_shop(spark, source)
    orders = shop.live("sales_order").withColumn(
        "is_canceled", normalize_text(col("status")).eqNullSafe(CANCELED)
    )
    customer_groups = project(
        shop.live("customer_entity"), customer_id="entity_id", group_id="group_id"
    )
    is_train = is_before("created_at", training_ends)
    features = {
        name: expr(expression) for name, expression in FEATURE_EXPRESSIONS.items()
    }
    train_orders, test_orders = (
        lookup(
            orders.filter(in_split),
            customer_groups,
            "customer_id",
            spread_by="entity_id",
            unique=True,
        ).withColumns(features)
        for in_split in (is_train, ~is_train)
    )
    # Aggregate orders with the same features and label into one weighted example, so the orders are scanned once
    # and the cost per iteration does not grow with the order count.
    examples = count_by(
        train_orders,
        *FEATURE_EXPRESSIONS,
        "group_id",
        col("is_canceled").cast("double").alias("label"),
    )
    examples = materialize(examples, "examples")
    group_effects = materialize(compute_group_effects(examples), "groups")
    risk_sql = fit_risk_model(lookup(examples, group_effects, "group_id", unique=True))
    test_features = lookup(
        test_orders, group_effects, "group_id", spread_by="entity_id", unique=True
    )
    return project(
        test_features,
        source_order_id="entity_id",
        is_canceled="is_canceled",
        risk=expr(risk_sql),
    )


def compute_group_effects(examples: DataFrame) -> DataFrame:
    """Target-encode any number of customer groups as their smoothed cancellation log odds minus the shop's."""
    canceled_count = F.sum(col("label") * col("row_count"))
    order_count = F.sum("row_count")
    base_rate = examples.agg((canceled_count + 1) / (order_count + 2)).first()[0] or 0.5
    odds = (canceled_count + PRIOR_ORDERS * base_rate) / (
        order_count - canceled_count + PRIOR_ORDERS * (1 - base_rate)
    )
    return examples.groupBy("group_id").agg(
        log(odds * (1 - base_rate) / base_rate).alias("group_effect")
    )


def fit_risk_model(examples: DataFrame) -> str:
    """Fit the model and return it as an SQL expression over ``group_effect`` and the :data:`FEATURE_EXPRESSIONS` columns."""
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        # With a single class or no training data, fall back to a constant prediction.
        return f"{max_label or 0}d"
    features = array_to_vector(expr(f"array({', '.join(_MODEL_INPUTS)})"))
    regression = LogisticRegression(
        weightCol="row_count", regParam=1e-3, maxIter=50, tol=1e-4
    )
    model = regression.fit(examples.withColumn("features", features))
    terms = [
        f"{weight}d * {feature}"
        for weight, feature in zip(model.coefficients.toArray(), _MODEL_INPUTS)
    ]
    return f"1 / (1 + exp(-({model.intercept}d + {' + '.join(terms)})))"
