"""Derived flags and classifications that the warehouse stores alongside the source columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillhouse.functions.numbers import leading_number

# Labels that reports filter on: account type, order amount validity and cost availability.
MASTER = "Master"
SUBACCOUNT = "Subaccount"
STANDALONE = "Standalone"
VALID, INVALID = "Valid", "Invalid"
YES, NO = "Yes", "No"


def account_type(has_master: Column, has_subaccounts: Column) -> Column:
    """Classify a customer in the account hierarchy. One with both a master and subaccounts is a subaccount."""
    return (
        when(has_master, SUBACCOUNT).when(has_subaccounts, MASTER).otherwise(STANDALONE)
    )


def has_valid_amounts(subtotal: Column, grand_total: Column) -> Column:
    """Return whether the subtotal and the string grand total are both non-null and non-negative. Never null."""
    # Only the few totals that contain a minus sign need to be parsed.
    total_is_negative = grand_total.contains("-") & (leading_number(grand_total) < 0)
    return coalesce((subtotal >= 0) & ~total_is_negative, lit(False))


def financials_check(subtotal: Column, grand_total: Column) -> Column:
    return when(has_valid_amounts(subtotal, grand_total), VALID).otherwise(INVALID)


def has_cost_data(unit_cost: Column) -> Column:
    """Flag whether an order line has a recorded cost. A cost of zero counts as recorded."""
    return when(unit_cost.isNotNull(), YES).otherwise(NO)
