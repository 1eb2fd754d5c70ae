"""Conversions between the source's high-precision or string-encoded numbers and the warehouse's types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, try_divide, when

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(38,2)"

# A decimal number with optional sign, point and exponent: 5, -5., +5.2, .5, 5e-3.
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def round_and_cast(number: Column, target_type: str) -> Column:
    """Round half away from zero and cast to ``int`` or a decimal type, returning null on overflow."""
    # A cast to a decimal rounds, but a cast to an integer would truncate.
    return (F.round(number) if target_type == "int" else number).try_cast(target_type)


def _extract_numeric_prefix(text: Column) -> Column:
    return regexp_extract(text, rf"^\s*({_NUMBER_PATTERN})", 1)


def leading_number(text: Column) -> Column:
    """Parse a string's numeric prefix as a double: ``-5abc`` gives -5, ``n/a`` gives 0 and null stays null."""
    # Adding zero normalizes -0.0 to 0.0.
    number = _extract_numeric_prefix(text).try_cast("double") + 0.0
    return when(text.isNotNull(), coalesce(number, lit(0.0)))


def is_number(text: Column) -> Column:
    """Return whether a string is a single number, ignoring surrounding whitespace. False for null."""
    return coalesce(text.rlike(rf"^\s*{_NUMBER_PATTERN}\s*\z"), lit(False))


def format_amount(number: Column) -> Column:
    """Format a number like the source's totals, e.g. ``-0.5000``. Null if it exceeds 16 integer digits."""
    return number.try_cast("decimal(20,4)").cast("string")


def canonical_amount_text(text: Column) -> Column:
    """Normalize a string's numeric prefix with :func:`format_amount`, without floating-point precision loss."""
    # Handle extreme exponents using the double value, as decimal arithmetic would expand them in full.
    magnitude = F.abs(leading_number(text))
    return format_amount(
        when(magnitude < 1e-5, "0").when(
            magnitude < 1e17, _extract_numeric_prefix(text)
        )
    )


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def or_zero(name: str) -> Column:
    """Replace nulls in the named column with 0, e.g. after an outer join."""
    return coalesce(name, lit(0)).alias(name)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
