"""String comparison and length checks that match the source database's semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, nullif, struct, trim, when


def equals_ignoring_case(text: Column, value: str) -> Column:
    """Return whether a string equals ``value``, ignoring case. Spaces and accents are significant."""
    return lower(text) == value.lower()


def max_ignoring_case(text: Column) -> Column:
    """Return the case-insensitive maximum of non-null strings, preserving case: ``Zinc`` sorts after ``amber``.

    Ties are broken by a case-sensitive comparison, so the result does not depend on row order.
    """
    sort_key = struct(lower(text).alias("folded"), text.alias("written"))
    return F.max(when(text.isNotNull(), sort_key))["written"]


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a user-entered code or place name, returning null if it is blank."""
    return nullif(lower(trim(text)), lit(""))


def is_longer_than(column: str, max_length: int) -> Column:
    """Return whether a string exceeds ``max_length`` code points, short-circuiting on its byte length."""
    return expr(
        f"octet_length({column}) > {max_length} and length({column}) > {max_length}"
    )
