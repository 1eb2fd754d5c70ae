import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from tillhouse.functions import flags, numbers, text, times


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def typed_literal(value, data_type="string"):
    return lit(value).cast(data_type)


@pytest.mark.parametrize(
    ("number", "stored_type", "expected"),
    [
        ("2.5", "int", 3),
        ("-2.5", "int", -3),
        ("2.4999", "int", 2),
        ("2147483647.5", "int", None),
        ("0.495", numbers.MONEY, Decimal("0.50")),
        ("-0.004", numbers.MONEY, Decimal("0.00")),
        ("9999999999.9949", numbers.MONEY, Decimal("9999999999.99")),
        ("9999999999.995", numbers.MONEY, None),
        (None, "int", None),
    ],
)
def test_round_and_cast_rounds_half_away_from_zero_and_nulls_overflow(
    spark, number, stored_type, expected
):
    assert (
        evaluate_expression(
            spark,
            numbers.round_and_cast(typed_literal(number, "decimal(20,4)"), stored_type),
        )
        == expected
    )


# The malformed totals are synthetic test data.
@pytest.mark.parametrize(
    ("total", "number", "well_formed", "canonical"),
    [
        ("127.6375", 127.6375, True, "127.6375"),
        (" -.5\n", -0.5, True, "-0.5000"),
        ("-1e2", -100.0, True, "-100.0000"),
        ("5.", 5.0, True, "5.0000"),
        ("-5abc", -5.0, False, "-5.0000"),
        ("1,200.00", 1.0, False, "1.0000"),
        ("n/a", 0.0, False, "0.0000"),
        ("", 0.0, False, "0.0000"),
        ("1e999999999999", math.inf, True, None),
        ("1e-999999999", 0.0, True, "0.0000"),
        ("1234567890123456.78905", 1234567890123456.8, True, "1234567890123456.7891"),
        ("0.00004" + "9" * 60, 0.00005, True, "0.0000"),
        (None, None, False, None),
    ],
)
def test_parses_validates_and_normalizes_string_totals(
    spark, total, number, well_formed, canonical
):
    parsers = (numbers.leading_number, numbers.is_number, numbers.canonical_amount_text)
    actual = evaluate_expression(
        spark, struct(*(parser(typed_literal(total)) for parser in parsers))
    )
    assert tuple(actual) == (number, well_formed, canonical)


def test_leading_number_normalizes_negative_zero(spark):
    assert (
        evaluate_expression(spark, numbers.leading_number(lit("-0.00")).cast("string"))
        == "0.0"
    )


@pytest.mark.parametrize(
    ("subtotal", "total", "verdict"),
    [
        (0, "0", "Valid"),
        (1, "n/a", "Valid"),
        (1, "-0.00", "Valid"),
        (1, "5e-1", "Valid"),
        (1, " -.5", "Invalid"),
        (1, None, "Invalid"),
        (-1, "1", "Invalid"),
        (None, "1", "Invalid"),
    ],
)
def test_financials_check(spark, subtotal, total, verdict):
    assert (
        evaluate_expression(
            spark,
            flags.financials_check(
                typed_literal(subtotal, numbers.MONEY), typed_literal(total)
            ),
        )
        == verdict
    )


@pytest.mark.parametrize(
    ("names", "greatest"),
    [
        (["amber", "Zinc", None], "Zinc"),
        (["MUG", "mug", "Mug"], "mug"),
        (["b", " z"], "b"),
        ([None], None),
    ],
)
def test_string_max_ignores_case_but_not_spaces(spark, names, greatest):
    df = spark.tvf.explode(typed_literal(names, "array<string>"))
    assert df.agg(text.max_ignoring_case(col("col"))).first()[0] == greatest


def test_timestamp_truncation_handles_session_time_zone_dst_gap(spread_spark):
    df = spread_spark.sql("select timestamp_ntz'2024-03-10 02:59:59.9' as moment")
    truncated = df.select(
        times.hour_of("moment"), times.day_of("moment"), times.month_of("moment")
    ).first()
    assert tuple(truncated) == (
        datetime(2024, 3, 10, 2),
        date(2024, 3, 10),
        date(2024, 3, 1),
    )
