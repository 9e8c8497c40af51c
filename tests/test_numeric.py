from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.functions.numeric import bounded_pct, exact_pct


def pct(spark, p, r, fn=exact_pct):
    df = spark.createDataFrame([(Decimal(p) if p is not None else None, Decimal(r) if r is not None else None)],
                               "p decimal(38,2), r decimal(38,2)")
    return df.select(fn(F.col("p"), F.col("r")).alias("x")).first()["x"]


@pytest.mark.parametrize("p, r, expected", [
    ("1234499.99", "10000000.00", "12.34"),   # a double rounding would give 12.35
    ("24.69", "200.00", "12.35"),              # exactly half: away from zero
    ("-24.69", "200.00", "-12.35"),            # negative half: away from zero
    ("24.69", "-200.00", "-12.35"),
    ("-10.00", "50.00", "-20.00"),
    ("75.00", "200.00", "37.50"),
    ("1.00", "3.00", "33.33"),
    ("2.00", "3.00", "66.67"),
    ("0.00", "5.00", "0.00"),
])
def test_exact_pct_rounds_half_away_from_zero(spark, p, r, expected):
    assert pct(spark, p, r) == Decimal(expected)


@pytest.mark.parametrize("p, r", [("5.00", "0.00"), ("0.00", "0.00"), (None, "5.00"), ("5.00", None)])
def test_exact_pct_null_without_a_denominator(spark, p, r):
    assert pct(spark, p, r) is None


def test_bounded_pct_fails_beyond_range(spark):
    with pytest.raises(Exception, match="out of range"):
        pct(spark, "10.00", "1.00", bounded_pct)


def test_bounded_pct_keeps_values_inside_the_range(spark):
    assert pct(spark, "9.99", "1.00", bounded_pct) == Decimal("999.00")
    assert pct(spark, "-9.99", "1.00", bounded_pct) == Decimal("-999.00")
    assert pct(spark, "99999.49", "10000.00", bounded_pct) == Decimal("999.99")
