"""Exact decimal percentages.

Spark's decimal division rounds its intermediate result before a final
rounding, and a double literal turns a decimal into a double; either can move
a half-cent boundary. These helpers compute ``100 * num / den`` in integer
hundredths of a percent, rounded half away from zero, entirely inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _cents(c: Column, scale: int) -> Column:
    return (c * F.lit(10 ** scale)).cast(_WIDE)


def exact_pct(num: Column, den: Column, out: str = "decimal(18,2)", scale: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero to two places.

    ``num`` and ``den`` are decimals with at most ``scale`` places (money or
    integer counts). Returns NULL when ``den`` is NULL or zero, or ``num`` is
    NULL. The result is cast to ``out``; with ANSI mode an overflow raises.
    """
    p = _cents(num, scale)
    r = F.nullif(_cents(den, scale), F.lit(0).cast(_WIDE))
    a = F.abs(p) * F.lit(20000) + F.abs(r)
    b = F.abs(r) * F.lit(2)
    hundredths = ((a - a % b) / b).cast(_WIDE)
    sign = F.when((p < 0) != (r < 0), F.lit(-1)).otherwise(F.lit(1))
    signed = hundredths * sign
    return (signed / F.lit(100)).cast(out)


def bounded_pct(num: Column, den: Column, bound: str = "999.99", out: str = "decimal(5,2)",
                what: str = "margin") -> Column:
    """:func:`exact_pct` that fails the job when the value lies beyond +-bound."""
    value = exact_pct(num, den, out="decimal(38,2)")
    limit = F.lit(bound).cast("decimal(38,2)")
    checked = F.when(F.abs(value) > limit,
                     F.raise_error(F.concat(F.lit(f"{what} out of range: "), value.cast("string"))))
    return F.coalesce(checked.cast("decimal(38,2)"), value).cast(out)
