"""Fragments of DuckDB SQL shared by the expected-result queries that tests compare with."""

from __future__ import annotations


def pct_sql(num: str, den: str, out: str = "DECIMAL(18,2)") -> str:
    """DuckDB expression for ``100 * num / den`` rounded half away from zero.

    Works in integer hundredths of a percent so no floating point is involved.
    """
    p = f"CAST(({num}) * 100 AS HUGEINT)"
    r = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"CAST(CAST(sign({p}) * sign(NULLIF({r}, 0)) * "
            f"((abs({p}) * 20000 + abs(NULLIF({r}, 0))) // (2 * abs(NULLIF({r}, 0)))) "
            f"AS DECIMAL(38,2)) * 0.01 AS {out})")


def clean_sql(col: str) -> str:
    """DuckDB expression trimming edge white space (Unicode too); blank -> NULL."""
    return (f"NULLIF(regexp_replace({col}, "
            r"'^[\s\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}]+|"
            r"[\s\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}]+$', "
            f"'', 'g'), '')")
