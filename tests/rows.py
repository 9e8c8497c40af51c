"""Small hand-built sale tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salescope.schema import SALE_SCHEMA

DEFAULTS = {
    "sale_key": None, "city_key": 1, "customer_key": 1, "bill_to_customer_key": 1, "stock_item_key": 1,
    "invoice_date_key": None, "delivery_date_key": None, "salesperson_key": 1, "invoice_id": 1,
    "description": "item", "package": "Each", "quantity": 1, "unit_price": Decimal("1.00"),
    "tax_rate": Decimal("15.00"), "total_excluding_tax": Decimal("0.00"), "tax_amount": Decimal("0.00"),
    "profit": Decimal("0.00"), "total_including_tax": Decimal("0.00"), "total_dry_items": 1,
    "total_chiller_items": 0, "lineage_key": 1,
}


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def sale_rows(spark, rows: list[dict]):
    """A sale DataFrame with the declared schema; unspecified columns take defaults."""
    out = []
    for r in rows:
        full = {**DEFAULTS, **r}
        for k in ("invoice_date_key", "delivery_date_key"):
            if isinstance(full[k], str):
                full[k] = d(full[k])
        for k in ("unit_price", "tax_rate", "total_excluding_tax", "tax_amount", "profit", "total_including_tax"):
            if not isinstance(full[k], Decimal) and full[k] is not None:
                full[k] = Decimal(str(full[k])).quantize(Decimal("0.01"))
        out.append(tuple(full[f.name] for f in SALE_SCHEMA.fields))
    return spark.createDataFrame(out, SALE_SCHEMA)


# The six-row sale table of the design notes: a tie, a rank gap, half-up
# rounding, a loss and zero revenue.
MINI = [
    {"sale_key": 1, "salesperson_key": 1, "invoice_date_key": "2020-01-10", "total_excluding_tax": "100.00", "profit": "50.00"},
    {"sale_key": 2, "salesperson_key": 1, "invoice_date_key": "2020-02-10", "total_excluding_tax": "100.00", "profit": "25.00"},
    {"sale_key": 3, "salesperson_key": 2, "invoice_date_key": "2020-02-15", "total_excluding_tax": "200.00", "profit": "24.69"},
    {"sale_key": 4, "salesperson_key": 3, "invoice_date_key": "2020-03-01", "total_excluding_tax": "50.00", "profit": "-10.00"},
    {"sale_key": 5, "salesperson_key": 4, "invoice_date_key": "2020-03-02", "total_excluding_tax": "0.00", "profit": "5.00"},
    {"sale_key": 6, "salesperson_key": 1, "invoice_date_key": "2019-12-31", "total_excluding_tax": "10.00", "profit": "1.00"},
]


def mini(spark, keys=None, **changes):
    """``MINI`` restricted to ``keys`` with per-key changes: ``mini(spark, [1, 2], k2={"quantity": 3})``."""
    rows = []
    for r in MINI:
        if keys is None or r["sale_key"] in keys:
            rows.append({**r, **changes.get(f"k{r['sale_key']}", {})})
    return sale_rows(spark, rows)
