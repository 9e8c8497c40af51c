"""Declared schemas of the sales fact table and the analytic base view."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.calendar import month_start

# The 21 declared columns of the sale extract, in table order, with their types.
SALE_COLUMNS: list[tuple[str, str]] = [
    ("sale_key", "bigint"),
    ("city_key", "bigint"),
    ("customer_key", "bigint"),
    ("bill_to_customer_key", "bigint"),
    ("stock_item_key", "bigint"),
    ("invoice_date_key", "date"),
    ("delivery_date_key", "date"),
    ("salesperson_key", "bigint"),
    ("invoice_id", "bigint"),
    ("description", "string"),
    ("package", "string"),
    ("quantity", "int"),
    ("unit_price", "decimal(18,2)"),
    ("tax_rate", "decimal(18,2)"),
    ("total_excluding_tax", "decimal(18,2)"),
    ("tax_amount", "decimal(18,2)"),
    ("profit", "decimal(18,2)"),
    ("total_including_tax", "decimal(18,2)"),
    ("total_dry_items", "int"),
    ("total_chiller_items", "int"),
    ("lineage_key", "bigint"),
]

SALE_COLUMN_NAMES = [name for name, _ in SALE_COLUMNS]



def spark_type(kind: str) -> T.DataType:
    """The Spark type for a type name as written in a column list."""
    simple = {"bigint": T.LongType(), "int": T.IntegerType(), "date": T.DateType(),
              "string": T.StringType(), "boolean": T.BooleanType(),
              "timestamp": T.TimestampType(), "double": T.DoubleType()}
    if kind in simple:
        return simple[kind]
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    raise ValueError(f"unknown type name {kind!r}")


SALE_SCHEMA = T.StructType(
    [T.StructField(name, spark_type(kind), True) for name, kind in SALE_COLUMNS])

# Partition column of every tier table: first day of the invoice month.
MONTH_COL = "MonthStart"

SALE_TIER_SCHEMA = T.StructType(
    list(SALE_SCHEMA.fields) + [T.StructField(MONTH_COL, T.DateType(), True)])

def as_tier_rows(df: DataFrame) -> DataFrame:
    """The sale columns in table order, then all others, with ``MonthStart`` derived from the invoice date."""
    others = [c for c in df.columns if c not in SALE_COLUMN_NAMES and c != MONTH_COL]
    return df.select(*[F.col(f"`{c}`") for c in [*SALE_COLUMN_NAMES, *others]],
                     month_start("invoice_date_key").alias(MONTH_COL))


# Base-view name for each fact column it exposes, in view order.
BASE_VIEW_COLUMNS: list[tuple[str, str]] = [
    ("sale_key", "SaleKey"),
    ("city_key", "CityKey"),
    ("customer_key", "CustomerKey"),
    ("stock_item_key", "StockItemKey"),
    ("invoice_date_key", "InvoiceDateKey"),
    ("delivery_date_key", "DeliveryDateKey"),
    ("salesperson_key", "SalespersonKey"),
    ("quantity", "Quantity"),
    ("total_excluding_tax", "TotalExcludingTax"),
    ("profit", "Profit"),
    ("total_chiller_items", "TotalChillerItems"),
    ("total_dry_items", "TotalDryItems"),
]

# Dimension keys that must be present on every promoted row, in gate order.
GATE_KEYS = ["customer_key", "stock_item_key", "salesperson_key", "city_key"]
