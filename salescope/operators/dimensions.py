"""Star-schema dimensions: one current, cleaned row per key, and a calendar.

Each extract may hold several versions of a key (``valid_from`` ascending)
and exact repeated rows. The current version is picked with ``max_by`` in a
hash aggregate (map-side partial aggregation, no sort), then labels are
trimmed, Unicode spaces included, and blanks become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.calendar import month_start
from salescope.functions.joins import bounded_broadcast
from salescope.functions.sqltext import clean_sql
from salescope.functions.text import clean_text
from salescope.sources.inputs import read_input


def current_rows(df: DataFrame, key: str, version_col: str = "valid_from") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``.

    Rows equal in key and version are copies, so taking each column from the
    newest version separately yields one consistent row, and lets Spark prune
    the columns a caller does not use right down to the scan.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.max_by(c, version_col).alias(c) for c in others])


def clean_city_dim(city: DataFrame) -> DataFrame:
    """Current cleaned row per city key: name, state, country, territory and population."""
    cur = current_rows(city, "city_key")
    return cur.select(
        F.col("city_key").alias("CityKey"),
        clean_text("city").alias("City"),
        clean_text("state_province").alias("State"),
        clean_text("country").alias("Country"),
        clean_text("sales_territory").alias("Territory"),
        F.col("latest_recorded_population").alias("Population"))


def clean_customer_dim(customer: DataFrame) -> DataFrame:
    """Current cleaned row per customer key; key 0 (cash sales) is an ordinary customer."""
    cur = current_rows(customer, "customer_key")
    return cur.select(
        F.col("customer_key").alias("CustomerKey"),
        clean_text("customer").alias("Customer"),
        clean_text("bill_to_customer").alias("BillToCustomer"),
        clean_text("category").alias("Category"),
        clean_text("buying_group").alias("BuyingGroup"),
        clean_text("primary_contact").alias("PrimaryContact"),
        clean_text("postal_code").alias("PostalCode"))


def clean_stock_item_dim(stock_item: DataFrame) -> DataFrame:
    """Current cleaned row per stock item key, with that version's unit price."""
    cur = current_rows(stock_item, "stock_item_key")
    return cur.select(
        F.col("stock_item_key").alias("StockItemKey"),
        clean_text("stock_item").alias("StockItem"),
        clean_text("color").alias("Color"),
        clean_text("brand").alias("Brand"),
        clean_text("size").alias("Size"),
        clean_text("selling_package").alias("SellingPackage"),
        F.col("unit_price").alias("UnitPrice"),
        F.col("is_chiller_stock").alias("IsChillerStock"))


def clean_employee_dim(employee: DataFrame) -> DataFrame:
    """Employees with manager links; sign-in emails are also lower-cased."""
    cur = current_rows(employee, "employee_key")
    return cur.select(
        F.col("employee_key").alias("EmployeeKey"),
        clean_text("employee").alias("Employee"),
        clean_text("preferred_name").alias("PreferredName"),
        F.col("is_salesperson").alias("IsSalesperson"),
        F.col("manager_key").alias("ManagerKey"),
        F.lower(clean_text("email")).alias("Email"))


def clean_sales_targets(target: DataFrame) -> DataFrame:
    """One target per salesperson and month; repeats collapse, NULL targets drop."""
    return (target.where(F.col("target_revenue").isNotNull())
            .groupBy(F.col("salesperson_key").alias("SalespersonKey"),
                     F.col("month_start").alias("MonthStart"))
            .agg(F.max("target_revenue").alias("TargetRevenue")))


def date_dimension(sale: DataFrame, date_col: str = "invoice_date_key") -> DataFrame:
    """Every date from 1 January of the first sales year to 31 December of the last."""
    bounds = sale.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
        F.expr("interval 1 day"))).alias("Date"))
    return days.select("Date", F.year("Date").alias("Year"), F.quarter("Date").alias("Quarter"),
                       F.month("Date").alias("Month"), month_start("Date").alias("MonthStart"))


def with_territory(sale: DataFrame, city_dim: DataFrame, city_raw: DataFrame | None = None) -> DataFrame:
    """Add the cleaned ``Territory`` of each row's city (NULL when unmatched)."""
    lookup = bounded_broadcast(city_dim.select(F.col("CityKey").alias("__ck"), "Territory"), city_raw)
    return sale.join(lookup, sale["city_key"] == lookup["__ck"], "left").drop("__ck")


DATE_ROLES = {"invoice": "invoice_date_key", "delivery": "delivery_date_key"}


def sales_with_dimensions(sale: DataFrame, city_dim: DataFrame, customer_dim: DataFrame,
                          stock_dim: DataFrame, employee_dim: DataFrame,
                          proofs: dict[str, DataFrame] | None = None, date_role: str = "invoice") -> DataFrame:
    """Each sale line with city, customer, product, salesperson and calendar attributes.

    Left joins keep every fact row. Small dimensions are broadcast after a
    size check; a large one (the customer dimension grows with the business)
    is shuffle-joined, and adaptive execution splits the hot cash-sale key.
    ``date_role`` picks the date behind the calendar columns: the invoice
    date (default) or the delivery date.
    """
    if date_role not in DATE_ROLES:
        raise ValueError(f"date_role must be one of {sorted(DATE_ROLES)}, not {date_role!r}")
    proofs = proofs or {}
    city = bounded_broadcast(city_dim.select(F.col("CityKey").alias("__c"), "Territory", "State", "City"),
                             proofs.get("city"))
    cust = bounded_broadcast(customer_dim.select(F.col("CustomerKey").alias("__u"), "Customer", "BuyingGroup"),
                             proofs.get("customer"))
    item = bounded_broadcast(stock_dim.select(F.col("StockItemKey").alias("__i"), "StockItem"),
                             proofs.get("stock_item"))
    emp = bounded_broadcast(employee_dim.select(F.col("EmployeeKey").alias("__e"), F.col("Employee").alias("Salesperson")),
                            proofs.get("employee"))
    out = (sale.join(city, sale["city_key"] == city["__c"], "left")
           .join(cust, sale["customer_key"] == cust["__u"], "left")
           .join(item, sale["stock_item_key"] == item["__i"], "left")
           .join(emp, sale["salesperson_key"] == emp["__e"], "left"))
    d = F.col(DATE_ROLES[date_role])
    return out.select(
        F.col("sale_key").alias("SaleKey"), month_start(d).alias("MonthStart"),
        F.year(d).alias("Year"), F.quarter(d).alias("Quarter"),
        "Territory", "State", "City", "Customer", "BuyingGroup", "StockItem", "Salesperson",
        F.col("total_excluding_tax").alias("Revenue"), F.col("profit").alias("Profit"),
        F.col("quantity").alias("Quantity"))


# --------------------------------------------------------------------------- jobs
# Each job reads its input tables from a data folder and runs the operator with its defaults.

def run_clean_city_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_city_dim(read_input(spark, data_dir, "city"))


def run_clean_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customer_dim(read_input(spark, data_dir, "retail_customer"))


def run_clean_stock_item_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_stock_item_dim(read_input(spark, data_dir, "stock_item"))


def run_clean_employee_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_employee_dim(read_input(spark, data_dir, "employee"))


def run_clean_sales_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales_targets(read_input(spark, data_dir, "sales_target"))


def run_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_dimension(read_input(spark, data_dir, "sale"))


def run_sales_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = {name: read_input(spark, data_dir, t) for name, t in
           [("city", "city"), ("customer", "retail_customer"), ("stock_item", "stock_item"),
            ("employee", "employee")]}
    return sales_with_dimensions(
        read_input(spark, data_dir, "sale"), clean_city_dim(raw["city"]),
        clean_customer_dim(raw["customer"]), clean_stock_item_dim(raw["stock_item"]),
        clean_employee_dim(raw["employee"]), proofs=raw)


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

def _current_sql(table: str, key: str, select: str) -> str:
    return (f"SELECT {select} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY valid_from DESC) AS rn FROM {table}) WHERE rn = 1")


CLEAN_CITY_DIM_SQL = _current_sql("city", "city_key", ", ".join([
    "city_key AS CityKey", f"{clean_sql('city')} AS City", f"{clean_sql('state_province')} AS State",
    f"{clean_sql('country')} AS Country", f"{clean_sql('sales_territory')} AS Territory",
    "latest_recorded_population AS Population"]))

CLEAN_CUSTOMER_DIM_SQL = _current_sql("retail_customer", "customer_key", ", ".join([
    "customer_key AS CustomerKey", f"{clean_sql('customer')} AS Customer",
    f"{clean_sql('bill_to_customer')} AS BillToCustomer", f"{clean_sql('category')} AS Category",
    f"{clean_sql('buying_group')} AS BuyingGroup", f"{clean_sql('primary_contact')} AS PrimaryContact",
    f"{clean_sql('postal_code')} AS PostalCode"]))

CLEAN_STOCK_ITEM_DIM_SQL = _current_sql("stock_item", "stock_item_key", ", ".join([
    "stock_item_key AS StockItemKey", f"{clean_sql('stock_item')} AS StockItem",
    f"{clean_sql('color')} AS Color", f"{clean_sql('brand')} AS Brand", f"{clean_sql('size')} AS Size",
    f"{clean_sql('selling_package')} AS SellingPackage", "unit_price AS UnitPrice",
    "is_chiller_stock AS IsChillerStock"]))

CLEAN_EMPLOYEE_DIM_SQL = _current_sql("employee", "employee_key", ", ".join([
    "employee_key AS EmployeeKey", f"{clean_sql('employee')} AS Employee",
    f"{clean_sql('preferred_name')} AS PreferredName", "is_salesperson AS IsSalesperson",
    "manager_key AS ManagerKey", f"lower({clean_sql('email')}) AS Email"]))

CLEAN_SALES_TARGETS_SQL = """
SELECT DISTINCT salesperson_key AS SalespersonKey, month_start AS MonthStart, target_revenue AS TargetRevenue
FROM sales_target WHERE target_revenue IS NOT NULL
"""

DATE_DIMENSION_SQL = """
WITH b AS (SELECT min(invoice_date_key) AS lo, max(invoice_date_key) AS hi FROM sale),
 d AS (SELECT CAST(unnest(generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31),
                                          INTERVAL 1 DAY)) AS DATE) AS Date FROM b WHERE lo IS NOT NULL)
SELECT Date, CAST(year(Date) AS INTEGER) AS Year, CAST(quarter(Date) AS INTEGER) AS Quarter,
       CAST(month(Date) AS INTEGER) AS Month, CAST(date_trunc('month', Date) AS DATE) AS MonthStart
FROM d
"""

SALES_WITH_DIMENSIONS_SQL = f"""
WITH c AS ({CLEAN_CITY_DIM_SQL}), u AS ({CLEAN_CUSTOMER_DIM_SQL}),
     i AS ({CLEAN_STOCK_ITEM_DIM_SQL}), e AS ({CLEAN_EMPLOYEE_DIM_SQL})
SELECT s.sale_key AS SaleKey, CAST(date_trunc('month', s.invoice_date_key) AS DATE) AS MonthStart,
       CAST(year(s.invoice_date_key) AS INTEGER) AS Year, CAST(quarter(s.invoice_date_key) AS INTEGER) AS Quarter,
       c.Territory, c.State, c.City, u.Customer, u.BuyingGroup, i.StockItem, e.Employee AS Salesperson,
       s.total_excluding_tax AS Revenue, s.profit AS Profit, s.quantity AS Quantity
FROM sale s LEFT JOIN c ON s.city_key = c.CityKey LEFT JOIN u ON s.customer_key = u.CustomerKey
     LEFT JOIN i ON s.stock_item_key = i.StockItemKey LEFT JOIN e ON s.salesperson_key = e.EmployeeKey
"""
