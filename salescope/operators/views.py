"""The three analytic views over the sale table.

* ``sales_base`` exposes twelve columns under clean names, every row.
* ``salesperson_kpi`` is the yearly salesperson scorecard with a revenue rank.
* ``territory_sales_bridge`` lists the distinct city, salesperson and
  customer combinations a territory filter joins through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.numeric import bounded_pct
from salescope.functions.sqltext import pct_sql
from salescope.schema import BASE_VIEW_COLUMNS
from salescope.sources.inputs import read_input

BASE_VIEW_NAME = "sales_base"


def sales_base(sale: DataFrame) -> DataFrame:
    """Select and rename the twelve reporting columns; no filter, nulls kept."""
    return sale.select(*[F.col(raw).alias(name) for raw, name in BASE_VIEW_COLUMNS])


def register_views(spark: SparkSession, sale: DataFrame) -> list[str]:
    """Make the three views queryable by name in Spark SQL."""
    sales_base(sale).createOrReplaceTempView(BASE_VIEW_NAME)
    salesperson_kpi(sale).createOrReplaceTempView("salesperson_kpi")
    territory_sales_bridge(sale).createOrReplaceTempView("territory_sales")
    return [BASE_VIEW_NAME, "salesperson_kpi", "territory_sales"]


def salesperson_kpi(sale: DataFrame) -> DataFrame:
    """Transactions, revenue, profit, margin and yearly revenue rank per salesperson.

    Margin is a ratio of sums, exact to the cent and rounded half away from
    zero; a margin beyond +-999.99 fails the job. The rank window runs on the
    aggregated rows (salespeople x years), never on facts.
    """
    grouped = (sale
               .groupBy(F.col("salesperson_key").alias("SalespersonKey"),
                        F.year("invoice_date_key").alias("InvoiceYear"))
               .agg(F.count_distinct("sale_key").cast("bigint").alias("TransactionCount"),
                    F.sum("total_excluding_tax").cast("decimal(38,2)").alias("TotalRevenue"),
                    F.sum("profit").cast("decimal(38,2)").alias("TotalProfit")))
    by_year = Window.partitionBy("InvoiceYear").orderBy(F.desc("TotalRevenue"))
    return grouped.select(
        "SalespersonKey", "InvoiceYear", "TransactionCount", "TotalRevenue", "TotalProfit",
        bounded_pct(F.col("TotalProfit"), F.col("TotalRevenue")).alias("ProfitMarginPct"),
        F.rank().over(by_year).cast("bigint").alias("RevenueRankByYear"))


def territory_sales_bridge(sale: DataFrame) -> DataFrame:
    """Distinct (city, salesperson, customer) triples; NULL is a value here."""
    return sale.select(F.col("city_key").alias("CityKey"),
                       F.col("salesperson_key").alias("SalespersonKey"),
                       F.col("customer_key").alias("CustomerKey")).distinct()


def view_row_counts(sale: DataFrame) -> DataFrame:
    """Row count of each analytic view, labelled by view name."""
    parts = [
        sales_base(sale).agg(F.count(F.lit(1)).alias("Rows")).select(F.lit("sales_base").alias("ViewName"), "Rows"),
        salesperson_kpi(sale).agg(F.count(F.lit(1)).alias("Rows")).select(F.lit("salesperson_kpi").alias("ViewName"), "Rows"),
        territory_sales_bridge(sale).agg(F.count(F.lit(1)).alias("Rows")).select(F.lit("territory_sales").alias("ViewName"), "Rows"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("ViewName", F.col("Rows").cast("bigint"))


# --------------------------------------------------------------------------- jobs
# Each job reads its input tables from a data folder and runs the operator with its defaults.

def run_sales_base_view(spark: SparkSession, data_dir: str) -> DataFrame:
    sale = read_input(spark, data_dir, "sale")
    register_views(spark, sale)
    return spark.table(BASE_VIEW_NAME)


def run_salesperson_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return salesperson_kpi(read_input(spark, data_dir, "sale"))


def run_territory_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return territory_sales_bridge(read_input(spark, data_dir, "sale"))


def run_view_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_row_counts(read_input(spark, data_dir, "sale"))


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

SALES_BASE_VIEW_SQL = """
SELECT sale_key AS SaleKey, city_key AS CityKey, customer_key AS CustomerKey,
       stock_item_key AS StockItemKey, invoice_date_key AS InvoiceDateKey,
       delivery_date_key AS DeliveryDateKey, salesperson_key AS SalespersonKey,
       quantity AS Quantity, total_excluding_tax AS TotalExcludingTax, profit AS Profit,
       total_chiller_items AS TotalChillerItems, total_dry_items AS TotalDryItems
FROM sale
"""

SALESPERSON_KPI_SQL = f"""
WITH g AS (
  SELECT salesperson_key AS SalespersonKey, CAST(year(invoice_date_key) AS INTEGER) AS InvoiceYear,
         CAST(count(DISTINCT sale_key) AS BIGINT) AS TransactionCount,
         CAST(sum(total_excluding_tax) AS DECIMAL(38,2)) AS TotalRevenue,
         CAST(sum(profit) AS DECIMAL(38,2)) AS TotalProfit
  FROM sale GROUP BY 1, 2)
SELECT SalespersonKey, InvoiceYear, TransactionCount, TotalRevenue, TotalProfit,
       {pct_sql('TotalProfit', 'TotalRevenue', 'DECIMAL(5,2)')} AS ProfitMarginPct,
       CAST(rank() OVER (PARTITION BY InvoiceYear ORDER BY TotalRevenue DESC) AS BIGINT) AS RevenueRankByYear
FROM g
"""

TERRITORY_SALES_BRIDGE_SQL = """
SELECT DISTINCT city_key AS CityKey, salesperson_key AS SalespersonKey, customer_key AS CustomerKey
FROM sale
"""

VIEW_ROW_COUNTS_SQL = """
SELECT 'sales_base' AS ViewName, CAST(count(*) AS BIGINT) AS Rows FROM sale
UNION ALL
SELECT 'salesperson_kpi', CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT salesperson_key, year(invoice_date_key) FROM sale)
UNION ALL
SELECT 'territory_sales', CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT city_key, salesperson_key, customer_key FROM sale)
"""
