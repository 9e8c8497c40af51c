"""The report's measures for every combination of its slicers, computed ahead.

Sums add up over slicers, distinct counts do not. Instead of counting distinct keys over a
copy of the facts per set of slicers, both are corrected from what is known per key:

* sale keys hardly repeat, so each counts where it occurs, and what the repeated ones count
  too often in a set is taken off;
* a customer's sales are first reduced to their combinations of year, territory and salesperson,
  and only these are repeated. The buying group is the customer's own, so counts add up over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.joins import bounded_broadcast
from salescope.functions.numeric import exact_pct
from salescope.functions.sqltext import pct_sql
from salescope.operators.dimensions import (CLEAN_CITY_DIM_SQL, CLEAN_CUSTOMER_DIM_SQL, clean_city_dim,
                                            clean_customer_dim, with_territory)
from salescope.session import ensure_checkpoint_dir
from salescope.sources.inputs import read_input

SLICERS = ["Year", "Territory", "BuyingGroup", "SalespersonKey"]
SUMS = ["Revenue", "Profit", "Quantity"]


def _sets(values: dict[str, Column]) -> Column:
    """An array with the values of each set of slicers: those outside it null, and ``Left``, a bit per such slicer."""
    names = list(values)
    return F.array(*[F.struct(
        F.lit(left).cast("long").alias("Left"),
        *[(F.when(F.lit(not left >> i & 1), values[name])).alias(name) for i, name in enumerate(reversed(names))][::-1])
        for left in range(2 ** len(names))])


def _per_set(rows: DataFrame, *others: str) -> DataFrame:
    """Repeat rows of bounded number for each set of slicers."""
    return rows.select(F.explode(_sets({s: F.col(s) for s in SLICERS})).alias("s"), *others).select("s.*", *others)


def report_slicer_cube(sale: DataFrame, city_dim: DataFrame, customer_dim: DataFrame,
                       city_raw: DataFrame | None = None) -> DataFrame:
    """Revenue, profit, margin, quantity, transactions and customers for all 16 sets of slicers.

    ``Slicers`` names the set; the columns of other slicers are null. Null is a value like any
    other within a set, and undated rows have a null year. The sales are read once.
    """
    ensure_checkpoint_dir(sale.sparkSession)
    keys = ["customer_key", "Year", "Territory", "SalespersonKey"]
    rows = with_territory(sale.select(
        "sale_key", "customer_key", "city_key", F.year("invoice_date_key").alias("Year"),
        F.col("salesperson_key").alias("SalespersonKey"), "total_excluding_tax", "profit", "quantity"), city_dim, city_raw)
    lines = rows.groupBy("sale_key", *keys).agg(
        F.sum("total_excluding_tax").alias("Revenue"), F.sum("profit").alias("Profit"),
        F.sum("quantity").alias("Quantity")).checkpoint()
    groups = customer_dim.select(F.col("CustomerKey").alias("customer_key"), "BuyingGroup")

    # Small from here on: one row per customer and combination, then per combination alone.
    bought = lines.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS], F.count("*").alias("Transactions")).join(
        groups, "customer_key", "left").checkpoint()
    cells = bought.groupBy(*SLICERS).agg(*[F.sum(c).alias(c) for c in [*SUMS, "Transactions"]])
    added = _per_set(cells, *SUMS, "Transactions").withColumn("Customers", F.lit(0))

    repeated = lines.groupBy("sale_key").count().where("count > 1 OR sale_key IS NULL").select(
        F.col("sale_key").alias("__key")).checkpoint()
    often = lines.join(bounded_broadcast(repeated), F.col("sale_key").eqNullSafe(F.col("__key")), "left_semi").join(
        groups, "customer_key", "left")
    surplus = _per_set(often, "sale_key").groupBy("Left", *SLICERS, "sale_key").agg(
        (F.when(F.col("sale_key").isNull(), 0).otherwise(1) - F.count("*")).alias("Transactions"))

    own = [k for k in SLICERS if k != "BuyingGroup"]
    buyers = (bought.where("customer_key IS NOT NULL")
              .select("customer_key", "BuyingGroup", F.explode(_sets({k: F.col(k) for k in own})).alias("c")).distinct()
              .groupBy("BuyingGroup", "c").agg(F.count("*").alias("Customers")))
    # The three-slicer sets above leave room for the buying group's bit, the second from the right.
    left = F.shiftleft(F.shiftright("c.Left", 1), 2) + F.col("c.Left").bitwiseAND(F.lit(1))
    customers = buyers.select("Customers", *[f"c.{k}" for k in own], F.explode(F.array(
        F.struct(left.alias("Left"), "BuyingGroup"),
        F.struct((left + 2).alias("Left"), F.lit(None).cast("string").alias("BuyingGroup")))).alias("b")).select(
        "Customers", *own, "b.*")

    both = added.unionByName(surplus.drop("sale_key"), allowMissingColumns=True).unionByName(
        customers, allowMissingColumns=True)
    totals = both.groupBy("Left", *SLICERS).agg(*[F.sum(c).alias(c) for c in [*SUMS, "Transactions", "Customers"]])
    names = F.concat_ws(",", *[F.when(F.col("Left").bitwiseAND(F.lit(8 >> i)) == 0, F.lit(s)) for i, s in enumerate(SLICERS)])
    revenue, profit = (F.col(c).cast("decimal(38,2)") for c in ("Revenue", "Profit"))
    return totals.select(names.alias("Slicers"), *SLICERS, revenue.alias("Revenue"), profit.alias("Profit"),
                         exact_pct(profit, revenue).alias("MarginPct"),
                         *[F.col(c).cast("bigint").alias(c) for c in ("Quantity", "Transactions", "Customers")])


def run_report_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    city = read_input(spark, data_dir, "city")
    return report_slicer_cube(read_input(spark, data_dir, "sale"), clean_city_dim(city),
                              clean_customer_dim(read_input(spark, data_dir, "retail_customer")), city)


REPORT_SLICER_CUBE_SQL = f"""
WITH r AS (SELECT CAST(year(s.invoice_date_key) AS INTEGER) AS Year, c.Territory, u.BuyingGroup,
                  s.salesperson_key AS SalespersonKey, s.*
           FROM sale s LEFT JOIN ({CLEAN_CITY_DIM_SQL}) c ON s.city_key = c.CityKey
                LEFT JOIN ({CLEAN_CUSTOMER_DIM_SQL}) u ON s.customer_key = u.CustomerKey),
 g AS (SELECT concat_ws(',', CASE WHEN grouping(Year) = 0 THEN 'Year' END,
                        CASE WHEN grouping(Territory) = 0 THEN 'Territory' END,
                        CASE WHEN grouping(BuyingGroup) = 0 THEN 'BuyingGroup' END,
                        CASE WHEN grouping(SalespersonKey) = 0 THEN 'SalespersonKey' END) AS Slicers,
              Year, Territory, BuyingGroup, SalespersonKey,
              CAST(sum(total_excluding_tax) AS DECIMAL(38,2)) AS Revenue, CAST(sum(profit) AS DECIMAL(38,2)) AS Profit,
              CAST(sum(quantity) AS BIGINT) AS Quantity, CAST(count(DISTINCT sale_key) AS BIGINT) AS Transactions,
              CAST(count(DISTINCT customer_key) AS BIGINT) AS Customers
       FROM r GROUP BY CUBE (Year, Territory, BuyingGroup, SalespersonKey))
SELECT Slicers, Year, Territory, BuyingGroup, SalespersonKey, Revenue, Profit, {pct_sql('Profit', 'Revenue')} AS MarginPct,
       Quantity, Transactions, Customers
FROM g
"""
