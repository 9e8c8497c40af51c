"""Approximate headline figures computed in bounded memory.

* Distinct customers per month use a Theta sketch: exact while a month has
  fewer distinct keys than the sketch's nominal size, then an estimate with
  a relative standard error of about ``1/sqrt(k)``. Sketches merge map-side,
  so a hot key costs nothing extra.
* Percentiles use Spark's ``percentile_approx`` (a mergeable quantile
  summary); its rank error is at most ``n / accuracy``.
* Top products by units need exact per-item totals, which a hash aggregate
  with map-side partial sums computes in memory bounded by the number of
  items per task (spilling if needed); only the top ``k`` rows are merged on
  the driver side of the sort. The estimates are therefore exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators.dimensions import clean_city_dim, with_territory
from salescope.operators.measures import dated
from salescope.schema import MONTH_COL
from salescope.sources.inputs import read_input

# log2 of the Theta sketch's nominal entries: exact below 65,536 distinct
# keys per group, about 0.4% relative standard error above.
THETA_LG_NOM_ENTRIES = 16

# Rank error of percentile_approx is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(sale: DataFrame, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> DataFrame:
    """Exact rows and a Theta-sketch estimate of distinct non-null customers per month."""
    rows = dated(sale)
    return (rows.groupBy(MONTH_COL)
            .agg(F.count(F.lit(1)).cast("bigint").alias("Rows"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("customer_key", lg_nom_entries))
                 .cast("double").alias("Customers_Est")))


def approx_sale_value_percentiles(sale: DataFrame, city_dim: DataFrame, city_raw: DataFrame | None = None,
                                  accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Rows and approximate median, 90th and 99th percentile of line revenue per territory."""
    rows = with_territory(sale, city_dim, city_raw)
    q = F.percentile_approx("total_excluding_tax", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("Territory").agg(F.count(F.lit(1)).cast("bigint").alias("Rows"), q.alias("q"))
    return agg.select("Territory", "Rows", *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                                             for i, name in enumerate(["P50", "P90", "P99"])])


def approx_top_stock_items(sale: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units sold, ties to the smaller key."""
    totals = (sale.where(F.col("stock_item_key").isNotNull())
              .groupBy(F.col("stock_item_key").alias("StockItemKey"))
              .agg(F.sum("quantity").cast("double").alias("Quantity_Est")))
    top = totals.orderBy(F.desc("Quantity_Est"), F.asc("StockItemKey")).limit(k)
    pos = F.row_number().over(Window.orderBy(F.desc("Quantity_Est"), F.asc("StockItemKey")))
    return top.select(pos.cast("int").alias("Position"), "StockItemKey", "Quantity_Est")


def run_approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(read_input(spark, data_dir, "sale"))


def run_approx_sale_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_input(spark, data_dir, "city")
    return approx_sale_value_percentiles(read_input(spark, data_dir, "sale"), clean_city_dim(raw), raw)


def run_approx_top_stock_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return approx_top_stock_items(read_input(spark, data_dir, "sale"), k)


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

# The item totals are exact, so the estimates equal these sums.
APPROX_TOP_STOCK_ITEMS_SQL = """
WITH t AS (SELECT stock_item_key AS StockItemKey, CAST(sum(quantity) AS DOUBLE) AS Quantity_Est
           FROM sale WHERE stock_item_key IS NOT NULL GROUP BY 1),
 r AS (SELECT *, row_number() OVER (ORDER BY Quantity_Est DESC, StockItemKey) AS Position FROM t)
SELECT CAST(Position AS INTEGER) AS Position, StockItemKey, Quantity_Est FROM r WHERE Position <= 20
"""
