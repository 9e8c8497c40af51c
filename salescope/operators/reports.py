"""Report datasets: the table behind each visual of the retail sales report.

Wherever a measure only sums, the fact is first aggregated to the dimension
key (city, customer, product) with map-side partial aggregation, and only
that much smaller result is joined to the dimension and regrouped. Fact rows
are joined to a dimension only where a distinct count needs the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import month_start
from salescope.functions.joins import bounded_broadcast
from salescope.functions.numeric import exact_pct
from salescope.functions.sqltext import clean_sql, pct_sql
from salescope.functions.text import clean_text
from salescope.operators.dimensions import (
    CLEAN_CITY_DIM_SQL, CLEAN_CUSTOMER_DIM_SQL, CLEAN_EMPLOYEE_DIM_SQL, CLEAN_STOCK_ITEM_DIM_SQL,
    clean_city_dim, clean_customer_dim, clean_employee_dim, clean_sales_targets, clean_stock_item_dim)
from salescope.operators.measures import (
    CLEAN_TARGETS_SQL, attainment_status, complete_month, dated, linear_trend, metric_column, money_sum,
    monthly_grid, rolling_12)
from salescope.schema import MONTH_COL
from salescope.sources.inputs import read_input

def _zero() -> Column:
    return F.lit(0).cast("decimal(38,2)")


def _fold(parts: list[DataFrame]) -> DataFrame:
    """Union one-row aggregates with disjoint columns and fold them into one row."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in out.columns])


def _distinct_count(sale: DataFrame, col: str, alias: str) -> DataFrame:
    return sale.select(col).distinct().agg(F.count(col).cast("bigint").alias(alias))


def _city_lookup(city_dim: DataFrame, city_raw: DataFrame | None, *cols: str) -> DataFrame:
    return bounded_broadcast(city_dim.select(F.col("CityKey").alias("__ck"), *cols), city_raw)


def headline_kpis(sale: DataFrame, city_dim: DataFrame, city_raw: DataFrame | None = None) -> DataFrame:
    """Executive summary cards in one row.

    Each distinct count is its own one-column aggregation (no row expansion);
    territories are reached through the distinct city keys only.
    """
    totals = sale.agg(F.min("invoice_date_key").alias("FirstDate"), F.max("invoice_date_key").alias("LastDate"),
                      money_sum("total_excluding_tax").alias("Revenue"), money_sum("profit").alias("Profit"))
    cities = sale.select("city_key").where(F.col("city_key").isNotNull()).distinct()
    lookup = _city_lookup(city_dim, city_raw, "Territory")
    territories = (cities.join(lookup, cities["city_key"] == lookup["__ck"], "inner")
                   .agg(F.count_distinct("Territory").cast("bigint").alias("Territories")))
    row = _fold([totals,
                 _distinct_count(sale, "sale_key", "Transactions"),
                 _distinct_count(sale, "customer_key", "Customers"),
                 _distinct_count(sale, "stock_item_key", "Products"),
                 _distinct_count(sale, "salesperson_key", "Salespeople"),
                 territories])
    return row.select(
        F.coalesce("Transactions", F.lit(0)).cast("bigint").alias("Transactions"), "FirstDate", "LastDate",
        "Revenue", "Profit", exact_pct(F.col("Profit"), F.col("Revenue")).alias("MarginPct"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ["Customers", "Products", "Salespeople", "Territories"]])


def annual_revenue_vs_target(sale: DataFrame, targets: DataFrame) -> DataFrame:
    """Revenue (every dated row) against the summed monthly targets per year, with green/red status."""
    revenue = dated(sale).groupBy(F.year("invoice_date_key").alias("Year")).agg(
        money_sum("total_excluding_tax").alias("Revenue"))
    target = targets.groupBy(F.year(MONTH_COL).alias("Year")).agg(money_sum("TargetRevenue").alias("Target"))
    j = revenue.join(target, "Year", "full_outer")
    rev = F.coalesce("Revenue", _zero())
    return j.select("Year", rev.alias("Revenue"), F.col("Target").cast("decimal(38,2)").alias("Target"),
                    (rev - F.col("Target")).cast("decimal(38,2)").alias("Variance"),
                    attainment_status(rev, F.col("Target")).alias("Status"))


def company_series(sale: DataFrame, metric: str = "Revenue") -> DataFrame:
    """Company-wide monthly metric on a gap-free month axis, with span bounds."""
    return monthly_grid(dated(sale), [], metric_column(metric))


def monthly_trend(sale: DataFrame, metric: str = "Revenue") -> DataFrame:
    """The metric per month over the whole history, 0 for months without sales."""
    return company_series(sale, metric).select(MONTH_COL, "Value")


def territory_share(sale: DataFrame, city_dim: DataFrame, metric: str = "Revenue",
                    city_raw: DataFrame | None = None) -> DataFrame:
    """The metric per territory (NULL is its own group) and its exact share of the total."""
    col = metric_column(metric)
    by_city = sale.groupBy("city_key").agg(F.sum(col).alias("v"))
    lookup = _city_lookup(city_dim, city_raw, "Territory")
    per = (by_city.join(lookup, by_city["city_key"] == lookup["__ck"], "left")
           .groupBy("Territory").agg(money_sum("v").alias("Value")))
    total = F.sum("Value").over(Window.partitionBy())
    return per.select("Territory", "Value", exact_pct(F.col("Value"), total).alias("SharePct"))


def revenue_forecast(sale: DataFrame, horizon: int = 12) -> DataFrame:
    """Company monthly revenue with a linear trend fitted on complete months, projected ``horizon`` months."""
    series = company_series(sale, "Revenue")
    return linear_trend(series, [], "Value", complete_month(), horizon, "Actual")


def revenue_by_salesperson(sale: DataFrame, employee_dim: DataFrame,
                           employee_raw: DataFrame | None = None) -> DataFrame:
    """Revenue over the whole history and its rank for every salesperson key, with the name."""
    revenue = (sale.where(F.col("salesperson_key").isNotNull())
               .groupBy(F.col("salesperson_key").alias("SalespersonKey"))
               .agg(money_sum("total_excluding_tax").alias("Revenue")))
    names = bounded_broadcast(employee_dim.select(F.col("EmployeeKey").alias("__e"), F.col("Employee").alias("Salesperson")),
                              employee_raw)
    j = revenue.join(names, revenue["SalespersonKey"] == names["__e"], "left")
    return j.select("SalespersonKey", "Salesperson", "Revenue",
                    F.rank().over(Window.orderBy(F.desc("Revenue"))).cast("bigint").alias("Rank"))


def monthly_target_variance(sale: DataFrame, targets: DataFrame) -> DataFrame:
    """Company revenue against the summed salesperson targets per month, with variance and variance percent."""
    revenue = dated(sale).groupBy(MONTH_COL).agg(money_sum("total_excluding_tax").alias("Revenue"))
    target = targets.groupBy(MONTH_COL).agg(money_sum("TargetRevenue").alias("Target"))
    j = revenue.join(target, MONTH_COL, "full_outer")
    rev = F.coalesce("Revenue", _zero())
    var = (rev - F.col("Target")).cast("decimal(38,2)")
    return j.select(MONTH_COL, rev.alias("Revenue"), "Target", var.alias("Variance"),
                    exact_pct(var, F.col("Target")).alias("VariancePct"))


def quarterly_ytd_vs_target(sale: DataFrame, targets: DataFrame) -> DataFrame:
    """Cumulative revenue and target at each quarter end; quarter 4 equals the annual totals."""
    d = F.col("invoice_date_key")
    revenue = dated(sale).groupBy(F.year(d).alias("Year"), F.quarter(d).alias("Quarter")).agg(
        money_sum("total_excluding_tax").alias("q_rev"))
    target = targets.groupBy(F.year(MONTH_COL).alias("Year"), F.quarter(MONTH_COL).alias("Quarter")).agg(
        money_sum("TargetRevenue").alias("q_tgt"))
    years = revenue.select("Year").unionByName(target.select("Year")).distinct()
    grid = years.select("Year", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("Quarter"))
    j = grid.join(revenue, ["Year", "Quarter"], "left").join(target, ["Year", "Quarter"], "left")
    w = Window.partitionBy("Year").orderBy("Quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd_rev = F.sum(F.coalesce("q_rev", _zero())).over(w).cast("decimal(38,2)")
    ytd_tgt = F.sum("q_tgt").over(w).cast("decimal(38,2)")
    out = j.select("Year", "Quarter", ytd_rev.alias("YTD_Revenue"), ytd_tgt.alias("YTD_Target"))
    return out.withColumn("Variance", (F.col("YTD_Revenue") - F.col("YTD_Target")).cast("decimal(38,2)"))


def product_margin(sale: DataFrame, stock_dim: DataFrame, stock_raw: DataFrame | None = None) -> DataFrame:
    """Revenue, profit and exact margin per product key (never grouped by name)."""
    per = sale.groupBy(F.col("stock_item_key").alias("StockItemKey")).agg(
        money_sum("total_excluding_tax").alias("Revenue"), money_sum("profit").alias("Profit"))
    names = bounded_broadcast(stock_dim.select(F.col("StockItemKey").alias("__i"), "StockItem"), stock_raw)
    j = per.join(names, per["StockItemKey"] == names["__i"], "left")
    return j.select("StockItemKey", "StockItem", "Revenue", "Profit",
                    exact_pct(F.col("Profit"), F.col("Revenue")).alias("MarginPct"))


def buying_group_profit_stream(sale: DataFrame, customer_dim: DataFrame, metric: str = "Profit",
                               customer_raw: DataFrame | None = None) -> DataFrame:
    """Metric per buying group and month.

    The fact is reduced to customer x month first, so the customer dimension
    (which grows with the business) is joined to aggregates, not to lines.
    """
    col = metric_column(metric)
    per = dated(sale).groupBy("customer_key", MONTH_COL).agg(F.sum(col).alias("v"))
    groups = bounded_broadcast(customer_dim.select(F.col("CustomerKey").alias("__u"), "BuyingGroup"), customer_raw)
    j = per.join(groups, per["customer_key"] == groups["__u"], "left")
    return j.groupBy("BuyingGroup", MONTH_COL).agg(money_sum("v").alias("Value"))


def buying_group_revenue_as_sold(sale: DataFrame, customer: DataFrame) -> DataFrame:
    """Yearly revenue per buying group as it stood when sold, beside what today's groups make of it.

    A customer's versions are gathered into one sorted list, and the sales, summed per customer and
    day, pick the last version that had begun, so no range join is needed.
    """
    versions = (customer.groupBy("customer_key", "valid_from").agg(F.max(clean_text("buying_group")).alias("group"))
                .groupBy(F.col("customer_key").alias("__u"))
                .agg(F.array_sort(F.collect_list(F.struct("valid_from", "group"))).alias("v")))
    daily = dated(sale).groupBy("customer_key", "invoice_date_key").agg(F.sum("total_excluding_tax").alias("r"))
    j = daily.join(bounded_broadcast(versions, customer), F.col("customer_key") == F.col("__u"), "left")
    begun = F.filter("v", lambda x: x["valid_from"] <= F.col("invoice_date_key").cast("timestamp"))
    then = F.coalesce(F.get(begun, F.size(begun) - 1), F.get("v", F.lit(0)))["group"]
    moves = j.select(F.year("invoice_date_key").alias("Year"), "r", then.alias("t"),
                     F.get("v", F.size("v") - 1)["group"].alias("n")).groupBy("Year", "t", "n").agg(F.sum("r").alias("r"))
    moved = F.when(~F.col("t").eqNullSafe(F.col("n")), F.col("r"))
    names = {"sold": "RevenueAsSold", "now": "RevenueRestated", "came": "MovedIn", "left": "MovedOut"}

    def side(group: str, **amounts: Column) -> Column:
        return F.struct(F.col(group).alias("BuyingGroup"), *[
            amounts.get(c, F.lit(None)).cast("decimal(38,2)").alias(c) for c in names])

    both = moves.select("Year", F.explode(F.array(
        side("t", sold=F.col("r"), left=moved), side("n", now=F.col("r"), came=moved))).alias("m")).select("Year", "m.*")
    return both.groupBy("BuyingGroup", "Year").agg(*[F.coalesce(money_sum(c), _zero()).alias(n) for c, n in names.items()])


def volume_vs_revenue(sale: DataFrame) -> DataFrame:
    """Units sold (returns negative) against revenue per product key."""
    return sale.groupBy(F.col("stock_item_key").alias("StockItemKey")).agg(
        F.sum("quantity").cast("bigint").alias("Quantity"), money_sum("total_excluding_tax").alias("Revenue"))


def shipping_days_by_territory(sale: DataFrame, city_dim: DataFrame, city_raw: DataFrame | None = None) -> DataFrame:
    """Mean whole days from invoice to delivery per territory; undelivered or undated rows are skipped."""
    days = F.datediff("delivery_date_key", "invoice_date_key")
    per = sale.groupBy("city_key").agg(F.count(days).alias("n"), F.sum(days).alias("s"))
    lookup = _city_lookup(city_dim, city_raw, "Territory")
    j = per.join(lookup, per["city_key"] == lookup["__ck"], "left")
    agg = j.groupBy("Territory").agg(F.sum("n").cast("bigint").alias("Deliveries"), F.sum("s").alias("s"))
    return agg.select("Territory", "Deliveries",
                      F.when(F.col("Deliveries") > 0, F.col("s") / F.col("Deliveries")).cast("double")
                      .alias("AvgShippingDays"))


def delivery_delay_distribution(sale: DataFrame, city_dim: DataFrame, city_raw: DataFrame | None = None) -> DataFrame:
    """Deliveries per number of whole shipping days and territory, and their share of the territory's."""
    per = (sale.select("city_key", F.datediff("delivery_date_key", "invoice_date_key").alias("ShippingDays"))
           .where(F.col("ShippingDays").isNotNull()).groupBy("city_key", "ShippingDays").agg(F.count("*").alias("n")))
    lookup = _city_lookup(city_dim, city_raw, "Territory")
    days = (per.join(lookup, per["city_key"] == lookup["__ck"], "left").groupBy("Territory", "ShippingDays")
            .agg(F.sum("n").alias("Deliveries")))
    every = F.sum("Deliveries").over(Window.partitionBy("Territory"))
    return days.select("Territory", "ShippingDays", "Deliveries", exact_pct(F.col("Deliveries"), every, scale=0).alias("SharePct"))


def rolling_12m_forecast(sale: DataFrame, horizon: int = 12) -> DataFrame:
    """Rolling twelve-month revenue with a trend fitted on full windows of complete months."""
    series = rolling_12(company_series(sale, "Revenue"), [])
    return linear_trend(series, [], "Rolling12", F.col("Full") & complete_month(), horizon, "Rolling12")


def city_sales_map(sale: DataFrame, city_dim: DataFrame, city_raw: DataFrame | None = None) -> DataFrame:
    """Revenue and profit per city key with the city's name, state and territory."""
    per = sale.groupBy(F.col("city_key").alias("CityKey")).agg(
        money_sum("total_excluding_tax").alias("Revenue"), money_sum("profit").alias("Profit"))
    lookup = _city_lookup(city_dim, city_raw, "City", "State", "Territory")
    j = per.join(lookup, per["CityKey"] == lookup["__ck"], "left")
    return j.select("CityKey", "City", "State", "Territory", "Revenue", "Profit")


def top_customers(sale: DataFrame, customer_dim: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the greatest revenue, ties to the smaller key.

    Top-n is taken per partition and merged (a bounded sort), then only those
    ``n`` rows meet the customer dimension.
    """
    revenue = (sale.where(F.col("customer_key").isNotNull())
               .groupBy(F.col("customer_key").alias("CustomerKey"))
               .agg(money_sum("total_excluding_tax").alias("Revenue")))
    top = revenue.orderBy(F.desc("Revenue"), F.asc("CustomerKey")).limit(n)
    names = customer_dim.select(F.col("CustomerKey").alias("__u"), "Customer")
    keys = F.broadcast(top.select(F.col("CustomerKey").alias("__k")))
    names = names.join(keys, names["__u"] == keys["__k"], "left_semi")
    j = top.join(F.broadcast(names), top["CustomerKey"] == names["__u"], "left")
    pos = F.row_number().over(Window.orderBy(F.desc("Revenue"), F.asc("CustomerKey")))
    return j.select(pos.alias("Position"), "CustomerKey", "Customer", "Revenue")


def city_detail_drillthrough(sale: DataFrame, city_dim: DataFrame, territory: str | None = "Lakeside",
                             city_raw: DataFrame | None = None) -> DataFrame:
    """Revenue, profit and quantity per city of one territory (matched ignoring case and edge spaces), or of all."""
    chosen = F.col("Territory").isNotNull()
    if territory is not None:
        chosen = F.lower(F.col("Territory")) == F.lit(territory.strip().lower())
    cities = (city_dim.where(chosen)
              .select(F.col("CityKey").alias("__ck"), "State", "City"))
    keys = bounded_broadcast(cities.select("__ck"), city_raw)
    per = (sale.join(keys, sale["city_key"] == keys["__ck"], "left_semi")
           .groupBy(F.col("city_key").alias("CityKey"))
           .agg(money_sum("total_excluding_tax").alias("Revenue"), money_sum("profit").alias("Profit"),
                F.sum("quantity").cast("bigint").alias("Quantity")))
    j = per.join(cities, per["CityKey"] == cities["__ck"], "inner")
    return j.select("CityKey", "State", "City", "Revenue", "Profit", "Quantity")


def chiller_dry_item_mix(sale: DataFrame, city_dim: DataFrame, city_raw: DataFrame | None = None) -> DataFrame:
    """Chilled and dry item volumes per territory and year, with the exact chilled share."""
    per = dated(sale).groupBy("city_key", F.year("invoice_date_key").alias("Year")).agg(
        F.sum("total_chiller_items").alias("c"), F.sum("total_dry_items").alias("d"))
    lookup = _city_lookup(city_dim, city_raw, "Territory")
    j = per.join(lookup, per["city_key"] == lookup["__ck"], "left")
    agg = j.groupBy("Territory", "Year").agg(F.sum("c").cast("bigint").alias("ChillerItems"),
                                             F.sum("d").cast("bigint").alias("DryItems"))
    return agg.select("Territory", "Year", "ChillerItems", "DryItems",
                      exact_pct(F.col("ChillerItems"), F.col("ChillerItems") + F.col("DryItems"))
                      .alias("ChillerSharePct"))


def revenue_by_delivery_month(sale: DataFrame) -> DataFrame:
    """Revenue, profit and rows per delivery month (the delivery date role); undelivered rows left out."""
    return (sale.where(F.col("delivery_date_key").isNotNull())
            .groupBy(month_start("delivery_date_key").alias(MONTH_COL))
            .agg(money_sum("total_excluding_tax").alias("Revenue"), money_sum("profit").alias("Profit"),
                 F.count(F.lit(1)).cast("bigint").alias("Rows")))


# --------------------------------------------------------------------------- jobs
# Each job reads its input tables from a data folder and runs the operator with its defaults.

def _sale(spark, d):
    return read_input(spark, d, "sale")


def _city(spark, d):
    raw = read_input(spark, d, "city")
    return clean_city_dim(raw), raw


def _targets(spark, d):
    return clean_sales_targets(read_input(spark, d, "sales_target"))


def run_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return headline_kpis(_sale(spark, data_dir), *_city(spark, data_dir))


def run_annual_revenue_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_revenue_vs_target(_sale(spark, data_dir), _targets(spark, data_dir))


def run_monthly_trend(spark: SparkSession, data_dir: str, metric: str = "Revenue") -> DataFrame:
    return monthly_trend(_sale(spark, data_dir), metric)


def run_territory_share(spark: SparkSession, data_dir: str, metric: str = "Revenue") -> DataFrame:
    dim, raw = _city(spark, data_dir)
    return territory_share(_sale(spark, data_dir), dim, metric, raw)


def run_revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    return revenue_forecast(_sale(spark, data_dir), horizon)


def run_revenue_by_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_input(spark, data_dir, "employee")
    return revenue_by_salesperson(_sale(spark, data_dir), clean_employee_dim(raw), raw)


def run_monthly_target_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_target_variance(_sale(spark, data_dir), _targets(spark, data_dir))


def run_quarterly_ytd_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_ytd_vs_target(_sale(spark, data_dir), _targets(spark, data_dir))


def run_product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_input(spark, data_dir, "stock_item")
    return product_margin(_sale(spark, data_dir), clean_stock_item_dim(raw), raw)


def run_buying_group_profit_stream(spark: SparkSession, data_dir: str, metric: str = "Profit") -> DataFrame:
    raw = read_input(spark, data_dir, "retail_customer")
    return buying_group_profit_stream(_sale(spark, data_dir), clean_customer_dim(raw), metric, raw)


def run_volume_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_vs_revenue(_sale(spark, data_dir))


def run_shipping_days_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipping_days_by_territory(_sale(spark, data_dir), *_city(spark, data_dir))


def run_buying_group_revenue_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return buying_group_revenue_as_sold(_sale(spark, data_dir), read_input(spark, data_dir, "retail_customer"))


def run_delivery_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_delay_distribution(_sale(spark, data_dir), *_city(spark, data_dir))


def run_rolling_12m_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    return rolling_12m_forecast(_sale(spark, data_dir), horizon)


def run_city_sales_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_sales_map(_sale(spark, data_dir), *_city(spark, data_dir))


def run_top_customers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return top_customers(_sale(spark, data_dir), clean_customer_dim(read_input(spark, data_dir, "retail_customer")), n)


def run_city_detail_drillthrough(spark: SparkSession, data_dir: str, territory: str | None = "Lakeside") -> DataFrame:
    dim, raw = _city(spark, data_dir)
    return city_detail_drillthrough(_sale(spark, data_dir), dim, territory, raw)


def run_chiller_dry_item_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return chiller_dry_item_mix(_sale(spark, data_dir), *_city(spark, data_dir))


def run_revenue_by_delivery_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_delivery_month(_sale(spark, data_dir))


# The report datasets rebuilt after each promotion, with their builders.
REPORT_DATASETS = {
    "headline_kpis": run_headline_kpis,
    "annual_revenue_vs_target": run_annual_revenue_vs_target,
    "monthly_trend": run_monthly_trend,
    "territory_share": run_territory_share,
    "revenue_forecast": run_revenue_forecast,
    "revenue_by_salesperson": run_revenue_by_salesperson,
    "monthly_target_variance": run_monthly_target_variance,
    "quarterly_ytd_vs_target": run_quarterly_ytd_vs_target,
    "product_margin": run_product_margin,
    "buying_group_profit_stream": run_buying_group_profit_stream,
    "volume_vs_revenue": run_volume_vs_revenue,
    "shipping_days_by_territory": run_shipping_days_by_territory,
    "rolling_12m_forecast": run_rolling_12m_forecast,
    "city_sales_map": run_city_sales_map,
    "top_customers": run_top_customers,
    "city_detail_drillthrough": run_city_detail_drillthrough,
}

#: Datasets that take nothing from the sales but sums per value of one key.
SUMMED_BY = {
    "invoice_date_key": ["annual_revenue_vs_target", "monthly_trend", "revenue_forecast", "monthly_target_variance",
                         "quarterly_ytd_vs_target", "rolling_12m_forecast"],
    "city_key": ["territory_share", "city_sales_map", "city_detail_drillthrough"],
    "stock_item_key": ["product_margin", "volume_vs_revenue"],
}


def summed_sales(sale: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key`` with the sums of its sales, under the names of the summed columns."""
    return sale.groupBy(key).agg(*[F.sum(c).alias(c) for c in ["quantity", "total_excluding_tax", "profit"]])


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

_CITY = f"({CLEAN_CITY_DIM_SQL})"

HEADLINE_KPIS_SQL = f"""
SELECT CAST(count(DISTINCT sale_key) AS BIGINT) AS Transactions, min(invoice_date_key) AS FirstDate,
       max(invoice_date_key) AS LastDate, CAST(sum(total_excluding_tax) AS DECIMAL(38,2)) AS Revenue,
       CAST(sum(profit) AS DECIMAL(38,2)) AS Profit, {pct_sql('sum(profit)', 'sum(total_excluding_tax)')} AS MarginPct,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS Customers,
       CAST(count(DISTINCT stock_item_key) AS BIGINT) AS Products,
       CAST(count(DISTINCT salesperson_key) AS BIGINT) AS Salespeople,
       CAST((SELECT count(DISTINCT c.Territory) FROM sale s2 JOIN {_CITY} c ON s2.city_key = c.CityKey) AS BIGINT)
         AS Territories
FROM sale
"""

ANNUAL_REVENUE_VS_TARGET_SQL = f"""
WITH r AS (SELECT CAST(year(invoice_date_key) AS INTEGER) AS Year, sum(total_excluding_tax) AS Revenue
           FROM sale WHERE invoice_date_key IS NOT NULL GROUP BY 1),
 t AS (SELECT CAST(year(MonthStart) AS INTEGER) AS Year, sum(TargetRevenue) AS Target FROM ({CLEAN_TARGETS_SQL}) GROUP BY 1),
 j AS (SELECT COALESCE(r.Year, t.Year) AS Year, COALESCE(r.Revenue, 0) AS Revenue, t.Target
       FROM r FULL OUTER JOIN t ON r.Year = t.Year)
SELECT Year, CAST(Revenue AS DECIMAL(38,2)) AS Revenue, CAST(Target AS DECIMAL(38,2)) AS Target,
       CAST(Revenue - Target AS DECIMAL(38,2)) AS Variance,
       CASE WHEN Target IS NULL THEN NULL WHEN Revenue >= Target THEN 'green' ELSE 'red' END AS Status
FROM j
"""


def company_grid_sql(metric_col: str) -> str:
    return f"""
WITH d AS (SELECT *, CAST(date_trunc('month', invoice_date_key) AS DATE) AS MonthStart FROM sale
           WHERE invoice_date_key IS NOT NULL),
 v AS (SELECT MonthStart, sum({metric_col}) AS Value FROM d GROUP BY 1),
 sp AS (SELECT min(MonthStart) AS lo, max(MonthStart) AS hi, max(invoice_date_key) AS last FROM d),
 m AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS MonthStart FROM sp)
SELECT m.MonthStart, CAST(COALESCE(v.Value, 0) AS DECIMAL(38,2)) AS Value, sp.lo AS SpanStart, sp.hi AS SpanEnd,
       sp.last AS LastDate
FROM m LEFT JOIN v ON m.MonthStart = v.MonthStart, sp
"""


MONTHLY_TREND_SQL = f"SELECT MonthStart, Value FROM ({company_grid_sql('total_excluding_tax')})"

TERRITORY_SHARE_SQL = f"""
WITH r AS (SELECT c.Territory, CAST(sum(s.total_excluding_tax) AS DECIMAL(38,2)) AS Value
           FROM sale s LEFT JOIN {_CITY} c ON s.city_key = c.CityKey GROUP BY 1)
SELECT Territory, Value, {pct_sql('Value', '(SELECT sum(Value) FROM r)')} AS SharePct FROM r
"""


def _forecast_sql(series_sql: str, y: str, fit: str, keep: str) -> str:
    return f"""
WITH s AS ({series_sql}),
 x AS (SELECT *, CAST((year(MonthStart) * 12 + month(MonthStart)) - (year(SpanStart) * 12 + month(SpanStart)) AS DOUBLE) AS t,
              ({fit}) AS fit,
              CASE WHEN LastDate = last_day(LastDate) THEN SpanEnd ELSE CAST(SpanEnd - INTERVAL 1 MONTH AS DATE) END AS lc
       FROM s),
 c AS (SELECT regr_slope(CAST({y} AS DOUBLE), t) AS b, regr_intercept(CAST({y} AS DOUBLE), t) AS a, count(*) AS n
       FROM x WHERE fit),
 h AS (SELECT DISTINCT SpanStart, lc FROM x),
 pts AS (SELECT MonthStart FROM x WHERE fit
         UNION
         SELECT CAST(lc + to_months(CAST(k AS INTEGER)) AS DATE) FROM h, range(1, 13) r(k))
SELECT p.MonthStart, CAST(x.{y} AS DECIMAL(38,2)) AS {keep},
       CASE WHEN c.n >= 2 THEN c.a + c.b * ((year(p.MonthStart) * 12 + month(p.MonthStart)) -
                                             (SELECT year(SpanStart) * 12 + month(SpanStart) FROM h)) END AS Trend
FROM pts p LEFT JOIN x ON p.MonthStart = x.MonthStart, c
"""


REVENUE_FORECAST_SQL = _forecast_sql(company_grid_sql("total_excluding_tax"), "Value",
                                     "NOT (MonthStart = SpanEnd AND LastDate <> last_day(LastDate))", "Actual")

ROLLING_12M_FORECAST_SQL = _forecast_sql(
    f"""SELECT *, sum(Value) OVER (ORDER BY MonthStart ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS Rolling12
        FROM ({company_grid_sql('total_excluding_tax')})""",
    "Rolling12",
    "(year(MonthStart) * 12 + month(MonthStart)) - (year(SpanStart) * 12 + month(SpanStart)) >= 11 "
    "AND NOT (MonthStart = SpanEnd AND LastDate <> last_day(LastDate))", "Rolling12")

REVENUE_BY_SALESPERSON_SQL = f"""
WITH r AS (SELECT salesperson_key AS SalespersonKey, CAST(sum(total_excluding_tax) AS DECIMAL(38,2)) AS Revenue
           FROM sale WHERE salesperson_key IS NOT NULL GROUP BY 1)
SELECT r.SalespersonKey, e.Employee AS Salesperson, r.Revenue,
       CAST(rank() OVER (ORDER BY r.Revenue DESC) AS BIGINT) AS Rank
FROM r LEFT JOIN ({CLEAN_EMPLOYEE_DIM_SQL}) e ON r.SalespersonKey = e.EmployeeKey
"""

MONTHLY_TARGET_VARIANCE_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('month', invoice_date_key) AS DATE) AS MonthStart, sum(total_excluding_tax) AS Revenue
           FROM sale WHERE invoice_date_key IS NOT NULL GROUP BY 1),
 t AS (SELECT MonthStart, sum(TargetRevenue) AS Target FROM ({CLEAN_TARGETS_SQL}) GROUP BY 1),
 j AS (SELECT COALESCE(r.MonthStart, t.MonthStart) AS MonthStart, CAST(COALESCE(r.Revenue, 0) AS DECIMAL(38,2)) AS Revenue,
              CAST(t.Target AS DECIMAL(38,2)) AS Target FROM r FULL OUTER JOIN t ON r.MonthStart = t.MonthStart)
SELECT MonthStart, Revenue, Target, CAST(Revenue - Target AS DECIMAL(38,2)) AS Variance,
       {pct_sql('Revenue - Target', 'Target')} AS VariancePct
FROM j
"""

QUARTERLY_YTD_VS_TARGET_SQL = f"""
WITH r AS (SELECT CAST(year(invoice_date_key) AS INTEGER) AS Year, CAST(quarter(invoice_date_key) AS INTEGER) AS Quarter,
                  sum(total_excluding_tax) AS q_rev FROM sale WHERE invoice_date_key IS NOT NULL GROUP BY 1, 2),
 t AS (SELECT CAST(year(MonthStart) AS INTEGER) AS Year, CAST(quarter(MonthStart) AS INTEGER) AS Quarter,
              sum(TargetRevenue) AS q_tgt FROM ({CLEAN_TARGETS_SQL}) GROUP BY 1, 2),
 y AS (SELECT Year FROM r UNION SELECT Year FROM t),
 g AS (SELECT Year, CAST(q AS INTEGER) AS Quarter FROM y, range(1, 5) x(q)),
 j AS (SELECT g.Year, g.Quarter, r.q_rev, t.q_tgt FROM g LEFT JOIN r USING (Year, Quarter) LEFT JOIN t USING (Year, Quarter))
SELECT Year, Quarter,
       CAST(sum(COALESCE(q_rev, 0)) OVER w AS DECIMAL(38,2)) AS YTD_Revenue,
       CAST(sum(q_tgt) OVER w AS DECIMAL(38,2)) AS YTD_Target,
       CAST(sum(COALESCE(q_rev, 0)) OVER w - sum(q_tgt) OVER w AS DECIMAL(38,2)) AS Variance
FROM j WINDOW w AS (PARTITION BY Year ORDER BY Quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PRODUCT_MARGIN_SQL = f"""
WITH r AS (SELECT stock_item_key AS StockItemKey, CAST(sum(total_excluding_tax) AS DECIMAL(38,2)) AS Revenue,
                  CAST(sum(profit) AS DECIMAL(38,2)) AS Profit FROM sale GROUP BY 1)
SELECT r.StockItemKey, i.StockItem, r.Revenue, r.Profit, {pct_sql('r.Profit', 'r.Revenue')} AS MarginPct
FROM r LEFT JOIN ({CLEAN_STOCK_ITEM_DIM_SQL}) i ON r.StockItemKey = i.StockItemKey
"""

BUYING_GROUP_PROFIT_STREAM_SQL = f"""
SELECT u.BuyingGroup, CAST(date_trunc('month', s.invoice_date_key) AS DATE) AS MonthStart,
       CAST(sum(s.profit) AS DECIMAL(38,2)) AS Value
FROM sale s LEFT JOIN ({CLEAN_CUSTOMER_DIM_SQL}) u ON s.customer_key = u.CustomerKey
WHERE s.invoice_date_key IS NOT NULL GROUP BY 1, 2
"""

VOLUME_VS_REVENUE_SQL = """
SELECT stock_item_key AS StockItemKey, CAST(sum(quantity) AS BIGINT) AS Quantity,
       CAST(sum(total_excluding_tax) AS DECIMAL(38,2)) AS Revenue
FROM sale GROUP BY 1
"""

SHIPPING_DAYS_BY_TERRITORY_SQL = f"""
SELECT c.Territory, CAST(count(s.delivery_date_key - s.invoice_date_key) AS BIGINT) AS Deliveries,
       CAST(avg(s.delivery_date_key - s.invoice_date_key) AS DOUBLE) AS AvgShippingDays
FROM sale s LEFT JOIN {_CITY} c ON s.city_key = c.CityKey GROUP BY 1
"""

BUYING_GROUP_REVENUE_AS_SOLD_SQL = f"""
WITH v AS (SELECT DISTINCT customer_key AS k, valid_from, {clean_sql('buying_group')} AS g FROM retail_customer),
 s AS (SELECT row_number() OVER () AS i, customer_key AS k, invoice_date_key AS d, total_excluding_tax AS r
       FROM sale WHERE invoice_date_key IS NOT NULL),
 t AS (SELECT s.i, s.r, CAST(year(s.d) AS INTEGER) AS Year,
              first(v.g ORDER BY v.valid_from <= CAST(s.d AS TIMESTAMPTZ) DESC,
                    CASE WHEN v.valid_from <= CAST(s.d AS TIMESTAMPTZ) THEN -epoch_us(v.valid_from) ELSE epoch_us(v.valid_from) END) AS t,
              first(v.g ORDER BY v.valid_from DESC) AS n
       FROM s LEFT JOIN v ON v.k = s.k GROUP BY ALL),
 m AS (SELECT t AS BuyingGroup, Year, r AS sold, 0 AS restated, 0 AS came, CASE WHEN t IS DISTINCT FROM n THEN r ELSE 0 END AS gone FROM t
       UNION ALL SELECT n, Year, 0, r, CASE WHEN t IS DISTINCT FROM n THEN r ELSE 0 END, 0 FROM t)
SELECT BuyingGroup, Year, CAST(sum(sold) AS DECIMAL(38,2)) AS RevenueAsSold, CAST(sum(restated) AS DECIMAL(38,2)) AS RevenueRestated,
       CAST(sum(came) AS DECIMAL(38,2)) AS MovedIn, CAST(sum(gone) AS DECIMAL(38,2)) AS MovedOut
FROM m GROUP BY 1, 2
"""

DELIVERY_DELAY_DISTRIBUTION_SQL = f"""
WITH d AS (SELECT c.Territory, CAST(s.delivery_date_key - s.invoice_date_key AS INTEGER) AS ShippingDays, count(*) AS n
           FROM sale s LEFT JOIN {_CITY} c ON s.city_key = c.CityKey
           WHERE s.delivery_date_key IS NOT NULL AND s.invoice_date_key IS NOT NULL GROUP BY 1, 2),
 t AS (SELECT *, sum(n) OVER (PARTITION BY Territory) AS every FROM d)
SELECT Territory, ShippingDays, CAST(n AS BIGINT) AS Deliveries, {pct_sql('n', 'every')} AS SharePct FROM t
"""

CITY_SALES_MAP_SQL = f"""
SELECT s.city_key AS CityKey, c.City, c.State, c.Territory, CAST(sum(s.total_excluding_tax) AS DECIMAL(38,2)) AS Revenue,
       CAST(sum(s.profit) AS DECIMAL(38,2)) AS Profit
FROM sale s LEFT JOIN {_CITY} c ON s.city_key = c.CityKey GROUP BY 1, 2, 3, 4
"""

TOP_CUSTOMERS_SQL = f"""
WITH r AS (SELECT customer_key AS CustomerKey, CAST(sum(total_excluding_tax) AS DECIMAL(38,2)) AS Revenue
           FROM sale WHERE customer_key IS NOT NULL GROUP BY 1),
 t AS (SELECT *, row_number() OVER (ORDER BY Revenue DESC, CustomerKey) AS Position FROM r)
SELECT CAST(t.Position AS INTEGER) AS Position, t.CustomerKey, u.Customer, t.Revenue
FROM t LEFT JOIN ({CLEAN_CUSTOMER_DIM_SQL}) u ON t.CustomerKey = u.CustomerKey WHERE t.Position <= 20
"""

CITY_DETAIL_DRILLTHROUGH_SQL = f"""
SELECT s.city_key AS CityKey, c.State, c.City, CAST(sum(s.total_excluding_tax) AS DECIMAL(38,2)) AS Revenue,
       CAST(sum(s.profit) AS DECIMAL(38,2)) AS Profit, CAST(sum(s.quantity) AS BIGINT) AS Quantity
FROM sale s JOIN {_CITY} c ON s.city_key = c.CityKey
WHERE lower(c.Territory) = 'lakeside' GROUP BY 1, 2, 3
"""

CHILLER_DRY_ITEM_MIX_SQL = f"""
WITH r AS (SELECT c.Territory, CAST(year(s.invoice_date_key) AS INTEGER) AS Year,
                  CAST(sum(s.total_chiller_items) AS BIGINT) AS ChillerItems, CAST(sum(s.total_dry_items) AS BIGINT) AS DryItems
           FROM sale s LEFT JOIN {_CITY} c ON s.city_key = c.CityKey WHERE s.invoice_date_key IS NOT NULL GROUP BY 1, 2)
SELECT Territory, Year, ChillerItems, DryItems, {pct_sql('ChillerItems', 'ChillerItems + DryItems')} AS ChillerSharePct
FROM r
"""

REVENUE_BY_DELIVERY_MONTH_SQL = """
SELECT CAST(date_trunc('month', delivery_date_key) AS DATE) AS MonthStart,
       CAST(sum(total_excluding_tax) AS DECIMAL(38,2)) AS Revenue, CAST(sum(profit) AS DECIMAL(38,2)) AS Profit,
       CAST(count(*) AS BIGINT) AS Rows
FROM sale WHERE delivery_date_key IS NOT NULL GROUP BY 1
"""


# --------------------------------------------------------------------------- time intelligence and categories

def monthly_time_intelligence(sale: DataFrame) -> DataFrame:
    """Company revenue and profit per month with their YTD, prior-year value and growth.

    The report keeps these as separate measures for each metric; here they are
    one table on the gap-free month axis, computed with windows over the
    monthly rows (the fact is scanned and aggregated once).
    """
    j = (monthly_grid(dated(sale), [], "total_excluding_tax", extra={"Profit": "profit"})
         .select(MONTH_COL, F.col("Value").alias("Revenue"), "Profit"))
    ytd = (Window.partitionBy(F.year(MONTH_COL)).orderBy(MONTH_COL)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prior = Window.orderBy(MONTH_COL)
    out = j.select(MONTH_COL, "Revenue", "Profit",
                   F.sum("Revenue").over(ytd).cast("decimal(38,2)").alias("Revenue_YTD"),
                   F.sum("Profit").over(ytd).cast("decimal(38,2)").alias("Profit_YTD"),
                   F.lag("Revenue", 12).over(prior).cast("decimal(38,2)").alias("Revenue_PY"),
                   F.lag("Profit", 12).over(prior).cast("decimal(38,2)").alias("Profit_PY"))
    return out.select("*",
                      exact_pct(F.col("Revenue") - F.col("Revenue_PY"), F.col("Revenue_PY")).alias("Revenue_YoY_Pct"),
                      exact_pct(F.col("Profit") - F.col("Profit_PY"), F.abs(F.col("Profit_PY"))).alias("Profit_YoY_Pct"),
                      exact_pct(F.col("Profit"), F.col("Revenue")).alias("MarginPct"))


def customer_category_revenue(sale: DataFrame, customer_dim: DataFrame,
                              customer_raw: DataFrame | None = None) -> DataFrame:
    """Revenue, profit, margin and customers per customer category and year.

    The fact is reduced to customer x year before meeting the customer
    dimension, which grows with the business.
    """
    per = dated(sale).groupBy("customer_key", F.year("invoice_date_key").alias("Year")).agg(
        F.sum("total_excluding_tax").alias("rev"), F.sum("profit").alias("prof"))
    cats = bounded_broadcast(customer_dim.select(F.col("CustomerKey").alias("__u"), "Category"), customer_raw)
    j = per.join(cats, per["customer_key"] == cats["__u"], "left")
    agg = j.groupBy("Category", "Year").agg(money_sum("rev").alias("Revenue"), money_sum("prof").alias("Profit"),
                                            F.count("customer_key").cast("bigint").alias("Customers"))
    return agg.select("Category", "Year", "Revenue", "Profit",
                      exact_pct(F.col("Profit"), F.col("Revenue")).alias("MarginPct"), "Customers")


def run_monthly_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_time_intelligence(_sale(spark, data_dir))


def run_customer_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_input(spark, data_dir, "retail_customer")
    return customer_category_revenue(_sale(spark, data_dir), clean_customer_dim(raw), raw)


MONTHLY_TIME_INTELLIGENCE_SQL = f"""
WITH r AS (SELECT MonthStart, Value AS Revenue FROM ({company_grid_sql('total_excluding_tax')})),
 p AS (SELECT MonthStart, Value AS Profit FROM ({company_grid_sql('profit')})),
 j AS (SELECT r.MonthStart, r.Revenue, p.Profit FROM r JOIN p USING (MonthStart)),
 w AS (SELECT *,
         CAST(sum(Revenue) OVER (PARTITION BY year(MonthStart) ORDER BY MonthStart
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS Revenue_YTD,
         CAST(sum(Profit) OVER (PARTITION BY year(MonthStart) ORDER BY MonthStart
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS Profit_YTD,
         CAST(lag(Revenue, 12) OVER (ORDER BY MonthStart) AS DECIMAL(38,2)) AS Revenue_PY,
         CAST(lag(Profit, 12) OVER (ORDER BY MonthStart) AS DECIMAL(38,2)) AS Profit_PY
       FROM j)
SELECT MonthStart, Revenue, Profit, Revenue_YTD, Profit_YTD, Revenue_PY, Profit_PY,
       {pct_sql('Revenue - Revenue_PY', 'Revenue_PY')} AS Revenue_YoY_Pct,
       {pct_sql('Profit - Profit_PY', 'abs(Profit_PY)')} AS Profit_YoY_Pct,
       {pct_sql('Profit', 'Revenue')} AS MarginPct
FROM w
"""

CUSTOMER_CATEGORY_REVENUE_SQL = f"""
WITH r AS (SELECT u.Category, CAST(year(s.invoice_date_key) AS INTEGER) AS Year,
                  CAST(sum(s.total_excluding_tax) AS DECIMAL(38,2)) AS Revenue, CAST(sum(s.profit) AS DECIMAL(38,2)) AS Profit,
                  CAST(count(DISTINCT s.customer_key) AS BIGINT) AS Customers
           FROM sale s LEFT JOIN ({CLEAN_CUSTOMER_DIM_SQL}) u ON s.customer_key = u.CustomerKey
           WHERE s.invoice_date_key IS NOT NULL GROUP BY 1, 2)
SELECT Category, Year, Revenue, Profit, {pct_sql('Profit', 'Revenue')} AS MarginPct, Customers FROM r
"""


def customer_retention_by_month(sale: DataFrame) -> DataFrame:
    """Customers buying each month and how many of them also bought in the twelve months before.

    The fact is reduced to distinct (customer, month) pairs first; a window
    over each customer's months (at most one row per month, so even the
    cash-sale customer's partition stays small) finds the previous purchase
    month. Null customer keys are not customers.
    """
    pairs = (dated(sale).where(F.col("customer_key").isNotNull())
             .select("customer_key", MONTH_COL).distinct())
    prev = F.lag(MONTH_COL).over(Window.partitionBy("customer_key").orderBy(MONTH_COL))
    flagged = pairs.withColumn("__prev", prev).withColumn(
        "__retained", F.col("__prev").isNotNull() & (F.col("__prev") >= F.add_months(MONTH_COL, -12)))
    per = flagged.groupBy(MONTH_COL).agg(F.count(F.lit(1)).cast("bigint").alias("Customers"),
                                         F.count_if("__retained").cast("bigint").alias("Retained"))
    return per.select(MONTH_COL, "Customers", "Retained",
                      exact_pct(F.col("Retained"), F.col("Customers")).alias("RetainedPct"))


def run_customer_retention_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention_by_month(_sale(spark, data_dir))


CUSTOMER_RETENTION_BY_MONTH_SQL = f"""
WITH p AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', invoice_date_key) AS DATE) AS MonthStart
           FROM sale WHERE invoice_date_key IS NOT NULL AND customer_key IS NOT NULL),
 f AS (SELECT MonthStart,
              EXISTS (SELECT 1 FROM p q WHERE q.customer_key = p.customer_key AND q.MonthStart < p.MonthStart
                      AND q.MonthStart >= p.MonthStart - INTERVAL 12 MONTH) AS retained
       FROM p),
 g AS (SELECT MonthStart, CAST(count(*) AS BIGINT) AS Customers, CAST(count(*) FILTER (WHERE retained) AS BIGINT) AS Retained
       FROM f GROUP BY 1)
SELECT MonthStart, Customers, Retained, {pct_sql('Retained', 'Customers')} AS RetainedPct FROM g
"""
