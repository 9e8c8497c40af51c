"""Measures and time intelligence over the sale fact.

Measures are aggregate expressions applied after filters and grouping. Time
measures (year to date, rolling twelve months, period over period, trends)
run their windows on the aggregated monthly series, never on fact rows, and
on a gap-free month grid so that ``lag`` and frames count calendar months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import month_index, month_sequence, month_start
from salescope.functions.numeric import exact_pct
from salescope.functions.sqltext import pct_sql
from salescope.operators.dimensions import CLEAN_CITY_DIM_SQL, clean_city_dim, clean_sales_targets, with_territory
from salescope.schema import MONTH_COL
from salescope.sources.inputs import read_input

METRICS = {"Revenue": "total_excluding_tax", "Profit": "profit"}


def metric_column(metric: str) -> str:
    """The fact column behind a metric switch value ('Revenue' or 'Profit')."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {sorted(METRICS)}, not {metric!r}")
    return METRICS[metric]


def money_sum(c: str | Column) -> Column:
    """Sum of a money column as ``decimal(38,2)``."""
    return F.sum(c).cast("decimal(38,2)")


def dated(sale: DataFrame) -> DataFrame:
    """Rows with an invoice date, with their ``MonthStart``; that of a tier table is kept, as it prunes partitions."""
    rows = sale.where(F.col("invoice_date_key").isNotNull())
    return rows if MONTH_COL in sale.columns else rows.withColumn(MONTH_COL, month_start("invoice_date_key"))


def measures(model: DataFrame, by: list[str], where: Column | None = None) -> DataFrame:
    """Revenue, profit, margin, quantity and transactions at any grain of the star-schema view.

    ``model`` is :func:`salescope.operators.dimensions.sales_with_dimensions`
    output (or a filtered view of it); ``where`` is applied before grouping,
    the way a report's filters apply before its measures. Grouping on no
    columns gives the grand total.
    """
    rows = model.where(where) if where is not None else model
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    agg = grouped.agg(money_sum("Revenue").alias("Revenue"), money_sum("Profit").alias("Profit"),
                      F.sum("Quantity").cast("bigint").alias("Quantity"),
                      F.count_distinct("SaleKey").cast("bigint").alias("Transactions"))
    return agg.select(*by, "Revenue", "Profit", exact_pct(F.col("Profit"), F.col("Revenue")).alias("MarginPct"),
                      "Quantity", "Transactions")


def sales_measures(sale: DataFrame, city_dim: DataFrame, city_raw: DataFrame | None = None) -> DataFrame:
    """Revenue, profit, margin, quantity and transactions per territory and month."""
    rows = with_territory(dated(sale), city_dim, city_raw)
    return (rows.groupBy("Territory", MONTH_COL)
            .agg(money_sum("total_excluding_tax").alias("Revenue"),
                 money_sum("profit").alias("Profit"),
                 F.sum("quantity").cast("bigint").alias("Quantity"),
                 F.count_distinct("sale_key").cast("bigint").alias("Transactions"))
            .select("Territory", MONTH_COL, "Revenue", "Profit",
                    exact_pct(F.col("Profit"), F.col("Revenue")).alias("MarginPct"),
                    "Quantity", "Transactions"))


def monthly_grid(rows: DataFrame, groups: list[str], value: str | Column,
                 extra: dict[str, str] | None = None) -> DataFrame:
    """Gap-free monthly series of ``sum(value)`` per group.

    ``rows`` are dated fact rows with ``MonthStart``. The span runs from the
    first to the last month with a sale over all groups; every group that
    occurs gets every month of it, 0 where it had no rows. Also returns the
    span bounds and the greatest invoice date, for completeness tests.
    ``extra`` adds further sums (name -> column) from the same aggregation.
    A group's months are gathered into one map, from which the grid takes its
    values, so the fact is read once and nothing is joined.
    """
    extra = extra or {}
    vals = rows.groupBy(*groups, MONTH_COL).agg(
        money_sum(value).alias("Value"), F.max("invoice_date_key").alias("__last"),
        *[money_sum(col).alias(name) for name, col in extra.items()])
    every = Window.partitionBy()
    held = F.map_from_entries(F.collect_list(F.struct(MONTH_COL, F.struct("Value", *extra))))
    spans = (vals.groupBy(*groups)
             .agg(F.min(MONTH_COL).alias("lo"), F.max(MONTH_COL).alias("hi"), F.max("__last").alias("last"),
                  held.alias("__held"))
             .select(*groups, "__held", F.min("lo").over(every).alias("SpanStart"),
                     F.max("hi").over(every).alias("SpanEnd"), F.max("last").over(every).alias("LastDate")))
    grid = spans.select("*", F.explode(month_sequence(F.col("SpanStart"), F.col("SpanEnd"))).alias(MONTH_COL))
    month = F.col("__held")[F.col(MONTH_COL)]
    zero = F.lit(0).cast("decimal(38,2)")
    return grid.select(*groups, MONTH_COL, *[F.coalesce(month[name], zero).alias(name) for name in ["Value", *extra]],
                       "SpanStart", "SpanEnd", "LastDate")


def territory_series(sale: DataFrame, city_dim: DataFrame, metric: str = "Revenue",
                     city_raw: DataFrame | None = None) -> DataFrame:
    """Monthly metric per territory on the gap-free grid (NULL territory included)."""
    rows = with_territory(dated(sale), city_dim, city_raw)
    return monthly_grid(rows, ["Territory"], metric_column(metric))


def year_to_date(series: DataFrame, groups: list[str]) -> DataFrame:
    """Running total of ``Value`` within each calendar year, per group."""
    w = (Window.partitionBy(*groups, F.year(MONTH_COL)).orderBy(MONTH_COL)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return series.withColumn("YTD", F.sum("Value").over(w).cast("decimal(38,2)"))


def rolling_12(series: DataFrame, groups: list[str]) -> DataFrame:
    """Sum of ``Value`` over this month and the eleven before; ``Full`` when all lie in the span."""
    w = Window.partitionBy(*groups).orderBy(month_index(MONTH_COL)).rangeBetween(-11, 0)
    return (series.withColumn("Rolling12", F.sum("Value").over(w).cast("decimal(38,2)"))
            .withColumn("Full", month_index(MONTH_COL) - month_index("SpanStart") >= 11))


def period_change(series: DataFrame, groups: list[str], months: int = 12) -> DataFrame:
    """Value ``months`` earlier, the change and the growth percent."""
    w = Window.partitionBy(*groups).orderBy(MONTH_COL)
    out = series.withColumn("Prior", F.lag("Value", months).over(w).cast("decimal(38,2)"))
    out = out.withColumn("Change", (F.col("Value") - F.col("Prior")).cast("decimal(38,2)"))
    return out.withColumn("GrowthPct", exact_pct(F.col("Change"), F.col("Prior")))


def target_variance(sale: DataFrame, targets: DataFrame) -> DataFrame:
    """Actual revenue beside target per salesperson and month.

    Both sides are aggregated to salesperson x month before a full outer join,
    so a target is never multiplied by the number of sales.
    """
    actual = (dated(sale).where(F.col("salesperson_key").isNotNull())
              .groupBy(F.col("salesperson_key").alias("SalespersonKey"), MONTH_COL)
              .agg(money_sum("total_excluding_tax").alias("Actual")))
    joined = actual.join(targets, ["SalespersonKey", MONTH_COL], "full_outer")
    act = F.coalesce("Actual", F.lit(0).cast("decimal(38,2)"))
    tgt = F.col("TargetRevenue")
    return joined.select(
        "SalespersonKey", MONTH_COL, act.alias("Actual"), tgt.cast("decimal(18,2)").alias("Target"),
        (act - tgt).cast("decimal(38,2)").alias("Variance"),
        exact_pct(act, tgt).alias("AttainmentPct"),
        attainment_status(act, tgt).alias("Status"))


def attainment_status(actual: Column, target: Column) -> Column:
    """'green' when actual reaches the target, 'red' below it, NULL without a target."""
    return (F.when(target.isNull(), F.lit(None).cast("string"))
            .when(actual >= target, F.lit("green")).otherwise(F.lit("red")))


def dynamic_salesperson_rank(sale: DataFrame, city_dim: DataFrame, year: int | None = None,
                             territory: str | None = None, city_raw: DataFrame | None = None) -> DataFrame:
    """Revenue rank of salespeople after the caller's year and territory filters.

    The rank window runs over one row per salesperson, a set bounded by the
    staff list.
    """
    rows = sale
    if year is not None:
        rows = rows.where(F.col("invoice_date_key").between(F.lit(dt.date(int(year), 1, 1)), F.lit(dt.date(int(year), 12, 31))))
    if territory is not None:
        rows = with_territory(rows, city_dim, city_raw).where(
            F.lower(F.col("Territory")) == F.lit(territory.strip().lower()))
    revenue = (rows.where(F.col("salesperson_key").isNotNull())
               .groupBy(F.col("salesperson_key").alias("SalespersonKey"))
               .agg(money_sum("total_excluding_tax").alias("Revenue")))
    return revenue.withColumn("Rank", F.rank().over(Window.orderBy(F.desc("Revenue"))).cast("bigint"))


def linear_trend(series: DataFrame, groups: list[str], y: str, fit: Column, horizon: int,
                 keep: str) -> DataFrame:
    """Least-squares line ``y = a + b t`` per group, ``t`` = months after the span start.

    ``fit`` marks the points used for the fit. The output holds the fit points
    plus ``horizon`` months after the last complete month; months beyond the
    series get a NULL ``keep`` column. ``Trend`` is NULL with fewer than two
    fit points. Coefficients are window aggregates over each group's monthly
    rows, so no join is needed.
    """
    t = (month_index(MONTH_COL) - month_index("SpanStart")).cast("double")
    w = Window.partitionBy(*groups)
    yv = F.when(fit, F.col(y).cast("double"))
    tv = F.when(fit, t)
    complete = F.col("LastDate") == F.last_day("LastDate")
    with_t = (series.withColumn("__fit", fit)
              .withColumn("__b", F.regr_slope(yv, tv).over(w))
              .withColumn("__a", F.regr_intercept(yv, tv).over(w))
              .withColumn("__n", F.regr_count(yv, tv).over(w))
              .withColumn("__lc", F.when(complete, F.col("SpanEnd")).otherwise(F.add_months("SpanEnd", -1))))
    inside = with_t.where(F.col("__fit") | ((F.col(MONTH_COL) > F.col("__lc")) &
                                           (F.col(MONTH_COL) <= F.add_months("__lc", horizon))))
    inside = inside.select(*groups, MONTH_COL, "SpanStart", F.col(y).alias(keep), "__a", "__b", "__n")
    heads = with_t.dropDuplicates(groups or ["SpanStart"])
    beyond = (heads.select(*groups, "SpanStart", "SpanEnd", "__lc", "__a", "__b", "__n",
                           F.explode(F.sequence(F.lit(1), F.lit(max(horizon, 1)))).alias("__k"))
              .where(F.col("__k") <= F.lit(horizon))
              .select(*groups, F.add_months("__lc", F.col("__k")).alias(MONTH_COL), "SpanStart", "SpanEnd",
                      "__a", "__b", "__n")
              .where(F.col(MONTH_COL) > F.col("SpanEnd"))
              .select(*groups, MONTH_COL, "SpanStart", F.lit(None).cast("decimal(38,2)").alias(keep),
                      "__a", "__b", "__n"))
    out = inside.unionByName(beyond)
    trend = F.when(F.col("__n") >= 2, F.col("__a") + F.col("__b") * t)
    return out.select(*groups, MONTH_COL, keep, trend.alias("Trend"))


def complete_month(c_month: str = MONTH_COL) -> Column:
    """True unless the month is the span's last and the data stops before its last day."""
    return ~((F.col(c_month) == F.col("SpanEnd")) & (F.col("LastDate") != F.last_day("LastDate")))


def trend_forecast(sale: DataFrame, city_dim: DataFrame, horizon: int = 12,
                   city_raw: DataFrame | None = None) -> DataFrame:
    """Per-territory linear trend of monthly revenue, fitted on complete months."""
    series = territory_series(sale, city_dim, "Revenue", city_raw)
    return linear_trend(series, ["Territory"], "Value", complete_month(), horizon, "Actual")


# --------------------------------------------------------------------------- jobs
# Each job reads its input tables from a data folder and runs the operator with its defaults.

def _city(spark: SparkSession, data_dir: str):
    raw = read_input(spark, data_dir, "city")
    return clean_city_dim(raw), raw


def run_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    dim, raw = _city(spark, data_dir)
    return sales_measures(read_input(spark, data_dir, "sale"), dim, raw)


def run_year_to_date(spark: SparkSession, data_dir: str, metric: str = "Revenue") -> DataFrame:
    dim, raw = _city(spark, data_dir)
    series = territory_series(read_input(spark, data_dir, "sale"), dim, metric, raw)
    return year_to_date(series, ["Territory"]).select("Territory", MONTH_COL, "Value", "YTD")


def run_rolling_12_month_total(spark: SparkSession, data_dir: str, metric: str = "Revenue") -> DataFrame:
    dim, raw = _city(spark, data_dir)
    series = territory_series(read_input(spark, data_dir, "sale"), dim, metric, raw)
    return rolling_12(series, ["Territory"]).select("Territory", MONTH_COL, "Value", "Rolling12", "Full")


def run_period_over_period_change(spark: SparkSession, data_dir: str, metric: str = "Revenue",
                                  months: int = 12) -> DataFrame:
    dim, raw = _city(spark, data_dir)
    series = territory_series(read_input(spark, data_dir, "sale"), dim, metric, raw)
    return period_change(series, ["Territory"], months).select(
        "Territory", MONTH_COL, "Value", "Prior", "Change", "GrowthPct")


def run_target_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = clean_sales_targets(read_input(spark, data_dir, "sales_target"))
    return target_variance(read_input(spark, data_dir, "sale"), targets)


def run_dynamic_salesperson_rank(spark: SparkSession, data_dir: str, year: int | None = None,
                                 territory: str | None = None) -> DataFrame:
    dim, raw = _city(spark, data_dir)
    return dynamic_salesperson_rank(read_input(spark, data_dir, "sale"), dim, year, territory, raw)


def run_trend_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    dim, raw = _city(spark, data_dir)
    return trend_forecast(read_input(spark, data_dir, "sale"), dim, horizon, raw)


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

TERRITORY_ROWS_SQL = f"""
SELECT s.*, c.Territory, CAST(date_trunc('month', s.invoice_date_key) AS DATE) AS MonthStart
FROM sale s LEFT JOIN ({CLEAN_CITY_DIM_SQL}) c ON s.city_key = c.CityKey
"""

SALES_MEASURES_SQL = f"""
WITH r AS ({TERRITORY_ROWS_SQL}),
 g AS (SELECT Territory, MonthStart, CAST(sum(total_excluding_tax) AS DECIMAL(38,2)) AS Revenue,
              CAST(sum(profit) AS DECIMAL(38,2)) AS Profit, CAST(sum(quantity) AS BIGINT) AS Quantity,
              CAST(count(DISTINCT sale_key) AS BIGINT) AS Transactions
       FROM r WHERE invoice_date_key IS NOT NULL GROUP BY Territory, MonthStart)
SELECT Territory, MonthStart, Revenue, Profit, {pct_sql('Profit', 'Revenue')} AS MarginPct, Quantity, Transactions FROM g
"""


def territory_grid_sql(metric_col: str) -> str:
    """DuckDB: gap-free (Territory, MonthStart, Value) grid with span bounds."""
    return f"""
WITH r AS ({TERRITORY_ROWS_SQL}),
 d AS (SELECT * FROM r WHERE invoice_date_key IS NOT NULL),
 v AS (SELECT Territory, MonthStart, CAST(sum({metric_col}) AS DECIMAL(38,2)) AS Value FROM d GROUP BY ALL),
 sp AS (SELECT min(MonthStart) AS lo, max(MonthStart) AS hi, max(invoice_date_key) AS last FROM d),
 t AS (SELECT DISTINCT Territory FROM d),
 m AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS MonthStart FROM sp),
 g AS (SELECT t.Territory, m.MonthStart FROM t, m)
SELECT g.Territory, g.MonthStart, COALESCE(v.Value, 0) AS Value, sp.lo AS SpanStart, sp.hi AS SpanEnd,
       sp.last AS LastDate
FROM g LEFT JOIN v ON g.Territory IS NOT DISTINCT FROM v.Territory AND g.MonthStart = v.MonthStart, sp
"""


YEAR_TO_DATE_SQL = f"""
WITH s AS ({territory_grid_sql('total_excluding_tax')})
SELECT Territory, MonthStart, CAST(Value AS DECIMAL(38,2)) AS Value,
       CAST(sum(Value) OVER (PARTITION BY Territory, year(MonthStart) ORDER BY MonthStart
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS YTD
FROM s
"""

ROLLING_12_MONTH_TOTAL_SQL = f"""
WITH s AS ({territory_grid_sql('total_excluding_tax')})
SELECT Territory, MonthStart, CAST(Value AS DECIMAL(38,2)) AS Value,
       CAST(sum(Value) OVER (PARTITION BY Territory ORDER BY MonthStart
                             ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS Rolling12,
       (year(MonthStart) * 12 + month(MonthStart)) - (year(SpanStart) * 12 + month(SpanStart)) >= 11 AS Full
FROM s
"""

PERIOD_OVER_PERIOD_CHANGE_SQL = f"""
WITH s AS ({territory_grid_sql('total_excluding_tax')}),
 p AS (SELECT Territory, MonthStart, CAST(Value AS DECIMAL(38,2)) AS Value,
              CAST(lag(Value, 12) OVER (PARTITION BY Territory ORDER BY MonthStart) AS DECIMAL(38,2)) AS Prior
       FROM s)
SELECT Territory, MonthStart, Value, Prior, CAST(Value - Prior AS DECIMAL(38,2)) AS Change,
       {pct_sql('Value - Prior', 'Prior')} AS GrowthPct
FROM p
"""

CLEAN_TARGETS_SQL = """
SELECT DISTINCT salesperson_key AS SalespersonKey, month_start AS MonthStart, target_revenue AS TargetRevenue
FROM sales_target WHERE target_revenue IS NOT NULL
"""

TARGET_VARIANCE_SQL = f"""
WITH a AS (SELECT salesperson_key AS SalespersonKey, CAST(date_trunc('month', invoice_date_key) AS DATE) AS MonthStart,
                  CAST(sum(total_excluding_tax) AS DECIMAL(38,2)) AS Actual
           FROM sale WHERE salesperson_key IS NOT NULL AND invoice_date_key IS NOT NULL GROUP BY ALL),
 t AS ({CLEAN_TARGETS_SQL}),
 j AS (SELECT COALESCE(a.SalespersonKey, t.SalespersonKey) AS SalespersonKey,
              COALESCE(a.MonthStart, t.MonthStart) AS MonthStart,
              COALESCE(a.Actual, 0) AS Actual, t.TargetRevenue AS Target
       FROM a FULL OUTER JOIN t ON a.SalespersonKey = t.SalespersonKey AND a.MonthStart = t.MonthStart)
SELECT SalespersonKey, MonthStart, CAST(Actual AS DECIMAL(38,2)) AS Actual, CAST(Target AS DECIMAL(18,2)) AS Target,
       CAST(Actual - Target AS DECIMAL(38,2)) AS Variance, {pct_sql('Actual', 'Target')} AS AttainmentPct,
       CASE WHEN Target IS NULL THEN NULL WHEN Actual >= Target THEN 'green' ELSE 'red' END AS Status
FROM j
"""

DYNAMIC_SALESPERSON_RANK_SQL = """
WITH r AS (SELECT salesperson_key AS SalespersonKey, CAST(sum(total_excluding_tax) AS DECIMAL(38,2)) AS Revenue
           FROM sale WHERE salesperson_key IS NOT NULL GROUP BY 1)
SELECT SalespersonKey, Revenue, CAST(rank() OVER (ORDER BY Revenue DESC) AS BIGINT) AS Rank FROM r
"""

TREND_FORECAST_SQL = f"""
WITH s AS ({territory_grid_sql('total_excluding_tax')}),
 x AS (SELECT *, CAST((year(MonthStart) * 12 + month(MonthStart)) - (year(SpanStart) * 12 + month(SpanStart)) AS DOUBLE) AS t,
              NOT (MonthStart = SpanEnd AND LastDate <> last_day(LastDate)) AS fit,
              CASE WHEN LastDate = last_day(LastDate) THEN SpanEnd ELSE CAST(SpanEnd - INTERVAL 1 MONTH AS DATE) END AS lc
       FROM s),
 c AS (SELECT Territory, regr_slope(CAST(Value AS DOUBLE), t) AS b, regr_intercept(CAST(Value AS DOUBLE), t) AS a,
              count(*) AS n FROM x WHERE fit GROUP BY Territory),
 h AS (SELECT DISTINCT Territory, SpanStart, lc FROM x),
 pts AS (SELECT Territory, MonthStart, SpanStart FROM x WHERE fit
         UNION
         SELECT Territory, CAST(lc + to_months(CAST(k AS INTEGER)) AS DATE), SpanStart FROM h, range(1, 13) r(k))
SELECT p.Territory, p.MonthStart, CAST(x.Value AS DECIMAL(38,2)) AS Actual,
       CASE WHEN c.n >= 2 THEN c.a + c.b * ((year(p.MonthStart) * 12 + month(p.MonthStart)) -
                                             (year(p.SpanStart) * 12 + month(p.SpanStart))) END AS Trend
FROM pts p LEFT JOIN x ON p.Territory IS NOT DISTINCT FROM x.Territory AND p.MonthStart = x.MonthStart
     LEFT JOIN c ON p.Territory IS NOT DISTINCT FROM c.Territory
"""
