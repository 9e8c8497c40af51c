"""Monthly scorecards: per salesperson, and per signed-in employee over their whole team."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.numeric import exact_pct
from salescope.functions.sqltext import pct_sql
from salescope.operators.access import MANAGEMENT_PAIRS_SQL, chain_pairs, upward_chains
from salescope.operators.dimensions import CLEAN_EMPLOYEE_DIM_SQL, clean_employee_dim, clean_sales_targets
from salescope.operators.measures import CLEAN_TARGETS_SQL, attainment_status, dated, money_sum
from salescope.schema import MONTH_COL
from salescope.sources.inputs import read_input

OUTLOOK_SCHEMA = ("SalespersonKey long, Year int, Actual decimal(38,2), Projected double, Expected double, "
                  "Target decimal(38,2), Status string")


def salesperson_scorecard(sale: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per salesperson and month with a sale or a target.

    The fact is reduced to salesperson x month once (revenue and profit
    together); the target join, the running total and the rank all work on
    those aggregated rows.
    """
    actual = (dated(sale).where(F.col("salesperson_key").isNotNull())
              .groupBy(F.col("salesperson_key").alias("SalespersonKey"), MONTH_COL)
              .agg(money_sum("total_excluding_tax").alias("a"), money_sum("profit").alias("p")))
    j = actual.join(targets, ["SalespersonKey", MONTH_COL], "full_outer")
    zero = F.lit(0).cast("decimal(38,2)")
    act = F.coalesce("a", zero)
    prof = F.coalesce("p", zero)
    tgt = F.col("TargetRevenue").cast("decimal(18,2)")
    base = j.select("SalespersonKey", MONTH_COL, act.alias("Actual"), prof.alias("Profit"), tgt.alias("Target"))
    ytd_w = (Window.partitionBy("SalespersonKey", F.year(MONTH_COL)).orderBy(MONTH_COL)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rank_w = Window.partitionBy(MONTH_COL).orderBy(F.desc("Actual"))
    return base.select(
        "SalespersonKey", MONTH_COL, "Actual", "Profit",
        exact_pct(F.col("Profit"), F.col("Actual")).alias("MarginPct"), "Target",
        exact_pct(F.col("Actual"), F.col("Target")).alias("AttainmentPct"),
        F.sum("Actual").over(ytd_w).cast("decimal(38,2)").alias("YTD_Revenue"),
        F.rank().over(rank_w).cast("bigint").alias("MonthRank"))


def caller_monthly_report(sale: DataFrame, employee_dim: DataFrame, targets: DataFrame, year: int = 2023) -> DataFrame:
    """The months of ``year`` for every employee who can sign in, over what they and their team sold.

    Sales and targets are summed per salesperson and month first. These sums then go to everybody
    above the salesperson, for all callers at once, so the sales are read a single time.
    """
    first, last = dt.date(year - 1, 1, 1), dt.date(year, 12, 1)
    sums = (dated(sale.where(F.col("invoice_date_key").between(F.lit(first), F.lit(dt.date(year, 12, 31)))))
            .groupBy(F.col("salesperson_key").alias("Member"), MONTH_COL)
            .agg(money_sum("total_excluding_tax").alias("Revenue")))
    goals = targets.where(F.col(MONTH_COL).between(F.lit(first), F.lit(last))).select(
        F.col("SalespersonKey").alias("Member"), MONTH_COL, "TargetRevenue")
    emails = employee_dim.where(F.col("Email").isNotNull()).select(F.col("EmployeeKey").alias("Leader"), "Email")
    scope = chain_pairs(upward_chains(employee_dim)).join(emails, "Leader").select("Email", "Member").distinct()
    team = scope.join(sums.unionByName(goals, allowMissingColumns=True), "Member").select(
        "Email", MONTH_COL, "Revenue", "TargetRevenue")
    months = emails.select("Email").distinct().select(
        "Email", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias(MONTH_COL))
    zero = F.lit(0).cast("decimal(38,2)")
    monthly = team.unionByName(months, allowMissingColumns=True).groupBy("Email", MONTH_COL).agg(
        F.coalesce(money_sum("Revenue"), zero).alias("Revenue"), money_sum("TargetRevenue").alias("Target"))
    own = Window.partitionBy("Email").orderBy(MONTH_COL)
    this_year = Window.partitionBy("Email", F.year(MONTH_COL)).orderBy(MONTH_COL).rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "Email", MONTH_COL, "Revenue", "Target", attainment_status(F.col("Revenue"), F.col("Target")).alias("Status"),
        F.sum("Revenue").over(this_year).cast("decimal(38,2)").alias("YTD"),
        F.sum("Revenue").over(own.rowsBetween(-11, 0)).cast("decimal(38,2)").alias("Rolling12"),
        F.lag("Revenue", 12).over(own).alias("PriorYear")).where(F.year(MONTH_COL) == year)


def year_end_target_outlook(sale: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each salesperson's year is heading: complete months so far, plus their trend for the rest.

    The trend is the least-squares line over all complete months since the first sale of anyone.
    Months without sales count as zero, so three sums per salesperson give the line.
    """
    sold = dated(sale).where(F.col("salesperson_key").isNotNull())
    span = sold.agg(F.min(MONTH_COL).alias("first"), F.max("invoice_date_key").alias("last")).first()
    year = span["last"].year if span["last"] else None
    if year is None:
        return sale.sparkSession.createDataFrame([], OUTLOOK_SCHEMA)

    def place(date: dt.date) -> int:
        return (date.year - span["first"].year) * 12 + date.month - span["first"].month

    last_is_whole = (span["last"] + dt.timedelta(days=1)).day == 1
    complete = place(span["last"]) + last_is_whole
    january = place(dt.date(year, 1, 1))
    ahead = range(max(january, complete), january + 12)

    t = (F.year(MONTH_COL) - span["first"].year) * 12 + F.month(MONTH_COL) - span["first"].month
    whole, value = t < complete, F.col("total_excluding_tax")
    sums = sold.groupBy(F.col("salesperson_key").alias("SalespersonKey")).agg(
        money_sum(F.when(whole & (t >= january), value)).alias("Actual"), F.sum(F.when(whole, value)).alias("y"),
        F.sum(F.when(whole, value * t)).alias("ty"))
    goals = targets.where(F.year(MONTH_COL) == year).groupBy("SalespersonKey").agg(money_sum("TargetRevenue").alias("Target"))
    mean_t = (complete - 1) / 2
    spread = sum((i - mean_t) ** 2 for i in range(complete))
    y, ty = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("y", "ty"))
    if not ahead:
        projected = F.lit(0.0)
    elif complete < 2:
        projected = F.lit(None).cast("double")
    else:
        slope = (ty - y * mean_t) / spread
        projected = len(ahead) * y / complete + slope * (sum(ahead) - len(ahead) * mean_t)
    actual = F.coalesce("Actual", F.lit(0).cast("decimal(38,2)"))
    expected = actual.cast("double") + projected
    return sums.join(goals, "SalespersonKey", "full_outer").select(
        "SalespersonKey", F.lit(year).alias("Year"), actual.alias("Actual"), projected.alias("Projected"),
        expected.alias("Expected"), "Target",
        F.when(expected.isNotNull(), attainment_status(expected, F.col("Target"))).alias("Status"))


def run_year_end_target_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_end_target_outlook(read_input(spark, data_dir, "sale"),
                                   clean_sales_targets(read_input(spark, data_dir, "sales_target")))


def run_caller_monthly_report(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    return caller_monthly_report(read_input(spark, data_dir, "sale"), clean_employee_dim(read_input(spark, data_dir, "employee")),
                                 clean_sales_targets(read_input(spark, data_dir, "sales_target")), year)


def run_salesperson_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return salesperson_scorecard(read_input(spark, data_dir, "sale"),
                                 clean_sales_targets(read_input(spark, data_dir, "sales_target")))


SALESPERSON_SCORECARD_SQL = f"""
WITH a AS (SELECT salesperson_key AS SalespersonKey, CAST(date_trunc('month', invoice_date_key) AS DATE) AS MonthStart,
                  sum(total_excluding_tax) AS a, sum(profit) AS p
           FROM sale WHERE salesperson_key IS NOT NULL AND invoice_date_key IS NOT NULL GROUP BY 1, 2),
 t AS ({CLEAN_TARGETS_SQL}),
 j AS (SELECT COALESCE(a.SalespersonKey, t.SalespersonKey) AS SalespersonKey,
              COALESCE(a.MonthStart, t.MonthStart) AS MonthStart,
              CAST(COALESCE(a.a, 0) AS DECIMAL(38,2)) AS Actual, CAST(COALESCE(a.p, 0) AS DECIMAL(38,2)) AS Profit,
              CAST(t.TargetRevenue AS DECIMAL(18,2)) AS Target
       FROM a FULL OUTER JOIN t ON a.SalespersonKey = t.SalespersonKey AND a.MonthStart = t.MonthStart)
SELECT SalespersonKey, MonthStart, Actual, Profit, {pct_sql('Profit', 'Actual')} AS MarginPct, Target,
       {pct_sql('Actual', 'Target')} AS AttainmentPct,
       CAST(sum(Actual) OVER (PARTITION BY SalespersonKey, year(MonthStart) ORDER BY MonthStart
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS YTD_Revenue,
       CAST(rank() OVER (PARTITION BY MonthStart ORDER BY Actual DESC) AS BIGINT) AS MonthRank
FROM j
"""

CALLER_MONTHLY_REPORT_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEE_DIM_SQL}),
 scope AS (SELECT DISTINCT l.Email, p.Member FROM ({MANAGEMENT_PAIRS_SQL}) p JOIN e l ON l.EmployeeKey = p.Leader
           WHERE l.Email IS NOT NULL),
 m AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH)) AS DATE) AS MonthStart),
 s AS (SELECT salesperson_key AS k, CAST(date_trunc('month', invoice_date_key) AS DATE) AS m,
              sum(total_excluding_tax) AS v FROM sale GROUP BY 1, 2),
 r AS (SELECT x.Email, m.MonthStart,
              COALESCE((SELECT sum(s.v) FROM scope c JOIN s ON s.k = c.Member
                        WHERE c.Email = x.Email AND s.m = m.MonthStart), 0) AS Revenue,
              (SELECT sum(t.TargetRevenue) FROM scope c JOIN ({CLEAN_TARGETS_SQL}) t ON t.SalespersonKey = c.Member
               WHERE c.Email = x.Email AND t.MonthStart = m.MonthStart) AS Target
       FROM (SELECT DISTINCT Email FROM scope) x, m),
 w AS (SELECT *, sum(Revenue) OVER (PARTITION BY Email, year(MonthStart) ORDER BY MonthStart) AS YTD,
              sum(Revenue) OVER (PARTITION BY Email ORDER BY MonthStart ROWS 11 PRECEDING) AS Rolling12,
              lag(Revenue, 12) OVER (PARTITION BY Email ORDER BY MonthStart) AS PriorYear FROM r)
SELECT Email, MonthStart, CAST(Revenue AS DECIMAL(38,2)) AS Revenue, CAST(Target AS DECIMAL(38,2)) AS Target,
       CASE WHEN Target IS NULL THEN NULL WHEN Revenue >= Target THEN 'green' ELSE 'red' END AS Status,
       CAST(YTD AS DECIMAL(38,2)) AS YTD, CAST(Rolling12 AS DECIMAL(38,2)) AS Rolling12,
       CAST(PriorYear AS DECIMAL(38,2)) AS PriorYear
FROM w WHERE year(MonthStart) = 2023
"""

YEAR_END_TARGET_OUTLOOK_SQL = f"""
WITH s AS (SELECT salesperson_key AS k, invoice_date_key AS d, total_excluding_tax AS v FROM sale
           WHERE salesperson_key IS NOT NULL AND invoice_date_key IS NOT NULL),
 b AS (SELECT date_trunc('month', min(d)) AS lo, date_trunc('month', max(d)) AS hi, max(d) AS last, year(max(d)) AS y FROM s),
 t AS (SELECT SalespersonKey AS k, sum(TargetRevenue) AS Target FROM ({CLEAN_TARGETS_SQL}), b
       WHERE year(MonthStart) = b.y GROUP BY 1),
 p AS (SELECT k FROM s UNION SELECT k FROM t),
 m AS (SELECT unnest(generate_series(lo, make_timestamp(y, 12, 1, 0, 0, 0), INTERVAL 1 MONTH)) AS m, lo, hi, last, y FROM b),
 g AS (SELECT p.k, m.m, datediff('month', m.lo, m.m) AS t, m.m < m.hi OR (m.m = m.hi AND m.last = last_day(m.last)) AS whole,
              year(m.m) = m.y AS this_year,
              COALESCE((SELECT sum(v) FROM s WHERE s.k = p.k AND date_trunc('month', s.d) = m.m), 0) AS v FROM p, m),
 f AS (SELECT k, regr_slope(v, t) AS b, regr_intercept(v, t) AS a, count(*) AS n FROM g WHERE whole GROUP BY 1),
 r AS (SELECT g.k, sum(CASE WHEN whole AND this_year THEN v ELSE 0 END) AS Actual,
              CASE WHEN bool_and(whole OR NOT this_year) THEN 0 WHEN any_value(f.n) >= 2
                   THEN sum(CASE WHEN this_year AND NOT whole THEN f.a + f.b * g.t ELSE 0 END) END AS Projected
       FROM g LEFT JOIN f ON f.k = g.k GROUP BY 1)
SELECT r.k AS SalespersonKey, CAST((SELECT y FROM b) AS INTEGER) AS Year, CAST(Actual AS DECIMAL(38,2)) AS Actual,
       CAST(Projected AS DOUBLE) AS Projected, CAST(Actual AS DOUBLE) + Projected AS Expected,
       CAST(Target AS DECIMAL(38,2)) AS Target,
       CASE WHEN Target IS NULL OR Projected IS NULL THEN NULL
            WHEN CAST(Actual AS DOUBLE) + Projected >= Target THEN 'green' ELSE 'red' END AS Status
FROM r LEFT JOIN t ON t.k = r.k
"""
