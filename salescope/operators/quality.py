"""Data-quality checks on a sale table (any tier).

The health diagnostic, its PASS/FAIL summary and the promotion gate share one
aggregation. Everything that needs a shuffle on ``sale_key`` (repeated keys)
shuffles only that one column, with map-side partial counts; the other
counters come from a scan with no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.calendar import month_start
from salescope.functions.joins import bounded_broadcast
from salescope.schema import MONTH_COL, SALE_COLUMN_NAMES
from salescope.session import ensure_checkpoint_dir
from salescope.sources.inputs import read_input

_NULL_COLS = {
    "customer_key": "Null_CustomerKeys",
    "stock_item_key": "Null_StockItemKeys",
    "salesperson_key": "Null_SalespersonKeys",
    "city_key": "Null_CityKeys",
}

# Gate check names, in the order they are reported, with the diagnostic count each one tests.
GATE_CHECKS = {
    "has_rows": "Row_Count",
    "customer_key": "Null_CustomerKeys",
    "stock_item_key": "Null_StockItemKeys",
    "salesperson_key": "Null_SalespersonKeys",
    "city_key": "Null_CityKeys",
    "sale_key_unique": "Duplicate_SaleKeys",
}


def _check_holds(name: str, count):
    """A check holds when its count is 0 (rows: above 0); a missing count never holds."""
    return count > 0 if name == "has_rows" else count == 0


class QualityGateError(RuntimeError):
    """A tier failed the promotion gate."""

    def __init__(self, tier: str, failed: list[str]):
        super().__init__(f"quality gate failed for {tier}: {', '.join(failed)}")
        self.tier = tier
        self.failed = failed


def _null_count(key: str):
    # SUM, not COUNT_IF: over an empty table the count must be NULL.
    return F.sum(F.col(key).isNull().cast("long"))


def health_detail(sale: DataFrame, tier: str = "SOURCE", key: str = "sale_key",
                  date_col: str = "invoice_date_key") -> DataFrame:
    """One diagnostic row: counts, date range, null keys, totals and repeated keys.

    Two branches are unioned and folded into one row, so the plan is a single
    job: a global aggregate over the scan, and a count of keys that occur more
    than once (``Duplicate_SaleKeys`` counts keys, not surplus rows).
    """
    totals = sale.agg(
        F.count(F.lit(1)).alias("Row_Count"),
        F.min(date_col).alias("Earliest_Date"),
        F.max(date_col).alias("Latest_Date"),
        *[_null_count(k).alias(name) for k, name in _NULL_COLS.items()],
        F.sum("total_excluding_tax").alias("Total_Revenue"),
        F.sum("profit").alias("Total_Profit"))
    repeats = (sale.groupBy(key).count()
               .agg(F.count_if(F.col("count") > 1).alias("Duplicate_SaleKeys")))
    both = totals.unionByName(repeats, allowMissingColumns=True)
    return both.agg(
        F.lit(tier).alias("Database_Name"),
        F.coalesce(F.max("Row_Count"), F.lit(0)).cast("bigint").alias("Row_Count"),
        F.max("Earliest_Date").alias("Earliest_Date"),
        F.max("Latest_Date").alias("Latest_Date"),
        *[F.max(name).cast("bigint").alias(name) for name in _NULL_COLS.values()],
        F.max("Total_Revenue").cast("decimal(18,2)").alias("Total_Revenue"),
        F.max("Total_Profit").cast("decimal(18,2)").alias("Total_Profit"),
        F.coalesce(F.max("Duplicate_SaleKeys"), F.lit(0)).cast("bigint").alias("Duplicate_SaleKeys"))


def _verdict(ok) -> F.Column:
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def health_summary(detail: DataFrame) -> DataFrame:
    """PASS/FAIL per check from the diagnostic row; a NULL count is a FAIL."""
    return detail.select(
        _verdict(F.col("Null_CustomerKeys") == 0).alias("CustomerKey_Nulls"),
        _verdict(F.col("Null_StockItemKeys") == 0).alias("StockItemKey_Nulls"),
        _verdict(F.col("Null_SalespersonKeys") == 0).alias("SalespersonKey_Nulls"),
        _verdict(F.col("Null_CityKeys") == 0).alias("CityKey_Nulls"),
        _verdict(F.col("Duplicate_SaleKeys") == 0).alias("Duplicate_SaleKeys"),
        _verdict(F.col("Row_Count") > 0).alias("Has_Rows"))


def _gate_columns() -> list:
    failed = F.array_compact(F.array(*[
        F.when(F.coalesce(_check_holds(name, F.col(count)), F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit(name))
        for name, count in GATE_CHECKS.items()]))
    return [(F.size(failed) == 0).alias("Passed"), failed.alias("Failed")]


def gate_report(detail: DataFrame) -> DataFrame:
    """``Tier, Passed, Failed``: the failed checks in gate order, empty when passed."""
    return detail.select(F.col("Database_Name").alias("Tier"), *_gate_columns())


def quality_gate(sale: DataFrame, tier: str = "DEV") -> DataFrame:
    """The gate's verdict as a one-row DataFrame (does not raise)."""
    return gate_report(health_detail(sale, tier))


def enforce_gate(sale: DataFrame, tier: str = "DEV") -> dict:
    """Run the gate and raise :class:`QualityGateError` naming the failed checks.

    Returns the diagnostic row as a dict when the gate passes. Only this one
    row reaches the driver.
    """
    row = health_detail(sale, tier).select("*", *_gate_columns()).first()
    if not row["Passed"]:
        raise QualityGateError(tier, list(row["Failed"]))
    return row.asDict()


def gate_failures(detail: dict) -> list[str]:
    """The gate's failed checks, in order, for a diagnostic row held as a dict."""
    return [name for name, count in GATE_CHECKS.items()
            if detail[count] is None or not _check_holds(name, detail[count])]


def combine_details(prior: dict, new: dict, shared_keys: int = 0) -> dict:
    """Diagnostic of the union of two disjoint row sets from their diagnostics.

    Exact when the sets share no sale key (``shared_keys = 0``), which the
    promotion proves before appending; repeated keys then add up.
    """
    if shared_keys:
        raise ValueError("diagnostics of row sets sharing keys cannot be combined")

    def add(a, b):
        return None if a is None and b is None else (a or 0) + (b or 0)

    def pick(fn, a, b):
        vals = [v for v in (a, b) if v is not None]
        return fn(vals) if vals else None

    out = dict(prior)
    out["Row_Count"] = prior["Row_Count"] + new["Row_Count"]
    out["Earliest_Date"] = pick(min, prior["Earliest_Date"], new["Earliest_Date"])
    out["Latest_Date"] = pick(max, prior["Latest_Date"], new["Latest_Date"])
    for name in [*_NULL_COLS.values(), "Total_Revenue", "Total_Profit"]:
        out[name] = add(prior[name], new[name])
    out["Duplicate_SaleKeys"] = prior["Duplicate_SaleKeys"] + new["Duplicate_SaleKeys"]
    return out


def null_key_profile(sale: DataFrame) -> DataFrame:
    """Null count of every column, one row per column, in table order.

    One scan with one global aggregate; the wide row is then unpivoted.
    """
    cols = sale.columns
    wide = sale.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.sum(F.col(f"`{c}`").isNull().cast("long")).alias(f"n{i}")
                      for i, c in enumerate(cols)])
    stacked = wide.select(
        F.col("__rows").cast("bigint").alias("Total_Rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("Column"),
                                     F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("Null_Rows"))
                            for i, c in enumerate(cols)])).alias("p"))
    return stacked.select("p.Column", "p.Null_Rows", "Total_Rows")


def repeated_sale_keys(sale: DataFrame, key: str = "sale_key") -> DataFrame:
    """Every key on more than one row: rows, distinct whole rows, invoice date range.

    First finds the repeated keys with a one-column shuffle and materialises
    them (a checkpoint in the shared folder); when that set is provably small
    it is broadcast, so the fact is filtered where it lies and only the rows
    of repeated keys move. Whole rows are compared with NULL equal to NULL (grouping
    semantics).
    """
    cols = [c for c in sale.columns]
    ensure_checkpoint_dir(sale.sparkSession)
    repeated = sale.groupBy(key).count().where(F.col("count") > 1).select(key).checkpoint()
    rows = sale.join(bounded_broadcast(repeated), on=key, how="left_semi")
    per_version = rows.groupBy(*[F.col(f"`{c}`") for c in cols]).count()
    return (per_version.groupBy(key)
            .agg(F.sum("count").cast("bigint").alias("Rows"),
                 F.count(F.lit(1)).cast("bigint").alias("Distinct_Rows"),
                 F.min("invoice_date_key").alias("First_Invoice_Date"),
                 F.max("invoice_date_key").alias("Last_Invoice_Date"))
            .select(F.col(key).alias("sale_key"), "Rows", "Distinct_Rows",
                    "First_Invoice_Date", "Last_Invoice_Date"))


def key_violations(candidate: DataFrame, target: DataFrame, key: str = "sale_key") -> DataFrame:
    """Keys of ``candidate`` that would break a primary key on ``target``.

    ``null_key`` (one row, key NULL), ``repeated`` within the candidates, and
    ``in_target``; ``Rows`` is the number of candidate rows with the key.
    """
    counts = candidate.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("Rows"))
    nulls = counts.where(F.col(key).isNull()).select(key, F.lit("null_key").alias("Violation"), "Rows")
    repeated = counts.where(F.col(key).isNotNull() & (F.col("Rows") > 1)).select(
        key, F.lit("repeated").alias("Violation"), "Rows")
    existing = target.select(key).where(F.col(key).isNotNull())
    clash = (counts.where(F.col(key).isNotNull()).join(existing, on=key, how="left_semi")
             .select(key, F.lit("in_target").alias("Violation"), "Rows"))
    return nulls.unionByName(repeated).unionByName(clash).select(
        F.col(key).alias("sale_key"), "Violation", "Rows")


def month_quality_report(sale: DataFrame) -> DataFrame:
    """The gate's checks for every invoice month at once (plus the undated rows).

    Repeated keys are counted within a month only.
    """
    dated = sale.withColumn(MONTH_COL, month_start("invoice_date_key"))
    totals = dated.groupBy(MONTH_COL).agg(
        F.count(F.lit(1)).alias("Rows"),
        *[F.count_if(F.col(k).isNull()).alias(name) for k, name in _NULL_COLS.items()])
    repeats = (dated.groupBy(MONTH_COL, "sale_key").count()
               .groupBy(MONTH_COL).agg(F.count_if(F.col("count") > 1).alias("Duplicate_SaleKeys")))
    both = totals.unionByName(repeats, allowMissingColumns=True)
    folded = both.groupBy(MONTH_COL).agg(
        F.max("Rows").cast("bigint").alias("Rows"),
        *[F.max(name).cast("bigint").alias(name) for name in _NULL_COLS.values()],
        F.max("Duplicate_SaleKeys").cast("bigint").alias("Duplicate_SaleKeys"))
    counts = list(_NULL_COLS.values()) + ["Duplicate_SaleKeys"]
    clean = F.lit(True)
    for c in counts:
        clean = clean & (F.col(c) == 0)
    return folded.select(MONTH_COL, "Rows", *counts, _verdict(clean).alias("Gate"))


# --------------------------------------------------------------------------- jobs
# Each job reads its input tables from a data folder and runs the operator with its defaults.

def run_environment_health_check(spark: SparkSession, data_dir: str, tier: str = "SOURCE") -> DataFrame:
    return health_detail(read_input(spark, data_dir, "sale"), tier)


def run_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_summary(health_detail(read_input(spark, data_dir, "sale")))


def run_null_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_key_profile(read_input(spark, data_dir, "sale").select(*SALE_COLUMN_NAMES))


def run_repeated_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_sale_keys(read_input(spark, data_dir, "sale"))


def run_month_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_quality_report(read_input(spark, data_dir, "sale"))


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

ENVIRONMENT_HEALTH_CHECK_SQL = """
SELECT 'SOURCE' AS Database_Name, CAST(count(*) AS BIGINT) AS Row_Count,
       min(invoice_date_key) AS Earliest_Date, max(invoice_date_key) AS Latest_Date,
       CAST(sum(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Null_CustomerKeys,
       CAST(sum(CASE WHEN stock_item_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Null_StockItemKeys,
       CAST(sum(CASE WHEN salesperson_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Null_SalespersonKeys,
       CAST(sum(CASE WHEN city_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Null_CityKeys,
       CAST(sum(total_excluding_tax) AS DECIMAL(18,2)) AS Total_Revenue,
       CAST(sum(profit) AS DECIMAL(18,2)) AS Total_Profit,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT sale_key FROM sale GROUP BY sale_key HAVING count(*) > 1))
         AS Duplicate_SaleKeys
FROM sale
"""

HEALTH_SUMMARY_SQL = f"""
WITH d AS ({ENVIRONMENT_HEALTH_CHECK_SQL})
SELECT CASE WHEN Null_CustomerKeys = 0 THEN 'PASS' ELSE 'FAIL' END AS CustomerKey_Nulls,
       CASE WHEN Null_StockItemKeys = 0 THEN 'PASS' ELSE 'FAIL' END AS StockItemKey_Nulls,
       CASE WHEN Null_SalespersonKeys = 0 THEN 'PASS' ELSE 'FAIL' END AS SalespersonKey_Nulls,
       CASE WHEN Null_CityKeys = 0 THEN 'PASS' ELSE 'FAIL' END AS CityKey_Nulls,
       CASE WHEN Duplicate_SaleKeys = 0 THEN 'PASS' ELSE 'FAIL' END AS Duplicate_SaleKeys,
       CASE WHEN Row_Count > 0 THEN 'PASS' ELSE 'FAIL' END AS Has_Rows
FROM d
"""

NULL_KEY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS Column, CAST(count(*) - count({c}) AS BIGINT) AS Null_Rows, "
    f"CAST(count(*) AS BIGINT) AS Total_Rows FROM sale"
    for c in SALE_COLUMN_NAMES)

REPEATED_SALE_KEYS_SQL = """
WITH rep AS (SELECT sale_key FROM sale GROUP BY sale_key HAVING count(*) > 1),
     v AS (SELECT *, count(*) AS n FROM sale WHERE sale_key IN (SELECT sale_key FROM rep) GROUP BY ALL)
SELECT sale_key, CAST(sum(n) AS BIGINT) AS Rows, CAST(count(*) AS BIGINT) AS Distinct_Rows,
       min(invoice_date_key) AS First_Invoice_Date, max(invoice_date_key) AS Last_Invoice_Date
FROM v GROUP BY sale_key
"""

MONTH_QUALITY_REPORT_SQL = """
WITH m AS (SELECT *, CAST(date_trunc('month', invoice_date_key) AS DATE) AS MonthStart FROM sale),
 t AS (SELECT MonthStart, count(*) AS Rows,
         count(*) - count(customer_key) AS Null_CustomerKeys,
         count(*) - count(stock_item_key) AS Null_StockItemKeys,
         count(*) - count(salesperson_key) AS Null_SalespersonKeys,
         count(*) - count(city_key) AS Null_CityKeys
       FROM m GROUP BY MonthStart),
 d AS (SELECT MonthStart, count(*) FILTER (WHERE n > 1) AS Duplicate_SaleKeys
       FROM (SELECT MonthStart, sale_key, count(*) AS n FROM m GROUP BY MonthStart, sale_key) GROUP BY MonthStart)
SELECT t.MonthStart, CAST(Rows AS BIGINT) AS Rows, CAST(Null_CustomerKeys AS BIGINT) AS Null_CustomerKeys,
       CAST(Null_StockItemKeys AS BIGINT) AS Null_StockItemKeys,
       CAST(Null_SalespersonKeys AS BIGINT) AS Null_SalespersonKeys, CAST(Null_CityKeys AS BIGINT) AS Null_CityKeys,
       CAST(Duplicate_SaleKeys AS BIGINT) AS Duplicate_SaleKeys,
       CASE WHEN Null_CustomerKeys = 0 AND Null_StockItemKeys = 0 AND Null_SalespersonKeys = 0
                 AND Null_CityKeys = 0 AND Duplicate_SaleKeys = 0 THEN 'PASS' ELSE 'FAIL' END AS Gate
FROM t JOIN d ON t.MonthStart IS NOT DISTINCT FROM d.MonthStart
"""
