"""Month-level operators behind incremental loading.

Loading works by calendar month of the invoice date. A month is present in
a table when at least one row is invoiced in it, so one row marks a month as
loaded. Month sets are reduced to distinct months on each side before they
are compared, so the anti join that finds missing months is between two
lists of a few dozen rows, not between fact tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.calendar import month_start
from salescope.functions.joins import bounded_broadcast
from salescope.schema import MONTH_COL, SALE_COLUMN_NAMES
from salescope.sources.inputs import read_input


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next."""
    start = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, nxt


def month_slice(sale: DataFrame, year: int, month: int, date_col: str = "invoice_date_key") -> DataFrame:
    """Every row invoiced in one calendar month, all columns, repeats kept.

    The filter is a date range with literal bounds, so Parquet row groups
    outside the month are skipped; on a table partitioned by ``MonthStart``
    the equality on the partition column prunes whole folders as well.
    """
    start, nxt = month_bounds(year, month)
    cond = (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(nxt))
    if MONTH_COL in sale.columns:
        cond = (F.col(MONTH_COL) == F.lit(start)) & cond
    return sale.where(cond)


def months_present(df: DataFrame, date_col: str = "invoice_date_key", keep_null: bool = False) -> DataFrame:
    """Distinct ``MonthStart`` values of a table (map-side partial distinct first).

    A tier table already carries ``MonthStart`` (derived from the invoice
    date) as its partition column, so no date column is read for it.
    """
    if MONTH_COL in df.columns and date_col == "invoice_date_key":
        months = df.select(MONTH_COL)
    else:
        months = df.select(month_start(date_col).alias(MONTH_COL))
    if not keep_null:
        months = months.where(F.col(MONTH_COL).isNotNull())
    return months.distinct()


def missing_months(left_months: DataFrame, right_months: DataFrame) -> DataFrame:
    """Months of ``left`` with no row in ``right`` (``NOT EXISTS``; NULL never matches)."""
    return left_months.join(right_months, on=MONTH_COL, how="left_anti")


def latest_missing_month(source: DataFrame, prod: DataFrame,
                         source_months: DataFrame | None = None,
                         prod_months: DataFrame | None = None) -> DataFrame:
    """Zero or one row: the newest month in SOURCE that PROD lacks.

    Older gaps count too: this is a set difference, not a high-water mark.
    """
    src = source_months if source_months is not None else months_present(source)
    prd = prod_months if prod_months is not None else months_present(prod)
    newest = missing_months(src, prd).orderBy(F.desc(MONTH_COL)).limit(1)
    return newest.select(F.year(MONTH_COL).alias("InvoiceYear"), F.month(MONTH_COL).alias("InvoiceMonth"))


def pending_months(dev: DataFrame, prod: DataFrame, prod_months: DataFrame | None = None) -> DataFrame:
    """DEV months with no PROD row, ascending, as the promotion reports them.

    Undated DEV rows give one ``(NULL, NULL)`` row, since no PROD row can match.
    """
    dev_months = months_present(dev, keep_null=True)
    prd = prod_months if prod_months is not None else months_present(prod)
    out = missing_months(dev_months, prd)
    return (out.select(F.year(MONTH_COL).alias("InvoiceYear"), F.month(MONTH_COL).alias("InvoiceMonth"),
                       F.lit("Pending promotion").alias("Status"))
            .orderBy(F.asc_nulls_first("InvoiceYear"), F.asc_nulls_first("InvoiceMonth")))


def tier_month_inventory(source: DataFrame, prod: DataFrame) -> DataFrame:
    """Rows and revenue per month on both sides, and whether PROD holds the month."""
    def per_month(df: DataFrame, tag: str) -> DataFrame:
        return (df.where(F.col("invoice_date_key").isNotNull())
                .groupBy(month_start("invoice_date_key").alias(MONTH_COL))
                .agg(F.count(F.lit(1)).alias(f"{tag}_Rows"),
                     F.sum("total_excluding_tax").cast("decimal(38,2)").alias(f"{tag}_Revenue")))

    j = per_month(source, "Source").join(per_month(prod, "Prod"), MONTH_COL, "left")
    prod_rows = F.coalesce("Prod_Rows", F.lit(0)).cast("bigint")
    return j.select(
        MONTH_COL, F.col("Source_Rows").cast("bigint").alias("Source_Rows"), prod_rows.alias("Prod_Rows"),
        "Source_Revenue", F.coalesce("Prod_Revenue", F.lit(0).cast("decimal(38,2)")).alias("Prod_Revenue"),
        F.when(prod_rows == 0, F.lit("missing"))
        .when(prod_rows == F.col("Source_Rows"), F.lit("loaded"))
        .otherwise(F.lit("partial")).alias("Status"))


def unloaded_late_rows(source: DataFrame, prod: DataFrame) -> DataFrame:
    """SOURCE rows of months PROD already holds whose key PROD lacks.

    Month-level loading never brings these in: their month counts as loaded.
    The month list is broadcast (after its size check), so fact rows are never
    shuffled by month, which would put a whole month into one task.
    """
    rows = source.where(F.col("invoice_date_key").isNotNull()).withColumn(
        MONTH_COL, month_start("invoice_date_key"))
    held = bounded_broadcast(months_present(prod))
    in_held = rows.join(held, MONTH_COL, "left_semi")
    keys = prod.select("sale_key").where(F.col("sale_key").isNotNull())
    return in_held.join(keys, "sale_key", "left_anti").select(*SALE_COLUMN_NAMES, MONTH_COL)


def late_arrivals_by_load(sale: DataFrame, lineage: DataFrame) -> DataFrame:
    """Rows per load batch, and how many were invoiced over a day before its cutoff.

    The load log gains one row a day, so it is broadcast after a size check;
    the fact is never shuffled for this join.
    """
    log = bounded_broadcast(lineage.select(F.col("lineage_key").alias("__lk"),
                                           F.col("source_system_cutoff_time").alias("Load_Cutoff")))
    j = sale.join(log, sale["lineage_key"] == log["__lk"], "left")
    # The cutoff's UTC calendar date, whatever the session time zone: whole days since the epoch.
    cutoff_day = F.date_from_unix_date(F.floor(F.unix_seconds("Load_Cutoff") / 86400).cast("int"))
    late = F.col("invoice_date_key") < F.date_sub(cutoff_day, 1)
    return (j.groupBy("lineage_key")
            .agg(F.max("Load_Cutoff").alias("Load_Cutoff"),
                 F.count(F.lit(1)).cast("bigint").alias("Rows"),
                 F.count_if(late).cast("bigint").alias("__late"),
                 F.min("invoice_date_key").alias("Oldest_Invoice_Date"))
            .select("lineage_key", "Load_Cutoff", "Rows",
                    F.when(F.col("Load_Cutoff").isNotNull(), F.col("__late")).alias("Late_Rows"),
                    "Oldest_Invoice_Date"))


# --------------------------------------------------------------------------- jobs
# Each job reads its input tables from a data folder and runs the operator with its defaults.

def run_month_slice(spark: SparkSession, data_dir: str, year: int = 2023, month: int = 2) -> DataFrame:
    return month_slice(read_input(spark, data_dir, "sale"), year, month).select(*SALE_COLUMN_NAMES)


def run_late_arrivals_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals_by_load(read_input(spark, data_dir, "sale"), read_input(spark, data_dir, "lineage"))


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

MONTH_SLICE_SQL = """
SELECT * FROM sale WHERE invoice_date_key >= DATE '2023-02-01' AND invoice_date_key < DATE '2023-03-01'
"""

LATE_ARRIVALS_BY_LOAD_SQL = """
SELECT s.lineage_key, CAST(max(l.source_system_cutoff_time) AS TIMESTAMP) AS Load_Cutoff,
       CAST(count(*) AS BIGINT) AS Rows,
       CAST(CASE WHEN max(l.source_system_cutoff_time) IS NULL THEN NULL ELSE
            count(*) FILTER (WHERE s.invoice_date_key < CAST(timezone('UTC', l.source_system_cutoff_time) AS DATE) - 1) END
            AS BIGINT) AS Late_Rows,
       min(s.invoice_date_key) AS Oldest_Invoice_Date
FROM sale s LEFT JOIN lineage l ON s.lineage_key = l.lineage_key GROUP BY s.lineage_key
"""
