"""Schema conformance and ingest of raw sale extracts into the SOURCE tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.calendar import month_start
from salescope.schema import MONTH_COL, SALE_COLUMNS, spark_type
from salescope.session import work_dir
from salescope.sources import store

REPORT_SCHEMA = T.StructType([
    T.StructField("Column", T.StringType(), False),
    T.StructField("Expected", T.StringType(), True),
    T.StructField("Found", T.StringType(), True),
    T.StructField("Status", T.StringType(), False),
])


class SchemaError(ValueError):
    """A table does not meet its declared column contract."""


def _lossless(c: str, found: T.DataType, kind: str):
    """Column counting the values that do not survive a cast to ``kind`` and back."""
    col = F.col(f"`{c}`")
    cast = col.try_cast(spark_type(kind))
    back = cast.try_cast(found)
    bad = col.isNotNull() & (cast.isNull() | back.isNull() | (back != col))
    return F.count_if(bad).alias(c)


def schema_report(df: DataFrame, contract: list[tuple[str, str]] = SALE_COLUMNS) -> DataFrame:
    """One row per declared or present column: ``ok``, ``cast``, ``missing`` or ``extra``.

    Names must match exactly, case and spaces included. A type difference is
    ``cast`` only when every value converts without loss; this is checked with
    one aggregate over the columns that differ (no pass when none differ).
    """
    spark = df.sparkSession
    found = {f.name: f.dataType for f in df.schema.fields}
    differing = [(c, k) for c, k in contract if c in found and found[c].simpleString() != k]
    losses: dict[str, int] = {}
    if differing:
        row = df.agg(*[_lossless(c, found[c], k) for c, k in differing]).first()
        losses = {c: int(row[c]) for c, _ in differing}
    rows = []
    for c, kind in contract:
        if c not in found:
            rows.append((c, kind, None, "missing"))
        elif found[c].simpleString() == kind:
            rows.append((c, kind, kind, "ok"))
        else:
            status = "cast" if losses[c] == 0 else "lossy"
            rows.append((c, kind, found[c].simpleString(), status))
    declared = {c for c, _ in contract}
    rows += [(f.name, None, f.dataType.simpleString(), "extra") for f in df.schema.fields if f.name not in declared]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def conform(df: DataFrame, contract: list[tuple[str, str]] = SALE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Check ``df`` against the contract and cast it; raise on a missing column or a lossy cast.

    Returns ``(report, table)``: the per-column report (statuses ``ok``,
    ``cast``, ``missing``, ``extra``) and the table with declared columns cast
    and in contract order, undeclared columns kept after them.
    """
    report = schema_report(df, contract)
    problems = [(r["Column"], r["Status"]) for r in report.where(F.col("Status").isin("missing", "lossy")).collect()]
    if problems:
        raise SchemaError(f"table does not meet its contract: {problems}")
    declared = [c for c, _ in contract]
    cols = [F.col(f"`{c}`").cast(spark_type(k)).alias(c) for c, k in contract]
    cols += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return report, df.select(*cols)


def ingest_sale_source(spark: SparkSession, files: str, source_table: str) -> DataFrame:
    """Validate raw sale files and publish them as the SOURCE table, partitioned by month.

    Nothing is written unless every declared column is present and castable.
    The table is replaced, not appended to, so rerunning on the same files
    gives the same table. Returns the table as read back.
    """
    raw = spark.read.parquet(files)
    _, table = conform(raw)
    table = table.withColumn(MONTH_COL, month_start("invoice_date_key"))
    store.write(table, source_table, MONTH_COL, mode="replace_all")
    return store.read(spark, source_table)


# --------------------------------------------------------------------------- jobs

def run_ingest_sale_source(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest ``<data_dir>/sale.parquet`` into a SOURCE table (a fresh shared folder by default)."""
    files = f"{data_dir.rstrip('/')}/sale.parquet"
    return ingest_sale_source(spark, files, target or work_dir(spark, "source"))


def run_conform_sale_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    report, _ = conform(spark.read.parquet(f"{data_dir.rstrip('/')}/sale.parquet"))
    return report


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

INGEST_SALE_SOURCE_SQL = """
SELECT *, CAST(date_trunc('month', invoice_date_key) AS DATE) AS MonthStart FROM sale
"""

_DECLARED_VALUES = ", ".join(f"('{c}', '{k}')" for c, k in SALE_COLUMNS)

# The declared columns beside the table's own column types (DuckDB type names mapped to Spark's).
CONFORM_SALE_SCHEMA_SQL = f"""
WITH declared(name, Expected) AS (VALUES {_DECLARED_VALUES}),
 found AS (SELECT column_name AS name,
                  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date'
                                 WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
                                 ELSE lower(replace(data_type, ' ', '')) END AS Found
           FROM information_schema.columns WHERE table_name = 'sale')
SELECT COALESCE(d.name, f.name) AS Column, d.Expected, f.Found,
       CASE WHEN f.Found IS NULL THEN 'missing' WHEN d.Expected IS NULL THEN 'extra'
            WHEN f.Found = d.Expected THEN 'ok' ELSE 'cast' END AS Status
FROM declared d FULL OUTER JOIN found f ON d.name = f.name
"""
