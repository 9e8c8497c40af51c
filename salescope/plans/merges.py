"""In-place merges into stored tables, rewriting only the partitions a batch touches.

* :func:`merge_monthly_measures` keeps a territory-by-month aggregate up to
  date after a promotion. The table is partitioned by month; for every
  (territory, month) the batch touches, the measures are recomputed from all
  fact rows of that month (a pruned read of the promoted history) and only
  those month partitions are replaced.
* :func:`upsert_customer_dim` merges a new customer extract into the stored
  customer dimension, which is partitioned into hash buckets of the key;
  only the buckets holding extract keys are rewritten.

Both are idempotent: applying the same batch or extract again yields the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators.dimensions import clean_customer_dim, with_territory
from salescope.operators.measures import dated, sales_measures
from salescope.schema import MONTH_COL
from salescope.sources import store

MEASURES_SCHEMA = T.StructType([
    T.StructField("Territory", T.StringType(), True),
    T.StructField("Revenue", T.DecimalType(38, 2), True),
    T.StructField("Profit", T.DecimalType(38, 2), True),
    T.StructField("MarginPct", T.DecimalType(18, 2), True),
    T.StructField("Quantity", T.LongType(), True),
    T.StructField("Transactions", T.LongType(), True),
    T.StructField(MONTH_COL, T.DateType(), True),
])

MEASURE_COLUMNS = ["Territory", MONTH_COL, "Revenue", "Profit", "MarginPct", "Quantity", "Transactions"]

BUCKET_COL = "Bucket"
CUSTOMER_BUCKETS = 64

CUSTOMER_STORE_SCHEMA = T.StructType([
    T.StructField("CustomerKey", T.LongType(), True),
    T.StructField("Customer", T.StringType(), True),
    T.StructField("BillToCustomer", T.StringType(), True),
    T.StructField("Category", T.StringType(), True),
    T.StructField("BuyingGroup", T.StringType(), True),
    T.StructField("PrimaryContact", T.StringType(), True),
    T.StructField("PostalCode", T.StringType(), True),
    T.StructField("ValidFrom", T.TimestampType(), True),
    T.StructField(BUCKET_COL, T.IntegerType(), True),
])

CUSTOMER_COLUMNS = ["CustomerKey", "Customer", "BillToCustomer", "Category", "BuyingGroup", "PrimaryContact",
                    "PostalCode"]


def read_measures(spark: SparkSession, table: str) -> DataFrame:
    """The stored territory-by-month aggregate."""
    return store.read(spark, table, default=MEASURES_SCHEMA).select(*MEASURE_COLUMNS)


def write_measures(measures: DataFrame, table: str) -> None:
    """Create (or fully replace) the stored aggregate table."""
    store.write(measures.select(*MEASURES_SCHEMA.names), table, MONTH_COL, mode="replace_all")


def merge_monthly_measures(spark: SparkSession, table: str, batch: DataFrame, history: DataFrame,
                           city_dim: DataFrame, city_raw: DataFrame | None = None) -> DataFrame:
    """Replace the stored measures of every (territory, month) the batch touches.

    ``history`` holds all fact rows after the promotion (old and new); only
    the touched months are read from it. Rows of a touched month that the
    batch did not touch are carried over unchanged. Returns the table after.
    """
    touched = with_territory(dated(batch), city_dim, city_raw).select("Territory", MONTH_COL).distinct()
    months = sorted({r[MONTH_COL] for r in touched.select(MONTH_COL).distinct().collect()})
    if not months:
        return read_measures(spark, table)
    month_rows = dated(history).where(F.col(MONTH_COL).isin(months))
    fresh = sales_measures(month_rows, city_dim, city_raw)
    pairs = touched.select(F.col("Territory").alias("__t"), F.col(MONTH_COL).alias("__m"))
    fresh = fresh.join(pairs, fresh["Territory"].eqNullSafe(pairs["__t"]) &
                       (fresh[MONTH_COL] == pairs["__m"]), "left_semi")
    stored = read_measures(spark, table).where(F.col(MONTH_COL).isin(months))
    kept = stored.join(pairs, stored["Territory"].eqNullSafe(pairs["__t"]) &
                       (stored[MONTH_COL] == pairs["__m"]), "left_anti")
    merged = kept.unionByName(fresh.select(*MEASURE_COLUMNS))
    store.write(merged.select(*MEASURES_SCHEMA.names), table, MONTH_COL, mode="replace")
    return read_measures(spark, table)


def _bucket(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(CUSTOMER_BUCKETS)).cast("int")


def current_customers(extract: DataFrame) -> DataFrame:
    """Cleaned current customer rows with their version and bucket."""
    version = (extract.groupBy("customer_key").agg(F.max("valid_from").alias("__vf")))
    cleaned = clean_customer_dim(extract)
    j = cleaned.join(version, cleaned["CustomerKey"] == version["customer_key"], "inner")
    return j.select(*CUSTOMER_COLUMNS, F.col("__vf").alias("ValidFrom"), _bucket("CustomerKey").alias(BUCKET_COL))


def read_customer_store(spark: SparkSession, table: str) -> DataFrame:
    """The stored customer dimension with its version and bucket columns."""
    return store.read(spark, table, default=CUSTOMER_STORE_SCHEMA)


def write_customer_store(extract: DataFrame, table: str) -> None:
    """Create (or fully replace) the stored customer dimension from an extract."""
    rows = current_customers(extract)
    store.write(rows.select(*CUSTOMER_STORE_SCHEMA.names), table, BUCKET_COL, mode="replace_all")


def upsert_customer_dim(spark: SparkSession, table: str, extract: DataFrame) -> DataFrame:
    """Merge a customer extract: newer versions replace stored rows, new keys are inserted.

    Keys absent from the extract keep their stored row. Returns the
    dimension afterwards (without the version and bucket columns).
    """
    incoming = current_customers(extract)
    buckets = sorted({r[BUCKET_COL] for r in incoming.select(BUCKET_COL).distinct().collect()})
    if buckets:
        stored = read_customer_store(spark, table).where(F.col(BUCKET_COL).isin(buckets))
        s = stored.alias("s")
        n = incoming.alias("n")
        j = s.join(n, F.col("s.CustomerKey") == F.col("n.CustomerKey"), "full_outer")
        take_new = F.col("s.CustomerKey").isNull() | (
            F.col("n.CustomerKey").isNotNull() & (F.col("n.ValidFrom") > F.col("s.ValidFrom")))
        cols = [f.name for f in CUSTOMER_STORE_SCHEMA.fields]
        merged = j.select(*[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols])
        store.write(merged, table, BUCKET_COL, mode="replace")
    return read_customer_store(spark, table).select(*CUSTOMER_COLUMNS)

