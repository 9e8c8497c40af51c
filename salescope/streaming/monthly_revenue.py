"""Monthly revenue, profit and row counts kept current as sale rows stream in.

A streaming aggregation by invoice month in update mode, with no watermark:
rows are accepted however late they arrive, and the state holds one row per
month, which stays small. Each micro-batch upserts the months it changed into
a month-partitioned table, replacing only those partitions; a replayed batch
writes the same totals again, so a restart from the checkpoint never doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.calendar import month_start
from salescope.schema import MONTH_COL
from salescope.sources import store
from salescope.streaming.sources import run_to_end, sale_stream

RESULT_SCHEMA = T.StructType([
    T.StructField("Revenue", T.DecimalType(38, 2), True),
    T.StructField("Profit", T.DecimalType(38, 2), True),
    T.StructField("Rows", T.LongType(), True),
    T.StructField(MONTH_COL, T.DateType(), True),
])


def monthly_totals(stream: DataFrame) -> DataFrame:
    """Revenue, profit and rows per invoice month of the streamed rows (undated rows left out)."""
    return (stream.where(F.col("invoice_date_key").isNotNull())
            .groupBy(month_start("invoice_date_key").alias(MONTH_COL))
            .agg(F.sum("total_excluding_tax").cast("decimal(38,2)").alias("Revenue"),
                 F.sum("profit").cast("decimal(38,2)").alias("Profit"),
                 F.count(F.lit(1)).cast("bigint").alias("Rows")))


def read_result(spark: SparkSession, table: str) -> DataFrame:
    """The maintained monthly result table."""
    return store.read(spark, table, default=RESULT_SCHEMA).select(MONTH_COL, "Revenue", "Profit", "Rows")


def stream_monthly_revenue(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           max_files_per_trigger: int = 1) -> DataFrame:
    """Run the stream over everything landed so far; return the result table."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("Revenue", "Profit", "Rows", MONTH_COL)
        store.write(rows, table, MONTH_COL, mode="replace")

    totals = monthly_totals(sale_stream(spark, landing, max_files_per_trigger))
    run_to_end(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return read_result(spark, table)
