"""Running health diagnostic of the sale table as it streams in.

Two streaming queries share the landing folder:

* the counters (rows, date range, null keys, totals) are one global
  streaming aggregate whose state is a single row;
* repeated sale keys need the count of every key seen so far: a keyed
  streaming count (RocksDB state, spread over executors by key) emits the
  keys whose count changed, and each micro-batch records those now seen
  twice or more in a table partitioned by batch id (rewritten whole on a
  replay, so a restart never doubles).

The answer is the counters row with the number of distinct recorded keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.schema import GATE_KEYS
from salescope.sources import store
from salescope.streaming.sources import run_to_end, sale_stream

_NULL_NAMES = {"customer_key": "Null_CustomerKeys", "stock_item_key": "Null_StockItemKeys",
               "salesperson_key": "Null_SalespersonKeys", "city_key": "Null_CityKeys"}

REPEAT_SCHEMA = T.StructType([T.StructField("sale_key", T.LongType(), True),
                              T.StructField("Batch", T.LongType(), True)])

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def counters(stream: DataFrame) -> DataFrame:
    """The running counters of the diagnostic as one global streaming aggregate."""
    return stream.agg(
        F.count(F.lit(1)).alias("Row_Count"),
        F.min("invoice_date_key").alias("Earliest_Date"), F.max("invoice_date_key").alias("Latest_Date"),
        *[F.sum(F.col(k).isNull().cast("long")).alias(_NULL_NAMES[k]) for k in GATE_KEYS],
        F.sum("total_excluding_tax").alias("Total_Revenue"), F.sum("profit").alias("Total_Profit"))


def stream_health_counters(spark: SparkSession, landing: str, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Run both queries over everything landed so far; return the one-row diagnostic."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    counts_root = f"{folder}/counters"
    repeats_table = f"{folder}/repeated_keys"

    def save_counts(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, counts_root, mode="replace_all")

    def save_repeats(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("count") >= 2).select("sale_key", F.lit(batch_id).cast("bigint").alias("Batch"))
        store.write(rows, repeats_table, "Batch", mode="replace")

    run_to_end(counters(sale_stream(spark, landing, max_files_per_trigger))
               .writeStream.outputMode("complete").foreachBatch(save_counts), f"{folder}/_ckpt_counters")
    keyed = sale_stream(spark, landing, max_files_per_trigger).groupBy("sale_key").count()
    run_to_end(keyed.writeStream.outputMode("update").foreachBatch(save_repeats), f"{folder}/_ckpt_repeats")

    repeats = store.read(spark, repeats_table, default=REPEAT_SCHEMA)
    dup = repeats.agg(F.count_distinct("sale_key").alias("Duplicate_SaleKeys"))
    totals = store.read(spark, counts_root)
    both = totals.unionByName(dup, allowMissingColumns=True)
    row = both.agg(*[F.max(c).alias(c) for c in both.columns])
    return row.select(
        F.coalesce("Row_Count", F.lit(0)).cast("bigint").alias("Row_Count"), "Earliest_Date", "Latest_Date",
        *[F.col(n).cast("bigint").alias(n) for n in _NULL_NAMES.values()],
        F.col("Total_Revenue").cast("decimal(18,2)").alias("Total_Revenue"),
        F.col("Total_Profit").cast("decimal(18,2)").alias("Total_Profit"),
        F.coalesce("Duplicate_SaleKeys", F.lit(0)).cast("bigint").alias("Duplicate_SaleKeys"))
