"""Physical layout of the sale table for selective reads.

The table is partitioned by invoice month, so date-range filters prune whole
folders. Inside a month the rows are dealt into a grid of tiles by ranges of
salesperson and ranges of customer, and no file mixes tiles: an equality filter
on either key meets one row or one column of the grid, and the minimum and
maximum that Parquet keeps skip the other files. Rows are sorted inside a file,
and bloom filters on both keys skip row groups.

The ranges are quantiles, so hot keys fill a range of their own, and a tile with
many rows is split over several tasks and files.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.schema import MONTH_COL, as_tier_rows
from salescope.session import work_dir
from salescope.sources import store
from salescope.sources.inputs import read_input

CLUSTER_KEYS = ["salesperson_key", "customer_key"]
ROWS_PER_FILE = 2_000_000
#: Ranges of each key in a month, whatever its size, and at most.
LEAST_RANGES, MOST_RANGES = 3, 32


def _range_of(key: str, starts: list) -> F.Column:
    """The number of the range a key falls into; null keys fall into the first."""
    return sum((F.coalesce(F.col(key) >= start, F.lit(False)).cast("int") for start in sorted(set(starts))), F.lit(0))


def clustered(rows: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Deal tier rows into one task for each file of each month and tile."""
    size = rows.agg(F.count("*").alias("n"), F.count_distinct(MONTH_COL).alias("months")).first()
    ranges = math.ceil(math.sqrt(size["n"] / max(size["months"], 1) / rows_per_file))
    ranges = min(max(ranges, LEAST_RANGES), MOST_RANGES)
    shares = [i / ranges for i in range(1, ranges)]
    starts = rows.agg(*[F.percentile_approx(k, shares, 10_000).alias(k) for k in CLUSTER_KEYS]).first()
    tile = [_range_of(k, starts[k] or []) for k in CLUSTER_KEYS]
    tiled = rows.withColumn("__tile", (tile[0] * ranges + tile[1]).cast("int"))

    # At most MOST_RANGES ** 2 tiles a month: a list of files that is small whatever the number of rows.
    found = tiled.groupBy(MONTH_COL, "__tile").count().collect()
    first, files = 0, []
    for month, number, count in found:
        split = math.ceil(count / rows_per_file)
        files.append((month, number, first, split))
        first += split
    if not files:
        return rows
    plan = rows.sparkSession.createDataFrame(files, "__month date, __number int, __first int, __split int")
    placed = tiled.join(F.broadcast(plan), F.col(MONTH_COL).eqNullSafe(F.col("__month"))
                        & (F.col("__tile") == F.col("__number")))
    part = F.col("__first") + F.pmod(F.xxhash64("sale_key", "invoice_id", "description"), F.col("__split"))
    return (placed.repartitionById(first, part.cast("int")).select(*rows.columns)
            .sortWithinPartitions(MONTH_COL, *CLUSTER_KEYS, "invoice_date_key"))


def write_clustered_sale(sale: DataFrame, table: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the sale rows into ``table`` in the clustered layout; return it read back.

    Every input row is kept as often as it occurs, with all columns; only ``MonthStart`` is added.
    """
    options = {f"parquet.bloom.filter.enabled#{key}": "true" for key in CLUSTER_KEYS}
    store.write(clustered(as_tier_rows(sale), rows_per_file), table, MONTH_COL, mode="replace_all", options=options,
                rebalance=False)
    return store.read(sale.sparkSession, table)


def run_write_clustered_sale(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite ``<data_dir>/sale.parquet`` clustered (into a fresh shared folder by default)."""
    return write_clustered_sale(read_input(spark, data_dir, "sale"), target or work_dir(spark, "sale_clustered"))


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

WRITE_CLUSTERED_SALE_SQL = """
SELECT *, CAST(date_trunc('month', invoice_date_key) AS DATE) AS MonthStart FROM sale
"""
