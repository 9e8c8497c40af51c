"""Rebuild every report dataset after a promotion and publish them together.

:func:`load_and_publish` is the whole monthly run: a load cycle, then the datasets from PROD.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salescope.operators import reports
from salescope.operators.reports import REPORT_DATASETS, SUMMED_BY, summed_sales
from salescope.plans.loading import read_tier, run_cycle
from salescope.session import work_dir
from salescope.sources import store
from salescope.sources.inputs import Tables, read_input

MANIFEST_SCHEMA = T.StructType([
    T.StructField("Dataset", T.StringType(), False),
    T.StructField("Rows", T.LongType(), False),
])


PUBLISHED_SCHEMA = T.StructType([*MANIFEST_SCHEMA, T.StructField("LoadedMonth", T.DateType())])

#: Tables beside ``sale`` that the datasets read.
DIMENSIONS = ["city", "retail_customer", "stock_item", "employee", "sales_target"]


def refresh_report_datasets(spark: SparkSession, data_dir: Tables, target: str, parallel: int = 4) -> DataFrame:
    """Write each report dataset as a table under its name, as one new version.

    Readers (:func:`salescope.sources.store.read`) see the previous
    set until every dataset has been written and audited; if any fails, the
    old set stays current. The datasets are written as ``parallel``
    concurrent jobs. Those that need only sums per day, city or product share
    them, so that the sales are summed once for all of these.
    Returns the manifest: one row per dataset.
    """
    tables = {name: read_input(spark, data_dir, name) for name in ["sale", *DIMENSIONS]}
    sums = {key: summed_sales(tables["sale"], key).cache() for key in SUMMED_BY}
    summed = {name: {**tables, "sale": sums[key]} for key, names in SUMMED_BY.items() for name in names}
    try:
        frames = {name: build(spark, summed.get(name, tables)) for name, build in REPORT_DATASETS.items()}
        counts = store.write_together(spark, target, frames, parallel=parallel)
    finally:
        for rows in sums.values():
            rows.unpersist()
    return spark.createDataFrame([(name, int(n)) for name, n in counts.items()], MANIFEST_SCHEMA)


def load_and_publish(spark: SparkSession, source: DataFrame, dev: str, prod: str, dimensions: Tables,
                     target: str) -> DataFrame:
    """Load the newest missing month, then publish all report datasets from PROD as one set.

    The datasets read PROD as the load left it, whatever a later load does, and nothing from
    ``source``. With nothing new to load they show the unchanged PROD. If a gate or a dataset
    fails, the job raises and the datasets published earlier stay. One row per dataset, with the
    month that this run loaded.
    """
    staged, _ = run_cycle(spark, source, dev, prod)
    month = dt.date(staged.year, staged.month, 1) if staged.year else None
    tables = {name: read_input(spark, dimensions, name) for name in DIMENSIONS}
    counts = refresh_report_datasets(spark, {**tables, "sale": read_tier(spark, prod)}, target).collect()
    return spark.createDataFrame([(*r, month) for r in counts], PUBLISHED_SCHEMA)


def run_refresh_report_datasets(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return refresh_report_datasets(spark, data_dir, target or work_dir(spark, "reports"))


# --------------------------------------------------------------------------- expected-result SQL (DuckDB)

REFRESH_REPORT_DATASETS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS Dataset, CAST(count(*) AS BIGINT) AS Rows FROM ({getattr(reports, name.upper() + '_SQL')})"
    for name in REPORT_DATASETS)
