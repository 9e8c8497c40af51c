"""Monthly incremental load: SOURCE -> DEV -> PROD.

* :func:`stage_latest_month` finds the newest invoice month in SOURCE with no
  row in PROD and replaces DEV with all SOURCE rows of that month.
* :func:`promote` gates DEV, appends its months that PROD lacks in one
  all-or-nothing publish, reconciles the row count and gates PROD.
* :func:`run_cycle` does both; :func:`backfill` repeats cycles, newest month
  first, until nothing is new or a gate fails.
* :func:`recover_and_complete` repeats a promotion that stopped part way.

DEV and PROD are month-partitioned tables in stores of their own
(:mod:`salescope.sources.store`), always read through them. A publish is one
small file, so a job that stops leaves either table as it was. Columns beyond
the declared ones travel with their rows. Only month lists and one-row
summaries reach the driver. There is a single writer per table; concurrent
load cycles on the same tables are not supported.
"""

from __future__ import annotations

import datetime as dt
import warnings
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators.months import latest_missing_month, month_slice, months_present, pending_months
from salescope.operators.quality import (QualityGateError, combine_details, enforce_gate, gate_failures,
                                         health_detail)
from salescope.schema import MONTH_COL, SALE_TIER_SCHEMA, as_tier_rows
from salescope.sources import store

STAGE_SCHEMA = T.StructType([
    T.StructField("Status", T.StringType(), False),
    T.StructField("Staged_Year", T.IntegerType(), True),
    T.StructField("Staged_Month", T.IntegerType(), True),
    T.StructField("Rows_Loaded_To_DEV", T.LongType(), False),
    T.StructField("Next_Step", T.StringType(), True),
])

PROMOTE_SCHEMA = T.StructType([
    T.StructField("Status", T.StringType(), False),
    T.StructField("PROD_Rows_Before", T.LongType(), False),
    T.StructField("New_Rows_Inserted", T.LongType(), False),
    T.StructField("PROD_Rows_After", T.LongType(), False),
    T.StructField("Message", T.StringType(), True),
])

CYCLE_SCHEMA = T.StructType([
    T.StructField("Staged_Year", T.IntegerType(), True),
    T.StructField("Staged_Month", T.IntegerType(), True),
    T.StructField("Rows_Staged", T.LongType(), False),
    T.StructField("Status", T.StringType(), False),
    T.StructField("PROD_Rows_Before", T.LongType(), False),
    T.StructField("New_Rows_Inserted", T.LongType(), False),
    T.StructField("PROD_Rows_After", T.LongType(), False),
])

BACKFILL_SCHEMA = T.StructType([
    T.StructField("Cycle", T.IntegerType(), False),
    T.StructField("Staged_Year", T.IntegerType(), True),
    T.StructField("Staged_Month", T.IntegerType(), True),
    T.StructField("Rows_Staged", T.LongType(), False),
    T.StructField("Status", T.StringType(), False),
    T.StructField("PROD_Rows_After", T.LongType(), False),
])


class KeyClashError(RuntimeError):
    """Rows to promote reuse sale keys that PROD already holds."""


class ReconciliationError(RuntimeError):
    """PROD's row count after a publish is not the count before plus the rows inserted."""


@dataclass
class StageResult:
    status: str
    year: int | None
    month: int | None
    rows: int
    next_step: str

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.status, self.year, self.month, self.rows, self.next_step)], STAGE_SCHEMA)


@dataclass
class PromoteResult:
    status: str
    before: int
    inserted: int
    after: int
    message: str

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.status, self.before, self.inserted, self.after, self.message)],
                                     PROMOTE_SCHEMA)


def read_tier(spark: SparkSession, table: str) -> DataFrame:
    """A tier table's published rows: the sale columns, any others it was given, and ``MonthStart``."""
    return store.read(spark, table, default=SALE_TIER_SCHEMA)


def register_tier(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Make a tier's published rows queryable in Spark SQL under ``name``."""
    rows = read_tier(spark, table)
    rows.createOrReplaceTempView(name)
    return rows


def tier_months(spark: SparkSession, table: str) -> DataFrame:
    """Months present in a tier, from its partition folders (no data is read)."""
    values = [store.partition_value(n) for n in store.state(spark, table).partitions()]
    dates = sorted(dt.date.fromisoformat(v) for v in values if v is not None)
    schema = T.StructType([T.StructField(MONTH_COL, T.DateType(), True)])
    return spark.createDataFrame([(d,) for d in dates], schema)


def replace_staging(rows: DataFrame, dev: str) -> int:
    """Replace everything in DEV with ``rows`` (sale columns plus ``MonthStart``); return the row count.

    The rows are staged and audited first, so a failed write leaves DEV as it was.
    """
    return store.write(rows, dev, MONTH_COL, mode="replace_all").rows


def stage_latest_month(spark: SparkSession, source: DataFrame, dev: str, prod: str,
                       source_months: DataFrame | None = None) -> StageResult:
    """Replace DEV with every SOURCE row of the newest month PROD lacks.

    With nothing new, DEV is left as it was. The month's rows are written to
    DEV's staging area and published only after their count is audited, so a
    failed write leaves DEV unchanged too.
    """
    target = latest_missing_month(source, None, source_months=source_months,
                                  prod_months=tier_months(spark, prod)).first()
    if target is None:
        return StageResult("NO_OP", None, None, 0, "Nothing new in SOURCE; DEV left unchanged")
    year, month = int(target["InvoiceYear"]), int(target["InvoiceMonth"])
    loaded = replace_staging(as_tier_rows(month_slice(source, year, month)), dev)
    return StageResult("SUCCESS", year, month, loaded,
                       f"Run the promotion to move {year}-{month:02d} from DEV to PROD")


def health_note(detail: dict) -> dict:
    """A diagnostic as a note to publish with PROD."""
    return {"health": {k: v.isoformat() if isinstance(v, dt.date) else str(v) if isinstance(v, Decimal) else v
                       for k, v in detail.items()}}


def recorded_health(at: store.State) -> dict | None:
    """The diagnostic published with this state of PROD, if any."""
    raw = at.notes.get("health")
    kinds = {"Earliest_Date": dt.date.fromisoformat, "Latest_Date": dt.date.fromisoformat,
             "Total_Revenue": Decimal, "Total_Profit": Decimal}
    return raw and {k: kinds[k](v) if k in kinds and v is not None else v for k, v in raw.items()}


def promote(spark: SparkSession, dev: str, prod: str) -> PromoteResult:
    """Gate DEV, append its months missing from PROD all at once, then gate PROD.

    Raises :class:`QualityGateError` before touching PROD if DEV fails the
    gate, :class:`KeyClashError` if a promoted sale key is already in PROD,
    and :class:`ReconciliationError` (after undoing the publish) if the counts
    do not add up. A PROD gate failure raises after the append; the new rows
    stay, as they passed every check of their own.

    The PROD gate is exact without rescanning PROD when its diagnostic was
    published with it: the new rows passed the DEV gate and share no key with
    PROD, so the diagnostic after is the sum of the two. Without a record the
    whole of PROD is checked once.
    """
    dev_rows = read_tier(spark, dev)
    enforce_gate(dev_rows, "DEV")
    frozen = pending_months(dev_rows, None, prod_months=tier_months(spark, prod)).collect()
    now = store.state(spark, prod)
    prod_rows = store.read(spark, prod, default=SALE_TIER_SCHEMA, at=now)
    before = prod_rows.count()
    if not frozen:
        return PromoteResult("NO_OP", before, 0, before, "No DEV month is missing from PROD")
    months = [dt.date(r["InvoiceYear"], r["InvoiceMonth"], 1) for r in frozen if r["InvoiceYear"] is not None]
    labels = ", ".join(f"{m:%Y-%m}" for m in months) or "none dated"
    detail = recorded_health(now) or health_detail(prod_rows, "PROD").first().asDict()
    inserted = 0
    if months:
        new_rows = dev_rows.where(F.col(MONTH_COL).isin(months))
        keys = new_rows.select("sale_key")
        bounds = keys.agg(F.min("sale_key").alias("lo"), F.max("sale_key").alias("hi")).first()
        existing = prod_rows.select("sale_key").where(F.col("sale_key").between(bounds["lo"], bounds["hi"]))
        if not keys.join(existing, "sale_key", "left_semi").isEmpty():
            raise KeyClashError(f"sale keys of {labels} already exist in PROD; nothing was promoted")
        added = health_detail(new_rows, "PROD").first().asDict()
        detail = combine_details(detail, added) if before else added
        staged = store.stage(new_rows, prod, by=MONTH_COL)
        inserted = staged.rows
        store.publish(spark, staged, notes=health_note(detail))
    after = read_tier(spark, prod).count()
    if after != before + inserted:
        store.restore(spark, prod, now)
        raise ReconciliationError(
            f"PROD holds {after} rows after the publish, expected {before} + {inserted}; undone")
    failed = gate_failures(detail)
    if failed:
        raise QualityGateError("PROD", failed)
    return PromoteResult("SUCCESS", before, inserted, after, f"Promoted {labels}")


def run_cycle(spark: SparkSession, source: DataFrame, dev: str, prod: str,
              source_months: DataFrame | None = None) -> tuple[StageResult, PromoteResult]:
    """Stage the newest missing month, then promote DEV.

    On a no-op both tables are unchanged. A DEV gate failure raises after
    staging: DEV keeps the staged month and PROD is unchanged.
    """
    staged = stage_latest_month(spark, source, dev, prod, source_months=source_months)
    if staged.status == "NO_OP":
        before = read_tier(spark, prod).count()
        return staged, PromoteResult("NO_OP", before, 0, before, "Nothing new in SOURCE")
    return staged, promote(spark, dev, prod)


def cycle_frame(spark: SparkSession, staged: StageResult, promoted: PromoteResult) -> DataFrame:
    """The one-row report of a load cycle."""
    return spark.createDataFrame([(staged.year, staged.month, staged.rows, promoted.status, promoted.before,
                                   promoted.inserted, promoted.after)], CYCLE_SCHEMA)


def backfill(spark: SparkSession, source: DataFrame, dev: str, prod: str, max_cycles: int | None = None) -> DataFrame:
    """Run load cycles, newest month first, until nothing is new or a gate fails.

    Every cycle publishes one month to PROD, so a stopped run resumes from the
    PROD it left, with the next missing month. SOURCE's month list is computed once per run.
    Returns one row per cycle run, the last being the stopping cycle.
    ``max_cycles`` bounds the number of cycles of this run (a pause point,
    not a filter); the next run carries on.
    """
    source_months = spark.createDataFrame(months_present(source).collect(),
                                          T.StructType([T.StructField(MONTH_COL, T.DateType(), True)]))
    out = []
    cycle = 0
    while max_cycles is None or cycle < max_cycles:
        cycle += 1
        staged = stage_latest_month(spark, source, dev, prod, source_months=source_months)
        if staged.status == "NO_OP":
            out.append((cycle, None, None, 0, "NO_OP", read_tier(spark, prod).count()))
            break
        try:
            promoted = promote(spark, dev, prod)
        except QualityGateError as err:
            if err.tier != "DEV":
                raise
            out.append((cycle, staged.year, staged.month, staged.rows, "GATE_FAILED", read_tier(spark, prod).count()))
            break
        out.append((cycle, staged.year, staged.month, staged.rows, promoted.status, promoted.after))
    return spark.createDataFrame(out, BACKFILL_SCHEMA)


def recover_and_complete(spark: SparkSession, dev: str, prod: str) -> DataFrame:
    """Bring PROD to the state a complete promotion of DEV gives; return PROD's rows.

    A stopped promotion has published all its months or none. What it wrote
    unpublished stays unread (:func:`salescope.sources.store.stopped_writes`
    lists it), and the promotion starts over. Rerunning changes nothing.

    Where older rows of PROD fail its gate, the promoted months stay, as in any
    promotion; the recovery is complete then and warns of the failed checks.
    """
    try:
        promote(spark, dev, prod)
    except QualityGateError as err:
        if err.tier != "PROD":
            raise
        warnings.warn(f"promotion completed, but {err}", stacklevel=2)
    return read_tier(spark, prod).drop(MONTH_COL)
