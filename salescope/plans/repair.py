"""Corrections of months that PROD already holds.

* :func:`repair_history` moves the rows that fail the quality gate into a
  quarantine table, which lies in PROD's store and changes together with it.
* :func:`return_quarantined` brings quarantined rows back once other sales
  reveal their missing keys.
* :func:`resync_months` replaces months whose rows differ from SOURCE, which
  brings in late rows and corrections that the monthly load never looks at.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.joins import bounded_broadcast
from salescope.operators.quality import QualityGateError, gate_failures, health_detail, month_quality_report
from salescope.plans.loading import health_note
from salescope.schema import GATE_KEYS, MONTH_COL, SALE_SCHEMA, SALE_TIER_SCHEMA, as_tier_rows
from salescope.session import ensure_checkpoint_dir
from salescope.sources import store

QUARANTINE = "quarantine"
REASONS = T.StructField("Reasons", T.ArrayType(T.StringType()))

RESYNC_SCHEMA = T.StructType([
    T.StructField(MONTH_COL, T.DateType(), False),
    T.StructField("Status", T.StringType(), False),
    T.StructField("Prod_Rows_Before", T.LongType(), False),
    T.StructField("Prod_Rows_After", T.LongType(), False),
    T.StructField("Revenue_Change", T.DecimalType(38, 2), True),
])


def read_quarantine(spark: SparkSession, prod: str) -> DataFrame:
    """Rows taken out of PROD, with the reasons found at the time."""
    return store.read(spark, prod, QUARANTINE, T.StructType([*SALE_SCHEMA, REASONS]))


def _place() -> Column:
    """Where a row lies in the table's files, which never change."""
    return F.struct("_metadata.file_path", "_metadata.row_index")


def _judged(rows: DataFrame) -> DataFrame:
    """PROD rows with ``Reasons`` and whether each one ``__moves``.

    Repeated keys are found by shuffling the key column alone. Of rows that are identical and
    otherwise in order, the one that lies first in the files stays.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    has_null = F.greatest(*[F.col(k).isNull() for k in GATE_KEYS])
    placed = rows.select(*columns, _place().alias("__at"))
    repeated = rows.groupBy("sale_key").count().where("count > 1").select(F.col("sale_key").alias("__key")).checkpoint()
    whole = F.struct(*columns)
    groups = (placed.join(bounded_broadcast(repeated), F.col("sale_key").eqNullSafe(F.col("__key")), "left_semi")
              .groupBy(F.col("sale_key").alias("__key"))
              .agg(F.when(F.min(whole).eqNullSafe(F.max(whole)) & ~F.max(has_null), F.min("__at")).alias("__stays"),
                   F.lit(True).alias("__repeated")).checkpoint())
    joined = placed.join(bounded_broadcast(groups), F.col("sale_key").eqNullSafe(F.col("__key")), "left")
    reasons = F.array_compact(F.array(
        *[F.when(F.col(k).isNull(), F.lit(k)) for k in GATE_KEYS],
        F.when(F.col("__repeated"), F.lit("sale_key_unique"))))
    stays = F.coalesce(F.col("__at") == F.col("__stays"), F.lit(False))
    # Told without the list of reasons, which is then made for the few rows that move.
    offends = has_null | F.coalesce("__repeated", F.lit(False))
    return joined.select(*columns, reasons.alias("Reasons"), (offends & ~stays).alias("__moves"))


def repair_history(spark: SparkSession, prod: str) -> int:
    """Move PROD's offending rows to quarantine so that PROD passes its gate; return how many moved.

    A row offends by a null dimension key or a sale key on more than one row. Identical copies
    leave one behind. Only months with offending rows are rewritten. The new PROD is gated before
    both tables change at once, so a failure or a stop leaves both as they were. A rerun finds
    nothing to move.
    """
    ensure_checkpoint_dir(spark)
    now = store.state(spark, prod)
    judged = _judged(store.read(spark, prod, default=SALE_TIER_SCHEMA, at=now))
    moved = judged.where("__moves").drop("__moves", MONTH_COL)
    quarantined = store.stage(moved, prod, QUARANTINE, mode="add")
    if not quarantined.rows:
        return 0
    months = [r[0] for r in judged.where("__moves").select(MONTH_COL).distinct().collect()]
    touched = F.col(MONTH_COL).isin([m for m in months if m is not None])
    if None in months:
        touched = F.coalesce(touched, F.lit(True))
    kept = judged.where(touched & ~F.col("__moves")).drop("__moves", "Reasons")
    names = {None if m is None else m.isoformat() for m in months}
    emptied = [leaf for leaf in now.live() if store.partition_value(store.partition(leaf)) in names]
    repaired = store.stage(kept, prod, by=MONTH_COL, mode="replace", drop=emptied)
    after = store.read(spark, prod, at=store.planned(spark, quarantined, repaired))
    detail = health_detail(after, "PROD").first().asDict()
    failed = gate_failures(detail)
    if failed and detail["Row_Count"]:
        raise QualityGateError("PROD", failed)
    store.publish(spark, quarantined, repaired, notes=health_note(detail))
    return quarantined.rows


def _known(source: DataFrame, candidates: DataFrame, by: str, keys: list[str]) -> DataFrame:
    """For each value of ``by`` among the candidates, the one value that SOURCE has in each key column, else null."""
    wanted = candidates.select(by).where(F.col(by).isNotNull()).distinct()
    one = [F.when(F.min(k) == F.max(k), F.min(k)).alias(f"__{k}") for k in keys]
    return source.select(by, *keys).join(bounded_broadcast(wanted), by, "left_semi").groupBy(by).agg(*one)


def return_quarantined(spark: SparkSession, source: DataFrame, prod: str) -> DataFrame:
    """Return quarantined rows to PROD when other sales reveal all their missing keys.

    The lines of an invoice share a customer, a salesperson and a city, and a description names one
    product; a key is filled when SOURCE agrees on a single value. Rows set aside for a repeated sale
    key stay, and so do rows with a key left unknown. Both tables change together, after the new PROD
    has passed its gate. One row per candidate: whether it returned, what was filled, and its keys.
    """
    ensure_checkpoint_dir(spark)
    held = read_quarantine(spark, prod)
    is_candidate = ~F.array_contains("Reasons", "sale_key_unique")
    candidates = held.where(is_candidate)
    by_invoice = _known(source, candidates, "invoice_id", ["customer_key", "salesperson_key", "city_key"])
    by_text = _known(source, candidates, "description", ["stock_item_key"])
    found = candidates.join(by_invoice, "invoice_id", "left").join(by_text, "description", "left")
    keys = {k: F.coalesce(F.col(k), F.col(f"__{k}")) for k in GATE_KEYS}
    complete = F.least(*[v.isNotNull() for v in keys.values()])
    missing = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in GATE_KEYS]))
    judged = found.select(
        *[F.when(complete, keys[c]).otherwise(F.col(c)).alias(c) if c in keys else F.col(f"`{c}`") for c in held.columns],
        complete.alias("Returned"), F.when(complete, missing).otherwise(F.array().cast("array<string>")).alias("Filled")
    ).checkpoint()
    back = judged.where("Returned").drop("Returned", "Filled", "Reasons")
    returned = store.stage(as_tier_rows(back), prod, by=MONTH_COL, mode="add")
    if returned.rows:
        stays = held.where(~is_candidate).unionByName(judged.where("NOT Returned").select(*held.columns))
        left = store.stage(stays, prod, QUARANTINE, mode="replace_all")
        detail = health_detail(store.read(spark, prod, at=store.planned(spark, returned, left)), "PROD").first().asDict()
        if gate_failures(detail):
            raise QualityGateError("PROD", gate_failures(detail))
        store.publish(spark, returned, left, notes=health_note(detail))
    return judged.select("sale_key", "Returned", "Filled", *GATE_KEYS)


def _month_prints(rows: DataFrame, columns: list[str], side: str) -> DataFrame:
    """Per month the number of rows, their revenue, and two sums of row hashes, whatever the order.

    Nulls leave a hash as it was, so which columns are null is hashed as well.
    """
    values = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(*[F.when(v.isNull(), F.lit("1")).otherwise(F.lit("0")) for v in values])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *values).cast("decimal(38,0)")) for seed in (1, 2)]
    return rows.where(F.col(MONTH_COL).isNotNull()).groupBy(MONTH_COL).agg(
        F.count("*").alias(f"{side}_rows"), F.sum("total_excluding_tax").cast("decimal(38,2)").alias(f"{side}_revenue"),
        F.array(*sums).alias(f"{side}_print"))


def resync_months(spark: SparkSession, source: DataFrame, prod: str) -> DataFrame:
    """Bring PROD's months up to date with SOURCE; one row per month that PROD holds.

    ``CURRENT``: both hold the same rows, repeats counted. ``RELOADED``: SOURCE's rows took the
    place of PROD's. ``GATE_FAILED``: SOURCE's rows fail the promotion gate, so PROD's stay. All
    reloaded months change at once; other months and undated rows stay untouched. A rerun reports
    the reloaded months as current.
    """
    source = as_tier_rows(source)
    held = store.read(spark, prod, default=SALE_TIER_SCHEMA)
    kinds = {f.name: f.dataType for f in [*held.schema, *source.schema] if f.name != MONTH_COL}
    sides = [rows.select(MONTH_COL, *[F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast(kind).alias(c)
                                      for c, kind in sorted(kinds.items())]) for rows in (held, source)]
    before, wanted = (_month_prints(rows, sorted(kinds), side) for rows, side in zip(sides, ("prod", "source")))
    gates = month_quality_report(source).select(MONTH_COL, "Gate")
    months = (before.join(wanted, MONTH_COL, "left").join(gates, MONTH_COL, "left")
              .withColumn("current", F.coalesce(F.col("prod_print") == F.col("source_print"), F.lit(False))
                          & (F.col("prod_rows") == F.col("source_rows"))).orderBy(MONTH_COL).collect())
    stale = [m[MONTH_COL] for m in months if not m["current"] and m["Gate"] == "PASS"]
    if stale:
        store.write(source.where(F.col(MONTH_COL).isin(stale)), prod, MONTH_COL, mode="replace")
    report = []
    for m in months:
        status = "CURRENT" if m["current"] else "RELOADED" if m["Gate"] == "PASS" else "GATE_FAILED"
        after, change = m["prod_rows"], Decimal(0)
        if status == "RELOADED":
            after, change = m["source_rows"], (m["source_revenue"] or 0) - (m["prod_revenue"] or 0)
        report.append((m[MONTH_COL], status, m["prod_rows"], after, change))
    return spark.createDataFrame(report, RESYNC_SCHEMA)
