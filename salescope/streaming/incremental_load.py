"""Continuous load of sale rows into PROD with a quarantine for keys that fail.

A sale key is clean while all its rows are identical and carry an invoice
date and all four dimension keys. Clean keys keep one row in PROD; further
identical copies are remembered in a side table. When a key turns unclean
(a conflicting or incomplete row arrives), its PROD row is retracted and
every row of it (the PROD row, the remembered copies and the new rows) goes
to the quarantine table; later rows of a quarantined key go there directly.

Most rows of a micro-batch are complete and have a key that was never met
before. They go to PROD where they lie. To tell them from the others only the
sale keys are shuffled, together with the keys that PROD (a key-range filter
lets Parquet statistics skip most of it, as its files are sorted by key) and
the quarantine hold. The remaining keys are disputed: their rows alone are
compared as a whole, with what PROD holds of them, and decided per key.

All three tables are published at once under the batch's number. A replayed
batch that was published is passed over, so a restart from the checkpoint
neither loses nor doubles a row. Inserts only add files, a retraction rewrites
just the writes that held the retracted keys, and small writes are merged as
they gather, so that few files are rewritten however many batches came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.calendar import month_start
from salescope.functions.joins import bounded_broadcast
from salescope.schema import MONTH_COL, SALE_COLUMN_NAMES, SALE_SCHEMA, SALE_TIER_SCHEMA
from salescope.session import ensure_checkpoint_dir
from salescope.sources import store
from salescope.streaming.sources import run_to_end, sale_stream

REQUIRED = ["invoice_date_key", "city_key", "customer_key", "stock_item_key", "salesperson_key"]


class StreamTables:
    """The store of one incremental load: PROD, quarantine and remembered copies."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def read_prod(self, spark: SparkSession, with_write: bool = False) -> DataFrame:
        return store.read(spark, self.root, "prod", SALE_TIER_SCHEMA, with_write=with_write)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return store.read(spark, self.root, "quarantine", SALE_SCHEMA)

    def read_copies(self, spark: SparkSession) -> DataFrame:
        return store.read(spark, self.root, "copies", SALE_SCHEMA)


def _expand(df: DataFrame, mult: str = "__mult") -> DataFrame:
    """One row per unit of multiplicity."""
    return df.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col(mult)))).drop("__i", mult)


def disputed_keys(keys: DataFrame, held: DataFrame) -> DataFrame:
    """The arriving keys that are incomplete, arrive more than once, or are held already.

    ``keys`` has one row per arriving row: ``sale_key`` and whether it is ``incomplete``.
    """
    met = (keys.select("sale_key", F.when(F.col("incomplete"), 2).otherwise(1).alias("state"))
           .unionByName(held.select("sale_key", F.lit(0).alias("state"))))
    seen = met.groupBy("sale_key").agg(F.max("state").alias("state"), F.count("*").alias("rows"))
    return seen.where("state = 2 OR (state = 1 AND rows > 1)").select("sale_key")


def split_batch(batch: DataFrame, disputed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that PROD takes as they are, and those of disputed keys."""
    few = bounded_broadcast(disputed)
    return batch.join(few, "sale_key", "left_anti"), batch.join(few, "sale_key", "left_semi")


def _within(keys: DataFrame) -> Column | None:
    """Whether a sale key lies in the range of ``keys``; None when there are none."""
    ends = keys.agg(F.min("sale_key").alias("lo"), F.max("sale_key").alias("hi")).first()
    return None if ends["lo"] is None else F.col("sale_key").between(ends["lo"], ends["hi"])


def apply_batch(spark: SparkSession, tables: StreamTables, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of sale rows into PROD, quarantine and copies."""
    if store.state(spark, tables.root).notes.get("batch", -1) >= batch_id:
        return
    ensure_checkpoint_dir(spark)
    cols = SALE_COLUMN_NAMES
    bad = F.greatest(*[F.col(c).isNull() for c in REQUIRED])
    batch = batch.select(*cols).where(F.col("sale_key").isNotNull())
    keys = batch.select("sale_key", bad.alias("incomplete")).cache()
    in_range = _within(keys)
    if in_range is None:
        keys.unpersist()
        return
    prod, quarantine = tables.read_prod(spark, with_write=True), tables.read_quarantine(spark)
    held_keys = prod.select("sale_key").unionByName(quarantine.select("sale_key")).where(in_range)
    disputed = disputed_keys(keys, held_keys).checkpoint()
    keys.unpersist()
    fresh, others = split_batch(batch, disputed)
    in_range = _within(disputed)
    in_range = F.lit(False) if in_range is None else in_range
    few = bounded_broadcast(disputed)
    versions = others.groupBy(*cols).agg(F.count(F.lit(1)).alias("__mult")).cache()
    prod_hits = prod.where(in_range).join(few, "sale_key", "left_semi").cache()
    quarantined = quarantine.where(in_range).select("sale_key").distinct().join(few, "sale_key", "left_semi")

    held = prod_hits.select(*cols, F.lit(0).cast("long").alias("__mult"), F.lit(True).alias("__in_prod"))
    both = (versions.select(*cols, "__mult", F.lit(False).alias("__in_prod")).unionByName(held)
            .groupBy(*cols).agg(F.sum("__mult").alias("__mult"), F.max("__in_prod").alias("__in_prod"))
            .withColumn("__bad", bad))
    verdict = (both.groupBy("sale_key")
               .agg(F.count(F.lit(1)).alias("__versions"), F.max("__bad").alias("__any_bad"),
                    F.max("__in_prod").alias("__has_prod"))
               .join(quarantined.withColumn("__quarantined", F.lit(True)), "sale_key", "left")
               .select("sale_key", "__has_prod",
                       (F.coalesce("__quarantined", F.lit(False)) | (F.col("__versions") > 1) | F.col("__any_bad"))
                       .alias("__unclean")))
    verdict = verdict.checkpoint()
    rows = versions.join(verdict, "sale_key", "inner")

    # Quarantine: every batch row of an unclean key, plus what PROD and copies held for newly unclean keys.
    retract = verdict.where(F.col("__unclean") & F.col("__has_prod")).select("sale_key")
    to_quarantine = _expand(rows.where("__unclean").select(*cols, "__mult"))
    retracted = prod_hits.join(retract, "sale_key", "left_semi")
    old_copies = tables.read_copies(spark).join(retract, "sale_key", "left_semi").select(*cols)
    quarantine_rows = to_quarantine.unionByName(retracted.select(*cols)).unionByName(old_copies)

    # Copies: identical rows of clean keys beyond the one PROD keeps.
    clean = rows.where(~F.col("__unclean"))
    extra = clean.withColumn("__mult", F.col("__mult") - F.when(F.col("__has_prod"), 0).otherwise(1))
    copy_rows = _expand(extra.where(F.col("__mult") > 0).select(*cols, "__mult"))

    # PROD: insert new clean keys; rewrite the writes that held retracted keys.
    prod_rows = (fresh.unionByName(clean.where(~F.col("__has_prod")).select(*cols))
                 .withColumn(MONTH_COL, month_start("invoice_date_key")))
    touched = [f"{store.WRITE_COL}={r[store.WRITE_COL]}/{MONTH_COL}={r[MONTH_COL]:%Y-%m-%d}"
               for r in retracted.select(store.WRITE_COL, MONTH_COL).distinct().collect()]
    if touched:
        now = store.state(spark, tables.root)
        held = store.State(now.version, {"prod": {**now.tables["prod"], "live": touched}})
        left = store.read(spark, tables.root, "prod", at=held).join(retract, "sale_key", "left_anti")
        prod_rows = prod_rows.unionByName(left)
    store.publish(
        spark, store.stage(quarantine_rows, tables.root, "quarantine", mode="add"),
        store.stage(copy_rows, tables.root, "copies", mode="add"),
        store.stage(prod_rows, tables.root, "prod", MONTH_COL, mode="add", drop=touched, sort_within=["sale_key"]),
        notes={"batch": batch_id})
    versions.unpersist()
    prod_hits.unpersist()
    merges = [store.merge_small(spark, tables.root, "quarantine"), store.merge_small(spark, tables.root, "copies"),
              store.merge_small(spark, tables.root, "prod", MONTH_COL, sort_within=["sale_key"])]
    if any(merges):
        store.publish(spark, *filter(None, merges), notes={"batch": batch_id})


def stream_incremental_load(spark: SparkSession, landing: str, root: str, checkpoint: str,
                            max_files_per_trigger: int = 1) -> StreamTables:
    """Run the load over everything landed so far (restartable from ``checkpoint``)."""
    tables = StreamTables(root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, tables, batch, batch_id)

    run_to_end(sale_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(fold), checkpoint)
    return tables
