import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.operators.quality import quality_gate
from salescope.plans import loading as L
from salescope.plans import repair
from salescope.schema import GATE_KEYS, MONTH_COL, SALE_COLUMN_NAMES, as_tier_rows
from salescope.sources import store
from tests.conftest import data_root
from tests.rows import mini, sale_rows


def counted(df):
    return Counter(map(str, df.select(*SALE_COLUMN_NAMES).collect()))


def moved_by_rule(rows):
    """What the rules move, row by row: (row, reasons) pairs with their counts."""
    by_key = {}
    for r in rows:
        by_key.setdefault(r.sale_key, []).append(r)
    out = Counter()
    for group in by_key.values():
        nulls = [[k for k in GATE_KEYS if r[k] is None] for r in group]
        repeated = ["sale_key_unique"] if len(group) > 1 else []
        same = len(set(map(str, group))) == 1 and not any(nulls)
        for i, (r, found) in enumerate(zip(group, nulls)):
            if (found or repeated) and not (same and i == 0):
                out[str(r), tuple(found + repeated)] += 1
    return out


def test_repair_moves_what_the_rules_say(spark, scratch):
    sale = spark.read.parquet(os.path.join(data_root(), "odd", "sale.parquet"))
    store.write(as_tier_rows(sale), scratch, MONTH_COL)
    moved = repair.repair_history(spark, scratch)
    quarantine = repair.read_quarantine(spark, scratch)
    got = Counter((str(r.row), tuple(r.Reasons)) for r in
                  quarantine.select(F.struct(*SALE_COLUMN_NAMES).alias("row"), "Reasons").collect())
    assert got == moved_by_rule(sale.select(*SALE_COLUMN_NAMES).collect()) and sum(got.values()) == moved > 0
    prod = L.read_tier(spark, scratch)
    assert counted(prod) + counted(quarantine) == counted(sale)
    assert quality_gate(prod, "PROD").first().Passed
    version = store.state(spark, scratch).version
    assert repair.repair_history(spark, scratch) == 0 and store.state(spark, scratch).version == version


def test_repair_of_a_whole_month_undated_rows_and_extra_columns(spark, scratch):
    rows = sale_rows(spark, [{"sale_key": 1, "invoice_date_key": "2020-01-01", "city_key": None},
                             {"sale_key": 2, "invoice_date_key": None, "customer_key": None},
                             {"sale_key": 3, "invoice_date_key": None},
                             {"sale_key": 4, "invoice_date_key": "2020-02-01"}]).withColumn("note", F.lit("n"))
    store.write(as_tier_rows(rows), scratch, MONTH_COL)
    assert repair.repair_history(spark, scratch) == 2
    assert sorted((r.sale_key, r.note) for r in L.read_tier(spark, scratch).collect()) == [(3, "n"), (4, "n")]
    assert sorted((r.sale_key, r.note, r.Reasons) for r in repair.read_quarantine(spark, scratch).collect()) == [
        (1, "n", ["city_key"]), (2, "n", ["customer_key"])]


def test_a_stopped_repair_changes_neither_table(spark, scratch, monkeypatch):
    store.write(as_tier_rows(mini(spark, k4={"city_key": None})), scratch, MONTH_COL)

    def stopped(*args, **kwargs):
        raise OSError("the job stopped here")

    with monkeypatch.context() as patch:
        patch.setattr(repair.store, "publish", stopped)
        with pytest.raises(OSError):
            repair.repair_history(spark, scratch)
    assert L.read_tier(spark, scratch).count() == 6 and repair.read_quarantine(spark, scratch).count() == 0
    assert repair.repair_history(spark, scratch) == 1


def test_a_repaired_history_can_be_promoted_onto(spark, scratch):
    dev, prod = os.path.join(scratch, "dev"), os.path.join(scratch, "prod")
    store.write(as_tier_rows(mini(spark, [6], k6={"city_key": None})), prod, MONTH_COL)
    store.write(as_tier_rows(mini(spark, [5])), prod, MONTH_COL)
    store.write(as_tier_rows(mini(spark, [1])), dev, MONTH_COL)
    repair.repair_history(spark, prod)
    got = L.promote(spark, dev, prod)
    assert (got.status, got.before, got.inserted) == ("SUCCESS", 1, 1)
    assert repair.read_quarantine(spark, prod).count() == 1


def test_resync_brings_late_rows_and_corrections(spark, scratch):
    held = mini(spark, [1, 2, 4, 5, 6]).unionByName(sale_rows(spark, [{"sale_key": 9, "invoice_date_key": None}]))
    store.write(as_tier_rows(held), scratch, MONTH_COL)
    source = mini(spark, k1={"city_key": None}, k4={"quantity": None, "total_dry_items": 5},
                  k5={"quantity": 7}).unionByName(sale_rows(spark, [{"sale_key": 8, "invoice_date_key": "2021-01-01"}]))
    rows = {str(r.MonthStart): tuple(r)[1:] for r in repair.resync_months(spark, source, scratch).collect()}
    assert rows == {"2019-12-01": ("CURRENT", 1, 1, Decimal(0)), "2020-01-01": ("GATE_FAILED", 1, 1, Decimal(0)),
                    "2020-02-01": ("RELOADED", 1, 2, Decimal(200)), "2020-03-01": ("RELOADED", 2, 2, Decimal(0))}
    assert sorted(r.sale_key for r in L.read_tier(spark, scratch).collect()) == [1, 2, 3, 4, 5, 6, 9]
    again = {r.Status for r in repair.resync_months(spark, source, scratch).where("MonthStart <> '2020-01-01'").collect()}
    assert again == {"CURRENT"}


def test_months_differ_by_repeats_and_by_the_place_of_nulls(spark, scratch):
    store.write(as_tier_rows(mini(spark, [4, 5], k4={"delivery_date_key": None, "bill_to_customer_key": 7})), scratch, MONTH_COL)
    doubled = mini(spark, [4, 5, 5])
    source = mini(spark, [4, 5], k4={"bill_to_customer_key": None, "delivery_date_key": None})
    assert repair.resync_months(spark, doubled.union(mini(spark, [5])), scratch).first().Status == "GATE_FAILED"
    assert repair.resync_months(spark, source, scratch).first().Status == "RELOADED"
    assert repair.resync_months(spark, source, scratch).first().Status == "CURRENT"


def test_quarantined_rows_return_once_their_keys_are_known(spark, scratch):
    base = {"invoice_date_key": "2020-01-01", "description": "mug"}
    rows = [{"sale_key": 1, "invoice_id": 1, "customer_key": 5, "stock_item_key": 3, **base},
            {"sale_key": 2, "invoice_id": 1, "customer_key": None, "stock_item_key": None, **base},
            {"sale_key": 3, "invoice_id": 2, "customer_key": None, "stock_item_key": 3, **base},
            {"sale_key": 4, "invoice_id": 1, "customer_key": 5, "stock_item_key": None, **base, "description": None},
            {"sale_key": 5, "invoice_id": 1, "customer_key": None, "stock_item_key": 3, **base},
            {"sale_key": 5, "invoice_id": 1, "customer_key": 5, "stock_item_key": 3, **base}]
    source = sale_rows(spark, rows)
    store.write(as_tier_rows(source), scratch, MONTH_COL)
    assert repair.repair_history(spark, scratch) == 5
    got = {r.sale_key: tuple(r)[1:5] for r in repair.return_quarantined(spark, source, scratch).collect()}
    assert got == {2: (True, ["customer_key", "stock_item_key"], 5, 3), 3: (False, [], None, 3), 4: (False, [], 5, None)}
    assert sorted(r.sale_key for r in L.read_tier(spark, scratch).collect()) == [1, 2]
    assert sorted(r.sale_key for r in repair.read_quarantine(spark, scratch).collect()) == [3, 4, 5, 5]
    again = repair.return_quarantined(spark, source, scratch).collect()
    assert {r.sale_key for r in again} == {3, 4} and not any(r.Returned for r in again)
