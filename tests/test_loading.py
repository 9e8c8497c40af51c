import os

import pytest
from pyspark.sql import functions as F

from salescope.operators.quality import QualityGateError
from salescope.plans import loading as L
from salescope.schema import MONTH_COL, as_tier_rows
from salescope.sources import store
from tests.rows import mini, sale_rows


def tier(spark, scratch, name, df=None):
    path = os.path.join(scratch, name)
    if df is not None:
        store.write(as_tier_rows(df), path, MONTH_COL)
    return path


def keys(spark, path):
    return sorted(r.sale_key for r in L.read_tier(spark, path).select("sale_key").collect())


def test_backfill_loads_newest_month_first(spark, scratch):
    source = mini(spark)
    dev, prod = tier(spark, scratch, "dev"), tier(spark, scratch, "prod")
    rows = [tuple(r) for r in L.backfill(spark, source, dev, prod).collect()]
    assert rows == [(1, 2020, 3, 2, "SUCCESS", 2), (2, 2020, 2, 2, "SUCCESS", 4), (3, 2020, 1, 1, "SUCCESS", 5),
                    (4, 2019, 12, 1, "SUCCESS", 6), (5, None, None, 0, "NO_OP", 6)]
    assert keys(spark, prod) == [1, 2, 3, 4, 5, 6]


def test_older_gaps_are_filled(spark, scratch):
    dev = tier(spark, scratch, "dev")
    prod = tier(spark, scratch, "prod", mini(spark, [1, 4, 5, 6]))
    got = L.stage_latest_month(spark, mini(spark), dev, prod)
    assert (got.status, got.year, got.month, got.rows) == ("SUCCESS", 2020, 2, 2)
    assert keys(spark, dev) == [2, 3]


def test_late_row_of_a_loaded_month_is_a_no_op_and_dev_is_untouched(spark, scratch):
    dev = tier(spark, scratch, "dev", mini(spark, [6]))
    prod = tier(spark, scratch, "prod", mini(spark, [1, 2, 4, 5, 6]))
    got = L.stage_latest_month(spark, mini(spark), dev, prod)
    assert (got.status, got.year, got.month, got.rows) == ("NO_OP", None, None, 0)
    assert keys(spark, dev) == [6]


def test_undated_source_rows_are_never_staged(spark, scratch):
    source = mini(spark).unionByName(sale_rows(spark, [{"sale_key": 7, "invoice_date_key": None}]))
    dev, prod = tier(spark, scratch, "dev"), tier(spark, scratch, "prod", mini(spark))
    assert L.stage_latest_month(spark, source, dev, prod).status == "NO_OP"


def test_undated_dev_row_is_pending_and_inserts_nothing(spark, scratch):
    dev = tier(spark, scratch, "dev", sale_rows(spark, [{"sale_key": 7, "invoice_date_key": None}]))
    prod = tier(spark, scratch, "prod", mini(spark))
    from salescope.operators.months import pending_months
    pend = [tuple(r) for r in pending_months(L.read_tier(spark, dev), L.read_tier(spark, prod)).collect()]
    assert pend == [(None, None, "Pending promotion")]
    got = L.promote(spark, dev, prod)
    assert (got.status, got.before, got.inserted, got.after) == ("SUCCESS", 6, 0, 6)


def test_empty_dev_fails_the_gate(spark, scratch):
    dev, prod = tier(spark, scratch, "dev"), tier(spark, scratch, "prod", mini(spark))
    with pytest.raises(QualityGateError, match="has_rows"):
        L.promote(spark, dev, prod)


@pytest.mark.parametrize("key", ["customer_key", "stock_item_key", "salesperson_key", "city_key"])
def test_null_dimension_key_blocks_promotion(spark, scratch, key):
    dev = tier(spark, scratch, "dev", mini(spark, [4, 5], k4={key: None}))
    prod = tier(spark, scratch, "prod", mini(spark, [1]))
    with pytest.raises(QualityGateError) as err:
        L.promote(spark, dev, prod)
    assert err.value.failed == [key]
    assert keys(spark, prod) == [1]


def test_a_failing_month_blocks_the_backfill(spark, scratch):
    source = mini(spark, k4={"customer_key": None})
    dev, prod = tier(spark, scratch, "dev"), tier(spark, scratch, "prod")
    rows = [tuple(r) for r in L.backfill(spark, source, dev, prod).collect()]
    assert rows == [(1, 2020, 3, 2, "GATE_FAILED", 0)]
    rows = [tuple(r) for r in L.backfill(spark, source, dev, prod).collect()]
    assert rows == [(1, 2020, 3, 2, "GATE_FAILED", 0)]
    assert keys(spark, dev) == [4, 5] and keys(spark, prod) == []


def test_several_months_at_once_then_a_no_op(spark, scratch):
    dev = tier(spark, scratch, "dev", mini(spark))
    prod = tier(spark, scratch, "prod", mini(spark, [6]))
    got = L.promote(spark, dev, prod)
    assert (got.status, got.before, got.inserted, got.after) == ("SUCCESS", 1, 5, 6)
    again = L.promote(spark, dev, prod)
    assert (again.status, again.before, again.inserted, again.after) == ("NO_OP", 6, 0, 6)


def test_key_clash_raises_and_leaves_prod_unchanged(spark, scratch):
    dev = tier(spark, scratch, "dev", sale_rows(spark, [{"sale_key": 6, "invoice_date_key": "2020-04-02"}]))
    prod = tier(spark, scratch, "prod", mini(spark))
    with pytest.raises(L.KeyClashError):
        L.promote(spark, dev, prod)
    assert keys(spark, prod) == [1, 2, 3, 4, 5, 6]


def test_count_mismatch_is_undone(spark, scratch, monkeypatch):
    dev = tier(spark, scratch, "dev", mini(spark, [1, 2, 3]))
    prod = tier(spark, scratch, "prod", mini(spark, [4, 5, 6]))
    real = store.stage

    def miscounted(*args, **kwargs):
        staged = real(*args, **kwargs)
        staged.rows += 1
        return staged

    monkeypatch.setattr(L.store, "stage", miscounted)
    with pytest.raises(L.ReconciliationError):
        L.promote(spark, dev, prod)
    assert keys(spark, prod) == [4, 5, 6]


def test_dirty_history_raises_after_the_append(spark, scratch):
    dev = tier(spark, scratch, "dev", mini(spark, [1]))
    prod = tier(spark, scratch, "prod", mini(spark, [6], k6={"city_key": None}))
    with pytest.raises(QualityGateError, match="PROD"):
        L.promote(spark, dev, prod)
    assert keys(spark, prod) == [1, 6]


def test_cycle_reports_both_steps(spark, scratch):
    dev, prod = tier(spark, scratch, "dev"), tier(spark, scratch, "prod", mini(spark, [1, 2, 3, 6]))
    staged, promoted = L.run_cycle(spark, mini(spark), dev, prod)
    row = tuple(L.cycle_frame(spark, staged, promoted).first())
    assert row == (2020, 3, 2, "SUCCESS", 4, 2, 6)
    staged, promoted = L.run_cycle(spark, mini(spark), dev, prod)
    assert tuple(L.cycle_frame(spark, staged, promoted).first()) == (None, None, 0, "NO_OP", 6, 0, 6)


def test_interrupted_promotion_is_completed_once(spark, scratch):
    dev = tier(spark, scratch, "dev", mini(spark, [1, 2, 3, 4, 5]))
    prod = tier(spark, scratch, "prod", mini(spark, [6]))
    staged = store.stage(L.read_tier(spark, dev), prod, by=MONTH_COL)
    store.write_text(spark, f"{prod}/log/{store.planned(spark, staged).version:012d}.json", '{"tables": {"ro')
    assert keys(spark, prod) == [6]
    after = sorted(r.sale_key for r in L.recover_and_complete(spark, dev, prod).collect())
    assert after == [1, 2, 3, 4, 5, 6]
    again = sorted(r.sale_key for r in L.recover_and_complete(spark, dev, prod).collect())
    assert again == after


def test_recovery_completes_on_a_dirty_history_and_warns(spark, scratch):
    dev = tier(spark, scratch, "dev", mini(spark, [1]))
    prod = tier(spark, scratch, "prod", mini(spark, [6], k6={"city_key": None}))
    with pytest.warns(UserWarning, match="city_key"):
        rows = L.recover_and_complete(spark, dev, prod)
    assert sorted(r.sale_key for r in rows.collect()) == [1, 6]


def test_undeclared_columns_reach_prod(spark, scratch):
    source = mini(spark).withColumn("campaign", F.concat(F.lit("c"), "sale_key"))
    dev, prod = tier(spark, scratch, "dev"), tier(spark, scratch, "prod", mini(spark, [6]))
    L.backfill(spark, source, dev, prod).collect()
    got = {r.sale_key: r.campaign for r in L.recover_and_complete(spark, dev, prod).collect()}
    assert got == {6: None, **{k: f"c{k}" for k in range(1, 6)}}


def test_backfill_resumes_after_a_stop(spark, scratch):
    source = mini(spark)
    dev, prod = tier(spark, scratch, "dev"), tier(spark, scratch, "prod")
    first = [tuple(r) for r in L.backfill(spark, source, dev, prod, max_cycles=2).collect()]
    assert [r[1:3] for r in first] == [(2020, 3), (2020, 2)]
    rest = [tuple(r) for r in L.backfill(spark, source, dev, prod).collect()]
    assert [r[1:3] for r in rest] == [(2020, 1), (2019, 12), (None, None)]
    assert keys(spark, prod) == [1, 2, 3, 4, 5, 6]


def test_month_reads_prune_partitions(spark, scratch):
    prod = tier(spark, scratch, "prod", mini(spark))
    from salescope.operators.months import month_slice
    plan = month_slice(L.read_tier(spark, prod), 2020, 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(MonthStart" in plan and "2020-02-01" in plan


def test_recorded_prod_diagnostic_equals_a_full_one(spark, scratch):
    from salescope.operators.quality import health_detail
    source = mini(spark)
    dev, prod = tier(spark, scratch, "dev"), tier(spark, scratch, "prod")
    L.backfill(spark, source, dev, prod).collect()
    rows = L.read_tier(spark, prod)
    recorded = L.recorded_health(store.state(spark, prod))
    assert recorded == health_detail(rows, "PROD").first().asDict()


def test_dirty_history_is_caught_through_the_record(spark, scratch):
    dev = tier(spark, scratch, "dev", mini(spark, [2, 3]))
    prod = tier(spark, scratch, "prod", mini(spark, [6], k6={"city_key": None}))
    with pytest.raises(QualityGateError):
        L.promote(spark, dev, prod)
    dev2 = tier(spark, scratch, "dev2", mini(spark, [1]))
    with pytest.raises(QualityGateError, match="city_key"):
        L.promote(spark, dev2, prod)
    assert keys(spark, prod) == [1, 2, 3, 6]


def test_failure_before_publishing_leaves_prod_unchanged(spark, scratch, monkeypatch):
    dev = tier(spark, scratch, "dev", mini(spark, [1, 2, 3]))
    prod = tier(spark, scratch, "prod", mini(spark, [4, 5, 6]))

    def broken(*args, **kwargs):
        raise OSError("storage went away")

    with monkeypatch.context() as patch:
        patch.setattr(L.store, "publish", broken)
        with pytest.raises(OSError):
            L.promote(spark, dev, prod)
    assert keys(spark, prod) == [4, 5, 6]
    got = L.promote(spark, dev, prod)
    assert (got.status, got.inserted) == ("SUCCESS", 3) and keys(spark, prod) == [1, 2, 3, 4, 5, 6]
