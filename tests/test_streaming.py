import os
from decimal import Decimal

from salescope.streaming import health_counters, incremental_load, monthly_revenue
from tests.rows import sale_rows


def land(spark, folder, batches, start=0):
    """Write each batch as its own file, in order, the way load batches arrive."""
    for i, rows in enumerate(batches, start):
        sale_rows(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"load={i:03d}"))
    return os.path.join(folder, "*")


R = {"invoice_date_key": "2021-03-04", "total_excluding_tax": "10.00", "profit": "4.00"}
BATCHES = [
    [{**R, "sale_key": 1, "lineage_key": 1}, {**R, "sale_key": 2, "lineage_key": 1},
     {**R, "sale_key": 3, "lineage_key": 1}, {**R, "sale_key": 3, "lineage_key": 1}],
    [{**R, "sale_key": 2, "lineage_key": 1}, {**R, "sale_key": 4, "city_key": None, "lineage_key": 2},
     {**R, "sale_key": 5, "quantity": 1, "lineage_key": 2}, {**R, "sale_key": 5, "quantity": 2, "lineage_key": 2}],
    [{**R, "sale_key": 2, "quantity": 9, "lineage_key": 3}, {**R, "sale_key": 3, "lineage_key": 1},
     {**R, "sale_key": 6, "invoice_date_key": "2021-04-01", "lineage_key": 3}],
]


def keys(df):
    return sorted(r.sale_key for r in df.collect())


def test_incremental_load_quarantines_unclean_keys_and_resumes(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    landing = land(spark, landing_dir, BATCHES[:2])
    root, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    tables = incremental_load.stream_incremental_load(spark, landing, root, ckpt)
    assert keys(tables.read_prod(spark)) == [1, 2, 3]
    land(spark, landing_dir, BATCHES[2:], start=2)
    tables = incremental_load.stream_incremental_load(spark, landing, root, ckpt)
    assert keys(tables.read_prod(spark)) == [1, 3, 6]
    assert keys(tables.read_quarantine(spark)) == [2, 2, 2, 4, 5, 5]


def test_replayed_batch_changes_nothing(spark, scratch):
    tables = incremental_load.StreamTables(os.path.join(scratch, "tables"))
    for i, rows in enumerate(BATCHES):
        incremental_load.apply_batch(spark, tables, sale_rows(spark, rows), i)
    before = (keys(tables.read_prod(spark)), keys(tables.read_quarantine(spark)))
    incremental_load.apply_batch(spark, tables, sale_rows(spark, BATCHES[2]), 2)
    assert (keys(tables.read_prod(spark)), keys(tables.read_quarantine(spark))) == before
    assert before == ([1, 3, 6], [2, 2, 2, 4, 5, 5])


def test_new_complete_keys_reach_prod_without_a_shuffle(spark):
    batch = sale_rows(spark, BATCHES[0] + BATCHES[1])
    arrived = batch.select("sale_key", batch.city_key.isNull().alias("incomplete"))
    disputed = incremental_load.disputed_keys(arrived, sale_rows(spark, [{**R, "sale_key": 1}, {**R, "sale_key": 7}]))
    assert sorted(r.sale_key for r in disputed.collect()) == [1, 2, 3, 4, 5]
    fresh, others = incremental_load.split_batch(batch, spark.createDataFrame([(2,), (3,), (4,), (5,)], "sale_key long"))
    assert keys(fresh) == [1] and keys(others) == [2, 2, 3, 3, 4, 5, 5]
    assert "hashpartitioning" not in fresh._jdf.queryExecution().executedPlan().toString()


def test_monthly_revenue_accepts_late_rows_and_resumes(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    late = [{"sale_key": 9, "invoice_date_key": "2019-01-05", "total_excluding_tax": "1.50", "profit": "0.50"},
            {"sale_key": 10, "invoice_date_key": None, "total_excluding_tax": "99.00"}]
    landing = land(spark, landing_dir, BATCHES[:1])
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "ckpt")
    monthly_revenue.stream_monthly_revenue(spark, landing, table, ckpt)
    land(spark, landing_dir, [BATCHES[1], late], start=1)
    got = {str(r.MonthStart): (r.Revenue, r.Profit, r.Rows)
           for r in monthly_revenue.stream_monthly_revenue(spark, landing, table, ckpt).collect()}
    assert got == {"2021-03-01": (Decimal("80.00"), Decimal("32.00"), 8),
                   "2019-01-01": (Decimal("1.50"), Decimal("0.50"), 1)}


def test_health_counters_count_repeats_across_batches(spark, scratch):
    landing = land(spark, os.path.join(scratch, "landing"), BATCHES)
    row = health_counters.stream_health_counters(spark, landing, os.path.join(scratch, "h")).first()
    assert row.Row_Count == 11 and row.Null_CityKeys == 1 and row.Duplicate_SaleKeys == 3
    assert row.Total_Revenue == Decimal("110.00")
