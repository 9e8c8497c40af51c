import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salescope.operators import reports
from salescope.operators.dimensions import clean_city_dim, clean_customer_dim
from salescope.operators.measures import sales_measures
from salescope.plans import merges, refresh
from salescope.sources import store
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_refresh_writes_every_dataset_and_keeps_old_set_on_failure(spark, folder, scratch, monkeypatch):
    target = os.path.join(scratch, "reports")
    manifest = {r.Dataset: r.Rows for r in refresh.refresh_report_datasets(spark, folder, target).collect()}
    assert set(manifest) == set(reports.REPORT_DATASETS)
    for name, rows in manifest.items():
        assert store.read(spark, target, name).count() == rows
    version = store.state(spark, target).version
    broken = dict(reports.REPORT_DATASETS)
    broken["top_customers"] = lambda s, d: reports.run_top_customers(s, d).select(F.raise_error("failed"))
    monkeypatch.setattr(refresh, "REPORT_DATASETS", broken)
    with pytest.raises(Exception):
        refresh.refresh_report_datasets(spark, folder, target)
    assert store.state(spark, target).version == version


def test_datasets_from_shared_sums_equal_those_from_all_sales(spark, folder):
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ["sale", *refresh.DIMENSIONS]}
    for key, names in reports.SUMMED_BY.items():
        sums = reports.summed_sales(tables["sale"], key).cache()
        for name in names:
            build = reports.REPORT_DATASETS[name]
            few, every = build(spark, {**tables, "sale": sums}), build(spark, tables)
            assert few.schema == every.schema and same(few, every), name


def test_merge_monthly_measures_equals_a_full_recompute(spark, folder, scratch):
    sale = spark.read.parquet(f"{folder}/sale.parquet")
    raw = spark.read.parquet(f"{folder}/city.parquet")
    city = clean_city_dim(raw)
    cut = F.lit(dt.date(2023, 1, 1))
    table = os.path.join(scratch, "m")
    merges.write_measures(sales_measures(sale.where(F.col("invoice_date_key") < cut), city), table)
    batch = sale.where((F.col("invoice_date_key") >= cut) | (F.col("lineage_key") > 1500))
    after = merges.merge_monthly_measures(spark, table, batch, sale, city, raw)
    expected = sales_measures(sale, city)
    assert same(after, expected.select(*after.columns))
    again = merges.merge_monthly_measures(spark, table, batch, sale, city, raw)
    assert same(again, expected.select(*after.columns))


def test_upsert_customer_dim_equals_a_full_rebuild(spark, folder, scratch):
    cust = spark.read.parquet(f"{folder}/retail_customer.parquet")
    cut = F.lit(dt.datetime(2021, 1, 1))
    table = os.path.join(scratch, "c")
    merges.write_customer_store(cust.where(F.col("valid_from") < cut), table)
    extract = cust.where(F.col("valid_from") >= cut)
    after = merges.upsert_customer_dim(spark, table, extract)
    assert same(after, clean_customer_dim(cust))
    assert same(merges.upsert_customer_dim(spark, table, extract), clean_customer_dim(cust))


def test_merge_reads_only_the_months_it_touches(spark, folder, scratch):
    from salescope.operators.measures import dated
    from salescope.schema import MONTH_COL, as_tier_rows
    store.write(as_tier_rows(spark.read.parquet(f"{folder}/sale.parquet")), scratch, MONTH_COL)
    rows = dated(store.read(spark, scratch)).where(F.col(MONTH_COL).isin([dt.date(2023, 4, 1)]))
    assert "PartitionFilters: [isnotnull(MonthStart" in rows._jdf.queryExecution().executedPlan().toString()


def test_load_and_publish_shows_prod_alone(spark, scratch):
    from salescope.operators.quality import QualityGateError
    from salescope.plans import repair
    from salescope.schema import MONTH_COL, as_tier_rows
    folder = os.path.join(data_root(), "sf0.001")
    sale = spark.read.parquet(f"{folder}/sale.parquet")
    dev, prod, target = (os.path.join(scratch, n) for n in ("dev", "prod", "reports"))
    store.write(as_tier_rows(sale.where("invoice_date_key < '2020-07-01'")), prod, MONTH_COL)
    repair.repair_history(spark, prod)
    source = sale.where("invoice_date_key < '2020-11-01'")
    first = refresh.load_and_publish(spark, source, dev, prod, folder, target).collect()
    assert {r.LoadedMonth for r in first} == {dt.date(2020, 10, 1)} and len(first) == len(reports.REPORT_DATASETS)
    held = store.read(spark, prod).drop(MONTH_COL)
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in refresh.DIMENSIONS} | {"sale": held}
    for name in ("headline_kpis", "top_customers", "monthly_trend"):
        assert same(store.read(spark, target, name), reports.REPORT_DATASETS[name](spark, tables))
    version = store.state(spark, target).version
    broken = source.withColumn("city_key", F.lit(None).cast("long"))
    with pytest.raises(QualityGateError):
        refresh.load_and_publish(spark, broken, dev, prod, folder, target)
    assert store.state(spark, target).version == version
