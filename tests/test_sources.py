import os

import pytest
from pyspark.sql import functions as F

from salescope.schema import SALE_COLUMN_NAMES, as_tier_rows
from salescope.sources import ingest, layout
from tests.conftest import data_root
from tests.rows import mini, sale_rows


def test_conform_reports_and_casts(spark):
    df = mini(spark).withColumn("quantity", F.col("quantity").cast("bigint")).drop("package").withColumn("extra", F.lit(1))
    report = {r.Column: (r.Expected, r.Found, r.Status) for r in ingest.schema_report(df).collect()}
    assert report["quantity"] == ("int", "bigint", "cast")
    assert report["package"] == ("string", None, "missing")
    assert report["extra"] == (None, "int", "extra")
    assert report["sale_key"] == ("bigint", "bigint", "ok")
    with pytest.raises(ingest.SchemaError, match="package"):
        ingest.conform(df)
    _, table = ingest.conform(df.withColumn("package", F.lit("Each")))
    assert table.schema["quantity"].dataType.simpleString() == "int" and table.columns[-1] == "extra"


def test_lossy_cast_fails(spark):
    df = mini(spark).withColumn("quantity", F.lit(3_000_000_000).cast("bigint"))
    assert {r.Column: r.Status for r in ingest.schema_report(df).collect()}["quantity"] == "lossy"
    with pytest.raises(ingest.SchemaError):
        ingest.conform(df)


def test_ingest_replaces_on_rerun(spark, scratch):
    files = os.path.join(scratch, "files")
    mini(spark).withColumn("note", F.lit("x")).write.parquet(files)
    target = os.path.join(scratch, "source")
    first = ingest.ingest_sale_source(spark, files, target).count()
    second = ingest.ingest_sale_source(spark, files, target)
    assert first == second.count() == 6
    assert second.columns[-2:] == ["note", "MonthStart"]


def test_clustered_layout_keeps_every_row(spark, scratch):
    sale = spark.read.parquet(os.path.join(data_root(), "odd", "sale.parquet"))
    out = layout.write_clustered_sale(sale, os.path.join(scratch, "c"))
    assert out.select(*SALE_COLUMN_NAMES).exceptAll(sale).isEmpty()
    assert sale.exceptAll(out.select(*SALE_COLUMN_NAMES)).isEmpty()
    plan = out.where((F.col("MonthStart") == "2021-07-01") & (F.col("salesperson_key") == 3))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "salesperson_key" in plan


def test_a_hot_value_is_spread_over_tasks(spark):
    rows = sale_rows(spark, [{"sale_key": i, "invoice_date_key": "2020-01-01", "customer_key": 0} for i in range(4000)])
    sizes = layout.clustered(as_tier_rows(rows), 1000).rdd.glom().map(len).collect()
    assert len(sizes) >= 4 and max(sizes) < 1500


def test_a_filter_on_either_key_meets_few_files(spark, scratch):
    sale = spark.read.parquet(os.path.join(data_root(), "sf0.01", "sale.parquet"))
    sale = sale.where("invoice_date_key BETWEEN '2022-01-01' AND '2022-06-30'").withColumn("note", F.lit("n"))
    out = layout.write_clustered_sale(sale, scratch, rows_per_file=max(1, sale.count() // 6 // 9))
    assert out.columns[-2:] == ["note", "MonthStart"] and out.count() == sale.count()
    files = out.groupBy("_metadata.file_path").agg(*[f(k).alias(f"{n}_{k}") for k in layout.CLUSTER_KEYS
                                                     for n, f in (("lo", F.min), ("hi", F.max))]).collect()
    assert len(files) >= 6 * 9
    for key in layout.CLUSTER_KEYS:
        values = [r[0] for r in sale.select(key).distinct().collect() if r[0] is not None]
        met = [sum(f[f"lo_{key}"] is not None and f[f"lo_{key}"] <= v <= f[f"hi_{key}"] for f in files) / len(files)
               for v in values]
        assert sum(met) / len(met) < 0.45, key
