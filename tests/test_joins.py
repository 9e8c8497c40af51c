import os

from pyspark.sql import functions as F

from salescope.functions.joins import bounded_broadcast, bounded_rows
from salescope.plans import loading as L
from salescope.schema import MONTH_COL, as_tier_rows
from salescope.sources import store
from tests.conftest import data_root
from tests.rows import mini


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_limit(spark):
    city = spark.read.parquet(os.path.join(data_root(), "sf0.001", "city.parquet"))
    sale = spark.read.parquet(os.path.join(data_root(), "sf0.001", "sale.parquet"))
    small = bounded_broadcast(city.select("city_key", "sales_territory"), city)
    assert "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    from salescope.operators.dimensions import clean_city_dim
    dim = clean_city_dim(city).select(F.col("CityKey").alias("ck"), "Territory")
    large = bounded_broadcast(dim, city, limit=10)
    assert "broadcast" not in large._jdf.queryExecution().logical().toString().lower()
    with_big = sale.join(large, F.col("city_key") == F.col("ck"), "left")
    assert with_big.count() == sale.count()


def test_counts_are_cached_per_plan(spark):
    city = spark.read.parquet(os.path.join(data_root(), "sf0.001", "city.parquet"))
    assert bounded_rows(city, 10 ** 6) == city.count()
    assert bounded_rows(city.where("city_key < 10"), 10 ** 6) == city.where("city_key < 10").count()
    assert bounded_rows(city, 5) == 6


def test_tiers_are_queryable_by_name(spark, scratch):
    prod = os.path.join(scratch, "prod")
    store.write(as_tier_rows(mini(spark)), prod, MONTH_COL)
    L.register_tier(spark, prod, "prod_sale")
    n = spark.sql("SELECT count(*) AS n FROM prod_sale WHERE MonthStart = DATE'2020-02-01'").first()["n"]
    assert n == 2
