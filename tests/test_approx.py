"""Approximate answers stay inside their stated bounds against brute force."""

import math
import os

import duckdb
import pytest

from salescope.operators import approx
from salescope.operators.dimensions import clean_city_dim
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_customers_within_bounds(spark, folder):
    got = {r.MonthStart: r.Customers_Est for r in approx.run_approx_distinct_customers_by_month(spark, folder).collect()}
    exact = dict(duckdb.sql(f"""SELECT CAST(date_trunc('month', invoice_date_key) AS DATE), count(DISTINCT customer_key)
                               FROM '{folder}/sale.parquet' WHERE invoice_date_key IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert got[month] == n if n < 100 else abs(got[month] - n) <= 0.05 * n


def test_distinct_estimate_at_larger_cardinality(spark):
    df = spark.range(0, 200_000).selectExpr("id AS customer_key", "DATE'2020-01-15' AS invoice_date_key")
    est = approx.approx_distinct_customers_by_month(df).first().Customers_Est
    assert abs(est - 200_000) <= 0.05 * 200_000


def test_percentiles_are_values_with_ranks_in_bounds(spark, folder):
    rows = approx.run_approx_sale_value_percentiles(spark, folder).collect()
    con = duckdb.connect()
    for r in rows:
        assert r.P50 <= r.P90 <= r.P99
    city = {c.CityKey: c.Territory for c in clean_city_dim(spark.read.parquet(f"{folder}/city.parquet")).collect()}
    values = {}
    for key, v in con.execute(f"SELECT city_key, total_excluding_tax FROM '{folder}/sale.parquet'").fetchall():
        values.setdefault(city.get(key), []).append(v)
    for r in rows:
        vs = sorted(values[r.Territory])
        n = len(vs)
        assert r.Rows == n
        for p, got in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            target = math.ceil(p * n)
            lo, hi = vs.index(got) + 1, n - vs[::-1].index(got)
            assert got in vs and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_items_match_exact_totals(spark, folder):
    got = approx.run_approx_top_stock_items(spark, folder, k=20).collect()
    exact = duckdb.sql(f"""SELECT stock_item_key, sum(quantity) FROM '{folder}/sale.parquet'
                          WHERE stock_item_key IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20""").fetchall()
    assert [(r.Position, r.StockItemKey, r.Quantity_Est) for r in got] == [
        (i + 1, k, float(q)) for i, (k, q) in enumerate(exact)]
