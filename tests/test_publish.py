import os

import pytest
from pyspark.sql import functions as F

from salescope.operators import access, reports
from salescope.plans import publish
from salescope.sources import store
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    names = ["sale", "city", "retail_customer", "stock_item", "employee", "sales_target", "access_grant"]
    return {n: spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{n}.parquet")) for n in names}


def test_a_principal_sees_only_their_cities(spark, tables, scratch):
    few = {**tables, "access_grant": tables["access_grant"].where("role = 'admin' OR lower(trim(principal)) LIKE 'lakeside%'")}
    rows = {(r.Principal, r.Dataset): r for r in publish.publish_by_principal(spark, few, scratch).collect()}
    seen = {r.Principal: r.VisibleRevenue for r in access.run_principal_visibility(spark, few).collect()}
    assert {p for p, _ in rows} == set(seen) and len(rows) == 13 * len(seen)
    for principal in seen:
        trend = store.read(spark, f"{scratch}/{principal}", "monthly_trend").collect()
        assert len(trend) == 12
        assert rows[principal, "territory_share"].Total == sum(r.Value for r in trend)
    # Sales outside the principal's territory change nothing for them.
    manager = next(p for p in seen if p.startswith("lakeside"))
    own = access.territory_filter(tables["sale"], publish.dimensions.clean_city_dim(tables["city"]), tables["access_grant"], manager)
    alone = publish.principal_datasets(spark, {**tables, "sale": own}, manager, 2023)
    for name in ("headline_kpis", "revenue_forecast", "top_customers"):
        assert sorted(map(str, alone[name].collect())) == sorted(map(str, store.read(spark, f"{scratch}/{manager}", name).collect()))


def test_every_fact_key_finds_one_dimension_row(spark, tables, scratch):
    known = tables["stock_item"].where("stock_item_key % 5 > 0")
    got = {r.Table: r for r in publish.publish_star_schema(spark, {**tables, "stock_item": known}, scratch).collect()}
    sale = tables["sale"]
    lost = sale.where("stock_item_key IS NOT NULL").join(known, "stock_item_key", "left_anti")
    assert got["StockItem"].Added == lost.select("stock_item_key").distinct().count() > 0
    assert got["StockItem"].AddedRevenue == lost.agg(F.sum("total_excluding_tax")).first()[0]
    assert got["Sales"].Rows == sale.count() and got["Sales"].Added == got["Date"].Added == 0
    before = store.state(spark, scratch)
    broken = {**tables, "city": tables["city"].withColumn("city", F.raise_error("lost").cast("string"))}
    with pytest.raises(Exception):
        publish.publish_star_schema(spark, broken, scratch)
    assert store.state(spark, scratch) == before
