import datetime as dt
from decimal import Decimal

import pytest

from salescope.operators import views
from salescope.operators.measures import rolling_12, territory_series, year_to_date
from tests.rows import mini, sale_rows

D = Decimal


def test_salesperson_kpi_on_the_six_rows(spark):
    got = {(r.SalespersonKey, r.InvoiceYear): tuple(r)[2:] for r in views.salesperson_kpi(mini(spark)).collect()}
    assert got == {
        (1, 2019): (1, D("10.00"), D("1.00"), D("10.00"), 1),
        (1, 2020): (2, D("200.00"), D("75.00"), D("37.50"), 1),
        (2, 2020): (1, D("200.00"), D("24.69"), D("12.35"), 1),
        (3, 2020): (1, D("50.00"), D("-10.00"), D("-20.00"), 3),
        (4, 2020): (1, D("0.00"), D("5.00"), None, 4),
    }


def test_salesperson_kpi_counts_distinct_keys_and_null_groups(spark):
    rows = [{"sale_key": 1, "salesperson_key": 7, "invoice_date_key": "2021-05-01", "total_excluding_tax": 5},
            {"sale_key": 1, "salesperson_key": 7, "invoice_date_key": "2021-06-01", "total_excluding_tax": 5},
            {"sale_key": 2, "salesperson_key": None, "invoice_date_key": None, "total_excluding_tax": 3}]
    got = {(r.SalespersonKey, r.InvoiceYear): (r.TransactionCount, r.TotalRevenue, r.RevenueRankByYear)
           for r in views.salesperson_kpi(sale_rows(spark, rows)).collect()}
    assert got == {(7, 2021): (1, D("10.00"), 1), (None, None): (1, D("3.00"), 1)}


def test_salesperson_kpi_fails_on_margin_overflow(spark):
    rows = [{"sale_key": 1, "invoice_date_key": "2020-01-01", "total_excluding_tax": "1.00", "profit": "10.00"}]
    with pytest.raises(Exception, match="out of range"):
        views.salesperson_kpi(sale_rows(spark, rows)).collect()


def test_bridge_treats_null_as_a_value(spark):
    rows = [{"sale_key": 1, "city_key": None}, {"sale_key": 2, "city_key": None}, {"sale_key": 3, "city_key": 2}]
    got = sorted(views.territory_sales_bridge(sale_rows(spark, rows)).collect(), key=lambda r: str(r.CityKey))
    assert [tuple(r) for r in got] == [(2, 1, 1), (None, 1, 1)]


def test_views_are_registered_by_name(spark):
    names = views.register_views(spark, mini(spark))
    assert spark.sql("SELECT count(*) AS n FROM sales_base").first()["n"] == 6
    assert names == ["sales_base", "salesperson_kpi", "territory_sales"]
    counts = {r.ViewName: r.Rows for r in views.view_row_counts(mini(spark)).collect()}
    assert counts == {"sales_base": 6, "salesperson_kpi": 5, "territory_sales": 4}


def city_dim(spark):
    return spark.createDataFrame([(1, "Lakeside")], "CityKey bigint, Territory string")


def test_year_to_date_and_rolling_total_on_the_six_rows(spark):
    series = territory_series(mini(spark), city_dim(spark))
    ytd = {r.MonthStart: r.YTD for r in year_to_date(series, ["Territory"]).collect()}
    roll = {r.MonthStart: r.Rolling12 for r in rolling_12(series, ["Territory"]).collect()}
    months = [dt.date(2019, 12, 1), dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1)]
    assert [ytd[m] for m in months] == [D("10.00"), D("100.00"), D("400.00"), D("450.00")]
    assert [roll[m] for m in months] == [D("10.00"), D("110.00"), D("410.00"), D("460.00")]


def test_generic_measures_agree_with_territory_measures(spark):
    import os
    from pyspark.sql import functions as F
    from salescope.operators import dimensions as Dm
    from salescope.operators.measures import measures, run_sales_measures
    from tests.conftest import data_root
    folder = os.path.join(data_root(), "sf0.001")
    model = Dm.run_sales_with_dimensions(spark, folder)
    got = measures(model, ["Territory", "MonthStart"], F.col("MonthStart").isNotNull())
    expected = run_sales_measures(spark, folder)
    assert got.exceptAll(expected.select(*got.columns)).isEmpty()
    assert expected.select(*got.columns).exceptAll(got).isEmpty()
    total = measures(model, []).first()
    assert total.Revenue == model.agg(F.sum("Revenue")).first()[0]


def test_delivery_date_role(spark):
    from salescope.operators import dimensions as Dm
    sale = sale_rows(spark, [{"sale_key": 1, "invoice_date_key": "2020-01-30", "delivery_date_key": "2020-02-02"}])
    empty = spark.createDataFrame([], "CityKey bigint, Territory string, State string, City string")
    cust = spark.createDataFrame([], "CustomerKey bigint, Customer string, BuyingGroup string")
    item = spark.createDataFrame([], "StockItemKey bigint, StockItem string")
    emp = spark.createDataFrame([], "EmployeeKey bigint, Employee string")
    row = Dm.sales_with_dimensions(sale, empty, cust, item, emp, date_role="delivery").first()
    assert row.MonthStart == dt.date(2020, 2, 1) and row.Territory is None
