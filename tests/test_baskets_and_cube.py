from itertools import combinations

import pytest

from salescope.operators import baskets, cube
from salescope.operators.dimensions import clean_city_dim, clean_customer_dim
from tests.rows import sale_rows


def test_large_invoices_are_paired_in_shares(spark):
    rows = [{"sale_key": i, "invoice_id": 1, "stock_item_key": i % 40} for i in range(80)]
    rows += [{"sale_key": 100 + i, "invoice_id": 2, "stock_item_key": k} for i, k in enumerate([3, 4, None])]
    rows += [{"sale_key": 200, "invoice_id": 3, "stock_item_key": 4}, {"sale_key": 201, "invoice_id": 3, "stock_item_key": 5, "quantity": -1}]
    got = {(r.StockItemKeyA, r.StockItemKeyB): r for r in
           baskets.products_bought_together(sale_rows(spark, rows), share=7).collect()}
    assert set(got) == set(combinations(range(40), 2))
    pair = got[3, 4]
    assert (pair.Invoices, pair.InvoicesA, pair.InvoicesB) == (2, 2, 3) and pair.Lift == pytest.approx(2 * 3 / (2 * 3))


def test_cube_counts_repeated_keys_once_in_every_set(spark):
    rows = [{"sale_key": 1, "invoice_date_key": "2020-01-01", "salesperson_key": 1, "customer_key": 1},
            {"sale_key": 1, "invoice_date_key": "2021-01-01", "salesperson_key": 1, "customer_key": 2},
            {"sale_key": 1, "invoice_date_key": "2021-01-01", "salesperson_key": 2, "customer_key": 2},
            {"sale_key": 2, "invoice_date_key": None, "salesperson_key": None, "customer_key": None}]
    city = clean_city_dim(spark.createDataFrame([], "city_key long, city string, state_province string, country string, "
                                                "sales_territory string, latest_recorded_population long, valid_from timestamp"))
    people = clean_customer_dim(spark.createDataFrame([], "customer_key long, customer string, bill_to_customer string, "
                                                      "category string, buying_group string, primary_contact string, "
                                                      "postal_code string, valid_from timestamp"))
    got = {(r.Slicers, r.Year, r.SalespersonKey): (r.Transactions, r.Customers)
           for r in cube.report_slicer_cube(sale_rows(spark, rows), city, people).collect()}
    assert got["", None, None] == (2, 2)
    assert got["Year", 2021, None] == (1, 1) and got["Year", None, None] == (1, 0)
    assert got["SalespersonKey", None, 1] == (1, 2) and got["Year,SalespersonKey", 2021, 2] == (1, 1)
