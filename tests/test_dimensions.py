import datetime as dt

from salescope.operators import dimensions as D

CITY = ("city_key bigint, city_id bigint, city string, state_province string, country string, "
        "sales_territory string, latest_recorded_population bigint, valid_from timestamp, valid_to timestamp")


def test_current_version_and_unicode_trim(spark):
    t1, t2, end = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), dt.datetime(9999, 12, 31)
    rows = [(1, 10, "  Old Town ", "S", "C", "North", 5, t1, t2),
            (1, 10, " New　Town ", "S", "C", " North ", None, t2, end),
            (1, 10, " New　Town ", "S", "C", " North ", None, t2, end),
            (2, 20, "Été", "   ", "", " ", 7, t1, end)]
    got = {r.CityKey: tuple(r)[1:] for r in D.clean_city_dim(spark.createDataFrame(rows, CITY)).collect()}
    assert got == {1: ("New　Town", "S", "C", "North", None), 2: ("Été", None, None, None, 7)}


def test_targets_collapse_repeats_and_drop_missing(spark):
    from decimal import Decimal
    rows = [(1, dt.date(2020, 1, 1), Decimal("5.00")), (1, dt.date(2020, 1, 1), Decimal("5.00")),
            (1, dt.date(2020, 2, 1), None), (2, dt.date(2020, 1, 1), Decimal("7.00"))]
    df = spark.createDataFrame(rows, "salesperson_key bigint, month_start date, target_revenue decimal(18,2)")
    got = sorted(tuple(r) for r in D.clean_sales_targets(df).collect())
    assert got == [(1, dt.date(2020, 1, 1), Decimal("5.00")), (2, dt.date(2020, 1, 1), Decimal("7.00"))]


def test_date_dimension_covers_whole_years(spark):
    from tests.rows import mini
    dates = D.date_dimension(mini(spark)).collect()
    assert len(dates) == 365 + 366
    assert dates[0].Date == dt.date(2019, 1, 1) and max(r.Date for r in dates) == dt.date(2020, 12, 31)
