import pytest

from salescope.operators import quality
from tests.rows import mini, sale_rows


def summary(df):
    return tuple(quality.health_summary(quality.health_detail(df)).first())


def test_empty_table_fails_null_checks_and_has_rows(spark):
    empty = mini(spark, keys=[])
    detail = quality.health_detail(empty).first()
    assert detail.Row_Count == 0 and detail.Duplicate_SaleKeys == 0
    assert detail.Null_CustomerKeys is None and detail.Earliest_Date is None and detail.Total_Revenue is None
    assert summary(empty) == ("FAIL", "FAIL", "FAIL", "FAIL", "PASS", "FAIL")
    gate = quality.quality_gate(empty, "DEV").first()
    assert gate.Passed is False
    assert list(gate.Failed) == ["has_rows", "customer_key", "stock_item_key", "salesperson_key", "city_key"]
    with pytest.raises(quality.QualityGateError, match="has_rows"):
        quality.enforce_gate(empty)


def test_duplicate_keys_count_keys_not_rows(spark):
    rows = [{"sale_key": 1}, {"sale_key": 1}, {"sale_key": 1}, {"sale_key": 2}, {"sale_key": 2}, {"sale_key": 3}]
    assert quality.health_detail(sale_rows(spark, rows)).first().Duplicate_SaleKeys == 2


@pytest.mark.parametrize("key, position", [("customer_key", 0), ("stock_item_key", 1),
                                           ("salesperson_key", 2), ("city_key", 3)])
def test_each_null_key_fails_only_its_check(spark, key, position):
    df = mini(spark, k4={key: None})
    got = summary(df)
    expected = ["PASS"] * 6
    expected[position] = "FAIL"
    assert got == tuple(expected)
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce_gate(df, "DEV")
    assert err.value.failed == [key]


def test_clean_table_passes_the_gate(spark):
    row = quality.enforce_gate(mini(spark), "DEV")
    assert row["Row_Count"] == 6 and row["Passed"]


def test_key_violations(spark):
    cand = sale_rows(spark, [{"sale_key": None}, {"sale_key": None}, {"sale_key": 5}, {"sale_key": 5},
                             {"sale_key": 6}, {"sale_key": 7}])
    target = sale_rows(spark, [{"sale_key": 5}, {"sale_key": 7}, {"sale_key": 9}])
    got = {(r.sale_key, r.Violation): r.Rows for r in quality.key_violations(cand, target).collect()}
    assert got == {(None, "null_key"): 2, (5, "repeated"): 2, (5, "in_target"): 2, (7, "in_target"): 1}


def test_repeated_keys_tell_resends_from_conflicts(spark):
    rows = [{"sale_key": 1, "invoice_date_key": "2020-01-01"}, {"sale_key": 1, "invoice_date_key": "2020-01-01"},
            {"sale_key": 2, "quantity": 1, "description": None}, {"sale_key": 2, "quantity": 2, "description": None},
            {"sale_key": 2, "quantity": 2, "description": None}, {"sale_key": 3}]
    got = {r.sale_key: tuple(r)[1:] for r in quality.repeated_sale_keys(sale_rows(spark, rows)).collect()}
    import datetime as dt
    assert got == {1: (2, 1, dt.date(2020, 1, 1), dt.date(2020, 1, 1)), 2: (3, 2, None, None)}


def test_month_report_counts_repeats_within_a_month_only(spark):
    rows = [{"sale_key": 1, "invoice_date_key": "2020-01-05"}, {"sale_key": 1, "invoice_date_key": "2020-02-05"},
            {"sale_key": 2, "invoice_date_key": "2020-02-06"}, {"sale_key": 2, "invoice_date_key": "2020-02-07"},
            {"sale_key": 3, "invoice_date_key": None, "city_key": None}]
    got = {str(r.MonthStart): (r.Rows, r.Duplicate_SaleKeys, r.Null_CityKeys, r.Gate)
           for r in quality.month_quality_report(sale_rows(spark, rows)).collect()}
    assert got == {"2020-01-01": (1, 0, 0, "PASS"), "2020-02-01": (3, 1, 0, "FAIL"), "None": (1, 0, 1, "FAIL")}


def test_null_profile_lists_every_column(spark):
    prof = {r.Column: (r.Null_Rows, r.Total_Rows) for r in
            quality.null_key_profile(mini(spark, k1={"description": ""}, k2={"city_key": None})).collect()}
    assert len(prof) == 21
    assert prof["city_key"] == (1, 6) and prof["description"] == (0, 6) and prof["delivery_date_key"] == (6, 6)


def test_late_rows_use_the_utc_date_of_the_cutoff(spark):
    import datetime as dt
    from salescope.operators.months import late_arrivals_by_load
    sale = sale_rows(spark, [{"sale_key": 1, "invoice_date_key": "2021-01-01", "lineage_key": 7},
                             {"sale_key": 2, "invoice_date_key": "2021-01-02", "lineage_key": 7}])
    cutoff = dt.datetime(2021, 1, 3, 23, 30, tzinfo=dt.timezone.utc)
    lineage = spark.createDataFrame([(7, cutoff)], "lineage_key bigint, source_system_cutoff_time timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = late_arrivals_by_load(sale, lineage).first()
            assert (row.Rows, row.Late_Rows) == (2, 1), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
