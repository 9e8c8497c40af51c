import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from salescope.operators import reports, seasonal
from tests.rows import sale_rows


def line_sales(spark, months, last_day=True):
    rows = []
    for i in range(months):
        y, m = 2020 + i // 12, i % 12 + 1
        rows.append({"sale_key": i, "invoice_date_key": f"{y}-{m:02d}-01", "total_excluding_tax": 100 + 10 * i})
    if last_day:
        y, m = 2020 + (months - 1) // 12, (months - 1) % 12 + 1
        end = (dt.date(y + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)).isoformat()
        rows.append({"sale_key": 999, "invoice_date_key": end, "total_excluding_tax": 0})
    return sale_rows(spark, rows)


def test_trend_recovers_a_straight_line(spark):
    out = {r.MonthStart: r for r in reports.revenue_forecast(line_sales(spark, 24), horizon=3).collect()}
    assert len(out) == 27
    for i, (m, r) in enumerate(sorted(out.items())):
        assert r.Trend == pytest.approx(100 + 10 * i)
    assert out[dt.date(2022, 3, 1)].Actual is None


def test_incomplete_last_month_is_not_fitted(spark):
    df = line_sales(spark, 13, last_day=False).unionByName(
        sale_rows(spark, [{"sale_key": 500, "invoice_date_key": "2021-02-03", "total_excluding_tax": 1}]))
    out = {r.MonthStart: r for r in reports.revenue_forecast(df, horizon=2).collect()}
    assert sorted(out) == [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(15)]
    assert out[dt.date(2021, 2, 1)].Actual is not None
    assert out[dt.date(2021, 2, 1)].Trend == pytest.approx(100 + 10 * 13)


def test_single_point_has_no_trend(spark):
    out = reports.revenue_forecast(line_sales(spark, 1), horizon=1).collect()
    assert all(r.Trend is None for r in out)


def test_seasonal_forecast_brackets_the_forecast(spark):
    out = seasonal.seasonal_forecast(reports.company_series(line_sales(spark, 36)), horizon=6).collect()
    assert len(out) == 42
    assert all(r.Lower <= r.Forecast <= r.Upper for r in out)
    fitted = [r for r in out if r.Actual is not None]
    assert all(abs(float(r.Actual) - r.Forecast) < 1e-6 for r in fitted)


def seasonal_sales(spark, months, noise=lambda i: 0):
    rows = [{"sale_key": i, "invoice_date_key": f"{2020 + i // 12}-{i % 12 + 1:02d}-{28 if i % 12 == 1 else 30}",
             "total_excluding_tax": 1000 + 10 * i + 50 * (i % 12) + noise(i)} for i in range(months)]
    y, m = 2020 + (months - 1) // 12, (months - 1) % 12 + 1
    end = (dt.date(y + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)).isoformat()
    return sale_rows(spark, [*rows, {"sale_key": 999, "invoice_date_key": end, "total_excluding_tax": 0}])


def test_seasonal_forecast_recovers_trend_and_season(spark):
    out = seasonal.seasonal_forecast(reports.company_series(seasonal_sales(spark, 36)), horizon=12).orderBy("MonthStart").collect()
    assert len(out) == 48
    for i, r in enumerate(out):
        assert r.Forecast == pytest.approx(1000 + 10 * i + 50 * (i % 12), abs=1e-6)


def test_seasonal_interval_holds_the_truth_and_widens(spark):
    sales = seasonal_sales(spark, 48, noise=lambda i: (i * 7919 % 41) - 20)
    out = seasonal.seasonal_forecast(reports.company_series(sales), horizon=24).orderBy("MonthStart").collect()[48:]
    assert all(r.Lower <= 1000 + 10 * i + 50 * (i % 12) <= r.Upper for i, r in enumerate(out, 48))
    assert out[12].Upper - out[12].Lower > out[0].Upper - out[0].Lower > 20


def test_a_year_has_no_seasonal_forecast(spark):
    out = seasonal.seasonal_forecast(reports.company_series(seasonal_sales(spark, 12)), horizon=2).collect()
    assert all(r.Forecast is None and r.Upper is None for r in out)


def test_backtest_equals_a_fit_at_every_origin(spark):
    random.seed(1)
    rows = [{"sale_key": i, "invoice_date_key": f"{2018 + i // 36}-{i // 3 % 12 + 1:02d}-{i % 3 * 9 + 1:02d}",
             "total_excluding_tax": random.randrange(-50, 900)} for i in range(3 * 41)]
    sale = sale_rows(spark, rows + [{"sale_key": 999, "invoice_date_key": "2021-06-11", "total_excluding_tax": 5}])
    actual = {r.MonthStart: float(r.Value) for r in reports.monthly_trend(sale).collect()}
    months = sorted(actual)[:-1]
    missed = {}
    for n in range(30, len(months) + 1):
        end = (months[n - 1] + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        past = sale.where(F.col("invoice_date_key") <= F.lit(end)).unionByName(
            sale_rows(spark, [{"sale_key": 1000, "invoice_date_key": end.isoformat()}]))
        trend = {r.MonthStart: r.Trend for r in reports.revenue_forecast(past).collect()}
        seasons = {r.MonthStart: r.Forecast for r in seasonal.seasonal_forecast(reports.company_series(past)).collect()}
        for h, month in enumerate(months[n:n + 12], 1):
            missed.setdefault(h, []).append((actual[month], trend[month], seasons[month]))
    got = {r.Horizon: tuple(r)[1:] for r in seasonal.forecast_backtest(reports.company_series(sale), min_months=30).collect()}
    assert set(got) == set(missed)
    for h, found in missed.items():
        total = sum(abs(a) for a, _, _ in found)
        wanted = [100 * sum(abs(f[0] - f[i]) for f in found) / total for i in (1, 2)]
        assert got[h] == pytest.approx((len(found), *wanted))


def test_later_sales_never_change_earlier_forecasts(spark):
    before = seasonal.forecast_backtest(reports.company_series(line_sales(spark, 25))).collect()
    assert [tuple(r)[:2] for r in before] == [(1, 1)]
    assert before[0].TrendErrorPct == pytest.approx(0)
    assert seasonal.forecast_backtest(reports.company_series(line_sales(spark, 24))).count() == 0
