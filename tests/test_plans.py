"""Plan properties: no Python in any plan, filters and columns reach the scan."""

import os

import pytest

from salescope.operators import access, dimensions, measures, months, quality, reports, scorecards, views
from tests.conftest import data_root

JOBS = [views.run_salesperson_kpi, quality.run_environment_health_check, quality.run_month_quality_report,
        measures.run_sales_measures, measures.run_year_to_date, measures.run_trend_forecast,
        reports.run_headline_kpis, reports.run_buying_group_profit_stream, reports.run_top_customers,
        dimensions.run_sales_with_dimensions, access.run_territory_row_filter, scorecards.run_salesperson_scorecard,
        months.run_month_slice]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, job):
    plan = plan_of(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_month_slice_pushes_the_date_range(spark):
    plan = plan_of(months.run_month_slice(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(invoice_date_key), GreaterThanOrEqual(invoice_date_key,2023-02-01)" in plan


def test_kpi_reads_only_the_columns_it_needs(spark):
    plan = plan_of(views.run_salesperson_kpi(spark, os.path.join(data_root(), "sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "description" not in schema and "total_excluding_tax" in schema


def test_dimension_joins_are_broadcast(spark):
    plan = plan_of(measures.run_sales_measures(spark, os.path.join(data_root(), "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
