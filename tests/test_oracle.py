"""Every query with expected-result SQL returns what DuckDB returns on the same tables."""

import os

import pytest

from salescope.operators import (access, approx, baskets, cube, dimensions, measures, months, quality, reports, scorecards,
                                 views)
from salescope.plans import refresh
from salescope.sources import ingest, layout
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    "sales_base_view": (views.run_sales_base_view, views.SALES_BASE_VIEW_SQL),
    "salesperson_kpi": (views.run_salesperson_kpi, views.SALESPERSON_KPI_SQL),
    "territory_sales_bridge": (views.run_territory_sales_bridge, views.TERRITORY_SALES_BRIDGE_SQL),
    "view_row_counts": (views.run_view_row_counts, views.VIEW_ROW_COUNTS_SQL),
    "environment_health_check": (quality.run_environment_health_check, quality.ENVIRONMENT_HEALTH_CHECK_SQL),
    "health_summary": (quality.run_health_summary, quality.HEALTH_SUMMARY_SQL),
    "null_key_profile": (quality.run_null_key_profile, quality.NULL_KEY_PROFILE_SQL),
    "repeated_sale_keys": (quality.run_repeated_sale_keys, quality.REPEATED_SALE_KEYS_SQL),
    "month_quality_report": (quality.run_month_quality_report, quality.MONTH_QUALITY_REPORT_SQL),
    "month_slice": (months.run_month_slice, months.MONTH_SLICE_SQL),
    "late_arrivals_by_load": (months.run_late_arrivals_by_load, months.LATE_ARRIVALS_BY_LOAD_SQL),
    "clean_city_dim": (dimensions.run_clean_city_dim, dimensions.CLEAN_CITY_DIM_SQL),
    "clean_customer_dim": (dimensions.run_clean_customer_dim, dimensions.CLEAN_CUSTOMER_DIM_SQL),
    "clean_stock_item_dim": (dimensions.run_clean_stock_item_dim, dimensions.CLEAN_STOCK_ITEM_DIM_SQL),
    "clean_employee_dim": (dimensions.run_clean_employee_dim, dimensions.CLEAN_EMPLOYEE_DIM_SQL),
    "clean_sales_targets": (dimensions.run_clean_sales_targets, dimensions.CLEAN_SALES_TARGETS_SQL),
    "date_dimension": (dimensions.run_date_dimension, dimensions.DATE_DIMENSION_SQL),
    "sales_with_dimensions": (dimensions.run_sales_with_dimensions, dimensions.SALES_WITH_DIMENSIONS_SQL),
    "sales_measures": (measures.run_sales_measures, measures.SALES_MEASURES_SQL),
    "year_to_date": (measures.run_year_to_date, measures.YEAR_TO_DATE_SQL),
    "rolling_12_month_total": (measures.run_rolling_12_month_total, measures.ROLLING_12_MONTH_TOTAL_SQL),
    "period_over_period_change": (measures.run_period_over_period_change, measures.PERIOD_OVER_PERIOD_CHANGE_SQL),
    "target_variance": (measures.run_target_variance, measures.TARGET_VARIANCE_SQL),
    "dynamic_salesperson_rank": (measures.run_dynamic_salesperson_rank, measures.DYNAMIC_SALESPERSON_RANK_SQL),
    "trend_forecast": (measures.run_trend_forecast, measures.TREND_FORECAST_SQL),
    "headline_kpis": (reports.run_headline_kpis, reports.HEADLINE_KPIS_SQL),
    "annual_revenue_vs_target": (reports.run_annual_revenue_vs_target, reports.ANNUAL_REVENUE_VS_TARGET_SQL),
    "monthly_trend": (reports.run_monthly_trend, reports.MONTHLY_TREND_SQL),
    "territory_share": (reports.run_territory_share, reports.TERRITORY_SHARE_SQL),
    "revenue_forecast": (reports.run_revenue_forecast, reports.REVENUE_FORECAST_SQL),
    "revenue_by_salesperson": (reports.run_revenue_by_salesperson, reports.REVENUE_BY_SALESPERSON_SQL),
    "monthly_target_variance": (reports.run_monthly_target_variance, reports.MONTHLY_TARGET_VARIANCE_SQL),
    "quarterly_ytd_vs_target": (reports.run_quarterly_ytd_vs_target, reports.QUARTERLY_YTD_VS_TARGET_SQL),
    "product_margin": (reports.run_product_margin, reports.PRODUCT_MARGIN_SQL),
    "buying_group_profit_stream": (reports.run_buying_group_profit_stream, reports.BUYING_GROUP_PROFIT_STREAM_SQL),
    "volume_vs_revenue": (reports.run_volume_vs_revenue, reports.VOLUME_VS_REVENUE_SQL),
    "shipping_days_by_territory": (reports.run_shipping_days_by_territory, reports.SHIPPING_DAYS_BY_TERRITORY_SQL),
    "rolling_12m_forecast": (reports.run_rolling_12m_forecast, reports.ROLLING_12M_FORECAST_SQL),
    "city_sales_map": (reports.run_city_sales_map, reports.CITY_SALES_MAP_SQL),
    "top_customers": (reports.run_top_customers, reports.TOP_CUSTOMERS_SQL),
    "city_detail_drillthrough": (reports.run_city_detail_drillthrough, reports.CITY_DETAIL_DRILLTHROUGH_SQL),
    "chiller_dry_item_mix": (reports.run_chiller_dry_item_mix, reports.CHILLER_DRY_ITEM_MIX_SQL),
    "revenue_by_delivery_month": (reports.run_revenue_by_delivery_month, reports.REVENUE_BY_DELIVERY_MONTH_SQL),
    "monthly_time_intelligence": (reports.run_monthly_time_intelligence, reports.MONTHLY_TIME_INTELLIGENCE_SQL),
    "customer_category_revenue": (reports.run_customer_category_revenue, reports.CUSTOMER_CATEGORY_REVENUE_SQL),
    "customer_retention_by_month": (reports.run_customer_retention_by_month, reports.CUSTOMER_RETENTION_BY_MONTH_SQL),
    "territory_row_filter": (access.run_territory_row_filter, access.TERRITORY_ROW_FILTER_SQL),
    "principal_visibility": (access.run_principal_visibility, access.PRINCIPAL_VISIBILITY_SQL),
    "territory_manager_scorecard": (access.run_territory_manager_scorecard, access.TERRITORY_MANAGER_SCORECARD_SQL),
    "salesperson_scorecard": (scorecards.run_salesperson_scorecard, scorecards.SALESPERSON_SCORECARD_SQL),
    "buying_group_revenue_as_sold": (reports.run_buying_group_revenue_as_sold, reports.BUYING_GROUP_REVENUE_AS_SOLD_SQL),
    "year_end_target_outlook": (scorecards.run_year_end_target_outlook, scorecards.YEAR_END_TARGET_OUTLOOK_SQL),
    "caller_monthly_report": (scorecards.run_caller_monthly_report, scorecards.CALLER_MONTHLY_REPORT_SQL),
    "report_slicer_cube": (cube.run_report_slicer_cube, cube.REPORT_SLICER_CUBE_SQL),
    "products_bought_together": (baskets.run_products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "delivery_delay_distribution": (reports.run_delivery_delay_distribution, reports.DELIVERY_DELAY_DISTRIBUTION_SQL),
    "employee_paths": (access.run_employee_paths, access.EMPLOYEE_PATHS_SQL),
    "management_chain_rollup": (access.run_management_chain_rollup, access.MANAGEMENT_CHAIN_ROLLUP_SQL),
    "hierarchy_row_filter": (access.run_hierarchy_row_filter, access.HIERARCHY_ROW_FILTER_SQL),
    "approx_top_stock_items": (approx.run_approx_top_stock_items, approx.APPROX_TOP_STOCK_ITEMS_SQL),
    "ingest_sale_source": (ingest.run_ingest_sale_source, ingest.INGEST_SALE_SOURCE_SQL),
    "conform_sale_schema": (ingest.run_conform_sale_schema, ingest.CONFORM_SALE_SCHEMA_SQL),
    "write_clustered_sale": (layout.run_write_clustered_sale, layout.WRITE_CLUSTERED_SALE_SQL),
    "refresh_report_datasets": (refresh.run_refresh_report_datasets, refresh.REFRESH_REPORT_DATASETS_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def oracles():
    return {f: duck(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_result_sql(spark, oracles, folder, name):
    run, sql = CASES[name]
    assert_same(run(spark, os.path.join(data_root(), folder)), oracles[folder], sql)
