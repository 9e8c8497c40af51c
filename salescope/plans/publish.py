"""Published sets beside the company report: one report per principal, and the star schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.joins import bounded_broadcast
from salescope.operators import access, dimensions, reports
from salescope.operators.views import sales_base
from salescope.schema import MONTH_COL
from salescope.session import work_dir
from salescope.sources import store
from salescope.sources.inputs import Tables, read_input

#: Targets belong to salespeople, not territories, so no principal gets these.
WITH_TARGETS = {"annual_revenue_vs_target", "monthly_target_variance", "quarterly_ytd_vs_target"}
MONEY = T.DecimalType(38, 2)
NOTHING = Decimal(0)

PRINCIPAL_SCHEMA = "Principal string, Dataset string, Rows long, Total decimal(38,2)"
STAR_SCHEMA = "Table string, Rows long, Added long, AddedRevenue decimal(38,2)"


class MissingDimensionError(RuntimeError):
    """A fact key finds no dimension row, or several."""


def principal_datasets(spark: SparkSession, tables: Tables, principal: str, year: int) -> dict[str, DataFrame]:
    """The report's datasets from the sales that the principal may see, for one year.

    Monthly datasets see the whole history, so that trends and running totals stay as they are, and
    show the months of the year. The others see only that year's sales.
    """
    names = ["city", "retail_customer", "stock_item", "employee"]
    held = {n: read_input(spark, tables, n) for n in names}
    visible = access.territory_filter(
        read_input(spark, tables, "sale"), dimensions.clean_city_dim(held["city"]),
        read_input(spark, tables, "access_grant"), principal, city_raw=held["city"])
    in_year = {**held, "sale": visible.where(F.year("invoice_date_key") == year)}
    out = {}
    for name, build in reports.REPORT_DATASETS.items():
        if name in WITH_TARGETS:
            continue
        options = {"territory": None} if name == "city_detail_drillthrough" else {}
        monthly = build(spark, {**held, "sale": visible}, **options)
        out[name] = (monthly.where(F.year(MONTH_COL) == year) if MONTH_COL in monthly.columns
                     else build(spark, in_year, **options))
    return out


def publish_by_principal(spark: SparkSession, tables: Tables, target: str, year: int = 2023, parallel: int = 4) -> DataFrame:
    """Publish a set of report datasets for each principal with a grant, in ``<target>/<principal>``.

    One row per principal and dataset with its rows and the total of its first money column.
    """
    grants = access.normalised_grants(read_input(spark, tables, "access_grant"))
    principals = sorted(r[0] for r in grants.select("Principal").where("Principal IS NOT NULL").distinct().collect())

    def published(principal: str) -> list[tuple]:
        frames = principal_datasets(spark, tables, principal, year)
        folder = f"{target}/{principal.replace('/', '_')}"
        counts = store.write_together(spark, folder, frames)
        sums = []
        for name, frame in frames.items():
            money = next((f.name for f in frame.schema if f.dataType == MONEY), None)
            total = F.sum(money) if money else F.lit(None)
            sums.append(store.read(spark, folder, name).agg(F.lit(name).alias("Dataset"), total.cast(MONEY).alias("Total")))
        first, *others = sums
        for other in others:
            first = first.union(other)
        return [(principal, r["Dataset"], counts[r["Dataset"]], r["Total"]) for r in first.collect()]

    with ThreadPoolExecutor(parallel) as pool:
        rows = [row for found in pool.map(published, principals) for row in found]
    return spark.createDataFrame(rows, PRINCIPAL_SCHEMA)


def _completed(dim: DataFrame, key: str, used: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dimension with a row for every key used, and the keys that had none."""
    missing = used.where(F.col(key).isNotNull()).distinct().join(dim.select(key), key, "left_anti")
    return dim.unionByName(missing, allowMissingColumns=True), missing


def publish_star_schema(spark: SparkSession, tables: Tables, target: str) -> DataFrame:
    """Publish facts, targets, calendar and dimensions together, every fact key with its dimension row.

    Keys that a dimension lacks get a row with nothing but the key. One row per table: its rows, how
    many were added, and the revenue that they make visible. If a table or the check fails, the set
    published earlier stays.
    """
    def table(name: str) -> DataFrame:
        return read_input(spark, tables, name)

    sales = sales_base(table("sale"))
    targets = dimensions.clean_sales_targets(table("sales_target"))
    people = sales.select(F.col("SalespersonKey").alias("EmployeeKey")).union(targets.select("SalespersonKey"))
    dims = {
        "City": (dimensions.clean_city_dim(table("city")), "CityKey", "CityKey", sales.select("CityKey")),
        "Customer": (dimensions.clean_customer_dim(table("retail_customer")), "CustomerKey", "CustomerKey", sales.select("CustomerKey")),
        "StockItem": (dimensions.clean_stock_item_dim(table("stock_item")), "StockItemKey", "StockItemKey", sales.select("StockItemKey")),
        "Employee": (dimensions.clean_employee_dim(table("employee")), "EmployeeKey", "SalespersonKey", people)}
    days = sales.select(F.explode(F.array("InvoiceDateKey", "DeliveryDateKey")).alias("day")).union(targets.select(MONTH_COL))
    frames, added = {"Sales": sales, "Targets": targets, "Date": dimensions.date_dimension(days, "day")}, {}
    for name, (dim, key, fact_key, used) in dims.items():
        frames[name], missing = _completed(dim, key, used)
        gained = sales.join(bounded_broadcast(missing), sales[fact_key] == missing[key], "left_semi")
        added[name] = (missing.count(), gained.agg(F.sum("TotalExcludingTax").cast(MONEY)).first()[0] or NOTHING)

    staged = [store.stage(frame, target, name, mode="replace_all", rebalance=False) for name, frame in frames.items()]
    after = store.planned(spark, *staged)
    for name, (_, key, fact_key, _) in dims.items():
        rows = store.read(spark, target, name, at=after).groupBy(key).count()
        facts = store.read(spark, target, "Sales", at=after).select(F.col(fact_key).alias(key)).where(
            F.col(key).isNotNull()).distinct()
        if not facts.join(rows.where("count = 1"), key, "left_anti").isEmpty():
            raise MissingDimensionError(f"keys of Sales without exactly one row in {name}")
    store.publish(spark, *staged)
    return spark.createDataFrame([(s.table, s.rows, *added.get(s.table, (0, NOTHING))) for s in staged], STAR_SCHEMA)


def run_publish_by_principal(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    return publish_by_principal(spark, data_dir, work_dir(spark, "principal_reports"), year)


def run_publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_star_schema(spark, data_dir, work_dir(spark, "star_schema"))
