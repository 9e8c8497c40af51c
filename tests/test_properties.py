"""Laws the jobs must keep, checked on the test tables and on random inputs."""

import os
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from salescope.functions.numeric import exact_pct
from salescope.operators import access, dimensions, measures
from salescope.operators.views import sales_base
from salescope.plans import loading as L
from tests.conftest import data_root
from tests.rows import mini, sale_rows


def python_pct(p: Decimal, r: Decimal) -> Decimal | None:
    if r == 0:
        return None
    q = Fraction(p) * 100 / Fraction(r)
    n = abs(q) * 100
    whole = int(n)
    if n - whole >= Fraction(1, 2):
        whole += 1
    return (Decimal(whole if q >= 0 else -whole) / 100).quantize(Decimal("0.01"))


def test_exact_pct_matches_rational_arithmetic(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(3000):
        scale = rng.choice([1, 100, 10_000, 10_000_000])
        p = Decimal(rng.randint(-scale * 100, scale * 100)) / 100
        r = Decimal(rng.randint(-scale * 100, scale * 100)) / 100
        pairs.append((p, r))
    pairs += [(Decimal("1234499.99"), Decimal("10000000.00")), (Decimal("0.01"), Decimal("0.03")),
              (Decimal("-0.01"), Decimal("0.08")), (Decimal("5.00"), Decimal("0.00"))]
    df = spark.createDataFrame(pairs, "p decimal(38,2), r decimal(38,2)")
    got = df.select("p", "r", exact_pct(F.col("p"), F.col("r"), out="decimal(38,2)").alias("x")).collect()
    bad = [(g.p, g.r, g.x, python_pct(g.p, g.r)) for g in got if g.x != python_pct(g.p, g.r)]
    assert not bad, bad[:5]


def test_cycles_converge_on_the_dated_source_rows(spark, scratch):
    source = mini(spark).unionByName(sale_rows(spark, [{"sale_key": 9, "invoice_date_key": None}]))
    dev, prod = os.path.join(scratch, "dev"), os.path.join(scratch, "prod")
    L.backfill(spark, source, dev, prod).collect()
    loaded = L.read_tier(spark, prod).drop("MonthStart")
    dated = source.where(F.col("invoice_date_key").isNotNull())
    assert loaded.exceptAll(dated).isEmpty() and dated.exceptAll(loaded).isEmpty()


def test_december_ytd_equals_the_year_total(spark):
    folder = os.path.join(data_root(), "sf0.001")
    ytd = measures.run_year_to_date(spark, folder)
    december = ytd.where(F.month("MonthStart") == 12).select("Territory", F.year("MonthStart").alias("y"), "YTD")
    totals = ytd.groupBy("Territory", F.year("MonthStart").alias("y")).agg(F.sum("Value").alias("total"))
    j = december.join(totals, december["Territory"].eqNullSafe(totals["Territory"]) & (december["y"] == totals["y"]))
    rows = j.collect()
    assert rows and all(r.YTD == r.total for r in rows)


def test_territory_slices_and_hidden_rows_give_the_admin_view(spark):
    folder = os.path.join(data_root(), "odd")
    sale = spark.read.parquet(f"{folder}/sale.parquet")
    city = dimensions.clean_city_dim(spark.read.parquet(f"{folder}/city.parquet"))
    territories = sorted({r.t for r in city.select(F.lower("Territory").alias("t")).where("t IS NOT NULL").distinct().collect()})
    # Made-up grants: one manager per territory and one admin.
    grants = spark.createDataFrame([(f"m{i}", "manager", t) for i, t in enumerate(territories)] + [("boss", "admin", None)],
                                   "principal string, role string, territory string")
    base = sales_base(sale)
    sliced = sum(access.territory_filter(base, city, grants, f"m{i}").count() for i in range(len(territories)))
    known = city.where(F.col("Territory").isNotNull()).select(F.col("CityKey").alias("k"))
    hidden = base.join(known, base["CityKey"] == known["k"], "left_anti").count()
    assert sliced + hidden == access.territory_filter(base, city, grants, "boss").count() == sale.count()
