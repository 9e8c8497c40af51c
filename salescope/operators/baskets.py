"""Products that customers buy together on one invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.joins import bounded_broadcast
from salescope.session import ensure_checkpoint_dir
from salescope.sources.inputs import read_input

#: Products of an invoice that one task pairs with all the others.
SHARE = 50


def products_bought_together(sale: DataFrame, share: int = SHARE) -> DataFrame:
    """Every pair of products that share an invoice, with how often and how much more than by chance.

    An invoice contains a product when a line of it has a positive quantity; returns, lines without
    a product and repeats don't count. ``Lift`` is 1 when two products meet as often as chance would
    have it. An invoice with many products is dealt out in shares of about ``share`` of them, each
    paired with all its products, so no invoice has to be paired in one task.
    """
    ensure_checkpoint_dir(sale.sparkSession)
    held = (sale.where((F.col("quantity") > 0) & F.col("stock_item_key").isNotNull())
            .select("invoice_id", F.col("stock_item_key").alias("item")).distinct().checkpoint())
    shares = held.groupBy("invoice_id").count().where("count > 1").select(
        "invoice_id", F.ceil(F.col("count") / share).cast("int").alias("shares"))
    several = held.join(shares, "invoice_id")
    a = several.select("invoice_id", F.pmod(F.xxhash64("item"), F.col("shares")).cast("int").alias("share"),
                       F.col("item").alias("StockItemKeyA"))
    b = several.select("invoice_id", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
                       F.col("item").alias("StockItemKeyB"))
    pairs = (a.join(b, ["invoice_id", "share"]).where("StockItemKeyA < StockItemKeyB")
             .groupBy("StockItemKeyA", "StockItemKeyB").agg(F.count("*").alias("Invoices")))

    single = held.groupBy("item").agg(F.count("*").alias("n")).checkpoint()
    sides = [bounded_broadcast(single).select(F.col("item").alias(f"StockItemKey{s}"), F.col("n").alias(f"Invoices{s}"))
             for s in "AB"]
    total = held.select("invoice_id").distinct().count()
    chance = F.col("InvoicesA").cast("double") * F.col("InvoicesB")
    return pairs.join(sides[0], "StockItemKeyA").join(sides[1], "StockItemKeyB").select(
        "StockItemKeyA", "StockItemKeyB", "Invoices", "InvoicesA", "InvoicesB",
        (F.col("Invoices").cast("double") * F.lit(total) / chance).alias("Lift"))


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_bought_together(read_input(spark, data_dir, "sale"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT invoice_id, stock_item_key AS k FROM sale WHERE quantity > 0 AND stock_item_key IS NOT NULL),
 n AS (SELECT k, count(*) AS n FROM h GROUP BY 1),
 p AS (SELECT a.k AS a, b.k AS b, count(*) AS n FROM h a JOIN h b ON a.invoice_id = b.invoice_id AND a.k < b.k GROUP BY 1, 2)
SELECT p.a AS StockItemKeyA, p.b AS StockItemKeyB, CAST(p.n AS BIGINT) AS Invoices, CAST(x.n AS BIGINT) AS InvoicesA,
       CAST(y.n AS BIGINT) AS InvoicesB,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT invoice_id) FROM h) / (CAST(x.n AS DOUBLE) * y.n) AS Lift
FROM p JOIN n x ON x.k = p.a JOIN n y ON y.k = p.b
"""
