"""Mixing corpus sources to target weights under a token budget."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.joins import bounded_broadcast
from salescope.llm.tables import whole_text, written
from salescope.sources.inputs import read_input

SEED = 7
MAX_EPOCHS = 4
ORDER_BUCKETS = 4096
LEVELS = ("domain", "lang", "source")

#: Weights of tree nodes, by their path from the root; nodes not listed weigh 1.
WEIGHTS = {("web",): 3.0, ("curated",): 2.0, ("web", "en"): 3.0, ("curated", "en"): 3.0}
#: Sources of the curated domain; all others are web text.
CURATED = ("src1", "src2", "src3", "src4", "src5")


def token_estimate(text: Column) -> Column:
    """Tokens of a text, taken as one for every four UTF-8 bytes, and one at least."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(text) / 4)).cast("long")


def _weight(levels: list[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    out = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == len(levels):
            here = F.lit(True)
            for level, value in zip(levels, path):
                here = here & (F.col(level) == F.lit(value))
            out = F.when(here, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float, weights: Mapping[tuple[str, ...], float],
                 max_epochs: int) -> DataFrame:
    """Divide a token budget down the tree of ``levels``; adds ``budget`` to each leaf.

    A node can take ``max_epochs`` times its tokens. Siblings share their parent's budget by
    weight; what a full one cannot take goes to its siblings, and only what all of them cannot
    take was given to the parent's siblings before. Both follow from one rule: fill siblings in
    the order of capacity per weight, and give the rest, which do not fill up, their share of
    what is left.
    """
    out = leaves.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels, 1):
        path, parent = levels[:depth], levels[:depth - 1]
        nodes = (out.groupBy(*path).agg(F.sum("tokens").alias("held"), F.first("budget").alias("given"))
                 .withColumn("capacity", F.col("held").cast("double") * max_epochs)
                 .withColumn("weight", _weight(path, weights)))
        order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), level)
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        share = (F.col("given") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
        nodes = nodes.withColumn("rate", share).withColumn("full", F.col("capacity") <= F.col("rate") * F.col("weight"))
        rate = F.min(F.when(~F.col("full"), F.struct(F.col("capacity") / F.col("weight"), F.col(level), F.col("rate")))
                     ).over(Window.partitionBy(*parent))["rate"]
        nodes = nodes.withColumn("part", F.when(F.col("full"), F.col("capacity")).otherwise(rate * F.col("weight")))
        out = out.drop("budget").join(nodes.select(*path, F.col("part").alias("budget")), path)
    return out


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float],
        budget: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Choose documents so that the tree of ``levels`` gets its weights within a token budget.

    ``levels`` names the tree's levels from the top, each with the column that gives a
    document's node there; null counts as ``""``. ``budget`` defaults to the corpus's own size.
    A leaf with a budget above its size passes through whole epochs first. The last epoch is a
    prefix, in an order drawn from the seed, id and text, of as many whole documents as fit.

    Returns the input's columns under ``record``, once per epoch that takes the document, with
    ``epoch`` and ``tokens``. Repeated rows tie in that order and are taken or left together.
    """
    names = list(levels)
    text = whole_text(text_col)
    nodes = [F.coalesce(levels[n].cast("string"), F.lit("")).alias(n) for n in names]
    key = F.xxhash64(F.col(id_col), F.crc32(text)).alias("key")
    narrow = written(docs.select(*nodes, key, token_estimate(text).alias("tokens")), "mixing_sizes")
    leaves = narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    if budget is None:
        budget = narrow.agg(F.sum("tokens")).first()[0] or 0
    shares = written(leaf_budgets(leaves, names, budget, weights, max_epochs)
                     .withColumn("whole", F.least(F.floor(F.col("budget") / F.col("tokens")), F.lit(max_epochs)))
                     .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
                     .select(*names, F.col("whole").cast("int").alias("whole"), "rest"), "mixing_shares")

    shares = bounded_broadcast(shares)

    order = F.xxhash64(F.lit(seed), F.col("whole"), F.col("key"))
    placed = (narrow.join(shares, names).where("whole < %d" % max_epochs).withColumn("order", order)
              .withColumn("bucket", F.shiftright("order", 52)))
    so_far = Window.partitionBy(*names).orderBy("bucket")
    edge = (placed.groupBy(*names, "rest", "bucket").agg(F.sum("tokens").alias("held"))
            .withColumn("upto", F.sum("held").over(so_far)).where("upto > rest")
            .groupBy(*names).agg(F.min(F.struct("bucket", (F.col("upto") - F.col("held")).alias("before"))).alias("edge"))
            .select(*names, "edge.bucket", "edge.before"))
    edge = written(edge, "mixing_edges")
    inside = placed.join(bounded_broadcast(edge), [*names, "bucket"]).withColumn(
        "running", F.sum("tokens").over(Window.partitionBy(*names).orderBy("order")))
    last = inside.where("before + running <= rest").groupBy(*names).agg(F.max("order").alias("last"))
    cuts = written(shares.join(edge, names, "left").join(last, names, "left").select(
        *names, "whole", F.col("bucket").alias("edge"), "last"), "mixing_cuts")

    records = docs.select(*nodes, key, token_estimate(text).alias("tokens"),
                          F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("record"))
    taken = F.coalesce((F.shiftright("order", 52) < F.col("edge")) | (F.col("order") <= F.col("last")), F.lit(False))
    return (records.join(bounded_broadcast(cuts), names).withColumn("order", order)
            .withColumn("epochs", F.col("whole") + taken.cast("int")).where("epochs > 0")
            .select(*names, "record", "tokens", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch")))


def corpus_levels() -> dict[str, Column]:
    """The tree of the ``documents`` table: domain, then language, then source."""
    domain = F.when(F.col("source").isin(*CURATED), F.lit("curated")).otherwise(F.lit("web"))
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the standard mix, with the input's columns, repeated once per epoch."""
    return mix(docs, corpus_levels(), WEIGHTS).select("record.*")


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard mix of the ``documents`` table: each chosen document, epoch and leaf."""
    mixed = mix(read_input(spark, data_dir, "documents"), corpus_levels(), WEIGHTS)
    return mixed.select(F.col("record.doc_id").alias("doc_id"), "epoch", *LEVELS, "tokens")
