"""Exact duplicates, found by ever finer fingerprints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import small_or_hashed, whole_text, written
from salescope.sources.inputs import read_input

PREFIX_CHARS = 256
IGNORED = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space: texts that then agree count as equal."""
    return reduce(lambda t, c: F.replace(t, F.lit(c)), IGNORED, text)


def _repeated(df: DataFrame, *keys: str) -> DataFrame:
    """Key values that more than one row holds."""
    return df.groupBy(*keys).count().where("count > 1").drop("count")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_all: bool = False) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Lengths are compared first, then hashes of a prefix among texts of equal length. Only
    documents that still share both with another are hashed in full and grouped by that hash.
    Returns one row per input row: ``id``, ``keep_id`` (the document that stays: most code
    points in the original text, then smallest id), ``group_size``, ``kept`` and ``full_hash``,
    the SHA-256 of the text without white space. It is null where a coarser fingerprint already
    told the text apart, unless ``hash_all`` asks for every hash as well.

    A null text equals an empty one. Rows that repeat one id and text count as copies and share
    that id's fate. A null id stays only where no copy has an id.
    """
    bare = without_white_space(whole_text(text_col))
    coarse = written(docs.select(
        F.col(id_col).alias("id"), F.char_length(bare).alias("length"),
        F.xxhash64(F.left(bare, F.lit(PREFIX_CHARS))).alias("prefix")), "dedup_coarse")
    suspects = coarse.join(_repeated(coarse, "length"), "length", "left_semi")
    suspects = suspects.join(_repeated(suspects, "length", "prefix"), ["length", "prefix"], "left_semi")
    suspects = written(suspects.select(F.col("id").alias("suspect_id"), F.lit(True).alias("suspect")).distinct(),
                       "dedup_suspects")

    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    marked = texts.join(small_or_hashed(suspects), F.col("id").eqNullSafe(F.col("suspect_id")), "left")
    full_hash = F.sha2(without_white_space(F.col("text")), 256)
    fine = written(marked.select(
        "id", F.char_length("text").alias("chars"), F.col("suspect").isNotNull().alias("suspect"),
        (full_hash if hash_all else F.when(F.col("suspect"), full_hash)).alias("full_hash")), "dedup_fine")

    alike = fine.where("suspect")
    best = alike.groupBy("full_hash").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id").alias("id"))).alias("best"))
    grouped = alike.join(best, "full_hash").select("id", F.col("best.id").alias("keep_id"), "group_size", "full_hash")
    alone = fine.where("NOT suspect").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long"), "full_hash")
    return grouped.union(alone).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "full_hash")


def remove_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies, all columns as they were.

    A row goes only if both its id and its text are those of a copy found, so that an id used
    for two different texts loses nothing. Of rows that repeat the id and text that stay, the one
    with the longest text is left.
    """
    alike = duplicate_groups(docs, id_col, text_col).where("group_size > 1")
    copies = written(alike.groupBy("id", "full_hash", "kept").count().where("NOT kept OR count > 1"), "dedup_copies")
    text = whole_text(text_col)
    full_hash = F.sha2(without_white_space(text), 256)

    def joined(found: DataFrame, how: str) -> DataFrame:
        return docs.join(small_or_hashed(found),
                         docs[id_col].eqNullSafe(found["id"]) & (full_hash == found["full_hash"]), how)

    others = joined(copies.select("id", "full_hash"), "left_anti")
    repeated = copies.where("kept").select("id", "full_hash")
    if repeated.isEmpty():
        return others
    longest = F.max_by(F.struct("*"), F.struct(F.char_length(text), text))
    return others.union(joined(repeated, "left_semi").groupBy(F.col(id_col), full_hash).agg(
        longest.alias("row")).select("row.*"))


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table, one row per document."""
    groups = duplicate_groups(read_input(spark, data_dir, "documents"), hash_all=True)
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.col("full_hash").alias("text_sha256"))
