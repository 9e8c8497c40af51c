"""Shuffled shards of a corpus, written in two passes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.tables import whole_text
from salescope.session import work_dir
from salescope.sources.inputs import read_input

BUCKET_BYTES = 8 << 20
SEED = 20_240_601


def shard_of(key: Column, shards: int) -> Column:
    """The shard with the highest hash of key and shard: with one more, keys move only into it."""
    return F.array_max(F.array(*[F.struct(F.xxhash64(key, F.lit(s)).alias("h"), F.lit(s).alias("s"))
                                 for s in range(shards)]))["s"]


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text",
                 seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Shuffle whole records into shards, write them under ``path`` and read them back.

    The id alone decides a record's shard. The first pass scatters each shard's records into
    buckets of about ``bucket_bytes`` of text by a seeded hash; the second shuffles every bucket
    in memory with Spark's Fisher-Yates ``shuffle`` and writes it. Returns every input column
    under ``record``, with ``shard`` and ``slot``, the record's place in its shard without gaps.

    Rows that repeat an id share a shard; the hash that scatters them also takes the text.
    Null ids and texts are ordinary values. An empty table gives no shards.
    """
    text = whole_text(text_col)
    total = docs.select(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    key = F.col(id_col)
    bucket = F.pmod(F.xxhash64(F.lit(seed), key, F.crc32(text)), F.lit(buckets))
    placed = docs.select(shard_of(key, shards).alias("shard"), bucket.alias("bucket"), text.alias("text"),
                         F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("record"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))

    scattered = (placed.repartition(shards * buckets, "shard", "bucket")
                 .sortWithinPartitions("shard", "bucket", F.xxhash64("text")).drop("text")
                 .groupBy("shard", "bucket").agg(F.collect_list("record").alias("records")))
    shuffled = (scattered.join(offsets.hint("shuffle_hash"), ["shard", "bucket"])
                .select("shard", "offset", F.posexplode(F.shuffle("records", F.lit(seed))).alias("place", "record"))
                .select("shard", (F.col("offset") + F.col("place")).alias("slot"), "record"))
    shuffled.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def run_sharding(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Write the ``documents`` table as shuffled shards; list where each document went.

    ``grown_shard`` is the document's shard if there were one more: the same or the new one.
    """
    written = write_shards(read_input(spark, data_dir, "documents"), work_dir(spark, "shards"), shards)
    doc_id, text = F.col("record.doc_id"), whole_text("record.text")
    return written.select(
        doc_id.alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        shard_of(doc_id, shards + 1).alias("grown_shard"))
