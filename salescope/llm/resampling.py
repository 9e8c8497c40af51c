"""Importance resampling: draw the documents that resemble a target collection most."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.batches import PUNCTUATION, slices, text_bytes
from salescope.llm.tables import written
from salescope.sources.inputs import read_input

BUCKETS = 10_000
LONGEST_RUN = 3
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
#: Keys that are sorted in the driver once the selection has come down to so few.
LAST_KEYS = 20_000
#: Bytes of text whose words are held as objects at a time.
WORD_BLOCK = 1 << 20

_PLAIN = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
_LONGEST_STEP = 64


def _steps() -> np.ndarray:
    """``[n, i, b]``: what byte ``i`` of a CRC with value ``b`` becomes once ``n`` zero bytes follow."""
    one = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    out = np.empty((_LONGEST_STEP + 1, 4, 256), np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(_LONGEST_STEP):
        out[n + 1] = one[out[n] & 255] ^ (out[n] >> 8)
    return out


_STEPS = _steps()


def _followed(crcs: np.ndarray, sizes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """CRCs of texts joined to others, from those of both parts and the sizes of the latter."""
    crcs, left = crcs.copy(), sizes.copy()
    rows = slice(None)
    while True:
        step, old = np.minimum(left[rows], _LONGEST_STEP), crcs[rows]
        crcs[rows] = (_STEPS[step, 0, old & 255] ^ _STEPS[step, 1, old >> 8 & 255]
                      ^ _STEPS[step, 2, old >> 16 & 255] ^ _STEPS[step, 3, old >> 24])
        left[rows] -= step
        rows = np.flatnonzero(left)
        if not len(rows):
            return crcs ^ after


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    plain = text.lower().translate(_PLAIN)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + WORD_BLOCK)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def feature_buckets(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of words of each text, and for every word the bucket of each run that begins there.

    The second value has one array per run length, with ``buckets`` where the text ends too early.
    """
    counts, crcs, sizes = [], [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    for text in texts:
        counts.append(0)
        for words in _word_blocks(text):
            counts[-1] += len(words)
            crcs.append(np.fromiter(map(crc32, words), np.uint32, len(words)))
            sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
    counts, crcs, sizes = np.array(counts, np.int64), np.concatenate(crcs), np.concatenate(sizes)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(crcs))
    spaced = _followed(np.full(len(crcs), crc32(b" "), np.uint32), sizes, crcs)
    runs, out = crcs, []
    for length in range(1, LONGEST_RUN + 1):
        if length > 1:
            runs = _followed(runs[:-1], sizes[length - 1:] + 1, spaced[length - 1:])
        found = np.full(len(crcs), buckets, np.int64)
        found[:len(runs)] = runs % np.uint32(buckets)
        found[left < length] = buckets
        out.append(found)
    return counts, out


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in slices(batches):
            for found in feature_buckets(text_bytes(batch["text"]), buckets)[1]:
                total += np.bincount(found, minlength=buckets + 1)
        held = np.flatnonzero(total[:buckets])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    sums = docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "bucket long, n long").groupBy(
        "bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log of how much likelier each bucket is in the target, rounded down."""
    s, t = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def _weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL("n_words long, n_features long, weight long")])
    padded = np.append(gains, 0)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, found = feature_buckets(text_bytes(batch["text"]), len(gains))
            sums = np.append(0, np.cumsum(sum(padded[f] for f in found)))
            ends = np.cumsum(counts)
            features = sum(np.maximum(counts - i, 0) for i in range(LONGEST_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *map(pa.array, (counts, features, sums[ends] - sums[ends - counts]))], schema.names)

    return docs.mapInArrow(weighed, schema)


def _noise(doc_id: Column, seed: int) -> Column:
    """A Gumbel-distributed number that the seed and the id fix, in thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0 ** 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _ahead(key: tuple) -> Column:
    """Whether a row comes before ``key``: a higher score, then a smaller id."""
    score, doc_id = key
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("id") < F.lit(doc_id)))


def _same(key: tuple) -> Column:
    return (F.col("score") == key[0]) & (F.col("id") == F.lit(key[1]))


def cutoff(keys: DataFrame, count: int, last_keys: int = LAST_KEYS) -> tuple | None:
    """The (score, id) at place ``count`` of all keys, found without sorting them.

    Each round takes the median of every partition and, of these, the median weighted by the rows
    left in each. At least a quarter of all rows lies on either side of it, so the side
    that can't hold the place sought goes, until few enough are left to sort.
    """
    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held).sort_by([("score", "descending"), ("id", "ascending")])
            middle = table.slice(table.num_rows // 2, 1).append_column("n", pa.array([table.num_rows], pa.int64()))
            yield from middle.combine_chunks().to_batches()

    schema = T.StructType([*keys.schema, T.StructField("n", T.LongType())])
    while count > 0:
        found = sorted(keys.mapInArrow(medians, schema).collect(), key=lambda r: (-r["score"], r["id"]))
        total = sum(r["n"] for r in found)
        if count > total:
            return None
        if total <= last_keys:
            return tuple(sorted(keys.collect(), key=lambda r: (-r["score"], r["id"]))[count - 1])
        passed, middle = 0, iter(found)
        while 2 * passed < total:
            pivot = next(middle)
            passed += pivot["n"]
        pivot = (pivot["score"], pivot["id"])
        ahead, same = keys.select(F.count_if(_ahead(pivot)), F.count_if(_same(pivot))).first()
        if ahead < count <= ahead + same:
            return pivot
        if count <= ahead:
            keys = written(keys.where(_ahead(pivot)), "draw_keys")
        else:
            keys, count = written(keys.where(~_ahead(pivot) & ~_same(pivot)), "draw_keys"), count - ahead - same
    return None


def _ranked(winners: DataFrame) -> DataFrame:
    """Number rows from 1 in order of score and id, over all partitions."""
    schema = T.StructType([*winners.schema, *T.StructType.fromDDL("part long, place long")])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.arange(seen + 1, seen + 1 + batch.num_rows))], schema.names)
            seen += batch.num_rows

    order = [F.desc("score"), F.asc("id")]
    placed = written(winners.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(numbered, schema), "drawn")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    return placed.join(F.broadcast(parts), "part").select(*winners.columns, (F.col("offset") + F.col("place")).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
              seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weigh documents by their likeness to the ``target`` texts and draw some without replacement.

    Features are runs of one to three words, hashed into ``BUCKETS``. A document's ``weight`` sums
    how much likelier its features are in the target than in all documents, in thousandths of
    natural logs. Adding noise drawn from the id makes the highest ``score`` a random draw in
    proportion to the weights. ``percent`` percent of the documents with at least ``least_words``
    words are drawn and carry their ``rank``; equal scores go by smaller id.

    One row per input row: ``id``, ``n_words``, ``n_features``, ``weight``, ``score``, ``rank``.
    Null texts have no features and weigh 0. Rows without an id have no score and are never drawn.
    Repeated rows count, and are drawn, each on its own. An empty target only shifts all weights.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target, text_col))
    scored = written(_weights(docs, gains).withColumn("score", F.col("weight") + _noise(F.col("id"), seed)), "weighed")
    able = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    count = scored.where(able).count() * percent // 100
    last = cutoff(scored.where(able).select("score", "id"), count)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    drawn = F.coalesce(able & (_ahead(last) | _same(last)), F.lit(False))
    ranked = _ranked(scored.where(drawn)).withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def run_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw from the ``documents`` table towards the ``benchmark`` texts."""
    found = resampled(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
