"""Near-duplicate documents by MinHash signatures and exact comparison."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.batches import WHITE_SPACE, Words, mix, separator_table, slices, text_bytes
from salescope.llm.components import connected_components
from salescope.llm.tables import small_or_hashed, written, written_keys
from salescope.sources.inputs import read_input

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_ROWS = 30, 5
COORDINATES = BANDS * BAND_ROWS
#: Share of equal coordinates below which a pair is not compared in full: five standard errors under the limit.
SLACK = 5
#: Slots in which shingle frequencies are counted, 2 MB in all.
COUNTERS = 1 << 18

_SPACES = separator_table(WHITE_SPACE)
_SHIFTS = np.arange(COORDINATES, dtype=np.uint32)[:, None]
_BAND_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)).reshape(BANDS, BAND_ROWS) | np.uint64(1)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; of all its words if it has fewer."""
    words = Words(texts, _SPACES)
    hashes = words.hashes()
    steps = mix(np.arange(101, 101 + size, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        runs += hashes[i:len(hashes) - size + 1 + i] * steps[i]
    runs = mix(runs)
    out = []
    for a, b in zip(words.bounds, words.bounds[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            short = np.sum(hashes[a:b] * steps[:b - a], dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short] if b > a else [], np.uint64)))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash: one permutation places the shingles on a circle of 2**32 positions.

    A second one, shifted by one position for each coordinate, gives the values whose minimum is kept.
    """
    positions = mix(shingles).astype(np.uint32)
    lowest = np.full(COORDINATES, 2**32 - 1, np.uint32)
    for start in range(0, len(positions), 1024):
        x = positions[None, start:start + 1024] + _SHIFTS
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        np.minimum(lowest, x.min(1), out=lowest)
    return lowest


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """For each document its number of shingles, a digest of their set, band hashes and a byte per coordinate."""
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL(
        "n_shingles long, digest binary, bands array<long>, sketch binary")])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(text_bytes(batch["text"]), size)
            coordinates = [signature(s) for s in sets]
            bands = [mix((c.reshape(BANDS, BAND_ROWS) * _BAND_SEEDS).sum(1, dtype=np.uint64)).view(np.int64)
                     for c in coordinates]
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array([(c >> np.uint32(24)).astype(np.uint8).tobytes() for c in coordinates], pa.binary())],
                schema.names)

    return docs.mapInArrow(signed, schema)


def _promising(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose set sizes allow the similarity asked for and whose sketches come near it."""
    own = signed.select("id", "n_shingles", "sketch")
    rows = pairs.join(own.toDF("a", "size_a", "sketch_a"), "a").join(own.toDF("b", "size_b", "sketch_b"), "b").where(
        F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
    share = percent / 100
    needed = COORDINATES * (share - SLACK * (share * (1 - share) / COORDINATES) ** 0.5)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, COORDINATES)
                    for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(1) >= needed))

    return rows.select("a", "b", "sketch_a", "sketch_b").mapInArrow(near, pairs.select("a", "b").schema)


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are as similar as asked for."""
    pairs = written_keys(pairs, "near_pairs")
    needed = written(pairs.select("a").union(pairs.select("b")).distinct().toDF("id"), "near_ids")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.tobytes() for s in shingle_sets(text_bytes(batch["text"]), size)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    schema = T.StructType([docs.schema["id"], T.StructField("shingles", T.BinaryType())])
    sets = written_keys(docs.join(small_or_hashed(needed), "id", "left_semi").mapInArrow(shingled, schema), "near_sets")
    rows = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return rows.select("a", "b", "set_a", "set_b").mapInArrow(compared, pairs.schema)


def _sharing_rare_shingles(docs: DataFrame, apart: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of documents from different components that can still be similar enough.

    With every set in one common order, two similar sets must share a shingle early in both: what
    remains after their first common one bounds the intersection. Any order gives every pair; one
    that puts rare shingles first gives few others. Frequencies are counted in a fixed number of
    slots, which bounds what is sent to the tasks.
    """
    texts = written(docs.join(small_or_hashed(apart.select("id")), "id", "left_semi"), "near_texts")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.concatenate(shingle_sets(text_bytes(batch["text"]), size)) % np.uint64(COUNTERS)
            slots, counts = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts)], ["slot", "n"])

    totals = texts.mapInArrow(counted, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owners, tokens, places, sizes = [], [], [], []
            for i, shingles in enumerate(shingle_sets(text_bytes(batch["text"]), size)):
                order = np.lexsort((shingles, shared.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]))
                first = order[:len(shingles) - -(-len(shingles) * percent // 100) + 1]
                owners.append(np.full(len(first), i))
                tokens.append(shingles[first].view(np.int64))
                places.append(np.arange(1, len(first) + 1))
                sizes.append(np.full(len(first), len(shingles)))
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(np.concatenate(owners))), *[pa.array(np.concatenate(x)) for x in (
                    tokens, places, sizes)]], schema.names)

    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL("token long, place long, size long")])
    rows = written_keys(texts.mapInArrow(first_shingles, schema).join(small_or_hashed(apart), "id"), "near_shingles")
    groups = rows.groupBy("token", "component").count().groupBy("token").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("n")).where("n > 1")
    outside = rows.join(groups, "token").where("component != main").select("token", *[
        F.col(c).alias(f"{c}_a") for c in ("id", "component", "place", "size")])
    bound = F.lit(100 + percent) * (1 + F.least(F.col("size_a") - F.col("place_a"), F.col("size") - F.col("place")))
    pairs = outside.join(rows, "token").where(
        (F.col("component_a") != F.col("component")) & (bound >= percent * (F.col("size_a") + F.col("size"))))
    return pairs.select(F.greatest("id_a", "id").alias("a"), F.least("id_a", "id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by similar sets of word shingles.

    Two documents are linked if the intersection of their sets has at least ``percent`` percent
    of the union. One row per input row: ``id``, ``n_shingles``, ``component_id`` (smallest id
    reachable over links) and ``kept`` (the id is that smallest one).

    Equal sets are taken together first. Documents that share a band of their signatures are
    then compared with the smallest id of that band, not with each other. Where members of a band
    are still apart after that, pairs across groups that share rare shingles are compared too, so
    that no link is lost and a large group of copies costs one comparison a member.

    Texts without words, null ones too, have no links, nor have null ids. Rows that repeat an id
    count as one document.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    every = written_keys(_signatures(docs, size), "minhash")
    usable = every.where("id IS NOT NULL AND n_shingles > 0")
    first = usable.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "bands", "sketch")).alias("doc"))
    signed = written_keys(first.select("digest", "doc.*"), "minhash_sets")

    banded = signed.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("center"), F.count("*").alias("n")).where("n > 1")
    members = written_keys(banded.join(shared, "band").select("band", "id", "center"), "minhash_bands")
    stars = members.where("id != center").select(F.col("id").alias("a"), F.col("center").alias("b")).distinct()
    links = written_keys(_confirmed(_promising(stars, signed, percent), docs, size, percent), "near_links")

    groups = connected_components(links)
    placed = written_keys(members.join(groups, members["id"] == groups["node"], "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")), "minhash_placed")
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = written(placed.join(mixed.where("low != high"), "band").select("id", "component").distinct(), "near_apart")
    pairs = _sharing_rare_shingles(docs, apart, size, percent).join(stars, ["a", "b"], "left_anti")
    more = written_keys(_confirmed(_promising(pairs, signed, percent), docs, size, percent), "near_links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    sets = signed.join(groups, signed["id"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    found = every.join(sets, "digest", "left").withColumn(
        "component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
    return found.select("id", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def remove_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near copies, all columns as they were.

    Rows that share an id stay or go together: ``exact_dedup.remove_duplicates`` drops repeated rows.
    """
    groups = near_duplicates(docs, id_col=id_col, text_col=text_col)
    copies = written(groups.where("NOT kept").select(F.col("id").alias("copy_id")).distinct(), "near_copies")
    return docs.join(small_or_hashed(copies), docs[id_col] == copies["copy_id"], "left_anti")


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the ``documents`` table by shingles of three words and 85 percent."""
    return near_duplicates(read_input(spark, data_dir, "documents"), 3, 85).withColumnRenamed("id", "doc_id")
