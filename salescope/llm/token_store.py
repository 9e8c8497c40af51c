"""Token ids on disk as directly addressable codes."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.batches import slices
from salescope.llm.encoding import piece_encoder
from salescope.session import work_dir
from salescope.sources.inputs import read_input

END_ID = 1
SEGMENT_TOKENS = 1 << 20
#: Some 250 MB in a Python worker, which holds little else here.
REMEMBERED_PIECES = 1_500_000
RANK_BITS = 512

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT_SCHEMA = ("part int, segment int, first long, tokens long, doc_ids array<{id_type}>, ends array<long>, "
                  "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Split ids into 8-bit chunks, lowest first, each level holding only ids that reach it.

    ``more`` has a bit for each id of the level, set if the next level continues it. ``ranks``
    counts the bits set before every 512th, so that an id's place in the next level takes one
    lookup and a count within 64 bytes.
    """
    levels = []
    while True:
        rest = ids >> 8
        more = rest > 0
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) if len(more) else more
        ranks = np.cumsum(blocks, dtype=np.uint32) - blocks
        levels.append({"chunks": (ids & 255).astype(np.uint8).tobytes(),
                       "more": np.packbits(more, bitorder="little").tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        if not more.any():
            return levels
        ids = rest[more]


def from_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, "<u4")
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").view(bool)
        here = chunks.astype("<u4")
        here[more] |= ids << 8
        ids = here
    return ids


def id_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One id of a segment, reading a byte and at most 64 bytes of bitmap per level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << 8 * depth
        byte, bit = divmod(place, 8)
        if not level["more"][byte] >> bit & 1:
            break
        block = place // RANK_BITS
        before = level["more"][block * RANK_BITS // 8:byte] + bytes([level["more"][byte] & (1 << bit) - 1])
        place = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + int.from_bytes(before).bit_count()
    return value


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode documents and write their ids under ``path`` in ascending order of document id.

    ``path/segments`` holds one row per segment of about a million ids: whole documents, their
    ids and ends, and the codes. ``path/offsets`` holds the number of ids before each part.
    A null or empty text is its end id alone. Null ids come first; repeated ones stay side by side.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType.fromDDL(SEGMENT_SCHEMA.format(id_type=id_type.simpleString()))
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, REMEMBERED_PIECES)
        doc_ids, encoded, tokens, first, number = [], [], 0, 0, 0
        part = id_arrow = None

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            ends = np.cumsum([len(e) // 4 for e in encoded])
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([first], pa.int64()),
                pa.array([tokens], pa.int64()), pa.array([doc_ids], pa.list_(id_arrow)),
                pa.array([ends], pa.list_(pa.int64())), pa.array([to_levels(ids)], pa.list_(LEVEL))], schema.names)

        for batch in slices(batches):
            part, id_arrow = batch["part"][0].as_py(), batch["doc_id"].type
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                tokens += len(ids) // 4 + 1
                if tokens >= SEGMENT_TOKENS:
                    yield segment()
                    first, number = first + tokens, number + 1
                    doc_ids, encoded, tokens = [], [], 0
        if tokens:
            yield segment()

    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(segments, schema).write.parquet(f"{path}/segments")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = docs.sparkSession.read.schema(schema).parquet(f"{path}/segments").groupBy("part").agg(
        F.sum("tokens").alias("held"))
    parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"), "held").write.parquet(
        f"{path}/offsets")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store: id, ``start`` (ids of all documents before it) and ``ids``."""
    segments = spark.read.parquet(f"{path}/segments")
    id_type = segments.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("doc_id", id_type),
                           T.StructField("place", T.LongType()), T.StructField("ids", T.BinaryType())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, levels = (batch[c][row].as_py() for c in ("part", "first", "levels"))
                ids = from_levels(levels).tobytes()
                doc_ids, ends = batch["doc_ids"][row].values, [0, *batch["ends"][row].as_py()]
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * len(doc_ids), pa.int32()), doc_ids,
                    pa.array([first + e for e in ends[:-1]], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())], schema.names)

    offsets = spark.read.parquet(f"{path}/offsets")
    return segments.mapInArrow(documents, schema).join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("place")).alias("start"), "ids")


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The id at a position of the whole store, decoded alone from its segment."""
    part = spark.read.parquet(f"{path}/offsets").where(
        (F.col("offset") <= position) & (F.col("offset") + F.col("held") > position)).first()
    if part is None:
        raise IndexError(f"the store holds no token {position}")
    place = position - part["offset"]
    row = spark.read.parquet(f"{path}/segments").where(
        (F.col("part") == part["part"]) & (F.col("first") <= place) & (F.col("first") + F.col("tokens") > place)
    ).select("first", "levels").first()
    return id_at([level.asDict() for level in row["levels"]], place - row["first"])


def run_token_store(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token ids; list each document as read back."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = work_dir(spark, "tokens")
    write_tokens(read_input(spark, data_dir, "documents"), path, os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
