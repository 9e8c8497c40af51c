"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.batches import slices
from salescope.llm.encoding import REMEMBERED_PIECES, piece_encoder
from salescope.sources.inputs import read_input

SEQUENCE_TOKENS = 1024
END_ID = 0
FLUSH_PIECES = 1024


class LevelPacker:
    """Sum-of-squares packing of pieces into windows of ``capacity`` tokens.

    ``counts[h]`` is the number of windows filled to level ``h``. A piece goes to the level, or to
    a new window, that leaves the smallest sum of squared counts over partly filled levels.
    A piece is ``(document, start, length)``; full windows are returned as lists of pieces.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: dict[int, list[list[tuple]]] = {}

    def _best_level(self, length: int) -> int:
        before = self.counts[:self.capacity - length + 1]
        after = self.counts[length:]
        cost = 2 * after - 2 * before + 2
        cost[-1] = 1 - 2 * before[-1]  # a window that becomes full leaves the sum
        cost[before == 0] = np.iinfo(np.int64).max
        cost[0] = 0 if length == self.capacity else 2 * after[0] + 1
        return int(cost.argmin())

    def add(self, document: int, tokens: int) -> Iterator[list[tuple]]:
        """Place a document's tokens; those beyond whole windows stay in one piece."""
        rest = tokens % self.capacity
        for start in range(0, tokens - rest, self.capacity):
            yield [(document, start, self.capacity)]
        if rest:
            level = self._best_level(rest)
            window = self.windows[level].pop() if level else []
            window.append((document, tokens - rest, rest))
            self.counts[level] -= level > 0
            if level + rest == self.capacity:
                yield window
            else:
                self.counts[level + rest] += 1
                self.windows.setdefault(level + rest, []).append(window)

    def close(self) -> Iterator[list[tuple]]:
        """Empty the least filled windows into the gaps of the fullest, cutting pieces to fit."""
        left = [w for level in sorted(self.windows) for w in self.windows[level]]
        self.counts[:] = 0
        self.windows = {}
        spare: list[tuple] = []
        while left:
            window = left.pop()
            room = self.capacity - sum(piece[2] for piece in window)
            while room and (spare or left):
                if not spare:
                    spare = left.pop(0)
                document, start, length = spare.pop()
                taken = min(room, length)
                window.append((document, start, taken))
                if taken < length:
                    spare.append((document, start + taken, length - taken))
                room -= taken
            yield window
        if spare:
            yield spare


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text", remembered: int = REMEMBERED_PIECES) -> DataFrame:
    """Encode documents, end each with ``end_id`` and pack them into sequences of ``capacity`` tokens.

    Each partition packs its own documents online, without a shuffle, and leaves at most one
    sequence that is not full. Returns one row per piece: the id, ``start`` (the document's ids
    before the piece), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.

    A null or empty text is its end id alone. Repeated rows are packed once each. Fewer
    ``remembered`` words save memory in Python workers and cost time.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = piece_encoder(tokenizer, remembered), LevelPacker(capacity)
        held: dict[int, list] = {}  # document: its id, ids and tokens not yet written
        rows: list[tuple] = []
        number = documents = first = 0
        types = None

        def write(window: list[tuple]) -> None:
            nonlocal number
            offset = 0
            for document, start, length in window:
                doc_id, ids, waiting = held[document]
                rows.append((doc_id, start, ids[4 * start:4 * (start + length)], len(ids) // 4, first + number, offset))
                offset += length
                if waiting == length:
                    del held[document]
                else:
                    held[document][2] -= length
            number += 1

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for batch in slices(batches):
            first = batch["part"][0].as_py() << 40
            types = [batch["doc_id"].type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                held[documents] = [doc_id, ids, len(ids) // 4]
                for window in packer.add(documents, len(ids) // 4):
                    write(window)
                documents += 1
                if len(rows) >= FLUSH_PIECES:
                    yield flushed()
        for window in packer.close():
            write(window)
        if rows:
            yield flushed()

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.spark_partition_id().alias("part"))
    return named.mapInArrow(packed, schema)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None, remembered: int = REMEMBERED_PIECES) -> DataFrame:
    """Pieces of the standard sequences, each with the checksum of its ids in place of them."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), remembered=remembered)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of 1,024 tokens."""
    return packed_pieces(read_input(spark, data_dir, "documents"))
