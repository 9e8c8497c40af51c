"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.components import connected_components
from salescope.llm.labelled import sample_ids
from salescope.llm.tables import written, written_keys
from salescope.sources.inputs import read_input

SIMILARITY = 0.95
SAMPLE_VECTORS = 10_000
GRID_DIMENSIONS = 8
BLOCK_BYTES = 1 << 20
#: Vectors of a block that are compared with another block at a time.
ROWS_AT_ONCE = 512
#: More than single precision can get a cosine wrong; what comes this close is computed again.
ROUNDING = 1e-3


def principal_axes(sample: np.ndarray, count: int) -> np.ndarray:
    """Orthonormal directions of largest variance, as columns. Any such set gives right results."""
    centred = sample - sample.mean(0) if len(sample) else sample
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :count]


def _usable(embedding: str):
    """Vectors that have a direction: not null or zero, all components finite."""
    v = F.col(embedding)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(v, lambda x: x != 0), F.lit(False))


def _unit_vectors(column: pa.Array) -> np.ndarray:
    return _scaled(column.flatten().to_numpy().reshape(len(column), -1))


def _scaled(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _blocks(vectors: DataFrame, axes: np.ndarray, cell: float) -> DataFrame:
    """Vectors sorted by their grid cell and cut into blocks, each with its bounds on the leading axes."""
    names = [f"c{i}" for i in range(axes.shape[1])]
    placed_schema = T.StructType([*vectors.schema, *T.StructType.fromDDL(", ".join(f"{n} int" for n in names))])
    block_schema = T.StructType.fromDDL(
        "part long, seq long, ids binary, weights binary, vectors binary, low array<double>, high array<double>")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(_unit_vectors(batch["embedding"]) @ axes / cell).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c) for c in cells.T]], placed_schema.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, seq = None, 0

        def block(table: pa.Table) -> pa.RecordBatch:
            column = table["embedding"].combine_chunks()
            leading = _unit_vectors(column) @ axes
            return pa.RecordBatch.from_arrays([
                pa.array([table["part"][0].as_py()], pa.int64()), pa.array([seq], pa.int64()),
                *[pa.array([x.tobytes()], pa.binary()) for x in (
                    table["id"].to_numpy(), table["copies"].to_numpy(), column.flatten().to_numpy())],
                *[pa.array([x], pa.list_(pa.float64())) for x in (leading.min(0), leading.max(0))]], block_schema.names)

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest is not None else table
            size = max(1, BLOCK_BYTES // (len(rest["embedding"][0]) * rest.schema.field("embedding").type.value_type.bit_width // 8))
            while rest.num_rows >= size:
                yield block(rest.slice(0, size))
                rest, seq = rest.slice(size), seq + 1
        if rest is not None and rest.num_rows:
            yield block(rest)

    order = [*names, "id"]
    ordered = (vectors.mapInArrow(placed, placed_schema).repartitionByRange(*order).sortWithinPartitions(*order)
               .select("id", "copies", "embedding", F.spark_partition_id().cast("long").alias("part")))
    return ordered.mapInArrow(cut, block_schema)


def _close_blocks(blocks: DataFrame, distance: float) -> DataFrame:
    """Pairs of blocks, each with itself too, that are not provably further apart than ``distance``.

    Every task reads one part of the blocks and meets it with another part, so that no vector is
    written once for each block that it is compared with.
    """
    a, b = (blocks.toDF(*[f"{c}_{side}" for c in blocks.columns]) for side in "ab")
    gaps = [F.greatest(F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i], F.lit(0.0))
            for i in range(GRID_DIMENSIONS)]
    # Of (a, b) and (b, a) one is taken, in turns, so that all tasks get their share.
    even = (F.col("part_a") + F.col("seq_a") + F.col("part_b") + F.col("seq_b")) % 2 == 0
    once = (F.col("block_a") == F.col("block_b")) | ((F.col("block_a") < F.col("block_b")) == even)
    near = sum(g * g for g in gaps) <= distance ** 2
    return a.join(b.hint("shuffle_replicate_nl"), once & near)


def _links_within(pairs: DataFrame, similarity: float, kind: type) -> DataFrame:
    """For every pair of blocks, the vectors with links: how many, and one that they are connected with."""
    def linked_in(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``a`` and of ``b`` that have links, and which of them are linked."""
        rough = a.astype(np.float32) @ b.astype(np.float32).T >= similarity - ROUNDING
        rows = np.flatnonzero(rough.any(1))
        columns = np.flatnonzero(rough[rows].any(0))
        return rows, columns, a[rows] @ b[columns].T >= similarity

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            ids_a, ids_b, n_a, n_b = (np.frombuffer(row[c], np.int64) for c in ("ids_a", "ids_b", "weights_a", "weights_b"))
            a, b = (_scaled(np.frombuffer(row[c], kind).reshape(len(ids), -1))
                    for c, ids in (("vectors_a", ids_a), ("vectors_b", ids_b)))
            same = row["block_a"] == row["block_b"]
            for start in range(0, len(a), ROWS_AT_ONCE):
                rows, columns, linked = linked_in(a[start:start + ROWS_AT_ONCE], b)
                rows += start
                if same:
                    linked &= rows[:, None] != columns
                some, others = linked.any(1), linked.any(0)
                rows, columns, linked = rows[some], columns[others], linked[some][:, others]
                if not len(rows):
                    continue
                roots_a, roots_b = ids_a[rows], ids_b[columns]
                while True:
                    new_a = np.minimum(roots_a, np.where(linked, roots_b, roots_b.max()).min(1))
                    new_b = np.minimum(roots_b, np.where(linked, new_a[:, None], new_a.max()).min(0))
                    if (new_a == roots_a).all() and (new_b == roots_b).all():
                        break
                    roots_a, roots_b = new_a, new_b
                found = [(ids_a[rows], linked @ n_b[columns], roots_a)]
                # In a block met with itself the other side only passes on the group; its links are counted as rows.
                found.append((ids_b[columns], np.zeros(len(columns), np.int64) if same else n_a[rows] @ linked, roots_b))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["id", "links", "root"])

    columns = [f"{c}_{side}" for side in "ab" for c in ("block", "ids", "weights", "vectors")]
    return pairs.select(*columns).mapInArrow(compared, "id long, links long, root long")


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, id_col: str = "vec_id",
                 embedding_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``similarity``.

    One row per input row: ``id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable over links) and ``kept`` (the id is that smallest one).

    Equal vectors are joined as one and counted. The others are sorted by grid cell on their
    leading principal axes, and only blocks of the sequence that may lie close enough are
    compared. What is written grows with the vectors, the comparisons with their square at worst.
    The axes come from a sample of ``SAMPLE_VECTORS``; they affect speed alone.

    Null and zero vectors and those with null or infinite components have no links, nor have
    null ids. Rows that repeat an id and vector count as separate vectors of one component.
    All vectors have one length.
    """
    single = vectors.schema[embedding_col].dataType.elementType == T.FloatType()
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.transform(
        embedding_col, lambda x: (x.cast("double") + F.lit(0.0)).cast("float" if single else "double")).alias("embedding"))
    usable = rows.where(_usable("embedding") & F.col("id").isNotNull())
    alike = written_keys(usable.groupBy("embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                         .select("id", "embedding", "copies"), "vectors")
    sample = sample_ids(alike, SAMPLE_VECTORS, "id").select("embedding").toArrow()
    if not sample.num_rows:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    axes = principal_axes(_unit_vectors(sample["embedding"].combine_chunks()), GRID_DIMENSIONS)
    distance = float(np.sqrt(max(2 - 2 * similarity, 0)) + 1e-6)

    blocks = written(_blocks(alike, axes, distance), "vector_blocks")
    bits = int(blocks.agg(F.max("seq")).first()[0]).bit_length()
    blocks = blocks.withColumn("block", F.shiftleft("part", bits) + F.col("seq"))
    found = written_keys(_links_within(_close_blocks(blocks, distance), similarity, np.float32 if single else np.float64),
                         "vector_links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (alike.join(links, "id", "left").join(groups, alike["id"] == groups["node"], "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component")))
    placed = rows.withColumn("key", F.when(_usable("embedding") & F.col("id").isNotNull(), F.col("embedding")))
    return placed.join(classes, placed["key"] == classes["embedding"], "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"))


def run_vector_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the ``embeddings`` table."""
    return near_vectors(read_input(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
