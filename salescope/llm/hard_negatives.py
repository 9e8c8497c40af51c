"""Hard negatives for embedding training: close vectors of other labels."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.tables import written
from salescope.sources.inputs import read_input

POSITIVES = NEGATIVES = 5
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 80, 100
#: Anchors that are sent to every task at a time, and those of them that share a tree.
ANCHOR_BYTES = 32 << 20
TREE_ANCHORS = 256
#: Candidates whose score bounds are held at a time.
CANDIDATES = 4096

FOUND = "anchor long, window int, score long, id long"


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join near vectors first: the order of joining, and each one's parent and distance to it."""
    order, parent = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    squares = (vectors * vectors).sum(1)
    nearest = np.full(len(vectors), np.inf)
    left = np.ones(len(vectors), bool)
    for step in range(1, len(vectors)):
        last = order[step - 1]
        left[last] = False
        apart = np.maximum(squares + squares[last] - 2 * (vectors @ vectors[last]), 0)
        closer = left & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], last
        order[step] = np.flatnonzero(left)[nearest[left].argmin()]
    return order, parent, np.sqrt(((vectors - vectors[parent]) ** 2).sum(1))


class Search:
    """The best-scoring candidates of every anchor within each of its score windows.

    ``low`` and ``high`` hold the bounds of the windows, a row per anchor. ``same`` asks for
    candidates of the anchor's label, otherwise for those of others.
    """

    def __init__(self, ids, labels, vectors, low, high, count: int, same: bool):
        self.ids, self.labels, self.vectors, self.same = ids, labels, vectors, same
        self.low, self.high = low.astype(np.float64), high.astype(np.float64)
        self.scores = np.full((*low.shape, count), -np.inf)
        self.found = np.zeros((*low.shape, count), np.int64)
        self.trees = [(at, *spanning_tree(vectors[at:at + TREE_ANCHORS])) for at in range(0, len(ids), TREE_ANCHORS)]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Look through more candidates.

        A candidate's score with an anchor differs from that with the anchor's parent by at most the
        distance of the two times the candidate's norm. Only where these bounds meet a window is the
        score itself computed.
        """
        norms = np.sqrt((vectors * vectors).sum(1)) * (1 + 1e-9)
        for first, order, parents, distances in self.trees:
            least, most = np.empty((2, len(order), len(ids)))
            for place, (own, parent) in enumerate(zip(order, parents[order])):
                anchor = first + own
                wanted = (labels == self.labels[anchor]) == self.same
                if place:
                    margin = norms * distances[own] + 1e-6
                    np.subtract(least[parent], margin, out=least[own])
                    np.add(most[parent], margin, out=most[own])
                    wanted &= (most[own] >= self.low[anchor].min()) & (least[own] <= self.high[anchor].max())
                    at = np.flatnonzero(wanted)
                    exact = vectors[at] @ self.vectors[anchor]
                    least[own, at] = most[own, at] = exact
                else:
                    least[own] = most[own] = vectors @ self.vectors[anchor]
                    at = np.flatnonzero(wanted)
                    exact = most[own, at]
                at, exact = at[ids[at] != self.ids[anchor]], exact[ids[at] != self.ids[anchor]]
                for window in range(self.low.shape[1]):
                    inside = (exact >= self.low[anchor, window]) & (exact <= self.high[anchor, window])
                    if inside.any():
                        self._keep(anchor, window, exact[inside], ids[at[inside]])

    def _keep(self, anchor: int, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the best of a window, whose lower bound rises to the last of them."""
        count = self.scores.shape[2]
        scores = np.append(self.scores[anchor, window], scores)
        ids = np.append(self.found[anchor, window], ids)
        best = np.lexsort((ids, -scores))[:count]
        self.scores[anchor, window], self.found[anchor, window] = scores[best], ids[best]
        self.low[anchor, window] = max(self.low[anchor, window], scores[best[-1]])

    def best(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_arrays([
            pa.array(self.ids[anchor]), pa.array(window.astype(np.int32)),
            pa.array(self.scores[anchor, window, place].astype(np.int64)), pa.array(self.found[anchor, window, place])],
            ["anchor", "window", "score", "id"])


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _searched(rows: DataFrame, anchors: tuple, low: np.ndarray, high: np.ndarray, count: int, same: bool) -> DataFrame:
    """The first ``count`` rows of each anchor and window, by score and then by smaller id."""
    shared = rows.sparkSession.sparkContext.broadcast((*anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(*shared.value, count, same)
        for batch in batches:
            for at in range(0, batch.num_rows, CANDIDATES):
                part = batch.slice(at, CANDIDATES)
                found.add(part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"]))
        yield found.best()

    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """For each anchor, its closest rows of the same label, and for each of these the hard negatives.

    ``rows`` has ``id``, ``label`` and ``vector`` with integral components; scores are inner products,
    exact up to 2**53. An anchor's positives are the first ``positives`` other rows of its label. A
    positive's negatives are the first ``negatives`` rows of other labels that score between
    ``least_percent`` and ``most_percent`` percent of it. Equal scores go by smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows with a
    null id, label or component, or one that isn't finite, take no part. Rows that repeat an id count
    each, but never as partners of that id; as an anchor, the one with the smallest label and vector
    stands for them. Anchors without positives, and positives without negatives, give no rows.

    Anchors are sent to the tasks in blocks of bounded size, each block against all rows.
    """
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = written(rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"),
                               F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                   .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False))), "vectors")
    anchors = written(rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                      .select("id", "row.*"), "anchors")
    size = anchors.agg(F.sum(8 * (F.size("vector") + 2))).first()[0] or 0
    blocks = math.ceil(size / ANCHOR_BYTES)
    found = []
    for block in range(blocks):
        held = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().sort_by(
            [("label", "ascending"), ("id", "ascending")]).combine_chunks()
        if not held.num_rows:
            continue
        ids, labels, vectors = held["id"].to_numpy(), held["label"].to_numpy(), _matrix(held["vector"].combine_chunks())
        whole = np.full((len(ids), 1), np.inf)
        close = written(_searched(rows, (ids, labels, vectors), -whole, whole, positives, True), "positives")

        own = close.toArrow()
        places = np.argsort(ids)[np.searchsorted(np.sort(ids), own["anchor"].to_numpy())]
        ranks, scores = own["rank"].to_numpy() - 1, own["score"].to_numpy()
        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        low[places, ranks] = -(-least_percent * scores // 100)
        high[places, ranks] = most_percent * scores // 100
        far = _searched(rows, (ids, labels, vectors), low, high, negatives, False)
        pairs = close.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                             F.col("score").alias("positive_score"))
        found.append(written(far.join(pairs, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives"))
    if not found:
        return rows.sparkSession.createDataFrame([], T.StructType.fromDDL(
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def run_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of the ``embeddings`` table, after noise in a seventh of the labels."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double"))))
    rows = read_input(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), noisy.alias("label"), scaled.alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)
