"""A quality classifier learnt from trusted documents and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.batches import WHITE_SPACE, Words, separator_table, slices, text_bytes
from salescope.llm.labelled import fold, sample_ids
from salescope.llm.tables import in_small_batches
from salescope.sources.inputs import read_input

TRUSTED_DOCS = 6_000
UNLABELLED_DOCS = 12_000
FOLDS, HELD_OUT_FOLD = 3, 1
THRESHOLD = 0.5
HIDDEN, STEPS, RATE, DECAY, SEED = 24, 600, 0.03, 1e-4, 11
DEFAULT_PRIOR = 0.8

_SPACES = separator_table(WHITE_SPACE)
#: Class of each byte: 0 other letters, 1 A-Z, 2 digits, 3 . and comma, 4 other ASCII signs, 5 line ends, 6 white space.
_CLASS = np.zeros(256, np.int64)
_CLASS[65:91], _CLASS[48:58] = 1, 2
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 4
_CLASS[[44, 46]], _CLASS[list(WHITE_SPACE)], _CLASS[10] = 3, 6, 5


def text_features(texts: list[bytes]) -> np.ndarray:
    """Style of each text: size, shares of characters, word lengths and repetition, one row per text."""
    words = Words(texts, _SPACES)
    count = len(texts)
    sizes = np.diff(words.text_starts)
    of_byte = np.repeat(np.arange(count) * 8, sizes)
    chars = np.bincount(of_byte + _CLASS[words.data[1:1 + len(of_byte)]], minlength=8 * count).reshape(count, 8)[:, :7]
    hashes, bounds = words.hashes(), words.bounds
    lengths = words.ends - words.starts
    n_words = np.diff(bounds)
    owner = np.repeat(np.arange(count), n_words)

    def per_text(values: np.ndarray, owners: np.ndarray = owner) -> np.ndarray:
        return np.bincount(owners, weights=values, minlength=count)

    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(order)))
    most = np.zeros(count)
    np.maximum.at(most, owner[order][new], runs)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    last = words.data[words.ends - 1]
    signs = (_CLASS[last] == 4).astype(float)
    n = np.maximum(n_words, 1)
    mean = per_text(lengths) / n
    spread = np.sqrt(np.maximum(per_text(lengths.astype(float) ** 2) / n - mean ** 2, 0))
    return np.column_stack([
        np.log1p(sizes), np.log1p(n_words), np.sqrt(chars / np.maximum(sizes, 1)[:, None]), np.log1p(mean),
        np.log1p(spread), per_text(new[np.argsort(order)]) / n, most / n, per_text(again) / n, per_text(signs) / n,
        n_words / np.maximum(chars[:, 5] + 1, 1) / 50]).astype(np.float32)


class QualityModel:
    """A small network on text features; ``score`` gives values from 0 to 1, higher for trusted-like texts."""

    def __init__(self, prior: float):
        self.mean, self.scale = np.zeros(1), np.ones(1)
        self.weights = [np.zeros((1, 1)), np.zeros(1), np.zeros(1), np.array([np.log(prior / (1 - prior))])]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w, b, v, c = self.weights
        hidden = np.maximum(x @ w + b, 0)
        return hidden, hidden @ v + c

    def score(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.mean) / self.scale if len(self.mean) > 1 else np.zeros((len(features), 1))
        return 1 / (1 + np.exp(-np.clip(self._forward(x)[1], -30, 30)))


def fit_positive_unlabelled(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk of a classifier that never sees a negative label.

    With logistic loss the risk is ``prior * E_trusted[loss(+)]`` plus the negative part
    ``E_unlabelled[loss(-)] - prior * E_trusted[loss(-)]``. The latter estimates a risk, so where
    it falls below zero the fit has begun to memorise, and the step goes back up on it.
    """
    model = QualityModel(prior)
    if not len(trusted) or not len(unlabelled):
        return model
    both = np.concatenate([trusted, unlabelled])
    model.mean, model.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    x = np.clip((both - model.mean) / model.scale, -8, 8)
    n_trusted, random = len(trusted), np.random.default_rng(SEED)
    width = x.shape[1]
    model.weights = [random.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN),
                     random.normal(0, HIDDEN ** -0.5, HIDDEN), model.weights[-1]]
    share = np.where(np.arange(len(x)) < n_trusted, prior / n_trusted, 1 / len(unlabelled))
    is_trusted = np.arange(len(x)) < n_trusted
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, STEPS + 1):
        hidden, z = model._forward(x)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        loss_negative = np.logaddexp(0, z)
        negative_part = np.sum(np.where(is_trusted, -share, share) * loss_negative)
        slope_negative = np.where(is_trusted, -share, share) * p
        slope = np.where(is_trusted, share * (p - 1), 0) + slope_negative if negative_part >= 0 else -slope_negative
        back = np.outer(slope, model.weights[2]) * (hidden > 0)
        slopes = [x.T @ back, back.sum(0), hidden.T @ slope, np.array([slope.sum()])]
        for w, g, m, s in zip(model.weights, slopes, first, second):
            g = g + DECAY * w
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model


def _with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``trusted`` with the features of ``text``."""
    schema = T.StructType([docs.schema["trusted"], T.StructField("features", T.ArrayType(T.FloatType()))])

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = list(text_features(text_bytes(batch["text"])))
            yield pa.RecordBatch.from_arrays([batch["trusted"], pa.array(rows, pa.list_(pa.float32()))], schema.names)

    return docs.mapInArrow(computed, schema)


def fit_quality(docs: DataFrame, labels: DataFrame, trusted_docs: int = TRUSTED_DOCS,
                unlabelled_docs: int = UNLABELLED_DOCS) -> QualityModel:
    """Fit on ``docs`` (doc_id, text): trusted ones have ``labels.quality`` 1, others count as unlabelled.

    The prior is the share of 1 among the labels given. The samples' sizes are bounds: what the
    driver gathers, 16 numbers a document, does not grow with the corpus.
    """
    prior = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    prior = min(max(DEFAULT_PRIOR if prior is None else prior, 0.02), 0.98)
    trusted = sample_ids(labels.where("quality = 1").select("doc_id").distinct(), trusted_docs)
    chosen = trusted.withColumn("trusted", F.lit(True)).union(
        sample_ids(docs.select("doc_id"), unlabelled_docs).withColumn("trusted", F.lit(False)))
    rows = _with_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toArrow()
    if not rows.num_rows:
        return QualityModel(prior)
    features = np.array(rows["features"].to_pylist(), np.float64)
    is_trusted = rows["trusted"].to_numpy()
    return fit_positive_unlabelled(features[is_trusted], features[~is_trusted], prior)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: the id and ``score`` for every row; a null text scores as an empty one."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(text_features(text_bytes(batch["text"])).astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scored, schema)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The documents that score at least ``THRESHOLD``, all columns as they were."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            scores = model.score(text_features(text_bytes(batch[text_col])).astype(np.float64))
            yield batch.filter(pa.array(scores >= THRESHOLD))

    return in_small_batches(docs).mapInArrow(kept, docs.schema)


def fitted_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """The model of the ``documents`` table, fitted without the labels of the held-out fold."""
    labels = read_input(spark, data_dir, "labels").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    return fit_quality(read_input(spark, data_dir, "documents"), labels)


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table, with the fold whose labels the model never saw."""
    scores = score_quality(read_input(spark, data_dir, "documents"), fitted_model(spark, data_dir))
    return scores.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
