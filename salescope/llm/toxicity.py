"""A convolutional toxicity classifier, trained in numpy."""

from __future__ import annotations

import copy
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.batches import Words, separator_table, slices, text_bytes
from salescope.llm.labelled import fold, sample_ids
from salescope.llm.tables import small_or_hashed
from salescope.sources.inputs import read_input

DOCS_PER_LABEL = 2_000
FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.3
MAX_SAMPLE_CHARS = 50_000
CALIBRATION_FOLDS, CALIBRATION_LABELS = 8, 10

TABLE_BITS, DIMENSIONS = 18, 8
FILTERS, WIDTHS = 12, (1, 2, 3)
MIN_DOCS, STEM_BYTES = 3, 5
EPOCHS, BATCH, RATE, SEED = 12, 32, 0.01, 5
#: Learning rates with which each few megabytes of all labelled documents are gone through, and steps between 0 and 1 in which thresholds are sought.
PASS_RATES, SCORE_STEPS = (0.02, 0.02, 0.01, 0.01, 0.005), 4096

_SEPARATORS = separator_table(bytes(c for c in range(128) if not chr(c).isalnum()))


class HashedTable:
    """Rows of an embedding, addressed by hash; a fingerprint keeps other words from borrowing one."""

    def __init__(self, hashes: np.ndarray):
        self.prints = np.zeros(1 << TABLE_BITS, np.uint32)
        slots = self._slots(hashes)
        self.prints[slots] = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, or 0, which stays zero, for words not held."""
        slots = self._slots(hashes)
        return np.where(self.prints[slots] == ((hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)), slots, 0)


class ToxicityModel:
    """Embeddings of words and of their first bytes, filters of several widths, the maximum of each, a logistic unit."""

    def __init__(self, words: np.ndarray, stems: np.ndarray, bias: float):
        random = np.random.default_rng(SEED)
        self.tables = [HashedTable(words), HashedTable(stems)]
        self.embeddings = [random.normal(0, 0.05, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32) for _ in self.tables]
        self.filters = [random.normal(0, (w * DIMENSIONS) ** -0.5, (w * DIMENSIONS, FILTERS)).astype(np.float32)
                        for w in WIDTHS]
        self.output = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.bias = np.array([bias], np.float32)
        for e in self.embeddings:
            e[0] = 0
        self.squares = [np.full_like(p, 1e-6) for p in self.dense]
        self.row_squares = [np.full(len(e), 1e-6, np.float32) for e in self.embeddings]

    @property
    def dense(self) -> list[np.ndarray]:
        """The weights that every text uses."""
        return [*self.filters, self.output, self.bias]

    def lookup(self, words: np.ndarray, stems: np.ndarray) -> list[np.ndarray]:
        return [table.rows(h) for table, h in zip(self.tables, (words, stems))]

    def pooled(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The largest response of each filter over a text, where it was, and the padded word vectors."""
        pad = WIDTHS[-1] - 1
        vectors = np.zeros((len(rows[0]) + 1 + pad, DIMENSIONS), np.float32)
        vectors[:len(rows[0])] = self.embeddings[0][rows[0]] + self.embeddings[1][rows[1]]
        best, places = [], []
        for width, weights in zip(WIDTHS, self.filters):
            windows = np.lib.stride_tricks.as_strided(
                vectors, (len(vectors) - pad, width * DIMENSIONS), vectors.strides)
            response = windows @ weights
            place = response.argmax(0)
            best.append(response[place, np.arange(FILTERS)])
            places.append(place)
        return np.maximum(np.concatenate(best), 0), np.concatenate(places), vectors

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of the toxic label for each text."""
        words = Words(texts, _SEPARATORS)
        rows = self.lookup(words.hashes(), words.hashes(STEM_BYTES))
        out = np.empty(len(texts))
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
            out[i] = self.pooled([r[a:b] for r in rows])[0] @ self.output + self.bias[0]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def frequent_words(docs: DataFrame) -> list[np.ndarray]:
    """Hashes of the words, and of the first bytes, that occur in several of all documents.

    Of those that fall on one row of the embedding the most frequent is taken, so that the model's
    size bounds what is gathered.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(text_bytes(batch["text"]), _SEPARATORS)
            owner = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(words.bounds))
            for kind, hashes in enumerate((words.hashes(), words.hashes(STEM_BYTES))):
                order = np.lexsort((owner, hashes))
                h, o = hashes[order], owner[order]
                new = np.ones(len(h), bool)
                new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
                values, counts = np.unique(h[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(values), kind, np.int32)), pa.array(values.view(np.int64)), pa.array(counts)],
                    ["kind", "hash", "n"])

    rows = (docs.select("text").mapInArrow(counted, "kind int, hash long, n long").groupBy("kind", "hash")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_DOCS)
            .groupBy("kind", F.col("hash").bitwiseAND(F.lit((1 << TABLE_BITS) - 1)).alias("slot"))
            .agg(F.max(F.struct("n", "hash"))["hash"].alias("hash")).select("kind", "hash").toArrow())
    kinds, hashes = rows["kind"].to_numpy(), rows["hash"].to_numpy().view(np.uint64)
    return [hashes[kinds == kind] for kind in (0, 1)]


def descend(model: ToxicityModel, texts: list[bytes], toxic: np.ndarray, weight: np.ndarray, rates: Sequence[float]) -> None:
    """Train a model in place by gradient descent with per-weight rates, one pass over the texts for each of ``rates``."""
    words = Words(texts, _SEPARATORS)
    parts = list(zip(words.bounds, words.bounds[1:]))
    rows = model.lookup(words.hashes(), words.hashes(STEM_BYTES))
    random = np.random.default_rng(SEED)
    for rate in rates:
        order = random.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            slopes = [np.zeros_like(p) for p in model.dense]
            touched: list[tuple[np.ndarray, np.ndarray]] = []
            batch = order[start:start + BATCH]
            for i in batch:
                a, b = parts[i]
                own = [r[a:b] for r in rows]
                top, places, vectors = model.pooled(own)
                p = 1 / (1 + np.exp(-np.clip(top @ model.output + model.bias[0], -30, 30)))
                g = (p - toxic[i]) * weight[i] / len(batch)
                slopes[-2] += g * top
                slopes[-1] += g
                back = g * model.output * (top > 0)
                for k, width in enumerate(WIDTHS):
                    at = places[k * FILTERS:(k + 1) * FILTERS]
                    gate = back[k * FILTERS:(k + 1) * FILTERS]
                    cells = at[:, None] + np.arange(width)
                    slopes[k] += vectors[cells].reshape(FILTERS, -1).T * gate
                    into = (model.filters[k] * gate).T.reshape(-1, DIMENSIONS)
                    cells = cells.ravel()
                    inside = cells < b - a
                    touched.append((cells[inside] + a, into[inside]))
            for p, g, s in zip(model.dense, slopes, model.squares):
                s += 0.05 * (g * g - s)
                p -= rate * g / np.sqrt(s + 1e-8)
            cells = np.concatenate([t[0] for t in touched])
            into = np.concatenate([t[1] for t in touched])
            for table, embedding, s in zip(rows, model.embeddings, model.row_squares):
                ids, inverse = np.unique(table[cells], return_inverse=True)
                g = np.zeros((len(ids), DIMENSIONS), np.float32)
                np.add.at(g, inverse, into)
                s[ids] += (g * g).mean(1)
                embedding[ids] -= 5 * rate * g / np.sqrt(s[ids] + 1e-8)[:, None]
                embedding[0] = 0


def first_weights(known: list[np.ndarray], texts: list[bytes], toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """A model to start from, fitted to a few documents; ``weight`` restores the labels' true shares."""
    share = float(np.clip(np.sum(weight * toxic) / max(np.sum(weight), 1e-9), 0.001, 0.999)) if len(texts) else 0.001
    model = ToxicityModel(*known, np.log(share / (1 - share)))
    if 0 < toxic.sum() < len(toxic):
        model.output[:] = np.random.default_rng(SEED).normal(0, 0.3, model.output.shape)
        descend(model, texts, toxic, weight / weight.mean(), [RATE * (1 - epoch / EPOCHS) for epoch in range(EPOCHS)])
    return model


def learn_from_all(model: ToxicityModel, docs: DataFrame) -> ToxicityModel:
    """Train on every row of ``docs`` (text, toxic): each task on its own rows, then the mean of what they learnt."""
    columns = [f"w{i}" for i in range(DIMENSIONS)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def flat(dense: list[np.ndarray]) -> np.ndarray:
        values = np.concatenate([p.ravel() for p in dense])
        return np.pad(values, (0, -len(values) % DIMENSIONS)).reshape(-1, DIMENSIONS)

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, count = copy.deepcopy(shared.value), 0
        for batch in slices(batches):
            descend(own, text_bytes(batch["text"]), batch["toxic"].to_numpy().astype(np.float32),
                    np.ones(batch.num_rows, np.float32), PASS_RATES)
            count += batch.num_rows
        if count:
            for kind, (new, old) in enumerate(zip([*own.embeddings, flat(own.dense)],
                                                  [*shared.value.embeddings, flat(shared.value.dense)])):
                changed = np.flatnonzero((new != old).any(1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(changed), kind, np.int32)), pa.array(changed),
                    pa.array(np.full(len(changed), count)),
                    *[pa.array(c.astype(np.float64) * count) for c in (new - old)[changed].T]], ["kind", "row", "n", *columns])

    schema = "kind int, row long, n long, " + ", ".join(f"{c} double" for c in columns)
    steps = docs.select("text", "toxic").mapInArrow(learnt, schema).groupBy("kind", "row").agg(
        *[(F.sum(c) / F.sum("n")).cast("float").alias(c) for c in columns]).toArrow()
    kinds, rows = steps["kind"].to_numpy(), steps["row"].to_numpy()
    change = np.column_stack([steps[c].to_numpy() for c in columns])
    model, dense = copy.deepcopy(model), flat(model.dense)
    for kind, weights in enumerate([*model.embeddings, dense]):
        weights[rows[kinds == kind]] += change[kinds == kind]
    at = 0
    for p in model.dense:
        p[...] = dense.ravel()[at:at + p.size].reshape(p.shape)
        at += p.size
    return model


def language_thresholds(scores: DataFrame) -> dict[str | None, float]:
    """The score at which each language's F1 is best, from all rows of ``scores`` (lang, score, toxic).

    Languages with few toxic documents keep the default.
    """
    steps = scores.groupBy("lang", F.floor(F.col("score") * SCORE_STEPS).alias("step")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy(F.desc("step")).toPandas()
    out = {}
    for language, own in steps.groupby("lang", dropna=False, sort=False):
        if own["toxic"].sum() >= CALIBRATION_LABELS:
            f1 = 2 * own["toxic"].cumsum() / (own["n"].cumsum() + own["toxic"].sum())
            out[language if isinstance(language, str) else None] = float(own["step"].iloc[int(f1.to_numpy().argmax())]) / SCORE_STEPS
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 docs_per_label: int = DOCS_PER_LABEL) -> tuple[ToxicityModel, dict[str | None, float]]:
    """Fit on ``docs`` (doc_id, text, lang) with ``labels.toxic``; also returns thresholds by language.

    The model learns from every labelled document, whole, but an eighth of them, which serves the
    thresholds alone. Words are counted over all documents. Only the weights to start from come
    from a few: ``docs_per_label`` of each label, of at most ``MAX_SAMPLE_CHARS`` characters.
    Without documents of both labels every text gets the same low score.
    """
    calibrates = fold(F.concat(F.lit("c"), F.col("doc_id")), CALIBRATION_FOLDS) == 0
    short = F.coalesce(F.char_length("text"), F.lit(0)) <= MAX_SAMPLE_CHARS
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    few = known.where(~calibrates).join(docs.where(short).select("doc_id"), "doc_id", "left_semi")
    chosen = sample_ids(few.where("toxic = 1"), docs_per_label).union(sample_ids(few.where("toxic = 0"), docs_per_label))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(short).orderBy("doc_id").toArrow()
    toxic = rows["toxic"].to_numpy().astype(np.float32)
    weight = np.array([totals.get(int(t), 0) / max((toxic == t).sum(), 1) for t in toxic], np.float32)
    model = first_weights(frequent_words(docs), text_bytes(rows["text"].combine_chunks()), toxic, weight)
    if len(totals) < 2:
        return model, {}
    labelled = docs.where(~calibrates).select("doc_id", "text").join(small_or_hashed(known), "doc_id")
    model = learn_from_all(model, labelled)
    keyed = docs.where(calibrates).select(F.struct("doc_id", "lang").alias("doc_id"), "text")
    scores = score_toxicity(keyed, model).select("doc_id.*", "score")
    return model, language_thresholds(scores.join(known, "doc_id"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts, adding nothing but the id and ``score``; a null text scores as an empty one."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.score(text_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scored, schema)


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the ``documents`` table.

    ``predicted`` compares the score with one threshold; ``toxic`` with that of the document's language.
    """
    docs = read_input(spark, data_dir, "documents")
    labels = read_input(spark, data_dir, "labels").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    model, thresholds = fit_toxicity(docs, labels)
    threshold = F.lit(THRESHOLD)
    for language, value in thresholds.items():
        threshold = F.when(F.col("doc_id.lang").eqNullSafe(F.lit(language)), F.lit(value)).otherwise(threshold)
    keyed = docs.select(F.struct("doc_id", "lang").alias("doc_id"), "text")
    return score_toxicity(keyed, model).select(
        F.col("doc_id.doc_id").alias("doc_id"), (fold(F.col("doc_id.doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), (F.col("score") >= threshold).alias("toxic"))
