"""A positional inverted index over documents, and the benchmark passages that occur in them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.batches import PUNCTUATION, Words, separator_table, slices, text_bytes
from salescope.llm.tables import in_small_batches, written
from salescope.sources.inputs import read_input

WINDOW_WORDS = 10
#: Words of benchmark items that are sent to every task at a time, 16 MB.
ITEM_WORDS = 2_000_000
#: Places that a search holds at a time.
PLACES = 500_000

_BREAKS = separator_table(PUNCTUATION)
_PLACE = np.uint64(2**32 - 1)
_TERM = np.uint64(32)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of all words of all documents, in segments of about 4 MB of text.

    A segment lists its documents (``ids``) with their numbers of words (``sizes``), its distinct
    words as sorted 64-bit hashes (``terms``) with the end of each one's list (``ends``), and the
    lists one after another (``places``). Places count words; one place stays free after every
    document, so that no run of words crosses into the next.
    """
    docs = in_small_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    schema = T.StructType([T.StructField("ids", T.ArrayType(docs.schema["id"].dataType)), *T.StructType.fromDDL(
        "sizes array<long>, terms binary, ends binary, places binary")])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(text_bytes(batch["text"]), _BREAKS)
            sizes, hashes = np.diff(words.bounds), words.hashes()
            places = np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([batch["id"]], pa.list_(batch["id"].type)), pa.array([sizes], pa.list_(pa.int64())),
                *[pa.array([x.tobytes()], pa.binary()) for x in (
                    terms, np.cumsum(counts).astype(np.uint32), places[order].astype(np.uint32))]], schema.names)

    return written(docs.mapInArrow(segments, schema).withColumn("segment", F.monotonically_increasing_id()), "postings")


class Segment:
    """The posting lists of one segment, searched for many phrases at a time."""

    def __init__(self, sizes: np.ndarray, terms: bytes, ends: bytes, places: bytes):
        #: First place of every document.
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.terms = np.frombuffer(terms, np.uint64)
        self.ends = np.append(0, np.frombuffer(ends, np.uint32).astype(np.int64))
        ranks = np.repeat(np.arange(len(self.terms), dtype=np.uint64), np.diff(self.ends))
        #: All postings in order of term, then place.
        self.postings = ranks << _TERM | np.frombuffer(places, np.uint32)

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1

    def _near(self, terms: np.ndarray, places: np.ndarray, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Each term's first posting from a place on, or with ``step`` -1 its last one up to it; and if there is one."""
        terms = terms.astype(np.uint64)
        wanted = terms << _TERM | np.maximum(places, 0).astype(np.uint64)
        at = np.searchsorted(self.postings, wanted) if step > 0 else np.searchsorted(self.postings, wanted, "right") - 1
        found = self.postings[np.clip(at, 0, len(self.postings) - 1)]
        held = (at >= 0) & (at < len(self.postings)) & (found >> _TERM == terms) & (places >= 0)
        return (found & _PLACE).astype(np.int64), held

    def find(self, words: np.ndarray, firsts: np.ndarray, length: int, slop: int = 0
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Occurrences of the phrases of ``length`` words that begin at ``firsts`` in ``words``.

        Gives phrase numbers, first places and last places. Phrases with a word that the segment
        lacks are passed over; the others start from the list of their rarest word.
        """
        if not len(self.terms):
            return
        ranks = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        lacking = np.append(0, np.cumsum(self.terms[ranks] != words))
        alive = np.flatnonzero(lacking[firsts + length] == lacking[firsts])
        lists = np.diff(self.ends)[ranks]
        least = lists[firsts[alive]]
        for offset in range(1, length):
            least = np.minimum(least, lists[firsts[alive] + offset])
        group = (np.cumsum(least) - least) // PLACES
        for part in np.split(alive, np.flatnonzero(np.diff(group)) + 1):
            phrases = ranks[firsts[part][:, None] + np.arange(length)]
            sizes = self.ends[phrases + 1] - self.ends[phrases]
            order = np.argsort(sizes, 1, kind="stable")
            counts = np.take_along_axis(sizes, order[:, :1], 1)[:, 0]
            row = np.repeat(np.arange(len(part)), counts)
            within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            places = (self.postings[self.ends[phrases[row, order[row, 0]]] + within] & _PLACE).astype(np.int64)
            row, start, end = (self._stretches(phrases, order, row, places, length + slop) if slop
                               else self._runs(phrases, order, row, places))
            yield part[row], start, end

    def _runs(self, phrases, order, row, places):
        """Phrases word for word: lists moved by their word's offset are intersected, rarest first."""
        start = places - order[row, 0]
        for step in range(1, phrases.shape[1]):
            wanted = start + order[row, step]
            found, held = self._near(phrases[row, order[row, step]], wanted)
            keep = held & (found == wanted)
            row, start = row[keep], start[keep]
        return row, start, start + phrases.shape[1] - 1

    def _walk(self, phrases, row, places, begin, step):
        """From the phrases' words ``begin`` word by word to the end or start, always to the nearest posting."""
        for column in range(phrases.shape[1])[::step]:
            moves = (column - begin) * step > 0
            found, held = self._near(phrases[row, column], places + step, step)
            keep = held | ~moves
            row, places, begin = row[keep], np.where(moves, found, places)[keep], begin[keep]
        return row, places

    def _stretches(self, phrases, order, row, places, longest):
        """Phrases in proximity: the shortest stretches with all words in order, up to ``longest`` words."""
        row, start = self._walk(phrases, row, places, order[row, 0], -1)
        row, end = self._walk(phrases, row, start, np.zeros(len(row), np.int64), 1)
        row, start = self._walk(phrases, row, end, np.full(len(row), phrases.shape[1] - 1), -1)
        keep = (end - start < longest) & (self.document(start) == self.document(end))
        return row[keep], start[keep], end[keep]


def _hashed_items(items: DataFrame) -> DataFrame:
    """The words of each item as hashes; items without words drop out."""
    schema = T.StructType([items.schema["item_id"], *T.StructType.fromDDL("n_words long, words binary")])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(text_bytes(batch["text"]), _BREAKS)
            hashes = words.hashes()
            yield pa.RecordBatch.from_arrays([
                batch["item_id"], pa.array(np.diff(words.bounds)),
                pa.array([hashes[a:b].tobytes() for a, b in zip(words.bounds, words.bounds[1:])], pa.binary())],
                schema.names)

    return written(items.mapInArrow(hashed, schema).where("n_words > 0"), "items")


def _merged(segment: Segment, item: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Join the ranges of each document and item that touch: documents, items, and their lists of spans."""
    doc = segment.document(start)
    order = np.lexsort((end, start, item, doc))
    doc, item, start, end = doc[order], item[order], start[order], end[order]
    pair = np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]))[:len(doc)]
    reach = np.maximum.accumulate(end + np.cumsum(pair) * 2**33) - np.cumsum(pair) * 2**33
    opens = pair.copy()
    opens[1:] |= start[1:] > reach[:-1] + 1
    at = np.flatnonzero(opens)
    last = np.append(at[1:], len(doc))[:len(at)] - 1
    first = segment.starts[doc[at]]
    spans = pa.StructArray.from_arrays([pa.array(start[at] - first), pa.array(reach[last] + 1 - first)], ["start", "end"])
    bounds = np.append(np.flatnonzero(pair[at]), len(at))
    return doc[pair], item[pair], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0,
                  item_words: int = ITEM_WORDS) -> DataFrame:
    """Where runs of ``window`` words of the items (``item_id``, ``text``) occur in indexed documents.

    An item with fewer words is sought as a whole. With ``slop``, a run also counts where its words
    stand in order with up to so many others among them. One row per document and item that meet:
    ``segment`` and ``place`` of the document in the index, ``item_id``, and ``spans``, the ranges of
    words covered, end exclusive. Rows that repeat an item or id are sought each on its own.

    Items go to the tasks in blocks of about ``item_words`` words, each block against the whole index.
    """
    words = _hashed_items(items.select("item_id", "text"))
    blocks = math.ceil((words.agg(F.sum("n_words")).first()[0] or 0) / item_words)
    schema = T.StructType([*T.StructType.fromDDL("segment long, place long"), words.schema["item_id"],
                           *T.StructType.fromDDL("spans array<struct<start: long, end: long>>")])
    context = index.sparkSession.sparkContext

    def searched(block: int) -> DataFrame:
        held = words.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).toArrow().combine_chunks()
        shared = context.broadcast((held["item_id"], held["n_words"].to_numpy(), b"".join(held["words"].to_pylist())))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, sizes, hashes = shared.value
            hashes, starts = np.frombuffer(hashes, np.uint64), np.cumsum(sizes) - sizes
            runs = np.maximum(sizes - window + 1, 1)
            owners = np.repeat(np.arange(len(sizes)), runs)
            firsts = starts[owners] + np.arange(len(owners)) - np.repeat(np.cumsum(runs) - runs, runs)
            lengths = np.minimum(sizes, window)[owners]
            phrases = [(int(n), np.flatnonzero(lengths == n)) for n in np.unique(lengths)]
            for batch in batches:
                for row in range(batch.num_rows):
                    segment = Segment(batch["sizes"][row].values.to_numpy(), *[
                        batch[c][row].as_buffer() for c in ("terms", "ends", "places")])
                    found = [(owners[of[at]], start, end) for length, of in phrases
                             for at, start, end in segment.find(hashes, firsts[of], length, slop)]
                    if not any(len(f[0]) for f in found):
                        continue
                    doc, item, spans = _merged(segment, *map(np.concatenate, zip(*found)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(doc), batch["segment"][row].as_py())), pa.array(doc),
                        ids.take(pa.array(item)).combine_chunks(), spans], schema.names)

        return written(index.select("sizes", "terms", "ends", "places", "segment").mapInArrow(search, schema), "passages")

    found = [searched(block) for block in range(blocks)]
    out = found[0] if found else index.sparkSession.createDataFrame([], schema)
    for more in found[1:]:
        out = out.union(more)
    return out


def _covered(spans: str):
    """How many words the ranges cover together."""
    step = F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["reach"]), F.lit(0))).alias("n"),
            F.greatest(seen["reach"], s["end"]).alias("reach")))
    return step["n"]


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of each document consists of passages of the items (``item_id``, ``text``).

    One row per input row: ``id``, ``n_words``, ``n_hit`` (words inside any passage), ``items`` (sorted
    ids, as strings, of the items met) and ``contaminated``. Words are runs of letters, digits and
    characters beyond ASCII; A-Z count as a-z. Null and empty texts have no words and meet nothing.
    Repeated rows and null document ids are judged each on its own; items without an id count as
    hits but are not listed. Without documents or items nothing is found.
    """
    index = build_index(docs, id_col, text_col)
    met = find_passages(index, items, window, slop).groupBy("segment", "place").agg(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    ).select("segment", "place", "items", _covered("spans").alias("n_hit"))
    every = index.select("segment", F.posexplode(F.arrays_zip("ids", "sizes")).alias("place", "doc"))
    return every.join(met, ["segment", "place"], "left").select(
        F.col("doc.ids").alias("id"), F.col("doc.sizes").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` items in the ``documents`` table."""
    found = contamination(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
