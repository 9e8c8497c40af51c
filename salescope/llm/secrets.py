"""Secrets in documents: known formats, and strings too random to be words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.batches import slices
from salescope.sources.inputs import read_input

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Runs of narrow character classes, which a key may be beside a name or sign, and the bits per character that
#: random strings of the class exceed.
HEX_RUN, HEX_BITS = re.compile(r"[0-9A-Fa-f-]{20,}"), 3.1
LETTER_RUN, LETTER_BITS = re.compile(r"[a-z]{20,}|[A-Z]{20,}"), 3.4
ANY_BITS = 3.8
#: Strings that look random but are public: UUIDs, placeholders and numbers.
UUID = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
ALLOWED = re.compile(rf"{UUID}|[0-9-]+", re.I | re.A)
#: Words that mark a made-up value: the run of letters and digits around them is let off, not its neighbours.
PLACEHOLDER = re.compile(r"[A-Z0-9]*(?:example|sample|placeholder|changeme|xxxx)[A-Z0-9]*", re.I | re.A)
#: UUIDs and numbers between signs, inside a longer string.
PUBLIC_PART = re.compile(rf"(?<![^\W_])(?:{UUID}|[0-9][0-9-]{{11,}})(?![^\W_])", re.I | re.A)
#: Paths, and words joined by signs. Keys can have these forms too, so only stretches that read like words are let off.
WORDY = re.compile(r"/?([\w-]+/)+[\w-]*|[A-Za-z_+/=-]+", re.A)
#: Letters, each with those that often follow it in English, German, French or Spanish words.
FOLLOWERS = """abcdgilmnprstu beil caehiklortu daeiou eabcdefghilmnprstuvx feio gaenrsu haeilort iabcdefglmnorstvz j keot
    laeilotuy mabeimop nacdeginostuvz obcdilmnprstu paelopr qu racegimnorstu saceghiopstu taehiorstuyz uabceilmnprst
    vaeio we xt y zaeiu"""
#: Pairs usual in words, and those of the alphabet in its order.
USUAL = frozenset([letters[0] + after for letters in FOLLOWERS.split() for after in letters[1:]]
                  + [a + b for a, b in pairwise(ascii_lowercase)])
#: Unusual pairs in a window: most words joined have fewer, most random strings more.
UNUSUAL_PAIRS = 9

_PART = np.arange(WINDOW + 2)
_PART = (_PART * np.log2(np.maximum(_PART, 1))).tolist()
SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def unusual_pairs(text: str) -> list[int]:
    """For each character, how many pairs of neighbours up to it are unlike words; signs and numbers are not."""
    pairs = map("".join, pairwise(text.lower()))
    return list(accumulate((p.isalnum() and not p.isdigit() and p not in USUAL for p in pairs), initial=0))


def random_stretches(text: str, bits: float, wordy: bool = False) -> list[tuple[int, int]]:
    """Stretches whose windows of 20 characters all have at least ``bits`` of Shannon entropy per character.

    The window's character counts change by one character in and one out at each step. In a
    ``wordy`` text, windows that read like words do not count.
    """
    unusual = unusual_pairs(text) if wordy else None
    counts: dict[str, int] = {}
    total, out = 0.0, []
    limit = WINDOW * (np.log2(WINDOW) - bits) + 1e-9
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _PART[n + 1] - _PART[n]
        if i >= WINDOW:
            gone = text[i - WINDOW]
            n = counts[gone]
            counts[gone] = n - 1
            total += _PART[n - 1] - _PART[n]
        start = i - WINDOW + 1
        if start >= 0 and total <= limit and (not wordy or unusual[i] - unusual[start] >= UNUSUAL_PAIRS):
            if out and start <= out[-1][1]:
                out[-1] = (out[-1][0], i + 1)
            else:
                out.append((start, i + 1))
    return out


def random_parts(text: str) -> list[tuple[int, int]]:
    """Stretches of a string without white space that are too random for the characters they consist of."""
    found = random_stretches(text, ANY_BITS, bool(WORDY.fullmatch(text)))
    hexes = text if HEX_RUN.fullmatch(text) else PUBLIC_PART.sub(lambda m: "-" * len(m.group()), text)
    for runs, bits, wordy in ((HEX_RUN.finditer(hexes), HEX_BITS, False), (LETTER_RUN.finditer(text), LETTER_BITS, True)):
        for run in runs:
            found += [(run.start() + a, run.start() + b) for a, b in random_stretches(run.group(), bits, wordy)]
    out: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans as (start, index of the kind in ``KINDS``, end), in that order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, at = sorted((a, b) for a, _, b in spans), 0
    known_to = list(accumulate((b for _, b in known), max))
    for match in CANDIDATE.finditer(text):
        found = match.group()
        if ALLOWED.fullmatch(found):
            continue
        public = [m.span() for m in PLACEHOLDER.finditer(found)]
        for start, end in random_parts(found):
            if any(a <= start and end <= b for a, b in public):
                continue
            start, end = start + match.start(), end + match.start()
            while at < len(known) and known_to[at] <= start:
                at += 1
            if at == len(known) or known[at][0] >= end:
                spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in whole texts: ``spans`` of kind, start and end in code points, end exclusive.

    Kinds are ``assign`` (a value given to a password, token or key), ``access`` (an access key
    id), ``hex`` (a run of hexadecimal digits) and ``entropy``: stretches of other strings whose
    sliding-window entropy exceeds that of words in their character class, unless the allow-list
    knows their form or they are paths or joined words by their letter pairs. One row per input row; null and empty texts have no spans.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType),
        T.StructField("spans", T.ArrayType(T.StructType.fromDDL("kind string, start int, end int")))])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in secret_spans(text or "")]
                     for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, SPAN)], schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scanned, schema)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table, counted and listed per document."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] != "entropy")

    def joined(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_input(spark, data_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in KINDS[:3]], F.sha2(joined(base), 256).alias("base_sha256"),
        joined(spans).alias("spans"), count("entropy"))
