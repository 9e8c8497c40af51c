"""Arrow batches of documents, and the hashes of their words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 19
WHITE_SPACE = b" \t\n\v\f\r"
#: All ASCII characters but letters and digits.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())

_BASE = 0x9E3779B97F4A7C15
_ONE = np.uint64(1)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text, and one document at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def separator_table(separators: bytes) -> np.ndarray:
    """256 flags, true for the bytes that end a word."""
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK_BYTES + 1, base & (2**64 - 1), np.uint64)
    steps[0] = _ONE
    return np.multiply.accumulate(steps)


class Words:
    """The words of a list of UTF-8 texts, A-Z taken as a-z.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text ``i`` are
    ``bounds[i]`` to ``bounds[i + 1]``.
    """

    _byte_values = mix(np.arange(1, 257, dtype=np.uint64))
    _byte_values[65:91] = _byte_values[97:123]
    _up, _down = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))

    def __init__(self, texts: list[bytes], separators: np.ndarray):
        joined = b"\n" + b"\n".join(texts) + b"\n"
        self.data = np.frombuffer(joined, np.uint8)
        self.text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
        outside = separators[self.data]
        edges = np.flatnonzero(outside[1:] != outside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first bytes.

        Sums of byte values times powers of an odd base, taken as differences of one running
        sum and divided by the power at the word's start, so that equal words hash alike anywhere.
        """
        starts = self.starts
        ends = self.ends if first_bytes is None else np.minimum(self.ends, starts + first_bytes)
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            low = starts[at]
            to = int(np.searchsorted(ends, low + BLOCK_BYTES, side="right"))
            if to <= at:  # one word longer than a block
                word = self.data[low:ends[at]].tobytes().lower()
                out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                at += 1
                continue
            block = self.data[low:ends[to - 1]]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(self._byte_values[block] * self._up[:len(block)], out=sums[1:])
            a, b = starts[at:to] - low, ends[at:to] - low
            out[at:to] = (sums[b] - sums[a]) * self._down[a]
            at = to
        return mix(out)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The column's texts in UTF-8, null as the empty text."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()
