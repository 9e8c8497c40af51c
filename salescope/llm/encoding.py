"""Token ids of whole texts, one tokenizer call per new word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED_PIECES = 600_000
MARKS = frozenset(".,;:!?")
#: Long texts are encoded in parts of about this many characters, so that one text's size does not set the memory used.
PART_CHARS = 1 << 18
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _to_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _parts(piece: str) -> list[tuple[str, str]]:
    """Words of a piece that are encoded apart, each with the mark after it.

    A word that follows a line end is given with a space in front, which no piece has.
    """
    head, end, tail = piece.partition("\n")
    lines = [head, " " + tail] if end and head == head.strip() and tail == tail.strip() and "\n" not in tail else [piece]
    return [(line[:-1], line[-1]) if line[-1] in MARKS and line[:-1].lstrip(" ").isalpha() else (line, "")
            for line in lines]


def _text_parts(text: str) -> Iterator[str]:
    """A text cut at single spaces, which are left out."""
    start = 0
    while len(text) - start > PART_CHARS and (cut := LONE_SPACE.search(text, start + PART_CHARS)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


class PieceEncoder:
    """Encodes texts with a tokenizers file, remembering the ids of pieces between single spaces.

    A single space between two other characters always starts a new token in tokenizers that
    split on white space before merging, so a text's ids are those of its pieces in a row, each
    later piece with its space in front. Texts in which a space touches other white space or
    an end are encoded whole. Marks after a word and single line ends are tokens of their own, so
    ``word`` also gives the ids of ``word.``.

    A special token written out in a text gets its own id, as in a plain call of the tokenizer;
    ``escape`` encodes it as ordinary characters. ``remembered`` bounds the pieces held in memory.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_PIECES, escape: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = escape
        self._remembered = remembered
        self._ids: dict[str, bytes] = {}
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer

        def prepared(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer else text
            return splitter.pre_tokenize_str(text)[-1][0]

        self._letters = {c: prepared(chr(c)) for c in range(256) if chr(c).isalpha()}
        self._space_mark = prepared(" a")[:-1]
        self._line_end = self.encode_whole(["\n"])[0]
        self._marks = {"": b""} | dict(zip(MARKS, self.encode_whole(list(MARKS))))

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, without the memory."""
        return [_to_bytes(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words with a space in front, or with a line end if they are given with a space.

        Words of Latin-1 letters need no step but the merges.
        """
        tokenize, letters = self._tokenizer.model.tokenize, self._letters
        out, other = [], []
        for i, word in enumerate(words):
            first = word[0] == " "
            bare = word[1:] if first else word
            if bare.isalpha() and max(bare) < "\u0100":
                bare = bare.translate(letters)
                ids = _to_bytes([t.id for t in tokenize(bare if first else self._space_mark + bare)])
                out.append(self._line_end + ids if first else ids)
            else:
                out.append(b"")
                other.append((i, "\n" + bare if first else " " + word))
        for (i, _), ids in zip(other, self.encode_whole([text for _, text in other])):
            out[i] = ids
        return out

    def _piece_ids(self, pieces: list[str]) -> list[bytes | None]:
        """Ids of each piece with a space in front; None for pieces that are empty or touch white space."""
        known = self._ids
        if len(known) > self._remembered:
            known.clear()
        out = list(map(known.get, pieces))
        missing = [i for i, ids in enumerate(out) if ids is None]
        new = {piece: _parts(piece) for piece in (pieces[i] for i in missing) if piece and piece == piece.strip()}
        words = list({word for parts in new.values() for word, _ in parts}.difference(known))
        known.update(zip(words, self._word_ids(words)))
        for piece, parts in new.items():
            if piece not in known:
                known[piece] = b"".join([known[word] + self._marks[mark] for word, mark in parts])
        for i in missing:
            out[i] = known.get(pieces[i])
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        parts, owners = [], []
        for i, text in enumerate(pc.fill_null(texts, "").to_pylist()):
            for part in _text_parts(text):
                parts.append(part)
                owners.append(i)
        out: list[list[bytes]] = [[] for _ in range(len(texts))]
        start = size = 0
        for end, part in enumerate(parts, 1):
            size += len(part)
            if size > PART_CHARS or end == len(parts):
                later = [i > 0 and owners[i] == owners[i - 1] for i in range(start, end)]
                for owner, ids in zip(owners[start:end], self._encode_parts(parts[start:end], later)):
                    out[owner].append(ids)
                start, size = end, 0
        return [b"".join(ids) for ids in out]

    def _encode_parts(self, texts: list[str], later: list[bool]) -> list[bytes]:
        """Ids of each text; those marked ``later`` have a single space in front that is not given."""
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        starts = split.offsets.to_numpy()
        starts = starts - starts[0]
        coded = split.flatten().dictionary_encode()
        pieces, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        known = self._piece_ids(pieces)
        bare = np.array([ids is None for ids in known])
        whole = np.logical_or.reduceat(bare[codes], starts[:-1]) & (np.diff(starts) > 1)

        # A text's first piece has no space in front, so that it gets a code of its own.
        firsts = [" " * after + pieces[code] for after, code in zip(later, codes[starts[:-1]])]
        codes[starts[:-1]] = len(pieces) + np.arange(len(firsts))
        ids = [i or b"" for i in known] + self.encode_whole(firsts)
        sizes = np.array([len(i) for i in ids]) // 4
        ids_before = np.cumsum(sizes) - sizes
        ends = np.cumsum(sizes[codes])
        places = np.repeat(ids_before[codes] - ends + sizes[codes], sizes[codes])
        places += np.arange(len(places))
        found = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        bounds = np.append(0, ends)[starts] * 4
        out = [found[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i in np.flatnonzero(whole):
            out[i] = self.encode_whole([" " * later[i] + texts[i]])[0]
        return out


@lru_cache(maxsize=2)
def piece_encoder(path: str, remembered: int = REMEMBERED_PIECES, escape: bool = False) -> PieceEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    return PieceEncoder(path, remembered, escape)
