import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salescope.llm import encoding, packing, token_store
from salescope.llm.encoding import PieceEncoder
from salescope.session import work_dir

ODD = ["", " ", "  a  b ", " a", "a ", "a \n b\nc.", "a\nb. c.\n\nd e\n.f g\n. h\n\t i.\nJ K\xa0\nl", "it's 's  's a.. ,. .",
       "é ́x \xc9t\xe9. stra\xdfe\n\xc0 la", "<|endoftext|> a<|endoftext|>", "\x1c a\x1d b \x85 c", "x\xb2. ΣΣ 12a b3."]


def plain_ids(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    random.seed(2)
    texts = ODD + ["".join(random.choices(["ab", "C", "\xe9", " ", " ", "\n", ".", ",", "'", "s", "7", "\t"], k=40)) for _ in range(500)]
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for _ in range(2):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))]
        assert got == plain_ids(name, texts)


def test_long_texts_and_escaped_special_tokens(monkeypatch):
    monkeypatch.setattr(encoding, "PART_CHARS", 30)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["some words. and  more\n" * 50, "x" * 200, "one two " * 90 + "<|endoftext|> a b", ""]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in PieceEncoder(path, remembered=5).encode(pa.array(texts))]
    assert got == plain_ids("byte_bpe_50k.json", texts)
    escaped = np.frombuffer(PieceEncoder(path, escape=True).encode(pa.array(["a <|endoftext|> b"]))[0], "<u4")
    assert len(escaped) > 3 and 0 not in escaped


def test_levels_round_trip_and_give_single_ids():
    random.seed(4)
    ids = np.array([random.choice([3, 255, 256, 49_000, 2**20, 2**32 - 1]) for _ in range(3000)], np.uint32)
    levels = token_store.to_levels(ids)
    assert (token_store.from_levels(levels) == ids).all()
    assert [token_store.id_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_store_keeps_order_and_finds_single_tokens(spark):
    rows = [(9, "last one"), (1, None), (4, "word " * 20_000), *[(10 + i, t) for i, t in enumerate(ODD)]]
    path = work_dir(spark, "store_test")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, tokenizer)
    ordered = sorted(rows)
    expected = [ids + [1] for ids in plain_ids("word_bpe_49k.json", [t or "" for _, t in ordered])]
    got = {r.doc_id: r for r in token_store.read_tokens(spark, path).collect()}
    start = 0
    for (doc_id, _), ids in zip(ordered, expected):
        assert got[doc_id].start == start and np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)
    flat = [i for ids in expected for i in ids]
    assert [token_store.token_at(spark, path, p) for p in (0, 5, start - 1)] == [flat[0], flat[5], flat[-1]]


def test_packed_pieces_rebuild_every_document(spark):
    random.seed(6)
    rows = [(i, "some text " * random.randrange(1500)) for i in range(60)] + [(60, None), (61, ""), (7, "again")]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), tokenizer).collect()
    expected = Counter(zlib.crc32(np.array(ids + [0], "<u4")) for ids in plain_ids("byte_bpe_50k.json", [t or "" for _, t in rows]))
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, bytes(p.ids)))
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    assert Counter(zlib.crc32(b"".join(ids for _, ids in sorted(d))) for d in documents.values()) == expected
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 1024
    assert sum(sum(n for _, n in parts) < 1024 for parts in sequences.values()) <= 2
