import hashlib
import random
import re

import numpy as np
import pytest

from salescope.llm import phrase_index

DOCS = "doc_id long, text string, segment int, item_id string"


def words(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def stretches(doc, phrase, slop):
    """First and last places of the shortest stretches of the document with the phrase's words in order."""
    for start in range(len(doc)):
        at, matched = start, 0
        while at < len(doc) and matched < len(phrase) and (at > start or doc[at] == phrase[0]):
            matched += doc[at] == phrase[matched]
            at += 1
        if matched == len(phrase):
            end, back = at - 1, len(phrase)
            while back:
                at -= 1
                back -= doc[at] == phrase[back - 1]
            if end - at < len(phrase) + slop:
                yield at, end


def expected(docs, items, size, slop):
    out = {}
    for doc_id, text in docs:
        doc, hits, met = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            for i in range(max(len(item) - size + 1, 1) if item else 0):
                for start, end in stretches(doc, item[i:i + size], slop):
                    hits.update(range(start, end + 1))
                    met.add(str(item_id))
        out[doc_id] = (len(doc), len(hits), sorted(met), bool(hits))
    return out


def corpus(seed):
    random.seed(seed)
    vocabulary = ["The", "naïve", "漢字", "x1"] + [f"w{i}" for i in range(40)]
    items = [(i, " ".join(random.choices(vocabulary, k=random.choice([2, 4, 6, 25])))) for i in range(30)]
    docs = []
    for i in range(120):
        text = random.choices(vocabulary, k=random.randrange(60))
        for _ in range(random.randrange(3)):
            copied = random.choice(items)[1].upper().split()[random.randrange(3):]
            if random.random() < 0.5:
                copied.insert(random.randrange(len(copied) + 1), "between")
            at = random.randrange(len(text) + 1)
            text[at:at] = copied
        docs.append((i, random.choice([" ", "\n- "]).join(text)))
    docs += [(500, None), (501, ""), (502, "?!"), (503, items[5][1]), (504, "w1 w2 " * 9_000)]
    return docs, items + [(700, None), (701, "..."), (702, "w1"), (703, docs[0][1])]


def frames(spark, docs, items):
    return (spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(5),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("slop", [0, 2])
def test_passages_match_brute_force(spark, slop, monkeypatch):
    monkeypatch.setattr(phrase_index, "PLACES", 50)
    docs, items = corpus(slop)
    short = [d for d in docs if d[0] != 504]
    got = phrase_index.contamination(*frames(spark, docs, items), window=5, slop=slop).collect()
    assert len(got) == len(docs)
    assert {r.id: tuple(r)[1:] for r in got if r.id != 504} == expected(short, items, 5, slop)
    long_one = next(r for r in got if r.id == 504)
    assert long_one.n_words == 18_000 and "702" in long_one["items"]


def test_blocks_of_items_find_the_same(spark):
    docs, items = frames(spark, *corpus(3))
    index = phrase_index.build_index(docs)
    whole, parts = (phrase_index.find_passages(index, items, 5, item_words=n).orderBy("segment", "place", "item_id")
                    .collect() for n in (10**6, 40))
    assert whole == parts and len(whole) > 20


def test_repeated_rows_null_ids_and_empty_tables(spark):
    same = (1, "one two three four")
    docs, items = frames(spark, [same, same, (None, "two three")], [(7, "two three"), (7, "two three"), (None, "four")])
    got = sorted(phrase_index.contamination(docs, items).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 4, 3, ["7"], True)] * 2 + [(None, 2, 2, ["7"], True)]
    none = docs.limit(0)
    assert phrase_index.contamination(none, items).count() == 0
    assert [r.n_hit for r in phrase_index.contamination(docs, items.limit(0)).collect()] == [0, 0, 0]


def test_segment_without_words():
    segment = phrase_index.Segment(np.array([0, 0]), b"", b"", b"")
    assert list(segment.find(np.array([5], np.uint64), np.array([0]), 1)) == []


def test_contamination_of_tables(spark, scratch):
    docs, items = corpus(5)
    docs = [d for d in docs if d[0] != 504] + [(600, f"before {items[3][1]} " * 3), (601, max((i[1] or "" for i in items), key=len))]
    for name, df in zip(("documents", "benchmark"), frames(spark, docs, items)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    got = phrase_index.run_decontamination(spark, scratch)
    assert got.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == {
        i: (n, hit, len(met), hashlib.sha256(",".join(met).encode()).hexdigest(), any_)
        for i, (n, hit, met, any_) in expected(docs, items, 10, 0).items()}
