import hashlib
import math
import random
import re
from zlib import crc32

from pyspark.sql import functions as F

from salescope.llm import resampling

DOCS = "doc_id long, text string, id int, score string"


def features(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(feature):
    return crc32(feature.encode()) % 10_000


def expected(rows, target, percent=5, least_words=20):
    corpus = [(i, *features(t)) for i, t in rows]
    source, wanted = [0] * 10_000, [0] * 10_000
    for _, _, found in corpus:
        for f in found:
            source[bucket(f)] += 1
    for text in target:
        for f in features(text)[1]:
            wanted[bucket(f)] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(source) + 10_000) / ((s + 1) * (sum(wanted) + 10_000))))
             for s, t in zip(source, wanted)]
    out = {}
    for i, n_words, found in corpus:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[bucket(f)] for f in found)
        out[i] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2**32))), None]
    able = sorted((i for i in out if out[i][0] >= least_words), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(able[:len(able) * percent // 100], 1):
        out[i][4] = rank
    return {i: tuple(v) for i, v in out.items()}


def texts(count, seed):
    random.seed(seed)
    words = ["Ünter", "x1", "OF", "naïve", "漢字", "z" * 150, "q" * 64] + [f"w{i}" for i in range(300)]
    return [random.choice([" ", ", ", "--"]).join(random.choices(words, k=random.choice([3, 19, 20, 60])))
            for _ in range(count)]


def frame(spark, rows, parts=7):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS).repartition(parts)


def test_draw_matches_brute_force(spark):
    rows = list(enumerate(texts(300, 5)))
    rows += [(900, None), (901, ""), (902, "..."), (903, rows[3][1]), (904, "long words " * 40_000), (905, "y" * 3000)]
    target = texts(20, 6) + [None, ""]
    got = resampling.resampled(frame(spark, rows), frame(spark, list(enumerate(target))), percent=30)
    assert {r.id: tuple(r)[1:] for r in got.collect()} == expected(rows, target, percent=30)


def test_cutoff_is_exact_over_many_rounds_and_ties(spark):
    random.seed(9)
    keys = [(random.choice([5, 5, 5, random.randrange(-50, 50)]), i // 2) for i in range(3000)]
    frame_ = spark.createDataFrame(keys, "score long, id long").repartition(13)
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    for count in (1, 1500, 2999, 3000):
        assert resampling.cutoff(frame_, count, last_keys=10) == ordered[count - 1]
    assert resampling.cutoff(frame_, 0) is None and resampling.cutoff(frame_, 3001) is None


def test_rows_without_id_and_repeated_rows(spark):
    same = (1, "a b c " * 10)
    rows = [(None, "word " * 30), (None, None), same, same, same, (2, "d e " * 20)]
    got = resampling.resampled(frame(spark, rows), frame(spark, []), percent=50)
    assert got.count() == len(rows)
    assert got.where("id IS NULL AND (score IS NOT NULL OR rank IS NOT NULL)").isEmpty()
    assert sorted(r["rank"] for r in got.where("rank IS NOT NULL").collect()) == [1, 2]


def test_nothing_to_draw(spark):
    assert resampling.resampled(frame(spark, []), frame(spark, [])).count() == 0
    few = resampling.resampled(frame(spark, [(1, "two words")]), frame(spark, []))
    assert few.select("n_features", F.col("rank")).collect() == [(3, None)]


def test_draw_from_tables(spark, scratch):
    rows, target = list(enumerate(texts(400, 7))), texts(15, 8)
    frame(spark, rows).withColumnRenamed("id", "n").write.parquet(f"{scratch}/documents.parquet")
    frame(spark, list(enumerate(target))).write.parquet(f"{scratch}/benchmark.parquet")
    got = resampling.run_resampling(spark, scratch)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {i: v[1:] for i, v in expected(rows, target).items()}
