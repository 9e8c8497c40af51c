import random

import numpy as np
from pyspark.sql import functions as F

from salescope.llm import hard_negatives as hn

ROWS = "id long, label int, vector array<double>, score string, anchor int"


def vectors(count, seed):
    random.seed(seed)
    centres = [[random.gauss(0, 60) for _ in range(6)] for _ in range(8)]
    return [(i, random.randrange(4), [float(round(c + random.gauss(0, 12))) for c in random.choice(centres)])
            for i in range(count)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS).repartition(5)


def expected(rows, is_anchor, positives=5, negatives=5, least=80, most=100):
    out = set()
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(n, i) for n, i, other in scored if other != label and least * -p <= 100 * -n <= most * -p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:negatives], 1)}
    return out


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "TREE_ANCHORS", 7)
    monkeypatch.setattr(hn, "CANDIDATES", 50)
    rows = vectors(700, 1) + [(i, 1, [10.0] * 6) for i in range(800, 830)] + [(900, 2, [0.0] * 6)]
    got = hn.hard_negatives(frame(spark, rows), F.col("id") % 10 == 0)
    result = [tuple(r) for r in got.collect()]
    assert set(result) == expected(rows, lambda i: i % 10 == 0) and len(set(result)) == len(result) > 500
    monkeypatch.setattr(hn, "ANCHOR_BYTES", 2000)
    again = hn.hard_negatives(frame(spark, rows), F.col("id") % 10 == 0)
    assert sorted(map(tuple, again.collect())) == sorted(result)


def test_bounds_spare_most_scores_of_clustered_anchors():
    rows = vectors(2000, 2)
    ids, labels, matrix = (np.array(x) for x in zip(*rows))
    order, parent, distance = hn.spanning_tree(matrix[:200])
    assert sorted(order) == list(range(200)) and order[0] == parent[order[0]] == 0
    seen = {0}
    for node in order[1:]:
        assert parent[node] in seen
        seen.add(node)
    assert np.median(distance) < np.median(np.linalg.norm(matrix[:200] - matrix[0], axis=1)) / 2


def test_odd_rows_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [3.0, 4.0]), (1, 1, [3.0, 3.0]), (2, 2, [3.0, 2.0]), (3, 2, [3.0, None]), (4, 2, [nan, 1.0]),
            (5, 2, [inf, 1.0]), (6, None, [3.0, 3.0]), (7, 2, None), (None, 2, [3.0, 3.0]), (0, 1, [3.0, 4.0])]
    got = hn.hard_negatives(frame(spark, rows), F.col("id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 21, 17)]
    assert hn.hard_negatives(frame(spark, rows), F.col("id") == 99).count() == 0
    assert hn.hard_negatives(frame(spark, rows).limit(0), F.col("id") == 0).count() == 0


def test_negatives_of_a_table(spark, scratch):
    random.seed(4)
    rows = [(i, [random.gauss(0, 0.2) for _ in range(4)], random.randrange(10)) for i in range(1500)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    stored = [(i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.float32(v).astype(float)))
              for i, v, label in rows]
    got = [tuple(r) for r in hn.run_hard_negatives(spark, scratch).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(stored, lambda i: i % 100 == 0)
