import hashlib
import random
import re

from pyspark.sql import functions as F

from salescope.llm import exact_dedup, minhash
from salescope.llm.components import connected_components

DOCS = "doc_id long, text string, size int"


def docs(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], DOCS)


def test_exact_copies_ignore_white_space_and_keep_the_longest_then_smallest(spark):
    rows = [(5, "a b c"), (2, "abc"), (9, "a\tb c\n"), (3, ""), (4, None), (7, " "), (8, "abd"), (1, "long" * 5000)]
    got = {r.id: r for r in exact_dedup.duplicate_groups(docs(spark, rows), hash_all=True).collect()}
    assert len(got) == len(rows)
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        5: (9, 3, False), 2: (9, 3, False), 9: (9, 3, True), 3: (7, 3, False), 4: (7, 3, False), 7: (7, 3, True),
        8: (8, 1, True), 1: (1, 1, True)}
    assert got[5].full_hash == hashlib.sha256(b"abc").hexdigest()


def test_removing_copies_keeps_columns_repeated_ids_and_null_ids(spark):
    rows = [(1, "x y"), (2, "xy"), (2, "other"), (None, "xy"), (None, "alone"), (3, "x  y")]
    kept = exact_dedup.remove_duplicates(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "size"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "alone"), (2, "other"), (3, "x  y")]
    assert exact_dedup.remove_duplicates(docs(spark, [])).count() == 0


def test_one_of_fully_repeated_rows_stays(spark):
    rows = [(1, "a b")] * 3 + [(1, "ab"), (2, "ab"), (1, "other"), (4, "c"), (4, "c"),
                                 (None, "d"), (None, "d"), (5, None), (5, "")]
    kept = exact_dedup.remove_duplicates(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "size"]
    assert sorted((r.doc_id or 0, r.text or "", r.size) for r in kept.collect()) == [
        (0, "d", 1), (1, "a b", 1), (1, "other", 1), (4, "c", 1), (5, "", 1)]


def test_components_of_a_chain_a_star_and_random_links(spark):
    random.seed(3)
    links = [(i, i + 1) for i in range(1000, 1040)] + [(2000, i) for i in range(2001, 2050)] + [
        (random.randrange(200), random.randrange(200)) for _ in range(120)]
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got.get(n, n) == root(n) for n in parent)


def shingles(text, size):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.split("[ \t-\r]+", text or "") if w]
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_near_copies_match_brute_force(spark):
    random.seed(8)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        base = random.choices(words, k=random.choice([3, 60, 200]))
        for _ in range(random.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(random.randrange(8)):
                copy[random.randrange(len(copy))] = random.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(1001, None), (1002, ""), (1003, "one"), (1004, "ONE "), (1005, "v " * 30_000), (None, rows[0][1])]
    sets = {i: shingles(t, 3) for i, t in rows if i is not None}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    low = min(component[a], component[b])
                    changed |= component[a] != low or component[b] != low
                    component[a] = component[b] = low
    got = minhash.near_duplicates(docs(spark, rows), 3, 85).collect()
    assert len(got) == len(rows)
    assert {r.id: (r.n_shingles, r.component_id) for r in got if r.id is not None} == {
        i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(sets) - 10


def test_tables_of_ids_are_joined_without_passing_through_the_driver(spark):
    groups = minhash.near_duplicates(docs(spark, [(1, "a b c d e f"), (2, "a b c d e f"), (3, "g")]))
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_copies_of_nothing(spark):
    assert minhash.near_duplicates(docs(spark, [])).count() == 0
    assert minhash.remove_near_duplicates(docs(spark, [(1, None)])).select(F.col("doc_id")).collect() == [(1,)]
