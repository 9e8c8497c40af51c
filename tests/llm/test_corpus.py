import zlib

import numpy as np
from pyspark.sql import functions as F

from salescope.llm import mixing, quality, secrets, sharding, toxicity, vector_join
from salescope.session import work_dir


def test_shards_hold_every_record_once_without_gaps(spark):
    rows = [(i, "t" * (i % 50)) for i in range(500)] + [(None, "x"), (3, None), (3, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, slot int")
    got = sharding.write_shards(docs, work_dir(spark, "shards_test"), 4, bucket_bytes=2000).collect()
    assert sorted(map(str, [(r.record.doc_id, r.record.text) for r in got])) == sorted(map(str, rows))
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 50
    order = [r.record.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.record.doc_id is not None]
    assert order != sorted(order)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(2000)
    moved = ids.select(sharding.shard_of(F.col("id"), 8).alias("old"), sharding.shard_of(F.col("id"), 9).alias("new"))
    assert moved.where("old != new AND new != 8").isEmpty() and moved.where("new = 8").count() > 100


def test_budget_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 100)], "domain string, lang string, tokens long")
    got = {r.lang: r.budget for r in mixing.leaf_budgets(leaves, ["domain", "lang"], 200, {}, 1).collect()}
    assert got == {"x": 10.0, "y": 90.0, "z": 100.0}
    got = {r.lang: r.budget for r in mixing.leaf_budgets(leaves, ["domain", "lang"], 400, {("b",): 3.0}, 1).collect()}
    assert got == {"x": 10.0, "y": 290.0, "z": 100.0}


def test_mix_meets_budgets_with_whole_epochs_first(spark):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit("abcd"), 10).alias("text"),
                                   F.when(F.col("id") < 100, "s").when(F.col("id") < 590, "l").alias("source"))
    got = mixing.mix(docs, {"source": F.col("source")}, {("s",): 2.0, ("l",): 2.0, ("",): 0.01}, budget=5000)
    count = {(r.source, r.epoch): r["count"] for r in got.groupBy("source", "epoch").count().collect()}
    assert count[("s", 0)] == count[("s", 1)] == 100 and 45 <= count[("s", 2)] <= 50
    assert 245 <= count[("l", 0)] <= 250 and ("l", 1) not in count
    assert mixing.mix(docs.where("false"), {"source": F.col("source")}, {}).count() == 0


def test_secret_spans(spark):
    # All credentials below are made up for this test.
    texts = ['PassWord = "abcdefghijkl" end', "token: short", "AKIA1234567890ABCD AKIA12", "x 0123456789abcdef y",
             "key qX7vR2mK9pL4wZ8tB3nH6 end", "a-very-long-word-joined-by-signs only", None, "",
             "ſecret=abcdefghijklmnop", "secret=token : abcdefghijklmnop"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert got == {0: [("assign", 0, 24)], 1: [], 2: [("access", 0, 18)], 3: [("hex", 2, 18)], 4: [("entropy", 4, 25)],
                   5: [], 6: [], 7: [], 8: [], 9: []}


def test_keys_in_the_form_of_paths_or_words_are_secrets():
    # All keys below are made up for this test.
    for key in ["uV3kTq9/Zr7bXw2LmPf8sHd/Jc5nGyQ1aKe6RtWx", "/Hq7Lw2Zt/9bNfKx4RmVc8/PjYs3Gd", "qWzKfXpLvTjRmHgBnYcD",
                "xKqZ_vTjWpLfRmHg-bNcYdGs"]:
        assert secrets.secret_spans(f"aws_secret_access_key = {key} end") == [(24, 3, 24 + len(key))]
    path = "src/main/resources/templates/"
    (start, kind, end), = secrets.secret_spans(path + "uV3kTq9Zr7bXw2LmPf8sHd")
    assert kind == 3 and start > 15 and end == len(path) + 22
    for words in [path + "customer_invoice2", "/home/user/projects/website/images2024/header", "Geschwindigkeitsbegrenzung",
                  "AbstractSingletonProxyFactoryBean", "one_long-name/joined+by=many_signs",
                  "=" * 30, "=" * 30 + "1"]:
        assert secrets.secret_spans(words) == []


def test_keys_beside_names_are_held_to_the_bits_of_their_own_characters():
    # All keys, ids and numbers below are made up for this test.
    key = "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B"
    for name in ["sig=", "0x", "request_signature_", "/v1/"]:
        (start, kind, end), = secrets.secret_spans(name + key)
        assert kind == 3 and start <= len(name) and end == len(name) + len(key)
    assert secrets.secret_spans("id=qzjwmkvxhtpqrzgdlwcb") != []
    for public in ["id=3B47C31E-DB14-4FC9-8C95-61DD5E642FDF", "order-id-839201748392017465",
                   "id=4929-1038-5567-2843-9016"]:
        assert all(kind != 3 for _, kind, _ in secrets.secret_spans(public))


def test_placeholders_let_off_their_own_part_only():
    # All keys below are made up for this test.
    key = "qX7vR2mK9pL4wZ8tB3nH6"
    for text in [f"example_api={key}", f"/samples/v1/{key}", f"{key}-placeholder"]:
        assert any(kind == 3 and text[start:end].find(key) >= 0 for start, kind, end in secrets.secret_spans(text))
    assert secrets.secret_spans("qX7vR2mKexample9pL4wZ8tB3nH6") == secrets.secret_spans("x" * 40) == []


def test_entropy_spans_keep_clear_of_known_ones():
    # All keys below are made up for this test.
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("0123456789abcdefXYZ/+"), 24)) + "0123456789abcdef" * int(random.integers(2))
             for _ in range(300)]
    text = "token=" + " ".join(words)
    spans = secrets.secret_spans(text)
    known = [(a, b) for a, kind, b in spans if kind < 3]
    free = [(m.start() + a, m.start() + b) for m in secrets.CANDIDATE.finditer(text) for a, b in secrets.random_parts(m.group())]
    expected = [(a, b) for a, b in free if not any(c < b and a < d for c, d in known)]
    assert [(a, b) for a, kind, b in spans if kind == 3] == expected and known and expected


def test_vector_links_match_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 16))
    vectors = [(centres[i % 12] + random.normal(size=16) * 0.12 * (i % 4)).tolist() for i in range(300)]
    vectors += [vectors[5]] * 3 + [[v * 3 for v in vectors[6]]]
    rows = list(enumerate(vectors)) + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15)]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    component = np.arange(len(vectors))
    for _ in range(len(vectors)):
        component = np.where(linked, component, len(vectors)).min(1)
    got = {r.id: (r.n_links, r.component_id) for r in vector_join.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (int(linked[i].sum()) - 1, component[i]) for i in range(len(vectors))} | {i: (0, i) for i in range(900, 904)}


def test_vectors_are_not_written_once_for_each_comparison(spark):
    random = np.random.default_rng(2)
    rows = [(i, 1, random.normal(size=8).tolist()) for i in range(200)]
    vectors = spark.createDataFrame(rows, "id long, copies long, embedding array<double>")
    blocks = vector_join._blocks(vectors, np.eye(8), 0.3).withColumn("block", F.col("part"))
    plan = vector_join._close_blocks(blocks, 0.3)._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" in plan and "Join" not in plan


def held_out(scores, labels, column, folds, fold):
    rows = scores.join(labels, "doc_id").where(F.col("held_out")).select("doc_id", "predicted", column).collect()
    assert rows and all(zlib.crc32(str(r.doc_id).encode()) % folds == fold for r in rows)
    return sum(r.predicted == r[column] for r in rows) / len(rows)


def test_classifiers_on_held_out_labels(spark):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    assert held_out(quality.run_quality(spark, data), labels, "quality", 3, 1) >= 0.95
    assert held_out(toxicity.run_toxicity(spark, data).drop("toxic"), labels, "toxic", 4, 2) >= 0.88


def test_toxicity_is_learnt_from_every_labelled_document(spark):
    random = np.random.default_rng(4)
    rows = []
    for i in range(4000):
        words = [f"w{n}" for n in random.integers(0, 300, 30)]
        if i % 4 == 0:  # words made up for the test, most of which no small sample holds
            words[i % 30] = f"{chr(97 + i // 4 % 20) * 4}bad"
        rows.append((i, " ".join(words), "en", int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model, _ = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), docs_per_label=12)
    scores = toxicity.score_toxicity(docs, model).join(docs, "doc_id").orderBy("score").collect()
    above = np.cumsum([1 - r.toxic for r in scores])[[r.toxic == 1 for r in scores]]
    assert above.mean() / 3000 >= 0.8  # clean documents that a toxic one outranks


def test_classifiers_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()} <= {0.8}
    model, thresholds = toxicity.fit_toxicity(docs, labels)
    assert thresholds == {} and all(0 <= r.score < 0.3 for r in toxicity.score_toxicity(docs, model).collect())
