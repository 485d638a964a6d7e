"""Centroids, mixtures and ranked search against brute force, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stridelake.llm import centroids, mixing, search

DOCS = "doc_id long, text string, source string, size string"


def brute_clusters(rows, count, rounds):
    x = {i: [math.floor(256 * float(e)) for e in v] for i, v in rows}
    order = sorted(x, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:count]
    centres = [x[i] for i in order]
    apart = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (apart(v, centres[c]), c))
    for _ in range(rounds):
        own = {i: nearest(v) for i, v in x.items()}
        for c in range(len(centres)):
            if members := [x[i] for i in x if own[i] == c]:
                centres[c] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (c := nearest(v), apart(v, centres[c]), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for i, v in x.items()}


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(c, 0.3, size=(60, 8)) for c in rng.normal(size=(6, 8))])
    x[10:20], x[300:305] = x[5], 0
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [1.0] * 7, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8]
    df = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>").repartition(5)
    for rounds in (1, 7):
        want = brute_clusters(rows, 9, rounds)
        got = centroids.cluster_vectors(df, centroids=9, rounds=rounds, width=8).collect()
        assert {row.vec_id: (row.cluster, row.distance, row.centroid_sha256) for row in got} == want
        assert {row.inertia for row in got} == {sum(distance for _, distance, _ in want.values())}
    assert centroids.cluster_vectors(df.limit(0), width=8).count() == 0
    few = centroids.cluster_vectors(spark.createDataFrame([(None, [1.0] * 8), (3, [1.0] * 8)], df.schema), width=8)
    assert sorted((row.vec_id or 0, row.cluster, row.inertia) for row in few.collect()) == [(0, 0, 0), (3, 0, 0)]


def test_bounds_spare_comparisons():
    history = np.array([[[0, 0], [100, 0]], [[3, 0], [100, 4]], [[0, 1], [100, 1]]])
    doubt = centroids.in_doubt(history, np.array([0, 0]), np.array([0, 0]), np.array([10.0, 50.0]), np.array([90.0, 51.0]))
    assert doubt.tolist() == [False, True]


def make_docs(spark, count=400):
    rng = random.Random(4)
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 3, 20, 200])), rng.choice(["a", "b", "b", "b", "b", "ü", None]), "x") for i in range(count)]
    return spark.createDataFrame([*rows, (9000, None, "a", None), (9001, "only one here", "tiny", None)], DOCS).repartition(4)


def water_level(sizes, weights, most):
    """Share out by weight again and again until no source is above its limit."""
    target, open_, rest = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while rest > 1e-9 and open_:
        unit = rest / sum(weights[s] for s in open_)
        target = {s: target[s] + unit * weights[s] * (s in open_) for s in sizes}
        rest = sum(max(0.0, target[s] - most * sizes[s]) for s in sizes)
        target = {s: min(target[s], most * sizes[s]) for s in sizes}
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
    return target


def test_mixture_meets_its_targets(spark):
    docs = make_docs(spark)
    placed = mixing.place(docs, block_words=500, shard_words=2000).select("doc.*", F.col("size").alias("words"), "target", "source_size", "taken", "shards")
    got = [row.asDict() for row in placed.toDF("doc_id", "text", "source", "extra", "words", "target", "source_size", "taken", "shards").collect()]
    assert len(got) == docs.count() and all(row["words"] == len((row["text"] or "").split()) for row in got)
    sizes = Counter()
    for row in got:
        sizes[row["source"]] += row["words"]
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = water_level(sizes, {s: 1 + i % 3 for i, s in enumerate(order)}, 3)
    for source in order:
        own = [row for row in got if row["source"] == source]
        assert math.isclose(own[0]["target"], want[source], rel_tol=1e-9) and own[0]["source_size"] == sizes[source]
        assert abs(sum(row["taken"] for row in own) - want[source]) <= 100  # half of the longest document
    assert all(row["taken"] == row["words"] * len(row["shards"]) and len(row["shards"]) <= 3 for row in got)
    again = mixing.place(docs.repartition(7), block_words=500, shard_words=2000).select("doc.doc_id", "shards").collect()
    assert {row.doc_id: row.shards for row in again} == {row["doc_id"]: row["shards"] for row in got}


def test_shards_hold_the_mixture(spark):
    docs = make_docs(spark, 3000).withColumn("n", F.size(F.split("text", " ")))
    placed = mixing.place(docs, block_words=500, shard_words=20_000)
    shards = mixing.mixture(placed)
    total = placed.agg(F.sum("taken")).first()[0]
    rows = shards.groupBy("shard").pivot("source", ["a", "b", "ü"]).agg(F.sum("n")).collect()
    assert len(rows) == total // 20_000 + 1 and shards.columns == ["shard", *docs.columns]
    whole = np.array([[row["a"], row["b"], row["ü"]] for row in rows], float)
    assert (np.abs(whole / whole.sum(axis=1)[:, None] - whole.sum(axis=0) / whole.sum()) < 0.25).all()


def test_splitting_keeps_every_quota(spark):
    quotas = [0, 1, 7, 5000, 40]
    got = mixing.split_among_shards(spark.createDataFrame([(quotas,)], "quotas array<long>"), 13, seed=3).collect()
    table = np.zeros((13, 5), int)
    for row in got:
        table[row.shard, row.source_no] = row.blocks
    assert table.sum(axis=0).tolist() == quotas and (table >= 0).all()
    assert np.ptp(table.sum(axis=1)) <= 4


def test_draws_follow_the_distribution(spark):
    draws = spark.range(20_000).select(mixing.hypergeometric(F.lit(50), F.lit(20), F.lit(10), (F.col("id") + 0.5) / 20_000).alias("k"))
    got = dict(draws.groupBy("k").count().collect())
    for k in range(11):
        assert abs(got.get(k, 0) / 20_000 - math.comb(20, k) * math.comb(30, 10 - k) / math.comb(50, 10)) < 1e-3


def test_empty_mixture(spark):
    assert mixing.place(spark.createDataFrame([], DOCS)).count() == 0
    nothing = mixing.place(spark.createDataFrame([(1, None, "a", None), (None, "", None, None)], DOCS)).collect()
    assert [(row["size"], row.target, row.taken) for row in nothing] == [(0, 0.0, 0)] * 2


def brute_search(docs, items, top):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding, results = Counter(t for _, c in counts for t in c), []
    for item_id, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in set(terms(text))}
        score = lambda c: sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * n_docs // n_terms))) for t, w in weight.items() if c[t])
        found = sorted((-s, i is None, i or 0) for i, c in counts if (s := score(c)) > 0)[:top]
        results += [(item_id, rank + 1, None if missing else i, -s) for rank, (s, missing, i) in enumerate(found)]
    return sorted(results, key=str)


def test_search_matches_scoring_everything(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aBcdé1", k=rng.randint(1, 4))) for _ in range(400)]
    texts = ["", None, "...", "a-a_A a", "x " * 30_000] + [" ".join(words[int(400 * rng.random() ** 3)] for _ in range(rng.randint(0, 60))) for _ in range(900)]
    docs = [*enumerate(texts), (None, texts[20]), (20, texts[20]), (7, texts[20])]
    items = [(i, " ".join(words[int(400 * rng.random() ** 2)] for _ in range(rng.randint(0, 25)))) for i in range(30)] + [(50, None), (1, texts[20]), (None, "a, b")]
    table = spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id long, text string, score string").repartition(6)
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = brute_search(docs, items, 10)
    assert sorted(map(tuple, search.search(table, asked).collect()), key=str) == want
    assert sorted(map(tuple, search.search(table, asked, items_at_once=9).collect()), key=str) == want
    assert search.search(table.limit(0), asked).count() == search.search(table, asked.limit(0)).count() == 0
