import math

import numpy as np
from pyspark.sql import functions as F

from ratepress.llm import cross_polytope


def brute(rows, k=10):
    known = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            v = np.array(v, np.float32).astype(float)
            if i not in known or v.tobytes() < known[i].tobytes():
                known[i] = v
    out = {}
    for q in known:
        if q % 100 == 0:
            near = sorted((float(np.sqrt(((known[i] - known[q]) ** 2).sum())), i) for i in known
                          if i != q and len(known[i]) == len(known[q]))
            out[q] = near[:k]
    return out


def search(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in cross_polytope.nearest_neighbours(df, F.col("vec_id") % 100 == 0, **options).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(got[r["query_id"]])
    return got


def test_recall_and_order(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 64)) + 1.2 * rng.normal(size=(10, 64))[rng.integers(0, 10, 3000)]
    rows = [(i, v.tolist()) for i, v in enumerate(x / np.linalg.norm(x, axis=1, keepdims=True))]
    want, got = brute(rows), search(spark, rows)
    assert set(got) == set(want)
    hits = [len(set(want[q]) & set(got[q])) / 10 for q in want]
    assert np.mean(hits) > 0.93 and all(got[q] == sorted(got[q]) for q in got)


def test_all_probes_give_the_exact_answer_on_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(400)]  # many ties and copies
    rows += [(1000 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(300)]
    rows += [(5, [9.0, 9.0, 9.0, 9.0]), (None, [1.0] * 4), (2000, None), (2100, [0.0] * 4), (2200, [float("nan")] * 4),
             (2300, [1.0, None, 1.0, 1.0]), (2400, [float("inf")] * 4), (2500, [1.0, 2.0]), (7, [3.0, 1.0]), (2600, [])]
    assert search(spark, rows, tables=2, probes=8) == {q: n for q, n in brute(rows).items() if n}


def test_few_vectors_and_outliers_find_enough(spark):
    rng = np.random.default_rng(6)
    few = [(i * 100, v.tolist()) for i, v in enumerate(rng.normal(size=(12, 64)))]
    assert {q: len(n) for q, n in search(spark, few).items()} == dict.fromkeys(range(0, 1200, 100), 10)
    centre = rng.normal(size=64)
    x = centre + 0.01 * rng.normal(size=(3000, 64))
    x[::300] = rng.normal(size=(10, 64))
    x[0] = -centre
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    want, got = brute(rows), search(spark, rows)
    assert {q: len(n) for q, n in got.items()} == dict.fromkeys(want, 10)
    assert [i for _, i in got[0]] == [i for _, i in want[0]]


def test_empty_table(spark):
    assert search(spark, []) == {}
