import hashlib
import math

import numpy as np

from ratepress.llm import subvector_clusters as sc


def brute(rows, k, rounds, dims, seed):
    """Plain k-means in Python's whole numbers: (vec_id, cluster, distance, ...) of each vector."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if i is not None and v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in start]

    def assign():
        out = []
        for i, v in kept:
            near = [(sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)]
            out.append((i, v, min(near)))
        return out

    for _ in range(rounds):
        members = {}
        for _, v, (_, n) in assign():
            members.setdefault(n, []).append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c
                     for n, c in enumerate(centroids)]
    found = assign()
    total = sum(d for _, _, (d, _) in found)
    return sorted((i, n, d, sum(e for _, _, (e, m) in found if m == n), total,
                   hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, _, (d, n) in found)


def cluster(spark, rows, k, rounds, dims, seed=2):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    return sorted(tuple(r) for r in sc.cluster_vectors(df, k, rounds, dims, seed=seed).collect())


def test_equals_plain_k_means(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16)).astype(np.float32)
    x[100:200] = x[7]  # a large group of copies
    rows = [(int(i) - 40, v.tolist()) for i, v in enumerate(x)]
    assert cluster(spark, rows, 12, 5, 16) == brute(rows, 12, 5, 16, 2)


def test_ties_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(-2, 3, 4) / 256).tolist()) for i in range(200)]
    rows += [(3, [0.0] * 4), (None, [0.0] * 4), (500, None), (501, [1.0] * 3), (502, [1.0, None, 1.0, 1.0]), (503, []),
             (504, [float("nan")] * 4), (505, [float("inf")] * 4)]
    assert cluster(spark, rows, 9, 3, 4) == brute(rows, 9, 3, 4, 2)
    assert cluster(spark, [(1, [1e30] * 4)], 9, 3, 4) == []  # too large for whole numbers of 64 bits
    assert cluster(spark, [], 9, 3, 4) == []
    assert len(cluster(spark, rows[:5], 40, 2, 4)) == 5  # fewer vectors than centroids


def test_blocks_lose_nothing_and_widen_for_copies():
    rng = np.random.default_rng(5)
    for x in (rng.integers(-9, 9, (1000, 12)), np.repeat(rng.integers(-9999, 9999, (20, 12)), 50, 0)):
        blocks = sc.encode_blocks(x)
        assert (np.hstack([words[codes] for words, codes in blocks]) == x).all()
        many = len(blocks)
    assert many == 1
