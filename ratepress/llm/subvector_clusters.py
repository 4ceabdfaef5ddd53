"""Exact k-means over whole numbers, with distances looked up by subvector.

Vectors are kept in chunks.  Within a chunk, dimensions are cut into blocks and
each block is dictionary-encoded: its distinct subvectors are listed once, and a
vector holds only their codes.  A block is as wide as it can be while few
subvectors are distinct, so copies and coarse values make wide blocks.  Nothing
is lost, as the codes give the vectors back.

A round works out the distance of each listed subvector from each centroid once,
and adds up those of a vector's codes.  All sums are of whole numbers and exact,
so no result depends on how rows are dealt out.  A chunk sends one row for each
cluster, however many of its vectors are there.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.llm.common import read_table, stage

CHUNK = 8192  # vectors in a chunk
SHARED = 8  # a block wider than one dimension has at most one distinct subvector for so many vectors
LARGEST = 1 << 27  # components below it keep the squared distances of 64 dimensions within 64 bits

ENCODED = pa.schema([("ids", pa.list_(pa.int64())), ("widths", pa.list_(pa.int32())), ("words", pa.list_(pa.binary())),
                     ("codes", pa.list_(pa.binary()))])


def encode_blocks(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Cut the columns of a matrix into blocks: (distinct subvectors, code of each row)."""
    rows = np.ascontiguousarray(x)
    if x.shape[1] == 1:
        words, codes = np.unique(rows[:, 0], return_inverse=True)
        return [(words[:, None], codes.astype(np.int32))]
    whole = rows.view([("", rows.dtype)] * x.shape[1]).ravel()
    # A sample that has too many distinct rows tells that all rows have, too.
    if len(set(whole[:2 * len(x) // SHARED + 2].tolist())) * SHARED <= len(x):
        words, codes = np.unique(whole, return_inverse=True)
        if len(words) * SHARED <= len(x):
            return [(words.view(rows.dtype).reshape(len(words), -1), codes.astype(np.int32))]
    half = x.shape[1] // 2
    return encode_blocks(x[:, :half]) + encode_blocks(x[:, half:])


def _encode(dims: int, scale: int):
    def packed(ids, x):
        blocks = encode_blocks(x)
        return pa.RecordBatch.from_pylist([{
            "ids": ids, "widths": [w.shape[1] for w, _ in blocks], "words": [w.tobytes() for w, _ in blocks],
            "codes": [c.tobytes() for _, c in blocks]}], ENCODED)

    def run(batches):
        ids, held = [], []
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
            ids += batch.column(0).to_pylist()
            held.append(np.floor(scale * values).astype(np.int64))
            if len(ids) >= CHUNK:
                yield packed(ids, np.concatenate(held))
                ids, held = [], []
        if ids:
            yield packed(ids, np.concatenate(held))
    return run


def _blocks(chunk: dict) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.frombuffer(w, np.int64).reshape(-1, n), np.frombuffer(c, np.int32))
            for n, w, c in zip(chunk["widths"], chunk["words"], chunk["codes"])]


def nearest(blocks, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equally near ones) and squared distance from it."""
    total, at = 0, 0
    for words, codes in blocks:
        part = centroids[:, at:at + words.shape[1]]
        table = sum((words[:, i, None] - part[:, i]) ** 2 for i in range(words.shape[1]))
        total = total + table[codes]
        at += words.shape[1]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(cluster)), cluster]


def _sums(centroids: np.ndarray):
    """For each chunk and cluster: (cluster, vectors, sum of each component)."""
    def run(batches):
        k = len(centroids)
        for batch in batches:
            for i in range(batch.num_rows):
                blocks = _blocks(batch.slice(i, 1).to_pylist()[0])
                cluster, _ = nearest(blocks, centroids)
                sums = [np.bincount(cluster * len(words) + codes, minlength=k * len(words)).reshape(k, -1) @ words
                        for words, codes in blocks]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(k), pa.int32()), pa.array(np.bincount(cluster, minlength=k)),
                     pa.array(np.hstack(sums).tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = batch.slice(i, 1).to_pylist()[0]
                cluster, distance = nearest(_blocks(chunk), centroids)
                yield pa.RecordBatch.from_arrays([pa.array(chunk["ids"], pa.int64()), pa.array(cluster.astype(np.int32)),
                                                  pa.array(distance)], ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, dims: int, scale: int = 256, seed: int = 0) -> DataFrame:
    """Cluster vectors (vec_id, embedding) of `dims` components, each x taken as floor(scale * x).

    Centroids start as the k vectors whose `seed:vec_id` has the smallest SHA-256,
    in that order; there are fewer if there are fewer vectors.  A round moves each
    centroid to the floor of its vectors' mean; one without vectors stays.  Equally
    near centroids: the first.

    One row per vector: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distance summed over its cluster and over all) and centroid_sha256 (of
    its centroid's components, joined by commas).  Vectors of another length, with
    a null or non-finite component or one of 2^27 or more after scaling, and rows
    without a vec_id take no part.  Rows that repeat a vec_id count each.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / scale))
    rows = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & (F.size("embedding") == dims) & sound)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn, "embedding").limit(k).collect()
    centroids = np.array([np.floor(scale * np.array(r["embedding"], float)) for r in first], np.int64).reshape(-1, dims)
    out = "vec_id long, cluster int, distance long"
    if not first:
        found = spark.createDataFrame([], out)
    else:
        chunks = stage(rows.mapInArrow(_encode(dims, scale), "ids array<long>, widths array<int>, words array<binary>, "
                                                             "codes array<binary>"), "encoded-vectors")
        for _ in range(rounds):
            parts = chunks.mapInArrow(_sums(centroids), "cluster int, n long, sums array<long>")
            # One row for each centroid: the sums of its vectors' components.
            total = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(dims)]
            centroids = centroids.copy()
            for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *total).filter("n > 0").collect():
                centroids[r["cluster"]] = [r[f"s{i}"] // r["n"] for i in range(dims)]
        found = stage(chunks.mapInArrow(_assign(centroids), out), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = spark.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
         for i, c in enumerate(centroids) if i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark, data_dir):
    """The embeddings in 40 clusters, after five rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), k=40, rounds=5, dims=64, seed=2)
