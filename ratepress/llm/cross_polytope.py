"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform)
turns each unit vector, and the signed axis nearest to it is its bucket.  Each
of several tables has a rotation of its own.  A query looks into the buckets of
its nearest axes in every table, and the candidates found there are ranked by
their exact distance.  A query that finds too few there, such as one far from
all others, looks into all buckets of one table, which hold every vector.

Equal vectors are searched once: each distinct vector carries the few smallest
ids a result can need.  Large buckets are split into blocks, and a query visits
every block of its buckets, so no task holds more than a block of vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepress.llm.common import read_table, stage

TABLES, PROBES, BLOCK = 8, 16, 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the row length is a power of two."""
    rows, n = x.shape
    width = 1
    while width < n:
        pairs = x.reshape(rows, n // (2 * width), 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, n)
        width *= 2
    return x


def nearest_axes(vectors: np.ndarray, table: int, count: int, seed: int = 53) -> np.ndarray:
    """The `count` signed axes nearest to each vector after the table's rotation, nearest first."""
    n = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), n))
    x[:, :vectors.shape[1]] = vectors / np.abs(vectors).max(1, keepdims=True)
    signs = np.random.default_rng([seed, table, n]).choice([-1.0, 1.0], (3, n))
    for turn in signs:
        x = hadamard(x * turn)
    both = np.hstack([x, -x])
    return np.argsort(-both, axis=1, kind="stable")[:, :count] if count > 1 else both.argmax(1)[:, None]


def _vectors(column) -> np.ndarray:
    """A binary column of equally long vectors as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _hash(tables: int, probes: int):
    """Rows (key, vector) become rows (size, table, bucket, key, vector), one per table and probe."""
    def run(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(1).to_pylist()], np.int32)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                matrix = _vectors(part.column(1))
                for table in range(tables):
                    axes = nearest_axes(matrix, table, probes)
                    found = part.take(pa.array(np.repeat(np.arange(len(part)), axes.shape[1])))
                    same = lambda x: pa.array(np.full(axes.size, x, np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [same(size), same(table), pa.array(axes.ravel().astype(np.int32)), *found.columns],
                        ["size", "table", "bucket", "key", "vector"])
    return run


def _search(wanted: int):
    """The nearest `wanted` vectors of a block for each query that visits it."""
    def run(queries: pa.Table, block: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(block):
            q, x = _vectors(queries.column("vector").combine_chunks()), _vectors(block.column("vector").combine_chunks())
            q_keys, keys = queries.column("key").to_numpy(), block.column("key").to_numpy()
            for i, key in enumerate(q_keys):
                score = np.sqrt(((x - q[i]) ** 2).sum(1))
                near = np.arange(len(keys))
                if len(near) > wanted:
                    near = np.flatnonzero(score <= np.partition(score, wanted - 1)[wanted - 1])
                near = near[np.lexsort((keys[near], score[near]))][:wanted]
                out.append((np.full(len(near), key), keys[near], score[near]))
        return pa.table([np.concatenate(x) for x in zip(*out)], ["query_key", "key", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """For each query among vectors (vec_id, embedding): its k nearest found by Euclidean distance.

    `is_query` is a condition on vec_id.  Returns query_id, rank from 1, vec_id and
    score, nearest first and ties to the smaller vec_id; fewer than k rows only if
    there are fewer candidates.  Vectors of another length than the query's are no candidates.
    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without a vec_id.  A repeated vec_id counts once, with its
    smallest vector.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select("vec_id", value.alias("_v")).filter(F.col("vec_id").isNotNull() & sound)
            .filter(F.exists("_v", lambda x: x != 0)))

    def packed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([(np.array(v, np.float64) + 0.0).tobytes() for v in batch.column(1).to_pylist()],
                                           pa.binary())], ["vec_id", "vector"])

    rows = rows.mapInArrow(packed, "vec_id long, vector binary").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = stage(rows, "vectors")
    # The key of a distinct vector is its smallest id; k + 1 ids suffice, as a query may be among them.
    order = Window.partitionBy("vector").orderBy("vec_id")
    groups = stage(rows.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k + 1)
                   .groupBy("vector").agg(F.min("vec_id").alias("key"), F.array_sort(F.collect_list("vec_id")).alias("ids")),
                   "distinct-vectors")
    queries = stage(rows.filter(is_query).join(groups.select("vector", "key"), "vector").select("vec_id", "key"),
                    "queries")
    asked = groups.select("key", "vector").join(queries.select("key").distinct(), "key")

    hashed = "size int, table int, bucket int, key long, vector binary"
    where = ["size", "table", "bucket"]
    index = groups.select("key", "vector").mapInArrow(_hash(tables, 1), hashed)
    blocks = stage(index.groupBy(*where).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "buckets")
    columns = [*where, "block", "key", "vector"]
    near = Window.partitionBy("query_key").orderBy("score", "key")

    def search(probing, index):
        """The k + 1 nearest in the buckets that queries probe, given the blocks of each."""
        index = index.join(blocks.withColumnRenamed("blocks", "parts"), where).withColumn(
            "block", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")).select(*columns)
        probing = probing.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(*columns)
        found = (probing.groupBy(*where, "block").cogroup(index.groupBy(*where, "block"))
                 .applyInArrow(_search(k + 1), "query_key long, key long, score double")
                 .groupBy("query_key", "key").agg(F.min("score").alias("score")))
        return stage(found.withColumn("_n", F.row_number().over(near)).filter(F.col("_n") <= k + 1).drop("_n"), "found")

    found = search(asked.mapInArrow(_hash(tables, probes), hashed).join(blocks, where), index)
    # A query finds itself too.  There are few sizes of vectors, and few buckets of each.
    size = F.octet_length("vector").alias("size")
    there = groups.groupBy(size).agg(F.sum(F.size("ids")).alias("there"))
    met = found.join(groups.select("key", F.size("ids").alias("_n")), "key").groupBy("query_key").agg(F.sum("_n").alias("met"))
    short = stage(asked.select("key", "vector", size).join(met.withColumnRenamed("query_key", "key"), "key", "left")
                  .join(F.broadcast(there), "size")
                  .filter(F.coalesce("met", F.lit(0)) < F.least("there", F.lit(k + 1))).select("size", "key", "vector"), "short")
    if not short.isEmpty():
        every = search(short.join(F.broadcast(blocks.filter("table = 0")), "size"),
                       groups.select("key", "vector").mapInArrow(_hash(1, 1), hashed))
        found = found.join(short.select(F.col("key").alias("query_key")), "query_key", "left_anti").unionByName(every)
    rank = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (queries.select(F.col("vec_id").alias("query_id"), F.col("key").alias("query_key")).join(found, "query_key")
            .join(groups.select("key", "ids"), "key").select("query_id", "score", F.explode("ids").alias("vec_id"))
            .filter("query_id != vec_id").withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def search_embeddings(spark, data_dir):
    """The 10 nearest neighbours of every embedding whose id is a multiple of 100."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
