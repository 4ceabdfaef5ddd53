"""Exact duplicates by content-defined chunk recipes.

Every text is cut where a rolling hash of its last 32 bytes meets a mask, so
equal texts are cut alike and long texts become short recipes: ordered lists of
chunk identifiers.  An identifier is the chunk's 128-bit hash and, where
different chunks share a hash, their number.  Distinct chunks cross the network
once to verify this.  From then on only recipes move, never texts.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepress.llm.common import read_table, stage, whole_row, utf8_batches

WINDOW = 32
MASK = 0xFFF  # a cut every 4,096 bytes on average
LONGEST = 1 << 16  # and at least every 65,536


def _gear() -> np.ndarray:
    return np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_points(data: np.ndarray, gear: np.ndarray) -> np.ndarray:
    """Positions after which the bytes are cut, by the hash of the 32 bytes that end there."""
    hashes = gear[data]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint32(width))
    return np.flatnonzero((hashes >> np.uint32(20)) == MASK) + 1


def chunks_of(start: int, end: int, cuts: np.ndarray) -> list[tuple[int, int]]:
    """The chunks of one text within the buffer; a cut counts only if its whole window lies in the text."""
    inner = cuts[np.searchsorted(cuts, start + WINDOW):np.searchsorted(cuts, end)]
    edges = [start, *inner.tolist(), end]
    return [(a, min(a + LONGEST, hi)) for lo, hi in zip(edges, edges[1:]) for a in range(lo, hi, LONGEST)]


def chunk_key(chunk: bytes) -> bytes:
    """A chunk's unverified identifier."""
    return hashlib.blake2b(chunk, digest_size=16).digest()


def _cut(batches):
    gear = _gear()
    for batch, data, offsets in utf8_batches(batches):
        cuts, raw = cut_points(data, gear), data.tobytes()
        for i in range(len(batch)):
            start, end = int(offsets[i]), int(offsets[i + 1])
            yield batch, i, raw[start:end], [raw[a:b] for a, b in chunks_of(start, end, cuts)]


def _recipes(key):
    def run(batches):
        for batch, rows in _by_batch(_cut(batches)):
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([hashlib.sha256(text).hexdigest() for text, _ in rows]),
                pa.array([b"".join(map(key, chunks)) for _, chunks in rows], pa.binary())],
                ["doc_id", "text_sha256", "recipe"])
    return run


def _chunks(key):
    def run(batches):
        for _, rows in _by_batch(_cut(batches)):
            found = [(hashlib.sha256(text).hexdigest(), i, key(c), c)
                     for text, chunks in rows for i, c in enumerate(chunks)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], kind) for k, kind in
                 enumerate((pa.string(), pa.int32(), pa.binary(), pa.binary()))], ["text_sha256", "pos", "key", "chunk"])
    return run


def _by_batch(rows):
    """Gather the texts of each batch again."""
    last, found = None, []
    for batch, _, text, chunks in rows:
        if batch is not last and found:
            yield last, found
            found = []
        last = batch
        found.append((text, chunks))
    if found:
        yield last, found


def exact_duplicates(docs: DataFrame, key=chunk_key) -> DataFrame:
    """Group documents (doc_id, text) whose texts are identical, without any normalisation.

    One row per document: doc_id, keep_id (largest doc_id of the equal texts),
    group_size, kept, text_sha256.  A null text equals the empty text.  Repeated
    doc_ids count as separate rows; all rows that carry the kept doc_id are kept.
    In a group without any doc_id nothing is kept by id: keep_id is null and kept
    true.  `key` makes a chunk's unverified identifier.
    """
    docs = docs.select("doc_id", "text")
    recipes = stage(docs.mapInArrow(_recipes(key), "doc_id long, text_sha256 string, recipe binary"), "recipes")
    chunks = docs.mapInArrow(_chunks(key), "text_sha256 string, pos int, key binary, chunk binary")
    shared = stage(chunks.select("key", "chunk").distinct().groupBy("key").count().filter("count > 1").select("key"),
                   "shared-keys")
    if not shared.isEmpty():
        # Different chunks behind one hash: number them, and add the numbers to the recipes that hold them.
        doubtful = chunks.join(shared, "key", "left_semi")
        numbers = doubtful.select("key", "chunk").distinct().withColumn(
            "number", F.row_number().over(Window.partitionBy("key").orderBy("chunk")))
        told = (doubtful.join(numbers, ["key", "chunk"]).groupBy("text_sha256")
                .agg(F.array_sort(F.collect_set(F.struct("pos", "number"))).cast("string").alias("told")))
        recipes = stage(recipes.join(told, "text_sha256", "left").withColumn(
            "recipe", F.concat("recipe", F.coalesce(F.encode("told", "UTF-8"), F.lit(b"")))).drop("told"), "verified")
    groups = stage(recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                   .filter("group_size > 1"), "copy-groups")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return recipes.join(groups, "recipe", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def find_exact_copies(spark, data_dir):
    """Every document with the copy that stays for its text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without those whose text another one with a larger doc_id repeats, in all their columns."""
    found = exact_duplicates(docs)
    dropped = stage(found.filter("not kept").select("doc_id", "text_sha256").distinct(), "dropped-copies")
    rows = docs.select(whole_row(docs).alias("row"), F.col("doc_id").alias("id"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    gone = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256"))
    return rows.join(dropped.hint("merge"), gone, "left_anti").select("row.*")
