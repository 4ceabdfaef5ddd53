"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its word shingles, and its sketch the SKETCH smallest
hashes of the set.  Documents with equal sets form one class from the start.

1.  Inverted lists: each retained value lists the classes that hold it.  Similar
    classes share many values, so a class need only be listed under its rarest
    ones.  Very common values then have short lists or none.
2.  The union of two sketches estimates the similarity.  A pair goes on unless
    two sets at the threshold would show so small an overlap less than once in
    10^7 pairs.  It goes on under its smallest common value only.
3.  Exact Jaccard on the full sets confirms links.  Classes that are connected
    already are not compared again, so a large group of copies needs few links.

Links become components, and the smallest doc_id of each stays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.llm.common import read_table, stage, utf8_batches, whole_row
from ratepress.llm.components import components
from ratepress.llm.hashing import BLOCK as HASHED, distinct, mix, words as word_hashes

SKETCH = 32
LEAST_SHARED = 12  # P(Binomial(32, 0.8) < 12) < 10^-7
LOW_BITS = 0x7FFFFFFF
CELL = 20_000  # postings handled at once
BLOCK = 8_000  # members of a list that one task sees from each side


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int):
    """Yield each text's sorted distinct hashes of runs of `words` words, letters A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    word, first, _ = word_hashes(data, offsets)
    run = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for low in range(0, len(run), HASHED):
        part = run[low:low + HASHED]
        for i in range(words):
            part[:] = mix(part * np.uint64(3) + word[low + i:low + i + len(part)])
    bounds = np.searchsorted(first, offsets)
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= words:
            yield distinct(run[a:b - words + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for w in word[a:b]:
                whole = mix(np.array([whole * np.uint64(3) + w]))[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.empty(0, np.uint64)


def _nodes(sets: list[np.ndarray]) -> pa.Array:
    """A 64-bit key for each set; equal sets have equal keys."""
    return pa.array([int(mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s))])).view(np.int64)[0]) for s in sets],
                    pa.int64())


def _sketches(words: int):
    def run(batches):
        with np.errstate(over="ignore"):
            for batch, data, offsets in utf8_batches(batches):
                sets = list(shingle_sets(data, offsets, words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), _nodes(sets),
                     pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "node", "sketch"])
    return run


def _full_sets(words: int):
    def run(batches):
        with np.errstate(over="ignore"):
            for batch, data, offsets in utf8_batches(batches):
                sets = list(shingle_sets(data, offsets, words))
                yield pa.RecordBatch.from_arrays([_nodes(sets), pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 ["node", "shingles"])
    return run


def _lists(table: pa.Table):
    """Yield the rows of each inverted list in a cell."""
    keys = np.stack([table.column(c).to_numpy() for c in ("value", "low", "high")])
    order = np.lexsort(keys)
    keys = keys[:, order]
    cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
    for rows in np.split(order, cuts):
        if len(rows) > 1:
            yield rows


def _ragged(column) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of a list or binary (uint64) column."""
    column = column.combine_chunks()
    if pa.types.is_binary(column.type):
        parts = [np.frombuffer(x, np.uint64) for x in column.to_pylist()]
        return np.concatenate([np.empty(0, np.uint64), *parts]), np.cumsum([0, *map(len, parts)])
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])


def _take(values: np.ndarray, offsets: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of some rows, as dense numbers, and where each row starts."""
    parts = [values[offsets[r]:ends[r]] for r in rows]
    return np.unique(np.concatenate(parts), return_inverse=True)[1], np.cumsum([0, *map(len, parts)])


def _estimate(percent: int):
    """Postings that have a partner whose sketch overlaps enough, under the pair's smallest common value."""
    def run(table: pa.Table) -> pa.Table:
        values, offsets = _ragged(table.column("held"))
        listed = offsets[:-1] + table.column("places").to_numpy()
        size, value = table.column("n_shingles").to_numpy(), table.column("value").to_numpy() & LOW_BITS
        wanted = np.zeros(len(table), bool)
        for rows in _lists(table):
            held, at = _take(values, offsets, offsets[1:], rows)
            prefix, prefix_at = _take(values, offsets, listed, rows)
            # The list's own value, in the numbering of the prefixes: all rows hold it.
            here = np.searchsorted(np.unique(np.concatenate([values[offsets[r]:listed[r]] for r in rows])), value[rows[0]])
            n, mark, early = size[rows], np.zeros(held.max() + 1, bool), np.zeros(prefix.max() + 1, bool)
            for i in range(len(rows)):
                if wanted[rows[i]]:
                    continue  # its partners find it
                own = held[at[i]:at[i + 1]]
                mark[own] = True
                shared = np.add.reduceat(mark[held], at[:-1], dtype=np.int32)
                mark[own] = False
                own = prefix[prefix_at[i]:prefix_at[i + 1]]
                early[own[own < here]] = True
                first = ~np.logical_or.reduceat(early[prefix], prefix_at[:-1])
                early[own] = False
                near = first & (shared >= least_shared(np.minimum(n, n[i]), percent))
                near &= 100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])
                near[i] = False
                if near.any():
                    wanted[rows[near]] = wanted[rows[i]] = True
        return table.filter(pa.array(wanted)).select(["value", "low", "high", "cell", "node"])
    return run


def least_shared(n, percent: int):
    """Sketch values that two similar sets share at least, by the size of the smaller set."""
    whole = -(-n * percent // 100)
    return np.where(100 * n <= percent * SKETCH, whole, LEAST_SHARED)


def _verify(percent: int):
    """Links between similar sets of a cell's lists; classes already connected are not compared again."""
    def run(table: pa.Table) -> pa.Table:
        sets, nodes, links = _ragged(table.column("shingles")), table.column("node").to_numpy(), []
        for rows in _lists(table):
            held, at = _take(*sets, sets[1][1:], rows)
            n, group, mark = np.diff(at), np.arange(len(rows)), np.zeros(held.max() + 1, bool)
            for i in range(len(rows)):
                if (group == group[0]).all():
                    break
                own = held[at[i]:at[i + 1]]
                mark[own] = True
                both = np.add.reduceat(mark[held], at[:-1], dtype=np.int32)
                mark[own] = False
                for j in np.flatnonzero((100 * both >= percent * (n + n[i] - both)) & (group != group[i])):
                    if group[j] != group[i]:
                        links.append((nodes[rows[i]], nodes[rows[j]]))
                        group[group == group[j]] = group[i]
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def similar_classes(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all classes of similar sets."""
    values = classes.select("node", F.explode("sketch").alias("value"))
    common = values.groupBy("value").count().filter("count > 1")
    held = (values.join(common, "value").groupBy("node")
            .agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("held")))
    # Values that only one class holds are its rarest, and take their places among those it would be listed under.
    n = F.col("n_shingles")
    shared = F.when(100 * n <= percent * SKETCH, F.ceil(n * percent / 100)).otherwise(LEAST_SHARED)
    places = F.greatest(F.size("held") + 1 - shared, F.lit(0)).cast("int")
    listed = stage(held.join(classes.select("node", "n_shingles"), "node").filter(places > 0).select(
        "node", "n_shingles", places.alias("places"), F.transform("held", lambda x: x["value"]).alias("held")), "listed")
    postings = listed.select("node", F.explode(F.slice("held", 1, F.col("places"))).alias("value"))
    lists = postings.groupBy("value").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
                                          F.count(F.lit(1)).alias("members")).filter("members > 1").drop("members")
    cells = max(1, postings.count() // CELL)
    # Lists of one class fall away before postings take up their sketches, which then move only once.
    postings = postings.join(lists, "value").groupBy("node").agg(
        F.collect_list(F.struct("value", "blocks")).alias("postings"))
    # A posting carries the values in short: their low bits tell them apart well enough for an estimate.
    listed = postings.join(listed, "node").select(
        "node", "n_shingles", "places", F.transform("held", lambda x: x.bitwiseAND(LOW_BITS).cast("int")).alias("held"),
        F.inline("postings"))
    cell = F.pmod(F.xxhash64("value", "low", "high"), F.lit(cells))
    listed = (listed.withColumn("_own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other"))
              .select("value", "low", "high", cell.alias("cell"), "node", "n_shingles", "places", "held"))
    wanted = stage(listed.groupBy("cell").applyInArrow(
        _estimate(percent), "value long, low int, high int, cell long, node long"), "estimated")
    sources = stage(wanted.select("node").distinct().join(classes.select("node", "doc_id"), "node").select("doc_id"),
                    "set-sources")
    sets = stage(docs.join(sources, "doc_id").select("text")
                 .mapInArrow(_full_sets(words), "node long, shingles binary"), "full-sets")
    cells = max(1, wanted.count() * 4 // CELL)
    return (wanted.withColumn("cell", F.pmod(F.xxhash64("value", "low", "high"), F.lit(cells))).join(sets, "node")
            .groupBy("cell").applyInArrow(_verify(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents (doc_id, text) whose sets of `words`-word shingles are similar.

    Two documents are linked if their Jaccard similarity is at least `percent` %.
    One row per document: doc_id, n_shingles, component_id (smallest doc_id it can
    reach, itself included) and kept (doc_id = component_id).  A null text or one
    without words has no shingles and no links.  Rows that repeat a doc_id are
    each compared, and all rows that carry a component's id are kept.  A document
    without a doc_id is grouped with equal sets only; it is kept if they have no
    doc_id either.
    """
    docs = docs.select("doc_id", "text")
    sets = stage(docs.mapInArrow(_sketches(words), "doc_id long, n_shingles long, node long, sketch array<long>"),
                 "sketches")
    classes = stage(sets.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "classes")
    roots = components(similar_classes(docs, classes, words, percent))
    rooted = classes.select("node", "doc_id").join(roots, "node", "left").select(
        "node", "doc_id", F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = stage(rooted.drop("doc_id").join(least, "root").select("node", "component_id"), "labels")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sets.join(labels, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def find_near_copies(spark, data_dir):
    """Every document's component of near copies, by sets of two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents, in all their columns, without near copies of one with a smaller doc_id (five-word shingles, 80 %)."""
    dropped = stage(near_duplicates(docs).filter("not kept").select("doc_id").distinct(), "near-copies")
    return docs.select(whole_row(docs).alias("row"), "doc_id").join(
        dropped.hint("merge"), "doc_id", "left_anti").select("row.*")
