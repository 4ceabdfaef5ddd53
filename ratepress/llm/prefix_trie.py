"""The trie of conversation prefixes: which conversations begin with the same turns.

Conversations are sorted by their turns, so those that share a prefix stand
side by side.  The longest common prefixes (LCPs) of neighbours tell how far
each such run reaches: from any member, binary searches over range minima of the
LCPs find its left and its right end, one prefix at a time and without a stack.
Sums over the run then give what lies below the prefix.

Turns are known by a hash of role and text, so texts do not move.  The sorted
table is cut into blocks.  A block has the conversation before it and the one
after it at hand, counts each node where it first appears, and sends sums only
for the few prefixes that reach across its ends.  A turn or a whole conversation
that a third of all share is thus spread over blocks like any other.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepress.llm.common import stage

BLOCK = 4 << 20  # bytes of turn hashes in a block
CODE = 16  # bytes of a turn's hash


# ---------------------------------------------------------------- range minima

def sparse_table(x: np.ndarray) -> list[np.ndarray]:
    """Minima of all runs of 1, 2, 4, ... values."""
    levels = [x]
    while 2 << (len(levels) - 1) <= len(x):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def range_min(levels: list, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The minimum of each low..high, both included."""
    out = np.empty(len(low), levels[0].dtype)
    size = np.frexp((high - low + 1).astype(float))[1] - 1
    for n in np.unique(size):
        at = size == n
        out[at] = np.minimum(levels[n][low[at]], levels[n][high[at] + 1 - (1 << int(n))])
    return out


def extents(levels: list, members: int, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last conversation that share the first `depth` turns of conversation `at`.

    levels[0][i] is the LCP of conversations i and i + 1.
    """
    left, right = at.copy(), at.copy()
    for n in range(len(levels) - 1, -1, -1):
        step, level = 1 << n, levels[n]
        fits = np.flatnonzero(left >= step)
        fits = fits[level[left[fits] - step] >= depth[fits]]
        left[fits] -= step
        fits = np.flatnonzero(right + step < members)
        fits = fits[level[right[fits]] >= depth[fits]]
        right[fits] += step
    return left, right


def common_turns(codes: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """LCP of each sequence and the next."""
    lcp, least = np.zeros(max(0, len(start) - 1), np.int64), np.minimum(lengths[1:], lengths[:-1])
    alike, depth = np.flatnonzero(least > 0), 0
    while len(alike):
        alike = alike[(codes[start[alike] + depth] == codes[start[alike + 1] + depth]).all(1)]
        depth += 1
        lcp[alike] = depth
        alike = alike[least[alike] > depth]
    return lcp


# ---------------------------------------------------------------- blocks

BLOCKS = "block long, codes array<binary>, ids array<long>, sizes array<long>, first binary, last binary"


def _cut_blocks(most: int):
    """Sorted conversations (codes, conv_id, sizes) as rows of about `most` bytes."""
    def packed(number, rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([(TaskContext.get().partitionId() << 32) + number]), pa.array([[r[0] for r in rows]], pa.list_(pa.binary())),
             pa.array([[r[1] for r in rows]], pa.list_(pa.int64())),
             pa.array([[x for r in rows for x in r[2]]], pa.list_(pa.int64())),
             pa.array([rows[0][0]], pa.binary()), pa.array([rows[-1][0]], pa.binary())],
            ["block", "codes", "ids", "sizes", "first", "last"])

    def run(batches):
        held, size, number = [], 0, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                size += len(row[0]) + CODE
                if size >= most:
                    yield packed(number, held)
                    held, size, number = [], 0, number + 1
        if held:
            yield packed(number, held)
    return run


NODES = pa.schema([
    ("block", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved", pa.int64()), ("ends_sha256", pa.string()), ("ends", pa.binary())])


def path_keys(codes: bytes, depth: int) -> list[bytes]:
    """Keys of a conversation's prefixes of 0 to `depth` turns."""
    running, keys = hashlib.md5(), []
    for d in range(depth + 1):
        if d:
            running.update(codes[(d - 1) * CODE:d * CODE])
        keys.append(running.digest() + d.to_bytes(8, "big"))
    return keys


def block_nodes(block: dict) -> pa.RecordBatch:
    """The nodes of a block's conversations.

    One that reaches across an end of the block has a key in `node` and its sums
    are those of this block only; `parent` is the key of a parent that does.
    """
    rows, ids = block["codes"], np.array(block["ids"], np.int64)
    members = len(rows)
    around = [block["before"] or b"", *rows, block["after"] or b""]
    lengths = np.array([len(r) // CODE for r in around])
    start = np.cumsum(lengths) - lengths
    codes = np.frombuffer(b"".join(around), np.uint64).reshape(-1, CODE // 8)
    lcp = common_turns(codes, start, lengths)  # lcp[i] is that of conversations i - 1 and i
    if block["before"] is None:
        lcp[0] = -1
    if block["after"] is None:
        lcp[-1] = -1
    lengths = lengths[1:-1]

    # Bytes of the first turns of each conversation: all[from[i] + d] are those of its first d.
    start = np.cumsum(lengths) - lengths
    upto = np.append(0, np.cumsum(np.array(block["sizes"], np.int64)))
    size_to = lambda i, d: upto[start[i] + np.maximum(d, 0)] - upto[start[i]]

    # Candidates: each prefix at the first conversation that has it; the first of the block has all of its own.
    least = np.append(-1, lcp[1:-1])
    at = np.repeat(np.arange(members), lengths - least)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(lengths - least) - lengths, lengths - least) + 1
    inner = sparse_table(lcp[1:-1])
    first, last = extents(inner, members, at, depth)
    up_first, up_last = extents(inner, members, at, depth - 1)
    smallest = sparse_table(ids)

    before = lambda first, last, depth: (first == 0) & (depth <= lcp[0])
    crosses = lambda first, last, depth: before(first, last, depth) | ((last == members - 1) & (depth <= lcp[-1]))
    begun = before(first, last, depth)  # in an earlier block

    everyone = np.arange(members)
    bytes_of = size_to(everyone, lengths)
    new_bytes = bytes_of - size_to(everyone, lcp[:-1])  # of the nodes that appear with this conversation
    over = lambda x: np.append(0, np.cumsum(x))
    within = lambda sums, a, b: sums[b + 1] - sums[a]
    above = size_to(at, depth - 1)
    n = last - first + 1
    saved = (within(over(bytes_of), first, last) - n * above - within(over(new_bytes), first + 1, last)
             - np.where(begun, new_bytes[first], bytes_of[first] - above))
    leaves = within(over(lcp[1:] < lengths), first, last)
    # A child appears where neighbours share just this prefix and the second goes on.
    branch = np.flatnonzero(lengths > lcp[:-1])
    key = np.sort((lcp[branch] + 1) * members + branch)
    count = lambda a, b: (np.searchsorted(key, (depth + 1) * members + b, "right")
                          - np.searchsorted(key, (depth + 1) * members + a, "left"))
    children = np.where(last > first, count(first + 1, last), 0) + np.where(begun, count(first, first), lengths[first] > depth)

    # Conversations that end at a node are the first of its run, all equal.
    change = np.flatnonzero(np.append(True, (lcp[1:-1] < lengths[1:]) | (lengths[1:] != lengths[:-1])))
    run_end = np.append(change[1:], members)[np.searchsorted(change, np.arange(members), "right") - 1]
    text = lambda i: ",".join(map(str, ids[i:run_end[i]].tolist())).encode()
    open_, parent_open = crosses(first, last, depth), crosses(up_first, up_last, depth - 1) & (depth > 0)
    ends = [text(i) if whole else b"" for i, whole in zip(at.tolist(), (depth == lengths[at]).tolist())]

    # Two paths lead out of the block: the first conversation's, and the last one's.
    paths = path_keys(rows[0], lcp[0]), path_keys(rows[-1], lcp[-1])

    def names(open_, first, last, depth):
        return [paths[0 if b else 1][d] if o else None
                for o, b, d in zip(open_.tolist(), before(first, last, depth).tolist(), depth.tolist())]

    root = depth == 0
    columns = [
        np.full(len(at), block["block"]), names(open_, first, last, depth), names(parent_open, up_first, up_last, depth - 1),
        range_min(smallest, first, last), depth, pa.array(range_min(smallest, up_first, up_last), mask=root | parent_open),
        n, children, leaves, saved,
        [None if o else hashlib.sha256(e).hexdigest() for e, o in zip(ends, open_.tolist())],
        [e if o else None for e, o in zip(ends, open_.tolist())]]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, NODES)],
                                      schema=NODES)


def _nodes(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield block_nodes(batch.slice(i, 1).to_pylist()[0])


def _join_ends(batches):
    """Hash the ids of nodes whose rows come in order, however many blocks hold them."""
    node, sha, any_ = None, None, False
    out = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([sha.hexdigest()])],
                                             ["node", "ends_sha256"])
    for batch in batches:
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if node is not None:
                    yield out()
                node, sha, any_ = key, hashlib.sha256(), False
            if ends:
                sha.update(b"," + ends if any_ else ends)
                any_ = True
    if node is not None:
        yield out()


# ---------------------------------------------------------------- the operator

def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """Nodes of the trie of conversations, given as rows (conv_id, turn, role, text) in any order.

    `ids` (conv_id) may name further conversations, which have no turns.  A node is
    a distinct sequence of first turns; the root has none.  One row per node:
    conv_id (smallest of its members, the conversations that begin so), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes
    without children below it, itself included), saved_tokens (bytes that storing
    each shared turn once saves, at it and below) and ends_sha256 (of the ids of
    the members that end here, ascending and joined by commas).

    A null role or text is empty.  A null turn comes first; turns of equal number
    come in the order of their hashes, and repeated rows are turns of their own.
    Rows without a conv_id are left out; without any conversation there are no nodes.
    A conversation's hashes, 16 bytes a turn, are one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    code = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    coded = turns.filter("conv_id is not null").select(
        "conv_id", F.struct(F.col("turn").isNotNull().alias("has"), "turn", code.alias("code"),
                            F.octet_length(text).cast("long").alias("size")).alias("said"))
    if ids is not None:
        coded = coded.unionByName(ids.filter("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    lines = coded.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said")).select(
        F.unhex(F.array_join(F.transform("said", lambda x: x["code"]), "")).alias("codes"), "conv_id",
        F.transform("said", lambda x: x["size"]).alias("sizes"))
    lines = stage(lines, "turn-hashes")
    blocks = stage(lines.repartitionByRange("codes", "conv_id").sortWithinPartitions("codes", "conv_id")
                   .mapInArrow(_cut_blocks(block), BLOCKS), "sorted-blocks")
    order = Window.orderBy("block")  # one short row for each block
    around = blocks.select("block", "first", "last").select(
        "block", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    columns = ("block long, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved long, ends_sha256 string, ends binary")
    nodes = stage(blocks.drop("first", "last").join(around, "block").mapInArrow(_nodes, columns), "prefix-nodes")

    # Prefixes that several blocks share: add up their sums, and tell each block the smallest member.
    shared = nodes.filter("node is not null")
    ends = (shared.select("node", "ends", "block").repartition("node").sortWithinPartitions("node", "block")
            .select("node", "ends").mapInArrow(_join_ends, "node binary, ends_sha256 string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    merged = stage(shared.groupBy("node").agg(
        F.min("block").alias("block"), F.first("parent", True).alias("parent"), F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"), *sums).join(ends, "node"), "shared-prefixes")
    parents = shared.select("block", "node").join(merged.select("node", F.col("conv_id").alias("up")), "node").select(
        "block", F.col("node").alias("parent"), "up")
    whole = nodes.filter("node is null").drop("ends").unionByName(merged, allowMissingColumns=True)
    return whole.join(parents, ["block", "parent"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "up").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256")
