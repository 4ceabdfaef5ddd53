"""Passages that repeat anywhere in the corpus, found with suffix arrays.

Every byte covered by a string of LENGTH bytes that also starts earlier is
removed.  Equal strings must meet in one suffix array, wherever they stand:

1.  Anchors.  In each window of LENGTH bytes the ANCHOR-byte gram of smallest
    hash is its anchor.  Equal windows have equal anchors, so an anchor that
    occurs once in the corpus rules out all of its windows.
2.  Shards.  The stretches of text whose windows share a repeated anchor go to
    that anchor's shard, equal stretches of a task once with their first place.
    An anchor with very many stretches, such as a common line, would fill its
    shard.  Its windows are dealt out one by one instead, by their own digests.
3.  Suffix arrays.  Each shard sorts its suffixes by induced sorting.  Suffixes
    are classified, the leftmost-smaller substrings sorted and named, and the
    order of the rest follows in linear passes.  Common prefixes of neighbours,
    in text order, then tell which windows are equal, and all but the first go.

Rows that repeat a doc_id and its text are one document.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.llm.common import merge_spans, read_table, stage, utf8_batches
from ratepress.llm.hashing import mix, span_hashes

LENGTH, ANCHOR = 100, 24
PIECE = 1 << 20  # windows whose anchors are sought at once
SHARD_BYTES = 1 << 20  # stretches of text that one suffix array takes, on average
SPAN = np.dtype([("anchor", "<i8"), ("start", "<i4"), ("width", "<i4")])
CROWD = 1 << 13  # about so many stretches of one anchor go to one suffix array
_CODES = np.random.default_rng(67).integers(1, 1 << 63, 256, dtype=np.uint64)


# ---------------------------------------------------------------- suffix arrays

def _deal(places: np.ndarray, text: np.ndarray, buckets: list) -> None:
    """Append places to the buckets of their characters, keeping their order."""
    if len(places):
        chars = text[places]
        order = np.argsort(chars, kind="stable")
        chars = chars[order]
        cuts = np.flatnonzero(chars[1:] != chars[:-1]) + 1
        for part in np.split(places[order], cuts):
            buckets[text[part[0]]].append(part)


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order."""
    seeds: list = [[] for _ in range(256)]
    _deal(lms, text, seeds)
    larger_parts: list = [[] for _ in range(256)]
    larger_parts[text[-1]].append(np.array([len(text) - 1], lms.dtype))
    none, larger = lms[:0], [None] * 256
    for c in range(256):
        batch, done = np.concatenate([none, *larger_parts[c]]), []
        while len(batch):
            done.append(batch)
            before = batch[batch > 0] - 1
            before = before[~smaller[before]]
            here = text[before] == c
            _deal(before[~here], text, larger_parts)
            batch = before[here]
        larger[c] = np.concatenate([none, *done])
        first = np.concatenate([none, *seeds[c]])
        _deal(first[first > 0] - 1, text, larger_parts)
    smaller_parts: list = [[] for _ in range(256)]
    out: list = []
    for c in range(255, -1, -1):  # from the end, each bucket backwards
        batch, done = np.concatenate([none, *smaller_parts[c]]), []
        while len(batch):
            done.append(batch)
            before = batch[batch > 0] - 1
            before = before[smaller[before]]
            here = text[before] == c
            _deal(before[~here], text, smaller_parts)
            batch = before[here]
        last = larger[c][::-1]
        before = last[last > 0] - 1
        _deal(before[smaller[before]], text, smaller_parts)
        out += [*done, last]
    return np.concatenate([none, *out])[::-1]


def suffix_array(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Starts of all suffixes of a byte array, in order of at least their first `depth` bytes."""
    n = len(text)
    if not n:
        return np.empty(0, np.int32)
    # A suffix is smaller than the next if its first different character is; the last one is larger.
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(ends, prepend=-1))
    lms = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(lms) > 1:
        # Sort the substrings between neighbours, name them, and sort the string of names by doubling.
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        order = _induce(text, smaller, lms)
        order = order[is_lms[order]]
        stop = np.append(lms[1:] + 1, n)
        content = np.empty(n, np.uint64)
        content[lms] = span_hashes(text, _CODES, lms, stop) + (stop - lms).astype(np.uint64)
        new = np.append(True, content[order[1:]] != content[order[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        rank, width = rank[lms], 1
        while width * 2 <= 2 * depth and rank.max() < len(rank):  # each name stands for two bytes at least
            after = np.zeros(len(rank), np.int64)
            after[:-width] = rank[width:]
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1] + 1
            width *= 2
            if width >= len(rank):
                break
        lms = lms[np.argsort(rank, kind="stable")]
    return _induce(text, smaller, lms)


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each suffix in order but the first: whether it shares `length` bytes with the one before it."""
    a, b = order[:-1], order[1:]
    alike = np.flatnonzero(np.maximum(a, b) + length <= len(text))
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(len(text), "<u8", padded.data, strides=(1,))
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        alike = alike[words[a[alike] + at] == words[b[alike] + at]]
    out = np.zeros(len(a), bool)
    out[alike] = True
    return out


# ---------------------------------------------------------------- anchors

def anchors(data: np.ndarray, offsets: np.ndarray):
    """Runs of windows with one anchor: (text, first window, last window, anchor hash).

    Long data are read in pieces; a run that goes on in the next piece is two runs.
    """
    found = []
    for low in range(0, max(1, len(data) - LENGTH + 1), PIECE):
        piece = data[low:low + PIECE + LENGTH - 1]
        text, first, final, anchor = _piece_anchors(piece, np.clip(offsets - low, 0, len(piece)))
        found.append((text, first + low, final + low, anchor))
    return tuple(np.concatenate(x) for x in zip(*found))


def _piece_anchors(data: np.ndarray, offsets: np.ndarray):
    last = len(data) - LENGTH
    if last < 0:
        return (np.empty(0, np.int64),) * 4
    start = np.arange(len(data) - ANCHOR + 1)
    grams = mix(span_hashes(data, _CODES, start, start + ANCHOR))
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    wide, across = 1, LENGTH - ANCHOR + 1
    while 2 * wide <= across:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    least = np.minimum(least[:last + 1], least[across - wide:across - wide + last + 1])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:last + 1] == text[LENGTH - 1:]
    new = np.append(True, (at[1:] != at[:-1]) | (text[1:last + 1] != text[:last]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(new)
    final = np.append(first[1:], last + 1) - 1
    keep = inside[first]
    first, final = first[keep], final[keep]
    return text[first], first, final, grams[at[first]].view(np.int64)


def crowded_anchors(docs: DataFrame) -> np.ndarray:
    """Anchors that occur more than about CROWD times, estimated from a sample; no result depends on which."""
    def run(batches):
        for _, data, offsets in utf8_batches(batches):
            with np.errstate(over="ignore"):
                found, counts = np.unique(anchors(data, offsets)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts, pa.int64())], ["anchor", "n"])

    share = min(1.0, 64 / CROWD)
    drawn = docs.select("text").sample(share, seed=71) if share < 1 else docs.select("text")
    often = drawn.mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r["anchor"] for r in often.filter(F.col("n") > share * CROWD).collect()], np.int64))


def _packed_anchors(cells: int, crowded: np.ndarray):
    """Anchors of a batch of texts (key, text), packed into one row per cell; crowded ones are spread by key."""
    def run(batches):
        with np.errstate(over="ignore"):
            for batch, data, offsets in utf8_batches(batches):
                text, first, final, anchor = anchors(data, offsets)
                spans = np.empty(len(text), SPAN)
                spans["anchor"], spans["start"], spans["width"] = anchor, first - offsets[text], final - first + LENGTH
                keys = batch.column(0).to_numpy()[text]
                by = np.where(np.isin(anchor, crowded), keys, anchor)
                cell = (by.view(np.uint64) % np.uint64(cells)).astype(np.int32)
                order = np.argsort(cell, kind="stable")
                parts = np.split(order, np.flatnonzero(np.diff(cell[order])) + 1) if len(order) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([cell[p[0]] for p in parts], pa.int32()),
                     pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                     pa.array([spans[p].tobytes() for p in parts], pa.binary())], ["cell", "keys", "spans"])
    return run


def _repeated(crowded: np.ndarray):
    """Spans whose anchor occurs more than once, packed into one row per document."""
    def run(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.int64)
        spans = np.frombuffer(b"".join(table.column("spans").to_pylist()), SPAN)
        order = np.argsort(spans["anchor"], kind="stable")
        same = spans["anchor"][order[1:]] == spans["anchor"][order[:-1]]
        order = order[np.append(same, False) | np.append(False, same) | np.isin(spans["anchor"][order], crowded)]
        order = order[np.argsort(keys[order], kind="stable")]
        parts = np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(order) else []
        return pa.table([pa.array([keys[p[0]] for p in parts], pa.int64()),
                         pa.array([spans[p].tobytes() for p in parts], pa.binary())], ["key", "spans"])
    return run


# ---------------------------------------------------------------- shards

PLACED = pa.schema([("cell", pa.int32()), ("stretch", pa.binary()), ("doc", pa.int64()), ("key", pa.int64()),
                    ("start", pa.int64()), ("end", pa.int64())])


def _keep_first(held: dict, name, place: tuple, width: int, gone: dict) -> None:
    """Hold the first place (doc, key, start) of each string; later ones go."""
    first = held.setdefault(name, place)
    if place != first:  # the same place comes again if a document is written twice
        if place < first:
            held[name], place = place, first
        gone.setdefault(place[1], []).append((place[2], place[2] + width))


def _stretches(cells: int, crowded: np.ndarray):
    """Stretches of text for the shards, each with its first place within a few MB of them.

    Windows of crowded anchors come as digests.  Rows without a stretch are
    places known to repeat an earlier one.
    """
    crowd = frozenset(crowded.tolist())

    def packed(held: dict, gone: dict) -> pa.RecordBatch:
        rows, windows = [], {}
        for (anchor, stretch), (doc, key, start) in held.items():
            if anchor in crowd:
                for i in range(len(stretch) - LENGTH + 1):
                    name = hashlib.blake2b(stretch[i:i + LENGTH], digest_size=16).digest()
                    _keep_first(windows, name, (doc, key, start + i), LENGTH, gone)
            else:
                rows.append(((anchor & 0xFFFFFFFFFFFFFFFF) % cells, stretch, doc, key, start, start + len(stretch)))
        rows += [(int.from_bytes(name[:8], "little") % cells, name, doc, key, start, start + LENGTH)
                 for name, (doc, key, start) in windows.items()]
        rows += [(key % cells, None, None, key, a, b) for key, spans in gone.items() for a, b in merge_spans(spans)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, PLACED.types)],
                                          PLACED.names)

    def run(batches):
        held, gone, size = {}, {}, 0
        for batch in batches:
            for doc, key, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                doc = np.iinfo(np.int64).max if doc is None else doc
                for part in spans:
                    for anchor, start, width in np.frombuffer(part, SPAN).tolist():
                        _keep_first(held, (anchor, raw[start:start + width]), (doc, key, start), width, gone)
                        size += width + (3000 if anchor in crowd else 100)
                if size > 1 << 25:
                    yield packed(held, gone)
                    held, gone, size = {}, {}, 0
        yield packed(held, gone)
    return run


def _later_copies(table: pa.Table) -> pa.Table:
    """Stretches of a shard that repeat earlier ones: (key, start, end) of what goes."""
    known = table.filter(pc.is_null(table.column("stretch"))).select(["key", "start", "end"])
    table = table.filter(pc.is_valid(table.column("stretch")))
    found = [tuple(c.to_numpy() for c in known.columns)]
    spans = lambda: pa.table([np.concatenate(x) for x in zip(*found)], ["key", "start", "end"])
    if not len(table):
        return spans()
    groups: dict = {}
    owner = np.array([groups.setdefault(s, len(groups)) for s in table.column("stretch").to_pylist()])
    places = {n: table.column(n).to_numpy() for n in ("doc", "key", "start", "end")}
    # Each stretch's first place; the others repeat it whole.
    order = np.lexsort((places["start"], places["key"], places["doc"], owner))
    counts = np.bincount(owner)
    first = order[np.cumsum(counts) - counts]
    same = lambda f: places[f] == places[f][first][owner]
    later = ~(same("doc") & same("key") & same("start"))  # one document may be written twice
    found.append(tuple(places[f][later] for f in ("key", "start", "end")))

    # Digests are shorter than any window and need no comparison within.
    texts = [s if len(s) >= LENGTH else b"" for s in groups]
    lengths, text = np.array([len(s) for s in texts]), np.frombuffer(b"".join(texts), np.uint8)
    if not len(text):
        return spans()
    begin = np.cumsum(lengths) - lengths
    stretch_of = np.repeat(np.arange(len(groups)), lengths)
    within = np.arange(len(text)) - begin[stretch_of]
    whole = within + LENGTH <= lengths[stretch_of]
    with np.errstate(over="ignore"):
        suffixes = suffix_array(text)
    linked = common_prefixes(text, suffixes)
    run = np.cumsum(np.append(True, ~linked))
    # Of the windows in a run, only those within one stretch are strings of the corpus.
    keep = whole[suffixes]
    suffixes, run = suffixes[keep], run[keep]
    ranks = np.lexsort((places["key"][first], places["doc"][first]))
    doc_rank = np.empty(len(first), np.int64)
    changed = np.append(False, (places["doc"][first][ranks[1:]] != places["doc"][first][ranks[:-1]])
                        | (places["key"][first][ranks[1:]] != places["key"][first][ranks[:-1]]))
    doc_rank[ranks] = np.cumsum(changed)
    when = (doc_rank[stretch_of[suffixes]] << 32) + places["start"][first][stretch_of[suffixes]] + within[suffixes]
    starts = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
    earliest = np.minimum.reduceat(when, starts)
    gone = np.zeros(len(text), bool)
    gone[suffixes] = when > np.repeat(earliest, np.diff(np.append(starts, len(run))))
    at = np.flatnonzero(gone)
    cut = np.append(True, (np.diff(at) != 1) | (np.diff(stretch_of[at]) != 0))[:len(at)]
    low, high = at[cut], at[np.append(np.flatnonzero(cut)[1:], len(at)) - 1] if len(at) else at
    base = first[stretch_of[low]]
    start = places["start"][base]
    found.append((places["key"][base], start + within[low], start + within[high] + LENGTH))
    return spans()


# ---------------------------------------------------------------- documents

def _cut(batches):
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            raw, at, kept = (text or "").encode(), 0, hashlib.sha256()
            gone = merge_spans((s["start"], s["end"]) for s in spans or [])
            for start, end in gone:
                kept.update(raw[at:start])
                at = end
            kept.update(raw[at:])
            rows.append((doc, len(raw), sum(b - a for a, b in gone), len(gone), kept.hexdigest(),
                         [{"start": a, "end": b} for a, b in gone]))
        yield pa.RecordBatch.from_pylist([dict(zip(CUT.names, r)) for r in rows], CUT)


CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                 ("kept_sha256", pa.string()),
                 ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Byte spans of documents (doc_id, text) that repeat an earlier string of LENGTH bytes.

    Earlier means a smaller doc_id, or the same document further left; a null
    doc_id comes last.  One row per document: doc_id, n_bytes, n_removed, n_spans,
    kept_sha256 (of the bytes left) and removed (the spans, maximal and in order).
    A null text is empty.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = max(1, size >> 23)
    crowded = crowded_anchors(docs)
    spans = stage(docs.select("key", "text")
                  .mapInArrow(_packed_anchors(cells, crowded), "cell int, keys binary, spans binary")
                  .groupBy("cell").applyInArrow(_repeated(crowded), "key long, spans binary")
                  .groupBy("key").agg(F.collect_list("spans").alias("spans")), "repeated-anchors")
    held = spans.agg(F.sum(F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + F.octet_length(s)))).first()[0]
    shards = max(1, (held or 0) // SPAN.itemsize * 140 // SHARD_BYTES)
    gone = (docs.join(spans.hint("merge"), "key").select("doc_id", "key", "text", "spans")
            .mapInArrow(_stretches(shards, crowded), "cell int, stretch binary, doc long, key long, start long, end long")
            .groupBy("cell").applyInArrow(_later_copies, "key long, start long, end long"))
    gone = stage(gone.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")
    return docs.join(gone.hint("merge"), "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
              "removed array<struct<start:long,end:long>>")


def find_repeated_passages(spark, data_dir):
    """What to remove from every document so that no passage of 100 bytes stands twice in the corpus."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
