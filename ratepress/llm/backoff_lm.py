"""Log-probabilities of texts by a weighted backoff automaton.

The model is an n-gram model over words.  Its states are the word sequences
seen in training.  State h has an arc for each word w that followed it, of
probability (1 - e) c(hw) / c(h) + e P(w | h'), and a failure arc of
probability e to h', which is h without its first word.  e estimates how often
a next word is new: the share of training n-grams that occur once.  The last
state, which has no words, gives a word of count c the probability
(c + 1) / (N + V + 1), and any unknown word that of c = 0.

The automaton grows with the corpus, so no task holds it whole.

1.  Texts are packed into chunks of some MB.
2.  Each chunk sends its distinct n-grams, with their training counts, to cells
    that are ranges of their hashes.  A cell adds up the counts of all chunks
    and answers each with the totals of the n-grams it asked for.
3.  Each chunk compiles the arcs its own texts can take, and follows them from
    left to right.  The state before a word is given by the words before it, so
    all places of a chunk are looked up at once.

A word that stands in a third of all places is one entry for each chunk.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.llm.common import read_table, stage, utf8_batches
from ratepress.llm.hashing import mix, words

CHUNK = 4 << 20  # bytes of text in a chunk
CELL = 1_000_000  # n-grams that a cell takes, about
BEGIN, END = np.uint64(0x9D3F5B1C2E7A4861), np.uint64(0x5A17C3E98B204D6F)  # stand before and after each text

PACKED = pa.schema([("chunk", pa.int64()), ("row", pa.list_(pa.int64())), ("doc_id", pa.list_(pa.int64())),
                    ("trains", pa.list_(pa.bool_())), ("ends", pa.list_(pa.int64())), ("text", pa.binary()),
                    ("lead", pa.int32()), ("closed", pa.bool_())])


def _cuts(data: np.ndarray, history: int, most: int):
    """Cut a long text between words: (start, end, words at the start that only serve as history)."""
    gaps = np.flatnonzero(np.isin(data, [9, 10, 11, 12, 13, 32]))
    ends = []
    for at in range(most, len(data), most):
        gap = gaps[np.searchsorted(gaps, at):][:1]
        if len(gap) and (not ends or gap[0] > ends[-1]):
            ends.append(int(gap[0]))
    parts, start, lead = [], 0, 0
    for end in [*ends, len(data)]:
        parts.append((start, end, lead))
        before = words(data[start:end], np.array([0, end - start]))[1][-history:] if history else []
        start, lead = (start + int(before[0]) if len(before) else end), len(before)
    return parts


def _pack(history: int, most: int):
    """Texts (doc_id, text, trains) as rows of about `most` bytes before compression; parts of a long text share its row number."""
    def packed(number, rows, lead=0, closed=True):
        texts = [r[3] for r in rows]
        blob = np.concatenate([np.empty(0, np.uint8), *texts]).tobytes()
        base = TaskContext.get().partitionId() << 32
        return pa.RecordBatch.from_pylist([{
            "chunk": base + number, "row": [base + r[0] for r in rows], "doc_id": [r[1] for r in rows],
            "trains": [r[2] for r in rows], "ends": np.cumsum([0, *map(len, texts)]).tolist(),
            "text": pa.compress(blob, "zstd", asbytes=True), "lead": lead, "closed": closed}], PACKED)

    def run(batches):
        held, size, number, row = [], 0, 0, 0
        for batch, data, offsets in utf8_batches(batches):
            for doc_id, trains, a, b in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(),
                                            offsets.tolist(), offsets[1:].tolist()):
                if b - a > most:
                    with np.errstate(over="ignore"):
                        parts = _cuts(data[a:b], history, most)
                    for start, end, lead in parts:
                        yield packed(number, [(row, doc_id, trains, data[a + start:a + end])], lead, end == b - a)
                        number += 1
                else:
                    held.append((row, doc_id, trains, data[a:b].copy()))
                    size += b - a
                row += 1
                if size >= most:
                    yield packed(number, held)
                    held, size, number = [], 0, number + 1
        if held:
            yield packed(number, held)
    return run


class Grams:
    """The n-grams of a chunk: `keys` in order, and for each order the place of each token's n-gram among them.

    A key's two lowest bits hold its order less one.
    """

    def __init__(self, chunk: dict, order: int):
        ends = np.array(chunk["ends"])
        data = np.frombuffer(pa.decompress(chunk["text"], int(ends[-1]), "zstd", asbytes=True), np.uint8)
        word, first, _ = words(data, ends)
        counts = np.diff(np.searchsorted(first, ends))
        lead, closed = chunk["lead"], int(chunk["closed"])
        # All texts in a line: order - 1 signs of the beginning, unless an earlier part stands there, words, an end.
        signs = 0 if lead else order - 1
        lengths = counts + signs + closed
        start = np.cumsum(lengths) - lengths
        line = np.full(int(lengths.sum()), BEGIN)
        line[np.arange(len(word)) + np.repeat(start + signs - np.cumsum(counts) + counts, counts)] = word
        if closed:
            line[start + lengths - 1] = END
        text = np.repeat(np.arange(len(counts)), lengths)
        place = np.arange(len(line)) - start[text] - signs
        at = place >= 0
        self.text, self.opens, self.counted = text[at], (place == 0)[at] & (lead == 0), place[at] >= lead
        keys, run = [], line
        for n in range(order):
            if n:
                run = np.append(run[:1], mix(run[:-1] * np.uint64(3) + line[1:]))
            keys.append((run[at] & ~np.uint64(3)) | np.uint64(n))
        whole = np.concatenate(keys)
        sort = np.argsort(whole)
        new = np.append(True, whole[sort[1:]] != whole[sort[:-1]])[:len(sort)]
        self.keys = whole[sort[new]]
        places = np.empty(len(whole), np.int32)
        places[sort] = np.cumsum(new) - 1
        self.places = places.reshape(order, -1)

    def training_counts(self, trains: list) -> np.ndarray:
        """How often training texts of this chunk hold each n-gram."""
        held = self.places[:, np.array(trains, bool)[self.text] & self.counted]
        return np.bincount(held.ravel(), minlength=len(self.keys)).astype(np.int32)


def _ask(order: int, cells: int):
    """N-grams of each chunk with their training counts, one row for each cell: (cell, chunk, keys, counts)."""
    def run(batches):
        for chunk in _rows(batches):
            with np.errstate(over="ignore"):
                grams = Grams(chunk, order)
            counts = grams.training_counts(chunk["trains"])
            cell = _cell(grams.keys, cells)
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            parts = [slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(cell[p.start]) for p in parts], pa.int64()),
                 pa.array([chunk["chunk"]] * len(parts), pa.int64()),
                 pa.array([pack_keys(grams.keys[p]) for p in parts], pa.binary()),
                 pa.array([counts[p].tobytes() for p in parts], pa.binary())], ["cell", "chunk", "keys", "counts"])
    return run


def _rows(batches):
    """One row after the other, as they are large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, the highest bytes of all first: these are mostly zero and compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T[::-1].tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)[::-1]
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _cell(keys: np.ndarray, cells: int) -> np.ndarray:
    """Which of `cells` (a power of two) equal ranges of hashes each key falls in."""
    bits = cells.bit_length() - 1
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def _add_up(order: int):
    """Totals of a cell's n-grams for each chunk that asked; one more row, without a chunk, sums the cell up."""
    def run(table: pa.Table) -> pa.Table:
        asked = [unpack_keys(k) for k in table.column("keys").to_pylist()]
        keys = np.concatenate(asked)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32)
        sort = np.argsort(keys)
        new = np.append(True, keys[sort[1:]] != keys[sort[:-1]])
        sums = np.add.reduceat(counts[sort].astype(np.int64), np.flatnonzero(new))
        totals = np.empty(len(keys), np.int64)
        totals[sort] = sums[np.cumsum(new) - 1]
        n = (keys[sort[new]] & np.uint64(3)).astype(np.int64)
        facts = [sums[n == 0].sum(), (sums[n == 0] > 0).sum(), sums[keys[sort[new]] == END & ~np.uint64(3)].sum(), *((sums[n == k] == 1).sum() for k in range(1, order))]
        ends = np.cumsum([0, *map(len, asked)]).tolist()
        rows = table.num_rows
        return pa.table([pa.array([*table.column("chunk").to_pylist(), None], pa.int64()),
                         pa.array([*table.column("cell").to_pylist(), None], pa.int64()),
                         pa.array([*(totals[a:b].tobytes() for a, b in zip(ends, ends[1:])), None], pa.binary()),
                         pa.array([None] * rows + [[int(x) for x in facts]], pa.list_(pa.int64()))],
                        ["chunk", "cell", "totals", "facts"])
    return run


def follow(grams: Grams, totals: np.ndarray, tokens: int, types: int, texts: int, fresh: list):
    """Log10 probability of every token, by the last state alone and by the whole automaton.

    `fresh` holds the share e for each length of history.
    """
    last = np.log10((totals + 1) / (tokens + types + 1))[grams.places[0]]
    score = last
    for n, new in enumerate(fresh):
        count = totals[grams.places[n + 1]]
        # A history is the n-gram that ends with the token before; every text begins once.
        state = np.where(grams.opens, texts, np.append(0, totals[grams.places[n]][:-1])[:len(count)])
        # Without an arc for the word, count is 0 and the failure arc remains.  A history never seen is no state.
        arc = (1 - new) * count / np.maximum(state, 1) + new * 10.0 ** score
        score = np.where(state > 0, np.log10(arc), score)
    return last, score


SCORED = "row long, doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"


def _score(order: int, *facts):
    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = chunks.to_pylist()[0]
        totals = np.frombuffer(b"".join(answers.sort_by("cell").column("totals").to_pylist()), np.int64)
        with np.errstate(over="ignore"):
            grams = Grams(chunk, order)
        scores = [x[grams.counted] for x in follow(grams, totals, *facts)]
        text, texts = grams.text[grams.counted], len(chunk["row"])
        known = totals[grams.places[0][grams.counted]] > 0
        counts = [np.bincount(t, minlength=texts) for t in (text, text[known])]
        return pa.table([*(chunks.column(c).combine_chunks().flatten() for c in ("row", "doc_id", "trains")), *counts,
                         *(np.bincount(text, x, texts) for x in scores)],
                        ["row", "doc_id", "trains", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, trains, order: int = 2, chunk: int = CHUNK) -> DataFrame:
    """Score documents (doc_id, text) by an n-gram model of those that the condition `trains` holds for.

    One row per document: doc_id, trains, n_tokens (its words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10 probability
    by word counts alone) and score (by the whole automaton, of up to four words).
    A null text is empty and has its end only; a null condition is false.  Rows
    that repeat a doc_id are scored each.  Without training texts every token is
    unknown and both scores are 0.  `chunk` is how many bytes of text a task handles at once.
    """
    if not 1 <= order <= 4:
        raise ValueError("order must be 1 to 4")
    packed = docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    chunks = stage(packed.mapInArrow(_pack(order - 1, chunk), "chunk long, row array<long>, doc_id array<long>, "
                                     "trains array<boolean>, ends array<long>, text binary, lead int, closed boolean"),
                   "packed-texts")
    size = chunks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    cells = 1 << max(0, int(size * order / 8 / CELL).bit_length())
    asked = chunks.mapInArrow(_ask(order, cells), "cell long, chunk long, keys binary, counts binary")
    answers = stage(asked.groupBy("cell").applyInArrow(
        _add_up(order), "chunk long, cell long, totals binary, facts array<long>"), "n-gram-totals")
    facts = answers.filter("chunk is null").agg(*[F.coalesce(F.sum(F.get("facts", F.lit(i))), F.lit(0))
                                                  for i in range(order + 2)]).first()
    tokens, types, texts, *once = facts
    fresh = [(n + 1) / (tokens + 2) for n in once]
    found = (chunks.groupBy("chunk").cogroup(answers.filter("chunk is not null").groupBy("chunk"))
             .applyInArrow(_score(order, tokens, types, texts, fresh), SCORED))
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return (found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("trains").alias("trains"), *sums)
            .select("doc_id", "trains", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def score_documents(spark, data_dir):
    """Score every document by a model of about six sevenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
