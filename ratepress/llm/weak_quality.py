"""A quality classifier that needs no labelled documents.

Simple heuristics each vote on a document (good, poor, or no opinion).  An
expectation-maximisation over how often the votes occur together estimates how
far each heuristic can be trusted, and so how likely each document is good.
These posterior labels train a linear scorer on hashed byte trigrams, which
scores every whole document.

The vote counts cover all documents; there are at most 3^6 patterns of votes.
The scorer is fitted on a seeded sample of about SAMPLE documents.
"""

import re
import zlib
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.llm.common import read_table, stage, utf8_batches

SAMPLE = 5000
SLOTS = 4096
REJECTED = 0.3  # scores under this: leaving a poor text in costs less than losing a good one
SYMBOLS = b"!#$%&*|^~<>{}[]\\=+_@"
# Each heuristic reads one statistic: poor from the second bound on, good up to the first, no opinion between.
HEURISTICS = {
    "symbols": (0.05, 0.25),  # symbols a word
    "capitals": (0.15, 0.4),  # capitals among ASCII letters
    "repeats": (0.05, 0.2),  # words equal to the word before
    "sameness": (0.4, 0.7),  # 1 - distinct words / words^0.9
    "bare_signs": (0.05, 0.2),  # words without letters or digits, among words
    "word_length": (12.0, 20.0),  # code points a word
}
LEAST_WORDS = 12  # shorter texts say too little about capitals, repeats and sameness

_LETTER = np.array([chr(c).isascii() and chr(c).isalpha() for c in range(256)])
_CAPITAL = np.array([65 <= c <= 90 for c in range(256)])
_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))

# Letters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Tai, Balinese, Javanese,
# Chinese and Japanese.  Each takes three or four bytes, and the first is one of _WIDE.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u1aaf\u1b00-\u1b7f\u2e80-\u2fdf\u3005-\u3007"
                      "\u3040-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff"
                      "\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U000323af]+")
UNSPACED_SHARE = 0.2  # of the code points: from here on, white space does not tell the words
_WIDE = np.isin(np.arange(256), [*range(0xE0, 0xEB), 0xEF, 0xF0])


def _unspaced(text: bytes, seen: np.ndarray, points: int) -> int:
    """Letters of scripts without spaces between words; 0 if they are a small part of the text."""
    if seen[_WIDE].sum() < UNSPACED_SHARE * points:
        return 0
    found = sum(m.end() - m.start() for m in UNSPACED.finditer(text.decode("utf-8", "replace")))
    return found if found >= UNSPACED_SHARE * points else 0


def statistics(text: bytes) -> list[float]:
    """The statistic behind each heuristic; nan where the text says too little.

    Where white space does not tell the words, only the symbols count, against two letters a word.
    """
    data, words = np.frombuffer(text, np.uint8), text.split()
    n = len(words)
    if not n:
        return [np.nan] * len(HEURISTICS)
    seen = np.bincount(data, minlength=256)
    points = len(data) - seen[0x80:0xC0].sum()
    if unspaced := _unspaced(text, seen, points):
        return [seen[_SYMBOL].sum() / max(n, unspaced / 2)] + [np.nan] * (len(HEURISTICS) - 1)
    letters, enough = seen[_LETTER].sum(), n >= LEAST_WORDS
    latin = letters and letters >= seen[0xC0:].sum()  # a few foreign names say nothing about capitals
    bare = sum(1 for w in words if len(w) < 3 and not w.isalnum() and w.isascii())
    return [seen[_SYMBOL].sum() / n, seen[_CAPITAL].sum() / letters if enough and latin else np.nan,
            sum(map(eq, words, words[1:])) / n if enough else np.nan,
            1 - len(set(words)) / n ** 0.9 if enough else np.nan, bare / n if enough else np.nan,
            (points - n + 1) / n]


def vote(stats: list[float]) -> str:
    """One sign per heuristic: + good, - poor, 0 no opinion."""
    return "".join("+" if x <= good else "-" if x >= poor else "0" for x, (good, poor) in zip(stats, HEURISTICS.values()))


def features(data: np.ndarray, stats: list[float]) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, and a slot for the tenth each statistic falls in."""
    out = np.zeros(SLOTS, np.float32)
    if len(data) > 2:
        d = data.astype(np.uint32)
        mixed = d[:-2] * np.uint32(0x9E3779B1) + d[1:-1] * np.uint32(0x85EBCA77) + d[2:] * np.uint32(0xC2B2AE3D)
        out = np.sqrt(np.bincount(mixed >> np.uint32(20), minlength=SLOTS) / len(mixed)).astype(np.float32)
    for name, x, (_, poor) in zip(HEURISTICS, stats, HEURISTICS.values()):
        if x == x:
            out[zlib.crc32(f"{name}:{min(10, int(5 * x / poor))}".encode()) % SLOTS] += 0.5
    return out


def estimate_accuracies(counts: dict[str, int], rounds: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """Expectation-maximisation over vote patterns: P(good) of each, and P(poor vote | class) of each heuristic.

    Heuristics call a text poor on strong signs only, and each knows one kind of
    poor text.  So a text starts as poor if any heuristic says so, and the
    estimates then tell whose word counts.  No opinion is no evidence.
    """
    patterns = sorted(counts)
    if not patterns:
        return {}, np.empty((0, 2))
    n = np.array([counts[p] for p in patterns], float)
    poor = np.array([[v == "-" for v in p] for p in patterns], float)
    fine = np.array([[v == "+" for v in p] for p in patterns], float)
    good = np.where(poor.any(1), 0.1, 0.9)
    for _ in range(rounds):
        each = np.stack([n * (1 - good), n * good], 1)
        # By heuristic and class.  The belief that heuristics call one good text in 1,000 poor weighs as
        # much as the counts do.
        says_poor = (poor.T @ each + [0.5, 0.001 * n.sum()]) / ((poor + fine).T @ each + [1, n.sum()])
        prior = (each.sum(0) + 1) / (n.sum() + 2)
        logs = np.log(prior) + poor @ np.log(says_poor) + fine @ np.log(1 - says_poor)
        good = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return dict(zip(patterns, good.tolist())), says_poor


def fit_scorer(x: np.ndarray, good: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Weights (and, last, the bias) of a logistic scorer for soft labels, both classes weighing the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    share = np.array([(1 - good).sum(), good.sum()]) + 1.0
    importance = ((1 - good) / share[0] + good / share[1]).astype(np.float32) / 2
    for _ in range(rounds):
        off = (1 / (1 + np.exp(-(x @ weights))) - good).astype(np.float32) * importance
        speed = 0.9 * speed + (off @ x + 1e-4 * weights)
        weights = weights - 2.0 * speed
    return weights


def _votes(batches):
    for batch, data, offsets in utf8_batches(batches):
        raw = data.tobytes()
        out = [vote(statistics(raw[a:b])) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string())], ["doc_id", "votes"])


def _vectors(batches):
    for batch, data, offsets in utf8_batches(batches):
        raw = data.tobytes()
        out = []
        for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
            stats = statistics(raw[a:b])
            out.append((vote(stats), features(data[a:b], stats).astype(np.float16).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.string()),
                                          pa.array([x[1] for x in out], pa.binary())], ["votes", "vector"])


def train(docs: DataFrame, sample: int = SAMPLE, seed: int = 41) -> np.ndarray:
    """Fit the scorer on documents (doc_id, text): votes of all of them, vectors of about `sample`."""
    docs = docs.select("doc_id", "text")
    counts = {r["votes"]: r["count"] for r in
              docs.mapInArrow(_votes, "doc_id long, votes string").groupBy("votes").count().collect()}
    good, _ = estimate_accuracies(counts)
    share = min(1.0, sample / max(1, sum(counts.values())))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) < F.lit(int(share * (1 << 53)))
    drawn = docs.filter(draw).mapInArrow(_vectors, "votes string, vector binary").collect()
    x = np.array([np.frombuffer(r["vector"], np.float16) for r in drawn], np.float32).reshape(-1, SLOTS)
    return fit_scorer(x, np.array([good[r["votes"]] for r in drawn]))


def _scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of a batch of texts.  One without words cannot be poor writing: its score is 1."""
    raw, out = data.tobytes(), []
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        stats = statistics(raw[a:b])
        out.append(50.0 if stats[0] != stats[0] else features(data[a:b], stats) @ weights[:-1] + weights[-1])
    return 1 / (1 + np.exp(-np.clip(np.array(out, float), -50, 50)))


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, score (0 poor to 1 good) and kept (score of at least REJECTED) of every row."""
    def run(batches):
        for batch, data, offsets in utf8_batches(batches):
            scores = _scores(data, offsets, weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(scores >= REJECTED)],
                                             ["doc_id", "score", "kept"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, kept boolean")


def classify_documents(spark, data_dir):
    """Quality score of every document, by a scorer trained on the same table."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train(docs))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, in all their columns."""
    weights = train(docs)
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # any name may come in, one with a dot too
    text = f"c{docs.columns.index('text')}"

    def run(batches):
        for batch, data, offsets in utf8_batches(batches, text):
            yield batch.filter(pa.array(_scores(data, offsets, weights) >= REJECTED))

    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)
