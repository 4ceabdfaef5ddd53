import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratepress.llm import backoff_lm


def brute(texts, trains, order):
    """(tokens, known, train tokens, base score, score) of each text, word by word."""
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    lines = [["<"] * (order - 1) + re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [">"] for t in texts]
    counts, states = Counter(), Counter()
    for line, train in zip(lines, trains):
        for i in range(order - 1, len(line) if train else 0):
            for n in range(order):
                counts[tuple(line[i - n:i + 1])] += 1
                states[tuple(line[i - n:i])] += 1
    single = {k: c for k, c in counts.items() if len(k) == 1}
    total, types = sum(single.values()), len(single)
    fresh = [(sum(c == 1 for k, c in counts.items() if len(k) == n) + 1) / (total + 2) for n in range(2, order + 1)]
    out = []
    for line in lines:
        base = score = known = 0
        for i in range(order - 1, len(line)):
            p = (counts[(line[i],)] + 1) / (total + types + 1)
            base, known = base + math.log10(p), known + (counts[(line[i],)] > 0)
            for n in range(1, order):
                state = states[tuple(line[i - n:i])]
                if state:
                    p = (1 - fresh[n - 1]) * counts[tuple(line[i - n:i + 1])] / state + fresh[n - 1] * p
            score += math.log10(p)
        out.append((len(line) - order + 1, known, total, base, score))
    return out


TEXTS = ["the cat sat on the mat", "The cat sat  on\tthe hat", "a dog", None, "", "  ", "the", "THE CAT", "é É the cat",
         "the cat sat on the mat", "unseen words only", "on the mat the cat sat " * 30, "a b c d e f g " * 9]


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("chunk", [40, 1 << 24])
def test_scores_equal_brute_force(spark, monkeypatch, documents, order, chunk):
    monkeypatch.setattr(backoff_lm, "CELL", 5)
    docs = documents(TEXTS)
    got = {r["doc_id"]: tuple(r)[2:] for r in backoff_lm.score_texts(docs, F.col("doc_id") % 3 != 2, order, chunk).collect()}
    want = brute(TEXTS, [i % 3 != 2 for i in range(len(TEXTS))], order)
    assert sorted(got) == list(range(len(TEXTS)))
    for i, row in enumerate(want):
        assert got[i] == pytest.approx(row), TEXTS[i]


def test_odd_rows(spark, documents):
    assert backoff_lm.score_texts(documents([]), F.lit(True)).count() == 0
    got = backoff_lm.score_texts(documents([(None, "a b"), (1, "a b"), (1, "a b")]), F.lit(None).cast("boolean")).collect()
    assert [tuple(r)[1:] for r in got] == [(False, 3, 0, 0, 0.0, 0.0)] * 3


def test_long_texts_are_cut_between_words():
    import numpy as np
    data = np.frombuffer(b"ab cd ef gh " * 3_000_000, np.uint8)
    parts = backoff_lm._cuts(data, 1, 16 << 20)
    assert len(parts) == 3 and parts[0][0] == 0 and parts[-1][1] == len(data)
    for (_, end, _), (start, _, lead) in zip(parts, parts[1:]):
        assert lead == 1 and len(data[start:end].tobytes().split()) == 1


def test_held_out_copies_gain_from_longer_histories(spark, documents):
    texts = [f"word{i % 7} follows word{i % 5} and then word{i % 7} again" for i in range(60)]
    got = backoff_lm.score_texts(documents(texts), F.col("doc_id") % 6 != 0).filter("not trains").collect()
    assert len(got) == 10 and all(r["score"] > r["base_score"] + 1 for r in got)


def test_packed_keys_come_back():
    import numpy as np
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 1000, dtype=np.uint64))
    assert (backoff_lm.unpack_keys(backoff_lm.pack_keys(keys)) == keys).all()
    assert len(backoff_lm.unpack_keys(b"")) == 0
