import hashlib
import random
from collections import defaultdict

import numpy as np

from ratepress.llm import exact_dedup


def brute(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    out = []
    for i, t in rows:
        known = [x for x in groups[t or ""] if x is not None]
        keep = max(known, default=None)
        out.append((i, keep, len(groups[t or ""]), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    return sorted(out, key=str)


def sample():
    rng = random.Random(5)
    long = "".join(rng.choice("abcdé \n") for _ in range(60_000))
    texts = ["", None, "a", "a", "b" * 200_000, "b" * 200_000, "b" * 199_999, long, long, "x" + long, long + "x",
             long[:30_000] + "!" + long[30_001:], "Ä", "ä", "Ä", "a ", "same", "same", "same"]
    rows = list(enumerate(texts))
    return [*rows, (3, "a"), (7, "another text under a used id"), (None, "no id"), (None, "same")]


def test_equals_brute_force(documents):
    rows = sample()
    got = exact_dedup.exact_duplicates(documents(rows))
    assert sorted(map(tuple, got.collect()), key=str) == brute(rows)


def test_chunks_that_share_a_hash_stay_apart(documents):
    rows = sample()
    got = exact_dedup.exact_duplicates(documents(rows), key=lambda chunk: bytes([len(chunk) % 2]))
    assert sorted(map(tuple, got.collect()), key=str) == brute(rows)


def test_empty_table(documents):
    assert exact_dedup.exact_duplicates(documents([])).count() == 0


def test_chunks_cover_the_text_and_follow_content():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 100_000, dtype=np.uint8)
    gear = exact_dedup._gear()
    cuts = exact_dedup.cut_points(data, gear)
    found = exact_dedup.chunks_of(0, len(data), cuts)
    assert found[0][0] == 0 and found[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(found, found[1:]))
    moved = np.concatenate([rng.integers(0, 256, 77, dtype=np.uint8), data])
    again = exact_dedup.chunks_of(0, len(moved), exact_dedup.cut_points(moved, gear))
    assert len({data[a:b].tobytes() for a, b in found} & {moved[a:b].tobytes() for a, b in again}) > 15


def test_dropping_copies_keeps_one_of_each_text(documents):
    kept = exact_dedup.drop_exact_copies(documents([(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b")]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5]
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
