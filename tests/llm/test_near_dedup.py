import random
import re

import numpy as np

from ratepress.llm import near_dedup
from ratepress.llm.components import components


def shingles(text, words):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())


def brute(rows, words, percent=80):
    sets = [shingles(t, words) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), least[group[i]], rows[i][0] == least[group[i]]) for i in range(len(rows)))


def sample():
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5))) for _ in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two", "One  two", "two one", "É é", "é é", "a\xa0b c", "a b c"]
    for size in (3, 8, 20, 27, 33, 60, 300):
        for _ in range(6):
            base = [rng.choice(words) for _ in range(size)]
            texts.append(" ".join(base))
            for rate in (0.01, 0.03, 0.05, 0.05, 0.08, 0.1, 0.15):
                texts.append(" ".join(rng.choice(words) if rng.random() < rate else w for w in base))
    line = "this very common line stands in many of the texts and is long enough to matter"
    texts += [f"{line} {' '.join(rng.choice(words) for _ in range(n % 40))}" for n in range(150)]
    texts += ["word " * 20_000 + str(n) for n in (1, 2)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_brute_force(documents):
    rows = sample()
    for words in (2, 5):
        got = near_dedup.near_duplicates(documents(rows), words=words).collect()
        assert sorted(map(tuple, got)) == brute(rows, words)


def test_lists_are_split_into_blocks(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    monkeypatch.setattr(near_dedup, "CELL", 50)
    rows = sample()
    got = near_dedup.near_duplicates(documents(rows), words=2).collect()
    assert sorted(map(tuple, got)) == brute(rows, 2)


def test_odd_rows(documents):
    assert near_dedup.near_duplicates(documents([])).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (4, "x y z"), (None, "only here"), (None, None)]
    got = near_dedup.near_duplicates(documents(rows)).collect()
    assert len(got) == 6 and {r["component_id"] for r in got if r["n_shingles"]} == {4, None}
    kept = near_dedup.drop_near_copies(documents([(1, "a b c d e f"), (2, "A b c d e f"), (3, "g")]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3] and kept.columns[0] == "doc_id"


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(-5, 200), (200, -5), (7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)} | {200: -5}
    assert got == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_hashes_follow_words():
    text = "Ab cd\x0bAB  cd ab".encode()
    sets = list(near_dedup.shingle_sets(np.frombuffer(text, np.uint8), np.array([0, 6, 11, 11, len(text)]), 2))
    assert [len(s) for s in sets] == [1, 1, 0, 1]
