import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from ratepress.llm import suffix_dedup as suffix


def test_suffixes_come_in_order():
    rng = np.random.default_rng(2)
    texts = [b"", b"a", b"aaaa", b"banana", b"mississippi" * 30, bytes(range(256)) * 3, b"ab" * 500 + b"a" * 400]
    texts += [bytes(rng.integers(97, 97 + k, n, dtype=np.uint8)) for k in (1, 2, 4, 26) for n in (2, 3, 50, 2000)]
    for raw in texts:
        with np.errstate(over="ignore"):
            got = suffix.suffix_array(np.frombuffer(raw, np.uint8)).tolist()
        assert sorted(got) == list(range(len(raw)))
        cut = [raw[i:i + 100] for i in got]
        assert cut == sorted(cut)


def brute(rows):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = True
            else:
                seen.add(raw[at:at + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.append((i, len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


def sample():
    rng = random.Random(12)
    prose = lambda n: "".join(rng.choice("abcdefgh éß\n") for _ in range(n))
    shared = [prose(n) for n in (80, 99, 100, 101, 180, 400)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 1000, "ab" * 300, prose(5000)]
    texts += [prose(rng.randint(0, 60)) + rng.choice(shared) + prose(rng.randint(0, 300)) + rng.choice(shared)
              for _ in range(150)]
    texts += [texts[7], texts[7][:2500] + "!" + texts[7][2500:]]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, shared[-1])]


@pytest.mark.parametrize("shard", [1 << 20, 2000])
def test_equals_brute_force(documents, monkeypatch, shard):
    monkeypatch.setattr(suffix, "SHARD_BYTES", shard)
    rows = sample()
    got = suffix.repeated_passages(documents(rows)).drop("removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute(rows), key=str)


def test_a_common_line_is_spread_over_shards(documents, monkeypatch):
    monkeypatch.setattr(suffix, "CROWD", 20)
    monkeypatch.setattr(suffix, "SHARD_BYTES", 2000)
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice("abcdefgh éß\n") for _ in range(n))
    line = "All rights reserved by the owners of this page."
    rows = sample() + [(1000 + i, prose(150) + line + prose(150)) for i in range(300)]
    rows += [(2000 + i, rows[-1 - i][1][40:260]) for i in range(20)]
    docs = documents(rows)
    crowded = suffix.crowded_anchors(docs)
    assert len(crowded)
    got = suffix.repeated_passages(docs).drop("removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute(rows), key=str)

    # The texts around crowded anchors stay out of the suffix arrays.
    placed = []
    for i, text in rows[-320:-20]:
        raw = np.frombuffer(text.encode(), np.uint8)
        spans = [(a, s, e - s + 100) for _, s, e, a in zip(*suffix.anchors(raw, np.array([0, len(raw)]))) if a in crowded]
        placed.append({"doc": i, "key": i, "text": text, "spans": [np.array(spans, suffix.SPAN).tobytes()]})
    out = pa.Table.from_batches(suffix._stretches(50, crowded)([pa.RecordBatch.from_pylist(placed)])).to_pylist()
    assert {len(r["stretch"]) for r in out if r["stretch"]} == {16} and len({r["cell"] for r in out}) == 50


def test_odd_rows(documents):
    assert suffix.repeated_passages(documents([])).count() == 0
    text = "A passage that is long enough to be removed if it stood twice in different documents of this table. "
    got = suffix.repeated_passages(documents([(1, text), (1, text), (2, text)])).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(1, 0), (1, 0), (2, len(text))]
