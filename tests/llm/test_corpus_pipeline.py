import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_one_clean_copy(spark, documents):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    clean = [" ".join(rng.choice(words) for _ in range(120)) for _ in range(60)]
    poor = [" ".join(w.upper() + "!!" for w in t.split()) for t in clean[:8]]
    near = [t + " " + words[0] for t in clean[:10]]
    docs = documents([*clean, *clean[:5], *near, *poor, None])
    columns = docs.columns
    for name, step in corpus_pipeline.STAGES[:3]:
        docs = step(spark, docs, None)
        assert docs.columns == columns
        docs = docs.cache()
    left = {r["text"] for r in docs.collect() if r["text"]}
    assert len(left) == 60 and not left & set(poor)
    mixed = corpus_pipeline.mix_sources(spark, docs, None)
    assert mixed.columns == columns
    coded = corpus_pipeline.encode(spark, mixed, None).collect()
    assert coded and all(r["decodes"] for r in coded)


def test_empty_table(spark, documents):
    docs = documents([])
    for _, step in corpus_pipeline.STAGES:
        docs = step(spark, docs, None)
    assert docs.count() == 0


def test_stages_keep_columns_of_any_name(spark, documents):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    docs = documents([" ".join(rng.choice(words) for _ in range(80)) for _ in range(20)])
    names = ["_id", "_sha", "_turn", "_row", "row", "id", "sha", "shard", "slot", "repeats", "key", "node", "a.b"]
    docs = docs.select("*", *[F.concat(F.lit(f"{n} of "), "doc_id").alias(n) for n in names])
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, None)
        assert docs.columns[-len(names):] == names
        docs = docs.cache()
        for row in docs.collect():
            assert [row[n] for n in names] == [f"{n} of {row['doc_id']}" for n in names]
    assert docs.count() > 10
