from collections import Counter
from fractions import Fraction

from ratepress.llm import sharding


def test_shards_are_level_and_match_the_mixture(spark):
    rows = [(i, ("a", "b", None, "c")[min(i % 7, 3)] if i % 7 else "a", i % 5) for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, source string, slot_size int")
    got = sharding.interleave(df, "source", "doc_id", 8).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(1003))
    counts = Counter(r["shard"] for r in got)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))
    for source, n in Counter(r["source"] for r in got).items():
        each = Counter(r["shard"] for r in got if r["source"] == source)
        assert all(abs(each[s] - Fraction(n, 8)) <= 2 for s in range(8))
    again = sharding.interleave(df.repartition(5), "source", "doc_id", 8).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert sharding.interleave(df, "source", "doc_id", 8, seed=1).exceptAll(
        sharding.interleave(df, "source", "doc_id", 8)).count() > 0


def test_odd_rows(spark):
    kind = "doc_id long, source string"
    assert sharding.interleave(spark.createDataFrame([], kind), "source", "doc_id", 8).count() == 0
    got = sharding.interleave(spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], kind), "source", "doc_id", 8)
    assert sorted(r["slot"] for r in got.collect()) == [0, 0, 0]
    assert len({r["shard"] for r in got.collect()}) == 3


def test_columns_named_like_the_new_ones_stay(spark):
    rows = spark.createDataFrame([(i, "s", f"old {i}", -i, i * 2) for i in range(10)],
                                 "doc_id long, source string, shard string, slot long, `a.b` long")
    got = sharding.interleave(rows, "source", "doc_id", 2)
    assert got.columns == [*rows.columns, "shard_", "slot_"]
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(tuple(r) for r in rows.collect())
