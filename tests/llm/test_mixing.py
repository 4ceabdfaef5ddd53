import pytest

from ratepress.llm import mixing


def test_targets_stop_at_twice_the_size_and_share_the_excess():
    got = mixing.share_targets({"a": 100, "b": 10, "c": 50}, {"a": 1, "b": 3, "c": 2}, 240, 2)
    assert got["b"] == 20 and got["c"] == 100 and got["a"] == pytest.approx(120)
    assert mixing.share_targets({"a": 10}, {"a": 1}, 15, 2) == {"a": 15}
    assert mixing.share_targets({}, {}, 0, 2) == {}


def test_flow_moves_shared_documents_to_the_source_that_needs_them():
    # Only the pattern (a, b) can serve b; a must then live on its own documents.
    taken = mixing.route_words({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, 2)
    assert taken == {("a",): 10, ("a", "b"): 10}
    # Repeats come last: 5 words are repeated, no more.
    taken = mixing.route_words({("a",): 10, ("a", "b"): 10}, {"a": 15, "b": 10}, 2)
    assert sum(taken.values()) == 25 and max(taken.values()) <= 20


def test_flow_is_the_cheapest():
    from itertools import product
    patterns, quotas = {("a",): 2, ("a", "b"): 3, ("b", "c"): 2, ("c",): 1}, {"a": 4, "b": 3, "c": 4}

    def feasible(take):
        # Hall's condition for each set of sources the taken words must fit in.
        names = list(patterns)
        return all(sum(take[i] for i, p in enumerate(names) if set(p) <= set(s)) <= sum(quotas[x] for x in s)
                   for s in ("a", "b", "c", "ab", "ac", "bc", "abc"))
    best = max((sum(t), -sum(max(0, x - n) for x, n in zip(t, patterns.values())))
               for t in product(*(range(2 * n + 1) for n in patterns.values())) if feasible(t))
    taken = mixing.route_words(patterns, quotas, 2)
    assert (sum(taken.values()), -sum(max(0, taken[p] - n) for p, n in patterns.items())) == best


def test_mix_meets_targets(spark):
    rows = [(i, "abc"[i % 3] if i % 4 else None, i % 11) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    from pyspark.sql import functions as F
    mixed, targets = mixing.mix(df.withColumn("members", F.array("source")), "doc_id", "members", "size",
                                mixing.cycle_weights)
    got = mixed.collect()
    assert len(got) == 2000 and {r["repeats"] for r in got} <= {0, 1, 2}
    for source, (size, target) in targets.items():
        assert size == sum(r[2] for r in rows if r[1] == source)
        assert abs(sum(r["repeats"] * r["size"] for r in got if r["source"] == source) - target) <= 10
    again, _ = mixing.mix(df.repartition(3).withColumn("members", F.array("source")), "doc_id", "members", "size",
                          mixing.cycle_weights)
    assert sorted(map(str, got)) == sorted(map(str, again.collect()))


def test_odd_rows(documents):
    assert mixing.take_mix(documents([])).count() == 0
    assert mixing.take_mix(documents([None, "", "  "])).count() == 0
    docs = documents([(1, "one two", "a"), (1, "one two", "a"), (2, "x " * 50, None), (3, None, "a")])
    got = mixing.take_mix(docs)
    assert got.columns == docs.columns and got.count() >= 3
