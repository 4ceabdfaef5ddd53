"""Mix overlapping sources to target weights by minimum-cost flow.

A document may belong to several sources.  Documents with the same set of
sources (a membership pattern) are interchangeable to the sources' quotas, so
the flow runs over patterns: words flow from each pattern to the sources it
belongs to, up to the source's target.  The first pass over a pattern costs
nothing and each repeat costs one more than the last.  Costs sit on the arcs
into patterns alone, so filling all flow of one pass before the next gives the
cheapest flow.

Only totals per pattern reach the driver: their number follows the distinct
source sets, not the documents.
"""

from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepress.llm.common import WORD, cells_for, free_name, hash_cell, read_table, stage, whole_row


def share_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share `total` by weight; a share stops at `most` times its size and the excess is shared again."""
    targets, open_ = {}, set(sizes)
    while open_:
        weight = sum(weights[s] for s in open_)
        left = total - sum(targets.values())
        full = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        open_ -= full
    return targets


def route_words(patterns: dict[tuple, int], quotas: dict, passes: int) -> dict[tuple, int]:
    """Words to take from each pattern so that its sources' quotas fill with the fewest repeats."""
    taken = dict.fromkeys(patterns, 0)
    left = dict(quotas)
    flow: dict = defaultdict(int)
    members = defaultdict(list)
    for p in patterns:
        for s in p:
            members[s].append(p)
    for turn in range(1, passes + 1):
        for start, size in patterns.items():
            while taken[start] < turn * size:
                # Shortest path from the pattern to a source with room, moving earlier words where needed.
                came, queue, end = {("p", start): None}, deque([("p", start)]), None
                while queue and end is None:
                    kind, node = here = queue.popleft()
                    near = ([("s", s) for s in node] if kind == "p"
                            else [("p", p) for p in members[node] if flow[p, node] > 0])
                    for x in near:
                        if x not in came:
                            came[x] = here
                            queue.append(x)
                            if x[0] == "s" and left[x[1]] > 0:
                                end = x
                                break
                if end is None:
                    break
                steps, at = [], end
                while came[at] is not None:
                    steps.append((came[at], at))
                    at = came[at]
                amount = min([turn * size - taken[start], left[end[1]],
                              *(flow[b[1], a[1]] for a, b in steps if a[0] == "s")])
                for a, b in steps:
                    if a[0] == "p":
                        flow[a[1], b[1]] += amount
                    else:
                        flow[b[1], a[1]] -= amount
                taken[start] += amount
                left[end[1]] -= amount
    return taken


def mix(rows: DataFrame, key: str, members: str, size: str, weigh, share: float = 1.5, most: int = 2,
        seed: int = 29) -> DataFrame:
    """Add `repeats`: how often the mix takes each row (0 to `most`).

    `members` is an array of source names (null is a source too), `size` the
    row's words.  `weigh` maps the sorted source names to weights.  The sources
    share `share` times all words, at most `most` times their own.  Rows of a
    pattern are taken in the order of a seeded hash of `key` up to its words;
    the last is taken if that comes nearer.  Rows of size 0 are taken as often
    as whole passes go.  Returns (rows, targets by source).  If `rows` has a column
    named `repeats`, it stays and the new one is `repeats_`.
    """
    added = free_name(rows, "repeats")
    label = F.transform(F.array_distinct(F.col(members)), lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("~")))
    keyed = rows.select(whole_row(rows).alias("_row"),
                        F.array_sort(label).alias("_pattern"), F.col(size).cast("long").alias("_size"),
                        F.xxhash64(F.lit(seed), F.col(key)).alias("_hash"))
    found = keyed.groupBy("_pattern").agg(F.sum("_size").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    patterns = {tuple(r["_pattern"]): r["words"] for r in found}
    sizes: dict = defaultdict(int)
    for p, words in patterns.items():
        for s in p:
            sizes[s] += words
    names = sorted(sizes)  # "~" (null) sorts behind "="
    weights = dict(zip(names, weigh([None if s == "~" else s[1:] for s in names]), strict=True))
    targets = share_targets(sizes, weights, share * sum(patterns.values()), most)
    taken = route_words(patterns, {s: round(t) for s, t in targets.items()}, most)

    plan = rows.sparkSession.createDataFrame(
        [(list(p), taken[p] // size if size else 0, taken[p] % size if size else 0) for p, size in patterns.items()],
        "_pattern array<string>, _passes long, _rest long")
    cells = cells_for(sum(r["n"] for r in found))
    keyed = keyed.withColumn("_cell", hash_cell("_hash", cells))
    before = Window.partitionBy("_pattern").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(keyed.groupBy("_pattern", "_cell").agg(F.sum("_size").alias("_words"))
                   .select("_pattern", "_cell", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_start"))
                   .join(plan, "_pattern"), "mix-cells")
    within = (Window.partitionBy("_pattern", "_cell").orderBy("_hash", "_row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("_start") + F.sum("_size").over(within) - F.col("_size") / 2
    mixed = (keyed.join(starts, ["_pattern", "_cell"])
             .withColumn("_repeats", (F.col("_passes") + (middle < F.col("_rest")).cast("int")).cast("int"))
             .select("_row.*", F.col("_repeats").alias(added)))
    return mixed, {None if s == "~" else s[1:]: (sizes[s], t) for s, t in targets.items()}


def cycle_weights(names: list) -> list[int]:
    """Weights 3, 1, 2, repeating, for sources in order."""
    return [(3, 1, 2)[i % 3] for i in range(len(names))]


def word_counts(docs: DataFrame) -> DataFrame:
    """Each document's id, source and number of words, written once so that texts are read once."""
    words = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    return stage(docs.select("doc_id", "source", words.alias("size")), "word-counts")


def mix_documents(spark, data_dir):
    """Words the mix takes of every document, with its source's size and target."""
    counts = word_counts(read_table(spark, data_dir, "documents"))
    mixed, targets = mix(counts.withColumn("members", F.array("source")), "doc_id", "members", "size", cycle_weights)
    goals = spark.createDataFrame([(s, size, target) for s, (size, target) in targets.items()],
                                  "_source string, source_size long, target double")
    return mixed.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "source",
        "repeats")


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them, in all their columns: left out, once, or repeated as further rows."""
    mixed, _ = mix(word_counts(docs).withColumn("members", F.array("source")), "doc_id", "members", "size",
                   cycle_weights)
    repeats = stage(mixed.groupBy("doc_id").agg(F.max("repeats").alias("repeats")).filter("repeats > 0"), "mix-repeats")
    rows = docs.select(whole_row(docs).alias("row"), F.col("doc_id").alias("id"))
    return (rows.join(repeats.hint("merge"), F.col("id").eqNullSafe(F.col("doc_id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*"))
