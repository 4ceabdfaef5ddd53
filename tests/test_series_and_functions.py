"""Series operators against brute-force Python, and scalar functions on edge cases."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ratepress.functions import dates, numbers, text
from ratepress.operators import series, stats

PIVOT = "source string, rate_date date, usd_rate decimal(20,8), eur_rate decimal(20,8)"


def _random_pivot(seed):
    rnd = random.Random(seed)
    rows = []
    for s in range(3):
        day = date(2024, 1, 1) + timedelta(days=rnd.randint(0, 20))
        for _ in range(rnd.randint(1, 12)):
            usd = None if rnd.random() < 0.3 else Decimal(rnd.randint(100, 999)) / 10
            eur = None if rnd.random() < 0.3 else Decimal(rnd.randint(100, 999)) / 10
            if usd is None and eur is None:
                usd = Decimal("1.5")
            rows.append((f"s{s}", day, usd, eur))
            day += timedelta(days=rnd.randint(1, 5))
    return rows


def _brute_daily(rows):
    out = {}
    by_source = {}
    for s, d, u, e in rows:
        by_source.setdefault(s, {})[d] = (u, e)
    for s, days in by_source.items():
        first, last = min(days), max(days)
        lu = le = None
        d = first
        while d <= last:
            if d in days:
                u, e = days[d]
                lu = u if u is not None else lu
                le = e if e is not None else le
            out[(s, d)] = (lu, le, d not in days)
            d += timedelta(days=1)
    return out


def _as_dict(df):
    return {(r["source"], r["rate_date"]): (r["usd_rate"], r["eur_rate"], r["is_filled"]) for r in df.collect()}


def test_daily_asof_matches_brute_force_and_reindex_plus_fill(spark):
    for seed in range(4):
        rows = _random_pivot(seed)
        pivot = spark.createDataFrame(rows, PIVOT)
        daily = series.daily_asof(pivot)
        assert _as_dict(daily) == _brute_daily(rows)
        combined = series.forward_fill(series.calendar_reindex(pivot).withColumnRenamed("observed", "obs"))
        combined = combined.withColumn("is_filled", ~F.col("obs")).drop("obs")
        assert _as_dict(combined) == _as_dict(daily)


def test_forward_fill_is_idempotent_and_independent_of_partitioning(spark):
    pivot = spark.createDataFrame(_random_pivot(7), PIVOT)
    once = series.forward_fill(pivot)
    twice = series.forward_fill(once)
    spread = series.forward_fill(pivot.repartition(5))
    key = ["source", "rate_date"]
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(spread.collect())
    assert once.count() == pivot.count()
    assert sorted(r[0] for r in once.select(*key).collect()) == sorted(r[0] for r in pivot.select(*key).collect())


def test_trim_edges_and_stale_runs(spark):
    rows = [("a", date(2024, 1, 1), Decimal(1), None), ("a", date(2024, 1, 4), Decimal(2), None),
            ("a", date(2024, 1, 6), Decimal(3), None), ("b", date(2024, 1, 1), Decimal(1), None),
            ("b", date(2024, 1, 2), Decimal(1), None)]
    daily = series.daily_asof(spark.createDataFrame(rows, PIVOT))
    trimmed = series.trim_edges(daily)
    assert sorted((r["source"], r["rate_date"].day) for r in trimmed.collect()) == [("a", d) for d in (2, 3, 4, 5)]
    runs = sorted(tuple(r) for r in stats.stale_quote_runs(daily).select("source", "run_start", "run_end", "days")
                  .collect())
    assert runs == [("a", date(2024, 1, 2), date(2024, 1, 3), 2), ("a", date(2024, 1, 5), date(2024, 1, 5), 1)]


def test_pivot_rates_averages_exactly_and_drops_empty_dates(spark):
    q = spark.createDataFrame([
        ("s", "EUR", date(2025, 6, 10), Decimal("18.4")), ("s", "EUR", date(2025, 6, 10), Decimal("18.6")),
        ("s", "USD", date(2025, 6, 10), Decimal("16.1")), ("s", "EUR", date(2025, 6, 11), None),
        ("s", "USD", date(2025, 6, 12), Decimal("0.00000001")), ("s", "USD", date(2025, 6, 12), Decimal("0.00000002")),
    ], "source string, currency string, rate_date date, rate decimal(20,8)")
    got = {r["rate_date"].day: (r["usd_rate"], r["eur_rate"]) for r in series.pivot_rates(q).collect()}
    assert got == {10: (Decimal("16.10000000"), Decimal("18.50000000")), 12: (Decimal("0.00000002"), None)}


def test_rounded_mean_is_exact_half_up(spark):
    cases = [["1.0312", "1.0313"], ["0.00005"], ["-1.03125"], ["2", "3", "3"], ["1E-8", "0"]]
    rows = [(i, Decimal(v)) for i, vals in enumerate(cases) for v in vals]
    df = spark.createDataFrame(rows, "g int, v decimal(20,8)")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(
        numbers.rounded_mean(F.sum("v"), F.count("v"), 4).alias("m")).collect()}
    for i, vals in enumerate(cases):
        exact = sum(Decimal(v) for v in vals) / len(vals)
        assert got[i] == exact.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP), (vals, got[i])


def test_cp1251_decoding_matches_the_codec(spark):
    raw = bytes(range(256))
    got = spark.createDataFrame([(raw,)], "b binary").select(text.cp1251_text(F.col("b")).alias("t")).first()["t"]
    assert got == raw.decode("cp1251", errors="replace")
    assert got[0x98] == "�" and len(got) == 256


def test_text_and_date_helpers(spark):
    row = spark.createDataFrame([("<b>&nbsp; 1,5\t</b>", "1.6.2025", "2025-06-01", "06/01/2025")],
                                "h string, a string, b string, c string").select(
        text.cell_text(F.col("h")).alias("cell"),
        text.rate_text_to_number(text.cell_text(F.col("h")), F.lit(","), F.lit(None)).alias("rate"),
        dates.parse_date_any(F.col("a")).alias("a"), dates.parse_date_any(F.col("b")).alias("b"),
        dates.parse_date_any(F.col("c")).alias("c"),
        dates.report_month(F.lit(date(2024, 3, 31))).alias("m1"), dates.report_month(F.lit(date(2025, 1, 1))).alias("m2"),
        dates.month_label(F.lit(date(2025, 6, 1))).alias("label"),
        numbers.plain_decimal_text(F.lit(Decimal("18.50000000")).cast("decimal(20,8)")).alias("p1"),
        numbers.plain_decimal_text(F.lit(Decimal("16")).cast("decimal(20,8)")).alias("p2"),
    ).first()
    assert row["cell"] == "1,5" and row["rate"] == Decimal("1.5")
    assert row["a"] == date(2025, 6, 1) and row["b"] == date(2025, 6, 1) and row["c"] is None
    assert row["m1"] == date(2024, 2, 1) and row["m2"] == date(2024, 12, 1)
    assert row["label"] == "June, 2025" and row["p1"] == "18.5" and row["p2"] == "16"
