"""Cross-rate spread and reject counts checked by plain Python over the collected inputs."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from ratepress import jobs
from ratepress.plans import reports
from ratepress.sources.tables import read_all


def test_cross_rate_spread_matches_python(spark, small_dir):
    daily = jobs.daily_asof(spark, small_dir).collect()
    by_day = defaultdict(list)
    for r in daily:
        if r["usd_rate"] is not None and r["eur_rate"] is not None and r["usd_rate"] > 0:
            by_day[r["rate_date"]].append((r["eur_rate"] / r["usd_rate"]).quantize(Decimal("1E-8"), ROUND_HALF_UP))
    got = {r["rate_date"]: r for r in jobs.cross_rate_spread(spark, small_dir).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        row = got[day]
        assert row["n_sources"] == len(values)
        assert row["min_cross"] == values[0] and row["max_cross"] == values[-1]
        assert row["spread"] == values[-1] - values[0]
        assert row["median_cross"] == values[math.ceil(len(values) / 2) - 1]


def test_rejects_by_reason_counts_every_reject(spark, small_dir):
    p, pub, w = read_all(spark, small_dir)
    rejects = reports.report_daily_sources(p, pub, w).rejects.collect()
    want = Counter((r["source"], r["reason"]) for r in rejects)
    got = {(r["source"], r["reason"]): r["rejects"] for r in jobs.rejects_by_reason(spark, small_dir).collect()}
    assert got == dict(want)
