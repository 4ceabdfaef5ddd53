"""Every series job against plain Python over the same quotes, day by day."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ratepress import jobs

CODES = ("USD", "EUR")


def mean(values, places):
    return (sum(values) / Decimal(len(values))).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) if values else None


@pytest.fixture(scope="module")
def quotes(spark, small_dir):
    return jobs.normalised_quotes(spark, small_dir).collect()


@pytest.fixture(scope="module")
def daily(quotes):
    """{source: [(day, (usd, eur), observed), ...]} on every day between the first and the last quote."""
    found = defaultdict(lambda: defaultdict(list))
    for r in quotes:
        if r["rate"] is not None:
            found[r["source"]][r["rate_date"]].append((r["currency"], r["rate"]))
    out = {}
    for source, days in found.items():
        held, line, day = [None, None], [], min(days)
        while day <= max(days):
            for i, code in enumerate(CODES):
                held[i] = mean([x for c, x in days.get(day, ()) if c == code], 8) or held[i]
            line.append((day, tuple(held), day in days))
            day += timedelta(1)
        out[source] = line
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def by_month(daily):
    months = defaultdict(list)
    for source, line in daily.items():
        for day in line:
            months[source, day[0].replace(day=1)].append(day)
    return months


def test_daily_series(spark, small_dir, daily):
    want = [(s, d, *v, not seen) for s, line in daily.items() for d, v, seen in line]
    got = jobs.daily_asof(spark, small_dir).select("source", "rate_date", "usd_rate", "eur_rate", "is_filled")
    assert rows(got) == sorted(want, key=str)
    bounds = jobs.date_bounds(spark, small_dir).select("source", "first_date", "last_date")
    assert rows(bounds) == sorted(((s, line[0][0], line[-1][0]) for s, line in daily.items()), key=str)


def test_calendar_day_averages(spark, small_dir, daily):
    want = []
    for (source, month), days in by_month(daily).items():
        for i, code in enumerate(CODES):
            values = [v[i] for _, v, _ in days if v[i] is not None]
            want.append((source, code, month, mean(values, 4), len(values)))
    got = jobs.calendar_day_monthly_average(spark, small_dir).select("source", "currency", "month", "average", "days")
    assert rows(got) == sorted(want, key=str)


def test_month_ends_and_coverage(spark, small_dir, daily):
    ends, coverage = [], []
    for (source, month), days in by_month(daily).items():
        last, values, _ = days[-1]
        if (last + timedelta(1)).day == 1:
            ends.append((source, month, *values))
        coverage.append((source, month, len(days), sum(seen for *_, seen in days),
                         *(sum(v[i] is None for _, v, _ in days) for i in (0, 1))))
    assert rows(jobs.month_end_rates(spark, small_dir)) == sorted(ends, key=str)
    assert rows(jobs.series_coverage(spark, small_dir)) == sorted(coverage, key=str)


def test_quotes_as_returned(spark, small_dir, quotes):
    months, dates = defaultdict(list), defaultdict(list)
    for r in quotes:
        months[r["source"], r["currency"], r["rate_date"].replace(day=1)].append(r["rate"])
        dates[r["source"], r["currency"], r["rate_date"]].append(r["rate"])
    known = {k: sorted(x for x in v if x is not None) for k, v in months.items()}
    means = jobs.monthly_mean(spark, small_dir).select("source", "currency", "month", "mean", "n_rows", "n_values")
    assert rows(means) == sorted(((*k, mean(known[k], 4), len(v), len(known[k])) for k, v in months.items()), key=str)
    medians = jobs.approx_monthly_median_rate(spark, small_dir).select("source", "currency", "month", "median", "n")
    assert rows(medians) == sorted(((*k, v[(len(v) - 1) // 2], len(v)) for k, v in known.items() if v), key=str)
    twice = jobs.duplicate_dates(spark, small_dir).select("source", "currency", "rate_date", "n_rows", "n_distinct")
    assert rows(twice) == sorted(((*k, len(v), len(set(v) - {None})) for k, v in dates.items() if len(v) > 1), key=str)
