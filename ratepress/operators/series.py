"""Daily series per source: pivot, bounds, calendar, forward fill and trimming.

A series is keyed by source; both currencies share its calendar.  Windows are
partitioned by source and ordered by date, so each task sorts at most one
row per calendar day of a source, whatever the number of landings behind it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepress.functions.numbers import rounded_mean

CURRENCIES = {"USD": "usd_rate", "EUR": "eur_rate"}


def pivot_rates(quotes: DataFrame, keys=("source",)) -> DataFrame:
    """Long quotes to one row per (keys, rate_date) with usd_rate and eur_rate.

    Repeated quotes of a date are averaged exactly and rounded half up to 8
    decimals.  Currencies are picked by explicit name; dates where both are
    null do not appear.
    """
    aggs = []
    for code, name in CURRENCIES.items():
        value = F.when(F.col("currency") == code, F.col("rate"))
        aggs += [F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_n")]
    # Filtering on counts, not on the means themselves, has each mean worked out once.
    grouped = quotes.groupBy(*keys, "rate_date").agg(*aggs).filter(
        " or ".join(f"{n}_n > 0" for n in CURRENCIES.values()))
    return grouped.select(*keys, "rate_date", *[
        rounded_mean(F.col(f"{n}_sum"), F.col(f"{n}_n"), 8).alias(n) for n in CURRENCIES.values()])


def date_bounds(pivoted: DataFrame, keys=("source",)) -> DataFrame:
    """First and last quoted date per series, whatever the currency."""
    return pivoted.groupBy(*keys).agg(F.min("rate_date").alias("first_date"), F.max("rate_date").alias("last_date"))


def _series_window(keys):
    return Window.partitionBy(*keys).orderBy("rate_date")


def forward_fill(df: DataFrame, keys=("source",), values=("usd_rate", "eur_rate")) -> DataFrame:
    """Each value becomes the latest non-null value on or before its row; never looks ahead."""
    w = _series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in values else F.col(c)
                       for c in df.columns])


def _spread(df: DataFrame, keys, values, filled_values: bool) -> DataFrame:
    """Give every day from a row's date up to the day before the next row's date one row."""
    w = _series_window(keys)
    nxt = F.lead("rate_date").over(w)
    with_next = df.withColumn("next_date", nxt)
    day = F.explode(F.sequence(F.col("rate_date"),
                               F.coalesce(F.date_sub(F.col("next_date"), 1), F.col("rate_date"))))
    spread = with_next.select(*keys, F.col("rate_date").alias("observed_on"), *values, day.alias("rate_date"))
    first_day = F.col("rate_date") == F.col("observed_on")
    cols = [F.col(v) if filled_values else F.when(first_day, F.col(v)).alias(v) for v in values]
    return spread.select(*keys, "rate_date", *cols, first_day.alias("observed"))


def calendar_reindex(pivoted: DataFrame, keys=("source",), values=("usd_rate", "eur_rate")) -> DataFrame:
    """One row per day from each series' first to last date; unquoted days are null, observed false."""
    return _spread(pivoted, list(keys), list(values), filled_values=False)


def daily_asof(pivoted: DataFrame, keys=("source",), values=("usd_rate", "eur_rate")) -> DataFrame:
    """Dense daily series: each day takes each value's latest non-null on or before it.

    Equals calendar_reindex followed by forward_fill, but needs one window and
    no calendar join: every observed row is spread over the days up to the next
    observed date.
    """
    filled = forward_fill(pivoted.select(*keys, "rate_date", *values), keys, values)
    out = _spread(filled, list(keys), list(values), filled_values=True)
    return out.withColumn("is_filled", ~F.col("observed")).drop("observed")


def trim_edges(daily: DataFrame, keys=("source",), n: int = 1) -> DataFrame:
    """Drop the first and last `n` rows of each series in date order (positional mode)."""
    w = _series_window(keys)
    w_all = Window.partitionBy(*keys)
    ranked = daily.withColumn("_rn", F.row_number().over(w)).withColumn("_cnt", F.count(F.lit(1)).over(w_all))
    return ranked.filter((F.col("_rn") > n) & (F.col("_rn") <= F.col("_cnt") - n)).drop("_rn", "_cnt")
