"""Daily bulletins of banks that publish workbooks, and the check of their workbooks against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.functions.dates import month_start
from ratepress.functions.text import coerce_rate, trim_unicode
from ratepress.operators import series, stats


def bulletin_rates(bulletins: DataFrame) -> DataFrame:
    """(source, rate_date, usd_rate, eur_rate) of the bulletin issued last for each day; days without a rate are left out."""
    latest = bulletins.groupBy("source", "rate_date").agg(
        F.max_by(F.struct("usd_rate", "eur_rate"), F.struct("published_at", "bulletin_id")).alias("last"))
    rates = latest.select("source", "rate_date", *[coerce_rate(trim_unicode(F.col(f"last.{c}"))).alias(c)
                                                   for c in ("usd_rate", "eur_rate")])
    return rates.filter("usd_rate is not null or eur_rate is not null")


def period_vs_daily(periods: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """One row per workbook period and currency: its figures, those of the bank's daily rates, and the differences.

    Daily figures are the rate in force on the month's last day and the mean over
    its calendar days.  A period without daily rates stays, with nulls.
    """
    daily = series.daily_asof(daily_rates)
    ends = stats.month_end_rates(daily).unpivot(
        ["source", "month"], ["usd_end_of_month", "eur_end_of_month"], "currency", "daily_end").withColumn(
        "currency", F.upper(F.substring("currency", 1, 3)))
    means = stats.calendar_day_monthly_average(daily).withColumnRenamed("average", "daily_average")
    stated = periods.select("source", "period", month_start(F.col("period")).alias("month"), F.inline(F.array(*[
        F.struct(F.lit(c.upper()).alias("currency"), F.col(f"{c}_end_of_month").alias("workbook_end"),
                 F.col(f"{c}_monthly_average").alias("workbook_average")) for c in ("usd", "eur")])))
    key = ["source", "currency", "month"]
    difference = {f"{name}_diff": (F.col(f"workbook_{name}") - F.col(f"daily_{name}")).cast("decimal(20,8)")
                  for name in ("end", "average")}
    return stated.join(ends, key, "left").join(means, key, "left").withColumns(difference).select(
        "source", "period", "currency", "workbook_end", "daily_end", "end_diff", "workbook_average", "daily_average",
        "average_diff", "days")
