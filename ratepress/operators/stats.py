"""Monthly statistics and data-quality views over quotes, series and landings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepress.functions.dates import month_end, month_start
from ratepress.functions.numbers import rounded_mean

# Layouts whose payloads are due on their request day; the rest are due at month end.
DAILY_DUE_LAYOUTS = ["fixed_cells", "keyed_value", "json_rate"]


def monthly_mean(quotes: DataFrame, keys=("source", "currency")) -> DataFrame:
    """Unweighted mean per series and month over the quotes as returned.

    Every row counts (a repeated date counts twice); unparseable rates are
    skipped.  The exact mean is rounded half up to 4 decimals.
    """
    grouped = (quotes.withColumn("month", month_start(F.col("rate_date")))
               .groupBy(*keys, "month")
               .agg(F.sum("rate").alias("_sum"), F.count("rate").alias("n_values"), F.count(F.lit(1)).alias("n_rows")))
    return grouped.select(*keys, "month", rounded_mean(F.col("_sum"), F.col("n_values"), 4).alias("mean"),
                          "n_rows", "n_values")


def _long_daily(daily: DataFrame) -> DataFrame:
    return daily.select("source", "rate_date", F.explode(F.array(
        F.struct(F.lit("USD").alias("currency"), F.col("usd_rate").alias("rate")),
        F.struct(F.lit("EUR").alias("currency"), F.col("eur_rate").alias("rate")))).alias("q")).select(
        "source", "rate_date", "q.currency", "q.rate")


def calendar_day_monthly_average(daily: DataFrame) -> DataFrame:
    """Mean over the calendar days of each month, gaps already filled from earlier days."""
    grouped = (_long_daily(daily).withColumn("month", month_start(F.col("rate_date")))
               .groupBy("source", "currency", "month")
               .agg(F.sum("rate").alias("_sum"), F.count("rate").alias("days")))
    return grouped.select("source", "currency", "month",
                          rounded_mean(F.col("_sum"), F.col("days"), 4).alias("average"), "days")


def approx_monthly_median(quotes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate lower median per series and month from a bounded quantile sketch.

    The rank error is at most n / accuracy, so with the default a median is
    exact up to a thousand quotes and within 0.1% of the rank beyond.
    """
    return (quotes.filter(F.col("rate").isNotNull())
            .withColumn("month", month_start(F.col("rate_date")))
            .groupBy("source", "currency", "month")
            .agg(F.percentile_approx("rate", 0.5, accuracy).cast("decimal(20,8)").alias("median"),
                 F.count(F.lit(1)).alias("n")))


def month_end_rates(daily: DataFrame) -> DataFrame:
    """Each month's last calendar day of the dense series, values as carried."""
    return (daily.filter(F.col("rate_date") == month_end(F.col("rate_date")))
            .select("source", month_start(F.col("rate_date")).alias("month"),
                    F.col("usd_rate").alias("usd_end_of_month"), F.col("eur_rate").alias("eur_end_of_month")))


def series_coverage(daily: DataFrame) -> DataFrame:
    """Per source and month: days, quoted days, and days still empty per currency."""
    return (daily.withColumn("month", month_start(F.col("rate_date")))
            .groupBy("source", "month")
            .agg(F.count(F.lit(1)).cast("int").alias("days"),
                 F.count(F.when(~F.col("is_filled"), 1)).cast("int").alias("observed_days"),
                 F.count(F.when(F.col("usd_rate").isNull(), 1)).cast("int").alias("usd_null_days"),
                 F.count(F.when(F.col("eur_rate").isNull(), 1)).cast("int").alias("eur_null_days")))


def stale_quote_runs(daily: DataFrame) -> DataFrame:
    """Maximal runs of consecutive filled days per source (gaps and islands).

    Consecutive days of a run share `rate_date - rank`, so one window and one
    aggregate find every run.
    """
    filled = daily.filter(F.col("is_filled"))
    rank = F.row_number().over(Window.partitionBy("source").orderBy("rate_date"))
    keyed = filled.withColumn("_island", F.date_sub(F.col("rate_date"), rank))
    return (keyed.groupBy("source", "_island")
            .agg(F.min("rate_date").alias("run_start"), F.max("rate_date").alias("run_end"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("_island"))


def duplicate_dates(quotes: DataFrame, publishers: DataFrame) -> DataFrame:
    """Dates quoted more than once per series, with the source's rule for them."""
    counted = (quotes.groupBy("source", "currency", "rate_date")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("rate").alias("n_distinct"))
               .filter(F.col("n_rows") >= 2))
    return counted.join(publishers.select("source", "duplicate_policy"), "source", "left").select(
        "source", "currency", "rate_date", "n_rows", "n_distinct", "duplicate_policy")


def rate_revisions(json_quotes: DataFrame) -> DataFrame:
    """Per (source, request_date, currency) fetched twice or more: first and final figure.

    `json_quotes` holds one row per usable JSON landing with a numeric rate,
    with its fetched_at and request currency.
    """
    order = F.struct("fetched_at", "payload_id")
    return (json_quotes.groupBy("source", "request_date", "currency")
            .agg(F.count(F.lit(1)).alias("landings"), F.countDistinct("rate").alias("distinct_rates"),
                 F.min_by("rate", order).alias("first_rate"), F.max_by("rate", order).alias("final_rate"))
            .filter(F.col("landings") >= 2)
            .withColumn("revised", F.col("distinct_rates") > 1))


def landing_latency(payloads: DataFrame, publishers: DataFrame) -> DataFrame:
    """Per source and request month: landings, failures and the delay range of successes."""
    meta = payloads.select("source", "request_date", "status", "fetched_at").join(
        publishers.select("source", "layout"), "source", "left")
    due = F.when(F.col("layout").isin(DAILY_DUE_LAYOUTS), F.col("request_date")).otherwise(
        month_end(F.col("request_date")))
    delay = F.datediff(F.to_date(F.col("fetched_at")), due)
    ok = F.col("status") == 200
    return (meta.withColumn("month", month_start(F.col("request_date")))
            .groupBy("source", "month")
            .agg(F.count(F.lit(1)).alias("landings"),
                 F.count(F.when(~ok | F.col("status").isNull(), 1)).alias("failed"),
                 F.min(F.when(ok, delay)).cast("int").alias("min_delay_days"),
                 F.max(F.when(ok, delay)).cast("int").alias("max_delay_days")))


# DuckDB statement of landing_latency over views `payloads` and `publishers`.
LANDING_LATENCY_SQL = """
SELECT source, month, count(*) AS landings,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed,
       CAST(min(delay) FILTER (WHERE status = 200) AS INTEGER) AS min_delay_days,
       CAST(max(delay) FILTER (WHERE status = 200) AS INTEGER) AS max_delay_days
FROM (
  SELECT x.source, x.status, CAST(date_trunc('month', x.request_date) AS DATE) AS month,
         date_diff('day',
                   CASE WHEN p.layout IN ('fixed_cells', 'keyed_value', 'json_rate') THEN x.request_date
                        ELSE CAST(last_day(x.request_date) AS DATE) END,
                   CAST(timezone('UTC', x.fetched_at) AS DATE)) AS delay
  FROM payloads x LEFT JOIN publishers p ON p.source = x.source) d
GROUP BY source, month
"""


def cross_rates(daily: DataFrame) -> DataFrame:
    """EUR/USD cross rate implied by each source's dense series: eur_rate / usd_rate, 8 decimals."""
    usable = daily.filter(F.col("usd_rate").isNotNull() & F.col("eur_rate").isNotNull() & (F.col("usd_rate") > 0))
    return usable.select("source", "rate_date",
                         F.round(F.col("eur_rate") / F.col("usd_rate"), 8).cast("decimal(20,8)").alias("cross"))


def cross_rate_spread(daily: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per day, how far the sources' implied EUR/USD cross rates lie apart.

    Every source publishes EUR and USD in its own currency, so their ratio
    should agree across sources; a wide spread points at a source publishing
    outliers.  The aggregates combine partially per task, so a day with
    thousands of sources costs one sketch per task.
    """
    return (cross_rates(daily).groupBy("rate_date")
            .agg(F.count(F.lit(1)).alias("n_sources"), F.min("cross").alias("min_cross"),
                 F.max("cross").alias("max_cross"),
                 F.percentile_approx("cross", 0.5, accuracy).cast("decimal(20,8)").alias("median_cross"))
            .withColumn("spread", (F.col("max_cross") - F.col("min_cross")).cast("decimal(20,8)")))


# DuckDB statement of rate_revisions: JSON landings of json_rate sources with a numeric rate, per request day.
RATE_REVISIONS_SQL = """
WITH j AS (
  SELECT x.payload_id, x.source, x.request_date, x.currency, x.fetched_at,
         CAST(json_extract_string(decode(x.body, 'replace'), '$.Cur_OfficialRate') AS DECIMAL(20,8)) AS rate
  FROM payloads x JOIN publishers p ON p.source = x.source
  WHERE p.layout = 'json_rate' AND x.status = 200 AND x.body IS NOT NULL AND octet_length(x.body) > 0
    AND json_valid(decode(x.body, 'replace')) AND json_type(decode(x.body, 'replace')) = 'OBJECT'
    AND json_type(decode(x.body, 'replace'), '$.Cur_OfficialRate') IN ('DOUBLE', 'UBIGINT', 'BIGINT'))
SELECT source, request_date, currency, count(*) AS landings, count(DISTINCT rate) AS distinct_rates,
       arg_min(rate, {'f': fetched_at, 'p': payload_id}) AS first_rate,
       arg_max(rate, {'f': fetched_at, 'p': payload_id}) AS final_rate,
       count(DISTINCT rate) > 1 AS revised
FROM j GROUP BY source, request_date, currency
HAVING count(*) >= 2
"""


def currency_movements(averages: DataFrame) -> DataFrame:
    """Change of each monthly average against the month before and the same month a year before.

    `averages` holds one row per source, currency and month.  Changes are
    fractions; without an average exactly that far back, or with a zero one,
    they are null.  Positive means that the local currency lost value.
    """
    by_month = Window.partitionBy("source", "currency").orderBy(F.year("month") * 12 + F.month("month"))

    def change(months):
        earlier = F.first("average").over(by_month.rangeBetween(-months, -months)).cast("double")
        return F.try_divide(F.col("average").cast("double"), earlier) - 1

    return averages.select("source", "currency", "month", "average", change(1).alias("change_1m"),
                           change(12).alias("change_12m"))
