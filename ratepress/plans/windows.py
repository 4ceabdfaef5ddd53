"""Reporting windows: which source-months to build and which requests they need."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.functions.dates import day_range, month_end, month_start, pad_end, pad_start, report_month

DAILY = ["fixed_cells", "keyed_value"]
DAILY_PER_CURRENCY = ["json_rate"]
MONTHLY_PER_CURRENCY = ["class_cells", "class_rows"]
MONTHLY = ["table_rows", "scoped_rows", "wide_csv", "long_csv", "period_workbook"]


def report_months(windows: DataFrame) -> DataFrame:
    """Distinct source-months asked for, with their last day, run count and latest run.

    The month is the calendar month before `as_of`.  Identical repeated rows
    count once; the latest run is the greatest requested_at, ties to the
    greater run_id.
    """
    return (windows.withColumn("month", report_month(F.col("as_of")))
            .groupBy("source", "month")
            .agg(F.countDistinct("run_id").alias("runs"),
                 F.max(F.struct("requested_at", "run_id"))["run_id"].alias("last_run_id"))
            .select("source", "month", month_end(F.col("month")).alias("end_date"), "runs", "last_run_id"))


def asked_months(windows: DataFrame, publishers: DataFrame, layouts: list[str] | None = None) -> DataFrame:
    """(source, month) pairs asked for, limited to listed sources of the given layouts."""
    pubs = publishers if layouts is None else publishers.filter(F.col("layout").isin(layouts))
    return (windows.select("source", report_month(F.col("as_of")).alias("month")).distinct()
            .join(pubs.select("source"), "source", "left_semi"))


def asked_landings(payloads: DataFrame, months: DataFrame) -> DataFrame:
    """Landings of requests in the asked (source, month) pairs; the span of all months prunes the scan."""
    first, last = months.agg(F.min("month"), F.max(F.last_day("month"))).first()
    if first is None:
        return payloads.limit(0)
    return of_months(payloads.filter(F.col("request_date").between(first, last)), months)


def of_months(landings: DataFrame, months: DataFrame) -> DataFrame:
    """Landings whose request day lies in one of the (source, month) pairs."""
    asked = months.select(F.col("source").alias("_source"), F.col("month").alias("_month"))
    return landings.join(
        asked, (F.col("source") == F.col("_source")) & (month_start(F.col("request_date")) == F.col("_month")),
        "left_semi")


def plan_requests(windows: DataFrame, publishers: DataFrame) -> DataFrame:
    """Expected payloads per asked source-month, by the source's layout.

    Daily layouts ask once per day (json_rate once per day and currency),
    per-currency layouts once per currency and month, the others once per
    month.  range_start/range_end is the request day for daily layouts, the
    month widened by pad_days otherwise, and null for workbooks.
    """
    months = (windows.select("source", report_month(F.col("as_of")).alias("month")).distinct()
              .join(publishers.select("source", "layout", "pad_days"), "source"))
    layout = F.col("layout")
    days = day_range(F.col("month"), month_end(F.col("month")))
    first = F.array(F.col("month"))
    request_dates = F.when(layout.isin(DAILY + DAILY_PER_CURRENCY), days).otherwise(first)
    no_currency = F.array(F.lit(None).cast("string"))
    currencies = F.when(layout.isin(DAILY_PER_CURRENCY + MONTHLY_PER_CURRENCY),
                        F.array(F.lit("USD"), F.lit("EUR"))).otherwise(no_currency)
    daily = layout.isin(DAILY + DAILY_PER_CURRENCY)
    rows = (months.withColumn("request_date", F.explode(request_dates))
            .withColumn("currency", F.explode(currencies)))
    range_start = (F.when(daily, F.col("request_date"))
                   .when(layout == "period_workbook", F.lit(None).cast("date"))
                   .otherwise(pad_start(F.col("month"), F.col("pad_days"))))
    range_end = (F.when(daily, F.col("request_date"))
                 .when(layout == "period_workbook", F.lit(None).cast("date"))
                 .otherwise(pad_end(month_end(F.col("month")), F.col("pad_days"))))
    return rows.select("source", "month", "request_date", "currency", range_start.alias("range_start"),
                       range_end.alias("range_end"))


def landing_coverage(planned: DataFrame, payloads: DataFrame) -> DataFrame:
    """Planned requests with no usable landing, with attempts and the last status seen.

    Requests match on source, request_date and currency (null matches null),
    across pages.  Payload metadata is pre-aggregated per request before the
    join, so the join sees one row per request on each side.
    """
    ok = (F.col("status") == 200) & F.col("body").isNotNull() & (F.octet_length(F.col("body")) > 0)
    per_request = (payloads.groupBy("source", "request_date", "currency")
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        F.max(F.struct("fetched_at", "payload_id", "status"))["status"].alias("last_status"),
                        F.max(ok.cast("int")).alias("landed")))
    cond = ((planned["source"] == per_request["source"]) & (planned["request_date"] == per_request["request_date"])
            & planned["currency"].eqNullSafe(per_request["currency"]))
    joined = planned.join(per_request, cond, "left")
    return (joined.filter(F.coalesce(per_request["landed"], F.lit(0)) == 0)
            .select(planned["source"], planned["month"], planned["request_date"], planned["currency"],
                    F.coalesce(per_request["attempts"], F.lit(0)).alias("attempts"),
                    per_request["last_status"].alias("last_status")))


# DuckDB statement of report_months over the view `windows`, used by the tests to check the job.
REPORT_MONTHS_SQL = """
SELECT source, month, CAST(last_day(month) AS DATE) AS end_date,
       count(DISTINCT run_id) AS runs,
       arg_max(run_id, {'t': requested_at, 'r': run_id}) AS last_run_id
FROM (SELECT source, run_id, requested_at,
             CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS month
      FROM windows) w
GROUP BY source, month
"""

# DuckDB statement of plan_requests over views `windows` and `publishers`.
PLAN_REQUESTS_SQL = """
WITH m AS (
  SELECT DISTINCT w.source, CAST(date_trunc('month', w.as_of) - INTERVAL 1 MONTH AS DATE) AS month,
         p.layout, p.pad_days
  FROM windows w JOIN publishers p ON p.source = w.source),
d AS (
  SELECT m.*, CAST(unnest(generate_series(month, CAST(last_day(month) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM m WHERE layout IN ('fixed_cells', 'keyed_value', 'json_rate'))
SELECT source, month, day AS request_date, CAST(NULL AS VARCHAR) AS currency, day AS range_start, day AS range_end
FROM d WHERE layout IN ('fixed_cells', 'keyed_value')
UNION ALL
SELECT source, month, day, 'USD', day, day FROM d WHERE layout = 'json_rate'
UNION ALL
SELECT source, month, day, 'EUR', day, day FROM d WHERE layout = 'json_rate'
UNION ALL
SELECT source, month, month, 'USD', CAST(month - pad_days AS DATE), CAST(last_day(month) + pad_days AS DATE)
FROM m WHERE layout IN ('class_cells', 'class_rows')
UNION ALL
SELECT source, month, month, 'EUR', CAST(month - pad_days AS DATE), CAST(last_day(month) + pad_days AS DATE)
FROM m WHERE layout IN ('class_cells', 'class_rows')
UNION ALL
SELECT source, month, month, CAST(NULL AS VARCHAR),
       CASE WHEN layout = 'period_workbook' THEN NULL ELSE CAST(month - pad_days AS DATE) END,
       CASE WHEN layout = 'period_workbook' THEN NULL ELSE CAST(last_day(month) + pad_days AS DATE) END
FROM m WHERE layout IN ('table_rows', 'scoped_rows', 'wide_csv', 'long_csv', 'period_workbook')
"""

# DuckDB statement of landing_coverage: planned requests without a usable landing.
LANDING_COVERAGE_SQL = """
WITH plan AS (""" + PLAN_REQUESTS_SQL + """),
tries AS (
  SELECT source, request_date, currency, count(*) AS attempts,
         arg_max(status, {'f': fetched_at, 'p': payload_id}) AS last_status,
         max(CASE WHEN status = 200 AND body IS NOT NULL AND octet_length(body) > 0 THEN 1 ELSE 0 END) AS landed
  FROM payloads GROUP BY source, request_date, currency)
SELECT plan.source, plan.month, plan.request_date, plan.currency,
       coalesce(tries.attempts, 0) AS attempts, tries.last_status
FROM plan LEFT JOIN tries
  ON tries.source = plan.source AND tries.request_date = plan.request_date
 AND tries.currency IS NOT DISTINCT FROM plan.currency
WHERE coalesce(tries.landed, 0) = 0
"""
