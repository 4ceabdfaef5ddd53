"""Delivered reports against today's: which monthly means have late or revised figures changed?

A past run could only use what had landed by the end of its day.  Runs between
which nothing landed for their (source, month) could use the same, so they share
one edition of its report; those that nothing landed after share today's.
Landings join the editions they were in time for, and all editions are reported
in one pass, as if each were a source of its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.functions.dates import month_start, report_month
from ratepress.plans.reports import reports_of_records
from ratepress.plans.windows import asked_landings
from ratepress.schemas import DAILY_LAYOUTS
from ratepress.session import materialize
from ratepress.sources.records import parse_payloads

MEANS = ["usd", "eur"]


def editions_of_runs(runs: DataFrame, landings: DataFrame) -> DataFrame:
    """Runs (source, month, closed) with `known`: the day before which all landed that they could use; null for today's.

    Only the days on which something landed for a source and month are compared, not its landings.
    """
    keys = ["source", "month"]
    days = landings.select("source", month_start(F.col("request_date")).alias("month"),
                           F.to_date("fetched_at").alias("landed_on")).distinct()
    early = F.coalesce(F.col("landed_on") < F.col("closed"), F.lit(False))
    known = F.coalesce(F.date_add(F.max(F.when(early, F.col("landed_on"))), 1), F.lit("0001-01-01").cast("date"))
    editions = runs.select(*keys, "closed").distinct().join(days, keys, "left").groupBy(*keys, "closed").agg(
        F.when(~F.bool_and(early), known).alias("known"))
    return runs.join(editions, [*keys, "closed"], "left")


def report_restatements(payloads: DataFrame, publishers: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per run: its source and month, the means it could deliver, today's means, and whether they differ."""
    spark = payloads.sparkSession
    daily = publishers.filter(F.col("layout").isin(DAILY_LAYOUTS))
    # What had landed before the next day began (UTC).
    closed = F.date_add(F.to_date("requested_at"), 1)
    asking = materialize(windows.dropDuplicates(["run_id"]).join(daily.select("source"), "source", "left_semi").select(
        "run_id", "source", report_month(F.col("as_of")).alias("month"), closed.alias("closed")), spark, "asking_runs")
    asked = asking.select("source", "month").distinct()
    parsed = materialize(parse_payloads(asked_landings(payloads, asked), publishers, all_landings=True), spark,
                         "parsed_landings")
    runs = materialize(editions_of_runs(asking, parsed), spark, "runs")
    editions = runs.select("source", "month", "known").unionByName(
        asked.withColumn("known", F.lit(None).cast("date"))).distinct().withColumn(
        "edition", F.concat_ws("\n", F.coalesce(F.col("known").cast("string"), F.lit("today")), "source"))
    in_time = F.col("known").isNull() | (F.col("fetched_at") < F.col("known").cast("timestamp"))
    landed = (parsed.withColumn("month", month_start(F.col("request_date"))).join(editions, ["source", "month"])
              .filter(in_time).withColumn("source", F.col("edition")).select(*parsed.columns))
    months = editions.select(F.col("edition").alias("source"), "month")
    named = editions.select("source", "edition").distinct().join(daily.select("source", "layout"), "source").select(
        F.col("edition").alias("source"), "layout")
    report = reports_of_records(landed, named, months).report.filter("is_summary")
    means = materialize(report.select(
        F.col("source").alias("edition"), "month",
        *[F.col(f"{c}_rate").try_cast("decimal(20,4)").alias(c) for c in MEANS]), spark, "editions")

    def joined(rows, which, name):
        found = means.select("edition", "month", *[F.col(c).alias(f"{c}_{name}") for c in MEANS])
        return rows.withColumn("edition", F.concat_ws("\n", which, "source")).join(
            found, ["edition", "month"], "left").drop("edition")

    then = F.when(F.col("closed").isNotNull(), F.coalesce(F.col("known").cast("string"), F.lit("today")))
    rows = joined(joined(runs, then, "then"), F.lit("today"), "now")
    same = F.col("usd_then").eqNullSafe(F.col("usd_now")) & F.col("eur_then").eqNullSafe(F.col("eur_now"))
    return rows.select("run_id", "source", "month", "usd_then", "eur_then", "usd_now", "eur_now", (~same).alias("restated"))
