"""Outages: unbroken runs of failed downloads of a bank's site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepress.functions.dates import month_start
from ratepress.sources.landing import REQUEST_KEY


def outages(landings: DataFrame) -> DataFrame:
    """One row per outage in landings (payload_id, request key, fetched_at, status, ok), in any order.

    A source's landings are ordered by fetched_at, then payload_id.  Failed ones with
    the same number of usable landings before them are one outage, which ends with
    the next usable one.  Usable landings are numbered within each month and the
    months' totals added up, so a busy source is dealt out by its months.
    """
    dated = landings.withColumn("_month", month_start(F.to_date("fetched_at")))
    totals = dated.groupBy("source", "_month").agg(F.count_if("ok").alias("_usable"))
    earlier = Window.partitionBy("source").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source", "_month", F.coalesce(F.sum("_usable").over(earlier), F.lit(0)).alias("_earlier"))
    # Rows up to, but not including, the current one.
    before = Window.partitionBy("source", "_month").orderBy("fetched_at", "payload_id").rowsBetween(
        Window.unboundedPreceding, -1)
    run = F.col("_earlier") + F.count_if("ok").over(before)
    numbered = dated.join(totals, ["source", "_month"]).withColumn("_run", run)

    # Rows of one request first, so that counting requests needs no second pass.
    at = F.struct("fetched_at", "payload_id", "status")
    failed = ~F.col("ok")
    requests = numbered.groupBy(*REQUEST_KEY, "_run").agg(
        F.min(F.when(failed, at)).alias("first"), F.max(F.when(failed, at)).alias("last"),
        F.count_if(failed).alias("failures"), F.min(F.when(F.col("ok"), F.col("fetched_at"))).alias("recovered_at"))
    runs = requests.groupBy("source", "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("recovered_at").alias("recovered_at"),
        F.sum("failures").alias("failures"), F.count_if(F.col("failures") > 0).alias("requests"))
    return runs.filter("failures > 0").select(
        F.col("first.payload_id").alias("first_payload_id"), "source", F.col("first.fetched_at").alias("started_at"),
        F.col("last.fetched_at").alias("last_failed_at"), "recovered_at", "failures", "requests",
        F.col("last.status").alias("last_status"))
