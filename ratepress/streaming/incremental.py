"""Incremental jobs over payloads that keep landing.

Each stream reads newly landed payload files with `readStream` and handles
every micro-batch in `foreachBatch`:

1. the batch's bodies are parsed, and their records added to a store if their
   payload_id is new to it, so replaying a batch after a failure or restart adds
   nothing and no body is ever parsed again;
2. the keys the batch touches (source-months, or source buckets) are rebuilt
   from the stored records, where a later landing of a request takes the place
   of the earlier one and so withdraws its quotes;
3. the rebuilt partitions replace those of the target table, leaving untouched
   partitions as they were.

Progress is checkpointed by Structured Streaming; the rebuild is a pure
function of the store, so a restart gives the same final tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratepress import schemas
from ratepress.functions.dates import month_start
from ratepress.operators import series, stats
from ratepress.operators.outages import outages
from ratepress.plans import quotes as quote_plans
from ratepress.plans import reports
from ratepress.plans.windows import asked_months, of_months
from ratepress.session import materialize
from ratepress.sinks.tables import replace_partitions, source_bucket, table_exists, write_report
from ratepress.sources import landing, records


# Number of hash buckets that stored records and rebuilt tables are split into.
# A batch rebuilds only the buckets its sources fall in.
DEFAULT_BUCKETS = 64


def touched_buckets(batch: DataFrame, buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """Bucket numbers a batch's sources fall in; at most `buckets` small integers reach the driver."""
    return sorted(r[0] for r in batch.select(source_bucket(F.col("source"), buckets).alias("b")).distinct().collect())


def _bucket_rows(spark: SparkSession, buckets: list[int]) -> DataFrame:
    return spark.createDataFrame([(b,) for b in buckets], "bucket int")


class BucketStore:
    """Append-only table of rows keyed by payload_id, partitioned by source bucket."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets

    def read(self, bucket_ids: list[int]) -> DataFrame:
        """Stored rows of the given buckets; other buckets' files are not opened."""
        return self.spark.read.parquet(self.path).filter(F.col("bucket").isin(bucket_ids)).drop("bucket")

    def add(self, rows: DataFrame, bucket_ids: list[int]) -> None:
        """Append the rows whose payload_id is not stored yet; only the ids of their own buckets are read."""
        rows = rows.dropDuplicates(["payload_id"])
        if table_exists(self.spark, self.path):
            rows = rows.join(self.read(bucket_ids).select("payload_id"), "payload_id", "left_anti")
        (rows.withColumn("bucket", source_bucket(F.col("source"), self.buckets))
         .hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(self.path))


def store_landings(batch: DataFrame, publishers: DataFrame, store: BucketStore) -> list[int]:
    """Parse a batch's landings into the store; return the buckets it touches."""
    buckets = touched_buckets(batch, store.buckets)
    if buckets:
        store.add(records.parse_payloads(batch, publishers, all_landings=True), buckets)
    return buckets


def payload_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed payload files read as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _affected_months(new: DataFrame, publishers: DataFrame) -> DataFrame:
    """(source, month) pairs whose padded request range contains a new landing's request day."""
    pads = publishers.select("source", "pad_days")
    rd = F.col("request_date")
    pad = F.coalesce(F.col("pad_days"), F.lit(0))
    months = F.array_distinct(F.array(month_start(rd), month_start(F.date_sub(rd, pad)),
                                      month_start(F.date_add(rd, pad))))
    return (new.select("source", "request_date").join(pads, "source", "left")
            .select("source", F.explode(months).alias("month")).distinct())


def refresh_monthly_reports(spark: SparkSession, stream: DataFrame, publishers: DataFrame, windows: DataFrame,
                            target: str, store: str, checkpoint: str) -> StreamingQuery:
    """Keep the all-sources report at `target` current as payloads land.

    Each batch rebuilds every asked source-month whose padded request range a
    new landing touches, from all landings parsed so far, and replaces only
    the rows of those (source, month) pairs.
    """
    landed = BucketStore(spark, store)
    asked = asked_months(windows, publishers, schemas.DAILY_LAYOUTS)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        buckets = store_landings(batch, publishers, landed)
        if buckets:
            months = materialize(asked.join(_affected_months(batch, publishers), ["source", "month"], "left_semi"), spark,
                                 "affected_months")
            rebuilt = reports.reports_of_records(of_months(landed.read(buckets), months), publishers, months)
            write_report(rebuilt.report, months, target)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _rebuild_buckets(landed: BucketStore, buckets: list[int], target: str, build) -> None:
    """Replace the target's partitions of some buckets by what `build` makes of their sources' quotes."""
    quotes = quote_plans.clean(quote_plans.tagged_quotes(landed.read(buckets)))
    rows = build(quotes).withColumn("bucket", source_bucket(F.col("source"), landed.buckets))
    replace_partitions(rows, _bucket_rows(landed.spark, buckets), target, ["bucket"])


def stream_monthly_means(spark: SparkSession, stream: DataFrame, publishers: DataFrame, target: str, store: str,
                         checkpoint: str) -> StreamingQuery:
    """Keep per-series monthly means current; replacements retract earlier quotes.

    A batch rebuilds the means of every source in the source buckets it
    touches, from their parsed records.
    """
    landed = BucketStore(spark, store)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        buckets = store_landings(batch, publishers, landed)
        if buckets:
            _rebuild_buckets(landed, buckets, target, stats.monthly_mean)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_quarantine(spark: SparkSession, stream: DataFrame, publishers: DataFrame, target: str,
                      checkpoint: str) -> StreamingQuery:
    """Quarantine every unusable landing exactly once, with its first failing reason.

    Rows already quarantined (by payload_id) are skipped, so a replayed batch
    appends nothing.
    """
    quarantine = BucketStore(spark, target)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        quarantine.add(landing.land_payloads(batch, publishers)[1], touched_buckets(batch, quarantine.buckets))

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_outages(spark: SparkSession, stream: DataFrame, target: str, store: str, checkpoint: str) -> StreamingQuery:
    """Keep a log of every source's outages current, whatever the order in which landings arrive.

    The store holds each landing once, without its body.  A batch rebuilds the log of
    the source buckets it touches, so a late landing can lengthen, split or end an
    outage logged before.
    """
    landed = BucketStore(spark, store)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        buckets = touched_buckets(batch, landed.buckets)
        if buckets:
            ok = F.coalesce(landing.usable(F.col("status"), F.col("body")), F.lit(False))
            landed.add(batch.select("payload_id", *landing.REQUEST_KEY, "fetched_at", "status", ok.alias("ok")), buckets)
            log = outages(landed.read(buckets)).withColumn("bucket", source_bucket(F.col("source"), landed.buckets))
            replace_partitions(log, _bucket_rows(spark, buckets), target, ["bucket"])

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def latest_rate_state(stream: DataFrame, publishers: DataFrame) -> DataFrame:
    """Streaming aggregate of the newest official rate per json_rate source and currency.

    The newest is the greatest request_date, then fetched_at, then payload_id;
    its state is one row per series.
    """
    parsed = records.parse_payloads(stream, publishers, ["json_rate"])
    q = records.explode_quotes(parsed).filter(F.col("raw_rate").isNotNull() & F.col("rate").isNotNull())
    q = q.filter(F.col("request_currency").isin("USD", "EUR"))
    best = F.max(F.struct("request_date", "fetched_at", "payload_id", "rate"))
    return (q.groupBy("source", F.col("request_currency").alias("currency")).agg(best.alias("best"))
            .select("source", "currency", F.col("best.request_date").alias("rate_date"),
                    F.col("best.rate").alias("rate"), F.col("best.fetched_at").alias("fetched_at")))


def stream_latest_rates(spark: SparkSession, stream: DataFrame, publishers: DataFrame, target: str,
                        checkpoint: str) -> StreamingQuery:
    """Write the latest-rate table after every batch; late landings update it as they arrive."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return (latest_rate_state(stream, publishers).writeStream.outputMode("complete").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def merge_daily_rates(spark: SparkSession, batch: DataFrame, publishers: DataFrame, store: str,
                      table: str) -> None:
    """Merge one batch of landings into the daily USD/EUR table keyed by (source, rate_date).

    The sources in the batch's buckets are recomputed from every landing
    parsed so far and their rows replace the table's rows of those buckets:
    new keys appear, changed values update, keys no longer produced
    disappear.  Merging the same batch twice changes nothing.
    """
    landed = BucketStore(spark, store)
    buckets = store_landings(batch, publishers, landed)
    if buckets:
        _rebuild_buckets(landed, buckets, table, series.pivot_rates)


# DuckDB statement of the final latest-rate table over every landed payload.
LATEST_RATES_SQL = """
WITH j AS (
  SELECT x.payload_id, x.source, x.request_date, x.currency, x.fetched_at,
         CAST(json_extract_string(decode(x.body, 'replace'), '$.Cur_OfficialRate') AS DECIMAL(20,8)) AS rate
  FROM payloads x JOIN publishers p ON p.source = x.source
  WHERE p.layout = 'json_rate' AND x.status = 200 AND x.body IS NOT NULL AND octet_length(x.body) > 0
    AND x.currency IN ('USD', 'EUR')
    AND json_valid(decode(x.body, 'replace')) AND json_type(decode(x.body, 'replace')) = 'OBJECT'
    AND json_type(decode(x.body, 'replace'), '$.Cur_OfficialRate') IN ('DOUBLE', 'UBIGINT', 'BIGINT'))
SELECT source, currency,
       arg_max(request_date, {'d': request_date, 'f': fetched_at, 'p': payload_id}) AS rate_date,
       arg_max(rate, {'d': request_date, 'f': fetched_at, 'p': payload_id}) AS rate,
       arg_max(fetched_at, {'d': request_date, 'f': fetched_at, 'p': payload_id}) AS fetched_at
FROM j GROUP BY source, currency
"""
