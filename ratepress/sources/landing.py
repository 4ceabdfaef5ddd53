"""Landed responses: usability tests, quarantine and the choice among repeats.

A *request* is (source, request_date, currency, page); currency is null when a
page holds both currencies, and null matches null.  The same request may land
many times (retries, provisional then revised figures, late backfills).  The
choice of one landing per request is an aggregation over payload metadata
only, so response bodies never cross a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


REQUEST_KEY = ["source", "request_date", "currency", "page"]

# Layouts whose runs stop when their single download fails.
STRICT_LAYOUTS = ["wide_csv", "long_csv", "period_workbook"]

# Quarantine reasons, in the order the tests are applied.
UNKNOWN_SOURCE = "unknown_source"
BAD_STATUS = "bad_status"
EMPTY_BODY = "empty_body"


def has_body(body: Column) -> Column:
    """True when a body is present and holds at least one byte."""
    return body.isNotNull() & (F.octet_length(body) > 0)


def usable(status: Column, body: Column) -> Column:
    """A landing can be parsed: HTTP 200 with a non-empty body."""
    return (status == 200) & has_body(body)


def quarantine_reason(known_source: Column, status: Column, body: Column) -> Column:
    """First failing test among unknown source, bad status and empty body; null if usable."""
    return (F.when(~known_source, F.lit(UNKNOWN_SOURCE))
            .when(status.isNull() | (status != 200), F.lit(BAD_STATUS))
            .when(~has_body(body), F.lit(EMPTY_BODY)))


def with_source_check(payloads: DataFrame, publishers: DataFrame) -> DataFrame:
    """Add `known_source`: whether the payload's source is listed in publishers."""
    known = publishers.select("source").distinct().withColumn("known_source", F.lit(True))
    return (payloads.join(known, "source", "left")
            .withColumn("known_source", F.coalesce(F.col("known_source"), F.lit(False))))


def land_payloads(payloads: DataFrame, publishers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into (usable, quarantine).

    Usable rows keep every column unchanged and all repeated landings.  The
    quarantine holds payload_id, source, status and the first failing reason.
    """
    checked = with_source_check(payloads, publishers).withColumn(
        "reason", quarantine_reason(F.col("known_source"), F.col("status"), F.col("body")))
    good = checked.filter(F.col("reason").isNull()).select(*payloads.columns)
    bad = checked.filter(F.col("reason").isNotNull()).select("payload_id", "source", "status", "reason")
    return good, bad


def status_gate(payloads: DataFrame, publishers: DataFrame, strict: bool = False) -> DataFrame:
    """Mark each landing accepted exactly when its status is 200.

    `strict_failure` flags a non-200 landing of a layout whose run stops on a
    failed download.  In strict mode evaluating the result raises on the first
    such row, so the run fails without collecting anything to Spark's driver.
    """
    layouts = publishers.select("source", "layout")
    accepted = F.coalesce(F.col("status") == 200, F.lit(False))
    out = (payloads.select("payload_id", "source", "status")
           .join(layouts, "source", "left")
           .withColumn("accepted", accepted)
           .withColumn("strict_failure", ~F.col("accepted") & F.coalesce(F.col("layout").isin(STRICT_LAYOUTS),
                                                                         F.lit(False))))
    if strict:
        out = out.withColumn("strict_failure", F.when(
            F.col("strict_failure"),
            F.raise_error(F.concat(F.lit("failed download for strict source "), F.col("source"),
                                   F.lit(" payload "), F.col("payload_id").cast("string")))
        ).otherwise(F.col("strict_failure")).cast("boolean"))
    return out.select("payload_id", "source", "status", "accepted", "strict_failure")


def newest_per_request(landings: DataFrame, order=("fetched_at", "payload_id")) -> DataFrame:
    """The whole row of each request's landing that comes last by the columns `order`.

    Each task sends one row per request.  Use it on rows without bodies.
    """
    newest = F.max_by(F.struct(*landings.columns), F.struct(*order))
    return landings.groupBy(*[F.col(c).alias(f"_{c}") for c in REQUEST_KEY]).agg(newest.alias("_row")).select("_row.*")


def latest_landings(payloads: DataFrame) -> DataFrame:
    """Per request with a usable landing: the usable landing fetched last.

    Ties on fetched_at go to the greater payload_id.  `superseded` counts the
    request's other landings of any status.  The aggregate combines partially
    on the map side, so a request landed thousands of times stays cheap.
    """
    meta = payloads.select(*REQUEST_KEY, "payload_id", "fetched_at", "status",
                           usable(F.col("status"), F.col("body")).alias("ok"))
    best = F.max(F.when(F.col("ok"), F.struct("fetched_at", "payload_id")))
    return (meta.groupBy(*REQUEST_KEY)
            .agg(best.alias("best"), F.count(F.lit(1)).alias("landings"))
            .filter(F.col("best").isNotNull())
            .select(*REQUEST_KEY, F.col("best.payload_id").alias("payload_id"),
                    F.col("best.fetched_at").alias("fetched_at"),
                    (F.col("landings") - 1).alias("superseded")))


# DuckDB statement of status_gate over views `payloads` and `publishers`.
STATUS_GATE_SQL = """
SELECT x.payload_id, x.source, x.status, coalesce(x.status = 200, false) AS accepted,
       NOT coalesce(x.status = 200, false)
         AND coalesce(p.layout IN ('wide_csv', 'long_csv', 'period_workbook'), false) AS strict_failure
FROM payloads x LEFT JOIN publishers p ON p.source = x.source
"""

# DuckDB statement of latest_landings: the usable landing fetched last per request.
LATEST_LANDINGS_SQL = """
SELECT source, request_date, currency, page,
       arg_max(payload_id, {'f': fetched_at, 'p': payload_id}) FILTER (WHERE ok) AS payload_id,
       arg_max(fetched_at, {'f': fetched_at, 'p': payload_id}) FILTER (WHERE ok) AS fetched_at,
       count(*) - 1 AS superseded
FROM (SELECT *, status = 200 AND body IS NOT NULL AND octet_length(body) > 0 AS ok FROM payloads) x
GROUP BY source, request_date, currency, page
HAVING count(*) FILTER (WHERE ok) > 0
"""

# DuckDB statement of the usable rows that land_payloads keeps.
USABLE_PAYLOADS_SQL = """
SELECT payload_id, source, request_date, currency, page, url, status, fetched_at, body
FROM payloads
WHERE status = 200 AND body IS NOT NULL AND octet_length(body) > 0
  AND source IN (SELECT source FROM publishers)
"""
