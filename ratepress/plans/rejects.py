"""Which landings and lines give nothing usable, and why: the one place that decides it.

Per request one landing decides: the latest usable one, or the latest of all if
none is usable.  A landing that fails as a whole is one reject; otherwise each
of its lines without a readable date is one.  Requests that never landed are
not rejects; the landing coverage lists them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratepress.functions.dates import month_start, parse_date_any
from ratepress.plans.windows import asked_landings, asked_months
from ratepress.session import materialize
from ratepress.sources.landing import newest_per_request, usable
from ratepress.sources.records import META, RECORD_LAYOUTS, REQUEST_DATED, parse_payloads
from ratepress.sources.workbooks import period_rows, workbook_cells

BAD_STATUS = "bad_status"
EMPTY_BODY = "empty_body"
NO_RATES = "no_rates"
MISSING_CURRENCY = "missing_currency"
REPEATED_DATE = "repeated_date"
BAD_DATE = "bad_date"
COUNT_MISMATCH = "count_mismatch"

# Reasons that keep a readable page out of the reports.
DROPPED = [MISSING_CURRENCY, REPEATED_DATE]

DECIDING = ("usable", "fetched_at", "payload_id")


def unusable_reason() -> Column:
    """Reason of a landing that cannot be read at all, else null."""
    return F.when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit(BAD_STATUS)).when(
        ~F.col("usable"), F.lit(EMPTY_BODY))


def lacks_currency() -> Column:
    """Whether a page of both currencies lacks the record of one."""
    def has(currency):
        return F.exists("records", lambda r: r["currency"] == currency)
    return ~(has("USD") & has("EUR"))


def without_rates() -> Column:
    """Reason of a landing without any rate text, after those that cannot be read."""
    rated = F.filter("records", lambda r: r["raw_rate"].isNotNull())
    return unusable_reason().when(F.col("layout").isin(RECORD_LAYOUTS) & (F.coalesce(F.size(rated), F.lit(0)) <= 0),
                                  F.lit(NO_RATES))


def page_reason() -> Column:
    """Reason of a parsed daily-rate landing that fails as a whole, else null."""
    dates = F.filter(F.transform(F.filter("records", lambda r: r["currency"] == "USD"),
                                 lambda r: parse_date_any(r["raw_date"])), lambda d: d.isNotNull())
    return (without_rates()
            .when(F.col("layout").isin("fixed_cells", "keyed_value") & lacks_currency(), F.lit(MISSING_CURRENCY))
            .when((F.col("layout") == "wide_csv") & (F.size(F.array_distinct(dates)) < F.size(dates)),
                  F.lit(REPEATED_DATE)))


def decide(parsed: DataFrame) -> DataFrame:
    """The deciding landing of each request, of landings parsed with `all_landings`, with its `reason` or null."""
    return newest_per_request(parsed, DECIDING).withColumn("reason", page_reason())


def page_rejects(decided: DataFrame) -> DataFrame:
    """Rejects of decided landings: source, url, month, pos, reason, raw; a bad page or line is one row."""
    # An empty field of a wide_csv line is a quote of nothing, so it rejects nothing either.
    undated = F.filter("records", lambda r: ~F.col("layout").isin(REQUEST_DATED)
                       & ((F.col("layout") != "wide_csv") | r["raw_rate"].isNotNull())
                       & parse_date_any(r["raw_date"]).isNull())
    lines = F.array_distinct(F.transform(undated, lambda r: F.struct(
        r["pos"].alias("pos"), F.lit(BAD_DATE).alias("reason"), r["raw_date"].alias("raw"))))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.col("reason").alias("reason"),
                             F.col("status").cast("string").alias("raw")))
    return decided.select("source", "url", month_start(F.col("request_date")).alias("month"),
                          F.inline(F.when(F.col("reason").isNotNull(), whole).otherwise(lines)))


def payload_rejects(payloads: DataFrame, publishers: DataFrame) -> DataFrame:
    """The last landing of each request when it yields no usable quote, whatever landed before it."""
    return last_rejects(parse_payloads(payloads, publishers, all_landings=True, other_sources=True))


def last_rejects(parsed: DataFrame) -> DataFrame:
    """The same from landings parsed with `all_landings` and `other_sources`."""
    reason = without_rates().when((F.col("layout") == "keyed_value") & lacks_currency(), F.lit(MISSING_CURRENCY))
    return (newest_per_request(parsed).withColumn("reason", reason).filter("reason is not null")
            .select("payload_id", "source", "url", "request_date", "reason"))


def workbook_rejects(payloads: DataFrame, publishers: DataFrame) -> DataFrame:
    """Rejects of workbook landings: failed, empty, unreadable, or without one complete period."""
    sources = publishers.filter(F.col("layout") == "period_workbook").select("source")
    landings = payloads.join(sources, "source", "left_semi").select(
        *META, F.coalesce(usable(F.col("status"), F.col("body")), F.lit(False)).alias("usable"))
    last = materialize(newest_per_request(landings, DECIDING), payloads.sparkSession, "last_workbooks")
    chosen = payloads.join(last.filter("usable").select("payload_id"), "payload_id", "left_semi")
    cells = materialize(workbook_cells(chosen, publishers)[0], payloads.sparkSession, "workbook_cells")
    filled = period_rows(cells).filter("complete").select("payload_id", F.lit(True).alias("filled")).distinct()
    reason = unusable_reason().when(F.col("filled").isNull(), F.lit(NO_RATES))
    return (last.join(filled, "payload_id", "left").withColumn("reason", reason).filter("reason is not null")
            .select("source", "url", month_start(F.col("request_date")).alias("month"),
                    F.lit(None).cast("int").alias("pos"), "reason", F.col("status").cast("string").alias("raw")))


def run_rejects(payloads: DataFrame, publishers: DataFrame, windows: DataFrame) -> DataFrame:
    """All rejects of the asked months' requests, over all ten layouts."""
    asked = asked_landings(payloads, asked_months(windows, publishers))
    return page_rejects(decide(parse_payloads(asked, publishers, all_landings=True))).unionByName(
        workbook_rejects(asked, publishers))


def rejects_by_month(rejects: DataFrame) -> DataFrame:
    """Reject counts per source, request month and reason."""
    return rejects.groupBy("source", "month", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Reject counts per source and reason, so outages and layout drift show without reading rows."""
    return rejects.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejects"))
