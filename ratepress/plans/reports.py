"""Monthly USD/EUR reports per layout and for all sources at once.

Every report has the same shape: per (source, month) the detail rows in date
order numbered from 1, then one summary row whose date reads
'Среднее за месяц' and whose rates are the month's exact means rounded half up
to four decimals ('nan' when nothing parses).  Layouts differ in what pairs a
USD with a EUR quote:

- fixed_cells, keyed_value: the page, one for each day;
- table_rows, scoped_rows: the line of the page;
- class_cells, class_rows: the date, every USD quote of it with every EUR quote;
- json_rate: the date, on every calendar day of the month;
- wide_csv, long_csv: the date, in a padded file filled day by day and cut to
  the month, as text or as averaged values.

All but the files are paired by one aggregation, whatever their layout, so a run
over every source reads its quotes twice, not once for each layout.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratepress.functions.dates import SUMMARY_LABEL, day_range, format_dmy, month_end, month_label, month_start
from ratepress.functions.numbers import mean_text, plain_decimal_text, rounded_mean
from ratepress.functions.text import rate_text_to_number, strip_grouping
from ratepress.operators.align import align_by_position
from ratepress.plans.rejects import COUNT_MISMATCH, DROPPED, decide, page_rejects
from ratepress.plans.windows import asked_landings, asked_months
from ratepress.schemas import DAILY_LAYOUTS, REPORT_COLUMNS
from ratepress.session import materialize
from ratepress.sources.records import explode_quotes, parse_payloads

# Header of each report's workbook sheet; the first three layouts use the
# original column names of their banks' reports.
EXCHANGE_RATE_HEADER = ["date", "exchange_rate_USD", "exchange_rate_EUR"]
RATE_HEADER = ["date", "usd_rate", "eur_rate"]
EXCHANGE_RATE_LAYOUTS = ["fixed_cells", "table_rows", "class_cells"]

PAGE_LAYOUTS = ["fixed_cells", "keyed_value"]
LINE_LAYOUTS = ["table_rows", "scoped_rows"]
CLASS_LAYOUTS = ["class_cells", "class_rows"]
FILE_LAYOUTS = ["wide_csv", "long_csv"]

# Layouts whose detail rows belong to the month of their own date rather than
# to the month of the request.
DATE_MONTH_LAYOUTS = LINE_LAYOUTS + CLASS_LAYOUTS

DETAIL_COLUMNS = ["source", "month", "rate_date", "o1", "o2", "o3", "o4", "date", "usd_rate", "eur_rate",
                  "usd_value", "eur_value"]


@dataclass
class Report:
    """A report table and the rejects (source, url, month, pos, reason, raw) found while building it."""
    report: DataFrame
    rejects: DataFrame


def header_for(layout: str) -> list[str]:
    """Sheet header of a layout's report."""
    return EXCHANGE_RATE_HEADER if layout in EXCHANGE_RATE_LAYOUTS else RATE_HEADER


def _value(text: Column) -> Column:
    return rate_text_to_number(text, F.col("decimal_mark"), F.col("grouping_mark"))


def _float_mean_text(values) -> str:
    """Binary floating-point mean of a month's values, printed with four decimals."""
    import numpy as np

    values = np.asarray(values, "float64")
    count = np.count_nonzero(~np.isnan(values))
    return f"{np.nansum(values) / count:.4f}" if count else "nan"


def _float_summary(detail: DataFrame) -> DataFrame:
    """Mean row of each source-month, its values added up in the order of the rows."""
    from pandas import Series

    def means(months: Series) -> Series:
        return months.map(_float_mean_text)

    mean = F.pandas_udf(means, "string")
    values = [F.col(c).cast("double").alias(c) for c in ("usd_value", "eur_value")]
    rows = F.array_sort(F.collect_list(F.struct("rate_date", "o1", "o2", "o3", "o4", *values)))
    return detail.groupBy("source", "month").agg(rows.alias("rows")).select(
        "source", "month", (F.size("rows") + 1).alias("row_no"), F.lit(True).alias("is_summary"),
        F.lit(SUMMARY_LABEL).alias("date"), mean("rows.usd_value").alias("usd_rate"), mean("rows.eur_value").alias("eur_rate"))


def finish(detail: DataFrame, float_means: bool = False) -> DataFrame:
    """Number detail rows per (source, month) and append the monthly mean row.

    With `float_means` the mean row is computed the way the original workbooks
    were: a binary floating-point mean printed with four decimals.  The detail
    rows are written once, as both the rows and the means come from them.
    """
    detail = materialize(detail.select(*DETAIL_COLUMNS), detail.sparkSession, "report_rows").repartition("source", "month")
    w = Window.partitionBy("source", "month").orderBy("rate_date", "o1", "o2", "o3", "o4")
    rows = detail.select("source", "month", F.row_number().over(w).cast("int").alias("row_no"),
                         F.lit(False).alias("is_summary"), "date", "usd_rate", "eur_rate")
    if float_means:
        return rows.unionByName(_float_summary(detail)).withColumn("sheet", month_label(F.col("month"))).select(*REPORT_COLUMNS)
    sums = detail.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("usd_value").alias("usd_sum"), F.count("usd_value").alias("usd_n"),
        F.sum("eur_value").alias("eur_sum"), F.count("eur_value").alias("eur_n"))
    summary = sums.select("source", "month", (F.col("n") + 1).cast("int").alias("row_no"),
                          F.lit(True).alias("is_summary"), F.lit(SUMMARY_LABEL).alias("date"),
                          mean_text(rounded_mean(F.col("usd_sum"), F.col("usd_n"), 4)).alias("usd_rate"),
                          mean_text(rounded_mean(F.col("eur_sum"), F.col("eur_n"), 4)).alias("eur_rate"))
    return rows.unionByName(summary).withColumn("sheet", month_label(F.col("month"))).select(*REPORT_COLUMNS)


# --------------------------------------------------------------------------- detail rows

def report_quotes(decided: DataFrame) -> DataFrame:
    """Quotes of the decided landings that reports use, each with the month it is reported in."""
    used = decided.filter(F.col("usable") & ~F.coalesce(F.col("reason").isin(DROPPED), F.lit(False)))
    quotes = explode_quotes(used, empty_fields=True).filter("rate_date is not null")
    dated = F.when(F.col("layout").isin(DATE_MONTH_LAYOUTS), F.col("rate_date")).otherwise(F.col("request_date"))
    return quotes.withColumn("month", month_start(dated))


def paired_rows(quotes: DataFrame, months: DataFrame, publishers: DataFrame) -> DataFrame:
    """Detail rows of every layout that is no file: USD and EUR quotes paired by page, line or date."""
    layout = F.col("layout")
    said = quotes.select(
        "source", "month", "layout", "rate_date",
        F.when(layout.isin(PAGE_LAYOUTS + LINE_LAYOUTS), F.col("payload_id")).alias("paper"),
        F.when(layout.isin(LINE_LAYOUTS), F.col("pos")).alias("line"), "raw_date",
        "currency", F.struct("page", "pos", "raw_rate", "rate").alias("quote"))
    calendar = months.join(publishers.filter("layout = 'json_rate'").select("source", "layout"), "source").select(
        "source", "month", "layout", F.explode(day_range(F.col("month"), month_end(F.col("month")))).alias("rate_date"))

    def side(currency):
        found = F.array_sort(F.collect_list(F.when(F.col("currency") == currency, F.col("quote"))))
        return F.when(layout.isin(CLASS_LAYOUTS), found).otherwise(F.slice(found, 1, 1))

    pairs = (said.unionByName(calendar, allowMissingColumns=True).repartition("source", "month")
             .groupBy("source", "month", "layout", "rate_date", "paper", "line")
             .agg(F.first("raw_date", ignorenulls=True).alias("raw_date"), side("USD").alias("usd"), side("EUR").alias("eur"))
             .withColumn("usd", F.explode_outer("usd")).withColumn("eur", F.explode_outer("eur")))
    text = lambda c: F.when(layout == "scoped_rows", strip_grouping(F.col(f"{c}.raw_rate"))).otherwise(F.col(f"{c}.raw_rate"))
    date = F.when(layout == "table_rows", F.col("raw_date")).otherwise(format_dmy(F.col("rate_date")))
    return pairs.select(
        "source", "month", "rate_date", F.coalesce("usd.page", "eur.page").alias("o1"),
        F.coalesce("usd.pos", "eur.pos").alias("o2"), F.col("eur.page").alias("o3"), F.col("eur.pos").alias("o4"),
        date.alias("date"), text("usd").alias("usd_rate"), text("eur").alias("eur_rate"),
        F.col("usd.rate").alias("usd_value"), F.col("eur.rate").alias("eur_value"))


def file_rows(quotes: DataFrame, positional: bool) -> DataFrame:
    """Detail rows of the padded monthly files, one for every day of the file's series.

    wide_csv carries the last non-empty text of each currency.  long_csv averages
    repeated (date, currency) quotes to 8 decimals and carries the average,
    written without trailing zeros.  A series runs from its file's first to its
    last dated line, whatever that line's values, and is cut to the file's month.
    In positional mode a long_csv series loses its first and last day instead,
    and every other day stays under its own month.
    """
    file = ["source", "month", "layout", "decimal_mark", "grouping_mark", "payload_id", "page"]
    wide = F.col("layout") == "wide_csv"

    def of_day(currency):
        own = F.col("currency") == currency
        value = F.when(own, F.col("rate"))
        text = F.min(F.when(own, F.struct("pos", "raw_rate")))["raw_rate"]
        return F.when(wide, text).otherwise(plain_decimal_text(rounded_mean(F.sum(value), F.count(value), 8)))

    days = quotes.groupBy(*file, "rate_date").agg(of_day("USD").alias("usd"), of_day("EUR").alias("eur"))
    order = Window.partitionBy("source", "month", "payload_id").orderBy("rate_date")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.coalesce(F.date_sub(F.lead("rate_date").over(order), 1), F.col("rate_date"))
    last = F.max("rate_date").over(Window.partitionBy("source", "month", "payload_id"))
    first = F.min("rate_date").over(Window.partitionBy("source", "month", "payload_id"))
    filled = days.select(*file, *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("usd", "eur")],
                         F.sequence("rate_date", end).alias("days"), first.alias("first"), last.alias("last"))
    daily = filled.withColumn("day", F.explode("days"))
    inside = month_start(F.col("day")) == F.col("month")
    if positional:
        inside = F.when(wide, inside).otherwise((F.col("day") > F.col("first")) & (F.col("day") < F.col("last")))
    value = lambda c: F.when(wide, _value(F.col(c))).otherwise(F.col(c).try_cast("decimal(20,8)"))
    none = F.lit(0)
    return daily.filter(inside).select(
        "source", month_start(F.col("day")).alias("month"), F.col("day").alias("rate_date"), F.col("page").alias("o1"),
        none.alias("o2"), none.alias("o3"), none.alias("o4"), format_dmy(F.col("day")).alias("date"),
        F.col("usd").alias("usd_rate"), F.col("eur").alias("eur_rate"), value("usd").alias("usd_value"),
        value("eur").alias("eur_value"))


# --------------------------------------------------------------------------- the original's way

def _positional_rows(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(detail rows, rejects) of per-currency pages paired by order; a count mismatch drops the source-month."""
    source_of_date = F.when(F.col("layout") == "class_cells", F.lit("EUR")).otherwise(F.lit("USD"))
    pairs, mismatches = align_by_position(quotes.withColumn("date_from", source_of_date), ["decimal_mark", "grouping_mark"])
    none = F.lit(0)
    rows = pairs.filter("rate_date is not null").select(
        "source", month_start(F.col("rate_date")).alias("month"), "rate_date", F.col("n").alias("o1"), none.alias("o2"),
        none.alias("o3"), none.alias("o4"), format_dmy(F.col("rate_date")).alias("date"), F.col("usd_raw").alias("usd_rate"),
        F.col("eur_raw").alias("eur_rate"), _value(F.col("usd_raw")).alias("usd_value"), _value(F.col("eur_raw")).alias("eur_value"))
    return rows, _month_rejects(mismatches.withColumn("month", month_start(F.col("request_date"))),
                                F.concat_ws("/", "usd_rows", "eur_rows"))


def _month_rejects(months: DataFrame, raw: Column) -> DataFrame:
    """Source-months left out because their USD and EUR figures don't match in number."""
    return months.select("source", F.lit(None).cast("string").alias("url"), "month", F.lit(None).cast("int").alias("pos"),
                         F.lit(COUNT_MISMATCH).alias("reason"), raw.cast("string").alias("raw"))


def _faithful_rows(quotes: DataFrame, months: DataFrame, publishers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paired rows as the original made them: by position, and no JSON month that misses a figure."""
    classes = F.col("layout").isin(CLASS_LAYOUTS)
    by_position, mismatches = _positional_rows(quotes.filter(classes))
    rows = paired_rows(quotes.filter(~classes), months, publishers)
    json_months = months.join(publishers.filter("layout = 'json_rate'").select("source"), "source", "left_semi")
    json_rows = paired_rows(quotes.filter("layout = 'json_rate'"), months, publishers)
    gaps = (json_rows.join(json_months, ["source", "month"], "left_semi").groupBy("source", "month")
            .agg(F.count_if(F.col("usd_rate").isNull() | F.col("eur_rate").isNull()).alias("gaps")).filter("gaps > 0"))
    return (rows.join(gaps, ["source", "month"], "left_anti").unionByName(by_position),
            mismatches.unionByName(_month_rejects(gaps, F.col("gaps"))))


# --------------------------------------------------------------------------- reports

def reports_of_records(parsed: DataFrame, publishers: DataFrame, months: DataFrame, positional: bool = False,
                       faithful: bool = False) -> Report:
    """Reports of the (source, month) pairs `months` from landings parsed with `all_landings`.

    One landing decides each request; these are written once, and the report
    and the rejects both read them.
    """
    decided = materialize(decide(parsed), parsed.sparkSession, "decided_landings")
    quotes, rejects = report_quotes(decided), page_rejects(decided)
    files = F.col("layout").isin(FILE_LAYOUTS)
    if faithful:
        pairs, more = _faithful_rows(quotes.filter(~files), months, publishers)
        rejects = rejects.unionByName(more)
    else:
        pairs = paired_rows(quotes.filter(~files), months, publishers)
    # A line may be dated outside the months asked for.
    detail = pairs.join(months, ["source", "month"], "left_semi").unionByName(
        file_rows(quotes.filter(files), positional or faithful))
    return Report(finish(detail, float_means=faithful), rejects)


def build_reports(payloads: DataFrame, publishers: DataFrame, windows: DataFrame, layouts: list[str],
                  positional: bool = False, faithful: bool = False) -> Report:
    """Reports of the given daily layouts for the months their windows ask for; only their landings are parsed."""
    months = asked_months(windows, publishers, layouts)
    parsed = parse_payloads(asked_landings(payloads, months), publishers, layouts, all_landings=True)
    return reports_of_records(parsed, publishers, months, positional, faithful)


def report_layout(payloads: DataFrame, publishers: DataFrame, windows: DataFrame, layout: str) -> Report:
    """The monthly report of one layout's sources."""
    return build_reports(payloads, publishers, windows, [layout])


def report_long_csv_positional(payloads: DataFrame, publishers: DataFrame, windows: DataFrame) -> Report:
    """long_csv report trimmed by dropping each file's first and last day instead of cutting to the month."""
    return build_reports(payloads, publishers, windows, ["long_csv"], positional=True)


def report_daily_sources(payloads: DataFrame, publishers: DataFrame, windows: DataFrame) -> Report:
    """Every daily-rate layout in one run; each source-month stands on its own payloads."""
    return build_reports(payloads, publishers, windows, DAILY_LAYOUTS)


def faithful_reports(payloads: DataFrame, publishers: DataFrame, windows: DataFrame) -> Report:
    """Every daily layout as the original workbooks showed it.

    Currencies of per-currency pages pair by position and a count mismatch
    aborts that source-month; a JSON month missing a figure is aborted; the
    padded long CSV is trimmed by position; means are binary floating-point.
    Aborted source-months appear in the rejects.
    """
    return build_reports(payloads, publishers, windows, DAILY_LAYOUTS, faithful=True)


# DuckDB statement of the json_rate report: every day of each asked month, the rate text of the
# latest usable landing of that day and currency, then the exact half-up mean row.
REPORT_JSON_RATE_SQL = r"""
WITH pub AS (SELECT source FROM publishers WHERE layout = 'json_rate'),
months AS (
  SELECT DISTINCT w.source, CAST(date_trunc('month', w.as_of) - INTERVAL 1 MONTH AS DATE) AS month
  FROM windows w JOIN pub ON pub.source = w.source),
days AS (
  SELECT source, month,
         CAST(unnest(generate_series(month, CAST(last_day(month) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM months),
landed AS (
  SELECT x.source, x.request_date, x.currency, decode(x.body, 'replace') AS text,
         row_number() OVER (PARTITION BY x.source, x.request_date, x.currency, x.page
                            ORDER BY x.fetched_at DESC, x.payload_id DESC) AS rn
  FROM payloads x JOIN pub ON pub.source = x.source
  WHERE x.status = 200 AND x.body IS NOT NULL AND octet_length(x.body) > 0),
rates AS (
  SELECT source, request_date, currency,
         CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN nullif(regexp_extract(text,
           '"Cur_OfficialRate"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}\]]', 1), '')
         END AS raw
  FROM landed WHERE rn = 1),
detail AS (
  SELECT d.source, d.month, d.day,
         max(r.raw) FILTER (WHERE r.currency = 'USD') AS usd,
         max(r.raw) FILTER (WHERE r.currency = 'EUR') AS eur
  FROM days d LEFT JOIN rates r ON r.source = d.source AND r.request_date = d.day
  GROUP BY d.source, d.month, d.day),
units AS (
  SELECT *, CAST(TRY_CAST(usd AS DECIMAL(20,8)) * 100000000 AS HUGEINT) AS u,
            CAST(TRY_CAST(eur AS DECIMAL(20,8)) * 100000000 AS HUGEINT) AS e
  FROM detail),
sums AS (
  SELECT source, month, count(*) AS n, count(u) AS nu, sum(u) AS su, count(e) AS ne, sum(e) AS se
  FROM units GROUP BY source, month)
SELECT source, month, strftime(month, '%B, %Y') AS sheet,
       CAST(row_number() OVER (PARTITION BY source, month ORDER BY day) AS INTEGER) AS row_no,
       false AS is_summary, strftime(day, '%d.%m.%Y') AS date, usd AS usd_rate, eur AS eur_rate
FROM detail
UNION ALL
SELECT source, month, strftime(month, '%B, %Y'), CAST(n + 1 AS INTEGER), true, 'Среднее за месяц',
       CASE WHEN nu = 0 THEN 'nan' ELSE printf('%d.%04d', ((2 * su + nu * 10000) // (2 * nu * 10000)) // 10000,
                                              ((2 * su + nu * 10000) // (2 * nu * 10000)) % 10000) END,
       CASE WHEN ne = 0 THEN 'nan' ELSE printf('%d.%04d', ((2 * se + ne * 10000) // (2 * ne * 10000)) // 10000,
                                              ((2 * se + ne * 10000) // (2 * ne * 10000)) % 10000) END
FROM sums
"""
