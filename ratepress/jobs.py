"""Ready-to-run jobs over a folder holding the landed tables.

Each job takes a session and the folder with `payloads`, `publishers` and
`windows` (Parquet), reads them with their declared schemas and returns the
job's result as a DataFrame.  Jobs whose purpose is to write (reports,
workbooks, landed tables) write under a fresh folder inside the cluster's
shared folder and return what they wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepress import schemas
from ratepress.operators import align, series, stats
from ratepress.plans import quotes as quote_plans
from ratepress.plans import rejects as reject_plans
from ratepress.plans import bulletins, currencies, history, reports, restatements, windows as window_plans
from ratepress.session import apply_job_conf, materialize, run_dir
from ratepress.sinks import tables as table_sinks
from ratepress.sinks import workbooks as workbook_sinks
from ratepress.sources import landing, records, workbooks
from ratepress.streaming import incremental
from ratepress.sources.tables import read_bulletins, read_payloads, read_publishers, read_windows
from ratepress.functions.text import body_text


def _inputs(spark: SparkSession, data_dir: str):
    apply_job_conf(spark)
    return read_payloads(spark, data_dir), read_publishers(spark, data_dir), read_windows(spark, data_dir)


# ------------------------------------------------------------------ landing and requests

def report_months(spark, data_dir):
    """Distinct source-months asked for by the reporting windows."""
    _, _, w = _inputs(spark, data_dir)
    return window_plans.report_months(w)


def plan_requests(spark, data_dir):
    """Payloads each asked source-month should have landed."""
    _, pub, w = _inputs(spark, data_dir)
    return window_plans.plan_requests(w, pub)


def landing_coverage(spark, data_dir):
    """Planned requests that never landed successfully."""
    p, pub, w = _inputs(spark, data_dir)
    return window_plans.landing_coverage(window_plans.plan_requests(w, pub), p)


def status_gate(spark, data_dir):
    """Accepted flag and strict-layout failures for every landing."""
    p, pub, _ = _inputs(spark, data_dir)
    return landing.status_gate(p, pub)


def land_payloads(spark, data_dir):
    """Usable landings written partitioned by source and request month; quarantine beside them."""
    p, pub, _ = _inputs(spark, data_dir)
    good, bad = landing.land_payloads(p, pub)
    out = run_dir(spark, "landed")
    table_sinks.write_landed(good, f"{out}/payloads")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    cols = [f.name for f in schemas.PAYLOADS.fields if f.name != "content_type"]
    return spark.read.schema(schemas.PAYLOADS).parquet(f"{out}/payloads").select(*cols)


def latest_landings(spark, data_dir):
    """Per request, the usable landing fetched last."""
    p, _, _ = _inputs(spark, data_dir)
    return landing.latest_landings(p)


def payload_rejects(spark, data_dir):
    """Last landings that yield no usable quote."""
    p, pub, _ = _inputs(spark, data_dir)
    return reject_plans.payload_rejects(p, pub).drop("request_date")


def landing_latency(spark, data_dir):
    """Landing delays and failures per source and month."""
    p, pub, _ = _inputs(spark, data_dir)
    return stats.landing_latency(p, pub)


def decode_cp1251_bodies(spark, data_dir):
    """Text of every body of a cp1251 source."""
    p, pub, _ = _inputs(spark, data_dir)
    cp = pub.filter(F.lower(F.col("charset")) == "cp1251").select("source", "charset")
    return (p.filter(F.col("body").isNotNull()).join(cp, "source")
            .select("payload_id", "source", body_text(F.col("body"), F.col("charset")).alias("text")))


# ------------------------------------------------------------------ extraction

def _extract(layout):
    def job(spark, data_dir):
        p, pub, _ = _inputs(spark, data_dir)
        return quote_plans.extract_layout(p, pub, layout)
    job.__name__ = f"extract_{layout}"
    job.__doc__ = f"Every quote record of every usable {layout} landing."
    return job


extract_fixed_cells = _extract("fixed_cells")
extract_table_rows = _extract("table_rows")
extract_keyed_value = _extract("keyed_value")
extract_class_cells = _extract("class_cells")
extract_class_rows = _extract("class_rows")
extract_json_rates = _extract("json_rate")
extract_scoped_rows = _extract("scoped_rows")
extract_wide_csv = _extract("wide_csv")
extract_long_csv = _extract("long_csv")


def workbook_cells(spark, data_dir, out=None):
    """Non-empty cells of the first sheet of every usable workbook; unreadable workbooks are written as rejects."""
    p, pub, _ = _inputs(spark, data_dir)
    rows = table_sinks.write_tagged(workbooks.workbook_cells_with_errors(p, pub), F.col("error").isNotNull(),
                                    f"{out or run_dir(spark, 'workbook_cells')}/cells")
    return rows.filter("not rejected").drop("stored", "error", "rejected")


def flatten_header(spark, data_dir):
    """Column labels of every usable workbook."""
    p, pub, _ = _inputs(spark, data_dir)
    cells, _ = workbooks.workbook_cells(p, pub)
    return workbooks.flatten_header(cells)


def normalised_quotes(spark, data_dir, out=None):
    """Clean long quotes of the latest usable landing of every request; the others are written as rejects."""
    p, pub, _ = _inputs(spark, data_dir)
    rows = table_sinks.write_tagged(quote_plans.tagged_quotes(records.parse_payloads(p, pub)), F.col("reason").isNotNull(),
                                    f"{out or run_dir(spark, 'normalised_quotes')}/quotes")
    return rows.filter("not rejected").select(*quote_plans.NORMALISED_COLUMNS)


def rate_revisions(spark, data_dir):
    """Changed figures between fetches of the same JSON request."""
    p, pub, _ = _inputs(spark, data_dir)
    parsed = records.parse_payloads(p, pub, ["json_rate"])
    q = records.explode_quotes(parsed).filter(F.col("raw_rate").isNotNull())
    return stats.rate_revisions(q.select("source", "request_date", F.col("request_currency").alias("currency"),
                                         "fetched_at", "payload_id", "rate"))


# ------------------------------------------------------------------ series

def _quotes(spark, data_dir):
    p, pub, _ = _inputs(spark, data_dir)
    return quote_plans.normalised_quotes(p, pub), pub


def pivot_rates(spark, data_dir):
    """One row per source and date with USD and EUR."""
    q, _ = _quotes(spark, data_dir)
    return series.pivot_rates(q)


def date_bounds(spark, data_dir):
    """First and last quoted date per source."""
    q, _ = _quotes(spark, data_dir)
    return series.date_bounds(series.pivot_rates(q))


def calendar_reindex(spark, data_dir):
    """Every day between each source's first and last date, unquoted days empty."""
    q, _ = _quotes(spark, data_dir)
    return series.calendar_reindex(series.pivot_rates(q))


def forward_fill(spark, data_dir):
    """Each currency's last known rate carried over gaps, no days added."""
    q, _ = _quotes(spark, data_dir)
    return series.forward_fill(series.pivot_rates(q))


def rates_as_known(spark, data_dir):
    """Every version of each daily rate, with the time span in which it was the known figure."""
    p, pub, _ = _inputs(spark, data_dir)
    return history.rates_as_known(p, pub)


def all_currency_averages(spark, data_dir):
    """Monthly average per single unit of every currency that sources list."""
    p, pub, _ = _inputs(spark, data_dir)
    return currencies.all_currency_averages(p, pub)


def _daily(spark, data_dir):
    q, _ = _quotes(spark, data_dir)
    return series.daily_asof(series.pivot_rates(q))


def daily_asof(spark, data_dir):
    """Dense daily series per source."""
    return _daily(spark, data_dir)


def trim_edges(spark, data_dir):
    """Dense series without its first and last day (positional mode)."""
    return series.trim_edges(_daily(spark, data_dir))


def monthly_mean(spark, data_dir):
    """Monthly mean per source and currency over the quotes as returned."""
    q, _ = _quotes(spark, data_dir)
    return stats.monthly_mean(q)


def calendar_day_monthly_average(spark, data_dir):
    """Calendar-day monthly average of the dense series."""
    return stats.calendar_day_monthly_average(_daily(spark, data_dir))


def approx_monthly_median_rate(spark, data_dir):
    """Approximate monthly median per series."""
    q, _ = _quotes(spark, data_dir)
    return stats.approx_monthly_median(q)


def month_end_rates(spark, data_dir):
    """Rate in force on each month's last day."""
    return stats.month_end_rates(_daily(spark, data_dir))


def series_coverage(spark, data_dir):
    """Quoted, filled and empty days per source and month."""
    return stats.series_coverage(_daily(spark, data_dir))


def stale_quote_runs(spark, data_dir):
    """Runs of consecutive carried-forward days."""
    return stats.stale_quote_runs(_daily(spark, data_dir))


def duplicate_dates(spark, data_dir):
    """Dates quoted more than once per series, with the source's rule."""
    q, pub = _quotes(spark, data_dir)
    return stats.duplicate_dates(q, pub)


PER_CURRENCY_LAYOUTS = ["class_cells", "class_rows", "json_rate"]


def align_currencies(spark, data_dir):
    """USD and EUR quotes of per-currency pages joined on date."""
    p, pub, _ = _inputs(spark, data_dir)
    parsed = quote_plans.chosen_payloads(records.parse_payloads(p, pub, PER_CURRENCY_LAYOUTS))
    q = records.explode_quotes(parsed)
    pairs = align.align_currencies(q)
    return pairs.select("source", "rate_date", "usd_payload_id", "usd_pos", "eur_payload_id", "eur_pos",
                        F.col("usd_raw_rate").alias("usd_raw"), F.col("eur_raw_rate").alias("eur_raw"))


def align_by_position(spark, data_dir, out=None):
    """USD and EUR quotes of per-currency pages paired by order; months whose counts differ are written as rejects."""
    p, pub, _ = _inputs(spark, data_dir)
    parsed = quote_plans.chosen_payloads(records.parse_payloads(p, pub, ["class_cells", "class_rows"]))
    q = records.explode_quotes(parsed).withColumn(
        "date_from", F.when(F.col("layout") == "class_cells", F.lit("EUR")).otherwise(F.lit("USD")))
    pairs, mismatches = align.align_by_position(q)
    rows = table_sinks.write_tagged(pairs.unionByName(mismatches, allowMissingColumns=True), F.col("usd_rows").isNotNull(),
                                    f"{out or run_dir(spark, 'align_by_position')}/pairs")
    return rows.filter("not rejected").select(*pairs.columns)


# ------------------------------------------------------------------ reports

def _written(built, months, out):
    """Write a report and its rejects under `out`, replacing only `months`; return the report's rows."""
    rows = table_sinks.write_report(built.report, months, f"{out}/report")
    table_sinks.write_rejects(built.rejects, months, f"{out}/rejects")
    return rows


def _report(layout):
    def job(spark, data_dir, out=None):
        p, pub, w = _inputs(spark, data_dir)
        return _written(reports.report_layout(p, pub, w, layout), window_plans.asked_months(w, pub, [layout]),
                        out or run_dir(spark, f"report_{layout}"))
    job.__name__ = f"report_{layout}"
    job.__doc__ = f"Monthly USD/EUR report of every {layout} source."
    return job


report_fixed_cells = _report("fixed_cells")
report_table_rows = _report("table_rows")
report_keyed_value = _report("keyed_value")
report_class_cells = _report("class_cells")
report_class_rows = _report("class_rows")
report_json_rate = _report("json_rate")
report_scoped_rows = _report("scoped_rows")
report_wide_csv = _report("wide_csv")
report_long_csv = _report("long_csv")


def report_long_csv_positional(spark, data_dir, out=None):
    """long_csv report trimmed by position instead of by month."""
    p, pub, w = _inputs(spark, data_dir)
    built = reports.report_long_csv_positional(p, pub, w)
    built.report = materialize(built.report, spark, "positional")
    # Padding days stay under their own months, which nobody need have asked for.
    months = window_plans.asked_months(w, pub, ["long_csv"]).union(built.report.select("source", "month")).distinct()
    return _written(built, months, out or run_dir(spark, "report_long_csv_positional"))


def cross_rate_spread(spark, data_dir):
    """Spread across sources of the EUR/USD cross rate their daily series imply, per day."""
    return stats.cross_rate_spread(_daily(spark, data_dir))


def rejects_by_month(spark, data_dir):
    """Rejects over all layouts, written with their request month, counted per source, month and reason."""
    p, pub, w = _inputs(spark, data_dir)
    return reject_plans.rejects_by_month(materialize(reject_plans.run_rejects(p, pub, w), spark, "rejects"))


def currency_movements(spark, data_dir):
    """Monthly average of each source's rates and its change over one month and one year."""
    p, pub, w = _inputs(spark, data_dir)
    means = reports.report_daily_sources(p, pub, w).report.filter("is_summary")
    daily = means.unpivot(["source", "month"], ["usd_rate", "eur_rate"], "name", "text").select(
        "source", F.upper(F.substring("name", 1, 3)).alias("currency"), "month",
        F.col("text").try_cast("decimal(20,8)").alias("average")).filter("average is not null")
    periods = workbooks.period_rates(p, pub).unpivot(
        ["source", "period"], ["usd_monthly_average", "eur_monthly_average"], "name", "average")
    monthly = periods.groupBy("source", F.upper(F.substring("name", 1, 3)).alias("currency"),
                              F.trunc("period", "MM").alias("month")).agg(F.max_by("average", "period").alias("average"))
    return stats.currency_movements(daily.unionByName(monthly))


def rejects_by_reason(spark, data_dir):
    """Rejects of the all-sources run counted per source and reason."""
    p, pub, w = _inputs(spark, data_dir)
    return reject_plans.rejects_by_reason(reports.report_daily_sources(p, pub, w).rejects)


def faithful_reports(spark, data_dir):
    """The all-sources report as the original workbooks showed it (positional pairing, float means)."""
    p, pub, w = _inputs(spark, data_dir)
    return reports.faithful_reports(p, pub, w).report


def _period_sources(pub, w):
    return pub.join(w.select("source").distinct(), "source", "left_semi")


def report_period_workbook(spark, data_dir, out=None):
    """Last twelve complete periods of each asked workbook source, also written as one workbook each."""
    p, pub, w = _inputs(spark, data_dir)
    periods = materialize(workbooks.period_rates(p, _period_sources(pub, w), last_n=12), spark, "period_rates")
    files = workbook_sinks.write_period_workbooks(periods, out or run_dir(spark, "period_workbooks"))
    materialize(files, spark, "period_files")
    return periods.drop("row_no")


def period_rates_history(spark, data_dir):
    """Every complete period of every workbook source."""
    p, pub, _ = _inputs(spark, data_dir)
    return workbooks.period_rates(p, pub).drop("row_no")


def period_vs_daily_check(spark, data_dir):
    """Workbook periods against the figures that the same bank's daily bulletins give."""
    daily = materialize(bulletins.bulletin_rates(read_bulletins(spark, data_dir)), spark, "bulletin_rates")
    return bulletins.period_vs_daily(period_rates_history(spark, data_dir), daily)


def report_all_sources(spark, data_dir, out=None):
    """All daily reports in one run, written with the period table and one rejects table."""
    p, pub, w = _inputs(spark, data_dir)
    out = out or run_dir(spark, "all_sources")
    daily = reports.report_daily_sources(p, pub, w)
    asked = window_plans.asked_landings(p, window_plans.asked_months(w, pub, ["period_workbook"]))
    daily.rejects = daily.rejects.unionByName(reject_plans.workbook_rejects(asked, pub))
    report = _written(daily, window_plans.asked_months(w, pub), out)
    periods = workbooks.period_rates(p, _period_sources(pub, w), last_n=12)
    periods.drop("row_no").write.mode("overwrite").parquet(f"{out}/period_rates")
    return report


def run_summary(spark, data_dir):
    """Per asked source-month: report produced, detail rows and rejects."""
    p, pub, w = _inputs(spark, data_dir)
    months = window_plans.report_months(w).select("source", "month")
    parsed = materialize(records.parse_payloads(window_plans.asked_landings(p, months), pub, all_landings=True,
                                                other_sources=True), spark, "parsed_landings")
    daily = window_plans.asked_months(w, pub, schemas.DAILY_LAYOUTS)
    of_daily = parsed.filter(F.col("layout").isin(schemas.DAILY_LAYOUTS))
    rep = reports.reports_of_records(of_daily, pub, daily).report
    detail = rep.groupBy("source", "month").agg(F.count(F.when(~F.col("is_summary"), 1)).alias("detail_rows"))
    rej = (reject_plans.last_rejects(parsed)
           .select("source", F.trunc("request_date", "MM").alias("month"))
           .groupBy("source", "month").agg(F.count(F.lit(1)).alias("rejects")))
    return (months.join(detail, ["source", "month"], "left").join(rej, ["source", "month"], "left")
            .select("source", "month", F.col("detail_rows").isNotNull().alias("has_report"),
                    F.coalesce(F.col("detail_rows"), F.lit(0)).cast("int").alias("detail_rows"),
                    F.coalesce(F.col("rejects"), F.lit(0)).cast("long").alias("rejects")))


def report_restatements(spark, data_dir):
    """Past runs' monthly means, as they could be delivered, against today's."""
    p, pub, w = _inputs(spark, data_dir)
    return restatements.report_restatements(p, pub, w)


def write_monthly_report_workbooks(spark, data_dir, out=None):
    """One workbook per source of the all-sources report."""
    p, pub, w = _inputs(spark, data_dir)
    rep = reports.report_daily_sources(p, pub, w).report
    sheets = workbook_sinks.write_monthly_report_workbooks(rep, pub, out or run_dir(spark, "report_workbooks"))
    return materialize(sheets, spark, "report_sheets")


def write_period_workbook(spark, data_dir, out=None):
    """One twelve-period workbook per asked workbook source."""
    p, pub, w = _inputs(spark, data_dir)
    periods = workbooks.period_rates(p, _period_sources(pub, w), last_n=12)
    files = workbook_sinks.write_period_workbooks(periods, out or run_dir(spark, "period_workbooks"))
    return materialize(files, spark, "period_files")


# ------------------------------------------------------------------ incremental

def _stream_paths(spark, name, out):
    """Target, store and checkpoint; a folder `out` of the caller's lets a later call go on where this one ends."""
    base = out or run_dir(spark, name)
    return f"{base}/target", f"{base}/store", f"{base}/checkpoint"


def _payload_files(data_dir):
    d = data_dir.rstrip("/")
    return d if d.endswith(".parquet") else f"{d}/payloads*.parquet"


def refresh_monthly_reports(spark, data_dir, out=None):
    """The all-sources report kept current by a stream of landed payloads."""
    _, pub, w = _inputs(spark, data_dir)
    target, store, ck = _stream_paths(spark, "refresh_reports", out)
    q = incremental.refresh_monthly_reports(spark, incremental.payload_stream(spark, _payload_files(data_dir)),
                                            pub, w, target, store, ck)
    q.awaitTermination()
    return spark.read.schema(schemas.REPORT).parquet(target).select(*schemas.REPORT_COLUMNS)


def stream_monthly_means(spark, data_dir, out=None):
    """Monthly means kept current by a stream of landed payloads."""
    _, pub, _ = _inputs(spark, data_dir)
    target, store, ck = _stream_paths(spark, "stream_means", out)
    q = incremental.stream_monthly_means(spark, incremental.payload_stream(spark, _payload_files(data_dir)),
                                         pub, target, store, ck)
    q.awaitTermination()
    return spark.read.parquet(target).select("source", "currency", "month", "mean", "n_rows", "n_values")


def stream_quarantine(spark, data_dir, out=None):
    """Quarantine of unusable landings built from a stream."""
    _, pub, _ = _inputs(spark, data_dir)
    target, _, ck = _stream_paths(spark, "stream_quarantine", out)
    q = incremental.stream_quarantine(spark, incremental.payload_stream(spark, _payload_files(data_dir)), pub,
                                      target, ck)
    q.awaitTermination()
    return spark.read.parquet(target).select("payload_id", "source", "status", "reason")


def stream_outages(spark, data_dir, out=None):
    """Log of every source's outages, kept current by a stream of landed payloads."""
    apply_job_conf(spark)
    target, store, ck = _stream_paths(spark, "stream_outages", out)
    q = incremental.stream_outages(spark, incremental.payload_stream(spark, _payload_files(data_dir)), target, store, ck)
    q.awaitTermination()
    return spark.read.parquet(target).drop("bucket")


def stream_latest_rates(spark, data_dir, out=None):
    """Newest official rate per JSON source and currency, from a stream."""
    _, pub, _ = _inputs(spark, data_dir)
    target, _, ck = _stream_paths(spark, "stream_latest", out)
    q = incremental.stream_latest_rates(spark, incremental.payload_stream(spark, _payload_files(data_dir)), pub,
                                        target, ck)
    q.awaitTermination()
    return spark.read.parquet(target).select("source", "currency", "rate_date", "rate", "fetched_at")


def upsert_daily_rates(spark, data_dir, out=None, batches=4):
    """Daily USD/EUR table maintained by merging landings in `batches` lots of request months."""
    p, pub, _ = _inputs(spark, data_dir)
    table, store, _ = _stream_paths(spark, "upsert_daily", out)
    lot = F.pmod(F.months_between(F.trunc("request_date", "MM"), F.lit("1970-01-01").cast("date")).cast("int"), F.lit(batches))
    for i in range(batches):
        incremental.merge_daily_rates(spark, p.filter(lot == i), pub, store, table)
    return spark.read.parquet(table).select("source", "rate_date", "usd_rate", "eur_rate")
