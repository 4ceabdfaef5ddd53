"""Incremental jobs equal their batch versions after late, repeated and replaced landings.

All rates, hosts and dates are made up for the tests.
"""

import tempfile
from datetime import date, datetime, timezone

from ratepress import jobs, schemas
from ratepress.operators import stats
from ratepress.plans import quotes as quote_plans
from ratepress.plans import reports
from ratepress.streaming import incremental

from landed_rows import payload, publisher

HEADER = "Дата,EUR,USD\r\n"
PARTIAL = "02.06.2025,,385.00\r\n16.06.2025,440.00,\"383,50\"\r\n01.07.2025,451.00,384.20\r\n"
FULL = "30.05.2025,435.00,384.00\r\n" + PARTIAL


def _land(spark, folder, rows, name):
    """Add one batch of landed files to the landing folder (`name` only labels the batch)."""
    spark.createDataFrame(rows, schemas.PAYLOADS).coalesce(1).write.mode("append").parquet(folder)


def _fixture_rows():
    first = payload("w1", date(2025, 6, 1), (HEADER + PARTIAL).encode("cp1251"), payload_id=101,
                    fetched_at=datetime(2025, 7, 1, 14, tzinfo=timezone.utc))
    second = payload("w1", date(2025, 6, 1), (HEADER + FULL).encode("cp1251"), payload_id=102,
                     fetched_at=datetime(2025, 7, 2, 14, tzinfo=timezone.utc))
    failed = payload("w1", date(2025, 5, 1), b"", status=503, payload_id=103)
    json_day = payload("j1", date(2025, 6, 3), '{"Cur_OfficialRate": 2.5}', currency="USD", payload_id=104)
    json_revised = payload("j1", date(2025, 6, 3), '{"Cur_OfficialRate": 2.75}', currency="USD", payload_id=105,
                           fetched_at=datetime(2025, 6, 4, 14, tzinfo=timezone.utc))
    return [first, failed, json_day], [second, json_revised]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_monthly_reports_matches_batch_and_survives_restart(spark, tables):
    pubs = [publisher("w1", "wide_csv", decimal_mark=",", pad_days=4, charset="cp1251", duplicate_policy="raise"),
            publisher("j1", "json_rate", usd_code="431", eur_code="451")]
    first, second = _fixture_rows()
    p_all, pub, w = tables(first + second, pubs, [("w1", date(2025, 7, 1)), ("j1", date(2025, 7, 1))])
    base = tempfile.mkdtemp(prefix="ratepress-stream-")
    landing, target, store, ck = f"{base}/landing", f"{base}/report", f"{base}/store", f"{base}/ck"

    _land(spark, landing, first, "batch1")
    q = incremental.refresh_monthly_reports(spark, incremental.payload_stream(spark, landing), pub, w, target, store, ck)
    q.awaitTermination()
    june_before = spark.read.parquet(target).filter("source = 'w1' and not is_summary").count()

    _land(spark, landing, second, "batch2")
    for _ in range(2):  # the second start finds nothing new: a restart changes nothing
        q = incremental.refresh_monthly_reports(spark, incremental.payload_stream(spark, landing), pub, w, target,
                                                store, ck)
        q.awaitTermination()
    streamed = spark.read.parquet(target).select(*schemas.REPORT_COLUMNS)
    batch = reports.report_daily_sources(p_all, pub, w).report
    assert june_before == 29
    assert _sorted(streamed) == _sorted(batch)
    assert streamed.filter("source = 'j1' and date = '03.06.2025'").first()["usd_rate"] == "2.75"


def test_monthly_means_quarantine_and_merge_are_idempotent(spark, tables):
    pubs = [publisher("w1", "wide_csv", decimal_mark=",", pad_days=4, charset="cp1251"),
            publisher("j1", "json_rate", usd_code="431", eur_code="451")]
    first, second = _fixture_rows()
    p_all, pub, _ = tables(first + second, pubs)
    base = tempfile.mkdtemp(prefix="ratepress-stream-")
    landing = f"{base}/landing"
    _land(spark, landing, first, "batch1")
    _land(spark, landing, second, "batch2")
    _land(spark, landing, first, "batch1_again")

    q = incremental.stream_monthly_means(spark, incremental.payload_stream(spark, landing, max_files=1), pub,
                                         f"{base}/means", f"{base}/store", f"{base}/ck1")
    q.awaitTermination()
    streamed = spark.read.parquet(f"{base}/means").select("source", "currency", "month", "mean", "n_rows", "n_values")
    batch_quotes = quote_plans.normalised_quotes(p_all, pub)
    assert _sorted(streamed) == _sorted(stats.monthly_mean(batch_quotes))

    for _ in range(2):
        q = incremental.stream_quarantine(spark, incremental.payload_stream(spark, landing), pub, f"{base}/quarantine",
                                          f"{base}/ck2")
        q.awaitTermination()
    assert [r["payload_id"] for r in spark.read.parquet(f"{base}/quarantine").collect()] == [103]

    p_first = spark.createDataFrame(first, schemas.PAYLOADS)
    p_second = spark.createDataFrame(second, schemas.PAYLOADS)
    for batch in (p_first, p_second, p_second):
        incremental.merge_daily_rates(spark, batch, pub, f"{base}/merge_store", f"{base}/daily")
    from ratepress.operators import series
    merged = spark.read.parquet(f"{base}/daily").select("source", "rate_date", "usd_rate", "eur_rate")
    assert _sorted(merged) == _sorted(series.pivot_rates(batch_quotes))


def test_latest_rate_stream(spark, tables):
    pubs = [publisher("j1", "json_rate", usd_code="431", eur_code="451")]
    first, second = _fixture_rows()
    base = tempfile.mkdtemp(prefix="ratepress-stream-")
    _, pub, _ = tables([], pubs)
    _land(spark, f"{base}/landing", [r for r in first + second if r[1] == "j1"], "b")
    q = incremental.stream_latest_rates(spark, incremental.payload_stream(spark, f"{base}/landing"), pub,
                                        f"{base}/latest", f"{base}/ck")
    q.awaitTermination()
    rows = spark.read.parquet(f"{base}/latest").collect()
    assert [(r["source"], r["currency"], r["rate_date"], str(r["rate"])) for r in rows] == [
        ("j1", "USD", date(2025, 6, 3), "2.75000000")]


def test_a_second_call_goes_on_where_the_first_ended(spark, tables, tmp_path, monkeypatch):
    pubs = [publisher("w1", "wide_csv", decimal_mark=",", pad_days=4, charset="cp1251"),
            publisher("j1", "json_rate", usd_code="431", eur_code="451")]
    first, second = _fixture_rows()
    p_all, pub, w = tables(first + second, pubs, [("w1", date(2025, 7, 1)), ("j1", date(2025, 7, 1))])
    pub.write.parquet(f"{tmp_path}/publishers.parquet")
    w.write.parquet(f"{tmp_path}/windows.parquet")
    parsed = []
    parse = incremental.records.parse_payloads
    monkeypatch.setattr(incremental.records, "parse_payloads", lambda batch, *a, **k: (
        parsed.append(sorted(r["payload_id"] for r in batch.select("payload_id").collect())), parse(batch, *a, **k))[1])
    for name, rows in (("payloads", first), ("payloads_more", second)):
        spark.createDataFrame(rows, schemas.PAYLOADS).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        got = _sorted(jobs.refresh_monthly_reports(spark, str(tmp_path), f"{tmp_path}/report"))
        _sorted(jobs.stream_monthly_means(spark, str(tmp_path), f"{tmp_path}/means"))
    assert parsed == [[101, 103, 104]] * 2 + [[102, 105]] * 2  # each landing once for each stream
    assert got == _sorted(reports.report_daily_sources(p_all, pub, w).report)
