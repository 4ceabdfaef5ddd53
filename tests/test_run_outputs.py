"""Rejects per month, currency movements and written outputs, on literal inputs with hand-written results.

Pages, workbooks, hosts and rates below are made up for the tests.
"""

from datetime import date
from decimal import Decimal

from ratepress import jobs
from ratepress.operators.stats import currency_movements
from ratepress.plans.rejects import run_rejects

from landed_rows import payload, publisher

KEYED_USD_ONLY = ('<table><tr><td>USD</td><td class="text-right"><span class="currency_exchange">4.1</span>'
                  '</td></tr></table>')


def _table_row(day, usd, eur):
    return f"<tr><td>{day}</td><td>1</td><td>{usd}</td><td>1</td><td>{eur}</td></tr>"


def test_each_unusable_page_or_line_is_one_reject(spark, tables):
    day, june = date(2025, 6, 2), date(2025, 6, 1)
    rows = [payload("k", day, KEYED_USD_ONLY),
            payload("k", date(2025, 6, 3), b"", status=503),
            payload("k", date(2025, 5, 3), b"", status=503),  # not an asked month
            payload("t", june, f"<table>{_table_row('02.06.2025', 1, 2)}{_table_row('soon', 1, 2)}</table>"),
            payload("c", june, "date,EUR,USD\n02.06.2025,1,2\n02.06.2025,1,2\n"),
            payload("j", day, b"", currency="USD"),
            payload("j", day, '{"Cur_OfficialRate": 3.1}', currency="EUR"),
            payload("w", june, b"not a workbook"),
            payload("w", june, b"", page=2, status=404)]
    pubs = [publisher("k", "keyed_value"), publisher("t", "table_rows"), publisher("c", "wide_csv", charset="cp1251"),
            publisher("j", "json_rate"), publisher("w", "period_workbook")]
    p, pub, w = tables(rows, pubs, [(s, date(2025, 7, 1)) for s in "ktcjw"])
    got = sorted((r["source"], r["month"], r["reason"], r["pos"] is None) for r in run_rejects(p, pub, w).collect())
    assert got == [("c", june, "repeated_date", True), ("j", june, "empty_body", True),
                   ("k", june, "bad_status", True), ("k", june, "missing_currency", True),
                   ("t", june, "bad_date", False), ("w", june, "bad_status", True), ("w", june, "no_rates", True)]


def test_movements_never_bridge_a_gap(spark):
    rows = [("a", "USD", date(2024, 1, 1), Decimal(2)), ("a", "USD", date(2024, 3, 1), Decimal(3)),
            ("a", "USD", date(2024, 4, 1), Decimal(0)), ("a", "USD", date(2024, 5, 1), Decimal(4)),
            ("a", "USD", date(2025, 1, 1), Decimal(3)), ("a", "EUR", date(2024, 2, 1), Decimal(9))]
    df = spark.createDataFrame(rows, "source string, currency string, month date, average decimal(20,8)")
    got = {(r["currency"], r["month"]): (r["change_1m"], r["change_12m"]) for r in currency_movements(df).collect()}
    assert got == {("USD", date(2024, 1, 1)): (None, None), ("USD", date(2024, 3, 1)): (None, None),
                   ("USD", date(2024, 4, 1)): (-1.0, None), ("USD", date(2024, 5, 1)): (None, None),
                   ("USD", date(2025, 1, 1)): (None, 0.5), ("EUR", date(2024, 2, 1)): (None, None)}


def test_second_report_run_replaces_its_own_months(spark, tables, tmp_path):
    def land(folder, month, usd):
        page = f"<table>{_table_row(month.strftime('02.%m.%Y'), usd, 2)}</table>" if usd else "<p>closed</p>"
        p, pub, w = tables([payload("t", month, page)], [publisher("t", "table_rows")],
                           [("t", date(month.year, month.month + 1, 1))])
        for name, df in (("payloads", p), ("publishers", pub), ("windows", w)):
            df.write.parquet(f"{folder}/{name}.parquet")
        return str(folder)

    out = f"{tmp_path}/out"

    def held():
        rows = spark.read.parquet(f"{out}/report").filter("not is_summary").collect()
        return sorted((r["month"], r["usd_rate"]) for r in rows)

    may, june = date(2025, 5, 1), date(2025, 6, 1)
    jobs.report_table_rows(spark, land(tmp_path / "1", may, 5), out)
    jobs.report_table_rows(spark, land(tmp_path / "2", june, 6), out)
    assert held() == [(may, "5"), (june, "6")]
    again = jobs.report_table_rows(spark, land(tmp_path / "3", june, 7), out)
    assert held() == [(may, "5"), (june, "7")] and again.count() == 2
    assert jobs.report_table_rows(spark, land(tmp_path / "4", june, None), out).count() == 0
    assert held() == [(may, "5")]


def test_each_bad_line_is_one_reject_and_reruns_add_none(spark, tables, tmp_path):
    june = date(2025, 6, 1)
    csv = "date,EUR,USD\n02.06.2025,1,2\nsoon,3,4\n"
    p, pub, w = tables([payload("c", june, csv), payload("d", june, csv)],
                       [publisher("c", "wide_csv"), publisher("d", "wide_csv")], [("c", date(2025, 7, 1)), ("d", date(2025, 7, 1))])
    for name, df in (("payloads", p), ("publishers", pub), ("windows", w)):
        df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    for _ in range(2):
        jobs.report_all_sources(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        rows = spark.read.parquet(f"{tmp_path}/out/rejects").collect()
        assert sorted((r["source"], r["pos"], r["reason"], r["raw"]) for r in rows) == [
            ("c", 2, "bad_date", "soon"), ("d", 2, "bad_date", "soon")]
