"""Monthly reports on small literal payloads with hand-computed expectations.

All bank names, hosts, dates and rates below are made up for the tests.
"""

from datetime import date

from ratepress.plans import rejects, reports
from ratepress.functions.dates import SUMMARY_LABEL

from landed_rows import payload, publisher

JULY_RUN = date(2025, 7, 1)


def _html_fixed(usd, eur):
    row = "<tr><td>1</td><td>X</td><td>x</td><td>1</td><td>{}</td></tr>"
    return ("<html><body><table><tr><th>h</th></tr>" + row.format(usd) + row.format(eur) +
            row.format("9,9") + "</table></body></html>")


def _rows(df):
    return [(r["row_no"], r["is_summary"], r["date"], r["usd_rate"], r["eur_rate"])
            for r in df.orderBy("source", "month", "row_no").collect()]


def test_comma_and_junk_means(spark, tables):
    # A decimal-comma source: one junk USD text is kept as detail text and skipped by the mean.
    days = [(date(2025, 6, 2), "10,1000", "11.5000"), (date(2025, 6, 3), "10,2000", "11.6000"),
            (date(2025, 6, 4), "—", "11.8000")]
    p, pub, w = tables([payload("s1", d, _html_fixed(u, e)) for d, u, e in days],
                       [publisher("s1", "fixed_cells", decimal_mark=",")], [("s1", JULY_RUN)])
    rows = _rows(reports.report_layout(p, pub, w, "fixed_cells").report)
    assert rows == [
        (1, False, "02.06.2025", "10,1000", "11.5000"),
        (2, False, "03.06.2025", "10,2000", "11.6000"),
        (3, False, "04.06.2025", "—", "11.8000"),
        (4, True, SUMMARY_LABEL, "10.1500", "11.6333"),
    ]


def test_wide_csv_gap_fill_cut_to_month(spark, tables):
    body = ("Дата,EUR,USD\r\n30.05.2025,435.00,384.00\r\n02.06.2025,,385.00\r\n"
            '16.06.2025,440.00,"383,50"\r\n01.07.2025,451.00,384.20\r\n').encode("cp1251")
    p, pub, w = tables([payload("s2", date(2025, 6, 1), body)],
                       [publisher("s2", "wide_csv", decimal_mark=",", pad_days=4, charset="cp1251",
                                  duplicate_policy="raise")], [("s2", JULY_RUN)])
    rows = _rows(reports.report_layout(p, pub, w, "wide_csv").report)
    assert len(rows) == 31
    assert rows[0] == (1, False, "01.06.2025", "384.00", "435.00")
    assert rows[14] == (15, False, "15.06.2025", "385.00", "435.00")
    assert rows[15] == (16, False, "16.06.2025", "383,50", "440.00")
    assert rows[-1] == (31, True, SUMMARY_LABEL, "384.2167", "437.5000")


def test_wide_csv_repeated_date_rejects_the_month(spark, tables):
    body = "Дата,EUR,USD\r\n02.06.2025,1,2\r\n02.06.2025,1,3\r\n".encode("cp1251")
    p, pub, w = tables([payload("s3", date(2025, 6, 1), body)],
                       [publisher("s3", "wide_csv", pad_days=4, charset="cp1251")], [("s3", JULY_RUN)])
    result = reports.report_layout(p, pub, w, "wide_csv")
    assert result.report.count() == 0
    assert [r["reason"] for r in result.rejects.collect()] == [rejects.REPEATED_DATE]


LONG = ("31.05.2025,Доллар,USD,1,16.1\r\n31.05.2025,Евро,EUR,1,18.2\r\n10.06.2025,Доллар,USD,1,16.1\r\n"
        "10.06.2025,Евро,EUR,1,18.4\r\n10.06.2025,Евро,EUR,1,18.6\r\n01.07.2025,Доллар,USD,1,16.1\r\n"
        "01.07.2025,Евро,EUR,1,18.9\r\n")


def _long_tables(tables, text):
    return tables([payload("s4", date(2025, 6, 1), text.encode("cp1251"))],
                  [publisher("s4", "long_csv", pad_days=1, charset="cp1251", usd_code="840", eur_code="978",
                             duplicate_policy="average")], [("s4", JULY_RUN)])


def test_long_csv_pivot_average_and_cut(spark, tables):
    rows = _rows(reports.report_layout(*_long_tables(tables, LONG), "long_csv").report)
    assert len(rows) == 31
    assert rows[9] == (10, False, "10.06.2025", "16.1", "18.5")
    assert rows[0] == (1, False, "01.06.2025", "16.1", "18.2")
    assert rows[-1] == (31, True, SUMMARY_LABEL, "16.1000", "18.4100")


def test_long_csv_positional_trim_loses_a_day_without_padding_quote(spark, tables):
    without_may = "\r\n".join(line for line in LONG.split("\r\n") if not line.startswith("31.05"))
    cut = reports.report_layout(*_long_tables(tables, without_may), "long_csv").report
    positional = reports.report_long_csv_positional(*_long_tables(tables, without_may)).report
    assert cut.filter("not is_summary").count() == 21
    assert positional.filter("not is_summary").count() == 20


def test_grouping_commas_are_removed(spark, tables):
    page = ('<table class="legend"><tbody><tr><td>1</td><td>2099-01-01</td><td>9,999.99</td><td>1</td></tr>'
            '</tbody></table><table class="table table-striped"><tbody>'
            '<tr><td>1</td><td>2025-06-02</td><td>3,580.25</td><td>4,100.10</td></tr>'
            '<tr><td>2</td><td>2025-06-03</td><td>3,581.75</td><td>4,100.20</td></tr></tbody></table>')
    p, pub, w = tables([payload("s5", date(2025, 6, 1), page)],
                       [publisher("s5", "scoped_rows", grouping_mark=",")], [("s5", JULY_RUN)])
    rows = _rows(reports.report_layout(p, pub, w, "scoped_rows").report)
    assert rows == [(1, False, "02.06.2025", "3580.25", "4100.10"), (2, False, "03.06.2025", "3581.75", "4100.20"),
                    (3, True, SUMMARY_LABEL, "3581.0000", "4100.1500")]


def test_half_up_tie_and_nan(spark, tables):
    days = [(date(2025, 6, 2), "1.0312", "—"), (date(2025, 6, 3), "1.0313", "n/a")]
    p, pub, w = tables([payload("s6", d, _html_fixed(u, e)) for d, u, e in days],
                       [publisher("s6", "fixed_cells")], [("s6", JULY_RUN)])
    rows = _rows(reports.report_layout(p, pub, w, "fixed_cells").report)
    assert rows[-1] == (3, True, SUMMARY_LABEL, "1.0313", "nan")


def test_sheets_and_months_from_windows(spark, tables):
    days = [(date(2025, 3, 3), "1", "2"), (date(2025, 4, 1), "1", "2")]
    p, pub, w = tables([payload("s7", d, _html_fixed(u, e)) for d, u, e in days],
                       [publisher("s7", "fixed_cells")], [("s7", date(2025, 4, 1)), ("s7", date(2025, 5, 1)),
                                                         ("s7", date(2025, 5, 20))])
    sheets = sorted({r["sheet"] for r in reports.report_layout(p, pub, w, "fixed_cells").report.collect()})
    assert sheets == ["April, 2025", "March, 2025"]


def test_latest_usable_landing_wins(spark, tables):
    from datetime import datetime, timezone
    day = date(2025, 6, 2)
    early = payload("s8", day, _html_fixed("1.0", "2.0"), fetched_at=datetime(2025, 6, 2, 9, tzinfo=timezone.utc))
    late = payload("s8", day, _html_fixed("1.5", "2.5"), fetched_at=datetime(2025, 6, 3, 9, tzinfo=timezone.utc))
    failed = payload("s8", day, b"", status=503, fetched_at=datetime(2025, 6, 4, 9, tzinfo=timezone.utc))
    p, pub, w = tables([early, late, failed], [publisher("s8", "fixed_cells")], [("s8", JULY_RUN)])
    result = reports.report_layout(p, pub, w, "fixed_cells")
    assert _rows(result.report)[0] == (1, False, "02.06.2025", "1.5", "2.5")
    assert result.rejects.count() == 0  # the request is served, so its failed repeat rejects nothing


def test_keyed_value_day_without_eur_is_dropped_and_rejected(spark, tables):
    def page(rows):
        cell = '<td class="text-right"><span class="currency_exchange">{}</span></td>'
        return "<table>" + "".join(f"<tr><td>{c}</td><td>n</td>{cell.format(v)}</tr>" for c, v in rows) + "</table>"
    p, pub, w = tables([payload("s9", date(2025, 6, 2), page([("USD", "4.04"), ("EUR", "4.07")])),
                        payload("s9", date(2025, 6, 3), page([("GBP", "1"), ("USD", "4.05")]))],
                       [publisher("s9", "keyed_value")], [("s9", JULY_RUN)])
    result = reports.report_layout(p, pub, w, "keyed_value")
    assert _rows(result.report)[0] == (1, False, "02.06.2025", "4.04", "4.07")
    assert result.report.count() == 2
    assert [r["reason"] for r in result.rejects.collect()] == ["missing_currency"]


def test_class_cells_pair_on_date_with_gap(spark, tables):
    def page(cells):
        return "<table>" + "".join(f'<tr><td class="stat-center bold">{d}</td><td class="stat-right">{r}</td></tr>'
                                   for d, r in cells) + "</table>"
    usd = payload("s10", date(2025, 6, 1), page([("02.06.2025", "87,45"), ("03.06.2025", "87,50")]), currency="USD")
    eur = payload("s10", date(2025, 6, 1), page([("03.06.2025", "95,10")]), currency="EUR")
    p, pub, w = tables([usd, eur], [publisher("s10", "class_cells", decimal_mark=",", usd_code="15", eur_code="20")],
                       [("s10", JULY_RUN)])
    rows = _rows(reports.report_layout(p, pub, w, "class_cells").report)
    assert rows == [(1, False, "02.06.2025", "87,45", None), (2, False, "03.06.2025", "87,50", "95,10"),
                    (3, True, SUMMARY_LABEL, "87.4750", "95.1000")]


def test_json_rate_has_every_calendar_day(spark, tables):
    body = '{"Date": "2025-06-02T00:00:00", "Cur_OfficialRate": 2.9876}'
    p, pub, w = tables([payload("s11", date(2025, 6, 2), body, currency="USD")],
                       [publisher("s11", "json_rate", usd_code="431", eur_code="451")], [("s11", JULY_RUN)])
    rows = _rows(reports.report_layout(p, pub, w, "json_rate").report)
    assert len(rows) == 31
    assert rows[1] == (2, False, "02.06.2025", "2.9876", None)
    assert rows[-1] == (31, True, SUMMARY_LABEL, "2.9876", "nan")


def test_wide_csv_edge_line_with_empty_fields_still_bounds_the_series(spark, tables):
    body = "Дата,EUR,USD\r\n28.05.2025,435.00,384.00\r\n27.06.2025,440.00,385.00\r\n30.06.2025,,\r\n".encode("cp1251")
    p, pub, w = tables([payload("s12", date(2025, 6, 1), body)],
                       [publisher("s12", "wide_csv", pad_days=4, charset="cp1251")], [("s12", JULY_RUN)])
    rows = _rows(reports.report_layout(p, pub, w, "wide_csv").report)
    assert len(rows) == 31
    assert rows[-2] == (30, False, "30.06.2025", "385.00", "440.00")


def test_long_csv_first_date_with_only_junk_starts_the_series(spark, tables):
    text = ("01.06.2025,Доллар,USD,1,н/д\r\n01.06.2025,Евро,EUR,1,—\r\n03.06.2025,Доллар,USD,1,16.1\r\n"
            "03.06.2025,Евро,EUR,1,18.2\r\n")
    rows = _rows(reports.report_layout(*_long_tables(tables, text), "long_csv").report)
    assert rows[:3] == [(1, False, "01.06.2025", None, None), (2, False, "02.06.2025", None, None),
                        (3, False, "03.06.2025", "16.1", "18.2")]


def test_faithful_mode_pairs_by_position_and_keeps_float_means(spark, tables):
    def page(cells):
        return "<table>" + "".join(f'<tr><td class="stat-center">{d}</td><td class="stat-right">{r}</td></tr>'
                                   for d, r in cells) + "</table>"
    # Source f1: EUR misses 2 June, so pairing by position shifts EUR rates onto the wrong dates.
    usd = payload("f1", date(2025, 6, 1), page([("02.06.2025", "1.0312"), ("03.06.2025", "1.0313")]), currency="USD")
    eur = payload("f1", date(2025, 6, 1), page([("03.06.2025", "2.0"), ("04.06.2025", "2.1")]), currency="EUR")
    # Source f2: one USD row against two EUR rows, so its month is aborted.
    usd2 = payload("f2", date(2025, 6, 1), page([("02.06.2025", "1")]), currency="USD")
    eur2 = payload("f2", date(2025, 6, 1), page([("02.06.2025", "2"), ("03.06.2025", "3")]), currency="EUR")
    p, pub, w = tables([usd, eur, usd2, eur2], [publisher("f1", "class_cells"), publisher("f2", "class_cells")],
                       [("f1", JULY_RUN), ("f2", JULY_RUN)])
    result = reports.build_reports(p, pub, w, ["class_cells"], faithful=True)
    rows = _rows(result.report)
    assert rows == [(1, False, "03.06.2025", "1.0312", "2.0"), (2, False, "04.06.2025", "1.0313", "2.1"),
                    (3, True, SUMMARY_LABEL, "1.0312", "2.0500")]
    assert [r["reason"] for r in result.rejects.collect()] == [rejects.COUNT_MISMATCH]
