"""Workbook periods, payload rejects and the landing quarantine on literal inputs.

Workbooks, pages, hosts and rates below are made up for the tests.
"""

from datetime import date
from decimal import Decimal

from ratepress.plans.rejects import payload_rejects
from ratepress.sources import landing

from landed_rows import payload, publisher


def _month_ends(first_year, first_month, n):
    out = []
    y, m = first_year, first_month
    for _ in range(n):
        nxt = date(y + (m == 12), m % 12 + 1, 1)
        out.append(date.fromordinal(nxt.toordinal() - 1))
        y, m = nxt.year, nxt.month
    return out


def test_payload_reject_reasons(spark, tables):
    headings_only = "<table><tr><th>h</th></tr></table>"
    keyed_usd_only = ('<table><tr><td>USD</td><td class="text-right"><span class="currency_exchange">4.1</span>'
                      '</td></tr></table>')
    rows = [payload("r1", date(2025, 6, 2), headings_only, payload_id=1),
            payload("r2", date(2025, 6, 2), keyed_usd_only, payload_id=2),
            payload("r3", date(2025, 6, 2), b"", status=503, payload_id=3),
            payload("r4", date(2025, 6, 2), '{"Cur_ID": 1}', currency="USD", payload_id=4),
            payload("r4", date(2025, 6, 3), b"", currency="USD", payload_id=5)]
    p, pub, _ = tables(rows, [publisher("r1", "fixed_cells"), publisher("r2", "keyed_value"),
                              publisher("r3", "table_rows"), publisher("r4", "json_rate")])
    got = {r["payload_id"]: r["reason"] for r in payload_rejects(p, pub).collect()}
    assert got == {1: "no_rates", 2: "missing_currency", 3: "bad_status", 4: "no_rates", 5: "empty_body"}


def test_land_payloads_quarantine_reasons(spark, tables):
    rows = [payload("k1", date(2025, 6, 2), "<p>ok</p>", payload_id=11),
            payload("zz", date(2025, 6, 2), "<p>ok</p>", payload_id=12),
            payload("k1", date(2025, 6, 3), "<p>ok</p>", status=404, payload_id=13),
            payload("k1", date(2025, 6, 4), b"", payload_id=14)]
    p, pub, _ = tables(rows, [publisher("k1", "fixed_cells")])
    good, bad = landing.land_payloads(p, pub)
    assert [r["payload_id"] for r in good.collect()] == [11]
    assert {r["payload_id"]: r["reason"] for r in bad.collect()} == {12: "unknown_source", 13: "bad_status",
                                                                    14: "empty_body"}
