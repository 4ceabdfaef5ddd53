"""Known rates over time, outages, revalued invoices, listed currencies and bulletins, against plain Python.

Pages, invoices, hosts and rates below are made up for the tests.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from ratepress import schemas
from ratepress.operators.outages import outages
from ratepress.operators.series import pivot_rates
from ratepress.plans.bulletins import bulletin_rates, period_vs_daily
from ratepress.plans.currencies import all_currency_averages
from ratepress.plans.invoices import revalue_invoices
from ratepress.plans.quotes import normalised_quotes
from ratepress.streaming import incremental

from landed_rows import payload, publisher

START = datetime(2025, 6, 1, tzinfo=timezone.utc)


def _outages(rows):
    """The log of outages by one pass over each source's landings in order."""
    runs, current = [], {}
    for r in sorted(rows, key=lambda r: (r[7], r[0])):
        source, ok = r[1], r[6] == 200 and bool(r[9])
        if ok:
            if source in current:
                current.pop(source)["recovered"] = r[7]
        else:
            if source not in current:
                current[source] = {"first": r, "rows": [], "recovered": None}
                runs.append(current[source])
            current[source]["rows"].append(r)
    return sorted((x["first"][0], x["first"][1], x["first"][7], x["rows"][-1][7], x["recovered"], len(x["rows"]),
                   len({r[2:5] for r in x["rows"]}), x["rows"][-1][6]) for x in runs)


def _in_utc(df):
    return sorted(tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in df.collect())


def test_outages_whatever_the_order_of_arrival(spark, tmp_path):
    rng = random.Random(3)
    rows = [payload(rng.choice("aab"), date(2025, 6, rng.randint(1, 3)), rng.choice([b"x", b"x", b"x", b"", None]),
                    currency=rng.choice([None, "USD"]), status=rng.choice([200, 200, 503, 404]), payload_id=i + 1,
                    fetched_at=START + timedelta(days=rng.randrange(90))) for i in range(200)]
    target, store, ck, landing = (str(tmp_path / x) for x in ("target", "store", "ck", "landing"))
    rng.shuffle(rows)
    for i, lot in enumerate([rows[:70], rows[70:140], rows[60:]]):  # the last lot lands some again
        spark.createDataFrame(lot, schemas.PAYLOADS).coalesce(1).write.mode("append").parquet(landing)
        stream = incremental.payload_stream(spark, landing)
        incremental.stream_outages(spark, stream, target, store, ck).awaitTermination()
        landed = rows if i == 2 else rows[:70 * (i + 1)]
        assert _in_utc(spark.read.parquet(target).drop("bucket")) == _outages(landed)
    none = spark.createDataFrame([], schemas.PAYLOADS).selectExpr("*", "true as ok")
    assert outages(none).count() == 0


def test_gains_add_up_over_month_ends(spark):
    rates = {date(2024, 1, 10): Decimal(2), date(2024, 2, 29): Decimal(3), date(2024, 3, 20): Decimal("2.5")}
    daily = spark.createDataFrame([("b", d, r, None) for d, r in rates.items()],
                                  "source string, rate_date date, usd_rate decimal(20,8), eur_rate decimal(20,8)")
    ledger = spark.createDataFrame(
        [(1, "b", date(2024, 1, 31), date(2024, 3, 31), "USD", 10.0), (2, "b", date(2024, 2, 1), date(2024, 2, 2), "EUR", 1.0),
         (3, "b", date(2024, 1, 5), date(2024, 2, 1), "USD", 1.0), (4, "b", date(2024, 1, 5), date(2024, 1, 5), "USD", 1.0)],
        "id int, source string, invoice_date date, paid_on date, currency string, amount double")
    got = sorted((r["id"], r["valuation_date"], r["previous_rate"], r["rate"], r["gain"], r["settled"])
                 for r in revalue_invoices(ledger, daily, "id").collect())
    assert got == [(1, date(2024, 2, 29), 2, 3, 10.0, False), (1, date(2024, 3, 31), 3, Decimal("2.5"), -5.0, True),
                   (2, date(2024, 2, 2), None, None, None, True),
                   (3, date(2024, 1, 31), None, 2, None, False), (3, date(2024, 2, 1), 2, 2, 0.0, True)]


def test_every_listed_currency_counts_per_unit(tables):
    def cells(*values):
        return "<tr>" + "".join(f"<td>{v}</td>" for v in values) + "</tr>"

    fixed = "<table><tr><th>x</th></tr>" + cells(1, "USD", "Dollar", 1, "10,5") + cells(2, "rub", "Rouble", 100, 20) + cells(
        3, "JPY", "Yen", 0, 1) + cells(4, "", "?", 1, 1) + cells(5, "CNY") + "</table>"
    keyed = ('<tr><td>840</td><td class="a text-right"><span class="currency_exchange">4</span></td></tr>'
             '<tr><td>CHF</td><td class="text-right"><span class="currency_exchange">n/a</span></td></tr>'
             '<tr><td>GBP</td><td class="text-right"><span class="currency_exchange">6</span></td></tr>')
    csv = "01.06.2025,Yuan,cny,10,5\r\n02.06.2025,Yuan,CNY,1,0.7\r\n31.05.2025,Yuan,CNY,1,9\r\n\r\n02.06.2025,Euro,978,1,3\r\n"
    june = date(2025, 6, 1)
    p, pub, _ = tables([payload("f", june, fixed), payload("f", date(2025, 6, 2), fixed), payload("k", june, keyed),
                        payload("l", june, csv), payload("j", june, '{"Cur_OfficialRate": 1}', currency="USD")],
                       [publisher("f", "fixed_cells", decimal_mark=","), publisher("k", "keyed_value"),
                        publisher("l", "long_csv", charset="cp1251"), publisher("j", "json_rate")])
    got = {(r["source"], r["currency"]): (r["month"], round(r["average"], 9), r["n_quotes"])
           for r in all_currency_averages(p, pub).collect()}
    assert got == {("f", "USD"): (june, 10.5, 2), ("f", "RUB"): (june, 0.2, 2), ("k", "USD"): (june, 4, 1),
                   ("k", "GBP"): (june, 6, 1), ("l", "CNY"): (june, 0.6, 2), ("l", "EUR"): (june, 3, 1)}


def test_periods_against_bulletins(spark):
    def issued(day, usd, eur, number, hour):
        return (number, "w", day, usd, eur, datetime(2025, 7, 1, hour, tzinfo=timezone.utc))

    rows = [issued(date(2025, 6, 28), " 2.0 ", "n/a", 1, 5), issued(date(2025, 6, 28), "9", "9", 2, 4),
            issued(date(2025, 6, 30), "5", None, 3, 5), issued(date(2025, 7, 2), "-", None, 4, 5)]
    daily = bulletin_rates(spark.createDataFrame(rows, schemas.BULLETINS))
    x = Decimal
    periods = spark.createDataFrame([("w", date(2025, 6, 30), x(5), x("3.5"), x(6), x(6)),
                                     ("w", date(2025, 7, 31), x(5), x(5), x(6), x(6))], schemas.PERIOD_RATES)
    got = {(r["period"].month, r["currency"]): (r["daily_end"], r["end_diff"], r["daily_average"], r["average_diff"], r["days"])
           for r in period_vs_daily(periods, daily).collect()}
    # Two days at 2 and one at 5; no EUR rate at all, and no bulletin in force by the end of July.
    assert got == {(6, "USD"): (5, 0, 3, x("0.5"), 3), (6, "EUR"): (None, None, None, None, 0),
                   (7, "USD"): (None,) * 5, (7, "EUR"): (None,) * 5}


def test_bulletin_days_without_a_rate_are_left_out(spark):
    empty = spark.createDataFrame([(1, "w", date(2025, 6, 1), "-", None, START)], schemas.BULLETINS)
    assert bulletin_rates(empty).count() == 0
