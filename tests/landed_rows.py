"""Literal rows of publishers and landed payloads; names and hosts are made up for the tests."""

from datetime import date, datetime, timezone


def publisher(source, layout, decimal_mark=".", grouping_mark=None, pad_days=0, usd_code="USD", eur_code="EUR",
              charset="utf-8", duplicate_policy="count"):
    return (source, f"Test bank {source}", layout, None, decimal_mark, grouping_mark, pad_days, duplicate_policy,
            usd_code, eur_code, charset, f"https://{source}.bank.example", date(2024, 1, 1), None)


_ids = iter(range(1, 10_000_000))


def payload(source, request_date, body, currency=None, page=1, status=200, fetched_at=None, payload_id=None):
    if isinstance(body, str):
        body = body.encode("utf-8")
    fetched_at = fetched_at or datetime(request_date.year, request_date.month, request_date.day, 14, 0,
                                        tzinfo=timezone.utc)
    return (payload_id or next(_ids), source, request_date, currency, page, f"https://{source}.bank.example/x",
            status, fetched_at, "text/html", body)
