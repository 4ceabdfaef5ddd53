"""Extractors checked against independent per-page parsers written with the standard library.

The brute-force versions walk each body with `html.parser`, `csv` and `json`
and follow the layout rules directly; the Spark extractors use JVM regular
expressions.  Both run over every usable landing of the smallest tables.
"""

import csv
import io
import json
import re
from datetime import date
from decimal import Decimal, InvalidOperation
from html.parser import HTMLParser

import duckdb
import pytest

from ratepress import jobs

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1C, 0x20))


def clean(t):
    return None if t is None else t.strip(WS)


def number(raw, decimal_mark, grouping_mark):
    if raw is None:
        return None
    t = raw.replace("&nbsp;", " ").strip(WS)
    if grouping_mark == ",":
        t = t.replace(",", "")
    if decimal_mark == ",":
        t = t.replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t or ""):
        return None
    try:
        return Decimal(t).quantize(Decimal("0.00000001"))
    except InvalidOperation:
        return None


def parse_date(t):
    if t is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", t)
    if m:
        y, mo, d = map(int, m.groups())
    else:
        m = re.fullmatch(r"(\d{1,2})\.(\d{1,2})\.(\d{4})", t)
        if not m:
            return None
        d, mo, y = map(int, m.groups())
    try:
        return date(y, mo, d)
    except ValueError:
        return None


class Tree(HTMLParser):
    """A minimal element tree: every element keeps its tag, classes, children and text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = {"tag": None, "cls": [], "kids": [], "text": []}
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = {"tag": tag, "cls": (dict(attrs).get("class") or "").split(), "kids": [], "text": []}
        self.stack[-1]["kids"].append(el)
        if tag not in ("meta", "link", "br", "img", "input"):
            self.stack.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i]["tag"] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        for el in self.stack:
            el["text"].append(data)


def tree(text):
    t = Tree()
    t.feed(text)
    return t.root


def walk(el):
    for k in el["kids"]:
        yield k
        yield from walk(k)


def text_of(el):
    return clean("".join(el["text"]))


def find_all(el, tag=None, cls=None):
    return [e for e in walk(el) if (tag is None or e["tag"] == tag) and (cls is None or cls in e["cls"])]


def children(el, tag):
    return [k for k in el["kids"] if k["tag"] == tag]


def tds(tr):
    return find_all(tr, "td")


def brute_records(layout, text, pub, currency):
    """(pos, currency, raw_date, raw_rate) records of one page by the layout rules."""
    out = []
    if layout == "fixed_cells":
        trs = find_all(tree(text), "tr")
        for i, cur in ((1, "USD"), (2, "EUR")):
            if i < len(trs) and len(tds(trs[i])) > 4:
                out.append((i, cur, None, text_of(tds(trs[i])[4])))
    elif layout == "table_rows":
        for i, tr in enumerate(find_all(tree(text), "tr")):
            c = tds(tr)
            if c:
                get = lambda j: text_of(c[j]) if j < len(c) else None
                out += [(i, "USD", get(0), get(2)), (i, "EUR", get(0), get(4))]
    elif layout == "keyed_value":
        trs = find_all(tree(text), "tr")
        for code, cur in ((pub["usd_code"], "USD"), (pub["eur_code"], "EUR")):
            for i, tr in enumerate(trs):
                c = tds(tr)
                if c and text_of(c[0]) == code:
                    right = [td for td in c if "text-right" in td["cls"]]
                    spans = find_all(right[0], "span", "currency_exchange") if right else []
                    out.append((i, cur, None, text_of(spans[0]) if spans else None))
                    break
    elif layout == "class_cells":
        root = tree(text)
        ds = [text_of(e) for e in find_all(root, "td", "stat-center")]
        rs = [text_of(e) for e in find_all(root, "td", "stat-right")]
        out = [(n, currency, d, r) for n, (d, r) in enumerate(zip(ds, rs))]
    elif layout == "class_rows":
        for i, row in enumerate(find_all(tree(text), None, "table_row")):
            v, k = find_all(row, None, "valuta"), find_all(row, None, "kod")
            out.append((i, currency, text_of(v[0]) if v else None, text_of(k[0]) if k else None))
    elif layout == "scoped_rows":
        rows = []
        for table in find_all(tree(text), "table", "table"):
            for body in children(table, "tbody"):
                rows += children(body, "tr")
        for i, tr in enumerate(rows):
            c = tds(tr)
            get = lambda j: text_of(c[j]) if j < len(c) else None
            out += [(i, "USD", get(1), get(2)), (i, "EUR", get(1), get(3))]
    elif layout == "json_rate":
        raw_rate = raw_date = None
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            if isinstance(obj.get("Cur_OfficialRate"), (int, float)) and not isinstance(obj["Cur_OfficialRate"], bool):
                m = re.search(r'"Cur_OfficialRate"\s*:\s*([-0-9.eE+]+)', text)
                raw_rate = m.group(1)
            raw_date = obj.get("Date") if isinstance(obj.get("Date"), str) else None
        out.append((0, currency, raw_date, raw_rate))
    elif layout in ("wide_csv", "long_csv"):
        for i, line in enumerate(re.split(r"\r?\n", text)):
            if not line.strip(WS) or (layout == "wide_csv" and i == 0):
                continue
            f = next(csv.reader(io.StringIO(line))) + [None] * 5
            if layout == "wide_csv":
                for j, cur in ((1, "EUR"), (2, "USD")):
                    if f[j] is not None and f[j].strip(WS):
                        out.append((i, cur, clean(f[0]), clean(f[j])))
            else:
                code = clean(f[2])
                cur = "USD" if code in (pub["usd_code"], "USD") else "EUR" if code in (pub["eur_code"], "EUR") else None
                if cur:
                    out.append((i, cur, clean(f[0]), clean(f[4])))
    return out


LAYOUT_JOBS = {
    "fixed_cells": "extract_fixed_cells", "table_rows": "extract_table_rows", "keyed_value": "extract_keyed_value",
    "class_cells": "extract_class_cells", "class_rows": "extract_class_rows", "scoped_rows": "extract_scoped_rows",
    "json_rate": "extract_json_rates", "wide_csv": "extract_wide_csv", "long_csv": "extract_long_csv",
}


def brute_force(folder, layout):
    con = duckdb.connect()
    pubs = {r[0]: dict(zip(["source", "usd_code", "eur_code", "decimal_mark", "grouping_mark", "charset"], r))
            for r in con.execute(f"SELECT source, usd_code, eur_code, decimal_mark, grouping_mark, charset "
                                 f"FROM '{folder}/publishers.parquet' WHERE layout = '{layout}'").fetchall()}
    rows = con.execute(f"SELECT payload_id, source, page, request_date, currency, body FROM '{folder}/payloads.parquet' "
                       f"WHERE status = 200 AND body IS NOT NULL AND octet_length(body) > 0").fetchall()
    out = set()
    for pid, source, page, request_date, currency, body in rows:
        pub = pubs.get(source)
        if pub is None:
            continue
        text = bytes(body).decode("cp1251", errors="replace") if pub["charset"] == "cp1251" else \
            bytes(body).decode("utf-8", errors="replace")
        for pos, cur, raw_date, raw_rate in brute_records(layout, text, pub, currency):
            rate_date = request_date if layout in ("fixed_cells", "keyed_value", "json_rate") else parse_date(raw_date)
            rate = number(raw_rate, pub["decimal_mark"], pub["grouping_mark"])
            out.add((pid, source, page, pos, cur, raw_date, rate_date, raw_rate, rate))
    return out


@pytest.mark.parametrize("layout", sorted(LAYOUT_JOBS))
def test_extractor_matches_brute_force(spark, small_dir, layout):
    got = {tuple(r) for r in getattr(jobs, LAYOUT_JOBS[layout])(spark, small_dir).collect()}
    want = brute_force(small_dir, layout)
    assert want, "the tables hold landings of every layout"
    assert got == want
