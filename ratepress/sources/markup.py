"""Quote records from the six HTML page layouts, as built-in column expressions.

Each builder turns a page's text into an array of records
`struct<pos int, currency string, raw_date string, raw_rate string>` for the
long form, or `struct<pos int, raw_date string, usd_raw string, eur_raw string>`
for layouts that hold both currencies in one row.  Regular expressions run in
the JVM (no Python per row); the pages are flat tables, so tag-level patterns
are enough.  Positions are zero-based and follow document order.

Dates and rates are the inner markup of their cells; `read_cells` turns them into
text, for all layouts in one place.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratepress.functions.text import found_text, let


def _upto_end(tag: str) -> str:
    """Group of everything before the next closing `tag`; skips from one `<` to the next, as pages hold long texts."""
    return rf"((?:[^<]++|<(?!/{tag}>))*+)</{tag}>"


TR = r"(?is)<tr\b[^>]*>" + _upto_end("tr")
TD = r"(?is)<td\b[^>]*>" + _upto_end("td")
TBODY = r"(?is)<tbody\b[^>]*>" + _upto_end("tbody")


def _class_attr(token: str) -> str:
    """Pattern for a class attribute whose token list holds `token`."""
    return r"""\bclass\s*=\s*["'](?:[^"']*\s)?""" + token + r"""(?:\s[^"']*)?["']"""


def element_with_class(tag: str, token: str) -> str:
    """Inner markup of a `tag` element whose class list holds `token` (no nesting of `tag`)."""
    return r"(?is)<" + tag + r"\b[^>]*?" + _class_attr(token) + r"[^>]*>" + _upto_end(tag)


def any_element_with_class(token: str) -> str:
    """Inner markup of the first element of any tag whose class list holds `token`; group 2."""
    return r"(?is)<([a-z][a-z0-9]*)\b[^>]*?" + _class_attr(token) + r"[^>]*>" + _upto_end(r"\1")


def _all(text: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _first(text: Column, pattern: str, group: int = 1) -> Column:
    """First match of a pattern, or null when there is none (unlike regexp_extract)."""
    # The match runs on to the end of the text, so no second one is looked for.
    return F.get(_all(text, pattern + ".*+", group), 0)


def _long(pos, currency, raw_date, raw_rate) -> Column:
    return F.struct(pos.cast("int").alias("pos"), currency.alias("currency"),
                    raw_date.cast("string").alias("raw_date"), raw_rate.cast("string").alias("raw_rate"))


def _wide(pos, raw_date, usd_raw, eur_raw) -> Column:
    return F.struct(pos.cast("int").alias("pos"), raw_date.cast("string").alias("raw_date"),
                    usd_raw.cast("string").alias("usd_raw"), eur_raw.cast("string").alias("eur_raw"))


def _null_text() -> Column:
    return F.lit(None).cast("string")


def read_cells(records: Column, cells: list[str], others: list[str]) -> Column:
    """Records whose fields `cells` hold the visible text of the markup found; `others` stay as they are and come first."""
    return F.transform(records, lambda r: F.struct(*[r[c].alias(c) for c in others], *[found_text(r[c]).alias(c) for c in cells]))


def fixed_cells(text: Column) -> Column:
    """tr 1 is USD and tr 2 is EUR; td 4 holds the rate.  A row without a td 4 gives nothing."""
    def pick(trs):
        def one(i, currency):
            cell = F.get(_all(F.get(trs, i), TD), 4)
            return _long(F.lit(i), F.lit(currency), _null_text(), cell)
        return F.filter(F.array(one(1, "USD"), one(2, "EUR")), lambda r: r["raw_rate"].isNotNull())
    return let(_all(text, TR), pick)


def table_rows(text: Column) -> Column:
    """Every tr holding td cells: td 0 date, td 2 USD, td 4 EUR; pos counts all tr."""
    rows = F.transform(_all(text, TR), lambda tr, i: F.struct(i.alias("pos"), _all(tr, TD).alias("tds")))
    with_cells = F.filter(rows, lambda r: F.size(r["tds"]) > 0)
    return F.transform(with_cells, lambda r: _wide(r["pos"], *[F.get(r["tds"], i) for i in (0, 2, 4)]))


def keyed_value(text: Column, usd_code: Column, eur_code: Column) -> Column:
    """The first tr whose first td reads the currency code; its rate is in span.currency_exchange
    inside the row's first td with class text-right.  A missing code gives no record."""
    rate_td = element_with_class("td", "text-right")
    rate_span = element_with_class("span", "currency_exchange")

    def record(tr, pos, currency):
        return _long(pos, currency, _null_text(), _first(_first(tr, rate_td), rate_span))

    def pick(page):
        # Places count from 1; 0 means that no row has the code.
        places = F.array(*[F.struct(F.array_position(page["codes"], code).cast("int").alias("place"), F.lit(currency).alias("currency"))
                           for code, currency in ((usd_code, "USD"), (eur_code, "EUR"))])
        return F.transform(F.filter(places, lambda p: p["place"] > 0), lambda p: record(
            F.get(page["trs"], p["place"] - 1), p["place"] - 1, p["currency"]))

    def with_codes(trs):
        return F.struct(trs.alias("trs"), F.transform(F.transform(trs, lambda tr: _first(tr, TD)), found_text).alias("codes"))
    return let(let(_all(text, TR), with_codes), pick)


def class_cells(text: Column, currency: Column) -> Column:
    """The n-th td.stat-center (date) pairs with the n-th td.stat-right (rate), up to the shorter list."""
    def pair(lists):
        n = F.least(F.size(lists["d"]), F.size(lists["r"]))
        zipped = F.slice(F.arrays_zip(lists["d"], lists["r"]), 1, n)
        return F.transform(zipped, lambda z, i: _long(i, currency, z["d"], z["r"]))
    lists = F.struct(_all(text, element_with_class("td", "stat-center")).alias("d"),
                     _all(text, element_with_class("td", "stat-right")).alias("r"))
    return let(lists, pair)


def _balanced(levels: int) -> str:
    """Markup up to the closing tag of the element that group 1 names, with elements of that tag nested `levels` deep."""
    other = r"[^<]++|<(?!/?\1\b)"
    inner = f"(?:{other})*+"
    for _ in range(levels):
        inner = rf"(?:{other}|<\1\b[^<>]*+>{inner}</\1>)*+"
    return inner


def elements_with_class(text: Column, token: str) -> Column:
    """Inner markup of every element, of any tag, whose class list holds `token`, in the order of their openings.

    One pattern finds elements that hold up to four levels of their own tag.  On a
    page that has others, tags are counted up and down to find where each one ends.
    """
    opening = r"(?is)<([a-z][a-z0-9]*)\b[^>]*?" + _class_attr(token) + r"[^>]*>"
    plain = _all(text, opening + "(" + _balanced(4) + r")</\1>", 2)

    def counted(parts):
        names = F.transform(parts, lambda p: F.lower(F.regexp_extract(p, r"^<(/?[a-zA-Z][a-zA-Z0-9]*)", 1)))
        return let(names, lambda tags: elements(parts, tags))

    def elements(parts, tags):
        def inner(i, own):
            def step(s, tag):
                depth = s["depth"] + (tag == own).cast("int") - (tag == F.concat(F.lit("/"), own)).cast("int")
                return F.when(s["depth"] == 0, s).otherwise(F.struct(
                    depth.alias("depth"), (s["n"] + (depth > 0).cast("int")).alias("n")))

            start = F.struct(F.lit(1).alias("depth"), F.lit(0).alias("n"))
            length = F.aggregate(F.slice(tags, i + 2, F.size(tags)), start, step)["n"]
            text_before = F.regexp_replace(F.get(parts, i), F.lit("^<[^>]*>"), F.lit(""))
            return F.concat(text_before, F.array_join(F.slice(parts, i + 2, length), ""))

        places = F.filter(F.transform(parts, lambda p, i: F.when(F.regexp_like(p, F.lit("^" + opening)), i)),
                          lambda i: i.isNotNull())
        return F.transform(places, lambda i: let(F.get(tags, i), lambda own: inner(i, own)))

    # Every opening holds the token once or more, so as many elements as tokens are all there are; that is quick to count.
    found = lambda elements: F.when(F.size(elements) == F.regexp_count(text, F.lit(f"(?i){token}")), elements).when(
        F.size(elements) == F.regexp_count(text, F.lit(opening)), elements).otherwise(
        let(F.split(text, r"(?=<[a-zA-Z/])", -1), counted))
    return let(plain, found)


def class_rows(text: Column, currency: Column) -> Column:
    """Each element of class table_row: its first .valuta is the date and its first .kod the rate."""
    rows = elements_with_class(text, "table_row")
    return F.transform(rows, lambda row, i: _long(
        i, currency,
        _first(row, any_element_with_class("valuta"), 2), _first(row, any_element_with_class("kod"), 2)))


def scoped_rows(text: Column) -> Column:
    """Rows of tbody inside tables whose class list has `table`: td 1 date, td 2 USD, td 3 EUR.
    Decoy tables with other classes give nothing; pos counts the scoped rows of the page."""
    tables = _all(text, element_with_class("table", "table"))
    trs = F.flatten(F.transform(tables, lambda t: F.flatten(F.transform(_all(t, TBODY), lambda b: _all(b, TR)))))
    return F.transform(trs, lambda tr, i: let(_all(tr, TD), lambda tds: _wide(i, *[F.get(tds, n) for n in (1, 2, 3)])))
