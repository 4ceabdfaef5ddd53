"""Quotes of every currency that a landed page or file lists, not only USD and EUR.

Builders give an array of (raw_date, code, units, raw_rate) for the three layouts
that name the currency of each of their rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratepress.functions.text import non_empty, trim_unicode
from ratepress.sources.markup import TD, TR, _all, _first, element_with_class, let, read_cells
from ratepress.sources.structured import csv_fields, csv_lines

LISTED_LAYOUTS = ["fixed_cells", "keyed_value", "long_csv"]


def _listed(raw_date, code, units, raw_rate) -> Column:
    return F.struct(raw_date.cast("string").alias("raw_date"), code.alias("code"), units.alias("units"),
                    raw_rate.alias("raw_rate"))


def fixed_cells(text: Column) -> Column:
    """Every row with a td 4: code in td 1, units in td 3, rate in td 4."""
    rows = F.filter(F.transform(_all(text, TR), lambda tr: _all(tr, TD)), lambda tds: F.size(tds) > 4)
    return F.transform(rows, lambda tds: _listed(F.lit(None), *[F.get(tds, i) for i in (1, 3, 4)]))


def keyed_value(text: Column) -> Column:
    """Every row with a span.currency_exchange in its first td.text-right: code in td 0, that rate for one unit."""
    def listed(tr):
        span = _first(_first(tr, element_with_class("td", "text-right")), element_with_class("span", "currency_exchange"))
        return _listed(F.lit(None), _first(tr, TD), F.lit("1"), span)
    return F.filter(F.transform(_all(text, TR), listed), lambda r: r["raw_rate"].isNotNull())


def long_csv(text: Column) -> Column:
    """Every line: `date,name,code,units,rate`."""
    return F.transform(F.filter(csv_lines(text), lambda r: non_empty(r["line"])), lambda r: let(
        csv_fields(r["line"], 5), lambda f: _listed(*[trim_unicode(F.get(f, i)) for i in (0, 2, 3, 4)])))


def listed_by_layout(layouts: list[str]) -> Column:
    """The builder of each landing's layout; other layouts list nothing."""
    text = F.col("text")
    pages = F.when(F.col("layout") == "fixed_cells", fixed_cells(text)).when(F.col("layout") == "keyed_value", keyed_value(text))
    return F.when(F.col("layout") == "long_csv", long_csv(text)).otherwise(
        read_cells(pages, ["code", "units", "raw_rate"], ["raw_date"]))
