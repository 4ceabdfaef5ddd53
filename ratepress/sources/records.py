"""One scan, every layout: payload bodies to quote records.

`parse_payloads` reads each usable landing's body once and builds its quote
records with the builder of the source's layout, chosen by a CASE expression.
The body column is dropped right after, so later joins and shuffles carry only
small records.  `explode_quotes` turns the records into one row per quote in
the shared extraction schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratepress.functions.dates import parse_date_any
from ratepress.functions.text import body_text, rate_text_to_number
from ratepress.sources import markup, structured
from ratepress.session import spread_scan
from ratepress.sources.landing import has_body

LONG_RECORDS = "array<struct<pos:int,currency:string,raw_date:string,raw_rate:string>>"

# Layouts whose date comes from the request rather than from the body.
REQUEST_DATED = ["fixed_cells", "keyed_value", "json_rate"]

# Layouts whose bodies are HTML pages.
PAGES = ["fixed_cells", "table_rows", "keyed_value", "class_cells", "class_rows", "scoped_rows"]

SETTINGS = ["layout", "decimal_mark", "grouping_mark", "usd_code", "eur_code", "charset", "duplicate_policy",
            "pad_days"]

META = ["payload_id", "source", "request_date", "currency", "page", "url", "status", "fetched_at"]


def _wide_to_long(wide: Column) -> Column:
    """Split records holding both currencies into one USD and one EUR record."""
    return F.flatten(F.transform(wide, lambda w: F.array(
        markup._long(w["pos"], F.lit("USD"), w["raw_date"], w["usd_raw"]),
        markup._long(w["pos"], F.lit("EUR"), w["raw_date"], w["eur_raw"]))))


def layout_records(layout: str, text: Column, currency: Column, usd_code: Column, eur_code: Column) -> Column:
    """Long quote records of one layout's page text."""
    if layout == "fixed_cells":
        return markup.fixed_cells(text)
    if layout == "table_rows":
        return _wide_to_long(markup.table_rows(text))
    if layout == "keyed_value":
        return markup.keyed_value(text, usd_code, eur_code)
    if layout == "class_cells":
        return markup.class_cells(text, currency)
    if layout == "class_rows":
        return markup.class_rows(text, currency)
    if layout == "scoped_rows":
        return _wide_to_long(markup.scoped_rows(text))
    if layout == "json_rate":
        return structured.json_rate(text, currency)
    if layout == "wide_csv":
        return _wide_to_long(structured.wide_csv(text))
    if layout == "long_csv":
        return structured.long_csv(text, usd_code, eur_code)
    raise ValueError(f"no quote records for layout {layout!r}")


RECORD_LAYOUTS = ["fixed_cells", "table_rows", "keyed_value", "class_cells", "class_rows", "scoped_rows",
                  "json_rate", "wide_csv", "long_csv"]


def records_by_layout(layouts: list[str]) -> Column:
    """CASE over the source's layout picking that layout's record builder."""
    text, cur = F.col("text"), F.col("currency")
    usd, eur = F.col("usd_code"), F.col("eur_code")

    def pick(names):
        expr = F
        for layout in names:
            expr = expr.when(F.col("layout") == layout, layout_records(layout, text, cur, usd, eur).cast(LONG_RECORDS))
        return expr

    pages, files = [x for x in layouts if x in PAGES], [x for x in layouts if x not in PAGES]
    if not pages:
        return pick(files)
    shown = markup.read_cells(pick(pages), ["raw_date", "raw_rate"], ["pos", "currency"])
    return F.when(F.col("layout").isin(pages), shown).otherwise(pick(files)) if files else shown


def with_settings(payloads: DataFrame, publishers: DataFrame, layouts: list[str], all_landings: bool,
                  other_sources: bool = False) -> DataFrame:
    """Landings of sources of the given layouts joined to each source's settings.

    Only status-200 non-empty landings unless `all_landings`; the planner
    broadcasts the settings if their size allows.
    """
    settings = publishers.filter(F.col("layout").isin(layouts)).select("source", *SETTINGS)
    ok = (F.col("status") == 200) & has_body(F.col("body"))
    rows = spread_scan(payloads if all_landings else payloads.filter(ok))
    return rows.join(settings, "source", "left" if other_sources else "inner").withColumn("usable", F.coalesce(ok, F.lit(False)))


def parse_payloads(payloads: DataFrame, publishers: DataFrame, layouts: list[str] | None = None,
                   all_landings: bool = False, other_sources: bool = False, build=records_by_layout) -> DataFrame:
    """One row per landing: request metadata, `usable`, source settings and `records`.

    `records` is an array of (pos, currency, raw_date, raw_rate), built for
    usable landings only.  The body is decoded by the source's charset and
    read once; it is not carried further.  By default only usable landings
    are returned; `all_landings` keeps failed ones too (records null), so a
    single scan also serves the rejects.  `other_sources` keeps landings of other
    sources as well, without settings or records.  `build` makes the records column from
    the layouts, for jobs that read other things than USD and EUR quotes.
    """
    layouts = [x for x in (layouts or RECORD_LAYOUTS) if x in RECORD_LAYOUTS]
    rows = with_settings(payloads, publishers, layouts, all_landings, other_sources)
    text = F.when(F.col("usable"), body_text(F.col("body"), F.col("charset")))
    decoded = rows.select(*META, "usable", *SETTINGS, text.alias("text"))
    records = F.when(F.col("usable"), build(layouts))
    return decoded.select(*META, "usable", *SETTINGS, records.alias("records"))


def explode_quotes(parsed: DataFrame, keep: list[str] | None = None, empty_fields: bool = False) -> DataFrame:
    """One row per record with rate_date and the parsed decimal rate added.

    The record's currency replaces the payload's; the payload's own currency
    column (null for pages holding both) stays as `request_currency`.  An
    empty wide_csv field is a quote of nothing and is left out unless
    `empty_fields` asks for it (a filled report still needs that line's date).
    """
    keep = keep or []
    base = [c for c in META if c != "currency"]
    # inline_outer, then a filter on pos: a plain inline would make the optimizer infer a
    # size(records) > 0 filter and push it below the parse, evaluating the records twice.
    rows = (parsed.select(*base, F.col("currency").alias("request_currency"), *SETTINGS, *keep,
                          F.inline_outer("records"))
            .filter(F.col("pos").isNotNull()))
    if not empty_fields:
        rows = rows.filter((F.col("layout") != "wide_csv") | F.col("raw_rate").isNotNull())
    rate_date = F.when(F.col("layout").isin(REQUEST_DATED), F.col("request_date")).otherwise(
        parse_date_any(F.col("raw_date")))
    rate = rate_text_to_number(F.col("raw_rate"), F.col("decimal_mark"), F.col("grouping_mark"))
    return rows.withColumn("rate_date", rate_date).withColumn("rate", rate)
