"""Clean long quotes from the latest usable landing of every request, and what they leave out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.plans.rejects import BAD_DATE, MISSING_CURRENCY, lacks_currency
from ratepress.schemas import QUOTE_COLUMNS
from ratepress.sources.landing import newest_per_request
from ratepress.sources.records import RECORD_LAYOUTS, explode_quotes, parse_payloads

NORMALISED_COLUMNS = ["payload_id", "pos", "currency", "source", "page", "rate_date", "raw_rate", "rate"]


def extract_layout(payloads: DataFrame, publishers: DataFrame, layout: str) -> DataFrame:
    """Every quote record of every usable landing of one layout, repeated landings included."""
    return explode_quotes(parse_payloads(payloads, publishers, [layout])).select(*QUOTE_COLUMNS)


def chosen_payloads(parsed: DataFrame) -> DataFrame:
    """Keep parsed landings that are the latest usable landing of their request.

    The choice runs over parsed rows, which carry only small records, and each
    task sends one row per request: a request landed very often costs no more.
    """
    return newest_per_request(parsed.filter(F.col("usable")))


def tagged_quotes(parsed: DataFrame) -> DataFrame:
    """Quotes of the latest usable landing of each request; `reason` tells why one is no clean quote."""
    return tag_quotes(chosen_payloads(parsed))


def tag_quotes(landings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Quotes of parsed landings; `reason` tells why one is no clean quote.

    That is a record without a readable date, or one of a keyed_value page that
    lacks USD or EUR.  Repeated dates and unparseable rates are clean.
    """
    partial = (F.col("layout") == "keyed_value") & lacks_currency()
    rows = explode_quotes(landings.withColumn("partial", partial), keep=["partial", *keep])
    reason = F.when(F.col("partial"), F.lit(MISSING_CURRENCY)).when(F.col("rate_date").isNull(), F.lit(BAD_DATE))
    return rows.select(*NORMALISED_COLUMNS, "url", "raw_date", "fetched_at", reason.alias("reason"), *keep)


def clean(tagged: DataFrame) -> DataFrame:
    """The quotes that have no reason against them."""
    return tagged.filter("reason is null").select(*NORMALISED_COLUMNS)


def normalised_quotes(payloads: DataFrame, publishers: DataFrame, layouts: list[str] | None = None) -> DataFrame:
    """Clean quotes over every daily-rate layout."""
    return clean(tagged_quotes(parse_payloads(payloads, publishers, layouts or RECORD_LAYOUTS)))
