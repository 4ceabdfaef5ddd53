"""Monthly averages of every currency that banks quote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratepress.functions.dates import month_start, parse_date_any
from ratepress.functions.text import non_empty, rate_text_to_number
from ratepress.plans.quotes import chosen_payloads
from ratepress.sources.currencies import LISTED_LAYOUTS, listed_by_layout
from ratepress.sources.records import parse_payloads


def all_currency_averages(payloads: DataFrame, publishers: DataFrame) -> DataFrame:
    """Mean rate of a single unit per source, currency and month, over the latest landing of each request.

    Banks quote some currencies per 10, 100 or more units; each rate is divided by
    them.  Files padded with days of other months count for their own month only.
    USD and EUR go by these names whatever the source calls them.
    """
    landings = chosen_payloads(parse_payloads(payloads, publishers, LISTED_LAYOUTS, build=listed_by_layout))
    # inline_outer keeps the optimizer from testing the records' number below the parse, which would run it twice.
    rows = landings.select("source", "request_date", "layout", "decimal_mark", "grouping_mark", "usd_code", "eur_code",
                           F.inline_outer("records")).filter(non_empty(F.col("code")))
    number = {c: rate_text_to_number(F.col(c), F.col("decimal_mark"), F.col("grouping_mark")) for c in ("units", "raw_rate")}
    month = month_start(F.col("request_date"))
    in_month = (F.col("layout") != "long_csv") | (month_start(parse_date_any(F.col("raw_date"))) == month)
    code = F.col("code")
    currency = (F.when((code == F.col("usd_code")) | (code == "840"), "USD")
                .when((code == F.col("eur_code")) | (code == "978"), "EUR").otherwise(F.upper(code)))
    quotes = rows.filter(in_month).select("source", currency.alias("currency"), month.alias("month"),
                                          number["units"].alias("units"), number["raw_rate"].alias("rate"))
    return (quotes.filter("rate is not null and units > 0").groupBy("source", "currency", "month")
            .agg(F.avg(F.col("rate").cast("double") / F.col("units").cast("double")).alias("average"),
                 F.count(F.lit(1)).alias("n_quotes")))
