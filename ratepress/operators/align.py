"""Pairing separately fetched USD and EUR quotes of per-currency pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _side(quotes: DataFrame, currency: str, prefix: str, cols) -> DataFrame:
    return quotes.filter(F.col("currency") == currency).select(
        "source", "rate_date", *[F.col(c).alias(f"{prefix}_{c}") for c in cols])


def align_currencies(quotes: DataFrame, cols=("payload_id", "pos", "raw_rate")) -> DataFrame:
    """Full outer equi-join of USD and EUR quotes on (source, rate_date).

    Each USD row pairs with each EUR row of its date; a date on one side only
    keeps a null partner instead of shifting the other side.  Rows without a
    date take no part.
    """
    dated = quotes.filter(F.col("rate_date").isNotNull())
    usd = _side(dated, "USD", "usd", cols)
    eur = _side(dated, "EUR", "eur", cols)
    return usd.join(eur, ["source", "rate_date"], "full")


def align_by_position(quotes: DataFrame, keep=()) -> tuple[DataFrame, DataFrame]:
    """Pair USD and EUR rows of a (source, request_date) by their order (page, pos).

    Returns (pairs, mismatches).  `quotes` needs source, request_date, currency,
    page, pos, rate_date, raw_rate and `date_from` ('USD' or 'EUR'), the side
    whose date a pair takes.  A (source, request_date) whose two counts differ
    gives no pairs and one mismatch row with both counts.  `keep` names further
    columns of the USD rows that a pair takes over.
    """
    key = ["source", "request_date"]
    numbered = quotes.withColumn(
        "n", F.row_number().over(Window.partitionBy(*key, "currency").orderBy("page", "pos")).cast("int"))
    counts = (numbered.groupBy(*key).agg(F.count(F.when(F.col("currency") == "USD", 1)).alias("usd_rows"),
                                         F.count(F.when(F.col("currency") == "EUR", 1)).alias("eur_rows")))
    usd = numbered.filter(F.col("currency") == "USD").select(
        *key, "n", "date_from", *keep, F.col("rate_date").alias("usd_date"), F.col("raw_rate").alias("usd_raw"))
    eur = numbered.filter(F.col("currency") == "EUR").select(
        *key, "n", F.col("rate_date").alias("eur_date"), F.col("raw_rate").alias("eur_raw"))
    equal = counts.filter(F.col("usd_rows") == F.col("eur_rows")).select(*key)
    pairs = (usd.join(eur, [*key, "n"]).join(equal, key, "left_semi")
             .select(*key, "n", F.when(F.col("date_from") == "USD", F.col("usd_date"))
                     .otherwise(F.col("eur_date")).alias("rate_date"), "usd_raw", "eur_raw", *keep))
    mismatches = counts.filter(F.col("usd_rows") != F.col("eur_rows"))
    return pairs, mismatches
