"""Invoices in foreign currency, valued at the official rates of their days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepress.functions.dates import month_end, month_start
from ratepress.operators.asof import in_force, validity

SERIES = ["source", "currency"]


def _rates_in_force(events: DataFrame, daily_rates: DataFrame, day: str) -> DataFrame:
    """Add `valid_from` and `rate`: the latest rate of the event's source and currency on or before its day."""
    rates = daily_rates.unpivot(["source", "rate_date"], ["usd_rate", "eur_rate"], "currency", "rate").withColumn(
        "currency", F.upper(F.substring("currency", 1, 3)))
    return in_force(events, validity(rates, SERIES, "rate_date", "rate"), SERIES, day, "rate")


def convert_invoices(invoices: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Add rate_date, rate and local_amount to invoices (source, invoice_date, currency, amount, ...).

    `daily_rates` has source, rate_date, usd_rate and eur_rate.  The rate is the
    latest one of the source's currency on or before the invoice day, however old.
    An invoice without one stays, with nulls.
    """
    return _rates_in_force(invoices, daily_rates, "invoice_date").withColumnRenamed("valid_from", "rate_date").withColumn(
        "local_amount", F.col("amount") * F.col("rate").cast("double"))


def revalue_invoices(invoices: DataFrame, daily_rates: DataFrame, key: str) -> DataFrame:
    """Exchange gains of invoices (key, source, invoice_date, paid_on, currency, amount) up to their payment.

    An invoice is valued on every month end between its day and its payment, and on
    the payment day, where `settled` is true.  Each gain is the change in local value
    since the valuation before, at first since the invoice day; null if either rate
    or the amount is missing.  An invoice not paid after its day has no rows.
    """
    issued, paid = F.col("invoice_date"), F.col("paid_on")
    ends = F.transform(F.sequence(month_start(issued), month_start(paid), F.expr("interval 1 month")), month_end)
    open_ends = F.filter(ends, lambda d: (d > issued) & (d < paid))
    days = invoices.filter(paid > issued).withColumn(
        "valuation_date", F.explode(F.concat(F.array(issued), open_ends, F.array(paid))))
    valued = _rates_in_force(days, daily_rates, "valuation_date").withColumn(
        "previous_rate", F.lag("rate").over(Window.partitionBy(key).orderBy("valuation_date")))
    gain = F.col("amount") * (F.col("rate") - F.col("previous_rate")).cast("double")
    return valued.filter(F.col("valuation_date") > issued).select(
        key, "valuation_date", "source", "currency", "amount", "previous_rate", "rate", gain.alias("gain"),
        (F.col("valuation_date") == paid).alias("settled"))
