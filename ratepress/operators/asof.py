"""As-of join of two tables: the value in force on the day of each event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratepress.functions.dates import month_start


def validity(values: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """(keys, valid_from, valid_to, value): each non-null value holds until the day before the next; the last has no end."""
    order = Window.partitionBy(*keys).orderBy(day)
    return values.filter(F.col(value).isNotNull()).select(
        *keys, F.col(day).alias("valid_from"), F.date_sub(F.lead(day).over(order), 1).alias("valid_to"), value)


def in_force(events: DataFrame, spans: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """Add `valid_from` and `value` of the span that holds on each event's `day`; null if none does.

    Spans of one key must not overlap.  Events and spans meet by key and calendar
    month, so a busy key is dealt out by its months, and each event meets only the
    spans of its own month.  A span without an end reaches to the last event.
    """
    last = events.agg(F.max(day)).first()[0]
    end = F.least(F.coalesce("valid_to", F.lit(last).cast("date")), F.lit(last).cast("date"))
    months = F.when(F.col("valid_from") <= end, F.sequence(month_start(F.col("valid_from")), month_start(end),
                                                           F.expr("interval 1 month")))
    held = spans.select(*[F.col(k).alias(f"_{k}") for k in keys], F.explode(months).alias("_month"), "valid_from",
                        end.alias("_end"), value)
    same = month_start(F.col(day)) == F.col("_month")
    for k in keys:
        same = same & (F.col(k) == F.col(f"_{k}"))
    return events.join(held, same & F.col(day).between(F.col("valid_from"), F.col("_end")), "left").select(
        *events.columns, "valid_from", value)
