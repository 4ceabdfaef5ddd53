"""Scalar column expressions shared by every job."""

from ratepress.functions.dates import (DATE_PATTERNS, PERIOD_SHEET, SUMMARY_LABEL, day_range, format_date, format_dmy,
                                       month_end, month_label, month_start, pad_end, pad_start, parse_date_any,
                                       report_month, try_date)
from ratepress.functions.numbers import mean_text, plain_decimal_text, rounded_mean
from ratepress.functions.text import (body_text, cell_text, coerce_rate, cp1251_text, decimal_comma, decode_entities,
                                      non_empty, rate_text_to_number, strip_grouping, strip_tags, trim_unicode,
                                      utf8_text)

__all__ = [
    "DATE_PATTERNS", "PERIOD_SHEET", "SUMMARY_LABEL", "day_range", "format_date", "format_dmy", "month_end", "month_label",
    "month_start", "pad_end", "pad_start", "parse_date_any", "report_month", "try_date", "mean_text",
    "plain_decimal_text", "rounded_mean", "body_text", "cell_text", "coerce_rate", "cp1251_text", "decimal_comma",
    "decode_entities", "non_empty", "rate_text_to_number", "strip_grouping", "strip_tags", "trim_unicode",
    "utf8_text",
]
