"""Declared schemas of the input and output tables.

Inputs are always read with these schemas, never inferred, so a drifting file
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

PUBLISHERS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("date_format", T.StringType()),
    T.StructField("decimal_mark", T.StringType()),
    T.StructField("grouping_mark", T.StringType()),
    T.StructField("pad_days", T.IntegerType()),
    T.StructField("duplicate_policy", T.StringType()),
    T.StructField("usd_code", T.StringType()),
    T.StructField("eur_code", T.StringType()),
    T.StructField("charset", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

WINDOWS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

BULLETINS = T.StructType([
    T.StructField("bulletin_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("usd_rate", T.StringType()),
    T.StructField("eur_rate", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

# Columns of one extracted quote, shared by every layout's extractor.
QUOTE_COLUMNS = ["payload_id", "source", "page", "pos", "currency", "raw_date", "rate_date", "raw_rate", "rate"]

# Columns of a monthly report, shared by every layout.
REPORT_COLUMNS = ["source", "month", "sheet", "row_no", "is_summary", "date", "usd_rate", "eur_rate"]

REPORT = "source string, month date, sheet string, row_no int, is_summary boolean, date string, usd_rate string, eur_rate string"

REJECTS = "source string, url string, pos int, reason string, raw string"

PERIOD_RATES = ("source string, period date, usd_end_of_month decimal(20,8), usd_monthly_average decimal(20,8), "
                "eur_end_of_month decimal(20,8), eur_monthly_average decimal(20,8)")

RATE = T.DecimalType(20, 8)
MEAN = T.DecimalType(20, 4)

# The ten page layouts a source can publish in.
LAYOUTS = ["fixed_cells", "table_rows", "keyed_value", "class_cells", "wide_csv",
           "class_rows", "json_rate", "scoped_rows", "period_workbook", "long_csv"]

# Layouts whose daily-rate report is part of the all-sources run.
DAILY_LAYOUTS = ["fixed_cells", "table_rows", "keyed_value", "class_cells", "wide_csv",
                 "class_rows", "json_rate", "scoped_rows", "long_csv"]
