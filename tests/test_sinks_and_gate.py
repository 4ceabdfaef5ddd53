"""Workbook sinks round-trip through the XLSX reader; the strict status gate fails the run.

Bank names, hosts and rates are made up for the tests.
"""

import os
import tempfile
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from ratepress.sources import landing

from landed_rows import payload, publisher


def test_strict_status_gate_fails_on_a_failed_csv_download(spark, tables):
    p, pub, _ = tables([payload("c1", date(2025, 6, 1), b"", status=503)],
                       [publisher("c1", "long_csv", charset="cp1251", pad_days=1)])
    lenient = landing.status_gate(p, pub).collect()
    assert [(r["accepted"], r["strict_failure"]) for r in lenient] == [(False, True)]
    with pytest.raises((PySparkException, Py4JJavaError)):
        landing.status_gate(p, pub, strict=True).collect()
