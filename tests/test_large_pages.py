"""Long pages and many workbooks cost no more than their size."""

import time

import pandas as pd
from pyspark.sql import functions as F

from ratepress.sources import markup


def test_a_long_page_of_nested_rows_is_read_in_time(spark):
    row = '<div class="table_row"><div class="valuta">0{}.06.2025</div><div class="kod">{}</div></div>'
    deep = "<div>" * 6 + "x" + "</div>" * 6
    flat = "".join(row.format(i % 9 + 1, i) for i in range(600))
    pages = spark.createDataFrame([(1, flat), (2, row.format(1, 1) + f'<div class="table_row">{deep}</div>' + row.format(2, 2))],
                                  "id int, text string")
    began = time.monotonic()
    found = {r["id"]: r["rows"] for r in pages.select(
        "id", markup.elements_with_class(F.col("text"), "table_row").alias("rows")).collect()}
    assert time.monotonic() - began < 60
    inner = lambda day, rate: row.format(day, rate)[len('<div class="table_row">'):-len("</div>")]
    assert found == {1: [inner(i % 9 + 1, i) for i in range(600)], 2: [inner(1, 1), deep, inner(2, 2)]}
