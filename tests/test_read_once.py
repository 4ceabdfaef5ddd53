"""Pages, cells and months are read once, however many figures come from them."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ratepress import jobs
from ratepress.functions.text import number_references, trim_unicode
from ratepress.plans import rejects, reports
from ratepress.sources import markup, records
from tests.landed_rows import payload, publisher


def test_every_row_of_a_keyed_page_is_read_once(spark):
    column = markup.keyed_value(F.col("text"), F.col("usd_code"), F.col("eur_code"))
    assert column._jc.toString().count(markup.TD.replace("\\", r"\\")) == 1


def test_names_are_numbered_everywhere_and_once(spark):
    text = "&copy;&copy; &amp;copy; &nosuchname; &nbsp;&lt;b&gt;&amp;amp; &copy"
    row = spark.createDataFrame([(text,)], "t string").select(number_references(F.col("t"))).first()
    assert row[0] == "&#169;&#169; &#38;copy; &nosuchname; &#160;&#60;b&#62;&#38;amp; &copy"


def test_references_are_looked_up_in_the_cells_found_and_not_in_whole_pages(spark, tables):
    column = records.records_by_layout(records.RECORD_LAYOUTS)
    assert 0 < column._jc.toString().count("str_to_map") <= 3
    rate = "&nbsp;<b>2&period;5</b>&#48; \u2003"
    row = "<tr>" + f"<td>{rate}</td>" * 5 + "</tr>"
    split = "<tr>" + "<td>&am<i></i>p;1&amp;lt;</td>" * 5 + "</tr>"
    payloads, publishers, _ = tables([payload("a", date(2024, 5, 2), f"<tr></tr>{row}{split}&copy;")], [publisher("a", "fixed_cells")])
    parsed = records.parse_payloads(payloads, publishers)
    assert [r["raw_rate"] for r in parsed.first()["records"]] == ["2.50", "&amp;1&lt;"]


def test_visible_ends_are_not_looked_up_in_the_list_of_spaces(spark):
    assert trim_unicode(F.col("t"))._jc.toString().startswith("CASE WHEN")
    texts = ["1.5", " 1.5", "1.5\u00a0", "\u2003a b\t", "курс", "курс\u3000", "x", " ", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(trim_unicode(F.col("t"))).collect()
    assert [r[0] for r in rows] == [t and t.strip() for t in texts]


def test_binary_means_start_no_frame_for_each_month(spark):
    month = date(2024, 5, 1)
    rows = [("s", month, date(2024, 5, d), 0, 0, 0, 0, f"0{d}.05.2024", str(v), None, v and Decimal(v), None)
            for d, v in ((3, None), (1, "1.00005"), (2, "1.00015"))]
    detail = spark.createDataFrame(rows, "source string, month date, rate_date date, o1 int, o2 int, o3 int, o4 int, date string, "
                                         "usd_rate string, eur_rate string, usd_value decimal(20,8), eur_value decimal(20,8)")
    report = reports.finish(detail, float_means=True)
    assert "FlatMapGroupsInPandas" not in report._jdf.queryExecution().toString()
    mean = report.filter("is_summary").first()
    assert (mean["row_no"], mean["usd_rate"], mean["eur_rate"]) == (4, f"{(1.00005 + 1.00015) / 2:.4f}", "nan")


def test_the_run_summary_parses_landings_once(spark, tables, tmp_path, monkeypatch):
    cells = "".join(f"<td>{x}</td>" for x in (1, "USD", "x", 1, "2.5"))
    page = f"<table><tr></tr><tr>{cells}</tr><tr>{cells}</tr></table>"
    rows = tables([payload("a", date(2024, 5, 2), page), payload("a", date(2024, 5, 3), "nothing"), payload("a", date(2024, 4, 3), "")],
                  [publisher("a", "fixed_cells")], [("a", date(2024, 6, 10))])
    for name, table in zip(("payloads", "publishers", "windows"), rows):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    parse, parsed = records.parse_payloads, []
    for module in (records, reports, rejects):
        monkeypatch.setattr(module, "parse_payloads", lambda *args, **options: parsed.append(1) or parse(*args, **options))
    found = [tuple(r) for r in jobs.run_summary(spark, str(tmp_path)).collect()]
    assert found == [("a", date(2024, 5, 1), True, 1, 1)]
    assert len(parsed) == 1
