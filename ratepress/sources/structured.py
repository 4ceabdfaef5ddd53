"""Quote records from JSON and CSV bodies, as built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratepress.functions.text import non_empty, trim_unicode
from ratepress.sources.markup import _long, _wide, let

# A JSON number right after the rate key, kept exactly as written.
_OFFICIAL_RATE = r'"Cur_OfficialRate"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*(?=[,}\]])'
_LINES = r"\r?\n"


def csv_fields(line: Column, n: int) -> Column:
    """The first `n` fields of a CSV line as an array of text.

    Lines without quotes split on commas, so an empty field stays '' and a
    missing one is absent; quoted lines go through Spark's CSV parser.
    """
    schema = ", ".join(f"f{i} string" for i in range(n))
    parsed = F.from_csv(line, schema)
    quoted = F.array(*[parsed[f"f{i}"] for i in range(n)])
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))


def json_rate(text: Column, currency: Column) -> Column:
    """One record per JSON body: Cur_OfficialRate as written, Date as text.

    A body that is not a JSON object, or whose rate is absent or not a number,
    gives a record with a null rate.
    """
    is_object = F.json_object_keys(text).isNotNull()
    # Nested objects may hold a rate of their own: of the rates as written, take the one the object itself has.
    own = F.get_json_object(text, "$.Cur_OfficialRate").try_cast("double")
    written = F.filter(F.regexp_extract_all(text, F.lit(_OFFICIAL_RATE), 1), lambda r: r.try_cast("double") == own)
    raw_rate = F.when(is_object, F.get(written, 0))
    raw_date = F.when(is_object, F.get_json_object(text, "$.Date"))
    return F.array(_long(F.lit(0), currency, raw_date, raw_rate))


def csv_lines(text: Column) -> Column:
    """Lines of a CSV body split on CRLF or LF, each with its zero-based number."""
    return F.transform(F.split(text, _LINES), lambda line, i: F.struct(i.alias("pos"), line.alias("line")))


def wide_csv(text: Column) -> Column:
    """After one header line, `date,EUR,USD` with CSV quoting; blank lines give nothing.

    Records are wide (one per line); an empty rate field is kept as null.
    """
    def fields(line):
        return csv_fields(line, 3)

    data = F.filter(csv_lines(text), lambda r: (r["pos"] > 0) & non_empty(r["line"]))
    return F.transform(data, lambda r: let(fields(r["line"]), lambda f: _wide(
        r["pos"], trim_unicode(F.get(f, 0)),
        F.when(non_empty(F.get(f, 2)), trim_unicode(F.get(f, 2))),
        F.when(non_empty(F.get(f, 1)), trim_unicode(F.get(f, 1))))))


def long_csv(text: Column, usd_code: Column, eur_code: Column) -> Column:
    """Headerless `date,name,code,nominal,rate`; codes map to USD or EUR, others give nothing."""
    def fields(line):
        return csv_fields(line, 5)

    def record(r):
        def build(f):
            code = trim_unicode(F.get(f, 2))
            currency = (F.when((code == usd_code) | (code == "USD"), F.lit("USD"))
                        .when((code == eur_code) | (code == "EUR"), F.lit("EUR")))
            return _long(r["pos"], currency, trim_unicode(F.get(f, 0)), trim_unicode(F.get(f, 4)))
        return let(fields(r["line"]), build)

    data = F.filter(csv_lines(text), lambda r: non_empty(r["line"]))
    return F.filter(F.transform(data, record), lambda q: q["currency"].isNotNull())

