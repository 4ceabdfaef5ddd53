"""Jobs that plain SQL can state, compared row for row with their DuckDB statements."""

import decimal

import duckdb
import pandas as pd
import pytest

from ratepress import jobs
from ratepress.oracles import ORACLE_SQL


def _normalise(df: pd.DataFrame) -> list[tuple]:
    def cell(v):
        if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
            return None
        if isinstance(v, pd.Timestamp):
            v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
            return v.isoformat()
        if hasattr(v, "isoformat"):
            return v.isoformat()
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v).hex()
        if isinstance(v, decimal.Decimal):
            return str(v.normalize())
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if hasattr(v, "item"):
            return v.item()
        return v
    rows = [tuple(cell(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("payloads", "publishers", "windows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    table = con.sql(sql).to_arrow_table()
    return table.to_pandas(date_as_object=True)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, mid_dir, name):
    got = getattr(jobs, name)(spark, mid_dir)
    want = _duck(mid_dir, ORACLE_SQL[name])
    assert list(got.columns) == list(want.columns)
    got_rows = _normalise(got.toPandas())
    want_rows = _normalise(want)
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows
