"""Comparing a Spark result with a DuckDB statement of the same job, row for row."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb
import pandas as pd
from pyspark.sql.streaming import DataStreamWriter

TABLES = ["listings", "listing_feed", "operators"]


def duck_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    """Plain Python values: NaN and NaT as None, integral floats as ints, UTC-naive timestamps."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, _dt.datetime):
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if isinstance(v, list):
            return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isfinite(v) and v == int(v) and abs(v) < 2**53:
            return int(v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None) -> None:
    """Same columns (by name), same multiset of rows, doubles equal to 1e-9 relative."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    order = key or cols
    a = _rows(got, order + [c for c in cols if c not in order])
    b = _rows(expected, order + [c for c in cols if c not in order])
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            raise AssertionError(f"row {i} differs:\n spark  {ra}\n duckdb {rb}")


def limits_at_start(spark, monkeypatch) -> list[str]:
    """A list that gets the session's limit on generated methods whenever a stream starts."""
    found, start = [], DataStreamWriter.start

    def noted(self, *args, **options):
        found.append(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
        return start(self, *args, **options)

    monkeypatch.setattr(DataStreamWriter, "start", noted)
    return found
