"""Run reference SQL in DuckDB over a warehouse folder and compare with Spark."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql.types import IntegralType


def data_dir(scale: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(_normal(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(_normal(x) for x in v.values())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, datetime.datetime):
        return _normal(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return (v - datetime.date(1970, 1, 1)).days * 86_400_000_000
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_normal(x) for x in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, folder: str) -> None:
    """The Spark answer equals the SQL answer as a multiset of rows, columns in order."""
    got = spark_df.toPandas()
    for field in spark_df.schema:
        if isinstance(field.dataType, IntegralType):  # pandas turns whole numbers with nulls into floats with NaN
            got[field.name] = got[field.name].astype("Int64")
    assert_frame_equal_rows(got, duck_frame(sql, folder))


def assert_frame_equal_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    """Two frames hold the same multiset of rows, with the same column names in order."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = _rows(got)
    w = _rows(want)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y)]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
