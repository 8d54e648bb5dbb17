"""Compare Spark results with DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "properties_2017",
    "predictions_2017",
    "airconditioningtype",
    "architecturalstyletype",
    "buildingclasstype",
    "heatingorsystemtype",
    "propertylandusetype",
    "storytype",
    "typeconstructiontype",
]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return int(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return ts.tz_convert(None) if ts.tzinfo is not None else ts
    return v


def frames_equal(spark_df, sql: str, con, rel: float = 1e-9, columns: list[str] | None = None) -> None:
    """Assert the two results are equal as multisets of rows, floats within ``rel``."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    columns = columns or list(got.columns)
    assert set(columns) <= set(want.columns), (columns, list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = sorted((tuple(_norm(x) for x in r) for r in got[columns].itertuples(index=False)), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want[columns].itertuples(index=False)), key=_key)
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, columns):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (c, a, b)
            else:
                assert x == y, (c, a, b)


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)
