"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("sessions", "users", "flights", "hotels")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def close(a, b, rel=1e-7, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26] or pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    if key:
        got = got.sort_values(key, kind="stable").reset_index(drop=True)
        expected = expected.sort_values(key, kind="stable").reset_index(drop=True)
        g_rows = [tuple(_norm(v) for v in r) for r in got.astype(object).where(pd.notna(got), None).itertuples(index=False, name=None)]
        e_rows = [tuple(_norm(v) for v in r) for r in expected.astype(object).where(pd.notna(expected), None).itertuples(index=False, name=None)]
    else:
        g_rows, e_rows = rows_of(got), rows_of(expected)
    for i, (g, e) in enumerate(zip(g_rows, e_rows)):
        for name, a, b in zip(got.columns, g, e):
            assert close(a, b), f"row {i} column {name}: spark={a!r} duckdb={b!r}\nspark row={g}\nduck row={e}"
