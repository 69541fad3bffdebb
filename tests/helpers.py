"""Result comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ("event_messages", "store_events", "sales_items", "returns_items", "books",
               "books_history", "bestseller_lists")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return pd.DataFrame.from_records(rows, columns=cols) if rows else pd.DataFrame(columns=cols)


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return ts.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, dt.date):
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        seq = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_norm(v, digits) for v in seq)
    if isinstance(value, dict):
        return tuple((k, _norm(v, digits)) for k, v in value.items())
    return value


def _is_missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)


def _rows(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    return [tuple(None if _is_missing(v) else _norm(v, digits) for v in rec)
            for rec in pdf.astype(object).itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_pdf(df) -> pd.DataFrame:
    """Collect a Spark result with Python row objects (no pandas type coercion)."""
    rows = [tuple(r) for r in df.collect()]
    return pd.DataFrame.from_records(rows, columns=df.columns) if rows else pd.DataFrame(columns=df.columns)


def assert_same_rows(df, expected: pd.DataFrame, digits: int = 9, ordered: bool = False) -> None:
    """Compare a Spark result with expected rows as multisets (or in order), floats to ``digits``."""
    got = spark_pdf(df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _rows(got, digits), _rows(expected, digits)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
