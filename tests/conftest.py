"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from marquee.session import build_session

TABLES = [
    "users", "movies", "watch_events", "ratings", "subscriptions", "billing_events", "raw_orders",
    "support_tickets", "legacy_customers", "order_changes", "assistant_log", "fx_rates", "embeddings",
    "conversations", "events", "movies_next", "eval_answers", "chat_exchanges", "query_rewrites",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of the test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd`` (nulls, copies, repeated keys)."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", partitions=4, app="marquee-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-test-ckpt-"))
    yield s
    s.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, Decimal):
        return float(v) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            import datetime as _dt
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(t, places: int):
    return tuple((x is None, str(round(x, places - 2)) if isinstance(x, float) else str(x)) for x in t)


def rows_of(records, columns, places: int):
    out = [tuple(_norm(r[c], 15) for c in columns) for r in records]
    return sorted(out, key=lambda t: _sort_key(t, places))


def _close(x, y, places: int) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=1e-9, abs_tol=10.0 ** -places)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(float(x), y, rel_tol=1e-9, abs_tol=10.0 ** -places)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, places) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, con, sql: str, places: int = 6, expect_rows: bool = True):
    """The Spark result and the DuckDB result hold the same rows (order ignored, floats within tolerance)."""
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    cols = spark_df.columns
    rel = con.sql(sql)
    assert list(rel.columns) == cols, (list(rel.columns), cols)
    ref = [dict(zip(cols, vals)) for vals in rel.fetchall()]
    a, b = rows_of(got, cols, places), rows_of(ref, cols, places)
    if expect_rows:
        assert len(b) > 0, "the reference query returned no rows"
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y, places)]
    assert not diffs, diffs[:5]
