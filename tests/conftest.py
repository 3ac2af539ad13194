import math
import os
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from transitlake.session import build_session

    s = build_session("local[4]", "transitlake-tests", shuffle_partitions=8)
    yield s
    s.stop()


HISTORY = ["trip_history", "stop_history", "position_history", "alert_history", "selector_history", "load_logs", "load_audit"]


def duck_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in HISTORY:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def canon(rows, names):
    out = [tuple(_norm(r[n] if isinstance(r, dict) else r[i]) for i, n in enumerate(names)) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, folder, sql):
    names, expected = duck_rows(folder, sql)
    got = spark_df.select(*names).collect()
    g = canon([r.asDict() for r in got], names)
    e = canon(expected, names)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    assert g == e
