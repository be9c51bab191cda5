"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    """Sort key: floats rounded coarsely so rows that agree up to float noise sort together."""
    if isinstance(v, float):
        return (1, float(f"{v:.4g}"))
    if v is None:
        return (0, "")
    if isinstance(v, tuple):
        return (2, tuple(_coarse(x) for x in v))
    return (3, str(type(v)), v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(cols: list[str], rows, order: list[str]) -> list:
    idx = [cols.index(c) for c in order]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=lambda row: tuple(_coarse(x) for x in row))


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    scols = spark_df.columns
    srows = [tuple(r) for r in spark_df.collect()]
    dcols, drows = duckdb_rows(sql, data_dir)
    assert sorted(dcols) == sorted(scols), f"columns differ: spark {scols} sql {dcols}"
    left, right = normalized(scols, srows, scols), normalized(dcols, drows, scols)
    assert len(left) == len(right), f"{len(left)} rows in Spark, {len(right)} rows in SQL"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs sql {bad[0][1]}"
