"""Comparing Spark results with DuckDB reference queries over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = [
    "flows",
    "flow_scale",
    "suspect_asn",
    "routers",
    "vpn_ips",
    "fixtures",
    "ip_list_lines",
    "match_ip_traffic",
]

ROOT = Path(__file__).resolve().parents[1]


def reference_sql_files() -> dict[str, Path]:
    """Reference SQL files of the library, by query name."""
    return {p.stem: p for p in sorted((ROOT / "flowsurge").rglob("*.sql"))}


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v) for v in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]) -> None:
    """Same columns (by name, in order) and the same multiset of rows, floats within 1e-9 relative."""
    acols, arows = actual
    ecols, erows = expected
    assert acols == ecols, f"columns differ: {acols} vs {ecols}"
    a = sorted((tuple(_norm(v) for v in r) for r in arows), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in erows), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(acols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (
                    f"{c}: {x} vs {y} in {ra} / {re_}"
                )
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {ra} / {re_}"
