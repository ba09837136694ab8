"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from pathlib import Path

import duckdb

from pulseboard.schemas import RAW_TABLES

#: Columns that hold JSON text in every report that has them, compared as JSON values.
JSON_COLUMNS = frozenset({"stamped", "series", "row"})


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.is_dir():
            path = path / "*.parquet"
        elif not path.exists():
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, is_json: bool = False):
    if value is None:
        return None
    if is_json and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalize(cols: list[str], rows: list[tuple], json_columns: frozenset[str]) -> list[tuple]:
    out = [tuple(_norm(v, c in json_columns) for v, c in zip(r, cols)) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, json_columns: frozenset[str] = JSON_COLUMNS) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    idx = [d_cols.index(c) for c in s_cols]
    d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    left, right = (normalize(s_cols, rows, json_columns) for rows in (s_rows, d_rows))
    if left != right:
        only_spark = [r for r in left if r not in right][:5]
        only_duck = [r for r in right if r not in left][:5]
        raise AssertionError(
            f"{len(left)} Spark rows vs {len(right)} SQL rows\n"
            f"only in Spark: {only_spark}\nonly in SQL: {only_duck}"
        )
