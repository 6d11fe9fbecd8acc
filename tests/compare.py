"""Helpers to compare a Spark result with a DuckDB result as unordered bags."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = [
    "match_registry", "match_details", "team_history", "player_history", "ref_team",
    "ref_team_name_mapping", "ref_venue_team_mapping", "ref_match_home_team_override",
    "ref_stadium", "ref_position", "ref_rounds",
]


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, str) and v[:1] == "[":
        try:
            return json.dumps(json.loads(v))
        except ValueError:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df) -> tuple[list[str], Counter]:
    return df.columns, bag(tuple(r) for r in df.collect())


def duck_bag(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), bag(rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly sql ({sum((b - a).values())}): {only_b}"
