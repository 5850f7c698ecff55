"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["retail_lines", "member_transactions", "daily_engagement", "viewing_events", "ad_impressions",
          "playback_quality", "title_purchases", "product_reviews", "account_surveys", "follow_edges",
          "text_examples", "lexicon", "translations"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_matches(df, sql: str, data_dir: str, digits: int = 6) -> None:
    cols, expected = duck_rows(sql, data_dir)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    a, b = normalise(got, digits), normalise(expected, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        # A value midway between two roundings may be rounded either way.
        assert x == y or all(u == v or isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=0, abs_tol=1.01 * 10 ** -digits)
                             for u, v in zip(x, y)), f"{x} != {y}"
