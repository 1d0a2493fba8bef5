"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "trial_projects", "enrolled_subjects", "collected_samples", "population_counts",
    "count_deliveries", "response_assessments", "csv_drops",
)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isfile(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def assert_matches_sql(df, folder: str, sql: str, places: int = 6):
    cols, expected = duck_rows(folder, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = normalise([tuple(r) for r in df.collect()], places)
    want = normalise(expected, places)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
