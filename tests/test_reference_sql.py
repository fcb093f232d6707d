"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import math
import os

import duckdb
import pytest

from sentistream.plans import sql, tables

TABLES = ("train_lines", "test_lines", "tweet_corpus")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf0001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf0001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sql.available())
def test_matches_reference_sql(spark, duck, sf0001, name):
    expected = _rows(duck.execute(sql.load(name)).fetchall())
    got = _rows(getattr(tables, name)(spark, sf0001).collect())
    assert len(got) == len(expected)
    assert got == expected
