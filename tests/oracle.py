"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

import decimal

import duckdb

from newsloom.sources.tables import SCHEMAS


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(seq):
    out = [tuple(_norm(x) for x in r) for r in seq]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(root, sql):
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return rows(con.sql(sql).fetchall())


def assert_same(df, root, sql):
    got = rows([tuple(r) for r in df.collect()])
    exp = duck_rows(root, sql)
    assert len(got) == len(exp)
    assert got == exp
