"""Compare a Spark job's rows with DuckDB SQL over the same Parquet tables."""

import math

import duckdb

TABLES = ["issues", "notes", "command_defs", "staff", "label_catalog"]


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, data_dir, sql):
    cols, want = duck_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    assert len(got) == len(want)
    g, w = normalized(got), normalized(want)
    for a, b in zip(g, w):
        assert a == b, (a, b)
