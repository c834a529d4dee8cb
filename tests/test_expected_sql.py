"""Every job with a fixed result equals its expected SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from basketry import jobs
from basketry.plans import expected_sql, expected_sql_names

TABLES = ["order_headers", "order_customers", "order_items", "order_payments", "product_catalog", "order_reviews"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_equals_expected_sql(spark, data_dir, name, scale):
    tables_dir = f"{data_dir}/{scale}"
    df = getattr(jobs, f"run_{name}")(spark, tables_dir)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    cols, rows = duck(tables_dir, expected_sql(name))
    expected = sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)
    assert df.columns == cols
    assert got == expected
